"""Count the tokens of a SentencePiece BPE model with a finite-state transducer.

The tokenizer is compiled, state by state as texts need them, into a
deterministic machine that reads characters.  A transition carries the number
of tokens it adds, which is negative where the character lets earlier tokens
merge; the numbers along a text add up to its token count.

No piece of the vocabulary continues over a space, so every word starts in the
same state.  A chunk of text is therefore a short state map: the unfinished
word at its head, the tokens of the words inside, and the unfinished word at
its tail.  Maps of neighbouring chunks compose associatively, so the
chunks of a long text are counted in separate tasks and then put together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.tables import texts_of

#: Characters per chunk; states and words that one worker remembers.
CHUNK, STATES, WORDS = 1 << 20, 100_000, 700_000
SPACE = "▁"
#: A word with the spaces before it, and the last character before a word.
WORD, START = re.compile(f"{SPACE}+[^{SPACE}]*"), re.compile(f"[^{SPACE}](?={SPACE})")


def load_pieces(model_path: str) -> dict[str, float]:
    """Pieces that merges can make, with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    probe = " a  ﬁ①\tÉ\n "
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError("only models that keep texts as they are can be compiled")
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("only models whose pieces end before a space can be compiled")
    return pieces


#: Where a token could still have started: the characters since, the token before, the tokens since (negative or 0).
Place = tuple[str, str | None, int]


class Transducer:
    """A state is a dictionary from characters to (next state, tokens added), with its places under the key ``""``."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.prefixes = {p[:i] for p in pieces for i in range(1, len(p))}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.words: dict[str, int] = {}
        self.start: dict = {"": (("", None, 0),)}
        self.states = {self.start[""]: self.start}

    def _forget(self) -> None:
        """Keep the half of the states that lie nearest to the start, where most words pass; others are compiled anew."""
        self.states, near = {self.start[""]: self.start}, [self.start]
        for state in near:
            if len(self.states) > STATES // 2:
                places = state[""]
                state.clear()
                state[""] = places
            for char, edge in state.items():
                if char and edge[0][""] not in self.states:
                    self.states[edge[0][""]] = edge[0]
                    near.append(edge[0])

    def _halves(self, token: str) -> tuple[str, str] | None:
        """The two parts that the model merges last to make ``token``; None for a character."""
        if token not in self.halves:
            parts = list(token)
            last = None
            while len(parts) > 1:
                pairs = [(-self.pieces[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.pieces]
                if not pairs:  # the merges never make this piece
                    last = ("", "")
                    break
                i = min(pairs)[1]
                last = (parts[i], parts[i + 1])
                parts[i:i + 2] = ["".join(last)]
            self.halves[token] = last
        return self.halves[token]

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that lie at one end of ``token`` as it is merged, each with the score of the merge that ends it."""
        key = (token, side)
        if key not in self.edges:
            parts, ends = [token], [-math.inf]
            while halves := self._halves(parts[-1]):
                ends.append(self.pieces[parts[-1]])
                parts.append(halves[side])
            self.edges[key] = list(zip(parts, ends, strict=True))[::-1]
        return self.edges[key]

    def _fit(self, token: str | None, then: str) -> bool:
        """Whether ``then`` can follow ``token``: no merge may cross from one into the other.

        Merges run from the best score down, so the parts on both sides of the
        border grow in that order; a pair across it that scores better than the
        growth of both would have merged first.
        """
        if self._halves(then) == ("", ""):
            return False
        if token is None:
            return True
        left, right = self._edge(token, 1), self._edge(then, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.pieces.get(a + b)
            if across is not None and across > a_ends and across >= b_ends:
                return False
            if a_ends == b_ends == -math.inf:
                return True
            if a_ends >= b_ends:
                i += 1
            else:
                j += 1

    def _ending(self, places: tuple[Place, ...], char: str) -> tuple[str, int]:
        """The one token that can end at the new character, and the tokens it adds."""
        for since, before, count in places:
            token = since + char
            if (token in self.pieces or not since) and self._fit(before, token):
                break
        # A character outside the vocabulary is given as its UTF-8 bytes.
        return token, count + (1 if token in self.pieces else len(char.encode()))

    def _compile(self, state: dict, char: str) -> tuple[dict, int]:
        """The transition that ``state`` lacks."""
        places, prefixes = state[""], self.prefixes
        token, added = self._ending(places, char)
        after = (*[(since + char, before, count - added) for since, before, count in places if since + char in prefixes], ("", token, 0))
        state[char] = self.states.setdefault(after, {"": after}), added
        return state[char]

    def run(self, text: str) -> int:
        """Tokens of a text, character by character."""
        if not text:
            return 0
        if len(self.states) > STATES:
            self._forget()
        state, total = self.start, 0
        for char in text[:-1]:
            state, added = state.get(char) or self._compile(state, char)
            total += added
        # Most new words differ from known ones in their last character; where that leads to is not needed.
        last = state.get(text[-1])
        return total + (last[1] if last else self._ending(state[""], text[-1])[1])

    def _word(self, word: str) -> int:
        n = self.words.get(word)
        if n is None:
            n = self.run(SPACE + word)
            if len(self.words) > WORDS:
                self.words.clear()
            self.words[word] = n
        return n

    def tokens(self, text: str) -> int:
        """Tokens of a text that is empty or starts with a space, by the remembered sums of its words."""
        if SPACE + SPACE in text:
            return sum(map(self.run, WORD.findall(text)))
        return sum(map(self._word, text[1:].split(SPACE))) if text else 0


class ChunkMap(NamedTuple):
    """What a chunk does to the machine.  Without a word start inside, all of it is ``head`` and ``tail`` is None."""

    head: str
    tokens: int
    tail: str | None


def chunk_map(machine: Transducer, text: str) -> ChunkMap:
    last = len(text[:text.rfind(SPACE) + 1].rstrip(SPACE))
    if not last:
        return ChunkMap(text, 0, None)
    first = START.search(text).start() + 1
    return ChunkMap(text[:first], machine.tokens(text[first:last]), text[last:])


def compose(machine: Transducer, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    if a.tail is None:
        return ChunkMap(a.head + b.head, b.tokens, b.tail)
    if b.tail is None:
        return ChunkMap(a.head, a.tokens, a.tail + b.head)
    return ChunkMap(a.head, a.tokens + machine.run(a.tail + b.head) + b.tokens, b.tail)


#: A worker's machine outlives a task, with the states and words it has seen.
_MACHINES: dict[str, Transducer] = {}


def _machine(model_path: str, pieces: Broadcast) -> Transducer:
    if model_path not in _MACHINES:
        _MACHINES.clear()
        _MACHINES[model_path] = Transducer(pieces.value)
    return _MACHINES[model_path]


def add_token_counts(docs: DataFrame, model_path: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; both are 0 for a null or empty text.

    Texts of more than ``chunk`` characters are counted chunk by chunk, in separate tasks.
    """
    context = docs.sparkSession.sparkContext
    pieces = context.broadcast(load_pieces(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            machine = _machine(model_path, pieces)
            for at in range(0, whole.num_rows, 250):
                batch = whole.slice(at, 250)
                n = [machine.tokens(SPACE + t.replace(" ", SPACE)) if t else 0 for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            machine = _machine(model_path, pieces)
            texts = [(SPACE if k == 0 else "") + t.replace(" ", SPACE) for k, t in zip(batch.column("k").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            heads, tokens, tails = zip(*[chunk_map(machine, t) for t in texts], strict=True) if texts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("row", "doc_id", "n_bytes", "k")], pa.array(heads, pa.string()), pa.array(tokens, pa.int64()), pa.array(tails, pa.string())],
                ["row", "doc_id", "n_bytes", "k", "head", "tokens", "tail"])

    def join_chunks(chunks: pa.Table) -> pa.Table:
        machine = _machine(model_path, pieces)
        maps = [ChunkMap(r["head"], r["tokens"], r["tail"]) for r in chunks.sort_by("k").to_pylist()]
        whole = reduce(lambda a, b: compose(machine, a, b), maps)
        n = machine.run(whole.head) + whole.tokens + machine.run(whole.tail or "")
        return chunks.slice(0, 1).select(["doc_id", "n_bytes"]).append_column("n_tokens", pa.array([n], pa.int64()))

    rows, result = texts_of(docs).withColumn("n_bytes", F.octet_length("text").cast("long")), "doc_id long, n_bytes long, n_tokens long"
    is_long = F.char_length("text") > chunk
    chunks = rows.where(is_long).withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "n_bytes", F.posexplode(F.expr(f"transform(sequence(1, char_length(text), {chunk}), i -> substring(text, i, {chunk}))")).alias("k", "text"))
    # A fixed number of parts, as small ones would be put together again.
    maps = chunks.repartition(context.defaultParallelism, "row", "k").mapInArrow(
        map_chunks, "row long, doc_id long, n_bytes long, k int, head string, tokens long, tail string")
    return rows.where(~is_long).mapInArrow(count, result).union(maps.groupBy("row").applyInArrow(join_chunks, result))
