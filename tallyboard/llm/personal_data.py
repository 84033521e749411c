"""Find personal data: fixed patterns, and a semi-Markov random field for looser notations.

The patterns report addresses and numbers in their usual form.  Around them,
tokens with digits or ``@`` form short stretches.  For these a semi-Markov
conditional random field scores whole candidate spans of up to six tokens (how
many digits, which outline, which word before), and dynamic programming picks
the division into spans and types that scores best.  It learns from the
patterns' own finds, some of them rewritten without their usual marks, such as a
phone number without its plus sign.  Pattern spans always stay; the field adds
spans where none lie.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.tables import texts_of

KINDS = ("email", "ip", "card", "phone")

#: The parts of an address on both sides of "@", and numbers; a number starts where a run of digits does.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Tokens that may belong to a span, and the most that one span has.
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
LONGEST = 6

#: Documents that training takes at most.
SAMPLE = 4_000


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind; spans of different kinds may overlap."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (host := HOST.match(text, at)):
            done = host.end()
            found.append(Span(start, done, "email"))
        else:
            done = at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(Span(*m.span(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d):
            found.append(Span(*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= len(digits_of(m[0])) <= 15:
            found.append(Span(*m.span(), "phone"))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring tokens with digits or "@", without the signs around them."""
    current: list[tuple[int, int]] = []
    last = -2
    for m in TOKEN.finditer(text):
        start, end = m.span()
        if start != last + 1 and current:
            yield current
            current = []
        last = end
        while not (text[start].isalnum() or text[start] in "+(@"):
            start += 1
        while not (text[end - 1].isalnum() or text[end - 1] == "@"):
            end -= 1
        current.append((start, end))
    if current:
        yield current


def features(text: str, start: int, end: int, tokens: int) -> list[str]:
    """What a whole candidate span looks like."""
    span = text[start:end]
    digits = digits_of(span)
    outline = re.sub(r"[0-9]+", "0", re.sub(r"[^\W\d_]+", "a", span[:60]))
    before = text[max(0, start - 12):start].split()
    return ["any", f"digits {min(len(digits), 20)}", f"outline {outline[:24]}", f"tokens {tokens}",
            f"letters {any(map(str.isalpha, span))}", f"at {'@' in span}",
            f"luhn {14 <= len(digits) <= 19 and passes_luhn(digits)}", f"before {before[-1].lower() if before else ''}"]


class Field:
    """Weights by (kind, feature); a token outside any span scores 0."""

    def __init__(self, weights: dict[tuple[str, str], float]):
        self.weights = weights
        self.kinds = [k for k in KINDS if any(kind == k for kind, _ in weights)]

    def segments(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, str, float, list[str]]]:
        """Candidate spans as (first token, token after the last, kind, score, features)."""
        out = []
        for i in range(len(tokens)):
            for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1):
                own = features(text, tokens[i][0], tokens[j - 1][1], j - i)
                out += [(i, j, k, sum(self.weights.get((k, f), 0.0) for f in own), own) for k in self.kinds]
        return out

    def best(self, text: str, tokens: list[tuple[int, int]]) -> list[Span]:
        """The division into spans and single outside tokens with the highest total score."""
        ending = defaultdict(list)
        for i, j, kind, score, _ in self.segments(text, tokens):
            if score > 0:
                ending[j].append((i, kind, score))
        total: list[float] = [0.0]
        choice: list[tuple[int, str | None]] = [(0, None)]
        for j in range(1, len(tokens) + 1):
            options = [(total[j - 1], j - 1, None), *((total[i] + s, i, k) for i, k, s in ending[j])]
            score, i, kind = max(options, key=lambda o: o[0])
            total.append(score)
            choice.append((i, kind))
        spans, j = [], len(tokens)
        while j:
            i, kind = choice[j]
            if kind:
                spans.append(Span(tokens[i][0], tokens[j - 1][1], kind))
            j = i
        return spans[::-1]


def looser(text: str, span: Span, turn: int) -> str:
    """The span in a notation that its pattern misses."""
    own = text[span.start:span.end]
    if span.kind == "phone":
        return own[1:] if turn % 2 else re.sub(r"[ ()-]+", ".", own[1:]).strip(".")
    if span.kind == "card":
        digits = digits_of(own)
        return ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return own


def train(texts: list[str], rounds: int = 6, rate: float = 0.2, ridge: float = 1e-3) -> Field:
    """Fit the field by gradient steps on the likelihood of each stretch's division."""
    examples = []
    for text in texts:
        base = pattern_spans(text)
        for tokens in stretches(text):
            if len(tokens) > 4 * LONGEST:
                continue  # rows of a table; they say little and take long
            inside = [s for s in base if tokens[0][0] <= s.start and s.end <= tokens[-1][1]]
            examples.append((text, tokens, {(s.start, s.end): s.kind for s in inside}))
            for s in inside[:1] if len(inside) == 1 else []:
                left, right = text[max(0, s.start - 40):s.start], text[s.end:s.end + 40]
                new = looser(text, s, len(examples))
                changed = left + new + right
                at = (len(left), len(left) + len(new))
                examples += [(changed, t, {at: s.kind}) for t in stretches(changed) if t[0][0] <= at[0] and at[1] <= t[-1][1]]
    kinds = {k for *_, gold in examples for k in gold.values()}
    weights: dict[tuple[str, str], float] = {(k, "any"): -1.0 for k in sorted(kinds)}
    field = Field(weights)
    for turn in range(rounds):
        for text, tokens, gold in examples:
            n, segments = len(tokens), field.segments(text, tokens)
            ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = behind[n] = 0.0
            by_end, by_start = defaultdict(list), defaultdict(list)
            for i, j, _, score, _ in segments:
                by_end[j].append((i, score))
                by_start[i].append((j, score))
            for j in range(1, n + 1):
                ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i, s in by_end[j])])
            for i in range(n - 1, -1, -1):
                behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for j, s in by_start[i])])
            for i, j, kind, score, own in segments:
                likely = float(np.exp(ahead[i] + score + behind[j] - ahead[n]))
                true = gold.get((tokens[i][0], tokens[j - 1][1])) == kind
                if true or likely > 1e-3:
                    for f in own:
                        w = weights.get((kind, f), 0.0)
                        weights[kind, f] = w + rate / (1 + turn) * (true - likely - ridge * w)
    return Field(weights)


def find_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and these together with the spans that the field adds between them."""
    base = pattern_spans(text)
    # Joined where they overlap, spans are in order by both ends, so a token finds its neighbours by bisection.
    starts: list[int] = []
    ends: list[int] = []
    for span in sorted(base, key=lambda s: s.start):
        if ends and span.start < ends[-1]:
            ends[-1] = max(ends[-1], span.end)
        else:
            starts.append(span.start)
            ends.append(span.end)
    added = []
    for tokens in stretches(text) if field.kinds else ():
        free: list[tuple[int, int]] = []
        for token in [*tokens, None]:
            if token and bisect_right(ends, token[0]) >= bisect_left(starts, token[1]):
                free.append(token)
            elif free:
                added += field.best(text, free)
                free = []
    return base, sorted([*base, *added], key=lambda s: (s.start, KINDS.index(s.kind)))


def train_on(docs: DataFrame, limit: int = SAMPLE) -> Field:
    """Train on at most ``limit`` texts, chosen by a hash of ``doc_id``; what is found covers all texts."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = texts_of(docs).join(F.broadcast(ids.distinct()), "doc_id").toArrow().sort_by("doc_id")
    return train(rows.column("text").to_pylist())


SPANS = "array<struct<start:long,end:long,kind:string>>"


def add_spans(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: pattern spans, and all spans, in code points, ends excluded.

    Null and empty texts have none.  Columns of these names are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(field)
    docs = docs.drop("base", "spans")
    names = docs.columns
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(names.index("text"))
            found = [find_spans(text[i].as_py() or "", shipped.value) for i in range(batch.num_rows)]
            lists = [pa.array([[s._asdict() for s in spans[k]] for spans in found], kind) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*names, "base", "spans"])

    none = F.lit(None).cast(SPANS)
    return docs.mapInArrow(run, docs.withColumns({"base": none, "spans": none}).schema)


def masked(text: str, spans: list[dict]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], f"<{span['kind']}>"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def mask(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind; a null text stays null."""
    shipped = docs.sparkSession.sparkContext.broadcast(field)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column(at))
            clean = [t and masked(t, [s._asdict() for s in find_spans(t, shipped.value)[1]]) for t in texts]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
