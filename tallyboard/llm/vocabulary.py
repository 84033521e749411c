"""Token ids by a tokenizer file of the ``tokenizers`` library, word by word.

A space always ends a pre-token of the supported files, so the words between
spaces can be encoded apart.  Prose repeats its words: each distinct word is
encoded once and looked up afterwards.  A new word of Latin script is split by
the file's own pattern, and the library's model merges only the parts that are
new as well; ``word`` and ``word,`` share one.  Words that keep coming stay in
memory, while those that came once make room for others.
"""

from __future__ import annotations

import gc
import json
import os
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Words remembered by one Python worker; the memory is emptied beyond it, which costs time only.
REMEMBERED = 900_000
#: Words, and parts of words, by tokenizer files, of which one worker remembers up to twice as many.
WORDS = 400_000

#: White space as the tokenizer files' patterns define it (Unicode White_Space).
SPACE = r"\t-\r \x85\xa0  -     　"

#: How byte-level files split text before merging: contractions, letters, numbers, other signs, white space.
PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}]+| ?[\p{{N}}]+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
           rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Characters that never combine and have one lower-case form, whatever the neighbours.
LATIN = "\t\n\r!-~\xa1-\u012f\u0131-\u017f\u2010-\u2027"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary of a byte-level file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def latin_parts(pattern: str) -> Callable[[str], list[str]]:
    """All matches of a pattern in text of ``LATIN`` characters and spaces.

    With letters and numbers listed one by one, Python's own ``re`` can read the
    pattern; it takes less than half the time of ``regex``.
    """
    import regex

    if r"\p" in re.sub(r"\[(?:\\p\{[LN]\}|[^\]\\]|\\[^p])*\]", "", pattern):
        return regex.compile(pattern).findall
    latin = "".join(regex.findall(f"[{LATIN}]", "".join(map(chr, range(0x2028)))))
    for kind in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(kind, "".join(regex.findall(kind, latin)))
    return re.compile(pattern).findall


def splitter(definition: dict) -> Callable[[str], list[str]] | None:
    """How a tokenizer file splits text of Latin script before merging; None if it does so in a way not known here."""
    normalizer, splits = definition.get("normalizer"), definition.get("pre_tokenizer") or {}
    if normalizer is None and splits.get("type") == "ByteLevel" and splits["use_regex"] and not splits["add_prefix_space"]:
        return latin_parts(PATTERN)
    steps = [{k: v for k, v in step.items() if k != "trim_offsets"} for step in splits.get("pretokenizers", [])]
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    if (normalizer == {"type": "Sequence", "normalizers": [{"type": "NFC"}, spaces, {"type": "Lowercase"}]} and len(steps) == 2
            and steps[0]["type"] == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and "Regex" in steps[0]["pattern"]
            and steps[1] == {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}):
        parts = latin_parts(steps[0]["pattern"]["Regex"])
        return lambda text: parts(text.lower())
    return None


class Remembered(dict):
    """Results by key, each found when it is first asked for.

    Beyond ``size`` keys, all become the older ones and replace those before
    them.  An older key that is asked for again is kept on, so frequent keys are
    never lost.
    """

    def __init__(self, find: Callable[[str], bytes], size: int):
        self.find, self.size = find, size
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes."""

    #: A space with white space on both sides belongs to a longer run, which some files encode as one token.
    RUN = re.compile(f"[{SPACE}] (?:[{SPACE}]|\\Z)")
    #: Words that are encoded by their parts.
    PLAIN = re.compile(f"[{LATIN}]*")

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        fields = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.special = [t["content"] for t in fields.get("added_tokens") or []]
        self.split, self.letters = splitter(fields), byte_letters()
        self.known = Remembered(self._word, WORDS)
        # Where spaces count, a part inside a word differs from the same letters after a space.
        self.parts = self.known if self.split and self.split(" a") == ["a"] else Remembered(self._part, WORDS // 4)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part(self, part: str) -> bytes:
        """Ids of a part that the file's pattern never splits."""
        own = [t.id for t in self.merge(part.encode().decode("latin-1").translate(self.letters))]
        return struct.pack(f"<{len(own)}I", *own)

    def _word(self, word: str) -> bytes:
        """Ids of a word with the space before it."""
        spaced = " " + word
        if not (self.split and self.PLAIN.fullmatch(word)):
            return self._encode([spaced])[0]
        parts = self.split(spaced)
        return self._part(parts[0]) if len(parts) == 1 and parts[0] in (word, spaced) else self._join(parts)

    def _join(self, parts: list[str]) -> bytes:
        return b"".join([self.known[p[1:]] if p[0] == " " else self.parts[p] for p in parts])

    def ids(self, text: str) -> bytes:
        if self.RUN.search(text) or any(s in text for s in self.special):
            return self._encode([text])[0]
        # A word keeps the space before it, as byte-level files join them.
        first, *words = text.split(" ")
        rest = b"".join(map(self.known.__getitem__, words))
        if self.split and self.PLAIN.fullmatch(first):
            return self._join(self.split(first)) + rest
        return self._encode([first])[0] + rest if first else rest


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it outlives a task, so its memory serves the next."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def forget_words() -> None:
    """Give back the memory of this worker's encoders.

    Spark lends its Python workers from job to job; one that needs much memory and
    no tokens calls this first.
    """
    if _ENCODERS:
        _ENCODERS.clear()
        gc.collect()  # an encoder and its memories refer to each other
        pa.default_memory_pool().release_unused()
