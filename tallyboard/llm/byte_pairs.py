"""Byte-level BPE encoding and decoding from a file of ranks.

A word's merges are found with a segment tree over its byte positions.  Each
leaf holds the rank of the pair that starts there; the root names the lowest
rank, the leftmost of equal ones.  A merge changes the pairs of two live
neighbours and closes one position, so it costs three logarithmic updates, and
a run of a million letters is encoded in O(n log n).
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.tables import texts_of
from tallyboard.llm.vocabulary import PATTERN, REMEMBERED, WordEncoder, read_file

NONE = 1 << 40


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merge the adjacent pair of lowest rank, leftmost first, until none is left."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    size = 1 << (n - 1).bit_length()
    follow = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    # A node holds rank * size + position, so the minimum is the leftmost of the lowest rank.
    tree = [NONE * size] * (2 * size)
    for i in range(n - 1):
        tree[size + i] = ranks.get(word[i:i + 2], NONE) * size + i
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a <= b else b

    def update(position: int, rank: int) -> None:
        node = size + position
        tree[node] = rank * size + position
        while node > 1:
            a, b = tree[node], tree[node ^ 1]
            node >>= 1
            least = a if a <= b else b
            if tree[node] == least:
                return
            tree[node] = least

    while tree[1] < NONE * size:
        left = tree[1] % size
        gone = follow[left]
        end = follow[left] = follow[gone]
        if end < n:
            before[end] = left
        update(gone, NONE)
        update(left, ranks.get(word[left:follow[end]], NONE) if end < n else NONE)
        if left:
            update(before[left], ranks.get(word[before[left]:end], NONE))
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i:follow[i]]])
        i = follow[i]
    return out


class Codec:
    """Encoder and decoder for one rank file."""

    def __init__(self, lines: str):
        import regex

        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.merged: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        """Ids of a text, match by match of the pattern; ``word`` and ``word,`` share the merges of ``word``."""
        found, merged = [], self.merged
        for word in self.split(text):
            ids = merged.get(word)
            if ids is None:
                if len(merged) > REMEMBERED:
                    merged.clear()
                own = merge(word.encode(), self.ranks)
                ids = merged[word] = struct.pack(f"<{len(own)}i", *own)
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit bytes."""
        if WordEncoder.RUN.search(text):
            return self._encode(text)
        # The pattern never joins what lies on both sides of a single space, so words between spaces are looked up.
        first, *words = text.split(" ")
        known = self.known
        try:
            rest = b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self._encode(" " + word)
            rest = b"".join(map(known.__getitem__, words))
        return self._encode(first) + rest

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_CODECS: dict[int, Codec] = {}


def codec(lines: str) -> Codec:
    """The worker's codec for a rank file, kept between tasks."""
    key = hash(lines)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = Codec(lines)
    return _CODECS[key]


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for, of every row.

    A null or empty text has no ids.  Special strings are ordinary text.
    """
    lines = docs.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(lines.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 250):
                batch = whole.slice(at, 250)
                ids = [np.frombuffer(own.encode(t), dtype="<i4") for t in batch.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                decoded = pa.array([own.decode(x.tolist()) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded], ["doc_id", "ids", "decoded"])

    return texts_of(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def with_digests(rows: DataFrame) -> DataFrame:
    """Replace the lists and bytes by their number and SHA-256 digests (ids in decimal, joined by one space)."""
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
