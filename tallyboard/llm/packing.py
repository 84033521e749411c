"""Pack documents into token sequences along a space-filling curve.

Every document becomes a hashed vector of its token counts, projected to a few
dimensions.  A Hilbert curve through that space gives one key per document;
sorted by it, documents of similar wording lie next to each other, and cutting
the sorted token stream every ``length`` tokens fills each sequence with
neighbours.  Only the last sequence of all needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.tables import Scratch, running_start, texts_of
from tallyboard.llm.vocabulary import encoder, read_file

BUCKETS, DIMENSIONS, BITS = 256, 4, 15


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of non-negative integer coordinates.

    Works from the coarsest bit down: the cell's half along each axis is noted,
    then the axes are mirrored or swapped so that the curve inside that half
    starts where the last one ended.  The noted bits, Gray-decoded, are the key.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        side = np.int64(1) << bit
        for axis in range(len(x)):
            upper = (x[axis] & side) != 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & (side - 1))
            x[0] ^= np.where(upper, side - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        side = np.int64(1) << bit
        flip ^= np.where((x[-1] & side) != 0, side - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _projection() -> np.ndarray:
    return np.random.default_rng(7).normal(size=(BUCKETS, DIMENSIONS))


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, length: int, scratch: Scratch) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    Returns ``doc_id``, ``doc_tokens`` (with the end id), ``start`` (the
    document's tokens before the piece), ``length``, ``sequence_id``,
    ``offset`` (the piece's place there) and ``ids``, the piece's ids as
    little-endian unsigned 32-bit bytes.  A null or empty text is its end id.
    Repeated rows are packed as often as they occur; ties on the curve follow
    ``doc_id``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, projection = encoder(definition.value).ids, _projection()
        for whole in batches:
            for at in range(0, whole.num_rows, 250):
                batch = whole.slice(at, 250)
                ids = [ids_of(t) + end for t in batch.column("text").to_pylist()]
                n = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                hashed = (np.frombuffer(b"".join(ids), dtype="<u4") * np.uint32(2654435761)) >> np.uint32(24)
                cell = np.repeat(np.arange(len(n)) * BUCKETS, n) + hashed
                vector = np.log1p(np.bincount(cell, minlength=len(n) * BUCKETS).reshape(len(n), BUCKETS))
                place = (vector / np.linalg.norm(vector, axis=1, keepdims=True)) @ projection
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc_id"), pa.array(n), *map(pa.array, place.T.copy()), pa.array(ids, pa.binary())],
                    ["row", "doc_id", "n", *axes, "ids"])

    axes = [f"x{i}" for i in range(DIMENSIONS)]
    rows = texts_of(docs).withColumn("row", F.monotonically_increasing_id())
    tokens = scratch.keep(
        rows.mapInArrow(encode, f"row long, doc_id long, n long, {', '.join(f'{a} double' for a in axes)}, ids binary"), "tokens")

    # The spread of all documents sets the grid, so its cells are used evenly.
    spread = tokens.agg(*[f(a) for a in axes for f in (F.avg, F.stddev_pop)]).first()
    middle, width = (np.array([v or 0.0 for v in spread[i::2]]) for i in (0, 1))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.stack([batch.column(a).to_numpy() for a in axes], axis=1)
            cells = ((place - middle) / (6 * width + 1e-12) + 0.5) * (1 << BITS)
            key = hilbert_key(np.clip(cells, 0, (1 << BITS) - 1))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("n"), pa.array(key)],
                                             ["row", "doc_id", "n", "key"])

    curve = tokens.select("row", "doc_id", "n", *axes).mapInArrow(keys, "row long, doc_id long, n long, key long")
    placed = running_start(curve, ["key", "doc_id", "row"], "n", scratch, "curve").select("row", "n", F.col("start").alias("at"))
    # Each sequence s that the document reaches gets the ids from `greatest` to `least`.
    first, last = f"greatest(at, s * {length})", f"least(at + n, (s + 1) * {length})"
    pieces = F.expr(f"""transform(sequence(at div {length}, (at + n - 1) div {length}), s -> struct(
        {first} - at AS start, {last} - {first} AS length, s AS sequence_id, {first} - s * {length} AS offset,
        substring(ids, int(4 * ({first} - at) + 1), int(4 * ({last} - {first}))) AS ids))""")
    return (tokens.select("row", "doc_id", "ids").join(placed, "row")
            .select("doc_id", F.col("n").alias("doc_tokens"), F.inline(pieces)))
