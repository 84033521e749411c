"""Find near copies by b-bit MinHash signatures, and confirm them on whole sets.

1. Every document gets the minima of ``BANDS * ROWS`` permutations of its shingle
   hashes.  Whole minima make the band keys; of each minimum only two bits are
   kept, packed into a signature of 128 bytes.
2. Documents that share a band key fall into one block.
3. Inside a block, counting equal bits estimates each similarity, corrected for
   bits that agree by chance.  Whole shingle sets are compared only where the
   estimate comes near the threshold, and only between documents that are not
   connected yet.

A large block is cut into parts.  A few of its documents visit every part, which
connects the bulk of a group of copies at a cost in proportion to its size; only
documents that this leaves outside the block's largest group visit all parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.near_copies import WordHashes, components
from tallyboard.llm.tables import Scratch, texts_of
from tallyboard.llm.vocabulary import forget_words

#: Two documents with a similarity of 0.8 share no band with a chance of 8 in a million.
BANDS, ROWS = 64, 8
#: Estimates below this are not compared; their standard error is 0.02 at a similarity of 0.8.
ESTIMATE = 0.68
#: Shingles of the documents that meet in one task.
PART = 1_500_000
#: Documents of a large block that visit each of its parts.
VISITORS = 50

_ODD = np.random.default_rng(3).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = np.random.default_rng(4).integers(0, 1 << 63, (2, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words; a shorter text is one run, one without words has none."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    run = min(width, len(w))
    total = np.full(len(w) - run + 1, run, np.uint64)
    for k in range(run):
        total = (total ^ (total >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + w[k:len(w) - run + 1 + k]
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.unique(total ^ (total >> np.uint64(32)))


def minima(own: np.ndarray) -> np.ndarray:
    """The least value of a set under each permutation of 32-bit numbers."""
    low = (own >> np.uint64(16)).astype(np.uint32)
    least = np.full(len(_ODD), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2000):
        scrambled = low[at:at + 2000] * _ODD[:, None]
        np.minimum(least, scrambled.min(axis=1), out=least)
    return least


def signature(least: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys, and two bits of each minimum in two planes."""
    bands = np.sum((least.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * _MIX[0], axis=1) + np.arange(BANDS, dtype=np.uint64) * _MIX[1, 0]
    bands = (bands ^ (bands >> np.uint64(31))) * _MIX[1, 1]
    # The lowest bits of an odd multiple are those of the hash itself, so minima are scrambled before bits are taken.
    spread = (least ^ (least >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return bands.view(np.int64), b"".join(np.packbits((spread >> np.uint32(b)) & np.uint32(1)).tobytes() for b in (30, 31))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n`` (size of its shingle set), ``key`` and ``check`` (equal for equal sets), ``bands`` and ``bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        hashes = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                n, sums, bands, bits = [], [], [np.zeros(0, np.int64)], []
                for text in batch.column("text").to_pylist():
                    own = shingles(text, width, hashes)
                    n.append(len(own))
                    sums.append([int(s.view(np.int64)) for s in (np.sum(own * _MIX[0, 2] ^ (own >> np.uint64(31))), np.sum((own ^ (own >> np.uint64(17))) * _MIX[1, 2]))])
                    keys, packed = signature(minima(own)) if len(own) else (bands[0], b"")
                    bands.append(keys)
                    bits.append(packed)
                ends = pa.array(np.cumsum([0, *map(len, bands[1:])]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n, pa.int64()), *(pa.array([s[i] for s in sums], pa.int64()) for i in (0, 1)),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(bands))), pa.array(bits, pa.binary())],
                    ["doc_id", "n", "key", "check", "bands", "bits"])

    return texts_of(docs).mapInArrow(run, "doc_id long, n long, key long, check long, bands array<long>, bits binary")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the sorted hashes of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        hashes = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [shingles(t, width, hashes).view(np.int64) for t in batch.column("text").to_pylist()]
                ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets)))], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def estimates(planes: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Similarities by equal bits: two bits of different minima agree in a quarter of all cases."""
    differ = np.bitwise_count((planes[others, 0] ^ planes[one, 0]) | (planes[others, 1] ^ planes[one, 1])).sum(axis=1)
    return 1 - differ / (BANDS * ROWS) / 0.75


def connect(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join the groups ``label`` of one part, found from the documents that are ``asking``.

    Of all links between two groups one is returned, as one is enough to join them.
    """
    ids, asking = rows["doc_id"].to_numpy(), np.flatnonzero(rows["asking"].to_numpy())
    sets = [np.asarray(s, np.int64) for s in rows["shingles"]]
    n = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *n])
    planes = np.frombuffer(b"".join(rows["bits"]), "<u8").reshape(len(ids), 2, -1)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held = np.zeros(len(codes) + 1, bool)
    group = np.unique(rows["label"].to_numpy(), return_inverse=True)[1]
    links = []
    for one in asking.tolist():
        others = np.flatnonzero((group != group[one]) & (100 * np.minimum(n, n[one]) >= percent * np.maximum(n, n[one])))
        others = others[estimates(planes, one, others) >= ESTIMATE]
        own = codes[starts[one]:starts[one + 1]]
        held[own] = True
        for at in range(0, len(others), 1000):
            some = others[at:at + 1000]
            hits = held[np.concatenate([codes[starts[o]:starts[o + 1]] for o in some.tolist()])]
            common = np.add.reduceat(hits, np.cumsum([0, *n[some][:-1]]), dtype=np.int64)
            linked = some[100 * common >= percent * (n[some] + n[one] - common)]
            joined, first = np.unique(group[linked], return_index=True)
            links += [(ids[one], ids[o]) for o in linked[first[joined != group[one]]]]
            group[np.isin(group, joined)] = group[one]
        held[own] = False
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_copies(docs: DataFrame, scratch: Scratch, width: int = 4, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the least
    ``doc_id`` reachable over links, and that document is kept.  Bands and estimates
    are made for thresholds of 80 or more.  A null or empty text has no shingles and
    stays alone.  Repeated rows get equal results, an empty table gives none.
    Documents with equal sets stand behind the least of them throughout.
    """
    same = ["n", "key", "check"]
    every = scratch.keep(signatures(docs, width), "documents")
    classes = scratch.keep(every.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "classes")
    leaders = every.join(classes.select("first"), F.col("doc_id") == F.col("first"), "left_semi")
    keys = leaders.select("doc_id", F.explode("bands").alias("band"))
    heads = scratch.keep(keys.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last").drop("last"), "heads")
    pairs = keys.join(heads, "band").where("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()
    blocks = components(pairs, scratch, "blocks")

    member = blocks.select(F.col("component").alias("block"), F.col("node").alias("doc_id")).union(blocks.select("component", "component")).distinct()
    member = scratch.keep(member.join(every.select("doc_id", "n", "bits").dropDuplicates(["doc_id"]), "doc_id"), "members")
    sizes = member.groupBy("block").agg(F.ceil(F.sum("n") / PART).cast("int").alias("parts"), F.count("*").alias("docs"))
    # Members grow with the documents, so they are never broadcast to find their texts.
    own_sets = shingle_sets(texts_of(docs).join(member.select("doc_id").hint("merge"), "doc_id", "left_semi"), width).dropDuplicates(["doc_id"])
    placed = scratch.keep(
        member.join(sizes, "block").join(own_sets, "doc_id")
        .select("block", "parts", "doc_id", "bits", "shingles", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"),
                ((F.col("parts") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), "docs") < VISITORS)).alias("visits")), "placed")

    def meet(rows: DataFrame) -> DataFrame:
        """Links inside all parts; documents that ``visits`` are asking in every part of their block."""
        places = F.expr("CASE WHEN visits THEN sequence(0, parts - 1) ELSE array(part) END")
        spread = rows.withColumn("part", F.explode(places)).select("block", "part", "doc_id", "bits", "shingles", "label", "asking")
        return spread.groupBy("block", "part").applyInPandas(lambda p: connect(p, percent), "a long, b long")

    links = scratch.keep(meet(placed.withColumn("label", F.col("doc_id")).withColumn("asking", F.lit(True))), "links")
    joined = components(links, scratch, "joined")
    large = placed.where("parts > 1").join(joined, F.col("doc_id") == F.col("node"), "left").withColumn("label", F.coalesce("component", "doc_id"))
    if not large.isEmpty():
        main = large.groupBy("block", "label").count().groupBy("block").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
        outside = large.join(main, "block").withColumn("visits", F.col("label") != F.col("main")).withColumn("asking", F.col("visits"))
        more = scratch.keep(meet(outside), "more")
        joined = components(links.union(more), scratch, "all")

    group = scratch.keep(
        classes.join(joined, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component_id")), "groups")
    return every.join(group, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
