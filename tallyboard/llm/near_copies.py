"""Link documents that share most of their five-word shingles, exactly.

Two documents link when their shingle sets have a Jaccard similarity of at
least three quarters, so either lacks at most a quarter of the other's shingles.

1. A document of which more than a quarter of the shingles occur nowhere else
   links to nothing.  One aggregate over the lower part of the hash range finds
   these documents, most of a corpus, without comparing any two.  A second one
   repeats the test among the rest with their whole sets.
2. In any common order of shingles, a document must share an eighth of its
   shingles with every partner within its first three eighths.  Shingles that many
   documents hold come last.  Two documents are connected if they share enough of
   the rare ones there, or any frequent one.  A phrase that two documents have in
   common by chance does not connect them, so blocks stay small in a large corpus.
3. Inside a block, each document is a T-occurrence query against inverted lists
   (DivideSkip): the short lists are merged, and only documents that occur there
   often enough are probed for in the long lists.  Where these are many, as in a
   large group of near copies, merging the long lists too costs less.
4. Every link is found and counted for both its documents, but none is written
   out: a group's links grow with the square of its size.  What they connect is
   joined into components.

Documents with equal sets stand behind one of them throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.tables import Scratch, give_ids, texts_of
from tallyboard.llm.vocabulary import forget_words

WORDS = 5
#: Share of the hash range that the first step looks at; it can rule out documents while above a quarter.
LOWER = 0.375
#: Documents of a block that meet in one task; larger blocks are searched part against part.
PART = 4000
#: Most documents that share a rare shingle; these are compared pair by pair.
RARE = 8
#: Most shingles that can be called frequent; their list goes to every task.
FREQUENT = 1_000_000
#: Entries of long lists that are counted in the time of probing for one document.
PROBE = 4000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class WordHashes(dict):
    """Hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle, one without words has none."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(len(w) - WORDS + 1, 1)
    total = np.full(n, len(w) if len(w) < WORDS else 0, np.uint64)
    for k in range(min(WORDS, len(w))):
        total += (w[k:k + n] ^ (w[k:k + n] >> np.uint64(29))) * _FACTORS[k]
    total = (total ^ (total >> np.uint64(32))) * _FACTORS[0]
    return np.unique((total ^ (total >> np.uint64(29))).view(np.int64))


def shingle_sets(docs: DataFrame, share: float = 1.0) -> DataFrame:
    """``doc_id``, ``n`` (size of the set), ``key`` and ``check`` (equal for equal sets) and the set's lower ``share``."""
    top = int(-(1 << 63) + share * (1 << 64)) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        hashes = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [shingles(t, hashes) for t in batch.column("text").to_pylist()]
                n = np.array([len(s) for s in sets], np.int64)
                # Sums of mixed hashes do not depend on anything but the set.
                key = [int(np.sum(s * np.int64(0x2545F4914F6CDD1D) ^ (s >> 31))) for s in sets]
                check = [int(np.sum((s ^ (s >> 17)) * np.int64(0x369DEA0F31A53F85))) for s in sets]
                low = [s[:np.searchsorted(s, top, side="right")] if share else s[:0] for s in sets]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, low)]), pa.int32()), pa.array(np.concatenate(low)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(key, pa.int64()), pa.array(check, pa.int64()), lists],
                                                 ["doc_id", "n", "key", "check", "low"])

    return texts_of(docs).mapInArrow(run, "doc_id long, n long, key long, check long, low array<long>")


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for every node of ``links`` (``a``, ``b``).

    Every round hangs a node's smaller neighbours under the least of them and
    lets all edges skip a generation, so long chains shrink by halves.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen, turn = scratch.keep(edges, f"{name}0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, turn = state, turn + 1
        least = scratch.keep(edges.groupBy("a").agg(F.min("b").alias("up")), f"{name}{turn}up")
        hung = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("up").alias("b")), F.struct(F.col("b").alias("a"), F.col("up").alias("b")))).alias("e")).select("e.*")
        above = least.select(F.col("a").alias("b"), "up")
        edges = scratch.keep(hung.where("a <> b").join(above, "b", "left").select("a", F.coalesce("up", "b").alias("b")).distinct(), f"{name}{turn}")


def narrow(sets: DataFrame, scratch: Scratch) -> tuple[DataFrame, np.ndarray]:
    """The sets that can still have partners among ``sets``, and the frequent shingles.

    A set leaves if over a quarter of its shingles are in no other set.  Frequent
    are shingles in over ``RARE`` sets, or the most frequent ``FREQUENT`` of them.
    """
    counts = sets.select("doc_id", F.explode("low").alias("hash")).groupBy("hash").agg(F.count("*").alias("sets"), F.min("doc_id").alias("owner"))
    seen = scratch.keep(counts.where((F.col("sets") == 1) | (F.col("sets") > RARE))
                        .select("sets", F.when(F.col("sets") == 1, F.col("owner")).alias("doc_id"), F.when(F.col("sets") > 1, F.col("hash")).alias("hash")), "seen")
    single = seen.where("sets = 1").groupBy("doc_id").agg(F.count("*").alias("single"))
    left = sets.join(single, "doc_id", "left").where("4 * coalesce(single, 0) <= n").select(*sets.columns)
    often, listed = RARE, 0
    for row in seen.where("sets > 1").groupBy("sets").count().orderBy(F.desc("sets")).toLocalIterator():
        listed += row["count"]
        if listed > FREQUENT:
            often = row["sets"]
            break
    return left, np.sort(seen.where(F.col("sets") > often).select("hash").toArrow().column("hash").to_numpy())


def first_shingles(sets: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``doc_id``, ``hash`` and ``need``: the first three eighths of each set, by ascending hash with the frequent ones last.

    Two linked documents have at least the lesser ``need`` of these in common: either
    lacks at most a quarter of the other's, so ``need`` more must hold as many shared ones.
    """
    shipped = sets.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            firsts, needs = [], []
            for own in batch.column("low"):
                own = own.values.to_numpy()
                often = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own if len(known) else np.zeros(len(own), bool)
                needs.append(len(own) // 8 + 1)
                firsts.append(np.concatenate([own[~often], own[often]])[:len(own) // 4 + needs[-1]])
            sizes = [len(x) for x in firsts]
            columns = [np.repeat(batch.column("doc_id").to_numpy(), sizes), np.concatenate(firsts), np.repeat(np.array(needs, np.int32), sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "hash", "need"])

    return sets.select("doc_id", "low").mapInArrow(run, "doc_id long, hash long, need int")


def connections(firsts: DataFrame, scratch: Scratch) -> DataFrame:
    """``a`` and ``b``: documents that may link, directly or by way of others, as their first shingles tell."""
    heads = scratch.keep(firsts.groupBy("hash").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1"), "heads")
    shared = firsts.join(heads, "hash")
    over_frequent = shared.where(F.col("n") > RARE).select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    pairs = (shared.where(F.col("n") <= RARE).groupBy("hash").agg(F.collect_list(F.struct("doc_id", "need")).alias("docs"))
             .select("docs", F.explode("docs").alias("x")).select("x", F.explode("docs").alias("y")).where("x.doc_id > y.doc_id")
             .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).agg(F.count("*").alias("n"), F.min(F.least("x.need", "y.need")).alias("need")))
    return over_frequent.union(pairs.where("n >= need").select("a", "b"))


class Index:
    """Inverted lists over the shingle sets of some documents."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.hashes, self.starts = np.unique(hashes[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(hashes))

    def _count(self, lists: np.ndarray) -> np.ndarray:
        """How many of ``lists`` hold each document."""
        owners = [self.owners[i:j] for i, j in zip(self.starts[lists].tolist(), self.ends[lists].tolist(), strict=True)]
        return np.bincount(np.concatenate(owners), minlength=len(self.sets))

    def search(self, query: np.ndarray) -> np.ndarray:
        """Documents whose similarity to ``query`` is at least three quarters."""
        need = math.ceil(0.75 * len(query))
        at = np.minimum(np.searchsorted(self.hashes, query), len(self.hashes) - 1)
        at = at[self.hashes[at] == query]
        if len(at) < need:
            return np.zeros(0, np.int64)
        length = self.ends[at] - self.starts[at]
        at = at[np.argsort(length, kind="stable")]
        aside = need - 1  # a partner missing from all shorter lists cannot reach the overlap
        short, long = at[:len(at) - aside], at[len(at) - aside:]
        common = self._count(short)
        docs = np.flatnonzero(common)
        # Similar sets share three sevenths of their joint size; the long lists add at most one each.
        docs = docs[7 * (common[docs] + aside) >= 3 * (self.sizes[docs] + len(query))]
        if not aside or not len(docs):
            pass
        elif PROBE * len(docs) > np.sum(self.ends[long] - self.starts[long]):
            common += self._count(long)
        else:
            for doc in docs.tolist():
                own = self.sets[doc]  # probing a document's set for a hash is probing the hash's list for the document
                place = np.minimum(np.searchsorted(own, self.hashes[long]), len(own) - 1)
                common[doc] += np.count_nonzero(own[place] == self.hashes[long])
        return docs[7 * common[docs] >= 3 * (self.sizes[docs] + len(query))]


def links_within(rows: pd.DataFrame) -> pd.DataFrame:
    """All links inside one part of a block, or from one part to another, summed up per document.

    ``n`` is the number of rows that the document links to, and ``b`` a document
    that it is connected to, the same one for all that the links connect.
    """
    rows = rows.sort_values("own", kind="stable")
    ids, size = rows["doc_id"].to_numpy(), rows["size"].to_numpy()
    sets = [np.asarray(s, dtype=np.int64) for s in rows["low"]]
    # Two parts: the first one's documents are looked up among the second's.
    border = int(np.count_nonzero(rows["own"] == rows["i"]))
    within = bool(rows["i"].iloc[0] == rows["j"].iloc[0])
    group, n = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    if within or 0 < border < len(ids):
        start = 0 if within else border
        index = Index(sets[start:])
        for i in range(border):
            found = index.search(sets[i]) + start
            found = found[found != i]
            n[i] += size[found].sum()
            if not within:
                n[found] += size[i]
            if np.any(group[found] != group[i]):
                group[np.isin(group, group[found])] = group[i]
    return pd.DataFrame({"a": ids, "b": ids[group], "n": n})


def near_copies(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row.

    ``component_id`` is the least ``doc_id`` reachable over links, ``n_links`` the
    number of other rows that this one links to, rows with equal sets included.  A null or empty text has no shingles and stays alone.  Repeated rows get
    equal results.  Sets are compared by 64-bit hashes of their shingles.
    """
    every = scratch.keep(shingle_sets(docs, 0).drop("low"), "documents")
    same = ["n", "key", "check"]
    classes = scratch.keep(every.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("size")), "classes")
    # Shingles that one class alone has; the rest of the class's shingles may have partners.
    # Most occur once, so summing them up before the shuffle would only fill memory and spill.
    lower = shingle_sets(docs, LOWER).select("key", F.explode("low").alias("hash")).repartition("hash")
    single = (lower.groupBy("hash").agg(F.min("key").alias("key"), F.max("key").alias("other")).where("key = other")
              .groupBy("key").agg(F.count("*").alias("single")))
    open_ = scratch.keep(classes.join(single, "key", "left").where("4 * coalesce(single, 0) <= n").select("first", "size"), "open")
    sets = scratch.keep(
        shingle_sets(texts_of(docs).join(open_, F.col("doc_id") == F.col("first"), "left_semi")).select("doc_id", "n", "low").dropDuplicates(["doc_id"]), "sets")

    firsts = scratch.keep(first_shingles(*narrow(sets, scratch)), "firsts")
    blocks = components(connections(firsts, scratch), scratch, "blocks")
    scratch.drop("seen", "firsts", "heads")

    # A large block is cut into parts; every two parts meet in one task.
    member = blocks.select("component", F.col("node").alias("doc_id")).union(blocks.select("component", "component")).distinct()
    parts = member.groupBy("component").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    member = member.join(parts, "component").join(open_.select(F.col("first").alias("doc_id"), "size").dropDuplicates(["doc_id"]), "doc_id")
    placed = (sets.join(member, "doc_id").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "size", "doc_id", "low"))
    links = scratch.keep(placed.groupBy("component", "i", "j").applyInPandas(links_within, "a long, b long, n long"), "found")
    scratch.drop("sets")
    joined = components(links.select("a", "b"), scratch, "links")
    linked = links.where("n > 0").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("linked"))

    group = (classes.join(joined, F.col("first") == F.col("node"), "left").join(linked, "first", "left")
             .select(*same, F.coalesce("component", "first").alias("component_id"), F.expr("size - 1 + coalesce(linked, 0)").alias("n_links")))
    group = scratch.keep(group, "groups")
    return every.join(group, same, "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
                                                F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``docs`` without near copies of a document with a smaller ``doc_id``, with all their columns.

    A row without a ``doc_id`` is a document of its own, which comes after all that have one.
    """
    texts, nameless = give_ids(docs, scratch, last=True)
    kept = near_copies(texts, scratch).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
    return named.union(nameless.join(kept, F.col("id") == F.col("doc_id"), "left_semi").select("doc.*"))
