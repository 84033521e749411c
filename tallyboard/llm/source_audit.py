"""How the wording of each source departs from the other sources of its language.

Every partition folds its documents into stripes: for a term of a language, the
number of documents that hold it and its count in each source.  Stripes leave a
task when its table is full, are sorted by term and merged.  The merged stripes of
terms that enough documents hold then give the divergences directly.  All figures
are integers, so the result does not depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.llm.tables import Scratch

#: Counts that a task holds before it passes its stripes on.
HELD = 400_000
#: Probabilities are whole parts of this number.
PARTS = 1_000_000_000

#: Terms are runs of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))

STRIPE = "lang string, term string, docs long, sources array<string>, counts array<long>"


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_TERM_BYTES).split()


def _stripes(lang: str, docs: Counter, of_source: dict[str, Counter]) -> pa.RecordBatch:
    """The stripes of a language: for each term its documents, and the sources that hold it with their counts."""
    place = {term: i for i, term in enumerate(docs)}
    at = np.concatenate([np.zeros(0, np.int64), *[np.fromiter(map(place.__getitem__, c), np.int64, len(c)) for c in of_source.values()]])
    counts = np.concatenate([np.zeros(0, np.int64), *[np.fromiter(c.values(), np.int64, len(c)) for c in of_source.values()]])
    source = np.repeat(np.arange(len(of_source)), [len(c) for c in of_source.values()])
    order = np.argsort(at, kind="stable")
    ends = pa.array(np.cumsum(np.append(0, np.bincount(at, minlength=len(docs)))), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(docs), pa.string()), pa.array(list(docs), pa.binary()).cast(pa.string()), pa.array(list(docs.values()), pa.int64()),
         pa.ListArray.from_arrays(ends, pa.array(list(of_source), pa.string()).take(pa.array(source[order]))),
         pa.ListArray.from_arrays(ends, pa.array(counts[order]))],
        ["lang", "term", "docs", "sources", "counts"])


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole documents to stripes; the same term leaves a task again only after its table was full.

    The table has a row for each term and a column for each source, held as one
    hash table per column.
    """
    docs: dict[str, Counter] = defaultdict(Counter)
    counts: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))

    def spill() -> Iterator[pa.RecordBatch]:
        for lang in docs:
            stripes = _stripes(lang, docs[lang], counts[lang])
            for at in range(0, stripes.num_rows, 20_000):
                yield stripes.slice(at, 20_000)
        docs.clear()
        counts.clear()

    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500).to_pydict()
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                found = terms(text)
                counts[lang][source].update(found)
                docs[lang].update(set(found))
            if sum(len(c) for of_source in counts.values() for c in of_source.values()) > HELD:
                yield from spill()
    yield from spill()


def merge(batches: Iterator[pa.RecordBatch], min_docs: int = 0) -> Iterator[pa.RecordBatch]:
    """One stripe per term from rows sorted by language and term, for terms in at least ``min_docs`` documents.

    All rows of a batch are added up at once.  The last term of a batch may go on in
    the next one, so its stripe is put before that.
    """
    kept = _stripes("", Counter(), {})
    for batch in batches:
        if batch.num_rows:
            merged = _merged(pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0])
            kept = merged.slice(merged.num_rows - 1)
            done = merged.slice(0, merged.num_rows - 1)
            yield done.filter(pc.greater_equal(done.column("docs"), min_docs))
    yield kept.filter(pc.greater_equal(kept.column("docs"), min_docs))


def _merged(rows: pa.RecordBatch) -> pa.RecordBatch:
    lang, term = rows.column("lang"), rows.column("term")
    new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.append(True, new))
    stripe = np.repeat(np.cumsum(np.append(0, new)), rows.column("sources").value_lengths().to_numpy())
    sources = rows.column("sources").flatten().dictionary_encode()
    width = len(sources.dictionary)
    place = stripe * width + sources.indices.to_numpy()
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    counts = np.add.reduceat(rows.column("counts").flatten().to_numpy()[order], first)
    ends = pa.array(np.searchsorted(place[first], np.arange(len(starts) + 1) * width), pa.int32())
    return pa.RecordBatch.from_arrays(
        [lang.take(pa.array(starts)), term.take(pa.array(starts)), pa.array(np.add.reduceat(rows.column("docs").to_numpy(), starts)),
         pa.ListArray.from_arrays(ends, sources.dictionary.take(pa.array(place[first] % width))), pa.ListArray.from_arrays(ends, pa.array(counts))],
        ["lang", "term", "docs", "sources", "counts"])


def probability(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(PARTS * count / total) without leaving 64 bits, for counts up to 9 * 10^15."""
    out, rest = np.zeros(np.broadcast(count, total).shape, np.int64), count
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def divergences(docs: DataFrame, scratch: Scratch, min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` compares a source with each other one of its language over all
    kept terms; part ``term`` lists the ``top`` terms that the source uses more than
    its language does.  Kept are terms in at least ``min_docs`` documents of the
    language.  A null text, language or source is an empty one; an empty table gives
    no rows.  Each repeated row counts as a document.  The result has a row for
    every pair of sources of a language, so the list of sources, which goes to every
    task, is small beside it.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = named.mapInArrow(fold, STRIPE)
    kept = scratch.keep(
        stripes.repartition("lang", "term").sortWithinPartitions("lang", "term")
        .mapInArrow(lambda batches: merge(batches, min_docs), STRIPE), "stripes")

    groups = scratch.keep(named.select("lang", "source").distinct(), "groups")
    uses = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s")).groupBy("lang", F.col("s.sources").alias("source")).agg(
        F.sum("s.counts").alias("uses"))
    vocabulary = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for r in groups.join(uses, ["lang", "source"], "left").sort("lang", "source").collect():
        totals[r["lang"]][r["source"]] = r["uses"] or 0
    totals = dict(totals)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pydict()
            of_lang = defaultdict(list)
            for i, lang in enumerate(rows["lang"]):
                of_lang[lang].append(i)
            out: list[tuple] = []
            for lang, places in of_lang.items():
                own = totals[lang]
                names, column = list(own), {s: i for i, s in enumerate(own)}
                uses = np.array(list(own.values()), np.int64)
                step = max(1, 2_000_000 // len(names))  # terms whose counts are looked at together
                for at in range(0, len(places), step):
                    part = places[at:at + step]
                    count = np.zeros((len(part), len(names)), np.int64)
                    for k, i in enumerate(part):
                        count[k, [column[s] for s in rows["sources"][i]]] = rows["counts"][i]
                    p = probability(count + 2, uses + 2 * vocabulary[lang])
                    q = probability(count.sum(axis=1) + 2, uses.sum() + 2 * vocabulary[lang])
                    between = np.stack([divergence(p, p[:, [j]]).sum(axis=0) for j in range(len(names))])
                    sums[lang] = sums[lang] + between if lang in sums else between
                    value = np.where((count > 0) & (p > q[:, None]), divergence(p, q[:, None]), -1)
                    # Ties with the last place stay in, so the final ranking is exact.
                    least = np.partition(value, max(len(part) - top, 0), axis=0)[max(len(part) - top, 0)]
                    for k, j in np.argwhere((value >= np.maximum(least, 0))).tolist():
                        out.append((lang, names[j], "term", rows["term"][part[k]], int(value[k, j])))
            yield _rows(out)
        for lang, between in sums.items():
            names = list(totals[lang])
            for j, name in enumerate(names):
                yield _rows([(lang, name, "pair", other, int(v)) for other, v in zip(names, between[j], strict=True)])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int64()], strict=True)],
                                          ["lang", "source", "part", "item", "value"])

    key = ["lang", "source", "part", "item"]
    partial = scratch.keep(kept.mapInArrow(compare, "lang string, source string, part string, item string, value long"), "partial")
    others = groups.select("lang", F.col("source").alias("item"))
    # Every pair of sources has a row, also where the language keeps no term.
    pairs = (
        groups.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
        .union(partial.where("part = 'pair' and source <> item")).groupBy(*key).agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    best = partial.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).union(best)
