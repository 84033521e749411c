"""Threshold-scaled fingerprints of texts.

A fingerprint holds every hash of a text's five-word shingles that lies below a
fixed fraction of the hash range, and always the least one, so that short texts
have one too.  It grows with the text, which keeps estimates of containment
exact in proportion even between very unequal texts, and the fingerprint of a
union is the union of the fingerprints.

All of it is column expressions: nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.llm.tables import Scratch, texts_of

#: Words per shingle, and one over the share of hashes that is kept.
WORDS, SCALE = 5, 4


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, even where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _kept(hashes: Column) -> Column:
    below = F.filter(hashes, lambda h: h < (1 << 32) // SCALE)
    return F.array_sort(F.array_union(below, F.array(F.array_min(hashes))))


def sketch(text: Column) -> Column:
    """Kept hashes in ascending order, as whole numbers below 2**32.

    A text of fewer words than a shingle is one shingle; the empty text is too.
    """

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (WORDS - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(words, i, WORDS)), 32))

    words = F.split(F.translate(F.lower(text), "\n\t\r", "   "), " ")
    return _once(_once(words, hashes), _kept)


def as_text(sketch_: Column) -> Column:
    """Eight hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch_, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, of those in either."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too, whatever its length."""
    return F.size(F.array_intersect(part, whole)) / F.size(part)


def merge(a: Column, b: Column) -> Column:
    """Sketch of two texts together."""
    return _once(F.array_union(a, b), _kept)


def next_documents(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``next_id``, the next lower ``doc_id``; the highest follows the lowest.

    Neighbours are found inside range-sorted parts; the driver only sees the ends of each part.
    """
    ids = docs.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("n_chars"))
    parts = scratch.keep(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "order")
    tops = parts.groupBy("part").agg(F.max("doc_id").alias("top")).orderBy("part").collect()
    below = [(row["part"], tops[i - 1]["top"]) for i, row in enumerate(tops)]
    ends = docs.sparkSession.createDataFrame(below, "part int, below long")
    inside = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (parts.withColumn("inside", inside).join(F.broadcast(ends), "part")
            .select("doc_id", "n_chars", F.coalesce("inside", "below").alias("next_id")))


def fingerprint_edits(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Fingerprints of every text, of an edited form, and how alike they are.

    In the edited form the last third of the text gives way to the beginning of
    the next document in descending order of ``doc_id``.  A null text is empty.
    Rows without ``doc_id`` have no place in that order and are left out; of
    repeated ones, one serves as the next document.
    """
    docs = texts_of(docs).where("doc_id is not null")
    order = next_documents(docs, scratch)
    third = F.floor(F.col("n_chars") / 3).cast("int")
    # Both joins take the texts by doc_id, so they are shuffled once.
    ahead = (order.alias("o").join(docs.alias("d"), F.col("o.next_id") == F.col("d.doc_id"))
             .select(F.col("o.doc_id").alias("doc_id"), F.substring("d.text", F.lit(1), third).alias("head"), sketch(F.col("d.text")).alias("next"))
             .groupBy("doc_id").agg(F.min(F.struct("head", "next")).alias("ahead")))
    n = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.floor(n / 3).cast("int")), F.col("ahead.head"))
    both = (docs.join(ahead, "doc_id").withColumn("edited", edited)
            .select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("changed"), F.col("ahead.next").alias("next")))
    own, changed, next_ = F.col("own"), F.col("changed"), F.col("next")
    return both.select("doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(changed).alias("edited_fingerprint"),
                       resemblance(own, changed).alias("near_edited"), resemblance(own, next_).alias("near_next"),
                       containment(own, next_).alias("contained_in_next"))
