"""Find documents with equal texts by radix partitioning from the most significant byte.

A text is read as its length followed by its bytes.  Each round splits every
group of still equal documents by the next block of bytes; groups of one leave,
and so do groups whose texts have ended, which then are equal throughout.  No
digest decides equality.  Blocks grow from round to round, so a text of any
length needs few rounds, and only documents that share all bytes so far are
read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.tables import Scratch, give_ids, texts_of

#: Bytes compared in the first round, and how much more each later round compares.
FIRST_BLOCK, GROWTH = 32, 16


def find_copies(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Of equal texts the row with the largest ``doc_id`` is kept; of repeated rows
    with that ``doc_id``, one.  A null text equals an empty one.  Rows of one
    group are only counted and compared by aggregates, never gathered, and the
    joins that hand the counts back have both sides free to be split, so a text
    that fills a third of the table stays spread over many tasks.
    """
    text = F.col("text").cast("binary")
    rows = texts_of(docs).select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length("text").cast("long").alias("group"),
                                 F.octet_length("text").alias("length"), text.alias("text"))
    keys = ["group", "block"]
    rows = rows.withColumn("block", F.substring("text", 1, FIRST_BLOCK))
    shared = scratch.keep(rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
                          .withColumn("part", F.monotonically_increasing_id()), "shared")
    # Shared keys grow with the documents, so they are never broadcast.
    live = scratch.keep(
        rows.join(shared.hint("merge"), keys, "left")
        .select("doc_id", F.monotonically_increasing_id().alias("row"), "text_sha256", F.col("part").alias("group"), "length",
                F.when(F.col("n").isNotNull(), F.col("text")).alias("text")), "round0")
    alone = live.where("text is null")
    found = [alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                          F.lit(True).alias("kept"), "text_sha256")]
    live = live.where("text is not null")
    at, width, step = FIRST_BLOCK, FIRST_BLOCK * GROWTH, 0
    while not live.isEmpty():
        step += 1
        rows = live.withColumn("block", F.expr(f"substring(text, {at + 1}, {width})"))
        counts = scratch.keep(
            rows.groupBy(*keys).agg(F.count("*").alias("n"), F.max(F.struct("doc_id", "row")).alias("last")), f"counts{step}")
        at, width = at + width, width * GROWTH
        ended = (F.col("n") == 1) | (F.col("length") <= at)
        split = scratch.keep(
            rows.join(counts, keys)
            .select("doc_id", "row", "text_sha256", F.col("last.row").alias("group"), "length", F.col("last.doc_id").alias("keep_id"),
                    "n", F.when(~ended, F.col("text")).alias("text")), f"round{step}")
        found.append(split.where("text is null").select(
            "doc_id", "keep_id", F.col("n").alias("group_size"), (F.col("row") == F.col("group")).alias("kept"), "text_sha256"))
        live = split.where("text is not null").drop("keep_id", "n")
        scratch.drop(f"counts{step}")
    return reduce(DataFrame.unionByName, found)


def keep_one(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns.

    A row without a ``doc_id`` is a document of its own; it stays if no equal text
    has a ``doc_id``, and of several such rows one stays.
    """
    texts, nameless = give_ids(docs, scratch, last=False)
    kept = find_copies(texts, scratch).where("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return named.union(nameless.join(kept, F.col("id") == F.col("doc_id"), "left_semi").select("doc.*"))
