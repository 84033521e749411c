"""Clients that are spelled differently, brought together.

Names are never compared in pairs.  Two names that differ by one character
become equal once that character is left out, so such names meet through joins
and groupings on what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.sources.storage import job_dir

# Words that company names carry in full or shortened.
SHORT_WORDS = {"private": "pvt", "limited": "ltd"}


def name_form(c: Column) -> Column:
    """Letters, combining marks and digits of a name, with company words shortened."""
    form = F.regexp_replace(c, r"[^\p{L}\p{M}\p{Nd}]", "")
    for word, short in SHORT_WORDS.items():
        form = F.replace(form, F.lit(word), F.lit(short))
    return form


def one_character_apart(forms: DataFrame, min_length: int = 8) -> DataFrame:
    """Links ``a``, ``b`` between the ``id`` of forms that one added, missing or other character tells apart.

    Digits must agree: ``site 12`` and ``site 13`` are two clients.  Forms that
    are equal but for the character at one place are all linked to the first of
    them, which joins them just as links between all pairs would.  What remains
    of a form travels as a digest, so a very long name makes no long rows.
    """
    long = forms.where(F.char_length("form") >= min_length)
    left_out = (
        long.select("id", "form", F.explode(F.sequence(F.lit(1), F.char_length("form"))).alias("at"))
        .where(~F.expr("substring(form, at, 1)").rlike(r"\p{Nd}"))
        .select("id", "at", F.md5(F.expr("concat(left(form, at - 1), substring(form, at + 1))")).alias("rest"))
    )
    replaced = left_out.groupBy("at", "rest").agg(F.min("id").alias("b"), F.collect_set("id").alias("ids")).where(
        F.size("ids") > 1).select(F.explode("ids").alias("a"), "b")
    added = left_out.select(F.col("id").alias("a"), "rest").distinct().join(
        long.select(F.md5("form").alias("rest"), F.col("id").alias("b")), "rest").select("a", "b")
    return replaced.where("a <> b").unionByName(added)


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is linked with, directly or through others.

    Each step hangs the neighbours of every id on the smallest of them, first the
    larger neighbours, then the smaller ones, until nothing moves.  The number of
    steps grows with the logarithm of the longest chain.  Every step is written,
    so a lost executor repeats one step.
    """
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "connected")

    def written(edges: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        edges.where("a <> b").distinct().write.parquet(f"{folder}/{step}")
        edges = spark.read.schema("a string, b string").parquet(f"{folder}/{step}")
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def hang(edges: DataFrame) -> DataFrame:
        """Neighbours ``b`` of ``a`` hung on the smallest id around ``a``."""
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return edges.join(least, "a")

    edges, seen = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    for step in range(1, 1000):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = hang(larger.where("a <> b").distinct())
        edges, now = written(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smaller.select("a", F.col("least").alias("b"))), step)
        if now == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = now
    raise RuntimeError("links did not settle")


def client_matches(clients: DataFrame, min_length: int = 8) -> DataFrame:
    """For every ``client_key`` the key that stands for the client, with the counts of this very spelling.

    ``clients`` holds ``client_key``, ``n_deals`` and ``n_work``.  The spelling with
    the most deals and work orders stands for its group.  A name without any
    letter or digit matches no other.
    """
    spark, path = clients.sparkSession, f"{job_dir(clients.sparkSession, 'client_names')}/names"
    form = name_form(F.col("client_key"))
    named = clients.select("client_key", "n_deals", "n_work", form.alias("form")).withColumn(
        "id", F.when(F.col("form") != "", F.md5("form")).otherwise(F.concat(F.lit("key "), F.col("client_key"))))
    named.write.parquet(path)
    named = spark.read.schema(named.schema).parquet(path)
    roots = connected(one_character_apart(named.select("id", "form").distinct(), min_length))
    grouped = named.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    first = grouped.groupBy("root").agg(
        F.min(F.struct((-F.col("n_deals") - F.col("n_work")).alias("less"), "client_key"))["client_key"].alias("client"))
    return grouped.join(first, "root").select("client_key", "client", "n_deals", "n_work")
