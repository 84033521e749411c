"""Report lines: takeaways, leadership report sections, the data digest.

Spark computes every figure; a report stays a DataFrame of numbered lines
until it is written.  Money prints as ``₹`` with three-digit grouping and no
decimals; shares print as whole percents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "section string, kind string, subject string, n bigint, amount double, pct double, line string"


def rupees(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("n/a")).otherwise(F.concat(F.lit("₹"), F.format_number(c, 0)))


def percent(c: Column) -> Column:
    return F.concat(F.format_number(c, 0), F.lit("%"))


def lines(df: DataFrame, section: str, kind: str | Column, order: Column | str, *, subject=None, n=None, amount=None,
          pct=None, line: Column) -> DataFrame:
    """Shape any frame into report lines with an ordering key ``_o``."""
    def val(c, t):
        return (c if isinstance(c, Column) else F.col(c)).cast(t) if c is not None else F.lit(None).cast(t)

    return df.select(
        F.lit(section).alias("section"), (kind if isinstance(kind, Column) else F.lit(kind)).alias("kind"), val(subject, "string").alias("subject"),
        val(n, "bigint").alias("n"), val(amount, "double").alias("amount"), val(pct, "double").alias("pct"),
        line.alias("line"), (order if isinstance(order, Column) else F.col(order)).cast("double").alias("_o"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def number_lines(parts: list[tuple[int, DataFrame]]) -> DataFrame:
    """Concatenate sections in order and number their lines from 1.

    The report holds a bounded number of lines (labels, top-k rows, flags),
    so the single global ordering window is small.
    """
    tagged = union_all([p.withColumn("_s", F.lit(i)) for i, p in parts])
    w = Window.orderBy("_s", "_o", "subject")
    return tagged.withColumn("line_no", F.row_number().over(w).cast("int")).select(
        "line_no", "section", "kind", "subject", "n", "amount", "pct", "line")


def takeaways(top_stage: DataFrame, top_sector: DataFrame, active: DataFrame) -> DataFrame:
    """Top stage by value, leading sector, active work orders, else a fallback."""
    cands = union_all([
        top_stage.select(F.lit(1).alias("_o"), F.lit("top_stage").alias("kind"), F.col("stage").alias("subject"),
                         F.col("total").cast("double").alias("metric"),
                         F.concat(F.lit("Stage "), F.col("stage"), F.lit(" holds the most money: "),
                                  rupees(F.col("total"))).alias("line")),
        top_sector.select(F.lit(2).alias("_o"), F.lit("top_sector").alias("kind"), F.col("sector").alias("subject"),
                          F.col("n").cast("double").alias("metric"),
                          F.concat(F.lit("Busiest sector: "), F.col("sector"), F.lit(", deals: "),
                                   F.col("n").cast("string")).alias("line")),
        active.filter(F.col("n_active") > 0).select(
            F.lit(3).alias("_o"), F.lit("active").alias("kind"), F.lit(None).cast("string").alias("subject"),
            F.col("n_active").cast("double").alias("metric"),
            F.concat(F.lit("Work orders in progress: "), F.col("n_active").cast("string")).alias("line")),
    ])
    fallback = active.select(
        F.lit(4).alias("_o"), F.lit("fallback").alias("kind"), F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast("double").alias("metric"),
        F.lit("No stage, sector or running work order stands out").alias("line"))
    every = cands.unionByName(fallback)
    n_real = F.count_if(F.col("kind") != "fallback").over(Window.partitionBy())
    kept = every.withColumn("_real", n_real).filter((F.col("kind") != "fallback") | (F.col("_real") == 0))
    w = Window.orderBy("_o")
    return kept.select(F.row_number().over(w).cast("int").alias("line_no"), "kind", "subject", "metric", "line")
