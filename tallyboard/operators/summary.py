"""The metric tables of a report, all from one aggregate per board.

A report shows a board from several sides: by stage, by sector, by client and as
a whole.  Grouping sets count all of them in one pass over the cleaned board.  The
result has a row per label, so every metric table is then a small step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.status import is_active
from tallyboard.functions.text import col_ref
from tallyboard.operators.metrics import coerce_measure, hide_blank, top_by
from tallyboard.operators.profile import profiled_columns

WHOLE = "whole"


def board_summary(board: DataFrame, labels: dict[str, str | None], value: str | None = None, status: str | None = None) -> DataFrame:
    """Counts per label of each of ``labels`` (a name for each column), per board, and for the whole table.

    Columns: ``side`` (the name, ``board`` or ``whole``), ``label``, ``n``, ``n_valued``,
    ``total``, ``n_active``, ``n_missing`` (empty cells) and ``n_cells``.  Sides
    whose column is null are left out.  An empty board has no rows.
    """
    sides = {name: column for name, column in labels.items() if column is not None}
    columns = profiled_columns(board)
    missing = sum((col_ref(c).isNull().cast("int") for c in columns), F.lit(0))
    board = coerce_measure(board, value) if value else board
    rows = board.select(
        F.col("board_id").cast("string").alias("board"), *[col_ref(c).alias(name) for name, c in sides.items()],
        (col_ref(value) if value else F.lit(None)).cast("decimal(24,4)").alias("value"),
        (is_active(col_ref(status)) if status else F.lit(False)).alias("active"), missing.alias("missing"))
    keys = ["board", *sides]
    grouped = rows.groupingSets([[k] for k in keys] + [[]], *keys).agg(
        F.grouping_id(*keys).alias("_id"), F.count("*").alias("n"), F.count("value").alias("n_valued"), F.sum("value").alias("total"),
        F.count_if("active").alias("n_active"), F.sum("missing").cast("bigint").alias("n_missing"))
    side = F.lit(WHOLE)
    for i, k in enumerate(keys):  # a grouping id has a bit for every key that is not grouped by
        side = F.when(F.col("_id") == (1 << len(keys)) - 1 - (1 << (len(keys) - 1 - i)), k).otherwise(side)
    return grouped.select(side.alias("side"), F.coalesce(*keys).alias("label"), "n", "n_valued", "total", "n_active", "n_missing",
                          (F.col("n") * len(columns)).alias("n_cells"))


def _side(summary: DataFrame, side: str, label: str) -> DataFrame:
    return summary.filter(F.col("side") == side).withColumnRenamed("label", label)


def _ranked(rows: DataFrame, label: str, measure: str) -> DataFrame:
    order = Window.orderBy(F.col(measure).desc(), F.col(label).asc())
    labelled = rows.filter(F.col(label).isNotNull())
    return hide_blank(labelled.withColumn("rank", F.row_number().over(order).cast("int")), label)


def _amount(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("double")


def totals(summary: DataFrame) -> DataFrame:
    """One row for the whole table, also for an empty one."""
    whole = summary.filter(F.col("side") == WHOLE)
    return whole.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "n_valued", "total", "n_active", "n_missing", "n_cells")])


def deal_totals(summary: DataFrame) -> DataFrame:
    return totals(summary).select(F.col("n").alias("n_deals"), "n_valued", _amount(F.col("total")).alias("total_value")).withColumn(
        "avg_value", F.try_divide("total_value", "n_valued"))


def stage_distribution(summary: DataFrame) -> DataFrame:
    stages = _side(summary, "stage", "stage")
    share = F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy())
    return _ranked(stages.withColumn("pct", share), "stage", "n").select("stage", "n", "pct", "rank")


def label_counts(summary: DataFrame, side: str, k: int | None = None) -> DataFrame:
    """Items per label, most first; only the first ``k`` if given, blank labels hidden after the cut."""
    rows = _side(summary, side, side).filter(F.col(side).isNotNull())
    rows = rows.orderBy(F.col("n").desc(), side).limit(k) if k else rows
    return _ranked(rows, side, "n").select(side, "n", "rank")


def revenue_by_sector(summary: DataFrame) -> DataFrame:
    sectors = _side(summary, "sector", "sector").withColumn("revenue", _amount(F.col("total")))
    return _ranked(sectors, "sector", "revenue").select("sector", "revenue", F.col("n").alias("n_deals"), "n_valued", "rank")


def top_stage_by_value(summary: DataFrame) -> DataFrame:
    return top_by(_side(summary, "stage", "stage").select("stage", _amount(F.col("total")).alias("total")), "stage", "total")


def top_sector_by_count(summary: DataFrame) -> DataFrame:
    return top_by(_side(summary, "sector", "sector").select("sector", "n"), "sector", "n")


def active_work_count(summary: DataFrame) -> DataFrame:
    return totals(summary).select("n_active", F.col("n").alias("n_total"))


def quality_flags(summary: DataFrame, source: str, threshold: float = 10) -> DataFrame:
    """Missing-cell share and flag of the whole table (``board_id`` null) and of each board."""
    whole = totals(summary).select(F.lit(None).cast("bigint").alias("board_id"), "n", "n_missing", "n_cells")
    boards = summary.filter(F.col("side") == "board").select(F.col("label").cast("bigint").alias("board_id"), "n", "n_missing", "n_cells")
    share = F.when(F.col("n_cells") > 0, F.col("n_missing") * 100.0 / F.col("n_cells"))
    return whole.union(boards).select(F.lit(source).alias("source"), "board_id", F.col("n").alias("n_rows"), share.alias("missing_pct")).withColumn(
        "flag", F.when(F.col("n_rows") == 0, "no data").when(F.col("missing_pct") > threshold, "missing").otherwise("ok"))
