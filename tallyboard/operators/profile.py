"""Profiles and data quality of cleaned board tables.

Profiled columns are every column except the export keys (item_id, board_id,
exported_at, row_no).  Every per-column figure comes from a single aggregate
over all columns, so the number of Spark jobs does not grow with table width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyboard.functions.text import col_ref, strip_ws
from tallyboard.sources.exports import EXPORT_KEYS

SOURCE_ORDER = ["exported_at", "board_id", "row_no", "item_id"]


def profiled_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in EXPORT_KEYS]


def _typed(df: DataFrame, kinds: tuple) -> list[str]:
    keep = set(profiled_columns(df))
    return [f.name for f in df.schema.fields if f.name in keep and isinstance(f.dataType, kinds)]


def numeric_columns(df: DataFrame) -> list[str]:
    return _typed(df, (T.DecimalType, T.DoubleType, T.FloatType, T.IntegerType, T.LongType))


def text_columns(df: DataFrame) -> list[str]:
    return _typed(df, (T.StringType,))


def _lit_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def table_shape(df: DataFrame, source: str) -> DataFrame:
    cols = profiled_columns(df)
    return df.agg(F.count("*").alias("n_rows")).select(
        F.lit(source).alias("source"), "n_rows", F.lit(len(cols)).cast("int").alias("n_columns"),
        _lit_array(cols).alias("columns"))


def _stack(rows: list[Column], spark_df: DataFrame) -> DataFrame:
    return spark_df.select(F.inline(F.array(*rows)))


def numeric_profile(df: DataFrame, source: str) -> DataFrame:
    """Sum, mean, min, max and counts of every numeric column with a value."""
    cols = numeric_columns(df)
    schema = ("source string, column string, total double, mean double, min double, max double, "
              "n_non_null bigint, n_rows bigint")
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    aggs = [F.count("*").alias("_n")]
    for i, c in enumerate(cols):
        v = col_ref(c)
        aggs += [F.sum(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.count(v).alias(f"k{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(source).alias("source"), F.lit(c).alias("column"),
                 F.col(f"s{i}").cast("double").alias("total"),
                 F.try_divide(F.col(f"s{i}").cast("double"), F.col(f"k{i}")).alias("mean"),
                 F.col(f"lo{i}").cast("double").alias("min"), F.col(f"hi{i}").cast("double").alias("max"),
                 F.col(f"k{i}").alias("n_non_null"), F.col("_n").alias("n_rows"))
        for i, c in enumerate(cols)
    ]
    return _stack(rows, wide).filter(F.col("n_non_null") > 0)


def _value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, n) for every non-null value of the given text columns.

    Partial aggregation runs before the shuffle, so a value held by a third of
    all rows is one row per task by the time it is exchanged.
    """
    return (
        df.select(*[col_ref(c) for c in cols])
        .unpivot([], cols, "column", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count("*").alias("n"))
    )


def distinct_counts(df: DataFrame, source: str, max_distinct: int = 20) -> DataFrame:
    """Exact distinct non-null values per text column; categorical at 2..max."""
    cols = text_columns(df)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "source string, column string, n_distinct bigint, is_categorical boolean")
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    per_col = _value_counts(df, cols).groupBy("column").agg(F.count("*").alias("n_distinct"))
    return (
        F.broadcast(names).join(per_col, "column", "left")
        .select(F.lit(source).alias("source"), "column",
                F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
        .withColumn("is_categorical", (F.col("n_distinct") >= 2) & (F.col("n_distinct") <= max_distinct))
    )


def category_breakdown(df: DataFrame, source: str, max_distinct: int = 20, k: int = 15) -> DataFrame:
    """The ``k`` most frequent values of each categorical text column.

    Value counts are computed once; the categorical columns (a list bounded by
    the table width) are found from them and broadcast back, so the per-column
    ranking window only ever sees columns with at most ``max_distinct`` values.
    """
    cols = text_columns(df)
    spark = df.sparkSession
    schema = "source string, column string, value string, n bigint, rank int"
    if not cols:
        return spark.createDataFrame([], schema)
    counts = _value_counts(df, cols)
    categorical = (
        counts.groupBy("column").agg(F.count("*").alias("_d"))
        .filter((F.col("_d") >= 2) & (F.col("_d") <= max_distinct)).select("column")
    )
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return (
        counts.join(F.broadcast(categorical), "column", "left_semi")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .filter(strip_ws(F.col("value")) != "")
        .select(F.lit(source).alias("source"), "column", "value", "n", "rank")
    )


def approx_distinct_counts(df: DataFrame, source: str, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """HyperLogLog++ distinct counts per text column, exact for small columns.

    Values are unpivoted and grouped by column, so each column carries one
    fixed-size sketch per task and the shuffle moves one sketch per column and
    task.  Columns whose estimate is at most ``exact_below`` (a list bounded by
    the table width, broadcast) are recounted exactly, which is cheap because
    they have few values, so small cardinalities are never off by a collision.
    """
    cols = text_columns(df)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "source string, column string, approx_distinct bigint")
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    long = df.select(*[col_ref(c) for c in cols]).unpivot([], cols, "column", "value").filter(
        F.col("value").isNotNull())
    est = long.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("est"))
    small = est.filter(F.col("est") <= exact_below).select("column")
    exact = (long.join(F.broadcast(small), "column", "left_semi")
             .groupBy("column").agg(F.count_distinct("value").alias("exact")))
    return (
        F.broadcast(names).join(est, "column", "left").join(exact, "column", "left")
        .select(F.lit(source).alias("source"), "column",
                F.coalesce("exact", "est", F.lit(0)).cast("bigint").alias("approx_distinct"))
    )


def _null_counts(df: DataFrame, cols: list[str]) -> list[Column]:
    return [F.count_if(col_ref(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)]


def completeness(df: DataFrame, source: str) -> DataFrame:
    """Share of non-null cells over the profiled columns ("" is present)."""
    cols = profiled_columns(df)
    missing = sum((F.col(f"z{i}") for i in range(len(cols))), F.lit(0)) if cols else F.lit(0)
    wide = df.agg(F.count("*").alias("n_rows"), *_null_counts(df, cols))
    n_cells = F.col("n_rows") * F.lit(len(cols))
    return wide.select(
        F.lit(source).alias("source"), "n_rows", n_cells.cast("bigint").alias("n_cells"),
        missing.cast("bigint").alias("n_missing"),
        F.when(n_cells > 0, F.lit(100.0) - missing * 100.0 / n_cells).alias("completeness_pct"))


def missing_by_column(df: DataFrame, source: str, threshold: float = 30) -> DataFrame:
    """Missing share per profiled column, flagged above ``threshold`` percent."""
    cols = profiled_columns(df)
    wide = df.agg(F.count("*").alias("_n"), *_null_counts(df, cols))
    rows = [
        F.struct(F.lit(source).alias("source"), F.lit(c).alias("column"),
                 F.col(f"z{i}").cast("bigint").alias("n_missing"),
                 F.when(F.col("_n") > 0, F.col(f"z{i}") * 100.0 / F.col("_n")).alias("missing_pct"),
                 F.lit(i).alias("position"))
        for i, c in enumerate(cols)
    ]
    return _stack(rows, wide).withColumn("flagged", F.coalesce(F.col("missing_pct") > threshold, F.lit(False)))


def board_quality_flags(df: DataFrame, source: str, threshold: float = 10) -> DataFrame:
    """Missing-cell share and a flag for the whole table (board_id null) and
    for each board.  The whole-table row exists even for an empty table."""
    cols = profiled_columns(df)
    missing = sum((F.col(f"z{i}") for i in range(len(cols))), F.lit(0)) if cols else F.lit(0)
    per = df.groupBy("board_id").agg(F.count("*").alias("n_rows"), *_null_counts(df, cols))
    n_cells = F.col("n_rows") * F.lit(len(cols))
    boards = per.select(
        F.lit(source).alias("source"), F.col("board_id").cast("bigint"), F.col("n_rows"),
        F.when(n_cells > 0, missing * 100.0 / n_cells).alias("missing_pct"),
    ).withColumn("flag", F.when(F.col("missing_pct") > threshold, "missing").otherwise("ok"))
    return whole_table_quality(df, source, threshold).unionByName(boards)


def whole_table_quality(df: DataFrame, source: str, threshold: float = 10) -> DataFrame:
    """The whole-table row of board_quality_flags, also for an empty table."""
    c = completeness(df, source)
    return c.select(
        "source", F.lit(None).cast("bigint").alias("board_id"), "n_rows",
        F.when(F.col("n_cells") > 0, F.col("n_missing") * 100.0 / F.col("n_cells")).alias("missing_pct"),
    ).withColumn("flag", F.when(F.col("n_rows") == 0, "no data")
                 .when(F.col("missing_pct") > threshold, "missing").otherwise("ok"))


def quality_report(df: DataFrame, source: str, label: str | None = None, threshold: float = 30) -> DataFrame:
    """Data-quality lines: records, completeness, then one line per column
    missing more than ``threshold`` percent, in table order."""
    name = label or source
    comp = completeness(df, source)
    head = comp.select(
        F.explode(F.array(
            F.struct(F.lit(1).alias("line_no"), F.lit("records").alias("kind"), F.lit(None).cast("string").alias("column"),
                     F.col("n_rows").cast("double").alias("value"),
                     F.format_string("**%s**: %d records", F.lit(name), F.col("n_rows")).alias("line"),
                     F.col("n_rows").alias("_n")),
            F.struct(F.lit(2).alias("line_no"), F.lit("completeness").alias("kind"), F.lit(None).cast("string").alias("column"),
                     F.round(F.col("completeness_pct"), 1).alias("value"),
                     F.concat(F.lit("- Data completeness: "), F.format_number(F.col("completeness_pct"), 1), F.lit("%")).alias("line"),
                     F.col("n_rows").alias("_n")),
        ))
    ).select("col.*")
    flagged = missing_by_column(df, source, threshold).filter("flagged")
    w = Window.orderBy("position")
    missing = flagged.select(
        (F.row_number().over(w) + 2).cast("int").alias("line_no"), F.lit("missing").alias("kind"), "column",
        F.round(F.col("missing_pct"), 0).alias("value"),
        F.concat(F.lit("- Warning: `"), F.col("column"), F.lit("` is "), F.format_number(F.col("missing_pct"), 0),
                 F.lit("% missing")).alias("line"),
        F.lit(1).cast("bigint").alias("_n"))
    body = head.unionByName(missing)
    n_rows = comp.select("n_rows")
    no_data = n_rows.filter(F.col("n_rows") == 0).select(
        F.lit(1).alias("line_no"), F.lit("no_data").alias("kind"), F.lit(None).cast("string").alias("column"),
        F.lit(None).cast("double").alias("value"), F.lit(f"**{name}**: no data available.").alias("line"),
        F.lit(0).cast("bigint").alias("_n"))
    lines = body.filter(F.col("_n") > 0).unionByName(no_data)
    return lines.select(F.lit(source).alias("source"), F.col("line_no").cast("int"), "kind", "column", "value", "line")


def sample_rows(df: DataFrame, source: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in source order, profiled columns as a JSON object.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own ``n`` best rows, so only ``n`` rows per task are merged.
    """
    cols = profiled_columns(df)
    top = df.orderBy(*[F.col(c).asc() for c in SOURCE_ORDER]).limit(n)
    w = Window.orderBy(*[F.col(c).asc() for c in SOURCE_ORDER])
    return top.select(
        F.lit(source).alias("source"), F.row_number().over(w).cast("int").alias("rank"),
        "item_id", "board_id", "exported_at", "row_no",
        F.to_json(F.struct(*[col_ref(c) for c in cols]), {"ignoreNullFields": "false"}).alias("row_json"))
