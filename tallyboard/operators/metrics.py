"""Pipeline and operations metrics over cleaned board tables.

Grouped metrics drop null labels.  Ranks order by the measure descending and
the label ascending, and are computed before labels that are "" are hidden, so
a hidden label leaves its rank unused.  Money is summed as decimal (exact and
independent of partitioning) and turned into double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.dates import parse_date
from tallyboard.functions.money import parse_money
from tallyboard.functions.status import is_active
from tallyboard.functions.text import col_ref, strip_ws


def coerce_measure(df: DataFrame, column: str) -> DataFrame:
    """The measure as money; a column that stayed text, because too few of its
    cells parse, counts the cells that do."""
    kept_text = dict(df.dtypes).get(column) == "string"
    return df.withColumn(column, parse_money(col_ref(column))) if kept_text else df


def coerce_dates(df: DataFrame, *columns: str) -> DataFrame:
    """The columns as dates, value by value; a column that stayed text, because too
    few of its cells parse, gives the dates of those that do."""
    text = [c for c in columns if dict(df.dtypes).get(c) == "string"]
    return df.withColumns({c: parse_date(strip_ws(col_ref(c))) for c in text}) if text else df


def _money_sum(value: str) -> Column:
    return F.coalesce(F.sum(col_ref(value)), F.lit(0)).cast("double")


def _ranked(grouped: DataFrame, label: str, measure: str) -> DataFrame:
    """Rank grouped rows by measure desc, label asc (grouped rows are few)."""
    w = Window.orderBy(F.col(measure).desc(), F.col(label).asc())
    return grouped.withColumn("rank", F.row_number().over(w))


def hide_blank(df: DataFrame, label: str) -> DataFrame:
    """Hide rows whose label is "" (or whitespace only)."""
    return df.filter(strip_ws(F.col(label)) != "")


def deal_totals(deals: DataFrame, value: str = "deal_value") -> DataFrame:
    """All deals, valued deals, total value (0 if none) and mean (null if none)."""
    deals = coerce_measure(deals, value)
    return deals.agg(
        F.count("*").alias("n_deals"),
        F.count(col_ref(value)).alias("n_valued"),
        _money_sum(value).alias("total_value"),
    ).withColumn("avg_value", F.try_divide(F.col("total_value"), F.col("n_valued")))


def label_counts(df: DataFrame, label: str, out: str | None = None) -> DataFrame:
    """Items per non-null label, ranked; "" labels hidden after ranking."""
    name = out or label
    grouped = df.groupBy(col_ref(label).alias(name)).agg(F.count("*").alias("n")).filter(F.col(name).isNotNull())
    return hide_blank(_ranked(grouped, name, "n"), name).select(name, "n", F.col("rank").cast("int"))


def stage_distribution(deals: DataFrame, stage: str = "deal_stage") -> DataFrame:
    """Deals per stage with each stage's share of all deals (null stages included
    in the denominator)."""
    grouped = deals.groupBy(col_ref(stage).alias("stage")).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    with_pct = grouped.withColumn("pct", F.col("n") * 100.0 / total).filter(F.col("stage").isNotNull())
    return hide_blank(_ranked(with_pct, "stage", "n"), "stage").select(
        "stage", "n", "pct", F.col("rank").cast("int"))


def revenue_by_sector(deals: DataFrame, sector: str = "sector", value: str = "deal_value") -> DataFrame:
    """Total value per sector (0 when no deal has a value), deals, valued deals."""
    deals = coerce_measure(deals, value)
    grouped = (
        deals.groupBy(col_ref(sector).alias("sector"))
        .agg(_money_sum(value).alias("revenue"), F.count("*").alias("n_deals"), F.count(col_ref(value)).alias("n_valued"))
        .filter(F.col("sector").isNotNull())
    )
    return hide_blank(_ranked(grouped, "sector", "revenue"), "sector").select(
        "sector", "revenue", "n_deals", "n_valued", F.col("rank").cast("int"))


def value_stats(deals: DataFrame, label: str, out: str, value: str = "deal_value", with_mean: bool = True) -> DataFrame:
    """Per label: sum of values (0 if none), count of values, optional mean."""
    deals = coerce_measure(deals, value)
    grouped = (
        deals.groupBy(col_ref(label).alias(out))
        .agg(_money_sum(value).alias("total"), F.count(col_ref(value)).alias("n_valued"))
        .filter(F.col(out).isNotNull())
    )
    if with_mean:
        grouped = grouped.withColumn("mean", F.try_divide(F.col("total"), F.col("n_valued")))
    return hide_blank(grouped, out)


def top_by(grouped: DataFrame, label: str, measure: str) -> DataFrame:
    """The single non-blank label with the greatest measure, ties by label."""
    return (
        grouped.filter(F.col(label).isNotNull() & (strip_ws(F.col(label)) != ""))
        .orderBy(F.col(measure).desc(), F.col(label).asc())
        .limit(1)
    )


def filter_active(work: DataFrame, status: str = "status", literal: bool = False) -> DataFrame:
    return work.filter(is_active(col_ref(status), literal))


def active_work_count(work: DataFrame, status: str = "status", literal: bool = False) -> DataFrame:
    return work.agg(
        F.count_if(is_active(col_ref(status), literal)).alias("n_active"), F.count("*").alias("n_total"))


def top_clients(work: DataFrame, client: str = "customer", k: int = 10) -> DataFrame:
    """The ``k`` clients with most items; blank clients hidden after the cut.

    Partial aggregation collapses a dominant client map-side, and the top-k is
    a TakeOrderedAndProject: only ``k`` rows per task reach the final merge.
    """
    grouped = work.groupBy(col_ref(client).alias("client")).agg(F.count("*").alias("n")).filter(
        F.col("client").isNotNull())
    top = grouped.orderBy(F.col("n").desc(), F.col("client").asc()).limit(k)
    return hide_blank(_ranked(top, "client", "n"), "client").select("client", "n", F.col("rank").cast("int"))


def top_deals(deals: DataFrame, value: str = "deal_value", k: int = 10) -> DataFrame:
    """The ``k`` most valuable deals (null values excluded), ties by item id."""
    deals = coerce_measure(deals, value)
    top = deals.filter(col_ref(value).isNotNull()).orderBy(col_ref(value).desc(), F.col("item_id").asc()).limit(k)
    w = Window.orderBy(F.col("value").desc(), F.col("item_id").asc())
    return (
        top.select("item_id", "board_id", "item_name", "client", "sector", F.col("deal_stage").alias("stage"),
                   col_ref(value).alias("value"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("rank", "item_id", "board_id", "item_name", "client", "sector", "stage",
                F.col("value").cast("double").alias("value"))
    )


_GRAINS = {"month", "quarter", "year"}


def revenue_by_period(
    deals: DataFrame, date: str = "close_date", value: str = "deal_value", grain: str = "month",
    by: str | None = None, sector: str = "sector",
) -> DataFrame:
    """Deal value and count per period (start of month, quarter or year)."""
    deals = coerce_dates(coerce_measure(deals, value), date)
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}")
    d = deals.filter(col_ref(date).isNotNull())
    period = F.date_trunc(grain, col_ref(date)).cast("timestamp_ntz").alias("period")
    if by == "sector":
        d = d.filter(col_ref(sector).isNotNull() & (col_ref(sector) != ""))
        key = col_ref(sector).alias("sector")
    elif by is None:
        key = F.lit(None).cast("string").alias("sector")
    else:
        raise ValueError("by must be None or 'sector'")
    return d.groupBy(period, key).agg(_money_sum(value).alias("total"), F.count("*").alias("n"))


def active_work_summary(work: DataFrame, status: str = "status", client: str = "customer") -> DataFrame:
    c = col_ref(client)
    return (
        filter_active(work, status)
        .groupBy(col_ref(status).alias("status"))
        .agg(F.count("*").alias("n"), F.count_distinct(F.when(c != "", c)).alias("n_clients"))
    )


def client_key(c: Column) -> Column:
    k = F.lower(strip_ws(c))
    return F.when(k != "", k)


def cross_board_summary(
    deals: DataFrame, work: DataFrame, deal_key: Column, work_key: Column, key_name: str,
    value: str = "deal_value", status: str = "status",
) -> DataFrame:
    """Deal count and value beside work-order and active counts per key.

    Each side is aggregated to one row per key before the full outer join, so a
    key that dominates either board costs one row in the join, not its items.
    """
    deals = coerce_measure(deals, value)
    d = (
        deals.select(deal_key.alias(key_name), col_ref(value).alias("_v"))
        .filter(F.col(key_name).isNotNull())
        .groupBy(key_name).agg(F.count("*").alias("n_deals"), F.coalesce(F.sum("_v"), F.lit(0)).alias("_total"))
    )
    w = (
        work.select(work_key.alias(key_name), is_active(col_ref(status)).alias("_a"))
        .filter(F.col(key_name).isNotNull())
        .groupBy(key_name).agg(F.count("*").alias("n_work"), F.count_if("_a").alias("n_active"))
    )
    return d.join(w, key_name, "full_outer").select(
        key_name,
        F.coalesce("n_deals", F.lit(0)).alias("n_deals"),
        F.coalesce("_total", F.lit(0)).cast("double").alias("total_value"),
        F.coalesce("n_work", F.lit(0)).alias("n_work"),
        F.coalesce("n_active", F.lit(0)).alias("n_active"),
    )


def work_orders_by_period(work: DataFrame, date: str = "start_date", status: str = "status",
                          cost: str = "cost") -> DataFrame:
    work = coerce_dates(coerce_measure(work, cost), date)
    return (
        work.filter(col_ref(date).isNotNull())
        .groupBy(F.date_trunc("month", col_ref(date)).cast("timestamp_ntz").alias("period"))
        .agg(F.count("*").alias("n"), F.count_if(is_active(col_ref(status))).alias("n_active"),
             _money_sum(cost).alias("total_cost"))
    )


def board_deal_totals(deals: DataFrame, value: str = "deal_value", stage: str = "deal_stage") -> DataFrame:
    deals = coerce_measure(deals, value)
    s = col_ref(stage)
    return (
        deals.groupBy("board_id")
        .agg(F.count("*").alias("n_deals"), F.count(col_ref(value)).alias("n_valued"),
             _money_sum(value).alias("total_value"),
             F.count_distinct(F.when(s != "", s)).alias("n_stages"))
        .withColumn("avg_value", F.try_divide(F.col("total_value"), F.col("n_valued")))
        .select("board_id", "n_deals", "n_valued", "total_value", "avg_value", "n_stages")
    )


def sector_stage_rollup(deals: DataFrame, sector: str = "sector", stage: str = "deal_stage",
                        value: str = "deal_value") -> DataFrame:
    """Value and count by sector and stage, with sector subtotals and a total.

    One ``rollup`` (an Expand before a single partial aggregation) computes all
    three levels in one shuffle.
    """
    deals = coerce_measure(deals, value)
    filled = deals.filter(
        col_ref(sector).isNotNull() & (col_ref(sector) != "") & col_ref(stage).isNotNull() & (col_ref(stage) != ""))
    r = (
        filled.rollup(col_ref(sector).alias("sector"), col_ref(stage).alias("stage"))
        .agg(F.count("*").alias("n"), _money_sum(value).alias("total"), F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, "sector_stage").when(F.col("_g") == 1, "sector").otherwise("all")
    return r.select(level.alias("level"), "sector", "stage", "n", "total")


def approx_value_quantiles(deals: DataFrame, sector: str = "sector", value: str = "deal_value",
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per sector (Greenwald-Khanna summaries merged
    across tasks; rank error about n / accuracy)."""
    deals = coerce_measure(deals, value)
    v = col_ref(value).cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        deals.filter(col_ref(sector).isNotNull() & (col_ref(sector) != "") & col_ref(value).isNotNull())
        .groupBy(col_ref(sector).alias("sector"))
        .agg(F.count("*").alias("n_valued"), q.alias("_q"))
        .select("sector", "n_valued", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"))
    )


def approx_top_clients(work: DataFrame, client: str = "customer", share: float = 0.01) -> DataFrame:
    """Clients holding at least ``share`` of all items, with their counts.

    The counts are exact: partial aggregation collapses each client map-side,
    so a dominant client costs one row per task and the shuffle carries one row
    per client and task, as cheap as merging per-task sketches would be.  The
    bar is ``share`` of all items, a single scalar counted first.
    """
    c = col_ref(client)
    n_total = work.count()
    return (
        work.select(c.alias("client"))
        .filter(F.col("client").isNotNull() & (F.col("client") != ""))
        .groupBy("client").agg(F.count("*").alias("est_n"))
        .filter(F.col("est_n") >= F.lit(share * n_total))
    )
