"""Board-export jobs: current tables, cleaning, profiles and metrics.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Columns
playing an analytic role (value, stage, sector, status, client) are found by
title keywords, as a board's layout dictates, not hard-wired.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.keywords import ROLE_KEYWORDS, bind_role
from tallyboard.functions.money import parse_money
from tallyboard.functions.dates import parse_date
from tallyboard.functions.sectors import normalize_sector
from tallyboard.functions.text import col_ref, strip_ws
from tallyboard.operators import clean, history, metrics, profile
from tallyboard.plans.prepared import EXPORT_TABLES, clean_columns, load_current, prepare, table_path
from tallyboard.sources.exports import EXPORT_KEYS, read_export, upsert_current
from tallyboard.sources.storage import checkpoint_root, job_dir

SOURCES = ("deals", "work_orders")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def roles_of(df: DataFrame) -> dict[str, str | None]:
    cols = [c for c in df.columns if c not in EXPORT_KEYS]
    return {r: bind_role(cols, r) for r in ROLE_KEYWORDS}


def _require(role: str, roles: dict[str, str | None]) -> str:
    col = roles.get(role)
    if col is None:
        raise ValueError(f"no column plays the {role} role")
    return col


def _role_columns(columns: list[str], *roles: str) -> list[str]:
    return [_require(role, {role: bind_role(columns, role)}) for role in roles]


def clean_deals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(spark, data_dir, "deals").clean


def clean_work_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(spark, data_dir, "work_orders").clean


# ---------------------------------------------------------------- current tables

def _upsert(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    path = table_path(data_dir, EXPORT_TABLES[layout])
    exports = read_export(spark, path, layout)
    tag = hashlib.sha1(path.encode()).hexdigest()[:12]
    table = f"{checkpoint_root(spark)}/tallyboard/tables/current_{layout}_{tag}"
    return upsert_current(spark, exports, table)


def upsert_current_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every deal export into the persistent current-deals table."""
    return _upsert(spark, data_dir, "deals")


def upsert_current_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every work-order export into the persistent current-work-orders table."""
    return _upsert(spark, data_dir, "work_orders")


# ---------------------------------------------------------------- cleaning

def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deals with every text column stripped of outer whitespace."""
    return clean.trim_text(prepare(spark, data_dir, "deals").current)


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning class of every text column of both boards."""
    rows = []
    for source in SOURCES:
        for k in prepare(spark, data_dir, source).classes:
            rows.append((source, k.column, k.cls, k.n_values, k.n_parsed))
    return spark.createDataFrame(rows, "source string, column string, class string, n_values bigint, n_parsed bigint")


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and parsed close and created dates of the current deals."""
    cur = prepare(spark, data_dir, "deals").current
    return cur.select(
        "item_id",
        F.col("close_date").alias("close_raw"), parse_date(strip_ws("close_date")).alias("close_date"),
        F.col("created").alias("created_raw"), parse_date(strip_ws("created")).alias("created"),
    )


def _money_job(spark: SparkSession, data_dir: str, literal: bool) -> DataFrame:
    cur = prepare(spark, data_dir, "deals").current
    return cur.select("item_id", F.col("deal_value").alias("value_raw"),
                      parse_money("deal_value", literal=literal).alias("value"))


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal values parsed as money, lakh and crore expanded."""
    return _money_job(spark, data_dir, literal=False)


def clean_money_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal values parsed with unit words replaced as text, for comparison."""
    return _money_job(spark, data_dir, literal=True)


def infer_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-20-values numeric test of the untyped text columns of both boards."""
    frames = []
    for source in SOURCES:
        p = prepare(spark, data_dir, source)
        cols = [k.column for k in p.classes if k.cls not in ("date", "money")]
        frames.append(clean.infer_numeric(p.trimmed, cols).select(F.lit(source).alias("source"), "*"))
    return _union(frames)


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money and numeric columns of the current work orders as numbers."""
    c = prepare(spark, data_dir, "work_orders").clean
    return c.select("item_id", "amount_due", "cost", "hours")


def normalize_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalised sector of every current deal and work order."""
    frames = []
    for source in SOURCES:
        cur = prepare(spark, data_dir, source).current
        sector = _require("sector", roles_of(cur))
        frames.append(cur.select(F.lit(source).alias("source"), "item_id", col_ref(sector).alias("sector_raw"),
                                 normalize_sector(sector).alias("sector")))
    return _union(frames)


def _clean_job(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    p = prepare(spark, data_dir, source)
    p.failures.write.parquet(job_dir(spark, f"quarantine/parse_failures/{source}"))
    return p.clean


def clean_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed current-deals table (written), with parse failures quarantined."""
    return _clean_job(spark, data_dir, "deals")


def clean_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed current-work-orders table (written), with parse failures quarantined."""
    return _clean_job(spark, data_dir, "work_orders")


def unparsed_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted column, the non-empty values that failed to parse."""
    frames = []
    for source in SOURCES:
        p = prepare(spark, data_dir, source)
        quarantine = job_dir(spark, f"quarantine/parse_failures/{source}")
        p.failures.write.parquet(quarantine)
        frames.append(clean.unparsed_values_report(p.classes, spark.read.parquet(quarantine), source))
    return _union(frames)


# ---------------------------------------------------------------- deal metrics

def _deals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, str | None]]:
    d = clean_deals_table(spark, data_dir)
    return d, roles_of(d)


def _work(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, str | None]]:
    w = clean_work_orders_table(spark, data_dir)
    return w, roles_of(w)


def deal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal count, valued deals, total pipeline value and mean deal value."""
    d, r = _deals(spark, data_dir)
    return metrics.deal_totals(d, _require("value", r)).select("n_deals", "n_valued", "total_value", "avg_value")


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals per stage with each stage's share of all deals."""
    d, r = _deals(spark, data_dir)
    return metrics.stage_distribution(d, _require("stage", r))


def sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals per normalised sector, most first."""
    d, r = _deals(spark, data_dir)
    return metrics.label_counts(d, _require("sector", r), "sector")


def revenue_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total deal value per normalised sector, largest first, from just these two columns of the exports."""
    d = clean_columns(spark, data_dir, "deals", lambda columns: _role_columns(columns, "sector", "value"))
    return metrics.revenue_by_sector(d, *d.columns[1:])


def sector_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: total value, valued deals and mean value."""
    d, r = _deals(spark, data_dir)
    return metrics.value_stats(d, _require("sector", r), "sector", _require("value", r)).select(
        "sector", "total", "n_valued", "mean")


def stage_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage: total value and valued deals."""
    d, r = _deals(spark, data_dir)
    return metrics.value_stats(d, _require("stage", r), "stage", _require("value", r), with_mean=False).select(
        "stage", "total", "n_valued")


def top_stage_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage holding the largest total value."""
    return metrics.top_by(stage_value_stats(spark, data_dir), "stage", "total").select("stage", "total")


def top_sector_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector with the most deals."""
    return metrics.top_by(sector_counts(spark, data_dir), "sector", "n").select("sector", "n")


def top_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most valuable current deals, from just the columns that the list shows."""
    shown = ["item_name", "client", "sector", "deal_stage"]
    d = clean_columns(spark, data_dir, "deals", lambda columns: list(dict.fromkeys([*shown, *_role_columns(columns, "value")])), ("item_id", "board_id"))
    return metrics.top_deals(d, d.columns[-1])


def revenue_by_period(spark: SparkSession, data_dir: str, grain: str = "month", by: str | None = None) -> DataFrame:
    """Deal value and count per close month (or quarter, year), optionally per sector."""
    d, r = _deals(spark, data_dir)
    return metrics.revenue_by_period(d, "close_date", _require("value", r), grain, by, _require("sector", r))


def board_deal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal totals of every deal board separately."""
    d, r = _deals(spark, data_dir)
    return metrics.board_deal_totals(d, _require("value", r), _require("stage", r))


def sector_stage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and count by sector and stage, sector subtotals and a grand total."""
    d, r = _deals(spark, data_dir)
    return metrics.sector_stage_rollup(d, _require("sector", r), _require("stage", r), _require("value", r))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of deal value per sector, from just these two columns of the exports."""
    d = clean_columns(spark, data_dir, "deals", lambda columns: _role_columns(columns, "sector", "value"))
    return metrics.approx_value_quantiles(d, *d.columns[1:])


# ---------------------------------------------------------------- work-order metrics

def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders per status, most first."""
    w, r = _work(spark, data_dir)
    return metrics.label_counts(w, _require("status", r), "status")


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current work orders whose status says the work is active."""
    w, r = _work(spark, data_dir)
    status, client = _require("status", r), _require("client", r)
    return metrics.filter_active(w, status).select(
        "item_id", "board_id", col_ref(client).alias("customer"), col_ref(status).alias("status"))


def active_work_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and total current work orders."""
    w, r = _work(spark, data_dir)
    return metrics.active_work_count(w, _require("status", r))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clients with the most current work orders, from just the client column of the exports."""
    w = clean_columns(spark, data_dir, "work_orders", lambda columns: _role_columns(columns, "client"))
    return metrics.top_clients(w, w.columns[1])


def active_work_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active work orders and distinct clients per active status."""
    w, r = _work(spark, data_dir)
    return metrics.active_work_summary(w, _require("status", r), _require("client", r))


def work_orders_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders started per month, active ones and total cost."""
    w, r = _work(spark, data_dir)
    return metrics.work_orders_by_period(w, "start_date", _require("status", r), "cost")


def approx_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients holding at least 1% of current work orders."""
    w, r = _work(spark, data_dir)
    return metrics.approx_top_clients(w, _require("client", r))


# ---------------------------------------------------------------- both boards

def cross_board_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: deals and value beside work orders and active ones, from just these columns of the exports."""
    d = clean_columns(spark, data_dir, "deals", lambda columns: _role_columns(columns, "client", "value"))
    w = clean_columns(spark, data_dir, "work_orders", lambda columns: _role_columns(columns, "client", "status"))
    (client, value), (customer, status) = d.columns[1:], w.columns[1:]
    return metrics.cross_board_summary(
        d, w, metrics.client_key(col_ref(client)), metrics.client_key(col_ref(customer)), "client_key", value, status)


def sector_cross_board_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised sector: deals and value beside work orders and active ones."""
    d, rd = _deals(spark, data_dir)
    w, rw = _work(spark, data_dir)

    def key(c: str):
        s = col_ref(c)
        return F.when(s != "", s)

    return metrics.cross_board_summary(
        d, w, key(_require("sector", rd)), key(_require("sector", rw)), "sector",
        _require("value", rd), _require("status", rw))


def client_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of each client across both boards."""
    d = load_current(spark, data_dir, "deals")
    w = load_current(spark, data_dir, "work_orders")
    rd, rw = roles_of(d), roles_of(w)
    return history.client_name_variants(
        d.select(col_ref(_require("client", rd)).alias("raw")), w.select(col_ref(_require("client", rw)).alias("raw")))


# ---------------------------------------------------------------- profiles

def _per_source(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    return _union([fn(prepare(spark, data_dir, s).clean, s) for s in SOURCES])


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each cleaned board table."""
    return _per_source(spark, data_dir, profile.table_shape)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, min, max and counts of every numeric column."""
    return _per_source(spark, data_dir, profile.numeric_profile)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per text column, flagging categorical ones."""
    return _per_source(spark, data_dir, profile.distinct_counts)


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most frequent values of each categorical column."""
    return _per_source(spark, data_dir, profile.category_breakdown)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per text column (exact when small)."""
    return _per_source(spark, data_dir, profile.approx_distinct_counts)


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of filled cells of each cleaned board."""
    return _per_source(spark, data_dir, profile.completeness)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per column, flagged above 30 percent."""
    return _per_source(spark, data_dir, profile.missing_by_column).drop("position")


def board_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-cell share and flag per board table and per board."""
    return _per_source(spark, data_dir, profile.board_quality_flags)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality lines of each cleaned board."""
    labels = {"deals": "Deals", "work_orders": "Work Orders"}
    return _union([profile.quality_report(prepare(spark, data_dir, s).clean, s, labels[s]) for s in SOURCES])


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned rows of each board in source order."""
    return _per_source(spark, data_dir, profile.sample_rows)


# ---------------------------------------------------------------- export history

def export_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeats, items and superseded versions per export board; repeated
    rows are written to a quarantine table."""
    frames = []
    for source in SOURCES:
        name = EXPORT_TABLES[source]
        exports = read_export(spark, table_path(data_dir, name), source)
        history.repeated_rows(exports).write.parquet(job_dir(spark, f"quarantine/repeated_rows/{name}"))
        frames.append(history.export_row_audit(exports, name))
    return _union(frames)


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and changed items per board and export."""
    return _union([
        history.export_changes(read_export(spark, table_path(data_dir, EXPORT_TABLES[s]), s), EXPORT_TABLES[s])
        for s in SOURCES
    ])


def deal_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage changes of each deal between consecutive exports."""
    exports = read_export(spark, table_path(data_dir, "deal_board"), "deals")
    return history.deal_stage_transitions(exports, _require("stage", roles_of(exports)))


def trim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chat history after retention (long conversations keep their last 20)."""
    turns = spark.read.parquet(table_path(data_dir, "chat_turns"))
    return history.trim_history(turns.select("conv_id", "turn", "role", "text", "sent_at"))
