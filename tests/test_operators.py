import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tallyboard.operators import clean, history, metrics, profile
from tallyboard.operators import report as R
from tallyboard.sources.exports import ExportSchemaError, read_export

T0 = dt.datetime(2026, 1, 1)


def board(spark, cols: dict[str, list], n: int | None = None):
    """A tiny export: keys plus the given text columns."""
    n = n or len(next(iter(cols.values())))
    rows = [(i + 1, 7, T0 + dt.timedelta(minutes=i), i + 1, f"Item {i}", "G", *[cols[c][i] for c in cols])
            for i in range(n)]
    schema = "item_id bigint, board_id bigint, exported_at timestamp_ntz, row_no int, item_name string, " \
             "group_title string, " + ", ".join(f"`{c}` string" for c in cols)
    return spark.createDataFrame(rows, schema)


def classes(df):
    return {k.column: k.cls for k in clean.decide_classes(clean.trim_text(df))}


def test_classes_guard_keyword_matches_with_parse_ratio(spark):
    df = board(spark, {
        "vendor": ["Acme", "Bolt", "Crane", None],            # "end" is a date keyword; names do not parse
        "amount_due": ["₹500", "$ 20", "1 lakh", "TBD"],      # "due" is a date keyword; money parses
        "deal_stage": ["Won", "Lead", "Won", "Lost"],          # "deal" is a money keyword; stages do not parse
        "close_date": ["03/04/2024", "2024-03-04", "x", None],
        "hours": ["1,204.5", "3", "TBC", "7"],
        "industry": ["mines", "govt", None, "x"],
        "empty_date": [None, None, None, None],
    })
    got = classes(df)
    assert got == {"vendor": "text", "amount_due": "money", "deal_stage": "text", "close_date": "date",
                   "hours": "number", "industry": "sector", "empty_date": "date"}


def test_infer_numeric_needs_more_than_sixty_percent_of_first_twenty(spark):
    def col_with(k):
        return [str(i) for i in range(k)] + ["x"] * (20 - k) + ["1"] * 10   # later values are outside the sample
    for k, want in ((12, False), (13, True)):
        df = board(spark, {"metric": col_with(k)})
        row = clean.infer_numeric(clean.trim_text(df), ["metric"]).collect()[0]
        assert (row["n_sampled"], row["n_numeric"], row["is_numeric"]) == (20, k, want)


def test_clean_keeps_rows_and_is_idempotent(spark):
    df = board(spark, {"sector": [" OIL & GAS ", "   ", "", None], "deal_value": ["5 lakh", "TBD", "", None],
                       "close_date": ["03/04/2024", "31/02/2024", "2024-03-04", "unknown"],
                       "notes": ["  hi ", "   ", "", None]})
    once = clean.clean_table(df)
    twice = clean.clean_table(once)
    assert once.count() == df.count()
    # Re-cleaning changes nothing except that a whitespace-only cell, already
    # cleaned to "", now reads as an empty cell and becomes null.
    blank_to_null = once.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                  if t == "string" else F.col(c) for c, t in once.dtypes])
    assert sorted(blank_to_null.collect()) == sorted(twice.collect())
    rows = {r["item_id"]: r for r in once.collect()}
    assert rows[1]["sector"] == "Energy" and rows[2]["sector"] == "" and rows[3]["sector"] is None
    assert rows[1]["deal_value"] == Decimal("500000.0000") and rows[2]["deal_value"] is None
    assert rows[1]["close_date"] == dt.datetime(2024, 4, 3) and rows[2]["close_date"] is None
    assert rows[2]["notes"] == "" and rows[3]["notes"] is None


def test_parse_failures_count_only_non_empty_values(spark):
    df = board(spark, {"deal_value": ["5 lakh", "TBD", "", None, "  "]})
    ks = clean.decide_classes(clean.trim_text(df))
    report = clean.unparsed_values_report(ks, clean.parse_failures(df, ks), "deals").collect()[0]
    assert (report["n_values"], report["n_failed"]) == (2, 1)


def deals(spark, rows):
    return spark.createDataFrame(
        [(i + 1, b, s, st, None if v is None else Decimal(v)) for i, (b, s, st, v) in enumerate(rows)],
        "item_id bigint, board_id bigint, sector string, deal_stage string, deal_value decimal(24,4)")


def test_stage_shares_use_all_deals_and_blank_labels_hide_after_ranking(spark):
    d = deals(spark, [(1, "A", "Won", 10), (1, "A", "Won", None), (1, "B", "Open", 5), (1, None, None, 1),
                      (1, "", "", 3), (1, "", "", 3)])
    sd = {r["stage"]: r for r in metrics.stage_distribution(d).collect()}
    assert set(sd) == {"Won", "Open"}
    # "" ties with Won at 2 and sorts first, so it takes rank 1 before being hidden.
    assert sd["Won"]["pct"] == 100 * 2 / 6 and sd["Won"]["rank"] == 2 and sd["Open"]["rank"] == 3
    rev = {r["sector"]: r for r in metrics.revenue_by_sector(d).collect()}
    assert rev["A"]["revenue"] == 10.0 and rev["A"]["n_valued"] == 1 and rev["A"]["n_deals"] == 2
    total = metrics.deal_totals(d).collect()[0]
    unlabelled = 1 + 3 + 3
    assert sum(r["revenue"] for r in rev.values()) + unlabelled == total["total_value"]


def test_all_null_values_sum_to_zero_with_null_mean(spark):
    d = deals(spark, [(1, "A", "Won", None), (1, "A", "Won", None)])
    stats = metrics.value_stats(d, "sector", "sector").collect()[0]
    assert stats["total"] == 0.0 and stats["n_valued"] == 0 and stats["mean"] is None
    totals = metrics.deal_totals(d).collect()[0]
    assert totals["total_value"] == 0.0 and totals["avg_value"] is None


def test_top_clients_hides_blank_after_the_cut(spark):
    rows = [("", i) for i in range(5)] + [(f"c{k}", i) for k in range(12) for i in range(4 - k % 3)]
    w = spark.createDataFrame(rows, "customer string, i int")
    top = metrics.top_clients(w, "customer", k=10).collect()
    assert len(top) == 9 and top[0]["rank"] == 2 and all(r["client"] != "" for r in top)


def test_rollup_levels_add_up(spark):
    d = deals(spark, [(1, "A", "Won", 10), (1, "A", "Lead", 5), (1, "B", "Won", None), (1, "", "Won", 7)])
    r = metrics.sector_stage_rollup(d).collect()
    by = {(x["level"], x["sector"], x["stage"]): x for x in r}
    assert by[("all", None, None)]["total"] == 15.0 and by[("all", None, None)]["n"] == 3
    assert by[("sector", "A", None)]["n"] == 2 and by[("sector_stage", "B", "Won")]["total"] == 0.0


def test_takeaways_fallback_only_when_nothing_applies(spark):
    empty_stage = spark.createDataFrame([], "stage string, total double")
    empty_sector = spark.createDataFrame([], "sector string, n bigint")
    zero = spark.createDataFrame([(0, 5)], "n_active bigint, n_total bigint")
    rows = R.takeaways(empty_stage, empty_sector, zero).collect()
    assert [r["kind"] for r in rows] == ["fallback"]
    some = spark.createDataFrame([(3, 5)], "n_active bigint, n_total bigint")
    assert [r["kind"] for r in R.takeaways(empty_stage, empty_sector, some).collect()] == ["active"]


def test_missing_share_threshold_is_strictly_above(spark):
    df = spark.createDataFrame([(i, None if i < 3 else "x", None if i < 4 else "y") for i in range(10)],
                               "item_id bigint, a string, b string")
    flags = {r["column"]: r["flagged"] for r in profile.missing_by_column(df, "t", 30).collect()}
    assert flags == {"a": False, "b": True}


def test_categorical_breakdown_between_two_and_twenty(spark):
    df = spark.createDataFrame([(i, "x", str(i % 2), str(i % 21), str(i % 20)) for i in range(42)],
                               "item_id bigint, one string, two string, many string, twenty string")
    got = {r["column"]: r["is_categorical"] for r in profile.distinct_counts(df, "t").collect()}
    assert got == {"one": False, "two": True, "many": False, "twenty": True}
    cats = profile.category_breakdown(df, "t").collect()
    assert {r["column"] for r in cats} == {"two", "twenty"} and max(r["rank"] for r in cats) == 15


def test_trim_history_keeps_last_twenty_of_long_conversations(spark):
    rows = [(1, t, "user", "q", T0) for t in range(1, 43)] + [(2, t, "user", "q", T0) for t in range(1, 41)]
    rows.append((1, 42, "user", "q", T0))  # a landed copy counts once
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, sent_at timestamp_ntz")
    kept = history.trim_history(turns)
    got = {r["conv_id"]: r["n"] for r in kept.groupBy("conv_id").agg(F.count("*").alias("n")).collect()}
    assert got == {1: 20, 2: 40}
    assert kept.filter("conv_id = 1").agg(F.min("turn")).collect()[0][0] == 23


def test_approx_distinct_is_close_and_exact_when_small(spark):
    df = spark.createDataFrame([(i, str(i % 7), f"v{i}", None) for i in range(3000)],
                               "item_id bigint, small string, large string, empty string")
    est = {r["column"]: r["approx_distinct"] for r in profile.approx_distinct_counts(df, "t").collect()}
    assert est["small"] == 7 and est["empty"] == 0
    assert abs(est["large"] - 3000) <= 0.05 * 3000


def test_approx_quantiles_are_present_values_near_their_rank(spark):
    d = spark.createDataFrame([(i, "A", Decimal(i)) for i in range(1, 1001)],
                              "item_id bigint, sector string, deal_value decimal(24,4)")
    q = metrics.approx_value_quantiles(d).collect()[0]
    assert q["n_valued"] == 1000
    for p, v in ((0.25, q["p25"]), (0.5, q["p50"]), (0.75, q["p75"])):
        assert v == int(v) and abs(v - p * 1000) <= 10


def test_export_files_lacking_a_column_are_rejected(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = spark.read.parquet(os.path.join(sf001, "work_order_board.parquet")).limit(5)
    full.coalesce(1).write.parquet(f"{folder}/good")
    full.drop("hours").coalesce(1).write.parquet(f"{folder}/bad")
    assert read_export(spark, folder, "work_orders").count() == 5
    with pytest.raises(ExportSchemaError):
        read_export(spark, f"{folder}/bad", "work_orders")


def test_failed_cells_come_with_the_cleaned_rows(spark):
    df = board(spark, {"deal_value": ["10", " x ", " ", None], "close_date": ["TBD", "2026-03-05", "", "soon"]})
    ks = [clean.ColumnClass("deal_value", "money", 2, 1), clean.ColumnClass("close_date", "date", 3, 1)]
    both = clean.clean_with_failures(df, ks)
    assert both.drop("_failures").collect() == clean.clean_table(df, ks).collect()
    assert {tuple(r) for r in clean.failures_of(both).collect()} == {
        (2, "deal_value", "money", "x"), (1, "close_date", "date", "TBD"), (4, "close_date", "date", "soon")}


def test_first_values_are_found_without_ranking_the_table(spark):
    df = board(spark, {"metric": ["1", None, "2"], "note": ["a", "b", "c"]})
    found = clean.infer_numeric(df, ["metric", "note"])
    assert {tuple(r) for r in found.collect()} == {("metric", 2, 2, True), ("note", 3, 0, False)}
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
