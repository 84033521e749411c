"""Profiles, quality lines and short lists, against values worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyboard.operators import metrics, profile

JAN, FEB = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


@pytest.fixture(scope="module")
def board(spark):
    rows = [(3, 20, FEB, 1, "c", "Acme ", Decimal("4.5"), "Lost"), (1, 10, JAN, 2, "a", "acme", Decimal("5.5"), "Won"), (2, 10, JAN, 1, "b", None, None, "")]
    return spark.createDataFrame(rows, "item_id long, board_id long, exported_at timestamp_ntz, row_no int, item_name string, client string, "
                                       "deal_value decimal(24,4), deal_stage string").coalesce(1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_shape_and_numbers_leave_out_the_export_keys(board):
    assert rows_of(profile.table_shape(board, "s")) == [("s", 3, 4, ["item_name", "client", "deal_value", "deal_stage"])]
    assert rows_of(profile.numeric_profile(board, "s")) == [("s", "deal_value", 10.0, 5.0, 4.5, 5.5, 2, 3)]
    assert rows_of(profile.numeric_profile(board.where("deal_value is null"), "s")) == []


def test_empty_text_is_a_filled_cell(board):
    assert rows_of(profile.completeness(board, "s")) == [("s", 3, 12, 2, pytest.approx(100 - 200 / 12))]
    assert rows_of(profile.completeness(board.limit(0), "s")) == [("s", 0, 0, 0, None)]


def test_boards_are_flagged_one_by_one(board):
    assert {r.board_id: (r.n_rows, r.missing_pct, r.flag) for r in profile.board_quality_flags(board, "s").collect()} == {
        None: (3, pytest.approx(200 / 12), "missing"), 10: (2, 25.0, "missing"), 20: (1, 0.0, "ok")}
    assert rows_of(profile.board_quality_flags(board.limit(0), "s")) == [("s", None, 0, None, "no data")]


def test_quality_lines_follow_the_table(board):
    lines = profile.quality_report(board, "s", "Deals").orderBy("line_no").collect()
    assert [(r.line_no, r.kind, r.column, r.value) for r in lines] == [
        (1, "records", None, 3.0), (2, "completeness", None, 83.3), (3, "missing", "client", 33.0), (4, "missing", "deal_value", 33.0)]
    assert [(r.line_no, r.kind) for r in profile.quality_report(board.limit(0), "s").collect()] == [(1, "no_data")]


def test_sample_rows_come_in_source_order(board):
    found = profile.sample_rows(board, "s", n=2).orderBy("rank").collect()
    assert [(r["rank"], r.item_id, r.row_no) for r in found] == [(1, 2, 1), (2, 1, 2)]
    assert json.loads(found[0].row_json) == {"item_name": "b", "client": None, "deal_value": None, "deal_stage": ""}


def test_largest_deals_and_labels(spark, board):
    deals = board.withColumn("sector", F.lit("Energy"))
    assert [(r["rank"], r.item_id, r.stage, r.value) for r in metrics.top_deals(deals).orderBy("rank").collect()] == [(1, 1, "Won", 5.5), (2, 3, "Lost", 4.5)]
    totals = spark.createDataFrame([("", 9), (None, 9), ("b", 5), ("a", 5), ("c", 1)], "stage string, total int")
    assert rows_of(metrics.top_by(totals, "stage", "total")) == [("a", 5)]


def test_work_beside_deals(spark, board):
    work = spark.createDataFrame([("ACME", "In Progress"), ("acme", "Done"), ("Bell", "In Progress"), ("", "In Progress"), (None, "Inactive")],
                                 "customer string, status string")
    assert rows_of(metrics.active_work_summary(work)) == [("In Progress", 3, 2)]
    both = metrics.cross_board_summary(board, work, metrics.client_key(F.col("client")), metrics.client_key(F.col("customer")), "client_key")
    assert rows_of(both) == [("acme", 2, 10.0, 2, 1), ("bell", 0, 0.0, 1, 1)]
