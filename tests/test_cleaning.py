"""Preparing boards: each text is parsed once, and jobs over few columns leave the others alone."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tallyboard.operators import clean
from tallyboard.plans import jobs, prepared, sales_jobs
from tallyboard.sources.exports import DEAL_COLUMNS, WORK_ORDER_COLUMNS


def write_deals(spark, folder, rows):
    """Made-up deals from (owner, stage, value, close date), in source order."""
    when = dt.datetime(2026, 1, 1)
    cells = [(i, 1, when, i, f"Deal {i}", None, owner, "Acme" if i % 2 else "acme ", "mines", stage, value, "40%", close, "2025-01-02 03:04:05", "3", " x ")
             for i, (owner, stage, value, close) in enumerate(rows, 1)]
    types = ["item_id long", "board_id long", "exported_at timestamp_ntz", "row_no int", *[f"{c} string" for c in DEAL_COLUMNS[4:]]]
    spark.createDataFrame(cells, ", ".join(types)).write.parquet(f"{folder}/deal_board.parquet")


DEALS = [("ann", "Won", "1.5 lakh", "01/02/2025"), ("bob", "Lead", "20", "2025-02-03"), ("ann", " Lost", "TBD", ""), ("cy", "Lead", None, "31/02/2025"),
         ("bob", "Won", "7", "5 Mar 2025")]


@pytest.fixture
def parsed_columns(monkeypatch):
    """The columns for which a whole board was parsed to decide their classes."""
    seen, decide = [], clean.decide_classes

    def spy(trimmed, *args, **options):
        seen.extend(clean.candidate_columns(trimmed))
        return decide(trimmed, *args, **options)

    monkeypatch.setattr(clean, "decide_classes", spy)
    monkeypatch.setattr(prepared, "decide_classes", spy)
    return seen


def test_columns_are_parsed_once(spark, tmp_path, parsed_columns):
    write_deals(spark, tmp_path, DEALS)
    board = prepared.prepare(spark, str(tmp_path), "deals")
    assert parsed_columns == ["deal_stage"]
    assert board.classes == clean.decide_classes(board.trimmed)
    assert {(r["column"], r.raw) for r in board.failures.collect()} == {("deal_value", "TBD"), ("close_date", "31/02/2025")}


def test_first_rows_that_are_unlike_the_others(spark, tmp_path, parsed_columns, monkeypatch):
    monkeypatch.setattr(prepared, "HEAD", 2)
    write_deals(spark, tmp_path, DEALS[:2] + [("ann", "Won", "soon", "later")] * 4)
    board = prepared.prepare(spark, str(tmp_path), "deals")
    assert board.classes == clean.decide_classes(board.trimmed)
    assert {k.column: k.cls for k in board.classes}["close_date"] == "text"
    assert [r[0] for r in board.clean.orderBy("item_id").select("close_date").collect()] == ["01/02/2025", "2025-02-03", *["later"] * 4]


def whole_board(*args):
    raise AssertionError("the whole board was cleaned")


def test_top_deals_leave_other_columns_alone(spark, tmp_path, monkeypatch):
    write_deals(spark, tmp_path, DEALS)
    monkeypatch.setattr(jobs, "prepare", whole_board)
    assert [(r["rank"], r.item_id, r.value) for r in jobs.top_deals(spark, str(tmp_path)).orderBy("rank").collect()] == [
        (1, 1, 150000.0), (2, 2, 20.0), (3, 5, 7.0)]


def test_win_scores_leave_other_columns_alone(spark, tmp_path, monkeypatch):
    write_deals(spark, tmp_path, DEALS)
    monkeypatch.setattr(jobs, "prepare", whole_board)
    assert {(r.item_id, r.kind) for r in sales_jobs.deal_win_scores(spark, str(tmp_path)).collect()} == {(2, "open"), (4, "open"), (5, "held out")}


def test_client_matches_leave_other_columns_alone(spark, tmp_path, monkeypatch):
    write_deals(spark, tmp_path, DEALS)
    # One made-up work order; every text is the client's name.
    types = ["item_id long", "board_id long", "exported_at timestamp_ntz", "row_no int", *[f"{c} string" for c in WORK_ORDER_COLUMNS[4:]]]
    work = spark.createDataFrame([(9, 2, dt.datetime(2026, 1, 1), 1, *["ACME"] * (len(types) - 4))], ", ".join(types))
    work.write.parquet(f"{tmp_path}/work_order_board.parquet")
    monkeypatch.setattr(jobs, "prepare", whole_board)
    assert [tuple(r) for r in sales_jobs.client_matches(spark, str(tmp_path)).collect()] == [("acme", "acme", 5, 1)]


def test_generated_code_for_cleaning_stays_short_enough_to_compile(spark, capsys):
    # The JVM never compiles a method of more than 8000 bytes of bytecode; it interprets each row instead.
    classes = {"start_date": "date", "end_date": "date", "amount_due": "money", "cost": "money", "hours": "number"}
    board = spark.createDataFrame([(i,) for i in range(3)], "item_id long").select(
        "item_id", *[F.lit(" 1,200 ").alias(c) for c in WORK_ORDER_COLUMNS[4:]]).localCheckpoint()
    cleaned = clean.clean_with_failures(board, [clean.ColumnClass(c, classes.get(c, "text"), 0, None) for c in WORK_ORDER_COLUMNS[6:]])
    cleaned.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
    assert [(r.cost, r.hours, r.customer, r.start_date) for r in cleaned.collect()] == [(1200, 1200.0, "1,200", None)] * 3
