"""Exports and landed pages in the forms that real landings take."""

import datetime as dt
import json
import os

import pytest

from tallyboard.functions.dates import parse_date
from tallyboard.operators import metrics
from tallyboard.plans import api_jobs, jobs, report_jobs
from tallyboard.sources import exports
from tallyboard.sources import pages as P
from tallyboard.streaming import exports as SE


def test_iso_dates_need_two_digits(spark):
    df = spark.createDataFrame([("2024-03-04",), ("2024-3-4",), ("2024-03-04 9:00:00",)], "s string")
    assert [r[0] for r in df.select(parse_date("s")).collect()] == [dt.datetime(2024, 3, 4), None, None]


def test_value_column_that_stayed_text(spark):
    # Made-up deals of a young pipeline: most values are not known yet.
    deals = spark.createDataFrame([("A", "TBD"), ("A", "1.5 lakh"), ("B", "TBD"), ("B", None)], "sector string, deal_value string")
    total = metrics.deal_totals(deals).first()
    assert (total.n_deals, total.n_valued, total.total_value) == (4, 1, 150000.0)
    assert [(r.sector, r.revenue) for r in metrics.revenue_by_sector(deals).collect()] == [("A", 150000.0), ("B", 0.0)]


def test_export_folder_with_a_file_that_lacks_a_column(spark, sf001, tmp_path):
    deals = spark.read.parquet(os.path.join(sf001, "deal_board.parquet"))
    folder = str(tmp_path / "deal_board.parquet")
    deals.repartition(5).write.parquet(folder)
    assert exports.read_export(spark, folder, "deals").count() == deals.count()
    deals.drop("sector").coalesce(1).write.mode("append").parquet(folder)
    with pytest.warns(UserWarning, match="lacks sector"):
        assert exports.read_export(spark, folder, "deals").count() == deals.count()


def test_stream_reads_a_folder_of_part_files(spark, sf001, tmp_path):
    deals = spark.read.parquet(os.path.join(sf001, "deal_board.parquet"))
    deals.repartition(3).write.parquet(str(tmp_path / "deal_board.parquet"))
    got = SE.stream_revenue_by_sector(spark, str(tmp_path), str(tmp_path / "state"))
    assert sorted(map(tuple, got.collect())) == sorted(tuple(r[c] for c in got.columns) for r in jobs.revenue_by_sector(spark, sf001).collect())


def test_load_status_of_broken_reads(spark):
    # Made-up responses: an empty body, errors beside items, and a read without its page 1.
    at = dt.datetime(2026, 1, 1)
    items = [{"id": "1", "name": "a", "column_values": []}]
    both = {"data": {"next_items_page": {"cursor": None, "items": items}}, "errors": [{"message": "slow down"}]}
    first = {"data": {"boards": [{"id": "2", "columns": [], "items_page": {"cursor": "c", "items": items}}]}}
    rows = [(1, "1", "items", at, 1, ""), (2, "2", "items", at, 1, json.dumps(first)), (2, "2", "next_items", at, 2, json.dumps(both)),
            (3, "3", "next_items", at, 2, json.dumps(both))]
    parsed = P.parse_pages(spark.createDataFrame(rows, "fetch_id long, board_id string, request string, fetched_at timestamp, page_no int, body string"))
    got = {r.board_id: r for r in api_jobs.load_status_of(parsed).where("board_id IS NOT NULL").collect()}
    assert got["1"].status == "failed" and got["1"].n_bad_pages == 1
    assert (got["2"].status, got["2"].n_items, got["2"].n_bad_pages, got["2"].error) == ("loaded", 2, 1, "slow down")
    assert "3" in got
    bare = P.newest_items(parsed)
    assert bare.where("board_id = '2'").count() == 2


def test_report_twice_a_day(spark, sf001, tmp_path):
    day = dt.date(2026, 1, 2)
    first = report_jobs.write_report_to(spark, sf001, str(tmp_path), day)
    second = report_jobs.write_report_to(spark, sf001, str(tmp_path), day)
    lines = [r.line for r in first.orderBy("line_no").collect()]
    assert lines == [r.line for r in second.orderBy("line_no").collect()]
    assert lines[0] == "# Boards on January 02, 2026" and lines.count("| Sector | Deals |") == 1
    assert lines.index("## Deals") < lines.index("### By stage") < lines.index("## Operations") < lines.index("## In short")
