"""Board listings, column responses and the roles they give, from made-up landed responses."""

import datetime as dt
import json

import pytest

from tallyboard.plans import api_jobs

T0 = dt.datetime(2026, 6, 29, 8)


def columns(*titles):
    return [{"id": f"c{i}", "title": t, "type": "text", "settings_str": "{}"} for i, t in enumerate(titles)]


def listing(*boards):
    return json.dumps({"data": {"boards": [{"id": i, "name": n, "board_kind": "public", "columns": c} for i, n, c in boards]}})


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    later = T0 + dt.timedelta(hours=1)
    rows = [
        (1, None, "boards", T0, 0, listing(("9", "Gone", []))),
        (2, None, "boards", later, 0, listing(("2", "Work", []), ("1", "Deals", columns("Owner", "Price")))),
        (3, None, "boards", later + dt.timedelta(hours=1), 0, '{"data": {"boa'),
        (4, "1", "columns", T0, 0, json.dumps({"data": {"boards": [{"columns": columns("Old")}]}})),
        (5, "1", "columns", later, 0, json.dumps({"data": {"boards": [{"columns": columns("Owner", "Deal Status", "Unit price", "Amount")}]}})),
        (6, "7", "columns", later, 0, json.dumps({"data": {"boards": []}})),
    ]
    spark.createDataFrame(rows, "fetch_id bigint, board_id string, request string, fetched_at timestamp_ntz, page_no int, body string"
                          ).write.parquet(f"{folder}/board_pages.parquet")
    spark.createDataFrame([], "item_id long, board_id long, client string, deal_value string").write.parquet(f"{folder}/deal_board.parquet")
    spark.createDataFrame([], "item_id long, notes string, State string").write.parquet(f"{folder}/work_order_board.parquet")
    return folder


def test_catalog_is_the_newest_readable_listing(spark, landed):
    later = T0 + dt.timedelta(hours=1)
    assert [tuple(r) for r in api_jobs.board_catalog(spark, landed).orderBy("position").collect()] == [
        ("2", "Work", "public", 1, 0, 2, later), ("1", "Deals", "public", 2, 2, 2, later)]


def test_columns_come_from_the_latest_response(spark, landed):
    found = api_jobs.board_columns(spark, landed).orderBy("position").collect()
    assert [(r.board_id, r.position, r.column_id, r.title) for r in found] == [
        ("1", 1, "c0", "Owner"), ("1", 2, "c1", "Deal Status"), ("1", 3, "c2", "Unit price"), ("1", 4, "c3", "Amount")]


def test_the_leftmost_matching_column_plays_a_role(spark, landed):
    assert {tuple(r) for r in api_jobs.bind_roles(spark, landed).collect()} == {
        ("deals", "value", "deal_value", 2), ("deals", "client", "client", 1), ("work_orders", "status", "State", 2),
        ("1", "value", "Unit price", 3), ("1", "stage", "Deal Status", 2), ("1", "status", "Deal Status", 2)}
