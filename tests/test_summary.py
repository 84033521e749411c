"""One aggregate per board gives the same tables as the single metrics."""

import datetime as dt

from tallyboard.operators import summary as S
from tallyboard.plans import jobs, report_jobs


def same(a, b):
    def plain(df):
        return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)

    return plain(a) == plain(b)


def test_tables_equal_the_single_metrics(spark, sf001):
    tables = report_jobs.metric_tables(spark, sf001)
    for name in ("deal_totals", "stage_distribution", "sector_counts", "revenue_by_sector", "status_counts", "top_clients", "active_work_count",
                 "board_quality_flags"):
        want = getattr(jobs, name)(spark, sf001)
        assert tables[name].columns == want.columns, name
        assert same(tables[name], want), name
    assert same(tables["takeaways"], report_jobs.takeaways(spark, sf001))


def test_summary_by_hand(spark):
    rows = [(1, 7, "Won", "a", 10.0), (2, 7, "Won", None, None), (3, 8, None, "a", 5.0), (4, 8, "", "b", None)]
    board = spark.createDataFrame(rows, "item_id long, board_id long, deal_stage string, sector string, deal_value double")
    found = S.board_summary(board, {"stage": "deal_stage", "sector": "sector", "client": None}, "deal_value")
    got = {(r["side"], r["label"]): (r["n"], r["n_valued"], None if r["total"] is None else float(r["total"]), r["n_missing"], r["n_cells"]) for r in found.collect()}
    assert got == {
        ("whole", None): (4, 2, 15.0, 4, 12), ("board", "7"): (2, 1, 10.0, 2, 6), ("board", "8"): (2, 1, 5.0, 2, 6),
        ("stage", "Won"): (2, 1, 10.0, 2, 6), ("stage", None): (1, 1, 5.0, 1, 3), ("stage", ""): (1, 0, None, 1, 3),
        ("sector", "a"): (2, 2, 15.0, 1, 6), ("sector", None): (1, 0, None, 2, 3), ("sector", "b"): (1, 0, None, 1, 3)}
    assert [tuple(r) for r in S.top_stage_by_value(found).collect()] == [("Won", 10.0)]
    empty = S.board_summary(board.limit(0), {"stage": "deal_stage"}, "deal_value")
    assert tuple(S.deal_totals(empty).first()) == (0, 0, 0.0, None)
    assert S.quality_flags(empty, "deals").first()["flag"] == "no data"


def test_report_reads_each_board_once_and_places_empty_boards(spark):
    none = spark.createDataFrame([], "item_id long, board_id long, status string, sector string, deal_stage string, customer string, deal_value double")
    deals = S.board_summary(none, {"stage": "deal_stage", "sector": "sector"}, "deal_value")
    work = S.board_summary(none, {"status": "status", "client": "customer"}, status="status")
    active = S.active_work_count(work)
    tables = {"board_quality_flags": S.quality_flags(deals, "deals").union(S.quality_flags(work, "work_orders")), "active_work_count": active,
              "takeaways": report_jobs.R.takeaways(S.top_stage_by_value(deals), S.top_sector_by_count(deals), active)}
    status = spark.createDataFrame([], "term string, board_id string, status string, n_bad_pages long, error string")
    lines = [r["kind"] for r in report_jobs.report_lines(tables, status, dt.date(2026, 6, 30)).orderBy("line_no").collect()]
    assert lines == ["title", "placeholder", "placeholder", "quality_flag", "quality_flag", "fallback"]
