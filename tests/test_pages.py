import datetime as dt
import json

from pyspark.sql import functions as F

from tallyboard.plans import api_jobs
from tallyboard.sources import pages as P

T0 = dt.datetime(2026, 6, 29, 8, 0, 0)
COLUMNS = [{"id": "s", "title": "Sector"}, {"id": "v", "title": "Deal Value"}, {"id": "n1", "title": "Notes"},
           {"id": "n2", "title": "Notes"}]


def item(i, sector, value, extra=None):
    cells = [{"id": "s", "text": sector}, {"id": "v", "text": value}] + (extra or [])
    return {"id": str(i), "name": f"Deal {i}", "group": {"id": "g", "title": "Open"}, "column_values": cells}


def first_page(board, items, cursor):
    return json.dumps({"data": {"boards": [{"id": board, "name": "Deals", "columns": COLUMNS,
                                            "items_page": {"cursor": cursor, "items": items}}]}})


def later_page(items, cursor):
    return json.dumps({"data": {"next_items_page": {"cursor": cursor, "items": items}}})


def landed(spark):
    """Made-up landed responses: two reads of board 1 (the newer one cut by a
    truncated page), an error read of board 2 and a listing."""
    rows = [
        (1, "1", "items", T0, 1, first_page("1", [item(1, "mines", "5 lakh")], "c1")),
        (1, "1", "next_items", T0, 2, later_page([item(2, "govt", "100")], None)),
        (2, "1", "items", T0 + dt.timedelta(hours=1), 1,
         first_page("1", [item(3, "oil", "$ 10"), item(4, "", "7")], "c2")),
        (2, "1", "items", T0 + dt.timedelta(hours=1), 1,
         first_page("1", [item(3, "oil", "$ 10"), item(4, "", "7")], "c2")),
        (2, "1", "next_items", T0 + dt.timedelta(hours=1), 2, later_page(
            [item(5, "oil", "TBD", [{"id": "n1", "text": "a"}, {"id": "n2", "text": "b"}, {"id": "zz", "text": "0"}])],
            "c3")),
        (2, "1", "next_items", T0 + dt.timedelta(hours=1), 3, '{"data": {"next_items_page": {"cursor": "c4", "it'),
        (2, "1", "next_items", T0 + dt.timedelta(hours=1), 4, later_page([item(9, "x", "1")], None)),
        (3, "2", "items", T0 + dt.timedelta(hours=2), 1, json.dumps({"errors": [{"message": "budget exhausted"}]})),
        (4, None, "boards", T0, 0, json.dumps({"data": {"boards": [
            {"id": "2", "name": "Work Orders", "board_kind": "public", "columns": []},
            {"id": "1", "name": "Enterprise Deal Pipeline", "board_kind": "public", "columns": COLUMNS}]}})),
    ]
    return spark.createDataFrame(
        rows, "fetch_id bigint, board_id string, request string, fetched_at timestamp_ntz, page_no int, body string")


def newest(spark):
    parsed = P.parse_pages(landed(spark))
    return parsed, P.explode_cells(P.newest_items(parsed)), P.read_summary(P.item_pages(parsed))


def test_newest_readable_read_stops_at_first_bad_page(spark):
    _, cells, summary = newest(spark)
    items = sorted({(r["page_no"], r["position"], r["item_id"]) for r in cells.collect()})
    assert items == [(1, 1, "3"), (1, 2, "4"), (2, 1, "5")]
    s = {r["fetch_id"]: r for r in summary.collect()}
    assert s[2]["cutoff"] == 3 and s[2]["readable"] and not s[3]["readable"]


def test_titles_resolve_from_page_one_and_unknown_ids_keep_themselves(spark):
    _, cells, _ = newest(spark)
    got = {(r["item_id"], r["column_id"]): (r["title"], r["text"]) for r in cells.collect()}
    assert got[("5", "zz")] == ("zz", "0")
    assert got[("5", "n1")] == ("Notes", "a") and got[("5", "n2")] == ("Notes", "b")
    assert got[("4", "s")] == ("Sector", None)


def test_load_status_per_board(spark):
    parsed = P.parse_pages(landed(spark))
    rows = {r["board_id"]: r for r in api_jobs.load_status_of(parsed, terms=("deal", "zzz")).collect()}
    assert rows["1"]["status"] == "loaded" and rows["1"]["n_items"] == 3 and rows["1"]["n_bad_pages"] == 1
    assert rows["2"]["status"] == "failed" and rows["2"]["n_items"] == 0 and "budget" in rows["2"]["error"]
    assert rows[None]["status"] == "not configured" and rows[None]["term"] == "zzz"


def test_find_boards_first_listed_match_ignoring_case(spark):
    parsed = P.parse_pages(landed(spark))
    catalog = parsed.filter("request = 'boards'").select(F.posexplode("r.data.boards").alias("p", "b")).select(
        F.col("b.id").alias("board_id"), F.col("b.name").alias("name"), (F.col("p") + 1).alias("position"))
    got = {r["term"]: r["board_id"] for r in api_jobs.find_boards_in(catalog, ("DEAL", "work order", "x")).collect()}
    assert got == {"DEAL": "1", "work order": "2", "x": None}


def test_bad_pages_are_quarantined_with_reasons(spark):
    parsed = P.parse_pages(landed(spark))
    reasons = {(r["fetch_id"], r["page_no"]): r["reason"] for r in P.bad_pages(parsed).collect()}
    assert reasons == {(2, 3): "unparsable", (3, 1): "error"}


def landed_dir(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed(spark).coalesce(1).write.parquet(f"{folder}/board_pages.parquet")
    return folder


def test_latest_snapshot_age_and_staleness(spark):
    folder = landed_dir(spark)
    as_of = T0 + dt.timedelta(hours=1, seconds=299)
    rows = {r["board_id"]: r for r in api_jobs.latest_snapshot(spark, folder, as_of=as_of).collect()}
    assert set(rows) == {"1"}
    assert rows["1"]["fetch_id"] == 2 and rows["1"]["age_seconds"] == 299 and not rows["1"]["stale"]
    assert rows["1"]["n_pages"] == 4
    later = api_jobs.latest_snapshot(spark, folder, as_of=T0 + dt.timedelta(hours=1, seconds=300)).collect()
    assert later[0]["stale"]


def test_page_landing_audit_counts_repeats_and_bad_pages(spark):
    folder = landed_dir(spark)
    rows = {r["fetch_id"]: r for r in api_jobs.page_landing_audit(spark, folder).collect()}
    assert (rows[2]["n_rows"], rows[2]["n_pages"], rows[2]["n_repeats"], rows[2]["n_unparsable"]) == (5, 4, 1, 1)
    assert rows[3]["n_errors"] == 1 and rows[3]["n_no_items"] == 0
    assert rows[4]["board_id"] is None and rows[4]["request"] == "boards"


def test_wide_table_takes_the_later_of_two_cells_with_one_title(spark):
    folder = landed_dir(spark)
    table = api_jobs.items_to_table(spark, folder)
    assert table.columns == ["board_id", "fetch_id", "page_no", "position", "item_id", "Item Name", "Group", "Sector", "Deal Value", "Notes", "zz"]
    rows = {r["item_id"]: r for r in table.collect()}
    assert set(rows) == {"3", "4", "5"}
    assert (rows["5"]["Notes"], rows["5"]["zz"], rows["5"]["Item Name"], rows["5"]["Group"]) == ("b", "0", "Deal 5", "Open")
    assert (rows["4"]["Sector"], rows["4"]["Deal Value"], rows["3"]["Notes"]) == (None, "7", None)


def test_items_are_never_shuffled(spark):
    folder = landed_dir(spark)
    for job in (api_jobs.scan_board_items, api_jobs.resolve_titles, api_jobs.items_to_table, api_jobs.flatten_cells):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert moved and "SortMergeJoin" not in plan and not any("items" in line.replace("n_items", "") for line in moved), job.__name__


def test_flatten_cells_covers_every_readable_page(spark):
    got = {(r["fetch_id"], r["page_no"], r["position"], r["cell_no"]): r["text"] for r in api_jobs.flatten_cells(spark, landed_dir(spark)).collect()}
    assert len(got) == 2 * 6 + 3 and got[(1, 2, 1, 1)] == "govt" and got[(2, 4, 1, 2)] == "1" and got[(2, 1, 2, 1)] is None


def board_page(board, name, columns, items):
    return json.dumps({"data": {"boards": [{"id": board, "name": name, "columns": [{"id": c, "title": c} for c in columns],
                                            "items_page": {"cursor": None, "items": [
                                                {"id": str(i), "name": f"i{i}", "column_values": [{"id": c, "text": t} for c, t in cells]}
                                                for i, cells in enumerate(items)]}}]}})


def load_folder(spark, work_body):
    """Made-up landed pages of a deals and a work-orders board with columns of their own."""
    import tempfile
    deals = [[("Deal Value", "5 lakh"), ("Close", "1/2/2024"), ("Sector", " mines "), ("Score", "1,200"), ("Deal Stage", "Won"), ("Empty date", "")],
             [("Deal Value", "TBD"), ("Close", "soon"), ("Sector", ""), ("Score", "7"), ("Deal Stage", " \t"), ("Deal Value", "")],
             [("Deal Value", "2"), ("Close", "2024-03-04"), ("Sector", "govt"), ("Score", "n/a"), ("Deal Stage", "Lead")]]
    listing = json.dumps({"data": {"boards": [{"id": "8", "name": "Work Orders"}, {"id": "9", "name": "Deals"}]}})
    rows = [(1, None, "boards", T0, 0, listing),
            (2, "9", "items", T0, 1, board_page("9", "Deals", ["Deal Value", "Close", "Sector", "Score", "Deal Stage", "Empty date"], deals)),
            (3, "8", "items", T0, 1, work_body)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "fetch_id bigint, board_id string, request string, fetched_at timestamp_ntz, page_no int, body string").write.parquet(
        f"{folder}/board_pages.parquet")
    return folder


def test_load_boards_types_each_board_by_its_own_columns(spark):
    work = board_page("8", "Work Orders", ["Score", "Close"], [[("Score", "high"), ("Close", "door")], [("Score", "low"), ("Close", "gate")]])
    folder = load_folder(spark, work)
    cells, status = api_jobs.load_boards_into(spark, folder, f"{folder}/out")
    got = {(r["board_id"], r["position"], r["title"]): (r["class"], r["text_value"], r["number_value"], r["time_value"]) for r in cells.collect()}
    assert len(got) == cells.count() == 20
    assert got["9", 1, "Deal Value"] == ("money", "5 lakh", 500000.0, None)
    assert got["9", 2, "Deal Value"] == ("money", None, None, None)  # the later, empty cell wins
    assert got["9", 1, "Close"] == ("date", "1/2/2024", None, dt.datetime(2024, 2, 1)) and got["9", 2, "Close"][3] is None
    assert [got["9", i, "Sector"][:2] for i in (1, 2, 3)] == [("sector", "Mining"), ("sector", None), ("sector", "Government")]
    assert [got["9", i, "Score"] for i in (1, 3)] == [("number", "1,200", 1200.0, None), ("number", "n/a", None, None)]
    assert got["9", 2, "Deal Stage"] == ("text", "", None, None) and got["9", 1, "Empty date"] == ("date", None, None, None)
    assert got["8", 1, "Score"] == ("text", "high", None, None) and got["8", 2, "Close"] == ("text", "gate", None, None)
    assert {r["board_id"]: r["status"] for r in status.collect()} == {"8": "loaded", "9": "loaded"}


def test_a_broken_board_leaves_the_other_loaded(spark):
    folder = load_folder(spark, '{"errors": [{"message": "no access"}]}')
    cells, status = api_jobs.load_boards_into(spark, folder, f"{folder}/out")
    assert {r[0] for r in cells.select("board_id").distinct().collect()} == {"9"}
    assert {r["board_id"]: (r["status"], r["error"]) for r in status.collect()} == {"9": ("loaded", None), "8": ("failed", "no access")}
