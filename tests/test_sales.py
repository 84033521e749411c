import datetime as dt
import json
import re
from decimal import Decimal

from pyspark.sql import functions as F

from tallyboard.operators import history, sales
from tallyboard.plans import jobs, sales_jobs


def day(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def deals(spark, rows):
    """Cleaned deals from (client, owner, sector, stage, value, probability, close date)."""
    return spark.createDataFrame(
        [(i + 1, c, o, se, st, None if v is None else Decimal(v), p, day(d), str(v)) for i, (c, o, se, st, v, p, d) in enumerate(rows)],
        "item_id bigint, client string, owner string, sector string, deal_stage string, deal_value decimal(24,4), "
        "probability string, close_date timestamp_ntz, value_raw string")


def test_probabilities_are_shares_percentages_or_words(spark):
    texts = ["40%", " 40 % ", "0.40", ".4", "40", "1", "1%", "100", "101", "150%", "High", "medium", "low", "n/a", "-5", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(sales.parse_probability(F.col("t")).cast("double")).collect()]
    assert got == [0.4, 0.4, 0.4, 0.4, 0.4, 1.0, 0.01, 1.0, None, None, 0.75, 0.5, 0.25, None, None, None, None]


def test_forecast_keeps_undated_deals_and_drops_blank_stages(spark):
    d = deals(spark, [("a", "x", "s", "Lead", 100, "50%", "2024-03-05"), ("a", "x", "s", "Lead", 10, "?", "2024-03-31"),
                      ("a", "x", "s", "Lead", None, "50%", None), ("a", "x", "s", "", 5, "50%", None), ("a", "x", "s", None, 5, "50%", None)])
    got = {tuple(r) for r in sales.forecast_by_stage(d).collect()}
    assert got == {(day("2024-03-01"), "Lead", 2, 110.0, 1, 50.0), (None, "Lead", 1, 0.0, 0, 0.0)}


def test_owner_pipeline_counts_every_deal_once(spark):
    d = deals(spark, [("a", "ann", "s", "Won", 5, None, None), ("a", "ann", "s", "WON", 5, None, None), ("a", "ann", "s", "lost", 5, None, None),
                      ("a", "ann", "s", None, 7, None, None), ("a", "ann", "s", "Lead", None, None, None),
                      ("a", "bob", "s", "Lead", 9, None, None), ("a", "", "s", "Lead", 9, None, None), ("a", None, "s", "Lead", 9, None, None)])
    ann, bob = sorted(sales.owner_pipeline(d).collect())
    assert (ann["n_open"], ann["open_value"], ann["n_won"], ann["n_lost"], ann["rank"]) == (2, 7.0, 2, 1, 2)
    assert abs(ann["won_pct"] - 200 / 3) < 1e-9 and [tuple(m) for m in ann["stage_mix"]] == [("won", 2), ("lead", 1), ("lost", 1)]
    assert (bob["n_open"], bob["won_pct"], bob["rank"]) == (1, None, 1)


def test_owners_are_ranked_in_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sales.owner_pipeline(deals(spark, [("a", f"o{i:03}", "s", "Lead", i * 7 % 50, None, None) for i in range(300)]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert "SinglePartition" not in found._jdf.queryExecution().toString()
    rows = found.collect()
    assert [r["rank"] for r in sorted(rows, key=lambda r: (-r["open_value"], r["owner"]))] == [*range(1, 301)]
    assert sales.owner_pipeline(deals(spark, [("a", "", "s", "Lead", 1, None, None)])).count() == 0


def work(spark, rows):
    """Cleaned work orders from (customer, team, status, start, end)."""
    return spark.createDataFrame(
        [(i + 1, c, t, s, day(a), day(b), day("2026-06-10T08:00:00")) for i, (c, t, s, a, b) in enumerate(rows)],
        "item_id bigint, customer string, group_title string, status string, start_date timestamp_ntz, end_date timestamp_ntz, exported_at timestamp_ntz")


def test_overdue_orders_are_past_their_end_and_not_completed(spark):
    w = work(spark, [("Acme ", "T", "Stuck", None, "2026-06-09"), ("ACME", "T", None, None, "2026-06-01"), ("acme", "T", "Done", None, "2026-06-01"),
                     ("acme", "T", "Not done", None, "2026-06-08"), ("acme", "T", "Stuck", None, "2026-06-10"), ("acme", "T", "Stuck", None, None),
                     ("", "", "Incomplete", None, "2026-06-09"), (None, None, "Stuck", None, "2026-06-09")])
    assert {tuple(r) for r in sales.overdue_work_orders(w).collect()} == {("acme", "T", 3, 9), (None, None, 2, 1)}
    assert sales.overdue_work_orders(w.limit(0)).count() == 0
    assert sales.overdue_work_orders(w, dt.date(2026, 6, 2)).collect()[0]["n_overdue"] == 1


def test_follow_up_is_the_first_order_from_the_close_date_on(spark):
    d = deals(spark, [("Acme", "x", "s", "Won", 1, None, "2026-01-10T15:00:00"), ("acme ", "x", "s", "won", 1, None, "2026-01-11"),
                      ("acme", "x", "s", "Won", 1, None, "2026-03-01"), ("acme", "x", "s", "Lead", 1, None, "2026-01-01"),
                      ("", "x", "s", "Won", 1, None, "2026-01-01"), ("acme", "x", "s", "Won", 1, None, None)])
    w = work(spark, [("ACME", "T", "s", "2026-02-01", None), ("acme", "T", "s", "2026-01-10", None), ("acme", "T", "s", "2026-01-10", None),
                     ("", "T", "s", "2026-01-05", None), ("acme", "T", "s", None, None)])
    got = {r["item_id"]: (r["work_item_id"], r["lag_days"]) for r in sales.won_deal_follow_up(d, w).collect()}
    assert got == {1: (2, 0), 2: (1, 21), 3: (None, None), 5: (None, None), 6: (None, None)}


def test_stage_history_counts_each_deal_in_its_latest_version(spark):
    rows = [(1, "2026-01-05", "Lead", "10"), (1, "2026-01-20", " Won ", "12"), (1, "2026-01-20", " Won ", "12"), (1, "2026-04-02", "Lost", "TBD"),
            (2, "2026-03-01", "Won", "1 lakh"), (3, "2026-01-01", "", "5")]
    e = spark.createDataFrame([(i, day(t), s, v) for i, t, s, v in rows], "item_id bigint, exported_at timestamp_ntz, deal_stage string, deal_value string")
    got = {(r["period"].month, r["stage"]): (r["n"], r["n_valued"], r["total"]) for r in sales.stage_value_history(e).collect()}
    assert got == {(1, "Won"): (1, 1, 12.0), (2, "Won"): (1, 1, 12.0), (3, "Won"): (2, 2, 100012.0), (4, "Won"): (1, 1, 100000.0), (4, "Lost"): (1, 0, 0.0)}


def test_last_month_of_stage_history_equals_the_current_stages(spark, sf001):
    h = sales_jobs.stage_value_history(spark, sf001)
    last = h.agg(F.max("period")).first()[0]
    now = {r["stage"]: (r["n_valued"], r["total"]) for r in h.where(F.col("period") == last).collect()}
    assert now == {r["stage"]: (r["n_valued"], r["total"]) for r in jobs.stage_value_stats(spark, sf001).collect()}


def test_anomalies_lie_outside_the_fences_of_their_sector(spark):
    values = [10, 10, 20, 40, 40, 40, 1000, 1, -3]  # eight positive ones: q1 is the 2nd, q3 the 6th
    d = deals(spark, [("a", "x", "", "Lead", v, None, None) for v in values] + [("a", "x", "E", "Lead", 0, None, None), ("a", "x", None, "Lead", None, None, None)])
    got = {(r["sector"], r["kind"], r["value"], r["q1"], r["q3"]) for r in sales.value_anomalies(d).collect()}
    assert got == {(None, "high", 1000.0, 10.0, 40.0), (None, "low", 1.0, 10.0, 40.0), (None, "not positive", -3.0, 10.0, 40.0), ("E", "not positive", 0.0, None, None)}


def test_quartiles_do_not_order_a_whole_sector(spark):
    values = [round(1.013 ** (i * 37 % 900), 4) for i in range(900)] + [5000] * 77
    found = sales.value_anomalies(deals(spark, [("a", "x", "E", "Lead", str(v), None, None) for v in [*values, 10 ** 9]]))
    assert not re.search(r"windowspecdefinition\(sector#\d+, value#", found._jdf.queryExecution().toString())
    ordered = sorted([*values, 10 ** 9])
    assert {(r["q1"], r["q3"]) for r in found.collect()} == {tuple(float(ordered[-(-i * len(ordered) // 4) - 1]) for i in (1, 3))}


def test_clients_are_named_by_whole_words_and_the_longest_name(spark):
    clients = spark.createDataFrame([("acme",), ("acme steel",), ("steel",), ("b & co.",), ("(x)",)], "client_key string")
    # Questions made up for this test.
    asked = ["How is ACME Steel doing?", "acme steel, and acme", "acmes or steelworks", "What of B & Co.?", "b & co.x", "f(x)", "see (x)", "none"]
    q = spark.createDataFrame([(1, i, t) for i, t in enumerate(asked)], "conv_id bigint, turn int, question string")
    got = {(r["turn"], r["client_key"]) for r in sales.clients_in_questions(q, clients).collect()}
    assert got == {(0, "acme steel"), (1, "acme steel"), (1, "acme"), (3, "b & co."), (6, "(x)")}
    assert sales.clients_in_questions(q, clients.limit(0)).count() == 0


def test_column_drift_skips_broken_responses_and_crosses_days(spark):
    def body(*columns):
        return json.dumps({"data": {"boards": [{"columns": [{"id": i, "title": t} for i, t in columns]}]}})

    # Responses made up for this test; one is cut off on purpose.
    rows = [(1, 1, "2026-01-01T08:00:00", body(("a", "A"), ("b", None))), (2, 1, "2026-01-01T09:00:00", body(("a", "A"), ("b", None))[:-9]),
            (3, 1, "2026-01-01T09:00:00", body(("a", "old"), ("b", None), ("a", "a"))), (3, 1, "2026-01-01T09:00:00", body(("a", "old"), ("b", None), ("a", "a"))),
            (4, 1, "2026-01-09T08:00:00", body(("c", "C"), ("a", "a"))), (5, 1, "2026-01-09T08:00:00", body()), (6, 1, "2026-01-10T08:00:00", '{"data": {"boards": []}}'),
            (7, 2, "2026-01-01T08:00:00", body(("a", "A")))]
    df = spark.createDataFrame([(f, b, day(t), x) for f, b, t, x in rows], "fetch_id bigint, board_id bigint, fetched_at timestamp_ntz, body string")
    got = {(r["fetch_id"], r["column_id"], r["change"], r["from_title"], r["to_title"]) for r in history.column_drift(df).collect()}
    assert got == {(3, "a", "retitled", "A", "a"), (4, "b", "removed", None, None), (4, "c", "added", None, "C"),
                   (5, "a", "removed", "a", None), (5, "c", "removed", "C", None)}


def test_dates_count_one_by_one_where_most_of_a_column_does_not_parse(spark, sf001):
    """Made-up boards on which two thirds of the dates read TBD, so that their columns stay text."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, dates in (("deal_board", ["close_date"]), ("work_order_board", ["start_date", "end_date"])):
        board = spark.read.parquet(f"{sf001}/{name}.parquet")
        board = board.withColumns({c: F.when(F.col("item_id") % 3 > 0, "TBD").otherwise(F.lit("05/03/2026")) for c in dates})
        board.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    deals = jobs.clean_deals_table(spark, folder)
    assert dict(deals.dtypes)["close_date"] == "string"
    dated = deals.filter("item_id % 3 = 0").count()
    found = jobs.revenue_by_period(spark, folder).collect()
    assert [(r["period"], r["n"]) for r in found] == [(day("2026-03-01"), dated)]
    assert [r["period"] for r in jobs.work_orders_by_period(spark, folder).collect()] == [day("2026-03-01")]
    forecast = sales_jobs.deal_forecast_by_stage(spark, folder)
    assert {r[0] for r in forecast.select("period").distinct().collect()} == {None, day("2026-03-01")}
    assert sales_jobs.overdue_work_orders(spark, folder).agg(F.sum("n_overdue")).first()[0] > 0
    follow_up = sales_jobs.won_deal_follow_up(spark, folder)
    assert follow_up.filter("close_date IS NULL AND work_item_id IS NOT NULL").isEmpty() and not follow_up.filter("lag_days = 0").isEmpty()


def test_jobs_of_one_or_two_columns_do_not_clean_whole_boards(spark, monkeypatch):
    """Made-up boards of three items."""
    import tempfile

    from tallyboard.sources.exports import EXPORT_LAYOUTS

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cells = {"client": "Acme", "customer": "Acme", "sector": "Oil", "deal_value": "10", "amount_due": "7"}
    types = {"item_id": "bigint", "board_id": "bigint", "exported_at": "timestamp_ntz", "row_no": "int"}
    for layout, name in (("deals", "deal_board"), ("work_orders", "work_order_board")):
        columns = EXPORT_LAYOUTS[layout]
        values = [F.col("id") if c in types and c != "exported_at" else F.lit("2026-03-05" if c == "exported_at" else cells.get(c)) for c in columns]
        spark.range(3).select(*[v.cast(types.get(c, "string")).alias(c) for c, v in zip(columns, values, strict=True)]).write.parquet(f"{folder}/{name}.parquet")

    def whole(*_):
        raise AssertionError("the whole board was prepared")

    monkeypatch.setattr(jobs, "prepare", whole)
    monkeypatch.setattr(sales_jobs, "prepare", whole)
    assert [tuple(r) for r in jobs.top_clients(spark, folder).collect()] == [("Acme", 3, 1)]
    assert [r[0] for r in jobs.approx_value_quantiles(spark, folder).collect()] == ["Energy"]
    assert sorted((r["source"], r["item_id"], int(r["value"])) for r in sales_jobs.coerce_measure(spark, folder).collect()) == [
        *[("deals", i, 10) for i in range(3)], *[("work_orders", i, 7) for i in range(3)]]
