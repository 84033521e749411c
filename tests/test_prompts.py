from tallyboard.plans import api_jobs, jobs, report_jobs


def test_prompts_carry_digest_caveats_and_question(spark, tmp_path, monkeypatch):
    # Invented chat turns: a copy, an answer and a blank question among them.
    turns = [(1, 1, "user", " How many deals? "), (1, 1, "user", " How many deals? "), (1, 2, "model", "Five."), (1, 3, "user", " \t")]
    spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").write.parquet(f"{tmp_path}/chat_turns.parquet")
    status = spark.createDataFrame([("1", None, "loaded", None), ("2", None, "failed", "budget exhausted")], "board_id string, term string, status string, error string")
    monkeypatch.setattr(report_jobs, "digest_text", lambda *_: "5 deals")
    monkeypatch.setattr(api_jobs, "load_status", lambda *_: status)
    [row] = report_jobs.assemble_prompts(spark, str(tmp_path)).collect()
    assert (row.conv_id, row.turn, row.question) == (1, 1, "How many deals?")
    assert row.prompt.split("\n\n")[1:] == ["Data summary:\n5 deals", "Data caveats:\n- Board 2 is failed: budget exhausted", "Question: How many deals?"]


def test_digest_states_the_figures_of_both_boards(spark, sf001):
    lines = report_jobs.data_context(spark, sf001).collect()
    assert sorted(r.line_no for r in lines) == list(range(1, len(lines) + 1))
    shapes = {r.source: r.n_rows for r in jobs.table_shape(spark, sf001).collect()}
    assert {r.section: r.n for r in lines if r.kind == "shape"} == shapes
    totals = {r.sector: r.total for r in jobs.sector_value_stats(spark, sf001).collect()}
    assert {r.subject: r.amount for r in lines if r.kind == "sector_value"} == totals
    assert sum(r.kind == "sample_row" for r in lines) == 10
