"""Report jobs: takeaways, the dated leadership report, the assistant digest,
prompts for stored questions, and writing the report out.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.text import col_ref, strip_ws
from tallyboard.operators import profile
from tallyboard.operators import report as R
from tallyboard.operators import summary as S
from tallyboard.operators.answers import check_numbers
from tallyboard.plans import api_jobs, jobs
from tallyboard.plans.prepared import prepare, table_path
from tallyboard.sources.storage import _fs, job_dir

SOURCE_LABELS = {"deals": "Deals", "work_orders": "Work Orders"}


def takeaways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short actionable takeaways with a fallback line."""
    return R.takeaways(jobs.top_stage_by_value(spark, data_dir), jobs.top_sector_by_count(spark, data_dir),
                       jobs.active_work_count(spark, data_dir))


def metric_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables behind the report.  Each cleaned board is read once, for a small summary that all tables come from."""
    work_dir, boards = job_dir(spark, "report_summaries"), {}
    for source, names in (("deals", ("stage", "sector")), ("work_orders", ("status", "client"))):
        clean = prepare(spark, data_dir, source).clean
        roles = jobs.roles_of(clean)
        found = S.board_summary(clean, {n: roles[n] for n in names}, roles["value"] if source == "deals" else None,
                                roles["status"] if source == "work_orders" else None)
        found.write.parquet(f"{work_dir}/{source}")
        boards[source] = spark.read.schema(found.schema).parquet(f"{work_dir}/{source}")
    deals, work = boards["deals"], boards["work_orders"]
    active = S.active_work_count(work)
    return {
        "deal_totals": S.deal_totals(deals),
        "stage_distribution": S.stage_distribution(deals),
        "sector_counts": S.label_counts(deals, "sector"),
        "revenue_by_sector": S.revenue_by_sector(deals),
        "status_counts": S.label_counts(work, "status"),
        "top_clients": S.label_counts(work, "client", k=10),
        "active_work_count": active,
        "board_quality_flags": R.union_all([S.quality_flags(boards[s], s) for s in jobs.SOURCES]),
        "takeaways": R.takeaways(S.top_stage_by_value(deals), S.top_sector_by_count(deals), active),
    }


def report_lines(tables: dict[str, DataFrame], status: DataFrame, as_of: dt.date) -> DataFrame:
    """The dated leadership report as numbered lines with their figures, from its metric tables and the load status."""
    spark = status.sparkSession
    title = spark.range(1).select(
        F.lit("title").alias("section"), F.lit("title").alias("kind"), F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("double").alias("amount"),
        F.lit(None).cast("double").alias("pct"),
        F.concat(F.lit("# Boards on "), F.date_format(F.lit(as_of), "MMMM dd, yyyy")).alias("line"),
        F.lit(0.0).alias("_o"))
    parts = [(0, title)]
    rows = {r["source"]: r["n_rows"] for r in tables["board_quality_flags"].filter("board_id IS NULL").collect()}
    if not rows["deals"]:
        parts.append((1, R.lines(spark.range(1), "deals", "placeholder", F.lit(0),
                                 line=F.lit("The deal board is empty."))))
    else:
        t = tables["deal_totals"]
        parts += [
            (1, R.lines(t, "deals", "n_deals", F.lit(0), n="n_deals",
                        line=F.concat(F.lit("- Deals: "), F.col("n_deals").cast("string")))),
            (1, R.lines(t, "deals", "total_value", F.lit(1), amount="total_value",
                        line=F.concat(F.lit("- Sum of deal values: "), R.rupees(F.col("total_value"))))),
            (1, R.lines(t, "deals", "avg_value", F.lit(2), amount="avg_value",
                        line=F.concat(F.lit("- Mean value of a deal: "), R.rupees(F.col("avg_value"))))),
            (2, R.lines(tables["stage_distribution"], "deals", "stage", "rank", subject="stage", n="n",
                        pct="pct", line=F.concat(F.lit("| "), F.col("stage"), F.lit(" | "), F.col("n").cast("string"),
                                                 F.lit(" | "), R.percent(F.col("pct")), F.lit(" |")))),
            (3, R.lines(tables["sector_counts"], "deals", "sector", "rank", subject="sector", n="n",
                        line=F.concat(F.lit("| "), F.col("sector"), F.lit(" | "), F.col("n").cast("string"),
                                      F.lit(" |")))),
            (4, R.lines(tables["revenue_by_sector"], "deals", "sector_revenue", "rank",
                        subject="sector", n="n_deals", amount="revenue",
                        line=F.concat(F.lit("| "), F.col("sector"), F.lit(" | "), R.rupees(F.col("revenue")),
                                      F.lit(" |")))),
        ]
    if not rows["work_orders"]:
        parts.append((5, R.lines(spark.range(1), "operations", "placeholder", F.lit(0),
                                 line=F.lit("The work-order board is empty."))))
    else:
        n_work = tables["active_work_count"].select(F.col("n_total").alias("n"))
        parts += [
            (5, R.lines(n_work, "operations", "n_work_orders", F.lit(0), n="n",
                        line=F.concat(F.lit("- Work orders: "), F.col("n").cast("string")))),
            (6, R.lines(tables["status_counts"], "operations", "status", "rank", subject="status",
                        n="n", line=F.concat(F.lit("| "), F.col("status"), F.lit(" | "), F.col("n").cast("string"),
                                             F.lit(" |")))),
            (7, R.lines(tables["top_clients"], "operations", "client", "rank", subject="client", n="n",
                        line=F.concat(F.lit("| "), F.col("client"), F.lit(" | "), F.col("n").cast("string"),
                                      F.lit(" |")))),
        ]
    flags = tables["board_quality_flags"].filter("board_id IS NULL")
    label = F.when(F.col("source") == "deals", "Deals").otherwise("Work Orders")
    issues = flags.filter(F.col("flag") != "ok")
    issue_lines = R.lines(
        issues, "quality", "quality_flag", F.when(F.col("source") == "deals", 0).otherwise(1), subject="source",
        n="n_rows", pct="missing_pct",
        line=F.when(F.col("flag") == "no data", F.concat(F.lit("- "), label, F.lit(": no rows")))
        .otherwise(F.concat(F.lit("- "), label, F.lit(": "), R.percent(F.col("missing_pct")),
                            F.lit(" of the cells are blank"))))
    ok_line = R.lines(
        issues.agg(F.count("*").alias("k")).filter("k = 0"), "quality", "quality_ok", F.lit(0),
        line=F.lit("- Both boards are filled in well enough."))
    parts += [(8, issue_lines), (8, ok_line)]
    parts.append((9, R.lines(
        tables["takeaways"], "takeaways", F.col("kind"), "line_no", subject="subject",
        n=F.when(F.col("kind").isin("top_sector", "active"), F.col("metric")),
        amount=F.when(F.col("kind") == "top_stage", F.col("metric")),
        line=F.concat(F.lit("- "), F.col("line")))))
    status = status.filter(F.col("status") != "loaded")
    who = F.coalesce(F.col("board_id"), F.concat(F.lit("search '"), F.col("term"), F.lit("'")))
    parts.append((10, R.lines(
        status, "load", "load_problem", F.lit(0), subject=F.coalesce("board_id", "term"), n="n_bad_pages",
        line=F.concat(F.lit("- Board "), who, F.lit(": "), F.col("status"),
                      F.when(F.col("error").isNotNull(), F.concat(F.lit(" ("), F.col("error"), F.lit(")")))
                      .otherwise(F.lit(""))))))
    return R.number_lines(parts)


def data_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text digest of both boards for the assistant, as numbered lines."""
    parts = []
    for i, source in enumerate(jobs.SOURCES):
        name = SOURCE_LABELS[source]
        clean = prepare(spark, data_dir, source).clean
        base = 10 * i
        shape = profile.table_shape(clean, source)
        parts.append((base + 0, R.lines(shape, source, "shape", F.lit(0), n="n_rows", line=F.concat(
            F.lit(f"## {name}: "), F.col("n_rows").cast("string"), F.lit(" rows; columns: "),
            F.array_join("columns", ", ")))))
        num = profile.numeric_profile(clean, source)
        parts.append((base + 1, R.lines(num, source, "numeric", F.lit(0), subject="column",
                                        n="n_non_null", amount="total", line=F.format_string(
            "- %s: total %s, mean %s, min %s, max %s (%d values)", F.col("column"), F.format_number("total", 2),
            F.format_number("mean", 2), F.format_number("min", 2), F.format_number("max", 2),
            F.col("n_non_null")))))
        cats = profile.category_breakdown(clean, source)
        parts.append((base + 2, R.lines(cats, source, "breakdown", "rank", subject="column", n="n",
                                        line=F.format_string("- %s = %s: %d", F.col("column"), F.col("value"),
                                                             F.col("n")))))
        if source == "deals":
            sv = jobs.sector_value_stats(spark, data_dir)
            parts.append((base + 3, R.lines(sv, source, "sector_value", F.lit(0), subject="sector", n="n_valued",
                                            amount="total", line=F.concat(
                F.lit("- sector "), F.col("sector"), F.lit(": total "), R.rupees(F.col("total")),
                F.lit(", mean "), R.rupees(F.col("mean")), F.lit(", "), F.col("n_valued").cast("string"),
                F.lit(" valued deals")))))
            st = jobs.stage_value_stats(spark, data_dir)
            parts.append((base + 4, R.lines(st, source, "stage_value", F.lit(0), subject="stage", n="n_valued",
                                            amount="total", line=F.concat(
                F.lit("- stage "), F.col("stage"), F.lit(": total "), R.rupees(F.col("total")), F.lit(", "),
                F.col("n_valued").cast("string"), F.lit(" valued deals")))))
        q = profile.quality_report(clean, source, name)
        parts.append((base + 5, R.lines(q, source, "quality", "line_no", subject="column", pct="value",
                                        line=F.col("line"))))
        sample = profile.sample_rows(clean, source)
        parts.append((base + 6, R.lines(sample, source, "sample_row", "rank", n="item_id",
                                        line=F.concat(F.lit("- "), F.col("row_json")))))
    return R.number_lines(parts)


def digest_text(spark: SparkSession, data_dir: str) -> str:
    """The digest as one text.  It is bounded by the table widths, the
    breakdown size and the sample size, never by the number of rows."""
    rows = data_context(spark, data_dir).orderBy("line_no").select("line").collect()
    return "\n".join(r[0] for r in rows)


def digest_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``figure`` that the digest states, and the numbers of its sample rows."""
    stated = [
        (jobs.table_shape, ["n_rows"]), (jobs.numeric_profile, ["total", "mean", "min", "max", "n_non_null"]),
        (jobs.category_breakdown, ["n"]), (jobs.sector_value_stats, ["total", "n_valued", "mean"]),
        (jobs.stage_value_stats, ["total", "n_valued"]), (jobs.quality_report, ["value"]),
    ]
    tables = [(job(spark, data_dir), columns) for job, columns in stated]
    for source in jobs.SOURCES:
        clean = prepare(spark, data_dir, source).clean
        tables.append((clean.orderBy(*profile.SOURCE_ORDER).limit(5), profile.numeric_columns(clean)))
    return R.union_all([
        table.select(F.explode(F.array(*[col_ref(c).cast("double") for c in columns])).alias("figure")) for table, columns in tables if columns])


def answer_number_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number in the assistant's stored answers, and whether the digest of the current data has it."""
    turns = spark.read.parquet(table_path(data_dir, "chat_turns"))
    answers = turns.where("role = 'model'").dropDuplicates(["conv_id", "turn"])
    work_dir = job_dir(spark, "digest_figures")
    digest_figures(spark, data_dir).write.parquet(f"{work_dir}/figures")
    return check_numbers(answers, spark.read.schema("figure double").parquet(f"{work_dir}/figures"))


def user_questions(turns: DataFrame) -> DataFrame:
    """The questions of stored conversations, trimmed; blank ones are left out, copies count once."""
    return (
        turns.filter(F.col("role") == "user").dropDuplicates(["conv_id", "turn"])
        .select("conv_id", "turn", strip_ws("text").alias("question"))
        .filter(F.col("question") != "")
    )


def assemble_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompts for stored user questions, carrying the digest and load caveats."""
    questions = user_questions(spark.read.parquet(table_path(data_dir, "chat_turns")))
    digest = digest_text(spark, data_dir)
    problems = api_jobs.load_status(spark, data_dir).filter(F.col("status") != "loaded").collect()
    caveats = [
        f"- Board {p['board_id'] or 'for search ' + repr(p['term'])} is {p['status']}"
        + (f": {p['error']}" if p["error"] else "")
        for p in problems
    ]
    caveat_text = ("Data caveats:\n" + "\n".join(caveats)) if caveats else "Data caveats: none"
    header = ("You answer questions about the sales pipeline and work orders using only the data "
              "summary below.")
    prompt = F.concat_ws("\n\n", F.lit(header), F.lit("Data summary:\n" + digest), F.lit(caveat_text),
                         F.concat(F.lit("Question: "), F.col("question")))
    return questions.select("conv_id", "turn", "question", prompt.alias("prompt"))


#: What the file puts above the first line of a section or table.
HEADINGS = {
    "n_deals": "## Deals",
    "stage": "### By stage\n\n| Stage | Deals | Share |\n|---|---|---|",
    "sector": "### By sector\n\n| Sector | Deals |\n|---|---|",
    "sector_revenue": "### Value by sector\n\n| Sector | Value |\n|---|---|",
    "n_work_orders": "## Operations",
    "status": "### By status\n\n| Status | Work orders |\n|---|---|",
    "client": "### Largest clients\n\n| Client | Work orders |\n|---|---|",
    "quality": "## Blank cells",
    "takeaways": "## In short",
    "load": "## Boards not loaded",
}


def with_headings(report: DataFrame) -> DataFrame:
    """``line_no`` and ``line`` of a report, each section and table under its heading."""
    block = F.when(F.col("section").isin("quality", "takeaways", "load"), F.col("section")).otherwise(F.col("kind"))
    heading = F.element_at(F.create_map(*[F.lit(x) for pair in HEADINGS.items() for x in pair]), F.col("block"))
    first = F.row_number().over(Window.partitionBy("block").orderBy("line_no")) == 1
    table = F.when(heading.endswith("|"), "\n").otherwise("\n\n")
    return report.withColumn("block", block).select(
        "line_no", F.when(first & heading.isNotNull(), F.concat(F.lit("\n"), heading, table, "line")).otherwise(F.col("line")).alias("line"))


def save_report(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None) -> tuple[DataFrame, str]:
    """Write the report as ``leadership_report_<ISO date>.md`` and, as Parquet,
    its lines and metric tables.

    Every run has a folder of its own under ``out_dir``, so a second run on the
    same day leaves the first one as it is.  Returns the lines and the file.
    """
    as_of = as_of or dt.date.today()
    run = f"{out_dir.rstrip('/')}/{dt.datetime.now():%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
    tables = {}
    for name, table in metric_tables(spark, data_dir).items():
        table.write.parquet(f"{run}/metrics/{name}")
        tables[name] = spark.read.schema(table.schema).parquet(f"{run}/metrics/{name}")
    report_lines(tables, api_jobs.load_status(spark, data_dir), as_of).write.parquet(f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    staging = f"{run}/_staging"
    with_headings(lines).coalesce(1).sortWithinPartitions("line_no").select("line").write.text(staging)
    fs, staging_path = _fs(spark, staging)
    part = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")][0]
    target = f"{run}/leadership_report_{as_of.isoformat()}.md"
    if not fs.rename(part, _fs(spark, target)[1]):
        raise OSError(f"cannot write {target}")
    fs.delete(staging_path, True)
    return lines, target


def leadership_report(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The dated leadership report, written out and returned as numbered lines with their figures."""
    return save_report(spark, data_dir, job_dir(spark, "reports"), as_of)[0]


def write_report_to(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Write the report and its metric tables under ``out_dir``; return the file's lines read back."""
    _, target = save_report(spark, data_dir, out_dir, as_of)
    # Read the file back whole and split it, so line order is exact.
    text = spark.read.text(target, wholetext=True)
    return text.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("i", "line")).select(
        (F.col("i") + 1).cast("int").alias("line_no"), "line")


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write today's report and metric tables under the checkpoint root."""
    return write_report_to(spark, data_dir, job_dir(spark, "reports"))
