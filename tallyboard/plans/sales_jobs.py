"""Jobs for the sales team: forecast, owners, delays, follow-up, odd values, named clients.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import parse_money
from tallyboard.functions.text import col_ref
from tallyboard.operators import chances, clients, sales, states, workload
from tallyboard.operators.clean import clean_table
from tallyboard.operators.history import column_drift
from tallyboard.plans import jobs
from tallyboard.plans.prepared import EXPORT_TABLES, clean_columns, load_current, prepare, table_path
from tallyboard.plans.report_jobs import user_questions
from tallyboard.sources.exports import DEAL_COLUMNS, EXPORT_KEYS, read_export
from tallyboard.sources.storage import input_dir, job_dir

log = logging.getLogger(__name__)


def coerce_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value column of both boards as amounts, even where too few parse to call it a money column."""
    frames = []
    for source in jobs.SOURCES:
        current = load_current(spark, data_dir, source)
        column = jobs.roles_of(current)["value"]
        frames.append(current.select(F.lit(source).alias("source"), "item_id", F.lit(column).alias("column"),
                                     parse_money(col_ref(column)).alias("value")))
    return reduce(DataFrame.unionByName, frames)


def deal_forecast_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected deal value per close month and stage.

    Probabilities are read from their text: a column of mostly plain numbers
    would otherwise have been cleaned as numbers, losing ``40%`` and ``high``.
    """
    board = prepare(spark, data_dir, "deals")
    return sales.forecast_by_stage(clean_table(board.current, [k for k in board.classes if k.column != "probability"]))


def owner_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open deals, won share and stage mix of every sales owner."""
    return sales.owner_pipeline(jobs.clean_deals_table(spark, data_dir))


def overdue_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late work orders per client and team, as of the latest export."""
    return sales.overdue_work_orders(jobs.clean_work_orders_table(spark, data_dir))


def won_deal_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first work order after each won deal; none where the work was never planned."""
    return sales.won_deal_follow_up(jobs.clean_deals_table(spark, data_dir), jobs.clean_work_orders_table(spark, data_dir))


def stage_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals and value per stage at the end of each month of exports."""
    return sales.stage_value_history(read_export(spark, table_path(data_dir, EXPORT_TABLES["deals"]), "deals"))


def deal_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals whose value is far out of line with their sector, with the text it was read from."""
    board = prepare(spark, data_dir, "deals")
    # Inside a struct the exported text passes the cleaning untouched.
    cleaned = clean_table(board.current.withColumn("exported", F.struct("deal_value")), board.classes)
    return sales.value_anomalies(cleaned.withColumn("value_raw", F.col("exported.deal_value")))


def client_question_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures from both boards for every client that a stored question names."""
    facts = jobs.cross_board_summary(spark, data_dir)
    questions = user_questions(spark.read.parquet(table_path(data_dir, "chat_turns")))
    return sales.clients_in_questions(questions, facts).join(facts, "client_key").select(
        "conv_id", "turn", "client_key", "n_deals", "total_value", "n_work", "n_active")


def board_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added, removed or retitled between successive responses of each board."""
    return column_drift(spark.read.parquet(table_path(data_dir, "column_responses")))


def _deal_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, table_path(data_dir, EXPORT_TABLES["deals"]), "deals")


def deal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that each deal was in and how long it held, kept in a persistent table."""
    columns = ["board_id", *[c for c in DEAL_COLUMNS if c not in EXPORT_KEYS]]
    return states.merge_history(spark, _deal_exports(spark, data_dir), columns, input_dir(spark, "tables/deal_history", data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many deals reached each stage, how long they stayed, and how they ended."""
    return states.stage_funnel(_deal_exports(spark, data_dir))


def open_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved the value of open deals each month."""
    return states.open_value_bridge(_deal_exports(spark, data_dir))


def won_deal_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost of the work that followed each won deal against the deal's value."""
    return workload.won_deal_margin(jobs.clean_deals_table(spark, data_dir), jobs.clean_work_orders_table(spark, data_dir))


def team_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and hours that each team has on its hands, week by week."""
    return workload.team_workload(jobs.clean_work_orders_table(spark, data_dir))


def client_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client names of both boards, each with the spelling that stands for the client."""
    return clients.client_matches(jobs.cross_board_summary(spark, data_dir))


def deal_win_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each open deal's chance of being won, and that of the closed deals held out to measure it.

    The measured error is logged and written beside the scores.
    """
    deals = clean_columns(spark, data_dir, "deals", lambda columns: ["owner", "sector", "deal_stage", "deal_value"])
    folder = job_dir(spark, "deal_win_scores")
    found = chances.win_scores(deals)
    found.write.parquet(f"{folder}/scores")
    found = spark.read.schema(found.schema).parquet(f"{folder}/scores")
    error = chances.score_error(found, chances.won_share(deals))
    error.write.parquet(f"{folder}/error")
    log.info("win scores of held-out deals: %s", spark.read.schema(error.schema).parquet(f"{folder}/error").first().asDict())
    return found.select("item_id", "kind", "win_score")
