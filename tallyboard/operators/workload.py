"""The work behind the deals: what it cost, and how much of it each team has on its hands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.numbers import parse_number
from tallyboard.functions.text import strip_ws
from tallyboard.operators.metrics import client_key, coerce_dates, coerce_measure


def won_deal_margin(deals: DataFrame, work: DataFrame) -> DataFrame:
    """Each won deal with the number and cost of the work that followed it, and a last row for all other work.

    A work order belongs to the client's won deal that closed last before it starts
    or on that day.  Deals and work are first reduced to one row per client and day,
    so a client's timeline never holds more than two rows a day.
    """
    deals = coerce_dates(coerce_measure(deals, "deal_value"), "close_date")
    work = coerce_dates(coerce_measure(work, "cost"), "start_date")
    won = deals.where(F.lower("deal_stage") == "won").select(
        "item_id", client_key(F.col("client")).alias("client_key"), "close_date", "deal_value")
    closes = won.where("client_key IS NOT NULL AND close_date IS NOT NULL").groupBy(
        "client_key", F.col("close_date").cast("date").alias("day")).agg(F.min("item_id").alias("deal"))
    orders = work.groupBy(client_key(F.col("customer")).alias("client_key"), F.col("start_date").cast("date").alias("day")).agg(
        F.count("*").alias("n"), F.sum("cost").alias("cost"))
    dated = F.col("client_key").isNotNull() & F.col("day").isNotNull()
    so_far = Window.partitionBy("client_key").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        closes.unionByName(orders.where(dated), allowMissingColumns=True)
        .withColumn("owner", F.last("deal", ignorenulls=True).over(so_far)).where("n IS NOT NULL").select("owner", "n", "cost")
        .union(orders.where(~dated).select(F.lit(None).cast("long"), "n", "cost"))
    )
    sums = placed.groupBy("owner").agg(F.sum("n").alias("n_work"), F.sum("cost").alias("cost"))
    n_work, cost = F.coalesce("n_work", F.lit(0)).alias("n_work"), F.coalesce("cost", F.lit(0))
    followed = won.join(sums.where("owner IS NOT NULL"), F.col("item_id") == F.col("owner"), "left").select(
        "item_id", "client_key", "close_date", F.col("deal_value").cast("double").alias("deal_value"), n_work, cost.cast("double").alias("cost"),
        (F.col("deal_value") - cost).cast("double").alias("margin"))
    rest = sums.where("owner IS NULL").agg(F.sum("n_work").alias("n_work"), F.sum("cost").alias("cost")).select(n_work, cost.cast("double").alias("cost"))
    return followed.unionByName(rest, allowMissingColumns=True)


def team_workload(work: DataFrame) -> DataFrame:
    """Per team and week: orders that run in it, the most on one day, and their share of hours.

    An order's hours are spread evenly over its days, both ends included.  Orders
    without a usable span are counted in a row per team without a week.  The busiest
    day comes from running totals of starts and ends, a row per team and day.
    """
    work = coerce_dates(work, "start_date", "end_date")
    hours = parse_number(strip_ws("hours")) if dict(work.dtypes)["hours"] == "string" else F.col("hours").cast("double")
    orders = work.select(
        F.when(F.col("group_title") != "", F.col("group_title")).alias("team"), F.col("start_date").cast("date").alias("first"),
        F.col("end_date").cast("date").alias("last"), F.coalesce(hours, F.lit(0.0)).alias("hours")).withColumn(
        "runs", F.coalesce(F.col("first") <= F.col("last"), F.lit(False)))
    running = orders.where("runs")
    per_week = running.select("*", F.explode(F.expr("sequence(trunc(first, 'week'), trunc(last, 'week'), interval 7 days)")).alias("week")).select(
        "team", "week", F.expr("hours * (datediff(least(last, date_add(week, 6)), greatest(first, week)) + 1) / (datediff(last, first) + 1)").alias("share"))
    weeks = per_week.groupBy("team", "week").agg(F.count("*").alias("n_orders"), F.sum("share").alias("hours"))
    changes = running.select("team", F.explode(F.expr("array(struct(first AS day, 1 AS change), struct(date_add(last, 1) AS day, -1 AS change))")).alias("c")).select(
        "team", "c.day", "c.change").groupBy("team", "day").agg(F.sum("change").alias("change"))
    # A week without starts or ends still has the orders that run through it.
    by_day = changes.union(weeks.select("team", "week", F.lit(0).cast("long"))).groupBy("team", "day").agg(F.sum("change").alias("change"))
    at_once = F.sum("change").over(Window.partitionBy("team").orderBy("day"))
    peaks = by_day.select("team", F.trunc("day", "week").alias("week"), at_once.alias("at_once")).groupBy("team", "week").agg(F.max("at_once").alias("peak_orders"))
    both = weeks.unionByName(peaks, allowMissingColumns=True).groupBy("team", "week").agg(
        F.max("n_orders").alias("n_orders"), F.max("peak_orders").alias("peak_orders"), F.max("hours").alias("hours")).where("n_orders IS NOT NULL")
    rest = orders.where("NOT runs").groupBy("team").agg(F.count("*").alias("n_orders"), F.sum("hours").alias("hours")).select(
        "team", F.lit(None).cast("date").alias("week"), "n_orders", F.lit(None).cast("long").alias("peak_orders"), "hours")
    return both.union(rest).withColumn("week", F.col("week").cast("timestamp_ntz"))
