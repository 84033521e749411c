"""Questions of a sales team over the cleaned boards: forecast, owners, delays, follow-up.

All operators take cleaned current tables, except ``stage_value_history``,
which reads every exported version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.money import parse_money
from tallyboard.functions.status import is_completed
from tallyboard.functions.text import WHITESPACE, col_ref, strip_ws
from tallyboard.operators.metrics import client_key, coerce_dates, coerce_measure
from tallyboard.sources.storage import job_dir

# What a probability written as a word stands for.
PROBABILITY_WORDS = {"high": 0.75, "medium": 0.5, "low": 0.25}

_PROBABILITY_RE = r"^([0-9]+(?:\.[0-9]+)?|\.[0-9]+)(%?)$"


def _filled(c: Column) -> Column:
    return F.when(c != "", c)


def _money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


def parse_probability(c: Column, words: dict[str, float] | None = None) -> Column:
    """A share from 0 to 1: ``40%``, ``0.40``, ``40`` or a word; anything else is null."""
    s = F.lower(F.translate(c, WHITESPACE, ""))
    number = _filled(F.regexp_extract(s, _PROBABILITY_RE, 1)).try_cast("decimal(20,10)")
    percent = (F.regexp_extract(s, _PROBABILITY_RE, 2) == "%") | (number > 1)
    share = F.when(percent, number / 100).otherwise(number)
    out = F.when(share <= 1, share)
    for word, value in (PROBABILITY_WORDS if words is None else words).items():
        out = F.when(s == word, F.lit(value)).otherwise(out)
    return out.cast("decimal(11,10)")


def forecast_by_stage(deals: DataFrame, probability: str = "probability", words: dict[str, float] | None = None) -> DataFrame:
    """Per close month and stage: deals, their value, and their value times probability."""
    value, chance = F.col("deal_value"), parse_probability(col_ref(probability), words)
    return (
        coerce_dates(coerce_measure(deals, "deal_value"), "close_date").where("deal_stage <> ''")
        .select(F.date_trunc("month", "close_date").cast("timestamp_ntz").alias("period"), F.col("deal_stage").alias("stage"),
                value, (value * chance).alias("expected"))
        .groupBy("period", "stage")
        .agg(F.count("*").alias("n_deals"), _money(value).alias("total_value"),
             F.count("expected").alias("n_forecast"), _money(F.col("expected")).alias("expected_value"))
    )


def owner_pipeline(deals: DataFrame) -> DataFrame:
    """Per owner: open deals and value, won share and stage mix, ranked by open value.

    Deals are counted per owner and stage first, so a busy owner costs a row per
    stage.  Owners are written in ordered parts, numbered inside each part and
    moved up by the sizes of the parts before; only these sizes reach the driver.
    """
    stages = (
        coerce_measure(deals, "deal_value").where("owner <> ''")
        .groupBy("owner", F.lower(_filled(F.col("deal_stage"))).alias("stage"))
        .agg(F.count("*").alias("n"), F.sum("deal_value").alias("value"))
    )

    def deals_in(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    won, lost = F.coalesce(F.col("stage") == "won", F.lit(False)), F.coalesce(F.col("stage") == "lost", F.lit(False))
    # Negated counts sort the most frequent stage first and equal ones by name.
    mix = F.sort_array(F.collect_list(F.when(F.col("stage").isNotNull(), F.struct((-F.col("n")).alias("less"), "stage"))))
    owners = stages.groupBy("owner").agg(
        deals_in(~won & ~lost).alias("n_open"), _money(F.when(~won & ~lost, F.col("value"))).alias("open_value"),
        deals_in(won).alias("n_won"), deals_in(lost).alias("n_lost"), mix.alias("mix"))
    spark, order = deals.sparkSession, [F.col("open_value").desc(), F.col("owner")]
    parts = owners.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    path = f"{job_dir(spark, 'owner_pipeline')}/owners"
    parts.write.parquet(path)
    parts = spark.read.schema(parts.schema).parquet(path)
    before, starts = 0, []
    for part, size in parts.groupBy("part").count().sort("part").collect():
        starts.append((part, before))
        before += size
    start = F.broadcast(spark.createDataFrame(starts, "part int, start long"))
    rank = (F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy(*order))).cast("int")
    return parts.join(start, "part").select(
        "owner", "n_open", "open_value", "n_won", "n_lost",
        F.try_divide(100.0 * F.col("n_won"), F.col("n_won") + F.col("n_lost")).alias("won_pct"),
        F.transform("mix", lambda m: F.struct(m["stage"].alias("stage"), (-m["less"]).alias("n"))).alias("stage_mix"),
        rank.alias("rank"))


def overdue_work_orders(work: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per client and team: orders not completed by the day before ``as_of``, and the longest delay.

    ``as_of`` is the day of the latest export unless given.
    """
    day = F.lit(as_of or work.agg(F.max("exported_at").cast("date")).first()[0]).cast("date")
    work = coerce_dates(work, "end_date")
    late = F.date_diff(day, F.col("end_date").cast("date"))
    return (
        work.where((late > 0) & ~is_completed("status"))
        .groupBy(client_key(F.col("customer")).alias("client_key"), _filled(F.col("group_title")).alias("team"))
        .agg(F.count("*").alias("n_overdue"), F.max(late).alias("max_days_overdue"))
    )


def won_deal_follow_up(deals: DataFrame, work: DataFrame) -> DataFrame:
    """For each won deal, the client's first work order that starts on its close date or later.

    Work orders are reduced to the first of each client and day, and deals to
    their days, so a client's timeline never holds more than two rows per day.
    """
    deals, work = coerce_dates(deals, "close_date"), coerce_dates(work, "start_date")
    won = deals.where(F.lower("deal_stage") == "won").select(
        "item_id", client_key(F.col("client")).alias("client_key"), "close_date", F.col("close_date").cast("date").alias("day"))
    starts = (
        work.select(client_key(F.col("customer")).alias("client_key"), F.col("start_date").cast("date").alias("day"),
                    F.struct("start_date", F.col("item_id").alias("work_item_id")).alias("first"))
        .where("client_key is not null and day is not null")
        .groupBy("client_key", "day").agg(F.min("first").alias("first"))
    )
    closes = won.where("client_key is not null and day is not null").select("client_key", "day").distinct()
    onwards = Window.partitionBy("client_key").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = (
        starts.unionByName(closes, allowMissingColumns=True)
        .select("client_key", "day", F.min("first").over(onwards).alias("first")).distinct()
    )
    return won.join(found, ["client_key", "day"], "left").select(
        "item_id", "client_key", "close_date", "first.work_item_id", "first.start_date",
        F.date_diff(F.col("first.start_date").cast("date"), "day").alias("lag_days"))


def stage_value_history(exports: DataFrame) -> DataFrame:
    """Deals and value per stage as they stood at the end of each month.

    A deal enters a stage in one month and leaves it in that of its next
    version.  Only these changes are summed; running totals per stage then give
    every month, so the work does not grow with deals times months.
    """
    month = F.trunc("exported_at", "month")
    last = exports.agg(F.trunc(F.max("exported_at"), "month")).first()[0]
    versions = (
        exports.groupBy("item_id", month.alias("month"))
        .agg(F.max_by(F.struct(strip_ws("deal_stage").alias("stage"), parse_money("deal_value").alias("value")), "exported_at").alias("v"))
        .select("month", "v.*", F.lead("month").over(Window.partitionBy("item_id").orderBy("month")).alias("next"))
        .where("stage <> ''")
    )
    change = versions.select("stage", "value", F.explode(F.array(
        F.struct(F.col("month").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("next").alias("month"), F.lit(-1).alias("sign")))).alias("c"))
    monthly = change.where("c.month is not null").groupBy("stage", "c.month").agg(
        F.sum("c.sign").alias("n"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("c.sign"))), F.lit(0)).alias("n_valued"),
        F.coalesce(F.sum(F.col("value") * F.col("c.sign")), F.lit(0)).alias("total"))
    by_month = Window.partitionBy("stage").orderBy("month")
    standing = monthly.select(
        "stage", "month", F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last)).alias("until"),
        *[F.sum(c).over(by_month).alias(c) for c in ("n", "n_valued", "total")])
    return standing.where("n > 0").select(
        F.explode(F.expr("transform(sequence(month, until, interval 1 month), m -> cast(m AS timestamp_ntz))")).alias("period"),
        "stage", "n", "n_valued", F.col("total").cast("double").alias("total"))


def value_anomalies(deals: DataFrame, k: float = 1.5) -> DataFrame:
    """Deals whose ``deal_value`` lies far outside the quartiles of their sector.

    The fences are multiplicative: the ratio of the quartiles to the power ``k``
    below the lower or above the upper one.  ``value_raw`` is passed through.
    Deals are first counted per range of values with the same leading digits; only
    the ranges that hold a quartile are put in order, so no task orders a whole sector.
    """
    valued = coerce_measure(deals, "deal_value").where("deal_value is not null").select(
        "item_id", _filled(F.col("sector")).alias("sector"), F.col("deal_value").alias("value"), "value_raw")
    digits = (F.col("value") * 10000).cast("decimal(38,0)").cast("string")
    counted = valued.where("value > 0").groupBy("sector", "value").agg(F.count("*").alias("deals")).withColumn(
        "range", F.length(digits) * 1000 + F.substring(digits, 1, 3).cast("int"))
    ranges = counted.groupBy(F.col("sector").alias("of"), F.col("range").alias("held")).agg(F.sum("deals").alias("inside")).select(
        "of", "held", "inside", F.sum("inside").over(Window.partitionBy("of").orderBy("held")).alias("end"),
        F.sum("inside").over(Window.partitionBy("of")).alias("n"))
    held = ranges.where(" or ".join(f"(4 * end >= {i} * n and 4 * (end - inside) < {i} * n)" for i in (1, 3)))
    upto = F.sum("deals").over(Window.partitionBy("sector", "range").orderBy("value"))
    ordered = counted.join(held, F.col("sector").eqNullSafe(F.col("of")) & (F.col("range") == F.col("held"))).select(
        "sector", "value", (F.col("end") - F.col("inside") + upto).alias("upto"), "n")
    quartiles = ordered.groupBy(F.col("sector").alias("of")).agg(
        *[F.min(F.when(4 * F.col("upto") >= i * F.col("n"), F.col("value"))).cast("double").alias(f"q{i}") for i in (1, 3)])
    value, spread = F.col("value").cast("double"), F.pow(F.col("q3") / F.col("q1"), F.lit(k))
    kind = (F.when(value <= 0, "not positive").when(value < F.col("q1") / spread, "low").when(value > F.col("q3") * spread, "high"))
    return (
        valued.join(quartiles, F.col("sector").eqNullSafe(F.col("of")), "left")
        .select("item_id", "sector", kind.alias("kind"), value.alias("value"), "value_raw", "q1", "q3").where("kind is not null")
    )


def clients_in_questions(questions: DataFrame, clients: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``client_key`` of the clients that a question names.

    A name counts where it stands as whole words, and not where it is only part
    of a longer client's name.  Questions are cut into words and single signs;
    every run of as many pieces as some name has is looked up by equality, so
    questions and clients are never compared in pairs.
    """
    letter, pieces = r"[\\p{L}\\p{Nd}]", r"regexp_extract_all({}, '([\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}])', 1)"
    lengths = sorted(r[0] for r in clients.select(F.expr(f"size({pieces.format('client_key')})")).distinct().collect())
    words = questions.select("conv_id", "turn", F.lower("question").alias("q")).withColumn("p", F.expr(pieces.format("q")))
    sizes = f"filter(array({', '.join(map(str, lengths)) or 'int(null)'}), n -> n <= size(p))"
    runs = F.expr(f"""filter(flatten(transform({sizes}, n -> transform(sequence(1, size(p) - n + 1), i -> struct(
        i AS at, i + n AS end, array_join(slice(p, i, n), '') AS client_key)))),
        r -> NOT coalesce(get(p, r.at - 2) rlike '{letter}', false) AND NOT coalesce(get(p, r.end - 1) rlike '{letter}', false))""")
    named = (
        words.select("conv_id", "turn", F.inline(runs)).join(clients.select("client_key"), "client_key")
        .groupBy("conv_id", "turn").agg(F.collect_list(F.struct("at", "end", "client_key")).alias("found"))
    )
    outermost = F.expr("""filter(found, f -> NOT exists(found, o ->
        o.at <= f.at AND o.end >= f.end AND o.end - o.at > f.end - f.at)).client_key""")
    return named.select("conv_id", "turn", F.explode(F.array_distinct(outermost)).alias("client_key"))
