"""What happened to deals over time: their states, the stages they passed, and how open value moved.

All operators take exported deal rows.  An item's versions are ordered by their
export time, so late and repeated rows change nothing but the past they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.money import parse_money
from tallyboard.functions.text import col_ref, strip_ws
from tallyboard.sources.storage import SnapshotTable

DAY = 86_400_000_000  # microseconds


def item_states(versions: DataFrame, columns: list[str]) -> DataFrame:
    """Successive versions of an item that agree in ``columns``, as one state each.

    Columns: ``item_id``, ``state_no``, ``valid_from``, ``valid_to`` (null for the last
    state), ``columns`` unchanged, and ``seen_at``, the export times of all versions
    of the state.  From these times and later versions the states can be made anew.
    """
    in_time = Window.partitionBy("item_id").orderBy("exported_at")
    content = F.struct(*[col_ref(c) for c in columns])
    marked = versions.select("item_id", "exported_at", content.alias("content")).withColumn(
        "begins", F.coalesce(~F.col("content").eqNullSafe(F.lag("content").over(in_time)), F.lit(True)) | (F.row_number().over(in_time) == 1))
    states = (
        marked.withColumn("state_no", F.sum(F.col("begins").cast("int")).over(in_time).cast("int"))
        .groupBy("item_id", "state_no")
        .agg(F.min_by("content", "exported_at").alias("content"), F.array_sort(F.collect_set("exported_at")).alias("seen_at"))
        .withColumn("valid_from", F.col("seen_at")[0])
    )
    following = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("state_no"))
    return states.select("item_id", "state_no", "valid_from", following.alias("valid_to"), "content.*", "seen_at")


def merge_history(spark: SparkSession, exports: DataFrame, columns: list[str], path: str) -> DataFrame:
    """Merge exports into the persistent table of states at ``path``, and return its states.

    A late export may split a state or begin one in the past.  Exports that the table
    knows already change nothing, in whatever order and portions they arrive.
    """
    table = SnapshotTable(spark, path)
    versions, known = exports.select("item_id", "exported_at", *[col_ref(c) for c in columns]), table.read()
    if known is not None:
        before = known.select("item_id", F.explode("seen_at").alias("exported_at"), *[col_ref(c) for c in columns])
        versions = before.unionByName(versions)
    return table.write(item_states(versions, columns)).drop("seen_at")


def stage_stays(exports: DataFrame) -> DataFrame:
    """``item_id``, ``stage``, ``began``, ``ended`` (null for the last) and the item's ``last_stage``, for each stay in a stage."""
    in_time, item = Window.partitionBy("item_id").orderBy("exported_at"), Window.partitionBy("item_id")
    staged = exports.select("item_id", "exported_at", F.lower(strip_ws("deal_stage")).alias("stage")).where("stage <> ''")
    began = staged.withColumn("before", F.lag("stage").over(in_time)).where("before IS NULL OR before <> stage")
    return began.select("item_id", "stage", F.col("exported_at").alias("began"), F.lead("exported_at").over(in_time).alias("ended"),
                        F.max_by("stage", "exported_at").over(item).alias("last_stage"))


def medians(rows: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """``key`` and ``median`` of an integer column, exact, without ordering a whole group in one task.

    Equal values are counted first.  Counts per range of ``width`` tell which ranges
    hold the middle, and only their values are put in order.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("v")).agg(F.count("*").alias("n")).withColumn(
        "range", F.floor(F.col("v") / width))
    upto, group = Window.partitionBy(key).orderBy("range"), Window.partitionBy(key)
    ranges = counted.groupBy(key, "range").agg(F.sum("n").alias("inside")).select(
        key, "range", (F.sum("inside").over(upto) - F.col("inside")).alias("start"), "inside", F.sum("inside").over(group).alias("all"))
    middle = F.array(F.expr("(all + 1) div 2"), F.expr("all div 2 + 1"))
    held = ranges.withColumn("nth", F.explode(middle)).where("start < nth AND nth <= start + inside").groupBy(key, "range", "start").agg(
        F.collect_list("nth").alias("nths"))
    order = Window.partitionBy(key, "range").orderBy("v")
    placed = counted.join(held, [key, "range"]).withColumn("end", F.col("start") + F.sum("n").over(order))
    return placed.withColumn("nth", F.explode("nths")).where("end - n < nth AND nth <= end").groupBy(key).agg(F.avg("v").alias("median"))


def stage_funnel(exports: DataFrame) -> DataFrame:
    """Per stage: deals that were ever in it, ended stays and their median length, and how these deals ended."""
    stays = stage_stays(exports).withColumn("length", _micros(F.col("ended") - F.col("began")))
    deals = stays.groupBy("stage", "item_id").agg(F.count("ended").alias("left"), F.first("last_stage").alias("last"))
    counts = deals.groupBy("stage").agg(
        F.count("*").alias("n_deals"), F.sum("left").alias("n_left"), F.count_if(F.col("last") == "won").alias("n_won"),
        F.count_if(F.col("last") == "lost").alias("n_lost"))
    return counts.join(medians(stays, "stage", "length", DAY), "stage", "left").select(
        "stage", "n_deals", "n_left", (F.col("median") / DAY).alias("median_days"), "n_won", "n_lost")


def _micros(interval: Column) -> Column:
    """The length of an interval; times without a zone have no clock changes."""
    return (interval.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def open_value_bridge(exports: DataFrame) -> DataFrame:
    """Per month, what moved the value of open deals from its opening to its closing.

    A deal stands at a month's end as in its newest version until then.  Only months
    with a new version can move anything, so the work does not grow with deals times
    months; sums per month are added up at the end.
    """
    stage, value = F.lower(strip_ws("deal_stage")), F.coalesce(parse_money(strip_ws("deal_value")), F.lit(0))
    state = F.when(stage.isin("won", "lost"), stage).otherwise("open")
    monthly = exports.groupBy("item_id", F.trunc("exported_at", "month").alias("month")).agg(
        F.max_by(F.struct(state.alias("state"), value.alias("value")), "exported_at").alias("now"))
    moves = monthly.select("month", "now", F.lag("now").over(Window.partitionBy("item_id").orderBy("month")).alias("was"))

    def moved(condition: str, amount: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.expr(amount))), F.lit(0))

    sums = moves.groupBy("month").agg(
        moved("was IS NULL AND now.state = 'open'", "now.value").alias("added_value"),
        moved("was.state <> 'open' AND now.state = 'open'", "now.value").alias("reopened_value"),
        moved("was.state = 'open' AND now.state = 'open'", "now.value - was.value").alias("revalued"),
        moved("was.state = 'open' AND now.state = 'won'", "was.value").alias("won_value"),
        moved("was.state = 'open' AND now.state = 'lost'", "was.value").alias("lost_value"),
        F.expr("sum(int(now.state = 'open') - int(coalesce(was.state = 'open', false)))").alias("opened"))
    parts = [c for c in sums.columns if c not in ("month", "opened")]
    months = sums.agg(F.explode(F.expr("sequence(min(month), max(month), interval 1 month)")).alias("month"))
    # One row per month from here on.
    in_time = Window.orderBy("month")
    change = F.col("added_value") + F.col("reopened_value") + F.col("revalued") - F.col("won_value") - F.col("lost_value")
    full = months.join(sums, "month", "left").na.fill(0)
    full = full.withColumn("closing_value", F.sum(change).over(in_time)).withColumn("n_open", F.sum("opened").over(in_time))
    return full.select(
        F.col("month").cast("timestamp_ntz").alias("period"), (F.col("closing_value") - change).cast("double").alias("opening_value"),
        *[F.col(c).cast("double").alias(c) for c in parts], F.col("closing_value").cast("double").alias("closing_value"), F.col("n_open").cast("long").alias("n_open"))
