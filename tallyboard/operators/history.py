"""Export history: audits, changes between exports, stage transitions, chat retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.text import col_ref, strip_ws
from tallyboard.sources.exports import EXPORT_KEYS


def _collapse_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows equal in ``keys`` are copies; keep one (partial dedup map-side)."""
    return df.dropDuplicates(keys)


def export_row_audit(exports: DataFrame, source: str) -> DataFrame:
    """Per board: rows, distinct rows, repeats, items, superseded rows, exports.

    Distinct rows come from one aggregation over all columns, grouped per board
    afterwards; superseded rows compare each distinct row's export time with its
    item's latest export time through a per-item aggregate joined back.
    """
    cols = exports.columns
    distinct_rows = exports.groupBy(*cols).agg(F.count("*").alias("_copies"))
    latest = distinct_rows.groupBy("item_id").agg(F.max("exported_at").alias("_latest"))
    marked = distinct_rows.join(latest, "item_id").withColumn(
        "_superseded", F.col("exported_at") < F.col("_latest"))
    return (
        marked.groupBy("board_id")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
            F.count_distinct("item_id").alias("n_items"),
            F.count_if("_superseded").alias("n_superseded"),
            F.count_distinct("exported_at").alias("n_exports"),
            F.min("exported_at").alias("first_export"),
            F.max("exported_at").alias("last_export"),
        )
        .select(
            F.lit(source).alias("source"), "board_id", F.col("n_rows").cast("bigint"), "n_distinct_rows",
            (F.col("n_rows") - F.col("n_distinct_rows")).cast("bigint").alias("n_repeats"),
            "n_items", "n_superseded", "n_exports", "first_export", "last_export")
    )


def repeated_rows(exports: DataFrame) -> DataFrame:
    """The extra copies of exactly repeated rows, with how many times each landed."""
    return (
        exports.groupBy(*exports.columns).agg(F.count("*").alias("n_landed"))
        .filter(F.col("n_landed") > 1)
    )


def _row_differs(cols: list[str], a: str = "", b: str = "_prev_") -> Column:
    return reduce(lambda x, y: x | y,
                  [~col_ref(a + c).eqNullSafe(col_ref(b + c)) for c in cols], F.lit(False))


def export_changes(exports: DataFrame, source: str) -> DataFrame:
    """Per board and export: items, new items, changed items, unchanged items.

    Versions of one item are ordered by export time with ``lag`` over a window
    partitioned by item (an item has a handful of versions, so no partition
    grows with the data).  "Changed" compares every text column of the previous
    version, nulls equal.
    """
    text_cols = [f.name for f in exports.schema.fields
                 if f.name not in EXPORT_KEYS and f.dataType.simpleString() == "string"]
    versions = _collapse_copies(exports, ["item_id", "exported_at"])
    w = Window.partitionBy("item_id").orderBy("exported_at")
    prev = [F.lag(col_ref(c)).over(w).alias("_prev_" + c) for c in text_cols]
    with_prev = versions.select("item_id", "board_id", "exported_at", *[col_ref(c) for c in text_cols],
                                F.lag("exported_at").over(w).alias("_prev_at"), *prev)
    is_new = F.col("_prev_at").isNull()
    changed = ~is_new & _row_differs(text_cols)
    return (
        with_prev.groupBy("board_id", "exported_at")
        .agg(F.count("*").alias("n_items"), F.count_if(is_new).alias("n_new"), F.count_if(changed).alias("n_changed"))
        .select(F.lit(source).alias("source"), "board_id", "exported_at", "n_items", "n_new", "n_changed",
                (F.col("n_items") - F.col("n_new") - F.col("n_changed")).alias("n_unchanged"))
    )


def deal_stage_transitions(exports: DataFrame, stage: str = "deal_stage") -> DataFrame:
    """Stage changes between consecutive versions of each deal."""
    versions = _collapse_copies(exports, ["item_id", "exported_at"])
    s = strip_ws(col_ref(stage))
    w = Window.partitionBy("item_id").orderBy("exported_at")
    v = versions.select("item_id", "board_id", "exported_at", F.when(s != "", s).alias("stage"))
    pairs = v.select(
        "item_id", "board_id",
        F.lag("exported_at").over(w).alias("from_exported_at"), F.col("exported_at").alias("to_exported_at"),
        F.lag("stage").over(w).alias("from_stage"), F.col("stage").alias("to_stage"))
    return pairs.filter(F.col("from_exported_at").isNotNull() & ~F.col("from_stage").eqNullSafe(F.col("to_stage")))


def trim_history(turns: DataFrame, max_len: int = 40, keep: int = 20) -> DataFrame:
    """A conversation longer than ``max_len`` messages keeps its last ``keep``.

    Copies (same conversation and turn) count once.  Both the length and the
    position from the end come from one window partitioned by conversation;
    conversations are bounded chat sessions, so no partition grows with the data.
    """
    distinct = _collapse_copies(turns, ["conv_id", "turn"])
    w_all = Window.partitionBy("conv_id")
    w_desc = Window.partitionBy("conv_id").orderBy(F.col("turn").desc())
    return (
        distinct.withColumn("_len", F.count("*").over(w_all))
        .withColumn("_from_end", F.row_number().over(w_desc))
        .filter((F.col("_len") <= max_len) | (F.col("_from_end") <= keep))
        .drop("_len", "_from_end")
    )


def client_name_variants(deal_clients: DataFrame, work_clients: DataFrame) -> DataFrame:
    """Raw spellings per normalised client key across both boards.

    Inputs have one column ``raw``.  Spellings are counted first (partial
    aggregation), then grouped per key, so a dominant client is never a single
    huge group of rows.
    """
    raw = deal_clients.select("raw").unionByName(work_clients.select("raw"))
    key = F.lower(strip_ws(F.col("raw")))
    spellings = (
        raw.withColumn("client_key", F.when(key != "", key)).filter(F.col("client_key").isNotNull())
        .groupBy("client_key", "raw").agg(F.count("*").alias("n"))
    )
    return spellings.groupBy("client_key").agg(
        F.count("*").alias("n_variants"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.min_by(F.col("raw"), F.struct((-F.col("n")).alias("a"), F.col("raw").alias("b"))).alias("top_variant"),
    )


def column_drift(responses: DataFrame) -> DataFrame:
    """Columns added, removed or retitled between a board's successive metadata responses.

    Responses that do not parse or hold no column list are skipped.  The one
    before is looked up within its day; the first of a day follows the last of
    the board's previous day.  So a board that is asked all the time is spread
    over as many groups as it has days.
    """
    schema = "data struct<boards: array<struct<columns: array<struct<id: string, title: string>>>>>, _corrupt string"
    r = F.from_json("body", schema, {"columnNameOfCorruptRecord": "_corrupt"})
    # Of entries with one id, the last counts.
    columns = F.expr("filter(listed, (c, i) -> NOT exists(slice(listed, i + 2, size(listed)), d -> d.id <=> c.id))")
    read = (
        responses.dropDuplicates(["fetch_id"]).select("board_id", "fetch_id", "fetched_at", r.alias("r"))
        .where("r._corrupt is null").withColumn("listed", F.expr("get(r.data.boards, 0).columns")).where("listed is not null")
        .select("board_id", F.to_date("fetched_at").alias("day"), "fetched_at", "fetch_id", columns.alias("columns"))
    )
    within = Window.partitionBy("board_id", "day").orderBy("fetched_at", "fetch_id")
    ends = read.groupBy("board_id", "day").agg(F.max_by("columns", F.struct("fetched_at", "fetch_id")).alias("end"))
    ends = ends.select("board_id", "day", F.lag("end").over(Window.partitionBy("board_id").orderBy("day")).alias("end"))
    pairs = (
        read.withColumn("before", F.lag("columns").over(within)).join(ends, ["board_id", "day"])
        .withColumn("before", F.coalesce("before", "end")).where("before is not null")
    )
    compared = F.expr("""transform(array_union(before.id, columns.id), i -> struct(i AS column_id,
        get(filter(before, c -> c.id <=> i), 0) AS old, get(filter(columns, c -> c.id <=> i), 0) AS new))""")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(
        ~F.col("old.title").eqNullSafe(F.col("new.title")), "retitled")
    return pairs.select("board_id", "fetch_id", "fetched_at", F.inline(compared)).select(
        "board_id", "fetch_id", "fetched_at", "column_id", change.alias("change"),
        F.col("old.title").alias("from_title"), F.col("new.title").alias("to_title")).where("change is not null")
