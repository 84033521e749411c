"""Landed responses of the board service's paged API.

Each ``board_pages`` row is one response: ``fetch_id`` names one request or
one paged read of a board (its first page and the later pages that followed),
``page_no`` its place in the read, ``body`` the JSON text.  Bodies are parsed
once against one fixed response schema; unparsable text lands in a corrupt
record column instead of failing the job.

A *read* is the item pages (``items`` first page, ``next_items`` later pages)
of one fetch.  It is *readable* when its page 1 parses and holds
``data.boards[0]``.  Its pages count in page order up to, not including, the
first page that does not parse or lacks its items array.  A board's *newest
readable read* is the readable read with the latest page-1 ``fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CELL = "struct<id: string, text: string>"
_ITEM = f"struct<id: string, name: string, group: struct<id: string, title: string>, column_values: array<{_CELL}>>"
_PAGE = f"struct<cursor: string, items: array<{_ITEM}>>"
_COLUMN = "struct<id: string, title: string, type: string, settings_str: string>"
_BOARD = f"struct<id: string, name: string, board_kind: string, columns: array<{_COLUMN}>, items_page: {_PAGE}>"
# The one schema every response body is parsed with.  Cell ``value`` and
# ``type`` are never read, so they are left out and the parser skips them.
RESPONSE_SCHEMA = (
    f"data struct<boards: array<{_BOARD}>, next_items_page: {_PAGE}>, "
    "errors array<struct<message: string>>, _corrupt string"
)

ITEM_REQUESTS = ("items", "next_items")
PAGE_KEY = ["fetch_id", "page_no"]
#: Most chosen pages whose keys and titles, about 1 KB each, are sent to every task.
SENT_PAGES = 100_000


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse every body once; add ``r`` (the response) and per-page flags.

    ``unparsable``: not valid JSON.  ``n_errors``: entries of ``errors``.
    ``items``: the page's item array for item requests (first-page or
    later-page envelope), null when absent, and ``n_items`` its length.
    ``has_board``: ``data.boards[0]`` exists.  ``error``: a readable reason, null
    for a good page.  ``page_row`` tells apart rows that landed twice, so that
    reads can be chosen by flags alone and items are never moved for it.
    """
    r = F.from_json("body", RESPONSE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    parsed = pages.select("fetch_id", "board_id", "request", "fetched_at", "page_no", r.alias("r"),
                          (F.coalesce(F.trim("body"), F.lit("")) == "").alias("_blank"))
    board0 = _first(F.col("r.data.boards"))
    items = (
        F.when(F.col("request") == "items", board0.getField("items_page").getField("items"))
        .when(F.col("request") == "next_items", F.col("r.data.next_items_page.items"))
    )
    cursor = (
        F.when(F.col("request") == "items", board0.getField("items_page").getField("cursor"))
        .when(F.col("request") == "next_items", F.col("r.data.next_items_page.cursor"))
    )
    flagged = parsed.select(
        "*",
        (F.col("_blank") | F.col("r._corrupt").isNotNull()).alias("unparsable"),
        cursor.alias("cursor"),
        F.coalesce(F.size("r.errors"), F.lit(0)).alias("n_errors"),
        items.alias("items"),
        F.when(items.isNotNull(), F.size(items)).alias("n_items"),
        board0.isNotNull().alias("has_board"),
        F.monotonically_increasing_id().alias("page_row"),
    ).drop("_blank")
    return flagged.withColumn("error", _error_text())


def _error_text() -> Column:
    messages = F.array_join(F.transform("r.errors", lambda e: e.getField("message")), "; ")
    return (
        F.when(F.col("unparsable"), F.format_string("page %d is not valid JSON", F.col("page_no")))
        .when(F.col("n_errors") > 0, messages)
        .when(F.col("request").isin(*ITEM_REQUESTS) & F.col("n_items").isNull(), F.format_string("page %d holds no items", F.col("page_no")))
    )


def slim_response(r: Column) -> Column:
    """The parsed response without its item arrays (kept once, in ``items``)."""
    boards = F.transform(r.getField("data").getField("boards"), lambda b: b.dropFields("items_page"))
    return F.struct(F.struct(boards.alias("boards")).alias("data"), r.getField("errors").alias("errors"))


def page_flags(parsed: DataFrame) -> DataFrame:
    """The flags of every landed page, without its contents; pages landed twice count once.

    Copies share their key, so the clustering is on the page key and no read,
    however long, is ever gathered into one task.
    """
    return parsed.select("fetch_id", "board_id", "request", "fetched_at", "page_no", "page_row", "unparsable", "n_errors", "n_items",
                         "has_board", "error").dropDuplicates(PAGE_KEY)


def item_pages(parsed: DataFrame) -> DataFrame:
    """Flags of the item pages, with ``bad`` for those that are unparsable or hold no items."""
    return page_flags(parsed.filter(F.col("request").isin(*ITEM_REQUESTS))).withColumn(
        "bad", F.col("unparsable") | F.col("n_items").isNull())


def read_summary(pages: DataFrame) -> DataFrame:
    """One row per read: board, page-1 time, readability, cut-off page, pages.

    ``cutoff`` is the first bad page (null when none); pages below it count.
    A small aggregate over page flags only -- no items travel here.
    """
    is_first = F.col("page_no") == 1
    return pages.groupBy("fetch_id").agg(
        F.min_by("board_id", "page_no").alias("board_id"),
        F.max(F.when(is_first, F.col("fetched_at"))).alias("read_at"),
        F.max(F.when(is_first, ~F.col("unparsable") & F.col("has_board"))).alias("readable"),
        F.max(F.when(is_first, F.col("unparsable") | (F.col("n_errors") > 0))).alias("first_failed"),
        F.min(F.when(F.col("bad"), F.col("page_no"))).alias("cutoff"),
        F.count("*").alias("n_pages"),
        F.count_if(F.col("bad") | (F.col("n_errors") > 0)).alias("n_bad_pages"),
    )


def newest_reads(summary: DataFrame, readable_only: bool = True) -> DataFrame:
    """Per board, the read with the latest page-1 time (readable ones only,
    unless ``readable_only`` is false).  Ties go to the larger fetch id; reads
    whose page 1 never landed come last."""
    s = summary.filter(F.coalesce("readable", F.lit(False))) if readable_only else summary
    w = Window.partitionBy("board_id").orderBy(F.col("read_at").desc_nulls_last(), F.col("fetch_id").desc())
    return s.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def kept_pages(pages: DataFrame, reads: DataFrame) -> DataFrame:
    """Flags of the pages of the given reads that count: below each read's cut-off."""
    r = reads.select("fetch_id", "cutoff")
    return pages.join(r, "fetch_id").filter(F.col("cutoff").isNull() | (F.col("page_no") < F.col("cutoff")))


def read_titles(parsed: DataFrame) -> DataFrame:
    """``fetch_id`` and ``titles``, the map from column id to title of each read's
    page-1 metadata; the later entry wins when two share an id."""
    first = parsed.filter(F.col("request").isin(*ITEM_REQUESTS) & (F.col("page_no") == 1) & ~F.col("unparsable"))
    cols = first.select("fetch_id", F.posexplode(_first(F.col("r.data.boards")).getField("columns")).alias("_p", "c"))
    return (
        cols.filter("c.id IS NOT NULL").groupBy("fetch_id", F.col("c.id").alias("id")).agg(F.max_by("c.title", "_p").alias("title"))
        .groupBy("fetch_id").agg(F.map_from_entries(F.collect_list(F.struct("id", "title"))).alias("titles"))
    )


def whole_pages(parsed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen pages with their items and the titles of their read.

    Items stay where they are: the chosen rows, one per page of up to 500 items,
    go to them.  Only beyond ``SENT_PAGES`` chosen pages are both sides shuffled.
    """
    rows = chosen.select("fetch_id", "page_row").join(read_titles(parsed), "fetch_id", "left").drop("fetch_id")
    few = chosen.limit(SENT_PAGES + 1).count() <= SENT_PAGES
    return parsed.select("fetch_id", "board_id", "page_no", "page_row", "items").join(F.broadcast(rows) if few else rows, "page_row")


def explode_items(pages: DataFrame) -> DataFrame:
    """One row per item of each whole page, ``position`` 1-based within the page."""
    return pages.select(
        "fetch_id", "board_id", "page_no", "titles", F.posexplode("items").alias("_pos", "item")
    ).select(
        "fetch_id", "board_id", "page_no", "titles", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("item.id").alias("item_id"), F.col("item.name").alias("item_name"),
        F.col("item.group.id").alias("group_id"), F.col("item.group.title").alias("group_title"),
        F.col("item.column_values").alias("column_values"),
    )


def explode_cells(items: DataFrame) -> DataFrame:
    """One row per cell with its column's title; empty text becomes null, other text is kept as given.

    An id without metadata is its own title.
    """
    return items.select(
        "fetch_id", "board_id", "page_no", "position", "item_id", "item_name", "group_title", "titles",
        F.posexplode("column_values").alias("_c", "cell"),
    ).select(
        "fetch_id", "board_id", "page_no", "position", (F.col("_c") + 1).cast("int").alias("cell_no"),
        "item_id", "item_name", "group_title", F.col("cell.id").alias("column_id"),
        F.coalesce(F.try_element_at("titles", F.col("cell.id")), F.col("cell.id")).alias("title"),
        F.nullif(F.col("cell.text"), F.lit("")).alias("text"),
    )


def titled_items(items: DataFrame) -> DataFrame:
    """Items with ``item_titles``, the titles that their cells carry in cell order, and ``item_texts`` beside them."""
    title = F.transform("column_values.id", lambda i: F.coalesce(F.try_element_at("titles", i), i))
    return items.withColumn("item_titles", title).withColumn("item_texts", F.col("column_values.text")).drop("column_values", "titles")


def text_under(title: Column) -> Column:
    """The text of a titled item under ``title``: of cells that share it the last one counts, and empty text is null."""
    return F.nullif(F.get(F.reverse("item_texts"), (F.array_position(F.reverse("item_titles"), title) - 1).cast("int")), F.lit(""))


def texts_by_title(items: DataFrame) -> DataFrame:
    """One row per titled item and title among its cells, with the text under it."""
    return (
        items.withColumn("title", F.explode(F.array_distinct("item_titles"))).filter("title IS NOT NULL")
        .select("board_id", "page_no", "position", "item_id", "item_name", "title", text_under(F.col("title")).alias("text"))
    )


def newest_items(parsed: DataFrame) -> DataFrame:
    """Items of every board's newest readable read."""
    pages = item_pages(parsed)
    return explode_items(whole_pages(parsed, kept_pages(pages, newest_reads(read_summary(pages)))))


def bad_pages(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: unparsable, error or item-less pages with a reason."""
    reason = (
        F.when(F.col("unparsable"), "unparsable")
        .when(F.col("n_errors") > 0, "error")
        .when(F.col("request").isin(*ITEM_REQUESTS) & F.col("n_items").isNull(), "no_items")
    )
    return (
        page_flags(parsed).withColumn("reason", reason).filter(F.col("reason").isNotNull())
        .select("fetch_id", "board_id", "request", "page_no", "fetched_at", "reason", F.col("error").alias("detail"))
    )
