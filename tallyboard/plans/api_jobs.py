"""Jobs over landed API pages: board listings, columns, reads, cells, status.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.keywords import ROLE_KEYWORDS, bind_role
from tallyboard.functions.money import parse_money
from tallyboard.functions.sectors import normalize_sector
from tallyboard.functions.text import strip_ws
from tallyboard.operators.cells import typed_cells
from tallyboard.plans.prepared import parsed_pages, table_path
from tallyboard.sources import pages as P
from tallyboard.sources.exports import EXPORT_KEYS
from tallyboard.sources.storage import SnapshotTable, input_dir, job_dir

DEFAULT_TERMS = ("work order", "deal")

CELL_COLUMNS = ["board_id", "fetch_id", "page_no", "position", "item_id", "item_name", "group_title",
                "column_id", "title", "text"]


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_pages(spark, data_dir)


def scan_board_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of each board's newest readable read, in page order, not de-duplicated."""
    return P.newest_items(_parsed(spark, data_dir)).select(
        "board_id", "fetch_id", "page_no", "position", "item_id", "item_name", "group_id", "group_title",
        F.coalesce(F.size("column_values"), F.lit(0)).cast("int").alias("n_cells"))


def _readable_cells(parsed: DataFrame) -> DataFrame:
    """The cells of every item page that parses and holds items, whatever its read."""
    return P.explode_cells(P.explode_items(P.whole_pages(parsed, P.item_pages(parsed).filter(~F.col("bad")))))


def flatten_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell of every item of every readable item page."""
    return _readable_cells(_parsed(spark, data_dir)).select(
        "fetch_id", "board_id", "page_no", "position", "cell_no", "item_id", "item_name", "group_title",
        "column_id", "text")


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column ids of all readable cells resolved to titles from the read's page 1."""
    return _readable_cells(_parsed(spark, data_dir)).select("fetch_id", "page_no", "position", "cell_no", "column_id", "title")


def refresh_boards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild every board from landed pages and write the results.

    Writes, under ``out_dir`` (by default a folder of this input's own under the
    checkpoint root): the cell table partitioned by board, the bad pages (quarantine)
    and the per-board load status.  Each table is a committed snapshot, so a
    rerun after an interrupted run gives the same tables.  Returns the cells.
    """
    base = out_dir or input_dir(spark, "refresh", data_dir)
    parsed = _parsed(spark, data_dir)
    cells = P.explode_cells(P.newest_items(parsed))
    SnapshotTable(spark, f"{base}/quarantine").write(P.bad_pages(parsed))
    SnapshotTable(spark, f"{base}/load_status").write(load_status_of(parsed))
    table = SnapshotTable(spark, f"{base}/cells")
    return table.write(cells.select(*CELL_COLUMNS), partition_by=["board_id"]).select(*CELL_COLUMNS)


def titles_in_order(items: DataFrame) -> list[str]:
    """The titles of titled items in first-seen order; bounded by the widths of the boards, not by their items."""
    seen = items.select(F.struct("board_id", "page_no", "position").alias("item"), F.posexplode("item_titles").alias("cell_no", "title"))
    first = seen.filter("title IS NOT NULL").groupBy("title").agg(F.min(F.struct("item", "cell_no")).alias("first"))
    return [r["title"] for r in first.orderBy("first").select("title").collect()]


def table_of_items(items: DataFrame) -> DataFrame:
    """Titled items as a wide table: board, item, Item Name, Group, then one text column per title.

    Each cell is picked inside its item's own arrays, so nothing is shuffled.
    Titles that differ only by case, or equal a fixed column, get a number.
    """
    names, seen = {}, {"board_id", "fetch_id", "page_no", "position", "item_id", "item name", "group"}
    for t in titles_in_order(items):
        name, k = t, 2
        while name.lower() in seen:
            name, k = f"{t} ({k})", k + 1
        seen.add(name.lower())
        names[t] = name
    return items.select("board_id", "fetch_id", "page_no", "position", "item_id", F.col("item_name").alias("Item Name"),
                        F.col("group_title").alias("Group"), *[P.text_under(F.lit(t)).alias(name) for t, name in names.items()])


def items_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each board's newest read pivoted wide: board, item, Item Name, Group,
    then one text column per title in first-seen order (later cell wins)."""
    return table_of_items(P.titled_items(P.newest_items(_parsed(spark, data_dir))))


def load_boards_into(spark: SparkSession, data_dir: str, out_dir: str, terms: tuple[str, ...] = DEFAULT_TERMS) -> tuple[DataFrame, DataFrame]:
    """Load the boards that ``terms`` find into clean, typed cells, whatever columns they have.

    Writes the cells partitioned by board and the load status of these boards and
    terms under ``out_dir``, and returns both.  A board whose newest read failed has
    no cells and a status that says why; the other boards load as usual.
    """
    parsed = _parsed(spark, data_dir)
    # As many boards at most as there are terms.
    found = [r[0] for r in find_boards_in(board_catalog(spark, data_dir), terms).filter("board_id IS NOT NULL").select("board_id").distinct().collect()]
    own = parsed.filter(F.col("board_id").isin(found))
    texts = P.texts_by_title(P.titled_items(P.newest_items(own)))
    # Class decisions and the conversion all read the texts, so they are taken out of the pages once.
    path = f"{job_dir(spark, 'load_boards')}/texts"
    texts.write.parquet(path)
    typed = typed_cells(spark.read.schema(texts.schema).parquet(path))
    cells = SnapshotTable(spark, f"{out_dir}/cells").write(typed, partition_by=["board_id"])
    status = SnapshotTable(spark, f"{out_dir}/load_status").write(board_status(own).unionByName(missing_boards(parsed, terms)))
    return cells, status


def load_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cells of the deals and work-orders boards, from landed pages."""
    return load_boards_into(spark, data_dir, job_dir(spark, "loaded_boards"))[0]


def board_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boards of the newest board listing, with kind, position and column count."""
    listings = _parsed(spark, data_dir).filter((F.col("request") == "boards") & ~F.col("unparsable"))
    newest = listings.orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc()).limit(1)
    return newest.select(
        "fetched_at", F.coalesce(F.size("r.data.boards"), F.lit(0)).cast("bigint").alias("n_boards"),
        F.posexplode("r.data.boards").alias("_p", "b"),
    ).select(
        F.col("b.id").alias("board_id"), F.col("b.name").alias("name"), F.col("b.board_kind").alias("board_kind"),
        (F.col("_p") + 1).cast("int").alias("position"),
        F.coalesce(F.size("b.columns"), F.lit(0)).cast("int").alias("n_columns"),
        "n_boards", F.col("fetched_at").alias("listed_at"))


def board_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each board from its latest column-metadata response."""
    resp = _parsed(spark, data_dir).filter((F.col("request") == "columns") & ~F.col("unparsable"))
    w = Window.partitionBy("board_id").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    latest = resp.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return latest.select(
        "board_id", F.posexplode(P._first(F.col("r.data.boards")).getField("columns")).alias("_p", "c")
    ).select(
        "board_id", (F.col("_p") + 1).cast("int").alias("position"), F.col("c.id").alias("column_id"),
        F.col("c.title").alias("title"), F.col("c.type").alias("type"), F.col("c.settings_str").alias("settings_str"))


def find_boards_in(catalog: DataFrame, terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """For each term, the first listed board whose name contains it (any case).

    Terms are a short parameter list; each is one filter and one ``min_by``
    over the listing, so no pairs of terms and boards are ever formed.
    """
    spark = catalog.sparkSession
    frames = []
    for term in terms:
        hit = catalog.filter(F.lower(F.col("name")).contains(term.lower())).agg(
            F.min_by(F.struct("board_id", "name"), F.col("position")).alias("b"))
        frames.append(hit.select(F.lit(term).alias("term"), F.col("b.board_id").alias("board_id"),
                                 F.col("b.name").alias("name")))
    if not frames:
        return spark.createDataFrame([], "term string, board_id string, name string")
    return reduce(lambda a, b: a.unionByName(b), frames)


def find_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board found for each default search term ("work order", "deal")."""
    return find_boards_in(board_catalog(spark, data_dir))


def board_status(parsed: DataFrame) -> DataFrame:
    """Per board: loaded, empty or failed, with items and bad pages."""
    pages = P.item_pages(parsed)
    summary = P.read_summary(pages)
    newest = P.newest_reads(summary, readable_only=False)
    reasons = (
        pages.join(newest.select("fetch_id"), "fetch_id", "left_semi").filter("bad OR n_errors > 0")
        .groupBy("fetch_id").agg(F.array_join(F.sort_array(F.collect_list(
            F.struct("page_no", F.col("error").alias("msg")))).getField("msg"), "; ").alias("error"))
    )
    n_items = (
        P.kept_pages(pages, newest.filter(F.coalesce("readable", F.lit(False))))
        .groupBy("fetch_id").agg(F.sum("n_items").alias("n_items"))
    )
    failed = F.coalesce(F.col("first_failed"), F.lit(False))
    return (
        newest.join(n_items, "fetch_id", "left").join(reasons, "fetch_id", "left")
        .select(
            F.lit(None).cast("string").alias("term"), "board_id", "fetch_id",
            F.when(failed, "failed").when(F.coalesce(F.col("n_items"), F.lit(0)) == 0, "empty")
            .otherwise("loaded").alias("status"),
            F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col("n_items"), F.lit(0))).cast("bigint").alias("n_items"),
            F.col("n_bad_pages").cast("bigint").alias("n_bad_pages"),
            F.when(failed | (F.col("n_bad_pages") > 0),
                   F.coalesce(F.col("error"), F.lit("page 1 failed"))).alias("error"))
    )


def missing_boards(parsed: DataFrame, terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """A "not configured" row for each search term that no listed board's name contains."""
    listings = parsed.filter((F.col("request") == "boards") & ~F.col("unparsable"))
    newest_listing = listings.orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc()).limit(1)
    catalog = newest_listing.select(F.posexplode("r.data.boards").alias("_p", "b")).select(
        F.col("b.id").alias("board_id"), F.col("b.name").alias("name"), (F.col("_p") + 1).alias("position"))
    return find_boards_in(catalog, terms).filter(F.col("board_id").isNull()).select(
        "term", F.lit(None).cast("string").alias("board_id"), F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit("not configured").alias("status"), F.lit(0).cast("bigint").alias("n_items"),
        F.lit(0).cast("bigint").alias("n_bad_pages"),
        F.concat(F.lit("no board name contains '"), F.col("term"), F.lit("'")).alias("error"))


def load_status_of(parsed: DataFrame, terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """The status of every board, and of every search term that found none."""
    return board_status(parsed).unionByName(missing_boards(parsed, terms))


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each board's newest read loaded, was empty or failed."""
    return load_status_of(_parsed(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str, as_of=None, ttl_seconds: int = 300) -> DataFrame:
    """Each board's newest readable read as of ``as_of`` with its age, stale at
    ``ttl_seconds`` or more.  Without ``as_of``, the latest landing time is used."""
    parsed = _parsed(spark, data_dir)
    as_of_col = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else None
    if as_of_col is None:
        as_of_col = F.lit(parsed.agg(F.max("fetched_at")).collect()[0][0]).cast("timestamp_ntz")
    pages = P.item_pages(parsed.filter(F.col("fetched_at") <= as_of_col))
    newest = P.newest_reads(P.read_summary(pages))
    # Both times are without a zone, so a clock change between them does not count.
    age = F.floor((as_of_col - F.col("read_at")).cast("interval second").cast("decimal(18,6)"))
    return newest.select(
        "board_id", "fetch_id", F.col("read_at").alias("fetched_at"), F.col("n_pages").cast("bigint"),
        age.cast("bigint").alias("age_seconds"),
    ).withColumn("stale", F.col("age_seconds") >= ttl_seconds)


def page_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch: rows, pages, repeats, unparsable, error and item-less pages.
    Bad pages are written to a quarantine table."""
    raw = spark.read.parquet(table_path(data_dir, "board_pages"))
    hashed = raw.withColumn("_body_hash", F.sha2("body", 256))
    per_row = hashed.groupBy("fetch_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct("page_no", "board_id", "request", "fetched_at", "_body_hash")).alias("_distinct_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.min_by(F.struct("board_id", "request"), F.col("page_no")).alias("_first"),
    )
    parsed = _parsed(spark, data_dir)
    flags = P.page_flags(parsed).groupBy("fetch_id").agg(
        F.count("*").alias("n_pages"),
        F.count_if("unparsable").alias("n_unparsable"),
        F.count_if(~F.col("unparsable") & (F.col("n_errors") > 0)).alias("n_errors"),
        F.count_if(F.col("request").isin(*P.ITEM_REQUESTS) & ~F.col("unparsable") & (F.col("n_errors") == 0)
                   & F.col("n_items").isNull()).alias("n_no_items"),
    )
    SnapshotTable(spark, job_dir(spark, "quarantine/bad_pages")).write(P.bad_pages(parsed))
    return per_row.join(flags, "fetch_id").select(
        "fetch_id", F.col("_first.board_id").alias("board_id"), F.col("_first.request").alias("request"),
        "first_fetched_at", F.col("n_rows").cast("bigint"), F.col("n_pages").cast("bigint"),
        (F.col("n_rows") - F.col("_distinct_rows")).cast("bigint").alias("n_repeats"),
        F.col("n_unparsable").cast("bigint"), F.col("n_errors").cast("bigint"), F.col("n_no_items").cast("bigint"))


def api_revenue_by_sector(spark: SparkSession, data_dir: str, term: str = "deal") -> DataFrame:
    """Revenue by sector of the deals board found by name, from landed pages.

    The board's newest read is pivoted to one row per item for the two titles
    that play the sector and value roles (the later cell wins when two ids
    share a title); sectors are normalised and values parsed as money.
    """
    parsed = _parsed(spark, data_dir)
    found = find_boards_in(board_catalog(spark, data_dir), (term,)).filter(F.col("board_id").isNotNull())
    items = P.titled_items(P.newest_items(parsed)).join(F.broadcast(found.select("board_id")), "board_id", "left_semi")
    titles = titles_in_order(items)
    sector_t = "Sector" if "Sector" in titles else bind_role(titles, "sector")
    value_t = "Deal Value" if "Deal Value" in titles else bind_role(titles, "value")
    if sector_t is None:
        return spark.createDataFrame([], "sector string, revenue double, n_deals bigint, rank int")
    items = items.select(P.text_under(F.lit(sector_t)).alias("sector_raw"), P.text_under(F.lit(value_t).cast("string")).alias("value_raw"))
    deals = items.select(normalize_sector(strip_ws("sector_raw")).alias("sector"),
                         parse_money(strip_ws("value_raw")).alias("value"))
    grouped = (
        deals.filter(F.col("sector").isNotNull() & (F.col("sector") != ""))
        .groupBy("sector").agg(F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("revenue"),
                               F.count("*").alias("n_deals"))
    )
    w = Window.orderBy(F.col("revenue").desc(), F.col("sector").asc())
    return grouped.withColumn("rank", F.row_number().over(w).cast("int"))


def bind_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column playing each analytic role, per export table and per board."""
    rows = []
    for source, name in (("deals", "deal_board"), ("work_orders", "work_order_board")):
        cols = [c for c in spark.read.parquet(table_path(data_dir, name)).columns if c not in EXPORT_KEYS]
        for role in ROLE_KEYWORDS:
            t = bind_role(cols, role)
            if t is not None:
                rows.append((source, role, t, cols.index(t) + 1))
    exports = spark.createDataFrame(rows, "source string, role string, title string, position int")
    cols = board_columns(spark, data_dir)
    frames = [exports]
    for role, kws in ROLE_KEYWORDS.items():
        low = F.lower(F.col("title"))
        match = reduce(lambda a, b: a | b, [low.contains(k) for k in kws])
        frames.append(
            cols.filter(match).groupBy("board_id").agg(F.min_by(F.struct("title", "position"), "position").alias("m"))
            .select(F.col("board_id").alias("source"), F.lit(role).alias("role"), F.col("m.title").alias("title"),
                    F.col("m.position").alias("position")))
    return reduce(lambda a, b: a.unionByName(b), frames)
