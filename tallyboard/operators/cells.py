"""Typed values of board cells in long form: one row per item and column title.

A wide table needs its columns known beforehand.  Here boards with any columns
share one table, and the cleaning class of each board's column is decided by
grouped aggregates over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.dates import parse_date
from tallyboard.functions.keywords import DATE_KEYWORDS, MONEY_KEYWORDS, SECTOR_KEYWORDS
from tallyboard.functions.money import parse_money
from tallyboard.functions.numbers import looks_numeric, parse_number
from tallyboard.functions.sectors import normalize_sector
from tallyboard.functions.text import strip_ws

COLUMN_KEY = ["board_id", "title"]
SOURCE_ORDER = ["page_no", "position"]


def _titled(keywords: list[str]) -> Column:
    return F.lower("title").rlike("|".join(keywords))


def column_classes(cells: DataFrame, min_parse_ratio: float = 0.5, sample: int = 20, threshold: float = 0.6) -> DataFrame:
    """``board_id``, ``title`` and ``class`` of every column of the boards.

    The rules are those of wide tables: a title keyword for dates, then money, if
    enough of the filled cells parse; numbers by the first ``sample`` cells that are
    not null; then a sector keyword; else text.  Columns without filled cells go by
    their title.  Every task reduces its rows to a few per column before any move.
    """
    text = F.col("text_value")
    filled = F.coalesce(text != "", F.lit(False))
    counts = cells.groupBy(*COLUMN_KEY).agg(
        F.count_if(filled).alias("filled"),
        F.count_if(filled & F.when(_titled(DATE_KEYWORDS), parse_date(text)).isNotNull()).alias("dates"),
        F.count_if(filled & F.when(_titled(MONEY_KEYWORDS), parse_money(text)).isNotNull()).alias("amounts"))
    first = Window.partitionBy(*COLUMN_KEY).orderBy(*SOURCE_ORDER)
    numbers = (
        cells.filter(text.isNotNull()).select(*COLUMN_KEY, *SOURCE_ORDER, "text_value")
        .withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= sample)
        .groupBy(*COLUMN_KEY).agg((F.count_if(looks_numeric(text)) > threshold * F.count("*")).alias("numeric"))
    )
    none, enough = F.col("filled") == 0, F.lit(min_parse_ratio) * F.col("filled")
    decided = (
        F.when(_titled(DATE_KEYWORDS) & (none | (F.col("dates") >= enough)), "date")
        .when(_titled(MONEY_KEYWORDS) & (none | (F.col("amounts") >= enough)), "money")
        .when(~none & F.coalesce("numeric", F.lit(False)), "number")
        .when(_titled(SECTOR_KEYWORDS), "sector").otherwise("text")
    )
    return counts.join(numbers, COLUMN_KEY, "left").select(*COLUMN_KEY, decided.alias("class"))


def typed_cells(texts: DataFrame, **options) -> DataFrame:
    """Trimmed texts with their column's class, and the amount, number or date that they stand for.

    ``text`` is null for an empty cell; one of white space only becomes "".  Values
    are null for other classes and where the text does not parse.
    """
    cells = texts.withColumn("text_value", strip_ws("text")).drop("text")
    text, cls = F.col("text_value"), F.col("class")
    # One row per column of a board: far fewer than cells, and Spark picks the join by their size.
    return cells.join(column_classes(cells, **options), COLUMN_KEY).select(
        "board_id", "page_no", "position", "item_id", "item_name", "title", "class",
        F.when(cls == "sector", normalize_sector(text)).otherwise(text).alias("text_value"),
        F.when(cls == "money", parse_money(text).cast("double")).when(cls == "number", parse_number(text)).alias("number_value"),
        F.when(cls == "date", parse_date(text)).alias("time_value"))
