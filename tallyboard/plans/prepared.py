"""Current and cleaned board tables, prepared once per input snapshot.

Cleaning guesses the column classes from the first rows, writes the cleaned
table to the shared work folder, and confirms the classes from what it wrote, so
that text is parsed once; every metric, profile and report reads typed columns.  A prepared
table is reused while the export files are unchanged (same sizes and
modification times); a new snapshot of the exports prepares afresh.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators.clean import SOURCE_ORDER, ColumnClass, clean_with_failures, counted, decide_classes, failures_of, likely_classes, trim_text
from tallyboard.sources.exports import EXPORT_KEYS, newest_per_item, read_export
from tallyboard.sources.storage import _fs, job_dir

EXPORT_TABLES = {"deals": "deal_board", "work_orders": "work_order_board"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def fingerprint(spark: SparkSession, path: str) -> str:
    """Sizes and modification times of the files under ``path``."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()


@dataclass
class PreparedBoard:
    layout: str
    raw: DataFrame
    current: DataFrame
    classes: list[ColumnClass]
    clean: DataFrame
    failures: DataFrame

    @property
    def trimmed(self) -> DataFrame:
        return trim_text(self.current)


_CACHE: dict[tuple, PreparedBoard] = {}

#: Rows at the head of a board from which its column classes are guessed.
HEAD = 1000


def load_current(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """Newest version of every item of a board export (no trimming)."""
    return newest_per_item(read_export(spark, table_path(data_dir, EXPORT_TABLES[layout]), layout))


def _cleaned(spark: SparkSession, current: DataFrame, layout: str, min_parse_ratio: float = 0.5) -> tuple[DataFrame, list[ColumnClass], DataFrame]:
    """The current items, written once so that their versions are merged once, their column classes, and the cleaned table."""

    def written(table: DataFrame, name: str) -> DataFrame:
        path = job_dir(spark, f"{name}/{layout}")
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    current = written(current, "current")
    trimmed = trim_text(current)
    head = trim_text(written(current.orderBy(*SOURCE_ORDER).limit(HEAD), "head"))
    likely, open_columns = likely_classes(trimmed, head, min_parse_ratio)
    cleaned = written(clean_with_failures(current, likely), "clean")
    classes = counted(cleaned, likely)
    if any(k.n_parsed < min_parse_ratio * k.n_values for k in classes if k.column in open_columns):
        # The first rows were unlike the others.
        classes = decide_classes(trimmed, min_parse_ratio)
        cleaned = written(clean_with_failures(current, classes), "clean")
    return current, classes, cleaned


def prepare(spark: SparkSession, data_dir: str, layout: str) -> PreparedBoard:
    path = table_path(data_dir, EXPORT_TABLES[layout])
    key = (spark.sparkContext.applicationId, path, layout, fingerprint(spark, path))
    hit = _CACHE.get(key)
    if hit is not None:
        return hit
    raw = read_export(spark, path, layout)
    current = newest_per_item(raw)
    current, classes, cleaned = _cleaned(spark, current, layout)
    prepared = PreparedBoard(layout, raw, current, classes, cleaned.drop("_failures"), failures_of(cleaned))
    _CACHE[key] = prepared
    return prepared


def clean_columns(spark: SparkSession, data_dir: str, layout: str, choose: Callable[[list[str]], list[str]],
                  keys: tuple[str, ...] = ("item_id",)) -> DataFrame:
    """The cleaned current items with ``keys`` and only the columns that ``choose`` takes from the board's.

    A metric over two columns thus never reads or writes the others, such as long
    notes.  If the whole board is prepared already, its cleaned table is used.
    """
    path = table_path(data_dir, EXPORT_TABLES[layout])
    done = _CACHE.get((spark.sparkContext.applicationId, path, layout, fingerprint(spark, path)))
    if done is not None:
        return done.clean.select(*keys, *choose([c for c in done.clean.columns if c not in EXPORT_KEYS]))
    raw = read_export(spark, path, layout)
    columns = choose([c for c in raw.columns if c not in EXPORT_KEYS])
    return _cleaned(spark, newest_per_item(raw.select(*EXPORT_KEYS, *columns)), layout)[2].select(*keys, *columns)


_PAGES: dict[tuple, DataFrame] = {}


def parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages with bodies parsed once per input snapshot.

    The parsed form (response without item arrays, the item array, flags) is
    written to the work folder; every page job reads it instead of parsing
    JSON again.
    """
    from pyspark.sql import functions as F

    from tallyboard.sources import pages as P

    path = table_path(data_dir, "board_pages")
    key = (spark.sparkContext.applicationId, path, fingerprint(spark, path))
    hit = _PAGES.get(key)
    if hit is not None:
        return hit
    out = job_dir(spark, "parsed_pages")
    parsed = P.parse_pages(spark.read.parquet(path)).withColumn("r", P.slim_response(F.col("r")))
    parsed.write.parquet(out)
    _PAGES[key] = spark.read.parquet(out)
    return _PAGES[key]
