"""Wide board exports: schema checks, newest version per item, upserts.

An export row is one item of one board at one export time; every board cell
is text.  The same item appears in several exports, and a few rows were landed
twice (exact copies, equal in ``item_id`` and ``exported_at``).
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.sources.shipping import ship_package
from tallyboard.sources.storage import SnapshotTable, _fs, input_dir

# Columns every export carries besides its board cells.
EXPORT_KEYS = ["item_id", "board_id", "exported_at", "row_no"]

DEAL_COLUMNS = EXPORT_KEYS + [
    "item_name", "group_title", "owner", "client", "sector", "deal_stage", "deal_value",
    "probability", "close_date", "created", "units", "notes",
]
WORK_ORDER_COLUMNS = EXPORT_KEYS + [
    "item_name", "group_title", "customer", "sector", "status", "priority", "start_date",
    "end_date", "amount_due", "vendor", "cost", "hours", "notes",
]
EXPORT_LAYOUTS = {"deals": DEAL_COLUMNS, "work_orders": WORK_ORDER_COLUMNS}


class ExportSchemaError(ValueError):
    """An export lacks a column its board layout requires."""


def check_export_columns(df: DataFrame, required: list[str], name: str = "export") -> DataFrame:
    """Reject an export whose schema lacks a required column."""
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise ExportSchemaError(f"{name} lacks column(s): {', '.join(missing)}")
    return df


def export_files(spark: SparkSession, path: str) -> list[str]:
    """The Parquet files of an export path, which may be a file, a folder or a pattern for either."""
    fs, p = _fs(spark, path)
    found = []
    for top in fs.globStatus(p) or []:
        if not top.isDirectory():
            found.append(top.getPath().toString())
            continue
        it = fs.listFiles(top.getPath(), True)
        while it.hasNext():
            file = it.next().getPath()
            if file.getName().endswith(".parquet") and not file.getName().startswith(("_", ".")):
                found.append(file.toString())
    return sorted(found)


def rejected_files(spark: SparkSession, files: list[str], required: list[str]) -> DataFrame:
    """``file`` and ``missing``: the export files that lack a required column.

    Tasks read the footers, so any number of files takes one Spark job.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lacking = []
            for file in batch["file"]:
                uri = re.sub(r"^file:/(?!/)", "file:///", file)
                fs, path = FileSystem.from_uri(uri)
                have = pq.read_schema(fs.open_input_file(path)).names
                lacking.append(", ".join(c for c in required if c not in have))
            yield batch.assign(missing=lacking)

    ship_package(spark)
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
    return listed.mapInPandas(run, "file string, missing string").filter("missing <> ''")


def usable_files(spark: SparkSession, path: str, layout: str) -> tuple[list[str], list[str]]:
    """The files of an export that have all columns of its layout, and those that do not.

    Rejected files are named, with what they lack, in a quarantine table and a
    warning.  The export fails if no file is left.
    """
    required, files = EXPORT_LAYOUTS[layout], export_files(spark, path)
    if len(files) < 2:
        check_export_columns(spark.read.parquet(*(files or [path])), required, path)
        return files, []
    rejected = {r["file"]: r["missing"] for r in rejected_files(spark, files, required).collect()}
    good = [f for f in files if f not in rejected]
    if not good:
        raise ExportSchemaError(f"{path}: no export file has all of {', '.join(required)}")
    if rejected:
        listed = spark.createDataFrame([(layout, f, m) for f, m in rejected.items()], "layout string, file string, missing string")
        SnapshotTable(spark, input_dir(spark, "quarantine/export_files", path)).write(listed)
    for file, missing in rejected.items():
        warnings.warn(f"export file {file} is left out: it lacks {missing}", stacklevel=3)
    return good, list(rejected)


def read_export(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a board export (Parquet) without the files that lack a column."""
    good, rejected = usable_files(spark, path, layout)
    return spark.read.parquet(*(good if rejected else [path])).select(*EXPORT_LAYOUTS[layout])


def stream_export(spark: SparkSession, path: str, layout: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a board export under the same rule as ``read_export``.

    ``path`` is a pattern, so that files which land later are found.
    """
    good, rejected = usable_files(spark, path, layout)
    columns = EXPORT_LAYOUTS[layout]
    source = spark.readStream.schema(spark.read.parquet(good[0]).select(*columns).schema)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    rows = source.parquet(path)
    if rejected:
        file = F.regexp_replace("_metadata.file_path", "^file:/+", "/")
        rows = rows.where(~file.isin([re.sub("^file:/+", "/", f) for f in rejected]))
    return rows.select(*columns)


def newest_per_item(exports: DataFrame, key: str = "item_id", order: str = "exported_at") -> DataFrame:
    """One row per key: the version with the greatest ``order`` value.

    Rows equal in key and order are copies, so whichever survives is the same.
    ``row_number() ... = 1`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so superseded versions are dropped map-side.  The result does
    not depend on input order, so late rows never replace newer versions.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (
        exports.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def upsert_current(
    spark: SparkSession, exports: DataFrame, table_path: str, key: str = "item_id",
    order: str = "exported_at", version: int | None = None,
) -> DataFrame:
    """Merge exports into a persistent current table keyed by ``key``.

    The new version is the newest row per key over the previous version and the
    incoming exports, written as the next snapshot.  Re-running over the same or
    overlapping input yields the same rows, and an older export never wins.
    """
    table = SnapshotTable(spark, table_path)
    previous = table.read()
    merged = exports if previous is None else previous.unionByName(exports.select(*previous.columns))
    return table.write(newest_per_item(merged, key, order), version=version)
