"""Streaming over board exports: the newest version of every item counts.

Exports arrive as files in any order, possibly late (an older export after a
newer one) and with repeated rows.  A native aggregation keyed by item keeps the
newest version in Spark's state store, so neither late nor repeated rows change a
result, and a restarted query goes on where it stopped.  Each micro-batch commits
its result as a whole table; readers never see half of one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.money import parse_money
from tallyboard.functions.sectors import normalize_sector
from tallyboard.functions.text import col_ref, strip_ws
from tallyboard.operators.metrics import hide_blank
from tallyboard.sources.exports import stream_export, upsert_current
from tallyboard.sources.storage import SnapshotTable

EXPORT_FILES = {"deals": "deal_board", "work_orders": "work_order_board"}


def export_stream(spark: SparkSession, folder: str, layout: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the exports ``<table>*.parquet`` of ``folder``, single files or folders of part files."""
    return stream_export(spark, f"{folder.rstrip('/')}/{EXPORT_FILES[layout]}*.parquet", layout, files_per_batch)


def _run(rows: DataFrame, mode: str, out_dir: str, sink: Callable[[DataFrame, int], None]) -> None:
    (rows.writeStream.outputMode(mode).option("checkpointLocation", f"{out_dir}/_checkpoint")
     .foreachBatch(sink).trigger(availableNow=True).start().awaitTermination())


def stream_current(spark: SparkSession, folder: str, layout: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming upsert: the current table keyed by item, newest export winning.

    Each micro-batch is merged into the table as its next version.  A batch that
    runs again after a stop gives the same rows under the same number.
    """
    table = f"{out_dir}/current"
    _run(export_stream(spark, folder, layout, files_per_batch), "append", out_dir,
         lambda batch, number: upsert_current(spark, batch, table, version=number + 1))
    return SnapshotTable(spark, table).read()


def _text(c: str):
    v = col_ref(c)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(strip_ws(v))


def _stream_totals(versions: DataFrame, label: str, totals: list, out_dir: str) -> DataFrame:
    """Aggregates per label over the newest version of every item, kept under ``out_dir``."""
    facts = [c for c in versions.columns if c not in ("item_id", "exported_at")]
    newest = versions.groupBy("item_id").agg(F.max_by(F.struct(*facts), "exported_at").alias("v"))
    table = SnapshotTable(versions.sparkSession, f"{out_dir}/totals")
    _run(newest, "complete", out_dir, lambda items, number: table.write(items.select("v.*").groupBy(label).agg(*totals), version=number + 1))
    return table.read()


def _ranked(live: DataFrame, label: str, measure: str) -> DataFrame:
    w = Window.orderBy(F.col(measure).desc(), F.col(label).asc())
    return hide_blank(live.withColumn("rank", F.row_number().over(w).cast("int")), label)


def stream_status_counts(spark: SparkSession, folder: str, out_dir: str, status: str = "status",
                         files_per_batch: int | None = None) -> DataFrame:
    """Work orders per status, maintained as exports stream in."""
    src = export_stream(spark, folder, "work_orders", files_per_batch)
    counts = _stream_totals(src.select("item_id", "exported_at", _text(status).alias("status")), "status", [F.count("*").alias("n")], out_dir)
    return _ranked(counts.filter(F.col("status").isNotNull()), "status", "n")


def stream_revenue_by_sector(spark: SparkSession, folder: str, out_dir: str, sector: str = "sector",
                             value: str = "deal_value", files_per_batch: int | None = None) -> DataFrame:
    """Revenue by sector, maintained as deal exports stream in."""
    src = export_stream(spark, folder, "deals", files_per_batch)
    versions = src.select("item_id", "exported_at", normalize_sector(_text(sector)).alias("sector"), parse_money(_text(value)).alias("value"))
    totals = _stream_totals(versions, "sector", [F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("revenue"),
                                                 F.count("*").alias("n_deals"), F.count("value").alias("n_valued")], out_dir)
    return _ranked(totals.filter(F.col("sector").isNotNull()), "sector", "revenue")
