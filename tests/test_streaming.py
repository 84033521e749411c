import os
import tempfile

from pyspark.sql import functions as F

from tallyboard.plans import jobs
from tallyboard.streaming import exports as SE


def split_table(spark, data_dir, name, parts, order):
    """Write a table as several files so a stream sees several micro-batches,
    with rows in an order that puts late (older) versions after newer ones."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    bucket = F.pmod(F.xxhash64(*order), F.lit(parts))
    for k in range(parts):
        df.filter(bucket == k).coalesce(1).write.parquet(os.path.join(folder, f"_{k}"))
        part = [f for f in os.listdir(os.path.join(folder, f"_{k}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(folder, f"_{k}", part), os.path.join(folder, f"{name}-{k:02d}.parquet"))
    return folder


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_revenue_equals_batch(spark, sf001):
    folder = split_table(spark, sf001, "deal_board", 4, ["row_no", "item_id"])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = SE.stream_revenue_by_sector(spark, folder, out)
    cols = ["sector", "revenue", "n_deals", "n_valued", "rank"]
    assert rows(streamed, cols) == rows(jobs.revenue_by_sector(spark, sf001), cols)


def test_stream_status_and_current_equal_batch(spark, sf001):
    folder = split_table(spark, sf001, "work_order_board", 3, ["exported_at"])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ["status", "n", "rank"]
    assert rows(SE.stream_status_counts(spark, folder, out), cols) == rows(jobs.status_counts(spark, sf001), cols)
    out2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    current = SE.stream_current(spark, folder, "work_orders", out2)
    want = jobs.upsert_current_work_orders(spark, sf001)
    assert current.count() == want.count()
    assert current.exceptAll(want.select(*current.columns)).isEmpty()


CELL_COLS = ["board_id", "fetch_id", "page_no", "position", "item_id", "column_id", "title", "text"]


def test_streams_and_batch_jobs_leave_out_the_same_files(spark, sf001, tmp_path):
    """A made-up part file without ``owner`` is no part of the board, however the board is read."""
    deals = spark.read.parquet(os.path.join(sf001, "deal_board.parquet"))
    board = str(tmp_path / "deal_board.parquet")
    deals.filter("item_id % 2 = 0").coalesce(1).write.parquet(board)
    deals.filter("item_id % 2 = 1").drop("owner").coalesce(1).write.mode("append").parquet(board)
    cols = ["sector", "revenue", "n_deals", "n_valued", "rank"]
    batch = rows(jobs.revenue_by_sector(spark, str(tmp_path)), cols)
    assert sum(r[2] for r in batch) <= deals.filter("item_id % 2 = 0").select("item_id").distinct().count()
    assert rows(SE.stream_revenue_by_sector(spark, str(tmp_path), str(tmp_path / "state")), cols) == batch
