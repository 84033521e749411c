"""Helpers that the corpus operators share: input columns, scratch tables, order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.sources.shipping import ship_package
from tallyboard.sources.storage import _fs, job_dir


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row, a null text as the empty text.

    Other columns are left out, so their names cannot clash with an operator's.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


class Scratch:
    """Tables that one run of a job writes to the shared checkpoint folder.

    A written table cuts the lineage: a lost executor costs its running tasks,
    not the stages before.  ``drop`` removes only what this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        ship_package(spark)
        self.spark = spark
        self.folder = job_dir(spark, job)
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._made:
                fs, path = _fs(self.spark, f"{self.folder}/{name}")
                fs.delete(path, True)
                self._made.discard(name)


def give_ids(docs: DataFrame, scratch: Scratch, last: bool) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``text`` of every row, where rows without a ``doc_id`` get one, and these rows by themselves.

    The second table has the new ``id`` and the whole row as ``doc``.  New ids lie
    at the upper end of the range of ids if ``last``, else at the lower end.
    """
    row = F.monotonically_increasing_id()
    new = F.lit((1 << 63) - 1) - row if last else F.lit(-(1 << 63)) + row
    nameless = scratch.keep(docs.where("doc_id is null").select(new.alias("id"), F.struct("*").alias("doc")), "nameless")
    given = nameless.select(F.col("id").alias("doc_id"), "doc.text")
    return texts_of(docs.where("doc_id is not null")).union(texts_of(given)), nameless


def running_start(rows: DataFrame, order: list[str], size: str, scratch: Scratch, name: str) -> DataFrame:
    """Add ``start``: the sum of ``size`` over all rows before this one in ``order``.

    The rows, which should be narrow, are range-sorted into parts.  Sums run
    inside each part; only one total per part reaches the driver.  ``order``
    must be unique for the result to be the same on every run.
    """
    parts = scratch.keep(
        rows.repartitionByRange(*[F.col(c) for c in order]).withColumn("part", F.spark_partition_id()), name)
    totals = parts.groupBy("part").agg(F.sum(size).alias("total")).orderBy("part").collect()
    before, bases = 0, []
    for row in totals:
        bases.append((row["part"], before))
        before += row["total"]
    base = rows.sparkSession.createDataFrame(bases, "part int, base long")
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn("inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(F.broadcast(base), "part")
            .withColumn("start", F.col("base") + F.col("inside")).drop("part", "base", "inside"))
