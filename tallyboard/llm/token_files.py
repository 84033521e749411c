"""Token ids in Parquet files that allow selective reads.

One row per document, in ascending ``doc_id`` over all files: ``doc_id``,
``start`` (ids of the documents before it in its file), ``n_tokens`` and the
list column ``ids``.  Few distinct ids fill a row group, so a dictionary packs
them into few bits; the plain counters are delta-encoded.  Row groups and pages
are small and carry an index, so a reader fetches the pages of a few documents,
or the counters alone, without touching the other ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.tables import texts_of
from tallyboard.llm.vocabulary import encoder, read_file

#: Writer settings: row-group and page sizes in bytes, and the format version that has delta encodings.
ROW_GROUP, PAGE, PAGE_ROWS = 16 << 20, 64 << 10, 2000

ENCODED = "doc_id long, start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> None:
    """Encode every text, append ``end_id``, and write the rows in order of ``doc_id``.

    A null text is an empty one and holds the end id alone.  Repeated rows are
    written as often as they occur.  The folder must not exist yet.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, written = encoder(definition.value).ids, 0
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [ids_of(t) + end for t in batch.column(1).to_pylist()]
                n = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                ends = np.cumsum(n)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(written + ends - n), pa.array(n), lists],
                    ["doc_id", "start", "n_tokens", "ids"])
                written += int(ends[-1])

    rows = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, ENCODED)
    (rows.write.option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#ids.list.element", "true")
     .option("parquet.block.size", ROW_GROUP).option("parquet.page.size", PAGE)
     .option("parquet.page.row.count.limit", PAGE_ROWS).option("compression", "zstd").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The written rows, with ``start`` counted over all files in order.

    Selecting only ``doc_id``, ``start`` and ``n_tokens`` reads no ids.
    """
    rows = spark.read.schema(ENCODED).parquet(folder).withColumn("file", F.col("_metadata.file_name"))
    before, bases = 0, []
    for row in (rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first()).collect()):
        bases.append((row["file"], before))
        before += row["n"]
    base = spark.createDataFrame(bases, "file string, base long")
    return (rows.join(F.broadcast(base), "file")
            .select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids"))


def with_checksum(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the crc32 of the ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, at = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4"), lists.offsets.to_pylist()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "start", "n_tokens")] + [pa.array(crc, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
