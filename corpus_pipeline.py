"""Prepare a corpus for training: filter, deduplicate, mask and pack ``documents``.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows that the one
before it kept.  ``run`` writes each result as Parquet and reads it again, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm import exact_copies, near_copies, packing, personal_data, toxicity
from tallyboard.llm.queries import documents
from tallyboard.llm.tables import Scratch
from tallyboard.llm.vocabulary import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on ``labels``, finds toxic."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    # The whole row travels in one column, so no column of it can clash with the score.
    rows = docs.select("text", F.struct("*").alias("document"))
    return toxicity.add_scores(rows, toxicity.train_on(docs, labels)).where(F.col("score") < 0.5).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of every group of equal texts."""
    return exact_copies.keep_one(docs, Scratch(spark, "exact_copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of every group of documents linked by similar wording."""
    return near_copies.keep_one(docs, Scratch(spark, "near_copies"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace addresses and numbers of people by their kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask(docs, personal_data.train_on(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2048, similar documents side by side."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 1, 2048, Scratch(spark, "packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs, written = documents(spark, data_dir), Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = written.keep(stage(spark, docs, data_dir), name)
    return docs
