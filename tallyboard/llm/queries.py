"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads its table whole (``documents``, or
``embeddings``) and says what its rows are; most have one per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm import (byte_pairs, exact_copies, fingerprints, language, minhash_copies, near_copies, packing, personal_data,
                            source_audit, token_counts, token_files, toxicity, whitening)
from tallyboard.llm.tables import Scratch
from tallyboard.llm.vocabulary import tokenizer_file
from tallyboard.sources.storage import job_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to Parquet and check what the files hold."""
    folder = job_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), 0, folder)
    return token_files.with_checksum(token_files.read_token_files(spark, folder))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, similar documents side by side."""
    pieces = packing.pack(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), 1, 2048, Scratch(spark, "packing"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    return byte_pairs.with_digests(byte_pairs.encode_and_decode(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken")))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    counts = token_counts.add_token_counts(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.find_copies(documents(spark, data_dir), Scratch(spark, "exact_copies"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_on(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = toxicity.add_scores(docs.select("doc_id", "text"), toxicity.train_on(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare them."""
    return fingerprints.fingerprint_edits(documents(spark, data_dir), Scratch(spark, "fingerprints"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind and listed with its place."""
    docs = documents(spark, data_dir)
    found = personal_data.add_spans(docs.select("doc_id", "text"), personal_data.train_on(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) AS long) AS n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to and how many documents it links to."""
    return near_copies.near_copies(documents(spark, data_dir), Scratch(spark, "near_copies"))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """Every usable embedding along the leading components, one row per embedding and component.

    ``deviation`` is null where its exact value does not fit in 64 bits.
    """
    scratch = Scratch(spark, "whitening")
    vectors = scratch.keep(whitening.rounded(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")), "rounded")
    model = whitening.fit(vectors, components, scratch)
    explained = F.array(*[F.lit(float(e)) for e in (model.explained if model else [])]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and the terms that set it apart."""
    return source_audit.divergences(documents(spark, data_dir), Scratch(spark, "source_audit"))


def minhash_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies found by MinHash, and whether it is the one to keep."""
    return minhash_copies.near_copies(documents(spark, data_dir), Scratch(spark, "minhash_copies"))
