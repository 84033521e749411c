import os

import corpus_pipeline
from tallyboard.llm.tables import Scratch


def test_stages_keep_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, written = docs.columns, Scratch(spark, "stages")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written.keep(stage(spark, docs, folder), name)
        assert kept.columns == columns, name
        assert kept.count() > 0.8 * docs.count(), name
        docs = kept
    name, pack = corpus_pipeline.STAGES[-1]
    assert pack(spark, docs, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_a_score_of_the_documents_stays_as_it_is(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).selectExpr("*", "doc_id * 10 AS score")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and kept.where("score <> doc_id * 10 OR score IS NULL").isEmpty()
    assert kept.count() > 0.8 * docs.count()
