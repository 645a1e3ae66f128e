import os

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept.count(), stage(spark, kept, folder).checkpoint()
        assert kept.columns == docs.columns and 0.8 * before < kept.count() < before, name
        assert kept.count() == kept.select("doc_id").distinct().count()
    good = docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id", "left_semi")
    assert good.join(corpus_pipeline.keep_good_documents(spark, docs, folder), "doc_id", "left_anti").count() <= 2


def test_good_documents_stay_as_often_as_they_come(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs.union(docs), folder).groupBy(*docs.columns).count()
    assert kept.count() > 500 and kept.where("count <> 2").isEmpty()


def test_run_on_odd_rows(spark, data_dir):
    tokens = corpus_pipeline.run(spark, os.path.join(data_dir, "odd"))
    assert tokens.count() > 500 and tokens.where("n_tokens * 4 <> octet_length(token_ids)").isEmpty()


def test_run(spark, data_dir):
    tokens = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert tokens.count() > 100 and tokens.where("n_tokens * 4 <> octet_length(token_ids)").isEmpty()


def test_stages_on_no_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
