"""All stages in a row on the smallest stored tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = source = spark.read.parquet(f"{root}/documents.parquet")
    before = source.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, root))
        assert 0 < docs.count() <= before, name
        before = docs.count()
        assert name == "tokens" or docs.schema == source.schema, name
    assert docs.columns == ["doc_id", "n_tokens", "ids"]
