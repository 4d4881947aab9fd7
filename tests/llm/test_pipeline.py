"""The corpus pipeline over the sample documents."""

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).persist()
        assert kept.columns == columns
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left <= ids and len(left) == kept.count()
        assert (left == ids) == (name == "personal data")
        docs, ids = kept, left
    assert len(ids) > 500
    packed = corpus_pipeline.packing(spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
