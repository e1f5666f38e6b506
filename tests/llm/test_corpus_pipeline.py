"""The corpus pipeline: what each stage keeps, and odd rows through all of them."""

import corpus_pipeline
from tessera.runtime import ensure_checkpoint_dir


def test_each_stage_keeps_the_columns_and_the_last_places_every_row(spark, odd):
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns, name
        assert docs.count() > 0, name
    places = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert places.count() == docs.count()
    rows = sorted((r.start, r.n_tokens) for r in places.collect())
    assert all(a + n == b for (a, n), (b, _) in zip(rows, rows[1:]))


def test_run_on_whole_tables(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert 0 < out.select("doc_id").distinct().count() < documents.count()
    assert out.join(documents, "doc_id", "left_anti").count() == 0
