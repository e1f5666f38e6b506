"""The n-gram classifier, toxicity and quality on held-out documents, and the site posteriors by hand."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm.ngrams import SIZES, _features, _fit, fit_ngram_model, score_texts
from tessera.llm.quality import quality_scores, site_quality
from tessera.llm.toxicity import drop_toxic, toxicity_scores


def test_features_are_the_distinct_ngrams_of_each_text():
    texts = ["abcabcabc", "", "abc", "xyz xyz xyz", "ABCABCABC"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = list(_features(data, np.append(0, np.cumsum([len(t) for t in texts]))))
    expected = [len({t[i:i + n] for n in SIZES for i in range(len(t) - n + 1)}) for t in texts]
    assert [len(f) for f in found] == expected
    assert set(found[0]) == set(found[4])


def test_learns_a_word_and_leaves_other_texts_alone(spark):
    rows = [(i, f"the {'vile' if i % 2 else 'mild'} text number {i * 37 % 101} of some", i % 2) for i in range(200)]
    rows += [(900, None, 0), (900, None, 0), (None, "vile vile", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    labels = table.where("doc_id < 100").select("doc_id", F.col("score").alias("toxic"))
    model = fit_ngram_model(table, labels, "toxic")
    scored = score_texts(table, model, ["doc_id", "text"]).where("doc_id >= 100 and text is not null").collect()
    assert len(scored) == 100 and all((r.score >= 0.5) == ("vile" in r.text) for r in scored)
    shared = table.union(spark.createDataFrame([(2, "vile vile", 1)], table.schema))
    kept = drop_toxic(shared, model)
    assert kept.columns == table.columns and kept.where("text like '%vile%'").count() == 0
    assert kept.where("doc_id = 2").count() == 1
    assert "Join" not in kept._jdf.queryExecution().optimizedPlan().toString()
    untaught = fit_ngram_model(table, labels.limit(0), "toxic")
    assert {r.score for r in score_texts(table, untaught, ["doc_id"]).collect()} == {0.5}
    assert score_texts(table.limit(0), model, ["doc_id"]).count() == 0


def test_scores_do_not_depend_on_the_share_sampled(spark):
    rows = [(i, f"plain words that tell nothing {i * 37 % 101}", int(i % 10 == 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    whole, part = (fit_ngram_model(table, table, "toxic", per_label=n) for n in (1000, 100))
    assert whole.rate == pytest.approx(0.1) and part.rate == pytest.approx(0.1)
    unclear = spark.createDataFrame([(1, "plain words that tell nothing")], "doc_id bigint, text string")
    for model in (whole, part):
        assert score_texts(unclear, model, ["doc_id"]).first().score < 0.3
        assert drop_toxic(unclear, model).count() == 1


def test_memory_of_a_fit_does_not_grow_with_the_sample():
    def texts(batches):
        letters = np.random.default_rng(0)
        for _ in range(batches):
            bodies = [letters.integers(97, 123, 20_000, np.uint8).tobytes().decode() for _ in range(100)]
            yield pa.RecordBatch.from_pydict({"label": [0, 1] * 50, "place": range(100), "body": bodies})

    def peak(batches):
        tracemalloc.start()
        assert len(list(_fit(texts(batches), rounds=1, rate=0.05, penalty=1e-4))) == 1
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    # The n-grams of the other 500 texts alone take 80 MB.
    assert peak(6) - peak(1) < 20e6


def test_fits_on_texts_without_ngrams(spark):
    table = spark.createDataFrame([(1, "", 1), (2, None, 0), (3, "abc", 0)], "doc_id bigint, text string, toxic int")
    model = fit_ngram_model(table, table, "toxic")
    assert not model.weights.any() and model.rate == pytest.approx(1 / 3)


@pytest.mark.parametrize("query, label, column, least", [
    (toxicity_scores, "toxic", "score", 0.94), (quality_scores, "quality", "quality", 0.93)])
def test_held_out_accuracy(spark, sf001, query, label, column, least):
    base = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", F.col(label).alias("truth"))
    held = query(spark, base).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg(((F.col(column) >= 0.5) == (F.col("truth") == 1)).cast("int"))).first()[0] >= least


def test_sparse_sites_lean_on_their_parents(spark):
    rows = [(i, 0.9, "good", "a") for i in range(50)] + [(100 + i, 0.1, "bad", "b") for i in range(50)]
    rows += [(200, 0.5, "good", "new"), (201, 0.5, "bad", "new"), (202, 0.5, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, score double, host string, path string")
    got = {r.doc_id: r for r in site_quality(table, ["host", "path"]).collect()}
    assert len(got) == len(rows)
    assert got[200].quality > 0.7 and got[201].quality < 0.3 and abs(got[202].quality - 0.5) < 0.05
    assert got[0].site > 0.85 and got[100].site < 0.15
