"""Nearest neighbours against a brute-force search."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.neighbours import embedding_neighbours, nearest_neighbours, prefix_lengths


def brute_force(rows, asks, k=5):
    usable = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for q, a in usable:
        if asks(q):
            near = [(-round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12), i) for i, b in usable
                    if i != q and len(b) == len(a)]
            out[q] = [i for _, i in sorted(near)[:k]]
    return out


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.standard_normal(6)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [
        (400, None), (410, []), (420, [0.0] * 6), (430, [1.0, None, 0.0]), (440, [float("nan")] * 6),
        (450, [float("inf")] * 6), (460, [1.0, 2.0]), (461, [2.0, 1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<float>, node int")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0, trees=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == brute_force(rows, lambda i: i % 10 == 0)
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_recall_is_above_nine_tenths(spark, sf001):
    base = sf001.replace("sf0.01", "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    vectors = np.array([v for _, v in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.array([i for i, _ in rows])
    found = {}
    for r in embedding_neighbours(spark, base).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        score = vectors @ vectors[q]
        score[q] = -2
        hits += len(found[ids[q]] & set(ids[np.argsort(-score)[:5]]))
    assert hits >= 0.9 * 5 * len(found)


def test_recall_holds_when_the_table_outgrows_a_block(spark):
    rng = np.random.default_rng(2)
    groups = rng.standard_normal((40, 16))
    # Half lie in wide groups and a quarter are nearly equal, so that their hash strings tie.
    vectors = np.concatenate([groups[rng.integers(0, 40, 4000)] + 0.5 * rng.standard_normal((4000, 16)),
                              groups[0] + 1e-4 * rng.standard_normal((2000, 16)), rng.standard_normal((2000, 16))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 40 == 0, trees=8, block=32).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for part in (range(0, 4000, 40), range(4000, 6000, 40), range(6000, 8000, 40)):
        hits = 0
        for q in part:
            gap = ((unit - unit[q]) ** 2).sum(1)
            gap[q] = 9
            hits += len(found[q] & set(np.argsort(gap)[:5].tolist()))
        assert hits >= 0.9 * 5 * len(part)


def test_nearer_vectors_share_longer_prefixes():
    lengths = prefix_lengths(np.array([-1, 0, 0.5, 0.9, 1]), trees=24, miss=0.1)
    assert lengths.tolist() == sorted(lengths) and lengths[0] == 0 and lengths[-1] == 62
    same = 1 - np.arccos(0.5) / np.pi
    assert (1 - same ** lengths[2]) ** 24 <= 0.1 < (1 - same ** (lengths[2] + 1)) ** 24
