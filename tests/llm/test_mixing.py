"""Mixing weights against their definition, and the documents drawn against their budgets."""

import math
from collections import Counter, defaultdict

import pytest

from tessera.llm.mixing import mix_sources

SIZES = {"large": 600, "mid": 90, "small": 30, None: 12}


@pytest.fixture(scope="module")
def documents(spark):
    rows, n = [], 0
    for source, count in SIZES.items():
        for i in range(count):
            rows.append((n, " ".join(["w"] * (i % 9)) if i % 10 else None, source, "clash"))
            n += 1
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, position string")


def tokens(text):
    return len((text or "").split()) + 1


def drawn(table):
    """Tokens drawn and the copies of each document, by source."""
    read, copies = Counter(), defaultdict(Counter)
    for r in table.collect():
        read[r.source] += tokens(r.text)
        copies[r.source][r.doc_id] += 1
        assert 0 <= r.position < 1
    return read, copies


def sizes_of(documents):
    size = Counter()
    for r in documents.collect():
        size[r.source] += tokens(r.text)
    return size


def weights(size, exponent):
    total = sum(size.values())
    raw = {s: (n / total) ** exponent for s, n in size.items()}
    return {s: w / sum(raw.values()) for s, w in raw.items()}


def test_every_document_is_read_and_none_more_often_than_allowed(documents):
    size = sizes_of(documents)
    read, copies = drawn(mix_sources(documents, max_passes=3, block_tokens=50))
    # The largest source is read once, the smallest three times; the exponent follows from both.
    exponent = 1 - math.log(3) / math.log(size["large"] / size[None])
    expected = weights(size, exponent)
    for source, n in SIZES.items():
        assert len(copies[source]) == n
        assert max(copies[source].values()) - min(copies[source].values()) <= 1
        assert abs(read[source] - size["large"] * expected[source] / expected["large"]) <= 10
    assert set(copies["large"].values()) == {1} and set(copies[None].values()) == {3}


def test_budget_and_target_entropy(documents):
    size = sizes_of(documents)
    read, copies = drawn(mix_sources(documents, budget=1000, target_entropy=1.0, block_tokens=50))
    share = [n / sum(read.values()) for n in read.values()]
    assert abs(-sum(p * math.log(p) for p in share) - 1.0) < 0.02
    assert abs(sum(read.values()) - 1000) <= 40
    assert len(copies["large"]) < SIZES["large"]


def test_one_source_and_no_rows(documents):
    one = documents.where("source = 'mid'")
    assert mix_sources(one).count() == one.count()
    assert mix_sources(documents.limit(0)).count() == 0


def test_repeated_rows_stay(spark):
    rows = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "b", "s")], "doc_id bigint, text string, source string")
    assert mix_sources(rows).count() == 3
