"""Benchmark hits against a plain search for every window."""

import random
import re

from tessera.llm.decontaminate import benchmark_hits, drop_contaminated


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items, window=13):
    found = plain_words(text)
    hit, ids = set(), set()
    for item, body in items:
        own = plain_words(body)
        n = min(window, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(found) - n + 1):
            if tuple(found[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                ids.add(item)
    return len(found), len(hit), sorted(str(i) for i in ids if i is not None)


def test_matches_plain_search(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["ab", "Cd", "é", "x1", "to", "of", "zz"]) + str(rng.randint(0, 9)) for _ in range(n))
    shared = prose(15)
    items = [(i, prose(rng.randint(14, 40))) for i in range(8)] + [
        (8, "Two words"), (9, "single"), (10, None), (11, " .,"), (12, shared), (13, shared + " and more"), (13, prose(20)),
        (None, prose(13))]
    texts = [None, "", "!!", "single", "two, WORDS two", shared]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            body = (rng.choice(items)[1] or "").split()
            cut = rng.randint(0, 6)
            parts += [prose(rng.randint(0, 30)), " - ".join(body[cut:cut + rng.randint(8, 20)])]
        texts.append("\n".join(parts))
    texts += texts[-2:]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, words int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(documents, benchmark).collect()}
    expected = {i: plain_hits(t, items) for i, t in enumerate(texts)}
    assert got == expected
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (n, hit, _) in expected.items() if not hit or 20 * hit < n}


def test_no_benchmark_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "c"), (None, "d")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert sorted((r.n_words, r.n_hit) for r in benchmark_hits(documents, benchmark).collect()) == [(1, 0), (1, 0), (2, 0)]
    assert benchmark_hits(documents.limit(0), benchmark).count() == 0


def test_rows_are_dropped_by_their_own_text(spark):
    item = " ".join(f"word{i}" for i in range(20))
    rows = [(1, item), (1, "something else"), (None, item), (None, "free of it"), (2, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = drop_contaminated(table, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert {tuple(r) for r in kept.collect()} == {(1, "something else"), (None, "free of it"), (2, None)}
