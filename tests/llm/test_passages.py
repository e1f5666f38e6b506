"""Removal of repeated passages against a brute-force search."""

import random
from collections import Counter

import pytest

from tessera.llm.passages import remove_repeats


def brute_force(texts, length):
    """Remaining bytes and removed spans of each text, by counting every string of ``length`` bytes."""
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans, start = [], None
        for i, cut in enumerate([*gone, False]):
            if cut and start is None:
                start = i
            elif not cut and start is not None:
                spans.append((start, i))
                start = None
        out.append((bytes(c for c, cut in zip(b, gone) if not cut), tuple(spans)))
    return out


def sample_texts():
    """Made-up texts that share passages at various offsets."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(30) for _ in range(4)]
    texts = [None, "", "short", "é" * 90, "a" * 300, "a" * 41, prose(400)]
    for _ in range(60):
        parts = [prose(rng.randint(0, 12))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            begin = rng.randint(0, 60)
            parts += [passage[begin:begin + rng.randint(20, 120)], prose(rng.randint(0, 9))]
        texts.append(" ".join(parts))
    return texts + [texts[-1], texts[-1], texts[6]]


@pytest.mark.parametrize("batches", [1, 3, 4])
def test_matches_brute_force(spark, batches):
    texts = sample_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, doc string")
    got = {r.doc_id: (bytes(r.kept), tuple((s.start, s.end) for s in r.removed))
           for r in remove_repeats(rows, length=40, seed=16, batches=batches).collect()}
    assert got == dict(enumerate(brute_force(texts, 40)))


def test_rows_that_share_an_id_stay_apart(spark):
    text = "one passage that is written down twice in this small table"
    rows = spark.createDataFrame([("a", text), ("a", text), (None, "other " * 3), ("a", None)], "doc_id string, text string")
    got = sorted((r.doc_id or "", bytes(r.kept)) for r in remove_repeats(rows, length=40, seed=16).collect())
    assert got == [("", b"other other other "), ("a", b""), ("a", b""), ("a", b"")]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeats(rows).count() == 0
