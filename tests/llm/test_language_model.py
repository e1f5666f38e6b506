"""The stored language model against ones computed from plain counters."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.language_model import discounts, fit_language_model, score_documents


class PlainModel:
    def __init__(self, texts):
        self.pairs = Counter(p for t in texts for p in self.pairs_of(t))
        self.words = Counter()
        follows, self.after = Counter(), defaultdict(Counter)
        for (v, w), n in self.pairs.items():
            self.words[w] += n
            follows[w] += 1
            self.after[v][w] = n
        self.follows = follows
        self.off = discounts([sum(n == k for n in self.pairs.values()) for k in range(1, 5)])
        self.off1 = discounts([sum(n == k for n in follows.values()) for k in range(1, 5)])

    @staticmethod
    def pairs_of(text):
        found = ["<s>", *[w for w in (text or "").replace("A", "a").split()], "</s>"]
        return list(zip(found, found[1:]))

    def single(self, w):
        total = sum(self.follows.values())
        spared = sum(self.off1[min(n, 3)] for n in self.follows.values()) / total
        own = self.follows[w] - self.off1[min(self.follows[w], 3)]
        return own / total + spared / (len(self.words) + 1)

    def probability(self, v, w):
        after = self.after.get(v)
        if not after:
            return self.single(w)
        total = sum(after.values())
        spared = sum(self.off[min(n, 3)] for n in after.values()) / total
        return (after[w] - self.off[min(after[w], 3)]) / total + spared * self.single(w)


@pytest.mark.parametrize("buckets", [1, 7])
def test_scores_match_plain_counts(spark, buckets):
    rng = random.Random(6)
    vocabulary = [f"{a}{b}" for a in "Aébc" for b in range(12)]
    prose = lambda: " \n".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(48)], k=rng.randint(0, 60)))
    texts = [prose() for _ in range(80)] + [None, "", " "]
    model = PlainModel(texts)
    assert all(model.off[1:] != 0.5)
    assert abs(sum(model.probability("a0", w) for w in [*model.words, "unknown"]) - 1) < 1e-9
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")
    fitted = fit_language_model(rows.repartition(3), buckets=buckets, order=2)
    assert (fitted.words, fitted.tokens) == (len(model.words), sum(model.words.values()))
    asked = texts[:20] + ["new words a0 a1", None, "unseen"]
    got = score_documents(spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string"), fitted).collect()
    for r in got:
        pairs = model.pairs_of(asked[r.doc_id])
        n, v = sum(model.words.values()), len(model.words)
        assert r.n_tokens == len(pairs) and r.n_known == sum(w in model.words for _, w in pairs)
        assert r.score == pytest.approx(sum(math.log10(model.probability(*p)) for p in pairs), rel=1e-5)
        assert r.base_score == pytest.approx(
            sum(math.log10((model.words[w] + 0.5) / (n + 0.5 * (v + 1))) for _, w in pairs), rel=1e-9)


def test_empty_corpus(spark):
    rows = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    model = fit_language_model(rows.limit(0))
    r = score_documents(rows, model).first()
    assert (r.n_tokens, r.n_known, r.score) == (3, 0, 0.0)


class PlainSequences:
    """The model of any order, with tuples of words as keys."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {k: Counter() for k in range(1, order + 1)}
        before = {k: defaultdict(set) for k in range(1, order)}
        for text in texts:
            found = self.marked(text)
            for end in range(2, len(found) + 1):
                for k in range(1, min(order, end) + 1):
                    part = tuple(found[end - k:end])
                    if k == order or part[0] == "<s>":
                        self.counts[k][part] += 1
                    else:
                        before[k][part].add(found[end - k - 1])
        for k, parts in before.items():
            self.counts[k].update({part: len(words) for part, words in parts.items()})
        self.off = {k: discounts([sum(n == i for n in c.values()) for i in range(1, 5)]) for k, c in self.counts.items()}
        self.after = {k: defaultdict(dict) for k in self.counts}
        for k, c in self.counts.items():
            for part, n in c.items():
                self.after[k][part[:-1]][part[-1]] = n

    @staticmethod
    def marked(text):
        return ["<s>", *(text or "").split(), "</s>"]

    def probability(self, context, word):
        k = len(context) + 1
        lower = self.probability(context[1:], word) if context else 1 / (len(self.counts[1]) + 1)
        after = self.after[k].get(context)
        if not after:
            return lower
        off, n = self.off[k], after.get(word, 0)
        return (n - off[min(n, 3)] + sum(off[min(m, 3)] for m in after.values()) * lower) / sum(after.values())


@pytest.mark.parametrize("order", [2, 3, 4])
def test_longer_sequences_match_plain_counts(spark, order):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefgh", [8, 7, 6, 5, 4, 3, 2, 1], k=rng.randint(0, 40))) for _ in range(90)]
    model = PlainSequences(texts, order)
    known = [w for w, in model.counts[1]]
    assert abs(sum(model.probability(("a", "b", "a")[:order - 1], w) for w in [*known, "unknown"]) - 1) < 1e-9
    table = spark.createDataFrame(list(enumerate([*texts, "a new word a b", None])), "doc_id bigint, text string")
    fitted = fit_language_model(table.where(F.col("doc_id") < len(texts)).repartition(3), buckets=5, order=order)
    for r in score_documents(table, fitted).join(table, "doc_id").collect():
        found = model.marked(r.text)
        expected = sum(math.log10(model.probability(tuple(found[max(0, i - order + 1):i]), found[i]))
                       for i in range(1, len(found)))
        assert r.score == pytest.approx(expected, rel=1e-5)


def test_few_texts_leave_most_buckets_empty(spark):
    rows = spark.createDataFrame([(1, "one two"), (2, "one"), (3, None)], "doc_id bigint, text string")
    got = score_documents(rows, fit_language_model(rows, buckets=160)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in got) == [(1, 3, 3), (2, 2, 2), (3, 1, 1)]
    assert all(r.score < 0 for r in got)


def test_counts_beyond_one_byte(spark):
    texts = ["a b a b"] * 200 + ["a b"] * 54 + [f"a w{i}" for i in range(40)]
    model = PlainSequences(texts, 3)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in score_documents(table.where("doc_id in (0, 200, 254)"), fit_language_model(table, buckets=2)).collect():
        found = model.marked(texts[r.doc_id])
        expected = sum(math.log10(model.probability(tuple(found[max(0, i - 2):i]), found[i])) for i in range(1, len(found)))
        assert r.score == pytest.approx(expected, rel=1e-5)
