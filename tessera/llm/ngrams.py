"""A linear text classifier over character n-grams scaled by naive Bayes log-count ratios.

Each text is the set of its hashed character n-grams.  A feature's value is the log ratio between
its frequency in texts of label 1 and of label 0, so that a plain logistic regression starts from
what naive Bayes knows and only has to correct it.  Fitting uses a bounded sample of labelled
texts; scoring reads every text as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import BLANKS, LOWER, SpanHash, slices

SIZES = (4, 5)
BITS = 20
#: Texts of each label that a model is fitted on, at most.
SAMPLE_PER_LABEL = 4000

#: N-grams in fewer texts of the rarer label than this say little.
_RARE = 20

_FOLD = np.where(BLANKS, np.uint8(32), LOWER).astype(np.uint8)


@dataclass(frozen=True)
class NgramModel:
    """``weights`` has one number for each of ``2**BITS`` n-gram hashes.

    ``rate`` is the share of label 1 among all labelled texts, which is the prior that scores contain.
    """

    weights: np.ndarray
    bias: float
    rate: float = 0.5


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each row."""
    text = SpanHash(_FOLD[data])
    hashed = [(size, (text.windows(size) >> np.uint64(64 - BITS)).astype(np.int32)) for size in SIZES]
    last, steps = np.empty(1 << BITS, np.int32), np.arange(len(SIZES) * (len(data) + 1), dtype=np.int32)
    for a, b in zip(offsets, offsets[1:]):
        own = np.concatenate([h[a:max(a, b - size + 1)] for size, h in hashed])
        # Of equal hashes only the one written last finds its own place again.
        last[own] = steps[:len(own)]
        yield own[last[own] == steps[:len(own)]]


def _fit(batches: Iterable[pa.RecordBatch], rounds: int, rate: float, penalty: float) -> Iterator[pa.RecordBatch]:
    """Fit the weights on all rows of this one task; the sample bounds them.

    Their n-grams take several times the room of the texts and are read in every round, so they lie
    in a temporary file and memory does not grow with them.
    """
    width = 1 << BITS
    with TemporaryFile() as listed:
        found, labels, ends = np.zeros((2, width)), [], [0]
        for rows, data, offsets in slices(batches, "body"):
            for label, own in zip(rows.column("label").to_pylist(), _features(data, offsets)):
                found[label, own] += 1
                listed.write(own)
                labels.append(label)
                ends.append(ends[-1] + len(own))
        if not labels:
            return
        listed.flush()
        ids = np.asarray(np.memmap(listed, np.int32, "r")) if ends[-1] else np.zeros(0, np.int32)
    labels, ends = np.array(labels, np.float64), np.array(ends)
    # The same constant on both sides keeps the ratio of n-grams near 0 that are too rare to tell.
    sizes = labels.sum(), (1 - labels).sum()
    ones, zeros = (found[label] / max(n, 1) + _RARE / max(min(sizes), 1) for label, n in zip((1, 0), sizes))
    ratio = np.log(ones / zeros)
    # A text that tells nothing scores the share of label 1 from the start.
    bias = float(np.log(max(sizes[0], 0.5) / max(sizes[1], 0.5)))
    weights, seen, bias_seen = np.zeros(width), np.full(width, 1e-8), 1e-8
    shuffle = np.random.default_rng(0)
    for _ in range(rounds):
        for part in np.array_split(shuffle.permutation(len(labels)), max(1, len(labels) // 100)):
            at = np.concatenate([ids[ends[i]:ends[i + 1]] for i in part])
            own = np.repeat(np.arange(len(part)), np.diff(ends)[part])
            score = np.bincount(own, (weights * ratio)[at], len(part)) + bias
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[part]) / len(part)
            slope = np.bincount(at, error[own], width) * ratio + penalty * weights
            seen += slope ** 2
            weights -= rate * slope / np.sqrt(seen)
            bias_seen += error.sum() ** 2
            bias -= rate * error.sum() / bias_seen ** 0.5
    yield pa.RecordBatch.from_arrays(
        [pa.array([(weights * ratio).astype("<f4").tobytes()]), pa.array([bias]), pa.array([labels.mean()])],
        ["weights", "bias", "rate"])


def fit_ngram_model(documents: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                    text_col: str = "text", per_label: int = SAMPLE_PER_LABEL, rounds: int = 8, rate: float = 0.05,
                    penalty: float = 1e-4) -> NgramModel:
    """Fit a model on up to ``per_label`` documents of each label, chosen by a hash of their ids.

    A label with more documents than that is rarer in the sample than in truth.  The model's bias
    makes up for it, so that a text's score does not depend on how much of a table was sampled.

    Labels other than 0 and 1 are left out; an id with both counts as 1.  A NULL text is an empty
    one.  Without any labelled document, every text scores one half.
    """
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
             .withColumn("place", F.xxhash64(id_col)))
    chosen = known.where("label = 0").orderBy("place", id_col).limit(per_label).union(
        known.where("label = 1").orderBy("place", id_col).limit(per_label))
    texts = documents.select(id_col, F.coalesce(text_col, F.lit("")).alias("body"))
    # The sample's documented size bounds the broadcast side.
    fitted = (texts.join(F.broadcast(chosen), id_col).select("label", "place", "body")
              .repartition(1).sortWithinPartitions("place")
              .mapInArrow(partial(_fit, rounds=rounds, rate=rate, penalty=penalty), "weights binary, bias double, rate double").first())
    if fitted is None:
        return NgramModel(np.zeros(1 << BITS, np.float32), 0.0)
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    zeros, ones = (max(1.0, sizes.get(label, 0) / per_label) for label in (0, 1))
    share = fitted.rate * ones / (fitted.rate * ones + (1 - fitted.rate) * zeros)
    return NgramModel(np.frombuffer(fitted.weights, "<f4"), fitted.bias + float(np.log(ones / zeros)), share)


def _score(batches: Iterable[pa.RecordBatch], model: NgramModel, text: str = "body") -> Iterator[pa.RecordBatch]:
    """The rows with their scores; the text itself is passed on unless it is ``body``."""
    for rows, data, offsets in slices(batches, text):
        score = np.array([model.weights[own].sum(dtype=np.float64) for own in _features(data, offsets)]) + model.bias
        kept = [c for c in rows.schema.names if c != "body"]
        yield pa.RecordBatch.from_arrays([*map(rows.column, kept), pa.array(1 / (1 + np.exp(-np.clip(score, -700, 700))))],
                                         [*kept, "score"])


def score_texts(documents: DataFrame, model: NgramModel, columns: list[str], text_col: str = "text") -> DataFrame:
    """The given columns of every document, and ``score``: how likely label 1 is, from 0 to 1."""
    kinds = {f.name: f.dataType.simpleString() for f in documents.schema.fields}
    renamed = {c: f"c{i}" for i, c in enumerate(columns)}
    rows = documents.select(*[F.col(c).alias(n) for c, n in renamed.items()], F.coalesce(text_col, F.lit("")).alias("body"))
    scored = rows.mapInArrow(partial(_score, model=model),
                             ", ".join([*(f"{n} {kinds[c]}" for c, n in renamed.items()), "score double"]))
    return scored.select(*[F.col(n).alias(c) for c, n in renamed.items()], "score")


def rows_scored_below(documents: DataFrame, model: NgramModel, limit: float, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below the limit, with all their columns.

    Each row carries its own score out of the one pass over the texts, so nothing is joined back.
    """
    plain = [f"c{i}" for i in range(len(documents.columns))]
    kinds = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(plain, documents.schema.fields))
    text = plain[documents.columns.index(text_col)]
    scored = documents.toDF(*plain).mapInArrow(partial(_score, model=model, text=text), f"{kinds}, score double")
    return scored.where(F.col("score") < limit).drop("score").toDF(*documents.columns)


def fold(id_col: str, folds: int = 5) -> F.Column:
    """A fixed fold of an id, from its text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
