"""An interpolated modified Kneser-Ney n-gram model of the whole corpus.

Word sequences are counted in Spark and stored in the shared folder as sorted hash arrays: files of
64-bit hashes in ascending order with their counts beside them, split into buckets by hash.  The
workers that score texts map these files into memory, so a machine holds one copy at most, of the
parts in use.  The upper half of a sequence's hash stands for all words but the last, so what follows
the same words lies side by side, and its sums are read from there.

Single words are counted first.  A word's place in its array is its number, and sequences are
shuffled as such numbers, which take a third of the size of hashes.

A text is its words and one end token, and the first word follows a start mark.  The probability of
a word after others is its discounted count, plus the discounted mass times its probability after
one word less.  Only the longest sequences count how often they occur; a shorter one counts the
different words before it, or its occurrences if it begins a text.  A word on its own is smoothed
towards a uniform distribution that includes unknown words.

Sequences are dealt by the word before the last, which all shorter forms of a sequence share, so
one shuffle serves every length.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.ngrams import fold
from tessera.llm.text import BLANKS, LOWER, SpanHash, mix, slices, words
from tessera.llm.token_files import mounted
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

HELD_OUT = 1

#: Words in the longest sequences.
ORDER = 3
#: Buckets for each shuffle partition; more of them take less memory at a time.
_BUCKETS = 4

#: Numbers for what lies before a text and for its beginning; those of words follow.
_NOTHING, _START, _FIRST_WORD = np.uint64(0), np.uint64(1), 2
_UNKNOWN = np.uint64(0xFFFFFFFFFFFFFFFF)
#: The end of a text among the word hashes.
_END = np.uint64(2)
_GATHER_TOKENS = 2_000_000

#: Counts take one byte; those from here on are listed apart.
_LARGE = 255
#: Words that may follow others before their sums are stored and not read from the counts.
_FEW = 16
_LOWER_HALF = np.uint64(0xFFFFFFFF)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all rows' words, each row closed by the end token, with their rows and places in them."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets, BLANKS)
    counts = np.diff(first) + 1
    last = np.cumsum(counts) - 1
    token = np.full(int(counts.sum()), _END)
    inside = np.ones(len(token), bool)
    inside[last] = False
    token[inside] = SpanHash(data).spans(starts, ends)
    row = np.repeat(np.arange(len(counts)), counts)
    return token, row, np.arange(len(token)) - (last - counts + 1)[row]


def _sequences(number: np.ndarray, place: np.ndarray, order: int) -> np.ndarray:
    """For each token the ``order`` numbers that it closes; ``place`` counts from its text's beginning."""
    out = np.full((len(number), order), _NOTHING)
    out[:, -1] = number
    for back in range(1, order):
        out[back:, -1 - back] = number[:-back]
        out[place < back, -1 - back] = _NOTHING
        out[place == back - 1, -1 - back] = _START
    return out


def _hash(sequences: np.ndarray) -> np.ndarray:
    """One hash for each row of numbers."""
    out = np.zeros(len(sequences), np.uint64)
    for number in sequences.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + number + np.uint64(1))
    return out


def _summed(sequences: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct sequences in ascending order, the sequences, and their summed counts."""
    keys, first, own = np.unique(_hash(sequences), return_index=True, return_inverse=True)
    return keys, sequences[first], np.bincount(own, n, len(keys)).astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Compressed whole numbers; bytes of equal weight lie together, as the upper ones hardly vary."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(values: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(values), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _number_kind(first: np.ndarray) -> type:
    return np.uint32 if first[-1] < 1 << 32 else np.uint64


def _dealt_rows(bucket: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its part of each column, packed."""
    by_bucket = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[by_bucket], np.arange(bucket.max(initial=-1) + 2))
    used = np.flatnonzero(np.diff(edges))
    parts = [by_bucket[edges[i]:edges[i + 1]] for i in used]
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), *(pa.array([_packed(c[p].ravel("F")) for p in parts], pa.binary()) for c in columns)],
        ["bucket", "keys", "n"])


def _word_counts(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The words of all texts, summed as long as the distinct ones fit into memory."""
    seen, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    held, size = [], 0

    def summed() -> tuple[np.ndarray, np.ndarray]:
        keys, own = np.unique(np.concatenate([seen, *held]), return_inverse=True)
        return keys, np.bincount(own, np.concatenate([n, np.ones(size)]), len(keys)).astype(np.int64)

    for _, data, offsets in slices(batches, "body"):
        held.append(_tokens(data, offsets)[0])
        size += len(held[-1])
        if size >= _GATHER_TOKENS:
            seen, n = summed()
            held, size = [], 0
            if len(seen) >= _GATHER_TOKENS:
                yield _dealt_rows(seen.view(np.int64) % buckets, seen, n)
                seen, n = seen[:0], n[:0]
    seen, n = summed()
    if len(seen):
        yield _dealt_rows(seen.view(np.int64) % buckets, seen, n)


def _sequence_counts(batches: Iterable[pa.RecordBatch], folder: str, first: np.ndarray, order: int) -> Iterator[pa.RecordBatch]:
    """Sequences of word numbers, summed over a few million tokens at a time; one row per bucket holds all of its own."""
    table, kind = WordTable(folder, first), _number_kind(first)
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        token, place = (np.concatenate(c) for c in zip(*held))
        _, found, count = _summed(_sequences(table.find(token)[0], place, order))
        alike = np.lexsort((found[:, -1], found[:, -2]))
        found, count = found[alike], count[alike]
        return _dealt_rows((found[:, -2] % np.uint64(len(first) - 1)).astype(np.int64), found.astype(kind), count)

    for _, data, offsets in slices(batches, "body"):
        token, _, place = _tokens(data, offsets)
        held.append((token, place))
        size += len(token)
        if size >= _GATHER_TOKENS:
            yield summed()
            held, size = [], 0
    if held:
        yield summed()


def _store(path: str, **arrays: np.ndarray) -> None:
    """Write each array to a file of its own, which appears only when complete."""
    for name, array in arrays.items():
        draft = f"{os.path.dirname(path)}/{uuid.uuid4().hex}"
        array.tofile(draft)
        os.replace(draft, f"{path}.{name}")


def _split_large(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts as single bytes, and the places and values of those that do not fit."""
    at = np.flatnonzero(counts >= _LARGE)
    return np.minimum(counts, _LARGE).astype(np.uint8), np.stack([at, counts[at]], 1).astype(np.int64)


class _Counts:
    """Stored counts, read by place."""

    def __init__(self, path: str, name: str):
        self._small = np.memmap(f"{path}.{name}", np.uint8, "r")
        self._places, self._values = np.fromfile(f"{path}.{name}_large", np.int64).reshape(-1, 2).T

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        out = self._small[at].astype(np.int64)
        large = np.flatnonzero(out == _LARGE)
        out[large] = self._values[np.searchsorted(self._places, at[large])]
        return out


def _sequence_keys(sequences: np.ndarray) -> np.ndarray:
    """Hashes that sort sequences by all words but the last, then by the last."""
    return (_hash(sequences[:, :-1]) & ~_LOWER_HALF) | (sequences[:, -1] & _LOWER_HALF)


def store_sequences(path: str, sequences: np.ndarray, counts: np.ndarray) -> None:
    """Store distinct sequences of one length with their counts, and sums for words that many others follow."""
    if not len(sequences):
        return
    keys = _sequence_keys(sequences)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] >> np.uint64(32) != keys[:-1] >> np.uint64(32)))
    sums = np.stack([first, *(np.add.reduceat(c.astype(np.int64), first) for c in (counts, counts == 1, counts == 2))], 1)
    small, large = _split_large(counts)
    _store(path, n=small, n_large=large, sums=sums[np.diff(np.append(first, len(keys))) > _FEW], keys=keys)


class StoredSequences:
    """One bucket of the sequences of one length."""

    def __init__(self, path: str):
        self._keys, self._n = np.memmap(f"{path}.keys", np.uint64, "r"), _Counts(path, "n")
        self._sums = np.fromfile(f"{path}.sums", np.int64).reshape(-1, 4)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """For ascending keys: the sequence's count, and of all that follow the same words the summed
        counts and how many have a count of 1, of 2, and of more."""
        out = np.zeros((len(keys), 5))
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        hit = np.flatnonzero(self._keys[at] == keys)
        out[hit, 0] = self._n[at[hit]]
        contexts, own = np.unique(keys | _LOWER_HALF, return_inverse=True)
        begin, end = np.searchsorted(self._keys, contexts & ~_LOWER_HALF), np.searchsorted(self._keys, contexts, "right")
        size = end - begin
        sums = np.zeros((len(contexts), 3))
        many = size > _FEW
        sums[many] = self._sums[np.searchsorted(self._sums[:, 0], begin[many]), 1:]
        few = np.where(many, 0, size)
        group = np.repeat(np.arange(len(few)), few)
        n = self._n[np.arange(len(group)) + np.repeat(begin - np.cumsum(few) + few, few)]
        sums[~many] = np.stack([np.bincount(group, w, len(few)) for w in (n, n == 1, n == 2)], 1)[~many]
        out[:, 1:4] = sums[own]
        out[:, 4] = (size - sums[:, 1] - sums[:, 2])[own]
        return out


class WordTable:
    """The stored words: their numbers, and counts by name.

    ``first`` holds the number of the first word of each bucket, and one past the last word.
    """

    def __init__(self, folder: str, first: np.ndarray):
        self._folder, self._first, self._open = folder, first, {}

    def _opened(self, path: str, read) -> object:
        if path not in self._open:
            self._open[path] = read()
        return self._open[path]

    def find(self, token: np.ndarray, *names: str) -> list[np.ndarray]:
        """For each word hash its number and the named counts, zeros where it is unknown."""
        seen, own = np.unique(token, return_inverse=True)
        number, counts = np.full(len(seen), _UNKNOWN), [np.zeros(len(seen), np.int64) for _ in names]
        bucket = seen.view(np.int64) % (len(self._first) - 1)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(len(self._first)))
        for b in np.flatnonzero(np.diff(edges)):
            if self._first[b] == self._first[b + 1]:
                continue
            path, mine = f"{self._folder}/words-{b:06d}", order[edges[b]:edges[b + 1]]
            keys = self._opened(path, lambda: np.memmap(f"{path}.keys", np.uint64, "r"))
            at = np.minimum(np.searchsorted(keys, seen[mine]), len(keys) - 1)
            hit = keys[at] == seen[mine]
            mine, at = mine[hit], at[hit]
            number[mine] = at + self._first[b]
            for name, count in zip(names, counts):
                count[mine] = self._opened(f"{path}.{name}", lambda: _Counts(path, name))[at]
        return [number[own], *(c[own] for c in counts)]


def _by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of one bucket at a time, from rows that arrive in order of their buckets."""
    held, current = [], None
    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        edges = [0, *np.flatnonzero(np.diff(bucket)) + 1, len(bucket)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                if current is not None and bucket[a] != current:
                    yield int(current), pa.Table.from_batches(held)
                    held = []
                current = bucket[a]
                held.append(batch.slice(a, b - a))
    if held:
        yield int(current), pa.Table.from_batches(held)


def _tallies(counts: np.ndarray) -> list[int]:
    """How many items have count 1, 2, 3 and 4."""
    return [int((counts == n).sum()) for n in range(1, 5)]


def _store_words(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Store the words of each bucket with how often they occur."""
    for bucket, table in _by_bucket(batches):
        seen, own = np.unique(np.concatenate([_unpacked(k, np.uint64) for k in table["keys"].to_pylist()]), return_inverse=True)
        n = np.bincount(own, np.concatenate([_unpacked(n, np.int64) for n in table["n"].to_pylist()])).astype(np.int64)
        small, large = _split_large(n)
        _store(f"{folder}/words-{bucket:06d}", n=small, n_large=large, keys=seen)
        yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([len(n)]), pa.array([int(n.sum())])],
                                         ["bucket", "words", "tokens"])


def _store_sequences(batches: Iterable[pa.RecordBatch], folder: str, first: np.ndarray, order: int) -> Iterator[pa.RecordBatch]:
    """Store the sequences of every length; pass on how many words each word follows, and the tallies of each length."""
    kind = _number_kind(first)
    held, size = [], 0
    tallies = np.zeros((order + 1, 4), np.int64)

    def of_words() -> pa.RecordBatch:
        number, follows = (np.concatenate(c) for c in zip(*held))
        seen, own = np.unique(number, return_inverse=True)
        sums = np.bincount(own, follows, len(seen)).astype(np.int64)
        rows = _dealt_rows(np.searchsorted(first, seen.astype(np.int64), "right") - 1, seen.astype(kind), sums)
        return rows.append_column("tallies", pa.nulls(rows.num_rows, pa.list_(pa.int64())))

    for bucket, table in _by_bucket(batches):
        found = np.concatenate([_unpacked(k, kind).reshape(order, -1).T for k in table["keys"].to_pylist()]).astype(np.uint64)
        count = np.concatenate([_unpacked(n, np.int64) for n in table["n"].to_pylist()])
        del table
        _, found, count = _summed(found, count)
        for length in range(order, 1, -1):
            # What begins a text has nothing before it; it waits for its own length with its count.
            full = found[:, 0] != _NOTHING
            store_sequences(f"{folder}/sequences{length}-{bucket:06d}", found[full], count[full])
            tallies[length] += _tallies(count[full])
            count = np.where(full, 1, count)
            if length > 2:
                _, found, count = _summed(found[:, 1:], count)
        held.append((found[:, -1], count))
        size += len(found)
        if size >= 4 * _GATHER_TOKENS:
            yield of_words()
            held, size = [], 0
    if held:
        yield of_words()
    if tallies.any():
        yield pa.RecordBatch.from_arrays(
            [pa.array([0], pa.int32()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()),
             pa.array([tallies.ravel().tolist()], pa.list_(pa.int64()))], ["bucket", "keys", "n", "tallies"])


def _store_follows(batches: Iterable[pa.RecordBatch], folder: str, first: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Store beside each word how many it follows; pass on the totals, and the tallies of longer sequences as they come."""
    for bucket, table in _by_bucket(batches):
        rows = [[0, 0, t] for t in table.filter(table["tallies"].is_valid())["tallies"].to_pylist()]
        table = table.filter(table["tallies"].is_null())
        if table.num_rows:
            number = np.concatenate([_unpacked(k, _number_kind(first)) for k in table["keys"].to_pylist()]).astype(np.int64)
            n = np.concatenate([_unpacked(n, np.int64) for n in table["n"].to_pylist()])
            follows = np.bincount(number - first[bucket], n, first[bucket + 1] - first[bucket]).astype(np.int64)
            small, large = _split_large(follows)
            _store(f"{folder}/words-{bucket:06d}", follows=small, follows_large=large)
            rows.append([int(follows.sum()), int((follows > 2).sum()), [0] * 4 + _tallies(follows)])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["pairs", "often", "tallies"])


def discounts(tallies: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2, and 3 or more.

    Without items of each count from 1 to 4 there is nothing to estimate from; then half of a count
    of one goes, and nothing is ever taken below zero.
    """
    if not all(tallies):
        return np.array([0, 0.5, 0.5, 0.5])
    n1, n2, n3, n4 = tallies
    y = n1 / (n1 + 2 * n2)
    off = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(off, [0, 0.01, 0.01, 0.01], [0, 0.99, 1.99, 2.99])


@dataclass
class LanguageModel:
    """Where the arrays lie, and the totals that probabilities need."""

    folder: str
    #: The number of the first word of each bucket, and one past the last.
    first: np.ndarray
    order: int
    words: int
    tokens: int
    pairs: int
    #: For sequences of 2 words and more.
    sequence_discounts: list[np.ndarray]
    word_discounts: np.ndarray
    #: The mass that discounting takes from all words together.
    spared: float
    _tables: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tables": {}}

    def _find(self, length: int, sequences: np.ndarray) -> np.ndarray:
        """What ``StoredSequences.find`` says about each sequence, zeros where nothing is stored."""
        keys, buckets = _sequence_keys(sequences), len(self.first) - 1
        out = np.zeros((5, len(keys)))
        bucket = (sequences[:, -2] % np.uint64(buckets)).astype(np.int64)
        # In order of the keys, neighbouring searches touch neighbouring memory.
        order = np.lexsort((keys, bucket))
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for number in np.flatnonzero(np.diff(edges)):
            path = f"{self.folder}/sequences{length}-{number:06d}"
            if path not in self._tables:
                # The keys are written last.
                self._tables[path] = StoredSequences(path) if os.path.exists(f"{path}.keys") else None
            if self._tables[path] is not None:
                own = order[edges[number]:edges[number + 1]]
                out[:, own] = self._tables[path].find(keys[own]).T
        return out

    def probabilities(self, token: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each token after those before it in its text, and its training count."""
        if "words" not in self._tables:
            self._tables["words"] = WordTable(self.folder, self.first)
        number, follows, n = self._tables["words"].find(token, "follows", "n")
        sequences = _sequences(number, place, self.order)
        own = follows - self.word_discounts[np.minimum(follows, 3)]
        out = own / max(self.pairs, 1) + self.spared / (self.words + 1)
        for length, off in enumerate(self.sequence_discounts, 2):
            count, total, one, two, more = self._find(length, sequences[:, -length:])
            longer = (count - off[np.minimum(count, 3).astype(int)]
                      + (off[1] * one + off[2] * two + off[3] * more) * out) / np.maximum(total, 1)
            out = np.where(total > 0, longer, out)
        return out, n


def fit_language_model(documents: DataFrame, text_col: str = "text", buckets: int | None = None,
                       order: int = ORDER) -> LanguageModel:
    """Count the sequences of up to ``order`` words of all texts and store the model in the shared folder.

    ``buckets`` splits the arrays; by default there are a few for each shuffle partition, which a
    large corpus needs more of anyway.  NULL and empty texts count as one end token each.  An empty
    table gives a model that knows no word.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = documents.sparkSession
    folder = workspace_path(spark, "language-model")
    files = mounted(folder)
    os.makedirs(f"{files}/arrays")
    buckets = buckets or _BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def dealt(table: DataFrame) -> DataFrame:
        return table.repartition("bucket").sortWithinPartitions("bucket")

    texts = documents.select(F.coalesce(text_col, F.lit("")).alias("body"))
    (dealt(texts.mapInArrow(partial(_word_counts, buckets=buckets), "bucket int, keys binary, n binary"))
     .mapInArrow(partial(_store_words, folder=f"{files}/arrays"), "bucket int, words bigint, tokens bigint")
     .write.parquet(f"{folder}/words"))
    # One row for each bucket.
    sizes, tokens = np.zeros(buckets, np.int64), 0
    for r in spark.read.parquet(f"{folder}/words").collect():
        sizes[r.bucket] = r.words
        tokens += r.tokens
    first = _FIRST_WORD + np.append(0, np.cumsum(sizes))

    place = {"folder": f"{files}/arrays", "first": first}
    sequences = texts.mapInArrow(partial(_sequence_counts, order=order, **place), "bucket int, keys binary, n binary")
    follows = dealt(sequences).mapInArrow(partial(_store_sequences, order=order, **place),
                                          "bucket int, keys binary, n binary, tallies array<bigint>")
    (dealt(follows).mapInArrow(partial(_store_follows, **place), "pairs bigint, often bigint, tallies array<bigint>")
     .write.parquet(f"{folder}/totals"))
    # Four tallies for each length from 0 on.
    pairs, often, *tallies = spark.read.parquet(f"{folder}/totals").agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("pairs", "often", *(F.get("tallies", F.lit(i)) for i in range(4 * order + 4)))]
    ).first()
    tallies = [tallies[4 * length:4 * length + 4] for length in range(order + 1)]
    off = discounts(tallies[1])
    spared = (off[1:] @ [*tallies[1][:2], often]) / pairs if pairs else 1.0
    return LanguageModel(f"{files}/arrays", first, order, int(sizes.sum()), tokens, pairs,
                         [discounts(t) for t in tallies[2:]], off, float(spared))


def _score(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches, "body"):
        token, row, place = _tokens(data, offsets)
        probability, n = model.probabilities(token, place)
        base = np.log10((n + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
        size = rows.num_rows
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.array(np.bincount(row, minlength=size)),
             pa.array(np.bincount(row, n > 0, size).astype(np.int64)), pa.array(np.bincount(row, base, size)),
             pa.array(np.bincount(row, np.log10(probability), size))],
            ["id", "n_tokens", "n_known", "base_score", "score"])


def score_documents(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text, and what its perplexity needs.

    Returns one row per input row: the id, ``n_tokens`` (words and the end token), ``n_known``
    (those seen in training), ``base_score`` (under smoothed word frequencies alone), ``score``
    (under the model) and ``perplexity``.  A NULL or empty text is its end token.  Other columns
    play no part.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
            .mapInArrow(partial(_score, model=model),
                        f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
            .withColumnRenamed("id", id_col))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    documents = read_table(spark, folder, "documents")
    model = fit_language_model(documents.where(fold("doc_id") != HELD_OUT))
    return score_documents(documents, model).select(
        "doc_id", (fold("doc_id") == HELD_OUT).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score", "perplexity")
