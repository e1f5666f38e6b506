"""Removal of long passages that occur more than once, found with a growing family of suffix indexes.

A text position is repeated when the ``length`` bytes that start there also start somewhere else,
in any document.  Indexing every suffix would multiply the corpus by the size of a pointer and a
key, so the index is sparse: each stretch of ``length`` bytes is represented by one anchor inside
it, the place of its smallest ``seed``-byte hash.  Equal stretches choose the same anchor, so they
meet in the index.

``SuffixIndex`` keeps the anchored suffixes of every batch as a table sorted by suffix head.  A new
batch is scanned against all earlier levels for heads that meet, and levels of equal size are merged before
the next one comes, so a corpus that arrives in n batches is rewritten about log2(n) times.

Neighbouring stretches with the same anchor form a run.  Where a whole run is equal elsewhere, as
in the inside of a copied passage, it is settled by one hash.  Where only its head is, as at both
ends of a passage, the run's stretches are compared one by one (``settle``).
"""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import TEXT_KEY, SpanHash, keyed_texts, signed, slices, sliding_min
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

LENGTH = 200
SEED = 100

_ENTRY = "doc bigint, version int, start int, stretches int, head bigint, run bigint"
_POSITION = np.uint64(0xFFFFFF)


def _anchors(batches: Iterable[pa.RecordBatch], length: int, seed: int) -> Iterator[pa.RecordBatch]:
    """One entry per run: its first stretch, the number of stretches, and the two hashes."""
    for rows, data, offsets in slices(batches, "body"):
        if len(data) < length:
            continue
        text = SpanHash(data)
        heads = text.windows(seed)
        # The low bits hold the position, so that equal hashes resolve to the first of them.
        if len(heads) <= int(_POSITION):
            order = (heads & ~_POSITION) | np.arange(len(heads), dtype=np.uint64)
            anchor = (sliding_min(order, length - seed + 1) & _POSITION).astype(np.int64)
        else:
            anchor = _long_anchors(heads, length - seed + 1)
        row = np.repeat(np.arange(rows.num_rows), np.diff(offsets))[:len(anchor)]
        at = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[row + 1])
        if not len(at):
            continue
        new = np.ones(len(at), bool)
        new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (row[at[1:]] != row[at[:-1]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        owner = pa.array(row[at[first]])
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc").take(owner), rows.column("version").take(owner),
             pa.array((at[first] - offsets[row[at[first]]]).astype(np.int32)),
             pa.array((last - first + 1).astype(np.int32)), signed(heads[anchor[at[first]]]),
             signed(text.spans(at[first], at[last] + length))],
            ["doc", "version", "start", "stretches", "head", "run"])


def _long_anchors(heads: np.ndarray, width: int) -> np.ndarray:
    """The same anchors for a text of more than 16 million bytes, part by part."""
    step = int(_POSITION) // 2
    parts = []
    for begin in range(0, len(heads) - width + 1, step):
        part = heads[begin:begin + step + width - 1]
        order = (part & ~_POSITION) | np.arange(len(part), dtype=np.uint64)
        parts.append((sliding_min(order, width) & _POSITION).astype(np.int64) + begin)
    return np.concatenate(parts)


def _stretch_hashes(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The hash of every stretch of the runs listed beside each text."""
    for rows, data, offsets in slices(batches, "body"):
        runs, counts = rows.column("runs"), rows.column("runs").value_lengths().to_numpy()
        listed = runs.flatten()
        n = listed.field("stretches").to_numpy()
        row = np.repeat(np.repeat(np.arange(rows.num_rows), counts), n)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = np.repeat(listed.field("start").to_numpy(), n) + step
        at = start + offsets[row]
        owner = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc").take(owner), rows.column("version").take(owner), pa.array(start.astype(np.int32)),
             signed(SpanHash(data).spans(at, at + length))], ["doc", "version", "start", "stretch"])


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so when the driver collects garbage, which an idle driver rarely does by itself.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class SuffixIndex:
    """Levels of anchored suffixes; ``add`` returns what a new batch repeats."""

    def __init__(self, spark: SparkSession, length: int = LENGTH, seed: int = SEED):
        if not 0 < seed <= length:
            raise ValueError("seed must lie between 1 and length")
        self.spark, self.length, self.seed = spark, length, seed
        self.folder = workspace_path(spark, "suffixes")
        self.levels: list[tuple[int, DataFrame]] = []
        self._steps = 0

    def write(self, table: DataFrame, name: str) -> DataFrame:
        self._steps += 1
        path = f"{self.folder}/{name}/{self._steps}"
        table.write.parquet(path)
        return self.spark.read.parquet(path)

    def add(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Index a batch (doc, version, body) and scan it against all levels.

        Returns the runs that are equal as a whole elsewhere, and one copy of every run whose head
        also begins a different run.
        """
        batch = self.write(documents.mapInArrow(partial(_anchors, length=self.length, seed=self.seed), _ENTRY),
                            "levels")
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self.write(older.union(newer).sortWithinPartitions("head", "run"),
                                                      "levels")))
        found = self._scan(batch)
        self.levels.append((1, batch))
        free_shuffles(self.spark)
        return found

    def close(self) -> None:
        """Delete the levels; what ``add`` has returned stays readable."""
        self.levels.clear()
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/levels")
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def _scan(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        entries = reduce(DataFrame.union, [level.withColumn("new", F.lit(False)) for _, level in self.levels],
                         batch.withColumn("new", F.lit(True)))
        heads = (entries.groupBy("head")
                 .agg(F.count("*").alias("n"), F.max("new").alias("meets_new"),
                      (F.min("run") != F.max("run")).alias("mixed"))
                 .where("n > 1 and meets_new").select("head", "mixed"))
        shared = self.write(entries.drop("new").join(heads, "head"), "shared")
        runs = (shared.where("mixed").groupBy("head", "run")
                .agg(F.count("*").alias("n"), F.min(F.struct(*TEXT_KEY, "start", "stretches")).alias("one")))
        whole = shared.where("not mixed").select(*TEXT_KEY, "start", "stretches").union(
            shared.where("mixed").join(runs.where("n > 1").select("head", "run"), ["head", "run"])
            .select(*TEXT_KEY, "start", "stretches"))
        return whole, runs.select("one.*")

    def settle(self, documents: DataFrame, runs: DataFrame) -> DataFrame:
        """Starts of all stretches of the given runs that occur at two places or more."""
        listed = runs.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "stretches")).alias("runs"))
        stretches = documents.join(listed, TEXT_KEY).mapInArrow(
            partial(_stretch_hashes, length=self.length), "doc bigint, version int, start int, stretch bigint")
        twice = stretches.groupBy("stretch").agg(F.count("*").alias("n")).where("n > 1").select("stretch")
        return stretches.join(twice, "stretch").select(*TEXT_KEY, "start")


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that their repeated stretches cover, and the removed spans."""
    for rows, data, offsets in slices(batches, "body"):
        change = np.zeros(len(data) + 1, np.int32)
        row = np.arange(rows.num_rows)
        for starts, stretches in (("starts", None), ("run_starts", "run_stretches")):
            listed = rows.column(starts).fill_null([])
            at = listed.flatten().to_numpy() + np.repeat(offsets[row], listed.value_lengths().to_numpy())
            more = rows.column(stretches).fill_null([]).flatten().to_numpy() - 1 if stretches else 0
            np.add.at(change, at, 1)
            np.add.at(change, at + length + more, -1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = np.append(False, gone), np.append(gone, False)
        begins = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        kept = np.append(0, np.cumsum(~gone))[offsets]
        owner = np.searchsorted(begins, offsets)
        base = np.repeat(offsets[:-1], np.diff(owner))
        spans = pa.StructArray.from_arrays([pa.array((begins - base).astype(np.int64)),
                                            pa.array((ends - base).astype(np.int64))], ["start", "end"])
        rest = data[~gone]
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"),
             pa.Array.from_buffers(pa.binary(), rows.num_rows,
                                   [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(rest)]),
             pa.ListArray.from_arrays(pa.array(owner.astype(np.int32)), spans)], ["id", "kept", "removed"])


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   seed: int = SEED, batches: int = 2) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string occurring at two places or more.

    Returns one row per input row: the id, ``kept`` (the remaining bytes, joined; a cut may fall
    inside a character) and ``removed`` (the cut spans as byte positions, end exclusive).  The
    documents are indexed in ``batches`` parts.

    Texts are compared as UTF-8 bytes, and matches never cross documents.  NULL and short texts are
    kept as they are, NULL as no bytes.  Every row is a document of its own: a repeated row repeats
    its text, whatever its id.  Other columns play no part.
    """
    texts = keyed_texts(documents, id_col, text_col)
    index = SuffixIndex(documents.sparkSession, length, seed)
    part = F.pmod(F.xxhash64("doc", "version"), F.lit(batches))
    whole, edges = zip(*(index.add(texts.where(part == i)) for i in range(batches)))
    index.close()
    runs = (reduce(DataFrame.union, whole).groupBy(*TEXT_KEY)
            .agg(F.collect_list("start").alias("run_starts"), F.collect_list("stretches").alias("run_stretches")))
    single = (index.settle(texts, reduce(DataFrame.union, edges)).groupBy(*TEXT_KEY)
              .agg(F.collect_list("start").alias("starts")))
    spans = index.write(runs.join(single, TEXT_KEY, "full"), "spans")
    free_shuffles(documents.sparkSession)
    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, kept binary, removed array<struct<`start`:bigint,`end`:bigint>>"
    return (texts.join(spans, TEXT_KEY, "left").mapInArrow(partial(_cut, length=length), schema)
            .withColumnRenamed("id", id_col))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many bytes and spans of 200-byte repeats go, and a digest of the rest."""
    documents = read_table(spark, folder, "documents")
    cut = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span.end - span.start)
    return remove_repeats(documents).select(
        "doc_id", (F.length("kept") + cut).cast("bigint").alias("n_bytes"), cut.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
