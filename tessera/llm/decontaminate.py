"""Benchmark passages in training documents, found by winnowing.

Every window of ``WINDOW`` words is represented by the smallest hash among its k-word sequences, so
two equal windows always have equal fingerprints.  Training and benchmark fingerprints are joined,
and each hit is extended to the whole window before it counts.  Any shared span of at least
``WINDOW`` words is therefore found.  A benchmark item of fewer words is one window of its own
length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import (
    LOWER, TEXT_KEY, SpanHash, byte_set, keyed_texts, row_key, signed, slices, sliding_min, words,
)
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

WINDOW = 13
SHARE = 20

# Words are runs of digits, letters a-z and characters outside ASCII.
SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

# The filter of benchmark fingerprints has a fixed size whatever the benchmark's: 2**24 bits.
_FILTER_WORDS = 1 << 18


def _windows(data: np.ndarray, offsets: np.ndarray,
             lengths: Iterable[int]) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]:
    """Word counts of the rows and, for each length, the row, start, fingerprint and hash of all windows."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets, SEPARATORS)
    symbols = SpanHash(SpanHash(data).spans(starts, ends))
    counts = np.diff(first)

    def each() -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        row = np.repeat(np.arange(len(counts)), counts)
        for length in lengths:
            part = (length + 1) // 2
            at = np.flatnonzero(np.arange(len(row)) + length <= first[row + 1])
            if len(at):
                fingerprints = sliding_min(symbols.windows(part), length - part + 1)
                yield length, row[at], at - first[row[at]], fingerprints[at], symbols.spans(at, at + length)

    return counts, each()


def _item_windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Fingerprint and hash of every window of the benchmark items."""
    for rows, data, offsets in slices(batches, "body"):
        counts, found = _windows(data, offsets, range(1, window + 1))
        for length, row, _, fingerprints, hashes in found:
            own = np.flatnonzero(np.minimum(counts[row], window) == length)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(row[own])), pa.array(np.full(len(own), length, np.int32)),
                 signed(fingerprints[own]), signed(hashes[own])], ["item", "words", "fingerprint", "window"])


def _document_windows(batches: Iterable[pa.RecordBatch], lengths: list[int], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document its word count and the windows whose fingerprint passes the filter."""
    for rows, data, offsets in slices(batches, "body"):
        counts, found = _windows(data, offsets, lengths)
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint64),
                  np.zeros(0, np.uint64))]
        for length, row, start, fingerprints, hashes in found:
            bit = known[(fingerprints >> np.uint64(6)) % np.uint64(_FILTER_WORDS)] >> (fingerprints & np.uint64(63))
            hit = np.flatnonzero(bit & np.uint64(1))
            parts.append((row[hit], start[hit].astype(np.int32), np.full(len(hit), length, np.int32),
                          fingerprints[hit], hashes[hit]))
        row, start, length, fingerprints, hashes = map(np.concatenate, zip(*parts))
        order = np.argsort(row, kind="stable")
        hits = pa.StructArray.from_arrays(
            [pa.array(start[order]), pa.array(length[order]), signed(fingerprints[order]), signed(hashes[order])],
            ["start", "words", "fingerprint", "window"])
        bounds = np.searchsorted(row[order], np.arange(rows.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(c) for c in (*TEXT_KEY, "id")), pa.array(counts.astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(bounds), hits)], [*TEXT_KEY, "id", "n_words", "hits"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """How much of each document is benchmark text, and from which items.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside a window of some
    item) and ``items`` (ids of the items that have such windows, as sorted text).

    Texts are lower-cased in A-Z.  NULL texts and texts without words have no words and no hits,
    and such items match nothing.  Items without an id count as hits but are not listed; an id that
    several items share is listed once.  Rows that repeat an id are judged one by one.  Other
    columns play no part.
    """
    spark = documents.sparkSession
    folder = workspace_path(spark, "decontaminate")
    (benchmark.select(F.col(item_col).cast("string").alias("id"), F.coalesce(item_text_col, F.lit("")).alias("body"))
     .mapInArrow(partial(_item_windows, window=window), "item string, words int, fingerprint bigint, window bigint")
     .groupBy("words", "fingerprint", "window").agg(F.sort_array(F.collect_set("item")).alias("items"))
     .write.parquet(f"{folder}/benchmark"))
    items = spark.read.parquet(f"{folder}/benchmark")
    lengths = sorted(r.words for r in items.select("words").distinct().collect())
    place = F.shiftrightunsigned("fingerprint", 6).bitwiseAND(F.lit(_FILTER_WORDS - 1))
    known = np.zeros(_FILTER_WORDS, np.uint64)
    for r in (items.groupBy(place.alias("place"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(fingerprint & 63 as int))")).alias("bits")).collect()):
        known[r.place] = np.uint64(r.bits % (1 << 64))

    kind = documents.schema[id_col].dataType.simpleString()
    hits = "array<struct<`start`:int,words:int,fingerprint:bigint,`window`:bigint>>"
    (keyed_texts(documents, id_col, text_col)
     .mapInArrow(partial(_document_windows, lengths=lengths, known=known),
                 f"doc bigint, version int, id {kind}, n_words bigint, hits {hits}")
     .write.parquet(f"{folder}/documents"))
    found = spark.read.parquet(f"{folder}/documents")
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.words - 1)))
    matched = (found.where(F.size("hits") > 0).select(*TEXT_KEY, F.inline("hits"))
               .join(items, ["words", "fingerprint", "window"])
               .groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "words")).alias("spans"),
                                       F.collect_set("items").alias("lists"))
               .select(*TEXT_KEY, F.size(F.array_distinct(inside)).cast("bigint").alias("n_hit"),
                       F.array_sort(F.array_distinct(F.flatten("lists"))).alias("items")))
    return found.join(matched, TEXT_KEY, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(share: int = SHARE) -> F.Column:
    """At least one word in ``share`` lies in benchmark text."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Every row is judged by its own text, also if it has no id or shares it.
    """
    rows = documents.withColumn("_row", row_key(id_col, text_col))
    bad = benchmark_hits(rows, benchmark, "_row", text_col, **options).where(is_contaminated()).select("_row").distinct()
    return rows.join(bad, "_row", "left_anti").drop("_row")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: benchmark words, items met, and whether it counts as contaminated."""
    found = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
