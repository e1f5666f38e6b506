"""Whole texts as flat byte arrays inside Spark tasks.

The text operators read Arrow batches.  ``slices`` cuts a batch into runs of rows of a few
megabytes, so memory stays bounded by the longest single text, and gives each run as one byte
array with row offsets.  NULL texts are empty.  The other helpers find words in such an array and
hash any of its substrings with a few vectorised passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

SLICE_BYTES = 2_000_000
TEXT_KEY = ["doc", "version"]

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its key, its text as bytes and its id.

    ``version`` hashes the text, which keeps rows apart that share an id.
    """
    whole = isinstance(documents.schema[id_col].dataType, IntegralType)
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)) if whole else F.xxhash64(id_col)
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return documents.select(key.alias("doc"), F.hash(F.col(id_col).isNull(), body).alias("version"),
                            body.alias("body"), F.col(id_col).alias("id"))


def row_key(id_col: str, text_col: str) -> Column:
    """128 bits for the id and the text of a row, with NULLs as values of their own; only rows that share both have the same."""
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    marks = F.concat_ws(",", F.col(id_col).isNull().cast("string"), F.col(text_col).isNull().cast("string"),
                        F.length(F.col(id_col).cast("string")).cast("string"), F.col(id_col).cast("string"))
    return F.unhex(F.md5(F.concat(marks.cast("binary"), F.lit(b","), body)))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows; NULL is empty."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of up to ``limit`` bytes of text (one row at least), with their bytes and offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = flat(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, in place."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    h ^= h >> np.uint64(32)
    return h


class SpanHash:
    """64-bit hashes of any spans of a sequence of symbols; equal spans get equal hashes.

    A polynomial in an odd base modulo 2**64: the hash of a span is a difference of two prefix
    sums, shifted back to position zero with the inverse of the base.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power(_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * back[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every span of ``width`` symbols."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * _power(_INVERSE, n))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over all byte values, True inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


BLANKS = byte_set((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word; no word crosses rows."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every run of ``width`` neighbours."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as the bigint with the same bits."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
