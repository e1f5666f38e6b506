"""Near-duplicate documents by SimHash fingerprints, linked through an index of byte positions.

A fingerprint is eight bytes.  Two that differ in at most ``max_bits`` bits agree in at least
``8 - max_bits`` byte positions.  The index therefore lists fingerprints under combinations of
positional bytes, chosen so that every pair with that many agreeing positions meets at least once.
For the pairs that meet, the agreeing positions are counted, pairs below the guaranteed number are
dropped, and the rest are verified on their bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text import LOWER, row_key, signed, slices
from tessera.operators.ranking import latest_per_key
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is set when it is set in over half of the hashes of all word shingles.

    ``text`` is lower-cased already.  Fewer words than a shingle holds are one shingle; a text
    without words has fingerprint 0.
    """
    found = text.split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    last = max(0, len(found) - shingle_words)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in
                       zip([0, *ends[:last]], ends[min(shingle_words, len(found)) - 1:])], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        block = hashes[part:part + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches, "body"):
        text = LOWER[data].tobytes()
        prints = np.array([fingerprint(text[a:b], shingle_words) for a, b in zip(offsets, offsets[1:])], np.uint64)
        kept = [c for c in rows.schema.names if c != "body"]
        yield pa.RecordBatch.from_arrays([*map(rows.column, kept), signed(prints)], [*kept, "fingerprint"])


def _position_sets(agreeing: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``agreeing`` positions contain one of them.

    The sets are one smaller than ``agreeing``: about a third as many are needed as there are
    sets of the full size, while each still selects on several bytes.
    """
    if agreeing == 1:
        return [(p,) for p in range(8)]
    open_sets = {frozenset(c) for c in combinations(range(8), agreeing)}
    candidates = list(combinations(range(8), agreeing - 1))
    chosen = []
    while open_sets:
        best = max(candidates, key=lambda c: sum(set(c) <= s for s in open_sets))
        open_sets = {s for s in open_sets if not set(best) <= s}
        chosen.append(best)
    return chosen


def _agreeing_bytes(difference: Column) -> Column:
    """How many of the eight bytes of a XOR are zero."""
    return reduce(Column.__add__, [(F.shiftrightunsigned(difference, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int")
                                   for i in range(8)])


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``a``, ``b`` of nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node``.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must lie between 0 and 7")
    agreeing = 8 - max_bits
    sets = _position_sets(agreeing)
    masks = F.array(*[F.lit(sum(255 << 8 * p for p in s) - ((1 << 64) if 7 in s else 0)).cast("bigint")
                     for s in sets])
    listed = prints.select("node", "fingerprint", F.posexplode(masks).alias("set", "mask")).select(
        "node", "fingerprint", "set", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"))
    # Only lists that hold two fingerprints can make a pair.
    met = listed.groupBy("set", "bytes").agg(F.count("*").alias("n")).where("n > 1").select("set", "bytes")
    listed = listed.join(met, ["set", "bytes"])
    a, b = listed.alias("a"), listed.alias("b")
    difference = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    return (a.join(b, (F.col("a.set") == F.col("b.set")) & (F.col("a.bytes") == F.col("b.bytes"))
                   & (F.col("a.node") > F.col("b.node")) & (_agreeing_bytes(difference) >= agreeing)
                   & (F.bit_count(difference) <= max_bits))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def _grouped(documents: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int, *more: Column) -> DataFrame:
    """Id, ``fingerprint`` and further columns of every document, and the first ``node`` of its group.

    A node is a distinct fingerprint with its smallest id.  Nodes are ordered by their ids, those
    without one last, so the first node of a group holds the group's smallest id.
    """
    spark = documents.sparkSession
    folder = workspace_path(spark, "simhash")
    rows = documents.select(F.col(id_col).alias("id"), *more, F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "body"]
    (rows.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), ", ".join([*kinds, "fingerprint bigint"]))
     .write.parquet(f"{folder}/documents"))
    prints = spark.read.parquet(f"{folder}/documents")
    (prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
     .select("fingerprint", F.struct(F.col("id").isNull().alias("last"), "id", "fingerprint").alias("node"))
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    groups = connected_components(linked_fingerprints(nodes, max_bits))
    found = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("node"))
    return prints.join(found, "fingerprint")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint every document and group those within reach of each other.

    Returns one row per input row: the id, ``fingerprint`` (a bigint with the 64 bits) and
    ``component``, the smallest id that can be reached over links of at most ``max_bits``
    differing bits.

    Texts are lower-cased in A-Z and split at ASCII white space.  NULL, empty and blank texts have
    fingerprint 0 and link like any other.  Documents with equal fingerprints are one node of the
    search, so large groups of copies cost one row.  Rows without an id link like any other; their
    component is NULL only if no row they reach has an id.  Rows that share an id are judged by their
    own texts.  Other columns play no part.
    """
    return _grouped(documents, id_col, text_col, shingle_words, max_bits).select(
        F.col("id").alias(id_col), "fingerprint", F.col("node.id").alias("component"))


def keep_one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Rows are told apart by id and text together: different texts that share an id, or have none, stay
    unless they are near duplicates of another row, and of equal rows one stays.  All columns are kept.
    """
    rows = documents.withColumn("_row", row_key(id_col, text_col))
    groups = _grouped(rows, id_col, text_col, shingle_words, max_bits, F.col("_row").alias("row"))
    first = groups.where((F.col("fingerprint") == F.col("node.fingerprint")) & F.col("id").eqNullSafe(F.col("node.id")))
    kept = first.groupBy("fingerprint").agg(F.min("row").alias("_row")).select("_row")
    return latest_per_key(rows.join(kept, "_row", "left_semi"), ["_row"], [F.col(text_col)]).drop("_row")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))
