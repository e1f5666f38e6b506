"""Approximate nearest neighbours by cosine with a forest of sorted hash strings.

Each tree cuts space by its own random planes: a vector's side of every plane, written in a fixed
order, is a long hash string.  In the sorted array of a tree's strings, the vectors that share the
longest prefix with a query lie next to it.

A search goes down and then up.  Down: in every tree a query finds its place and is compared with
the entries around it, its longest matches.  Up: the prefix is shortened in all trees alike, and the
query is compared with everything that shares it.  How short it must get follows from what the way
down has found: the true neighbours are at least that near, and the nearer two vectors are, the
longer the prefix that they share in some tree.  So the number of candidates follows the data and
the size of the table, and the share of neighbours that are missed stays below a given bound.

The arrays are cut into blocks of equal numbers of entries.  A prefix that many vectors share spans
many blocks, which are read independently of each other, so no prefix makes a large group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

TREES = 24
BLOCK = 1024
NEIGHBOURS = 5
#: The chance to miss a neighbour, at most.
MISS = 0.1

_BITS = 62
#: Queries compared at once, which bounds the table of scores.
_AT_ONCE = 512


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows with vectors of each length, and the vectors as a matrix."""
    lengths = batch.column("vector").value_lengths().to_numpy()
    for width in np.unique(lengths):
        rows = batch.take(pa.array(np.flatnonzero(lengths == width)))
        yield rows, rows.column("vector").flatten().to_numpy().astype(np.float64).reshape(-1, width)


class _Forest:
    """The random planes of all trees, drawn for each length of vectors when it first appears."""

    def __init__(self, trees: int, seed: int):
        self.trees, self._seed = trees, seed
        self._planes: dict[int, np.ndarray] = {}

    def places(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the hash strings, as integers that sort like the strings of bits."""
        width = vectors.shape[1]
        if width not in self._planes:
            self._planes[width] = np.random.default_rng([self._seed, width]).standard_normal((self.trees, width, _BITS))
        weights = 1 << np.arange(_BITS - 1, -1, -1, dtype=np.int64)
        for own in self._planes[width]:
            yield ((vectors @ own) > 0) @ weights


def _hash_strings(batches: Iterable[pa.RecordBatch], trees: int, seed: int) -> Iterator[pa.RecordBatch]:
    """For each vector its place in every tree."""
    forest = _Forest(trees, seed)
    for batch in batches:
        for rows, vectors in _by_width(batch):
            for tree, place in enumerate(forest.places(vectors)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(vectors), tree, np.int32)), pa.array(place), rows.column("node")],
                    ["tree", "hash", "node"])


def prefix_lengths(score: np.ndarray, trees: int, miss: float) -> np.ndarray:
    """The longest prefix that vectors of at least this cosine share in some tree, but for ``miss``.

    A random plane has both on one side with probability 1 - angle / pi.
    """
    same = np.clip(1 - np.arccos(np.clip(score, -1, 1)) / np.pi, 1e-12, 1 - 1e-12)
    return np.clip(np.log(1 - miss ** (1 / trees)) / np.log(same), 0, _BITS).astype(np.int64)


def _sharing_blocks(batches: Iterable[pa.RecordBatch], trees: int, seed: int, miss: float,
                    firsts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For each query the blocks that hold its prefix, and the range of hashes that share it.

    ``firsts`` has the first hash of every block of each tree.
    """
    forest, per_tree = _Forest(trees, seed), len(firsts[0])
    for batch in batches:
        for rows, vectors in _by_width(batch):
            length = prefix_lengths(rows.column("bound").to_numpy(), trees, miss)
            # Prefixes so short that the trees would together read the table over again: one reads it whole.
            whole = trees >= 2.0 ** length
            free = np.where(whole, _BITS, _BITS - length)
            for tree, place in enumerate(forest.places(vectors)):
                low = place >> free << free
                high = low + (np.int64(1) << free) - 1
                first = np.maximum(np.searchsorted(firsts[tree], low) - 1, 0)
                n = np.searchsorted(firsts[tree], high, "right") - first
                if tree:
                    n[whole] = 0
                row = np.repeat(np.arange(len(n)), n)
                block = tree * per_tree + np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(row))
                own = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block), pa.array(low[row]), pa.array(high[row]), own.column("node"), own.column("vector")],
                    ["block", "low", "high", "node", "vector"])


def _nearest(a: np.ndarray, b: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a``, the nearest rows of ``b`` for each, and their cosines."""
    score = (a @ b.T) / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    kept = min(neighbours, len(b))
    # Ties with the last one kept must not depend on the order of rows.
    least = -np.partition(-score, kept - 1, axis=1)[:, kept - 1]
    q, e = np.nonzero(score >= (least - 1e-12)[:, None])
    return q, e, score[q, e]


def _compare(batches: Iterable[pa.RecordBatch], neighbours: int) -> Iterator[pa.RecordBatch]:
    """The nearest entries of a block for each query that reads it.

    Rows arrive in order of their blocks, entries before queries and in order of their hashes.
    """
    current, held, entries = None, [], {}
    for batch in batches:
        key = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
        edges = [0, *np.flatnonzero(np.diff(key)) + 1, len(key)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            if key[a] // 2 != current:
                current, held, entries = key[a] // 2, [], {}
            if key[a] % 2 == 0:
                held.append(part)
                continue
            if held:
                stored = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                entries = {v.shape[1]: (r.column("low").to_numpy(), r.column("node").to_numpy(), v)
                           for r, v in _by_width(stored)}
                held = []
            for rows, vectors in _by_width(part):
                if vectors.shape[1] not in entries:
                    continue
                place, node, stored = entries[vectors.shape[1]]
                ranges, own = np.unique(np.stack([rows.column("low").to_numpy(), rows.column("high").to_numpy()], 1),
                                        axis=0, return_inverse=True)
                for i, (low, high) in enumerate(ranges):
                    first, last = np.searchsorted(place, low), np.searchsorted(place, high, "right")
                    asking = np.flatnonzero(own.ravel() == i)
                    for at in range(0, len(asking) if last > first else 0, _AT_ONCE):
                        some = asking[at:at + _AT_ONCE]
                        q, e, score = _nearest(vectors[some], stored[first:last], neighbours)
                        yield pa.RecordBatch.from_arrays(
                            [rows.column("node").take(pa.array(some[q])), pa.array(node[first:last][e]), pa.array(score)],
                            ["query", "node", "score"])


def nearest_neighbours(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       neighbours: int = NEIGHBOURS, trees: int = TREES, block: int = BLOCK, seed: int = 0,
                       miss: float = MISS) -> DataFrame:
    """The nearest rows found for each row that satisfies ``queries``, itself excluded.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, its cosine; nearest
    first, ties to the smaller id.  Each true neighbour is missed with a chance of at most ``miss``,
    whatever the size of the table.  More ``trees`` allow longer prefixes, and thus fewer candidates,
    for the same chance; ``block`` is how many entries of a tree are stored together, and three blocks are read on the way down.

    Rows without an id and vectors that are NULL, empty, all zero or hold NULL, NaN or infinite
    components take no part.  Only vectors of equal length are compared.  Equal vectors are one
    entry of the index, so a vector that is very common costs one row; rows that repeat an id
    count once per different vector.
    """
    spark = vectors.sparkSession
    folder = workspace_path(spark, "neighbours")
    vector = F.col(vector_col)
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    rows = usable.select(F.col(id_col).alias("id"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))

    (rows.groupBy("vector").agg(F.max("asks").alias("asks"))
     .select(F.monotonically_increasing_id().alias("node"), "vector", "asks").write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    rows.join(nodes.select("node", "vector"), "vector").select("node", "id", "asks").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    strings = nodes.select("node", "vector").mapInArrow(
        partial(_hash_strings, trees=trees, seed=seed), "tree int, hash bigint, node bigint")
    placed = global_row_number(strings, [F.col("tree"), F.col("hash"), F.col("node")], "place")
    # Every tree holds every node once.
    size = max(nodes.count(), 1)
    per_tree = -(-size // block)
    in_tree = F.floor(F.pmod(F.col("place") - 1, F.lit(size)) / block)
    placed = placed.select((F.col("tree") * F.lit(per_tree).cast("bigint") + in_tree).alias("block"), "hash", "node")
    entries = placed.join(nodes, "node").select(
        "block", F.lit(False).alias("asks"), F.col("hash").alias("low"), F.col("hash").alias("high"), "node", "vector",
        F.col("asks").alias("searches"))

    def compared(rows: DataFrame) -> DataFrame:
        return (rows.repartition("block").sortWithinPartitions("block", "asks", "low")
                .mapInArrow(partial(_compare, neighbours=neighbours + 1), "query bigint, node bigint, score double")
                .groupBy("query", "node").agg(F.max("score").alias("score")))

    def best(pairs: DataFrame) -> DataFrame:
        return (pairs.withColumn("_rank", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score"))))
                .where(F.col("_rank") <= neighbours + 1).drop("_rank"))

    # Beside each entry stand its questions to its own block and to both neighbours, over all hashes.
    beside = F.explode(F.when(F.col("searches"), F.array(*[F.lit(i) for i in (None, -1, 0, 1)])).otherwise(F.array(F.lit(None))))
    down = entries.withColumn("beside", beside).withColumn("asks", F.col("beside").isNotNull()).select(
        (F.col("block") + F.coalesce("beside", F.lit(0))).alias("block"), "asks",
        F.when(F.col("asks"), F.lit(0)).otherwise(F.col("low")).alias("low"),
        F.when(F.col("asks"), F.lit((1 << _BITS) - 1)).otherwise(F.col("high")).alias("high"), "node", "vector")
    best(compared(down)).write.parquet(f"{folder}/down")
    near = spark.read.parquet(f"{folder}/down")

    # With too few found there is no bound, and everything is compared.
    bounds = near.groupBy("query").agg(
        F.when(F.count("*") > neighbours, F.min("score")).otherwise(F.lit(-1.0)).alias("bound"))
    edges = placed.groupBy("block").agg(F.min("hash").alias("hash")).orderBy("block").toArrow()["hash"].to_numpy()
    up = (nodes.where("asks").join(bounds.withColumnRenamed("query", "node"), "node").select("node", "vector", "bound")
          .mapInArrow(partial(_sharing_blocks, trees=trees, seed=seed, miss=miss, firsts=list(edges.reshape(trees, -1))),
                      f"block bigint, low bigint, high bigint, node bigint, vector {nodes.schema['vector'].dataType.simpleString()}"))
    found = (compared(entries.drop("searches").unionByName(up.withColumn("asks", F.lit(True)))).unionByName(near)
             .groupBy("query", "node").agg(F.max("score").alias("score")))

    # A list can show only the nearest vectors, and of equal ones only those with the smallest ids.
    nearest = best(found)
    smallest = (members.select("node", "id").distinct()
                .withColumn("_n", F.row_number().over(Window.partitionBy("node").orderBy("id")))
                .where(F.col("_n") <= neighbours + 1).drop("_n"))
    pairs = (members.where("asks").select(F.col("node").alias("query"), F.col("id").alias("query_id")).distinct()
             .join(nearest, "query").join(smallest, "node").where("id <> query_id")
             .groupBy("query", "query_id", "id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
