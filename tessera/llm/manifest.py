"""A manifest that proves which rows a dataset held: a Merkle tree over all of them.

Every row is a leaf, the hash of its columns.  The leaves of a group, such as one source, are joined
in runs of ``FAN`` until one hash stands for the group, and the groups' hashes in the same way until
one hash, the root, stands for the dataset.  Whoever knows the root can check any row with the
row's proof: the hashes beside its path from the leaf to the root.

The tree is built as nested rows.  A leaf's rank in its group, written in base ``FAN``, says where
it hangs.  Blocks of ``FAN ** DIGITS`` leaves gather in one place, where the digits are grouped away
one after another, each time nesting the children in their parent.  The blocks of a large group are
the leaves of the next round, so no row ever holds more than one block.  Exploding the blocks from
the top down then hands every leaf its path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.ngrams import fold
from tessera.operators.ranking import global_row_number
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

FAN = 16
DIGITS = 3

_BITS = 4 * DIGITS


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """The leaf of a row: each value as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def path_digest(path: Column) -> Column:
    """One hash for all the hashes of a proof, from the leaf upwards."""
    return digest(F.array_join(F.transform(path, lambda p: F.concat(p.before, p.after)), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda below, p: digest(p.before, below, p.after))


def _joined(level: int) -> Column:
    """Whether the tree has several nodes below this level, so that they are joined there."""
    return F.col("n") > FAN ** (level - 1)


def _nest(nodes: DataFrame) -> DataFrame:
    """Blocks of nested nodes, from rows of ``tree``, ``place``, ``n`` (places in the tree), ``node`` and ``item``."""
    digits = [F.shiftright("place", 4 * d).bitwiseAND(F.lit(FAN - 1)).cast("int").alias(f"d{d}") for d in range(DIGITS)]
    rows = (nodes.select("tree", F.shiftright("place", _BITS).alias("block"), "n", *digits, "node", "item")
            .repartition("tree", "block"))
    for level in range(1, DIGITS + 1):
        keys = ["tree", "block", "n", *[f"d{d}" for d in range(level, DIGITS)]]
        child = F.struct(F.col(f"d{level - 1}").alias("at"), "node", "item")
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(child)).alias("item"))
        joined = F.when(_joined(level), digest(F.array_join("item.node", ""))).otherwise(F.col("item")[0]["node"])
        rows = rows.select(*keys, joined.alias("node"), "item")
    return rows


def _grow(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Nest the trees round by round until each is one block; the blocks of all rounds, lowest first."""
    rounds = []
    while True:
        path = f"{folder}/{len(rounds)}"
        _nest(nodes).write.parquet(path)
        blocks = nodes.sparkSession.read.parquet(path)
        rounds.append(blocks)
        if (blocks.agg(F.max("block")).first()[0] or 0) == 0:
            return rounds
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / (1 << _BITS)).alias("n"), "node",
                              F.struct("tree", "block").alias("item"))


def _unfold(blocks: DataFrame, known: list[str]) -> DataFrame:
    """Every ``item`` of the blocks with its ``node`` and the path above it; ``known`` columns are handed down."""
    for level in range(DIGITS, 0, -1):
        each = blocks.select("n", *known, "path", F.col("item.node").alias("nodes"), F.posexplode("item").alias("at", "child"))
        beside = F.struct(F.array_join(F.slice("nodes", F.lit(1), F.col("at")), "").alias("before"),
                          F.array_join(F.slice("nodes", F.col("at") + 2, F.lit(FAN)), "").alias("after"))
        path = F.when(_joined(level), F.concat(F.array(beside), "path")).otherwise(F.col("path"))
        blocks = each.select("n", *known, path.alias("path"), "child.node", "child.item")
    return blocks.drop("n")


def _hand_down(above: DataFrame, blocks: DataFrame, known: list[str]) -> DataFrame:
    """Blocks with what the round above says about them.

    Each block and its path share a key that no other rows have, so putting them together is a
    grouping of two rows.
    """
    both = blocks.select("tree", "block", "n", "item").unionByName(above, allowMissingColumns=True)
    return both.groupBy("tree", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("n", "item", "path", *known)])


def merkle_manifest(documents: DataFrame, columns: Sequence[str], group_col: str = "source", id_col: str = "doc_id",
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """The leaf of every row, the hashes of its group and of the dataset, and the row's proof.

    Returns one row per input row: the id, ``leaf`` (over ``columns``, in their order), ``subroot``,
    ``root`` and ``path``, the proof as an array of the joined hashes ``before`` and ``after`` the
    row's own at each level, from the leaf upwards.  ``carry`` adds columns computed from the input.

    Within a group leaves are ordered by id, rows that share an id by their leaf; rows without an id
    come first.  Rows without a group form one that comes before the others.  Equal rows are leaves
    of their own.  An empty table has no leaves and no root.  Other columns play no part.
    """
    carry = carry or {}
    folder = workspace_path(documents.sparkSession, "manifest")
    leaves = documents.select(
        F.col(group_col).alias("tree"), row_digest([F.col(c) for c in columns]).alias("node"),
        F.struct(F.col(id_col).alias("id"), *[c.alias(f"c{i}") for i, c in enumerate(carry.values())]).alias("item"))
    ranked = global_row_number(leaves, ["tree", "item.id", "node"], "position")
    ranked.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("n")).write.parquet(f"{folder}/groups")
    groups = documents.sparkSession.read.parquet(f"{folder}/groups").withColumnRenamed("tree", "own")
    placed = ranked.join(groups, F.col("tree").eqNullSafe(F.col("own"))).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "n", "node", "item")

    lower = _grow(placed, f"{folder}/rows")
    top = lower[-1].select("tree", "node", F.struct("tree", "block").alias("item"))
    upper = _grow(global_row_number(top, ["tree"], "position").select(
        F.lit(0).alias("tree"), (F.col("position") - 1).alias("place"), F.lit(groups.count()).alias("n"), "node", "item"),
        f"{folder}/groups-tree")

    blocks = upper[-1].select("n", "item", F.col("node").alias("root"),
                              F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    for below in reversed(upper[:-1]):
        blocks = _hand_down(_unfold(blocks, ["root"]).select("item.*", "path", "root"), below, ["root"])
    found = _unfold(blocks, ["root"]).select("item.*", "path", "root", F.col("node").alias("subroot"))
    for below in reversed(lower):
        blocks = _hand_down(found, below, ["root", "subroot"])
        found = _unfold(blocks, ["root", "subroot"])
        if below is not lower[0]:
            found = found.select("item.*", "path", "root", "subroot")
    return found.select(F.col("item.id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "path",
                        *[F.col(f"item.c{i}").alias(name) for i, name in enumerate(carry)])


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against the manifest's root, a fifth of them after lower-casing their text.

    The changed documents show that the manifest notices a change: they fail unless they had no
    capital letters.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = row_digest([F.translate("text", capitals, capitals.lower()) if c == "text" else F.col(c) for c in columns])
    proofs = merkle_manifest(read_table(spark, folder, "documents"), columns,
                             carry={"changed": F.when(fold("doc_id") == 0, changed)})
    root = folded(F.coalesce("changed", "leaf"), F.col("path"))
    return (proofs.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                          root.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
