"""Trees stored as child-parent rows, walked with pointer doubling.

Every node's ancestors are found by repeatedly following jump pointers of
length 1, 2, 4, ...: each round is one distributed join and doubles the
distance covered, so a tree of depth D takes about log2(D) rounds rather
than D.  The ancestor table holds one row per (node, ancestor), which is the
sum of the depths, and each round is checkpointed to the shared folder so the
plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import ensure_checkpoint_dir


def on_cycles(pairs: DataFrame, node: str, anc: str) -> DataFrame:
    """Nodes that are their own ancestors; ``pairs`` has no pairs of distance 0."""
    return pairs.where(F.col(node) == F.col(anc)).select(node).distinct()


def _without(jump: DataFrame, cyclic: DataFrame) -> DataFrame:
    """Jumps that neither start nor land on a cycle found so far."""
    return jump.join(cyclic, "_n", "left_anti").join(cyclic.withColumnRenamed("_n", "_a"), "_a", "left_anti").select("_n", "_a")


def ancestor_pairs(edges: DataFrame, node: str, parent: str, tops: DataFrame,
                   max_depth: int | None = None) -> DataFrame:
    """(node, anc, dist) for every node and each ancestor up to and including its top.

    The walk upwards stops at a top (a node in ``tops``), and at ``max_depth``
    levels when given.  It also stops where it comes back to a node it has met:
    a node on a cycle has a pair with itself at a distance above 0, and may have
    its other pairs twice.  The rounds therefore follow the depth of the tree and
    the length of its cycles, not the number of nodes.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    top_ids = tops.select(F.col(node).alias("_n")).distinct().withColumn("_top", F.lit(True))
    nodes = edges.select(F.col(node).alias("_n"), F.col(parent).alias("_p"))
    up = (nodes.join(top_ids, "_n", "left").where(F.col("_top").isNull() & F.col("_p").isNotNull())
          .select("_n", F.col("_p").alias("_a")))
    pairs = (nodes.select("_n", F.col("_n").alias("_a"), F.lit(0).alias("_d"))
             .unionByName(up.withColumn("_d", F.lit(1)))).checkpoint(eager=True)
    cyclic = on_cycles(up, "_n", "_a")
    jump = _without(up, cyclic).checkpoint(eager=True)
    step = 1
    while (max_depth is None or step < max_depth) and not jump.isEmpty():
        further = (jump.withColumnRenamed("_a", "_j")
                   .join(pairs.where((F.col("_d") >= 1) & (F.col("_d") <= step))
                         .select(F.col("_n").alias("_j"), "_a", "_d"), "_j")
                   .select("_n", "_a", (F.col("_d") + step).alias("_d")))
        further = further.checkpoint(eager=True)
        pairs = pairs.unionByName(further)
        cyclic = cyclic.unionByName(on_cycles(further, "_n", "_a"))
        jump = _without(further.where(F.col("_d") == 2 * step).select("_n", "_a"), cyclic)
        step *= 2
    return pairs.select(F.col("_n").alias(node), F.col("_a").alias("anc"), F.col("_d").alias("dist"))


def walk_levels(edges: DataFrame, node: str, parent: str, tops: DataFrame,
                max_depth: int | None = None) -> DataFrame:
    """Nodes reached downwards from ``tops`` (level 1), with parent, level, root and ``ancestors``.

    ``ancestors`` lists ids from the top down to the node.  Nodes whose chain
    never reaches a top, and nodes deeper than ``max_depth``, are absent.
    """
    pairs = ancestor_pairs(edges, node, parent, tops, max_depth)
    per = pairs.groupBy(node).agg(
        F.max_by("anc", "dist").alias("root"), F.max("dist").alias("_maxd"),
        F.sort_array(F.collect_list(F.struct(-F.col("dist"), F.col("anc")))).alias("_chain"))
    top_ids = tops.select(F.col(node).alias("root")).distinct()
    reached = per.join(top_ids, "root", "left_semi")
    if max_depth is not None:
        reached = reached.where(F.col("_maxd") + 1 <= max_depth)
    out = reached.join(edges.select(node, parent), node, "left").select(
        node, parent, (F.col("_maxd") + 1).cast("int").alias("level"), "root",
        F.transform("_chain", lambda s: s["anc"]).alias("ancestors"))
    return out


def unreached_nodes(edges: DataFrame, node: str, parent: str, max_depth: int) -> DataFrame:
    """Nodes that a walk of ``max_depth`` levels from the roots misses: ``reason``, the node to ``repair``, and ``level``.

    ``orphan``: the walk upwards ends at a node whose parent is missing; that node needs repair.
    ``cycle``: it comes back to a node it has met; the smallest node on the cycle stands for it.
    ``too_deep``: it ends at a root, at a level below the last; the first node below it stands for the branch.
    """
    roots = edges.where(F.col(parent).isNull()).select(node, F.lit(True).alias("rooted"))
    known = edges.select(F.col(node).alias(parent))
    orphans = (edges.where(F.col(parent).isNotNull()).join(known, parent, "left_anti").select(node, F.lit(False).alias("rooted")))
    tops = roots.unionByName(orphans)
    pairs = ancestor_pairs(edges, node, parent, tops.select(node)).checkpoint(eager=True)

    cyclic = on_cycles(pairs.where("dist > 0"), node, "anc")
    least = pairs.join(cyclic, node, "left_semi").groupBy(F.col(node).alias("anc")).agg(F.min("anc").alias("repair"))
    looping = pairs.join(least, "anc").groupBy(node).agg(F.min("repair").alias("repair"))

    ends = pairs.groupBy(node).agg(F.max_by("anc", "dist").alias("end"), F.max("dist").alias("depth"))
    ended = ends.join(tops.withColumnRenamed(node, "end"), "end")
    deep = (ended.where(F.col("rooted") & (F.col("depth") >= max_depth)).join(pairs, node)
            .where(F.col("dist") == F.col("depth") - max_depth))
    return (looping.select(node, F.lit("cycle").alias("reason"), "repair", F.lit(None).cast("int").alias("level"))
            .unionByName(ended.where(~F.col("rooted")).select(node, F.lit("orphan").alias("reason"), F.col("end").alias("repair"),
                                                              F.lit(None).cast("int").alias("level")))
            .unionByName(deep.select(node, F.lit("too_deep").alias("reason"), F.col("anc").alias("repair"),
                                     (F.col("depth") + 1).cast("int").alias("level"))))


def subtree_totals(walked: DataFrame, node: str, own: DataFrame, value: str, out: str) -> DataFrame:
    """Each node's own value plus all its descendants': every node adds its value to each ancestor."""
    contrib = walked.select(node, F.explode("ancestors").alias("_anc")).join(own, node, "left")
    return (contrib.groupBy("_anc").agg(F.sum(F.coalesce(F.col(value), F.lit(0))).alias(out))
            .withColumnRenamed("_anc", node))
