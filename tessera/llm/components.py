"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import workspace_path


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` holds pairs ``a``, ``b`` of comparable node ids in either order; repeated links and
    links from a node to itself do no harm, and links with a NULL end are ignored.

    Links are rewired towards smaller neighbours, alternately from the larger and the smaller side
    of each node, until every node hangs on its component's smallest one.  The number of rounds
    grows with the logarithm of the number of nodes, and no component gathers in one task: a
    node's smallest neighbour is a partial aggregate, which is joined back to its links.  Each
    round is written to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = workspace_path(spark, "components")

    def write(table: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{step}"
        table.write.parquet(path)
        table = spark.read.parquet(path)
        return table, table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def least(table: DataFrame) -> DataFrame:
        smallest = table.groupBy("a").agg(F.min("b").alias("m"))
        return table.join(smallest, "a").select("a", "b", F.least("a", "m").alias("m"))

    current, mark = write(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), 0)
    step = 0
    while True:
        step += 1
        both = current.union(current.select("b", "a"))
        larger = least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = least(larger.distinct())
        smaller = star.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following, after = write(smaller.union(star.select("a", F.col("m").alias("b"))).distinct(), step)
        if after == mark:
            roots = following.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return following.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        current, mark = following, after
