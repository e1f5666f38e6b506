"""Per-key selection and global numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import ensure_checkpoint_dir


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (which should end in a unique column).

    Written as row_number() = 1 so Catalyst applies its group-limit rewrite and
    computes a partial top-1 before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_no",
                      num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a total order across the whole cluster.

    Range-partition on the ordering, sort inside each range, number rows inside
    each partition from the generated id, then add the row counts of all earlier
    ranges.  The per-range count table has one row per partition, so it is
    tiny and broadcast.  The numbered rows are checkpointed to the shared
    folder so that a recomputed task can never renumber them.
    """
    order = _cols(order_by)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns({"_pid": F.shiftright("_mid", 33),
                                 "_local": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_mid")
    ensure_checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("bigint"))
            .drop("_pid", "_local", "_off"))


def quintile_from_position(pos, total) -> Column:
    """5 for the first fifth of positions 1..n down to 1 for the last: 5 - floor(5*(p-1)/n)."""
    return (F.lit(5) - F.floor(F.lit(5) * (pos - 1) / total)).cast("int")


def sequence_key(df: DataFrame, order_by: Sequence[Column], start: int, name: str = "seq_no") -> DataFrame:
    """Gap-free surrogate key start, start+1, ... in the given total order."""
    numbered = global_row_number(df, order_by, name="_pos")
    return numbered.withColumn(name, (F.col("_pos") + F.lit(start - 1)).cast("bigint")).drop("_pos")


def row_number_per_group(df: DataFrame, groups: Sequence[str], order_by: Sequence[Column], name: str,
                         num_partitions: int | None = None) -> DataFrame:
    """Row number inside each group that stays parallel when a group is very large.

    Rows are numbered once in the total order (groups first), and each group's
    first position, a tiny per-group aggregate, is subtracted.  Unlike a window
    partitioned by the group, no group has to fit in one task.
    """
    numbered = global_row_number(df, [*[F.col(g).asc() for g in groups], *order_by], "_gpos", num_partitions)
    firsts = numbered.groupBy(*[F.col(g).alias(f"_g_{g}") for g in groups]).agg(F.min("_gpos").alias("_first"))
    cond = None
    for g in groups:
        c = F.col(g).eqNullSafe(F.col(f"_g_{g}"))
        cond = c if cond is None else cond & c
    return (numbered.join(firsts, cond, "inner")
            .withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast("bigint"))
            .drop("_gpos", "_first", *[f"_g_{g}" for g in groups]))
