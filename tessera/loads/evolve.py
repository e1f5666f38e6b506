"""Adding columns to a published table and backfilling them, with proof that old columns did not change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.loads.writers import LoadRefused
from tessera.operators.sets import diff_frozen_columns


class FrozenColumnsChanged(LoadRefused):
    """A change altered, added or lost values of columns that had to stay as they were."""


def evolve_add_column(spark: SparkSession, table: str, additions: Mapping[str, str]) -> None:
    """Add declared columns to a catalog table; existing files are not rewritten and read NULL."""
    cols = ", ".join(f"`{c}` {t}" for c, t in additions.items())
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")


def require_frozen(old: DataFrame, new: DataFrame, frozen: Sequence[str], key: str) -> DataFrame:
    """Raise unless every combination of the ``frozen`` columns occurs as often as before."""
    both = old.select(*frozen, F.lit(1).alias("_side")).unionByName(new.select(*frozen, F.lit(-1).alias("_side")))
    if not both.groupBy(*frozen).agg(F.sum("_side").alias("_more")).where(F.col("_more") != 0).isEmpty():
        found = diff_frozen_columns(old, new, frozen, sample_key=key).first().asDict()
        raise FrozenColumnsChanged(f"frozen columns changed: {found}")
    return old


def backfill_column(spark: SparkSession, table: str, path: str, span: Column,
                    source: DataFrame, keys: Sequence[str], columns: Sequence[str], frozen: Sequence[str]) -> None:
    """Fill ``columns`` from ``source`` (matched on ``keys``) for rows of the partitions ``span`` selects.

    Only those partitions are rewritten, through a stage, with dynamic
    partition overwrite; the frozen columns of the span are compared before
    and after, and a difference stops the rewrite.
    """
    current = spark.table(table)
    part = current.where(span)
    src = source.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in columns])
    filled = part.join(src, list(keys), "left").withColumns(
        {c: F.col(f"_n_{c}").cast(current.schema[c].dataType) for c in columns}).select(*current.columns)
    stage = path.rstrip("/") + "__backfill"
    filled.write.mode("overwrite").parquet(stage)
    staged = spark.read.schema(filled.schema).parquet(stage)
    require_frozen(part, staged, frozen, keys[0])
    # insertInto on a catalog table does not honour the writer's
    # partitionOverwriteMode option (it replaces every partition), so the
    # session setting is switched for this one write and restored.
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        staged.select(*current.columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)
