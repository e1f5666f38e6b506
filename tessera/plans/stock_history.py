"""A versioned history of when products were in stock, extended by regular loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import audit_columns, ntz
from tessera.loads import key_range, load_overwrite, prepare_load, read_target
from tessera.loads.writers import path_exists
from tessera.plans.common import Sources
from tessera.runtime import RunParams, workspace_path

PAIR = ["product_id", "warehouse_id"]
HISTORY = [*PAIR, "version_num", "status", "effective_dt", "expiry_dt", "is_current"]
OPEN_END = dt.date(9999, 12, 31)
PRODUCTS_PER_RANGE = 100_000


def daily_status(snapshots: DataFrame) -> DataFrame:
    """Whether each product was in stock in each warehouse by the last count of a day; incomplete counts are left out."""
    free = F.col("stock_qty") - F.col("locked_qty")
    return (snapshots.where(free.isNotNull()).groupBy(*PAIR, F.col("snapshot_time").cast("date").alias("effective_dt"))
            .agg(F.max_by(F.when(free <= 0, "out").otherwise("in"), "snapshot_time").alias("status")))


def load_stock_history(spark: SparkSession, snapshots: DataFrame, target: str, start: dt.date | None, end: dt.date,
                       run: RunParams = RunParams()) -> None:
    """Extend the history by the counts of the days in [start, end); without ``start`` by all earlier ones.

    The version that held before ``start`` is the ground: it stays open or is closed by the first
    change.  Versions that began later, as left by an earlier run of the same load, are built anew.
    """
    taken = F.col("snapshot_time") < ntz(end)
    if start is not None:
        taken = taken & (F.col("snapshot_time") >= ntz(start))
    days = daily_status(snapshots.where(taken))
    part = key_range("product_id", PRODUCTS_PER_RANGE)
    schema = audit_columns(days.select(
        *PAIR, F.lit(1).alias("version_num"), "status", "effective_dt", F.lit(OPEN_END).alias("expiry_dt"),
        F.lit("Y").alias("is_current")), run).withColumn("part", part).schema
    if not path_exists(spark, target):
        load_overwrite(spark.createDataFrame([], schema), target, ["part"])
    old = read_target(spark, target, schema).select(*schema.names)
    later = F.lit(True) if start is None else F.col("effective_dt") >= F.lit(start)
    # Of the versions that began before, the one that reaches the first day or ended just before it.
    ground = old.where(~later & (F.col("expiry_dt") >= F.date_sub(F.lit(start or end), 1)))
    rows = days.unionByName(ground.select(*PAIR, "effective_dt", "status", F.col("version_num").alias("before"),
                                          "is_current"), allowMissingColumns=True)
    by_day = Window.partitionBy(*PAIR).orderBy("effective_dt")
    changes = rows.withColumn("previous", F.lag("status").over(by_day)).where("previous is null or previous <> status")
    following = F.lead("effective_dt").over(by_day)
    versions = changes.select(
        *PAIR, (F.coalesce(F.first("before").over(by_day), F.lit(1)) + F.row_number().over(by_day) - 1).alias("version_num"),
        "status", "effective_dt", F.coalesce(F.date_sub(following, 1), F.lit(OPEN_END)).alias("expiry_dt"),
        F.when(following.isNull(), "Y").otherwise("N").alias("is_current"), F.col("is_current").alias("was_current"))
    changed = versions.where(~F.col("was_current").eqNullSafe(F.col("is_current")) | (F.col("is_current") == "N")).drop("was_current")
    key = [*PAIR, "version_num"]
    prepare_load(old, target, "upsert", audit_columns(changed, run).withColumn("part", part).select(*schema.names), key,
                 partition_by=["part"], preserve=["crt_cycle_id"], deletes=old.where(later).select(*key, "part"),
                 keyed=True).publish()


LOADS = [(None, dt.date(2024, 12, 1)), (dt.date(2024, 12, 1), dt.date(2024, 12, 11)),
         (dt.date(2024, 12, 11), dt.date(2024, 12, 21)), (dt.date(2024, 12, 21), dt.date(2025, 1, 1))]


def stock_status_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The stock history of 2024: a first load up to November, then three loads in December."""
    target = target or workspace_path(spark, "stock_history")
    for start, end in LOADS:
        load_stock_history(spark, Sources(spark, base).inventory_snapshots, target, start, end)
    return spark.read.parquet(target).select(*HISTORY)
