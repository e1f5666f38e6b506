"""Jobs over the versioned organisation-unit dimension: versions by date, tree walks and rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_live
from tessera.operators.hierarchy import subtree_totals, unreached_nodes, walk_levels
from tessera.plans.common import Sources

# Dates on which each unit's valid version is reported.
AS_OF_DATES = [dt.date(2023, 6, 30), dt.date(2024, 6, 30), dt.date(2025, 1, 1)]


def unit_parents(pu_versions: DataFrame) -> DataFrame:
    """One row per unit with the parent of its highest version (ties to the larger pu_key)."""
    return pu_versions.groupBy("pu_id").agg(
        F.max_by("parent_pu_id", F.struct("version_num", "pu_key")).alias("parent_pu_id"))


def pu_version_as_of(spark: SparkSession, base: str, dates=tuple(AS_OF_DATES)) -> DataFrame:
    """The version of each unit valid on each date: latest begin date, then largest pu_key.

    Each version row emits the dates its interval covers (no join with the
    date list), then one aggregate per (date, unit) picks the winner and counts
    the candidates.
    """
    versions = Sources(spark, base).pu_versions.where(is_live())
    begin, end = F.col("scd_active_begin_date"), F.col("scd_active_end_date")
    covered = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: (begin <= d) & (end >= d))
    rows = versions.select("*", F.explode(covered).alias("as_of"))
    picked = rows.groupBy("as_of", "pu_id").agg(
        F.max_by(F.struct("pu_key", "pu_name", "region_code", "version_num"),
                 F.struct("scd_active_begin_date", "pu_key")).alias("v"),
        F.count(F.lit(1)).alias("candidates"))
    return picked.select("as_of", "pu_id", "v.pu_key", "v.pu_name", "v.region_code", "v.version_num",
                         F.col("candidates").cast("bigint"))


def pu_hierarchy_expand(spark: SparkSession, base: str, max_depth: int = 10) -> DataFrame:
    """Units reached from the roots within ``max_depth`` levels, with level, root and path."""
    parents = unit_parents(Sources(spark, base).pu_versions)
    roots = parents.where(F.col("parent_pu_id").isNull()).select("pu_id")
    walked = walk_levels(parents, "pu_id", "parent_pu_id", roots, max_depth)
    return walked.select("pu_id", "parent_pu_id", F.col("level").cast("int"), F.col("root").alias("root_pu_id"),
                         F.array_join(F.col("ancestors").cast("array<string>"), "/").alias("path"))


def pu_hierarchy_gaps(spark: SparkSession, base: str, max_depth: int = 10) -> DataFrame:
    """Units that the walk of ``pu_hierarchy_expand`` misses, with the reason and the unit to repair."""
    parents = unit_parents(Sources(spark, base).pu_versions)
    return unreached_nodes(parents, "pu_id", "parent_pu_id", max_depth).withColumnRenamed("repair", "repair_pu_id")


def pu_tree_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Live contract amounts per unit and for its whole subtree, with the unit's depth.

    Roots and units whose parent is missing from the table start the walk at
    depth 1.  Metric amounts are aggregated per unit before they meet the tree,
    so the hot contract adds one row per unit, not per metric row.
    """
    src = Sources(spark, base)
    parents = unit_parents(src.pu_versions)
    known = parents.select(F.col("pu_id").alias("parent_pu_id"))
    tops = (parents.where(F.col("parent_pu_id").isNull())
            .unionByName(parents.where(F.col("parent_pu_id").isNotNull()).join(known, "parent_pu_id", "left_anti")
                         .select("pu_id", "parent_pu_id"))
            .select("pu_id"))
    walked = walk_levels(parents, "pu_id", "parent_pu_id", tops)
    own = (src.contract_metrics.where(is_live() & F.col("pu_id").isNotNull()).groupBy("pu_id")
           .agg(F.sum(F.coalesce("rpt_value_usd", F.lit(0))).alias("own_usd")))
    subtree = subtree_totals(walked, "pu_id", own, "own_usd", "subtree_usd")
    return (walked.select("pu_id", "level").join(own, "pu_id", "left").join(subtree, "pu_id", "left")
            .select("pu_id", F.coalesce("own_usd", F.lit(0)).cast("decimal(38,10)").alias("own_usd"),
                    F.coalesce("subtree_usd", F.lit(0)).cast("decimal(38,10)").alias("subtree_usd"),
                    F.col("level").cast("int").alias("depth")))


def region_revenue_restated(spark: SparkSession, base: str, today: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Monthly confirmed revenue per region, by the organisation at the month's end and by that of ``today``.

    Revenue is summed per unit and month before it meets the versions, so the join is as small as the organisation.
    """
    src = Sources(spark, base)
    year, month = F.floor(F.col("period_id") / 100).cast("int"), F.col("period_id") % 100
    month_end = F.when(year.between(1, 9999) & month.between(1, 12), F.last_day(F.make_date(year, month, F.lit(1))))
    revenue = (src.contract_metrics.where(is_live() & F.col("rpt_code").eqNullSafe("fbt_0002"))
               .groupBy("period_id", "pu_id").agg(F.sum(F.coalesce("rpt_value_usd", F.lit(0))).alias("amount"))
               .withColumn("month_end", month_end))
    versions = src.pu_versions.where(is_live()).select(
        "pu_id", "region_code", "pu_key", F.col("scd_active_begin_date").alias("begins"),
        F.col("scd_active_end_date").alias("ends"))

    def region_on(day: Column) -> Column:
        valid = (F.col("begins") <= day) & (F.col("ends") >= day)
        return F.max_by("region_code", F.when(valid, F.struct("begins", "pu_key")))

    regions = revenue.join(versions, "pu_id", "left").groupBy("period_id", "pu_id").agg(
        F.first("amount").alias("amount"), region_on(F.col("month_end")).alias("then"), region_on(F.lit(today)).alias("now"))
    amount, none = F.col("amount"), F.lit(0).cast("decimal(38,10)")
    sides = F.array(F.struct(F.col("then").alias("region_code"), amount.alias("amount_then"), none.alias("amount_now")),
                    F.struct(F.col("now").alias("region_code"), none.alias("amount_then"), amount.alias("amount_now")))
    return (regions.select("period_id", F.explode(sides).alias("side")).select("period_id", "side.*")
            .groupBy("period_id", "region_code")
            .agg(*[F.sum(c).cast("decimal(38,10)").alias(c) for c in ("amount_then", "amount_now")]))
