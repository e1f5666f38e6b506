"""Jobs over the member clickstream: action lists, sessions and approximate dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_live, ntz
from tessera.operators.aggregates import ordered_concat as concat_distinct
from tessera.operators.sessions import sessionize
from tessera.plans.common import Sources
from tessera.plans.member_marts import first_copies

SESSION_GAP_MINUTES = 30


def ordered_concat(spark: SparkSession, base: str, start="2024-12-01 00:00:00",
                   end="2025-01-01 00:00:00") -> DataFrame:
    """Each member's distinct action types in [start, end), as stored, sorted in binary order and joined by ','."""
    ts = F.col("action_time")
    acts = Sources(spark, base).user_actions.where(
        (ts >= ntz(start)) & (ts < ntz(end)))
    out = concat_distinct(acts, ["user_id"], "action_type", ",", count_name="type_count", out_name="action_types")
    return out.select("user_id", "action_types", F.col("type_count").cast("bigint"))


def member_sessions(spark: SparkSession, base: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Member sessions ending after ``gap_minutes`` without activity, with action and order counts."""
    acts = first_copies(Sources(spark, base).user_actions.select("action_id", "user_id", "action_time",
                                                                 "action_type", "ingest_time"))
    is_order = F.when(F.lower(F.trim("action_type")) == "order", 1).otherwise(0)
    s = sessionize(acts, "user_id", "action_time", gap_minutes, {"orders": is_order})
    return s.select("user_id", "session_start", "session_end", F.col("events").cast("bigint").alias("actions"),
                    F.col("orders").cast("bigint"))


def approx_daily_active_members(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per day and normalised action type (HyperLogLog++), exact action counts.

    The sketch merges partial states, so the aggregate runs before the shuffle
    and its memory does not grow with the number of members.
    """
    acts = Sources(spark, base).user_actions
    return acts.groupBy(F.to_date("action_time").alias("action_date"),
                        F.lower(F.trim("action_type")).alias("action_type")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_members"),
        F.count(F.lit(1)).cast("bigint").alias("actions"))


def approx_order_amount_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of live order amounts per shop.

    percentile_approx keeps a bounded summary per shop (relative rank error
    1/accuracy), so a shop with a large share of orders costs no more memory.
    """
    orders = Sources(spark, base).trade_orders.where(is_live() & F.col("order_amount").isNotNull())
    q = orders.groupBy("shop_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx("order_amount", [0.5, 0.95], accuracy).alias("_q"))
    return q.select("shop_id", "orders", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p95"))


def favourite_action_type(spark: SparkSession, base: str) -> DataFrame:
    """Each member's most frequent normalised action type, ties to the smaller type, with its count.

    Counts per (member, type) are a partial aggregate, so a very active member
    adds one row per type and map task; the choice is a max_by per member.
    """
    from tessera.operators.aggregates import most_frequent

    acts = first_copies(Sources(spark, base).user_actions.select(
        "action_id", "user_id", "ingest_time", F.lower(F.trim("action_type")).alias("action_type")))
    fav = most_frequent(acts, ["user_id"], "action_type", "favourite_type")
    counts = acts.groupBy("user_id", "action_type").agg(F.count(F.lit(1)).alias("actions"))
    return fav.join(counts.withColumnRenamed("action_type", "favourite_type"), ["user_id", "favourite_type"]).select(
        "user_id", "favourite_type", F.col("actions").cast("bigint"))


def actions_in_window_by_partition(spark: SparkSession, base: str, start=dt.date(2024, 12, 1),
                                   end=dt.date(2024, 12, 15)) -> DataFrame:
    """Actions of days [start, end) read from a day-partitioned copy, touching only those day folders.

    The copy is written once, partitioned by the day of action_time; the
    window predicate is on the partition column, so the scan lists and reads
    only the partitions inside it.
    """
    from tessera.loads import load_overwrite
    from tessera.runtime import workspace_path

    path = workspace_path(spark, "user_actions_by_day")
    acts = Sources(spark, base).user_actions
    load_overwrite(acts.withColumn("action_date", F.to_date("action_time")), path, partition_by=["action_date"])
    day = F.col("action_date")
    return (spark.read.parquet(path).where((day >= F.lit(start)) & (day < F.lit(end)))
            .select("action_id", "user_id", "action_type", "action_time", "ingest_time", "product_id", "amount",
                    "session_id", "props"))
