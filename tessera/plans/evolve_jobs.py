"""Safe change of a published table: add a column between loads, backfill a span, prove old data unchanged."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_live, ntz
from tessera.loads import publish_view
from tessera.loads.evolve import backfill_column, evolve_add_column, require_frozen
from tessera.operators.sets import diff_frozen_columns
from tessera.plans.common import Sources, stage
from tessera.runtime import RunParams, workspace_path

FROZEN = ["order_id", "cust_id", "total_amount"]
SPLIT = dt.datetime(2024, 7, 1)


def summary_rows(src: Sources, orders: DataFrame) -> DataFrame:
    """Order-summary rules for the given orders: live lines summed, 0 without lines, with the order month."""
    lines = (src.order_lines.where(is_live()).groupBy("order_id")
             .agg(F.sum(F.coalesce("line_amt", F.lit(0))).alias("_t")))
    return orders.where(is_live()).join(lines, "order_id", "left").select(
        "order_id", "cust_id", F.coalesce("_t", F.lit(0)).cast("decimal(18,2)").alias("total_amount"),
        "campaign_code", "create_time", (F.year("create_time") * 100 + F.month("create_time")).alias("order_month"))


def _summary_with_campaign(spark: SparkSession, base: str):
    """Load 1, the column change, load 2 and the frozen check.  Returns (table, path, sources)."""
    src = Sources(spark, base)
    path = workspace_path(spark, "order_summary_evolving")
    table = f"order_summary_e{uuid.uuid4().hex[:8]}"
    rows = summary_rows(src, src.trade_orders)
    first = rows.where(F.col("create_time") < ntz(SPLIT))
    spark.sql(f"CREATE TABLE {table} (order_id BIGINT, cust_id STRING, total_amount DECIMAL(18,2), order_month INT) "
              f"USING parquet PARTITIONED BY (order_month) LOCATION '{path}'")
    first.select(*FROZEN, "order_month").write.insertInto(table)
    before = stage(spark.table(table).select(*FROZEN), path + "__frozen_before")
    evolve_add_column(spark, table, {"campaign_code": "STRING"})
    second = rows.where(F.col("create_time") >= ntz(SPLIT))
    second.select(*spark.table(table).columns).write.insertInto(table)
    after = spark.table(table).where(F.col("order_month") < SPLIT.year * 100 + SPLIT.month).select(*FROZEN)
    require_frozen(before, after, FROZEN, "order_id")
    return table, path, src


def add_column_frozen_check(spark: SparkSession, base: str) -> DataFrame:
    """Order summary after a campaign column is added between two loads; old rows read NULL and are unchanged."""
    table, _, _ = _summary_with_campaign(spark, base)
    return publish_view(spark, f"{table}_v", table, [*FROZEN, "campaign_code"])


def backfill_column_span(spark: SparkSession, base: str, start=dt.date(2024, 1, 1), end=dt.date(2024, 7, 1)) -> DataFrame:
    """The added campaign column filled for orders created in [start, end) only; other rows untouched."""
    table, path, src = _summary_with_campaign(spark, base)
    lo, hi = start.year * 100 + start.month, end.year * 100 + end.month
    span = (F.col("order_month") >= lo) & (F.col("order_month") < hi)
    backfill_column(spark, table, path, span, src.trade_orders, ["order_id"], ["campaign_code"], FROZEN)
    return publish_view(spark, f"{table}_v", table, [*FROZEN, "campaign_code"])


def frozen_column_diff(spark: SparkSession, base: str, run: RunParams = RunParams()) -> DataFrame:
    """A safe join (payment counts per order) keeps the summary; a fanning join (payment rows) breaks it."""
    src = Sources(spark, base)
    old = summary_rows(src, src.trade_orders).select(*FROZEN)
    pays = src.payments.where(F.col("order_id").isNotNull())
    counts = pays.groupBy("order_id").agg(F.count(F.lit(1)).alias("pay_count"))
    new_a = old.join(counts, "order_id", "left")
    new_b = old.join(pays.select("order_id", "pay_id"), "order_id")
    parts = [diff_frozen_columns(old, new, FROZEN, sample_key="order_id").select(F.lit(v).alias("variant"), "*")
             for v, new in (("A", new_a), ("B", new_b))]
    _ = run
    return parts[0].unionByName(parts[1]).select(
        "variant", F.col("only_old").cast("bigint"), F.col("only_new").cast("bigint"),
        F.col("dup_new").cast("bigint"), "samples")
