"""Wide tables of the trade mart: order summary, order wide table, after-sale and campaign tables.

All of them keep the order grain: detail tables (lines, payments) are filtered
and aggregated to the order key before they are joined, so no join multiplies
order rows, and the partial aggregate before each shuffle flattens hot orders
or shops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import (
    audit_columns, filter_live_rows, is_live, map_fields, null_defaults, safe_ratio,
)
from tessera.loads import load_overwrite
from tessera.operators.joins import join_lookup, join_preaggregated
from tessera.plans.common import Sources, require_pass, stage
from tessera.quality.checks import after_load_report
from tessera.runtime import RunParams, workspace_path

AUDIT = ["del_flag", "crt_cycle_id", "last_upd_cycle_id", "dw_last_update_date"]


def build_order_summary(orders: DataFrame, lines: DataFrame, run: RunParams) -> DataFrame:
    """One row per live order with the sum of its live lines' amounts (0 without lines)."""
    out = join_preaggregated(
        orders.where(is_live()).select("order_id", "cust_id"),
        lines.where(is_live()), ["order_id"],
        {"total_amount": F.sum(F.coalesce(F.col("line_amt"), F.lit(0)))},
        defaults={"total_amount": 0})
    out = out.select("order_id", "cust_id", F.col("total_amount").cast("decimal(18,2)").alias("total_amount"))
    return audit_columns(out, run)


def order_summary(spark: SparkSession, base: str, run: RunParams = RunParams(),
                  target: str | None = None) -> DataFrame:
    """Stage live orders and lines, build the summary, check it, then replace the target.

    The key must be unique and no audit column NULL; a failing check raises and leaves the target
    as it was.
    """
    target = target or workspace_path(spark, "order_summary")
    src = Sources(spark, base)
    live_orders = stage(filter_live_rows(src.trade_orders).select("order_id", "cust_id", "del_flag"),
                        target + "__stage_orders")
    live_lines = stage(filter_live_rows(src.order_lines).select("order_id", "line_amt", "del_flag"),
                       target + "__stage_lines")
    result = stage(build_order_summary(live_orders, live_lines, run), target + "__stage")
    require_pass(after_load_report(result, ["order_id"], AUDIT), "order_summary")
    load_overwrite(result, target)
    return spark.read.parquet(target)


def build_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: paid (positive), refunded (minus negative), count and latest time of payments."""
    amt = F.col("pay_amount")
    return (payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("decimal(28,2)").alias("paid_amount"),
        F.coalesce(-F.sum(F.when(amt < 0, amt)), F.lit(0)).cast("decimal(28,2)").alias("refund_amount"),
        F.count(F.lit(1)).alias("pay_count"),
        F.max("pay_time").alias("last_pay_time"),
        F.max(F.when(amt < 0, F.col("pay_time"))).alias("last_refund_time")))


def trade_wide(spark: SparkSession, base: str) -> DataFrame:
    """One row per live order: payments and shipping aggregated separately, and its top product.

    The top product is chosen with a max_by aggregate (largest line amount,
    then smaller product id), so it costs no sort and no extra shuffle beyond
    the line aggregate itself.
    """
    src = Sources(spark, base)
    orders = src.trade_orders.where(is_live()).select("order_id", "cust_id", "shop_id", "order_amount")
    pays = build_payment_totals(src.payments).drop("last_refund_time")
    lines = src.order_lines.where(is_live())
    line_aggs = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("ship_time").alias("shipped_lines"),
        F.min("ship_time").alias("first_ship_time"),
        F.max("ship_time").alias("last_ship_time"),
        F.max_by(F.col("product_id"), F.when(F.col("product_id").isNotNull(),
                                              F.struct(F.col("line_amt"), -F.col("product_id")))).alias("top_product_id"))
    products = src.products.select(F.col("product_id").alias("top_product_id"), F.col("product_name").alias("top_product_name"))
    out = join_lookup(orders.join(pays, "order_id", "left").join(line_aggs, "order_id", "left"),
                      products, ["top_product_id"])
    # Measures of orders without payments or lines are 0; times and the product stay NULL.
    out = null_defaults(out, {c: 0 for c in ("paid_amount", "refund_amount", "pay_count", "line_count",
                                             "shipped_lines")})
    return map_fields(out, {
        "order_id": "order_id", "cust_id": "cust_id", "shop_id": "shop_id", "order_amount": "order_amount",
        "paid_amount": F.col("paid_amount").cast("decimal(28,2)"),
        "refund_amount": F.col("refund_amount").cast("decimal(28,2)"),
        "pay_count": F.col("pay_count").cast("bigint"),
        "last_pay_time": "last_pay_time",
        "line_count": F.col("line_count").cast("bigint"),
        "shipped_lines": F.col("shipped_lines").cast("bigint"),
        "first_ship_time": "first_ship_time", "last_ship_time": "last_ship_time",
        "top_product_id": "top_product_id", "top_product_name": "top_product_name"})


def after_sale_wide(spark: SparkSession, base: str) -> DataFrame:
    """Per order with returned or after-sale lines: returned amount, latest refund and refund ratio."""
    src = Sources(spark, base)
    returned = (src.order_lines.where(is_live() & F.col("return_flag").isin("R", "A"))
                .groupBy("order_id").agg(
                    F.count(F.lit(1)).alias("returned_lines"),
                    F.sum(F.coalesce(F.col("line_amt"), F.lit(0))).cast("decimal(28,2)").alias("returned_amount")))
    returned = returned.join(src.trade_orders.select("order_id"), "order_id", "left_semi")
    pays = build_payment_totals(src.payments)
    out = returned.join(pays, "order_id", "left").select(
        "order_id", F.col("returned_lines").cast("bigint").alias("returned_lines"), "returned_amount",
        F.coalesce("paid_amount", F.lit(0)).cast("decimal(28,2)").alias("paid_amount"),
        F.coalesce("refund_amount", F.lit(0)).cast("decimal(28,2)").alias("refund_amount"),
        "last_refund_time")
    return out.withColumn("refund_ratio", safe_ratio("refund_amount", "paid_amount", 4).cast("decimal(18,4)"))


def campaign_new_user_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per campaign: orders, members whose first order carries it, and new users per 100 orders.

    A member's first order is a min_by aggregate over (create_time, order_id),
    computed once for all members; a hot member adds one row per map task.
    """
    orders = (Sources(spark, base).trade_orders
              .where(is_live() & F.col("cust_id").isNotNull())
              .select("order_id", "create_time", "campaign_code", F.trim("cust_id").alias("member")))
    firsts = (orders.groupBy("member")
              .agg(F.min_by("campaign_code", F.struct("create_time", "order_id")).alias("campaign_code"))
              .where(F.col("campaign_code").isNotNull())
              .groupBy("campaign_code").agg(F.count(F.lit(1)).alias("new_users")))
    counts = (orders.where(F.col("campaign_code").isNotNull())
              .groupBy("campaign_code").agg(F.count(F.lit(1)).alias("order_count")))
    out = counts.join(firsts, "campaign_code", "left").select(
        "campaign_code", F.col("order_count").cast("bigint").alias("order_count"),
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"))
    rate = F.when(F.col("order_count") == 0, F.lit(0)).otherwise(
        F.round(F.col("new_users").cast("decimal(20,0)") * 100 / F.col("order_count"), 2))
    return out.withColumn("new_user_rate", rate.cast("decimal(18,2)"))


def order_totals_trial(spark: SparkSession, base: str, in_sample=None) -> DataFrame:
    """Trial run of the order totals rule on a join-aware sample.

    Live orders (main) and live lines (inner-joined) are sampled on order_id;
    payments (left-joined) stay whole.  ``in_sample`` of None runs the rule on
    all orders.
    """
    from tessera.sources.sampling import sample_join_aware

    src = Sources(spark, base)
    t = sample_join_aware(src.trade_orders, {"lines": src.order_lines}, {"payments": src.payments},
                          "order_id", in_sample)
    lines = (t["lines"].where(is_live()).groupBy("order_id")
             .agg(F.sum(F.coalesce("line_amt", F.lit(0))).alias("line_amount")))
    pays = (t["payments"].where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum(F.coalesce("pay_amount", F.lit(0))).alias("paid_amount")))
    out = t["main"].where(is_live()).select("order_id").join(lines, "order_id").join(pays, "order_id", "left")
    return out.select("order_id", F.col("line_amount").cast("decimal(28,2)"),
                      F.coalesce("paid_amount", F.lit(0)).cast("decimal(28,2)").alias("paid_amount"))
