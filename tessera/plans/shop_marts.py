"""Shop wide table: orders, buyers, money and the best-selling product of each shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import AUDIT_COLUMNS, audit_columns, digits_to_long, is_live, safe_ratio
from tessera.loads import load_overwrite
from tessera.plans.common import Sources, require_pass, stage
from tessera.quality.checks import after_load_report
from tessera.runtime import RunParams, workspace_path

MONEY = "decimal(28,2)"


def build_shops(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per shop with a live order.

    Lines and payments are summed per order before they meet the orders, so neither multiplies the
    other and an order with very many lines joins as one row.
    """
    live = orders.where(is_live()).select(
        "order_id", "shop_id", "order_amount", "create_time", digits_to_long("cust_id").alias("buyer"))
    shop_of = live.select("order_id", "shop_id")
    money = F.col("pay_amount")
    paid = payments.groupBy("order_id").agg(F.sum(F.when(money > 0, money)).alias("paid"),
                                            F.sum(F.when(money < 0, -money)).alias("refunded"))
    sold = lines.where(is_live()).groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("return_flag").isin("R", "A")).alias("returned"),
        F.sum(F.coalesce("line_amt", F.lit(0))).alias("amount"))
    products = sold.join(shop_of, "order_id").groupBy("shop_id", "product_id").agg(
        F.sum("lines").alias("lines"), F.sum("returned").alias("returned"), F.sum("amount").alias("amount"))
    best = F.when(F.col("product_id").isNotNull(), F.struct(-F.col("amount"), F.col("product_id")))
    per_shop = [
        live.groupBy("shop_id").agg(
            F.count(F.lit(1)).alias("order_count"), F.sum("order_amount").alias("order_amount"),
            F.max("create_time").alias("last_order_time")),
        live.where(F.col("buyer").isNotNull()).select("shop_id", "buyer").distinct().groupBy("shop_id").agg(
            F.count(F.lit(1)).alias("buyer_count")),
        paid.join(shop_of, "order_id").groupBy("shop_id").agg(
            F.sum("paid").alias("paid_amount"), F.sum("refunded").alias("refund_amount")),
        products.groupBy("shop_id").agg(
            F.sum("lines").alias("line_count"), F.sum("returned").alias("returned_lines"),
            F.min_by("product_id", best).alias("top_product_id")),
    ]
    out = per_shop[0]
    for part in per_shop[1:]:
        out = out.join(part, "shop_id", "left")

    def known(name: str, kind: str):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return out.select(
        "shop_id", "order_count", known("buyer_count", "bigint"), known("order_amount", MONEY), "last_order_time",
        known("paid_amount", MONEY), known("refund_amount", MONEY), known("line_count", "bigint"),
        known("returned_lines", "bigint"),
        F.coalesce(safe_ratio(F.col("returned_lines").cast("decimal(20,0)"), F.col("line_count").cast("decimal(20,0)"), 4),
                   F.lit(0)).cast("decimal(10,4)").alias("return_rate"), "top_product_id")


def shop_center(spark: SparkSession, base: str, run: RunParams = RunParams(), target: str | None = None) -> DataFrame:
    """Rebuild the shop table, check it, then replace every row of the target."""
    target = target or workspace_path(spark, "shop_center")
    src = Sources(spark, base)
    shops = build_shops(src.trade_orders, src.order_lines, src.payments)
    staged = stage(audit_columns(shops, run), target + "__stage")
    require_pass(after_load_report(staged, ["shop_id"], AUDIT_COLUMNS), "shop_center")
    load_overwrite(staged, target)
    return spark.read.parquet(target).select(*shops.columns)
