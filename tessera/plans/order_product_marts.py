"""Order and product wide table, assembled from staged aggregates of users and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import AUDIT_COLUMNS, audit_columns, digits_to_long, is_live, ntz
from tessera.loads import load_overwrite
from tessera.operators.aggregates import tier, trailing_sum
from tessera.plans.common import Sources, require_pass, stage
from tessera.quality.checks import after_load_report
from tessera.runtime import RunParams, workspace_path

# Spending levels from the highest down, by a user's total order amount.
LEVELS = [("gold", 10000), ("silver", 1000)]
QTY, MONEY = "decimal(28,4)", "decimal(28,2)"


def user_habits(orders: DataFrame, payments: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per user, the spending level over all time and the favourite payment method of the last days."""
    orders = orders.where(F.col("user_id").isNotNull())
    spent = orders.groupBy("user_id").agg(F.sum(F.coalesce("order_amount", F.lit(0))).alias("amount"))
    since = F.date_sub(F.lit(as_of), days).cast("timestamp_ntz")
    recent = payments.where((F.col("pay_time") >= since) & (F.col("pay_time") < ntz(as_of)) & F.col("pay_channel").isNotNull())
    methods = (recent.groupBy("order_id", F.lower("pay_channel").alias("method")).agg(F.count(F.lit(1)).alias("times"))
               .join(orders.select("order_id", "user_id"), "order_id")
               .groupBy("user_id", "method").agg(F.sum("times").alias("times")))
    favourite = methods.groupBy("user_id").agg(
        F.min_by("method", F.struct(-F.col("times"), F.col("method"))).alias("fav_pay_method"))
    return spent.join(favourite, "user_id", "left").select(
        "user_id", "fav_pay_method", tier("amount", LEVELS, "bronze").alias("user_level"))


def order_product_wide(spark: SparkSession, base: str, run: RunParams = RunParams(),
                       target: str | None = None) -> DataFrame:
    """One row per live order and product, with the buyer's habits and the product's recent sales.

    Users and products are aggregated into staged tables of their own, each fully replaced; the wide
    table is put together from them, checked for repeated keys, and replaces the target.
    """
    target = target or workspace_path(spark, "order_product_wide")
    src = Sources(spark, base)
    orders = src.trade_orders.where(is_live()).select(
        "order_id", "order_amount", "create_time", digits_to_long("cust_id").alias("user_id"))
    lines = src.order_lines.where(is_live() & F.col("product_id").isNotNull())
    pairs = (lines.groupBy("order_id", "product_id")
             .agg(F.sum(F.coalesce("qty", F.lit(0))).alias("qty"), F.sum(F.coalesce("line_amt", F.lit(0))).alias("line_amt"))
             .join(orders.select("order_id", "user_id", "create_time"), "order_id"))
    users = stage(audit_columns(user_habits(orders, src.payments, run.as_of), run), target + "__users")
    sales = trailing_sum(pairs, ["product_id"], "create_time", run.as_of, 30, {"product_sales_qty": "qty"})
    products = stage(audit_columns(sales, run), target + "__products")
    wide = (pairs.join(users.drop(*AUDIT_COLUMNS), "user_id", "left")
            .join(products.drop(*AUDIT_COLUMNS), "product_id", "left")
            .join(src.products.select("product_id", F.col("category_code").alias("product_cat")), "product_id", "left")
            .select("order_id", "product_id", "user_id", F.col("qty").cast(QTY).alias("qty"),
                    F.col("line_amt").cast(MONEY).alias("line_amt"), "fav_pay_method", "user_level",
                    F.coalesce("product_sales_qty", F.lit(0)).cast(QTY).alias("product_sales_qty"), "product_cat"))
    staged = stage(audit_columns(wide, run), target + "__stage")
    require_pass(after_load_report(staged, ["order_id", "product_id"], AUDIT_COLUMNS), "order_product_wide")
    load_overwrite(staged, target)
    return spark.read.parquet(target).select(*wide.columns)
