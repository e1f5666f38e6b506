"""Jobs over trade orders and their lines: keys, joins, ranks, casts and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.casts import cast_to_target as convert_columns
from tessera.functions.casts import fit_length_precision as fit_columns
from tessera.functions.columns import derive_delete_flag, digits_to_long, is_live, ntz
from tessera.operators.aggregates import smallest_per_group, tier
from tessera.operators.joins import join_cast_key
from tessera.operators.ranking import global_row_number, row_number_per_group, sequence_key as number_rows
from tessera.operators.sets import changed_keys, union_priority
from tessera.plans.common import Sources

# Shop spend tiers from the highest threshold down; a boundary value takes the higher tier.
SHOP_TIERS = [("platinum", 1000000.00), ("gold", 100000.00), ("silver", 10000.00)]


def delete_flag_derivation(spark: SparkSession, base: str) -> DataFrame:
    """Line-level delete flag: 'N' only when the header and the line flag are both exactly 'N'."""
    src = Sources(spark, base)
    heads = src.trade_orders.select("order_id", F.col("del_flag").alias("header_flag"))
    lines = src.order_lines.select("order_id", "line_id", "product_id", F.col("del_flag").alias("line_flag"))
    out = lines.join(heads, "order_id")
    return out.select("order_id", "line_id", "product_id", "header_flag", "line_flag",
                      derive_delete_flag("header_flag", "line_flag").alias("del_flag"))


def sequence_key(spark: SparkSession, base: str, start: int = 1000001) -> DataFrame:
    """Gap-free surrogate key over all orders by creation time, then order id."""
    orders = Sources(spark, base).trade_orders.select("order_id", "create_time")
    return number_rows(orders, [F.col("create_time").asc(), F.col("order_id").asc()], start)


def header_line_join(spark: SparkSession, base: str) -> DataFrame:
    """Live headers joined to live lines at line grain.

    order_lines repeats (order_id, line_id), so lines are first collapsed to
    one row per key; the join then cannot multiply rows past the line grain.
    """
    src = Sources(spark, base)
    lines = (src.order_lines.where(is_live()).groupBy("order_id", "line_id").agg(
        F.min("product_id").alias("product_id"),
        F.sum("qty").cast("decimal(28,4)").alias("qty"),
        F.sum(F.coalesce("line_amt", F.lit(0))).cast("decimal(28,2)").alias("line_amt"),
        F.count(F.lit(1)).alias("line_rows")))
    heads = src.trade_orders.where(is_live()).select("order_id", "cust_id", "shop_id")
    return lines.join(heads, "order_id").select(
        "order_id", "line_id", "cust_id", "shop_id", "product_id", "qty", "line_amt",
        F.col("line_rows").cast("bigint").alias("line_rows"))


def cast_key_join(spark: SparkSession, base: str) -> DataFrame:
    """Orders joined to members through the declared cast of the text customer id."""
    src = Sources(spark, base)
    members = src.members.select("user_id", "user_name", F.lit(True).alias("matched"))
    orders = src.trade_orders.select("order_id", "cust_id")
    out = join_cast_key(orders, members, digits_to_long("cust_id"), "user_id", key_name="cust_key")
    return out.select("order_id", "cust_id", "cust_key",
                      F.coalesce("matched", F.lit(False)).alias("matched"), "user_name")


def spend_tiering(spark: SparkSession, base: str) -> DataFrame:
    """Each shop graded by its total live order amount."""
    orders = Sources(spark, base).trade_orders.where(is_live())
    per_shop = orders.groupBy("shop_id").agg(
        F.sum(F.coalesce("order_amount", F.lit(0))).cast("decimal(28,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("order_count"))
    return per_shop.select("shop_id", "total_amount", F.col("order_count").cast("bigint").alias("order_count"),
                           tier("total_amount", SHOP_TIERS, "bronze").alias("tier"))


def product_sales_rank(spark: SparkSession, base: str) -> DataFrame:
    """Products ranked by live line amount within their top-level category and overall."""
    src = Sources(spark, base)
    sales = (src.order_lines.where(is_live() & F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum(F.coalesce("line_amt", F.lit(0))).cast("decimal(28,2)").alias("sales_amt")))
    cats = src.products.select("product_id", F.left("category_code", F.lit(3)).alias("_cat"))
    ranked = sales.join(cats, "product_id", "left").withColumn(
        "top_category", F.coalesce("_cat", F.lit("unknown"))).drop("_cat")
    ranked = row_number_per_group(ranked, ["top_category"], [F.col("sales_amt").desc(), F.col("product_id").asc()],
                                  "category_rank")
    ranked = global_row_number(ranked, [F.col("sales_amt").desc(), F.col("product_id").asc()], "overall_rank")
    return ranked.select("product_id", "top_category", "sales_amt",
                         F.col("category_rank").cast("int").alias("category_rank"), "overall_rank")


def top_orders_nulls(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The n largest orders by amount, once with missing amounts last and once first.

    Each list is a top-n (every task keeps n rows), so only 2n rows are ever numbered.
    """
    orders = Sources(spark, base).trade_orders.select("order_id", "order_amount")
    parts = []
    for tag, amount in (("last", F.col("order_amount").desc_nulls_last()),
                        ("first", F.col("order_amount").desc_nulls_first())):
        order = [amount, F.col("order_id").asc()]
        top = orders.orderBy(*order).limit(n)
        parts.append(top.select(F.lit(tag).alias("nulls"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                                "order_id", "order_amount"))
    return parts[0].unionByName(parts[1])


def sample_key_values(spark: SparkSession, base: str,
                      columns=("cust_id", "order_status", "campaign_code", "biz_date_str"), n: int = 5) -> DataFrame:
    """The n smallest distinct non-NULL values of each column, as text, for diagnosis reports."""
    orders = Sources(spark, base).trade_orders
    cells = orders.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("s"))
    cells = cells.select("s.*").where(F.col("value").isNotNull()).distinct()
    top = smallest_per_group(cells, ["column_name"], "value", n)
    return top.select("column_name", F.col("position").cast("int"), "value")


def priority_union_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Invoice metrics first; invoice heads add only inv_ids the metrics lack."""
    src = Sources(spark, base)
    first = src.invoice_metrics.where(is_live()).select(
        "inv_id", "contract_no", F.col("inv_inst_amt_usd").alias("amount_usd"), F.lit("metrics").alias("source"))
    second = src.invoice_heads.select(
        "inv_id", "contract_no", F.lit(None).cast("decimal(38,10)").alias("amount_usd"), F.lit("heads").alias("source"))
    return union_priority([first, second], ["inv_id"])


def changed_order_keys(spark: SparkSession, base: str, start="2024-12-01 00:00:00",
                       end="2025-01-01 00:00:00") -> DataFrame:
    """Distinct order ids touched in [start, end) by orders, lines or payments, with how many drivers touched each."""
    src = Sources(spark, base)
    s, e = ntz(start), ntz(end)
    return changed_keys({"trade_orders": src.trade_orders, "order_lines": src.order_lines,
                         "payments": src.payments}, "order_id", "update_time", s, e, count_name="drivers")


def cast_to_target(spark: SparkSession, base: str) -> DataFrame:
    """Order amount and day texts converted to decimal(18,2) and date, bad values marked and set NULL."""
    orders = Sources(spark, base).trade_orders.select("order_id", "amount_str", "biz_date_str")
    out = convert_columns(orders, {"amount_str": ("amount", "decimal(18,2)"),
                                   "biz_date_str": ("biz_date", "date")}, strict=False)
    return out.select("order_id", "amount", "biz_date", F.col("amount_bad"), F.col("biz_date_bad").alias("date_bad"))


def fit_length_precision(spark: SparkSession, base: str) -> DataFrame:
    """Product names cut to 50 characters and prices rounded to one decimal."""
    products = Sources(spark, base).products.select("product_id", "product_name", "price")
    out = fit_columns(products, {"product_name": "nvarchar(50)", "price": "numeric(18,1)"})
    return out.select("product_id", "product_name", F.col("product_name_cut").alias("name_cut"), "price")
