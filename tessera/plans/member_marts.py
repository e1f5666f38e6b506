"""Product and member wide tables: code decoding, masking, dates and staged member aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import (
    age_years, days_between, decode, digits_to_long, is_live, mask_email, mask_id_no, mask_phone,
)
from tessera.operators.aggregates import most_frequent
from tessera.operators.ranking import global_row_number, latest_per_key, quintile_from_position
from tessera.operators.sets import union_sources
from tessera.plans.common import Sources, stage
from tessera.plans.supply_marts import product_sales
from tessera.runtime import RunParams, workspace_path

# Status codes of products and genders of members, with their labels.
PRODUCT_STATUS = {1: "active", 0: "inactive"}
GENDER = {"1": "male", "2": "female"}


def code_labels(code_dict: DataFrame, code_type: str, valid_only: bool = False) -> DataFrame:
    """One label per code of one type: smallest sort_no, then smallest name, wins."""
    d = code_dict.where(F.col("code_type") == code_type)
    if valid_only:
        d = d.where(F.col("valid_flag") == "1")
    return latest_per_key(d, ["code"], [F.col("sort_no").asc(), F.col("code_name").asc()]).select("code", "code_name")


def product_center(spark: SparkSession, base: str, run: RunParams = RunParams()) -> DataFrame:
    """Products with category and brand names, decoded status and sales in the 30 days before as_of."""
    src = Sources(spark, base)
    cats = code_labels(src.code_dict, "category", True).withColumnRenamed("code", "category_code") \
        .withColumnRenamed("code_name", "category_name")
    brands = code_labels(src.code_dict, "brand", True).withColumnRenamed("code", "brand_code") \
        .withColumnRenamed("code_name", "brand_name")
    sales = product_sales(src, run.as_of, 30)
    out = (src.products.join(cats, "category_code", "left").join(brands, "brand_code", "left")
           .join(sales, "product_id", "left"))
    return out.select(
        "product_id", "product_name", "category_code", "category_name", "brand_code", "brand_name",
        "price", "status", decode("status", PRODUCT_STATUS, "unknown").alias("status_name"),
        F.coalesce("sales_qty_30d", F.lit(0)).cast("decimal(28,4)").alias("sales_qty_30d"),
        F.coalesce("sales_amt_30d", F.lit(0)).cast("decimal(28,2)").alias("sales_amt_30d"))


def user_center(spark: SparkSession, base: str, run: RunParams = RunParams()) -> DataFrame:
    """Members with masked phone, gender label, age, tenure and two region names from one code table."""
    src = Sources(spark, base)
    regions = code_labels(src.code_dict, "region")
    home = regions.select(F.col("code").alias("home_region"), F.col("code_name").alias("home_region_name"))
    work = regions.select(F.col("code").alias("work_region"), F.col("code_name").alias("work_region_name"))
    m = src.members.join(home, "home_region", "left").join(work, "work_region", "left")
    return m.select(
        "user_id", "user_name", mask_phone("phone").alias("phone_masked"),
        decode("gender_code", GENDER, "unknown").alias("gender_name"),
        age_years("birth_date", run.as_of).alias("age"),
        days_between("reg_time", run.as_of).alias("tenure_days"),
        "home_region_name", "work_region_name")


def user_profile(spark: SparkSession, base: str) -> DataFrame:
    """Member profile with masked phone, email and identity number, and decoded level and gender."""
    src = Sources(spark, base)
    levels = code_labels(src.code_dict, "member_level").select(
        F.col("code").alias("level_cd"), F.col("code_name").alias("level_name"))
    m = src.members.join(levels, "level_cd", "left")
    return m.select(
        "user_id", "user_name", mask_phone("phone").alias("phone_masked"),
        mask_email("email").alias("email_masked"), mask_id_no("id_no").alias("id_masked"),
        "birth_date", decode("gender_code", GENDER, "unknown").alias("gender_name"),
        "level_cd", F.coalesce("level_name", F.lit("unknown")).alias("level_name"),
        "home_region", "reg_time")


def member_orders(src: Sources) -> DataFrame:
    """Live orders whose trimmed customer id is a member id written in digits."""
    orders = (src.trade_orders.where(is_live())
              .select("order_id", "shop_id", "order_amount", "create_time",
                      digits_to_long("cust_id").alias("user_id"))
              .where(F.col("user_id").isNotNull()))
    return orders.join(src.members.select("user_id"), "user_id", "left_semi")


def order_center(spark: SparkSession, base: str, run: RunParams = RunParams(),
                 workspace: str | None = None) -> DataFrame:
    """Per member: order totals, favourite shop, RFM quintiles and last order.

    Per-member and per-member-and-shop aggregates are written as staged tables
    (each fully replaced) and the final table is assembled from the stages.
    The quintiles need a global order; it is computed with range partitioning
    and per-range offsets, never with a single-partition window.
    """
    ws = workspace or workspace_path(spark, "order_center")
    orders = member_orders(Sources(spark, base))
    per_member = stage(orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.coalesce("order_amount", F.lit(0))).cast("decimal(28,2)").alias("total_amount"),
        F.min("create_time").alias("first_order_time"),
        F.max("create_time").alias("last_order_time")), ws + "/member_totals")
    per_shop = stage(orders.groupBy("user_id", "shop_id").agg(F.count(F.lit(1)).alias("orders")),
                     ws + "/member_shop_counts")
    fav = per_shop.groupBy("user_id").agg(
        F.max_by("shop_id", F.struct(F.col("orders"), -F.col("shop_id"))).alias("fav_shop_id"))
    base_rows = per_member.join(fav, "user_id").withColumn(
        "recency_days", days_between("last_order_time", run.as_of))
    total = F.lit(per_member.count())
    r = global_row_number(base_rows.select("user_id", "recency_days"),
                          [F.col("recency_days").asc(), F.col("user_id").asc()], "_p") \
        .select("user_id", quintile_from_position(F.col("_p"), total).alias("r_score"))
    f = global_row_number(base_rows.select("user_id", "order_count"),
                          [F.col("order_count").desc(), F.col("user_id").asc()], "_p") \
        .select("user_id", quintile_from_position(F.col("_p"), total).alias("f_score"))
    m = global_row_number(base_rows.select("user_id", "total_amount"),
                          [F.col("total_amount").desc(), F.col("user_id").asc()], "_p") \
        .select("user_id", quintile_from_position(F.col("_p"), total).alias("m_score"))
    out = base_rows.join(r, "user_id").join(f, "user_id").join(m, "user_id")
    return out.select("user_id", F.col("order_count").cast("bigint").alias("order_count"), "total_amount",
                      "first_order_time", "last_order_time", "fav_shop_id", "recency_days",
                      "r_score", "f_score", "m_score")


def user_behavior_union(spark: SparkSession, base: str) -> DataFrame:
    """Orders, actions and registrations stacked into common behaviour columns with a source tag."""
    src = Sources(spark, base)
    orders = src.trade_orders.where(is_live()).select(
        F.col("order_id").alias("source_id"), digits_to_long("cust_id").alias("user_id"),
        F.lit("order").alias("behavior_type"), F.col("create_time").alias("behavior_time"),
        F.col("order_amount").cast("decimal(18,2)").alias("amount"))
    actions = first_copies(src.user_actions).select(
        F.col("action_id").alias("source_id"), "user_id",
        F.lower(F.trim("action_type")).alias("behavior_type"), F.col("action_time").alias("behavior_time"),
        F.col("amount").cast("decimal(18,2)").alias("amount"))
    signups = src.members.select(
        F.col("user_id").alias("source_id"), "user_id", F.lit("signup").alias("behavior_type"),
        F.col("reg_time").alias("behavior_time"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    out = union_sources({"order": orders, "action": actions, "signup": signups})
    return out.select("source", "source_id", "user_id", "behavior_type", "behavior_time", "amount")


def first_copies(actions: DataFrame) -> DataFrame:
    """One row per action_id: the copy with the earliest ingest_time.

    Copies sharing action_id and ingest_time are identical, so any of them
    may stand for the action.  A min_by aggregate keeps it to one shuffle.
    """
    cols = [c for c in actions.columns if c != "action_id"]
    picked = actions.groupBy("action_id").agg(
        F.min_by(F.struct(*cols), F.col("ingest_time")).alias("_r"))
    return picked.select("action_id", *[F.col("_r")[c].alias(c) for c in cols])
