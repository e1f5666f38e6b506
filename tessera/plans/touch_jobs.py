"""What members did shortly before they ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import is_live, ntz
from tessera.plans.common import Sources
from tessera.plans.member_marts import first_copies

DAYS = 7


def last_touches(orders: DataFrame, actions: DataFrame, days: int = DAYS) -> DataFrame:
    """For orders (order_id, user_id, at): the user's actions in the ``days`` before, counted, and the last of them.

    ``actions`` has user_id, at, action_id and further columns to report.  Both run through one sort
    per user and stretch of ``days``: an order marks the beginning and the end of its time, and the
    running count at both marks gives the number between them.  So no order meets its actions one by
    one, and a very busy user is split by time.  Orders without a user have no touches.
    """
    def stretch(at: Column) -> Column:
        return F.floor(F.datediff(at.cast("date"), F.lit("1970-01-01").cast("date")) / days)

    # The time before an order reaches into its own stretch and the one before, so actions are sent to both.
    rest = [c for c in actions.columns if c not in ("user_id", "at")]
    touches = actions.select("user_id", F.explode(F.array(stretch(F.col("at")), stretch(F.col("at")) + 1)).alias("stretch"),
                             "at", F.struct("at", *rest).alias("touch"))
    marks = orders.where("user_id is not null").select(
        "user_id", stretch(F.col("at")).alias("stretch"), "order_id",
        F.explode(F.array(F.struct((F.col("at") - F.make_dt_interval(F.lit(days))).alias("at"), F.lit(False).alias("ends")),
                          F.struct("at", F.lit(True).alias("ends")))).alias("mark")).select(
        "user_id", "stretch", "order_id", "mark.*")
    # Marks come before actions of the same moment: the time includes its beginning, not its end.
    so_far = (Window.partitionBy("user_id", "stretch").orderBy("at", F.col("touch").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (touches.unionByName(marks, allowMissingColumns=True)
               .select("order_id", "ends", F.count("touch").over(so_far).alias("n"), F.max("touch").over(so_far).alias("last"))
               .where("order_id is not null"))
    found = counted.groupBy("order_id").agg(
        (F.max(F.when(F.col("ends"), F.col("n"))) - F.max(F.when(~F.col("ends"), F.col("n")))).alias("touches"),
        F.max(F.when(F.col("ends"), F.col("last"))).alias("last"))
    found = found.withColumn("last", F.when(F.col("touches") > 0, F.col("last")))
    nobody = orders.where("user_id is null").select("order_id", F.lit(0).cast("bigint").alias("touches"))
    return found.unionByName(nobody, allowMissingColumns=True)


def order_last_touch(spark: SparkSession, base: str, start="2024-10-08 00:00:00", end="2025-01-01 00:00:00") -> DataFrame:
    """Per live order created in [start, end): its member's last action in the week before, and how many there were."""
    src = Sources(spark, base)
    number = F.regexp_extract(F.trim("cust_id"), "^0*([1-9][0-9]*)$", 1).try_cast("bigint")
    orders = (src.trade_orders.where(is_live() & (F.col("create_time") >= ntz(start)) & (F.col("create_time") < ntz(end)))
              .select("order_id", number.alias("user_id"), F.col("create_time").alias("at")))
    kind = F.lower(F.trim("action_type"))
    actions = (first_copies(src.user_actions.select("action_id", "user_id", "action_type", "action_time", "product_id",
                                                    "ingest_time"))
               .where((kind != "order") & (F.col("action_time") >= ntz(start) - F.make_dt_interval(F.lit(DAYS)))
                      & (F.col("action_time") < ntz(end)))
               .select("user_id", F.col("action_time").alias("at"), "action_id", kind.alias("action_type"), "product_id"))
    return last_touches(orders, actions).select(
        "order_id", "touches", F.col("last.action_id").alias("last_action_id"), F.col("last.action_type").alias("last_action_type"),
        F.col("last.at").alias("last_action_time"), F.col("last.product_id").alias("last_product_id"))
