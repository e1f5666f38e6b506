"""Supply-chain stock table: the latest stock of each product in each warehouse and how long it lasts.

Inventory arrives as snapshots (product_id, warehouse_id, stock_qty,
locked_qty, snapshot_time), several per product and warehouse.  The table
keeps the newest snapshot of each pair, so joining it never multiplies rows,
and divides the stock that is free to sell by the product's sales over the
last 30 days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_live, safe_ratio
from tessera.operators.aggregates import trailing_sum
from tessera.plans.common import Sources
from tessera.runtime import RunParams

QTY = "decimal(28,4)"
STOCK_KEY = ["product_id", "warehouse_id"]


def product_sales(src: Sources, as_of, days: int = 30) -> DataFrame:
    """Per product, quantity and amount of live order lines whose order was created in [as_of - days, as_of).

    Orders of any delete flag count; NULL quantities and amounts count as 0 and
    repeated line rows count each time.  The time filter touches only order
    columns, so Catalyst pushes it into the order scan before the join, and the
    per-product aggregate is combined before its shuffle, so a best-selling
    product adds no skew.
    """
    orders = src.trade_orders.select("order_id", "create_time")
    lines = src.order_lines.where(is_live()).join(orders, "order_id")
    return trailing_sum(lines, ["product_id"], "create_time", as_of, days,
                        {"sales_qty_30d": "qty", "sales_amt_30d": "line_amt"})


def latest_stock(inventory: DataFrame) -> DataFrame:
    """The newest snapshot per product and warehouse; ties go to the larger stock, then the larger locked quantity.

    The maximum of a (snapshot_time, stock_qty, locked_qty) struct, an
    aggregate, so each task keeps one candidate per pair before the shuffle
    however many snapshots a busy warehouse sends.
    """
    newest = F.max(F.struct("snapshot_time", "stock_qty", "locked_qty")).alias("_s")
    return inventory.groupBy(*STOCK_KEY).agg(newest).select(*STOCK_KEY, "_s.*")


def stock_days(available: Column, sales_qty: Column) -> Column:
    """Days the free stock lasts: available / 30-day sales, 2 decimals half up; NULL without sales."""
    return safe_ratio(available, sales_qty, 2).cast("decimal(18,2)")


def stock_with_sales(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Latest stock per product and warehouse with its product's 30-day sales and stock days.

    available_qty is stock_qty - locked_qty (NULL when either is NULL);
    sales_qty_30d is 0 for a product without sales, and stock_days is then NULL.
    """
    stock = latest_stock(inventory)
    joined = stock.join(sales.select("product_id", "sales_qty_30d"), "product_id", "left")
    available = (F.col("stock_qty") - F.col("locked_qty")).cast(QTY)
    sold = F.coalesce(F.col("sales_qty_30d"), F.lit(0)).cast(QTY)
    return joined.select(
        *STOCK_KEY, "snapshot_time",
        F.col("stock_qty").cast(QTY).alias("stock_qty"),
        F.col("locked_qty").cast(QTY).alias("locked_qty"),
        available.alias("available_qty"),
        sold.alias("sales_qty_30d"),
        stock_days(available, F.col("sales_qty_30d")).alias("stock_days"))


def supply_chain_stock(spark: SparkSession, base: str, run: RunParams = RunParams()) -> DataFrame:
    """Latest stock per product and warehouse, with stock days against sales in the 30 days before as_of."""
    src = Sources(spark, base)
    return stock_with_sales(src.inventory_snapshots, product_sales(src, run.as_of, 30))
