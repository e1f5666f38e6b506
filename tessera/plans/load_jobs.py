"""Loads of warehouse targets in each write mode, and the layouts targets are published in."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.casts import fit_bytes
from tessera.functions.columns import is_live, ntz
from tessera.loads import (
    align_by_name, key_range, load_append, load_delete_insert, load_overwrite, load_replace_partition, load_update_matched,
    load_upsert, publish_view, read_target, retention_purge, write_bucketed,
)
from tessera.loads.writers import path_exists
from tessera.loads.checked import at_least_one_row, no_nulls, publish_checked_partition, unique_key
from tessera.operators.ranking import latest_per_key
from tessera.plans.common import MEMBERS_PER_RANGE, ORDERS_PER_RANGE, Sources
from tessera.plans.contract_jobs import METRIC_COLUMNS
from tessera.plans.trade_marts import order_summary
from tessera.runtime import workspace_path
from tessera.sources.tables import checked_scan, table_path, validate_declared

# Currencies a metric row may carry, and the report-code form it must have.
CURRENCIES = ["USD", "CNY", "EUR", "GBP", "JPY"]
RPT_CODE_PATTERN = r"^fbt_[0-9]{4}\z"
METRIC_SCHEMA = T.StructType([
    T.StructField("metric_id", T.LongType()), T.StructField("contract_no", T.StringType()),
    T.StructField("contract_id", T.LongType()), T.StructField("contrcat_key", T.LongType()),
    T.StructField("pu_id", T.LongType()), T.StructField("currency_code", T.StringType()),
    T.StructField("rpt_code", T.StringType()), T.StructField("rpt_value_usd", T.DecimalType(38, 10)),
    T.StructField("rpt_value_rmb", T.DecimalType(38, 10)), T.StructField("period_id", T.IntegerType()),
    T.StructField("del_flag", T.StringType()), T.StructField("update_time", T.TimestampNTZType())])
ACTION_COLUMNS = ["action_id", "user_id", "action_type", "action_time", "ingest_time", "product_id", "amount",
                  "session_id", "props"]


def replace_partition(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """A period-partitioned metric target: a full load, one partition restated, one emptied.

    Only the restated and emptied partitions' folders are written after the
    first load; every other partition keeps its files.
    """
    target = target or workspace_path(spark, "metrics_by_period")
    live = Sources(spark, base).contract_metrics.where(is_live())
    load_overwrite(live, target, partition_by=["period_id"])
    restated = live.where((F.col("period_id") == 202406) & (F.col("rpt_code") == "fbt_0001"))
    load_replace_partition(restated, target, {"period_id": 202406})
    load_replace_partition(live.limit(0), target, {"period_id": 202407})
    return read_target(spark, target, METRIC_SCHEMA).select(*METRIC_COLUMNS)


def append_action_days(spark: SparkSession, base: str, start=dt.date(2024, 12, 1), days: int = 7,
                       rerun=dt.date(2024, 12, 3), target: str | None = None) -> DataFrame:
    """Member actions appended one day per load into a day-partitioned target, with one day loaded twice.

    Append never reads the target, so loading a day again stores its rows a
    second time; that is the contract of the mode, and why a rerun of an
    append load needs a replace of its partition instead.  Each load's day
    filter reaches the scan.
    """
    target = target or workspace_path(spark, "user_actions_appended")
    acts = Sources(spark, base).user_actions
    for day in [start + dt.timedelta(days=i) for i in range(days)] + [rerun]:
        lo = dt.datetime.combine(day, dt.time())
        ts = F.col("action_time")
        rows = acts.where((ts >= ntz(lo))
                          & (ts < ntz(lo + dt.timedelta(days=1))))
        load_append(rows.withColumn("action_date", F.lit(day)), target, partition_by=["action_date"])
    return spark.read.parquet(target).select(*ACTION_COLUMNS)


def delete_insert_window(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Restate one quarter of invoice metrics: delete the rows the predicate selects, insert the restated rows."""
    target = target or workspace_path(spark, "invoice_metrics")
    source = Sources(spark, base).invoice_metrics
    # Stored by month of update, so that a restatement rewrites the months of its quarter only.
    src = source.withColumn("update_month", F.trunc("update_time", "month"))
    load_overwrite(src, target, ["update_month"])
    ts, month = F.col("update_time"), F.col("update_month")
    window = ((ts >= ntz("2024-04-01 00:00:00")) & (month >= F.lit("2024-04-01").cast("date"))
              & (ts < ntz("2024-07-01 00:00:00")) & (month < F.lit("2024-07-01").cast("date")) & (F.col("del_flag") == "N"))
    restated = src.where(F.coalesce(window, F.lit(False)) & ~F.coalesce(F.col("inv_flag") == "inv_adj", F.lit(False)))
    load_delete_insert(spark, target, window, restated, ["update_month"])
    return spark.read.parquet(target).select(*source.columns)


def upsert_order_payments(spark: SparkSession, base: str, target: str | None = None,
                          width: int = ORDERS_PER_RANGE) -> DataFrame:
    """Merge each order's latest payment into an order table; payment-only orders are inserted."""
    target = target or workspace_path(spark, "order_payments")
    src = Sources(spark, base)
    initial = src.trade_orders.select("order_id", "cust_id", F.lit(None).cast("decimal(18,2)").alias("pay_amount"),
                                      ntz(None).alias("merge_time"))
    load_overwrite(initial.withColumn("order_range", key_range("order_id", width)), target, ["order_range"])
    latest = latest_per_key(src.payments.where(F.col("order_id").isNotNull()), ["order_id"],
                            [F.col("pay_time").desc(), F.col("pay_id").desc()])
    changes = latest.select("order_id", "pay_amount", F.col("update_time").alias("merge_time"),
                            key_range("order_id", width).alias("order_range"))
    load_upsert(spark, target, changes, ["order_id"], partition_by=["order_range"], keyed=True)
    return spark.read.parquet(target).drop("order_range")


def checked_scan_invoice_heads(spark: SparkSession, base: str) -> DataFrame:
    """Invoice heads scanned under a five-column contract; other columns are never read."""
    declared = [("inv_id", "bigint"), ("contract_no", "string"), ("company", "string"),
                ("inv_p_flag", "int"), ("inv_date", "date")]
    return checked_scan(spark, table_path(base, "invoice_heads"), declared)


MEMBER_TARGET = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("user_name", T.StringType()),
    T.StructField("level_cd", T.StringType()), T.StructField("vip_since", T.DateType()),
    T.StructField("update_time", T.TimestampNTZType())])


def align_members_by_name(spark: SparkSession, base: str) -> DataFrame:
    """A query's output (member columns in another order, lacking vip_since) bound to the target by name."""
    members = Sources(spark, base).members
    reordered = members.select(*reversed(members.columns))
    return align_by_name(reordered, MEMBER_TARGET)


# Descriptions kept as column comments in the catalog.
ORDER_COMMENTS = {"order_id": "order key; tables are bucketed on it", "shop_id": "selling shop",
                  "order_status": "order status code", "cust_id": "customer id as typed"}
LINE_COMMENTS = {"order_id": "order key; tables are bucketed on it", "line_id": "line number within the order",
                 "line_amt": "line amount", "product_id": "product sold"}


def distributed_layout(spark: SparkSession, base: str, buckets: int = 16) -> DataFrame:
    """Orders and lines stored bucketed by order_id into the same buckets, then joined without a shuffle.

    The code table is small and fixed in size, so it is stored plainly and
    broadcast wherever it is joined.
    """
    root = workspace_path(spark, "layout")
    run = uuid.uuid4().hex[:8]
    src = Sources(spark, base)
    orders_t, lines_t, codes_t = f"trade_orders_b{run}", f"order_lines_b{run}", f"code_dict_r{run}"
    write_bucketed(src.trade_orders, orders_t, root + "/trade_orders", buckets, ["order_id"], ORDER_COMMENTS)
    write_bucketed(src.order_lines, lines_t, root + "/order_lines", buckets, ["order_id"], LINE_COMMENTS)
    (src.code_dict.write.mode("overwrite").format("parquet").option("path", root + "/code_dict")
     .saveAsTable(codes_t))
    spark.sql(f"ALTER TABLE {codes_t} SET TBLPROPERTIES ('distribution' = 'replicated')")
    lines = spark.table(lines_t).select("order_id", "line_id", "product_id", "line_amt")
    orders = spark.table(orders_t).select("order_id", "order_status", "shop_id")
    return lines.join(orders.hint("merge"), "order_id").select(
        "order_id", "line_id", "product_id", "line_amt", "order_status", "shop_id")


def publish_order_summary_view(spark: SparkSession, base: str) -> DataFrame:
    """The order summary exposed through a four-column view; a column added to the table later stays hidden."""
    path = workspace_path(spark, "order_summary")
    order_summary(spark, base, target=path)
    table = f"order_summary_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    view = publish_view(spark, f"{table}_v", table, ["order_id", "cust_id", "total_amount", "del_flag"])
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (channel_name STRING)")
    return view


def retention_purge_actions(spark: SparkSession, base: str, cutoff=dt.datetime(2024, 12, 18)) -> DataFrame:
    """Member actions stored by day of action; days older than the cutoff are dropped whole."""
    # The catalog owns the files of a managed table, so dropping a partition removes them.
    database = f"actions_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{workspace_path(spark, 'user_actions')}'")
    table = f"{database}.by_day"
    acts = Sources(spark, base).user_actions.withColumn("action_date", F.to_date("action_time"))
    acts.hint("rebalance", "action_date").write.partitionBy("action_date").saveAsTable(table)
    retention_purge(spark, table, "action_date", "action_time", cutoff)
    return spark.table(table).select(*ACTION_COLUMNS)


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Status 'loaded' or 'quarantined' and the failed rule names, in rule order, joined by ','."""
    cur, code = F.col("currency_code"), F.col("rpt_code")
    failed = F.array_compact(F.array(
        F.when(F.col("pu_id").isNull(), F.lit("pu_id")),
        F.when(~F.coalesce(cur.isin(CURRENCIES), F.lit(False)), F.lit("currency_code")),
        F.when(~F.coalesce(code.rlike(RPT_CODE_PATTERN), F.lit(False)), F.lit("rpt_code")),
        F.when(~F.coalesce(F.col("del_flag").isin("Y", "N"), F.lit(False)), F.lit("del_flag")),
        F.when(F.col("rpt_value_usd").isNull() & F.col("rpt_value_rmb").isNull(), F.lit("amounts"))))
    return df.withColumns({"status": F.when(F.size(failed) == 0, "loaded").otherwise("quarantined"),
                           "reasons": F.array_join(failed, ",")})


def contract_metrics_quarantine_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Metric files read under the declared schema; valid rows loaded, invalid rows set aside with reasons."""
    path = table_path(base, "contract_metrics")
    validate_declared(spark.read.parquet(path).schema, METRIC_SCHEMA)
    rows = quarantine_reasons(spark.read.schema(METRIC_SCHEMA).parquet(path))
    root = workspace_path(spark, "metrics_ingest")
    # One write splits the input: status=loaded is the target table, status=quarantined the quarantine table.
    load_overwrite(rows, root, partition_by=["status"])
    schema = rows.drop("status").schema
    loaded, quarantined = (read_target(spark, p, schema) if path_exists(spark, p) else spark.createDataFrame([], schema)
                           for p in (f"{root}/status=loaded", f"{root}/status=quarantined"))
    return (loaded.withColumn("status", F.lit("loaded"))
            .unionByName(quarantined.withColumn("status", F.lit("quarantined")))
            .select(*METRIC_COLUMNS, "status", "reasons"))


# Target columns whose declared length counts bytes: the source table, its key, the text column and the limit.
BYTE_LIMITS = [("members", "user_id", "user_name", 12), ("products", "product_id", "product_name", 50)]


def byte_limited_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load names into columns limited in bytes, and list what was stored and what was cut.

    How many values were cut is counted while they are written and kept in a log beside the targets.
    """
    target = target or workspace_path(spark, "names")
    src, log, stored = Sources(spark, base), [], []
    for table, key, column, limit in BYTE_LIMITS:
        rows = getattr(src, table).select(F.col(key).alias("id"), fit_bytes(F.col(column), limit).alias("value"),
                                          F.coalesce(F.octet_length(column) > limit, F.lit(False)).alias("cut"))
        written = Observation()
        load_overwrite(rows.observe(written, F.count(F.lit(1)).alias("rows"), F.count_if("cut").alias("cut")), f"{target}/{table}")
        log.append((f"{table}.{column}", written.get["rows"], written.get["cut"]))
        stored.append(spark.read.parquet(f"{target}/{table}").select(
            F.lit(f"{table}.{column}").alias("column_name"), "id", "value", F.octet_length("value").alias("bytes"), "cut"))
    spark.createDataFrame(log, "column_name string, rows bigint, cut bigint").write.mode("append").parquet(f"{target}__runs")
    return stored[0].unionByName(stored[1])


def publish_month(stage: DataFrame, target: str, period: int) -> dict:
    """Publish a staged month of metrics as one partition if it has rows, a unique metric_id and no NULL key."""
    return publish_checked_partition(stage, target, {"period_id": period},
                                     [at_least_one_row(), unique_key("metric_id"), no_nulls("contrcat_key")])


def update_members(spark: SparkSession, current: DataFrame, changes: DataFrame, target: str | None = None,
                   width: int = MEMBERS_PER_RANGE) -> DataFrame:
    """Apply a change extract to a member table: matched members take its values, nothing is inserted."""
    target = target or workspace_path(spark, "members_current")
    load_overwrite(current.withColumn("user_range", key_range("user_id", width)), target, ["user_range"])
    load_update_matched(spark, target, changes.withColumn("user_range", key_range("user_id", width)), ["user_id"],
                        ["user_range"], keyed=True)
    return spark.read.parquet(target).drop("user_range")


def publish_months(spark: SparkSession, stages: list[tuple[str, DataFrame, int]], target: str | None = None):
    """Try to publish each (name, stage, month) in turn into an empty period-partitioned target.

    Returns the target and one report per stage; a refused stage is reported
    with its failing checks and leaves the target as it was.
    """
    from tessera.loads.checked import StageRefused

    target = target or workspace_path(spark, "metrics_published")
    spark.createDataFrame([], METRIC_SCHEMA).write.mode("overwrite").partitionBy("period_id").parquet(target)
    reports = []
    for name, df, month in stages:
        try:
            reports.append({"stage": name, **publish_month(df, target, month)})
        except StageRefused as refused:
            reports.append({"stage": name, "partition": {"period_id": month}, "published": False,
                            "failed": refused.failed})
    return read_target(spark, target, METRIC_SCHEMA).select(*METRIC_COLUMNS), reports
