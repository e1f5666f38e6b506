"""The streaming jobs of the warehouse, over folders where source files arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.functions.columns import is_live
from tessera.streaming.dedup import read_feed, stream_append_dedup
from tessera.streaming.hourly import read_hourly_counts, stream_hourly_counts
from tessera.streaming.upsert import read_state, stream_upsert

ACTION_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("action_type", T.StringType()), T.StructField("action_time", T.TimestampNTZType()),
    T.StructField("ingest_time", T.TimestampNTZType()), T.StructField("product_id", T.LongType()),
    T.StructField("amount", T.DoubleType()), T.StructField("session_id", T.StringType()),
    T.StructField("props", T.StringType())])
METRIC_SCHEMA = T.StructType([
    T.StructField("metric_id", T.LongType()), T.StructField("contract_no", T.StringType()),
    T.StructField("contract_id", T.LongType()), T.StructField("contrcat_key", T.LongType()),
    T.StructField("pu_id", T.LongType()), T.StructField("currency_code", T.StringType()),
    T.StructField("rpt_code", T.StringType()), T.StructField("rpt_value_usd", T.DecimalType(38, 10)),
    T.StructField("rpt_value_rmb", T.DecimalType(38, 10)), T.StructField("period_id", T.IntegerType()),
    T.StructField("del_flag", T.StringType()), T.StructField("update_time", T.TimestampNTZType())])
# Every redelivery of an action arrives within this delay of the first copy.
REDELIVERY_DELAY = dt.timedelta(minutes=10)
# How late an action may arrive and still be counted in its hour.
ALLOWED_LATENESS = "7 days"
SUBMISSION_KEY = ["contrcat_key", "pu_id", "rpt_code", "period_id"]


def member_latest_state(spark: SparkSession, source: str, target: str, checkpoint: str, **opts) -> DataFrame:
    """Each member's latest action (by action_time, then action_id); an older arrival never replaces it."""
    cols = ["user_id", "action_id", "action_type", "action_time", "product_id", "amount"]
    stream_upsert(spark, source, ACTION_SCHEMA, target, checkpoint, ["user_id"], ["action_time", "action_id"],
                  columns=cols, **opts)
    return read_state(spark, target, ["user_id"], ["action_time", "action_id"]).select(*cols)


def actions_feed(spark: SparkSession, source: str, target: str, checkpoint: str, **opts) -> DataFrame:
    """Each action once, as its first-delivered copy, appended as deliveries arrive."""
    stream_append_dedup(spark, source, ACTION_SCHEMA, target, checkpoint, "action_id", "ingest_time",
                        REDELIVERY_DELAY, **opts)
    return read_feed(spark, target).select(*ACTION_SCHEMA.names)


def hourly_action_counts(spark: SparkSession, source: str, target: str, checkpoint: str, **opts) -> DataFrame:
    """Actions and distinct members per calendar hour of action_time and normalised action type."""
    stream_hourly_counts(spark, source, ACTION_SCHEMA, target, checkpoint, ALLOWED_LATENESS, **opts)
    return read_hourly_counts(spark, target)


def contract_metrics_current(spark: SparkSession, source: str, target: str, checkpoint: str, **opts) -> DataFrame:
    """Current state per submission key: the live submission with the latest update_time, then larger metric_id."""
    cols = [*SUBMISSION_KEY, "metric_id", "contract_no", "currency_code", "rpt_value_usd", "rpt_value_rmb",
            "update_time"]
    stream_upsert(spark, source, METRIC_SCHEMA, target, checkpoint, SUBMISSION_KEY, ["update_time", "metric_id"],
                  columns=cols, where=is_live(), **opts)
    return read_state(spark, target, SUBMISSION_KEY, ["update_time", "metric_id"]).select(*cols)

