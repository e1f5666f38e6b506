"""Loads that a scheduler calls at given times and that catch up after a failure.

A call runs rules in order.  Each rule loads the rows changed since its own last success, in any
write mode, and leaves one log row per call.  A failed rule stops the call: its target keeps its
rows, later rules are skipped, and the next call takes their longer windows.

A run publishes its target and then logs its success.  If it is lost between the two, the next call
loads the window again: every mode but ``no_delete`` absorbs that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import ntz
from tessera.loads import LoadRefused, key_range, prepare_load, read_target
from tessera.loads.writers import path_exists
from tessera.plans.common import Sources
from tessera.plans.load_rules import WRITE_MODES
from tessera.runtime import workspace_path

LOG = ("run_time timestamp_ntz, rule string, mode string, window_start timestamp_ntz, status string, rows_in bigint, "
       "target_rows bigint, message string")
KEYS_PER_PART = 1_000_000

#: Modes that match rows by key, which may load a row twice; they look back over late arrivals.
BY_KEY = ("merge_into", "update")


@dataclass(frozen=True)
class ScheduledRule:
    """A target's name and how it is written, a mode of WRITE_MODES."""

    name: str
    mode: str


def _window_start(log: DataFrame | None, rule: ScheduledRule, look_back: dt.timedelta) -> dt.datetime | None:
    last = None
    if log is not None:
        last = log.where((F.col("rule") == rule.name) & (F.col("status") == "PASS")).agg(F.max("run_time")).first()[0]
    return last - look_back if last and rule.mode in BY_KEY else last


def _load(spark: SparkSession, rows: DataFrame, rule: ScheduledRule, target: str, start: dt.datetime | None,
          key: str, changed: str, before_publish: Callable[[], None]) -> int:
    """Load the window's rows and return their number."""
    by_key = rule.mode in BY_KEY
    part = key_range(key, KEYS_PER_PART) if by_key else F.date_format(changed, "yyyyMM").cast("int")
    seen = Observation()
    rows = rows.withColumn("part", part).observe(seen, F.count(F.lit(1)).alias("rows"))
    if start is None or rule.mode == "truncate_table":
        load = prepare_load(rows, target, "overwrite", rows, partition_by=["part"])
    else:
        old = read_target(spark, target, rows.schema).select(*rows.columns)
        # Nothing in the target is newer than the window, so all from its start on is replaced.
        load = prepare_load(old, target, WRITE_MODES[rule.mode], rows, [key], F.col(changed) >= ntz(start), ["part"],
                            keyed=by_key)
    try:
        before_publish()
    except BaseException:
        load.discard()
        raise
    load.publish()
    return seen.get["rows"]


def run_call(spark: SparkSession, source: DataFrame, rules: Sequence[ScheduledRule], run_time: dt.datetime, workspace: str,
             key: str, changed: str, look_back: dt.timedelta = dt.timedelta(days=1),
             before_publish: Callable[[ScheduledRule, dt.datetime], None] = lambda rule, at: None) -> DataFrame:
    """Run the rules for one call of the scheduler and return its log rows.

    A rule takes the rows of ``source`` whose ``changed`` time lies before ``run_time`` and not before
    its last success; modes that match by ``key`` look back further.  Its first run takes all earlier
    rows.  Targets and log lie in ``workspace``.  ``before_publish`` may refuse a staged load by raising.
    """
    log_path, failed, report = f"{workspace}/log", False, []
    log = spark.read.schema(LOG).parquet(log_path) if path_exists(spark, log_path) else None
    for rule in rules:
        target = f"{workspace}/{rule.name}"
        start, status, rows_in, message = _window_start(log, rule, look_back), "SKIP", None, None
        if not failed:
            rows = source.where(F.col(changed) < ntz(run_time))
            if start is not None and rule.mode != "truncate_table":
                month = start.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
                # A replaced month has to be loaded whole.
                start = month if rule.mode == "truncate_partition" else start
                rows = rows.where(F.col(changed) >= ntz(start))
            try:
                rows_in = _load(spark, rows, rule, target, start, key, changed, lambda: before_publish(rule, run_time))
                status = "PASS"
            except Exception as error:
                status, message, failed = "FAIL", str(error), True
        size = spark.read.parquet(target).count() if path_exists(spark, target) else 0
        report.append((run_time, rule.name, rule.mode, start, status, rows_in, size, message))
        spark.createDataFrame(report[-1:], LOG).coalesce(1).write.mode("append").parquet(log_path)
    return spark.createDataFrame(report, LOG)


PAYMENT_RULES = [ScheduledRule("current", "merge_into"), ScheduledRule("feed", "no_delete"),
                 ScheduledRule("month", "truncate_partition")]
CALLS = [dt.datetime(2024, 9, 1), dt.datetime(2024, 10, 1), dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 1),
         dt.datetime(2025, 1, 1)]


def scheduled_catch_up(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Five monthly calls that load payments into three targets; the feed is refused once and catches up later."""
    workspace = workspace or workspace_path(spark, "schedule")

    def closed_once(rule: ScheduledRule, at: dt.datetime) -> None:
        if rule.name == "feed" and at == CALLS[2]:
            raise LoadRefused("the feed takes no rows at this time")

    payments = Sources(spark, base).payments
    for at in CALLS:
        run_call(spark, payments, PAYMENT_RULES, at, workspace, "pay_id", "update_time", before_publish=closed_once)
    return spark.read.schema(LOG).parquet(f"{workspace}/log").drop("message")
