"""Incremental loads: windowed extracts merged by key, multi-driver refreshes and affected-key rebuilds.

Change is found by each source's own update column over half-open windows
[start, end).  Windows may overlap; the merge on the business key makes a
repeated extract harmless.  Where a target row depends on several tables, the
changed keys of all of them are collected and those rows are rebuilt from the
full sources, so a late change in any table reaches the target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_live, ntz
from tessera.loads import LoadRefused, key_range, load_merge, load_overwrite, load_upsert
from tessera.operators.sets import changed_keys
from tessera.plans.common import MEMBERS_PER_RANGE, ORDERS_PER_RANGE, Sources, stage
from tessera.plans.contract_jobs import METRIC_COLUMNS
from tessera.runtime import RunParams, workspace_path

D = dt.datetime


def extract_window(df: DataFrame, ts: str, start=None, end=None, overlap: dt.timedelta | None = None) -> DataFrame:
    """Rows with ``ts`` in [start - overlap, end); either bound may be open.  The filter reaches the scan."""
    cond = F.lit(True)
    if start is not None:
        s = start - overlap if overlap else start
        cond = cond & (F.col(ts) >= ntz(s))
    if end is not None:
        cond = cond & (F.col(ts) < ntz(end))
    return df.where(cond)


def _with_cycles(df: DataFrame, cycle: int) -> DataFrame:
    return df.withColumns({"crt_cycle_id": F.lit(cycle).cast("bigint"), "last_upd_cycle_id": F.lit(cycle).cast("bigint")})


def _log(spark: SparkSession, log_path: str | None, row: dict) -> None:
    if log_path is None:
        return
    schema = ("cycle_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, mode string, "
              "rows_in bigint, rows_out bigint, status string")
    spark.createDataFrame([row], schema).write.mode("append").parquet(log_path)


def load_metric_cycle(spark: SparkSession, base: str, target: str, run: RunParams, mode: str,
                      log_path: str | None = None) -> dict:
    """One cycle of the metric load: extract the window, stage it, then overwrite (initial) or upsert.

    An increment asking to overwrite is refused: it would drop every row
    outside its window.  The cycle's window and row counts go to the run log.
    """
    if mode == "overwrite" and not run.initial:
        raise LoadRefused("an incremental run may not overwrite the target")
    extract = extract_window(Sources(spark, base).contract_metrics, "update_time", run.start, run.end)
    staged = stage(_with_cycles(extract.select(*METRIC_COLUMNS), run.cycle_id),
                   f"{target}__extract_{run.cycle_id}")
    # The target is partitioned by reporting month, so an increment rewrites only the months it touches.
    if mode == "overwrite":
        load_overwrite(staged, target, partition_by=["period_id"])
    else:
        load_upsert(spark, target, staged, ["metric_id"], preserve=["crt_cycle_id"], partition_by=["period_id"])
    report = {"cycle_id": run.cycle_id, "window_start": run.start, "window_end": run.end, "mode": mode,
              "rows_in": staged.count(), "rows_out": spark.read.parquet(target).count(), "status": "ok"}
    _log(spark, log_path, report)
    return report


# The three cycles of the metric load: initial, then two windows overlapping the previous by a day.
METRIC_CYCLES = [
    (RunParams(cycle_id=1001, end=D(2024, 7, 1), initial=True), "overwrite"),
    (RunParams(cycle_id=1002, start=D(2024, 6, 30), end=D(2024, 10, 1)), "upsert"),
    (RunParams(cycle_id=1003, start=D(2024, 9, 30), end=D(2025, 1, 1)), "upsert"),
]


def contract_metrics_incremental(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The metric target after an initial load and two overlapping upsert cycles."""
    target = target or workspace_path(spark, "contract_metrics_f")
    for run, mode in METRIC_CYCLES:
        load_metric_cycle(spark, base, target, run, mode, target + "__runs")
    return spark.read.parquet(target).select(*METRIC_COLUMNS, "crt_cycle_id", "last_upd_cycle_id")


def build_order_activity(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order id seen in either table: the order's status and update time, line count and last line update."""
    o = orders.select("order_id", "order_status", F.col("update_time").alias("order_update_time"))
    l = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"),
                                      F.max("update_time").alias("last_line_update"))
    return o.join(l, "order_id", "full_outer").select(
        "order_id", "order_status", "order_update_time",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), "last_line_update")


def order_activity_multi_driver(spark: SparkSession, base: str, cutoff=D(2024, 12, 1), end=D(2025, 1, 1),
                                target: str | None = None, width: int = ORDERS_PER_RANGE) -> DataFrame:
    """Order activity kept current from two drivers, each extracted by its own update time."""
    target = target or workspace_path(spark, "order_activity")
    src = Sources(spark, base)
    orders, lines = src.trade_orders, src.order_lines
    ranges = {"order_range": key_range("order_id", width)}
    load_overwrite(build_order_activity(extract_window(orders, "update_time", end=cutoff),
                                        extract_window(lines, "update_time", end=cutoff)).withColumns(ranges), target, list(ranges))
    keys = stage(changed_keys({"trade_orders": orders, "order_lines": lines}, "order_id", "update_time",
                              ntz(cutoff), ntz(end)),
                 target + "__changed")
    rebuilt = build_order_activity(
        extract_window(orders, "update_time", end=end).join(keys, "order_id", "left_semi"),
        extract_window(lines, "update_time", end=end).join(keys, "order_id", "left_semi"))
    load_upsert(spark, target, rebuilt.withColumns(ranges), ["order_id"], partition_by=list(ranges), keyed=True)
    return spark.read.parquet(target).drop("order_range")


def build_order_totals(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: live line amount and paid amount, 0 without rows."""
    la = lines.where(is_live()).groupBy("order_id").agg(F.sum(F.coalesce("line_amt", F.lit(0))).alias("line_amount"))
    pa = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.coalesce("pay_amount", F.lit(0))).alias("paid_amount"))
    return orders.select("order_id").join(la, "order_id", "left").join(pa, "order_id", "left").select(
        "order_id", F.coalesce("line_amount", F.lit(0)).cast("decimal(28,2)").alias("line_amount"),
        F.coalesce("paid_amount", F.lit(0)).cast("decimal(28,2)").alias("paid_amount"))


def order_totals_rebuild_affected(spark: SparkSession, base: str, cutoff=D(2024, 12, 1), end=D(2025, 1, 1),
                                  target: str | None = None, width: int = ORDERS_PER_RANGE) -> DataFrame:
    """Order totals refreshed by rebuilding, from the full sources, only orders touched in the window."""
    target = target or workspace_path(spark, "order_totals")
    src = Sources(spark, base)
    tables = {"trade_orders": src.trade_orders, "order_lines": src.order_lines, "payments": src.payments}
    before = {n: extract_window(t, "update_time", end=cutoff) for n, t in tables.items()}
    ranges = {"order_range": key_range("order_id", width)}
    load_overwrite(build_order_totals(before["trade_orders"], before["order_lines"], before["payments"]).withColumns(ranges),
                   target, list(ranges))
    affected = stage(changed_keys(tables, "order_id", "update_time", ntz(cutoff),
                                  ntz(end)), target + "__affected")
    scope = {n: extract_window(t, "update_time", end=end).join(affected, "order_id", "left_semi")
             for n, t in tables.items()}
    rebuilt = build_order_totals(scope["trade_orders"], scope["order_lines"], scope["payments"])
    load_upsert(spark, target, rebuilt.withColumns(ranges), ["order_id"], partition_by=list(ranges), keyed=True)
    return spark.read.parquet(target).drop("order_range")


ORDER_LOAD_COLUMNS = ["order_id", "cust_id", "order_amount", "order_status", "update_time"]


def load_trade_orders(spark: SparkSession, base: str, target: str, run: RunParams,
                      width: int = ORDERS_PER_RANGE) -> DataFrame:
    """Entry point of the order load, driven by run parameters.

    The initial load always overwrites, with the wide filter (live rows updated
    before ``run.end``).  An increment takes rows updated in [start, end): live
    rows are upserted on order_id and keep their creating cycle; a row whose
    flag is not exactly 'N' removes its order from the target.
    """
    orders = Sources(spark, base).trade_orders.withColumn("order_range", key_range("order_id", width))
    stored = [*ORDER_LOAD_COLUMNS, "order_range"]
    if run.initial:
        rows = extract_window(orders, "update_time", end=run.end).where(is_live())
        load_overwrite(_with_cycles(rows.select(*stored), run.cycle_id), target, ["order_range"])
    else:
        window = stage(extract_window(orders, "update_time", run.start, run.end)
                       .select(*stored, "del_flag"), f"{target}__extract_{run.cycle_id}")
        live = _with_cycles(window.where(is_live()).select(*stored), run.cycle_id)
        load_merge(spark, target, live, window.where(~is_live()).select("order_id", "order_range"), ["order_id"],
                   preserve=["crt_cycle_id"], partition_by=["order_range"], keyed=True)
    return spark.read.parquet(target).drop("order_range")


ORDER_RUNS = [RunParams(cycle_id=2001, end=D(2024, 12, 31), initial=True),
              RunParams(cycle_id=2002, start=D(2024, 12, 30), end=D(2025, 1, 1))]


def trade_orders_initial_and_increment(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The order target after its initial load and one overlapping daily increment."""
    target = target or workspace_path(spark, "trade_orders_f")
    for run in ORDER_RUNS:
        out = load_trade_orders(spark, base, target, run)
    return out


def build_member_activity(actions: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member with an action: name, number of actions, active days and latest action.

    An action delivered several times counts by its earliest copy.  Actions are counted per day before
    they are per member, so that a very active member does not gather in one task.
    """
    first = actions.groupBy("action_id").agg(F.min_by(F.struct("user_id", "action_time"), "ingest_time").alias("a")).select("a.*")
    days = first.groupBy("user_id", F.to_date("action_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max("action_time").alias("last"))
    totals = days.groupBy("user_id").agg(F.sum("n").alias("active_score"), F.count("day").alias("active_days"),
                                         F.max("last").alias("last_action_time"))
    return totals.join(members.select("user_id", "user_name"), "user_id", "left").select(
        "user_id", "user_name", "active_score", "active_days", "last_action_time")


def load_member_activity(spark: SparkSession, base: str, target: str, run: RunParams,
                         width: int = MEMBERS_PER_RANGE) -> DataFrame:
    """Entry point of the member activity load, driven by run parameters.

    The initial load takes every delivery before ``run.end``.  An increment finds the members with a
    delivery in [start, end) and rebuilds them from all deliveries before the end, so late and repeated
    ones, and overlapping windows, change nothing that was right.  A copy may name another member
    than the first delivery did; all copies of the found members' actions are therefore read.
    """
    src = Sources(spark, base)
    ranges = {"user_range": key_range("user_id", width)}
    seen = extract_window(src.user_actions, "ingest_time", end=run.end).select("action_id", "user_id", "action_time", "ingest_time")
    if run.initial:
        load_overwrite(build_member_activity(seen, src.members).withColumns(ranges), target, list(ranges))
    else:
        folder = workspace_path(spark, f"member_activity_{run.cycle_id}")
        changed = stage(extract_window(src.user_actions, "ingest_time", run.start, run.end).select("user_id").distinct(),
                        f"{folder}/members")
        concerned = stage(seen.join(changed, "user_id", "left_semi").select("action_id").distinct(), f"{folder}/actions")
        rebuilt = build_member_activity(seen.join(concerned, "action_id", "left_semi"), src.members)
        extract = stage(rebuilt.join(changed, "user_id", "left_semi").withColumns(ranges), f"{folder}/extract")
        load_upsert(spark, target, extract, ["user_id"], partition_by=list(ranges), keyed=True)
    return spark.read.parquet(target).drop("user_range")


# The first load, then three days whose windows reach back over the day before.
ACTIVITY_RUNS = [RunParams(cycle_id=3001, end=D(2024, 12, 29), initial=True),
                 *[RunParams(cycle_id=3002 + i, start=D(2024, 12, 28 + i), end=D(2024, 12, 29 + i) + dt.timedelta(days=1))
                   for i in range(3)]]


def member_activity_incremental(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The member activity summary after its first load and three daily increments."""
    target = target or workspace_path(spark, "member_activity")
    for run in ACTIVITY_RUNS:
        out = load_member_activity(spark, base, target, run)
    return out
