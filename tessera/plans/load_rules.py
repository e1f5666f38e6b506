"""Loads run as rules: each in its own write mode, checked before it is published."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.casts import BadValue, cast_to_target
from tessera.functions.columns import audit_columns, is_live
from tessera.loads import DuplicateSourceKeys, load_overwrite, prepare_load, read_target
from tessera.loads.declared import DeclaredLoad, run_declared_load
from tessera.plans.common import Sources
from tessera.quality.checks import after_load_report, duplicate_keys
from tessera.runtime import RunParams, workspace_path

# Write modes by the names rules use, with the staged load each one is.
WRITE_MODES = {"truncate_table": "overwrite", "no_delete": "append", "truncate_partition": "delete_insert",
               "delete": "delete_insert", "merge_into": "upsert", "update": "update"}
REPORT = ("rule_no int, mode string, status string, duplicate_keys bigint, null_audit bigint, target_rows bigint, "
          "message string")


@dataclass(frozen=True)
class LoadRule:
    """Rows to load in a mode of WRITE_MODES; ``where`` selects what a delete or partition mode clears first."""

    mode: str
    rows: DataFrame
    where: Column | None = None


def _failing_keys(table: DataFrame, keys: Sequence[str], audit: Sequence[str], samples: int = 3) -> str:
    """A few keys behind a failed check."""
    repeated = duplicate_keys(table, keys).select(*keys).limit(samples).collect()
    unaudited = table.where(reduce(or_, [F.col(c).isNull() for c in audit])).select(*keys).limit(samples).collect()
    return f"repeated keys: {[tuple(r) for r in repeated]}; NULL audit columns: {[tuple(r) for r in unaudited]}"


def run_load_rules(spark: SparkSession, target: str, rules: Sequence[LoadRule], keys: Sequence[str],
                   audit: Sequence[str], partition_by: Sequence[str] | None = None) -> DataFrame:
    """Run the rules in order against one target, from an empty one; report one row per rule.

    Each rule's result is staged and checked as the table it would become: keys must not repeat and
    audit columns not be NULL.  Only a passing result is published.  After a failure the target keeps
    its rows, the report's message names sample keys, and later rules are skipped.
    """
    schema = rules[0].rows.schema
    load_overwrite(spark.createDataFrame([], schema), target, partition_by)
    report, size, failed = [], 0, False
    for no, rule in enumerate(rules, start=1):
        status, repeated, unaudited, message = "SKIP", None, None, None
        if not failed:
            old = read_target(spark, target, schema).select(*schema.names)
            try:
                load = prepare_load(old, target, WRITE_MODES[rule.mode], rule.rows, keys, rule.where, partition_by)
            except DuplicateSourceKeys as refused:
                status, message = "FAIL", str(refused)
            else:
                checks = {r.check: r for r in after_load_report(load.table(), keys, audit).collect()}
                repeated, unaudited = checks["duplicate_keys"].value, checks["null_audit"].value
                if repeated or unaudited:
                    status, message = "FAIL", _failing_keys(load.table(), keys, audit)
                    load.discard()
                else:
                    size = checks["row_count"].value
                    status = checks["row_count"].level
                    load.publish()
            failed = status == "FAIL"
        report.append((no, rule.mode, status, repeated, unaudited, size, message))
    return spark.createDataFrame(report, REPORT)


def checked_load_run(spark: SparkSession, base: str, run: RunParams = RunParams(),
                     target: str | None = None) -> DataFrame:
    """Metric loads in every write mode against one monthly target, up to an append that would repeat its keys."""
    rows = audit_columns(Sources(spark, base).contract_metrics.where(is_live()), run)
    period = F.col("period_id")
    july = LoadRule("no_delete", rows.where(period == 202407))
    rules = [
        LoadRule("truncate_table", rows.where(period <= 202406)),
        july,
        LoadRule("truncate_partition", rows.where((period == 202406) & (F.col("rpt_code") == "fbt_0001")),
                 period == 202406),
        LoadRule("delete", rows.where((period == 202405) & (F.col("currency_code") == "USD")), period == 202405),
        LoadRule("merge_into", rows.where(F.col("update_time") >= F.lit("2024-07-01").cast("timestamp_ntz"))),
        LoadRule("update", rows),
        july,
        LoadRule("truncate_table", rows),
    ]
    report = run_load_rules(spark, target or workspace_path(spark, "metrics_by_rule"), rules, ["metric_id"],
                            ["del_flag", "crt_cycle_id", "last_upd_cycle_id", "dw_last_update_date"], ["period_id"])
    return report.drop("message")


def overwrite_after_trial(spark: SparkSession, target: str, source: DataFrame, rule: Callable[[DataFrame], DataFrame],
                          in_sample: Column | None = None) -> dict:
    """Overwrite ``target`` with ``rule(source)``, first trying it on the sampled rows if a sample is given.

    The trial's rows are written beside the target and cleared again.  A trial that fails ends the
    load early; a passed one decides nothing more, since the full load is judged by all rows.  A failed
    load leaves the target as it was.  Only values that do not convert count as a failed load; other
    errors are raised.
    """
    report = {"trial_status": "NONE", "trial_rows": None, "load_status": "NONE", "message": None}
    old = spark.read.parquet(target)
    step = "trial_status"
    try:
        if in_sample is not None:
            trial = prepare_load(old, target, "overwrite", rule(source.where(in_sample)))
            report.update(trial_status="PASS", trial_rows=trial.table().count())
            trial.discard()
        step = "load_status"
        prepare_load(old, target, "overwrite", rule(source)).publish()
        report["load_status"] = "PASS"
    except BadValue as bad:
        report.update({step: "FAIL", "message": str(bad)})
    return report | {"target_rows": spark.read.parquet(target).count()}


def trial_before_overwrite(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Order amounts loaded from the number column and from its text form, with and without a trial."""
    target = target or workspace_path(spark, "order_amounts")
    orders = Sources(spark, base).trade_orders.where(is_live())
    tenth = F.floor(F.col("order_id") / 2) % 10 == 3

    def plain(rows: DataFrame) -> DataFrame:
        return rows.select("order_id", F.col("order_amount").cast("decimal(18,2)").alias("amount"))

    def strict(rows: DataFrame) -> DataFrame:
        return cast_to_target(rows.select("order_id", "amount_str"), {"amount_str": ("amount", "decimal(18,2)")}).drop("amount_str")

    load_overwrite(spark.createDataFrame([], "order_id bigint, amount decimal(18,2)"), target)
    report = [(name, overwrite_after_trial(spark, target, orders, rule, sample))
              for name, rule, sample in (("plain", plain, tenth), ("strict", strict, tenth), ("untried", strict, None))]
    return spark.createDataFrame(
        [(name, r["trial_status"], r["trial_rows"], r["load_status"], r["target_rows"]) for name, r in report],
        "load string, trial_status string, trial_rows bigint, load_status string, target_rows bigint")


# Orders with their buyers, codes and amounts as numbers.
ORDER_BUYERS = DeclaredLoad(
    name="order_buyers", table="trade_orders", joins=[("trade_orders.cust_id", "members.user_id")],
    keep=["trade_orders.order_id"],
    conversions={"trade_orders.order_status": "int", "trade_orders.amount_str": "decimal(18,2)",
                 "trade_orders.biz_date_str": "date", "members.gender_code": "int", "members.phone": "bigint"})


def failed_load_diagnosis(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load orders with their buyers; as some text does not convert, report the columns and joins to look at."""
    target = target or workspace_path(spark, "order_buyers")
    load_overwrite(spark.createDataFrame([], "order_id bigint, order_status int, amount_str decimal(18,2), "
                                             "biz_date_str date, gender_code int, phone bigint"), target)
    src = Sources(spark, base)
    return run_declared_load(ORDER_BUYERS, {"trade_orders": src.trade_orders, "members": src.members}, target, f"{target}__runs")
