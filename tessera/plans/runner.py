"""Run named load rules with run parameters and keep one log row per run.

This is the entry point a scheduler calls: each request names a rule, its run
parameters and its write mode.  Runs execute in order; a failing run is
logged as failed and stops the runs after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_live
from tessera.loads.writers import path_exists
from tessera.plans.common import Sources
from tessera.plans.contract_analysis import contract_pu_analysis
from tessera.plans.incremental_jobs import D, load_metric_cycle
from tessera.plans.trade_marts import order_summary
from tessera.runtime import RunParams, workspace_path

LOG_SCHEMA = ("run_no int, rule string, cycle_id bigint, mode string, rows_in bigint, rows_out bigint, "
              "status string, message string")


@dataclass(frozen=True)
class RunRequest:
    rule: str
    run: RunParams
    mode: str = "overwrite"


def _analysis(spark, base, target, run, mode):
    contract_pu_analysis(spark, base, run, target)
    return (Sources(spark, base).contract_metrics.where(is_live()).count(), spark.read.parquet(target).count())


def _summary(spark, base, target, run, mode):
    order_summary(spark, base, run, target)
    return (Sources(spark, base).trade_orders.where(is_live()).count(), spark.read.parquet(target).count())


def _metric_cycle(spark, base, target, run, mode):
    report = load_metric_cycle(spark, base, target, run, mode)
    return report["rows_in"], report["rows_out"]


# Load rules by name: each loads its target and returns (rows extracted, target rows after the run).
RULES: dict[str, Callable] = {
    "contract_pu_analysis": _analysis,
    "order_summary": _summary,
    "contract_metrics_incremental": _metric_cycle,
}


def run_rules(spark: SparkSession, base: str, requests: Sequence[RunRequest], workspace: str | None = None) -> DataFrame:
    """Execute the requests in order against targets under ``workspace``; return the run log."""
    workspace = workspace or workspace_path(spark, "runs")
    log = workspace + "/run_log"
    first = 1
    if path_exists(spark, log):
        first = (spark.read.parquet(log).agg(F.max("run_no")).first()[0] or 0) + 1
    for no, req in enumerate(requests, start=first):
        row = {"run_no": no, "rule": req.rule, "cycle_id": req.run.cycle_id, "mode": req.mode,
               "rows_in": None, "rows_out": None, "status": "ok", "message": ""}
        try:
            row["rows_in"], row["rows_out"] = RULES[req.rule](spark, base, f"{workspace}/{req.rule}", req.run, req.mode)
        except Exception as exc:
            row.update(status="failed", message=str(exc))
        spark.createDataFrame([row], LOG_SCHEMA).write.mode("append").parquet(log)
        if row["status"] != "ok":
            break
    return spark.read.parquet(log).orderBy("run_no")


# The day's runs: both full loads, then the three metric cycles.
DAILY_RUNS = [
    RunRequest("contract_pu_analysis", RunParams(cycle_id=20250101000000)),
    RunRequest("order_summary", RunParams(cycle_id=20250101000000)),
    RunRequest("contract_metrics_incremental", RunParams(cycle_id=1001, end=D(2024, 7, 1), initial=True), "overwrite"),
    RunRequest("contract_metrics_incremental", RunParams(cycle_id=1002, start=D(2024, 6, 30), end=D(2024, 10, 1)), "upsert"),
    RunRequest("contract_metrics_incremental", RunParams(cycle_id=1003, start=D(2024, 9, 30), end=D(2025, 1, 1)), "upsert"),
]


def load_run_log(spark: SparkSession, base: str) -> DataFrame:
    """The log of the day's runs, one row per run."""
    return run_rules(spark, base, DAILY_RUNS).select(
        "run_no", "rule", "cycle_id", "mode", "rows_in", "rows_out", "status")
