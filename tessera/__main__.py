"""Command line: run one named load rule with its run parameters, or a scheduler's call of several loads.

    python -m tessera run --source DIR --rule contract_metrics_incremental \
        --cycle 1002 --start 2024-06-30 --end 2024-10-01 --mode upsert --workspace DIR
    python -m tessera schedule --source DIR --table payments --key pay_id --changed update_time \
        --rule current:merge_into --rule feed:no_delete --at 2024-10-01 --workspace DIR
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from tessera.plans.load_rules import WRITE_MODES
from tessera.plans.runner import RULES, RunRequest, run_rules
from tessera.plans.schedule import ScheduledRule, run_call
from tessera.runtime import RunParams, configure
from tessera.sources.tables import read_table


def _scheduled_rule(text: str) -> ScheduledRule:
    name, _, mode = text.partition(":")
    if not name or mode not in WRITE_MODES:
        raise argparse.ArgumentTypeError(f"give NAME:MODE with a mode of {', '.join(WRITE_MODES)}")
    return ScheduledRule(name, mode)


def parse(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tessera")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("run", help="run one load rule and append its log row")
    r.add_argument("--source", required=True, help="folder holding <table>.parquet sources")
    r.add_argument("--rule", required=True, choices=sorted(RULES))
    r.add_argument("--cycle", type=int, required=True)
    r.add_argument("--start", type=dt.datetime.fromisoformat)
    r.add_argument("--end", type=dt.datetime.fromisoformat)
    r.add_argument("--initial", action="store_true", help="initial load: always an overwrite")
    r.add_argument("--mode", default="overwrite", choices=["overwrite", "upsert"])
    r.add_argument("--workspace", required=True, help="shared folder holding the targets and the run log")
    c = sub.add_parser("schedule", help="load what changed since each rule's last success")
    c.add_argument("--source", required=True, help="folder holding <table>.parquet sources")
    c.add_argument("--table", required=True)
    c.add_argument("--key", required=True, help="column that names a row")
    c.add_argument("--changed", required=True, help="column with the time of a row's last change")
    c.add_argument("--rule", required=True, action="append", type=_scheduled_rule, help="NAME:MODE of a target; may repeat")
    c.add_argument("--at", required=True, type=dt.datetime.fromisoformat, help="time of the call; later rows wait")
    c.add_argument("--workspace", required=True, help="shared folder holding the targets and the log")
    return p.parse_args(argv)


def main(argv=None) -> None:
    a = parse(argv)
    spark = configure(SparkSession.builder.appName(f"tessera-{a.command}")).getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(a.workspace.rstrip("/") + "/checkpoints")
    if a.command == "schedule":
        report = run_call(spark, read_table(spark, a.source, a.table), a.rule, a.at, a.workspace.rstrip("/"), a.key, a.changed)
        report.show(truncate=False)
        sys.exit(0 if report.where("status <> 'PASS'").isEmpty() else 1)
    run = RunParams(cycle_id=a.cycle, start=a.start, end=a.end, initial=a.initial)
    run_rules(spark, a.source, [RunRequest(a.rule, run, a.mode)], a.workspace).show(truncate=False)


if __name__ == "__main__":
    main()
