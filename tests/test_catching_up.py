"""Scheduled loads, the contract dimension, stock history and streamed state after reruns and interruptions."""

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tessera.__main__ import parse
from tessera.loads.writers import clear_folders
from tessera.plans.common import Sources
from tessera.plans.contract_dimension import SOURCES, VALUES, load_contracts_from
from tessera.plans.schedule import ScheduledRule, run_call, scheduled_catch_up
from tessera.plans.stock_history import HISTORY, LOADS, load_stock_history, stock_status_history
from tessera.plans.touch_jobs import last_touches
from tessera.runtime import workspace_path
from tessera.streaming import upsert
from tests.conftest import rows_of


def test_every_target_catches_up(spark, sf0001):
    workspace = workspace_path(spark, "schedule")
    scheduled_catch_up(spark, sf0001, workspace)
    payments = Sources(spark, sf0001).payments.where(F.col("update_time") < F.lit("2025-01-01").cast("timestamp_ntz"))
    for name in ("current", "feed", "month"):
        assert rows_of(spark.read.parquet(f"{workspace}/{name}").select(*payments.columns)) == rows_of(payments)
    failed = spark.read.parquet(f"{workspace}/log").where("status = 'FAIL'").collect()
    assert [(r.rule, r.message) for r in failed] == [("feed", "the feed takes no rows at this time")]


def test_calls_within_a_month_keep_its_earlier_rows(spark):
    rows = spark.createDataFrame([(i, f"2024-05-{i:02}") for i in range(1, 29)], "id bigint, day string").select(
        "id", F.col("day").cast("timestamp_ntz").alias("changed"))
    workspace = workspace_path(spark, "schedule")
    rules = [ScheduledRule(m, m) for m in ("truncate_table", "truncate_partition", "no_delete", "delete", "merge_into")]
    for day in (10, 20, 25):
        got = run_call(spark, rows, rules, dt.datetime(2024, 5, day), workspace, "id", "changed").collect()
        assert [(r.status, r.target_rows) for r in got] == [("PASS", day - 1)] * 5


def test_command_line_names_rules_and_modes():
    a = parse(["schedule", "--source", "s", "--table", "payments", "--key", "pay_id", "--changed", "update_time",
               "--rule", "current:merge_into", "--rule", "feed:no_delete", "--at", "2024-10-01", "--workspace", "w"])
    assert a.rule == [ScheduledRule("current", "merge_into"), ScheduledRule("feed", "no_delete")]
    with pytest.raises(SystemExit):
        parse(["schedule", "--rule", "current:unknown"])


def test_contract_loads_in_any_order(spark, sf0001):
    states = []
    for order in list(permutations(SOURCES))[::2]:
        target = workspace_path(spark, "contracts")
        for source in order:
            load_contracts_from(spark, sf0001, source, target)
        states.append(rows_of(spark.read.parquet(target).select("contract_id", *VALUES)))
    assert states[0] == states[1] == states[2]
    before = set(spark.read.parquet(target).inputFiles())
    load_contracts_from(spark, sf0001, "contracts", target)
    assert set(spark.read.parquet(target).inputFiles()) == before


def test_repeated_stock_load_changes_nothing(spark, sf0001):
    target = workspace_path(spark, "stock")
    first = rows_of(stock_status_history(spark, sf0001, target))
    load_stock_history(spark, Sources(spark, sf0001).inventory_snapshots, target, *LOADS[-1])
    assert rows_of(spark.read.parquet(target).select(*HISTORY)) == first


def test_touches_at_the_edges_of_the_week(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    orders = spark.createDataFrame([(1, 7, at("2024-05-10 12:00")), (2, 7, at("2024-05-11 00:00")), (3, None, at("2024-05-10"))],
                                   "order_id bigint, user_id bigint, at timestamp_ntz")
    actions = spark.createDataFrame(
        [(7, at("2024-05-03 12:00"), 1), (7, at("2024-05-03 11:59:59"), 2), (7, at("2024-05-10 12:00"), 3), (8, at("2024-05-09"), 4)],
        "user_id bigint, at timestamp_ntz, action_id bigint")
    got = last_touches(orders, actions).select("order_id", "touches", "last.action_id").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (2, 1, 3), (3, 0, None)]


def test_stop_between_snapshot_and_clearing(spark, monkeypatch):
    target = workspace_path(spark, "state")
    add = lambda rows, n: upsert.merge_newest(spark, spark.createDataFrame(rows, "k int, t int"), n, target, ["k"], ["t"], 2)
    state = lambda: sorted(map(tuple, upsert.read_state(spark, target, ["k"], ["t"]).collect()))
    add([(1, 1), (2, 5)], 0)

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(upsert, "clear_folders", stop)
    with pytest.raises(InterruptedError):
        add([(1, 3), (3, 1)], 1)
    assert state() == [(1, 3), (2, 5), (3, 1)]
    monkeypatch.setattr(upsert, "clear_folders", clear_folders)
    add([(1, 3), (3, 1)], 1)
    assert state() == [(1, 3), (2, 5), (3, 1)] and spark.read.parquet(target).count() == 3
