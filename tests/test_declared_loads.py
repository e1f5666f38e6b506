"""A failed load explains itself; targets split by key rewrite only what a change touches."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.loads import key_range, load_merge, load_overwrite, load_update_matched, load_upsert
from tessera.loads.declared import DeclaredLoad, run_declared_load
from tessera.plans.incremental_jobs import (
    ACTIVITY_RUNS, load_member_activity, order_activity_multi_driver, order_totals_rebuild_affected,
    trade_orders_initial_and_increment,
)
from tessera.plans.load_jobs import upsert_order_payments
from tessera.runtime import RunParams, workspace_path
from tests.conftest import rows_of

LOAD = DeclaredLoad("orders", "o", [("o.buyer", "m.id")], ["o.no"], {"o.amount": "decimal(18,2)", "m.born": "date"})


def sources(spark, orders, members):
    return {"o": spark.createDataFrame(orders, "no int, buyer string, amount string"),
            "m": spark.createDataFrame(members, "id bigint, born string")}


@pytest.fixture
def target(spark):
    path = workspace_path(spark, "orders")
    load_overwrite(spark.createDataFrame([(0, None, None)], "no int, amount decimal(18,2), born date"), path)
    return path


def test_a_failed_load_reports_dirty_columns_and_unlike_keys(spark, target):
    tables = sources(spark, [(1, "1", "N/A"), (2, "2", " 5"), (3, None, "5"), (4, "1", "-"), (5, "1", None)],
                     [(1, "2000-01-01"), (2, "soon")])
    found = run_declared_load(LOAD, tables, target, f"{target}__runs")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("field", "m.born", 1, "soon"), ("field", "o.amount", 3, " 5 | - | N/A"), ("join_key", "o.buyer~m.id", None, "1 | 2")]
    assert [r.no for r in spark.read.parquet(target).collect()] == [0]
    log = spark.read.parquet(f"{target}__runs").first()
    assert log.status == "FAIL" and "does not convert" in log.error and len(log.findings) == 3
    assert not list(Path(target).parent.glob("*__stage_*"))


def test_a_load_that_converts_has_no_findings(spark, target):
    tables = sources(spark, [(1, "1", " 5"), (2, "3", None)], [(1, "20000101")])
    assert run_declared_load(LOAD, tables, target, f"{target}__runs").collect() == []
    assert rows_of(spark.read.parquet(target).select("no", F.col("born").cast("string"))) == {(1, "2000-01-01"): 1, (2, None): 1}
    assert spark.read.parquet(f"{target}__runs").first().status == "PASS"


def test_other_errors_are_raised(spark, target):
    tables = sources(spark, [(1, "1", "5")], [(1, None)])
    with pytest.raises(PySparkException):
        run_declared_load(DeclaredLoad("orders", "o", [], ["o.none"], {}), tables, target, f"{target}__runs")


def files(path):
    return {p.relative_to(path): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_a_merge_leaves_the_files_of_other_key_ranges(spark):
    path = workspace_path(spark, "by_key")
    ranged = {"r": key_range("k", 10)}
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    load_overwrite(rows.withColumns(ranged), path, ["r"])

    def touched(load):
        before = files(path)
        load()
        return {str(p.parent) for p in files(path).items() ^ before.items() for p in [p[0]]}

    change = spark.createDataFrame([(11, "new"), (12, "new"), (205, "new")], "k bigint, v string").withColumns(ranged)
    assert touched(lambda: load_upsert(spark, path, change, ["k"], partition_by=["r"], keyed=True)) == {"r=10", "r=200"}
    gone = spark.createDataFrame([(31,), (999,)], "k bigint").withColumns(ranged)
    assert touched(lambda: load_merge(spark, path, change.where("k = 11"), gone, ["k"], partition_by=["r"], keyed=True)) == {"r=10", "r=30"}
    assert touched(lambda: load_update_matched(
        spark, path, spark.createDataFrame([(55, "upd"), (300, "upd")], "k bigint, v string").withColumns(ranged), ["k"], ["r"], keyed=True)) == {"r=50"}
    got = {r.k: r.v for r in spark.read.parquet(path).collect()}
    assert got == {k: "old" for k in range(100) if k != 31} | {11: "new", 12: "new", 205: "new", 55: "upd"}


def test_a_range_that_loses_all_rows_is_emptied(spark):
    path = workspace_path(spark, "by_key")
    ranged = {"r": key_range("k", 10)}
    load_overwrite(spark.range(12).toDF("k").withColumns(ranged), path, ["r"])
    gone = spark.createDataFrame([(10,), (11,)], "k bigint").withColumns(ranged)
    load_merge(spark, path, gone.limit(0), gone, ["k"], partition_by=["r"], keyed=True)
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == list(range(10))


@pytest.mark.parametrize("job", [order_activity_multi_driver, order_totals_rebuild_affected, upsert_order_payments],
                         ids=lambda j: j.__name__)
def test_narrow_ranges_change_no_result(spark, sf0001, job):
    assert rows_of(job(spark, sf0001, width=40)) == rows_of(job(spark, sf0001))


def activity(spark, rows, end):
    """Counts in plain Python; each action by its first delivery."""
    first = {}
    for action, user, at, arrived in sorted(rows, key=lambda r: r[3]):
        if arrived < end:
            first.setdefault(action, (user, at))
    return {u: (len(t), len({x.date() for x in t}), max(t)) for u in {u for u, _ in first.values()}
            for t in [[at for v, at in first.values() if v == u]]}


def test_increments_absorb_late_and_repeated_deliveries(spark, tmp_path):
    day = dt.datetime(2024, 12, 1)
    hours = dt.timedelta(hours=1)
    rows = [(i, i % 5, day + i * hours, day + i * hours) for i in range(60)]
    # Delivered again, one of them under another member, and delivered days late.
    rows += [(3, 3, day + 3 * hours, day + 50 * hours), (4, 2, day + 4 * hours, day + 51 * hours), (99, 7, day, day + 70 * hours)]
    base = str(tmp_path)
    (spark.createDataFrame(rows, "action_id bigint, user_id bigint, action_time timestamp_ntz, ingest_time timestamp_ntz")
     .write.parquet(f"{base}/user_actions.parquet"))
    spark.createDataFrame([(u, f"m{u}") for u in range(5)], "user_id bigint, user_name string").write.parquet(f"{base}/members.parquet")
    target = workspace_path(spark, "activity")
    load_member_activity(spark, base, target, RunParams(end=day + 24 * hours, initial=True), width=2)
    for start, end in ((12, 48), (36, 72), (36, 72)):
        got = load_member_activity(spark, base, target, RunParams(start=day + start * hours, end=day + end * hours), width=2)
        assert {r.user_id: tuple(r)[2:] for r in got.collect()} == activity(spark, rows, day + end * hours)
    assert {r.user_id: r.user_name for r in got.collect()}[7] is None


def test_the_daily_windows_reach_back_one_day():
    assert [(r.start, r.end) for r in ACTIVITY_RUNS[1:]] == [
        (dt.datetime(2024, 12, d - 1), dt.datetime(2024, 12, d) + dt.timedelta(days=1)) for d in (29, 30, 31)]


def test_the_order_load_is_the_same_for_every_width(spark, sf0001):
    from tessera.plans.incremental_jobs import ORDER_RUNS, load_trade_orders

    path = workspace_path(spark, "orders")
    for run in ORDER_RUNS:
        got = load_trade_orders(spark, sf0001, path, run, width=25)
    assert rows_of(got) == rows_of(trade_orders_initial_and_increment(spark, sf0001))
