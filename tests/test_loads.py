"""Write modes on small targets built in the test, including NULL keys, repeats and empty input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.loads import (
    DuplicateSourceKeys, LoadRefused, align_by_name, load_append, load_delete_insert, load_merge, load_overwrite,
    load_replace_partition, load_update_matched, load_upsert,
)
from tessera.loads.checked import StageRefused, at_least_one_row, publish_checked_partition, unique_key
from tessera.runtime import workspace_path

SCHEMA = "k bigint, v string, c bigint"


def rows(df, order="k"):
    return [tuple(r) for r in df.orderBy(F.col(order).asc_nulls_first(), "v").collect()]


def test_upsert_matched_unmatched_and_null_keys(spark):
    path = workspace_path(spark, "t")
    load_overwrite(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (None, "n", 1)], SCHEMA), path)
    src = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], "k bigint, v string")
    load_upsert(spark, path, src, ["k"])
    got = rows(spark.read.parquet(path))
    # The supplied NULL overwrites, the unsupplied column is kept, NULL keys never match.
    assert got == [(None, "m", None), (None, "n", 1), (1, "a", 1), (2, None, 1), (3, "c", None)]


def test_upsert_twice_equals_once(spark):
    path = workspace_path(spark, "t")
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA)
    src = spark.createDataFrame([(2, "x", 5), (4, "y", 5)], SCHEMA)
    load_overwrite(base, path)
    load_upsert(spark, path, src, ["k"], preserve=["c"])
    once = rows(spark.read.parquet(path))
    load_upsert(spark, path, src, ["k"], preserve=["c"])
    assert rows(spark.read.parquet(path)) == once == [(1, "a", 1), (2, "x", 1), (4, "y", 5)]


def test_upsert_refuses_repeated_source_keys_and_keeps_target(spark):
    path = workspace_path(spark, "t")
    load_overwrite(spark.createDataFrame([(1, "a", 1)], SCHEMA), path)
    with pytest.raises(DuplicateSourceKeys):
        load_upsert(spark, path, spark.createDataFrame([(1, "x", 1), (1, "y", 1)], SCHEMA), ["k"])
    assert rows(spark.read.parquet(path)) == [(1, "a", 1)]


def test_merge_deletes_and_upserts(spark):
    path = workspace_path(spark, "t")
    load_overwrite(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 1)], SCHEMA), path)
    load_merge(spark, path, spark.createDataFrame([(3, "z", 2)], SCHEMA),
               spark.createDataFrame([(1,)], "k bigint"), ["k"], preserve=["c"])
    assert rows(spark.read.parquet(path)) == [(2, "b", 1), (3, "z", 1)]


def test_update_matched_inserts_nothing(spark):
    path = workspace_path(spark, "t")
    load_overwrite(spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA), path)
    load_update_matched(spark, path, spark.createDataFrame([(2, None), (-2, "q")], "k bigint, v string"), ["k"])
    assert rows(spark.read.parquet(path)) == [(1, "a", 1), (2, None, 1)]


def test_delete_insert_keeps_rows_where_predicate_is_null(spark):
    path = workspace_path(spark, "t")
    load_overwrite(spark.createDataFrame([(1, "a", 1), (2, None, 1), (3, "x", 1)], SCHEMA), path)
    load_delete_insert(spark, path, F.col("v") != "x", spark.createDataFrame([(9, "new", 0)], SCHEMA))
    assert rows(spark.read.parquet(path)) == [(2, None, 1), (3, "x", 1), (9, "new", 0)]


def test_replace_partition_and_empty_input_clears(spark):
    path = workspace_path(spark, "t")
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 10), (3, "c", 20)], SCHEMA)
    load_overwrite(df, path, partition_by=["c"])
    load_replace_partition(spark.createDataFrame([(7, "z", 10)], SCHEMA), path, {"c": 10})
    load_replace_partition(df.limit(0), path, {"c": 20})
    assert rows(spark.read.parquet(path)) == [(7, "z", 10)]
    with pytest.raises(LoadRefused):
        load_replace_partition(spark.createDataFrame([(8, "w", 30)], SCHEMA), path, {"c": 10})


def test_checked_publish_refuses_and_leaves_target(spark):
    path = workspace_path(spark, "t")
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 10)], SCHEMA)
    load_overwrite(df.limit(0), path, partition_by=["c"])
    publish_checked_partition(df, path, {"c": 10}, [at_least_one_row(), unique_key("k")])
    with pytest.raises(StageRefused) as refused:
        publish_checked_partition(df.unionAll(df), path, {"c": 10}, [at_least_one_row(), unique_key("k")])
    assert refused.value.failed == ["unique(k)"]
    assert rows(spark.read.parquet(path)) == [(1, "a", 10), (2, "b", 10)]


def test_align_by_name(spark):
    from pyspark.sql import types as T

    target = T.StructType([T.StructField("k", T.LongType()), T.StructField("d", T.DateType()),
                           T.StructField("v", T.StringType())])
    out = align_by_name(spark.createDataFrame([("x", 1, 5)], "v string, k int, extra int"), target)
    assert out.schema == target and out.collect()[0] == (1, None, "x")
    with pytest.raises(LoadRefused):
        align_by_name(spark.createDataFrame([(1, 2)], "k int, K int"), target)


def test_initial_load_rerun_gives_same_result(spark, sf0001):
    from tessera.plans.incremental_jobs import ORDER_RUNS, load_trade_orders

    path = workspace_path(spark, "orders")
    first = sorted(map(tuple, load_trade_orders(spark, sf0001, path, ORDER_RUNS[0]).collect()))
    load_trade_orders(spark, sf0001, path, ORDER_RUNS[1])
    again = sorted(map(tuple, load_trade_orders(spark, sf0001, path, ORDER_RUNS[0]).collect()))
    assert first == again


def test_incremental_run_may_not_overwrite(spark, sf0001):
    from tessera.plans.incremental_jobs import load_metric_cycle
    from tessera.runtime import RunParams

    with pytest.raises(LoadRefused):
        load_metric_cycle(spark, sf0001, workspace_path(spark, "m"),
                          RunParams(cycle_id=5, start=dt.datetime(2024, 1, 1), end=dt.datetime(2024, 2, 1)),
                          "overwrite")


def test_append_adds_rows_and_a_rerun_repeats_them(spark):
    path = workspace_path(spark, "t")
    day1 = spark.createDataFrame([(1, "a", 1), (None, "n", 1)], SCHEMA)
    day2 = spark.createDataFrame([(2, "b", 2), (2, "b", 2)], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    for df in (day1, day2, empty, day1):
        load_append(df, path, partition_by=["c"])
    got = sorted(rows(spark.read.parquet(path).select("k", "v", "c")), key=str)
    assert got == sorted([(1, "a", 1), (None, "n", 1), (2, "b", 2), (2, "b", 2), (1, "a", 1), (None, "n", 1)],
                         key=str)


@pytest.mark.parametrize("hour", [0, 12])
def test_retention_drops_expired_days_and_leaves_the_files_of_later_ones(spark, hour):
    from pathlib import Path

    from tessera.loads import retention_purge

    path = workspace_path(spark, "days")
    spark.sql(f"CREATE DATABASE days{hour} LOCATION '{path}'")
    rows = [(i, dt.datetime(2024, 12, 10) + dt.timedelta(hours=7 * i)) for i in range(30)] + [(99, None)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz").withColumn("day", F.to_date("ts"))
    df.write.partitionBy("day").saveAsTable(f"days{hour}.t")
    before = set(Path(path).rglob("*.parquet"))
    cutoff = dt.datetime(2024, 12, 13, hour, 0)
    retention_purge(spark, f"days{hour}.t", "day", "ts", cutoff)
    got = sorted(r.id for r in spark.table(f"days{hour}.t").collect())
    assert got == [i for i, ts in rows if ts and ts >= cutoff]
    after = set(Path(path).rglob("*.parquet"))
    expected = {p for p in before if f"day=2024-12-1{4 if hour else 3}" <= p.parent.name < "day=2025"}
    assert {p for p in after if p.parent.name > "day=2024-12-13" or not hour} == expected
    assert {p.parent.name for p in after} == {f"day={ts.date()}" for _, ts in rows if ts and ts >= cutoff}


def test_a_view_serves_other_sessions_without_later_columns(spark):
    from tessera.loads import publish_view

    path = workspace_path(spark, "viewed")
    spark.range(3).selectExpr("id", "id * 2 AS twice").write.parquet(path)
    spark.sql(f"CREATE TABLE viewed USING parquet LOCATION '{path}'")
    publish_view(spark, "viewed_v", "viewed", ["id"])
    spark.sql("ALTER TABLE viewed ADD COLUMNS (more string)")
    other = spark.newSession().table("viewed_v")
    assert other.columns == ["id"] and other.count() == 3


def test_streamed_state_survives_compaction_and_replays(spark):
    import random

    from tessera.streaming.upsert import merge_newest, read_state

    rnd = random.Random(4)
    schema = "k bigint, t int, v string"
    batches = [[(rnd.choice([1, 2, 3, 4, None]), rnd.randint(0, 50), f"b{b}r{i}") for i in range(20)]
               for b in range(7)]
    batches[5] += [(1, -1, "older than anything stored")]
    target = workspace_path(spark, "state")
    for b, rows in enumerate(batches):
        merge_newest(spark, spark.createDataFrame(rows, schema), b, target, ["k"], ["t", "v"], compact_every=2)
        if b == 3:
            # a replay of the batch that just compacted the table must not lose the snapshot
            merge_newest(spark, spark.createDataFrame(rows, schema), b, target, ["k"], ["t", "v"], compact_every=2)
    best = {}
    for rows in batches:
        for k, t, v in rows:
            if k not in best or (t, v) > best[k]:
                best[k] = (t, v)
    got = {r.k: (r.t, r.v) for r in read_state(spark, target, ["k"], ["t", "v"]).collect()}
    assert got == best

    # a run with a fresh checkpoint numbers its batches from 0 again and must keep the rows of the run
    # before it, even when that run stopped before its first compaction
    fresh_target = workspace_path(spark, "state")
    run_a = [(1, 5, "a"), (2, 5, "a")]
    run_b = [(2, 1, "older than stored"), (3, 1, "b")]
    for rows in (run_a, run_b):
        merge_newest(spark, spark.createDataFrame(rows, schema), 0, fresh_target, ["k"], ["t", "v"])
    got = {r.k: (r.t, r.v) for r in read_state(spark, fresh_target, ["k"], ["t", "v"]).collect()}
    assert got == {1: (5, "a"), 2: (5, "a"), 3: (1, "b")}
