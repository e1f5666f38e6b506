"""Partitioned writers keep, move and replace exactly the rows they should."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.functions.casts import cast_to_target
from tessera.functions.columns import safe_ratio
from tessera.loads.evolve import FrozenColumnsChanged, require_frozen
from tessera.loads.writers import (
    load_delete_insert, load_overwrite, load_replace_partition, load_update_matched, load_upsert,
)
from tessera.plans.load_rules import LoadRule, overwrite_after_trial, run_load_rules
from tessera.plans.supply_marts import stock_days


def stored(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).select("k", "v", "d").collect()), key=str)


@pytest.fixture
def target(spark, tmp_path):
    path = str(tmp_path / "target")
    rows = [(1, "a", "x"), (2, "b", "y y"), (3, "c", "it's"), (4, "d", None), (5, "e", "x")]
    load_overwrite(spark.createDataFrame(rows, "k int, v string, d string"), path, ["d"])
    return path


def test_upsert_empties_the_partition_that_a_row_leaves(spark, target):
    load_upsert(spark, target, spark.createDataFrame([(2, "B", "x"), (3, "C", "x"), (6, "f", None)], "k int, v string, d string"),
                ["k"], partition_by=["d"])
    assert stored(spark, target) == sorted(
        [(1, "a", "x"), (2, "B", "x"), (3, "C", "x"), (4, "d", None), (5, "e", "x"), (6, "f", None)], key=str)
    load_upsert(spark, target, spark.createDataFrame([(4, "D", "x"), (6, "F", "x")], "k int, v string, d string"),
                ["k"], partition_by=["d"])
    assert {r[2] for r in stored(spark, target)} == {"x"} and len(stored(spark, target)) == 6


@pytest.mark.parametrize("value", ["x", "y y", "it's", None])
def test_a_partition_is_restated_from_its_own_rows_and_cleared(spark, target, value):
    before = stored(spark, target)
    own = spark.read.parquet(target).where(F.col("d").eqNullSafe(F.lit(value)))
    load_replace_partition(own.withColumn("v", F.upper("v")), target, {"d": value})
    assert stored(spark, target) == sorted([(k, v.upper() if d == value else v, d) for k, v, d in before], key=str)
    load_replace_partition(own.limit(0), target, {"d": value})
    assert stored(spark, target) == [r for r in before if r[2] != value]


def test_date_partitions(spark, tmp_path):
    path, day = str(tmp_path / "days"), dt.date(2024, 12, 3)
    rows = spark.createDataFrame([(1, "a", day), (2, "b", dt.date(2024, 12, 4))], "k int, v string, d date")
    load_overwrite(rows, path, ["d"])
    load_replace_partition(rows.where("k = 1").withColumn("v", F.lit("new")), path, {"d": day})
    assert stored(spark, path) == [(1, "new", day), (2, "b", dt.date(2024, 12, 4))]


def test_frozen_columns_count_repeated_rows(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    require_frozen(old, old.repartition(3), ["k", "v"], "k")
    with pytest.raises(FrozenColumnsChanged):
        require_frozen(old, old.distinct(), ["k", "v"], "k")


def test_ratios_are_rounded_once(spark):
    kind = "n decimal(18,2), d decimal(18,4)"
    cases = [("1.00", "20000.01"), ("1.00", "20000"), ("-1.00", "20000.01"), ("-1", "20000"), ("2", "3"), ("0", "7"), ("1", "0")]
    rows = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in cases], kind)
    got = [r[0] for r in rows.select(safe_ratio("n", "d", 4)).collect()]
    assert got == [Decimal(x) if x else None for x in ("0.0000", "0.0001", "0.0000", "-0.0001", "0.6667", "0", None)]
    days = spark.createDataFrame([(Decimal("1"), Decimal("200.0001")), (Decimal("1"), Decimal("200"))], "n decimal(19,4), d decimal(28,4)")
    assert [r[0] for r in days.select(stock_days(F.col("n"), F.col("d"))).collect()] == [Decimal("0.00"), Decimal("0.01")]


def files(path):
    return {p.relative_to(path).as_posix() for p in Path(path).rglob("*.parquet")}


def test_untouched_partitions_keep_their_files(spark, target):
    before = files(target)
    schema = "k int, v string, d string"
    load_delete_insert(spark, target, F.col("k") == 1, spark.createDataFrame([(7, "new", None)], schema), ["d"])
    load_update_matched(spark, target, spark.createDataFrame([(5, "E"), (9, "absent")], "k int, v string"), ["k"], ["d"])
    assert stored(spark, target) == sorted(
        [(2, "b", "y y"), (3, "c", "it's"), (4, "d", None), (5, "E", "x"), (7, "new", None)], key=str)
    kept = {f for f in before if f.startswith(("d=y", "d=it"))}
    assert len(kept) == 2 and kept <= files(target)


def test_a_failed_rule_leaves_the_target_and_skips_the_rest(spark, tmp_path):
    path, schema = str(tmp_path / "rules"), "k int, v string, d string"
    first = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], schema)
    unaudited = spark.createDataFrame([(3, None, "x")], schema)
    report = run_load_rules(spark, path, [
        LoadRule("truncate_table", first.limit(0)), LoadRule("truncate_table", first),
        LoadRule("merge_into", unaudited), LoadRule("truncate_table", first.limit(1))], ["k"], ["v"], ["d"]).collect()
    assert [tuple(r)[1:6] for r in report] == [
        ("truncate_table", "WARN", 0, 0, 0), ("truncate_table", "PASS", 0, 0, 2),
        ("merge_into", "FAIL", 0, 1, 2), ("truncate_table", "SKIP", None, None, 2)]
    assert "(3,)" in report[2].message
    assert stored(spark, path) == [(1, "a", "x"), (2, "b", "y")]


def test_a_passed_trial_does_not_excuse_the_full_load(spark, tmp_path):
    path = str(tmp_path / "trial")
    load_overwrite(spark.createDataFrame([(0, 5)], "k int, n int"), path)
    source = spark.createDataFrame([(1, "1"), (2, "2"), (3, "two")], "k int, t string")

    def rule(rows):
        return cast_to_target(rows, {"t": ("n", "int")}).drop("t")

    late = overwrite_after_trial(spark, path, source, rule, F.col("k") == 1)
    assert (late["trial_status"], late["trial_rows"], late["load_status"], late["target_rows"]) == ("PASS", 1, "FAIL", 1)
    early = overwrite_after_trial(spark, path, source, rule, F.col("k") == 3)
    assert (early["trial_status"], early["load_status"], early["target_rows"]) == ("FAIL", "NONE", 1)
    assert "two" in early["message"]
    good = overwrite_after_trial(spark, path, source.where("k < 3"), rule, F.col("k") == 1)
    assert (good["load_status"], good["target_rows"]) == ("PASS", 2)
    assert [p.name for p in tmp_path.iterdir()] == ["trial"]
