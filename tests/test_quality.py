"""Quality checks on small tables built in the test: each finds its planted faults and passes a clean control."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.quality.checks import (
    DomainRule, Rule, after_load_report, content_reconcile, count_reconcile, domain_report, join_fanout,
    rule_report, validity_chain_issues,
)

AUDITED = "k bigint, v string, crt_cycle_id bigint"


def _levels(report) -> dict:
    return {r.check: (r.value, r.level) for r in report.collect()}


def test_after_load_report_flags_repeats_and_null_audit_columns(spark):
    clean = spark.createDataFrame([(1, "a", 7), (2, "b", 7), (None, "n", 7)], AUDITED)
    assert _levels(after_load_report(clean, ["k"], ["crt_cycle_id"])) == {
        "row_count": (3, "PASS"), "duplicate_keys": (0, "PASS"), "null_audit": (0, "PASS")}
    faulty = spark.createDataFrame([(1, "a", 7), (1, "b", 7), (None, "n", None), (None, "m", 7)], AUDITED)
    # the repeated key 1 and the two NULL keys are both duplicates; one row lacks its audit column
    assert _levels(after_load_report(faulty, ["k"], ["crt_cycle_id"])) == {
        "row_count": (4, "PASS"), "duplicate_keys": (2, "FAIL"), "null_audit": (1, "FAIL")}
    empty = spark.createDataFrame([], AUDITED)
    assert _levels(after_load_report(empty, ["k"], ["crt_cycle_id"]))["row_count"] == (0, "WARN")


def test_validity_chain_finds_each_planted_fault_and_passes_a_clean_chain(spark):
    d = dt.date
    rows = [
        # clean control: back-to-back versions, the last one open and current
        (1, 11, d(2023, 1, 1), d(2023, 6, 30), 0), (1, 12, d(2023, 7, 1), d(9999, 12, 31), 1),
        # a gap of one month
        (2, 21, d(2023, 1, 1), d(2023, 5, 31), 0), (2, 22, d(2023, 7, 1), d(9999, 12, 31), 1),
        # an overlap hidden behind a long first version
        (3, 31, d(2023, 1, 1), d(2024, 12, 31), 0), (3, 32, d(2023, 3, 1), d(2023, 4, 30), 0),
        (3, 33, d(2025, 1, 1), d(9999, 12, 31), 1),
        # an inverted interval
        (4, 41, d(2023, 5, 1), d(2023, 1, 1), 1),
        # two current versions
        (5, 51, d(2023, 1, 1), d(2023, 12, 31), 1), (5, 52, d(2024, 1, 1), d(9999, 12, 31), 1),
    ]
    df = spark.createDataFrame(rows, "pu_id bigint, pu_key bigint, b date, e date, cur int")
    got = {(r.pu_id, r.issue, r.pu_key) for r in validity_chain_issues(df, "pu_id", "pu_key", "b", "e", "cur").collect()}
    assert got == {(2, "gap", 22), (3, "overlap", 32), (4, "inverted", 41), (5, "multi_active", None)}


def test_join_fanout_matches_the_joined_row_count(spark):
    rnd = random.Random(9)
    left = [(rnd.choice([1, 2, 3, 4, None]),) for _ in range(200)]
    right = [(rnd.choice([1, 1, 1, 2, 3, 3, 5, None]),) for _ in range(50)]
    ldf, rdf = spark.createDataFrame(left, "k bigint"), spark.createDataFrame(right, "k bigint")
    row = join_fanout(ldf, rdf, "k", "right").collect()[0]
    rc = Counter(k for (k,) in right if k is not None)
    assert row.left_rows == 200
    assert row.joined_rows == sum(rc[k] for (k,) in left if k is not None) == ldf.join(rdf, "k").count()
    assert row.fanned_keys == sum(1 for k in {k for (k,) in left if k is not None} if rc[k] > 1)
    assert (row.max_multiplier, row.top_key) == (rc.most_common(1)[0][1], rc.most_common(1)[0][0])


def test_content_reconcile_names_missing_extra_and_differing_columns(spark):
    schema = "k bigint, a string, b int"
    expected = spark.createDataFrame([(1, "x", 1), (2, "y", None), (3, "z", 3), (4, None, 4)], schema)
    actual = spark.createDataFrame([(1, "x", 1), (2, "y", None), (3, "Z", 30), (5, "w", 5), (4, None, 4)], schema)
    got = {(r.k, r.status, r.columns) for r in content_reconcile(expected, actual, ["k"], ["a", "b"]).collect()}
    assert got == {(3, "differs", "a,b"), (5, "extra", "")}
    same = content_reconcile(expected, expected, ["k"], ["a", "b"])
    assert same.count() == 0


def test_domain_rules_leave_nulls_to_the_not_null_check(spark):
    df = spark.createDataFrame([("N", 5, "fbt_0001"), ("Y", -1, "FBT_1"), (None, None, None), ("x", 101, "fbt_12345")],
                               "flag string, pct int, code string")
    rules = [DomainRule("flag_in_set", "flag", allowed=["Y", "N"]),
             DomainRule("pct_in_range", "pct", low=0, high=100),
             DomainRule("code_pattern", "code", pattern=r"^fbt_[0-9]{4}\z")]
    got = {r.rule: (r.checked, r.violations) for r in domain_report({"t": (df, rules)}).collect()}
    assert got == {"flag_in_set": (3, 1), "pct_in_range": (3, 2), "code_pattern": (3, 2)}


def test_rule_report_levels_follow_thresholds(spark):
    df = spark.createDataFrame([(1, 5), (2, -1), (3, None), (4, -2)], "k bigint, amt int")
    dup = df.groupBy("k").count().where("count > 1").agg(F.count(F.lit(1)).alias("violations"))
    rules = [Rule("negative_amount", "t", 1, "FAIL", condition=F.col("amt") < 0),
             Rule("missing_amount", "t", 1, "WARN", condition=F.col("amt").isNull()),
             Rule("repeated_key", "t", 0, "FAIL", count=dup)]
    got = {r.rule: (r.violations, r.level) for r in rule_report({"t": df}, rules).collect()}
    assert got == {"negative_amount": (2, "FAIL"), "missing_amount": (1, "PASS"), "repeated_key": (0, "PASS")}


def test_count_reconcile_matches_null_groups(spark):
    src = spark.createDataFrame([(1,), (1,), (None,), (2,)], "m int")
    tgt = spark.createDataFrame([(1,), (None,), (3,)], "m int")
    got = {r.m: (r.source_rows, r.target_rows) for r in count_reconcile(src, tgt, "m").collect()}
    assert got == {1: (2, 1), None: (1, 1), 2: (1, 0), 3: (0, 1)}


def test_key_profiles_on_planted_repeats_and_overlaps(spark):
    from tessera.quality.profile import key_overlap, key_uniqueness, match_rate

    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "b")], "k bigint, s string")
    row = key_uniqueness(df, ["k"], "k").collect()[0]
    assert (row.total_rows, row.distinct_keys, row.duplicate_rows, row.verdict) == (5, 3, 2, "not_unique")
    assert key_uniqueness(df, ["k", "s"], "k,s").collect()[0].verdict == "unique"

    left = spark.createDataFrame([(" 1",), ("2",), ("3",), (None,), ("2",)], "c string")
    right = spark.createDataFrame([(1,), (2,), (9,)], "c bigint")
    row = key_overlap(left, "c", right, "c", "pair").collect()[0]
    # trimmed distinct keys: {1, 2, 3} against {1, 2, 9}
    assert (row.left_distinct, row.right_distinct, row.common, row.verdict) == (3, 3, 2, "PASS")
    none = spark.createDataFrame([("x",)], "c string")
    assert key_overlap(none, "c", right, "c", "pair").collect()[0].verdict == "FAIL"

    dims = {"d": (spark.createDataFrame([(1,), (1,), (2,)], "id bigint"), "c", "id")}
    fact = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "c bigint")
    row = match_rate(fact, dims).collect()[0]
    # a fact row counts once however often its key repeats in the dimension
    assert (row.fact_rows, row.matched_rows) == (5, 3)


def test_dirty_values_and_key_casts_report_only_real_failures(spark):
    from tessera.quality.profile import dirty_values, join_key_cast

    # made-up typed text: padded numbers, thousands separators, placeholders and impossible dates
    df = spark.createDataFrame([("12.5", "20240101"), ("1,000", "2024/13/99"), ("N/A", "unknown"), (None, None),
                                ("-3", "2024-02-29"), ("7\n", "x2024-01-01")], "amount string, day string")
    got = {r.column_name: (r.dirty_count, r.samples) for r in dirty_values(df, {"amount": "number", "day": "date"}).collect()}
    assert got == {"amount": (3, "1,000 | 7\n | N/A"), "day": (2, "unknown | x2024-01-01")}
    clean = spark.createDataFrame([("1",), ("2.50",)], "amount string")
    assert dirty_values(clean, {"amount": "number"}).count() == 0

    orders = spark.createDataFrame([("10",), ("011",), ("U12",), (" 13",), (None,), ("99",)], "cust string")
    members = spark.createDataFrame([(10,), (11,), (13,)], "id bigint")
    row = join_key_cast(orders, "cust", members, "id").collect()[0]
    assert (row.total, row.castable, row.matched, row.bad_samples) == (5, 3, 2, " 13 | U12")


def test_skew_and_row_survival(spark):
    from tessera.quality.profile import row_survival, skew

    rows = [(i, "hot" if i % 3 == 0 else f"k{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, key string")
    got = {r.candidate: (r.distinct_values, r.heaviest_value, r.verdict) for r in skew(df, ["id", "key"]).collect()}
    assert got == {"id": (300, "0", "ok"), "key": (201, "hot", "skewed")}

    base = spark.range(10)
    steps = [("all", base), ("filtered", base.where("id < 4")), ("joined", base.where("id < 4").crossJoin(spark.range(3)))]
    got = [(r.step, r.name, r.rows, r.dropped) for r in row_survival(steps).collect()]
    assert got == [(1, "all", 10, 0), (2, "filtered", 4, 6), (3, "joined", 12, -8)]


def test_match_shares_count_every_row_of_a_frequent_key(spark):
    from tessera.quality.profile import join_key_cast, match_rate

    # Made-up keys: one holds most rows, one is NULL, one is unknown, one is no number.
    fact = spark.createDataFrame([("7",)] * 60 + [(None,)] * 3 + [("8",)] * 2 + [("x1",)], "k string")
    dim = spark.createDataFrame([(7,), (7,), (9,), (None,)], "id bigint")
    row = join_key_cast(fact, "k", dim, "id").first()
    assert (row.total, row.castable, row.matched, row.bad_samples) == (63, 62, 60, "x1")
    texts = dim.selectExpr("cast(id as string) as id")
    row = match_rate(fact, {"dim": (texts, "k", "id")}).first()
    assert (row.fact_rows, row.matched_rows) == (66, 60)
    row = match_rate(fact.limit(0), {"dim": (texts, "k", "id")}).first()
    assert (row.fact_rows, row.matched_rows) == (0, 0)
