"""Operators against brute-force answers on small inputs built in the test, with ties, NULLs and a hot key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.casts import BadValue, cast_to_target
from tessera.operators.hierarchy import subtree_totals, walk_levels
from tessera.operators.ranking import global_row_number
from tessera.operators.sessions import sessionize
from tessera.sources.tables import SchemaMismatch, checked_scan, table_path


def test_global_row_number_matches_sorted_order(spark):
    rnd = random.Random(7)
    data = [(i, rnd.randint(0, 20) if i % 11 else None) for i in range(2000)]
    df = spark.createDataFrame(data, "id bigint, v int").repartition(5)
    got = {r.id: r.row_no for r in global_row_number(
        df, [F.col("v").desc_nulls_last(), F.col("id").asc()], num_partitions=4).collect()}
    expected = sorted(data, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    assert got == {t[0]: i + 1 for i, t in enumerate(expected)}


def _brute_sessions(events, gap):
    out = []
    for user in sorted({u for u, _, _ in events}):
        ts = sorted((t, o) for u, t, o in events if u == user)
        start, last, n, orders = ts[0][0], ts[0][0], 0, 0
        for t, o in ts:
            if t - last > gap:
                out.append((user, start, last + gap, n, orders))
                start, n, orders = t, 0, 0
            last, n, orders = t, n + 1, orders + o
        out.append((user, start, last + gap, n, orders))
    return sorted(out)


def test_sessions_match_brute_force_with_a_hot_member(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 12, 1)
    events = []
    for user in range(1, 6):
        t = t0
        for _ in range(40 if user > 1 else 600):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 90, 600]), seconds=rnd.choice([0, 0, 30]))
            events.append((user, t, rnd.choice([0, 1])))
    df = spark.createDataFrame(events, "user_id bigint, ts timestamp_ntz, o int")
    got = sessionize(df, "user_id", "ts", 30, {"orders": F.col("o")}).select(
        "user_id", "session_start", "session_end", "events", "orders")
    assert sorted(map(tuple, got.collect())) == _brute_sessions(events, dt.timedelta(minutes=30))


def test_tree_walk_and_subtree_totals(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 1, 6: 99, 7: 6}
    edges = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    tops = spark.createDataFrame([(1,), (6,)], "id bigint")
    walked = walk_levels(edges, "id", "parent", tops)
    levels = {r.id: (r.level, r.root, list(r.ancestors)) for r in walked.collect()}
    assert levels[4] == (4, 1, [1, 2, 3, 4]) and levels[7] == (2, 6, [6, 7])
    own = spark.createDataFrame([(i, float(i)) for i in parents], "id bigint, amt double")
    totals = {r.id: r.total for r in subtree_totals(walked, "id", own, "amt", "total").collect()}
    assert totals[1] == 1 + 2 + 3 + 4 + 5 and totals[6] == 13 and totals[3] == 7
    limited = walk_levels(edges, "id", "parent", tops.where("id = 1"), max_depth=2)
    assert sorted(r.id for r in limited.collect()) == [1, 2, 5]


def test_checked_scan_names_the_bad_column(spark, sf0001):
    path = table_path(sf0001, "invoice_heads")
    ok = checked_scan(spark, path, [("inv_id", "bigint"), ("inv_date", "date")])
    assert ok.columns == ["inv_id", "inv_date"]
    with pytest.raises(SchemaMismatch, match="inv_p_flag"):
        checked_scan(spark, path, [("inv_id", "bigint"), ("inv_p_flag", "string")])
    with pytest.raises(SchemaMismatch, match="inv_type"):
        checked_scan(spark, path, [("inv_type", "string")])


def test_strict_cast_names_column_and_value(spark):
    # Made-up typed text, including values that must not convert.
    df = spark.createDataFrame([(" 12.50 ",), ("1,000",), (None,)], "amount_str string")
    lenient = cast_to_target(df, {"amount_str": ("amount", "decimal(18,2)")}, strict=False).collect()
    assert [(r.amount is None, r.amount_bad) for r in lenient] == [(False, False), (True, True), (True, False)]
    with pytest.raises(BadValue, match="amount_str.*1,000"):
        cast_to_target(df, {"amount_str": ("amount", "decimal(18,2)")}, strict=True)


def test_lookup_latest_defaults_and_mapping_keep_the_main_rows(spark):
    from tessera.functions.columns import map_fields, null_defaults
    from tessera.operators.joins import join_latest, join_lookup

    rnd = random.Random(5)
    main = [(k, f"m{k}") for k in range(1, 40)] + [(None, "null key")]
    detail = [(rnd.choice([1, 2, 3, 5, 8, 13, None]), rnd.randint(0, 9), i, rnd.choice(["ok", "bad", None]))
              for i in range(300)]
    main_df = spark.createDataFrame(main, "k bigint, name string")
    detail_df = spark.createDataFrame(detail, "k bigint, t int, id int, state string")

    # The newest 'ok' detail row per key (ties to the larger id); the filter runs before ranking.
    latest = join_latest(main_df, detail_df.where(F.col("state").isNotNull()), ["k"],
                         [F.col("t").desc(), F.col("id").desc()], where=F.col("state") == "ok")
    best = {}
    for k, t, i, st in detail:
        if k is not None and st == "ok" and (k not in best or (t, i) > best[k]):
            best[k] = (t, i)
    got = {(r.k, r.name): (r.t, r.id) for r in latest.collect()}
    assert got == {(k, n): best.get(k, (None, None)) for k, n in main}

    # A dimension filter belongs to the join: main rows without a match survive with NULLs.
    dim = spark.createDataFrame([(1, "x", "1"), (2, "y", "0"), (3, "z", "1")], "k bigint, label string, valid string")
    looked = join_lookup(main_df, dim, ["k"], dim_filter=F.col("valid") == "1")
    assert looked.count() == len(main)
    labels = {r.k: r.label for r in looked.collect()}
    assert (labels[1], labels[2], labels[3], labels[4]) == ("x", None, "z", None)

    # Opt-in defaults fill only the named columns; mapping copies, derives and sets constants.
    counted = join_lookup(main_df, detail_df.groupBy("k").agg(F.count(F.lit(1)).alias("n")), ["k"])
    filled = null_defaults(counted, {"n": 0})
    mapped = map_fields(filled, {"key": "k", "rows": F.col("n") + 1, "source": F.lit("test")})
    assert mapped.columns == ["key", "rows", "source"]
    counts = {}
    for k, *_ in detail:
        if k is not None:
            counts[k] = counts.get(k, 0) + 1
    got = {r.key: r.rows for r in mapped.collect()}
    assert got == {k: counts.get(k, 0) + 1 for k, _ in main}
    assert {r.source for r in mapped.collect()} == {"test"}


def test_hash_sample_is_repeatable_and_keeps_inner_partners(spark):
    from tessera.sources.sampling import hash_sample, sample_join_aware

    orders = spark.range(20000).select(F.col("id").alias("order_id"))
    lines = spark.range(60000).select((F.col("id") % 20000).alias("order_id"), F.col("id").alias("line_id"))
    pays = spark.range(5000).select((F.col("id") * 4).alias("order_id"))
    picked = sample_join_aware(orders, {"lines": lines}, {"pays": pays}, "order_id", hash_sample(10))
    again = sample_join_aware(orders, {"lines": lines}, {"pays": pays}, "order_id", hash_sample(10))
    got = {r.order_id for r in picked["main"].collect()}
    assert got == {r.order_id for r in again["main"].collect()}
    assert 1600 < len(got) < 2400
    # every sampled line finds its sampled order, every line of a sampled order is kept, outer sides stay whole
    sampled_lines = picked["lines"].collect()
    assert {r.order_id for r in sampled_lines} <= got
    assert len(sampled_lines) == 3 * len(got)
    assert picked["pays"].count() == 5000
    off = sample_join_aware(orders, {"lines": lines}, {"pays": pays}, "order_id", None)
    assert off["main"].count() == 20000 and off["lines"].count() == 60000


def test_timestamp_literals_keep_their_wall_clock_in_any_session_zone(spark):
    from tessera.functions.columns import ntz
    from tessera.operators.aggregates import trailing_sum

    events = spark.createDataFrame([(1, dt.datetime(2024, 12, 2, 23, 30), 5), (1, dt.datetime(2024, 12, 3, 0, 30), 7),
                                    (1, dt.datetime(2024, 12, 31, 23, 59), 11), (1, dt.datetime(2025, 1, 1), 13)],
                                   "k int, ts timestamp_ntz, q int")
    try:
        for zone in ("America/New_York", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(ntz(dt.datetime(2024, 12, 3)).alias("a"), ntz(dt.date(2024, 12, 3)).alias("b"),
                                        ntz("2024-12-03 00:00:00").alias("c"), ntz(None).alias("d")).collect()[0]
            assert (row.a, row.b, row.c, row.d) == (dt.datetime(2024, 12, 3),) * 3 + (None,)
            total = trailing_sum(events, ["k"], "ts", dt.date(2025, 1, 1), 29, {"q": "q"}).collect()[0].q
            assert total == 7 + 11
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_masks_match_their_rules_on_odd_values(spark):
    from tessera.functions.columns import mask_email, mask_id_no, mask_phone

    # made-up contact data for the test, including malformed values
    rows = [("13812345678", "Zhang.San@Example.com", "11010519491231002X"), ("+86 13912345678", "a@b@c.cn", "1234"),
            ("12", "no-at-sign", "中文身份证号码十八位数字一二三四五"), (None, None, None), ("", "", "")]
    df = spark.createDataFrame(rows, "phone string, email string, id_no string")
    got = [tuple(r) for r in df.select(mask_phone("phone"), mask_email("email"), mask_id_no("id_no")).collect()]

    def brute(phone, email, id_no):
        p = None if phone is None else phone[:3] + "****" + phone[-4:] if phone else "****"
        e = None if email is None else email[:2] + "***@" + (email.rsplit("@", 1)[1] if "@" in email else "")
        i = None if id_no is None else id_no[:4] + "*" * 10 + id_no[-4:] if id_no else "*" * 10
        return p, e, i

    assert got == [brute(*r) for r in rows]


def test_column_rules_on_edge_values(spark):
    from tessera.functions.columns import age_years, decode, derive_delete_flag, digits_to_long, safe_ratio

    flags = [("N", "N"), ("N", "Y"), ("n", "N"), (" N", "N"), (None, "N"), ("N", None), ("Y", "Y")]
    df = spark.createDataFrame(flags, "h string, l string")
    got = [r.f for r in df.select(derive_delete_flag("h", "l").alias("f")).collect()]
    assert got == ["N" if h == "N" and l == "N" else "Y" for h, l in flags]

    codes = spark.createDataFrame([("1",), ("2",), ("0",), (None,), ("M",)], "g string")
    labels = [r.x for r in codes.select(decode("g", {"1": "male", "2": "female"}, "unknown").alias("x")).collect()]
    assert labels == ["male", "female", "unknown", "unknown", "unknown"]

    texts = [("00123",), (" 42 ",), ("U12",), ("",), (None,), ("99999999999999999999",), ("1.5",), ("-3",)]
    nums = [r.n for r in spark.createDataFrame(texts, "t string").select(digits_to_long("t").alias("n")).collect()]
    assert nums == [123, 42, None, None, None, None, None, None]

    as_of = dt.date(2025, 1, 1)
    births = [(dt.date(2000, 1, 1),), (dt.date(2000, 1, 2),), (dt.date(2024, 2, 29),), (dt.date(1900, 1, 1),), (None,)]
    ages = [r.a for r in spark.createDataFrame(births, "b date").select(age_years("b", as_of).alias("a")).collect()]
    assert ages == [25, 24, 0, 125, None]

    from decimal import Decimal as D
    pairs = spark.createDataFrame([(D(1), D(3)), (D(2), D(0)), (D(5), None), (None, D(4))],
                                  "n decimal(18,2), d decimal(18,2)")
    ratios = [r.x for r in pairs.select(safe_ratio("n", "d", 4).alias("x")).collect()]
    assert [None if x is None else float(x) for x in ratios] == [0.3333, None, None, None]


def test_aggregates_and_set_operators_match_brute_force(spark):
    from collections import Counter

    from tessera.operators.aggregates import most_frequent, ordered_concat, pivot_measures, tier
    from tessera.operators.sets import changed_keys, diff_frozen_columns, union_priority

    rnd = random.Random(21)
    rows = [(rnd.choice([1, 2, 3, None]), rnd.choice(["A", "R", "r", None]), rnd.choice([1, 2, None]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k bigint, code string, v int")

    piv = {r.k: (r.a, r.r) for r in pivot_measures(df, ["k"], "code", {"a": ("A", "v"), "r": ("R", "v")}).collect()}
    want = {}
    for k, c, v in rows:
        a, r = want.get(k, (0, 0))
        want[k] = (a + ((v or 0) if c == "A" else 0), r + ((v or 0) if c == "R" else 0))
    assert piv == want

    cat = {r.k: (r.values, r.n) for r in ordered_concat(df, ["k"], "code", ",", count_name="n").collect()}
    vals = {}
    for k, c, _ in rows:
        if c is not None:
            vals.setdefault(k, set()).add(c)
    assert cat == {k: (",".join(sorted(s)), len(s)) for k, s in vals.items()}

    fav = {r.k: r.fav for r in most_frequent(df.where("code IS NOT NULL"), ["k"], "code", "fav").collect()}
    for k, s in vals.items():
        counts = Counter(c for kk, c, _ in rows if kk == k and c is not None)
        assert fav[k] == min(counts, key=lambda c: (-counts[c], c))

    graded = [r.t for r in spark.createDataFrame([(0,), (99,), (100,), (1000,), (None,)], "x int")
              .select(tier("x", [("gold", 1000), ("silver", 100)], "bronze").alias("t")).collect()]
    assert graded == ["bronze", "bronze", "silver", "gold", "bronze"]

    first = spark.createDataFrame([(1, "a"), (1, "a2"), (None, "n1")], "k bigint, s string")
    second = spark.createDataFrame([(1, "b"), (2, "b"), (2, "b2"), (None, "n2")], "k bigint, s string")
    got = sorted(map(tuple, union_priority([first, second], ["k"]).collect()), key=str)
    assert got == sorted([(1, "a"), (1, "a2"), (None, "n1"), (2, "b"), (2, "b2"), (None, "n2")], key=str)

    t0 = dt.datetime(2024, 12, 1)
    orders = spark.createDataFrame([(1, t0), (2, t0 - dt.timedelta(seconds=1)), (None, t0)], "id bigint, ts timestamp_ntz")
    # id 5 falls exactly on the window's end, which the half-open window excludes
    lines = spark.createDataFrame([(1, t0), (3, t0 + dt.timedelta(days=31)), (4, t0 + dt.timedelta(days=29)),
                                   (5, t0 + dt.timedelta(days=30))], "id bigint, ts timestamp_ntz")
    keys = changed_keys({"orders": orders, "lines": lines}, "id", "ts", t0, dt.datetime(2024, 12, 31), "drivers")
    assert {r.id: r.drivers for r in keys.collect()} == {1: 2, 4: 1}

    old = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "id bigint, c string")
    same = diff_frozen_columns(old, old.select("id", "c"), ["id", "c"], sample_key="id").collect()[0]
    assert (same.only_old, same.only_new, same.dup_new, same.samples) == (0, 0, 0, "")
    new = spark.createDataFrame([(1, "x"), (2, "Y"), (3, "z"), (3, "z")], "id bigint, c string")
    d = diff_frozen_columns(old, new, ["id", "c"], sample_key="id").collect()[0]
    assert (d.only_old, d.only_new, d.dup_new, d.samples) == (1, 1, 1, "2")


def test_row_number_per_group_with_a_group_holding_a_third_of_the_rows(spark):
    from tessera.operators.ranking import row_number_per_group

    rnd = random.Random(8)
    data = [(i, "hot" if i % 3 == 0 else rnd.choice(["a", "b", None]), rnd.randint(0, 30)) for i in range(3000)]
    df = spark.createDataFrame(data, "id bigint, g string, v int").repartition(6)
    got = {r.id: r.rn for r in row_number_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "rn",
                                                     num_partitions=5).collect()}
    want = {}
    for g in {g for _, g, _ in data}:
        members = sorted((t for t in data if t[1] == g), key=lambda t: (-t[2], t[0]))
        want.update({t[0]: i + 1 for i, t in enumerate(members)})
    assert got == want
