"""Approximate dashboards stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb

from tessera.plans import action_jobs


def test_daily_active_members_within_error(spark, sf001):
    got = {(r.action_date, r.action_type): (r.approx_members, r.actions)
           for r in action_jobs.approx_daily_active_members(spark, sf001).collect()}
    exact = duckdb.sql(f"""
        SELECT CAST(action_time AS DATE) d, LOWER(TRIM(action_type)) t, COUNT(DISTINCT user_id) m, COUNT(*) n
        FROM read_parquet('{sf001}/user_actions.parquet') GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for d, t, m, n in exact:
        approx, actions = got[(d, t)]
        assert actions == n
        assert abs(approx - m) <= (2 if m < 40 else 0.05 * m), (d, t, approx, m)


def test_order_amount_quantiles_within_rank_error(spark, sf001):
    got = {r.shop_id: r for r in action_jobs.approx_order_amount_quantiles(spark, sf001).collect()}
    amounts = duckdb.sql(f"""
        SELECT shop_id, LIST(order_amount ORDER BY order_amount) FROM read_parquet('{sf001}/trade_orders.parquet')
        WHERE del_flag = 'N' AND order_amount IS NOT NULL GROUP BY shop_id""").fetchall()
    assert len(amounts) == len(got)
    for shop, values in amounts:
        row = got[shop]
        n = len(values)
        assert row.orders == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (shop, q, v)
            assert min(abs(r - target) for r in ranks) <= tol, (shop, q, v, target)


def test_quantiles_on_odd_rows(spark, odd):
    df = action_jobs.approx_order_amount_quantiles(spark, odd)
    assert df.where("p50 > p95").count() == 0
