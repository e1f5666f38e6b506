"""Supply-chain stock table against a brute-force answer on snapshots built in the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from tessera.plans.supply_marts import stock_with_sales


def _brute(snapshots, sales):
    best = {}
    for p, w, t, s, l in snapshots:
        key = (p, w)
        rank = (t is not None, t or dt.datetime.min, s is not None, s or 0, l is not None, l or 0)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (t, s, l))
    out = set()
    for (p, w), (_, (t, s, l)) in best.items():
        sold = sales.get(p, Decimal(0)) if p is not None else Decimal(0)
        avail = None if s is None or l is None else s - l
        days = None
        if sold != 0 and avail is not None:
            days = (avail / sold).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out.add((p, w, t, s, l, avail, sold, days))
    return out


def _norm(row):
    return tuple(v.normalize() if isinstance(v, Decimal) else v for v in row)


def test_latest_stock_and_stock_days_match_brute_force(spark):
    rnd = random.Random(11)
    day = dt.datetime(2024, 12, 1)
    snapshots = []
    for p in [1, 2, 3, 4, None]:
        for w in [10, 20]:
            for _ in range(rnd.randint(1, 6)):
                t = day + dt.timedelta(days=rnd.randint(0, 3))
                snapshots.append((p, w, t, Decimal(rnd.randint(0, 50)), Decimal(rnd.randint(0, 5))))
    # odd rows: an exact repeat, a tie on time with more stock, a NULL locked
    # quantity on the newest snapshot, and a snapshot without a time
    snapshots += [snapshots[0], (1, 10, day + dt.timedelta(days=9), Decimal(7), Decimal(2)),
                  (1, 10, day + dt.timedelta(days=9), Decimal(8), Decimal(1)),
                  (2, 20, day + dt.timedelta(days=9), Decimal(5), None),
                  (3, 30, None, Decimal(4), Decimal(0))]
    # product 3 sold nothing (a zero total), product 4 has no sales row at all
    sales = {1: Decimal("3.0000"), 2: Decimal("7.0000"), 3: Decimal(0)}
    inv = spark.createDataFrame(snapshots, "product_id bigint, warehouse_id bigint, snapshot_time timestamp_ntz, "
                                           "stock_qty decimal(18,4), locked_qty decimal(18,4)")
    sales_df = spark.createDataFrame(list(sales.items()), "product_id bigint, sales_qty_30d decimal(28,4)")
    got = {_norm(r) for r in stock_with_sales(inv, sales_df).collect()}
    assert got == {_norm(r) for r in _brute(snapshots, sales)}


def test_stock_days_are_null_without_sales(spark):
    inv = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), Decimal(10), Decimal(4))],
                                "product_id bigint, warehouse_id bigint, snapshot_time timestamp_ntz, "
                                "stock_qty decimal(18,4), locked_qty decimal(18,4)")
    none = spark.createDataFrame([], "product_id bigint, sales_qty_30d decimal(28,4)")
    row = stock_with_sales(inv, none).collect()[0]
    assert (row.available_qty, row.sales_qty_30d, row.stock_days) == (Decimal("6.0000"), Decimal("0.0000"), None)
