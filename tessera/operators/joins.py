"""Joins that never multiply rows past the declared grain.

Each helper either joins on a key that is unique on the right side (after a
filter, an aggregation or a top-1 selection) or is a semi/anti join, so the
main table's row count is preserved.  Join strategy is left to Catalyst and
AQE: small sides are broadcast when their measured size is under
spark.sql.autoBroadcastJoinThreshold, otherwise both sides shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import latest_per_key


def join_lookup(main: DataFrame, dim: DataFrame, on: Sequence[str] | Column,
                dim_filter: Column | None = None, how: str = "left") -> DataFrame:
    """Left lookup; the dimension's filter belongs to the join so main rows survive."""
    if dim_filter is not None:
        dim = dim.where(dim_filter)
    return main.join(dim, on, how)


def join_preaggregated(main: DataFrame, detail: DataFrame, keys: Sequence[str],
                       aggs: Mapping[str, Column], where: Column | None = None,
                       defaults: Mapping[str, object] | None = None,
                       main_keys: Sequence[str] | None = None) -> DataFrame:
    """Filter the detail, aggregate it to exactly the join keys, left join, default measures.

    Aggregating first makes the right side unique on the key (no fan-out) and
    lets the partial aggregate run before the shuffle, which also flattens hot keys.
    """
    if where is not None:
        detail = detail.where(where)
    agg = detail.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    if main_keys is not None and list(main_keys) != list(keys):
        agg = agg.select(*[F.col(k).alias(m) for k, m in zip(keys, main_keys)],
                         *[F.col(n) for n in aggs])
        keys = main_keys
    out = main.join(agg, list(keys), "left")
    if defaults:
        out = out.withColumns({n: F.coalesce(F.col(n), F.lit(v).cast(agg.schema[n].dataType))
                               for n, v in defaults.items()})
    return out


def join_latest(main: DataFrame, detail: DataFrame, keys: Sequence[str],
                order_by: Sequence[Column], where: Column | None = None) -> DataFrame:
    """Attach the newest valid detail row per key; the filter runs before ranking."""
    if where is not None:
        detail = detail.where(where)
    return main.join(latest_per_key(detail, keys, order_by), list(keys), "left")


def current_version(dim: DataFrame, keys: Sequence[str], as_of, end_col: str = "scd_active_end_date",
                    active_col: str = "scd_active_ind", tiebreak: str | None = None) -> DataFrame:
    """Live, active versions still open on ``as_of``; the latest end date wins per key."""
    live = dim.where(F.col("del_flag").eqNullSafe("N") & (F.col(active_col) == 1) & (F.col(end_col) >= F.lit(as_of)))
    order = [F.col(end_col).desc()] + ([F.col(tiebreak).desc()] if tiebreak else [])
    return latest_per_key(live, keys, order)


def join_exclude(df: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """NOT EXISTS on a compound key; rows with NULL keys never match, so they stay."""
    return df.join(excluded.select(*keys), list(keys), "left_anti")


def join_in_list(df: DataFrame, column: str, values: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep rows whose column equals a listed value.  A semi join, so repeated
    list values never repeat rows; long lists are shuffled or broadcast by size."""
    return df.join(values.select(F.col(value_col).alias(column)), column, "left_semi")


def join_cast_key(left: DataFrame, right: DataFrame, left_key: Column, right_key: str,
                  key_name: str = "cast_key", how: str = "left") -> DataFrame:
    """Equi-join through a declared cast of the left key; values that do not cast join nothing."""
    return left.withColumn(key_name, left_key).join(
        right.withColumnRenamed(right_key, key_name), key_name, how)
