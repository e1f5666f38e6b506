"""Aggregations to a declared grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tessera.functions.columns import ntz


def pivot_sum(code_col: str, code: str, measure: str, dtype: str | None = None) -> Column:
    """Sum of ``measure`` over rows whose code equals ``code`` exactly; NULL measures and absent codes give 0."""
    m = F.coalesce(F.col(measure), F.lit(0))
    out = F.sum(F.when(F.col(code_col) == F.lit(code), m).otherwise(F.lit(0)))
    return out.cast(dtype) if dtype else out


def pivot_measures(df: DataFrame, keys: Sequence[str], code_col: str,
                   columns: Mapping[str, tuple[str, str]], dtype: str | None = None) -> DataFrame:
    """Rows to columns for declared codes and several measures, in one aggregate.

    ``columns`` maps each output column to (code, measure).
    """
    return df.groupBy(*keys).agg(*[pivot_sum(code_col, c, m, dtype).alias(n)
                                   for n, (c, m) in columns.items()])


def ordered_concat(df: DataFrame, keys: Sequence[str], value: str, sep: str = ",",
                   distinct: bool = True, count_name: str | None = None,
                   out_name: str = "values") -> DataFrame:
    """Distinct values per key, sorted in binary order and joined by ``sep``.

    Values are first deduplicated per key by the shuffle-side aggregate, so a
    hot key contributes one row per distinct value, not per input row.
    """
    base = df.select(*keys, value).where(F.col(value).isNotNull())
    if distinct:
        base = base.distinct()
    arr = F.array_sort(F.collect_list(value))
    aggs = [F.array_join(arr, sep).alias(out_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return base.groupBy(*keys).agg(*aggs)


def tier(amount, bounds: Sequence[tuple[str, object]], otherwise: str) -> Column:
    """Grade by thresholds given from the highest down; a boundary value takes the higher tier."""
    expr = None
    for name, lo in bounds:
        cond = F.col(amount) >= F.lit(lo)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(otherwise))


def most_frequent(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Most frequent value per key, ties to the smaller value: count, then a top-1 aggregate."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(F.min_by(value, F.struct(-F.col("_n"), F.col(value))).alias(out))


def trailing_sum(df: DataFrame, keys: Sequence[str], ts: str, as_of, days: int,
                 measures: Mapping[str, str]) -> DataFrame:
    """Totals over [as_of - days, as_of), NULL measures as 0."""
    start = F.date_sub(F.lit(as_of), days)
    win = df.where((F.col(ts) >= start.cast("timestamp_ntz")) & (F.col(ts) < ntz(as_of)))
    return win.groupBy(*keys).agg(*[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(n) for n, m in measures.items()])


def smallest_per_group(df: DataFrame, groups: Sequence[str], value: str, n: int,
                       pos_name: str = "position", order=None) -> DataFrame:
    """The n smallest values per group with their 1-based position.

    Written as row_number() <= n so Spark inserts a partial group limit before
    the shuffle: no task ever receives more than n rows per group from each
    input partition, however large a group is.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*groups).orderBy(order if order is not None else F.col(value).asc())
    return df.withColumn(pos_name, F.row_number().over(w)).where(F.col(pos_name) <= n)


def joined_smallest(df: DataFrame, groups: Sequence[str], value: str, n: int, sep: str,
                    out: str, distinct: bool = True) -> DataFrame:
    """Per group, the n smallest (distinct) values as text joined by ``sep`` in ascending order."""
    base = df.select(*groups, value)
    if distinct:
        base = base.distinct()
    top = smallest_per_group(base, groups, value, n, pos_name="_p")
    arr = F.array_sort(F.collect_list(F.struct(F.col("_p"), F.col(value).cast("string").alias("v"))))
    agg = top.groupBy(*groups).agg(F.array_join(F.transform(arr, lambda s: s["v"]), sep).alias(out)) if groups \
        else top.agg(F.array_join(F.transform(arr, lambda s: s["v"]), sep).alias(out))
    return agg
