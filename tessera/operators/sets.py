"""Set operations over tables with different columns or priorities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import ntz


def union_sources(sources: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack sources with different columns; gaps are NULL and each row records its source."""
    out = None
    for name, df in sources.items():
        df = df.withColumn(tag, F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def union_priority(sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Later sources add only keys that no earlier source has; repeats inside a source stay.

    Each later source is anti-joined with the distinct keys of all earlier ones;
    NULL keys never match, so rows with NULL keys always pass.
    """
    out = sources[0]
    seen = sources[0].select(*keys)
    for df in sources[1:]:
        fresh = df.join(seen.distinct(), list(keys), "left_anti")
        out = out.unionByName(fresh)
        seen = seen.unionByName(df.select(*keys))
    return out


def changed_keys(drivers: Mapping[str, DataFrame], key: str, ts: str, start, end,
                 count_name: str | None = None) -> DataFrame:
    """Distinct non-NULL keys touched in [start, end) by any driver.

    Each driver is reduced to its distinct keys before the union, so the final
    aggregate sees at most one row per key and driver.
    """
    parts = []
    for name, df in drivers.items():
        parts.append(df.where((F.col(ts) >= ntz(start)) & (F.col(ts) < ntz(end)) & F.col(key).isNotNull())
                     .select(key).distinct().withColumn("_driver", F.lit(name)))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    if count_name is None:
        return u.select(key).distinct()
    return u.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias(count_name))


def diff_frozen_columns(old: DataFrame, new: DataFrame, frozen: Sequence[str],
                        sample_key: str | None = None, samples: int = 5) -> DataFrame:
    """Two-way difference on columns a change must not alter.

    only_old and only_new count distinct frozen tuples found on one side only;
    dup_new counts rows the change added as repeats.  One aggregate over a
    tagged union finds all three in a single shuffle.
    """
    o = old.select(*frozen).withColumns({"_o": F.lit(1), "_n": F.lit(0)})
    n = new.select(*frozen).withColumns({"_o": F.lit(0), "_n": F.lit(1)})
    per = o.unionByName(n).groupBy(*frozen).agg(F.sum("_o").alias("_o"), F.sum("_n").alias("_n"))
    aggs = [F.count_if(F.col("_n") == 0).alias("only_old"),
            F.count_if(F.col("_o") == 0).alias("only_new"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).alias("dup_new")]
    counts = per.agg(*aggs)
    if not sample_key:
        return counts
    from tessera.operators.aggregates import joined_smallest
    firsts = joined_smallest(per.where(F.col("_n") == 0), [], sample_key, samples, ",", "samples")
    return (counts.withColumn("_one", F.lit(1))
            .join(firsts.withColumn("_one", F.lit(1)), "_one", "left")
            .withColumn("samples", F.coalesce(F.col("samples"), F.lit("")))
            .drop("_one"))
