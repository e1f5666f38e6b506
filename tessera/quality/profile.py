"""Profiles that guide a table design: key uniqueness, overlaps, match rates, dirty values and skew.

Every profile is exact over the whole table and runs as a handful of
aggregates; per-column work is fused so each table is read once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import joined_smallest

# Whole-value number pattern and the leading date pattern used to spot dirty text.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}[-/]?[0-9]{2}[-/]?[0-9]{2}"
# Size bands by row count.
SIZE_BANDS = [(100000, "small"), (10000000, "medium")]


def ratio(num, den, scale: int = 4) -> Column:
    n, d = (F.col(x) if isinstance(x, str) else x for x in (num, den))
    return F.when(d == 0, F.lit(None)).otherwise(
        F.round(n.cast("decimal(20,0)") / d, scale)).cast(f"decimal(10,{scale})")


def key_uniqueness(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows, distinct key values (NULL is a value), duplicates and a verdict."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("distinct_keys")).select(
        F.lit(name).alias("candidate"), "total_rows", "distinct_keys",
        (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_rows"),
        F.when(F.col("total_rows") == F.col("distinct_keys"), "unique").otherwise("not_unique").alias("verdict"))


def key_overlap(left: DataFrame, left_col: str, right: DataFrame, right_col: str, name: str) -> DataFrame:
    """Overlap of distinct trimmed text keys, with rates and a PASS / WARN / FAIL verdict.

    One tagged union grouped by value replaces an intersect and two distincts.
    """
    l = left.select(F.trim(F.col(left_col).cast("string")).alias("_v")).withColumns({"_l": F.lit(1), "_r": F.lit(0)})
    r = right.select(F.trim(F.col(right_col).cast("string")).alias("_v")).withColumns({"_l": F.lit(0), "_r": F.lit(1)})
    per = l.unionByName(r).where(F.col("_v").isNotNull()).groupBy("_v").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    s = per.agg(F.count_if(F.col("_l") == 1).cast("bigint").alias("left_distinct"),
                F.count_if(F.col("_r") == 1).cast("bigint").alias("right_distinct"),
                F.count_if((F.col("_l") == 1) & (F.col("_r") == 1)).cast("bigint").alias("common"))
    s = s.select(F.lit(name).alias("pair"), "left_distinct", "right_distinct", "common",
                 ratio("common", "left_distinct").alias("left_rate"),
                 ratio("common", "right_distinct").alias("right_rate"))
    return s.withColumn("verdict", F.when(F.col("common") == 0, "FAIL")
                        .when(F.col("left_rate") < 0.1, "WARN").otherwise("PASS"))


def _total(where: Column) -> Column:
    """Rows behind the counted keys that satisfy a condition; 0 without any."""
    return F.coalesce(F.sum(F.when(where, F.col("_rows"))), F.lit(0)).cast("bigint")


def match_rate(fact: DataFrame, dims: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Share of fact rows that find each dimension (fact key, dimension key); NULL keys never match.

    Each dimension is reduced to its distinct keys, so a fact row counts at most
    once however often its key repeats there.  The facts are counted per key
    before the join, so a frequent key joins as one row.
    """
    parts = []
    for name, (dim, fk, dk) in dims.items():
        keys = dim.select(F.col(dk).alias(fk)).where(F.col(fk).isNotNull()).distinct().withColumn("_hit", F.lit(1))
        j = fact.groupBy(fk).agg(F.count(F.lit(1)).alias("_rows")).join(keys, fk, "left")
        parts.append(j.agg(_total(F.lit(True)).alias("fact_rows"),
                           _total(F.col("_hit").isNotNull()).alias("matched_rows"))
                     .select(F.lit(name).alias("dimension"), "fact_rows", "matched_rows",
                             ratio("matched_rows", "fact_rows").alias("match_rate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, size band, NULL count and rate, and exact distinct non-NULL values of every column, in table order."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_t"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
                 *[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
    rows = agg.select("_t", F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_rows"),
                 F.col(f"_d{i}").cast("bigint").alias("distinct_values")) for i, c in enumerate(cols)])).alias("_i", "s"))
    band = None
    for limit, label in SIZE_BANDS:
        cond = F.col("_t") < limit
        band = F.when(cond, label) if band is None else band.when(cond, label)
    band = band.otherwise("large")
    return rows.orderBy("_i").select(
        "s.column_name", F.col("_t").cast("bigint").alias("total_rows"), band.alias("size_band"), "s.null_rows",
        ratio("s.null_rows", "_t").alias("null_rate"), "s.distinct_values")


def dirty_values(df: DataFrame, families: Mapping[str, str], samples: int = 3) -> DataFrame:
    """Non-NULL text values missing the number or date pattern of their target family, with samples.

    Values are tested as stored.  Clean columns are left out.
    """
    pattern = {"number": NUMBER_TEXT, "date": DATE_TEXT}
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 (~F.col(c).cast("string").rlike(pattern[f])).alias("dirty"))
        for c, f in families.items()])).alias("s")).select("s.*").where(F.col("value").isNotNull() & F.col("dirty"))
    counts = cells.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("dirty_count"))
    picks = joined_smallest(cells.select("column_name", "value"), ["column_name"], "value", samples, " | ", "samples")
    return counts.join(picks, "column_name", "left")


def type_fit(checks: Mapping[str, tuple[DataFrame, Sequence[tuple[str, str, Column]]]]) -> DataFrame:
    """Rows that would really hit a conversion risk: per table, (column label, risk, condition) triples.

    Conditions are counted over non-NULL values of the column, all risks of a
    table in one aggregate.
    """
    parts = []
    for _, (df, rules) in checks.items():
        agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(label).alias("column"), F.lit(risk).alias("risk"), F.col(f"_r{i}").cast("bigint").alias("rows"))
            for i, (label, risk, _) in enumerate(rules)])).alias("s")).select("s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_key_cast(left: DataFrame, left_col: str, right: DataFrame, right_col: str, samples: int = 5) -> DataFrame:
    """For a text key joined to an integer key: castable and matching shares, and bad samples."""
    v = F.col(left_col)
    cast = F.when(v.rlike(r"^[+-]?[0-9]+\z"), v.try_cast("bigint"))
    rows = left.select(left_col).where(v.isNotNull()).withColumn("_k", cast)
    ids = right.select(F.col(right_col).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(1))
    j = rows.groupBy("_k").agg(F.count(F.lit(1)).alias("_rows")).join(ids, "_k", "left")
    stats = j.agg(_total(F.lit(True)).alias("total"),
                  _total(F.col("_k").isNotNull()).alias("castable"),
                  _total(F.col("_hit").isNotNull()).alias("matched"))
    bad = joined_smallest(rows.where(F.col("_k").isNull()).select(left_col), [], left_col, samples, " | ", "bad_samples")
    return (stats.withColumn("_one", F.lit(1)).join(bad.withColumn("_one", F.lit(1)), "_one", "left")
            .select("total", "castable", "matched", ratio("castable", "total").alias("castable_rate"),
                    ratio("matched", "total").alias("match_rate"),
                    F.coalesce("bad_samples", F.lit("")).alias("bad_samples")))


def skew(df: DataFrame, candidates: Sequence[str], share_limit: float = 0.05, min_distinct: int = 64) -> DataFrame:
    """Judge distribution keys by cardinality and the share of the heaviest value.

    All candidates are counted in one aggregate over (candidate, value); the
    partial aggregate before the shuffle absorbs hot values.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("candidate"), F.col(c).cast("string").alias("value")) for c in candidates])).alias("s"))
    counts = cells.select("s.*").groupBy("candidate", "value").agg(F.count(F.lit(1)).alias("_n"))
    per = counts.groupBy("candidate").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.sum("_n").alias("_total"),
        F.min_by(F.struct(F.col("_n"), F.col("value")), F.struct(-F.col("_n"), F.col("value"))).alias("_top"))
    share = F.round(F.col("_top._n").cast("decimal(20,0)") / F.col("_total"), 4).cast("decimal(10,4)")
    return per.select("candidate", "distinct_values", share.alias("heaviest_share"),
                      F.col("_top.value").alias("heaviest_value")).withColumn(
        "verdict", F.when((F.col("heaviest_share") > share_limit) | (F.col("distinct_values") < min_distinct), "skewed")
        .otherwise("ok"))


def row_survival(steps: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts after each step of a rule and how many rows each step dropped (negative when a join multiplies)."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(i + 1).cast("int").alias("step"), F.lit(name).alias("name"), "rows") for i, (name, df) in enumerate(steps)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    from pyspark.sql import Window
    prev = F.lag("rows").over(Window.orderBy("step"))
    return out.select("step", "name", "rows", (F.coalesce(prev, F.col("rows")) - F.col("rows")).cast("bigint").alias("dropped"))
