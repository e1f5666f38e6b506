"""Checks run after or before a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import joined_smallest


class KeyCheckFailed(RuntimeError):
    """A table's business key repeats."""


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key values occurring more than once, with their row counts; NULLs group together."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def _stack(pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """Turn several aggregate values of one row into rows of (name, value)."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs]))


def after_load_report(df: DataFrame, keys: Sequence[str], audit_cols: Sequence[str]) -> DataFrame:
    """Row count (0 is WARN), duplicate business keys (FAIL) and rows with a NULL audit column (FAIL).

    One grouping on the key carries the NULL counts, so the table is read and
    shuffled once; the partial aggregate runs before the shuffle.
    """
    any_null = F.lit(False)
    for c in audit_cols:
        any_null = any_null | F.col(c).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count_if(any_null).alias("_nulls"))
    totals = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
                         F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
                         F.coalesce(F.sum("_nulls"), F.lit(0)).alias("null_audit"))
    rows = totals.select(_stack([("row_count", F.col("row_count")),
                                 ("duplicate_keys", F.col("duplicate_keys")),
                                 ("null_audit", F.col("null_audit"))], "check", "value").alias("s"))
    rows = rows.select(F.col("s.check").alias("check"), F.col("s.value").cast("bigint").alias("value"))
    level = (F.when(F.col("check") == "row_count", F.when(F.col("value") == 0, "WARN").otherwise("PASS"))
             .otherwise(F.when(F.col("value") > 0, "FAIL").otherwise("PASS")))
    return rows.withColumn("level", level)


def null_report(df: DataFrame, sample_key: str, samples: int = 3) -> DataFrame:
    """NULL count, rate and up to ``samples`` smallest sample keys for every column, in table order.

    The counts are one aggregate over all columns.  Samples come from one pass
    that emits (column, key) for each NULL cell, then a bounded top-n per column.
    """
    cols = df.columns
    total = df.agg(F.count(F.lit(1)).alias("_total"),
                   *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    counts = total.select("_total", _stack([(c, F.col(f"_n{i}")) for i, c in enumerate(cols)],
                                           "column_name", "null_rows").alias("s"))
    counts = counts.select(F.col("s.column_name").alias("column_name"),
                           F.col("s.null_rows").cast("bigint").alias("null_rows"), "_total")
    cells = (df.select(F.col(sample_key).alias("_k"),
                       F.explode(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])).alias("column_name"))
             .where(F.col("column_name").isNotNull()))
    picks = joined_smallest(cells, ["column_name"], "_k", samples, ",", "samples")
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    out = counts.join(picks, "column_name", "left").select(
        "column_name", "null_rows",
        F.when(F.col("_total") == 0, F.lit(None)).otherwise(
            F.round(F.col("null_rows").cast("decimal(20,0)") / F.col("_total"), 4)).cast("decimal(10,4)").alias("null_rate"),
        F.coalesce(F.col("samples"), F.lit("")).alias("samples"),
        order[F.col("column_name")].alias("_ord"))
    return out.orderBy("_ord").drop("_ord")


@dataclass(frozen=True)
class DomainRule:
    """Allowed values of one column: a set, an inclusive range or a full-match pattern."""

    name: str
    column: str
    allowed: Sequence | None = None
    low: object = None
    high: object = None
    pattern: str | None = None

    def violation(self) -> Column:
        c = F.col(self.column)
        if self.allowed is not None:
            return ~c.isin(list(self.allowed))
        if self.pattern is not None:
            return ~c.rlike(self.pattern)
        bad = F.lit(False)
        if self.low is not None:
            bad = bad | (c < F.lit(self.low))
        if self.high is not None:
            bad = bad | (c > F.lit(self.high))
        return bad


def domain_report(tables: Mapping[str, tuple[DataFrame, Sequence[DomainRule]]]) -> DataFrame:
    """checked (non-NULL values) and violations per rule; each table is read once for all its rules."""
    parts = []
    for _, (df, rules) in tables.items():
        aggs = []
        for i, r in enumerate(rules):
            aggs += [F.count(F.col(r.column)).alias(f"_c{i}"),
                     F.count_if(F.col(r.column).isNotNull() & r.violation()).alias(f"_v{i}")]
        agg = df.agg(*aggs)
        rows = agg.select(F.explode(F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.col(f"_c{i}").cast("bigint").alias("checked"),
                     F.col(f"_v{i}").cast("bigint").alias("violations")) for i, r in enumerate(rules)])).alias("s"))
        parts.append(rows.select("s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_violations(df: DataFrame, violation: Column) -> DataFrame:
    """Rows breaking a rule between columns; a NULL comparison is not a violation."""
    return df.where(F.coalesce(violation, F.lit(False)))


def count_reconcile(source: DataFrame, target: DataFrame, by: str) -> DataFrame:
    """Row counts per ``by`` on both sides, joined null-safely, with target/source as a ratio."""
    s = source.groupBy(F.col(by).alias("_sk")).agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.groupBy(F.col(by).alias("_tk")).agg(F.count(F.lit(1)).alias("target_rows"))
    j = s.join(t, F.col("_sk").eqNullSafe(F.col("_tk")), "full_outer").select(
        F.coalesce(F.col("_sk"), F.col("_tk")).alias(by),
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint").alias("target_rows"))
    return j.withColumn("ratio", F.when(F.col("source_rows") == 0, F.lit(None)).otherwise(
        F.round(F.col("target_rows").cast("decimal(20,0)") / F.col("source_rows"), 4)).cast("decimal(10,4)"))


def content_reconcile(expected: DataFrame, actual: DataFrame, keys: Sequence[str],
                      compare: Sequence[str]) -> DataFrame:
    """Missing, extra and differing rows by key; differing columns are named in ``compare`` order.

    Two NULLs compare equal.  One full outer join on the key finds all three.
    """
    e = expected.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in compare]).withColumn("_e", F.lit(True))
    a = actual.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in compare]).withColumn("_a", F.lit(True))
    j = e.join(a, list(keys), "full_outer")
    diff_names = F.array_compact(F.array(*[
        F.when(~F.col(f"_e_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in compare]))
    status = (F.when(F.col("_a").isNull(), "missing").when(F.col("_e").isNull(), "extra")
              .when(F.size(diff_names) > 0, "differs"))
    out = j.select(*keys, status.alias("status"),
                   F.when(F.col("_a").isNotNull() & F.col("_e").isNotNull(), F.array_join(diff_names, ","))
                   .otherwise(F.lit("")).alias("columns"))
    return out.where(F.col("status").isNotNull())


def validity_chain_issues(df: DataFrame, key: str, version_key: str, start: str, end: str,
                          current: str) -> DataFrame:
    """Gaps, overlaps, inverted intervals and several current rows in a versioned table.

    Each version is compared with the latest end date of all earlier versions
    of its key (a running max over the preceding rows), so a long version that
    covers later ones is still caught.  Windows are per key, so they scale with
    the number of keys.
    """
    w = Window.partitionBy(key).orderBy(start, version_key).rowsBetween(Window.unboundedPreceding, -1)
    v = df.withColumn("_prev_end", F.max(end).over(w))
    inverted = v.where(F.col(end) < F.col(start)).select(key, F.lit("inverted").alias("issue"), version_key)
    gap = v.where(F.col(start) > F.date_add(F.col("_prev_end"), 1)).select(key, F.lit("gap").alias("issue"), version_key)
    overlap = v.where(F.col(start) <= F.col("_prev_end")).select(key, F.lit("overlap").alias("issue"), version_key)
    multi = (df.groupBy(key).agg(F.count_if(F.col(current) == 1).alias("_a")).where(F.col("_a") > 1)
             .select(key, F.lit("multi_active").alias("issue"), F.lit(None).cast("bigint").alias(version_key)))
    return inverted.unionByName(gap).unionByName(overlap).unionByName(multi)


def join_fanout(left: DataFrame, right: DataFrame, key: str, name: str) -> DataFrame:
    """How much an inner join on ``key`` would multiply rows, without running it.

    Both sides are reduced to per-key counts first; the join of the counts is
    at most one row per key, whatever the skew.
    """
    lc = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    m = lc.join(rc, key)
    stats = m.agg(F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).cast("bigint").alias("joined_rows"),
                  F.count_if(F.col("_r") > 1).cast("bigint").alias("fanned_keys"),
                  F.coalesce(F.max("_r"), F.lit(0)).cast("bigint").alias("max_multiplier"),
                  F.max_by(F.col(key), F.struct(F.col("_r"), -F.col(key))).cast("bigint").alias("top_key"))
    total = left.agg(F.count(F.lit(1)).cast("bigint").alias("left_rows"))
    return (total.withColumn("_one", F.lit(1)).join(stats.withColumn("_one", F.lit(1)), "_one")
            .select(F.lit(name).alias("right_table"), "left_rows", "joined_rows", "fanned_keys",
                    "max_multiplier", "top_key"))


@dataclass(frozen=True)
class Rule:
    """A quality rule: violating rows of ``table`` are those where ``condition`` holds.

    Rules that need more than one row at a time give ``count`` instead, a
    one-row DataFrame with a ``violations`` column.
    """

    name: str
    table: str
    threshold: int
    level: str
    condition: Column | None = None
    count: DataFrame | None = None


def rule_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate rules into one report: rule, violations, threshold, level (or PASS).

    Row-level rules over the same table are fused into a single aggregate, so
    each table is scanned once however many rules it has.
    """
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.condition is not None:
            by_table.setdefault(r.table, []).append(r)
        else:
            parts.append(r.count.select(F.lit(r.name).alias("rule"), F.col("violations").cast("bigint")))
    for t, rs in by_table.items():
        agg = tables[t].agg(*[F.count_if(F.coalesce(r.condition, F.lit(False))).alias(f"_r{i}")
                              for i, r in enumerate(rs)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.col(f"_r{i}").cast("bigint").alias("violations"))
            for i, r in enumerate(rs)])).alias("s")).select("s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    meta = {r.name: (r.threshold, r.level) for r in rules}
    thr = F.create_map(*[x for n, (t, _) in meta.items() for x in (F.lit(n), F.lit(t).cast("bigint"))])
    lvl = F.create_map(*[x for n, (_, lv) in meta.items() for x in (F.lit(n), F.lit(lv))])
    return out.select("rule", "violations", thr[F.col("rule")].alias("threshold"),
                      F.when(F.col("violations") > thr[F.col("rule")], lvl[F.col("rule")])
                      .otherwise(F.lit("PASS")).alias("level"))
