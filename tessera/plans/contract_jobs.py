"""Jobs over contract metrics and invoices: latest submissions, list filters and year comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_live, ntz
from tessera.operators.joins import join_in_list
from tessera.plans.common import Sources

METRIC_COLUMNS = ["metric_id", "contract_no", "contract_id", "contrcat_key", "pu_id", "currency_code",
                  "rpt_code", "rpt_value_usd", "rpt_value_rmb", "period_id", "del_flag", "update_time"]
SUBMISSION_KEY = ["contrcat_key", "pu_id", "rpt_code", "period_id"]


def latest_submissions(metrics: DataFrame) -> DataFrame:
    """Per submission key, the live row with the latest update_time (ties to the larger metric_id).

    A max_by aggregate, so the partial aggregate collapses repeats of a hot
    contract before the shuffle; NULL key parts group together.
    """
    live = metrics.where(is_live())
    other = [c for c in METRIC_COLUMNS if c not in SUBMISSION_KEY]
    picked = live.groupBy(*SUBMISSION_KEY).agg(
        F.max_by(F.struct(*other), F.struct("update_time", "metric_id")).alias("_r"),
        F.count(F.lit(1)).alias("submissions"))
    return picked.select(*[F.col(f"_r.{c}").alias(c) if c in other else F.col(c) for c in METRIC_COLUMNS],
                         F.col("submissions").cast("bigint"))


def contract_metrics_latest(spark: SparkSession, base: str) -> DataFrame:
    """The newest live submission per contract, PU, report code and month, with the submission count."""
    return latest_submissions(Sources(spark, base).contract_metrics)


def metrics_for_contracts(metrics: DataFrame, contract_list: DataFrame, value_col: str = "value") -> DataFrame:
    """Metric rows whose contract number is on a list supplied as data; each row once."""
    return join_in_list(metrics, "contract_no", contract_list, value_col).select(
        "metric_id", "contract_no", "rpt_code", "rpt_value_usd")


def yearly_invoice_totals(invoice_metrics: DataFrame, years: list[int]) -> DataFrame:
    """Per contract, live invoiced totals of each given year, in columns ``amt_<year>``.

    One scan and one aggregation for all years: a year's total is a conditional
    sum, NULL for a contract with no live rows in that year (a NULL amount
    counts as 0).  The scan reads only the span of the years, which Parquet
    prunes by row-group statistics.
    """
    ts = F.col("update_time")
    lo = ntz(f"{min(years)}-01-01 00:00:00")
    hi = ntz(f"{max(years) + 1}-01-01 00:00:00")
    rows = invoice_metrics.where(is_live() & (ts >= lo) & (ts < hi)).select(
        "contract_id", F.year(ts).alias("_year"), F.coalesce("inv_inst_amt_usd", F.lit(0)).alias("_amt"))
    return rows.groupBy("contract_id").agg(*[
        F.sum(F.when(F.col("_year") == y, F.col("_amt"))).cast("decimal(38,10)").alias(f"amt_{y}")
        for y in years])


def outer_join_compare(spark: SparkSession, base: str, first: int = 2023, second: int = 2024,
                       top: int = 3) -> DataFrame:
    """Per-contract invoiced totals of two years, compared with full, right and cross joins.

    The full outer join of the two yearly totals on contract_id is the single
    two-year aggregate itself (each side is absent exactly where its total is
    NULL), and the right join is its rows with a second-year total, so the
    table is scanned and shuffled once.  The cross join pairs only the ``top``
    largest contracts of each year, so it never exceeds top x top rows.
    """
    fa, fb = f"amt_{first}", f"amt_{second}"
    totals = yearly_invoice_totals(Sources(spark, base).invoice_metrics, [first, second])
    no_pair = F.lit(None).cast("bigint").alias("contract_id_2")
    full = totals.where(F.col(fa).isNotNull() | F.col(fb).isNotNull()).select(
        F.lit("full").alias("join_type"), "contract_id", no_pair, fa, fb)
    right = totals.where(F.col(fb).isNotNull()).select(
        F.lit("right").alias("join_type"), "contract_id", no_pair, fa, fb)
    # Each top-k also orders by the other year's total after the unique
    # contract_id.  That never changes the order, but it keeps both totals in
    # every branch, so all four read the same aggregate and its one shuffle.
    top_a = (totals.where(F.col(fa).isNotNull())
             .orderBy(F.col(fa).desc(), F.col("contract_id").asc(), F.col(fb).asc()).limit(top)
             .select("contract_id", fa))
    top_b = (totals.where(F.col(fb).isNotNull())
             .orderBy(F.col(fb).desc(), F.col("contract_id").asc(), F.col(fa).asc()).limit(top)
             .select(F.col("contract_id").alias("contract_id_2"), fb))
    cross = top_a.crossJoin(top_b).select(F.lit("cross").alias("join_type"), "contract_id", "contract_id_2", fa, fb)
    return full.unionByName(right).unionByName(cross).select(
        "join_type", "contract_id", "contract_id_2", F.col(fa).alias("amt_2023"), F.col(fb).alias("amt_2024"))
