"""Contract-by-PU analysis table: the flagship wide table of the finance mart.

One row per live contract metric grain (contract, PU, currency) with the
ordered and confirmed report amounts pivoted into columns, the contract's
project, invoiced totals net of settled invoices, the PU's current version key
and the audit columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import audit_columns, is_live
from tessera.loads import load_overwrite, publish_view
from tessera.operators.aggregates import pivot_measures
from tessera.operators.joins import current_version, join_exclude, join_preaggregated
from tessera.plans.common import Sources
from tessera.quality.checks import KeyCheckFailed, duplicate_keys
from tessera.runtime import RunParams, workspace_path

GRAIN = ["contract_no", "contract_id", "contrcat_key", "pu_id", "currency_code"]
MONEY = "decimal(38,10)"
# Report codes pivoted into amount columns: ordered and confirmed revenue.
ORDERED_CODE = "fbt_0001"
CONFIRMED_CODE = "fbt_0002"
# Invoice flags that count towards invoiced totals.
INVOICE_FLAGS = ["inv_in", "inv_out"]
# Settled invoices excluded from the totals: company, and the three settlement flags.
EXCLUDED_COMPANIES = ["1001", "1002"]
EXCLUDED_FLAGS = {"inv_p_flag": 2, "app_flag": 0, "p_flag": 1}

COLUMNS = GRAIN[:4] + ["tc_code", "equip_org_amt_usd", "equip_org_amt_rmb", "equip_cfm_amt_usd",
                       "equip_cfm_amt_rmb", "proj_key", "inv_tol_amt_usd", "inv_tol_amt_rmb", "pu_key",
                       "del_flag", "crt_cycle_id", "last_upd_cycle_id", "dw_last_update_date"]


def build_contract_pu_analysis(src: Sources, run: RunParams) -> DataFrame:
    metrics = src.contract_metrics.where(is_live())
    pivot = pivot_measures(metrics, GRAIN, "rpt_code", {
        "equip_org_amt_usd": (ORDERED_CODE, "rpt_value_usd"),
        "equip_org_amt_rmb": (ORDERED_CODE, "rpt_value_rmb"),
        "equip_cfm_amt_usd": (CONFIRMED_CODE, "rpt_value_usd"),
        "equip_cfm_amt_rmb": (CONFIRMED_CODE, "rpt_value_rmb"),
    }, dtype=MONEY)

    contracts = (src.contracts.where(is_live())
                 .select(F.col("contract_key").alias("contrcat_key"), "proj_key"))
    with_proj = pivot.join(contracts, "contrcat_key", "left")

    heads = src.invoice_heads
    settled = heads.where(F.col("company").isin(EXCLUDED_COMPANIES)
                          & (F.col("inv_p_flag") == EXCLUDED_FLAGS["inv_p_flag"])
                          & (F.col("app_flag") == EXCLUDED_FLAGS["app_flag"])
                          & (F.col("p_flag") == EXCLUDED_FLAGS["p_flag"])).select("inv_id", "contract_no")
    invoices = join_exclude(
        src.invoice_metrics.where(is_live() & F.col("inv_flag").isin(INVOICE_FLAGS)),
        settled, ["inv_id", "contract_no"])
    with_inv = join_preaggregated(with_proj, invoices, ["contract_id", "pu_id"], {
        "inv_tol_amt_usd": F.sum(F.coalesce(F.col("inv_inst_amt_usd"), F.lit(0))).cast(MONEY),
        "inv_tol_amt_rmb": F.sum(F.coalesce(F.col("inv_inst_amt_rmb"), F.lit(0))).cast(MONEY),
    })

    pu = current_version(src.pu_versions, ["pu_id"], run.as_of, tiebreak="pu_key").select("pu_id", "pu_key")
    out = with_inv.join(pu, "pu_id", "left")

    out = out.select(
        *GRAIN[:4], F.col("currency_code").alias("tc_code"),
        "equip_org_amt_usd", "equip_org_amt_rmb", "equip_cfm_amt_usd", "equip_cfm_amt_rmb",
        F.coalesce(F.col("proj_key"), F.lit(0)).cast("bigint").alias("proj_key"),
        F.coalesce(F.col("inv_tol_amt_usd"), F.lit(0)).cast(MONEY).alias("inv_tol_amt_usd"),
        F.coalesce(F.col("inv_tol_amt_rmb"), F.lit(0)).cast(MONEY).alias("inv_tol_amt_rmb"),
        F.coalesce(F.col("pu_key"), F.lit(0)).cast("bigint").alias("pu_key"))
    return audit_columns(out, run)


def contract_pu_analysis(spark: SparkSession, base: str, run: RunParams = RunParams(),
                         target: str | None = None) -> DataFrame:
    """Full reload of the analysis table; the load fails if the grain repeats.

    The new rows are written to a stage, the key check runs on the stage, and
    only a passing stage replaces the target, which is then published through
    a view listing the target's columns.
    """
    target = target or workspace_path(spark, "contract_pu_analysis")
    stage = target + "__stage"
    build_contract_pu_analysis(Sources(spark, base), run).write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    keys = ["contract_no", "contract_id", "contrcat_key", "pu_id", "tc_code"]
    dups = duplicate_keys(staged, keys).limit(1).collect()
    if dups:
        raise KeyCheckFailed(f"contract_pu_analysis repeats key {dups[0].asDict()}")
    load_overwrite(staged, target)
    return publish_view(spark, "contract_pu_analysis", target, COLUMNS)
