"""One contract dimension kept by three loads that may come in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import AUDIT_COLUMNS, audit_columns, is_live
from tessera.loads import key_range, load_overwrite, prepare_load, read_target
from tessera.loads.writers import path_exists
from tessera.plans.common import Sources
from tessera.runtime import RunParams, workspace_path

#: The sources, best first, each with the key that settles equal update times.
SOURCES = {"contracts": "contract_key", "invoice_heads": "inv_id", "contract_metrics": "metric_id"}
VALUES = ["contract_no", "company", "source", "update_time"]
CONTRACTS_PER_RANGE = 1_000_000


def load_contracts_from(spark: SparkSession, base: str, source: str, target: str, run: RunParams = RunParams()) -> None:
    """Add the contracts that only ``source`` knows, and replace those that came from a lesser source or have changed.

    Rows that would stay as they are do not enter the load, so a repeated load rewrites nothing.
    """
    rows = getattr(Sources(spark, base), source).where(is_live() & F.col("contract_id").isNotNull())
    company = F.trim("company") if "company" in rows.columns else F.lit(None).cast("string")
    latest = rows.groupBy("contract_id").agg(F.max_by(
        F.struct(F.trim("contract_no").alias("contract_no"), company.alias("company"), "update_time"),
        F.struct("update_time", SOURCES[source])).alias("r"))
    found = audit_columns(latest.select("contract_id", "r.*", F.lit(source).alias("source")), run).withColumn(
        "part", key_range("contract_id", CONTRACTS_PER_RANGE)).select("contract_id", *VALUES, *AUDIT_COLUMNS, "part")
    if not path_exists(spark, target):
        load_overwrite(spark.createDataFrame([], found.schema), target, ["part"])
    old = read_target(spark, target, found.schema).select(*found.columns)
    better = list(SOURCES)[:list(SOURCES).index(source)]
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    new = found.alias("n").join(old.alias("o"), (F.col("n.contract_id") == F.col("o.contract_id"))
                                & (F.col("o.source").isin(better) | same), "left_anti")
    prepare_load(old, target, "upsert", new, ["contract_id"], partition_by=["part"], preserve=["crt_cycle_id"],
                 keyed=True).publish()


def contract_dimension(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """All contracts that the contract list, invoices or report figures name; the loads come least source first."""
    target = target or workspace_path(spark, "contract_dimension")
    for source in reversed(SOURCES):
        load_contracts_from(spark, base, source, target)
    return spark.read.parquet(target).select("contract_id", *VALUES)
