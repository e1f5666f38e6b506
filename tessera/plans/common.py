"""Helpers shared by the jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table

SQL_DIR = Path(__file__).parent

# Keys in one partition of a target that is split by key.
ORDERS_PER_RANGE = 1_000_000
MEMBERS_PER_RANGE = 1_000_000


class Sources:
    """Lazy access to the source tables of one folder: ``src.trade_orders``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what a job returns, kept beside the job."""
    return (SQL_DIR / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (SQL_DIR / "sql").glob("*.sql"))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a staging table and return it read back, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def require_pass(report: DataFrame, what: str) -> None:
    """Raise when a check report (check or rule, value, level) has a FAIL row."""
    from pyspark.sql import functions as F

    failed = report.where(F.col("level") == "FAIL").collect()
    if failed:
        raise LoadCheckFailed(f"{what}: " + "; ".join(str(r.asDict()) for r in failed))


class LoadCheckFailed(RuntimeError):
    """A check on staged rows failed, so the target was not replaced."""
