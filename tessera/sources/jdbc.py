"""Parallel reads from a warehouse over JDBC.

A single connection that fetches a whole table is the bottleneck of a load;
Spark splits the read into ranges of a numeric column and opens one connection
per range, so the scan scales with the number of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_parallel(spark: SparkSession, url: str, table: str, split_col: str,
                       num_partitions: int, properties: dict | None = None,
                       custom_schema: str | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` ranges of ``split_col``.

    Bounds come from one MIN/MAX query pushed to the database.  Spark's range
    splitting sends rows below the lower and above the upper bound to the first
    and last range and NULL split values to the first, so no row is lost or
    repeated whatever the bounds.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}")
              .options(**props).load().first())
    lo, hi = bounds["LO"] if "LO" in bounds else bounds["lo"], bounds["HI"] if "HI" in bounds else bounds["hi"]
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true").options(**props))
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", split_col)
            .option("lowerBound", str(lo)).option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(max(1, num_partitions))).load())


def row_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and per-column sums of numeric columns, to prove a copy is whole."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in df.schema.fields:
        if f.dataType.typeName() in ("long", "integer", "decimal", "double"):
            aggs.append(F.sum(f.name).alias(f"sum_{f.name}"))
    return df.agg(*aggs)
