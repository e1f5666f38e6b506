"""Loads declared as data, so that a failed one can say what is wrong with its sources.

A declared load names its joins and type conversions.  When text does not convert, Spark stops at the
first bad value it meets, which says little about the rest.  The declaration tells which columns to
profile instead: every converted column, over all rows, and every join of text to numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.casts import convert_or_fail
from tessera.loads.writers import prepare_load
from tessera.operators.aggregates import joined_smallest
from tessera.quality.profile import dirty_values

FINDINGS = "kind string, source string, dirty_count bigint, samples string"

# Errors by which Spark reports a value that does not convert, and the one of conversions declared here.
_CONVERSION_ERRORS = {"CAST_INVALID_INPUT", "CAST_OVERFLOW", "USER_RAISED_EXCEPTION"}


@dataclass(frozen=True)
class DeclaredLoad:
    """Columns are named ``table.column``.

    ``joins`` are left joins to the first table, as pairs of columns; ``keep`` are columns taken as they
    are, and ``conversions`` maps text columns to their number or date type.
    """

    name: str
    table: str
    joins: Sequence[tuple[str, str]]
    keep: Sequence[str]
    conversions: Mapping[str, str]

    def rows(self, sources: Mapping[str, DataFrame]) -> DataFrame:
        """The rows to load; reading them fails at text that does not convert."""
        joined = sources[self.table].alias(self.table)
        for left, right in self.joins:
            table = right.split(".")[0]
            joined = joined.join(sources[table].alias(table), F.col(left) == F.col(right), "left")
        return joined.select(*self.keep, *[convert_or_fail(F.col(c), kind, c).alias(c.split(".")[1])
                                           for c, kind in self.conversions.items()])

    def findings(self, sources: Mapping[str, DataFrame]) -> DataFrame:
        """Converted columns with dirty values, and joins of text to numbers, with sample values."""
        found = []
        for table, df in sources.items():
            families = {c.split(".")[1]: "date" if kind == "date" else "number"
                        for c, kind in self.conversions.items() if c.split(".")[0] == table}
            if families:
                found.append(dirty_values(df, families).select(
                    F.lit("field").alias("kind"), F.concat(F.lit(f"{table}."), "column_name").alias("source"), "dirty_count", "samples"))
        for pair in self.joins:
            columns = [(sources[table], column) for table, column in (c.split(".") for c in pair)]
            text = [isinstance(df.schema[c].dataType, T.StringType) for df, c in columns]
            number = [isinstance(df.schema[c].dataType, T.NumericType) for df, c in columns]
            if any(text) and any(number):
                df, column = columns[text.index(True)]
                values = df.select(column).where(F.col(column).isNotNull())
                found.append(joined_smallest(values, [], column, 3, " | ", "samples").select(
                    F.lit("join_key").alias("kind"), F.lit("~".join(pair)).alias("source"), F.lit(None).cast("bigint").alias("dirty_count"),
                    "samples"))
        return reduce(DataFrame.unionByName, found)


def is_conversion_error(error: PySparkException) -> bool:
    return error.getCondition() in _CONVERSION_ERRORS


def run_declared_load(load: DeclaredLoad, sources: Mapping[str, DataFrame], target: str, log: str) -> DataFrame:
    """Overwrite ``target`` with the load's rows, or diagnose why they do not convert.

    Returns the findings, none if the load succeeds.  A failed load leaves the target as it was.  Every
    run adds a row to ``log`` with its status, the whole error and the findings.  Errors other than
    conversions are raised.
    """
    spark = sources[load.table].sparkSession
    status, error, findings = "PASS", None, spark.createDataFrame([], FINDINGS)
    try:
        prepare_load(spark.read.parquet(target), target, "overwrite", load.rows(sources)).publish()
    except PySparkException as failed:
        if not is_conversion_error(failed):
            raise
        status, error, findings = "FAIL", str(failed), load.findings(sources)
    # One row per declared column or join at most.
    listed = findings.agg(F.collect_list(F.struct(*findings.columns)).alias("findings"))
    run = uuid.uuid4().hex
    (listed.select(F.lit(run).alias("run"), F.lit(load.name).alias("load"), F.lit(status).alias("status"),
                   F.lit(error).cast("string").alias("error"), "findings").write.mode("append").parquet(log))
    return spark.read.parquet(log).where(F.col("run") == run).select(F.inline("findings"))
