"""Reading source tables.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads stay lazy so that Catalyst pushes filters and column pruning into the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A declared column is missing from the source or has another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def _as_struct(declared) -> T.StructType:
    if isinstance(declared, T.StructType):
        return declared
    if isinstance(declared, str):
        return T._parse_datatype_string(declared)
    return T.StructType([T.StructField(n, T._parse_datatype_string(t) if isinstance(t, str) else t)
                         for n, t in declared])


def validate_declared(actual: T.StructType, declared) -> T.StructType:
    """Compare a declared schema with the actual one; raise naming the first bad column."""
    want = _as_struct(declared)
    have = {f.name: f.dataType for f in actual.fields}
    for f in want.fields:
        if f.name not in have:
            raise SchemaMismatch(f"declared column {f.name!r} is missing from the source")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"declared column {f.name!r} is {f.dataType.simpleString()} "
                f"but the source has {have[f.name].simpleString()}")
    return want


def checked_scan(spark: SparkSession, path: str, declared) -> DataFrame:
    """Scan only the declared columns of a Parquet source, in declared order.

    The check uses the file footers only (no rows are read), so a mismatch fails
    before any work is scheduled; extra source columns are never read.
    """
    source = spark.read.parquet(path)
    want = validate_declared(source.schema, declared)
    return source.select(*[f.name for f in want.fields])
