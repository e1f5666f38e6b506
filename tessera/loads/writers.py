"""Load modes: overwrite, append, partition replace, delete-insert, upsert and update-only."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import ntz
from tessera.runtime import workspace_path


class LoadRefused(RuntimeError):
    """A load was not applied; the target is unchanged."""


class DuplicateSourceKeys(LoadRefused):
    """The rows to merge repeat a key, so the merge result would depend on row order."""


def _stage_path(path: str) -> str:
    return f"{path.rstrip('/')}__stage_{uuid.uuid4().hex[:12]}"


def read_target(spark: SparkSession, path: str, schema: T.StructType | None = None,
                merge_schema: bool = False) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by target partition before a partitioned write.

    Without it every task writes a file into every partition it holds rows
    for (tasks x partitions files).  The rebalance hint shuffles by the
    partition columns, and adaptive execution merges small shuffle partitions
    and splits oversized ones, so a large partition is still written by
    several tasks.
    """
    return df.hint("rebalance", *partition_by)


def load_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace every row of the target."""
    if partition_by:
        _clustered(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def load_append(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Add rows; a rerun adds them again."""
    if partition_by:
        _clustered(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def _same_partition(columns: Sequence[str], left: str = "l", right: str = "r") -> list[Column]:
    """Join condition on partition columns in which NULL is a partition of its own."""
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]


def folders_of(rows: DataFrame) -> list[str]:
    """The folders that hold ``rows``, which were read from files: one per partition."""
    jvm = rows.sparkSession._jvm
    found = rows.select(F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1).alias("folder")).distinct().collect()
    return [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r.folder)).toString() for r in found]


def clear_folders(spark: SparkSession, folders: Sequence[str], schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Write an empty table over each folder: dynamic overwrite leaves a partition alone that gets no rows."""
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in partition_by]))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda folder: empty.write.mode("overwrite").parquet(folder), folders))


def load_replace_partition(df: DataFrame, path: str, spec: Mapping[str, object]) -> None:
    """Clear the named partition and insert ``df`` into it; empty input still clears it.

    Rows whose partition columns disagree with the spec are refused.  The rows are staged first, so
    they may come from the partition itself.  Other partitions are never touched.
    """
    spark, keys = df.sparkSession, list(spec)
    inside = F.lit(True)
    for c in keys:
        if c in df.columns:
            inside = inside & F.col(c).eqNullSafe(F.lit(spec[c]))
    if not df.where(~inside).isEmpty():
        raise LoadRefused(f"rows outside partition {dict(spec)}")
    stage = _stage_path(path)
    df.drop(*keys).write.parquet(stage)
    staged = spark.read.parquet(stage)
    if staged.isEmpty() and path_exists(spark, path):
        old = spark.read.parquet(path)
        for c in keys:
            old = old.where(F.col(c).eqNullSafe(F.lit(spec[c])))
        clear_folders(spark, folders_of(old), old.schema, keys)
    else:
        values = {c: F.lit(v).cast("string") if v is None else F.lit(v) for c, v in spec.items()}
        (staged.withColumns(values).write.mode("overwrite").partitionBy(*keys)
         .option("partitionOverwriteMode", "dynamic").parquet(path))
    delete_own_folder(spark, stage)


def load_delete_insert(spark: SparkSession, path: str, where: Column, df: DataFrame,
                       partition_by: Sequence[str] | None = None) -> None:
    """Delete rows where the predicate is true (NULL keeps the row), then insert ``df``.

    With ``partition_by`` only partitions that lose or gain a row are rewritten.
    """
    prepare_load(spark.read.parquet(path), path, "delete_insert", df, where=where, partition_by=partition_by).publish()


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def check_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Refuse a merge source that repeats a non-NULL key."""
    dup = (df.where(_all_not_null(keys)).groupBy(*keys).count()
           .where(F.col("count") > 1).limit(1).collect())
    if dup:
        raise DuplicateSourceKeys(f"source repeats key {dict(zip(keys, list(dup[0])[:len(keys)]))}")


def merge_next_state(old: DataFrame, src: DataFrame, keys: Sequence[str],
                     preserve: Sequence[str] = (), insert: bool = True,
                     on_insert: Mapping[str, Column] | None = None,
                     on_update: Mapping[str, Column] | None = None) -> DataFrame:
    """The target after an upsert, as a DataFrame.

    Matched rows take every supplied column except ``preserve`` and keep the
    rest; unmatched source rows are inserted (unless ``insert`` is False) with
    NULL in columns the source lacks.  Equality joins mean NULL keys never
    match.  The target is only scanned and probed: its unmatched rows come from
    an anti join and its matched rows from a semi join against the source keys,
    which Catalyst broadcasts when the change is small, so a small increment
    does not shuffle a large target.
    """
    keys = list(keys)
    cols = old.columns
    extra = [c for c in src.columns if c not in cols]
    if extra:
        raise LoadRefused(f"source columns {extra} are not in the target")
    supplied = [c for c in src.columns if c not in keys]
    carried = [c for c in cols if c not in keys and (c not in supplied or c in preserve)]
    src_keys = src.select(*keys)
    kept = old.join(src_keys, keys, "left_anti")
    matched = (old.join(src_keys, keys, "left_semi")
               .select(*keys, *[F.col(c).alias(f"_o_{c}") for c in carried])
               .withColumn("_m", F.lit(True)))
    joined = src.join(matched, keys, "left").withColumn("_m", F.coalesce(F.col("_m"), F.lit(False)))
    if not insert:
        joined = joined.where(F.col("_m"))
    out = []
    for c in cols:
        dtype = old.schema[c].dataType
        if c in carried:
            fallback = F.col(c) if c in supplied else F.lit(None)
            out.append(F.when(F.col("_m"), F.col(f"_o_{c}")).otherwise(fallback).cast(dtype).alias(c))
        else:
            out.append(F.col(c).cast(dtype).alias(c))
    updated = joined.select(*out, "_m")
    if on_insert:
        updated = updated.withColumns({c: F.when(~F.col("_m"), v).otherwise(F.col(c)) for c, v in on_insert.items()})
    if on_update:
        updated = updated.withColumns({c: F.when(F.col("_m"), v).otherwise(F.col(c)) for c, v in on_update.items()})
    return kept.unionByName(updated.drop("_m"))


class PreparedLoad:
    """The next state of a target, staged beside it until it is published or discarded.

    A partitioned target is staged and replaced only where the load touches it; its other partitions
    keep their files.  ``table`` is the whole table as it would become, for checks before publishing.
    """

    def __init__(self, old: DataFrame, path: str, partition_by: Sequence[str] | None = None):
        self._spark, self._old, self._path = old.sparkSession, old, path
        self._parts = list(partition_by or [])
        self._folder = _stage_path(path)
        self._rows = self._touched = None
        self._adds = False

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self._folder}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    def _within(self, changed: Sequence[DataFrame]) -> DataFrame:
        """The target's rows in the partitions that hold the changed rows."""
        if not self._parts:
            return self._old
        touched = reduce(DataFrame.unionByName, [c.select(*self._parts) for c in changed])
        self._touched = self._keep("touched", touched.distinct())
        return self._old.alias("l").join(self._touched.alias("r"), _same_partition(self._parts), "left_semi")

    def table(self) -> DataFrame:
        if self._adds:
            return self._old.unionByName(self._rows)
        if self._touched is None:
            return self._rows
        return self._old.alias("l").join(self._touched.alias("r"), _same_partition(self._parts),
                                         "left_anti").unionByName(self._rows)

    def publish(self) -> None:
        if self._adds:
            load_append(self._rows, self._path, self._parts)
        elif self._touched is None:
            load_overwrite(self._rows, self._path, self._parts)
        else:
            filled = self._rows.select(*self._parts).distinct()
            emptied = self._touched.alias("l").join(filled.alias("r"), _same_partition(self._parts), "left_anti")
            folders = folders_of(self._old.select("*", "_metadata").alias("l").join(
                emptied.alias("r"), _same_partition(self._parts), "left_semi"))
            (_clustered(self._rows, self._parts).write.mode("overwrite").partitionBy(*self._parts)
             .option("partitionOverwriteMode", "dynamic").parquet(self._path))
            clear_folders(self._spark, folders, self._old.schema, self._parts)
        self.discard()

    def discard(self) -> None:
        delete_own_folder(self._spark, self._folder)


def prepare_load(old: DataFrame, path: str, mode: str, df: DataFrame, keys: Sequence[str] = (),
                 where: Column | None = None, partition_by: Sequence[str] | None = None,
                 preserve: Sequence[str] = (), on_insert: Mapping[str, Column] | None = None,
                 on_update: Mapping[str, Column] | None = None, deletes: DataFrame | None = None,
                 keyed: bool = False) -> PreparedLoad:
    """Stage a load of ``df`` into the target ``old``, stored at ``path``, without changing the target.

    Modes: ``overwrite``, ``append``, ``delete_insert`` (rows where ``where`` is true leave first),
    ``upsert`` and ``update`` (both by ``keys``).  ``df`` is computed once.  ``deletes`` holds keys that
    leave the target before an upsert.  With ``keyed`` the partition columns follow from the keys, as
    ranges of them do, and only partitions that hold the loaded keys are read.

    If staging fails, nothing is left behind.
    """
    load = PreparedLoad(old, path, partition_by)
    try:
        return _stage_load(load, mode, df, list(keys), where, preserve, on_insert, on_update, deletes, keyed)
    except BaseException:
        load.discard()
        raise


def _stage_load(load: PreparedLoad, mode: str, df: DataFrame, keys: list[str], where: Column | None, preserve: Sequence[str],
                on_insert: Mapping[str, Column] | None, on_update: Mapping[str, Column] | None, deletes: DataFrame | None,
                keyed: bool) -> PreparedLoad:
    old, parts = load._old, load._parts
    src = load._keep("source", df)
    if mode in ("overwrite", "append"):
        load._rows, load._adds = src.select(*old.columns), mode == "append"
        return load
    if mode == "delete_insert":
        gone = F.coalesce(where, F.lit(False))
        kept = load._within([old.where(gone), src]).where(~gone)
        nxt = kept.unionByName(src.select(*old.columns))
    elif mode in ("upsert", "update"):
        check_unique_keys(src, keys)
        changed = src.select(*keys, *[c for c in parts if c in src.columns and c not in keys])
        if deletes is not None:
            deletes = load._keep("deletes", deletes)
            changed = changed.unionByName(deletes.select(*changed.columns))
        near = old
        if keyed and parts:
            # The few partitions to read are known before the scan and prune it.
            near = old.alias("l").join(changed.select(*parts).distinct().alias("r"), _same_partition(parts), "left_semi")
        matched = near.join(changed.select(*keys), keys, "left_semi")
        entering = src if mode == "upsert" else src.join(matched.select(*keys), keys, "left_semi")
        within = load._within([matched, entering] if set(parts) <= set(src.columns) else [matched])
        if deletes is not None:
            within = within.join(deletes.select(*keys), keys, "left_anti")
        nxt = merge_next_state(within, src, keys, preserve, mode == "upsert", on_insert, on_update)
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    load._rows = load._keep("rows", nxt)
    return load


def load_upsert(spark: SparkSession, path: str, df: DataFrame, keys: Sequence[str],
                preserve: Sequence[str] = (), on_insert: Mapping[str, Column] | None = None,
                on_update: Mapping[str, Column] | None = None,
                partition_by: Sequence[str] | None = None, keyed: bool = False) -> None:
    """Merge ``df`` into the target on ``keys`` (MERGE INTO ... WHEN MATCHED UPDATE WHEN NOT MATCHED INSERT).

    A source that repeats a key is refused.  With ``partition_by`` only the
    partitions holding an inserted, updated or moved row are rewritten.
    """
    prepare_load(spark.read.parquet(path), path, "upsert", df, keys, None, partition_by, preserve,
                 on_insert, on_update, keyed=keyed).publish()


def load_merge(spark: SparkSession, path: str, upserts: DataFrame, deletes: DataFrame | None,
               keys: Sequence[str], preserve: Sequence[str] = (), partition_by: Sequence[str] | None = None,
               keyed: bool = False) -> None:
    """MERGE with a delete branch: keys in ``deletes`` leave the target, ``upserts`` are merged as in load_upsert."""
    prepare_load(spark.read.parquet(path), path, "upsert", upserts, keys, None, partition_by, preserve,
                 deletes=deletes, keyed=keyed).publish()


def key_range(key: str, width: int) -> Column:
    """The range of ``width`` keys that a whole-number key lies in, by the first key of the range.

    As a partition column it splits a table that has no natural one, so that a merge by key rewrites
    only the ranges it touches.  Keys above all earlier ones open new ranges.
    """
    return F.floor(F.col(key) / width).cast("bigint") * width


def load_update_matched(spark: SparkSession, path: str, df: DataFrame, keys: Sequence[str],
                        partition_by: Sequence[str] | None = None, keyed: bool = False) -> None:
    """Update rows whose key is in ``df`` with its columns; insert nothing.

    With ``partition_by`` only partitions that hold an updated row are rewritten.
    """
    prepare_load(spark.read.parquet(path), path, "update", df, keys, partition_by=partition_by,
                 keyed=keyed).publish()


def align_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns to the target by name and type.

    Target columns the input lacks become typed NULLs, extra input columns are
    dropped, and an input naming a column twice is refused.
    """
    seen = set()
    for c in df.columns:
        if c.lower() in seen:
            raise LoadRefused(f"input names column {c!r} more than once")
        seen.add(c.lower())
    have = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])


def write_bucketed(df: DataFrame, table: str, path: str, buckets: int, keys: Sequence[str],
                   comments: Mapping[str, str] | None = None) -> None:
    """Save a catalog table hash-distributed into ``buckets`` buckets of ``keys``.

    Tables bucketed the same way on the join key are joined bucket by bucket,
    with no shuffle of either side.  Column comments are kept in the catalog.
    """
    comments = comments or {}
    fields = [T.StructField(f.name, f.dataType, f.nullable,
                            {**f.metadata, "comment": comments[f.name]} if f.name in comments else f.metadata)
              for f in df.schema.fields]
    df = df.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in fields])
    (df.write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table))


def publish_view(spark: SparkSession, view: str, source: str, columns: Sequence[str]) -> DataFrame:
    """Expose a target through a view with an explicit column list, kept in the catalog for other sessions.

    ``source`` is a catalog table name or a Parquet folder.  Columns added to the
    table later do not appear in the view.
    """
    src = source if not source.startswith("/") and "://" not in source else f"parquet.`{source}`"
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS SELECT {cols} FROM {src}")
    return spark.table(view)


def retention_purge(spark: SparkSession, table: str, part_col: str, ts_col: str, cutoff: dt.datetime) -> None:
    """Keep only rows with ``ts_col`` at or after ``cutoff`` in a managed table partitioned by the date of ``ts_col``.

    Expired days are dropped as whole partitions, without reading them; so is the partition of rows
    without a time.  If the cutoff lies within a day, that day alone is rewritten.  Later days keep
    their files.
    """
    first = cutoff.date()
    stored = [r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    expired = [f"DATE'{day}'" for day in stored if day[0].isdigit() and day < first.isoformat()]
    expired += ["NULL" for day in stored if not day[0].isdigit()]
    if expired:
        spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(f"PARTITION ({part_col} = {day})" for day in expired))
    if cutoff.time() != dt.time() and first.isoformat() in stored:
        rows = spark.table(table)
        stage = workspace_path(spark, "retained-day")
        rows.where((F.col(part_col) == F.lit(first)) & (F.col(ts_col) >= ntz(cutoff))).drop(part_col).write.parquet(stage)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({part_col} = DATE'{first}') SELECT * FROM parquet.`{stage}`")
