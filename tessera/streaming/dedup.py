"""Append-only feed that absorbs repeated and overlapping deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import ntz
from tessera.loads.writers import path_exists

BATCH = "_batch"


def first_copy(batch: DataFrame, key: str, ts: str) -> DataFrame:
    """The earliest-delivered copy per key within one batch (min_by aggregate)."""
    rest = [c for c in batch.columns if c != key]
    picked = batch.groupBy(key).agg(F.min_by(F.struct(*rest), F.col(ts)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def append_new_keys(spark: SparkSession, batch: DataFrame, batch_id: int | str, target: str, key: str, ts: str,
                    delay: dt.timedelta) -> None:
    """Append the batch's first copies whose key was not stored by an earlier batch.

    Redeliveries arrive within ``delay`` of the first copy, so only stored rows
    delivered after (earliest in batch - delay) can hold the same key; the
    anti join reads just those (file statistics on ``ts`` prune the rest).
    Each batch writes its own folder with overwrite, so a replayed batch
    replaces its earlier attempt instead of adding to it.
    """
    fresh = first_copy(batch, key, ts)
    cols = fresh.columns
    if path_exists(spark, target):
        lo = batch.agg(F.min(ts)).first()[0]
        if lo is not None:
            stored = (spark.read.parquet(target)
                      .where((F.col(BATCH).cast("string") != str(batch_id)) & (F.col(ts) >= ntz(lo - delay)))
                      .select(key))
            fresh = fresh.join(stored, key, "left_anti")
    fresh.select(*cols).write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")


def stream_append_dedup(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                        key: str, ts: str, delay: dt.timedelta, max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> None:
    """Read arriving files with a declared schema and append each key once to ``target``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The id that Spark keeps in the checkpoint tells a replayed batch from one of another run.
        run = batch.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
        append_new_keys(batch.sparkSession, batch, f"{run}-{batch_id}", target, key, ts, delay)

    q = (reader.parquet(source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_feed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop(BATCH)
