"""Continuous upsert of the newest row per key into a stored current-state table.

The table is kept merge-on-read: each micro-batch appends only its own newest
row per key as one folder, so a batch costs in proportion to the batch, not to
the stored state.  Readers take the newest row per key across the folders, and
every few batches a compaction folds them into one snapshot, which bounds what
readers have to merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.loads.writers import clear_folders, folders_of

PART = "_part"


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per key, as one max_by aggregate; NULL key parts group together."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def read_state(spark: SparkSession, target: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The current state: the newest stored row per key across the snapshot and the batch folders."""
    return newest_per_key(spark.read.parquet(target).drop(PART), keys, order)


def compact(spark: SparkSession, target: str, keys: Sequence[str], order: Sequence[str], label: str) -> None:
    """Add one snapshot folder with the current state, then empty the folders it was made from.

    A stop at any point between leaves rows that readers merge to the same state.
    """
    stored = spark.read.parquet(target)
    merged = folders_of(stored)
    read_state(spark, target, keys, order).write.parquet(f"{target}/{PART}={label}")
    clear_folders(spark, merged, stored.schema, [PART])


def merge_newest(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, keys: Sequence[str],
                 order: Sequence[str], compact_every: int = 8) -> None:
    """Add one batch to the stored table: its newest row per key goes to a folder of its own.

    Every attempt writes a new folder.  Readers keep the newest row per key,
    so a replayed batch that adds the same rows again never changes the state,
    which is why at-least-once delivery of foreachBatch is enough; and a
    stream restarted with a fresh checkpoint, whose batch ids start again at
    0, never overwrites folders of the run before it.
    """
    tag = uuid.uuid4().hex[:8]
    newest_per_key(batch, keys, order).write.mode("overwrite").parquet(f"{target}/{PART}=b{batch_id}-{tag}")
    if (batch_id + 1) % compact_every == 0:
        compact(spark, target, keys, order, f"s{batch_id}-{tag}")


def stream_upsert(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                  keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None,
                  where: Column | None = None, compact_every: int = 8, max_files_per_trigger: int | None = None,
                  file_glob: str | None = None) -> None:
    """Read arriving Parquet files and keep ``target`` holding the newest row per key.

    Runs until every available file is processed (availableNow); a restart
    with the same checkpoint continues after the last committed batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source)
    if where is not None:
        stream = stream.where(where)
    if columns is not None:
        stream = stream.select(*columns)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_newest(batch.sparkSession, batch, batch_id, target, keys, order, compact_every)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
