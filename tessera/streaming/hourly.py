"""Hourly action counts per action type from the action stream.

Built-in state does the streaming work: a watermark on action time bounds how
late an action may arrive; duplicates of an action are dropped within it; and
a windowed aggregation keeps per (hour, type, member) action counts until the
watermark passes the hour.  Each micro-batch's updated counts are upserted
into a stored table partitioned by day, rewriting only the days it touches;
a batch with no updates writes nothing.
Counting members per hour is then an exact aggregate over that table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.loads.writers import delete_own_folder, path_exists

KEY = ["window_start", "action_type", "user_id"]


def upsert_counts(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Replace the stored count of each (hour, type, member) the batch updated; untouched days keep their files."""
    if batch.isEmpty():
        return
    fresh = batch.withColumn("day", F.to_date("window_start"))
    if path_exists(spark, target):
        stored = spark.read.schema(fresh.schema).parquet(target)
        touched = fresh.select("day").distinct()
        kept = stored.join(touched, "day", "left_semi").join(fresh.select(*KEY), KEY, "left_anti")
        nxt = kept.unionByName(fresh)
    else:
        nxt = fresh
    stage = f"{target}__stage_{uuid.uuid4().hex[:12]}"
    # Range-partitioning by time gives each task a contiguous run of days, so a
    # day is written as one or a few files instead of one per task, and a busy
    # day is still split between tasks on the finer columns.  Its sampling pass
    # re-reads the already shuffled stored rows and batch, not the table.
    nxt = nxt.repartitionByRange("day", "window_start", "action_type", "user_id")
    nxt.write.mode("overwrite").partitionBy("day").parquet(stage)
    (spark.read.schema(fresh.schema).parquet(stage).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target))
    delete_own_folder(spark, stage)


def stream_hourly_counts(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                         lateness: str = "7 days", max_files_per_trigger: int | None = None,
                         file_glob: str | None = None) -> None:
    """Run the hourly count stream over every available file, then stop; restartable from ``checkpoint``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    # Hours are those of the recorded clock.  Reading that clock as UTC makes the
    # event-time windows the same hours in every session time zone.
    clock = F.col("action_time").cast("string")
    acts = reader.parquet(source).withColumn("_et", F.concat(clock, F.lit("Z")).cast("timestamp"))
    counts = (acts.withWatermark("_et", lateness)
              .dropDuplicates(["action_id", "_et"])
              .groupBy(F.window("_et", "1 hour"),
                       F.concat(F.substring(clock, 1, 13), F.lit(":00:00")).cast("timestamp_ntz").alias("window_start"),
                       F.lower(F.trim("action_type")).alias("action_type"), "user_id")
              .agg(F.count(F.lit(1)).alias("actions"))
              .drop("window"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch comes out of the stateful aggregation; keep it while the
        # upsert reads it more than once instead of recomputing that step.
        batch.persist()
        try:
            upsert_counts(batch.sparkSession, batch, target)
        finally:
            batch.unpersist()

    q = (counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """Actions and distinct members per hour and action type."""
    return (spark.read.parquet(target).groupBy("window_start", "action_type")
            .agg(F.sum("actions").cast("bigint").alias("actions"), F.count(F.lit(1)).cast("bigint").alias("members")))
