"""Run parameters and the shared folder that jobs write their tables to."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunParams:
    """Values a load needs, passed in rather than read from the clock.

    cycle_id is the batch cycle stamped into audit columns; run_ts is the load
    time written to dw_last_update_date; as_of is the business date; start and
    end bound an incremental window as the half-open range [start, end).
    """

    cycle_id: int = 20250101000000
    run_ts: dt.datetime = dt.datetime(2025, 1, 1, 0, 0, 0)
    as_of: dt.date = dt.date(2025, 1, 1)
    start: dt.datetime | None = None
    end: dt.datetime | None = None
    initial: bool = False

    def with_window(self, start, end, cycle_id=None, initial=False) -> "RunParams":
        return replace(self, start=start, end=end, initial=initial,
                       cycle_id=self.cycle_id if cycle_id is None else cycle_id)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Tables that jobs stage or publish live under it, so that every executor can
    read them and they survive the loss of any one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def workspace_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write to the shared folder."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


# Session settings for large clusters: adaptive execution re-plans joins and
# partition counts from measured sizes, splits skewed join partitions, and
# broadcasts only sides measured under the threshold.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder):
    """Apply CLUSTER_CONF to a SparkSession builder."""
    for k, v in CLUSTER_CONF.items():
        builder = builder.config(k, v)
    return builder
