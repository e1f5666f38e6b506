"""Sessionization that stays parallel when one member holds a large share of all events.

Events are first split into sessions inside (member, hour) buckets, so no
window ever holds more than one member-hour of events.  The buckets are then
stitched: a bucket's first fragment continues the member's previous session
when the gap from the previous bucket's last event is within the limit.  The
stitching window sees one row per member-hour, which is bounded by the time
span, not by the member's event count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import ensure_checkpoint_dir


def sessionize(events: DataFrame, key: str, ts: str, gap_minutes: int,
               measures: dict[str, Column]) -> DataFrame:
    """One row per session: key, session_start, session_end (last event + gap) and ``measures``.

    A new session starts at a key's first event and whenever the gap to the
    previous event exceeds ``gap_minutes``; a gap of exactly the limit continues
    the session.  ``measures`` are per-event columns summed over the session.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    e = events.select(key, ts, *[v.alias(n) for n, v in measures.items()]).withColumn(
        "_bucket", F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(in_bucket)
    e = e.withColumn("_new", F.when(prev.isNull() | (F.col(ts) > prev + gap), 1).otherwise(0))
    e = e.withColumn("_frag", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    frags = e.groupBy(key, "_bucket", "_frag").agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_events"),
        *[F.sum(n).alias(n) for n in measures])
    # Fragments feed both the per-bucket summary and the final numbering; materialise them once.
    ensure_checkpoint_dir(events.sparkSession)
    frags = frags.checkpoint(eager=True)
    buckets = frags.groupBy(key, "_bucket").agg(
        F.min("_start").alias("_b_first"), F.max("_last").alias("_b_last"), F.max("_frag").alias("_nfrag"))
    by_time = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_b_last").over(by_time)
    buckets = buckets.withColumn(
        "_cont", F.when(prev_last.isNotNull() & (F.col("_b_first") <= prev_last + gap), 1).otherwise(0))
    buckets = buckets.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_nfrag") - F.col("_cont")).over(
            by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = frags.join(buckets.select(key, "_bucket", "_cont", "_offset"), [key, "_bucket"]).withColumn(
        "_session", F.col("_offset") + F.col("_frag") - F.col("_cont"))
    return numbered.groupBy(key, "_session").agg(
        F.min("_start").alias("session_start"),
        (F.max("_last") + gap).alias("session_end"),
        F.sum("_events").alias("events"),
        *[F.sum(n).alias(n) for n in measures]).drop("_session")
