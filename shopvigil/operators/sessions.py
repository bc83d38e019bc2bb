"""Sessions: the events of a key, cut wherever it was idle for long enough.

A session may last any time, so no time bucket holds it whole; and a key may have
a large share of all events, so no task should hold a key whole.  Events are
therefore cut per key and time bucket.  Each bucket then leaves one summary row,
from which the key's later buckets learn whether a session goes on, and since when.
The events are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvigil.operators.durations import to_micros


def with_session_start(events: DataFrame, keys: Sequence[str], gap: str | int = "30 minutes", ts: str = "ts",
                       bucket: str | int = "1 hour") -> DataFrame:
    """Add ``session_start``, the time of the first event of each event's session.

    An event ``gap`` or more after the previous one of its key starts a session, as
    does a key's first event.  Events need a time and all ``keys``.
    """
    gap_us, bucket_us = to_micros(gap), to_micros(bucket)
    time = F.unix_micros(ts)
    number = F.floor(time / F.lit(bucket_us)).alias("bucket")
    rows = (events.select(F.struct(*keys, number).alias("_at"), F.struct(time.alias("t"), *events.columns).alias("_e"))
            .repartition("_at"))
    inside, at = Window.partitionBy("_at").orderBy("_e.t"), F.col("_e.t")
    cut = rows.withColumn("_cut", F.when(at - F.lag(at).over(inside) >= gap_us, at))
    within = cut.withColumn("_within", F.max("_cut").over(inside))

    # Whole events are compared, so that both uses of the shuffle need the same columns.
    ends = cut.groupBy("_at").agg(F.min("_e").alias("_head"), F.max("_e").alias("_tail"), F.max("_cut").alias("_cut"))
    ends = ends.select("_at", F.col("_head.t").alias("_first"), F.col("_tail.t").alias("_last"), "_cut")
    earlier = Window.partitionBy(*[f"_at.{k}" for k in keys]).orderBy("_at.bucket")
    fresh = F.coalesce(F.col("_first") - F.lag("_last").over(earlier) >= gap_us, F.lit(True))
    begun = ends.withColumn("_begun", F.when(fresh, F.col("_first")))
    # What the first events of a bucket belong to: a session of their own, or the latest one before.
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    open_ = F.last(F.coalesce("_cut", "_begun"), ignorenulls=True).over(before)
    carried = begun.withColumn("_open", F.coalesce("_begun", open_)).select("_at", "_open")
    return within.join(carried, "_at").select(
        *[F.col(f"_e.{c}") for c in events.columns],
        F.timestamp_micros(F.coalesce("_within", "_open")).alias("session_start"))
