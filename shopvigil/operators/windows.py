"""Counting events per key in sliding (or tumbling) event-time windows.

A window is ``[end - size, end)`` with ``end`` a multiple of ``slide`` since
the epoch, so an event at ``ts`` lies in the ``size / slide`` windows whose end
is in ``(ts, ts + size]``.

Sliding windows multiply every event by ``size / slide`` (12 for one hour by
five minutes).  Expanding raw events before the shuffle would ship up to
twelve rows per distinct (pane, key) pair of every task, which on a
long-tailed key set is larger than the input.  Instead:

1. events are counted per *pane* (one slide long) and key, with map-side
   partial aggregation, so a hot key costs one counter per pane and task;
2. the pane counts are hash-partitioned by key alone -- a key contributes at
   most one row per pane, so even the hottest key is small here;
3. each pane count is expanded into its windows and summed inside the task:
   the key partitioning already groups every window of a key, so no further
   shuffle is needed.

``method="direct"`` expands raw events map-side instead (one shuffle, twelve
partial counters per pane and key); tumbling windows always count directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvigil.operators.durations import to_micros


def _window_struct(ts: Column, size_us: int, slide_us: int) -> Column:
    size = f"{size_us} microseconds"
    if size_us == slide_us:
        return F.window(ts, size)
    return F.window(ts, size, f"{slide_us} microseconds")


def pane_start(ts: Column, slide_us: int) -> Column:
    """Start of the slide-long pane holding ``ts`` (exact integer math)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(slide_us)))


def window_counts(events: DataFrame, keys: Sequence[str], ts: str = "ts",
                  size: str | int = "1 hour", slide: str | int = "5 minutes",
                  count_name: str = "count", method: str = "panes") -> DataFrame:
    """Rows per window and key with at least one event.

    Returns ``window_start, window_end, *keys, <count_name>``.  Rows with a
    null time are skipped.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    keys = list(keys)
    timed = events.where(F.col(ts).isNotNull())
    if size_us == slide_us or method == "direct" or size_us % slide_us != 0 or not keys:
        grouped = (timed.groupBy(_window_struct(F.col(ts), size_us, slide_us).alias("w"), *keys)
                   .agg(F.count(F.lit(1)).alias(count_name)))
        return grouped.select(F.col("w.start").alias("window_start"),
                              F.col("w.end").alias("window_end"), *keys, count_name)
    micros = F.unix_micros(F.col(ts))
    panes = (timed.groupBy((micros - F.pmod(micros, F.lit(slide_us))).alias("_pane"), *keys)
             .agg(F.count(F.lit(1)).alias("_n")))
    per_window = size_us // slide_us
    # A fixed partition count: the expansion after this exchange is the
    # CPU-heavy step, so adaptive coalescing must not fold it into few tasks.
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (panes.repartition(partitions, *keys)
              .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                      F.lit(per_window).cast("bigint")))))
    grouped = spread.groupBy(*keys, (F.col("_pane") + F.col("_i") * F.lit(slide_us)).alias("_end")).agg(
        F.sum("_n").alias(count_name))
    return grouped.select(F.timestamp_micros(F.col("_end") - F.lit(size_us)).alias("window_start"),
                          F.timestamp_micros("_end").alias("window_end"), *keys, count_name)


def window_expand(events: DataFrame, ts: str = "ts", size: str | int = "1 hour",
                  slide: str | int = "5 minutes") -> DataFrame:
    """Each event once per window it lies in, with ``window_end`` added.

    For aggregates that cannot be summed over panes (distinct counts), after
    the caller has reduced events to distinct values per pane.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    return (events.where(F.col(ts).isNotNull())
            .withColumn("_w", _window_struct(F.col(ts), size_us, slide_us))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def windows_by_key(panes: DataFrame, keys: Sequence[str], size_us: int, slide_us: int,
                   windows: int = 720) -> DataFrame:
    """Pane rows (``_pane`` in micros) partitioned by ``keys`` and ``_block``, each
    expanded to its windows (``_end``) inside the task.

    A block holds ``windows`` successive window ends, so that a hot key is
    divided between tasks; panes whose windows lie in two blocks go to both.
    Aggregates per key, ``_block`` and ``_end`` (sums, distinct values) need no
    further shuffle.
    """
    if windows * slide_us < size_us:
        raise ValueError("a block must be at least as long as a window")
    block_us = windows * slide_us

    def block(end: Column) -> Column:
        return ((end - F.pmod(end, F.lit(block_us))) / F.lit(block_us)).cast("bigint")

    partitions = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_window = size_us // slide_us
    first, last = F.col("_pane") + F.lit(slide_us), F.col("_pane") + F.lit(size_us)
    return (panes.withColumn("_block", F.explode(F.array_distinct(F.array(block(first), block(last)))))
            .repartition(partitions, *keys, "_block")
            .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                    F.lit(per_window).cast("bigint"))))
            .withColumn("_end", F.col("_pane") + F.col("_i") * F.lit(slide_us)).drop("_i")
            .where(block(F.col("_end")) == F.col("_block")))
