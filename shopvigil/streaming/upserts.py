"""Continuously maintained result tables (upserts) without a table format.

Without a transactional table format on the cluster, the tables are kept
merge-on-read: every micro-batch appends its changes, keyed by batch id so
that a replayed batch rewrites the same files, and reading the table folds
the changes into one row per key.  Changes are small (the keys a batch
touched); folding is one aggregation keyed like the table.

* ``item_counts``: per ``(window_end, item_id)`` view-count deltas; the
  table is their sum.  Late views are never dropped: they add to their
  earlier windows.  Copies of a record (same partition, offset and broker
  time) are removed by a streaming dedup before counting.
* ``order_status``: per create, a new version of its status whenever a batch
  brings events of its order; the table is the latest version per create,
  with ``pending`` turned to ``timeout`` once any line seen carries a time at
  or past the create's deadline (or the input has ended).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopvigil.operators.durations import to_micros
from shopvigil.operators.windows import window_counts
from shopvigil.plans import orders
from shopvigil.plans.ingest import behavior_table, order_table
from shopvigil.streaming.batches import BATCH_COLUMN, read_batches, write_batch
from shopvigil.streaming.ingest import dedup_records

ITEM_COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("item_id", T.LongType()), T.StructField("view_count", T.LongType()),
])


def start_item_counts(raw_stream: DataFrame, root: str, size: str = "1 hour",
                      slide: str = "5 minutes", trigger: dict | None = None, compact_every: int = 20) -> StreamingQuery:
    """Merge per-window item view counts into the table under ``root``.

    Every ``compact_every`` batches the table so far is written as a
    snapshot, so reading it folds one snapshot and the deltas after it.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        views = behavior_table(batch).where(F.col("behavior") == F.lit("pv")).select("item_id", "ts")
        deltas = window_counts(views, ["item_id"], size=size, slide=slide, count_name="view_count")
        write_batch(deltas, f"{root}/deltas", batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            write_batch(read_item_counts(spark, root, upto=batch_id), f"{root}/snapshots", batch_id)

    writer = (dedup_records(raw_stream).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{root}/checkpoint"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_item_counts(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """The table as of batch ``upto`` (default: latest): one row per window and item.

    Folds the newest snapshot before ``upto`` (any, without ``upto``) with
    the deltas after it up to ``upto``, so a replayed compaction at batch
    ``k`` never reads its own earlier attempt.
    """
    with_batch = T.StructType([*ITEM_COUNTS_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    snapshots = read_batches(spark, f"{root}/snapshots", with_batch)
    deltas = read_batches(spark, f"{root}/deltas", with_batch)
    if upto is not None:
        snapshots = snapshots.where(F.col(BATCH_COLUMN) < upto)
        deltas = deltas.where(F.col(BATCH_COLUMN) <= upto)
    latest = snapshots.agg(F.max(BATCH_COLUMN)).first()[0]
    if latest is None:
        parts = deltas
    else:
        parts = snapshots.where(F.col(BATCH_COLUMN) == latest).unionByName(
            deltas.where(F.col(BATCH_COLUMN) > latest))
    return parts.groupBy("window_start", "window_end", "item_id").agg(
        F.sum("view_count").alias("view_count"))


STATUS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("create_seq", T.LongType()),
    T.StructField("create_ts", T.TimestampType()), T.StructField("pay_ts", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("version", T.LongType()),
])
PENDING = "pending"
_CLOCK = T.StructType([T.StructField("max_us", T.LongType())])


def start_order_status(raw_stream: DataFrame, root: str, deadline: str = "600 seconds",
                       trigger: dict | None = None, compact_every: int = 20) -> StreamingQuery:
    """Merge each create's current payment status into the table under ``root``.

    Every well-formed line is kept, however late.  A batch re-derives the
    status of every create of the orders it touched from all their events.
    Every ``compact_every`` batches the latest version of every create is
    written as a snapshot, so reading folds one snapshot and later versions.
    """
    deadline_us = to_micros(deadline)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = order_table(batch)
        write_batch(fresh, f"{root}/events", batch_id)
        events = spark.read.parquet(f"{root}/events").where(F.col(BATCH_COLUMN) <= batch_id).drop(
            BATCH_COLUMN)
        touched = fresh.select("order_id").distinct()
        history = events.join(touched, "order_id", "left_semi")
        seen_max = events.agg(F.max(F.unix_micros("ts"))).first()[0]
        matched = orders.creates_with_next_pay(history)
        gap = F.unix_micros("next_pay_ts") - F.unix_micros("create_ts")
        paid = F.coalesce(F.col("next_pay_ts").isNotNull() & (gap < F.lit(deadline_us)), F.lit(False))
        passed = F.unix_micros("create_ts") + F.lit(deadline_us) <= F.lit(seen_max)
        versions = matched.select(
            "order_id", "create_seq", "create_ts", F.when(paid, F.col("next_pay_ts")).alias("pay_ts"),
            F.when(paid, F.lit(orders.PAID)).when(passed, F.lit(orders.TIMEOUT))
            .otherwise(F.lit(PENDING)).alias("status"),
            F.lit(batch_id).cast("bigint").alias("version"))
        write_batch(versions, f"{root}/versions", batch_id)
        spark.createDataFrame([(seen_max,)], _CLOCK).write.mode("overwrite").parquet(
            f"{root}/clock/{BATCH_COLUMN}={batch_id}")
        if compact_every and batch_id % compact_every == compact_every - 1:
            write_batch(_latest_versions(spark, root, upto=batch_id), f"{root}/snapshots", batch_id)

    writer = raw_stream.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", f"{root}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _latest_versions(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Latest version of every create: the newest snapshot before ``upto``
    (any, without ``upto``) folded with the versions after it."""
    with_batch = T.StructType([*STATUS_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    snapshots = read_batches(spark, f"{root}/snapshots", with_batch)
    versions = read_batches(spark, f"{root}/versions", with_batch)
    if upto is not None:
        snapshots = snapshots.where(F.col(BATCH_COLUMN) < upto)
        versions = versions.where(F.col(BATCH_COLUMN) <= upto)
    latest_snapshot = snapshots.agg(F.max(BATCH_COLUMN)).first()[0]
    if latest_snapshot is not None:
        versions = snapshots.where(F.col(BATCH_COLUMN) == latest_snapshot).unionByName(
            versions.where(F.col(BATCH_COLUMN) > latest_snapshot))
    newest = Window.partitionBy("create_seq").orderBy(F.col("version").desc())
    return (versions.withColumn("_r", F.row_number().over(newest)).where("_r = 1")
            .select(*STATUS_SCHEMA.fieldNames()))


def read_order_status(spark: SparkSession, root: str, deadline: str = "600 seconds",
                      input_ended: bool = False) -> DataFrame:
    """The current table: the latest status of each create."""
    latest = _latest_versions(spark, root)
    now = read_batches(spark, f"{root}/clock", _CLOCK).agg(F.max("max_us")).first()[0]
    passed = F.unix_micros("create_ts") + F.lit(to_micros(deadline)) <= F.lit(now).cast("bigint")
    if input_ended:
        passed = F.lit(True)
    status = F.when((F.col("status") == F.lit(PENDING)) & F.coalesce(passed, F.lit(False)),
                    F.lit(orders.TIMEOUT)).otherwise(F.col("status"))
    return latest.select("order_id", "create_seq", "create_ts", "pay_ts", status.alias("status"))
