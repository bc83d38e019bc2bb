"""Replay stored raw lines through ingest and all five monitors for a span of days.

Each result table is partitioned by ``day``, the UTC day of the event time that
its rows are about, and a backfill rewrites exactly the days of its span.  Lines
are chosen by event time, whenever they arrived.  Windows, bursts and deadlines
at the span's edges also see the events up to ``MARGIN`` outside it, so a day is
the same whether it is written alone or with all others.  The raw text is parsed
once: the typed events are stored in a scratch folder that all monitors read.

Malformed lines are set aside under the day of their arrival.  Access-log lines
carry no arrival time, so their malformed ones have no day, and every backfill
rewrites them all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvigil.plans import ingest, items, logins, orders, traffic
from shopvigil.session import scratch_path
from shopvigil.sources import read_raw

#: At least as long as any monitor's window, horizon or deadline.
MARGIN = dt.timedelta(hours=1)

_TYPED = {
    "behavior_events": ("behavior_topic", ingest.behavior_table),
    "requests": ("access_lines", ingest.access_table),
    "login_events": ("login_lines", ingest.login_table),
    "order_events": ("order_lines", ingest.order_table),
}


def _between(column: str, start: dt.date | dt.datetime | None,
             end: dt.date | dt.datetime | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end))
    return cond


def _midnight(day: dt.date | None, shift: dt.timedelta) -> dt.datetime | None:
    return None if day is None else dt.datetime.combine(day, dt.time(), dt.timezone.utc) + shift


def backfill_tables(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                    end: dt.date | None = None) -> dict[str, DataFrame]:
    """Rows of every result table for the days from ``start`` up to, not including, ``end``."""
    folder = scratch_path(spark, "typed")
    raw = {name: read_raw(spark, base_dir, name) for name, _ in _TYPED.values()}
    typed = {}
    for name, (source, parse) in _TYPED.items():
        near = _between("ts", _midnight(start, -MARGIN), _midnight(end, MARGIN))
        parse(raw[source]).where(near).write.parquet(f"{folder}/{name}")
        typed[name] = spark.read.parquet(f"{folder}/{name}")
    views = typed["behavior_events"].where(F.col("behavior") == F.lit(items.PAGE_VIEW))
    results = {
        **{name: (events, "ts") for name, events in typed.items()},
        "hot_items": (items.rank_items(views), "window_end"),
        "hot_urls": (traffic.rank_hits(typed["requests"]), "window_end"),
        "login_fail_bursts": (logins.burst_warnings(typed["login_events"]), "first_fail_ts"),
        "login_fail_pairs": (logins.pair_warnings(typed["login_events"]), "first_fail_ts"),
        "order_pay_status": (orders.pay_status(typed["order_events"]), "create_ts"),
    }
    tables = {name: table.withColumn("day", F.to_date(about)) for name, (table, about) in results.items()}
    tables["quarantine"] = _quarantine(raw)
    return {name: table.where(_between("day", start, end) | F.col("day").isNull())
            for name, table in tables.items()}


def _quarantine(raw: dict[str, DataFrame]) -> DataFrame:
    """Malformed units of all raw tables with the day of their arrival."""
    def part(name: str, locator: Column, text: str, day: Column) -> DataFrame:
        return ingest.malformed_units(raw[name], name).select(
            F.lit(name).alias("table_name"), locator.alias("locator"), F.col(text).alias("raw"),
            day.alias("day"))

    sequence = F.col("recv_seq").cast("string")
    return (part("behavior_topic", F.concat_ws(":", "kafka_partition", "kafka_offset"), "value",
                 F.to_date("kafka_ts"))
            .unionByName(part("access_lines", F.concat_ws(":", "log_file", "line_no"), "line",
                              F.lit(None).cast("date")))
            .unionByName(part("login_lines", sequence, "line", F.to_date("recv_ts")))
            .unionByName(part("order_lines", sequence, "line", F.to_date("recv_ts"))))


def backfill(spark: SparkSession, base_dir: str, out_dir: str, start: dt.date | None = None,
             end: dt.date | None = None) -> DataFrame:
    """Rewrite every result table's days for the span; return rows per table and day.

    A day for which the span has no rows keeps what was stored for it.
    """
    summaries = []
    for name, table in backfill_tables(spark, base_dir, start, end).items():
        path = f"{out_dir}/{name}"
        (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(path))
        written = spark.read.schema(table.schema).parquet(path).where(
            _between("day", start, end) | F.col("day").isNull())
        summaries.append(written.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"), "day", "rows"))
    result = summaries[0]
    for more in summaries[1:]:
        result = result.unionByName(more)
    return result
