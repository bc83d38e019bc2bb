"""Lasting typed tables of all feeds, filed by event date and grown by portions.

A portion is what a feed received in one go, such as a day.  Its rows lie below
``portion=<name>`` and there by the date of the event, so a late line joins its
earlier date when the table is read.  Archiving a portion again, after a run that
broke off or by mistake, replaces just what that portion brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What tells the portions of each feed apart, as SQL: the day of arrival, for log lines the day
#: in the name of their file.
PORTIONS = {
    "behavior_topic": "cast(to_date(kafka_ts) as string)",
    "access_lines": r"regexp_extract(log_file, r'([0-9]{8})[^/]*$', 1)",
    "login_lines": "cast(to_date(recv_ts) as string)",
    "order_lines": "cast(to_date(recv_ts) as string)",
}


def archived(spark: SparkSession, feed: str, root: str) -> DataFrame:
    """The typed table of a feed, with ``event_date`` and ``portion``."""
    return spark.read.option("basePath", f"{root}/{feed}").parquet(f"{root}/{feed}")


def quarantined(spark: SparkSession, feed: str, root: str) -> DataFrame:
    """The malformed rows of a feed, with their ``portion``."""
    return spark.read.parquet(f"{root}/quarantine/{feed}")


def records_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Archived records per feed and event date."""
    counts = [archived(spark, feed, root).groupBy("event_date").agg(F.count("*").alias("records"))
              .select(F.lit(feed).alias("table_name"), "event_date", "records") for feed in PORTIONS]
    return counts[0].union(counts[1]).union(counts[2]).union(counts[3])
