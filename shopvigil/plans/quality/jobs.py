"""Input-quality jobs as functions of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvigil.plans import quality
from shopvigil.session import ensure_utc
from shopvigil.sources import read_raw

RAW_TABLES = ("behavior_topic", "access_lines", "login_lines", "order_lines")


def _raw(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_raw(spark, base_dir, name) for name in RAW_TABLES]


def malformed_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units read and rejected per raw table."""
    return quality.malformed_line_counts(*_raw(spark, base_dir))


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every malformed unit of the four raw tables with its locator and raw text."""
    return quality.quarantined_lines(*_raw(spark, base_dir))


def behavior_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: arrival lag behind event time and out-of-order records."""
    ensure_utc(spark)
    return quality.behavior_arrival_lag(read_raw(spark, base_dir, "behavior_topic"))


def late_behavior_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour records behind the topic's event-time watermark (delay 0)."""
    ensure_utc(spark)
    return quality.late_behavior_rows(read_raw(spark, base_dir, "behavior_topic"))


def late_access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines at or behind their file's 60-second watermark."""
    ensure_utc(spark)
    return quality.late_access_lines(read_raw(spark, base_dir, "access_lines"))


def late_login_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-in lines at or behind the one-second watermark."""
    ensure_utc(spark)
    return quality.late_login_lines(read_raw(spark, base_dir, "login_lines"))


def late_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines at or behind the one-second watermark."""
    ensure_utc(spark)
    return quality.late_order_lines(read_raw(spark, base_dir, "order_lines"))


def backfill_all_monitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay everything stored through ingest and the five monitors.

    The result tables are written below ``spark.checkpoint.dir``; the returned
    rows count what each table holds per day.
    """
    from shopvigil.plans.backfill import backfill
    from shopvigil.session import scratch_path
    ensure_utc(spark)
    return backfill(spark, base_dir, scratch_path(spark, "backfill"))
