"""Ingest jobs as functions of ``(spark, base_dir)``: the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvigil.plans import ingest
from shopvigil.session import ensure_utc
from shopvigil.sources import (
    read_access_lines, read_behavior_topic, read_login_lines, read_order_lines,
)


def behavior_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed behaviour records, one per partition and offset."""
    ensure_utc(spark)
    return ingest.behavior_table(read_behavior_topic(spark, base_dir))


def access_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed requests, one per well-formed log line."""
    ensure_utc(spark)
    return ingest.access_table(read_access_lines(spark, base_dir))


def login_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sign-in events, one per well-formed received line."""
    ensure_utc(spark)
    return ingest.login_table(read_login_lines(spark, base_dir))


def order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order events, one per well-formed received line."""
    ensure_utc(spark)
    return ingest.order_table(read_order_lines(spark, base_dir))


def behavior_lines_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyless messages that publishing the stored behaviour lines writes.

    ``shopvigil.sources.topic.publish`` sends them to a topic; this returns
    the rows themselves.
    """
    from shopvigil.sources.topic import behavior_messages
    ensure_utc(spark)
    return behavior_messages(read_behavior_topic(spark, base_dir))
