"""Shopper jobs as functions of ``(spark, base_dir)`` over the stored behaviour topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvigil.plans import shoppers
from shopvigil.session import ensure_utc
from shopvigil.sources import read_behavior_topic


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_behavior_topic(spark, base_dir)


def shopping_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users' visits with their views, carts, favourites and purchases."""
    return shoppers.shopping_sessions(_topic(spark, base_dir))


def user_retention_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users of each first day come back on each later day."""
    return shoppers.user_retention_daily(_topic(spark, base_dir))


def user_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """All users in four segments of similar shopping behaviour."""
    return shoppers.user_segments(_topic(spark, base_dir))


def next_day_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's chance of buying on the last day, learned from the days before."""
    return shoppers.next_day_buyers(_topic(spark, base_dir))
