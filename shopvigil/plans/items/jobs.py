"""Behaviour-topic jobs as functions of ``(spark, base_dir)``.

``base_dir`` holds the raw tables as ``<name>.parquet``; each function reads
what it needs and returns the result DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvigil.plans import items
from shopvigil.session import ensure_utc
from shopvigil.sources import read_behavior_topic


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_behavior_topic(spark, base_dir)


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 items by views per hour-long window sliding by five minutes."""
    return items.hot_items(_topic(spark, base_dir))


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The printed leaderboard block of each hot-items window."""
    return items.hot_items_report(_topic(spark, base_dir))


def item_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views of every item in every sliding hour, before ranking."""
    return items.item_window_counts(_topic(spark, base_dir))


def hot_items_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 items per day-long window sliding by two hours."""
    return items.hot_items(_topic(spark, base_dir), size="1 day", slide="2 hours")


def hot_items_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 items per calendar hour (tumbling windows)."""
    return items.hot_items(_topic(spark, base_dir), size="1 hour", slide="1 hour")


def hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 categories by views per hour-long window sliding by five minutes."""
    return items.hot_categories(_topic(spark, base_dir))


def hot_items_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 items within each category per sliding hour."""
    return items.hot_items_per_category(_topic(spark, base_dir))


def top_bought_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 items by purchases per sliding hour."""
    return items.top_bought_items(_topic(spark, base_dir))


def top_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 users by views per sliding hour: crawlers and automated clients."""
    return items.top_viewers(_topic(spark, base_dir))


def behavior_mix_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct users per hour and behaviour value."""
    return items.behavior_mix_hourly(_topic(spark, base_dir))


def user_behavior_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user behaviour counts, distinct items and categories, span and active days."""
    return items.user_behavior_features(_topic(spark, base_dir))


def category_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views to purchases per category and day."""
    return items.category_funnel_daily(_topic(spark, base_dir))


def view_to_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from a user's first view of an item to their first purchase of it."""
    return items.view_to_purchase(_topic(spark, base_dir))
