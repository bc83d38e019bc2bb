"""Access-log jobs as functions of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvigil.plans import traffic
from shopvigil.session import ensure_utc
from shopvigil.sources import read_access_lines


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_access_lines(spark, base_dir)


def hot_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 URLs by hits per minute-long window sliding by five seconds."""
    return traffic.hot_urls(_lines(spark, base_dir))


def hot_urls_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The printed leaderboard block of each hot-URL window."""
    return traffic.hot_urls_report(_lines(spark, base_dir))


def hot_urls_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 URLs per day-long window sliding by two hours."""
    return traffic.hot_urls(_lines(spark, base_dir), size="1 day", slide="2 hours")


def url_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits of every URL in every sliding minute, before ranking."""
    return traffic.url_window_counts(_lines(spark, base_dir))


def hot_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 client addresses by requests per sliding minute."""
    return traffic.hot_ips(_lines(spark, base_dir))


def busy_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses with at least 30 requests in a sliding minute, with their distinct URLs."""
    return traffic.busy_ips(_lines(spark, base_dir))


def site_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits, distinct URLs and distinct addresses per sliding minute."""
    return traffic.site_traffic(_lines(spark, base_dir))


def approx_hot_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate top 5 URLs per sliding minute with bounded count error."""
    return traffic.approx_hot_urls(_lines(spark, base_dir))


def crawler_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of addresses that ask for many URLs at a steady rate."""
    return traffic.crawler_sessions(_lines(spark, base_dir))


def search_terms_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches and searching addresses per day and term."""
    return traffic.search_terms_daily(_lines(spark, base_dir))


def page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages visitors ask for after each page, and how often."""
    return traffic.page_flow(_lines(spark, base_dir))
