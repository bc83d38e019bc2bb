"""Order jobs as functions of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvigil.plans import orders
from shopvigil.session import ensure_utc
from shopvigil.sources import read_order_lines


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_order_lines(spark, base_dir)


def order_pay_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid within ten minutes or timed out, per create."""
    return orders.order_pay_status(_lines(spark, base_dir))


def order_pay_status_15m(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same monitor with a fifteen-minute deadline."""
    return orders.order_pay_status(_lines(spark, base_dir), deadline="900 seconds")


def orders_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates paid within ten minutes, labelled as paid orders."""
    return orders.orders_paid(_lines(spark, base_dir))


def orders_timed_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates not paid within ten minutes, labelled as timeout orders."""
    return orders.orders_timed_out(_lines(spark, base_dir))


def late_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed-out creates whose first following pay came after the deadline."""
    return orders.late_payments(_lines(spark, base_dir))


def orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pays with no create of the order before them."""
    return orders.orphan_payments(_lines(spark, base_dir))


def duplicate_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders paid more than once, for double-charge review."""
    return orders.duplicate_payments(_lines(spark, base_dir))


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order: creates, pays, other events and first/last times."""
    return orders.order_lifecycle(_lines(spark, base_dir))


def order_conversion_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates per hour, how many were paid within ten minutes, and the share."""
    return orders.order_conversion_hourly(_lines(spark, base_dir))


def order_pay_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time to pay, per day."""
    return orders.order_pay_delay_quantiles(_lines(spark, base_dir))


def order_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each day's order creations ended: paid in time, paid late, never paid."""
    return orders.order_funnel_daily(_lines(spark, base_dir))
