"""Login jobs as functions of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvigil.plans import logins
from shopvigil.session import ensure_utc
from shopvigil.sources import read_login_lines


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_login_lines(spark, base_dir)


def login_fail_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of two or more failed sign-ins per user (2 s timers)."""
    return logins.login_fail_bursts(_lines(spark, base_dir))


def login_fail_bursts_min3(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same monitor reporting only bursts of three or more failures."""
    return logins.login_fail_bursts(_lines(spark, base_dir), min_count=3)


def ip_fail_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of failed sign-ins keyed by client address instead of user."""
    return logins.ip_fail_bursts(_lines(spark, base_dir))


def login_fail_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failed sign-in directly followed by another failure within two seconds."""
    return logins.login_fail_pairs(_lines(spark, base_dir))


def ip_fail_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directly consecutive failed sign-ins from one address within two seconds."""
    return logins.ip_fail_pairs(_lines(spark, base_dir))


def login_fail_then_success(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure bursts followed within ten minutes by a successful sign-in."""
    return logins.login_fail_then_success(_lines(spark, base_dir))


def login_risk_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per attacked user: burst and pair warnings, failures and failing addresses."""
    return logins.login_risk_users(_lines(spark, base_dir))


def login_outcomes_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed, successful and other sign-ins per hour, with failing users and addresses."""
    return logins.login_outcomes_hourly(_lines(spark, base_dir))


def attack_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed sign-ins joined into attacks across users and addresses."""
    return logins.attack_incidents(_lines(spark, base_dir))
