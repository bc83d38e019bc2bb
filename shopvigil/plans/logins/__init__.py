"""Sign-in attack detection over received login lines.

Events are well-formed lines (a line received twice is two events), ordered
per user (or per address) by ``(ts, recv_seq)``.  A failure is an event whose
type is exactly ``fail``; every other type, including ``FAIL`` or a quoted
``"fail"``, is not a failure and, for bursts, resets the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvigil.operators.components import checkpointed, connected_components
from shopvigil.operators.durations import to_micros
from shopvigil.operators.sequences import consecutive_pairs, failure_bursts, followed_by
from shopvigil.operators.sessions import with_session_start
from shopvigil.plans.ingest import login_table

FAILURE = "fail"
SUCCESS = "success"

# Warning texts of the monitors: "N consecutive login failures within 2 s"
# (burst: prefix + count + suffix) and "2 consecutive login failures within
# 2 s!" (pair).
BURST_MESSAGE_PREFIX = "2秒内连续登陆失败"
BURST_MESSAGE_SUFFIX = "次"
PAIR_MESSAGE = "在2秒内连续2次登陆失败！"


def _is_failure() -> Column:
    return F.col("event_type") == F.lit(FAILURE)


def burst_message(count: Column) -> Column:
    return F.concat(F.lit(BURST_MESSAGE_PREFIX), count.cast("string"), F.lit(BURST_MESSAGE_SUFFIX))


def fail_bursts(events: DataFrame, key: str = "user_id", horizon: str = "2 seconds",
                min_count: int = 2, extra_aggs=()) -> DataFrame:
    """Bursts of failures per ``key`` with first and last failure and size."""
    return failure_bursts(events, [key], _is_failure(), horizon=horizon,
                          min_count=min_count, ts="ts", seq="recv_seq",
                          payload=["user_id"], extra_aggs=extra_aggs)


def login_fail_bursts(raw: DataFrame, horizon: str = "2 seconds", min_count: int = 2) -> DataFrame:
    """One warning per reported burst of a user's failed sign-ins."""
    return burst_warnings(login_table(raw), horizon, min_count)


def burst_warnings(events: DataFrame, horizon: str = "2 seconds", min_count: int = 2) -> DataFrame:
    """The burst warnings of typed sign-in ``events``."""
    bursts = fail_bursts(events, "user_id", horizon, min_count)
    return bursts.select("user_id", F.col("first_ts").alias("first_fail_ts"),
                         F.col("last_ts").alias("last_fail_ts"), "fail_count",
                         burst_message(F.col("fail_count")).alias("message"))


def ip_fail_bursts(raw: DataFrame, horizon: str = "2 seconds", min_count: int = 2) -> DataFrame:
    """Bursts keyed by client address: one address failing against many accounts."""
    bursts = fail_bursts(login_table(raw), "ip", horizon, min_count,
                         extra_aggs=[F.count_distinct("user_id").alias("distinct_users")])
    return bursts.select("ip", F.col("first_ts").alias("first_fail_ts"),
                         F.col("last_ts").alias("last_fail_ts"), "fail_count", "distinct_users",
                         burst_message(F.col("fail_count")).alias("message"))


def fail_pairs(events: DataFrame, key: str, within: str = "2 seconds") -> DataFrame:
    return consecutive_pairs(events, [key], _is_failure(), _is_failure(), within,
                             ts="ts", seq="recv_seq", payload=["user_id"])


def login_fail_pairs(raw: DataFrame, within: str = "2 seconds") -> DataFrame:
    """Every failure directly followed by another failure of the user within 2 s."""
    return pair_warnings(login_table(raw), within)


def pair_warnings(events: DataFrame, within: str = "2 seconds") -> DataFrame:
    """The pair warnings of typed sign-in ``events``."""
    pairs = fail_pairs(events, "user_id", within)
    return pairs.select("user_id", F.col("first.recv_seq").alias("first_seq"),
                        F.col("second.recv_seq").alias("second_seq"),
                        F.col("first.ts").alias("first_fail_ts"),
                        F.col("second.ts").alias("second_fail_ts"),
                        F.lit(PAIR_MESSAGE).alias("message"))


def ip_fail_pairs(raw: DataFrame, within: str = "2 seconds") -> DataFrame:
    """Directly consecutive failures from one address, whatever the accounts."""
    pairs = fail_pairs(login_table(raw), "ip", within)
    return pairs.select("ip", F.col("first.recv_seq").alias("first_seq"),
                        F.col("second.recv_seq").alias("second_seq"),
                        F.col("first.user_id").alias("first_user_id"),
                        F.col("second.user_id").alias("second_user_id"),
                        F.col("first.ts").alias("first_fail_ts"),
                        F.col("second.ts").alias("second_fail_ts"))


def login_fail_then_success(raw: DataFrame, within: str = "600 seconds") -> DataFrame:
    """Bursts followed by the user's next successful sign-in within ``within``.

    The success is the first ``success`` after the burst's last reported
    failure in ``(ts, recv_seq)`` order; bursts whose next success comes
    later (or never) give no row.
    """
    events = login_table(raw)
    bursts = fail_bursts(events, "user_id")
    # A marker per burst at its last failure's position; the first success
    # after the marker is the one sought.
    markers = bursts.select("user_id", F.col("last_ts").alias("ts"),
                            F.col("last_seq").alias("recv_seq"),
                            F.col("first_ts").alias("b_first_ts"), "fail_count",
                            F.lit(None).cast("string").alias("ip"), F.lit(True).alias("_marker"))
    successes = events.where(F.col("event_type") == F.lit(SUCCESS)).select(
        "user_id", "ts", "recv_seq", F.lit(None).cast("timestamp").alias("b_first_ts"),
        F.lit(None).cast("bigint").alias("fail_count"), "ip", F.lit(False).alias("_marker"))
    matched = followed_by(markers.unionByName(successes), ["user_id"], F.col("_marker"),
                          ~F.col("_marker"), ts="ts", seq="recv_seq",
                          payload=["ip", "b_first_ts", "fail_count"])
    within_us = to_micros(within)
    gap = F.unix_micros(F.col("next.ts")) - F.unix_micros(F.col("start.ts"))
    return matched.where(F.col("next").isNotNull() & (gap < F.lit(within_us))).select(
        "user_id", F.col("start.b_first_ts").alias("first_fail_ts"),
        F.col("start.ts").alias("last_fail_ts"), F.col("start.fail_count").alias("fail_count"),
        F.col("next.ts").alias("success_ts"), F.col("next.ip").alias("success_ip"))


def login_risk_users(raw: DataFrame) -> DataFrame:
    """Per user with at least one burst: warnings, failures and addresses."""
    events = login_table(raw)
    bursts = (fail_bursts(events, "user_id").groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("burst_warnings"), F.max("fail_count").alias("max_burst")))
    pairs = fail_pairs(events, "user_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("pair_warnings"))
    failures = events.where(_is_failure()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("ip").alias("distinct_fail_ips"))
    joined = bursts.join(pairs, "user_id", "left").join(failures, "user_id", "left")
    return joined.select("user_id", "burst_warnings",
                         F.coalesce("pair_warnings", F.lit(0)).cast("bigint").alias("pair_warnings"),
                         "failures", "distinct_fail_ips", "max_burst")


def attack_incidents(raw: DataFrame, within: str = "60 seconds") -> DataFrame:
    """Failed sign-ins joined into incidents that span users and addresses.

    Failures of one user, or from one address, less than ``within`` apart belong
    together.  So do all in a row of such failures, which makes a session; an incident is
    what sessions of users and of addresses have in common.  Each session goes by
    its smallest ``recv_seq``, and so does the incident.
    """
    failures = login_table(raw).where(_is_failure()).select("recv_seq", "user_id", "ip", "ts")
    for key in ("user_id", "ip"):
        failures = with_session_start(failures, [key], within).withColumnRenamed("session_start", f"{key}_since")
    failures = checkpointed(failures)
    named = failures
    for key in ("user_id", "ip"):
        session = [key, f"{key}_since"]
        named = named.join(failures.groupBy(*session).agg(F.min("recv_seq").alias(f"by_{key}")), session)
    named = checkpointed(named.select("recv_seq", "user_id", "ip", "ts", "by_user_id", "by_ip"))
    joined = connected_components(named.select(F.col("by_user_id").alias("a"), F.col("by_ip").alias("b")))
    return (named.join(joined, F.col("by_user_id") == F.col("id"), "left")
            .groupBy(F.coalesce("component_id", "by_user_id").alias("incident_id")).agg(
                F.min("ts").alias("first_fail_ts"), F.max("ts").alias("last_fail_ts"), F.count("*").alias("failures"),
                F.count_distinct("user_id").alias("users"), F.count_distinct("ip").alias("ips"))
            .where(F.col("failures") >= 2))


def login_outcomes_hourly(raw: DataFrame) -> DataFrame:
    """Failed, successful and other sign-ins per UTC hour, with failing users and addresses."""
    events = login_table(raw)
    fail = _is_failure()
    return events.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count_if(fail).alias("fails"),
        F.count_if(F.col("event_type") == F.lit(SUCCESS)).alias("successes"),
        F.count_if(~fail & (F.col("event_type") != F.lit(SUCCESS))).alias("others"),
        F.count_distinct(F.when(fail, F.col("user_id"))).alias("failing_users"),
        F.count_distinct(F.when(fail, F.col("ip"))).alias("failing_ips"))


def write_warnings(warnings: DataFrame, path: str, day_of: str = "first_fail_ts") -> None:
    """Write login warnings labelled ``warning``, partitioned by day."""
    from shopvigil.sources.sinks import WARNING_LABEL, labelled, write_table
    write_table(labelled(warnings, WARNING_LABEL), path, day_of)
