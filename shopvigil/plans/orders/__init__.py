"""Order payment monitoring over received order-event lines.

Events are well-formed lines (a line received twice is two events), ordered
per order by ``(ts, recv_seq)``.  A create is an event whose type is exactly
``create`` and a pay exactly ``pay``; other types are skipped and never break
a match.  Every create gets one result: ``paid`` when its first following
pay comes less than the deadline later, otherwise ``timeout`` (the end of
input passes every deadline).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvigil.operators.durations import to_micros
from shopvigil.operators.sequences import followed_by, with_key_extremes
from shopvigil.plans.ingest import order_table

CREATE = "create"
PAY = "pay"
PAID = "paid"
TIMEOUT = "timeout"

# Result texts and output labels of the order monitor: main output for paid
# orders, side output for timed-out orders.
PAID_MESSAGE = "pay successfully!"
TIMEOUT_MESSAGE = "timeout!"
PAID_LABEL = "pay order"
TIMEOUT_LABEL = "timeout order"

DEADLINE = "600 seconds"


def _type_is(value: str) -> Column:
    return F.col("event_type") == F.lit(value)


def creates_with_next_pay(events: DataFrame) -> DataFrame:
    """Every create with its first following pay (null when none follows).

    Columns ``order_id, create_seq, create_ts, next_pay_ts, next_pay_seq``.
    """
    matched = followed_by(events, ["order_id"], _type_is(CREATE), _type_is(PAY),
                          ts="ts", seq="recv_seq")
    return matched.select("order_id", F.col("start.recv_seq").alias("create_seq"),
                          F.col("start.ts").alias("create_ts"),
                          F.col("next.ts").alias("next_pay_ts"),
                          F.col("next.recv_seq").alias("next_pay_seq"))


def pay_status(events: DataFrame, deadline: str = DEADLINE) -> DataFrame:
    """Paid or timeout per create, with the matched pay's time for paid rows."""
    deadline_us = to_micros(deadline)
    matched = creates_with_next_pay(events)
    gap = F.unix_micros("next_pay_ts") - F.unix_micros("create_ts")
    paid = F.col("next_pay_ts").isNotNull() & (gap < F.lit(deadline_us))
    return matched.select(
        "order_id", "create_seq", "create_ts",
        F.when(paid, F.col("next_pay_ts")).alias("pay_ts"),
        F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"),
        F.when(paid, F.lit(PAID_MESSAGE)).otherwise(F.lit(TIMEOUT_MESSAGE)).alias("message"))


def order_pay_status(raw: DataFrame, deadline: str = DEADLINE) -> DataFrame:
    """For every create: paid within ``deadline`` or timed out."""
    return pay_status(order_table(raw), deadline)


def orders_paid(raw: DataFrame, deadline: str = DEADLINE) -> DataFrame:
    """The monitor's main output: creates paid in time, labelled."""
    status = order_pay_status(raw, deadline)
    return status.where(F.col("status") == F.lit(PAID)).select(
        F.lit(PAID_LABEL).alias("label"), "order_id", "create_seq", "create_ts", "pay_ts", "message")


def orders_timed_out(raw: DataFrame, deadline: str = DEADLINE) -> DataFrame:
    """The monitor's side output: creates not paid in time, with their deadline."""
    status = order_pay_status(raw, deadline)
    deadline_ts = F.timestamp_micros(F.unix_micros("create_ts") + F.lit(to_micros(deadline)))
    return status.where(F.col("status") == F.lit(TIMEOUT)).select(
        F.lit(TIMEOUT_LABEL).alias("label"), "order_id", "create_seq", "create_ts",
        deadline_ts.alias("deadline_ts"), "message")


def late_payments(raw: DataFrame, deadline: str = DEADLINE) -> DataFrame:
    """Timed-out creates whose first following pay came at or after the deadline."""
    deadline_us = to_micros(deadline)
    matched = creates_with_next_pay(order_table(raw))
    delay_us = F.unix_micros("next_pay_ts") - F.unix_micros("create_ts")
    return matched.where(F.col("next_pay_ts").isNotNull() & (delay_us >= F.lit(deadline_us))).select(
        "order_id", "create_seq", "create_ts", F.col("next_pay_ts").alias("pay_ts"),
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))


def orphan_payments(raw: DataFrame) -> DataFrame:
    """Pays with no create of the order before them in ``(ts, recv_seq)`` order.

    Only the first and last create of each order matter.
    """
    ends = with_key_extremes(order_table(raw), ["order_id"], _type_is(CREATE), ts="ts", seq="recv_seq",
                             payload=["event_type"])
    event, first, last = F.col("event"), F.col("first"), F.col("last")
    # One condition on both sides of the join: a filter on the events alone would be moved below
    # their shuffle, which is then no longer shared.
    orphan = F.when(first.isNull() | (first > event), event["event_type"] == F.lit(PAY))
    return ends.where(orphan).select(
        "order_id", event["recv_seq"].alias("pay_seq"), event["ts"].alias("pay_ts"),
        F.coalesce(last > event, F.lit(False)).alias("has_later_create"))


def duplicate_payments(raw: DataFrame) -> DataFrame:
    """Orders with two or more pay events."""
    pays = order_table(raw).where(_type_is(PAY))
    per_order = pays.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pay_count"), F.min("ts").alias("first_pay_ts"),
        F.max("ts").alias("last_pay_ts"), F.count_distinct("ts").alias("distinct_pay_seconds"))
    return per_order.where(F.col("pay_count") >= 2)


def order_lifecycle(raw: DataFrame) -> DataFrame:
    """One summary row per order: creates, pays, others and first/last times."""
    events = order_table(raw)
    create, pay = _type_is(CREATE), _type_is(PAY)
    return events.groupBy("order_id").agg(
        F.count_if(create).alias("creates"), F.count_if(pay).alias("pays"),
        F.count_if(~create & ~pay).alias("others"),
        F.min(F.when(create, F.col("ts"))).alias("first_create_ts"),
        F.min(F.when(pay, F.col("ts"))).alias("first_pay_ts"),
        F.min("ts").alias("first_event_ts"), F.max("ts").alias("last_event_ts"))


def order_conversion_hourly(raw: DataFrame, deadline: str = DEADLINE) -> DataFrame:
    """Creates per UTC hour, how many were paid in time, and the paid share."""
    status = order_pay_status(raw, deadline)
    hourly = status.groupBy(F.date_trunc("hour", "create_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count_if(F.col("status") == F.lit(PAID)).alias("paid"),
        F.count_if(F.col("status") == F.lit(TIMEOUT)).alias("timeouts"))
    return hourly.withColumn("paid_ratio", F.col("paid") / F.col("creates"))


def order_pay_delay_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of create-to-pay delay per day.

    ``percentile_approx`` keeps a mergeable quantile summary per day, so a
    busy day is never gathered in one place; with ``accuracy`` 10000 the
    returned delays sit within 0.01% of the exact rank.
    """
    matched = creates_with_next_pay(order_table(raw)).where(F.col("next_pay_ts").isNotNull())
    delay = (F.unix_micros("next_pay_ts") - F.unix_micros("create_ts")) / F.lit(1_000_000.0)
    per_day = matched.groupBy(F.to_date("create_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("matched"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return per_day.select("day", "matched", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def order_funnel_daily(raw: DataFrame, deadline: str = DEADLINE) -> DataFrame:
    """Per UTC day of creation: creates paid in time, paid late, never paid."""
    deadline_us = to_micros(deadline)
    matched = creates_with_next_pay(order_table(raw))
    gap = F.unix_micros("next_pay_ts") - F.unix_micros("create_ts")
    has_pay = F.col("next_pay_ts").isNotNull()
    return matched.groupBy(F.to_date("create_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count_if(has_pay & (gap < F.lit(deadline_us))).alias("paid_in_time"),
        F.count_if(has_pay & (gap >= F.lit(deadline_us))).alias("paid_late"),
        F.count_if(~has_pay).alias("never_paid"))
