"""Input quality: malformed units, the quarantine, arrival lag and late data.

Late data is judged the way the continuous jobs judge it: a record's
watermark is the greatest event time among the well-formed records that
arrived before it, minus the job's allowed delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from shopvigil.plans import ingest

BEHAVIOR_DELAY_US = 0
ACCESS_DELAY_US = 60_000_000
LOGIN_DELAY_US = 1_000_000
ORDER_DELAY_US = 1_000_000


def _counts(name: str, parsed: DataFrame) -> DataFrame:
    return parsed.agg(F.count(F.lit(1)).alias("lines"),
                      F.count_if(~F.col("well_formed")).alias("malformed")).select(
        F.lit(name).alias("table_name"), "lines", "malformed",
        (F.col("lines") - F.col("malformed")).alias("well_formed"))


def malformed_line_counts(behavior_raw: DataFrame, access_raw: DataFrame,
                          login_raw: DataFrame, order_raw: DataFrame) -> DataFrame:
    """Units read and rejected per raw table; four rows always."""
    # Copies of a record parse alike, so only the key and the verdict are
    # de-duplicated (a narrow shuffle) rather than the raw text.
    behavior = (ingest.parse_behavior(behavior_raw)
                .select(*ingest.RECORD_KEY, "well_formed").dropDuplicates(ingest.RECORD_KEY))
    return (_counts("behavior_topic", behavior)
            .unionByName(_counts("access_lines", ingest.parse_access(access_raw)))
            .unionByName(_counts("login_lines", ingest.parse_login(login_raw)))
            .unionByName(_counts("order_lines", ingest.parse_order(order_raw))))


def quarantined_lines(behavior_raw: DataFrame, access_raw: DataFrame,
                      login_raw: DataFrame, order_raw: DataFrame) -> DataFrame:
    """Every malformed unit of the four raw tables with its locator and raw text."""
    return (ingest.behavior_quarantine(behavior_raw)
            .unionByName(ingest.access_quarantine(access_raw))
            .unionByName(ingest.login_quarantine(login_raw))
            .unionByName(ingest.order_quarantine(order_raw)))


def _late(scanned: DataFrame, delay_us: int, strict: bool) -> DataFrame:
    watermark = F.timestamp_micros(F.unix_micros("_prior") - F.lit(delay_us))
    late = (F.col("ts") < watermark) if strict else (F.col("ts") <= watermark)
    lateness = F.floor((F.unix_micros("_prior") - F.unix_micros("ts")) / F.lit(1_000_000))
    return (scanned.withColumn("watermark", watermark).where(F.col("_prior").isNotNull() & late)
            .withColumn("lateness_seconds", lateness.cast("bigint")))


__all__ = [
            "malformed_line_counts",
           "quarantined_lines"]
