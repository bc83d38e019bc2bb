"""How the results of batch jobs are written: as tables, with their rejects, apart by status, or as text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopvigil.functions.report import write_reports
from shopvigil.sources.tables import SCHEMAS
from shopvigil.sources.topic import publish
from shopvigil.streaming.ingest import PARSERS
from shopvigil.streaming.sources import BROKERS, TOPIC

#: Raw feed of each ingest job.
INGEST = {"behavior_ingest": "behavior_topic", "access_log_ingest": "access_lines", "login_ingest": "login_lines",
          "order_ingest": "order_lines"}
REPORTS = ("hot_items_report", "hot_urls_report")
PUBLISH = "behavior_lines_publish"
BY_STATUS = ("order_pay_status", "order_pay_status_15m")


def write_result(name: str, job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, base_dir: str,
                 out_dir: str) -> None:
    """Run a job and write its result to a folder that doesn't exist yet.

    With the setting ``BROKERS``, lines to publish are sent to the topic instead.
    """
    result = job(spark, base_dir)
    if name in REPORTS:
        write_reports(result, out_dir, mode="errorifexists")
    elif name == PUBLISH and (brokers := spark.conf.get(BROKERS, None)):
        publish(result, brokers, spark.conf.get(TOPIC, "behavior"))
    elif name in BY_STATUS:
        result.write.partitionBy("status").parquet(out_dir)
    elif name in INGEST:
        feed = INGEST[name]
        result.write.parquet(f"{out_dir}/table")
        raw = spark.read.schema(SCHEMAS[feed]).parquet(f"{base_dir.rstrip('/')}/{feed}.parquet")
        PARSERS[feed][1](raw).write.parquet(f"{out_dir}/quarantine")
    else:
        result.write.parquet(out_dir)
