"""The archive as a function of ``(spark, base_dir)`` over everything stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvigil.plans.archive import PORTIONS, archive_portion, records_by_date
from shopvigil.session import ensure_utc, scratch_path
from shopvigil.sources.tables import SCHEMAS


def event_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """All feeds filed by event date, one nightly portion after another; records per date."""
    ensure_utc(spark)
    root = scratch_path(spark, "archive")
    for feed, portion in PORTIONS.items():
        rows = spark.read.schema(SCHEMAS[feed]).parquet(f"{base_dir.rstrip('/')}/{feed}.parquet")
        rows = rows.withColumn("_portion", F.expr(portion))
        # One name per day.
        for row in rows.select("_portion").distinct().orderBy("_portion").collect():
            archive_portion(rows.where(F.col("_portion") == row["_portion"]).drop("_portion"), feed,
                            row["_portion"] or "undated", root)
    return records_by_date(spark, root)
