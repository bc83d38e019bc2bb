"""Streaming readers of the raw feeds: files landing in a folder, or the behaviour topic itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvigil.sources.tables import SCHEMAS
from shopvigil.sources.topic import read_topic_stream

#: Session setting with the brokers of the behaviour topic.  If it is set, continuous jobs read
#: that feed from the topic instead of a folder.
BROKERS = "spark.shopvigil.brokers"
TOPIC = "spark.shopvigil.topic"


def stream_raw(spark: SparkSession, folder: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Files ``<folder>/<name>*.parquet``, or the part files in folders of
    such names, as a stream of raw rows.

    New files are picked up in arrival order; ``max_files_per_trigger``
    bounds the size of one micro-batch.  With the setting ``BROKERS`` the behaviour
    feed comes from the topic named by ``TOPIC``.
    """
    brokers = spark.conf.get(BROKERS, None)
    if brokers and name == "behavior_topic":
        return read_topic_stream(spark, brokers, spark.conf.get(TOPIC, "behavior"))
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}*.parquet")
