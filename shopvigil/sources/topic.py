"""Message-topic source and sink for the behaviour feed.

The Kafka connector must be on the cluster's classpath; these functions only
build the reader and writer.  ``kafka_to_raw`` maps the connector's columns
onto the raw behaviour schema, so everything downstream is the same whether
records come from the topic or from a stored dump of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvigil.plans.ingest import RECORD_KEY


def kafka_to_raw(messages: DataFrame) -> DataFrame:
    """Connector rows (``partition, offset, timestamp, value``) as raw records."""
    return messages.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"))


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """The behaviour topic as a stream of raw records."""
    messages = (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic)
                .option("startingOffsets", starting_offsets)
                .load())
    return kafka_to_raw(messages)


def behavior_messages(raw: DataFrame) -> DataFrame:
    """One keyless message per stored line, text unchanged.

    Each ``(partition, offset)`` once; null values have no line and are
    skipped; malformed lines are published as they are.
    """
    lines = raw.select(*RECORD_KEY, "value").dropDuplicates(RECORD_KEY).where(
        F.col("value").isNotNull())
    return lines.select(F.lit(None).cast("binary").alias("key"), F.col("value"))


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Send ``key, value`` rows to ``topic``; order across partitions is not kept."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())
