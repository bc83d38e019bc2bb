"""Raw feed tables, read with explicit schemas (never inferred).

Each table stores raw text as received; parsing happens in
``shopvigil.plans.ingest``.  Readers only select and cast, so the Parquet scan
keeps column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEHAVIOR_TOPIC_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ACCESS_LINES_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOGIN_LINES_SCHEMA = T.StructType([
    T.StructField("recv_seq", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ORDER_LINES_SCHEMA = LOGIN_LINES_SCHEMA

SCHEMAS = {
    "behavior_topic": BEHAVIOR_TOPIC_SCHEMA,
    "access_lines": ACCESS_LINES_SCHEMA,
    "login_lines": LOGIN_LINES_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``base_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_behavior_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "behavior_topic")


def read_access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "access_lines")


def read_login_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "login_lines")


def read_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "order_lines")
