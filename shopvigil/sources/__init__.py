"""Readers of the raw feeds and the message-topic source and sink."""

from shopvigil.sources.tables import (
    ACCESS_LINES_SCHEMA, BEHAVIOR_TOPIC_SCHEMA, LOGIN_LINES_SCHEMA,
    ORDER_LINES_SCHEMA, read_access_lines, read_behavior_topic,
    read_login_lines, read_order_lines, read_raw, table_path,
)

__all__ = [
    "ACCESS_LINES_SCHEMA", "BEHAVIOR_TOPIC_SCHEMA", "LOGIN_LINES_SCHEMA",
    "ORDER_LINES_SCHEMA", "read_access_lines", "read_behavior_topic",
    "read_login_lines", "read_order_lines", "read_raw", "table_path",
]
