"""Text-file logs, report text sink and the topic mapping."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from shopvigil.functions.report import write_reports
from shopvigil.plans import traffic
from shopvigil.plans.ingest import parse_access
from shopvigil.sources.text import read_log_lines
from shopvigil.sources.topic import behavior_messages, kafka_to_raw
from shopvigil.sources import BEHAVIOR_TOPIC_SCHEMA


def test_text_logs_parse(spark, tmp_path):
    (tmp_path / "web-1.log").write_text(
        "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /a\n"
        "bad line\n"
        "192.0.2.2 - - 17/05/2015:10:05:43 +0000 GET /b\n")
    lines = read_log_lines(spark, str(tmp_path))
    parsed = parse_access(lines).collect()
    assert sorted(r["url"] for r in parsed if r["well_formed"]) == ["/a", "/b"]
    assert all(r["log_file"].endswith("web-1.log") for r in parsed)


def test_reports_to_text(spark, tmp_path):
    from shopvigil.sources import ACCESS_LINES_SCHEMA
    raw = spark.createDataFrame([("f", 1, "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /a")],
                                ACCESS_LINES_SCHEMA)
    out = str(tmp_path / "reports")
    write_reports(traffic.hot_urls_report(raw), out)
    text = "".join(p.read_text() for p in sorted((tmp_path / "reports").glob("part-*")))
    assert text.count("No1:URL=/a流量=1") == 12


def test_topic_mapping_and_messages(spark):
    # Rows shaped like the connector's output, made up for the test.
    schema = T.StructType([T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()),
                           T.StructField("timestamp", T.TimestampType()),
                           T.StructField("value", T.BinaryType())])
    ts = dt.datetime(2026, 3, 2)
    msgs = spark.createDataFrame([(0, 1, ts, b"1,2,3,pv,1772409600"), (0, 1, ts, b"1,2,3,pv,1772409600"),
                                  (1, 5, ts, b" junk ")], schema)
    raw = kafka_to_raw(msgs)
    assert raw.schema == BEHAVIOR_TOPIC_SCHEMA
    out = sorted(r["value"] for r in behavior_messages(raw).collect())
    assert out == [" junk ", "1,2,3,pv,1772409600"]


def test_labelled_warnings_by_day(spark, tmp_path):
    from shopvigil.plans import logins
    from shopvigil.sources import LOGIN_LINES_SCHEMA
    t0 = dt.datetime(2026, 3, 2)
    raw = spark.createDataFrame([(1, t0, "1,10.0.0.1,fail,1772409600"),
                                 (2, t0, "1,10.0.0.2,fail,1772409601")], LOGIN_LINES_SCHEMA)
    out = str(tmp_path / "warnings")
    logins.write_warnings(logins.login_fail_pairs(raw), out)
    rows = spark.read.parquet(out).collect()
    assert [(r["label"], str(r["day"]), r["first_seq"]) for r in rows] == [("warning", "2026-03-02", 1)]


def test_urls_are_ranked_straight_from_text_files(spark, tmp_path):
    """Made-up log lines; a carriage return doesn't end a line, and empty lines are skipped."""
    line = "10.0.0.1 - - 17/05/2026:10:05:0{} +0000 GET {}\n"
    (tmp_path / "a.log").write_text(line.format(1, "/x") + line.format(1, "/y").replace("-", "-\r", 1), newline="")
    (tmp_path / "b.log").write_text(line.format(2, "/x") + "\n" + line.format(3, "/z"), newline="")
    ranked = traffic.hot_urls(read_log_lines(spark, str(tmp_path)), size="1 minute", slide="1 minute")
    rows = [(r["rank"], r["url"], r["hit_count"]) for r in ranked.orderBy("rank").collect()]
    assert rows == [(1, "/x", 2), (2, "/y", 1), (3, "/z", 1)]
