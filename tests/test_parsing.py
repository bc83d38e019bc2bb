"""Strict line parsing on handmade odd lines."""

from __future__ import annotations

import datetime as dt

from shopvigil.plans import ingest
from shopvigil.sources import (
    ACCESS_LINES_SCHEMA, BEHAVIOR_TOPIC_SCHEMA, LOGIN_LINES_SCHEMA, ORDER_LINES_SCHEMA,
)

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
NBSP = " "


def _topic(spark, values):
    rows = [(0, i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, BEHAVIOR_TOPIC_SCHEMA)


def test_behavior_fields_trimmed_and_strict(spark):
    values = [
        "1,2,3,pv,1772409600",                   # plain
        " \t1 ,\t2, 3\r, pv ,1772409600 \r",     # controls around fields
        "1,2,3,pv,1772409600,extra,fields",      # extra fields ignored
        "1,2,3,PV,1772409600",                   # case kept
        '1,2,3,"pv",1772409600',                 # quotes kept
        "+1,-2,3,pv,1772409600",                 # signs
        NBSP + "1,2,3,pv,1772409600",            # no-break space is not trimmed
        "1,2,3,pv",                              # too few fields
        "1;2;3;pv;1772409600",                   # wrong separator
        "1.5,2,3,pv,1772409600",                 # not an integer
        "1e6,2,3,pv,1772409600",
        "x1,2,3,pv,1772409600",
        "99999999999999999999,2,3,pv,1772409600",  # beyond 64 bits
        "1,2,2147483648,pv,1772409600",          # category beyond 32 bits
        "1,2,3,pv,253402300800",                 # after year 9999
        "",
        "   ",
        None,
        "user_id,item_id,category_id,behavior,timestamp",
    ]
    out = {r["kafka_offset"]: r for r in ingest.parse_behavior(_topic(spark, values)).collect()}
    good = [i for i, r in out.items() if r["well_formed"]]
    assert good == [0, 1, 2, 3, 4, 5]
    assert out[1]["behavior"] == "pv" and out[1]["category_id"] == 3
    assert out[3]["behavior"] == "PV" and out[4]["behavior"] == '"pv"'
    assert (out[5]["user_id"], out[5]["item_id"]) == (1, -2)
    assert out[0]["ts"] == dt.datetime(2026, 3, 2, 0, 0, 0)


def test_behavior_record_read_twice_counts_once(spark):
    rows = [(0, 7, T0, "1,2,3,pv,1772409600")] * 2 + [(1, 7, T0, "1,2,3,pv,1772409600")]
    typed = ingest.behavior_table(spark.createDataFrame(rows, BEHAVIOR_TOPIC_SCHEMA))
    assert typed.count() == 2


def test_access_lines(spark):
    lines = [
        "10.0.0.1 - - 02/03/2026:00:00:28 +0000 GET /a?x=1",
        "\t10.0.0.2 7 - 02/03/2026:00:00:29 +0800 POST /B\r",
        "10.0.0.3 - - 02/03/2026:00:00:30 +0000 GET /c 200 512",
        "10.0.0.4  - - 02/03/2026:00:00:31 +0000 GET /d",      # doubled space shifts fields
        "10.0.0.5 - - 02/Mar/2026:00:00:32 +0000 GET /e",     # month name
        "10.0.0.6 - - 32/03/2026:00:00:33 +0000 GET /f",      # day 32
        "10.0.0.7 - - 02/03/2026:00:00:34",                   # cut off
        "",
        " 10.0.0.8 - - 02/03/2026:00:00:35 +0000 GET /g",     # leading blank shifts fields
    ]
    raw = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], ACCESS_LINES_SCHEMA)
    out = {r["line_no"]: r for r in ingest.access_table(raw).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1]["url"] == "/a?x=1" and out[2]["url"] == "/B" and out[2]["ip"] == "10.0.0.2"
    assert out[2]["user_id"] == "7" and out[1]["user_id"] == "-"
    assert out[2]["ts"] == dt.datetime(2026, 3, 2, 0, 0, 29)


def test_login_and_order_lines(spark):
    login = spark.createDataFrame([
        (1, T0, "1,10.0.0.1,fail,1772409600"),
        (2, T0, "1 , 10.0.0.1 ,FAIL,1772409600"),
        (3, T0, '1,10.0.0.1,"fail",1772409600'),
        (4, T0, "user_id,ip,event_type,timestamp"),
        (5, T0, "1,10.0.0.1,fail"),
        (6, T0, '1,10.0.0.1,fail, "1772409600"'),
    ], LOGIN_LINES_SCHEMA)
    out = {r["recv_seq"]: r["event_type"] for r in ingest.login_table(login).collect()}
    assert out == {1: "fail", 2: "FAIL", 3: '"fail"'}
    orders = spark.createDataFrame([
        (1, T0, '1, "create", 1772409600'),
        (2, T0, "1,CREATE,1772409600"),
        (3, T0, "orderId,eventType,eventTime"),
        (4, T0, "1,pay"),
        (5, T0, "2,pay,1772409601,extra"),
    ], ORDER_LINES_SCHEMA)
    out = {r["recv_seq"]: r["event_type"] for r in ingest.order_table(orders).collect()}
    assert out == {1: '"create"', 2: "CREATE", 5: "pay"}
