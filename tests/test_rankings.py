"""Sliding-window rankings and reports on small handmade inputs."""

from __future__ import annotations

import datetime as dt

from shopvigil.plans import items, traffic
from shopvigil.sources import ACCESS_LINES_SCHEMA, BEHAVIOR_TOPIC_SCHEMA

T0 = dt.datetime(2017, 11, 26, 1, 0, 0)

BEHAVIOR_LINES = [
    "10,1,100,pv,1511658000",
    "11,1,100,pv,1511658010",
    "12,2,100,pv,1511658020",
    "13,3,200,pv,1511658030",
    "14,4,200,pv,1511658040",
    "15,4,200,buy,1511658050",
    "16,2,100,pv,1511658299",
    "17,2,100,pv,1511658300",
]


def _topic(spark):
    rows = [(0, i, T0, v) for i, v in enumerate(BEHAVIOR_LINES)]
    return spark.createDataFrame(rows, BEHAVIOR_TOPIC_SCHEMA)


def test_hot_items_ties_filter_and_window_end(spark):
    ranked = items.hot_items(_topic(spark)).collect()
    assert len(ranked) == 37
    by_end = {}
    for r in ranked:
        by_end.setdefault(r["window_end"], []).append((r["rank"], r["item_id"], r["view_count"]))
    first = dt.datetime(2017, 11, 26, 1, 5)
    assert sorted(by_end[first]) == [(1, 1, 2), (2, 2, 2), (3, 3, 1)]
    for k in range(2, 13):
        end = first + dt.timedelta(minutes=5 * (k - 1))
        assert sorted(by_end[end]) == [(1, 2, 3), (2, 1, 2), (3, 3, 1)]
    assert sorted(by_end[dt.datetime(2017, 11, 26, 2, 5)]) == [(1, 2, 1)]


def test_hot_items_report_layout(spark):
    reports = {r["window_end"]: r["report"] for r in items.hot_items_report(_topic(spark)).collect()}
    assert reports[dt.datetime(2017, 11, 26, 1, 5)] == (
        "==============================\n"
        "时间： 2017-11-26 01:05:00.0\n"
        "No1: 商品ID=1浏览量=2\n"
        "No2: 商品ID=2浏览量=2\n"
        "No3: 商品ID=3浏览量=1\n"
        "==============================\n")


ACCESS = [
    "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /a",
    "192.0.2.2 - - 17/05/2015:10:05:43 +0000 GET /b",
    "192.0.2.1 - - 17/05/2015:10:05:04 +0800 POST /a",
    "192.0.2.3 - - 17/05/2015:10:05:05 +0000 GET /a?x=1",
]


def test_hot_urls_and_report(spark):
    raw = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(ACCESS)], ACCESS_LINES_SCHEMA)
    ranked = traffic.hot_urls(raw).collect()
    assert len(ranked) == 36
    reports = {r["window_end"]: r["report"] for r in traffic.hot_urls_report(raw).collect()}
    assert reports[dt.datetime(2015, 5, 17, 10, 5, 5)] == (
        "=============================\n"
        "时间：2015-05-17 10:05:05.0\n"
        "No1:URL=/a流量=2\n"
        "=============================\n")
    tail = [r for r in ranked if r["window_end"] == dt.datetime(2015, 5, 17, 10, 6, 5)]
    assert sorted((r["rank"], r["url"], r["hit_count"]) for r in tail) == [(1, "/a?x=1", 1), (2, "/b", 1)]


def test_pane_and_direct_counting_agree(spark):
    from shopvigil.operators.windows import window_counts
    from shopvigil.plans.ingest import behavior_events
    views = behavior_events(_topic(spark), ["item_id", "ts"])
    a = window_counts(views, ["item_id"], size="1 hour", slide="5 minutes", method="direct")
    b = window_counts(views, ["item_id"], size="1 hour", slide="5 minutes")
    assert sorted(a.collect()) == sorted(b.collect())
