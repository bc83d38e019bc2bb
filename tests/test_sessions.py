"""Sessions against a plain walk over each key's events, whatever the time buckets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopvigil.operators.sessions import with_session_start
from shopvigil.plans import traffic
from shopvigil.plans.traffic import search_terms_daily

GAP = 1800


def _starts(events: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    of_key, found = defaultdict(list), []
    for key, at in events:
        of_key[key].append(at)
    for key, times in of_key.items():
        start = before = None
        for at in sorted(times):
            if before is None or at - before >= GAP:
                start = at
            found.append((key, at, start))
            before = at
    return sorted(found)


@pytest.mark.parametrize("bucket", ["1 second", "10 minutes", "1 hour", "30 days"])
def test_session_starts(spark, bucket):
    rng = random.Random(bucket)
    events = []
    for key in range(12):
        at = rng.randint(-5000, 5000)  # before 1970 as well
        for _ in range(rng.choice([1, 5, 120])):
            events.append((key, at))
            at += rng.choice([0, 1, 600, GAP - 1, GAP, GAP + 1, 9000])
    rows = spark.createDataFrame(events, "k long, t long").select("k", F.timestamp_seconds("t").alias("ts"))
    got = with_session_start(rows, ["k"], GAP, bucket=bucket).select(
        "k", F.unix_seconds("ts"), F.unix_seconds("session_start")).collect()
    assert sorted(map(tuple, got)) == _starts(events)


def _line(ip: str, second: int, url: str) -> tuple[str]:
    """A log line made up for the test, ``second`` after noon."""
    at = 12 * 3600 + second
    return (f"{ip} - - 03/03/2026:{at // 3600:02d}:{at // 60 % 60:02d}:{at % 60:02d} +0000 GET {url}",)


def test_steady_sessions_are_crawlers(spark):
    lines = [_line("steady", 3 * i, f"/{i}") for i in range(100)]
    lines += [_line("bursts", i // 50 * 120 + i % 50, f"/{i}") for i in range(100)]  # each second minute is empty
    lines += [_line("uneven", i, f"/{i}") for i in range(60)] + [_line("uneven", 200, "/x")]
    lines += [_line("few", 3 * i, f"/{i % 19}") for i in range(100)]
    lines += [_line("short", i, f"/{i}") for i in range(119)]
    got = traffic.crawler_sessions(spark.createDataFrame(lines, "line string")).collect()
    # 100 requests in 3 minutes allow at most 66.7 in one of them.
    assert {(r.ip, r.minutes, r.requests, r.distinct_urls) for r in got} == {
        ("steady", 5, 100, 100), ("bursts", 3, 100, 100)}


@pytest.mark.parametrize(("query", "term"), [
    ("q=Tea+Pot", "tea pot"), ("q=%54ea%20pot&q=x", "tea pot"), ("a=1&q=c%2B%2b", "c++"), ("q=%C3%89t%c3%a9", "été"),
    ("q=Été", "été"), ("q=+x+", "x"), ("q=x%09", "x\t"), ("q=%FF", None), ("q=%C3", None), ("q=50%", None),
    ("q=%4", None), ("q=%zz", None), ("q=", None), ("q=+", None), ("Q=x", None), ("xq=1", None), ("", None),
    ("q=a%3Db=c", "a=b=c"), ("q=%25", "%"), ("q=%00", "\0"), ("q=%ED%A0%80", None),
])
def test_search_terms(spark, query, term):
    lines = [_line("a", 1, f"/search?{query}"), _line("b", 2, f"/search?{query}"), _line("a", 3, f"/Search?{query}")]
    got = search_terms_daily(spark.createDataFrame(lines, "line string")).collect()
    assert [(r.term, r.searches, r.clients) for r in got] == ([] if term is None else [(term, 2, 2)])
