"""Sequence operators against small event-by-event models.

The models replay each key's events one at a time, exactly as the rules
read: timers, resets, the very next event, the first following match.  The
operators must agree on random histories with many tied times, whatever the
bucket size used to split a key's history.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvigil.operators.sequences import consecutive_pairs, failure_bursts, followed_by
from shopvigil.plans import logins, orders
from shopvigil.sources import LOGIN_LINES_SCHEMA, ORDER_LINES_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)
SCHEMA = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("kind", T.StringType()),
])


def _ts(seconds: int) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def model_bursts(events, horizon, min_count):
    out = []
    by_key = {}
    for key, seq, t, kind in sorted(events, key=lambda e: (e[0], e[2], e[1])):
        by_key.setdefault(key, []).append((t, seq, kind))
    for key, evs in by_key.items():
        fails, timers = [], []

        def fire_until(limit):
            while timers and (limit is None or timers[0] < limit):
                timers.pop(0)
                if len(fails) >= min_count:
                    out.append((key, fails[0][0], fails[-1][0], len(fails)))
                fails.clear()

        for t, seq, kind in evs:
            fire_until(t)
            if kind == "f":
                fails.append((t, seq))
                timers.append(t + horizon)
                timers.sort()
            else:
                fails.clear()
        fire_until(None)
    return sorted(out)


def model_pairs(events, within):
    out = []
    by_key = {}
    for key, seq, t, kind in sorted(events, key=lambda e: (e[0], e[2], e[1])):
        by_key.setdefault(key, []).append((t, seq, kind))
    for key, evs in by_key.items():
        for (t1, s1, k1), (t2, s2, k2) in zip(evs, evs[1:]):
            if k1 == "f" and k2 == "f" and t2 - t1 < within:
                out.append((key, s1, s2))
    return sorted(out)


def model_followed(events):
    out = []
    by_key = {}
    for key, seq, t, kind in sorted(events, key=lambda e: (e[0], e[2], e[1])):
        by_key.setdefault(key, []).append((t, seq, kind))
    for key, evs in by_key.items():
        for i, (t, seq, kind) in enumerate(evs):
            if kind == "c":
                nxt = next(((t2, s2) for t2, s2, k2 in evs[i + 1:] if k2 == "p"), (None, None))
                out.append((key, seq, nxt[1]))
    return sorted(out, key=str)


def _random_history(seed, kinds, n=1500, keys=12, span=400):
    rng = random.Random(seed)
    return [(rng.randrange(keys), i, rng.randrange(span), rng.choice(kinds)) for i in range(n)]


def _frame(spark, events):
    return spark.createDataFrame([(k, s, _ts(t), kind) for k, s, t, kind in events], SCHEMA)


@pytest.mark.parametrize("bucket", ["2 seconds", "5 seconds", "1 hour"])
@pytest.mark.parametrize("seed", [1, 2])
def test_bursts_match_model(spark, seed, bucket):
    events = _random_history(seed, ["f", "f", "f", "s"])
    df = _frame(spark, events)
    got = failure_bursts(df, ["key"], F.col("kind") == "f", "2 seconds", 2, seq="seq", bucket=bucket)
    got = sorted((r["key"], int((r["first_ts"] - EPOCH).total_seconds()),
                  int((r["last_ts"] - EPOCH).total_seconds()), r["fail_count"]) for r in got.collect())
    assert got == model_bursts(events, 2, 2)


@pytest.mark.parametrize("bucket", ["1 second", "7 seconds", "1 hour"])
@pytest.mark.parametrize("seed", [3, 4])
def test_pairs_match_model(spark, seed, bucket):
    events = _random_history(seed, ["f", "f", "s"])
    df = _frame(spark, events)
    fail = F.col("kind") == "f"
    got = consecutive_pairs(df, ["key"], fail, fail, "2 seconds", seq="seq", bucket=bucket)
    got = sorted((r["key"], r["first"]["seq"], r["second"]["seq"]) for r in got.collect())
    assert got == model_pairs(events, 2)


@pytest.mark.parametrize("bucket", ["3 seconds", "1 hour"])
@pytest.mark.parametrize("seed", [5, 6])
def test_followed_by_matches_model(spark, seed, bucket):
    events = _random_history(seed, ["c", "p", "x", "x"], span=2000)
    df = _frame(spark, events)
    got = followed_by(df, ["key"], F.col("kind") == "c", F.col("kind") == "p", seq="seq", bucket=bucket)
    got = sorted(((r["key"], r["start"]["seq"], r["next"]["seq"] if r["next"] else None)
                  for r in got.collect()), key=str)
    assert got == model_followed(events)


def _login_lines(spark, events):
    """events: (second, kind) for user 1, in arrival order; f fail, s success."""
    rows = [(i + 1, _ts(0), f"1,10.0.0.{i},{'fail' if k == 'f' else 'success'},{1558430842 + t}")
            for i, (t, k) in enumerate(events)]
    return spark.createDataFrame(rows, LOGIN_LINES_SCHEMA)


BURST_CASES = [
    ([(0, "f"), (1, "f"), (2, "f")], [(0, 2, 3)], [(1, 2), (2, 3)]),
    ([(0, "f"), (2, "f")], [(0, 2, 2)], []),
    ([(0, "f"), (3, "f")], [], []),
    ([(0, "f"), (0, "f")], [(0, 0, 2)], [(1, 2)]),
    ([(0, "f"), (1, "f"), (2, "s")], [], [(1, 2)]),
    ([(0, "f"), (1, "f"), (3, "s")], [(0, 1, 2)], [(1, 2)]),
    ([(0, "f"), (1, "s"), (1, "f"), (2, "f")], [(1, 2, 2)], [(3, 4)]),
    ([(0, "f"), (1, "f"), (3, "f"), (4, "f")], [(0, 1, 2)], [(1, 2), (3, 4)]),
    ([(0, "f"), (0, "s"), (1, "f"), (3, "f")], [], []),
]


@pytest.mark.parametrize("events,bursts,pairs", BURST_CASES)
def test_login_cases(spark, events, bursts, pairs):
    raw = _login_lines(spark, events)
    got = sorted((int((r["first_fail_ts"] - EPOCH).total_seconds()) - 1558430842,
                  int((r["last_fail_ts"] - EPOCH).total_seconds()) - 1558430842, r["fail_count"])
                 for r in logins.login_fail_bursts(raw).collect())
    assert got == bursts
    got_pairs = sorted((r["first_seq"], r["second_seq"]) for r in logins.login_fail_pairs(raw).collect())
    assert got_pairs == pairs


ORDER_CASES = [
    ([(0, "create"), (599, "pay")], ["paid"]),
    ([(0, "create"), (600, "pay")], ["timeout"]),
    ([(0, "create"), (700, "pay")], ["timeout"]),
    ([(0, "create")], ["timeout"]),
    ([(0, "pay")], []),
    ([(0, "pay"), (1, "create")], ["timeout"]),
    ([(0, "create"), (0, "pay")], ["paid"]),
    ([(0, "create"), (5, "pay"), (6, "pay")], ["paid"]),
    ([(0, "create"), (1, "create"), (5, "pay")], ["paid", "paid"]),
    ([(0, "create"), (500, "create"), (700, "pay")], ["timeout", "paid"]),
]


@pytest.mark.parametrize("events,statuses", ORDER_CASES)
def test_order_cases(spark, events, statuses):
    rows = [(i + 1, _ts(0), f"7,{k},{1558430842 + t}") for i, (t, k) in enumerate(events)]
    raw = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    got = [r["status"] for r in orders.order_pay_status(raw).orderBy("create_seq").collect()]
    assert got == statuses
