"""The behaviour-line parser against a plain Python statement of its rules,
on random lines made up for the test from troublesome characters."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from shopvigil.plans import ingest
from shopvigil.sources import BEHAVIOR_TOPIC_SCHEMA

CONTROL = "".join(chr(c) for c in range(0x21))
PIECES = ["1", "42", "-7", "+3", "0", "9223372036854775807", "9223372036854775808",
          "2147483647", "2147483648", "1772409600", "253402300799", "253402300800",
          "-62135596800", "-62135596801", "12.5", "1e6", "x1", '"5"', "pv", "PV", "buy",
          "", " ", "\t", "\r", " ", " ", "１", ",", ";"]


def _field(text: str) -> str:
    return text.strip(CONTROL)


def _int(text: str, bits: int):
    if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def model(line: str | None):
    if line is None:
        return None
    parts = line.split(",")
    if len(parts) < 5:
        return None
    f = [_field(p) for p in parts[:5]]
    user, item, cat, secs = _int(f[0], 64), _int(f[1], 64), _int(f[2], 32), _int(f[4], 64)
    if None in (user, item, cat, secs) or not -62135596800 <= secs <= 253402300799:
        return None
    return (user, item, cat, f[3], secs)


GOOD = ["1", "42", "-7", "+3", "1772409600", "2147483647", "9223372036854775807"]
PADDING = ["", "", " ", "\t", "\r", " \t", " ", "\u2028"]


def _random_line(rng: random.Random) -> str:
    fields = []
    for _ in range(rng.choice([3, 4, 5, 5, 5, 6])):
        if rng.random() < 0.75:
            core = rng.choice(GOOD)
        else:
            core = "".join(rng.choice(PIECES) for _ in range(rng.choice([1, 2, 3])))
        fields.append(rng.choice(PADDING) + core + rng.choice(PADDING))
    return ",".join(fields)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_parser_matches_rules(spark, seed):
    rng = random.Random(seed)
    lines = [_random_line(rng) for _ in range(1500)] + [None]
    t0 = dt.datetime(2026, 3, 2)
    raw = spark.createDataFrame([(0, i, t0, line) for i, line in enumerate(lines)],
                                BEHAVIOR_TOPIC_SCHEMA)
    parsed = ingest.parse_behavior(raw).select(
        "kafka_offset", "user_id", "item_id", "category_id", "behavior",
        F.unix_seconds("ts").alias("secs"), "well_formed")
    got = {r["kafka_offset"]: (r["user_id"], r["item_id"], r["category_id"], r["behavior"], r["secs"])
           for r in parsed.collect() if r["well_formed"]}
    want = {i: m for i, m in enumerate(map(model, lines)) if m is not None}
    assert got == want
    assert len(want) > 20


DATES = ["02/03/2026:00:00:28", "29/02/2024:23:59:59", "29/02/2026:10:00:00", "31/04/2026:10:00:00",
         "32/03/2026:00:00:00", "02/13/2026:00:00:00", "02/03/2026:24:00:00", "02/03/2026:23:60:00",
         "2/03/2026:00:00:00", "02/Mar/2026:00:00:00", "01/01/0000:00:00:00", "01/01/0001:00:00:00",
         "31/12/9999:23:59:59", "02/03/2026:00:00:28Z", "02-03-2026:00:00:28"]


def access_model(line: str):
    parts = line.split(" ")
    if len(parts) < 7:
        return None
    f = [_field(p) for p in parts]
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}", f[3], flags=re.ASCII):
        return None
    try:
        ts = dt.datetime.strptime(f[3], "%d/%m/%Y:%H:%M:%S")
    except ValueError:
        return None
    return (f[0], f[1], ts.replace(tzinfo=dt.timezone.utc).timestamp(), f[5], f[6])


@pytest.mark.parametrize("seed", [4, 5])
def test_access_parser_matches_rules(spark, seed):
    from shopvigil.sources import ACCESS_LINES_SCHEMA
    rng = random.Random(seed)
    lines = []
    for _ in range(800):
        fields = ["10.0.0.1", rng.choice(["-", "7"]), "-", rng.choice(DATES), "+0000",
                  rng.choice(["GET", "POST"]), rng.choice(["/a", "/A?q=1", "/%E6"])]
        fields += [""] * rng.choice([0, 0, 1]) + ["200"] * rng.choice([0, 1])
        if rng.random() < 0.2:
            del fields[rng.randrange(len(fields))]
        line = " ".join(rng.choice(PADDING[:6]) + f if rng.random() < 0.2 else f for f in fields)
        lines.append(line + rng.choice(["", "\r", " "]))
    raw = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], ACCESS_LINES_SCHEMA)
    parsed = ingest.access_table(raw).select(
        "line_no", "ip", "user_id", F.unix_seconds("ts").alias("secs"), "method", "url")
    got = {r["line_no"]: (r["ip"], r["user_id"], float(r["secs"]), r["method"], r["url"])
           for r in parsed.collect()}
    want = {i: m for i, m in enumerate(map(access_model, lines)) if m is not None}
    assert got == want
    assert len(want) > 50


def received_model(line: str, fields: int):
    parts = line.split(",")
    if len(parts) < fields:
        return None
    f = [_field(p) for p in parts[:fields]]
    first, secs = _int(f[0], 64), _int(f[-1], 64)
    if first is None or secs is None or not -62135596800 <= secs <= 253402300799:
        return None
    return (first, *f[1:-1], secs)


@pytest.mark.parametrize("table,fields", [("login", 4), ("order", 3)])
def test_received_line_parsers_match_rules(spark, table, fields):
    from shopvigil.sources import LOGIN_LINES_SCHEMA
    rng = random.Random(fields)
    words = ["fail", "FAIL", '"fail"', "success", "create", "pay", "Pay", "10.0.0.1", ""]
    lines = []
    for _ in range(1000):
        parts = [rng.choice(GOOD) if rng.random() < 0.8 else rng.choice(PIECES)]
        parts += [rng.choice(words) for _ in range(fields - 2)]
        parts += [rng.choice(GOOD) if rng.random() < 0.8 else rng.choice(PIECES)]
        parts += ["x"] * rng.choice([0, 0, 1])
        if rng.random() < 0.1:
            parts.pop()
        lines.append(",".join(rng.choice(PADDING) + p + rng.choice(PADDING) for p in parts))
    raw = spark.createDataFrame([(i, dt.datetime(2026, 3, 2), line) for i, line in enumerate(lines)],
                                LOGIN_LINES_SCHEMA)
    if table == "login":
        typed = ingest.login_table(raw).select("recv_seq", "user_id", "ip", "event_type",
                                               F.unix_seconds("ts").alias("secs"))
    else:
        typed = ingest.order_table(raw).select("recv_seq", "order_id", "event_type",
                                               F.unix_seconds("ts").alias("secs"))
    got = {r[0]: tuple(r[1:]) for r in typed.collect()}
    want = {i: m for i, m in enumerate(received_model(line, fields) for line in lines) if m is not None}
    assert got == want
    assert len(want) > 100
