"""Approximate answers checked against exact ones within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shopvigil.operators.windows import window_counts
from shopvigil.plans import orders
from shopvigil.plans.ingest import access_table
from shopvigil.plans.traffic import approx_hot_urls
from shopvigil.sources import read_access_lines, read_order_lines
from tests.conftest import data_dir


def test_approx_top_urls_within_bounds(spark):
    raw = read_access_lines(spark, data_dir("sf0.01"))
    hits = access_table(raw).select("url", "ts")
    exact = window_counts(hits, ["url"], size="1 minute", slide="5 seconds", count_name="c").collect()
    per_window: dict = {}
    for r in exact:
        per_window.setdefault(r["window_end"], {})[r["url"]] = r["c"]
    reported: dict = {}
    for r in approx_hot_urls(raw).collect():
        reported.setdefault(r["window_end"], []).append((r["rank"], r["url"], r["est_count"]))
    assert set(reported) == set(per_window)
    for end, counts in per_window.items():
        rows, slack = sorted(reported[end]), 0.001 * sum(counts.values())
        assert [r[0] for r in rows] == list(range(1, min(5, len(counts)) + 1))
        assert rows == [(i + 1, *r[1:]) for i, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[1].encode())))]
        assert all(counts[url] <= est <= counts[url] + slack for _, url, est in rows)
        fifth = sorted(counts.values(), reverse=True)[min(5, len(counts)) - 1]
        assert {u for u, c in counts.items() if c > fifth + slack} <= {r[1] for r in rows}


def test_delay_quantiles_within_rank_tolerance(spark):
    raw = read_order_lines(spark, data_dir("sf0.01"))
    got = {r["day"]: r for r in orders.order_pay_delay_quantiles(raw).collect()}
    matched = orders.creates_with_next_pay(orders.order_table(raw)).where(F.col("next_pay_ts").isNotNull())
    delays: dict = {}
    for r in matched.collect():
        d = (r["next_pay_ts"] - r["create_ts"]).total_seconds()
        delays.setdefault(r["create_ts"].date(), []).append(d)
    assert set(got) == set(delays)
    for day, values in delays.items():
        values.sort()
        n = len(values)
        assert got[day]["matched"] == n
        slack = max(1.0, 0.01 * n)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            positions = [i + 1 for i, v in enumerate(values) if v == got[day][name]]
            assert positions, (day, name)
            assert any(abs(p - q * n) <= slack for p in positions), (day, name, positions, q * n)
        assert math.isfinite(got[day]["p50"])
