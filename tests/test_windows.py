"""Key-partitioned window counting against straightforward expansion."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopvigil.operators.windows import window_counts, window_expand
from shopvigil.plans import traffic
from shopvigil.plans.ingest import access_table
from shopvigil.sources import read_access_lines
from tests.conftest import data_dir


def _rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_busy_ips_low_threshold_matches_expansion(spark):
    raw = read_access_lines(spark, data_dir("sf0.01"))
    got = traffic.busy_ips(raw, threshold=3)
    hits = window_expand(access_table(raw).select("ip", "url", "ts"), size="1 minute", slide="5 seconds")
    want = (hits.groupBy("window_end", "ip")
            .agg(F.count(F.lit(1)).alias("hit_count"), F.count_distinct("url").alias("distinct_urls"))
            .where("hit_count >= 3"))
    cols = ["window_end", "ip", "hit_count", "distinct_urls"]
    assert got.count() > 0
    assert _rows(got, cols) == _rows(want, cols)


def test_pane_and_direct_counts_agree_on_logs(spark):
    hits = access_table(read_access_lines(spark, data_dir("sf0.01"))).select("url", "ts")
    cols = ["window_start", "window_end", "url", "n"]
    a = window_counts(hits, ["url"], size="1 minute", slide="5 seconds", count_name="n")
    b = window_counts(hits, ["url"], size="1 minute", slide="5 seconds", count_name="n", method="direct")
    assert _rows(a, cols) == _rows(b, cols)
