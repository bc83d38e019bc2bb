"""Leaderboard text blocks, one per window, built inside the JVM.

The labels and rule widths are the monitoring jobs' printed layout and must
stay as they are for downstream readers of the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layout of the hot-items report: a rule of 30 '=', the time line
# ("时间： " = "time: ", full-width colon and a space), and one line per rank
# with the labels 商品ID ("item ID") and 浏览量 ("views").
ITEMS_RULE = "=" * 30
ITEMS_TIME_LABEL = "时间： "
ITEMS_LINE = "No%d: 商品ID=%s浏览量=%d"

# Layout of the hot-URL report: a rule of 29 '=', the time line ("时间：",
# no space) and one line per rank with the label 流量 ("traffic").
URLS_RULE = "=" * 29
URLS_TIME_LABEL = "时间："
URLS_LINE = "No%d:URL=%s流量=%d"

# Window end as printed: 2026-03-02 01:05:00.0
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def leaderboard(ranked: DataFrame, key: str, count_name: str, rule: str,
                time_label: str, line_format: str) -> DataFrame:
    """One ``report`` per ``window_end`` from rows ``window_end, rank, key, count``.

    The group per window holds at most the ranking's ``n`` rows, so
    collecting it is bounded.
    """
    lines = ranked.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("rank"), F.col(key).cast("string").alias("k"),
            F.col(count_name).alias("c")))).alias("rows"))
    body: Column = F.array_join(F.transform(
        F.col("rows"), lambda r: F.format_string(line_format, r["rank"], r["k"], r["c"])), "\n")
    text = F.concat(
        F.lit(rule + "\n" + time_label),
        F.date_format("window_end", REPORT_TIME_FORMAT), F.lit("\n"),
        body, F.lit("\n" + rule + "\n"))
    return lines.select("window_end", text.alias("report"))


def write_reports(reports: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the report blocks, in window order, as plain text files."""
    reports.orderBy("window_end").select("report").write.mode(mode).text(path)
