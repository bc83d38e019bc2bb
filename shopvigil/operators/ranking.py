"""Top-N per group and the leaderboard text reports.

``row_number() <= n`` over a window partitioned by the group is planned by
Spark as a ``WindowGroupLimit`` on both sides of the shuffle, so each map task
forwards at most ``n`` rows per group and the final sort sees only those.
Ties are broken by the listed order columns, so ranks are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts: DataFrame, group_by: Sequence[str], order_by: Sequence[Column],
          n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, ranked 1..n."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return counts.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def windowed_top_n(counts: DataFrame, key: str, count_name: str, n: int,
                   extra_groups: Sequence[str] = ()) -> DataFrame:
    """Rank keys per window by count descending, then key ascending.

    Strings compare by their UTF-8 bytes, integers numerically.
    """
    groups = ["window_end", *extra_groups]
    ranked = top_n(counts, groups, [F.col(count_name).desc(), F.col(key).asc()], n)
    return ranked.select(*groups, F.col("rank").cast("int").alias("rank"), key, count_name)
