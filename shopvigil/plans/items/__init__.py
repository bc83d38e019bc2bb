"""Rankings and features over the behaviour topic.

Views are well-formed records whose behaviour is exactly ``pv`` (case
matters), each ``(kafka_partition, kafka_offset)`` once.  Late and
out-of-order records count in every window they fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvigil.functions.report import (
    ITEMS_LINE, ITEMS_RULE, ITEMS_TIME_LABEL, leaderboard,
)
from shopvigil.operators.ranking import windowed_top_n
from shopvigil.operators.windows import window_counts
from shopvigil.plans.ingest import behavior_events, tasks_for

PAGE_VIEW = "pv"
PURCHASE = "buy"


def behavior_of(raw: DataFrame, behavior: str, columns: list[str]) -> DataFrame:
    """Records with exactly ``behavior``, reduced to ``columns``."""
    return behavior_events(raw, columns, where=F.col("behavior") == F.lit(behavior))


def item_window_counts(raw: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                       behavior: str = PAGE_VIEW, count_name: str = "view_count") -> DataFrame:
    """Views of every item in every sliding window (before ranking)."""
    views = behavior_of(raw, behavior, ["item_id", "ts"])
    return window_counts(views, ["item_id"], size=size, slide=slide, count_name=count_name)


def hot_items(raw: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes",
              behavior: str = PAGE_VIEW, count_name: str = "view_count") -> DataFrame:
    """Top ``n`` items by views per sliding window.

    Ordered by count descending, then item id ascending; columns
    ``window_end, rank, item_id, <count_name>``.
    """
    return rank_items(behavior_of(raw, behavior, ["item_id", "ts"]), n, size, slide, count_name)


def rank_items(events: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes",
               count_name: str = "view_count") -> DataFrame:
    """Top ``n`` items by typed ``events`` per sliding window."""
    counts = window_counts(events, ["item_id"], size=size, slide=slide, count_name=count_name)
    return windowed_top_n(counts, "item_id", count_name, n)


def hot_items_report(raw: DataFrame, n: int = 3, size: str = "1 hour",
                     slide: str = "5 minutes") -> DataFrame:
    """The printed leaderboard block of each ranked window."""
    ranked = hot_items(raw, n, size, slide)
    return leaderboard(ranked, "item_id", "view_count", ITEMS_RULE, ITEMS_TIME_LABEL, ITEMS_LINE)


def hot_categories(raw: DataFrame, n: int = 3, size: str = "1 hour",
                   slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` categories (the record's own category) by views per window."""
    views = behavior_of(raw, PAGE_VIEW, ["category_id", "ts"])
    counts = window_counts(views, ["category_id"], size=size, slide=slide, count_name="view_count")
    return windowed_top_n(counts, "category_id", "view_count", n)


def hot_items_per_category(raw: DataFrame, n: int = 3, size: str = "1 hour",
                           slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items within each category and window."""
    views = behavior_of(raw, PAGE_VIEW, ["category_id", "item_id", "ts"])
    counts = window_counts(views, ["category_id", "item_id"], size=size, slide=slide,
                           count_name="view_count")
    ranked = windowed_top_n(counts, "item_id", "view_count", n, extra_groups=["category_id"])
    return ranked.select("window_end", "category_id", "rank", "item_id", "view_count")


def top_bought_items(raw: DataFrame, n: int = 3, size: str = "1 hour",
                     slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items by purchases (behaviour exactly ``buy``) per window."""
    return hot_items(raw, n, size, slide, behavior=PURCHASE, count_name="buy_count")


def top_viewers(raw: DataFrame, n: int = 5, size: str = "1 hour",
                slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` users by views per window: crawlers and automated clients."""
    views = behavior_of(raw, PAGE_VIEW, ["user_id", "ts"])
    counts = window_counts(views, ["user_id"], size=size, slide=slide, count_name="view_count")
    return windowed_top_n(counts, "user_id", "view_count", n)


def behavior_mix_hourly(raw: DataFrame) -> DataFrame:
    """Records and distinct users per UTC hour and behaviour value as parsed."""
    records = behavior_events(raw, ["user_id", "behavior", "ts"])
    return (records.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "behavior")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("user_id").alias("distinct_users")))


def user_behavior_features(raw: DataFrame) -> DataFrame:
    """Per-user counts per behaviour, distinct items and categories, span, days."""
    records = behavior_events(raw, ["user_id", "item_id", "category_id", "behavior", "ts"], tasks=tasks_for(raw))
    b = F.col("behavior")
    return records.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(b == "pv").alias("pv"),
        F.count_if(b == "cart").alias("cart"),
        F.count_if(b == "fav").alias("fav"),
        F.count_if(b == "buy").alias("buy"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.count_distinct("category_id").alias("distinct_categories"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(F.to_date("ts")).alias("active_days"),
    )


def category_funnel_daily(raw: DataFrame) -> DataFrame:
    """Per UTC day and category: views, carts, favourites, purchases, users and
    the purchase-per-view share (null without views).

    Records are first added up per user, in as many tasks as the table needs.
    """
    tasks, b = tasks_for(raw), F.col("behavior")
    records = behavior_events(raw, ["user_id", "category_id", "behavior", "ts"], tasks=tasks).select(
        F.to_date("ts").alias("day"), "category_id", "user_id", "behavior")
    kinds = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
    per_user = (records.repartition(tasks, "day", "category_id", "user_id").groupBy("day", "category_id", "user_id")
                .agg(*[F.count_if(b == kind).alias(name) for name, kind in kinds.items()]))
    daily = per_user.groupBy("day", "category_id").agg(
        *[F.sum(name).alias(name) for name in kinds], F.count("user_id").alias("users"))
    share = F.when(F.col("views") > 0, F.col("buys") / F.col("views"))
    return daily.withColumn("buy_per_view", share)


def view_to_purchase(raw: DataFrame) -> DataFrame:
    """Per user and item bought: first view, first purchase and the time between.

    Only pairs with a purchase give a row; ``first_view_ts`` and
    ``seconds_to_buy`` are null when the user never viewed the item before
    buying it.  One aggregation per (user, item) with map-side partial
    aggregation, so a hot item or user costs one counter per task.
    """
    records = behavior_events(raw, ["user_id", "item_id", "behavior", "ts"],
                              where=F.col("behavior").isin(PAGE_VIEW, PURCHASE))
    per_pair = records.groupBy("user_id", "item_id").agg(
        F.min(F.when(F.col("behavior") == PURCHASE, F.col("ts"))).alias("first_buy_ts"),
        F.min(F.when(F.col("behavior") == PAGE_VIEW, F.col("ts"))).alias("_first_view"))
    bought = per_pair.where(F.col("first_buy_ts").isNotNull())
    viewed_before = F.col("_first_view") <= F.col("first_buy_ts")
    first_view = F.when(viewed_before, F.col("_first_view"))
    seconds = F.when(viewed_before, F.unix_seconds("first_buy_ts") - F.unix_seconds("_first_view"))
    return bought.select("user_id", "item_id", first_view.alias("first_view_ts"), "first_buy_ts",
                         seconds.alias("seconds_to_buy"))
