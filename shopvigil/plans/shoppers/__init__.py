"""What shoppers do from visit to visit: sessions, return on later days, and segments.

All read the well-formed records of the behaviour topic, each partition and offset once.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvigil.operators.components import checkpointed
from shopvigil.operators.sessions import with_session_start
from shopvigil.plans.ingest import behavior_events
from shopvigil.plans.items import user_behavior_features

BEHAVIORS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}


def shopping_sessions(raw: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each user's visits, cut where the user was idle for ``gap`` or longer.

    A record of any behaviour keeps a visit going and counts in ``records``; only
    the exact texts of ``BEHAVIORS`` count in their own columns.
    """
    records = behavior_events(raw, ["user_id", "item_id", "behavior", "ts"])
    return with_session_start(records, ["user_id"], gap).groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count("*").alias("records"),
        *[F.count_if(F.col("behavior") == text).alias(name) for name, text in BEHAVIORS.items()],
        F.count_distinct("item_id").alias("distinct_items"))


def user_retention_daily(raw: DataFrame) -> DataFrame:
    """Per first day of users, how many of them are active on each day from then on.

    A user's active days are one small set, so the records are shuffled once.
    """
    days = behavior_events(raw, ["user_id", "ts"]).groupBy("user_id").agg(F.collect_set(F.to_date("ts")).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    counted = active.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_after")).agg(
        F.count("*").alias("active_users"))
    # All users of a cohort are active on its first day.
    users = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return counted.withColumn("cohort_users", users).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users"))


def user_segments(raw: DataFrame, segments: int = 4, seed: int = 1) -> DataFrame:
    """Users in groups of similar behaviour, numbered by falling average views.

    Users are clustered by k-means on the logarithms of their counts, so that a
    few very busy ones don't make up a group of their own.
    """
    counts = ["pv", "cart", "fav", "buy"]
    users = user_behavior_features(raw).select("user_id", *counts)
    placed = users.select("*", *[F.log1p(c).alias(f"_{c}") for c in counts])
    points = VectorAssembler(inputCols=[f"_{c}" for c in counts], outputCol="_point").transform(placed)
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=1e-6, initSteps=5, featuresCol="_point",
                   predictionCol="_group").fit(points)
    grouped = model.transform(points).select("user_id", *counts, "_group")
    views = grouped.groupBy("_group").agg(F.avg("pv").alias("_views"))
    # One row per segment.
    numbered = views.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("_views"), "_group")))
    return grouped.join(F.broadcast(numbered), "_group").select("user_id", *counts, "segment")


def _activity(records: DataFrame, until: Column) -> DataFrame:
    """What each user did before ``until``, as numbers to predict purchases from."""
    days = (F.unix_micros(until) - F.unix_micros("ts")) / 86_400_000_000
    return records.where(F.col("ts") < until).groupBy("user_id").agg(
        *[F.log1p(F.count_if(F.col("behavior") == text)).alias(text) for text in BEHAVIORS.values()],
        F.log1p(F.count("*")).alias("records"), F.log1p(F.count_if(days <= 1)).alias("last_day"),
        (1 / (1 + F.min(days))).alias("recent"), F.count_distinct(F.floor(days)).cast("double").alias("days"))


def next_day_buyers(raw: DataFrame, day: str = "2026-03-08") -> DataFrame:
    """Each earlier user's chance of buying on ``day`` (UTC), and whether they did.

    The chance is learned from the day before: who bought then, given what all
    users had done until it began.  Nothing from ``day`` on affects it.  If nobody,
    or everybody, bought on the day before, all users get the share that did.
    """
    start = F.lit(day).cast("timestamp")
    before = F.timestamp_micros(F.unix_micros(start) - 86_400_000_000)
    records = checkpointed(behavior_events(raw, ["user_id", "behavior", "ts"]))

    def buyers(since: Column) -> DataFrame:
        on_day = (F.col("ts") >= since) & (F.unix_micros("ts") < F.unix_micros(since) + 86_400_000_000)
        return records.where(on_day & (F.col("behavior") == "buy")).select("user_id").distinct().withColumn(
            "bought", F.lit(True))

    now = _activity(records, start)
    columns = [c for c in now.columns if c != "user_id"]
    known = checkpointed(_activity(records, before).join(buyers(before), "user_id", "left")
                         .withColumn("label", F.when(F.col("bought"), 1.0).otherwise(0.0)))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    chance = F.lit(share)
    if 0 < share < 1:
        points = VectorAssembler(inputCols=columns, outputCol="point")
        model = LogisticRegression(featuresCol="point", regParam=1e-3, maxIter=50).fit(points.transform(known))
        now = model.transform(points.transform(now))
        chance = vector_to_array("probability")[1]
    return now.select("user_id", chance.alias("buy_chance")).join(buyers(start), "user_id", "left").withColumn(
        "bought", F.coalesce("bought", F.lit(False)))
