"""What to offer next: items bought by the same users, and items a user is likely to buy.

Both read the well-formed records of the behaviour topic, each partition and offset once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvigil.operators.components import checkpointed
from shopvigil.operators.durations import to_micros
from shopvigil.plans.ingest import behavior_events
from shopvigil.plans.items import PURCHASE, behavior_of

#: Items of one user that are paired with each other in one go.
BASKET_BLOCK = 200
#: How much a record of each behaviour tells about what a user wants.
WEIGHTS = {"pv": 1.0, "fav": 3.0, "cart": 4.0, "buy": 6.0}
#: What a purchase is predicted from: the user's own records of the item by behaviour, how recent
#: they are, what similar users wanted, and how many bought or looked at the item.
FEATURES = [*WEIGHTS, "recent", "liked", "buyers", "wanted"]
#: Items that are compared with a user in one go, and users whom one task compares with them.
ITEM_BLOCK, USER_BLOCK = 1024, 100_000
#: Records that one part of the factorisation holds, about.
RECORDS_PER_BLOCK = 2_000_000


def common_buyers(bought: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Users who bought both of two items, from distinct ``(user_id, item_id)``.

    Returns each pair once, with the smaller ``item_id`` first.  A basket of more
    than ``block`` items is cut into parts, and every two parts meet in a group of
    their own: a user with very many items is spread over as many tasks.
    """
    sizes = bought.groupBy("user_id").agg(F.ceil(F.count("*") / block).cast("long").alias("parts"))
    baskets = bought.join(sizes, "user_id").withColumn("part", F.pmod(F.xxhash64("item_id"), F.col("parts")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    first = baskets.select("user_id", "item_id", F.col("part").alias("a"), others.alias("b"))
    second = baskets.select("user_id", F.col("item_id").alias("other_item_id"), others.alias("a"),
                            F.col("part").alias("b"))
    return (first.join(second, ["user_id", "a", "b"]).where(F.col("item_id") < F.col("other_item_id"))
            .groupBy("item_id", "other_item_id").agg(F.count("*").alias("common_buyers")))


def bought_together(raw: DataFrame, n: int = 5, block: int = BASKET_BLOCK) -> DataFrame:
    """For each item bought, the ``n`` others that most of its buyers bought as well.

    ``confidence`` is the share of the item's buyers who bought the other one;
    ``lift`` compares it with the share among all who bought anything.
    """
    bought = behavior_of(raw, PURCHASE, ["user_id", "item_id"]).distinct()
    pair = F.array(F.struct("item_id", "other_item_id"),
                   F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))
    both = common_buyers(bought, block).select(F.inline(pair), "common_buyers")
    best = Window.partitionBy("item_id").orderBy(F.desc("common_buyers"), "other_item_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("buyers"))
    all_buyers = bought.agg(F.count_distinct("user_id")).scalar()
    confidence = F.col("common_buyers") / F.col("buyers")
    return (ranked.join(buyers, "item_id")
            .join(buyers.select(F.col("item_id").alias("other_item_id"), F.col("buyers").alias("other_buyers")),
                  "other_item_id")
            .select("item_id", "rank", "other_item_id", "common_buyers", confidence.alias("confidence"),
                    (confidence / (F.col("other_buyers") / all_buyers)).alias("lift")))


def interests_of(records: DataFrame) -> DataFrame:
    """How much each user has shown interest in each item, by all their records."""
    weight = F.coalesce(*[F.when(F.col("behavior") == text, weight) for text, weight in WEIGHTS.items()])
    # Twice the records tell less than twice as much: crawlers and hot items would drown the rest.
    return records.groupBy("user_id", "item_id").agg(F.log1p(F.sum(weight)).alias("interest"))


def _best_of(users: pd.DataFrame, items: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` best of ``items`` for each of ``users``, both with ``id`` and ``features``.

    Users without an item that scores more than their ``least`` are left out.
    """
    ids, item_factors = items["id"].to_numpy(), np.stack(items["features"].to_numpy()).T
    n, found = min(n, len(ids)), []
    for start in range(0, len(users), 2048):
        some = users.iloc[start:start + 2048]
        scores = np.stack(some["features"].to_numpy()) @ item_factors
        better = scores.max(axis=1) > some["least"].to_numpy()
        some, scores = some[better], scores[better]
        best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
        found.append(pd.DataFrame({"user": np.repeat(some["id"].to_numpy(), n), "item": ids[best].ravel(),
                                   "score": np.take_along_axis(scores, best, 1).ravel()}))
    return pd.concat(found)


def best_products(users: DataFrame, items: DataFrame, n: int, item_block: int = ITEM_BLOCK,
                  user_block: int = USER_BLOCK) -> DataFrame:
    """The ``n`` items whose factors have the greatest product with those of each user.

    Both sides have ``id`` and ``features``; returns ``user, item, score, rank``.  A
    product is at most that of both lengths.  So each user is first compared with the
    ``item_block`` longest items, and then only with those that are long enough to beat
    the ``n``-th best found there: few, as the factors of rarely wanted items are short.
    """
    spark, found, item_block = users.sparkSession, "user int, item int, score float", max(item_block, n)

    def length(features: str) -> Column:
        return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x))

    def level(size: Column) -> Column:  # lengths of one level differ by less than a fifth
        return F.floor(4 * F.log2(F.greatest(size, F.lit(2.0 ** -100))))

    items = items.select("id", "features", length("features").alias("length"))
    longest = items.orderBy(F.desc("length"), "id").limit(item_block).toPandas()

    def with_longest(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield _best_of(frame.assign(least=-np.inf), longest, n)

    first = checkpointed(users.mapInPandas(with_longest, found))
    # A little below the exact bound, as products are rounded.
    needed = first.groupBy("user").agg(F.min("score").alias("least")).join(
        users.select(F.col("id").alias("user"), "features"), "user").select(
        F.col("user").alias("id"), "features", "least", level(
            F.col("least") * 0.9999 / F.greatest(length("features"), F.lit(1e-30))).alias("from_level"))
    others = items.join(F.broadcast(spark.createDataFrame(longest[["id"]], "id int")), "id", "left_anti").select(
        "id", "features", level(F.col("length")).alias("level"))
    parts = others.groupBy("level").agg(F.ceil(F.count("*") / item_block).alias("parts"))
    top = parts.agg(F.max("level")).first()[0]
    open_users = checkpointed(needed.where(F.col("from_level") <= F.lit(top)))
    left = open_users.agg(F.count("*").alias("users"), F.min("from_level").alias("level")).first()
    slices = left["users"] // user_block + 1

    def each(last: Column | int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))

    parts = F.broadcast(checkpointed(parts))
    asked = (open_users.join(parts, F.col("level") >= F.col("from_level"))
             .select("id", "features", "least", "level", F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"),
                     each(F.col("parts") - 1).alias("part")))
    offered = (others.where(F.col("level") >= F.lit(left["level"])).join(parts, "level")
               .select("id", "features", "level", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"),
                       each(slices - 1).alias("slice")))

    def with_part(some_users: pd.DataFrame, some_items: pd.DataFrame) -> pd.DataFrame:
        if some_users.empty or some_items.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        return _best_of(some_users, some_items, n)

    at = ["level", "part", "slice"]
    more = asked.groupBy(*at).cogroup(offered.groupBy(*at)).applyInPandas(with_part, found)
    best = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return first.unionByName(more).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def _candidates(records: DataFrame, liked: DataFrame, n: int) -> DataFrame:
    """Items that each user may buy next, with ``FEATURES`` that tell how likely that is.

    They are the items that the user has dealt with, those that similar users
    wanted, and the ``n`` items bought most.
    """
    end = records.agg(F.max("ts").alias("end")).first()["end"]
    hours = (F.unix_seconds(F.lit(end)) - F.unix_seconds(F.max("ts"))) / 3600
    own = records.groupBy("user_id", "item_id").agg(
        *[F.log1p(F.count_if(F.col("behavior") == text)).alias(text) for text in WEIGHTS],
        (1 / (1 + hours)).alias("recent"))
    items = records.groupBy("item_id").agg(
        F.log1p(F.count_if(F.col("behavior") == PURCHASE)).alias("buyers"), F.log1p(F.count("*")).alias("wanted"))
    best = [row["item_id"] for row in items.orderBy(F.desc("buyers"), F.desc("wanted"), "item_id").limit(n).collect()]
    popular = records.select("user_id").distinct().select(
        "user_id", F.explode(F.array(*map(F.lit, best)).cast("array<long>")).alias("item_id"))
    pairs = own.unionByName(liked, allowMissingColumns=True).unionByName(popular, allowMissingColumns=True)
    personal = [*WEIGHTS, "recent", "liked"]
    return (pairs.groupBy("user_id", "item_id").agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in personal])
            .join(items, "item_id"))
