"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvigil.session import checkpoint_root

#: Edges that a task reads, about.
EDGES_PER_TASK = 200_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Edges checkpointed in partitions of a fair size, with their number and a checksum."""
    edges = checkpointed(edges)
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return edges.coalesce(row[0] // EDGES_PER_TASK + 1), (row[0], row[1])


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``component_id``) of each ``id`` in links ``(a, b)``.

    Alternates two steps until every node hangs on the smallest one of its
    component: larger neighbours move to a node's smallest neighbour, then
    smaller ones do.  Both are an aggregation and a join on the node, so a node
    with very many links is combined before the shuffle and split by the skew
    join.  Ids without a link to another id have no row.
    """
    edges, now = _kept(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while now != before:
        both = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(
            F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger, _ = _kept(both.join(least, "u").where("v > u")
                          .select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = (larger.join(least, "u").where("v > m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        before = now
        edges, now = _kept(moved.unionByName(least.withColumnRenamed("m", "v")).distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
