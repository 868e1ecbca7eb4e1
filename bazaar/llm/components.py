"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators import joins


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each pass links every node's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones, until the links are stars around the smallest node.
    No neighbourhood is gathered in one row or task. With few links, the table of smallest neighbours is
    broadcast, as it has no more than two rows for each link. With more, it is stored before the join, so that
    Spark can split the links of a node that has very many. Each pass is checkpointed.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = links.checkpoint(), None
    count = links.count()

    def ready(least: DataFrame) -> DataFrame:
        return F.broadcast(least) if 2 * count <= joins.BROADCAST_ROW_LIMIT else least.checkpoint()

    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(ready(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(ready(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.withColumnRenamed("m", "v")).where("u != v").distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, count = state, state[0]
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
