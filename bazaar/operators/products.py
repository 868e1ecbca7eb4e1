"""Which products carry the revenue, and which are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import money, round_money
from bazaar.operators.joins import broadcast_if_small
from bazaar.sources.storage import shared_root

# Baskets with more products than this are split, so that no task pairs up more than this many with as many others.
BASKET_BLOCK = 1000


def product_abc(silver: DataFrame, a: float = 0.8, b: float = 0.95) -> DataFrame:
    """Products ranked by revenue, with their cumulative share and class.

    The product that crosses the share ``a`` is the last of class A, the one that crosses ``b``
    the last of class B. Equal revenue ranks by sku, a missing sku last.

    Products are sorted in ranges, one per task. Ranks and sums inside a range are added to
    the totals of the ranges before it, so no task holds all products.
    """
    shared_root(silver.sparkSession)
    # 30 digits leave room for an exact product with the limits
    exact = F.coalesce(F.sum(money("amount")), F.lit(0)).cast("decimal(30,6)")
    order = [F.desc("revenue"), F.asc_nulls_last("sku")]
    products = silver.groupBy("sku").agg(exact.alias("revenue"))
    ranged = products.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(F.sum("revenue").alias("sum"), F.count(F.lit(1)).alias("n"))
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.sum("sum").over(Window.partitionBy()).cast("decimal(30,6)").alias("total"),
    )
    inside = Window.partitionBy("range").orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one row per range, and there are no more of these than shuffle partitions
    placed = ranged.join(F.broadcast(ranges), "range").select(
        "sku",
        "revenue",
        "total",
        (F.col("n_before") + F.row_number().over(inside)).cast("bigint").alias("revenue_rank"),
        (F.col("sum_before") + F.sum("revenue").over(so_far)).cast("decimal(30,6)").alias("upto"),
    )
    better = F.col("upto") - F.col("revenue")

    def within(share: float):
        return better < F.lit(str(share)).cast("decimal(5,4)") * F.col("total")

    return placed.select(
        "sku",
        round_money(F.col("revenue")).alias("total_revenue"),
        "revenue_rank",
        F.when(F.col("total") != 0, F.col("upto").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        F.when(within(a), "A").when(within(b), "B").otherwise("C").alias("abc_class"),
    )


def bought_together(silver: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every pair of products that share an order: in how many orders both occur, in how many each does, and the lift,
    which is above 1 where they meet more often than by chance.

    A basket is the set of an order's skus; lines without order or sku don't count. The products of a very large
    basket are dealt into blocks, and each pair of blocks is joined by itself, so its pairs are spread over many tasks.
    """
    shared_root(silver.sparkSession)
    items = silver.select("order_id", "sku").dropna().distinct().checkpoint()
    baskets = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    size = baskets.select("order_id", F.ceil(F.col("size") / block).alias("blocks"))
    dealt = items.join(size, "order_id").withColumn("own", F.pmod(F.xxhash64("sku"), "blocks"))
    left = dealt.selectExpr("order_id", "sku AS x", "own AS i", "explode(sequence(own, blocks - 1)) AS j")
    right = dealt.selectExpr("order_id", "sku AS y", "own AS j", "explode(sequence(0L, own)) AS i")
    met = left.join(right, ["order_id", "i", "j"]).where("i < j OR x < y")
    pairs = met.groupBy(F.least("x", "y").alias("sku_a"), F.greatest("x", "y").alias("sku_b")).agg(F.count(F.lit(1)).alias("orders"))

    total = items.agg(F.count_distinct("order_id")).first()[0]
    sold = broadcast_if_small(items.groupBy("sku").agg(F.count(F.lit(1)).alias("orders")).checkpoint())
    for side in ("a", "b"):
        pairs = pairs.join(sold.selectExpr(f"sku AS sku_{side}", f"orders AS orders_{side}"), f"sku_{side}")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
