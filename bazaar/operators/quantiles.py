"""Exact quantiles of groups with any number of distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.joins import broadcast_if_small
from bazaar.sources.storage import shared_root


def count_values(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """``by, value, n``: how often each group holds each value, NULL included. Equal values are
    counted inside tasks first, so a hot group costs no more than an even one."""
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counted: DataFrame, by: list[str], value: str, shares: list[float]) -> DataFrame:
    """``by, quantiles``: for each group the quantiles of its non-NULL values at ``shares``, interpolated between the closest
    ranks. ``counted`` comes from ``count_values``. Groups without values are left out.

    Values are sorted in ranges, one per task. A range's ranks start where those of the ranges before it
    end, so no task holds all distinct values, not even those of one group.
    """
    shared_root(counted.sparkSession)
    keys = [F.col(name) for name in by]
    known = counted.where(F.col(value).isNotNull())
    ranged = known.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()).checkpoint()

    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range, and one more for each group that begins inside a range
    parts = ranged.groupBy(*by, "_range").agg(F.sum("n").alias("n")).select(
        *(F.col(name).alias(f"_{name}") for name in by),
        F.col("_range").alias("_part"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("_total"),
    )
    same = F.col("_range") == F.col("_part")
    for name in by:
        same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    inside = Window.partitionBy("_range", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.join(broadcast_if_small(parts), same).withColumn("_upto", F.col("_before") + F.sum("n").over(inside))

    def at(rank: Column) -> Column:
        """The value at a rank counted from 0."""
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("n")), F.col(value).cast("double")))

    def quantile(share: float) -> Column:
        place = F.lit(share) * (F.col("_total") - 1)
        low, high, past = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        return F.when(past == 0, low).otherwise((1 - past) * low + past * high)

    return placed.groupBy(*by).agg(F.array(*map(quantile, shares)).alias("quantiles"))
