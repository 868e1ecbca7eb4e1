"""Running totals over a whole table in order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.sources.storage import shared_root


def totals_before(df: DataFrame, order: str, sums: tuple[str, ...] = (), latest: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``<name>_before`` columns about the rows with a smaller ``order``, which should be unique: the sum of each
    column in ``sums`` (0 without rows), and the last value that isn't NULL of each column in ``latest``.

    Rows are sorted in ranges, one per task; what the ranges before it hold is added to each.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # one row per range, and there are no more of these than shuffle partitions
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = [F.sum(name).alias(name) for name in sums]
    whole += [F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order))).alias(name) for name in latest]
    carried = ranged.groupBy("_range").agg(*whole).select(
        "_range",
        *(F.sum(name).over(earlier).alias(f"_{name}") for name in sums),
        *(F.last(name, ignorenulls=True).over(earlier).alias(f"_{name}") for name in latest),
    )
    found = {f"{name}_before": F.coalesce(F.sum(name).over(inside), F.lit(0)) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}
    found |= {f"{name}_before": F.coalesce(F.last(name, ignorenulls=True).over(inside), f"_{name}") for name in latest}
    return ranged.join(F.broadcast(carried), "_range").withColumns(found).select(*df.columns, *found)
