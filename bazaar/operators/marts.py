"""Sales marts: revenue, quantity, order and line measures by business dimensions.

Measures over silver rows:

* ``total_revenue``: sum of ``amount`` as an exact decimal, rounded half up to
  cents, returned as a double;
* ``total_qty``: sum of non-null ``qty`` (NULL if none);
* ``unique_orders``: exact distinct count of non-null ``order_id``;
* ``order_lines``: count of non-null ``order_id``.

Grouping keeps NULL keys as their own group. All aggregates are partial
(map-side) aggregates, so skewed dimensions cost no more than even ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import (
    b2b_flag,
    has_promotion,
    is_cancelled,
    money,
    revenue_class,
    round_money,
    utc_date,
)
from bazaar.operators.quantiles import count_values, exact_quantiles
from bazaar.sources.storage import shared_root

GOLD_MEASURES = ("total_revenue", "total_qty", "unique_orders", "order_lines")


def measure(name: str) -> Column:
    exprs = {
        "total_revenue": round_money(F.sum(money("amount"))),
        "total_qty": F.sum("qty").cast("bigint"),
        "unique_orders": F.count_distinct("order_id"),
        "unique_orders_approx": F.approx_count_distinct("order_id", 0.01),
        "order_lines": F.count("order_id"),
        "lines": F.count(F.lit(1)),
        "avg_amount": F.avg("amount"),
        "mean_amount": F.avg("amount"),
        "median_approx": F.percentile_approx("amount", 0.5, 10000),
    }
    return exprs[name].alias(name)


def sales_kpis(df: DataFrame, by, measures=GOLD_MEASURES) -> DataFrame:
    """Chosen measures by any dimensions (columns or named expressions)."""
    return df.groupBy(*by).agg(*[measure(m) for m in measures])


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Revenue, quantity, orders and lines per order date, date ascending."""
    return sales_kpis(silver, ["date"]).orderBy(F.col("date").asc_nulls_first())


def category_revenue(silver: DataFrame) -> DataFrame:
    """The same measures per exact category text, highest revenue first."""
    return sales_kpis(silver, ["category"]).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first()
    )


def status_fulfillment(silver: DataFrame) -> DataFrame:
    """Distinct orders and revenue per (status, fulfilment)."""
    return sales_kpis(silver, ["status", "fulfilment"], ("unique_orders", "total_revenue")).orderBy(
        F.col("status").asc_nulls_first(), F.col("fulfilment").asc_nulls_first()
    )


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Gold measures per order year and month."""
    keyed = silver.withColumns({"order_year": F.year("date"), "order_month": F.month("date")})
    return sales_kpis(keyed, ["order_year", "order_month"]).orderBy(
        F.col("order_year").asc_nulls_first(), F.col("order_month").asc_nulls_first()
    )


def realized_revenue(silver: DataFrame, by) -> DataFrame:
    """Revenue split into realised, cancelled and open lines per group."""
    cls = revenue_class("status")

    def class_revenue(name: str) -> Column:
        total = F.sum(F.when(cls == name, money("amount")))
        return F.coalesce(round_money(total), F.lit(0.0)).alias(f"{name}_revenue")

    return silver.groupBy(*by).agg(
        class_revenue("realized"),
        class_revenue("cancelled"),
        class_revenue("open"),
        F.count_if(cls == "realized").alias("realized_lines"),
    )


def amount_center(silver: DataFrame, by=("category",)) -> DataFrame:
    """Exact median beside mean amount per group. Silver is read once, to count equal amounts."""
    shared_root(silver.sparkSession)
    by = list(by)
    counted = count_values(silver, by, "amount").checkpoint()
    known = F.when(F.col("amount").isNotNull(), F.col("n"))
    means = counted.groupBy(*by).agg(
        F.sum("n").alias("lines"), (F.sum(F.col("amount") * F.col("n")) / F.sum(known)).alias("mean_amount")
    )
    medians = exact_quantiles(counted, by, "amount", [0.5])
    medians = medians.select(*(F.col(name).alias(f"_{name}") for name in by), F.col("quantiles")[0].alias("median_amount"))
    same = F.lit(True)
    for name in by:
        same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    return means.join(medians, same, "left").select(*by, "lines", "mean_amount", "median_amount")


def approx_amount_median(silver: DataFrame, by=("category",)) -> DataFrame:
    """Approximate median (rank error under 0.01%) beside the exact mean, in fixed memory."""
    return sales_kpis(silver, list(by), ("lines", "mean_amount", "median_approx"))


def approx_daily_orders(silver: DataFrame) -> DataFrame:
    """HyperLogLog distinct orders per date (1% relative error) and exact lines."""
    return sales_kpis(silver, ["date"], ("unique_orders_approx", "order_lines"))


def sales_by_category_size(silver: DataFrame) -> DataFrame:
    return sales_kpis(silver, ["category", "size"], ("total_revenue", "total_qty", "avg_amount"))


def sales_by_location(silver: DataFrame) -> DataFrame:
    return sales_kpis(
        silver, ["ship_state", "ship_city"], ("total_revenue", "unique_orders", "order_lines")
    )


def fulfilment_rates(silver: DataFrame) -> DataFrame:
    """Shares of courier states per fulfilment type, as percentages of its lines."""
    lines = F.count(F.lit(1))

    def pct(cond: Column, name: str) -> Column:
        return (F.lit(100.0) * F.count_if(cond) / lines).alias(name)

    c = F.col("courier_status")
    known = c.isin("Shipped", "Unshipped", "Cancelled")
    return silver.groupBy("fulfilment").agg(
        lines.alias("lines"),
        pct(c == "Shipped", "shipped_pct"),
        pct(c == "Unshipped", "unshipped_pct"),
        pct(c == "Cancelled", "cancelled_pct"),
        pct(known.isNull() | ~known, "other_pct"),
    )


def b2b_summary(silver: DataFrame) -> DataFrame:
    """Gold measures for business against consumer buyers."""
    return sales_kpis(silver.withColumn("b2b_flag", b2b_flag("b2b")), ["b2b_flag"])


def promotion_summary(silver: DataFrame) -> DataFrame:
    """Gold measures for lines with and without a promotion."""
    return sales_kpis(silver.withColumn("has_promotion", has_promotion("promotion_ids")), ["has_promotion"])


def cancellation_by_category(silver: DataFrame) -> DataFrame:
    """Share of cancelled lines and cancelled revenue per category."""
    cancelled = is_cancelled("status")
    return silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(cancelled).alias("cancelled_lines"),
        (F.lit(100.0) * F.count_if(cancelled) / F.count(F.lit(1))).alias("cancel_pct"),
        F.coalesce(round_money(F.sum(F.when(cancelled, money("amount")))), F.lit(0.0)).alias(
            "cancelled_revenue"
        ),
    )


def landing_day_revenue(lines: DataFrame) -> DataFrame:
    """Lines, revenue and late lines per UTC landing day of silver lines that carry
    ``landed_at``; a line is late when it landed more than one day after its
    order date (lines without an order date are never late)."""
    day = utc_date("landed_at")
    late = F.datediff(day, F.col("date")) > 1
    return (
        lines.groupBy(day.alias("landing_day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            round_money(F.sum(money("amount"))).alias("total_revenue"),
            F.count_if(late).alias("late_lines"),
        )
        .orderBy("landing_day")
    )
