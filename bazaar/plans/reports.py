"""Report queries over a folder of landed tables.

Each function takes a session and the folder holding ``order_lines.parquet``,
``landing_files.parquet`` and ``ingest_runs.parquet``, and returns a lazy
DataFrame. Raw-report queries read all landed lines as they are; silver
queries clean the earliest delivery of each file first.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import parse_int, parse_number
from bazaar.operators import clean, lineage, marts, products, profile
from bazaar.operators.layers import bronze_rows, report_rows
from bazaar.schema import ADDRESS_COLUMNS, LINE_KEY, REPORT_COLUMNS
from bazaar.sources.tables import load_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "order_lines")


def raw_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed report lines, repeats included, without delivery columns."""
    return report_rows(lines(spark, tables_dir))


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each file name's earliest delivery."""
    return bronze_rows(lines(spark, tables_dir))


def silver(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Typed, filled, one row per order line (lowest index); optionally only some columns."""
    return clean.silver_rows(bronze(spark, tables_dir), columns=columns)


GOLD_INPUT = ["order_id", "amount", "qty"]


def _amount_or_zero() -> F.Column:
    return F.coalesce(parse_number("amount"), F.lit(0.0))


# ---- gold and marts over silver -------------------------------------------


def daily_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_revenue(silver(spark, tables_dir, ["date", *GOLD_INPUT]))


def category_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.category_revenue(silver(spark, tables_dir, ["category", *GOLD_INPUT]))


def status_fulfillment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.status_fulfillment(silver(spark, tables_dir, ["status", "fulfilment", *GOLD_INPUT]))


def product_abc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by revenue and classed by their cumulative share."""
    return products.product_abc(silver(spark, tables_dir, ["sku", "amount"]))


def monthly_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_revenue(silver(spark, tables_dir, ["date", *GOLD_INPUT]))


def realized_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.realized_revenue(silver(spark, tables_dir, ["category", "status", "amount"]), ["category"])


def realized_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.realized_revenue(silver(spark, tables_dir, ["date", "status", "amount"]), ["date"]).orderBy(F.col("date").asc_nulls_first())


def amount_center_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.amount_center(silver(spark, tables_dir, ["category", "amount"]))


def approx_amount_median_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.approx_amount_median(silver(spark, tables_dir, ["category", "amount"]))


def approx_daily_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.approx_daily_orders(silver(spark, tables_dir, ["date", "order_id"]))


def sales_by_category_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_by_category_size(silver(spark, tables_dir, ["category", "size", *GOLD_INPUT]))


def sales_by_location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_by_location(silver(spark, tables_dir, ["ship_state", "ship_city", *GOLD_INPUT]))


def fulfilment_rates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.fulfilment_rates(silver(spark, tables_dir, ["fulfilment", "courier_status"]))


def b2b_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.b2b_summary(silver(spark, tables_dir, ["b2b", *GOLD_INPUT]))


def promotion_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.promotion_summary(silver(spark, tables_dir, ["promotion_ids", *GOLD_INPUT]))


def cancellation_by_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.cancellation_by_category(silver(spark, tables_dir, ["category", "status", "amount"]))


def revenue_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines by the UTC day their surviving row landed: lines, revenue, and
    lines that landed more than one day after their order date."""
    spec = dataclasses.replace(
        clean.SALES_SPEC,
        drop=tuple(c for c in clean.SALES_SPEC.drop if c != "landed_at"),
        columns=(*clean.SALES_SPEC.columns, "landed_at"),
    )
    rows = clean.silver_rows(bronze(spark, tables_dir), spec, columns=["date", "order_id", "amount", "landed_at"])
    return marts.landing_day_revenue(rows)


# ---- silver variants ---------------------------------------------------------


def order_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.derive_order_fields(silver(spark, tables_dir, ["order_id", "sku", "date", "status", "promotion_ids", "b2b"])).select(
        "order_id", "sku", "order_year", "order_month", "normalized_status", "is_cancelled",
        "has_promotion", "b2b_flag",
    )


def cancelled_amount_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.fill_cancelled_amount(bronze(spark, tables_dir)).select("order_id", "sku", "status", "amount")


def address_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.fill_missing_address(silver(spark, tables_dir, [*LINE_KEY, *ADDRESS_COLUMNS])).select(*LINE_KEY, *ADDRESS_COLUMNS)


def address_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_missing_address(silver(spark, tables_dir, [*LINE_KEY, *ADDRESS_COLUMNS])).select(*LINE_KEY, *ADDRESS_COLUMNS)


def latest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.keep_latest(bronze(spark, tables_dir))


def daily_revenue_of_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_revenue(clean.keep_latest(bronze(spark, tables_dir), columns=["date", *GOLD_INPUT]))


def sorted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver in a total order: date (NULL first), amount descending, index."""
    return profile.sort_rows(silver(spark, tables_dir), [("date", True), ("amount", False), ("index", True)])


def lines_on_day(spark: SparkSession, tables_dir: str, day: str = "04-07-22") -> DataFrame:
    """Raw report rows whose date text is exactly ``day``."""
    return raw_report(spark, tables_dir).where(F.col("date") == F.lit(day))


def source_system_tagged(spark: SparkSession, tables_dir: str, name: str = "sales_report") -> DataFrame:
    """Bronze rows with ingestion lineage plus the name of the source system."""
    from bazaar.streaming.ingest import tag_source_system

    rows = bronze(spark, tables_dir).drop("landed_at").withColumn("ingest_timestamp", F.current_timestamp())
    return tag_source_system(rows, name)


# ---- raw report profiles --------------------------------------------------------


def table_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_shape(raw_report(spark, tables_dir))


def column_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(raw_report(spark, tables_dir))


def approx_column_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(raw_report(spark, tables_dir), approximate=True)


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_report(raw_report(spark, tables_dir))


DUPLICATE_KEY_SETS = {
    "full_row": REPORT_COLUMNS,
    "order_sku": ["order_id", "sku"],
    "order_asin": ["order_id", "asin"],
    "order_sku_date": ["order_id", "sku", "date"],
}


def duplicate_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_counts(raw_report(spark, tables_dir), DUPLICATE_KEY_SETS)


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_rows(raw_report(spark, tables_dir), LINE_KEY, ["order_id", "sku", "index"])


def date_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.date_audit(raw_report(spark, tables_dir))


def value_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_type_profile(raw_report(spark, tables_dir), ["ship_postal_code", "qty", "amount"])


def describe_numeric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    nums = profile.read_numbers(raw_report(spark, tables_dir), ["qty", "amount"])
    return profile.describe_numeric(nums, ["qty", "amount"])


def approx_quartiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    nums = profile.read_numbers(raw_report(spark, tables_dir), ["qty", "amount"])
    return profile.describe_numeric(nums, ["qty", "amount"], approximate=True)


def missing_amount_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    missing = F.col("amount").isNull() | (F.col("amount") == F.lit("NaN"))
    return profile.nulls_by_group(raw_report(spark, tables_dir), missing, "status")


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(raw_report(spark, tables_dir), "status")


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(raw_report(spark, tables_dir), "category")


def size_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(raw_report(spark, tables_dir), "size")


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category spellings that differ only in case or outer spaces."""
    return profile.spelling_variants(raw_report(spark, tables_dir), "category")


def state_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ship-state spellings that differ only in case or outer spaces."""
    return profile.spelling_variants(raw_report(spark, tables_dir), "ship_state")


def distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_values(raw_report(spark, tables_dir), "date", 10)


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    nums = profile.read_numbers(raw_report(spark, tables_dir), ["amount"])
    return profile.histogram(nums, "amount", 40)


def amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    nums = profile.read_numbers(raw_report(spark, tables_dir), ["amount"])
    return profile.density(nums, "amount", 200)


def status_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_report(spark, tables_dir).where(F.col("status").isNotNull())
    return profile.group_revenue(raw, "status", _amount_or_zero()).orderBy(F.col("revenue").desc())


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_report(spark, tables_dir).where(F.col("category").isNotNull())
    return profile.group_revenue(raw, "category", _amount_or_zero(), parse_int("qty").cast("bigint")).orderBy(
        F.col("revenue").desc()
    )


def courier_share_by_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.crosstab_share(raw_report(spark, tables_dir), "fulfilment", "courier_status")


def top_states(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return profile.top_groups(raw_report(spark, tables_dir), "ship_state", _amount_or_zero(), k)


# ---- lineage ---------------------------------------------------------------------


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.header_drift_check(load_table(spark, tables_dir, "landing_files"))


def status_transition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How order lines move between statuses across their landed versions."""
    return lineage.status_transitions(bronze(spark, tables_dir))


def rows_per_source_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.rows_per_source_file(load_table(spark, tables_dir, "landing_files"), lines(spark, tables_dir))


def ingest_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.ingest_reconciliation(load_table(spark, tables_dir, "landing_files"), lines(spark, tables_dir))


def ingest_by_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.ingest_by_run(
        load_table(spark, tables_dir, "landing_files"),
        lines(spark, tables_dir),
        load_table(spark, tables_dir, "ingest_runs"),
    )


def late_line_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.late_line_lag(bronze(spark, tables_dir))


def bought_together_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that share orders, for bundles and recommendations."""
    return products.bought_together(silver(spark, tables_dir, ["order_id", "sku"]))


def run_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each ingest run took, which failed or overlapped, and which run made good for it."""
    return lineage.run_audit(load_table(spark, tables_dir, "ingest_runs"), load_table(spark, tables_dir, "run_results"))
