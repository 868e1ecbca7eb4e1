"""Each report query equals its reference SQL, run by DuckDB on the same tables."""

import pytest

from bazaar.plans import pipeline_reports as p
from bazaar.plans import reports as r
from bazaar.plans import reports_sql as q
from tests.compare import compare, duckdb_result, rows_of

PAIRS = {
    "daily_revenue": (r.daily_revenue_report, q.DAILY_REVENUE),
    "category_revenue": (r.category_revenue_report, q.CATEGORY_REVENUE),
    "status_fulfillment": (r.status_fulfillment_report, q.STATUS_FULFILLMENT),
    "monthly_revenue": (r.monthly_revenue_report, q.MONTHLY_REVENUE),
    "realized_revenue": (r.realized_revenue_by_category, q.REALIZED_REVENUE),
    "daily_realized_revenue": (r.realized_revenue_by_day, q.DAILY_REALIZED_REVENUE),
    "bought_together": (r.bought_together_report, q.BOUGHT_TOGETHER),
    "run_audit": (r.run_audit_report, q.RUN_AUDIT),
    "amount_center": (r.amount_center_report, q.AMOUNT_CENTER),
    "sales_by_category_size": (r.sales_by_category_size_report, q.SALES_BY_CATEGORY_SIZE),
    "sales_by_location": (r.sales_by_location_report, q.SALES_BY_LOCATION),
    "fulfilment_rates": (r.fulfilment_rates_report, q.FULFILMENT_RATES),
    "b2b_summary": (r.b2b_summary_report, q.B2B_SUMMARY),
    "promotion_summary": (r.promotion_summary_report, q.PROMOTION_SUMMARY),
    "cancellation_by_category": (r.cancellation_by_category_report, q.CANCELLATION_BY_CATEGORY),
    "derive_order_fields": (r.order_fields, q.DERIVE_ORDER_FIELDS),
    "fill_cancelled_amount": (r.cancelled_amount_filled, q.FILL_CANCELLED_AMOUNT),
    "fill_missing_address": (r.address_filled, q.FILL_MISSING_ADDRESS),
    "drop_missing_address": (r.address_complete, q.DROP_MISSING_ADDRESS),
    "keep_latest": (r.latest_lines, q.KEEP_LATEST),
    "daily_revenue_latest": (r.daily_revenue_of_latest, q.DAILY_REVENUE_LATEST),
    "sort_lines": (r.sorted_lines, q.SORT_LINES),
    "lines_on_day": (r.lines_on_day, q.LINES_ON_DAY),
    "status_counts": (r.status_counts, q.STATUS_COUNTS),
    "category_counts": (r.category_counts, q.CATEGORY_COUNTS),
    "size_counts": (r.size_counts, q.SIZE_COUNTS),
    "amount_histogram": (r.amount_histogram, q.AMOUNT_HISTOGRAM),
    "amount_density": (r.amount_density, q.AMOUNT_DENSITY),
    "status_revenue": (r.status_revenue, q.STATUS_REVENUE),
    "category_summary": (r.category_summary, q.CATEGORY_SUMMARY),
    "courier_share_by_fulfilment": (r.courier_share_by_fulfilment, q.COURIER_SHARE_BY_FULFILMENT),
    "top_states": (r.top_states, q.TOP_STATES),
    "table_shape": (r.table_shape_report, q.TABLE_SHAPE),
    "column_profile": (r.column_profile_report, q.COLUMN_PROFILE),
    "missing_report": (r.missing_report, q.MISSING_REPORT),
    "duplicate_counts": (r.duplicate_counts_report, q.DUPLICATE_COUNTS),
    "duplicate_rows": (r.duplicate_rows_report, q.DUPLICATE_ROWS),
    "date_audit": (r.date_audit_report, q.DATE_AUDIT),
    "value_type_profile": (r.value_type_report, q.VALUE_TYPE_PROFILE),
    "describe_numeric": (r.describe_numeric_report, q.DESCRIBE_NUMERIC),
    "missing_amount_by_status": (r.missing_amount_by_status, q.MISSING_AMOUNT_BY_STATUS),
    "distinct_dates": (r.distinct_dates, q.DISTINCT_DATES),
    "header_drift_check": (r.header_drift_report, q.HEADER_DRIFT_CHECK),
    "rows_per_source_file": (r.rows_per_source_file_report, q.ROWS_PER_SOURCE_FILE),
    "ingest_reconciliation": (r.ingest_reconciliation_report, q.INGEST_RECONCILIATION),
    "ingest_by_run": (r.ingest_by_run_report, q.INGEST_BY_RUN),
    "late_line_lag": (r.late_line_lag_report, q.LATE_LINE_LAG),
    "silver_rows": (r.silver, q.SILVER_CLEAN),
    "silver_table": (p.silver_table, q.SILVER_CLEAN),
    "gold_tables": (p.gold_tables, q.GOLD_PUBLISH),
    "category_partition": (p.category_partition, q.READ_CATEGORY_PARTITION),
    "quarantined_rows": (p.quarantined_rows, q.QUARANTINE_MALFORMED),
    "accepted_rows": (p.accepted_rows, q.ACCEPT_WELLFORMED),
    "snapshot_as_of": (p.snapshot_as_of, q.SNAPSHOT_AS_OF),
    "daily_revenue_as_of": (p.daily_revenue_as_of, q.DAILY_REVENUE_AS_OF),
    "product_abc": (r.product_abc_report, q.PRODUCT_ABC),
    "status_periods": (p.status_periods, q.ORDER_LINE_HISTORY),
    "day_export": (p.day_export, q.EXPORT_BY_DAY),
    "layer_counts": (p.layer_counts, q.LAYER_RECONCILIATION),
    "category_variants": (r.category_variants, q.CATEGORY_VARIANTS),
    "state_variants": (r.state_variants, q.STATE_VARIANTS),
    "revenue_by_landing_day": (r.revenue_by_landing_day, q.REVENUE_BY_LANDING_DAY),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, small_dir, name):
    fn, sql = PAIRS[name]
    got = rows_of(fn(spark, small_dir).collect())
    want = rows_of(duckdb_result(small_dir, sql))
    assert compare(got, want, rel=1e-7) is None


@pytest.mark.parametrize("name", ["daily_revenue", "keep_latest", "duplicate_rows", "column_profile", "top_states"])
def test_matches_reference_sql_on_tiny_tables(spark, tiny_dir, name):
    fn, sql = PAIRS[name]
    assert compare(rows_of(fn(spark, tiny_dir).collect()), rows_of(duckdb_result(tiny_dir, sql)), rel=1e-7) is None
