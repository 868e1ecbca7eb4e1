"""Physical plans: built-in expressions only, pruned scans, partition filters, no needless shuffles."""

import contextlib
import io

import pytest

from bazaar.plans import jobs
from bazaar.plans import reports as r
from bazaar.plans import pipeline_reports as p

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "fn",
    [r.daily_revenue_report, r.category_revenue_report, r.status_fulfillment_report, r.latest_lines,
     r.column_profile_report, r.duplicate_rows_report, r.describe_numeric_report, r.amount_density,
     r.courier_share_by_fulfilment, r.ingest_by_run_report, r.header_drift_report, r.order_fields],
)
def test_no_python_evaluation(spark, small_dir, fn):
    text = plan(fn(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_mart_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(r.daily_revenue_report(spark, small_dir))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "promotion_ids" not in line and "ship_city" not in line


def test_bronze_is_a_broadcast_semi_join(spark, small_dir):
    text = plan(r.bronze(spark, small_dir))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_top_states_is_a_bounded_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(r.top_states(spark, small_dir))


def test_deduplication_is_a_partial_aggregate(spark, small_dir):
    text = plan(r.silver(spark, small_dir))
    assert "partial_min" in text
    assert "Window" not in text


def test_category_read_uses_partition_filter(spark, small_dir, scratch):
    silver = r.silver(spark, small_dir)
    jobs.silver_clean(r.bronze(spark, small_dir), f"{scratch}/silver")
    text = plan(jobs.read_category(spark, f"{scratch}/silver", "kurta"))
    filters = [line for line in text.splitlines() if "PartitionFilters" in line]
    assert filters and "kurta" in filters[0]
    assert jobs.read_category(spark, f"{scratch}/silver", "kurta").count() == silver.where("category = 'kurta'").count()


def test_snapshot_read_prunes_later_runs(spark, small_dir):
    df = p.snapshot_as_of(spark, small_dir, 10)
    text = plan(df)
    assert any("PartitionFilters" in line and "run_id" in line for line in text.splitlines())
