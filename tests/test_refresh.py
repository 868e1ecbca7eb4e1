"""Stored tables kept up to date run by run, and moved to another format."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from bazaar.operators import clean, marts
from bazaar.operators.lineage import assign_runs
from bazaar.plans import formats, jobs, reports
from bazaar.plans.refresh import SilverUpkeep, refresh_by_runs
from bazaar.sources.tables import load_table
from tests.compare import compare, rows_of


def order_date(text):
    try:
        return dt.datetime.strptime(text, "%m-%d-%y").date() if re.fullmatch(r"\d\d-\d\d-\d\d", text or "") else None
    except ValueError:
        return None


def test_runs_leave_silver_and_revenue_as_one_build_would(spark, tiny_dir, scratch):
    bronze = reports.bronze(spark, tiny_dir)
    runs = load_table(spark, tiny_dir, "ingest_runs").where("run_id <= 12 OR run_id BETWEEN 40 AND 44")
    by_run = assign_runs(bronze, runs, "landed_at").checkpoint()
    ids = [r.run_id for r in runs.orderBy("started_at").collect()]
    first = refresh_by_runs(by_run, scratch, ids[:9]).collect()
    found = refresh_by_runs(by_run, scratch, ids).collect()
    assert found[:9] == first and refresh_by_runs(by_run, scratch, ids).collect() == found

    # the same counts worked out row by row
    silver = {}
    for report, run in zip(found, ids):
        taken = sorted((r for r in by_run.where(F.col("run_id") == run).collect()), key=lambda r: (r.landed_at, r["index"]))
        newest = {(r.order_id, r.sku): r.date for r in taken}
        replaced = {key: silver[key] for key in newest if key in silver}
        days = {order_date(text) for text in (*newest.values(), *replaced.values())}
        silver |= newest
        assert tuple(report) == (run, len(taken), len(newest) - len(replaced), len(replaced), len(silver), len(days))

    upkeep = SilverUpkeep(spark, scratch)
    latest = clean.keep_latest(by_run)
    assert compare(rows_of(upkeep.read_silver().collect()), rows_of(latest.collect())) is None
    assert compare(rows_of(upkeep.read_daily_revenue().collect()), rows_of(marts.daily_revenue(latest).collect())) is None
    # and so they stood after a run in between
    latest = clean.keep_latest(by_run.where(F.col("run_id").isin(ids[:6])))
    assert compare(rows_of(upkeep.read_silver(ids[5]).collect()), rows_of(latest.collect())) is None
    assert compare(rows_of(upkeep.read_daily_revenue(ids[5]).collect()), rows_of(marts.daily_revenue(latest).collect())) is None


def test_runs_that_are_due_together_are_gone_through_together(spark, tiny_dir, scratch):
    runs = load_table(spark, tiny_dir, "ingest_runs").where("run_id <= 60")
    by_run = assign_runs(reports.bronze(spark, tiny_dir), runs, "landed_at").checkpoint()
    spark.sparkContext.setJobGroup("refresh", "all runs at once")
    try:
        refresh_by_runs(by_run, scratch, list(range(1, 61))).collect()
    finally:
        jobs_started = spark.sparkContext.statusTracker().getJobIdsForGroup("refresh")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs_started) < 60


def test_a_date_left_by_all_its_rows_has_no_revenue(spark, scratch):
    """One made-up order line whose second version has another date."""
    def version(run, date):
        line = {"run_id": run, "index": run, "order_id": "O-1", "sku": "S", "date": date, "amount": "5.00"}
        missing = [F.lit(line.get(c)).cast("string").alias(c) for c in reports.REPORT_COLUMNS if c != "index"]
        return spark.range(1).select(
            F.lit(run).cast("bigint").alias("run_id"), F.lit(run).cast("bigint").alias("index"), *missing,
            F.lit("f").alias("source_file"), F.timestamp_seconds(F.lit(run)).alias("landed_at"),
        )

    rows = version(1, "04-01-22").unionByName(version(2, "04-02-22")).unionByName(version(3, None))
    found = refresh_by_runs(rows, scratch, [1, 2, 3, 4]).collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, 0, 1, 1), (2, 1, 0, 1, 1, 2), (3, 1, 0, 1, 1, 2), (4, 0, 0, 0, 1, 0)]
    revenue = SilverUpkeep(spark, scratch).read_daily_revenue().collect()
    assert [(r.date, r.total_revenue, r.unique_orders) for r in revenue] == [(None, 5.0, 1)]


@pytest.mark.parametrize("fmt", ["orc"])
def test_layers_move_to_another_format_and_jobs_go_on_in_it(spark, scratch, fmt):
    from tests.test_streaming import line, write_file

    rows = [line(0), line(1, sku="S2", category=""), line(2, category=None), line(2, category=None), line(3, sku="S3", category="__EMPTY__")]
    write_file(f"{scratch}/landing/1", "sales_a.csv", rows)
    landing, layout = f"{scratch}/landing/*/*", formats.current_layout(spark, scratch)
    before = jobs.run_pipeline(spark, landing, layout).collect()
    report = formats.change_format(spark, layout, fmt).collect()
    counts = {r.layer: r.rows for r in before}
    assert {(r.layer, r.format, r.rows, r.differing_rows) for r in report} == {
        (layer, fmt, counts[layer], 0) for layer in ("bronze", "silver", *jobs.GOLD_TABLES)
    }
    moved = formats.current_layout(spark, scratch)
    assert moved == jobs.Layout(scratch, fmt)
    assert jobs.run_pipeline(spark, landing, moved).collect() == before
    write_file(f"{scratch}/landing/2", "sales_b.csv", [line(9, order="O-9")])
    after = {r.layer: r.rows for r in jobs.run_pipeline(spark, landing, moved).collect()}
    assert after["bronze"] == counts["bronze"] + 1


def test_differing_rows_counts_repeats_nulls_and_empty_text(spark):
    def table(rows):
        return spark.createDataFrame(rows, "a string, b string, n double")

    rows = [("x", None, 1.0), (None, "x", 1.0), ("x", None, 1.0), ("", None, None)]
    assert formats.differing_rows(table(rows), table(rows[::-1]).select("n", "b", "a")) == 0
    assert formats.differing_rows(table(rows), table(rows[1:])) == 1
    assert formats.differing_rows(table(rows), table([*rows[:3], (None, None, None)])) == 2
    assert formats.differing_rows(table([("x", None, 1.0)]), table([(None, "x", 1.0)])) == 2
    with pytest.raises(ValueError, match="columns"):
        formats.differing_rows(table(rows), table(rows).drop("n"))
