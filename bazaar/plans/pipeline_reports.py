"""Pipeline queries over a folder of landed tables: each runs a job on fresh storage
under the session's shared folder and returns what the job wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import lineage, marts
from bazaar.operators.layers import bronze_rows, report_rows
from bazaar.operators.lineage import assign_runs
from bazaar.plans import jobs
from bazaar.plans.refresh import refresh_by_runs
from bazaar.sources.report_csv import export_by_day
from bazaar.sources.storage import fresh_path
from bazaar.sources.tables import load_table, overwrite_table


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_rows(load_table(spark, tables_dir, "order_lines"))


def _written_silver(spark: SparkSession, tables_dir: str) -> tuple[jobs.Layout, DataFrame]:
    layout = jobs.Layout(fresh_path(spark, "silver-clean"))
    jobs.silver_clean(_bronze(spark, tables_dir), layout.silver)
    return layout, jobs.read_silver(spark, layout.silver)


def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written partitioned by category, read back."""
    return _written_silver(spark, tables_dir)[1]


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and removed row counts of one silver build, from the tables as written."""
    layout = jobs.Layout(fresh_path(spark, "layer-counts"))
    report = jobs.silver_clean(_bronze(spark, tables_dir), layout.silver)
    return spark.createDataFrame(
        [("bronze", report.bronze_rows), ("silver", report.silver_rows), ("silver_removed", report.removed)],
        "layer string, rows bigint",
    )


def gold_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver, then the three gold tables written and verified; one row per table."""
    layout, silver = _written_silver(spark, tables_dir)
    return jobs.gold_publish(spark, silver, layout)


def category_partition(spark: SparkSession, tables_dir: str, category: str = "kurta") -> DataFrame:
    """One category of the written silver table, read by partition filter."""
    layout, _ = _written_silver(spark, tables_dir)
    return jobs.read_category(spark, layout.silver, category)


def _quarantine(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    path = fresh_path(spark, "quarantine")
    jobs.quarantine_split(_bronze(spark, tables_dir).drop("landed_at"), path)
    return jobs.read_side(spark, path, side)


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose values do not fit their types, with the reasons, as written."""
    return _quarantine(spark, tables_dir, "rejected").select("index", "source_file", "reasons")


def accepted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows passing every type check, typed, as written onward."""
    return _quarantine(spark, tables_dir, "accepted").select(
        "index", "order_id", "sku", "date", "qty", "amount", "ship_postal_code", "source_file"
    )


def status_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status history of every order line, written as a table and read back."""
    path = fresh_path(spark, "status-history")
    overwrite_table(lineage.status_history(_bronze(spark, tables_dir)), path)
    return spark.read.parquet(path)


def _published_snapshots(spark: SparkSession, tables_dir: str, run: int) -> str:
    """Publish each run's silver increment up to ``run``; returns the snapshot root."""
    root = fresh_path(spark, "snapshots")
    runs = load_table(spark, tables_dir, "ingest_runs").where(F.col("run_id") <= F.lit(run))
    tagged = assign_runs(_bronze(spark, tables_dir), runs, "landed_at")
    jobs.publish_run_increments(tagged, root)
    return root


def snapshot_as_of(spark: SparkSession, tables_dir: str, run: int = 30) -> DataFrame:
    """Silver as it stood after ingest run ``run`` (or the latest run before it)."""
    root = _published_snapshots(spark, tables_dir, run)
    return jobs.read_snapshot(spark, root, run)


def daily_revenue_as_of(spark: SparkSession, tables_dir: str, run: int = 30) -> DataFrame:
    """Daily revenue as published after ingest run ``run``."""
    return marts.daily_revenue(snapshot_as_of(spark, tables_dir, run))


def day_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw report split into CSV file sets per date text; rows per day key."""
    raw = report_rows(load_table(spark, tables_dir, "order_lines"))
    return export_by_day(raw, fresh_path(spark, "export-by-day"))


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and daily revenue brought up to date run by run; one row per ingest run with what it changed."""
    runs = load_table(spark, tables_dir, "ingest_runs")
    by_run = assign_runs(_bronze(spark, tables_dir), runs, "landed_at")
    in_order = [r.run_id for r in runs.orderBy("started_at", "run_id").select("run_id").collect()]
    return refresh_by_runs(by_run, fresh_path(spark, "refresh"), in_order)
