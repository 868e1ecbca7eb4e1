"""The pipeline's jobs: bronze ingestion, silver cleaning, gold publication, and more.

Each job writes whole tables by path and reads them back to check what it
wrote; any failure raises instead of being logged and ignored.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.operators import clean, marts
from bazaar.sources.tables import WriteReport, open_folders, read_partition, read_table, refuse_self_overwrite, write_verified
from bazaar.streaming.ingest import IngestReport, ingest_available, read_bronze

log = logging.getLogger(__name__)

GOLD_TABLES = {
    "daily_revenue": marts.daily_revenue,
    "category_revenue": marts.category_revenue,
    "status_fulfillment": marts.status_fulfillment,
}


def silver_schema() -> T.StructType:
    """Silver's column types, used when reading it back so partition values keep
    their text ('007' stays '007')."""
    string = T.StringType()
    types = {"index": T.LongType(), "qty": T.IntegerType(), "amount": T.DoubleType(), "date": T.DateType()}
    return T.StructType([T.StructField(c, types.get(c, string)) for c in clean.SALES_SPEC.columns])


@dataclass(frozen=True)
class Layout:
    """Where one pipeline instance keeps its layers, and in which table format."""

    root: str
    fmt: str = "parquet"

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}" if self.fmt == "parquet" else f"{self.root}/{self.fmt}/{name}"

    @property
    def bronze(self) -> str:
        return self._table("bronze")

    @property
    def bronze_checkpoint(self) -> str:
        return f"{self.root}/bronze_checkpoint"

    @property
    def refused(self) -> str:
        """Landed files that aren't the report."""
        return f"{self.root}/refused"

    @property
    def silver(self) -> str:
        return self._table("silver")

    def gold(self, name: str) -> str:
        return self._table(f"gold/{name}")


def bronze_ingest(spark: SparkSession, landing: str, layout: Layout, timeout: float | None = None, **options) -> IngestReport:
    """Landing files to bronze, then stop once every landed file is in. ``options`` are those of
    ``ingest_available``; with ``refused_path`` bad files are set aside instead of stopping the job."""
    return ingest_available(spark, landing, layout.bronze, layout.bronze_checkpoint, timeout, fmt=layout.fmt, **options)


@dataclass(frozen=True)
class SilverReport:
    bronze_rows: int
    silver_rows: int

    @property
    def removed(self) -> int:
        return self.bronze_rows - self.silver_rows


def silver_clean(
    bronze: DataFrame, path: str, spec: clean.CleaningSpec = clean.SALES_SPEC, fmt: str = "parquet"
) -> SilverReport:
    """Type, fill and deduplicate bronze, overwrite silver partitioned by category,
    and report the bronze count, the silver count read back and rows removed.

    Bronze is counted by itself, which reads no column of a stored table."""
    report = write_verified(clean.silver_rows(bronze, spec), path, fmt, list(spec.partition_by), bronze)
    bronze_rows = bronze.count()
    result = SilverReport(bronze_rows, report.rows_read)
    log.info("silver %s: bronze %d, silver %d, removed %d", path, bronze_rows, result.silver_rows, result.removed)
    return result


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, fmt, silver_schema()).select(*clean.SALES_SPEC.columns)


def read_category(spark: SparkSession, path: str, category: str) -> DataFrame:
    """One category of silver; only that category's folder is listed and read."""
    return read_partition(spark, path, "category", category, silver_schema()).select(*clean.SALES_SPEC.columns)


def gold_publish(spark: SparkSession, silver: DataFrame, layout: Layout) -> DataFrame:
    """Build, overwrite and verify the three gold tables; one row per table with the
    rows written and read back. A count that differs raises."""
    # The three tables are small, independent jobs over the same input; they are
    # submitted together so the cluster runs them side by side.
    with ThreadPoolExecutor(max_workers=len(GOLD_TABLES)) as pool:
        futures = {
            name: pool.submit(write_verified, build(silver), layout.gold(name), layout.fmt) for name, build in GOLD_TABLES.items()
        }
        reports: list[tuple[str, WriteReport]] = [(name, f.result()) for name, f in futures.items()]
    return spark.createDataFrame(
        [(n, r.rows_written, r.rows_read) for n, r in reports],
        "gold_table string, rows_written bigint, rows_read bigint",
    )


def run_pipeline(
    spark: SparkSession,
    landing: str,
    layout: Layout,
    landed_rows: int | None = None,
    **options,
) -> DataFrame:
    """Ingestion, cleaning and gold publication in order, with one row count per layer.

    ``landed_rows`` is the number of lines delivered to the landing zone, when
    the caller knows it; bronze, silver and gold counts are of the tables as
    written and read back. ``options`` are those of ``bronze_ingest``.
    """
    bronze_ingest(spark, landing, layout, **options)
    bronze = read_bronze(spark, layout.bronze, layout.fmt)
    silver_report = silver_clean(bronze, layout.silver, fmt=layout.fmt)
    silver = read_silver(spark, layout.silver, layout.fmt)
    gold = {r.gold_table: r.rows_read for r in gold_publish(spark, silver, layout).collect()}
    layers = []
    if landed_rows is not None:
        layers.append(("landing", landed_rows))
    layers += [
        ("bronze", silver_report.bronze_rows),
        ("silver", silver_report.silver_rows),
        ("silver_removed", silver_report.removed),
        *gold.items(),
    ]
    return spark.createDataFrame(layers, "layer string, rows bigint")


@dataclass(frozen=True)
class QuarantineReport:
    accepted: int
    rejected: int


def quarantine_split(bronze: DataFrame, path: str) -> QuarantineReport:
    """Check every bronze row once and write it to one of two folders of ``path``: typed and
    accepted, or set aside with reasons. A row count that differs from bronze raises."""
    refuse_self_overwrite(bronze, path)
    judged = clean.judge_rows(bronze)
    with open_folders(bronze.sparkSession, 2):
        judged.write.mode("overwrite").partitionBy("side").parquet(path)
    stored = bronze.sparkSession.read.schema(judged.schema).parquet(path)
    found = {r["side"]: r["count"] for r in stored.groupBy("side").count().collect()}
    result, total = QuarantineReport(found.get("accepted", 0), found.get("rejected", 0)), bronze.count()
    if result.accepted + result.rejected != total:
        raise RuntimeError(f"quarantine split of {total} rows gave {result}")
    return result


def read_side(spark: SparkSession, path: str, side: str) -> DataFrame:
    """The ``accepted`` or the ``rejected`` rows of a quarantine split; the other folder isn't read."""
    return spark.read.parquet(path).where(F.col("side") == side).select(f"{side}.*")


# One row per published increment: its run and version, and the increment that its snapshot builds on.
RUN_LOG = "run_id bigint, version bigint, parent_run bigint, parent_version bigint"


def _run_log(spark: SparkSession, root: str) -> dict[tuple, tuple]:
    """Each published (run, version) with its parent."""
    try:
        rows = spark.read.schema(RUN_LOG).json(f"{root}/log").collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    return {(r.run_id, r.version): (r.parent_run, r.parent_version) for r in rows}


def publish_run_increments(
    bronze_by_run: DataFrame, root: str, runs: list[int] | None = None, spec: clean.CleaningSpec = clean.SALES_SPEC
) -> None:
    """Publish what ingest runs added to silver.

    ``bronze_by_run`` holds bronze rows tagged with the ``run_id`` that ingested them. Each
    run's rows are stored typed and deduplicated within the run, so storage grows with the
    rows and not with runs times rows.

    A run's snapshot consists of its increment and the snapshot of the run before it, as
    published at that time. Publishing a run again adds a new version of its
    increment, which only its own snapshot and later published runs build on. ``runs`` names the
    published runs, by default those that have rows. One job may publish at a time.
    """
    spark, log = bronze_by_run.sparkSession, _run_log(bronze_by_run.sparkSession, root)
    version = 1 + max((v for _, v in log), default=0)
    path = f"{root}/increments/version={version}"
    unique = clean.deduplicate(clean.type_report(bronze_by_run, spec), ("run_id", *spec.key), spec.survivor_order)
    rows = unique.select(*spec.columns, "run_id").hint("rebalance", "run_id")
    rows.write.mode("overwrite").partitionBy("run_id").parquet(path)
    if runs is None:
        runs = [r.run_id for r in spark.read.schema("run_id bigint").parquet(path).distinct().collect()]
    newest = dict(sorted(log))
    entries = []
    for run in sorted(runs):
        before = max((r for r in newest if r < run), default=None)
        entries.append((run, version, before, newest.get(before)))
        newest[run] = version
    if entries:
        spark.createDataFrame(entries, RUN_LOG).coalesce(1).write.mode("append").json(f"{root}/log")


def publish_snapshot(bronze_increment: DataFrame, root: str, run_id: int) -> None:
    """Publish one run's increment, as the ingest job does after each run."""
    publish_run_increments(bronze_increment.withColumn("run_id", F.lit(run_id).cast("bigint")), root, [run_id])


def read_snapshot(spark: SparkSession, root: str, run: int, spec: clean.CleaningSpec = clean.SALES_SPEC) -> DataFrame:
    """Silver as it stood after the greatest run id not above ``run``.

    Only the folders of the increments that this snapshot consists of are read. They are
    deduplicated with the silver survivor rule.
    """
    log = _run_log(spark, root)
    used, at = [], max((entry for entry in log if entry[0] <= run), default=None)
    while at in log:
        used.append("-".join(map(str, at)))
        at = log[at]
    extra = [T.StructField("run_id", T.LongType()), T.StructField("version", T.LongType())]
    stored = spark.read.schema(T.StructType([*silver_schema().fields, *extra])).parquet(f"{root}/increments")
    upto = stored.where(F.concat_ws("-", "run_id", "version").isin(used)).drop("run_id", "version")
    return clean.deduplicate(upto, spec.key, spec.survivor_order).select(*spec.columns)
