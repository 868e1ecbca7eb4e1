"""Upkeep of stored silver and daily revenue from each ingest run's new rows alone.

Silver is kept as the versions of its order lines: a run adds the newest version of each line that it took, which from
then on stands for the line. Daily revenue gets one row for each order date that a run changed. So both tables
can be read as they stood after any finished run, and however many runs are due, their rows are gone through together. A
small state file names the runs whose rows count. The tables change all at once when it appears, and repeating a
finished run changes nothing.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import money, round_money
from bazaar.operators import clean, marts
from bazaar.plans.jobs import silver_schema
from bazaar.schema import LINE_KEY
from bazaar.sources.storage import numbered_files, read_text, shared_root, write_text

# Later than any run.
NEVER = 2**63 - 1
REVENUE_SCHEMA = (
    "date date, total_revenue double, total_qty bigint, unique_orders bigint, order_lines bigint, rows bigint, place bigint"
)


@dataclass(frozen=True)
class RunReport:
    """What one run did to silver. ``changed_days`` counts the order dates, a missing one included, of rows that it
    wrote or replaced."""

    run_id: int
    new_rows: int = 0
    inserted: int = 0
    updated: int = 0
    silver_rows: int = 0
    changed_days: int = 0


def line_periods(versions: DataFrame) -> DataFrame:
    """Versions of order lines (key, ``date``, ``amount``, ``qty`` and ``place``, the place of their run in the order of runs),
    added up over those that came and went with the same runs.

    A version counts from its ``place`` until the place ``until`` of the next one. ``orders`` counts the orders
    that an order date has from ``orders_from`` until ``until``, each only once at a time.
    """
    of_line = Window.partitionBy(*LINE_KEY).orderBy("place")
    # lines without an order are no order, and needn't meet in one task
    of_order = Window.partitionBy("date", "order_id", F.when(F.isnull("order_id"), F.col("sku"))).orderBy("place", "until")
    covered = F.max("until").over(of_order.rowsBetween(Window.unboundedPreceding, -1))
    timed = versions.withColumns(
        {"until": F.coalesce(F.lead("place").over(of_line), F.lit(NEVER)), "known": F.lag("place").over(of_line).isNotNull()}
    ).withColumn("orders_from", F.greatest("place", covered))
    return timed.groupBy("date", "place", "until", "orders_from").agg(
        F.sum(money("amount")).alias("revenue"),
        F.sum("qty").alias("qty"),
        F.count("order_id").alias("order_lines"),
        F.count_if(F.col("order_id").isNotNull() & (F.col("orders_from") < F.col("until"))).alias("orders"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("known").alias("updated"),
    )


def revenue_after_runs(periods: DataFrame, first: int) -> DataFrame:
    """Daily revenue after each run from place ``first`` on, for the order dates that the run changed. ``rows`` is 0 for a date
    that all its lines have left."""
    came = periods.select(F.col("date").alias("day"), F.col("place").alias("at"))
    gone = periods.where(F.col("until") < NEVER).select(F.col("date").alias("day"), F.col("until").alias("at"))
    changed = came.unionByName(gone).where(F.col("at") >= first).distinct()
    held = F.col("day").eqNullSafe(F.col("date")) & (F.col("place") <= F.col("at")) & (F.col("at") < F.col("until"))
    return changed.join(periods, held, "left").groupBy("day", "at").agg(
        round_money(F.sum("revenue")).alias("total_revenue"),
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.coalesce(F.sum(F.when(F.col("orders_from") <= F.col("at"), F.col("orders"))), F.lit(0)).alias("unique_orders"),
        F.coalesce(F.sum("order_lines"), F.lit(0)).alias("order_lines"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
    ).withColumnsRenamed({"day": "date", "at": "place"})


class SilverUpkeep:
    """Silver and daily revenue under ``root``. One job may refresh them at a time."""

    def __init__(self, spark: SparkSession, root: str, spec: clean.CleaningSpec = clean.SALES_SPEC):
        self.spark, self.root, self.spec = spark, root.rstrip("/"), spec

    def _steps(self) -> list[int]:
        return numbered_files(self.spark, f"{self.root}/state")

    def finished(self) -> list[RunReport]:
        """What each finished run did, in order. A run's place in this list is its ``place`` in the tables."""
        texts = [read_text(self.spark, f"{self.root}/state/{step}.json") for step in self._steps()]
        return [RunReport(**report) for text in texts for report in json.loads(text)]

    def _place(self, run: int | None) -> int:
        return NEVER if run is None else [report.run_id for report in self.finished()].index(run)

    def _versions(self, steps: list[int]) -> DataFrame:
        schema = silver_schema().add("place", T.LongType())
        if not steps:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/silver/{step}" for step in steps))

    def read_silver(self, run: int | None = None) -> DataFrame:
        """Silver after a finished run, by default the last one: the latest version of each order line."""
        known = self._versions(self._steps()).where(F.col("place") <= self._place(run))
        return clean.deduplicate(known, self.spec.key, ("place",), descending=True).select(*self.spec.columns)

    def read_daily_revenue(self, run: int | None = None) -> DataFrame:
        """Daily revenue after a finished run, by default the last one."""
        paths = [f"{self.root}/daily_revenue/{step}" for step in self._steps()]
        stored = self.spark.read.schema(REVENUE_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], REVENUE_SCHEMA)
        known = stored.where(F.col("place") <= self._place(run))
        latest = clean.deduplicate(known, ["date"], ("place",), descending=True)
        return latest.where("rows > 0").select("date", *marts.GOLD_MEASURES)

    def refresh(self, bronze_by_run: DataFrame, runs: list[int]) -> None:
        """Bring both tables up to date with the rows that ``runs``, none of them finished, took in this order."""
        steps, before = self._steps(), self.finished()
        step, first = len(steps), len(before)
        taken = dict(bronze_by_run.where(F.col("run_id").isin(runs)).groupBy("run_id").count().collect())
        # a run without rows changes no table
        runs = [run for run in runs if run in taken]
        if not runs:
            return
        places = self.spark.createDataFrame([(run, first + i) for i, run in enumerate(runs)], "run_id bigint, place bigint")
        placed = bronze_by_run.join(F.broadcast(places), "run_id").drop("run_id")
        order = ("landed_at", *self.spec.survivor_order)
        newest = clean.deduplicate(placed, ("place", *self.spec.key), order, descending=True)
        typed = clean.type_report(newest, self.spec).select(*self.spec.columns, "place")
        typed.write.mode("overwrite").parquet(f"{self.root}/silver/{step}")

        shared_root(self.spark)
        versions = self._versions([*steps, step]).select(*LINE_KEY, "date", "amount", "qty", "place")
        periods = line_periods(versions).checkpoint()
        revenue_after_runs(periods, first).write.mode("overwrite").parquet(f"{self.root}/daily_revenue/{step}")
        # one row per run each
        added = periods.where(F.col("place") >= first).groupBy("place").agg(F.sum("rows"), F.sum("updated")).collect()
        stored = self.spark.read.schema(REVENUE_SCHEMA).parquet(f"{self.root}/daily_revenue/{step}")
        days = dict(stored.groupBy("place").count().collect())
        counts, total, reports = {place: found for place, *found in added}, before[-1].silver_rows if before else 0, []
        for place, run in enumerate(runs, first):
            rows, updated = counts[place]
            total += rows - updated
            reports.append(asdict(RunReport(run, taken[run], rows - updated, updated, total, days[place])))
        write_text(self.spark, f"{self.root}/state/{step}.json", json.dumps(reports))


def refresh_by_runs(bronze_by_run: DataFrame, root: str, runs: list[int]) -> DataFrame:
    """Refresh silver and daily revenue under ``root`` for each run in turn, and report what each changed.

    ``bronze_by_run`` has bronze rows with ``landed_at`` and the ``run_id`` that took them. A run's rows must have
    landed after those of the runs before it, as rows taken by ingest runs do, so that its version of an order
    line is the newest. Runs that are finished already are reported as they were, and their rows aren't read.
    """
    upkeep = SilverUpkeep(bronze_by_run.sparkSession, root)
    done = {report.run_id for report in upkeep.finished()}
    if pending := [run for run in runs if run not in done]:
        upkeep.refresh(bronze_by_run, pending)
    found = {report.run_id: report for report in upkeep.finished()}
    reports, total = [], 0
    for run in runs:
        # an idle run has no state
        report = found.get(run, RunReport(run, silver_rows=total))
        reports.append(tuple(asdict(report).values()))
        total = report.silver_rows
    return bronze_by_run.sparkSession.createDataFrame(
        reports, "run_id bigint, new_rows bigint, inserted bigint, updated bigint, silver_rows bigint, changed_days bigint"
    )
