"""Lineage audits: headers of deliveries, rows per file, and what each ingest run took.

The delivery manifest (``landing_files``) and the run log (``ingest_runs``)
have one row per file delivery and per run; they are small next to the order
lines, whose only role here is a partial count per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import normalize_name_expr, parse_report_date, utc_date
from bazaar.operators.joins import broadcast_if_small
from bazaar.operators.running import totals_before
from bazaar.schema import REPORT_COLUMNS


def header_columns(header: str = "header"):
    """The header line split at commas, each name normalised."""
    return F.transform(F.split(F.col(header), ",", -1), normalize_name_expr)


def header_drift_check(deliveries: DataFrame, expected: list[str] = REPORT_COLUMNS) -> DataFrame:
    """Per delivery: normalised header names, whether they are in standard order,
    and whether they are the standard names once each in any order."""
    cols = header_columns()
    want = F.array(*[F.lit(c) for c in expected])
    same = (F.size(cols) == len(expected)) & (F.sort_array(cols) == F.array(*[F.lit(c) for c in sorted(expected)]))
    return deliveries.select(
        "file_id",
        "file_name",
        cols.alias("columns"),
        (cols == want).alias("standard_order"),
        same.alias("same_names"),
    )


def lines_per_delivery(lines: DataFrame) -> DataFrame:
    """Order-line rows per (landing_file, landed_at) delivery."""
    return lines.groupBy("landing_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))


def first_delivery_flags(deliveries: DataFrame) -> DataFrame:
    """Marks the earliest delivery of each file name (ties: lowest file_id).

    The earliest delivery per name is a partial aggregate, joined back to the
    manifest, so a name delivered very many times never gathers its
    deliveries in one task.
    """
    firsts = deliveries.groupBy("file_name").agg(F.min(F.struct("landed_at", "file_id")).alias("_first"))
    firsts = broadcast_if_small(firsts.select("file_name", F.col("_first.file_id").alias("_first_id")))
    return (
        deliveries.join(firsts, "file_name", "left")
        .withColumn("ingested", F.coalesce(F.col("file_id") == F.col("_first_id"), F.lit(False)))
        .drop("_first_id")
    )


def ingest_reconciliation(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivery: its rows, whether ingestion takes it, and the rows bronze holds from it."""
    counts = broadcast_if_small(lines_per_delivery(lines))
    flagged = first_delivery_flags(deliveries.select("file_id", "file_name", "landed_at"))
    joined = flagged.join(
        counts,
        (flagged["file_name"] == counts["landing_file"]) & (flagged["landed_at"] == counts["landed_at"]),
        "left",
    )
    rows = F.coalesce(counts["rows"], F.lit(0)).cast("bigint")
    return joined.select(
        flagged["file_id"],
        flagged["file_name"],
        flagged["landed_at"],
        rows.alias("rows"),
        flagged["ingested"],
        F.when(flagged["ingested"], rows).otherwise(F.lit(0)).cast("bigint").alias("bronze_rows"),
    )


def rows_per_source_file(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of each delivered file name's earliest delivery (0 for an empty file)."""
    rec = ingest_reconciliation(deliveries, lines)
    return rec.groupBy("file_name").agg(F.sum("bronze_rows").cast("bigint").alias("rows"))


def _run_windows(runs: DataFrame) -> DataFrame:
    """Each run with the start of the run before it (NULL for the first).

    The run log has one row per start of the ingest job (a few a day), so one
    ordered window over all of it stays small.
    """
    w = Window.orderBy("run_id")
    return runs.select("run_id", "started_at", F.lag("started_at").over(w).alias("prev_started_at"))


def assign_runs(events: DataFrame, runs: DataFrame, ts: str) -> DataFrame:
    """Tag each event with the first run starting at or after ``ts``.

    An as-of join without a cross product: each run's window (previous start,
    own start] is cut into the UTC days it touches, events join on their own
    day, and the window test picks the one run that covers them. The run log is
    small and counted before it is broadcast.
    """
    windows = _run_windows(runs)
    first_start = runs.agg(F.min("started_at")).first()[0]
    first_day = F.lit(first_start).cast("timestamp")
    start_day = F.coalesce(utc_date("prev_started_at"), utc_date(first_day))
    per_day = windows.select(
        "run_id",
        "started_at",
        "prev_started_at",
        F.explode(F.sequence(start_day, utc_date("started_at"))).alias("_day"),
    )
    per_day = broadcast_if_small(per_day)
    # Events before the first run fall in its window; clamp their day onto the
    # first run's day so they meet it.
    day = F.greatest(utc_date(F.col(ts)), utc_date(first_day))
    tagged = events.withColumn("_day", day).join(per_day, "_day", "inner")
    inside = (F.col(ts) <= F.col("started_at")) & (
        F.col("prev_started_at").isNull() | (F.col(ts) > F.col("prev_started_at"))
    )
    return tagged.where(inside).drop("_day", "started_at", "prev_started_at")


def ingest_by_run(deliveries: DataFrame, lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: file names newly ingested, their rows, and repeated deliveries skipped."""
    rec = ingest_reconciliation(deliveries, lines)
    tagged = assign_runs(rec, runs, "landed_at")
    per_run = tagged.groupBy("run_id").agg(
        F.count_if("ingested").alias("new_files"),
        F.sum("bronze_rows").cast("bigint").alias("new_rows"),
        F.count_if(~F.col("ingested")).alias("skipped_deliveries"),
    )
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_files", "new_rows", "skipped_deliveries")],
    )


def late_line_lag(bronze: DataFrame) -> DataFrame:
    """Bronze lines per whole-day lag between order date and landing day (UTC)."""
    d = parse_report_date("date")
    lag = F.datediff(utc_date("landed_at"), d)
    return (
        bronze.where(d.isNotNull())
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("lag_days")
    )


def status_history(bronze: DataFrame) -> DataFrame:
    """The periods in which each order line held one status, as its landed versions tell.

    Versions and missing values are as in ``status_transitions``. ``valid_to`` is where the line's
    next period begins, and missing for the current one. Versions that landed together
    leave a period without length.
    """
    key = ["order_id", "sku"]
    versions = bronze.where("order_id is not null and sku is not null").groupBy(*key, "landed_at", "index")
    versions = versions.agg(F.coalesce(F.min("status"), F.lit("Unknown")).alias("status"))
    in_order = Window.partitionBy(*key).orderBy("landed_at", "index")
    starts = versions.withColumn("_before", F.lag("status").over(in_order)).where("_before is null or _before != status")
    following = F.lead("landed_at").over(in_order)
    return starts.select(
        *key,
        F.row_number().over(in_order).alias("period"),
        "status",
        F.col("landed_at").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def status_transitions(bronze: DataFrame) -> DataFrame:
    """How often order lines move from one status to another, and how long that takes to land.

    The versions of a line, an order's sku, are its rows by landing time and index; rows equal
    in both are copies. One row per pair of statuses that follow each other, with the mean and
    longest lag in days. A missing status reads 'Unknown'. Lines without an order or sku are left out.
    """
    key = ["order_id", "sku"]
    versions = bronze.where("order_id is not null and sku is not null").groupBy(*key, "landed_at", "index")
    versions = versions.agg(F.coalesce(F.min("status"), F.lit("Unknown")).alias("to_status"))
    in_order = Window.partitionBy(*key).orderBy("landed_at", "index")
    lag = F.unix_micros("landed_at") - F.unix_micros(F.lag("landed_at").over(in_order))
    moves = versions.select(
        *key, F.lag("to_status").over(in_order).alias("from_status"), "to_status", (lag / 86_400_000_000).alias("lag_days")
    ).where("from_status != to_status")
    per_line = moves.groupBy("from_status", "to_status", *key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("lag_days").alias("lag_days"), F.max("lag_days").alias("longest")
    )
    return per_line.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("transitions"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("lag_days") / F.sum("n")).alias("mean_lag_days"),
        F.max("longest").alias("max_lag_days"),
    )


def run_audit(runs: DataFrame, results: DataFrame) -> DataFrame:
    """How each ingest run went: its duration, how many other runs it overlapped, and for a run that didn't succeed the
    next one that did.

    An end before the start counts as missing, as does an outcome that nobody recorded (``unknown``). Runs without an end are
    left out of the overlaps. A run overlaps all that started before its end, but for those that ended by its start,
    so running totals over the sorted times give the number without comparing runs with each other.
    """
    ended = F.when(F.col("ended_at") >= F.col("started_at"), F.col("ended_at")).alias("ended_at")
    outcome = F.coalesce("outcome", F.lit("unknown")).alias("outcome")
    audit = runs.join(results, "run_id", "left").select("run_id", "trigger", "started_at", ended, outcome)

    spans = audit.where(F.col("ended_at").isNotNull()).select("started_at", "ended_at")
    moment = F.inline(
        F.array(
            F.struct(F.col("started_at").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
            F.struct(F.col("ended_at").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
        )
    )
    times = spans.select(moment).groupBy("at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    # runs that end as they start
    instant = spans.where("started_at = ended_at").groupBy(F.col("started_at").alias("at")).agg(F.count(F.lit(1)).alias("instant"))
    times = totals_before(times, "at", sums=("starts", "ends")).join(instant, "at", "left").checkpoint()
    by_end = times.select(F.col("at").alias("ended_at"), F.col("starts_before").alias("_started"))
    gone = F.col("ends_before") + F.col("ends")
    by_start = times.select(F.col("at").alias("started_at"), gone.alias("_gone"), F.coalesce("instant", F.lit(0)).alias("_instant"))
    # an instant run isn't among those that started before its end, nor are others at that instant
    lasting = F.when(F.col("started_at") < F.col("ended_at"), F.lit(-1)).otherwise(F.col("_instant"))
    overlapping = F.when(F.col("ended_at").isNotNull(), F.col("_started") - F.col("_gone") + lasting)

    succeeded = F.min(F.when(F.col("outcome") == "succeeded", F.col("run_id"))).alias("success")
    starts = audit.groupBy("started_at").agg(succeeded).withColumn("countdown", -F.unix_micros("started_at"))
    later = totals_before(starts, "countdown", latest=("success",)).select("started_at", "success_before")
    return (
        audit.join(by_end, "ended_at", "left")
        .join(by_start, "started_at", "left")
        .join(later, "started_at", "left")
        .select(
            "run_id",
            "trigger",
            "started_at",
            "ended_at",
            "outcome",
            ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6).alias("duration_s"),
            overlapping.cast("bigint").alias("overlapping_runs"),
            F.when(F.col("outcome") != "succeeded", F.col("success_before")).alias("recovered_by"),
        )
    )
