"""The raw report and bronze rows, derived from the landed order lines.

``order_lines`` holds one row per report line per delivered file, with the
delivery's ``landing_file`` and ``landed_at``. A file can be delivered again
with all its lines; ingestion keeps only the earliest delivery of each name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.joins import broadcast_if_small
from bazaar.schema import REPORT_COLUMNS


def report_rows(lines: DataFrame) -> DataFrame:
    """The 22 report columns of every landed line, repeats included."""
    return lines.select(*REPORT_COLUMNS)


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per file name: the landed_at of its first delivery.

    A partial aggregate on two columns; the shuffle carries one row per file
    name per task.
    """
    return lines.groupBy("landing_file").agg(F.min("landed_at").alias("landed_at"))


def bronze_rows(lines: DataFrame, landed_by=None) -> DataFrame:
    """Lines of each file name's earliest delivery, as ingestion keeps them.

    Output: the report columns, ``source_file`` (the landing file name) and
    ``landed_at``. When ``landed_by`` (a timestamp) is given, only deliveries
    landed at or before it count, which gives bronze as of that moment.

    The per-file summary is semi-joined back by broadcast when its counted
    size allows, so the lines themselves are never shuffled here.
    """
    first = earliest_deliveries(lines)
    if landed_by is not None:
        first = first.where(F.col("landed_at") <= F.lit(landed_by))
    kept = lines.join(broadcast_if_small(first), ["landing_file", "landed_at"], "left_semi")
    return kept.select(*REPORT_COLUMNS, F.col("landing_file").alias("source_file"), "landed_at")
