"""Rows of a corpus picked by the verdicts on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.sources.storage import fresh_path


def keep_rows(docs: DataFrame, id_col: str, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge(docs, id_col)`` marks as kept, with all their columns.

    Verdicts find their rows by id. Where ids repeat or are null, each row first gets a number of its own, and is
    judged under that. The numbered rows are stored, so that a lost executor can't change the numbers.
    """
    counts = docs.groupBy(id_col).count()
    if counts.where((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty():
        kept = judge(docs, id_col).where("kept").select(F.col(id_col).alias("_kept_id"))
        return docs.join(kept, docs[id_col] == kept["_kept_id"], "left_semi")

    number = "row_number"
    while number in docs.columns:
        number += "_"
    path = fresh_path(docs.sparkSession, "numbered")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    return keep_rows(docs.sparkSession.read.parquet(path), number, judge).drop(number)
