"""Exact duplicates by sorting the corpus on its content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.rows import keep_rows
from bazaar.operators.joins import broadcast_if_small

PREFIX_CHARS = 64


def unchanged(text: Column) -> Column:
    return text


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_largest: bool = False,
    normalise: Callable[[Column], Column] = unchanged,
) -> DataFrame:
    """For every row: ``id_col, keep_id, group_size, kept, text_sha256``.

    Rows are dealt into ranges of their normalised text by splitters that Spark
    samples, sorted within each range, and compared in full with the row before
    them. Of equal texts the row with the smallest id stays, or the largest.

    Splitters are cut from the first 64 characters, so the sample stays small
    however long the texts are. A prefix with more rows than half an average range
    is split into slices by id. Each slice is sorted like any range, and the runs that
    one text has in several slices are put together by its SHA-256.

    Null text counts as empty, and empty texts equal each other. Rows that repeat an id
    with the same text share its verdict; a null id stays only where no other id has the
    text. An empty table gives an empty result. Other columns are not read.
    """
    content = normalise(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), content.alias("content"))
    rows = rows.withColumn("prefix", F.substring("content", 1, PREFIX_CHARS))

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = max(1, docs.count() // (2 * ranges))
    crowded = rows.groupBy(F.xxhash64("prefix").alias("prefix_key")).count().where(F.col("count") > limit)
    crowded = crowded.select("prefix_key", F.ceil(F.col("count") / limit).alias("slices"))
    rows = rows.withColumn("prefix_key", F.xxhash64("prefix")).join(broadcast_if_small(crowded), "prefix_key", "left")
    rows = rows.withColumn("slice", F.coalesce(F.pmod(F.xxhash64("id"), "slices"), F.lit(0)))

    first = F.desc_nulls_last("id") if keep_largest else F.asc_nulls_last("id")
    in_order = Window.partitionBy("prefix", "slice").orderBy("content", first)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    differs = F.coalesce(F.col("content") != F.lag("content").over(in_order), F.lit(True))
    marked = rows.repartitionByRange(ranges, "prefix", "slice").select(
        "id", "slices", "content", "prefix", "slice", F.when(differs, F.struct("id")).alias("head")
    )
    runs = marked.select(
        "id",
        F.last("head", ignorenulls=True).over(so_far)["id"].alias("keep_id"),
        F.count(F.lit(1)).over(Window.partitionBy("prefix", "slice", "content")).alias("group_size"),
        F.col("head").isNotNull().alias("is_head"),
        F.col("slices").isNotNull().alias("sliced"),
        F.sha2("content", 256).alias("text_sha256"),
    ).checkpoint()

    best = F.max("keep_id") if keep_largest else F.min("keep_id")
    across = runs.where("sliced and is_head").groupBy("text_sha256").agg(
        best.alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    # checkpointed, so that a join too large for a broadcast can split the rows of a very common text
    across = broadcast_if_small(across.checkpoint())
    sliced = runs.where("sliced").select("id", "text_sha256").join(across, "text_sha256")
    columns = ["id", "keep_id", "group_size", "text_sha256"]
    return (
        runs.where("not sliced")
        .select(columns)
        .unionByName(sliced.select(columns))
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text, with all its columns: the one with the smallest id, or any one where ids repeat or are null."""
    return keep_rows(docs, id_col, lambda rows, key: exact_duplicates(rows, key, text_col))
