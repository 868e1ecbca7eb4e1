"""Shards of about equal bytes, tokens and rows, by vector bin packing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.sources.storage import shared_root

LOADS = ["bytes", "tokens", "rows"]
# A group larger than this part of a shard, in any measure, is dealt out to all shards in slices of 1/SLICES of a shard.
LARGEST_GROUP = 1 / 4
SLICES = 64
# Bundles of groups that the tasks put together, in all and at least for each shard and task.
BUNDLES = 16_384


def count_words(text: Column) -> Column:
    """Parts of a text between spaces, as a cheap stand-in for its number of tokens."""
    return F.size(F.split(text, " "))


class VectorBins:
    """Bins that fill up evenly in several measures at once.

    Each item goes where the dot product of its loads with the residual capacities is highest: to the bin with
    most room in just those measures in which the item is large.
    """

    def __init__(self, capacity: np.ndarray, bins: int):
        self.scale = 1 / np.maximum(capacity, 1e-9)
        self.residual = np.ones((bins, len(capacity)))

    def place(self, load: np.ndarray) -> int:
        share = load * self.scale
        bin_ = int((self.residual @ share).argmax())
        self.residual[bin_] -= share
        return bin_


def _largest_first(loads: np.ndarray) -> np.ndarray:
    """The order of items by their largest share of all loads, greatest first."""
    shares = loads / np.maximum(loads.sum(axis=0), 1)
    return np.argsort(-shares.max(axis=1), kind="stable")


def _bundle(rows: DataFrame, bundles: int) -> DataFrame:
    """``rows`` with the task and bundle of each, and its place in the bundle. A group's rows, which
    lie together in one task, share a bundle."""
    names = [*rows.columns, "task", "bundle", "place"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a few numbers for each document of the task, and no text
        own = [batch for batch in batches if len(batch)]
        if not own:
            return
        table = pa.Table.from_batches(own)
        key = np.stack([table[name].to_numpy() for name in ("group", "slice")])
        first = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
        loads = np.add.reduceat(np.stack([table[name].to_numpy() for name in LOADS], axis=1), first, axis=0)
        bins = VectorBins(loads.sum(axis=0) / bundles, bundles)
        chosen = np.empty(len(first), np.int64)
        for group in _largest_first(loads):
            chosen[group] = bins.place(loads[group])
        bundle = np.repeat(chosen, np.diff(first, append=len(table)))
        order = np.argsort(bundle, kind="stable")
        starts = np.searchsorted(bundle[order], np.arange(bundles))
        place = np.empty(len(bundle), np.int64)
        place[order] = np.arange(len(bundle)) - starts[bundle[order]]
        task = np.full(len(bundle), TaskContext.get().partitionId())
        out = table
        for name, values in zip(names[-3:], (task, bundle, place)):
            out = out.append_column(name, pa.array(values, pa.int64()))
        yield from out.to_batches()

    schema = T.StructType([*rows.schema, *(T.StructField(name, T.LongType()) for name in names[-3:])])
    return rows.mapInArrow(pack, schema)


def balance_shards(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", tokens: Column | None = None
) -> DataFrame:
    """A shard for every row, so that shards are near equal in bytes, tokens and rows.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``tokens``, ``shard`` from 0 and ``slot``,
    the row's place in its shard, without gaps. ``tokens`` is an expression over ``docs``, by default the number of words between spaces.

    Rows with equal texts form a group, which stays in one shard unless it's larger than a quarter of one. Such
    groups are dealt out in slices. Each task packs its groups into bundles, and the bundles are then
    packed into shards, both by the highest dot product with the residual capacity, largest first. Only the bundles' sums reach the
    driver: 16,384, or one per shard and task if that's more.

    Null text counts as empty, and empty texts equal each other. Rows that repeat an id each get their own slot. An
    empty table gives no rows. Other columns are read only for ``tokens``.
    """
    spark = docs.sparkSession
    shared_root(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        F.xxhash64(text, F.crc32(text)).alias("group"),
        (F.octet_length(text) + 1).cast("long").alias("bytes"),
        F.coalesce(tokens if tokens is not None else count_words(text), F.lit(0)).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()

    total = rows.agg(*(F.sum(name).alias(name) for name in LOADS)).first()
    share = F.greatest(*(shards * F.sum(name) / F.lit(max(total[name] or 0, 1)) for name in LOADS))
    # no more than shards / LARGEST_GROUP groups in each measure
    large = rows.groupBy("group").agg(share.alias("share")).where(F.col("share") > LARGEST_GROUP)
    large = large.select("group", F.ceil(F.col("share") * SLICES).alias("slices"))
    rows = rows.join(F.broadcast(large), "group", "left")
    rows = rows.withColumn("slice", F.coalesce(F.pmod(F.xxhash64("row"), "slices"), F.lit(0))).drop("slices")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(parts, "group", "slice").sortWithinPartitions("group", "slice", "row")
    bundled = _bundle(dealt, max(shards, BUNDLES // parts)).checkpoint()
    sums = bundled.groupBy("task", "bundle").agg(*(F.sum(name).cast("long").alias(name) for name in LOADS)).toArrow()
    loads = np.stack([sums[name].to_numpy() for name in LOADS], axis=1).reshape(-1, len(LOADS))
    bins, filled, placed = VectorBins(loads.sum(axis=0) / shards, shards), [0] * shards, []
    for i in _largest_first(loads):
        shard = bins.place(loads[i])
        placed.append((sums["task"][i].as_py(), sums["bundle"][i].as_py(), shard, filled[shard]))
        filled[shard] += int(loads[i, LOADS.index("rows")])
    places = spark.createDataFrame(placed, "task long, bundle long, shard int, before long")
    return bundled.join(F.broadcast(places), ["task", "bundle"]).select(
        id_col, F.col("bytes").alias("size"), "text_crc32", "tokens", "shard", (F.col("before") + F.col("place")).alias("slot")
    )
