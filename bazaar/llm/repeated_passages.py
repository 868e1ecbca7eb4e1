"""Removal of long passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.words import Words, chunks, find_words, span_hashes
from bazaar.sources.storage import fresh_path

PREFIX_WORDS = 10
#: Tables with lists are sent to all tasks up to this many rows and list items in all, about 64 MB.
MOST_SENT_ITEMS = 8_000_000


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of ``reach`` values from each place on, as far as there are that many."""
    width, least = 1, values
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = reach - width
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _suffixes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes with at least ``window`` words: their text, their place in it, the word they
    start at, and the least hash of the short prefixes inside their first ``window`` words."""
    counts = np.maximum(words.counts - window + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = words.first[text] + place
    if not len(start):
        return text, place, start, np.zeros(0, np.uint64)
    at = np.arange(len(words.starts) - PREFIX_WORDS + 1)
    prefixes = span_hashes(words.hashes(), at, at + PREFIX_WORDS)
    return text, place, start, _least_in_reach(prefixes, window - PREFIX_WORDS + 1)[start]


def _with_lists(rows: DataFrame, table: DataFrame, keys: list[str], lists: list[str]) -> DataFrame:
    """``rows`` with the lists that ``table`` holds for some of them. The table is broadcast if its lists are short in all."""
    items = table.agg(F.sum(sum((F.size(name) for name in lists), F.lit(4)))).first()[0] or 0
    return rows.join(F.broadcast(table) if items <= MOST_SENT_ITEMS else table, keys, "left")


def _map_texts(rows: DataFrame, schema: T.StructType, make: Callable[..., list[pa.Array]]) -> DataFrame:
    """``make`` over the columns of ``rows``, of which the second is a text, some texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch[1]):
                columns = [column[part.start : part.stop] for column in batch.columns]
                yield pa.RecordBatch.from_arrays(make(*columns), names=schema.names)

    return rows.mapInArrow(run, schema)


def _fields(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


def window_runs(rows: DataFrame, window: int) -> DataFrame:
    """``id, version, begin, end, prefix, run``: all windows of the texts, in runs from one place to another.

    Of the short prefixes inside a window, the one with the least hash stands for it. A run is made of
    neighbours with the same one, about 20 windows in ordinary text. ``run`` is the hash of all its words.
    """

    def runs(ids: pa.Array, texts: pa.Array, versions: pa.Array) -> list[pa.Array]:
        words = find_words(texts)
        text, place, start, least = _suffixes(words, window)
        changed = np.ones(len(least), dtype=bool)
        changed[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(changed)
        last = np.append(first[1:], len(least))[: len(first)] - 1
        run = span_hashes(words.hashes(), start[first], start[last] + window)
        of = pa.array(text[first])
        places = [pa.array(place[at].astype(np.int32)) for at in (first, last)]
        return [ids.take(of), versions.take(of), *places, pa.array(least[first].view(np.int64)), pa.array(run.view(np.int64))]

    number, place = T.LongType(), T.IntegerType()
    schema = _fields(id=number, version=place, begin=place, end=place, prefix=number, run=number)
    path = fresh_path(rows.sparkSession, "runs")
    _map_texts(rows.select("id", "text", "version"), schema, runs).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _place_lists(runs: DataFrame) -> DataFrame:
    return runs.groupBy("id", "version").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))


def repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """``id, version, begins, ends``: runs of windows that also start in a document with a smaller id.

    Equal windows have the same prefix, so only runs with the same prefix can share some. A run that a smaller id has too
    is repeated whole. Single windows are compared only where a prefix has different runs, as at the edges of a passage, and
    only those of each run's smallest id. No group is gathered: all steps are aggregations that start
    before the shuffle. ``version`` tells apart the texts of rows that share an id.
    """
    found = window_runs(rows, window)
    different = found.groupBy("prefix", "run").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    per_prefix = different.groupBy("prefix").agg(F.count("*").alias("n_runs"))
    shared = different.join(per_prefix, "prefix").where("n_runs > 1 OR first_id < last_id").drop("last_id")
    # checkpointed, so that the join can split the rows of a very common passage
    judged = found.join(shared.checkpoint(), ["prefix", "run"]).where("id > first_id OR n_runs > 1")
    judged = judged.select("id", "version", "begin", "end", (F.col("id") > F.col("first_id")).alias("whole")).checkpoint()

    def single(ids: pa.Array, texts: pa.Array, versions: pa.Array, begins: pa.Array, ends: pa.Array) -> list[pa.Array]:
        words = find_words(texts)
        begin, end = (places.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for places in (begins, ends))
        sizes = end - begin + 1
        text = np.repeat(np.repeat(np.arange(len(texts)), pc.list_value_length(begins).fill_null(0)), sizes)
        place = np.arange(len(text)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        start, hashes = words.first[text] + place, words.hashes()
        node = span_hashes(hashes, start, start + window)
        # 32 more bits of another hash keep different windows apart in very large corpora
        check = span_hashes(hashes, start, start + window, base=0xD6E8FEB86659FD93) >> np.uint64(32)
        return [
            ids.take(pa.array(text)),
            versions.take(pa.array(text)),
            pa.array(place.astype(np.int32)),
            pa.array(node.view(np.int64)),
            pa.array(check.astype(np.uint32).view(np.int32)),
        ]

    schema = _fields(id=T.LongType(), version=T.IntegerType(), place=T.IntegerType(), node=T.LongType(), check=T.IntegerType())
    path = fresh_path(rows.sparkSession, "windows")
    unclear = _place_lists(judged.where("NOT whole")).checkpoint()
    candidates = _with_lists(rows, unclear, ["id", "version"], ["begins", "ends"]).where("begins is not null")
    _map_texts(candidates.select("id", "text", "version", "begins", "ends"), schema, single).write.parquet(path)
    windows = rows.sparkSession.read.parquet(path)

    nodes = windows.groupBy("node", "check").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    nodes = nodes.where("first_id < last_id").drop("last_id").checkpoint()
    later = windows.join(nodes, ["node", "check"]).where("id > first_id")
    later = later.select("id", "version", F.col("place").alias("begin"), F.col("place").alias("end"))
    return _place_lists(judged.where("whole").drop("whole").unionByName(later))


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """For every row: its id, ``n_words``, ``n_removed`` and ``kept_text``, its kept words joined by spaces.

    A word goes when some ``window`` consecutive words around it also occur in a document with
    a smaller id. Whether they do is judged on the texts as given. Words keep their case and signs.

    Null text has no words. Ids must be integers and not null. Rows that repeat an id don't shorten each
    other, and each loses only words of its own text. An empty table gives an empty result.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.hash(text).alias("version"))
    repeated = repeated_windows(rows, window).checkpoint()

    def cut(ids: pa.Array, texts: pa.Array, begins: pa.Array, ends: pa.Array) -> list[pa.Array]:
        words = find_words(texts)
        gone = np.zeros(len(words.starts) + 1, dtype=np.int32)
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(begins).fill_null(0))
        np.add.at(gone, words.first[text] + begins.flatten().to_numpy(zero_copy_only=False), 1)
        np.add.at(gone, words.first[text] + ends.flatten().to_numpy(zero_copy_only=False) + window, -1)
        kept = np.cumsum(gone)[:-1] <= 0
        data, first = words.data.tobytes(), words.first
        texts = [
            b" ".join([data[a:b] for a, b in zip(words.starts[lo:hi][on].tolist(), words.ends[lo:hi][on].tolist())])
            for lo, hi, on in ((lo, hi, kept[lo:hi]) for lo, hi in zip(first, first[1:]))
        ]
        left = np.add.reduceat(np.append(kept, False), first[:-1]) if len(kept) else np.zeros(len(ids), int)
        left = np.where(words.counts > 0, left, 0)
        return [ids, pa.array(words.counts), pa.array(words.counts - left), pa.array(texts, pa.binary()).cast(pa.string())]

    schema = _fields(id=T.LongType(), n_words=T.LongType(), n_removed=T.LongType(), kept_text=T.StringType())
    joined = _with_lists(rows, repeated, ["id", "version"], ["begins", "ends"]).select("id", "text", "begins", "ends")
    return _map_texts(joined, schema, cut).withColumnRenamed("id", id_col)
