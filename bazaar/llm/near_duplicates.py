"""Near-duplicate documents by weighted minwise hashing with darts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.components import connected_components
from bazaar.llm.rows import keep_rows
from bazaar.llm.words import chunks, find_words, mix, span_hashes
from bazaar.operators.joins import broadcast_if_small

COORDINATES = 256
BAND_ROWS = 8
BLOCK = 2048
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_cells(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The five-word shingles of each text as unit cells: cell hashes, their text, and cells per text.

    A shingle found n times weighs n, and so owns n cells. A text shorter than a shingle is one.
    """
    words = find_words(texts)
    counts = words.counts
    cells = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), cells)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    starts = words.first[owner] + place
    hashes = span_hashes(words.hashes(), starts, starts + np.minimum(counts[owner], shingle), base=0xD6E8FEB86659FD93)
    # the n-th occurrence of a shingle in a text is the n-th cell of its region
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    runs = np.flatnonzero(fresh)
    nth = np.arange(len(hashes)) - np.repeat(runs, np.diff(np.append(runs, len(hashes))))
    return mix(hashes + nth.astype(np.uint64) * GOLDEN), owner, cells


def dart_signatures(cells: np.ndarray, owner: np.ndarray, weights: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """One row of ``k`` 8-bit values for each text.

    Darts fall on every cell at ranks that depend on the cell alone, one per unit of rank
    on average. Each dart belongs to one of ``k`` coordinates, and a coordinate keeps its
    earliest dart. Two texts keep the same dart with a probability equal to their weighted
    Jaccard similarity. Only ranks up to a limit are visited, at which about k ln k + 2k darts
    have fallen on a text; where that leaves a coordinate empty the limit is doubled.
    """
    best = np.full(len(weights) * k, np.iinfo(np.uint64).max, dtype=np.uint64)
    throws = k * (math.log(k) + 2)
    todo = weights > 0
    while todo.any():
        limit = np.zeros(len(weights))
        limit[todo] = throws / weights[todo]
        at = np.flatnonzero(todo[owner])
        state, text, rank = cells[at], owner[at], np.zeros(len(at))
        while len(state):
            state = mix(state + GOLDEN)
            rank = rank - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            on = np.flatnonzero(rank < limit[text])
            state, text, rank = state[on], text[on], rank[on]
            dart = mix(state ^ GOLDEN)
            early = (rank / limit[text] * 2.0**47).astype(np.uint64) << np.uint64(16) | dart >> np.uint64(48)
            np.minimum.at(best, text * k + (dart % np.uint64(k)).astype(np.int64), early)
        empty = (best.reshape(-1, k) == np.iinfo(np.uint64).max).any(axis=1) & todo
        best.reshape(-1, k)[empty] = np.iinfo(np.uint64).max
        todo, throws = empty, throws * 2
    return (best & np.uint64(0xFF)).astype(np.uint8).reshape(-1, k)


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle: int = 5) -> DataFrame:
    """``id, signature`` for every row. A text without words has an empty signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch[1]):
                cells, owner, weights = shingle_cells(batch[1][part.start : part.stop], shingle)
                rows = dart_signatures(cells, owner, weights)
                packed = [row.tobytes() if weight else b"" for row, weight in zip(rows, weights)]
                ids = batch[0][part.start : part.stop]
                yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary())], names=["id", "signature"])

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("signature", T.BinaryType())])
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(sign, schema)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, cut only between its values."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        if not len(held):
            continue
        keys = held[0].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield held[:last]
            held = held[last:]
    if held:
        yield held


def _join_group(signs: np.ndarray, labels: np.ndarray, asking: int, least: float) -> Iterator[tuple[int, int]]:
    """Pairs of rows that agree in ``least`` coordinates, as many as it takes to join all labels that such pairs link.

    Each of the first ``asking`` rows is compared with all rows behind it that don't share its label yet.
    """
    for i in range(asking):
        others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        if not len(others):
            continue
        same = np.packbits(signs[others] == signs[i], axis=1).view(np.uint64)
        alike = others[np.bitwise_count(same).sum(axis=1) >= least]
        if len(alike):
            found, at = np.unique(labels[alike], return_index=True)
            yield from ((i, int(j)) for j in alike[at])
            labels[np.isin(labels, found)] = labels[i]


def _links(rows: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) within each group of ``rows(group, id, component, asks)``: those that ask are
    compared with all others of another component.

    The share of equal coordinates estimates the similarity with a standard error of
    sqrt(s (1 - s) / k); a pair is accepted from one error below ``similarity``. Different
    darts look equal in one of 256 cases, as signatures keep 8 bits of each.
    """
    expected = similarity + (1 - similarity) / 256
    least = (expected - math.sqrt(similarity * (1 - similarity) / COORDINATES)) * COORDINATES

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            groups, ids, labels, quiet = (table[i].to_numpy() for i in range(4))
            signs = np.frombuffer(b"".join(table[4].to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
            starts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
            pairs = [
                (ids[lo + i], ids[lo + j])
                for lo, hi in zip(starts, np.append(starts[1:], len(groups)))
                for i, j in _join_group(signs[lo:hi], labels[lo:hi].copy(), int((quiet[lo:hi] == 0).sum()), least)
            ]
            a, b = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    rows = rows.join(signed, "id").select("group", "id", "component", (~F.col("asks")).cast("int").alias("quiet"), "signature")
    return rows.repartition("group").sortWithinPartitions("group", "quiet").mapInArrow(compare, "a long, b long")


def similar_groups(signed: DataFrame, similarity: float, block: int = BLOCK) -> DataFrame:
    """``node, component``: which documents of ``signed(id, signature)`` are linked by similar pairs.
    The signatures must all differ. Documents without any link are left out.

    Documents that agree in a whole band of their signature share a bucket, and all similar pairs of a
    bucket count. Pairs that others already link needn't be compared, which spares most of them
    in a large group of copies. Buckets of more than ``block`` documents are first dealt out to several
    blocks. Then those of their members that aren't in the bucket's main component meet all others, block by block.
    """
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(COORDINATES // BAND_ROWS - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * BAND_ROWS + 1, F.lit(BAND_ROWS))),
    )
    members = signed.where(F.length("signature") > 0).select("id", F.explode(bands).alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("content")
    )
    # of buckets with the same members, one is enough
    buckets = buckets.where("n > 1").groupBy("n", "least", "content").agg(F.min("bucket").alias("bucket"))
    buckets = broadcast_if_small(buckets.select("bucket", "n").checkpoint())
    shared = members.join(buckets, "bucket").checkpoint()

    def dealt(n: Column) -> Column:
        return F.pmod(F.xxhash64("id"), F.ceil(n / block))

    alone = shared.select(F.xxhash64("bucket", dealt(F.col("n"))).alias("group"), "id", F.col("id").alias("component"), F.lit(True).alias("asks"))
    links = _links(alone, signed, similarity).checkpoint()
    components = connected_components(links)
    large = shared.where(F.col("n") > block)
    if large.isEmpty():
        return components

    large = large.join(components.withColumnRenamed("node", "id"), "id", "left")
    large = large.withColumn("component", F.coalesce("component", "id")).checkpoint()
    main = large.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("bucket")
    main = main.agg(F.max_by("component", "size").alias("main"), (F.sum("size") - F.max("size")).alias("others"))
    large = large.join(broadcast_if_small(main.where("others > 0")), "bucket")

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / block) - 1))

    n, others = F.col("n"), F.col("others")
    asked = large.select("*", dealt(n).alias("i"), every(others).alias("j"), F.lit(False).alias("asks"))
    asking = large.where("component != main").select("*", every(n).alias("i"), dealt(others).alias("j"), F.lit(True).alias("asks"))
    met = asked.unionByName(asking).select(F.xxhash64("bucket", "i", "j").alias("group"), "id", "component", "asks")
    return connected_components(links.unionByName(_links(met, signed, similarity).checkpoint()))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """For every row: its id, ``class_id`` and ``kept``.

    Two documents are near duplicates when the weighted Jaccard similarity of their word
    shingles reaches ``similarity``. A class holds all documents that are linked by
    such pairs, directly or through others. It is named by its smallest id, which stays.

    Equal documents have equal signatures, so they are merged before any comparison.
    Null text counts as empty. Texts without words form one class. Ids must be integers;
    rows that repeat an id share its class, and null ids stay together. An empty table gives an empty result.
    """
    signed = signatures(docs, id_col, text_col, shingle).checkpoint()
    merged = signed.groupBy("signature").agg(F.min("id").alias("id")).checkpoint()
    classes = similar_groups(merged, similarity)
    classes = merged.select("id", F.md5("signature").alias("digest")).join(
        classes.withColumnRenamed("node", "id"), "id", "left"
    )
    classes = classes.select("digest", F.coalesce("component", "id").alias("class_id"))
    return (
        signed.select(F.col("id").alias(id_col), F.md5("signature").alias("digest"))
        .join(classes, "digest")
        .select(id_col, "class_id", F.col(id_col).eqNullSafe(F.col("class_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class, with all its columns: the one with the smallest id, or any one where ids repeat or are null."""
    return keep_rows(docs, id_col, lambda rows, key: near_duplicates(rows, key, text_col))
