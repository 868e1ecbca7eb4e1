"""Ranked search for words, over an index of bit-sliced signatures.

Documents are indexed in blocks. A block holds a table of bits with a column for each document; a
slice is one row of it. Every term of a document sets a few bits in its column, and terms that occur more often
set further ones. The slices of a term, combined with AND, mark each document that may hold it and
how often at most. Weighted sums of these marks bound every document's score from above, and only documents
whose bound reaches the best scores so far are scored exactly, from their lists of terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.words import chunks, find_words, mix
from bazaar.sources.storage import fresh_path

# A signature has at least this many bits for each term, of which a term sets three.
BITS_PER_TERM = 10
HASHES = 3
# Terms are marked once for each of these that their number of occurrences reaches.
OCCURRENCES = np.array(sorted({1, *(2**i for i in range(1, 40)), *(3 * 2**i for i in range(39))}), dtype=np.int64)
BLOCK_BYTES = 8 << 20
BLOCK_BITS = 1 << 25
# Different terms that are searched for in one pass over the index.
TERMS_PER_PASS = 16_384

# Terms are runs of ASCII letters, digits and all characters beyond ASCII. Others become spaces.
_TERM_BYTES = np.array(
    [ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256)], dtype=np.uint8
)

INDEX = "doc_ids binary, lengths binary, slices binary, terms binary, term_docs binary, bounds binary, places binary, times binary"


def find_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each term of some texts, in order, and each text's number of terms. Only A to Z
    are lower-cased."""
    texts = texts.cast(pa.large_string()).fill_null("")
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    plain = pa.py_buffer(_TERM_BYTES[np.frombuffer(data, np.uint8)])
    words = find_words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, texts.buffers()[1], plain], 0, texts.offset))
    return words.hashes(), words.counts


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of each text's distinct terms, in order, and each text's number of terms."""
    terms, lengths = find_terms(texts)
    text = np.repeat(np.arange(len(texts)), lengths)
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (terms[1:] != terms[:-1]))[: len(terms)])
    return text[first], terms[first], np.diff(first, append=len(terms)), lengths


def _bit(terms: np.ndarray, level: int, rows: int) -> Iterator[np.ndarray]:
    """The slices in which terms are marked for the occurrences of ``level``."""
    for number in range(HASHES):
        yield (mix(terms + np.uint64((level * HASHES + number + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(rows)).astype(np.int64)


def _block(ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, terms: np.ndarray, times: np.ndarray, rows: int) -> tuple:
    """One row of the index. ``doc`` counts from 0 within the block."""
    bits = np.zeros((rows, len(ids)), dtype=bool)
    for level, least in enumerate(OCCURRENCES):
        held = np.flatnonzero(times >= least)
        if not held.size:
            break
        for slices in _bit(terms[held], level, rows):
            bits[slices, doc[held]] = True
    known, places, held_by = np.unique(terms, return_inverse=True, return_counts=True)
    arrays = (
        ids.astype(np.int64),
        lengths.astype(np.int64),
        np.packbits(bits, axis=1),
        known,
        held_by.astype(np.int64),
        np.searchsorted(doc, np.arange(len(ids) + 1)).astype(np.int64),
        places.astype(np.int32),
        times.astype(np.int32),
    )
    return tuple(array.tobytes() for array in arrays)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of a table's whole texts, one row per block, for ``search``. Ids must be whole numbers.

    Documents with about as many terms share a block, so that short ones don't get long signatures. Texts
    without terms aren't indexed. Equal 64-bit hashes count as equal terms.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch[1], BLOCK_BYTES):
                yield pa.RecordBatch.from_pylist(list(blocks(batch[0][part], batch[1][part])), schema=kinds)

    def blocks(ids: pa.Array, texts: pa.Array) -> Iterator[dict]:
        found = [_counted(texts[part]) for part in chunks(texts)]
        starts = np.cumsum([0, *(len(lengths) for *_, lengths in found)])
        text = np.concatenate([own + start for (own, *_), start in zip(found, starts)])
        terms, times, lengths = (np.concatenate([arrays[i] for arrays in found]) for i in (1, 2, 3))
        ids = ids.to_numpy(zero_copy_only=False)
        # how many marks a text needs, and the power of two that holds them
        marks = np.bincount(text, weights=np.searchsorted(OCCURRENCES, times, side="right"), minlength=len(ids))
        size = np.ceil(np.log2(np.maximum(BITS_PER_TERM * marks, 64))).astype(np.int64)
        bounds = np.searchsorted(text, np.arange(len(ids) + 1))
        for bits in np.unique(size[lengths > 0]):
            alike = np.flatnonzero((size == bits) & (lengths > 0))
            most = max(1, BLOCK_BITS >> int(bits))
            for lo in range(0, len(alike), most):
                own = alike[lo : lo + most]
                counts = bounds[own + 1] - bounds[own]
                at = np.repeat(bounds[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                block = _block(ids[own], lengths[own], np.repeat(np.arange(len(own)), counts), terms[at], times[at], 1 << int(bits))
                yield dict(zip(names, block))

    names = [part.split()[0] for part in INDEX.split(", ")]
    kinds = pa.schema([(name, pa.binary()) for name in names])
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
    return rows.mapInArrow(index, INDEX)


def _numbers(cell: pa.Scalar, kind=np.int64) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), dtype=kind)


def corpus_totals(index: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """How many documents an index holds, the number of their terms, and how many hold each of ``terms``, which ascend."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = words = 0
        holding = np.zeros(len(terms), np.int64)
        for batch in batches:
            for lengths, known, held_by in zip(*(batch.column(i) for i in range(3))):
                docs, words = docs + len(_numbers(lengths)), words + int(_numbers(lengths).sum())
                at, found = _places(terms, _numbers(known, np.uint64))
                holding[found] += _numbers(held_by)[at[found]]
        held = np.flatnonzero(holding)
        place = pa.array(np.concatenate([[-2, -1], held]))
        yield pa.RecordBatch.from_arrays([place, pa.array(np.concatenate([[docs, words], holding[held]]))], names=["place", "n"])

    counted = index.select("lengths", "terms", "term_docs").mapInArrow(count, "place long, n long")
    # two rows more than terms
    totals = dict(counted.groupBy("place").agg(F.sum("n")).collect())
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(len(terms))], np.int64)


def _places(wanted: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` would stand in ``known``, which ascends, and which ones are there."""
    at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
    return at, np.flatnonzero(known[at] == wanted) if len(known) else np.zeros(0, np.int64)


def term_weights(docs: int, holding: np.ndarray) -> np.ndarray:
    """Rare terms weigh more: 1000 ln((2N + 2) / (2 df + 1)), rounded down."""
    return np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


def term_score(times: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What a term of weight 1 gives a document that holds it this often. More never gives less."""
    return 1_000_000_000 * times // (1000 * times + 12 * length_factor)


class Search:
    """Finds the best documents for some queries in the blocks of one task.

    ``queries`` has for each query the places of its terms in ``terms`` and how often it repeats them.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], docs: int, words: int, k: int):
        self.terms, self.docs, self.words, self.k = terms, docs, words, k
        self.queries = [(places, times * weights[places]) for places, times in queries]
        # the best (-score, id) of each query so far, best first
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]

    def _most_occurrences(self, slices: np.ndarray, docs: int) -> np.ndarray:
        """For each term and document the number of levels that its slices mark."""
        level = np.zeros((len(self.terms), docs), dtype=np.uint8)
        rest = np.arange(len(self.terms))
        held = np.full((len(rest), slices.shape[1]), 255, dtype=np.uint8)
        for number in range(len(OCCURRENCES)):
            for places in _bit(self.terms[rest], number, len(slices)):
                held &= slices[places]
            some = held.any(axis=1)
            rest, held = rest[some], held[some]
            if not rest.size:
                break
            level[rest] += np.unpackbits(held, axis=1, count=docs)
        return level

    def add(self, row: dict[str, pa.Scalar]) -> None:
        ids, lengths = _numbers(row["doc_ids"]), _numbers(row["lengths"])
        factor = 75 + 25 * lengths * self.docs // self.words
        slices = _numbers(row["slices"], np.uint8).reshape(-1, (len(ids) + 7) // 8)
        level = self._most_occurrences(slices, len(ids))
        # a document marked up to one level may hold the term just less often than the next one asks for
        most = np.concatenate([[0], OCCURRENCES[1 : level.max(initial=0) + 1] - 1])
        limit = term_score(most[:, None], factor[None, :])
        exact = Forward(row, self.terms, factor)
        columns = np.arange(len(ids))
        for number, (places, weights) in enumerate(self.queries):
            bound = weights @ limit[level[places], columns] if len(places) else np.zeros(len(ids), np.int64)
            self._rescore(number, bound, ids, exact, places, weights)

    def _rescore(self, number: int, bound: np.ndarray, ids: np.ndarray, exact: Forward, places: np.ndarray, weights: np.ndarray) -> None:
        """Score documents from the highest bound on, until no other can be among the best."""
        best = self.best[number]
        # a full list's last score: documents below it are out
        needed = -best[-1][0] if len(best) == self.k else 1
        open_docs = np.flatnonzero(bound >= needed)
        open_docs = open_docs[np.argsort(-bound[open_docs], kind="stable")]
        step = 2 * self.k
        while open_docs.size:
            now, open_docs = open_docs[:step], open_docs[step:]
            scores = exact.scores(now, places, weights)
            found = [(-int(score), int(doc)) for score, doc in zip(scores, ids[now]) if score >= needed]
            best = nsmallest(self.k, best + found)
            if len(best) == self.k:
                needed = -best[-1][0]
                open_docs = open_docs[bound[open_docs] >= needed]
            step *= 2
        self.best[number] = best


class Forward:
    """The exact term lists of a block's documents."""

    def __init__(self, row: dict[str, pa.Scalar], terms: np.ndarray, factor: np.ndarray):
        self.bounds, self.factor = _numbers(row["bounds"]), factor
        self.places, self.times = _numbers(row["places"], np.int32), _numbers(row["times"], np.int32)
        known = _numbers(row["terms"], np.uint64)
        self.at, self.found = _places(terms, known)
        self.weight = np.zeros(len(known), np.int64)
        self.present = np.zeros(len(terms), dtype=bool)
        self.present[self.found] = True

    def scores(self, docs: np.ndarray, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Each document's exact score for a query."""
        held = self.present[places]
        asked = self.at[places[held]]
        self.weight[asked] = weights[held]
        counts = self.bounds[docs + 1] - self.bounds[docs]
        at = np.repeat(self.bounds[docs] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        weight = self.weight[self.places[at]]
        self.weight[asked] = 0
        hits = np.flatnonzero(weight)
        doc = np.repeat(np.arange(len(docs)), counts)[hits]
        each = weight[hits] * term_score(self.times[at[hits]].astype(np.int64), self.factor[docs[doc]])
        total = np.zeros(len(docs), np.int64)
        np.add.at(total, doc, each)
        return total


def _passes(queries: Iterator[tuple], most: int) -> Iterator[list[tuple]]:
    """Queries in groups with about ``most`` terms, each as (id, terms, repeats)."""
    group, size = [], 0
    for query_id, text in queries:
        terms, times = np.unique(find_terms(pa.array([text], pa.string()))[0], return_counts=True)
        if group and size + len(terms) > most:
            yield group
            group, size = [], 0
        group.append((query_id, terms, times))
        size += len(terms)
    if group:
        yield group


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "item_id",
    text_col: str = "text",
    terms_per_pass: int = TERMS_PER_PASS,
) -> DataFrame:
    """The ``k`` best documents of an index for each query: ``id_col, rank, doc_id, score``.

    A document's score adds up, over the query's terms with repeats, the term's weight times a share that
    grows with its occurrences and shrinks with the document's length. Equal scores rank by
    ascending id. Documents that share no weighty term with a query aren't listed, so null and empty queries get no rows.
    Equal rows of ``queries`` are searched for once; different texts under one id are ranked each by itself.

    ``index`` should be a stored table, as it's read twice for each group of queries. Queries pass through the
    driver in groups of about ``terms_per_pass`` terms. Each task hands on its ``k`` best documents per query.
    """
    spark = index.sparkSession
    found = spark.createDataFrame([], T.StructType([queries.schema[id_col]]).add("query", "long").add("doc_id", "long").add("score", "long"))
    for number, group in enumerate(_passes(queries.select(id_col, text_col).distinct().toLocalIterator(), terms_per_pass)):
        # the driver holds one group of queries at a time
        names = [(query_id, (number << 32) + i) for i, (query_id, *_) in enumerate(group)]
        names = spark.createDataFrame(names, T.StructType([queries.schema[id_col]]).add("query", "long"))
        found = found.unionByName(_search_group(index, group, k, number).join(F.broadcast(names), "query"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return top.select(id_col, "rank", "doc_id", "score")


def _search_group(index: DataFrame, group: list[tuple], k: int, number: int) -> DataFrame:
    """``query, doc_id, score`` of each task's best documents for a group of queries."""
    terms = np.unique(np.concatenate([own for _, own, _ in group]))
    docs, words, holding = corpus_totals(index, terms)
    weights = term_weights(docs, holding)
    asked = [(np.searchsorted(terms, own), times) for _, own, times in group]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = Search(terms, weights, asked, docs, words, k)
        for batch in batches:
            for i in range(len(batch)):
                task.add({name: batch.column(name)[i] for name in batch.schema.names})
        rows = [((number << 32) + i, doc, -score) for i, best in enumerate(task.best) for score, doc in best]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["query", "doc_id", "score"])

    return index.mapInArrow(find, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each query, from an index built and stored for this search."""
    spark = docs.sparkSession
    path = fresh_path(spark, "search-index")
    build_index(docs).write.parquet(path)
    return search(spark.read.parquet(path), queries, k)
