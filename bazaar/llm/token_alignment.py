"""How the tokens of two tokenizers line up in the same text, and which of their ids belong together."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.byte_bpe import SPLIT_PATTERN
from bazaar.llm.packing import byte_characters
from bazaar.llm.words import chunks
from bazaar.sources.storage import fresh_path, shared_root

# Groups with more links than this are counted by distinct ids instead of link by link.
LARGE_GROUP = 4096
# Links held by two documents or more that are looked up at once, about 50 MB in each Python worker.
LINKS_PER_PASS = 4_000_000


class Tokenizer:
    """Ids of texts, and the bytes that each id stands for. A space precedes every text."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(token) for token in tokens], dtype=np.int64)
        self.names = pa.array([f"{i}{mark}".encode() for i in range(len(tokens)) for mark in ",|;"], pa.large_binary())

    def ids(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and each text's number of them."""
        ids = self.ids(texts)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int64, counts.sum()), counts

    def rebuilds(self, ids: np.ndarray, counts: np.ndarray, texts: list[str]) -> np.ndarray:
        """Whether each text's tokens join to the text with its space."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.cumsum(counts)]
        joined = _joined(self.tokens, ids)
        starts = [0, *ends[:-1].tolist()]
        return np.array([joined[a:b] == b" " + t.encode() for a, b, t in zip(starts, ends.tolist(), texts)], dtype=bool)


class ByteLevelTokenizer(Tokenizer):
    """A byte-level BPE file of the tokenizers library whose ids follow the order of its merges.
    Such a vocabulary can be encoded by ranks, which takes a sixth of the time."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        as_byte = {character: byte for byte, character in byte_characters().items()}
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        merged = [model["vocab"][token] for token in merges]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids don't follow the order of the merges")
        ranks = {bytes(as_byte[c] for c in token): model["vocab"][token] for token in [*as_byte, *merges]}
        by_id = {i: token for token, i in ranks.items()}
        super().__init__([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {text}") for text in texts]


class PieceTokenizer(Tokenizer):
    """A sentencepiece model that puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        as_bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        super().__init__(as_bytes)

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def _loaded(path: str) -> Tokenizer:
    return ByteLevelTokenizer(path) if path.endswith(".json") else PieceTokenizer(path)


def _joined(values: pa.Array, places: np.ndarray) -> bytes:
    """The values at these places, joined."""
    return b"".join(b for b in values.take(pa.array(places)).buffers()[2:] if b)


def gallop(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each key, the first place in ``values`` that isn't below it. Both lists ascend, and
    the last value is no smaller than any key.

    A key's search starts where one of the up to seven keys before it was found. Steps double until they pass the
    key; halving the last one then finds its place. All keys move together.
    """
    start = np.repeat(gallop(keys[::8], values), 8)[: len(keys)] if len(keys) > 8 else np.zeros(len(keys), np.int64)
    low, high, step = start.copy(), start, 1
    below = np.flatnonzero(values[high] < keys) if len(keys) else start
    while below.size:
        low[below] = high[below] + 1
        high[below] = np.minimum(high[below] + step, len(values) - 1)
        below, step = below[values[high[below]] < keys[below]], 2 * step
    while (unsure := np.flatnonzero(low < high)).size:
        middle = (low[unsure] + high[unsure]) // 2
        small = values[middle] < keys[unsure]
        low[unsure[small]] = middle[small] + 1
        high[unsure[~small]] = middle[~small]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the numbers that both lists hold."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    places = gallop(a, b)
    shared = np.flatnonzero(b[places] == a) if len(a) else places
    return shared, places[shared]


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key with the sum of its counts."""
    found, places = np.unique(keys, return_inverse=True)
    return found, np.bincount(places, weights=counts, minlength=len(found)).astype(np.int64)


class Alignment:
    """The groups of some texts' tokens: the shortest runs in which both tokenizers cover the same bytes."""

    def __init__(self, a: Tokenizer, b: Tokenizer, texts: list[str]):
        self.a, self.b = a, b
        (ids_a, n_a), (ids_b, n_b) = a.encode(texts), b.encode(texts)
        usable = np.array([text != "" for text in texts], dtype=bool)
        usable &= a.rebuilds(ids_a, n_a, texts) & b.rebuilds(ids_b, n_b, texts)
        self.ids_a, self.ids_b = ids_a[np.repeat(usable, n_a)], ids_b[np.repeat(usable, n_b)]
        self.n_a, self.n_b = n_a * usable, n_b * usable
        # texts end where tokens of both end, so no group reaches into the next text
        last_a, last_b = common_ends(np.cumsum(a.sizes[self.ids_a]), np.cumsum(b.sizes[self.ids_b]))
        self.in_a, self.in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        self.from_a, self.from_b = last_a + 1 - self.in_a, last_b + 1 - self.in_b
        self.text = np.repeat(np.arange(len(texts)), self.n_a)[last_a]
        self.n_groups = np.bincount(self.text, minlength=len(texts))

    def written_out(self) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``, with the ids in order."""
        group_a, group_b = (np.repeat(np.arange(len(n)), n) for n in (self.in_a, self.in_b))
        marks_a, marks_b = np.zeros(len(group_a), np.int64), np.zeros(len(group_b), np.int64)
        marks_a[self.from_a + self.in_a - 1], marks_b[self.from_b + self.in_b - 1] = 1, 2
        # ids of the larger vocabulary have names for those of the smaller one too
        names = max(self.a.names, self.b.names, key=len)
        order = np.empty(len(group_a) + len(group_b), np.int64)
        order[np.arange(len(group_a)) + self.from_b[group_a]] = 3 * self.ids_a + marks_a
        order[np.arange(len(group_b)) + (self.from_a + self.in_a)[group_b]] = 3 * self.ids_b + marks_b
        named = names.take(pa.array(order))
        ends = np.frombuffer(named.buffers()[1], np.int64)[np.cumsum(self.n_a + self.n_b)] if len(order) else self.n_a
        joined = named.buffers()[2].to_pybytes() if len(order) else b""
        starts = [0, *ends[:-1].tolist()]
        return pa.array([joined[lo : hi - 1] if hi > lo else b"" for lo, hi in zip(starts, ends.tolist())]).cast(pa.string())

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, a id, b id, number of links) of the ids that meet in a group."""
        size_a, size_b = len(self.a.sizes), len(self.b.sizes)

        def key(text, a, b):
            return (text * size_a + a) * size_b + b

        linked = self.in_a * self.in_b
        small = np.flatnonzero(linked <= LARGE_GROUP)
        group = np.repeat(small, linked[small])
        place = np.arange(len(group)) - np.repeat(np.cumsum(linked[small]) - linked[small], linked[small])
        a = self.ids_a[self.from_a[group] + place // self.in_b[group]]
        b = self.ids_b[self.from_b[group] + place % self.in_b[group]]
        keys, counts = np.unique(key(self.text[group], a, b), return_counts=True)
        for large in np.flatnonzero(linked > LARGE_GROUP):
            a, times_a = np.unique(self.ids_a[self.from_a[large] :][: self.in_a[large]], return_counts=True)
            b, times_b = np.unique(self.ids_b[self.from_b[large] :][: self.in_b[large]], return_counts=True)
            more = key(self.text[large], a[:, None], b[None, :]).ravel()
            keys, counts = _sums(np.append(keys, more), np.append(counts, np.outer(times_a, times_b)))
        return keys // (size_a * size_b), keys // size_b % size_a, keys % size_b, counts


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: how the tokens of two tokenizers line up in its whole text.

    A path ending in ``.json`` is a byte-level BPE file, any other a sentencepiece model; both must be
    readable on every executor. Both encode the text with a space before it, and names of special tokens in it as plain text.

    Tokens are cut into groups wherever a token of both ends at the same byte. Columns: the id,
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups`` (the ids as ``a1,a2|b1;a3|b2,b3``), and the links, which join each
    token of A to each token of B in its group: ``link_a`` and ``link_b`` list the distinct pairs of
    ids, ``link_n`` how often each occurs.

    Null and empty texts have no tokens, nor has a text that one tokenizer can't give back byte by
    byte. Rows that repeat an id are aligned each by itself. Other columns aren't read.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _loaded(path_a), _loaded(path_b)
        for batch in batches:
            for part in chunks(batch[1]):
                found = Alignment(a, b, batch[1][part].fill_null("").to_pylist())
                text, link_a, link_b, times = found.links()
                bounds = np.searchsorted(text, np.arange(len(found.n_a) + 1))
                columns = [
                    batch[0][part],
                    *(pa.array(n, pa.int64()) for n in (found.n_a, found.n_b, found.n_groups)),
                    found.written_out(),
                    *(_lists(values, bounds) for values in (link_a, link_b, times)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([docs.schema[id_col]])
    for name, kind in (("n_a", T.LongType()), ("n_b", T.LongType()), ("n_groups", T.LongType()), ("groups", T.StringType())):
        schema.add(name, kind)
    for name in ("link_a", "link_b", "link_n"):
        schema.add(name, numbers)
    return docs.select(id_col, text_col).mapInArrow(align, schema)


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """One number for each pair of ids that the rows of a batch link."""
    a, b = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("link_a", "link_b"))
    return (a << 32) + b


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair, docs``: in how many rows of ``align_tokens`` each pair of ids is linked. A pair is
    a whole number, the id of A times 2**32 plus the id of B."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, docs = np.unique(_pairs(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])

    counted = aligned.select("link_a", "link_b").mapInArrow(count, "pair long, docs long")
    return counted.groupBy("pair").agg(F.sum("docs").alias("docs"))


def score_links(aligned: DataFrame, links_per_pass: int = LINKS_PER_PASS) -> DataFrame:
    """The rows of ``align_tokens`` without their lists, with three sums over each row's links.

    ``n_links`` counts them. ``count_sum`` adds up how many rows of the whole table hold each
    link's pair of ids. ``n_best`` counts the links that no other partner of their A id beats.

    The rows are stored once. Each pass over them looks up a block of at most ``links_per_pass`` pairs,
    so memory stays bounded however many pairs there are. Pairs in a single row need no lookup.
    """
    spark = aligned.sparkSession
    shared_root(spark)
    path = fresh_path(spark, "aligned")
    aligned.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    counts = link_counts(stored).checkpoint()
    # one row for each id of A at most
    top = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("docs")).toArrow()
    best = np.zeros(1 + max(top["a"].to_pylist(), default=0), np.int64)
    best[top["a"].to_numpy()] = top["docs"].to_numpy()

    shared = counts.where("docs > 1")
    passes = 1 + shared.count() // links_per_pass
    lists = ("link_a", "link_b", "link_n")
    sums = ("n_links", "n_best", "count_sum")
    scored = stored.withColumns({name: F.lit(0).cast("long") for name in sums})
    for number in range(passes):
        block = shared.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == number).toArrow().sort_by("pair")
        scored = scored.mapInArrow(_lookup(block["pair"].to_numpy(), block["docs"].to_numpy(), best, number == 0), scored.schema)
        if number + 1 < passes:
            scored = scored.checkpoint()
    return scored.drop(*lists)


def _lookup(pairs: np.ndarray, docs: np.ndarray, best: np.ndarray, first: bool):
    """A pass that adds to each row's sums what its links in a block of pairs give. The first one
    also adds what needs no lookup: every link counts for one row at least."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, times = _pairs(batch), batch.column("link_n").flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, wanted), max(len(pairs) - 1, 0))
            found = pairs[at] == wanted if len(pairs) else np.zeros(len(wanted), dtype=bool)
            count = np.where(found, docs[at], 1) if len(pairs) else np.ones(len(wanted), np.int64)
            top = best[wanted >> 32]
            wins = (found & (count == top)) | (first & (top == 1))
            more = {"n_links": times * first, "n_best": times * wins, "count_sum": times * (count - 1 + first)}
            lengths = batch.column("link_n").value_lengths().fill_null(0).to_numpy()
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            for name, values in more.items():
                total = np.concatenate([[0], np.cumsum(values)])
                place = batch.schema.get_field_index(name)
                new = batch.column(name).to_numpy() + total[bounds[1:]] - total[bounds[:-1]]
                batch = batch.set_column(place, name, pa.array(new, pa.int64()))
            yield batch

    return add
