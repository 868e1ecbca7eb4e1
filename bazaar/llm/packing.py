"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from bazaar.llm.words import chunks

# about 300 MB in each Python worker
CACHED_WORDS = 1_500_000
SEQUENCES_PER_TASK = 1 << 33

PIECES = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


# a word of Latin letters, which every normal form leaves alone, and a mark behind it
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)").fullmatch


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it's
    visible in Latin-1, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 256)} - {173}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class WordTokenizer:
    """Token ids of texts, as packed little-endian 32-bit integers.

    For tokenizers that never join characters across a space or line feed. The
    texts are cut there, so each distinct word is encoded once and then looked up.

    Plain words go straight to the tokenizer's model, which spares most of the time. That holds for
    tokenizers that take lower-case letters as bytes; samples show whether this is one.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model, self.characters = self.tokenizer.model, str.maketrans(byte_characters())
        self.known: dict[str, bytes] = {}
        samples = ["a", "Words", "Éàß,", "tokenization.", "ÿØ", "THE"]
        self.plain = [self._model_ids(w) for w in samples] == [self._full_ids(w) for w in samples]

    def _full_ids(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _model_ids(self, word: str) -> bytes | None:
        if not (found := PLAIN_WORD(word)):
            return None
        parts = [part.encode().decode("latin-1").translate(self.characters) for part in (found[1].lower(), found[2]) if part]
        return array("I", [token.id for part in parts for token in self.model.tokenize(part)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split, known = [text.replace("\n", " ").split(" ") for text in texts], self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set().union(*split).difference(known):
            known[word] = (self._model_ids(word) if self.plain else None) or self._full_ids(word)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class SumOfSquares:
    """Chooses a window for each piece as it comes, by the sum-of-squares rule.

    ``level[h]`` counts the open windows filled up to h. A piece goes where the sum of the
    squared counts then is smallest: moving a window from h to h + size changes it by
    2 (level[h + size] - level[h] + 1). A full window and an empty one count for nothing.
    """

    def __init__(self, size: int):
        self.size = size
        self.level = np.zeros(size + 1, dtype=np.int64)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """The window that takes a piece of ``length``, and the piece's place in it."""
        level, top = self.level, self.size - length
        cost = 2 * (level[length:] - level[: top + 1] + 1)
        cost[level[: top + 1] == 0] = np.iinfo(np.int64).max
        cost[0] = 2 * level[length] + 1
        if top and level[top]:
            cost[top] = 1 - 2 * level[top]
        if length == self.size:
            cost[0] = 0
        fill = int(cost.argmin())
        if fill:
            window = self.windows[fill].pop()
            level[fill] -= 1
        else:
            window, self.opened = self.opened, self.opened + 1
        if fill + length < self.size:
            self.windows[fill + length].append(window)
            level[fill + length] += 1
        return window, fill

    def open_windows(self) -> list[tuple[int, int]]:
        """(window, fill) of those that still have room."""
        return [(window, fill) for fill, found in enumerate(self.windows) for window in found]


class Packer:
    """Packs the documents of one task. Pieces are handed out once their window is full."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.first = size, first_sequence
        self.rule = SumOfSquares(size)
        self.waiting: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def _give(self, piece: tuple, window: int, offset: int) -> tuple:
        doc, start, ids, tokens = piece
        return doc, start, len(ids) // 4, ids, tokens, self.first + window, offset

    def add(self, doc: object, ids: bytes) -> None:
        """A document longer than a window fills whole windows first; its rest is placed by the rule."""
        tokens, step = len(ids) // 4, 4 * self.size
        for at in range(0, len(ids), step):
            part = (doc, at // 4, ids[at : at + step], tokens)
            length = len(part[2]) // 4
            window, offset = self.rule.place(length)
            held = self.waiting.setdefault(window, [])
            held.append(self._give(part, window, offset))
            if offset + length == self.size:
                self.done += self.waiting.pop(window)

    def close(self) -> None:
        """Join the windows that still have room into full ones, cutting pieces where a window ends.
        Only the last one stays partly empty."""
        window, fill = self.rule.opened, 0
        for doc, start, _, ids, tokens, _, _ in (piece for held in self.waiting.values() for piece in held):
            while ids:
                taken = ids[: 4 * (self.size - fill)]
                self.done.append(self._give((doc, start, taken, tokens), window, fill))
                ids, start, fill = ids[len(taken) :], start + len(taken) // 4, fill + len(taken) // 4
                if fill == self.size:
                    window, fill = window + 1, 0
        self.waiting.clear()

    def take(self) -> list[tuple]:
        done, self.done = self.done, []
        return done


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``size`` tokens.

    Columns: the id, ``start`` and ``length`` of the piece in its document's tokens, its
    ``ids`` as packed little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Every document ends with ``end_id``; null and empty texts consist of it alone.

    Each task packs the documents it reads, in their order, and leaves room in one sequence
    at most. Sequence ids hold the task's number, so they are unique, but not without gaps. Rows that
    repeat an id are packed each by itself. An empty table gives no pieces.
    ``tokenizer_path`` must be readable on every executor.
    """
    schema = T.StructType([docs.schema[id_col], *PIECES])

    def rows(packer: Packer) -> pa.RecordBatch:
        columns = list(zip(*packer.take())) or [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(docs.schema[id_col].dataType.simpleString(), pa.string())
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer_path)
        packer = Packer(size, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for batch in batches:
            for part in chunks(batch[1]):
                texts = batch[1][part.start : part.stop].fill_null("").to_pylist()
                for doc, ids in zip(batch[0][part.start : part.stop].to_pylist(), words.encode(texts)):
                    packer.add(doc, ids + end)
                yield rows(packer)
        packer.close()
        yield rows(packer)

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
