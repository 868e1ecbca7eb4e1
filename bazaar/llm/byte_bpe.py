"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file."""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bazaar.llm.words import chunks

CACHED_PIECES = 300_000
# how texts are split before encoding with the public byte-level vocabularies
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_letters() -> list[str]:
    """One visible character for each byte, so that any bytes can stand in a text vocabulary."""
    return [chr(0x100 + byte) for byte in range(256)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field in the protocol-buffer wire format."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks.

    Each piece is scored by its negative rank, so the encoder joins the pair with
    the lowest rank first. Text is not normalised, and no space is put in front.
    A rank that the file leaves out becomes an unused piece; the unknown piece comes last.
    """
    normal, unknown, unused = 1, 2, 5
    letters = byte_letters()
    by_rank = {rank: "".join(letters[b] for b in token) for token, rank in ranks.items()}
    size = max(by_rank, default=-1) + 1
    pieces = [
        (by_rank[i], normal) if i in by_rank else (f"<unused {i}>", unused) for i in range(size)
    ] + [("<unk>", unknown)]
    model = b"".join(
        _field(1, _field(1, text.encode()) + _field(2, float(-i)) + _field(3, kind))
        for i, (text, kind) in enumerate(pieces)
    )
    bpe, no_id = 2, (1 << 64) - 1
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, size)
    trainer += b"".join(_field(number, no_id) for number in (41, 42, 43))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return model + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder for one rank file and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.letters = str.maketrans(dict(enumerate(byte_letters())))
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([by_rank.get(i) for i in range(max(by_rank, default=-1) + 1)], pa.large_binary())
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> pa.Array:
        """A list of ids for each text. Pieces that no earlier text had are encoded in one call."""
        split, known = [self.split(text) for text in texts], self.known
        if len(known) > CACHED_PIECES:
            known.clear()
        new = list(set().union(*split).difference(known))
        as_letters = [part.encode().decode("latin-1").translate(self.letters) for part in new]
        ids = self.model.encode(as_letters, num_threads=1)
        known.update(zip(new, (array("i", x).tobytes() for x in ids)))
        packed = [b"".join(map(known.__getitem__, parts)) for parts in split]
        bounds = np.cumsum([0, *map(len, packed)]) // 4
        flat = np.frombuffer(b"".join(packed), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; null for a null list."""
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0))])
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.frombuffer(tokens.buffers()[1], dtype=np.int64)[tokens.offset :][bounds] if len(tokens) else bounds
        data = memoryview(tokens.buffers()[2] or b"")
        texts = [bytes(data[a:b]) if ok else None for a, b, ok in zip(ends, ends[1:], ids.is_valid().to_pylist())]
        return pa.array(texts, pa.binary())


@lru_cache(maxsize=2)
def _loaded(path: str, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(path), pattern)


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, ids`` for every row: the token ids of its whole text.

    Each match of ``pattern`` is encoded by itself, without special tokens. Null
    and empty texts give an empty list. ``ranks_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks_path, pattern)
        for batch in batches:
            for part in chunks(batch[1]):
                texts = batch[1][part.start : part.stop].fill_null("").to_pylist()
                ids = batch[0][part.start : part.stop]
                yield pa.RecordBatch.from_arrays([ids, bpe.encode(texts)], names=[id_col, "ids"])

    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for.
    Null ids give null; an id outside the vocabulary raises."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks_path, pattern)
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                yield part.append_column("decoded", bpe.decode(part.column("ids")))

    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(decode, schema)
