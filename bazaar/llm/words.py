"""Word boundaries and word hashes of many texts at once, for use inside Arrow tasks.

A word is a longest run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on all input bits."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**n modulo 2**64, kept between calls while texts are short."""
    known = _powers.get(base)
    if known is not None and len(known) > n:
        return known
    out = np.full(max(n, CHUNK_BYTES) + 1, base, dtype=np.uint64)
    out[0] = 1
    np.multiply.accumulate(out, out=out)
    if n <= 2 * CHUNK_BYTES:
        _powers[base] = out
    return out


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """One hash for each span of ``values``; spans with equal content get equal hashes."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(base, len(values))[: len(values)], out=total[1:])
    inverse = _power(pow(base, -1, 1 << 64), len(values))
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts, in order. Text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # the bytes of all texts
    starts: np.ndarray  # each word's place in data
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)


def find_words(texts: pa.Array) -> Words:
    """Words of an Arrow string array; a null has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.concatenate([[False], ~_SPACES[data], [False]])
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    # where one text ends and the next begins without white space, the word is cut
    cuts = bounds[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    opens[cuts] = closes[cuts] = True
    starts = np.flatnonzero(opens[:-1])
    return Words(data, starts, np.flatnonzero(closes), np.searchsorted(starts, bounds))


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of an Arrow string array of about ``most`` bytes each; a longer text stands alone."""
    sizes = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + most, side="right")) - 1)
        yield slice(lo, hi)
        lo = hi
