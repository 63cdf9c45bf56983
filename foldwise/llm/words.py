"""Words of many texts at once as 64-bit hashes.

A word is a run of characters other than space and the control characters 9 to 13;
A to Z count as a to z.  Texts are read as the UTF-8 bytes that Arrow holds, so no
Python object is made per text or word.  A word's hash is a polynomial over its
bytes, each replaced by a random-looking number, and is mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLANKS = [32, 9, 10, 11, 12, 13]
BASE = 0x9E3779B97F4A7C15
# Bytes of text that are hashed at once; a longer text is taken whole.
SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    values[BLANKS] = 0
    return values


VALUES = _byte_values()
SHOWN = ~np.isin(np.arange(256), BLANKS)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.full(size, x, dtype=np.uint64)) for x in (BASE, inverse))


def _hash_slice(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts that follow each other in ``data``, and words per text."""
    shown = SHOWN[data]
    first = shown.copy()
    first[1:] &= ~shown[:-1]
    borders = ends[:-1][ends[:-1] < len(data)]
    first[borders] = shown[borders]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.array([], dtype=np.uint64), counts
    power, inverse = _powers(max(SLICE, 1 << (len(data) - 1).bit_length()))
    sums = np.add.reduceat(VALUES[data] * power[:len(data)], starts)
    return mix(sums * inverse[starts]), counts


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For consecutive groups of texts: the hashes of all their words, in order, and
    the number of words of each text.  Null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, side="right")) - 1)
        yield _hash_slice(data[offsets[at]:offsets[end]], offsets[at + 1:end + 1] - offsets[at])
        at = end
