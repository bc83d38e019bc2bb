"""Words of whole texts as numpy arrays of 64-bit names.

A word is a run of bytes other than the space and U+0009 to U+000D.  These are
exactly the separators of ``bytes.split()``, so words are cut from the UTF-8
bytes without decoding them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

#: Odd multiplier of the rolling hash, so that it has an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def utf8_texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def name_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit name for each word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    flat = np.empty(len(words), dtype=object)
    flat[:] = words
    return pd.util.hash_array(flat, categorize=False)


class RangeHash:
    """Names of arbitrary word ranges of one sequence, from prefix sums."""

    def __init__(self, names: np.ndarray):
        n = len(names)
        powers = np.full(n + 1, BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(names * powers[:-1], out=self._sums[1:])
        powers[1:] = BASE_INVERSE
        self._shifts = np.multiply.accumulate(powers, out=powers)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Names of the ranges ``[start, end)``."""
        length = (end - start).astype(np.uint64)
        return mix((self._sums[end] - self._sums[start]) * self._shifts[start] + length)
