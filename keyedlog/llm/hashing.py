"""Hashes of many byte ranges at once.

With s the running sum of value(byte i) * BASE**i, the hash of the range from
a to b is (s[b] - s[a]) / BASE**a.  Arithmetic is modulo 2**64, where an odd
base has an inverse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from keyedlog.llm.common import text_blocks

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A well-scattered 64-bit number for each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


#: The space and the ASCII controls tab to carriage return separate words.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_PIECE = 1 << 20


def hash_words(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; ``values`` has a random number for each byte.

    Long data is taken in pieces of whole words.
    """
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACE[data], [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _PIECE, "right")))
        low, high = starts[first], ends[last - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers(BASE, high - low), out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[b] - sums[a]) * powers(INVERSE, high - low)[a])
        first = last
    return starts, hashes


def hashed_texts(texts: pa.Array, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, bounds, words`` of blocks of texts: where each text starts among the hashes of all words."""
    for row, offsets, data in text_blocks(texts):
        # a space after each text keeps its last word apart from the next text
        starts, words = hash_words(np.insert(data, offsets[1:], 32), values)
        yield row, np.searchsorted(starts, offsets + np.arange(len(offsets))), words
