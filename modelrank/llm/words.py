"""Hashes of all words in a block of text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes hashed at once.
CHUNK = 500_000


def mix(values: np.ndarray, factor: int = 0x94D049BB133111EB) -> np.ndarray:
    """Spread 64-bit numbers, so that each bit depends on all bits of the number."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(factor)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


def byte_values(spaces: bytes) -> np.ndarray:
    """A random number for each byte of a word; none for the bytes that separate words."""
    return mix(np.arange(1, 257, dtype=np.uint64), 0x9E3779B97F4A7C15) * ~np.isin(np.arange(256), list(spaces))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2^64."""
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word of ``data``, given where the words start.

    ``values`` has a number for each byte, as ``byte_values`` gives them.
    """
    base = 0x2545F4914F6CDD1D
    hashes = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    first = 0
    while first < len(starts):
        after = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK, "right")))
        part = data[starts[first]:ends[after - 1]]
        size = CHUNK if len(part) <= CHUNK else len(part)  # one very long word
        places = starts[first:after] - starts[first]
        sums = np.add.reduceat(values[part] * _powers(base, size)[:len(part)], places)
        # Dividing by the power of the first byte leaves a hash that no longer depends on the place.
        hashes[first:after] = sums * _powers(pow(base, -1, 1 << 64), size)[places]
        first = after
    return hashes
