"""Fast 64-bit hashing of many spans of a byte string, for uses that tolerate rare collisions."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from fitgrade.llm.arrays import CHUNK_BYTES

# Odd multipliers: the increment and the two mixing constants of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer so that every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for multiplier in _MIX_MULTIPLIERS:
        values *= np.uint64(multiplier)
        values ^= values >> np.uint64(32)
    return values


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** n_bits`` buckets using its most significant bits."""
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


class RollingHash:
    """A polynomial rolling hash that uses prefix sums to hash any byte span in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        self._inverse_powers = powers[::-1] * np.uint64(pow(_BASE, -len(data), 2**64))

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each span, which depends only on its bytes."""
        return mix64(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        )


def hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash spans that are sorted by start offset, working in chunks to limit memory use on long texts."""
    hashes = np.empty(len(starts), np.uint64)
    bounds = np.searchsorted(starts, range(0, len(data) + CHUNK_BYTES, CHUNK_BYTES))
    for first, stop in pairwise(np.unique(bounds).tolist()):
        chunk = slice(first, stop)
        base_offset = starts[first]
        hasher = RollingHash(
            np.frombuffer(data, np.uint8)[base_offset : stops[chunk].max()]
        )
        hashes[chunk] = hasher.of(
            starts[chunk] - base_offset, stops[chunk] - base_offset
        )
    return hashes
