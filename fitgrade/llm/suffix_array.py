"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for a single shard.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (DCC 2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (CPM 2009). An induction scan only writes ahead
of its current position, so each block of finalized slots is processed in one vectorized NumPy step.
"""

from __future__ import annotations

import numpy as np

from fitgrade.llm.arrays import (
    lengths_to_offsets,
    index_within_run,
    ranges,
    run_start_mask,
)

# Sentinels for a slot that the scan skips and a slot that it has yet to fill.
_EMPTY, _DUE = -1, -2
_STEP_BITS = np.int64(13)
_SHORTEST_STEP = 256
_LONGEST_STEP = 1 << int(_STEP_BITS)

# In a run of one symbol, each slot depends on the previous one. A plain loop is faster than NumPy on such short blocks.
_MIN_VECTORIZED_SIZE = 32


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order."""
    text = np.append(np.frombuffer(data, np.uint8).astype(np.int16) + 1, np.int16(0))
    return _sort_suffixes(text)[1:]


def build_plcp_array(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the common prefix length of each suffix and its predecessor in the suffix array.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at the previous
    position. Only irreducible positions are compared directly, eight bytes at a time.
    """
    size, padded = len(data), data + bytes(16)
    text = np.frombuffer(padded, np.uint8)
    uint64_view = np.ndarray(size + 8, "<u8", padded, strides=1)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (text[: max(size - 1, 0)] == text[predecessors[1:] - 1]) & (
        predecessors[1:] % max(size, 1) > 0
    )

    match_ends = np.zeros(size, np.int64)
    positions = np.flatnonzero(~is_reducible)
    left, right = positions, predecessors[positions]
    while len(positions):
        difference = uint64_view[left] ^ uint64_view[right]
        n_equal = np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        n_equal = np.minimum(n_equal, size - np.maximum(left, right))
        match_ends[positions] = left + n_equal
        still_matching = np.flatnonzero(n_equal == 8)
        positions = positions[still_matching]
        left = left[still_matching] + 8
        right = right[still_matching] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive integers terminated by a 0 sentinel."""
    is_s_type = _classify_suffix_types(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    buckets = _SuffixBuckets(text, is_s_type)
    if len(lms_positions) > 1:
        lms_indices = np.full(len(text), -1, np.int32)
        lms_indices[lms_positions] = np.arange(len(lms_positions))
        lms_order = lms_indices[
            buckets.induce(
                lms_positions[np.argsort(text[lms_positions], kind="stable")]
            )
        ]
        lms_order = lms_order[lms_order >= 0]
        ranks = _rank_lms_substrings(text, lms_positions, lms_order)
        lms_positions = lms_positions[
            lms_order if ranks.max() == len(ranks) - 1 else _sort_suffixes(ranks)
        ]
    return buckets.induce(lms_positions)


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last suffix's type."""
    run_starts = np.flatnonzero(run_start_mask(text))
    return np.repeat(
        np.append(text[run_starts[:-1]] < text[run_starts[1:]], True),
        np.diff(run_starts, append=len(text)),
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Rank the substrings from each leftmost S-type (LMS) position through the next; equal substrings share a rank."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    is_new_rank = run_start_mask(lengths) | run_start_mask(text[starts])
    if len(ties := np.flatnonzero(~is_new_rank)):
        mismatches = (
            text[ranges(starts[ties], lengths[ties])]
            != text[ranges(starts[ties - 1], lengths[ties])]
        )
        is_new_rank[ties] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(lengths[ties])[:-1]
        )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_order] = np.cumsum(is_new_rank) - 1
    return ranks


class _SuffixBuckets:
    """Suffix array buckets keyed by first symbol, each holding its L-type suffixes before its S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
        self._text = text
        self._bounds = lengths_to_offsets(sizes)[::2]
        self._holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The symbol preceding each suffix if it has the type being induced, else -1. Slot sentinels index the padding.
        self._before_larger, self._before_smaller = (
            np.pad(np.where(type_mask, text, -1)[:-1], (1, 2), constant_values=-1)
            for type_mask in (~is_s_type, is_s_type)
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted LMS suffixes."""
        size = len(self._text)
        symbols = self._text[sorted_lms[::-1]]
        suffix_array = np.where(self._holds_smaller, _EMPTY, _DUE)
        suffix_array[
            self._bounds[symbols + 1] - 1 - index_within_run(run_start_mask(symbols))
        ] = sorted_lms[::-1]
        _scan(suffix_array, self._before_larger, self._bounds[:-1].copy())
        reversed_array = np.where(self._holds_smaller[::-1], _DUE, suffix_array[::-1])
        reversed_array[-1] = size - 1
        _scan(reversed_array, self._before_smaller, size - self._bounds[1:])
        return reversed_array[::-1]


def _scan(
    suffix_array: np.ndarray, preceding_symbols: np.ndarray, next_slots: np.ndarray
) -> None:
    """Run one induction scan, writing the suffix that precedes each entry to the next free slot in its bucket."""
    cursor = 0
    step = _SHORTEST_STEP
    offsets = np.arange(min(len(suffix_array), _LONGEST_STEP))
    while cursor < len(suffix_array):
        block = suffix_array[cursor : cursor + step]
        if block[first_pending := block.argmin()] == _DUE:
            block = block[:first_pending]
        if len(block) < _MIN_VECTORIZED_SIZE:
            _induce_sequentially(
                suffix_array.data,
                preceding_symbols.data,
                next_slots.data,
                cursor,
                cursor + 4 * _MIN_VECTORIZED_SIZE,
            )
            cursor += 4 * _MIN_VECTORIZED_SIZE
            continue
        cursor = cursor + len(block)
        step = min(2 * len(block) + _SHORTEST_STEP, _LONGEST_STEP)
        # Pack each offset into the low bits to sort stably by symbol. Entries to skip are negative and sort first.
        keys = preceding_symbols.take(block) << _STEP_BITS | offsets[: len(block)]
        keys.sort()
        keys = keys[keys.searchsorted(0) :]
        symbols = keys >> _STEP_BITS
        slots = (
            next_slots.take(symbols)
            + offsets[: len(keys)]
            - symbols.searchsorted(symbols)
        )
        suffix_array[slots] = block.take(keys & _LONGEST_STEP - 1) - 1
        next_slots[symbols] = slots + 1


def _induce_sequentially(
    suffix_array: memoryview,
    preceding_symbols: memoryview,
    next_slots: memoryview,
    start: int,
    stop: int,
) -> None:
    for suffix in suffix_array[start:stop]:
        if (symbol := preceding_symbols[suffix]) >= 0:
            suffix_array[next_slots[symbol]] = suffix - 1
            next_slots[symbol] += 1
