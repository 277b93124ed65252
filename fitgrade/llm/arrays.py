"""NumPy and Arrow helpers for ragged arrays: many short sequences stored in one flat buffer."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 17


def chunk_slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of about ``n_bytes``."""
    chunk_ids = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // n_bytes
    return starmap(
        slice,
        pairwise([*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(texts)]),
    )


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start index, texts)`` for chunks of about ``CHUNK_BYTES``, without splitting any binary text."""
    return (
        (chunk.start, texts[chunk].to_pylist())
        for chunk in chunk_slices(texts, CHUNK_BYTES)
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each flattened element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def index_within_run(is_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, restarting wherever ``is_start`` is true."""
    positions = np.arange(len(is_start))
    return positions - np.maximum.accumulate(positions * is_start)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    return starts[is_new_span], np.append(stops[:-1][is_new_span[1:]], stops[-1:])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and row offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a binary column, which must not contain nulls."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
