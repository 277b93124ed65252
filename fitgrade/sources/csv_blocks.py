"""Quote state tracking for one block of a CSV file, run within the task that reads the block.

Lines arrive in order with two flags that say whether the line ends inside a quoted field: ``opens`` assumes it starts
outside one, and ``stays`` assumes it starts inside one. A block's *head* continues a record from an earlier block, and
its *tail* starts a record that does not end in this block. The *body* between them contains only complete records.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTE_START_STATES = {"outside": False, "inside": True}

# ``first_end`` and ``last_end`` are the exclusive end line offsets of the first and last records ending in the block.
_SCAN_RESULT_TYPE = pa.struct(
    {
        "ends_inside": pa.bool_(),
        "n_ends": pa.int64(),
        "first_end": pa.int64(),
        "last_end": pa.int64(),
    }
)
BLOCK_SUMMARY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "block": pa.int64(),
        "n_lines": pa.int64(),
        "n_bytes": pa.int64(),
    }
    | dict.fromkeys(QUOTE_START_STATES, _SCAN_RESULT_TYPE)
)
RECORD_SCHEMA = pa.schema(
    {"record_no": pa.int64(), "file_name": pa.string(), "text": pa.string()}
)


def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its record boundaries for both start states: outside and inside a quoted field."""
    for block in _blocks(batches):
        scan_results = {
            state: {"ends_inside": inside, "n_ends": 0}
            for state, inside in QUOTE_START_STATES.items()
        }
        summary = {"n_bytes": 0, **scan_results}
        for offset, lines in block:
            summary |= _first_row(lines.select(["file_name", "block"])) | {
                "n_lines": offset + len(lines)
            }
            summary["n_bytes"] += pc.sum(lines["n_bytes"]).as_py()
            for result in scan_results.values():
                in_quotes = _compute_quote_states(lines, result["ends_inside"])
                result["ends_inside"] = bool(in_quotes[-1])
                if ends := (offset + 1 + np.flatnonzero(~in_quotes)).tolist():
                    result.setdefault("first_end", ends[0])
                    result.update(
                        last_end=ends[-1], n_ends=result["n_ends"] + len(ends)
                    )
        yield pa.RecordBatch.from_pylist([summary], BLOCK_SUMMARY_SCHEMA)


def whole_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the records between each block's ``body_start`` and ``body_stop``, numbered from its ``body_record``."""
    for block in _blocks(batches):
        pending_lines = pa.array([], pa.string())
        n_emitted = 0
        for offset, lines in block:
            plan = _first_row(lines.drop_columns("text"))
            lines = lines[
                max(0, plan["body_start"] - offset) : max(0, plan["body_stop"] - offset)
            ]
            ends = (
                len(pending_lines)
                + 1
                + np.flatnonzero(~_compute_quote_states(lines, len(pending_lines) > 0))
            )
            texts = pa.concat_arrays([pending_lines, lines["text"].cast(pa.string())])
            bounds = np.append(0, ends)
            records = pc.binary_join(
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), texts), "\n"
            )
            record_numbers = plan["body_record"] + n_emitted + np.arange(len(ends))
            yield pa.record_batch(
                [record_numbers, lines["file_name"][: len(ends)], records],
                schema=RECORD_SCHEMA,
            )
            pending_lines = texts[int(bounds[-1]) :]
            n_emitted = n_emitted + len(ends)


def edge_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's head and tail lines, with their offset within the block as ``line``."""
    for block in _blocks(batches):
        for offset, lines in block:
            positions = offset + np.arange(len(lines))
            is_edge = (positions < lines["body_start"].to_numpy()) | (
                positions >= lines["body_stop"].to_numpy()
            )
            yield lines.append_column("line", pa.array(positions)).filter(is_edge)


def _blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[tuple[int, pa.RecordBatch]]]:
    """Group batches by block, returning one iterator of ``(line offset, batch)`` pairs per block."""

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["block_id"].to_numpy())) + 1
        return (
            batch[start:stop]
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
        )

    def with_offsets(
        chunks: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        offset = 0
        for chunk in chunks:
            yield offset, chunk
            offset += len(chunk)

    chunks = (chunk for batch in batches for chunk in split_by_block(batch))
    return (
        with_offsets(block)
        for _, block in groupby(chunks, key=lambda chunk: chunk["block_id"][0])
    )


def _first_row(batch: pa.RecordBatch) -> dict:
    return batch[:1].to_pylist()[0]


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted field.

    A line whose two flags are equal resets the state to that value. Any other line preserves or toggles it, so the
    current state is the value at the last reset, XORed with the parity of the toggles since then.
    """
    opens, stays = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset >= 0, (opens ^ toggle_parity)[last_reset], starts_in_quotes)
        ^ toggle_parity
    )
