"""Skew-tolerant detection of corpus spans with duplicate keys.

A *fragment* is a row holding a document key, a ``start`` offset in that document, and the ``text`` from that offset
as bytes. Offsets are in bytes or words, as chosen by the caller. A span is packed into one integer, with its start
in the high bits and its length in the low bits.

Duplicate keys within a batch of fragments are resolved locally, and only their first occurrences are compared across
batches. Later occurrences are merged into one span per passage and salted before the shuffle, so a passage that
appears in every document does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitgrade.llm.arrays import (
    merge_spans,
    index_within_run,
    run_start_mask,
    text_chunks,
)
from fitgrade.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    select_keyed_texts,
    pack_columns,
)
from fitgrade.llm.execution import save_step

_LENGTH_BITS = 32
_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
_FRAGMENT_SCHEMA = pa.schema(
    dict.fromkeys(_POSITION_COLUMNS, pa.int64()) | {"text": pa.binary()}
)


class KeyedSpans(NamedTuple):
    """Ordered spans as parallel arrays: source text index, start offset, length, and a row of 64-bit hashes."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray


SpanFinder = Callable[[list[bytes]], KeyedSpans]


def pack_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each span into a single integer that sorts by start offset."""
    return starts << _LENGTH_BITS | lengths


def merge_packed_spans(spans: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed spans into maximal contiguous intervals and return their start and stop offsets."""
    starts, lengths = np.divmod(spans.values.to_numpy(), 1 << _LENGTH_BITS)
    return merge_spans(starts, starts + lengths)


def find_duplicate_spans(
    fragments: DataFrame,
    find_spans: SpanFinder,
    n_hashes: int,
    *,
    spare_first: bool,
    likeness: Column | None = None,
) -> DataFrame:
    """Return document keys and spans covering every occurrence of a key that ``find_spans`` emits more than once.

    If ``spare_first`` is set, the earliest occurrence of each key is excluded.

    ``likeness`` is an optional partition key that co-locates similar fragments, so that more duplicates are resolved
    within a batch. It affects shuffle volume, but not which positions are covered.
    """
    hash_columns = [f"hash_{i}" for i in range(n_hashes)]
    output_columns = [*hash_columns, "salt", *DOC_KEY_COLUMNS, "span"]

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sort by position so that a key's first occurrence in the batch is also its earliest.
            batch = batch.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
            rows, starts, lengths, keys = find_spans_in_batch(batch["text"], find_spans)
            keys = keys.view(np.int64).T
            salts = _salts(keys, n_unsalted=1 if spare_first else 2)
            indices, lengths = _merge_resolved_spans(
                rows, starts, lengths, is_settled=salts > 0
            )
            rows, starts, keys, salts = (
                rows[indices],
                starts[indices],
                keys[:, indices],
                salts[indices],
            )
            spans = pack_spans(batch["start"].to_numpy()[rows] + starts, lengths)
            yield pa.record_batch(
                [
                    *keys,
                    salts,
                    *(batch[name].take(rows) for name in DOC_KEY_COLUMNS),
                    spans,
                ],
                output_columns,
            )

    sorted_fragments = _sort_fragments_within_partitions(
        fragments.select(_FRAGMENT_SCHEMA.names), likeness
    )
    occurrences = sorted_fragments.mapInArrow(
        emit_occurrences, ", ".join(f"{name} bigint" for name in output_columns)
    )
    key_window = Window.partitionBy(*hash_columns, "salt")
    n_occurrences = (
        F.rank().over(key_window.orderBy(*DOC_KEY_COLUMNS, "span"))
        if spare_first
        else F.count("*").over(key_window)
    )
    return (
        occurrences.withColumn("n_met", n_occurrences)
        .where("salt > 0 OR n_met > 1")
        .select(*DOC_KEY_COLUMNS, "span")
    )


def extract_candidate_fragments(
    documents: DataFrame,
    find_anchors: SpanFinder,
    slice_text: Callable[[bytes, np.ndarray, np.ndarray], list[bytes]],
) -> DataFrame:
    """Extract the fragments covered by duplicate anchors' spans; ``slice_text`` slices a text by starts and stops."""
    texts = select_keyed_texts(documents)
    full_texts = texts.withColumn("start", F.lit(0).cast("bigint"))
    candidate_spans = _group_spans_by_document(
        find_duplicate_spans(full_texts, find_anchors, 1, spare_first=False)
    )

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            intervals = [merge_packed_spans(spans) for spans in batch["spans"]]
            rows = np.repeat(
                np.arange(len(batch)), [len(starts) for starts, _ in intervals]
            )
            parts = [
                part
                for text, bounds in zip(batch["text"], intervals, strict=True)
                for part in slice_text(text.as_py(), *bounds)
            ]
            starts = np.concatenate([starts for starts, _ in intervals])
            yield pa.record_batch(
                [*(batch[name].take(rows) for name in DOC_KEY_COLUMNS), starts, parts],
                schema=_FRAGMENT_SCHEMA,
            )

    return (
        texts.dropDuplicates(DOC_KEY_COLUMNS)
        .join(candidate_spans, DOC_KEY_COLUMNS)
        .mapInArrow(extract_fragments, from_arrow_schema(_FRAGMENT_SCHEMA))
    )


def join_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join each packed document ``row`` to its list of ``spans``, which is null if it has none."""
    return pack_columns(documents, *key_columns()).join(
        _group_spans_by_document(spans), DOC_KEY_COLUMNS, "left"
    )


def find_spans_in_batch(texts: pa.Array, find_spans: SpanFinder) -> KeyedSpans:
    """Apply ``find_spans`` to a non-empty array of texts in chunks and concatenate the results."""
    parts = [
        (spans := find_spans(chunk))._replace(rows=spans.rows + row_offset)
        for row_offset, chunk in text_chunks(texts)
    ]
    return KeyedSpans(*map(np.concatenate, zip(*parts, strict=True)))


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return save_step(
        spans.groupBy(DOC_KEY_COLUMNS).agg(F.collect_set("span").alias("spans")),
        "spans",
    )


def _sort_fragments_within_partitions(
    fragments: DataFrame, likeness: Column | None
) -> DataFrame:
    """Sort each partition deterministically, so that a retried task resolves the same spans with the same salts."""
    if likeness is None:
        return fragments.sortWithinPartitions(_POSITION_COLUMNS)
    # Unlike a repartition, a rebalance lets Spark split a partition skewed by a very common passage.
    rebalanced = fragments.withColumn("likeness", likeness).hint(
        "rebalance", "likeness"
    )
    return rebalanced.sortWithinPartitions("likeness", *_POSITION_COLUMNS).drop(
        "likeness"
    )


def _merge_resolved_spans(
    rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray, is_settled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each run of overlapping, locally resolved spans and return the remaining spans' indices and lengths."""
    stops = starts + lengths
    extends_previous = ~run_start_mask(rows) & is_settled
    extends_previous[1:] &= is_settled[:-1] & (starts[1:] <= stops[:-1])
    first_indices = np.flatnonzero(~extends_previous)
    return (
        first_indices,
        np.maximum.reduceat(stops, first_indices) - starts[first_indices],
    )


def _salts(keys: np.ndarray, n_unsalted: int) -> np.ndarray:
    """Assign salt 0 to the first ``n_unsalted`` occurrences of each key, and 1, 2, ... to the rest."""
    order = np.argsort(keys[0], kind="stable")
    salts = np.empty_like(order)
    salts[order] = index_within_run(
        np.logical_or.reduce([run_start_mask(key_part[order]) for key_part in keys])
    )
    return np.maximum(salts - n_unsalted + 1, 0)
