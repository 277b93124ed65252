"""Exact substring deduplication using suffix arrays over shards of the corpus.

The corpus is sharded by content, so all occurrences of a substring land in the same shard. Each sliding window of
the given length is keyed by its *minimizer*, the shorter substring with the smallest hash. Consecutive windows that
share a minimizer form a *piece*. A window with a unique minimizer cannot repeat and is filtered out before sharding.

A hot minimizer, one with too many pieces for a single shard, is split. Its pieces are deduplicated and then re-keyed
with progressively wider minimizers, up to the full window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitgrade.llm.arrays import (
    CHUNK_BYTES,
    to_list_array,
    flatten_binary_array,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from fitgrade.llm.documents import DOC_KEY_COLUMNS, text_bytes, unpack_columns
from fitgrade.llm.execution import save_step, use_small_batches
from fitgrade.llm.hashing import RollingHash
from fitgrade.llm.repeats import (
    KeyedSpans,
    merge_packed_spans,
    find_spans_in_batch,
    pack_spans,
    find_duplicate_spans,
    extract_candidate_fragments,
    join_spans,
)
from fitgrade.llm.suffix_array import build_plcp_array, build_suffix_array
from fitgrade.operators.joins import lookup_join
from fitgrade.sizing import fits_broadcast

_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(["minimizer", *DOC_KEY_COLUMNS, "start"], pa.int64())
    | {"text": pa.binary()}
)
_SPAN_SCHEMA = pa.schema(dict.fromkeys([*DOC_KEY_COLUMNS, "span"], pa.int64()))

# Each splitting pass divides the number of candidate minimizer positions per window by this factor.
_NARROWING = 7
_PIECE_BATCH_SIZE = 4096


def remove_repeated_bytes(
    documents: DataFrame, *, length: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches are computed on the original
    input and never cross document boundaries. Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans``
    (``start``, ``stop``) and ``kept_bytes``, which may contain partial multi-byte characters. ``shard_bytes`` affects
    only performance.

    Null, empty and too-short texts are left unchanged. Ids are used only to distinguish documents and may be null or
    non-unique. Rows with the same id and text count as one document rather than as repeats, and all get the same
    result. Other columns are preserved unless an added column has the same name. Empty input gives empty output.
    """
    if length < 1:
        raise ValueError("The length must be at least 1.")
    use_small_batches(documents.sparkSession)
    remove_udf = F.arrow_udf(
        _remove_spans, "kept binary, spans array<struct<start: bigint, stop: bigint>>"
    ).asNondeterministic()
    text = text_bytes("row.text")
    spans_df = join_spans(
        documents, _find_spans_to_remove(documents, length, shard_bytes)
    )
    spans_df = spans_df.select(
        "row", remove_udf(F.when(F.isnotnull("spans"), text), "spans").alias("cut")
    )
    n_bytes = F.length(text).cast("bigint")
    kept_bytes = F.coalesce("cut.kept", text)
    n_removed = n_bytes - F.length(kept_bytes)
    return unpack_columns(
        spans_df,
        n_bytes=n_bytes,
        n_removed=n_removed,
        removed_spans=F.col("cut.spans"),
        kept_bytes=kept_bytes,
    )


def split_by_minimizer(
    texts: list[bytes], length: int, width: int
) -> tuple[KeyedSpans, np.ndarray]:
    """Split texts into pieces keyed by minimizers of ``width`` bytes.

    Returns the pieces and a mask of those that contain their minimizer more than once. Every window belongs to
    exactly one piece. Long texts are processed in overlapping blocks.
    """
    blocks = [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(0, len(text) - length + 1, CHUNK_BYTES)
    ]
    batch_ids = np.cumsum(
        [min(len(texts[row]) - pos, CHUNK_BYTES) for row, pos in blocks]
    ) // (2 * CHUNK_BYTES)
    parts = []
    for batch in np.split(
        np.array(blocks, np.int64).reshape(-1, 2),
        np.flatnonzero(run_start_mask(batch_ids))[1:],
    ):
        block_texts = [
            texts[row][pos : pos + CHUNK_BYTES + length - 1]
            for row, pos in batch.tolist()
        ]
        block_ids, starts, *rest = _split_blocks_by_minimizer(
            block_texts, length, width
        )
        parts.append((batch[block_ids, 0], batch[block_ids, 1] + starts, *rest))
    *spans, has_repeat = map(np.concatenate, zip(*parts, strict=True))
    return KeyedSpans(*spans), has_repeat


def find_repeats_in_shard(
    data: bytes, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each run of repeated windows in a buffer of concatenated pieces."""
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(build_plcp_array(data, suffix_array)[suffix_array] < length)
    is_valid_start = np.zeros(len(data), bool)
    is_valid_start[ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    valid_ranks = np.flatnonzero(is_valid_start[suffix_array])
    starts = np.sort(
        suffix_array[
            valid_ranks[np.bincount(group_ids[valid_ranks])[group_ids[valid_ranks]] > 1]
        ]
    )
    is_run_start = run_start_mask(starts - np.arange(len(starts))) | run_start_mask(
        np.searchsorted(offsets, starts, "right")
    )
    return starts[is_run_start], starts[np.roll(is_run_start, -1)] + length


def _find_spans_to_remove(
    documents: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the document key and ``span`` of every byte range to remove."""
    widths = list(_minimizer_widths(length))
    fragments = extract_candidate_fragments(
        documents, partial(_find_anchors, length=length, width=widths[0]), _slice_text
    )
    max_pieces = max(2, shard_bytes // (4 * length))
    shard_dfs, duplicate_dfs = [], []
    for width in widths:
        extract_pieces = partial(_extract_pieces, length=length, width=width)
        pieces = save_step(
            fragments.mapInArrow(extract_pieces, from_arrow_schema(_PIECE_SCHEMA)),
            "pieces",
        )
        hot_keys = save_step(
            pieces.groupBy("minimizer").count().where(F.col("count") > max_pieces),
            "crowded",
        )
        if hot_keys.isEmpty():
            shard_dfs.append(pieces)
            break
        pieces = lookup_join(pieces, hot_keys, ["minimizer"])
        if not fits_broadcast(hot_keys):
            # Materialize the join so the three consumers below do not each repeat its shuffle.
            pieces = save_step(pieces, "counted-pieces")
        shard_dfs.append(pieces.where(F.isnull("count")).drop("count"))
        pieces = pieces.where(F.isnotnull("count")).drop("count")
        duplicate_dfs.append(
            save_step(
                find_duplicate_spans(pieces, _hash_whole_pieces, 2, spare_first=False),
                "copied-pieces",
            )
        )
        first = F.min(F.struct(*DOC_KEY_COLUMNS, "start", "text")).alias("first")
        fragments = pieces.groupBy(F.sha2("text", 256)).agg(first).select("first.*")

    sorted_df = (
        reduce(DataFrame.unionByName, shard_dfs)
        .repartition("minimizer")
        .sortWithinPartitions("minimizer")
    )
    search_shards = partial(_search_shards, length=length, shard_bytes=shard_bytes)
    return reduce(
        DataFrame.unionByName,
        duplicate_dfs,
        sorted_df.mapInArrow(search_shards, from_arrow_schema(_SPAN_SCHEMA)),
    )


def _minimizer_widths(length: int) -> Iterator[int]:
    """Yield increasing minimizer widths, from a third of the window length up to the full length."""
    slack = 2 * length // 3
    while slack:
        yield length - slack
        slack //= _NARROWING
    yield length


def _split_blocks_by_minimizer(
    blocks: list[bytes], length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's block index, start, length and minimizer, and whether the minimizer repeats within it."""
    offsets = lengths_to_offsets([len(block) for block in blocks])
    hashes = RollingHash(np.frombuffer(b"".join(blocks), np.uint8)).of(
        slice(None, -width), slice(width, None)
    )
    # Pack each hash's position into its low bits, so the sliding-window minimum also gives the argmin.
    pos_mask = np.uint64((1 << (4 * (CHUNK_BYTES + length)).bit_length()) - 1)
    minima = hashes & ~pos_mask | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_positions = length - width + 1
    while step := min(n_covered, n_positions - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    positions = (minima & pos_mask).view(np.int64)

    is_boundary = np.append(run_start_mask(hashes[positions]), True)
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - length + 1] = True
    bounds = np.flatnonzero(is_boundary)
    # Only periodic text produces long runs of the same minimizer. Split those runs to bound the piece size.
    n_splits = -(-np.diff(bounds) // n_positions)
    first_pos = np.repeat(bounds[:-1], n_splits) + ranges(0, n_splits) * n_positions
    last_pos = np.minimum(first_pos + n_positions, np.repeat(bounds[1:], n_splits)) - 1
    block_ids = np.searchsorted(offsets, first_pos, "right") - 1
    block_ids, first_pos, last_pos = (
        arr[last_pos + length <= offsets[block_ids + 1]]
        for arr in (block_ids, first_pos, last_pos)
    )
    keys = hashes[positions[first_pos], None]
    has_repeat = positions[first_pos] != positions[last_pos]
    return (
        block_ids,
        first_pos - offsets[block_ids],
        last_pos + length - first_pos,
        keys,
        has_repeat,
    )


def _find_anchors(texts: list[bytes], length: int, width: int) -> KeyedSpans:
    """Return pieces keyed by minimizer, emitting a piece twice if it may contain an internal repeat."""
    pieces, has_repeat = split_by_minimizer(texts, length, width)
    return KeyedSpans(*(np.repeat(values, 1 + has_repeat, axis=0) for values in pieces))


def _slice_text(text: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [
        text[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]


def _hash_whole_pieces(texts: list[bytes]) -> KeyedSpans:
    keys = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, texts)), np.uint64
    ).reshape(-1, 2)
    return KeyedSpans(
        np.arange(len(texts)),
        np.zeros(len(texts), np.int64),
        np.array(list(map(len, texts))),
        keys,
    )


def _extract_pieces(
    fragments: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in fragments:
        pieces = find_spans_in_batch(
            batch["text"], lambda texts: split_by_minimizer(texts, length, width)[0]
        )
        data, offsets = flatten_binary_array(batch["text"])
        data = data.tobytes()
        for batch_start in range(0, len(pieces.rows), _PIECE_BATCH_SIZE):
            rows, starts, lengths, keys = (
                values[batch_start : batch_start + _PIECE_BATCH_SIZE]
                for values in pieces
            )
            texts = _slice_text(
                data, offsets[rows] + starts, offsets[rows] + starts + lengths
            )
            locations = [
                *(batch[name].take(rows) for name in DOC_KEY_COLUMNS),
                batch["start"].to_numpy()[rows] + starts,
            ]
            yield pa.record_batch(
                [keys.ravel().view(np.int64), *locations, texts], schema=_PIECE_SCHEMA
            )


def _rebatch_by_minimizer(
    pieces: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by minimizer to about ``target_bytes``, keeping each minimizer in a single batch."""
    remainder = []
    for batch in pieces:
        batch = pa.concat_batches([*remainder, batch])
        group_starts = np.flatnonzero(run_start_mask(batch["minimizer"].to_numpy()))
        bounds = group_starts[
            run_start_mask(
                flatten_binary_array(batch["text"])[1][group_starts] // target_bytes
            )
        ].tolist()
        yield from (batch[start:stop] for start, stop in pairwise(bounds))
        remainder = [batch[bounds[-1] :]]
    yield from remainder


def _search_shards(
    pieces: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    shard = []
    for batch in _rebatch_by_minimizer(pieces, shard_bytes // 4 + 1):
        text_ids = batch["text"].dictionary_encode().indices.to_numpy()
        group_ids = np.cumsum(run_start_mask(batch["minimizer"].to_numpy()))
        n_copies = np.bincount(text_ids)[text_ids]
        group_sizes = np.bincount(group_ids)[group_ids]
        # Exact duplicates are removed in full. Index one copy, and only if a different piece could match it.
        duplicates = batch.filter(n_copies > 1)
        yield _build_span_batch(
            duplicates, 0, np.diff(flatten_binary_array(duplicates["text"])[1])
        )
        distinct_rows = np.unique(text_ids, return_index=True)[1]
        shard.append(
            batch.take(
                distinct_rows[
                    ((n_copies == 1) | (n_copies < group_sizes))[distinct_rows]
                ]
            )
        )
        if sum(part["text"].nbytes for part in shard) >= shard_bytes:
            yield _search_shard(pa.concat_batches(shard), length)
            shard = []
    if shard:
        yield _search_shard(pa.concat_batches(shard), length)


def _search_shard(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = flatten_binary_array(shard["text"])
    starts, stops = find_repeats_in_shard(data.tobytes(), offsets, length)
    rows = np.searchsorted(offsets, starts, "right") - 1
    return _build_span_batch(
        shard.drop_columns("text").take(rows), starts - offsets[rows], stops - starts
    )


def _build_span_batch(
    pieces: pa.RecordBatch, relative_starts: np.ndarray | int, lengths: np.ndarray
) -> pa.RecordBatch:
    spans = pack_spans(pieces["start"].to_numpy() + relative_starts, lengths)
    return pa.record_batch(
        [*(pieces[name] for name in DOC_KEY_COLUMNS), spans], schema=_SPAN_SCHEMA
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the remaining bytes and the merged removed spans for each text that has spans."""
    kept_bytes = [None] * len(texts)
    n_spans = np.zeros(len(texts), np.int64)
    merged_spans = [np.empty((2, 0), np.int64)]
    for row in np.flatnonzero(spans.is_valid()).tolist():
        text, (starts, stops) = texts[row].as_py(), merge_packed_spans(spans[row])
        kept_bytes[row], n_spans[row] = b"".join(
            _slice_text(text, np.append(0, stops), np.append(starts, len(text)))
        ), len(starts)
        merged_spans.append(np.stack([starts, stops]))
    removed = to_list_array(
        pa.StructArray.from_arrays(list(np.hstack(merged_spans)), ["start", "stop"]),
        lengths_to_offsets(n_spans),
    )
    return pa.StructArray.from_arrays(
        [pa.array(kept_bytes, pa.binary()), removed], ["kept", "spans"]
    )
