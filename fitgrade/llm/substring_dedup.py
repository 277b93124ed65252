"""Deduplication of long word sequences using difference-cover anchors, keeping the first occurrence.

A difference cover is a set of residues whose differences take every value modulo a period. For any two positions,
there is therefore a common shift smaller than the period that moves both to cover positions. A phrase of
``window - period + 1`` words, an *anchor*, is hashed only at cover positions, and any two equal windows still contain
an equal anchor at the same offset. Duplicate anchors are then extended in both directions to their enclosing windows,
and only those windows are compared.

A window's hash is several times larger than the word it starts at. To reduce shuffle volume, the extended fragments
are first partitioned by MinHash, which co-locates duplicates and near duplicates in one task; only the first of their
equal windows is shuffled.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.llm.arrays import parent_indices, ranges, text_chunks
from fitgrade.llm.documents import text_bytes, unpack_columns
from fitgrade.llm.execution import save_step, use_small_batches
from fitgrade.llm.hashing import hash_spans
from fitgrade.llm.repeats import (
    KeyedSpans,
    merge_packed_spans,
    find_duplicate_spans,
    extract_candidate_fragments,
    join_spans,
)
from fitgrade.llm.words import WordIndex, remove_word_spans

# Up to this period, exhaustive search finds a minimum cover quickly.
_MAX_SEARCHED_PERIOD = 21


def remove_repeated_windows(
    documents: DataFrame, *, window: int = 20, period: int | None = None
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Windows are compared on the original input, using a
    128-bit hash of their words. Whitespace in the remaining text is preserved. Adds ``n_words`` (before removal) and
    ``n_removed``. ``period`` defaults to two thirds of the window and affects only performance.

    Texts that are null, empty or shorter than a window are unchanged. Null ids sort last, and texts that share an id
    are ordered by hash. Rows with the same id and text count as one document, so they are not deduplicated against
    each other and get the same result. Other columns pass through unless overwritten by an added column. An empty
    input gives an empty result.
    """
    period = max(1, 2 * window // 3) if period is None else period
    if not 1 <= period <= window:
        raise ValueError("The period must be at least 1 and at most the window.")
    use_small_batches(documents.sparkSession)
    find_anchors = partial(
        anchors, window=window, period=period, cover=difference_cover(period)
    )
    fragments = save_step(
        extract_candidate_fragments(documents, find_anchors, _extract_phrases),
        "extended-anchors",
    )
    min_hash_udf = F.arrow_udf(
        lambda texts: _compute_min_hashes(texts, window), "bigint"
    )
    duplicate_spans = find_duplicate_spans(
        fragments,
        partial(_hash_windows, window=window),
        2,
        spare_first=True,
        likeness=min_hash_udf("text"),
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans, "n_words bigint, n_removed bigint, kept binary"
    ).asNondeterministic()
    deduped = join_spans(documents, duplicate_spans).select(
        "row", remove_spans_udf(text_bytes("row.text"), "spans").alias("cut")
    )
    text = F.coalesce(F.col("cut.kept").cast("string"), "row.text")
    return unpack_columns(
        deduped,
        text=text,
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
    )


def difference_cover(period: int) -> list[int]:
    """Return at most about ``2 * sqrt(period)`` residues whose differences take every value modulo ``period``."""
    if period > _MAX_SEARCHED_PERIOD:
        step = isqrt(period - 1) + 1
        return sorted(
            {
                *range(step),
                *(multiple % period for multiple in range(0, period + step, step)),
            }
        )
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return list(
        next(
            cover
            for cover in candidates
            if len({(a - b) % period for a in cover for b in cover}) == period
        )
    )


def anchors(
    texts: list[bytes], window: int, period: int, cover: list[int]
) -> KeyedSpans:
    """Return each anchor's hash and the word span covered by its enclosing windows."""
    words = WordIndex(texts)
    anchor_width = window - period + 1
    n_positions = np.where(words.counts >= window, words.counts - anchor_width + 1, 0)
    positions = ranges(0, n_positions)
    is_covered = np.isin(np.arange(period), cover)[positions % period]
    rows = parent_indices(n_positions)[is_covered]
    positions = positions[is_covered]
    anchor_starts = words.firsts[rows] + positions
    keys = hash_spans(
        words.data, *words.byte_spans(anchor_starts, anchor_starts + anchor_width)
    )
    starts = np.maximum(positions - period + 1, 0)
    return KeyedSpans(
        rows,
        starts,
        np.minimum(positions + window, words.counts[rows]) - starts,
        keys[:, None],
    )


def _extract_phrases(text: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return WordIndex([text]).phrases(starts, stops)


def _hash_windows(texts: list[bytes], window: int) -> KeyedSpans:
    words = WordIndex(texts)
    n_windows = np.maximum(words.counts - window + 1, 0)
    starts = ranges(words.firsts, n_windows)
    keys = np.frombuffer(
        words.digests(starts, starts + window, xxhash.xxh3_128_digest, 0), np.uint64
    )
    return KeyedSpans(
        parent_indices(n_windows),
        ranges(0, n_windows),
        np.full(len(starts), window),
        keys.reshape(-1, 2),
    )


def _compute_min_hashes(texts: pa.Array, window: int) -> pa.Array:
    """Compute the MinHash of each text's windows. Texts that share more windows are more likely to get the same value."""
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    for row_offset, chunk in text_chunks(texts):
        words = WordIndex(chunk)
        n_windows = np.maximum(words.counts - window + 1, 0)
        starts = ranges(words.firsts, n_windows)
        hashes = hash_spans(words.data, *words.byte_spans(starts, starts + window))
        np.minimum.at(
            min_hashes, row_offset + parent_indices(n_windows), hashes.view(np.int64)
        )
    return pa.array(min_hashes)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's spans and return its word count, removed word count and remaining text (null if unchanged)."""
    n_words = np.concatenate(
        [WordIndex(chunk).counts for _, chunk in text_chunks(texts)]
    )
    n_removed = np.zeros_like(n_words)
    remaining_texts = [None] * len(texts)
    for row in np.flatnonzero(spans.is_valid()).tolist():
        starts, stops = merge_packed_spans(spans[row])
        n_removed[row], remaining_texts[row] = (
            stops - starts
        ).sum(), remove_word_spans(texts[row].as_py(), starts, stops)
    columns = {
        "n_words": n_words,
        "n_removed": n_removed,
        "kept": pa.array(remaining_texts, pa.binary()),
    }
    return pa.record_batch(columns).to_struct_array()
