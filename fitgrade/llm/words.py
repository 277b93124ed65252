"""Whitespace tokenization. Words are delimited by space, tab, line feed, vertical tab, form feed or carriage return."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitgrade.llm.arrays import lengths_to_offsets

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_DIGEST_BATCH_SIZE = 1 << 16


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("bigint")


def truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate a text to its first ``n_words`` words, preserving the original whitespace."""
    tokens = F.split(text, f"(?=[{_WHITESPACE_CHARS}])(?<![{_WHITESPACE_CHARS}])")
    return F.array_join(F.slice(tokens, 1, n_words.cast("int")), "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim the text, returning an empty string for null."""
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")),
            f"[{_WHITESPACE_CHARS}](?:[{_WHITESPACE_CHARS}]+|(?<! ))",
            " ",
        )
    )


def remove_word_spans(
    text: bytes, span_starts: np.ndarray, span_ends: np.ndarray
) -> bytes:
    """Remove sorted, non-overlapping word spans and their trailing whitespace.

    If the last span ends the text, the whitespace before it is removed too.
    """
    is_whitespace = np.frombuffer(
        b" " + text.translate(_WHITESPACE_TO_SPACES), np.uint8
    ) == ord(" ")
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    retained_ranges = zip(
        [0, *offsets[span_ends].tolist()],
        [*offsets[span_starts].tolist(), len(text)],
        strict=True,
    )
    result = b"".join(text[start:end] for start, end in retained_ranges)
    return result.rstrip() if offsets[span_ends[-1]] == len(text) else result


def _normalize_word_separators(text: bytes) -> bytes:
    text = text.translate(_WHITESPACE_TO_SPACES) + b" "
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text.lstrip(b" ")


class WordIndex:
    """A zero-based index of the words across a batch of texts.

    Attributes:
        firsts: The index of each text's first word.
        counts: The word count of each text.
        data: All words concatenated, each followed by one space.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        normalized = [_normalize_word_separators(text) for text in texts]
        self.data = b"".join(normalized)
        self._starts = np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" ")) + 1]
        )
        bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) for text in normalized])
        )
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

    def byte_spans(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word spans to start and end byte offsets in ``data``."""
        return self._starts[span_starts], self._starts[span_ends] - 1

    def phrases(self, span_starts: np.ndarray, span_ends: np.ndarray) -> list[bytes]:
        """Return the space-separated text of each half-open word span."""
        data, (byte_starts, byte_ends) = self.data, self.byte_spans(
            span_starts, span_ends
        )
        return [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
        ]

    def digests(
        self,
        span_starts: np.ndarray,
        span_ends: np.ndarray,
        hash_fn: Callable[[bytes, int], bytes],
        seed: int,
    ) -> bytes:
        """Hash each word span with the given seed and concatenate the digests."""
        batches = (
            slice(offset, offset + _DIGEST_BATCH_SIZE)
            for offset in range(0, len(span_starts), _DIGEST_BATCH_SIZE)
        )
        return b"".join(
            b"".join(
                [
                    hash_fn(phrase, seed)
                    for phrase in self.phrases(span_starts[batch], span_ends[batch])
                ]
            )
            for batch in batches
        )
