"""Tokenization and training data helpers shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.llm.arrays import lengths_to_offsets, run_start_mask
from fitgrade.llm.documents import text_bytes
from fitgrade.llm.execution import save_step, use_small_batches
from fitgrade.llm.hashing import hash_spans

_BLANK, _SIGN, _LETTER = 0, 1, 2

# UTF-8 sequence length by lead byte for the symbol ranges U+0080 to U+00BF and U+2000 to U+2FFF.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if bytes([byte]).isspace()
        else _LETTER if bytes([byte]).isalnum() or byte > 127 else _SIGN
    )
    for byte in range(256)
)


class Tokens:
    """A batch of UTF-8 texts tokenized into alphanumeric runs and symbol runs.

    Attributes:
        data: The concatenated texts, each followed by a space.
        text_starts: Start offset of each text in ``data``.
        starts, stops: Start and end offsets of each token in ``data``.
        is_word: Whether each token is alphanumeric.
        counts: Number of tokens in each text.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.data = b" ".join([*texts, b""])
        byte_classes = np.frombuffer(
            self.data.translate(_BYTE_CLASSES), np.uint8
        ).copy()
        for lead_byte, n_bytes in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
            symbol_starts = np.flatnonzero(
                np.frombuffer(self.data, np.uint8) == lead_byte
            )
            for offset in range(n_bytes):
                symbol_starts = symbol_starts[
                    byte_classes[symbol_starts + offset] != _BLANK
                ]
                byte_classes[symbol_starts + offset] = _SIGN
        run_starts = np.flatnonzero(run_start_mask(byte_classes))
        token_runs = np.flatnonzero(byte_classes[run_starts] != _BLANK)
        self.starts = run_starts[token_runs]
        self.stops = run_starts[token_runs + 1]
        self.is_word = byte_classes[self.starts] == _LETTER
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))

    def hashes(self, n_bytes: int | None = None) -> np.ndarray:
        """Hash each token, or its first ``n_bytes`` bytes, after lowercasing ASCII letters."""
        stops = np.minimum(self.stops, self.starts + n_bytes) if n_bytes else self.stops
        return hash_spans(self.data.lower(), self.starts, stops)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def labelled_texts(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids and return each distinct binary ``text`` with its mean ``label``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null id or a label other than 0 or 1 are ignored. The ids
    with the smallest hashes are selected, so the sample is deterministic and small enough to broadcast.
    """
    use_small_batches(documents.sparkSession)
    valid_df = labels.select("doc_id", F.col("label").cast("double")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    mean_label = F.avg("label").alias("label")
    sample_df = (
        valid_df.groupBy("doc_id")
        .agg(mean_label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts_df = documents.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    return save_step(texts_df.groupBy("text").agg(mean_label), "labelled-texts")
