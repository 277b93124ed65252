"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader (FTRL).

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). They are
sequential, so each task trains on one shard of the labelled texts, and the shards' weights are averaged.

Features are n-grams of words and word shapes (capitalization, digits, symbols, repetition). Shapes let patterns
learned from a few labels, such as all caps, keyword stuffing or navigation menus, generalize to unseen words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.llm.arrays import parent_indices, run_start_mask, text_chunks
from fitgrade.llm.documents import pack_columns, text_bytes, unpack_columns
from fitgrade.llm.execution import use_small_batches
from fitgrade.llm.hashing import mix64, top_bits
from fitgrade.llm.learning import Tokens, labelled_texts, sigmoid

# Maps each byte of a word to its character class: uppercase, digit, or any other letter.
_SHAPES = bytes(
    ord("A" if bytes([byte]).isupper() else "0" if bytes([byte]).isdigit() else "a")
    for byte in range(256)
)


@dataclass(frozen=True)
class QualitySettings:
    """Feature extraction settings and training hyperparameters.

    Attributes:
        hash_bits: The model has ``2 ** hash_bits`` weights, which bounds its broadcast size.
        longest_ngram: Maximum n-gram length in words.
        max_training_rows: Maximum number of labelled ids to train on.
        shard_rows, shard_bytes: Approximate limits on the texts and bytes that one task trains on.
        epochs: Number of passes over each shard.
        alpha, beta: A weight's learning rate is ``alpha / (beta + sqrt(sum of its squared gradients))``.
        l1, l2: Regularization strengths. L1 keeps the weights of rare n-grams at exactly 0.
    """

    hash_bits: int = 20
    longest_ngram: int = 2
    max_training_rows: int = 50_000
    shard_rows: int = 2000
    shard_bytes: int = 16 << 20
    epochs: int = 5
    alpha: float = 4.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01


DEFAULT_SETTINGS = QualitySettings()


@dataclass(frozen=True)
class QualityModel:
    """Non-zero weights by feature index. The index after the last hashed feature is the intercept."""

    features: np.ndarray
    weights: np.ndarray
    settings: QualitySettings


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = DEFAULT_SETTINGS,
) -> QualityModel:
    """Train deterministically on the texts labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Duplicate texts count once, with their mean label. Null labels and ids are ignored. With no labelled texts,
    the model has no weights and scores everything 0.5.
    """
    texts_df = labelled_texts(documents, labels, settings.max_training_rows)
    n_texts, n_bytes = texts_df.select(F.count("*"), F.sum(F.length("text"))).first()
    n_shards = max(
        1,
        ceil(n_texts / settings.shard_rows),
        ceil((n_bytes or 0) / settings.shard_bytes),
    )
    shard = F.pmod(F.xxhash64("text"), F.lit(n_shards))

    def train_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("text")
        weights = fit_ftrl(
            list(_iter_examples(table["text"], settings)),
            table["label"].to_numpy(),
            settings,
        )
        nonzero = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero, "weight": weights[nonzero] * table.num_rows / n_texts}
        )

    shard_weights_df = (
        texts_df.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(train_shard, "feature long, weight double")
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    total = F.sum(F.col("weight").cast("decimal(28, 15)")).cast("double")
    features, weights = (
        shard_weights_df.groupBy("feature")
        .agg(total)
        .toArrow()
        .sort_by("feature")
        .columns
    )
    return QualityModel(features.to_numpy(), weights.to_numpy(), settings)


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, computed over the full ``text``.

    Texts that are null or have no tokens get the intercept's score. Scores depend only on the text, not on ids or
    duplicate rows. Other columns pass through, except an existing ``score``. Empty input produces empty output.
    """
    use_small_batches(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    settings = model.settings

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.bincount(
            *broadcast_model.value, minlength=2**settings.hash_bits + 1
        )
        for texts in batches:
            matrices = (
                ngram_features(chunk, settings) for _, chunk in text_chunks(texts)
            )
            logits = [
                np.bincount(rows, weights[features] * values)
                for rows, features, values in matrices
            ]
            yield pa.array(sigmoid(np.concatenate(logits)))

    # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
    scored_df = pack_columns(
        documents, score_texts.asNondeterministic()(text_bytes()).alias("score")
    )
    return unpack_columns(scored_df, score=F.col("score"))


def ngram_features(
    texts: list[bytes], settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format as ``(rows, features, values)``, sorted by row.

    Each value is ``sqrt(n-gram count / token count)``, so text length does not bias the score.
    """
    tokens, n_bits = Tokens(texts), settings.hash_bits
    token_hashes = tokens.hashes()
    row_keys = parent_indices(tokens.counts) << n_bits + 1
    keys = [np.arange(len(texts)) << n_bits + 1 | 1 << n_bits]
    for unigrams in (token_hashes, _hash_token_shapes(tokens, token_hashes)):
        ngrams = unigrams
        for offset in range(settings.longest_ngram):
            if offset:
                ngrams = mix64(ngrams[:-1] * np.uint64(3) + unigrams[offset:])
            is_same_text = row_keys[offset:] == row_keys[: len(ngrams)]
            keys.append((row_keys[offset:] | top_bits(ngrams, n_bits))[is_same_text])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    rows = keys[run_starts] >> n_bits + 1
    features = keys[run_starts] & (2 << n_bits) - 1
    values = np.sqrt(
        np.diff(run_starts, append=len(keys)) / np.maximum(tokens.counts, 1)[rows]
    )
    return rows, features, np.where(features == 1 << n_bits, 1.0, values)


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    settings: QualitySettings,
) -> np.ndarray:
    """Fit weights with FTRL, shuffling every epoch. Each example is a pair of distinct features and their values."""
    linear_acc, squared_acc = np.zeros((2, 2**settings.hash_bits + 1))

    def compute_weights(linear: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (linear.clip(-settings.l1, settings.l1) - linear) / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    for epoch in range(settings.epochs):
        for row in np.random.default_rng(epoch).permutation(len(examples)).tolist():
            features, values = examples[row]
            linear, squared = linear_acc[features], squared_acc[features]
            grad_norm = np.sqrt(squared)
            weights = compute_weights(linear, grad_norm)
            gradient = (sigmoid(weights @ values) - labels[row]) * values
            squared_acc[features] = squared = squared + gradient**2
            linear_acc[features] = (
                linear
                + gradient
                - (np.sqrt(squared) - grad_norm) / settings.alpha * weights
            )
    return compute_weights(linear_acc, np.sqrt(squared_acc))


def _hash_token_shapes(tokens: Tokens, token_hashes: np.ndarray) -> np.ndarray:
    """Hash each token's shape (a word's first and last character classes, or the symbol itself) and a repeat flag."""
    byte_classes = np.frombuffer(tokens.data.translate(_SHAPES), np.uint8)
    word_shapes = (
        byte_classes[tokens.starts].astype(np.uint64) << np.uint64(8)
        | byte_classes[tokens.stops - 1]
    )
    token_keys = token_hashes + parent_indices(tokens.counts).view(np.uint64)
    is_repeat = ~run_start_mask(token_keys)
    is_repeat[2:] |= token_keys[2:] == token_keys[:-2]
    return mix64(
        np.where(tokens.is_word, word_shapes, token_hashes) << np.uint64(1) | is_repeat
    )


def _iter_examples(
    texts: pa.ChunkedArray, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, chunk in text_chunks(texts):
        rows, features, values = ngram_features(chunk, settings)
        row_splits = np.flatnonzero(run_start_mask(rows))[1:]
        yield from zip(
            np.split(features, row_splits), np.split(values, row_splits), strict=True
        )
