"""Detect toxic passages as maximal-scoring segments of token log-odds.

A token's score is the log-odds of its word or stem in toxic versus clean texts, under a Dirichlet prior (Monroe,
Colaresi and Quinn, "Fightin' Words", 2008). One linear scan finds every maximal-scoring segment of a text (Ruzzo
and Tompa, ISMB 1999). In clean text these segments occur at a constant rate with exponentially distributed scores, so
the top score follows an extreme-value distribution (Karlin and Altschul, PNAS 1990). This null model determines which
segments are significant for the text's length, and their total ``surprise`` is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fitgrade.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    text_chunks,
)
from fitgrade.llm.documents import pack_columns, text_bytes, unpack_columns
from fitgrade.llm.execution import save_step, use_small_batches
from fitgrade.llm.hashing import mix64, top_bits
from fitgrade.llm.learning import Tokens, labelled_texts, sigmoid

# Row indices into the lexicon's score matrix. A training text's label selects its row of leave-one-out scores.
_WITHOUT_A_CLEAN_TEXT = 0
_WITHOUT_A_TOXIC_TEXT = 1
_FOR_NEW_TEXTS = 2

# Prior mean of the calibration intercept and slope, under which a text with no passages is classified as clean.
_DEFAULT_CURVE = (-3.0, 2.0)

_SEGMENT = pa.struct(
    {"start": pa.int64(), "stop": pa.int64(), "log_odds": pa.float64()}
)
_SCAN = pa.struct({"n_tokens": pa.int64(), "segments": pa.list_(_SEGMENT)})


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for learning token scores.

    Attributes:
        hash_bits: Words and stems are hashed into ``2 ** hash_bits`` buckets, bounding the broadcast lexicon's size.
        stem_bytes: Length in bytes of the prefix used as a word's stem, which generalizes to unseen word forms.
        prior_texts: Strength of the Dirichlet prior, as a pseudo-count of texts that use a word at the same rate in
            both classes.
        min_evidence: Minimum likelihood-ratio statistic for a word's association with toxic texts to be significant.
        margin: Amount subtracted from each word's log-odds, so weak associations cannot accumulate in a long text.
        token_cost: Per-token penalty on a segment's score, which limits how sparse a passage's toxic tokens can be.
        max_training_rows: Maximum number of labelled ids to train on.
    """

    hash_bits: int = 22
    stem_bytes: int = 5
    prior_texts: float = 10.0
    min_evidence: float = 12.0
    margin: float = 1.5
    token_cost: float = 0.02
    max_training_rows: int = 100_000


DEFAULT_SETTINGS = ToxicitySettings()


@dataclass(frozen=True)
class Lexicon:
    """Hash buckets associated with toxic texts, and their scores: two leave-one-out rows and one for inference."""

    buckets: np.ndarray
    scores: np.ndarray
    settings: ToxicitySettings


@dataclass(frozen=True)
class SegmentNullModel:
    """Null model that expects ``rate * n * exp(-decay * s)`` segments scoring at least ``s`` in ``n`` clean tokens."""

    rate: float
    decay: float

    def passages(self, scan: Column) -> Column:
        """Return segments with an E-value below 1 for the text's length, adding ``surprise`` (negative log E-value)."""
        log_expected = F.log(self.rate * (scan["n_tokens"] + 1))
        scored_segments = F.transform(
            scan["segments"],
            lambda segment: segment.withField(
                "surprise", self.decay * segment["log_odds"] - log_expected
            ),
        )
        return F.filter(scored_segments, lambda segment: segment["surprise"] > 0)


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the segment null model, and the logistic calibration from evidence to probability."""

    lexicon: Lexicon
    chance: SegmentNullModel
    intercept: float
    slope: float


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = DEFAULT_SETTINGS,
) -> ToxicityModel:
    """Train a model on the texts that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or clean (0).

    Calibration uses leave-one-out scores. Duplicate texts count once, as toxic if at least half of their labels are
    toxic. Null labels and ids are ignored. Unless both classes are present, the model never detects a passage.
    """
    texts = labelled_texts(documents, labels, settings.max_training_rows)
    texts = texts.withColumn("label", (F.col("label") >= 0.5).cast("int"))
    lexicon = _fit_lexicon(texts, settings)
    scan = _scan(documents.sparkSession, lexicon, F.col("text"), F.col("label"))
    scans = save_step(texts.select("label", scan.alias("scan")), "labelled-scans")

    # Smooth with one pseudo-segment of score 1, so the estimates stay finite when clean texts have no segments.
    n_tokens, n_segments, total_score = (
        scans.where("label = 0")
        .select(
            F.sum("scan.n_tokens"),
            F.sum(F.array_size("scan.segments")),
            _decimal_sum("scan.segments.log_odds"),
        )
        .first()
    )
    n_segments = (n_segments or 0) + 1
    null_model = SegmentNullModel(
        rate=n_segments / ((n_tokens or 0) + 1),
        decay=n_segments / (float(total_score or 0) + 1),
    )

    evidence = F.round(_evidence(null_model.passages(F.col("scan"))), 2).alias(
        "evidence"
    )
    histogram = scans.groupBy(evidence).agg(F.sum("label"), F.count("*")).collect()
    return ToxicityModel(
        lexicon,
        null_model,
        *_fit_logistic_curve(*np.array(sorted(histogram), float).reshape(-1, 3).T),
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Scan each text in full and add its significant ``passages`` and a toxicity ``score`` between 0 and 1.

    Each passage has a half-open character span (``start``, ``stop``), its total ``log_odds`` and its ``surprise``.
    A clean text of the same length is expected to contain ``exp(-surprise)`` segments that score at least as high.

    Null texts and texts with no tokens have no passages and get the same score as any other text without passages.
    Scores depend only on the text, so ids and duplicate rows have no effect. Other columns are preserved unless an
    added column has the same name. Empty input gives empty output.
    """
    use_small_batches(documents.sparkSession)
    scan = _scan(
        documents.sparkSession, model.lexicon, text_bytes(), F.lit(_FOR_NEW_TEXTS)
    )
    passages_df = pack_columns(documents, scan.alias("scan")).select(
        "row", model.chance.passages(F.col("scan")).alias("passages")
    )
    log_odds = model.intercept + model.slope * _evidence(F.col("passages"))
    return unpack_columns(
        passages_df, score=1 / (1 + F.exp(-log_odds)), passages=F.col("passages")
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of every maximal-scoring segment, in linear time (Ruzzo-Tompa).

    The stack holds the candidate segments, each with the prefix sums at its left and right ends and a link to the
    nearest earlier segment with a lower left sum. If a new segment also has a higher right sum than that earlier
    segment, the two are merged along with everything between them.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    indices = np.flatnonzero(scores > 0)
    stack: list[tuple[int, int, float, float, int]] = []
    for last, left_sum, right_sum in zip(
        indices.tolist(),
        prefix_sums[indices].tolist(),
        prefix_sums[indices + 1].tolist(),
        strict=True,
    ):
        first, link = last, len(stack) - 1
        while link >= 0:
            prev_first, _, prev_left_sum, prev_right_sum, prev_link = stack[link]
            if prev_left_sum < left_sum:
                if prev_right_sum >= right_sum:
                    break
                first, left_sum = prev_first, prev_left_sum
                del stack[link:]
            link = prev_link
        stack.append((first, last, left_sum, right_sum, link))
    return [
        (first, last, right_sum - left_sum)
        for first, last, left_sum, right_sum, _ in stack
    ]


def _hash_to_buckets(tokens: Tokens, settings: ToxicitySettings) -> np.ndarray:
    """Return each token's word bucket (row 0) and stem bucket (row 1)."""
    return top_bits(
        np.stack([tokens.hashes(), mix64(tokens.hashes(settings.stem_bytes))]),
        settings.hash_bits,
    )


def _fit_lexicon(texts: DataFrame, settings: ToxicitySettings) -> Lexicon:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**settings.hash_bits), np.int32)
        for batch in batches:
            for row_offset, chunk in text_chunks(batch["text"]):
                tokens = Tokens(chunk)
                keys = np.sort(
                    parent_indices(tokens.counts) << settings.hash_bits
                    | _hash_to_buckets(tokens, settings),
                    axis=None,
                )
                rows, buckets = np.divmod(
                    keys[run_start_mask(keys)], 2**settings.hash_bits
                )
                np.add.at(
                    counts,
                    (batch["label"].to_numpy()[row_offset + rows], buckets),
                    np.int32(1),
                )
        used_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": used_buckets,
                "clean": counts[0, used_buckets],
                "toxic": counts[1, used_buckets],
            }
        )

    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    counts = (
        texts.mapInArrow(count_buckets, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(*sums)
    )
    counts = save_step(counts, "token-counts")
    n_clean, n_toxic = counts.agg(*sums).first()
    if not n_clean or not n_toxic:
        return Lexicon(np.empty(0, np.int64), np.empty((3, 0)), settings)
    clean = F.col("clean")
    toxic = F.col("toxic")
    toxic_share = n_toxic / (n_clean + n_toxic)
    counts_by_row = {
        _WITHOUT_A_CLEAN_TEXT: (clean - 1, toxic),
        _WITHOUT_A_TOXIC_TEXT: (clean, toxic - 1),
        _FOR_NEW_TEXTS: (clean, toxic),
    }
    scores = [
        _log_odds(*counts_by_row[row], toxic_share, settings).alias(f"score_{row}")
        for row in sorted(counts_by_row)
    ]
    buckets, *scores = (
        counts.select("bucket", *scores)
        .where(f"score_{_WITHOUT_A_CLEAN_TEXT} > 0")
        .toArrow()
        .columns
    )
    return Lexicon(
        buckets.to_numpy(), np.stack([column.to_numpy() for column in scores]), settings
    )


def _log_odds(
    clean: Column, toxic: Column, toxic_share: float, settings: ToxicitySettings
) -> Column:
    """Compute a bucket's toxic log-odds above the margin from its document frequencies, or 0 if not significant."""
    counts = [F.greatest(count, F.lit(0)) for count in (clean, toxic)]
    shares = (1 - toxic_share, toxic_share)
    doc_freq = counts[0] + counts[1]
    by_class = list(zip(counts, shares, strict=True))
    log_clean, log_toxic = (
        F.log(count / share + settings.prior_texts) for count, share in by_class
    )
    g_statistic = 2 * sum(
        F.when(n > 0, n * F.log(n / doc_freq / share)).otherwise(0)
        for n, share in by_class
    )
    excess = F.greatest(log_toxic - log_clean - settings.margin, F.lit(0.0))
    return F.when(g_statistic >= settings.min_evidence, excess).otherwise(0.0)


def _scan(
    spark: SparkSession, lexicon: Lexicon, text: Column, scores_row: Column
) -> Column:
    """Compute ``n_tokens`` and the maximal ``segments`` of a binary text, using the given row of lexicon scores."""
    lexicon_broadcast = spark.sparkContext.broadcast((lexicon.buckets, lexicon.scores))
    settings = lexicon.settings

    @F.arrow_udf(from_arrow_type(_SCAN))
    def scan_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        buckets, scores = lexicon_broadcast.value
        bucket_to_index = np.zeros(2**settings.hash_bits, np.int32)
        scores = np.pad(scores, ((0, 0), (1, 0)))
        bucket_to_index[buckets] = np.arange(len(buckets)) + 1
        for texts, score_rows in batches:
            scans = []
            for row_offset, chunk in text_chunks(texts):
                tokens = Tokens(chunk)
                rows = score_rows.to_numpy()[row_offset + parent_indices(tokens.counts)]
                log_odds = scores[
                    rows, bucket_to_index[_hash_to_buckets(tokens, settings)]
                ].max(axis=0)
                scans.extend(_iter_segments(tokens, log_odds - settings.token_cost))
            yield pa.array(scans, _SCAN)

    return scan_texts.asNondeterministic()(text, scores_row)


def _iter_segments(tokens: Tokens, scores: np.ndarray) -> Iterator[dict]:
    continuation_offsets = np.flatnonzero(
        np.frombuffer(tokens.data, np.uint8) & 0xC0 == 0x80
    )

    def to_char_offset(byte_offset: int) -> int:
        return byte_offset - continuation_offsets.searchsorted(byte_offset)

    for text_start, first_token, n_tokens in zip(
        tokens.text_starts,
        lengths_to_offsets(tokens.counts),
        tokens.counts,
        strict=False,
    ):
        base_offset, segments = to_char_offset(text_start), []
        for start, last, log_odds in find_maximal_segments(
            scores[first_token : first_token + n_tokens]
        ):
            span = tokens.starts[first_token + start], tokens.stops[first_token + last]
            segments.append(
                (
                    *(
                        to_char_offset(byte_offset) - base_offset
                        for byte_offset in span
                    ),
                    log_odds,
                )
            )
        yield {"n_tokens": n_tokens, "segments": segments}


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _decimal_sum(array_col: str) -> Column:
    """Sum an array column across all rows, using decimals so the result does not depend on row order."""
    return F.sum(_array_sum(array_col).cast("decimal(28, 9)"))


def _evidence(passages: Column) -> Column:
    return F.log1p(_array_sum(passages["surprise"]))


def _fit_logistic_curve(
    evidence: np.ndarray, n_toxic: np.ndarray, n_texts: np.ndarray
) -> list[float]:
    """Return the MAP intercept and slope of a logistic regression, using Newton's method with a bounded step size."""
    design = np.stack([np.ones_like(evidence), evidence])
    coefs = np.array(_DEFAULT_CURVE)
    for _ in range(100):
        probs = sigmoid(coefs @ design)
        gradient = design @ (n_toxic - n_texts * probs) - (coefs - _DEFAULT_CURVE)
        step = np.linalg.solve(
            (design * n_texts * probs * (1 - probs)) @ design.T + np.eye(2), gradient
        )
        coefs += step / max(1.0, np.abs(step).max())
    return coefs.tolist()
