"""Parse and validate logged classifier requests and replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.classifiers.protocol import STATUS_OK
from fitgrade.functions.documents import parse_json_object
from fitgrade.functions.evaluation import evaluate_once
from fitgrade.functions.stats import sum_or_zero
from fitgrade.operators.joins import lookup_join
from fitgrade.operators.pairs import filter_uncached_pairs
from fitgrade.profiles import BY_LABEL, CONFIDENCE_LEVELS, LEVELS
from fitgrade.sizing import fits_broadcast, repartition_for_parallelism
from fitgrade.sources.tables import PAIR_KEY

ACCEPTED = "accepted"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"
CALL_FAILED = "call_failed"
UNKNOWN_BATCH = "unknown_batch"

_REPLY_SCHEMA = (
    "classifications array<struct<index: bigint, level: double, confidence: string>>"
)

# JSON integers are unbounded. Truncating to 18 digits avoids bigint overflow and keeps oversized indexes out of range.
_LONG_INTEGER_PATTERN = r"(?<![\d.])([1-9]\d{17})\d++(?![.eE])"


def _is_valid(answer: Column) -> Column:
    valid = (
        answer["index"].isNotNull()
        & answer["level"].isin(*LEVELS)
        & answer["confidence"].isin(*CONFIDENCE_LEVELS)
    )
    return valid.eqNullSafe(True)


def validate_replies(replies: DataFrame, batches: DataFrame) -> DataFrame:
    """Validate each reply, replacing its status and body with ``answers``, ``verdict`` and ``n_missing``.

    A reply is accepted if the call succeeded, all answers are valid and every pair in the batch is answered.
    Extra, duplicate and out-of-order answers are allowed. ``n_missing`` counts the unanswered pairs in an
    otherwise valid reply. Redelivered replies may produce duplicate rows.
    """
    succeeded = F.col("status").eqNullSafe(STATUS_OK)
    answers = F.col("answers")
    n_pairs = F.col("n_pairs")
    sanitized_body = F.regexp_replace("body", _LONG_INTEGER_PATTERN, "$1")
    parsed_answers = F.when(
        succeeded, parse_json_object(F.col("body"), _REPLY_SCHEMA)["classifications"]
    )
    batch_sizes = batches.select("batch_id", F.array_size("pairs").alias("n_pairs"))
    # Identical rows get the same salt, so deduplicate redeliveries when the lookup join requires a shuffle.
    prepared_replies = (
        repartition_for_parallelism(replies)
        if fits_broadcast(batch_sizes)
        else replies.distinct()
    )
    parsed_replies = (
        prepared_replies.withColumn("body", evaluate_once(sanitized_body))
        .withColumn("answers", evaluate_once(parsed_answers))
        .drop("body")
    )
    answered_indexes = F.array_distinct(
        F.filter(answers["index"], lambda index: (index >= 0) & (index < n_pairs))
    )
    all_answers_valid = F.forall(answers, _is_valid)
    verdict = (
        F.when(n_pairs.isNull(), UNKNOWN_BATCH)
        .when(~succeeded, CALL_FAILED)
        .when(F.col("n_missing").isNull(), MALFORMED)
        .when(F.col("n_missing") > 0, INCOMPLETE)
        .otherwise(ACCEPTED)
    )
    return (
        lookup_join(parsed_replies, batch_sizes, ["batch_id"])
        .withColumn(
            "n_missing",
            F.when(all_answers_valid, n_pairs - F.array_size(answered_indexes)),
        )
        .withColumn("verdict", verdict)
        .drop("status", "n_pairs")
    )


def get_reply_verdicts(replies: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the validation verdict for each distinct reply."""
    return (
        validate_replies(replies, batches)
        .select("reply_id", "batch_id", "attempt", "verdict", "n_missing")
        .distinct()
    )


def get_answered_pairs(replies: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each batch's pairs with their answers from the batch's earliest accepted reply.

    Answers are matched to pairs by index. If an index is duplicated, the last answer is used.
    """
    earliest_reply = F.min_by(
        F.struct("reply_id", "answers"), F.struct("attempt", "reply_id")
    )
    accepted_replies = (
        validate_replies(replies, batches)
        .filter(F.col("verdict") == ACCEPTED)
        .groupBy("batch_id")
        .agg(earliest_reply.alias("reply"))
        .select(
            "batch_id", "reply.reply_id", F.reverse("reply.answers").alias("last_first")
        )
    )
    batch_items = batches.join(accepted_replies, "batch_id").select(
        "*", F.posexplode("pairs").alias("item_index", "pair")
    )
    answer_position = F.array_position(
        "last_first.index", F.col("item_index").cast("bigint")
    )
    answer = F.element_at("last_first", answer_position.cast("int"))
    return batch_items.select(
        "batch_id",
        "item_index",
        "pair.feature",
        "pair.raw_value",
        answer["level"].cast("int").alias("level"),
        answer["confidence"].alias("confidence"),
        "reply_id",
    )


def get_earliest_labels(answered_pairs: DataFrame) -> DataFrame:
    """Return one cache row per answered pair, keeping the earliest by batch id and item index."""
    earliest_label = F.min(F.struct("batch_id", "item_index", "level", "confidence"))
    return (
        answered_pairs.dropna(subset=PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(earliest_label.alias("first"))
        .select(
            *PAIR_KEY,
            "first.level",
            "first.confidence",
            F.lit(BY_LABEL).alias("source"),
            "first.batch_id",
        )
    )


def get_unanswered_pairs(
    replies: DataFrame, batches: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return requested pairs that have neither a label nor an accepted reply, with their attempt counts."""
    batch_outcomes = (
        get_reply_verdicts(replies, batches)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(F.col("verdict") == ACCEPTED).alias("n_accepted"),
        )
    )
    requested_pairs = batches.join(batch_outcomes, "batch_id", "left").select(
        "*", F.inline(F.array_distinct("pairs"))
    )
    pair_attempts = (
        requested_pairs.dropna(subset=PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(
            F.count("*").alias("n_batches"),
            F.min("batch_id").alias("first_batch_id"),
            sum_or_zero(F.col("n_attempts")).alias("n_attempts"),
            sum_or_zero(F.col("n_accepted")).alias("n_accepted"),
        )
    )
    return filter_uncached_pairs(
        pair_attempts.filter("n_accepted = 0").drop("n_accepted"), labels
    )


def aggregate_hourly_health(validated_replies: DataFrame) -> DataFrame:
    """Count reply outcomes and retries per UTC hour. Expects validated, deduplicated replies."""
    verdict = F.col("verdict")
    return validated_replies.groupBy(
        F.window("replied_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count("*").alias("n_replies"),
        F.count_if(verdict == ACCEPTED).alias("n_accepted"),
        F.count_if(verdict == CALL_FAILED).alias("n_call_failed"),
        F.count_if(verdict.isin(MALFORMED, INCOMPLETE)).alias("n_bad_answer"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
    )
