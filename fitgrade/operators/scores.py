"""Aggregate levels into an equipment score per vehicle and analyze the score's sensitivity.

A score is the unweighted mean of a vehicle's resolved levels, from 0 to 2. Absent features count as 0, while
unlisted or unresolved features are excluded. Each vehicle has at most one row per feature, so groups stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.rules import rule_level
from fitgrade.profiles import BY_RULE, LOW_CONFIDENCE


def compute_vehicle_scores(levels: DataFrame, keep_unscored: bool = False) -> DataFrame:
    """Compute ``equipment_score`` and ``n_features_scored`` for each vehicle with a resolved level.

    If ``keep_unscored`` is set, vehicles with only unresolved rows are included with a null score.
    """
    included_levels = (
        levels if keep_unscored else levels.filter(F.col("level").isNotNull())
    )
    return included_levels.groupBy("vehicle_id").agg(
        F.avg("level").alias("equipment_score"),
        F.count("level").alias("n_features_scored"),
    )


def combine_partial_scores(scores: DataFrame) -> DataFrame:
    """Combine each vehicle's scores over disjoint features. Level sums are integers, so rounding is lossless."""
    n_features = F.sum("n_features_scored")
    level_sum = F.sum(F.round(F.col("equipment_score") * F.col("n_features_scored")))
    return scores.groupBy("vehicle_id").agg(
        (level_sum / n_features).alias("equipment_score"),
        n_features.alias("n_features_scored"),
    )


def compute_score_variants(levels: DataFrame) -> DataFrame:
    """Compute ``score_full`` and ``score_rule_only`` for each vehicle in ``levels``. Either may be null."""
    return levels.groupBy("vehicle_id").agg(
        F.avg("level").alias("score_full"),
        F.avg(F.when(F.col("source") == BY_RULE, F.col("level"))).alias(
            "score_rule_only"
        ),
    )


def summarize_label_impact(variants: DataFrame) -> DataFrame:
    """Return one row with the mean signed and absolute score change due to labels, where both scores exist."""
    score_diff = F.col("score_full") - F.col("score_rule_only")
    return variants.agg(
        F.count(score_diff).alias("n"),
        F.avg(score_diff).alias("mean_diff"),
        F.avg(F.abs(score_diff)).alias("mean_abs_diff"),
    )


def simulate_rule_change(graded_rows: DataFrame, token: str, level: int) -> DataFrame:
    """Return the vehicles matched by a proposed rule, with their scores before and after applying it."""
    return (
        graded_rows.withColumn(
            "proposed", rule_level(F.col("raw_value"), {token: level})
        )
        .groupBy("vehicle_id")
        .agg(
            F.count("proposed").alias("n_matched"),
            F.avg("level").alias("score_before"),
            F.avg(F.coalesce("proposed", "level")).alias("score_after"),
        )
        .filter("n_matched > 0")
    )


def compute_low_confidence_impact(graded_rows: DataFrame) -> DataFrame:
    """Return the vehicles that have low-confidence labels, scored with and without those labels."""
    is_low_confidence = F.col("confidence").eqNullSafe(LOW_CONFIDENCE)
    return (
        graded_rows.groupBy("vehicle_id")
        .agg(
            F.count_if(is_low_confidence).alias("n_guesses"),
            F.count("level").alias("n_features_scored"),
            F.avg("level").alias("score_full"),
            F.avg(F.when(~is_low_confidence, F.col("level"))).alias("score_confident"),
        )
        .filter("n_guesses > 0")
    )
