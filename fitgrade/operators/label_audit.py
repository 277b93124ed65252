"""Audit cached labels for coverage and for conflicts with the rules or with each other."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.stats import level_counts, sum_or_zero, varies
from fitgrade.functions.text import fold, is_filled
from fitgrade.operators.levels import filter_by_features, with_rule_level
from fitgrade.operators.pairs import OVERALL, pair_counts, filter_rule_covered_pairs
from fitgrade.profiles import LEVELS, VEHICLES, Profile
from fitgrade.sources.tables import PAIR_KEY


def compute_coverage(
    equipment: DataFrame, labels: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute the share of resolved rows and the pairs remaining after each step, per core feature and overall."""
    n_rows = F.col("n_rows")
    has_value = F.col("filled")
    has_rule_level = F.col("rule_level").isNotNull()
    is_resolved = F.coalesce("rule_level", "level").isNotNull()
    feature_counts = (
        with_rule_level(pair_counts(equipment, profile.core_features), profile)
        .withColumn("filled", is_filled(F.col("raw_value")))
        .join(labels, PAIR_KEY, "left")
        .groupBy("feature")
        .agg(
            sum_or_zero(n_rows).alias("n_rows"),
            sum_or_zero(F.when(has_rule_level, n_rows)).alias("n_by_rule"),
            sum_or_zero(F.when(is_resolved, n_rows)).alias("n_resolved"),
            F.count_if(has_value).alias("n_pairs"),
            F.count_if(has_value & ~has_rule_level).alias("n_residual_pairs"),
            F.count_if(has_value & ~is_resolved).alias("n_pending_pairs"),
        )
    )
    totals = [
        sum_or_zero(F.col(name)).alias(name) for name in feature_counts.columns[1:]
    ]
    return feature_counts.unionByName(
        feature_counts.agg(F.lit(OVERALL).alias("feature"), *totals)
    ).select(
        "feature",
        "n_rows",
        F.try_divide("n_by_rule", "n_rows").alias("rule_share"),
        F.try_divide("n_resolved", "n_rows").alias("resolved_share"),
        "n_pairs",
        "n_residual_pairs",
        "n_pending_pairs",
    )


def join_rule_and_llm_levels(
    equipment: DataFrame, labels: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Return the core pairs in ``equipment`` that have both a ``rule_level`` and a cached ``llm_level``."""
    covered_pairs = filter_rule_covered_pairs(
        pair_counts(equipment, profile.core_features), profile
    )
    return covered_pairs.join(labels, PAIR_KEY).select(
        *PAIR_KEY,
        "rule_level",
        F.col("level").alias("llm_level"),
        "confidence",
        "n_rows",
    )


def disagreements(comparison_df: DataFrame) -> DataFrame:
    """Return pairs where the rules and classifier disagree. A high row count suggests an incorrect rule."""
    return comparison_df.filter(F.col("rule_level") != F.col("llm_level"))


def agreement_matrix(comparison_df: DataFrame) -> DataFrame:
    """Count pairs and rows in the 3x3 confusion matrix of rule and classifier levels, including empty cells."""

    def build_cell(rule_level: int, llm_level: int) -> Column:
        in_cell = (F.col("rule_level") == rule_level) & (
            F.col("llm_level") == llm_level
        )
        return F.struct(
            F.lit(rule_level).alias("rule_level"),
            F.lit(llm_level).alias("llm_level"),
            F.count_if(in_cell).alias("n_pairs"),
            sum_or_zero(F.when(in_cell, F.col("n_rows"))).alias("n_rows"),
            F.coalesce(
                F.try_divide(100.0 * F.count_if(in_cell), F.count("*")), F.lit(0.0)
            ).alias("pair_pct"),
        )

    cells = F.array(*(build_cell(*levels) for levels in product(LEVELS, LEVELS)))
    return comparison_df.agg(cells.alias("cells")).select(F.inline("cells"))


def find_label_conflicts(
    equipment: DataFrame, labels: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Find texts labelled with conflicting levels, ignoring case and padding, and count the affected rows."""
    core_labels = with_rule_level(
        filter_by_features(labels, profile.core_features), profile
    )
    return (
        core_labels.filter(F.col("rule_level").isNull())
        .join(pair_counts(equipment, profile.core_features), PAIR_KEY, "left")
        .groupBy(fold(F.col("raw_value")).alias("folded_value"))
        .agg(
            *level_counts(F.col("level")),
            sum_or_zero(F.col("n_rows")).alias("n_rows"),
            varies(F.col("level")).alias("conflicting"),
        )
        .filter("conflicting")
        .drop("conflicting")
    )
