"""Queries that profile raw equipment values: cardinality, rule coverage and label quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitgrade.models.label_model import predict_with_holdout
from fitgrade.operators import label_audit, pairs
from fitgrade.operators.levels import grade_texts
from fitgrade.operators.similarity import find_similar_labels
from fitgrade.operators.spelling import cluster_spelling_variants
from fitgrade.profiles import VEHICLES
from fitgrade.queries.inputs import load_equipment_and_labels
from fitgrade.sources.tables import EQUIPMENT_TABLE, PAIR_KEY, read_table


def _load_core_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.pair_counts(
        read_table(spark, data_dir, EQUIPMENT_TABLE), VEHICLES.core_features
    )


def rule_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token and level that the keyword rules assign to each distinct value."""
    return grade_texts(read_table(spark, data_dir, EQUIPMENT_TABLE))


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feature and value, showing how many rows a single label or rule affects."""
    return pairs.pair_shares(read_table(spark, data_dir, EQUIPMENT_TABLE))


def feature_cardinality(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = VEHICLES.messy_features,
) -> DataFrame:
    """Return exact distinct value counts in descending order, by default for the noisiest features."""
    return pairs.count_distinct_texts(
        read_table(spark, data_dir, EQUIPMENT_TABLE), features
    )


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct value counts per feature, as a cheap way to size a labelling run."""
    return pairs.estimate_distinct_texts(read_table(spark, data_dir, EQUIPMENT_TABLE))


def approx_frequent_residual_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens that match no rule, as candidates for new rules."""
    return pairs.find_frequent_unmatched_tokens(
        read_table(spark, data_dir, EQUIPMENT_TABLE)
    )


def residual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core pairs that match no rule and so depend on the classifier, with row counts and any labels."""
    equipment, labels = load_equipment_and_labels(spark, data_dir)
    unmatched_pairs = pairs.filter_residual_pairs(
        pairs.pair_counts(equipment, VEHICLES.core_features)
    )
    return unmatched_pairs.join(labels, PAIR_KEY, "left").select(
        *PAIR_KEY, "n_rows", "level", "confidence"
    )


def pending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core pairs that still need classification, with their row counts."""
    return pairs.pending(*load_equipment_and_labels(spark, data_dir))


def stratified_validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to five rule-matched values per core feature and level."""
    return pairs.stratified_sample(_load_core_pair_counts(spark, data_dir))


def value_spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the values that match no rule into clusters of spelling variants."""
    return cluster_spelling_variants(
        pairs.filter_residual_pairs(_load_core_pair_counts(spark, data_dir))
    )


def similar_cached_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pending value, find similar cached values whose labels could be reused."""
    equipment, labels = load_equipment_and_labels(spark, data_dir)
    return find_similar_labels(pairs.pending(equipment, labels), labels)


def learned_value_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the label cache and predict levels for the pending values and a holdout set."""
    equipment, labels = load_equipment_and_labels(spark, data_dir)
    return predict_with_holdout(pairs.pending(equipment, labels), labels)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule coverage, coverage including labels, and pending counts, per core feature and overall."""
    return label_audit.compute_coverage(*load_equipment_and_labels(spark, data_dir))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agreement matrix of rule levels and cached levels for the pairs that have both."""
    return label_audit.agreement_matrix(
        label_audit.join_rule_and_llm_levels(
            *load_equipment_and_labels(spark, data_dir)
        )
    )


def label_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose rule level and cached level differ, with the number of affected rows."""
    return label_audit.disagreements(
        label_audit.join_rule_and_llm_levels(
            *load_equipment_and_labels(spark, data_dir)
        )
    )


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the classifier labelled inconsistently across features or spellings."""
    return label_audit.find_label_conflicts(*load_equipment_and_labels(spark, data_dir))
