"""Queries that build and update equipment levels and scores, and analyse their sensitivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgrade.classifiers.offline import guess_by_initial
from fitgrade.classifiers.protocol import Classifier
from fitgrade.operators import scores
from fitgrade.operators.cleaning import with_cell_count
from fitgrade.operators.joins import lookup_join
from fitgrade.operators.levels import count_by_source, equipment_levels
from fitgrade.plans.cache import import_labels, merge_replies
from fitgrade.plans.correct import apply_changes
from fitgrade.plans.label import label_residual
from fitgrade.plans.load import load_rows
from fitgrade.plans.score import apply_new_labels, build_scores
from fitgrade.profiles import BY_LABEL
from fitgrade.queries.inputs import (
    load_equipment_and_labels,
    load_graded_equipment,
    create_temp_store,
)
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    CHANGES_TABLE,
    EQUIPMENT_TABLE,
    LABEL_BATCHES_TABLE,
    LABEL_CACHE_TABLE,
    LABEL_FILES_TABLE,
    LABEL_REPLIES_TABLE,
    LEVEL_TABLE,
    PAIR_KEY,
    RAW_VEHICLES_TABLE,
    SCORE_TABLE,
    VEHICLE_TABLE,
    read_table,
)


def _read_labelled_cells(store: Store) -> DataFrame:
    return store.read(LEVEL_TABLE).filter(F.col("source") == BY_LABEL)


def resolve_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core equipment cell with its level and source (rule, label or unresolved)."""
    return equipment_levels(*load_equipment_and_labels(spark, data_dir)).drop(
        "unresolved_text"
    )


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count core cells by source (rule, label or unresolved)."""
    return count_by_source(load_graded_equipment(spark, data_dir))


def score_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's score with and without classifier labels."""
    return scores.compute_score_variants(load_graded_equipment(spark, data_dir))


def rule_change_impact(
    spark: SparkSession, data_dir: str, token: str = "a", level: int = 2
) -> DataFrame:
    """Return the vehicles a proposed rule would rescore. The default rule maps a bare "A" to standard."""
    return scores.simulate_rule_change(
        load_graded_equipment(spark, data_dir), token, level
    )


def low_confidence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that depend on low-confidence labels, scored with and without those labels."""
    return scores.compute_low_confidence_impact(load_graded_equipment(spark, data_dir))


def build_equipment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the level and score tables, and return one score per vehicle."""
    store = create_temp_store(spark, data_dir, EQUIPMENT_TABLE, LABEL_CACHE_TABLE)
    build_scores(store)
    return store.read(SCORE_TABLE)


def score_from_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vehicles with the saved JSON files as the only label source, and count the cells those labels resolve."""
    store = create_temp_store(spark, data_dir, EQUIPMENT_TABLE)
    import_labels(store, read_table(spark, data_dir, LABEL_FILES_TABLE))
    build_scores(store)
    return with_cell_count(
        store.read(SCORE_TABLE), _read_labelled_cells(store), "n_from_labels"
    )


def label_and_score_delivery(
    spark: SparkSession, data_dir: str, classifier: Classifier = guess_by_initial
) -> DataFrame:
    """Load the typed delivery, label its new values and return each vehicle's score with cell counts by source."""
    store = create_temp_store(spark, data_dir, LABEL_CACHE_TABLE)
    load_rows(store, read_table(spark, data_dir, RAW_VEHICLES_TABLE), "row_no")
    label_result = label_residual(store, classifier).asked
    build_scores(store)

    new_pairs = (
        store.read(LABEL_CACHE_TABLE).filter(label_result.added).select(PAIR_KEY)
    )
    new_cells = lookup_join(store.read(EQUIPMENT_TABLE), new_pairs, PAIR_KEY, "inner")
    vehicles = store.read(VEHICLE_TABLE).join(store.read(SCORE_TABLE), "vehicle_id")
    vehicles = with_cell_count(vehicles, _read_labelled_cells(store), "n_labelled")
    return with_cell_count(vehicles, new_cells, "n_new").selectExpr(
        "vehicle_id",
        "source_row_no AS row_no",
        "equipment_score",
        "n_features_scored",
        "n_features_scored - n_labelled AS n_rule",
        "n_labelled - n_new AS n_cached",
        "n_new",
    )


def rescore_after_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged replies into the label cache and return each vehicle's updated and previous scores."""
    store = create_temp_store(
        spark,
        data_dir,
        EQUIPMENT_TABLE,
        LABEL_CACHE_TABLE,
        LABEL_BATCHES_TABLE,
        LABEL_REPLIES_TABLE,
    )
    build_scores(store)
    old_scores = store.read(SCORE_TABLE).select(
        "vehicle_id", F.col("equipment_score").alias("old_score")
    )
    merge_replies(store)
    resolved = apply_new_labels(store).cells
    return with_cell_count(
        store.read(SCORE_TABLE).join(old_scores, "vehicle_id", "left"),
        resolved,
        "n_newly_resolved",
    )


def apply_equipment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all corrections and return the equipment table, with the change ID of each corrected cell."""
    store = create_temp_store(spark, data_dir, EQUIPMENT_TABLE)
    apply_changes(store, read_table(spark, data_dir, CHANGES_TABLE))
    return store.read(EQUIPMENT_TABLE)
