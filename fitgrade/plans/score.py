"""Build and incrementally update the level and score tables. This module never calls the classifier."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fitgrade.operators.joins import lookup_join, prefilter
from fitgrade.operators.levels import equipment_levels, level_columns
from fitgrade.operators.scores import compute_vehicle_scores
from fitgrade.profiles import BY_LABEL, SOURCES, UNRESOLVED, VEHICLES, Profile
from fitgrade.sources.scratch import materialize
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    CELL_KEY,
    EQUIPMENT_TABLE,
    LABEL_CACHE_TABLE,
    LEVEL_TABLE,
    PAIR_KEY,
    SCORE_TABLE,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoreReport:
    """Level row counts by source, and the number of scored vehicles."""

    rows_by_source: dict[str, int]
    n_vehicles: int


@dataclass(frozen=True)
class RescoreReport:
    """Counts of the level rows and vehicles affected by an update, plus the affected level rows."""

    n_cells: int
    n_vehicles: int
    cells: DataFrame = field(repr=False)


def build_scores(store: Store, profile: Profile = VEHICLES) -> ScoreReport:
    """Rebuild the level and score tables using the rules and any cached labels."""
    metrics = Observation()
    count_exprs = [
        F.count_if(F.col("source") == source).alias(source) for source in SOURCES
    ]
    graded_df = equipment_levels(
        store.read(EQUIPMENT_TABLE), store.read_or_empty(LABEL_CACHE_TABLE), profile
    )
    levels = store.replace(LEVEL_TABLE, graded_df.observe(metrics, *count_exprs))
    scores = store.replace(SCORE_TABLE, compute_vehicle_scores(levels.rows))
    report = ScoreReport(
        {source: metrics.get[source] for source in SOURCES}, scores.n_rows
    )
    log.info("%s", report)
    return report


def add_scores(
    store: Store, equipment: DataFrame, tag: str, profile: Profile = VEHICLES
) -> None:
    """Append levels and scores for new vehicles, if those tables exist. ``equipment`` must hold all their rows."""
    if store.has(LEVEL_TABLE):
        store.append(
            LEVEL_TABLE,
            equipment_levels(
                equipment, store.read_or_empty(LABEL_CACHE_TABLE), profile
            ),
            tag,
        )
        if store.has(SCORE_TABLE):
            store.append(
                SCORE_TABLE,
                compute_vehicle_scores(store.appended(LEVEL_TABLE, tag)),
                tag,
            )


def get_current_levels(store: Store, profile: Profile = VEHICLES) -> DataFrame:
    """Read the level table, or compute the levels on the fly if it does not exist."""
    if store.has(LEVEL_TABLE):
        return store.read(LEVEL_TABLE)
    return equipment_levels(
        store.read(EQUIPMENT_TABLE), store.read_or_empty(LABEL_CACHE_TABLE), profile
    )


def get_current_scores(
    store: Store, profile: Profile = VEHICLES, needed: DataFrame | None = None
) -> DataFrame:
    """Read the score table, or compute the scores on the fly if it does not exist.

    If ``needed`` is given, vehicles whose ids are not in it may be filtered out before the shuffle.
    """
    if store.has(SCORE_TABLE):
        return store.read(SCORE_TABLE)
    levels = get_current_levels(store, profile)
    return compute_vehicle_scores(
        levels if needed is None else prefilter(levels, needed)
    )


def apply_new_labels(store: Store, profile: Profile = VEHICLES) -> RescoreReport:
    """Apply newly cached labels to unresolved level rows and rescore only the affected vehicles.

    Unresolved rows retain their raw text, so the equipment table is not read.
    """
    unresolved = store.read(LEVEL_TABLE).filter(F.col("source") == UNRESOLVED)
    cells = materialize(
        unresolved.selectExpr(*CELL_KEY, "unresolved_text AS raw_value"), "unresolved"
    )
    labelled = lookup_join(
        cells,
        store.read_or_empty(LABEL_CACHE_TABLE).select(*PAIR_KEY, "level"),
        PAIR_KEY,
        "inner",
    )
    return update_levels(
        store, labelled.withColumn("source", F.lit(BY_LABEL)).select(level_columns())
    )


def update_levels(store: Store, updates: DataFrame) -> RescoreReport:
    """Upsert level rows and the scores of their vehicles. A row with a null ``source`` deletes its cell.

    Scores are written first, so after a failure between the writes, the level table still shows the pending work.
    """
    updates = materialize(updates, "levels")
    unchanged = store.read(LEVEL_TABLE, matching=updates.select("vehicle_id")).join(
        updates, CELL_KEY, "left_anti"
    )
    scores = compute_vehicle_scores(unchanged.unionByName(updates), keep_unscored=True)
    score_result = store.upsert(
        SCORE_TABLE, scores, delete_where=F.col("equipment_score").isNull()
    )
    level_result = store.upsert(
        LEVEL_TABLE, updates, delete_where=F.col("source").isNull()
    )
    report = RescoreReport(level_result.n_rows, score_result.n_rows, level_result.rows)
    log.info("%s", report)
    return report
