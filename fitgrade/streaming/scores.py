"""Streaming jobs that incrementally update levels and scores from equipment rows and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fitgrade.operators.levels import equipment_levels
from fitgrade.operators.scores import combine_partial_scores, compute_vehicle_scores
from fitgrade.plans.correct import correct_and_rescore
from fitgrade.plans.score import build_scores
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.scratch import materialize
from fitgrade.sources.store import Store
from fitgrade.sources.tables import LABEL_CACHE_TABLE, LEVEL_TABLE, SCORE_TABLE
from fitgrade.streaming.sinks import Sink, has_started, run_sinks


def score_equipment_stream(
    store: Store,
    equipment: DataFrame,
    every: str | None = None,
    profile: Profile = VEHICLES,
) -> None:
    """Build the level and score tables from a stream of all equipment rows, using the labels cached at startup.

    A vehicle's rows may arrive far apart, but no streaming state is needed: each micro-batch is graded once and
    appended, and its partial sums are merged into the stored scores of the affected vehicles only.
    The first run drops any existing level and score tables.
    """
    if not has_started(store, "levels"):
        store.drop(LEVEL_TABLE, SCORE_TABLE)
    labels = store.read_or_empty(LABEL_CACHE_TABLE)

    def score_batch(batch_df: DataFrame, tag: str) -> None:
        store.append(LEVEL_TABLE, equipment_levels(batch_df, labels, profile), tag)
        scores = compute_vehicle_scores(store.appended(LEVEL_TABLE, tag))
        if store.has(SCORE_TABLE):
            scores = materialize(scores, "scores")
            scores = combine_partial_scores(
                scores.unionByName(
                    store.read(SCORE_TABLE, matching=scores.select("vehicle_id"))
                )
            )
        store.upsert(SCORE_TABLE, scores, tag=tag)

    run_sinks(store, Sink("levels", equipment, score_batch), every=every)


def apply_correction_stream(
    store: Store,
    corrections: DataFrame,
    every: str | None = None,
    profile: Profile = VEHICLES,
) -> None:
    """Apply a stream of corrections to the stored equipment, levels and scores, building the scores first if missing.

    A vehicle's score is deleted if it has no resolved level left. The first run sorts the level table by vehicle,
    so that each micro-batch reads only the affected id ranges.
    """
    if not store.has(SCORE_TABLE):
        build_scores(store, profile)
    if not has_started(store, "corrections"):
        store.compact(LEVEL_TABLE)
    sink = Sink(
        "corrections",
        corrections,
        lambda batch_df, _: correct_and_rescore(store, batch_df, profile),
    )
    run_sinks(store, sink, every=every)
