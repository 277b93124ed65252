"""Incrementally update the main analysis results from a stream of vehicles.

The state consists of a few sums per year or era. Model year is not an event time, so no vehicle is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fitgrade.functions.cohorts import is_rated
from fitgrade.operators import correlation, trends
from fitgrade.operators.joins import semi_join, within_ranges
from fitgrade.operators.populations import ratings_with_scores
from fitgrade.operators.scores import compute_score_variants
from fitgrade.plans.score import get_current_levels
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.scratch import materialize
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    ERA_CORRELATION_TABLE,
    ERA_SUMS_TABLE,
    RATING_TREND_TABLE,
)
from fitgrade.streaming.sinks import Sink, has_started, run_sinks


def maintain_rating_trend(
    store: Store,
    vehicles: DataFrame,
    every: str | None = None,
    profile: Profile = VEHICLES,
) -> None:
    """Keep the ``rating_trend`` table up to date with the mean rating per model year and main vehicle type."""
    trend = trends.aggregate_rating_by_year_and_segment(vehicles, profile)
    sink = Sink(
        RATING_TREND_TABLE,
        trend,
        lambda batch, _: store.replace(RATING_TREND_TABLE, batch),
        "complete",
    )
    run_sinks(store, sink, every=every)


def maintain_era_correlation(
    store: Store,
    vehicles: DataFrame,
    every: str | None = None,
    profile: Profile = VEHICLES,
) -> None:
    """Keep the ``era_correlation`` table up to date, using a snapshot of the store's scores taken at startup.

    Scores are sorted by vehicle id once. Each micro-batch scans only the relevant id ranges, shuffles only the scores
    of its own vehicles, and appends a few rows of partial sums to the ``era_sums`` table.
    """
    score_variants = compute_score_variants(get_current_levels(store, profile))
    score_variants = materialize(
        score_variants.sortWithinPartitions("vehicle_id"), "scores"
    )
    if not has_started(store, ERA_SUMS_TABLE):
        store.drop(ERA_SUMS_TABLE)

    def process_batch(batch: DataFrame, tag: str) -> None:
        vehicle_ids = batch.select("vehicle_id")
        scores = semi_join(
            score_variants.filter(within_ranges(vehicle_ids, "vehicle_id")), vehicle_ids
        )
        store.append(
            ERA_SUMS_TABLE,
            correlation.era_sums(ratings_with_scores(batch, scores, profile), profile),
            tag,
        )
        store.replace(
            ERA_CORRELATION_TABLE,
            correlation.correlate_by_era_from_sums(store.read(ERA_SUMS_TABLE)),
        )
        if store.version(ERA_SUMS_TABLE) % store.compact_after == 0:
            store.compact(ERA_SUMS_TABLE)

    rated_vehicles = vehicles.filter(is_rated(profile)).select(
        "vehicle_id", profile.year, profile.outcome
    )
    run_sinks(store, Sink(ERA_SUMS_TABLE, rated_vehicles, process_batch), every=every)
