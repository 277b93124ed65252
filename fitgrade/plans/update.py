"""Incrementally update a scored store with a delivery, corrections and new labels, and republish its dashboard."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fitgrade.plans.cache import add_labels
from fitgrade.plans.correct import correct_and_rescore
from fitgrade.plans.export import ExportReport, write_dashboard
from fitgrade.plans.load import append_rows
from fitgrade.plans.score import apply_new_labels, build_scores
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.store import Store
from fitgrade.sources.tables import SCORE_TABLE


@dataclass(frozen=True)
class Arrivals:
    """Data received since the last update. Every input is optional.

    Attributes:
        delivery: Typed rows of new vehicles.
        changes: Equipment corrections, which may also target the new vehicles.
        labels: Rows for the label cache, one per pair. Existing labels are not overwritten.
        position: Name of the delivery's unique ordering column.
    """

    delivery: DataFrame | None = None
    changes: DataFrame | None = None
    labels: DataFrame | None = None
    position: str = "row_no"


@dataclass(frozen=True)
class UpdateReport:
    """Row counts for each stage of an update."""

    vehicles_added: int
    levels_corrected: int
    labels_added: int
    levels_resolved: int


def update_and_publish(
    store: Store,
    inputs: Arrivals,
    output_dir: str,
    single_file: bool = False,
    profile: Profile = VEHICLES,
) -> tuple[UpdateReport, ExportReport]:
    """Update the store, then publish its dashboard to ``output_dir``.

    Rerun the job after any failure. The previous dashboard stays in place until the job completes.
    """
    return update_store(store, inputs, profile), write_dashboard(
        store, output_dir, single_file, profile
    )


def update_store(
    store: Store, inputs: Arrivals, profile: Profile = VEHICLES
) -> UpdateReport:
    """Append the delivery, apply the corrections and add the labels. The update is idempotent.

    After each stage the stored levels and scores match a full rebuild, although only the affected vehicles
    are written. The classifier is never called.
    """
    if not store.has(SCORE_TABLE):
        build_scores(store, profile)
    n_vehicles = n_corrected = n_labels = n_resolved = 0
    if inputs.delivery is not None:
        n_vehicles = append_rows(
            store, inputs.delivery, inputs.position, profile=profile
        ).vehicles
    if inputs.changes is not None:
        n_corrected = correct_and_rescore(store, inputs.changes, profile).n_cells
    if inputs.labels is not None:
        n_labels = add_labels(store, inputs.labels).n_rows
        n_resolved = apply_new_labels(store, profile).n_cells
    return UpdateReport(n_vehicles, n_corrected, n_labels, n_resolved)
