"""Apply corrections to stored equipment, handling late, duplicate and out-of-order changes.

Each cell takes the change with the latest ``changed_at``, with ties broken by the largest ``change_id``. The
``applied_changes`` table stores each cell's latest change, including tombstones, so a late-arriving older
change can neither overwrite a newer value nor restore a deleted cell.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.text import is_filled
from fitgrade.operators.levels import grade_core_rows, level_columns
from fitgrade.plans.score import RescoreReport, update_levels
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.session import run_concurrently
from fitgrade.sources.scratch import materialize
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    APPLIED_CHANGES_TABLE,
    CELL_KEY,
    EQUIPMENT_TABLE,
    LABEL_CACHE_TABLE,
    REJECTED_CHANGES_TABLE,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CorrectionReport:
    """Counts of rejected changes and affected cells, plus the latest change for each affected cell."""

    n_rejected: int
    n_cells: int
    winners: DataFrame = field(repr=False)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each cell. Map-side aggregation avoids skew from hot keys."""
    latest = F.max(F.struct("changed_at", "change_id", "raw_value", "received_at"))
    return (
        changes.groupBy(CELL_KEY)
        .agg(latest.alias("latest"))
        .select(*CELL_KEY, "latest.*")
    )


def apply_changes(store: Store, changes: DataFrame) -> CorrectionReport:
    """Upsert equipment cells, deleting those whose new value is blank. This operation is idempotent.

    Changes with a null vehicle id, feature or change timestamp are written to ``rejected_changes``.
    """
    is_valid = F.expr(
        "vehicle_id IS NOT NULL AND feature IS NOT NULL AND changed_at IS NOT NULL"
    )
    candidate_changes = changes.filter(is_valid)
    if store.has(APPLIED_CHANGES_TABLE):
        incoming_changes = materialize(get_latest_changes(candidate_changes), "changes")
        candidate_changes = incoming_changes.unionByName(
            store.read(
                APPLIED_CHANGES_TABLE, matching=incoming_changes.select(CELL_KEY)
            )
        )
    rejected_result, applied_result = run_concurrently(
        store.spark,
        lambda: store.upsert(
            REJECTED_CHANGES_TABLE, changes.filter(~is_valid).distinct()
        ),
        lambda: store.upsert(
            APPLIED_CHANGES_TABLE, get_latest_changes(candidate_changes)
        ),
    )
    cell_updates = applied_result.rows.select(*CELL_KEY, "raw_value", "change_id")
    store.upsert(
        EQUIPMENT_TABLE, cell_updates, delete_where=~is_filled(F.col("raw_value"))
    )
    report = CorrectionReport(
        rejected_result.n_rows, applied_result.n_rows, cell_updates
    )
    log.info("%s", report)
    return report


def correct_and_rescore(
    store: Store, changes: DataFrame, profile: Profile = VEHICLES
) -> RescoreReport:
    """Apply changes and update the stored levels and scores of the affected vehicles."""
    graded_rows = grade_core_rows(
        apply_changes(store, changes).winners,
        store.read_or_empty(LABEL_CACHE_TABLE),
        profile,
    )
    has_value = is_filled(F.col("raw_value"))
    masked_cols = {name: F.when(has_value, F.col(name)) for name in ("level", "source")}
    return update_levels(
        store, graded_rows.withColumns(masked_cols).select(level_columns())
    )
