"""Sync the store with a new full snapshot of its source.

The source has no primary key, so records are matched on a fingerprint of their typed values before cleaning.
Unchanged vehicles keep their ids and are not rewritten. A modified record is deleted and inserted with a new id.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fitgrade.operators.numbering import add_row_numbers
from fitgrade.plans import load
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.session import run_concurrently
from fitgrade.sources.csv_delivery import DeliveryError
from fitgrade.sources.scratch import materialize
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    APPLIED_CHANGES_TABLE,
    EQUIPMENT_TABLE,
    LEVEL_TABLE,
    PREDICTED_RATINGS_TABLE,
    REJECTED_RECORDS_TABLE,
    SCORE_TABLE,
    SEEN_RECORDS_TABLE,
    VEHICLE_TABLE,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

_VEHICLE_KEYED_TABLES = (
    VEHICLE_TABLE,
    EQUIPMENT_TABLE,
    LEVEL_TABLE,
    SCORE_TABLE,
    APPLIED_CHANGES_TABLE,
    PREDICTED_RATINGS_TABLE,
)
_OUTCOME_SCHEMA = "vehicle_id bigint, outcome string, record_no bigint"


@dataclass(frozen=True)
class SyncReport:
    """Vehicle counts by outcome, plus each vehicle's ``outcome`` and first ``record_no`` in the new snapshot."""

    kept: int
    added: int
    withdrawn: int
    rejected_records: int
    outcomes: DataFrame = field(repr=False)


def sync_csv(
    store: Store, source: str | DataFrame, profile: Profile = VEHICLES
) -> SyncReport:
    """Insert and score the snapshot's new records, and delete vehicles it no longer contains from every table.

    ``source`` is a file or directory of CSV files with headers, or a DataFrame of their records. A snapshot with
    no accepted records is a no-op. The job is idempotent, so rerun it after a failure. Ids are never reused.
    """
    if store.has(VEHICLE_TABLE) and not store.has(SEEN_RECORDS_TABLE):
        raise DeliveryError(
            "These vehicles were not loaded from a delivery, so no edition can be matched to them."
        )
    snapshot = load.read_deduplicated_delivery(store, source, profile)
    if not load.count_accepted(snapshot):
        log.warning("The edition has no usable record, so the store stays as it is.")
        return SyncReport(
            0,
            0,
            0,
            snapshot.rejected.count(),
            create_small_dataframe(store.spark, [], _OUTCOME_SCHEMA),
        )
    n_rejected = store.replace(REJECTED_RECORDS_TABLE, snapshot.rejected).n_rows

    diff_df, counts = _diff_by_fingerprint(
        store.read_or_empty(SEEN_RECORDS_TABLE), snapshot.accepted
    )
    outcomes = diff_df.filter("outcome != 'added'")
    if counts["added"]:
        added_keys = diff_df.filter("outcome = 'added'").drop("vehicle_id")
        added_df = snapshot.accepted.drop("vehicle_id").join(
            added_keys.select("record_no"), "record_no", "left_semi"
        )
        added_df = add_row_numbers(added_df, ["record_no"], "vehicle_id").rows
        # Fingerprints are written last, so their table version is unchanged when an interrupted run is retried.
        tag = f"edition-{store.version(SEEN_RECORDS_TABLE)}-{load.compute_content_hash(added_df)}"
        load.append_numbered(store, added_df.drop("record_no"), tag, profile)
        outcomes = outcomes.unionByName(
            added_keys.join(store.appended(SEEN_RECORDS_TABLE, tag), "fingerprint")
        )
    if counts["withdrawn"]:
        _delete_vehicles(
            store, diff_df.filter("outcome = 'withdrawn'").select("vehicle_id")
        )
    outcomes = outcomes.select("vehicle_id", "outcome", "record_no")
    report = SyncReport(**counts, rejected_records=n_rejected, outcomes=outcomes)
    log.info("%s", report)
    return report


def _diff_by_fingerprint(
    stored: DataFrame, snapshot: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return each fingerprint's outcome and the counts by outcome. Only fingerprints and ids are shuffled."""
    outcome = (
        F.when(F.isnull("vehicle_id"), "added")
        .when(F.isnull("record_no"), "withdrawn")
        .otherwise("kept")
    )
    diff_df = stored.join(
        snapshot.select("fingerprint", "record_no"), "fingerprint", "full"
    ).withColumn("outcome", outcome)
    metrics = Observation()
    count_exprs = [
        F.count_if(F.col("outcome") == name).alias(name)
        for name in ("kept", "added", "withdrawn")
    ]
    return materialize(diff_df.observe(metrics, *count_exprs), "outcomes"), metrics.get


def _delete_vehicles(store: Store, vehicle_ids: DataFrame) -> None:
    """Delete vehicles from every table. Fingerprints are deleted last so a retry can find the pending deletes."""
    load.save_next_vehicle_id(store, load.next_vehicle_id(store))
    run_concurrently(
        store.spark,
        *(partial(store.delete, table, vehicle_ids) for table in _VEHICLE_KEYED_TABLES),
    )
    store.delete(SEEN_RECORDS_TABLE, vehicle_ids)
