"""Load a delivery into the store: deduplicate, assign ids, clean, and split into vehicle and equipment tables.

Deduplication runs before cleaning, so rows that differ only in spelling are both kept. The ``seen_records``
table stores a fingerprint of each vehicle's values before cleaning, which is used to match later deliveries.
"""

from __future__ import annotations

import json
import logging
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fitgrade.functions.lines import from_csv_line, to_csv_line
from fitgrade.functions.stats import sum_or_zero
from fitgrade.functions.text import fingerprint
from fitgrade.operators.cleaning import (
    deduplicate_rows,
    equipment_cells,
    has_placeholder,
    repair,
    require_columns,
    drop_equipment_columns,
)
from fitgrade.operators.numbering import add_row_numbers
from fitgrade.plans.score import add_scores
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.session import run_concurrently
from fitgrade.sources import files
from fitgrade.sources.csv_delivery import (
    HEADER_MISMATCH,
    Delivery,
    DeliveryError,
    read_delivery,
)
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
)

log = logging.getLogger(__name__)

# Caches the next available vehicle id and the table versions it is valid for, to avoid a scan.
_NEXT_ID_FILE = "next_vehicle_id.json"


@dataclass(frozen=True)
class LoadReport:
    """Counts for each stage of a load. ``raw_rows`` equals ``duplicate_rows`` plus ``vehicles``."""

    rejected_records: int
    raw_rows: int
    raw_columns: int
    duplicate_rows: int
    zero_weights: int
    vehicle_columns: int
    vehicles: int
    equipment: int


@dataclass(frozen=True)
class AppendReport:
    """Row counts appended by one call; zero if the delivery was already loaded."""

    delivery_id: str
    vehicles: int
    equipment: int


def load_csv(
    store: Store, source: str | DataFrame, profile: Profile = VEHICLES
) -> LoadReport:
    """Overwrite the vehicle and equipment tables with a CSV delivery.

    ``source`` is a file or directory of CSV files with headers, or a DataFrame of their records. Malformed records
    are written to ``rejected_records`` with a reason. Vehicle ids start at 0 and follow input order.

    Raises:
        DeliveryError: If the headers are invalid or every record is rejected. Raised before any write.
    """
    delivery = read_deduplicated_delivery(store, source, profile)
    require_accepted(delivery)
    n_rejected = store.replace(REJECTED_RECORDS_TABLE, delivery.rejected).n_rows
    deduped_df = delivery.accepted.drop("record_no")
    n_columns = len(deduped_df.drop("vehicle_id", "n_copies", "fingerprint").columns)
    return _replace_tables(store, deduped_df, n_rejected, n_columns, profile)


def load_rows(
    store: Store, df: DataFrame, order_col: str, profile: Profile = VEHICLES
) -> LoadReport:
    """Like :func:`load_csv` for typed rows. The unique ``order_col`` is stored as ``source_<order_col>``."""
    require_columns(df.columns, profile)
    return _replace_tables(
        store,
        _deduplicate_and_assign_ids(df, order_col),
        0,
        len(df.columns) - 1,
        profile,
    )


def append_rows(
    store: Store,
    df: DataFrame,
    order_col: str,
    delivery_id: str | None = None,
    profile: Profile = VEHICLES,
) -> AppendReport:
    """Append a delivery of typed rows, preserving existing vehicle ids.

    Rows are deduplicated within the delivery only. The append is idempotent, keyed on ``delivery_id`` or, if
    omitted, a content hash. If the level and score tables exist, the new vehicles are added to them too.
    """
    require_columns(df.columns, profile)
    deduped_df = _deduplicate_and_assign_ids(df, order_col)
    if delivery_id:
        return append_numbered(store, deduped_df, delivery_id, profile)
    # The content hash and the store both need the fingerprints, and computing them reads every column.
    fingerprints = materialize(
        deduped_df.select("vehicle_id", "fingerprint"), "digests"
    )
    return append_numbered(
        store, deduped_df, compute_content_hash(fingerprints), profile, fingerprints
    )


def append_csv(
    store: Store, source: str | DataFrame, delivery_id: str, profile: Profile = VEHICLES
) -> AppendReport:
    """Like :func:`append_rows` for a CSV delivery. Malformed records are appended to ``rejected_records``."""
    if store.has_tag(SEEN_RECORDS_TABLE, delivery_id):
        return AppendReport(delivery_id, 0, 0)
    delivery = read_deduplicated_delivery(store, source, profile)
    require_accepted(delivery)
    store.append(REJECTED_RECORDS_TABLE, delivery.rejected, delivery_id)
    return append_numbered(
        store, delivery.accepted.drop("record_no"), delivery_id, profile
    )


def append_numbered(
    store: Store,
    df: DataFrame,
    delivery_id: str,
    profile: Profile = VEHICLES,
    fingerprints: DataFrame | None = None,
) -> AppendReport:
    """Clean and append deduplicated rows, offsetting their zero-based ``vehicle_id`` past all existing ids.

    Vehicles are written first to reserve their ids, and fingerprints last. If the job fails in between, a retry
    reuses those ids and writes only what is missing, even after other deliveries. Scores are written before
    equipment, so that a score rebuild between the two writes cannot cause duplicates.

    Pass ``fingerprints`` (``vehicle_id`` and ``fingerprint``) if they have already been materialized.
    """
    if store.has_tag(SEEN_RECORDS_TABLE, delivery_id):
        return AppendReport(delivery_id, 0, 0)
    first_id = next_id = next_vehicle_id(store)
    if store.has_tag(VEHICLE_TABLE, delivery_id):
        first_id = (
            store.appended(VEHICLE_TABLE, delivery_id)
            .agg(F.min("vehicle_id"))
            .first()[0]
            or 0
        )
    global_id = F.col("vehicle_id") + first_id
    offset_df = df.withColumn("vehicle_id", global_id)
    seen_records = (df if fingerprints is None else fingerprints).select(
        global_id.alias("vehicle_id"), "fingerprint"
    )
    cells = equipment_cells(offset_df, "vehicle_id", profile)
    vehicles = store.append(
        VEHICLE_TABLE, _build_vehicle_rows(offset_df, profile), delivery_id
    )
    if not store.has_tag(EQUIPMENT_TABLE, delivery_id):
        add_scores(store, cells, delivery_id, profile)
    equipment = store.append(EQUIPMENT_TABLE, cells, delivery_id)
    save_next_vehicle_id(store, next_id + vehicles.n_rows)
    store.append(SEEN_RECORDS_TABLE, seen_records, delivery_id)
    report = AppendReport(delivery_id, vehicles.n_rows, equipment.n_rows)
    log.info("%s", report)
    return report


def read_deduplicated_delivery(
    store: Store, source: str | DataFrame, profile: Profile = VEHICLES
) -> Delivery:
    """Return a CSV delivery's deduplicated rows, with ids and ``fingerprint``, and its rejected records.

    Deduplication and id assignment each shuffle the whole delivery, so each row's typed values are serialized
    to a single CSV line for both steps.
    """
    parsed = read_delivery(store.spark, source, profile).rows
    require_columns(parsed.columns, profile)
    schema = parsed.drop("record_no", "rejection").schema
    serialized = parsed.select(
        "record_no", to_csv_line(schema).alias("line"), "rejection"
    )
    deduped_df = number_records(
        deduplicate_rows(serialized, "record_no")
    ).rows.withColumn("typed", from_csv_line(F.col("line"), schema))
    typed_df = deduped_df.select(
        "vehicle_id", "typed.*", "rejection", "record_no", "n_copies"
    )
    return Delivery(typed_df.withColumn("fingerprint", fingerprint(schema.names)))


def number_records(deduped_df: DataFrame) -> Delivery:
    """Assign ``vehicle_id`` to the deduplicated rows of a parsed delivery, in input order.

    Rejected records stay in the DataFrame so the source is parsed only once. They sort last to avoid id gaps.
    """
    return Delivery(
        add_row_numbers(
            deduped_df, [F.col("rejection").isNotNull(), "record_no"], "vehicle_id"
        ).rows
    )


def count_accepted(delivery: Delivery) -> int:
    """How many rows are sound. A header with other columns is an error, as its file's values would be misplaced."""
    mismatched_file = F.when(
        F.col("rejection.reason") == HEADER_MISMATCH, F.col("rejection.file_name")
    )
    n_accepted, file_name = delivery.rows.agg(
        F.count_if(F.isnull("rejection")), F.min(mismatched_file)
    ).first()
    if file_name is not None:
        raise DeliveryError(
            f"{file_name} has other columns than the rest of the delivery."
        )
    return n_accepted


def require_accepted(delivery: Delivery) -> None:
    """Raise a :class:`DeliveryError` if every record of a non-empty delivery is rejected."""
    if not count_accepted(delivery) and (example := delivery.rejected.first()):
        raise DeliveryError(
            f"Every record is rejected, such as one in {example.file_name} for {example.reason}."
        )


def compute_content_hash(df: DataFrame) -> str:
    """Return a hash of deduplicated, numbered rows that depends only on their values and order."""
    n_rows, checksum = df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("vehicle_id", "fingerprint")))
    ).first()
    return f"{n_rows}-{checksum}"


def next_vehicle_id(store: Store) -> int:
    """Return an id greater than any ever assigned. The tables are scanned only if another job has written to them."""
    state = {"next_id": 0, "versions": None}
    path = store.path(_NEXT_ID_FILE)
    if files.exists(store.spark, path):
        # Treat a state file truncated by an interrupted write as missing.
        with suppress(ValueError):
            state = json.loads(files.read_text_file(store.spark, path))
    if state["versions"] == _get_table_versions(store):
        return state["next_id"]
    max_ids = [state["next_id"] - 1] if state["versions"] else []
    existing_tables = filter(store.has, (VEHICLE_TABLE, EQUIPMENT_TABLE))
    for df in run_concurrently(
        store.spark, *(partial(store.read, table) for table in existing_tables)
    ):
        # Equipment ids rarely exceed the max vehicle id, so predicate pushdown skips nearly every row group.
        candidates = df.filter(F.col("vehicle_id") > max(max_ids)) if max_ids else df
        if (max_id := candidates.agg(F.max("vehicle_id")).first()[0]) is not None:
            max_ids.append(max_id)
    return max(max_ids, default=-1) + 1


def save_next_vehicle_id(store: Store, next_id: int) -> None:
    """Save the next available id together with the current vehicle and equipment table versions."""
    state_json = json.dumps(
        {"next_id": next_id, "versions": _get_table_versions(store)}
    )
    files.write_text_file(store.spark, store.path(_NEXT_ID_FILE), state_json)


def _get_table_versions(store: Store) -> list[int]:
    return [store.version(VEHICLE_TABLE), store.version(EQUIPMENT_TABLE)]


def _deduplicate_and_assign_ids(df: DataFrame, order_col: str) -> DataFrame:
    """Keep the first occurrence of each row and add ``n_copies``, ``fingerprint`` and a contiguous ``vehicle_id``."""
    deduped_df = add_row_numbers(
        deduplicate_rows(df, order_col), [order_col], "vehicle_id"
    ).rows
    deduped_df = deduped_df.withColumn(
        "fingerprint", fingerprint(df.drop(order_col).columns)
    )
    return deduped_df.withColumnRenamed(order_col, f"source_{order_col}")


def _build_vehicle_rows(df: DataFrame, profile: Profile) -> DataFrame:
    return repair(
        drop_equipment_columns(df.drop("n_copies", "fingerprint"), profile), profile
    )


def _replace_tables(
    store: Store, df: DataFrame, n_rejected: int, n_columns: int, profile: Profile
) -> LoadReport:
    # A full load reuses vehicle ids, so drop the derived tables to keep stale rows from joining to new vehicles.
    store.drop(
        LEVEL_TABLE,
        SCORE_TABLE,
        PREDICTED_RATINGS_TABLE,
        APPLIED_CHANGES_TABLE,
        SEEN_RECORDS_TABLE,
    )
    metrics = Observation()
    observed_df = df.observe(
        metrics,
        sum_or_zero(F.col("n_copies")).alias("raw"),
        F.count_if(has_placeholder(profile)).alias("placeholders"),
    )
    vehicles, equipment, _ = run_concurrently(
        store.spark,
        lambda: store.replace(VEHICLE_TABLE, _build_vehicle_rows(observed_df, profile)),
        lambda: store.replace(
            EQUIPMENT_TABLE, equipment_cells(df, "vehicle_id", profile)
        ),
        lambda: store.replace(
            SEEN_RECORDS_TABLE, df.select("vehicle_id", "fingerprint")
        ),
    )
    save_next_vehicle_id(store, vehicles.n_rows)
    report = LoadReport(
        rejected_records=n_rejected,
        raw_rows=metrics.get["raw"],
        raw_columns=n_columns,
        duplicate_rows=metrics.get["raw"] - vehicles.n_rows,
        zero_weights=metrics.get["placeholders"],
        vehicle_columns=len(vehicles.rows.columns),
        vehicles=vehicles.n_rows,
        equipment=equipment.n_rows,
    )
    log.info("%s", report)
    return report
