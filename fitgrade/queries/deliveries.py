"""Queries that profile, clean and load raw deliveries."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fitgrade.operators import cleaning, delivery_audit
from fitgrade.operators.numbering import add_row_numbers
from fitgrade.plans.load import append_rows, load_csv
from fitgrade.plans.score import build_scores
from fitgrade.plans.sync import sync_csv
from fitgrade.queries.inputs import create_temp_store
from fitgrade.session import run_concurrently
from fitgrade.sources.csv_delivery import (
    read_header_columns,
    infer_types,
    read_delivery,
)
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    CSV_RECORDS_TABLE,
    EQUIPMENT_TABLE,
    LABEL_CACHE_TABLE,
    LEVEL_TABLE,
    RAW_VEHICLES_TABLE,
    REISSUED_RECORDS_TABLE,
    SCORE_TABLE,
    VEHICLE_TABLE,
    read_table,
    create_small_dataframe,
)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from the full delivery, treating missing-value tokens as null."""
    records = read_table(spark, data_dir, CSV_RECORDS_TABLE)
    return infer_types(records, read_header_columns(records))


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a load would reject, with rejection reasons to report to the supplier."""
    return read_delivery(spark, read_table(spark, data_dir, CSV_RECORDS_TABLE)).rejected


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column: null and blank counts, cardinality and most frequent value."""
    return delivery_audit.profile_text_columns(
        read_table(spark, data_dir, RAW_VEHICLES_TABLE)
    )


def recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value with its normalized value and row count, to find gaps in the cleaning rules."""
    return delivery_audit.count_recodings(
        read_table(spark, data_dir, RAW_VEHICLES_TABLE)
    )


def variant_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that load as separate vehicles but are duplicates after normalization."""
    return delivery_audit.find_duplicates_after_cleaning(
        read_table(spark, data_dir, RAW_VEHICLES_TABLE), "row_no"
    )


def dedupe_and_number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row of each exact-duplicate group, with the group size and a consecutive ID in source order."""
    deduplicated = cleaning.deduplicate_rows(
        read_table(spark, data_dir, RAW_VEHICLES_TABLE), "row_no"
    )
    return add_row_numbers(
        deduplicated.select("row_no", "n_copies", "make", "model", "model_yr"),
        ["row_no"],
        "vehicle_id",
    ).rows


def normalize_vehicle_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw row's weights, drive train and body frame, and parse its seat count."""
    return cleaning.repair(read_table(spark, data_dir, RAW_VEHICLES_TABLE)).select(
        "row_no",
        "curb_weight",
        "gross_weight",
        "drive_train",
        "body_frame",
        "num_of_seating",
        "num_of_seating_min",
    )


def unpivot_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot a delivery's equipment columns to one row per non-blank value."""
    return cleaning.equipment_cells(
        read_table(spark, data_dir, RAW_VEHICLES_TABLE), "row_no"
    )


def clean_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV delivery into a new store and return the stored vehicles with their equipment counts."""
    store = Store.temporary(spark)
    load_csv(store, read_table(spark, data_dir, CSV_RECORDS_TABLE))
    return cleaning.with_cell_count(
        store.read(VEHICLE_TABLE), store.read(EQUIPMENT_TABLE)
    )


def reload_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload an existing store from the CSV delivery, rebuild scores and return audit counts for each stage."""
    store = create_temp_store(
        spark, data_dir, VEHICLE_TABLE, EQUIPMENT_TABLE, LABEL_CACHE_TABLE
    )

    def count_rows(*tables: str) -> dict[str, int]:
        return dict(
            zip(
                tables,
                run_concurrently(spark, *(store.read(table).count for table in tables)),
                strict=True,
            )
        )

    counts = {
        f"{table}_before": n_rows
        for table, n_rows in count_rows(VEHICLE_TABLE, EQUIPMENT_TABLE).items()
    }
    counts |= asdict(load_csv(store, read_table(spark, data_dir, CSV_RECORDS_TABLE)))
    build_scores(store)
    counts |= count_rows(VEHICLE_TABLE, EQUIPMENT_TABLE, LEVEL_TABLE, SCORE_TABLE)
    return create_small_dataframe(spark, counts.items(), "metric string, value bigint")


def append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed delivery, preserving existing vehicle IDs, and return all stored vehicles."""
    store = create_temp_store(spark, data_dir, VEHICLE_TABLE, EQUIPMENT_TABLE)
    append_rows(store, read_table(spark, data_dir, RAW_VEHICLES_TABLE), "row_no")
    vehicles = store.read(VEHICLE_TABLE).select(
        "vehicle_id", "source_row_no", "make", "model_yr", "drive_train"
    )
    return cleaning.with_cell_count(vehicles, store.read(EQUIPMENT_TABLE))


def sync_reissued_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score the CSV delivery, sync with the reissued version and return each vehicle's sync outcome."""
    store = create_temp_store(spark, data_dir, LABEL_CACHE_TABLE)
    load_csv(store, read_table(spark, data_dir, CSV_RECORDS_TABLE))
    build_scores(store)
    vehicle_columns = [
        "vehicle_id",
        "make",
        "model",
        "model_yr",
        "drive_train",
        "overall_stars",
    ]
    previous_vehicles = store.read(VEHICLE_TABLE).select(vehicle_columns)
    outcomes = sync_csv(
        store, read_table(spark, data_dir, REISSUED_RECORDS_TABLE)
    ).outcomes
    withdrawn = outcomes.filter("outcome = 'withdrawn'").join(
        previous_vehicles, "vehicle_id"
    )
    vehicles = outcomes.join(
        store.read(VEHICLE_TABLE).select(vehicle_columns), "vehicle_id"
    ).unionByName(withdrawn)
    scores = store.read(SCORE_TABLE).select("vehicle_id", "equipment_score")
    return cleaning.with_cell_count(vehicles, store.read(EQUIPMENT_TABLE)).join(
        scores, "vehicle_id", "left"
    )
