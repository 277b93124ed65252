"""Test syncing a store with new source snapshots. All records, including malformed ones, are synthetic."""

import pytest

from fitgrade.plans.load import load_csv
from fitgrade.plans.score import build_scores
from fitgrade.plans.sync import sync_csv
from fitgrade.sources import tables
from fitgrade.sources.csv_delivery import DeliveryError
from tests.helpers import assert_rows_equal, stopping_at, create_table_df

HEADER = "make,model_yr,drive_train,abs,curb_weight,body_frame,num_of_seating"
FIRST_SNAPSHOT = ["A,2011,awd,S", "A,2011,AWD,S", "B,2012,,No"]
# Formatted as if exported by another tool: one variant of A is removed, B is updated, and C is new and duplicated.
SECOND_SNAPSHOT = [
    "C,2013,,Opt\r",
    '"A","2011.0","AWD","S",N/A\r',
    "B,2012,,S\r",
    "C,2013.0,None,Opt\r",
    "D,soon\r",
]
VEHICLE_KEYED_TABLES = (
    tables.VEHICLE_TABLE,
    tables.EQUIPMENT_TABLE,
    tables.LEVEL_TABLE,
    tables.SCORE_TABLE,
    tables.SEEN_RECORDS_TABLE,
)


def create_snapshot_df(spark, records):
    header = f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}"
    rows = [(index, "a.csv", record) for index, record in enumerate([header, *records])]
    return create_table_df(spark, tables.CSV_RECORDS_TABLE, *rows)


@pytest.fixture
def loaded(spark, store):
    load_csv(store, create_snapshot_df(spark, FIRST_SNAPSHOT))
    build_scores(store)
    return store


def assert_scores(store, expected):
    assert_rows_equal(
        store.read(tables.SCORE_TABLE).select("vehicle_id", "equipment_score"),
        list(expected.items()),
    )
    for table in VEHICLE_KEYED_TABLES:
        assert_rows_equal(
            store.read(table).select("vehicle_id"),
            [(vehicle_id,) for vehicle_id in expected],
        )


def test_sync_preserves_unchanged_vehicle_ids_and_is_idempotent(spark, loaded):
    report = sync_csv(loaded, create_snapshot_df(spark, SECOND_SNAPSHOT))
    assert (report.kept, report.added, report.withdrawn, report.rejected_records) == (
        1,
        2,
        2,
        1,
    )
    withdrawn_rows = [(0, "withdrawn", None), (2, "withdrawn", None)]
    assert_rows_equal(
        report.outcomes,
        [(1, "kept", 2), (3, "added", 1), (4, "added", 3), *withdrawn_rows],
    )
    assert_scores(loaded, {1: 2.0, 3: 1.0, 4: 2.0})

    versions = [loaded.version(table) for table in VEHICLE_KEYED_TABLES]
    assert sync_csv(loaded, create_snapshot_df(spark, SECOND_SNAPSHOT)).kept == 3
    assert sync_csv(loaded, create_snapshot_df(spark, ["D,soon"])).outcomes.isEmpty()
    assert [loaded.version(table) for table in VEHICLE_KEYED_TABLES] == versions


def test_interrupted_sync_recovers_without_reusing_ids(spark, loaded):
    with stopping_at(tables.SEEN_RECORDS_TABLE):
        sync_csv(loaded, create_snapshot_df(spark, FIRST_SNAPSHOT[:1]))
    sync_csv(loaded, create_snapshot_df(spark, FIRST_SNAPSHOT[:1]))
    with stopping_at(tables.EQUIPMENT_TABLE):
        sync_csv(loaded, create_snapshot_df(spark, FIRST_SNAPSHOT))
    sync_csv(loaded, create_snapshot_df(spark, FIRST_SNAPSHOT))
    assert_scores(loaded, {0: 2.0, 3: 2.0, 4: 0.0})


def test_sync_raises_if_vehicles_were_not_loaded_from_delivery(
    spark, store, small_data
):
    with pytest.raises(DeliveryError, match="not loaded from a delivery"):
        sync_csv(
            store.copy_from(small_data, tables.VEHICLE_TABLE),
            create_snapshot_df(spark, FIRST_SNAPSHOT),
        )
