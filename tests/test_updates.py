"""Test incremental updates to stored equipment, levels and scores."""

import csv
from datetime import UTC, datetime

import pytest

from fitgrade.operators.levels import equipment_levels
from fitgrade.operators.scores import compute_vehicle_scores
from fitgrade.plans.correct import correct_and_rescore
from fitgrade.plans.load import append_rows, load_rows
from fitgrade.plans.score import apply_new_labels, build_scores
from fitgrade.plans.update import Arrivals, UpdateReport, update_and_publish
from fitgrade.sources.tables import (
    CHANGES_TABLE,
    EQUIPMENT_TABLE,
    LABEL_CACHE_TABLE,
    LEVEL_TABLE,
    REJECTED_CHANGES_TABLE,
    SCORE_TABLE,
    SEEN_RECORDS_TABLE,
    create_small_dataframe,
)
from tests.helpers import assert_rows_equal, collect_rows, stopping_at, create_table_df


def make_timestamp(day):
    return datetime(2026, 2, day, tzinfo=UTC)


@pytest.fixture
def scored(spark, store):
    cells = [
        (1, "abs", "S"),
        (1, "adl", "Sd"),
        (2, "adl", "Sd"),
        (3, "abs", "No"),
        (3, "adl", "??"),
    ]
    store.replace(EQUIPMENT_TABLE, create_table_df(spark, EQUIPMENT_TABLE, *cells))
    build_scores(store)
    return store


def assert_matches_full_rebuild(store):
    levels = equipment_levels(
        store.read(EQUIPMENT_TABLE), store.read_or_empty(LABEL_CACHE_TABLE)
    )
    assert_rows_equal(store.read(LEVEL_TABLE), collect_rows(levels))
    assert_rows_equal(
        store.read(SCORE_TABLE), collect_rows(compute_vehicle_scores(levels))
    )


def test_new_labels_update_only_affected_vehicles_after_crash(spark, scored):
    scored.append(
        LABEL_CACHE_TABLE,
        create_table_df(spark, LABEL_CACHE_TABLE, ("adl", "Sd", 1), ("abs", "No", 2)),
    )
    with stopping_at(LEVEL_TABLE):
        apply_new_labels(scored)
    report = apply_new_labels(scored)
    assert (report.n_cells, report.n_vehicles) == (2, 2)
    assert apply_new_labels(scored).n_cells == 0
    assert_matches_full_rebuild(scored)


def test_late_changes_do_not_override_newer_updates_or_deletes(spark, scored):
    invalid_change = (9, None, "abs", "S", make_timestamp(1))
    first_batch = [
        (5, 1, "abs", " Opt ", make_timestamp(5)),
        (4, 1, "abs", "No", make_timestamp(5)),
        (6, 3, "abs", "\xa0", make_timestamp(5)),
        invalid_change,
    ]
    late_batch = [
        (7, 1, "abs", "No", make_timestamp(4)),
        (8, 3, "abs", "S", make_timestamp(4)),
        (1, 4, "abs", "S", make_timestamp(1)),
        invalid_change,
    ]
    correct_and_rescore(
        scored, create_table_df(spark, CHANGES_TABLE, *first_batch, *first_batch)
    )
    correct_and_rescore(scored, create_table_df(spark, CHANGES_TABLE, *late_batch))

    assert_rows_equal(
        scored.read(EQUIPMENT_TABLE).filter("feature = 'abs'"),
        [(1, "abs", " Opt ", 5), (4, "abs", "S", 1)],
    )
    assert_rows_equal(scored.read(SCORE_TABLE), [(1, 1.0, 1), (4, 2.0, 1)])
    assert_rows_equal(scored.read(REJECTED_CHANGES_TABLE).select("change_id"), [(9,)])
    assert_matches_full_rebuild(scored)


def delivery(spark, *feature_values):
    """Build a DataFrame of rated cars, one per (abs, adl, ars) tuple of raw values."""
    schema = "row_no long, abs string, adl string, ars string"
    df = create_small_dataframe(
        spark, [(n, *row) for n, row in enumerate(feature_values)], schema
    )
    null_columns = (
        "make",
        "model",
        "vehicle_class",
        "drive_train",
        "body_frame",
        "num_of_seating",
    )
    constant_exprs = (
        "2015L AS model_yr",
        "'PC' AS vehicle_type",
        "1D AS curb_weight",
        "4D AS overall_stars",
    )
    return df.selectExpr(
        "*", *constant_exprs, *(f"STRING(NULL) AS {name}" for name in null_columns)
    )


@pytest.mark.parametrize(
    ("stop", "rebuild"),
    [(SCORE_TABLE, False), (EQUIPMENT_TABLE, True), (SEEN_RECORDS_TABLE, True)],
)
def test_retried_append_scores_vehicles_exactly_once(spark, scored, stop, rebuild):
    with stopping_at(stop):
        append_rows(scored, delivery(spark, ("S", "No", "??")), "row_no")
    if rebuild:
        build_scores(scored)
    append_rows(scored, delivery(spark, ("S", "No", "??")), "row_no")
    assert_rows_equal(scored.read(SCORE_TABLE).filter("vehicle_id = 4"), [(4, 1.0, 2)])
    assert_matches_full_rebuild(scored)


def test_incremental_update_output_matches_full_rebuild(spark, store, tmp_path):
    load_rows(store, delivery(spark, ("Opt", "Sd", None)), "row_no")
    build_scores(store)
    inputs = Arrivals(
        delivery=delivery(spark, ("S", "S", "S")),
        changes=create_table_df(
            spark, CHANGES_TABLE, (1, 1, "abs", "No", make_timestamp(1))
        ),
        labels=create_table_df(spark, LABEL_CACHE_TABLE, ("adl", "Sd", 2)),
    )
    for expected in (UpdateReport(1, 1, 1, 1), UpdateReport(0, 1, 0, 0)):
        assert (
            update_and_publish(store, inputs, tmp_path, single_file=True)[0] == expected
        )
        assert_matches_full_rebuild(store)
        published = csv.DictReader(
            (tmp_path / "dashboard.csv").read_text().splitlines()
        )
        scores = [
            (float(row["equipment_score"]), row["n_features_scored"])
            for row in published
        ]
        assert scores == [(1.5, "2"), (4 / 3, "3")]
