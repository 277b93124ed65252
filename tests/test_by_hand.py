"""Test reports on a small synthetic dataset against hand-calculated values."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitgrade.sources import tables
from tests.helpers import assert_rows_equal, run_queries

# The scores are 0.5 for vehicle 1, 1.5 for vehicle 2, 1.0 for vehicle 3 and 2.0 for vehicle 5.
INPUTS = {
    tables.VEHICLE_TABLE: [
        ("vehicle_id", "make", "model", "model_yr", "vehicle_type", "overall_stars"),
        (1, "A", "X", 2011, "PC", 3.0),
        (2, "A", "X", 2012, "PC", 5.0),
        (3, "B", "Y", 2012, "PC", 4.0),
        (4, "B", "Z", 2012, "MPV", 2.0),
        (5, "B", "Y", 2010, "SUV", 4.0),
        (6, "A", "X", None, "PC", 1.0),
        (7, "A", "W", 2016, "TRUCK", None),
        (8, "A", "W", 2019, "TRUCK", float("nan")),
    ],
    tables.EQUIPMENT_TABLE: [
        ("vehicle_id", "feature", "raw_value"),
        *((1, "abs", "No"), (1, "adl", "A")),
        *((2, "abs", "S"), (2, "adl", "A")),
        *((3, "abs", "A"), (3, "adl", "No")),
        *((4, "abs", "??"), (5, "abs", "S"), (7, "ars_loc", "Front")),
        *((90, "ars_loc", "Front"), (91, "ars_loc", "Front"), (91, "wings", "S")),
    ],
    tables.LABEL_CACHE_TABLE: [
        ("feature", "raw_value", "level", "confidence"),
        ("abs", "A", 2, "low"),
        ("adl", "A", 1, "high"),
        ("abs", "S", 1, "medium"),
        ("abs", "No", 0, "low"),
    ],
    tables.RAW_VEHICLES_TABLE: [
        ("row_no", "drive_train", "body_frame", "num_of_seating", "curb_weight"),
        (10, "awd", "uni body", "8 or 7", 0.0),
        (20, "awd", "uni body", "8 or 7", 0.0),
        (30, "AWD", "Uni-Body", "8 or 7", None),
        (40, " ", None, "5", None),
        (50, "4x4", None, "varies", None),
        (60, None, None, None, None),
    ],
}

POST = "Post-2011 protocol"
PRE = "Pre-2011 protocol"
EXPECTED = {
    "trend_by_year": [
        (2010, 4.0, 1),
        (2011, 3.0, 1),
        (2012, 11 / 3, 3),
        (None, 1.0, 1),
    ],
    "trend_by_type": [
        (2011, "PC", 3.0, 1),
        (2012, "PC", 4.5, 2),
        (2012, "MPV", 2.0, 1),
        (None, "PC", 1.0, 1),
    ],
    "source_counts": [("rule", 4), ("llm", 3), ("unresolved", 1)],
    "value_frequency": [
        *(
            ("abs", "No", 1, 0.2),
            ("abs", "S", 2, 0.4),
            ("abs", "A", 1, 0.2),
            ("abs", "??", 1, 0.2),
        ),
        *(
            ("adl", "A", 2, 2 / 3),
            ("adl", "No", 1, 1 / 3),
            ("ars_loc", "Front", 3, 1.0),
            ("wings", "S", 1, 1.0),
        ),
    ],
    "residual_pairs": [
        ("abs", "A", 1, 2, "low"),
        ("abs", "??", 1, None, None),
        ("adl", "A", 2, 1, "high"),
    ],
    "label_coverage": [
        ("abs", 5, 0.6, 0.8, 4, 2, 1),
        ("adl", 3, 1 / 3, 1.0, 2, 1, 0),
        ("ALL", 8, 0.5, 7 / 8, 6, 3, 1),
    ],
    "label_agreement": [
        *((0, 0, 1, 1, 50.0), (0, 1, 0, 0, 0.0), (0, 2, 0, 0, 0.0)),
        *((1, 0, 0, 0, 0.0), (1, 1, 0, 0, 0.0), (1, 2, 0, 0, 0.0)),
        *((2, 0, 0, 0, 0.0), (2, 1, 1, 2, 50.0), (2, 2, 0, 0, 0.0)),
    ],
    "label_disagreements": [("abs", "S", 2, 1, "medium", 2)],
    "conflicting_labels": [("a", 0, 1, 1, 3)],
    "segment_profile": [
        ("PC", 4, 3, 1.0, 3.25),
        ("MPV", 1, 0, None, 2.0),
        ("SUV", 1, 1, 2.0, 4.0),
    ],
    "cohort_coverage": [
        (POST, 2010, 4, 4, 3, 3, 3),
        (POST, 2015, 2, 0, 0, 0, 0),
        (PRE, 2010, 1, 1, 1, 1, 0),
        (PRE, None, 1, 1, 0, 0, 0),
    ],
    "make_scorecard": [
        ("A", 2, 1, 1.0, 4.0, 0.125, 0.25),
        ("B", 1, 1, 1.0, 4.0, -0.25, -0.5),
    ],
    "rule_change_impact": [(1, 1, 0.5, 1.0), (2, 1, 1.5, 2.0), (3, 1, 1.0, 1.0)],
    "low_confidence_impact": [(3, 1, 2, 1.0, 0.0)],
    "store_integrity": [
        ("vehicles_without_equipment", 2),
        ("vehicles_with_only_unscored_features", 1),
        ("vehicles_without_year", 1),
        ("ratings_before_the_protocol", 1),
        ("ratings_outside_the_main_types", 1),
        ("cells_of_unknown_vehicles", 3),
        ("cells_of_unknown_features", 1),
    ],
    "model_line_upgrades": [("abs", "raised", 1, 2.0), ("adl", "kept", 1, 2.0)],
    "recode_audit": [
        ("drive_train", "awd", "AWD", 2, True),
        ("drive_train", "AWD", "AWD", 1, False),
        ("drive_train", " ", None, 1, True),
        ("drive_train", "4x4", "4WD", 1, True),
        ("body_frame", "uni body", "Uni-Body", 2, True),
        ("body_frame", "Uni-Body", "Uni-Body", 1, False),
        ("num_of_seating", "8 or 7", "8", 3, True),
        ("num_of_seating", "5", "5", 1, False),
        ("num_of_seating", "varies", None, 1, True),
    ],
    "variant_duplicates": [(10, 10, 2), (30, 10, 2)],
}


@pytest.fixture(scope="module")
def result(spark, small_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("by-hand"))
    for table, (columns, *rows) in INPUTS.items():
        schema = pq.read_schema(tables.table_path(small_data, table))
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tables.table_path(data_dir, table)
        )
    results = run_queries(spark, data_dir, [*EXPECTED, "raw_column_profile"])
    return lambda name: [
        tuple(row.values()) for row in results[name].result().to_pylist()
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(result, name):
    assert_rows_equal(result(name), EXPECTED[name])


def test_raw_column_profile(result):
    profile = {name: tuple(stats) for name, *stats in result("raw_column_profile")}
    assert profile.pop("drive_train") == (1, 1, 4, 3, 2, "awd", 2)
    assert profile.pop("body_frame") == (3, 0, 3, 2, 2, "uni body", 2)
    assert profile.pop("num_of_seating") == (1, 0, 5, 3, 3, "8 or 7", 3)
    assert list(profile.values()) == [(6, 0, 0, 0, 0, None, 0)] * 61
