"""Test the pipeline end to end, from CSV to analysis, on nine synthetic rows with hand-computed results."""

import csv
import json
from unittest import mock

import pytest

from fitgrade import Store
from fitgrade.cli import main
from fitgrade.models.forest import ForestSettings
from fitgrade.operators import correlation, pairs, populations, scores
from fitgrade.plans.export import write_dashboard
from fitgrade.plans.load import load_csv
from fitgrade.plans.refresh import refresh
from fitgrade.plans.score import build_scores
from fitgrade.queries.scoring_sql import APPLY_EQUIPMENT_CHANGES
from fitgrade.sources import tables
from fitgrade.sources.csv_export import publish_csv, write_csv
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    assert_arrow_tables_equal,
    collect_rows,
    run_sql,
    stopping_at,
    create_table_df,
)

INCOMING_CSV = """\
model,model_yr,vehicle_type,overall_stars,abs,head_sab,head_sab_loc,\
make,vehicle_class,curb_weight,drive_train,body_frame,num_of_seating
M0,2011,PC,5,Standard,S,Front
M0,2011,PC,5,Standard,S,Front
M1,2014,MPV,4,Std [23%],No
M2,2012,TRUCK,3,A,No
M3,2016,PC,4,A,"  "
M4,2021,MPV,5,S2,A
M5,2019,4 DR,4,S,Avail (57%)
M6,1995,PC,,O
M7,2022,PC,4,,,Rear
"""
# The rule for "S" must take precedence over the second label.
LABELS = [("abs", "A", 1, "medium", "llm"), ("abs", "S", 1, "medium", "llm")]
EXPECTED_SCORES = [
    (0, 2.0, 2),
    (1, 1.0, 2),
    (2, 0.5, 2),
    (3, 1.0, 1),
    (5, 1.5, 2),
    (6, 1.0, 1),
]
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=3)


def create_labelled_store(spark, root):
    store = Store(spark, root)
    store.replace(
        tables.LABEL_CACHE_TABLE,
        create_table_df(spark, tables.LABEL_CACHE_TABLE, *LABELS),
    )
    return store


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    path = tmp_path_factory.mktemp("source") / "delivery.csv"
    path.write_text(INCOMING_CSV)
    return str(path)


@pytest.fixture(scope="module")
def scored(spark, source, tmp_path_factory):
    store = create_labelled_store(spark, tmp_path_factory.mktemp("store"))
    load_report = load_csv(store, source)
    assert (
        load_report.duplicate_rows,
        load_report.vehicles,
        load_report.equipment,
    ) == (1, 8, 14)
    assert build_scores(store).rows_by_source == {"rule": 8, "llm": 2, "unresolved": 2}
    return store


@pytest.fixture
def run(store, capsys):
    def run_job(job, *args):
        main([job, store.root, *map(str, args)])
        return capsys.readouterr().out

    return run_job


def test_pending_texts(scored):
    pending = pairs.pending(
        scored.read(tables.EQUIPMENT_TABLE), scored.read(tables.LABEL_CACHE_TABLE)
    )
    assert_rows_equal(pending, [("abs", "S2", 1), ("head_sab", "A", 1)])


def test_scores(scored):
    assert_rows_equal(scored.read(tables.SCORE_TABLE), EXPECTED_SCORES)


def test_correlations_and_label_impact(scored):
    variants = scores.compute_score_variants(scored.read(tables.LEVEL_TABLE))
    rated_df = populations.ratings_with_scores(
        scored.read(tables.VEHICLE_TABLE), variants
    )
    assert_rows_equal(
        rated_df.select("vehicle_id"), [(vehicle_id,) for vehicle_id in range(6)]
    )
    assert_rows_equal(
        correlation.overall_correlation(rated_df), [(6, 0.930261, 0.956183)], 1e-6
    )
    expected_by_era = [
        (2010, 3, 0.981981, 1.0),
        (2015, 2, None, None),
        (2020, 1, None, None),
    ]
    assert_rows_equal(correlation.correlate_by_era(rated_df), expected_by_era, 1e-6)
    assert_rows_equal(scores.summarize_label_impact(rated_df), [(4, 0.125, 0.125)])


@pytest.mark.parametrize("single_file", [False, True])
def test_export_replaces_previous_output_only_on_success(
    spark, scored, tmp_path, single_file
):
    path = tmp_path / "dashboard.csv"

    def read_exported_ids():
        parts = [path] if single_file else sorted(path.glob("*.csv"))
        return [
            row["vehicle_id"]
            for part in parts
            for row in csv.DictReader(part.read_text().splitlines())
        ]

    def write_and_crash(*args):
        write_csv(*args)
        raise SimulatedCrash

    publish_csv(
        spark.range(9, 10).toDF("vehicle_id"),
        tmp_path,
        path.name,
        ["vehicle_id"],
        single_file,
    )
    with mock.patch(
        "fitgrade.sources.csv_export.write_csv", write_and_crash
    ), pytest.raises(SimulatedCrash):
        write_dashboard(scored, tmp_path, single_file)
    assert read_exported_ids() == ["9"]
    assert write_dashboard(scored, tmp_path, single_file).path == str(path)
    assert read_exported_ids() == ["0", "2", "1", "3"]


def test_streaming_ingest_matches_batch_load_despite_invalid_files(
    scored, store, tmp_path, run
):
    input_dir = tmp_path / "arriving"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("curb_weight,drive_train\n1,too few columns\n")
    (input_dir / "b.csv").write_text(INCOMING_CSV)
    run("follow", "csv", input_dir)
    (input_dir / "c.csv").write_text(
        "curb_weight,drive_train,body_frame,num_of_seating\n1\n"
    )
    (input_dir / "d.txt").write_text("no header\n")
    run("follow", "csv", input_dir)
    for table in (tables.VEHICLE_TABLE, tables.EQUIPMENT_TABLE):
        assert_arrow_tables_equal(
            store.read(table).toArrow(), scored.read(table).toArrow()
        )
    assert_rows_equal(
        store.read(tables.REJECTED_RECORDS_TABLE).select("reason"),
        [("other_header",)] * 5,
    )


def test_resumed_refresh_matches_uninterrupted_run(spark, source, tmp_path):
    baseline_store = create_labelled_store(spark, tmp_path / "steady")
    resumed_store = create_labelled_store(spark, tmp_path / "stopped")
    assert (
        len(refresh(baseline_store, source, "monday", settings=SMALL_FOREST_SETTINGS))
        == 5
    )

    for table in (
        tables.EQUIPMENT_TABLE,
        tables.SCORE_TABLE,
        tables.ANALYSIS_REPORT_TABLE,
    ):
        with stopping_at(table):
            refresh(resumed_store, source, "monday", settings=SMALL_FOREST_SETTINGS)
    assert refresh(resumed_store, source, "monday", settings=SMALL_FOREST_SETTINGS) == [
        "report"
    ]
    assert (
        refresh(resumed_store, source, "monday", settings=SMALL_FOREST_SETTINGS) == []
    )

    for table in (
        tables.VEHICLE_TABLE,
        tables.LEVEL_TABLE,
        tables.ANALYSIS_REPORT_TABLE,
        tables.MODEL_COMPARISON_TABLE,
    ):
        assert_rows_equal(
            resumed_store.read(table), collect_rows(baseline_store.read(table))
        )


def test_cli_runs_pipeline_end_to_end(store, source, small_data, tmp_path, run):
    labels_path = tmp_path / "labels.json"
    field_names = ("feature", "value", "level", "confidence", "source")
    labels_path.write_text(
        json.dumps(
            {
                f"abs||{label[1]}": dict(zip(field_names, label, strict=True))
                for label in LABELS
            }
        )
    )

    assert "duplicate_rows=1" in run("load", source)
    assert "n_added=2" in run("import-labels", labels_path)
    assert "n_vehicles=6" in run("score")
    assert "n_rows=4" in run("export", tmp_path, "--single-file")
    published = csv.DictReader((tmp_path / "dashboard.csv").read_text().splitlines())
    assert [row["vehicle_id"] for row in published] == ["0", "2", "1", "3"]
    assert "n_cached=3" in run("label", "--offline", "--features", "abs, adl")
    assert "n_cells=1, n_vehicles=1" in run("rescore")
    assert_rows_equal(store.read(tables.SCORE_TABLE), [*EXPECTED_SCORES, (4, 2.0, 1)])
    assert "kept=8, added=0, withdrawn=0" in run("sync", source)
    assert "n_rows=5" in run("update", tmp_path, "--log", small_data)


def test_cli_runs_query(spark, small_data, capsys):
    main(["query", "source_counts", small_data])
    assert "unresolved" in capsys.readouterr().out


def test_cli_runs_maintenance_commands(store, source, small_data, run):
    with pytest.raises(SystemExit, match="has no table 'equipment'"):
        run("score")
    run("copy", small_data, tables.VEHICLE_TABLE, tables.EQUIPMENT_TABLE)
    run("correct", tables.table_path(small_data, tables.CHANGES_TABLE))
    assert len(run("compact", tables.EQUIPMENT_TABLE).splitlines()) == 2
    assert_arrow_tables_equal(
        store.read(tables.EQUIPMENT_TABLE).toArrow(),
        run_sql(small_data, APPLY_EQUIPMENT_CHANGES),
    )
    assert "vehicles=8" in run("append", source, "march")
    assert "vehicles=0" in run("append", source, "march")
