"""Test each streaming job on input split randomly across files, with a crash and restart midway."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fitgrade.operators.cleaning import with_cell_count
from fitgrade.queries import analysis_sql, scoring_sql, streams_sql
from fitgrade.sources import tables
from fitgrade.streaming.deliveries import stream_csv_deliveries
from fitgrade.streaming.findings import maintain_era_correlation, maintain_rating_trend
from fitgrade.streaming.labels import label_equipment_stream, maintain_reply_health
from fitgrade.streaming.scores import apply_correction_stream, score_equipment_stream
from tests.helpers import (
    assert_rows_equal,
    assert_arrow_tables_equal,
    recording_classifier,
    run_sql,
    stopping_at,
    create_table_df,
    read_prompted_texts,
)


@pytest.fixture
def feed(spark, small_data, tmp_path):
    def run_with_crash(table, job, crash_at):
        rows = pq.read_table(tables.table_path(small_data, table))
        shuffled_indices = random.Random(4).sample(range(rows.num_rows), rows.num_rows)
        input_dir = Path(tables.table_path(tmp_path, table))
        input_dir.mkdir()

        def write_and_process(*parts):
            for part in parts:
                pq.write_table(
                    rows.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
                )
            job(tables.stream_table(spark, tmp_path, table, files_per_batch=1))

        write_and_process(0)
        with stopping_at(crash_at):
            write_and_process(1)
        write_and_process(2)

    return run_with_crash


@pytest.fixture
def check(small_data):
    return lambda df, sql: assert_arrow_tables_equal(
        df.toArrow(), run_sql(small_data, sql)
    )


def test_cleans_streamed_csv_records(store, feed, check):
    feed(
        tables.CSV_RECORDS_TABLE,
        lambda records: stream_csv_deliveries(store, records),
        tables.EQUIPMENT_TABLE,
    )
    vehicles = with_cell_count(
        store.read(tables.VEHICLE_TABLE), store.read(tables.EQUIPMENT_TABLE)
    )
    check(vehicles.drop("vehicle_id"), streams_sql.STREAM_CLEAN_CSV)
    assert vehicles.select("vehicle_id").distinct().count() == vehicles.count()


def test_cleans_streamed_csv_files(store, tmp_path):
    column_types = {
        "curb_weight": "double",
        "drive_train": "string",
        "body_frame": "string",
        "num_of_seating": "string",
    }
    input_dir = tmp_path / "arriving"
    input_dir.mkdir()
    for name, records in {
        "b": '4,"two\nlines"\nbad\n',
        "a": '5,awd\n4.0,"two\nlines",N/A\n',
    }.items():
        (input_dir / f"{name}.csv").write_text(",".join(column_types) + "\n" + records)
        stream_csv_deliveries(store, str(input_dir), column_types)
    assert_rows_equal(
        store.read(tables.VEHICLE_TABLE).select("vehicle_id", "drive_train"),
        [(0, "TWO\nLINES"), (1, "AWD")],
    )
    assert_rows_equal(
        store.read(tables.REJECTED_RECORDS_TABLE).select("record"), [("bad",)]
    )


def test_labels_each_new_text_once(store, small_data, feed, check, tmp_path):
    store.copy_from(small_data, tables.LABEL_CACHE_TABLE)
    classifier = recording_classifier(tmp_path / "asked")
    feed(
        tables.EQUIPMENT_TABLE,
        lambda equipment: label_equipment_stream(store, equipment, classifier),
        tables.LABEL_REPLIES_TABLE,
    )
    new_labels = (
        store.read(tables.LABEL_CACHE_TABLE)
        .filter("batch_id IS NOT NULL")
        .select(tables.LABEL_COLUMNS)
    )
    check(new_labels, streams_sql.STREAM_CLASSIFY_NEW_VALUES)
    assert read_prompted_texts(tmp_path / "asked") == sorted(
        row.raw_value for row in new_labels.collect()
    )


def test_reply_health(store, small_data, feed, check):
    store.copy_from(small_data, tables.LABEL_BATCHES_TABLE)
    feed(
        tables.LABEL_REPLIES_TABLE,
        lambda replies: maintain_reply_health(store, replies),
        tables.REPLY_HEALTH_TABLE,
    )
    check(store.read(tables.REPLY_HEALTH_TABLE), streams_sql.STREAM_REPLY_HEALTH)


def test_scoring(store, small_data, feed, check):
    store.copy_from(small_data, tables.LABEL_CACHE_TABLE)
    store.replace(
        tables.LEVEL_TABLE,
        create_table_df(store.spark, tables.LEVEL_TABLE, (-1, "left over")),
    )
    feed(
        tables.EQUIPMENT_TABLE,
        lambda equipment: score_equipment_stream(store, equipment),
        tables.SCORE_TABLE,
    )
    check(
        store.read(tables.LEVEL_TABLE).drop("unresolved_text"),
        scoring_sql.RESOLVE_LEVELS,
    )
    check(store.read(tables.SCORE_TABLE), scoring_sql.BUILD_EQUIPMENT_SCORES)


def test_corrections(store, small_data, feed, check):
    store.copy_from(small_data, tables.EQUIPMENT_TABLE, tables.LABEL_CACHE_TABLE)
    feed(
        tables.CHANGES_TABLE,
        lambda changes: apply_correction_stream(store, changes),
        tables.LEVEL_TABLE,
    )
    check(store.read(tables.EQUIPMENT_TABLE), scoring_sql.APPLY_EQUIPMENT_CHANGES)
    check(store.read(tables.SCORE_TABLE), streams_sql.STREAM_RESCORE_CHANGES)


def test_rating_trend(store, feed, check):
    feed(
        tables.VEHICLE_TABLE,
        lambda vehicles: maintain_rating_trend(store, vehicles),
        tables.RATING_TREND_TABLE,
    )
    check(store.read(tables.RATING_TREND_TABLE), analysis_sql.TREND_BY_TYPE)


def test_era_correlation(store, small_data, feed, check):
    store.copy_from(small_data, tables.EQUIPMENT_TABLE, tables.LABEL_CACHE_TABLE)
    feed(
        tables.VEHICLE_TABLE,
        lambda vehicles: maintain_era_correlation(store, vehicles),
        tables.ERA_CORRELATION_TABLE,
    )
    check(store.read(tables.ERA_CORRELATION_TABLE), analysis_sql.BINNED_CORRELATION)
