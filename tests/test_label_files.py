"""Tests for reading and writing JSON label files. All malformed documents are synthetic."""

import json

from fitgrade.plans.cache import import_labels
from fitgrade.sources.label_files import (
    parse_label_entries,
    deduplicate_labels,
    read_label_files,
    write_label_files,
)
from fitgrade.sources.tables import (
    LABEL_COLUMNS,
    LABEL_CACHE_TABLE,
    LABEL_FILE_PROBLEMS_TABLE,
    LABEL_FILES_TABLE,
)
from tests.helpers import assert_rows_equal, create_table_df


def entry(value, level, **overrides):
    return {
        "feature": "abs",
        "value": value,
        "level": level,
        "confidence": "high",
        "source": "llm",
        **overrides,
    }


def make_label_json(*entries):
    return json.dumps(
        {f"key {len(entries) - index}": item for index, item in enumerate(entries)},
        indent=2,
    )


def documents(spark, *contents):
    return create_table_df(
        spark,
        LABEL_FILES_TABLE,
        *[(n, f"{n}.json", content) for n, content in enumerate(contents)],
    )


def test_deduplication_keeps_last_valid_entry_from_oldest_file(spark):
    older_json = make_label_json(
        entry("x", 0), entry("x", 1), entry("x", 5), entry("a||b", 2.0)
    )
    newer_json = make_label_json(
        entry("x", 2), entry("X", 2), entry("x ", 2, source=None)
    )
    duplicate_key_json = '{"k": {"feature": "abs", "value": "y", "level": 0, "level": 1, "confidence": "low"}}'
    labels_df = deduplicate_labels(
        parse_label_entries(
            documents(spark, older_json, newer_json, duplicate_key_json)
        )
    )
    assert_rows_equal(
        labels_df.select("raw_value", "level", "source", "file_id"),
        [
            ("x", 1, "llm", 0),
            ("a||b", 2, "llm", 0),
            ("X", 2, "llm", 1),
            ("x ", 2, None, 1),
            ("y", 1, None, 2),
        ],
    )


def test_import_reports_invalid_input_and_preserves_cached_labels(spark, store):
    invalid_entries = [
        entry(7, 1),
        entry("x", "1"),
        entry("x", True),
        entry("x", 1, confidence="High"),
        None,
        [],
        3,
    ]
    mixed_json = make_label_json(
        *invalid_entries, json.dumps(entry("x", 1)), entry("new", 1), entry("old", 1)
    )
    valid_json = make_label_json(entry("lost", 1))
    store.replace(
        LABEL_CACHE_TABLE, create_table_df(spark, LABEL_CACHE_TABLE, ("abs", "old", 0))
    )

    report = import_labels(
        store,
        documents(
            spark,
            mixed_json,
            valid_json[:-1],
            valid_json + "}",
            f"[{valid_json}]",
            "",
            None,
            "{}",
        ),
    )
    assert (report.n_rejected_files, report.n_skipped_entries, report.n_added) == (
        4,
        8,
        1,
    )
    assert_rows_equal(
        store.read(LABEL_CACHE_TABLE).select("raw_value", "level"),
        [("old", 0), ("new", 1)],
    )
    assert_rows_equal(
        store.read(LABEL_FILE_PROBLEMS_TABLE).drop("file_name"),
        [(0, "skipped_entry", 8), *[(n, "rejected_file", 1) for n in range(1, 5)]],
    )


def test_non_object_entry_at_any_position_does_not_affect_valid_entries(spark):
    valid_entries = [entry("x", 0), entry("y", 1)]
    contents = [
        make_label_json(*valid_entries[:i], invalid, *valid_entries[i:])
        for i in range(3)
        for invalid in (3, "x", "", None, [entry("z", 2)])
    ]
    valid_df = (
        parse_label_entries(documents(spark, *contents))
        .filter("problem IS NULL")
        .select("raw_value", "level")
    )
    assert_rows_equal(valid_df, [("x", 0), ("y", 1)] * len(contents))


def test_read_preserves_path_order_and_skips_missing_files(spark, tmp_path):
    paths = [
        tmp_path / "z ältere [1].json",
        tmp_path / "missing.json",
        tmp_path / "a.json",
    ]
    paths[0].write_text(make_label_json(entry("x", 0)))
    paths[2].write_text(make_label_json(entry("x", 2), entry("y", 2)))
    labels_df = deduplicate_labels(parse_label_entries(read_label_files(spark, *paths)))
    assert_rows_equal(
        labels_df.select("raw_value", "level", "file_id"), [("x", 0, 0), ("y", 2, 1)]
    )
    assert read_label_files(spark, paths[1]).isEmpty()


def test_labels_round_trip_through_multiple_files(spark, tmp_path):
    texts = ['"', "\\", "a\nb", " pad ", "a||b", "😀", "", *map(str, range(20))]
    rows = [
        *(("abs", text, 1, "low", "llm") for text in texts),
        ("abs||a", "b", 2, "high", None),
    ]
    write_label_files(
        create_table_df(spark, LABEL_CACHE_TABLE, *rows),
        str(tmp_path / "out"),
        labels_per_file=20,
    )

    file_contents = [
        json.loads(path.read_text()) for path in (tmp_path / "out").glob("part-*")
    ]
    assert len(file_contents) == 2
    assert any(
        content.get("abs||a\nb") == entry("a\nb", 1, confidence="low")
        for content in file_contents
    )
    assert_rows_equal(
        deduplicate_labels(
            parse_label_entries(read_label_files(spark, tmp_path / "out"))
        ).select(LABEL_COLUMNS),
        rows,
    )
