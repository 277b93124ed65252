"""Tests for full and incremental loads of deliveries. All records, including malformed ones, are synthetic."""

from dataclasses import replace
from itertools import product
from unittest import mock

import pytest

from fitgrade import VEHICLES
from fitgrade.functions.text import fingerprint
from fitgrade.operators.cleaning import deduplicate_rows
from fitgrade.plans.cache import import_labels
from fitgrade.plans.load import (
    LoadReport,
    append_csv,
    append_rows,
    load_csv,
    load_rows,
    next_vehicle_id,
    save_next_vehicle_id,
    number_records,
    read_deduplicated_delivery,
)
from fitgrade.plans.score import build_scores, get_current_scores
from fitgrade.sources.csv_delivery import DeliveryError, read_delivery
from fitgrade.sources.tables import (
    CSV_RECORDS_TABLE,
    EQUIPMENT_TABLE,
    LABEL_FILES_TABLE,
    REJECTED_RECORDS_TABLE,
    SCORE_TABLE,
    SEEN_RECORDS_TABLE,
    VEHICLE_TABLE,
    read_table,
    create_small_dataframe,
)
from tests.helpers import assert_rows_equal, counting_work, stopping_at, create_table_df

HEADER = "MAKE,CURB_WEIGHT,DRIVE_TRAIN,BODY_FRAME,NUM_OF_SEATING,ABS,Wheel.Base\n"
ROWS_SCHEMA = "row_no bigint, curb_weight double, drive_train string, body_frame string, num_of_seating string, abs string"


def create_csv_folder(parent, **contents):
    folder = parent / "-".join(contents)
    folder.mkdir()
    for name, content in contents.items():
        (folder / f"{name}.csv").write_text(content)
    return str(folder)


def delivery(spark, *texts):
    return create_small_dataframe(
        spark,
        [(10 * index, 1.0, "adw", None, "5", text) for index, text in enumerate(texts)],
        ROWS_SCHEMA,
    )


def cells(store):
    return store.read(EQUIPMENT_TABLE).select("vehicle_id", "raw_value")


def test_load_csv_populates_vehicle_and_equipment_tables(store, tmp_path):
    first_csv = HEADER + 'B,0,awd,uni body,8 or 7, Std ,2.5\nA,4,,,,"a\nb",\nC,heavy\n'
    second_csv = (
        HEADER
        + '"A",4.0,N/A,None,,"a\nb"\nB,0,AWD,uni body,8 or 7, Std ,2.5\nD,,,,, ,\n'
    )
    report = load_csv(store, create_csv_folder(tmp_path, a=first_csv, b=second_csv))

    assert report == LoadReport(
        rejected_records=1,
        raw_rows=5,
        raw_columns=7,
        duplicate_rows=1,
        zero_weights=2,
        vehicle_columns=8,
        vehicles=4,
        equipment=3,
    )
    repeated_values = ("B", None, "AWD", "Uni-Body", "8 or 7", 2.5, 8)
    expected = [
        (0, *repeated_values),
        (1, "A", 4.0, *[None] * 5),
        (2, *repeated_values),
        (3, "D", *[None] * 6),
    ]
    assert_rows_equal(store.read(VEHICLE_TABLE), expected)
    assert_rows_equal(cells(store), [(0, " Std "), (1, "a\nb"), (2, " Std ")])
    assert_rows_equal(
        store.read(REJECTED_RECORDS_TABLE).select("record", "reason"),
        [("C,heavy", "bad_number")],
    )

    build_scores(store)
    load_csv(store, create_csv_folder(tmp_path, c=HEADER + "E,1,,,,No,1\n"))
    assert_rows_equal(get_current_scores(store), [(0, 0.0, 1)])
    assert_rows_equal(
        store.read(VEHICLE_TABLE).select("vehicle_id", "make"), [(0, "E")]
    )
    assert_rows_equal(cells(store), [(0, "No")])
    assert store.read(REJECTED_RECORDS_TABLE).isEmpty()


def deduplicate_by_all_columns(spark, records_df):
    """Return numbered, deduplicated rows using a baseline that shuffles and compares every column."""
    parsed_df = read_delivery(spark, records_df).rows
    deduplicated_df = number_records(deduplicate_rows(parsed_df, "record_no")).rows
    return deduplicated_df.withColumn(
        "fingerprint", fingerprint(parsed_df.drop("record_no", "rejection").columns)
    )


def test_deduplication_shuffles_fewer_bytes_than_all_column_baseline(
    spark, store, medium_data
):
    records_df = read_table(spark, medium_data, CSV_RECORDS_TABLE)
    with counting_work(spark) as baseline_metrics:
        deduplicate_by_all_columns(spark, records_df)
    with counting_work(spark) as metrics:
        read_deduplicated_delivery(store, records_df)
    assert 0 < metrics["bytes_shuffled"] < 0.6 * baseline_metrics["bytes_shuffled"]


def test_deduplication_matches_all_column_baseline_on_edge_cases(spark, store):
    chars = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\uffff",
        "😀",
    ]
    texts = sorted({"".join(triple) for triple in product(chars, repeat=3)})
    fields = [
        *texts,
        *('"' + text.replace('"', '""') + '"' for text in texts),
        "N/A",
        "null",
        "x" * 100_000,
    ]
    numbers = [
        "0",
        "-0",
        "-0.0",
        "1e999",
        "-1e999",
        "5e-324",
        "0.1",
        "0.10000000000000002",
        "4",
        "4.0",
        "heavy",
    ]
    lines = [
        "_corrupt_record,curb_weight,drive_train,body_frame,num_of_seating,model_yr,line,typed",
        *(
            template.format(field)
            for template in ("{},1", ",,{}", ",,,{}", ",,,,,,,{}")
            for field in fields
        ),
        *(f"A,{number}" for number in numbers),
        *(f"A,,,,,{year}" for year in ("2011", "2011.0", 2**63 - 1, -(2**63))),
        None,
    ]
    rows = [(record_no, "a.csv", line) for record_no, line in enumerate(lines)]
    duplicates = [
        *rows[-20:],
        *((len(rows) + record_no, "b.csv", line) for record_no, _, line in rows[::7]),
    ]
    records_df = create_table_df(
        spark, CSV_RECORDS_TABLE, *rows, *duplicates, (None, "a.csv", "no number")
    )
    actual_df = read_deduplicated_delivery(store, records_df).rows
    expected_df = deduplicate_by_all_columns(spark, records_df)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_load_fails_on_missing_column(store, tmp_path):
    with pytest.raises(DeliveryError, match="body_frame"):
        load_csv(
            store,
            create_csv_folder(
                tmp_path, a="curb_weight,drive_train,num_of_seating\n1,a,2\n"
            ),
        )
    assert not store.has(VEHICLE_TABLE)


def test_store_is_unchanged_when_all_records_are_rejected(store, tmp_path):
    load_csv(store, create_csv_folder(tmp_path, a=HEADER + "A,1,,,,S\n"))
    with pytest.raises(DeliveryError, match="Every record is rejected"):
        load_csv(store, create_csv_folder(tmp_path, b=HEADER + "B,heavy\n"))
    assert_rows_equal(cells(store), [(0, "S")])


def test_load_fails_when_folder_has_no_csv_data(store, tmp_path):
    with pytest.raises(DeliveryError, match="no CSV data"):
        load_csv(store, create_csv_folder(tmp_path, a=""))


def test_csv_columns_match_label_features_after_name_normalization(
    spark, store, tmp_path
):
    profile = VEHICLES.with_agency("Board")
    label_json = (
        '{"k": {"feature": "BOARD_ESC", "value": "A", "level": 1, "confidence": "low"}}'
    )
    load_csv(
        store,
        create_csv_folder(
            tmp_path, a=HEADER.replace("Wheel.Base", "BOARD_ESC") + "A,,,,,S,A\n"
        ),
        profile,
    )
    import_labels(
        store,
        create_table_df(spark, LABEL_FILES_TABLE, (0, "saved.json", label_json)),
        profile,
    )
    build_scores(store)
    assert_rows_equal(store.read(SCORE_TABLE), [(0, 1.5, 2)])


def test_load_fails_on_mismatched_headers(store, tmp_path):
    reordered_header = HEADER.replace(
        "DRIVE_TRAIN,BODY_FRAME", "BODY_FRAME,DRIVE_TRAIN"
    )
    with pytest.raises(DeliveryError, match="other columns"):
        load_csv(
            store,
            create_csv_folder(tmp_path, a=HEADER + "A\n", b=reordered_header + "B\n"),
        )
    assert not store.has(VEHICLE_TABLE)


def test_deduplication_treats_nan_as_null_but_keeps_empty_string_distinct(spark, store):
    rows = [(5, float("nan"), None), (3, None, None), (9, None, "")]
    df = create_small_dataframe(
        spark, [(*row, None, None, None) for row in rows], ROWS_SCHEMA
    ).drop("abs")
    assert load_rows(store, df, "row_no").equipment == 0
    assert_rows_equal(
        store.read(VEHICLE_TABLE).select("vehicle_id", "source_row_no"),
        [(0, 3), (1, 9)],
    )


def test_append_is_idempotent_and_assigns_ids_above_existing_max(spark, store):
    store.replace(
        EQUIPMENT_TABLE,
        create_table_df(spark, EQUIPMENT_TABLE, (2**40, "abs", "orphan")),
    )
    assert append_rows(store, delivery(spark, "a", "b", "a"), "row_no").vehicles == 2
    assert (
        append_rows(
            store, delivery(spark, "a", "b", "a").repartition(3), "row_no"
        ).vehicles
        == 0
    )
    assert_rows_equal(
        cells(store), [(2**40, "orphan"), (2**40 + 1, "a"), (2**40 + 2, "b")]
    )
    assert_rows_equal(
        store.read(VEHICLE_TABLE).select("source_row_no", "drive_train"),
        [(0, "AWD"), (10, "AWD")],
    )


def test_append_reuses_fingerprints_computed_for_delivery_id(spark, store, capsys):
    delivery_df = delivery(spark, "a", None, "", "a", None)
    append_rows(store, delivery_df, "row_no", "named")
    with mock.patch.object(store, "append", wraps=store.append) as append_spy:
        delivery_id = append_rows(store, delivery_df, "row_no").delivery_id
    next(
        call.args[1]
        for call in append_spy.call_args_list
        if call.args[0] == SEEN_RECORDS_TABLE
    ).explain()
    assert "sha2" not in capsys.readouterr().out
    named_delivery_rows = store.appended(SEEN_RECORDS_TABLE, "named").collect()
    assert_rows_equal(
        store.appended(SEEN_RECORDS_TABLE, delivery_id),
        [(vehicle_id + 3, digest) for vehicle_id, digest in named_delivery_rows],
    )
    assert append_rows(store, delivery(spark), "row_no").vehicles == 0


def test_next_vehicle_id_does_not_scan_equipment_of_known_vehicles(spark, store):
    store.replace(VEHICLE_TABLE, spark.range(100).toDF("vehicle_id"))
    store.replace(
        EQUIPMENT_TABLE,
        spark.range(5000).selectExpr("id % 100 AS vehicle_id", "STRING(id) AS feature"),
    )
    with counting_work(spark) as metrics:
        assert next_vehicle_id(store) == 100
    assert metrics["rows_read"] == 100


@pytest.mark.parametrize(
    ("noted", "vehicle_ids", "equipment_ids", "expected"),
    [
        (None, [], [], 0),
        (None, [None], [3, 3, None], 4),
        (None, [-9], [-5], -4),
        (9, [3], [8], 9),
        (9, [9, 9], [], 10),
    ],
)
def test_next_vehicle_id_handles_null_negative_and_deleted_ids(
    spark, store, noted, vehicle_ids, equipment_ids, expected
):
    if noted:
        save_next_vehicle_id(store, noted)
    store.replace(
        VEHICLE_TABLE,
        create_small_dataframe(spark, zip(vehicle_ids), "vehicle_id bigint"),
    )
    store.replace(
        EQUIPMENT_TABLE, create_table_df(spark, EQUIPMENT_TABLE, *zip(equipment_ids))
    )
    assert next_vehicle_id(store) == expected


def test_interrupted_append_resumes_after_another_delivery(spark, store):
    with stopping_at(EQUIPMENT_TABLE):
        append_rows(store, delivery(spark, "a", "b"), "row_no")
    append_rows(store, delivery(spark, "c", "d"), "row_no")
    retry_report = append_rows(store, delivery(spark, "a", "b"), "row_no")
    assert (retry_report.vehicles, retry_report.equipment) == (0, 2)
    assert_rows_equal(cells(store), list(enumerate("abcd")))
    assert store.read(VEHICLE_TABLE).count() == 4


def test_unknown_column_type_is_widened_across_deliveries(store, tmp_path):
    for name, value in {"a": "2", "b": "2.5", "c": "long"}.items():
        append_csv(
            store,
            create_csv_folder(tmp_path, **{name: f"{HEADER}A,1,,,,S,{value}\n"}),
            name,
        )
    assert_rows_equal(
        store.read(VEHICLE_TABLE).select("vehicle_id", "`wheel.base`"),
        [(0, "2.0"), (1, "2.5"), (2, "long")],
    )


def test_custom_profile_supports_different_schema_and_rules(spark, store):
    profile = replace(
        VEHICLES,
        placeholders={},
        code_fixes={},
        spellings={},
        counts_in_text={},
        rule_levels={"ja": 2, "nein": 0},
    )
    schema = "line int, agency_esc string, abs string, adl string"
    df = create_small_dataframe(spark, [(1, "Ja", "nein (alle)", "Standard")], schema)
    load_rows(store, df, "line", profile)
    build_scores(store, profile)
    assert_rows_equal(store.read(SCORE_TABLE), [(0, 1.0, 2)])
