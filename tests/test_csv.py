"""Test reading CSV deliveries and writing CSV exports. All malformed records are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from fitgrade.sources.csv_delivery import (
    DeliveryError,
    read_header_columns,
    infer_types,
    read_delivery,
)
from fitgrade.sources.csv_export import read_csv, write_csv
from fitgrade.sources.csv_records import read_records
from fitgrade.sources.tables import CSV_RECORDS_TABLE, create_small_dataframe
from tests.helpers import (
    assert_rows_equal,
    collect_rows,
    session_settings,
    create_table_df,
)

HEADER = "curb_weight,drive_train,body_frame,num_of_seating"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def create_csv_records_df(spark, *records):
    return create_table_df(
        spark,
        CSV_RECORDS_TABLE,
        *[(i, "a.csv", record) for i, record in enumerate(records)],
    )


def generate_edge_case_texts(count, seed):
    rng = random.Random(seed)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "a",
        "word",
        "é😀",
        "\0",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(count)]


def to_csv_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_reassembled_across_block_boundaries(spark, tmp_path, line_end):
    records = [to_csv_record(generate_edge_case_texts(3, seed)) for seed in range(120)]
    records[60] = to_csv_record(["spans", "several\n" * 100, "blocks"])
    (tmp_path / "a.csv").write_bytes((line_end.join(records[:100]) + line_end).encode())
    (tmp_path / "b.csv").write_bytes(line_end.join(records[100:]).encode())
    with session_settings(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: 157,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        },
    ):
        actual = collect_rows(
            read_records(spark, tmp_path).select("record_no", "record")
        )
    assert sorted(actual) == list(enumerate(records))


def test_malformed_input_is_isolated_to_its_record_or_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffone\n17" wheels,x\n"two\nlines"\n\n"cut\noff'
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"next file\n"))
    expected = ["one", '17" wheels,x', '"two\nlines"', "", '"cut', "off", "next file"]
    assert sorted(
        collect_rows(read_records(spark, tmp_path).select("record_no", "record"))
    ) == list(enumerate(expected))


@pytest.mark.parametrize("block_bytes", [600, 10**6])
def test_unclosed_quote_rejects_same_lines_regardless_of_block_size(
    spark, tmp_path, block_bytes
):
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\n1\n2,"never closed\n' + "3,more\n" * 500
    )
    (tmp_path / "b.csv").write_text(f"{HEADER}\n4\n")
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: block_bytes}):
        delivery = read_delivery(spark, str(tmp_path))
        assert_rows_equal(
            delivery.accepted.select("record_no", "curb_weight"), [(1, 1.0), (504, 4.0)]
        )
        assert_rows_equal(
            delivery.rejected.select("record_no", "reason"),
            [(n, "broken_quoting") for n in range(2, 503)],
        )


def test_quoted_record_exceeding_size_limit_is_not_reassembled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fitgrade.sources.csv_records.MAX_RECORD_BYTES", 1000)
    lines = ["one", '"left open', *["more"] * 500, 'stray"', "last"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: 600}):
        actual = collect_rows(
            read_records(spark, tmp_path).select("record_no", "record", "unclosed")
        )
    assert sorted(actual) == [
        (i, line, line not in ("one", "last")) for i, line in enumerate(lines)
    ]


def test_records_within_a_block_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text('one\n"two\nlines"\n')
    read_records(spark, tmp_path).explain()
    assert " Exchange" not in capsys.readouterr().out


def test_accepts_third_party_csv_formatting(spark):
    records = [
        '2011.0,1,17" wheels\r',
        '2.012E3,1, "x" y',
        '"2013.",1,a""b',
        "2011.5",
        "1e30",
    ]
    delivery = read_delivery(
        spark, create_csv_records_df(spark, f'\ufeff"model_yr",{HEADER}\r', *records)
    )
    expected = [(2011, '17" wheels'), (2012, ' "x" y'), (2013, 'a""b')]
    assert_rows_equal(delivery.accepted.select("model_yr", "drive_train"), expected)
    assert_rows_equal(
        delivery.rejected.select("record", "reason"),
        [("2011.5", "bad_number"), ("1e30", "bad_number")],
    )


def test_parsing_preserves_special_characters(spark):
    rows = [generate_edge_case_texts(3, seed) for seed in range(1500)]
    delivery = read_delivery(
        spark,
        create_csv_records_df(
            spark, HEADER, *(to_csv_record(["1", *row]) for row in rows)
        ),
    )
    assert_rows_equal(
        delivery.accepted, [(i, 1.0, *row) for i, row in enumerate(rows, start=1)]
    )


def test_records_are_skipped_accepted_or_rejected(spark):
    records = [
        HEADER,
        ' 4 ,None,NONE,""',
        "N/A, ",
        "",
        " ",
        HEADER.upper(),
        "1,a,b,c,",
        '1,"a"b',
        '1,"a',
        "TBD",
        " ,a",
    ]
    delivery = read_delivery(spark, create_csv_records_df(spark, *records))
    assert_rows_equal(
        delivery.accepted, [(1, 4.0, None, "NONE", None), (2, None, " ", None, None)]
    )
    reasons = [
        "too_many_fields",
        "broken_quoting",
        "broken_quoting",
        "bad_number",
        "bad_number",
    ]
    assert_rows_equal(
        delivery.rejected.select("record_no", "reason"),
        list(enumerate(reasons, start=6)),
    )


def test_long_field_is_not_truncated(spark):
    long_field = 'a "quoted" remark,\n' * 20_000
    delivery = read_delivery(
        spark, create_csv_records_df(spark, HEADER, to_csv_record(["1", long_field]))
    )
    assert delivery.accepted.first().drive_train == long_field


def test_header_text_in_quoted_field_is_treated_as_data(spark):
    records_df = create_csv_records_df(
        spark, to_csv_record(["1", f"see,{HEADER},above"]), HEADER
    )
    assert read_header_columns(records_df) == HEADER.split(",")


def test_unknown_columns_get_an_inferred_type(spark):
    records_df = create_csv_records_df(
        spark, HEADER.upper() + ",Doors,Wheel.Base,Trim", "1,,,,4,N/A,4", "1,,,,,2.5,x"
    )
    assert read_delivery(spark, records_df).accepted.dtypes[-3:] == [
        ("doors", "bigint"),
        ("wheel.base", "double"),
        ("trim", "string"),
    ]


def test_type_inference_counts_every_field(spark):
    records_df = create_csv_records_df(
        spark, HEADER, "1,1,1,N/A", " 2 ,1e3, ", f"null,{'9' * 20}", "1,2,3,4,5"
    )
    assert_rows_equal(
        infer_types(records_df, HEADER.split(",")),
        [
            ("curb_weight", 1, 2, 0, 0, "bigint"),
            ("drive_train", 0, 1, 2, 0, "double"),
            ("body_frame", 1, 1, 0, 1, "string"),
            ("num_of_seating", 3, 0, 0, 0, "double"),
        ],
    )


@pytest.mark.parametrize(
    "header", ["make,model", HEADER + ",CURB_WEIGHT", HEADER + ",vehicle_id"]
)
def test_invalid_header_raises_delivery_error(spark, header):
    with pytest.raises(DeliveryError):
        read_header_columns(create_csv_records_df(spark, header, "a,b"))


def test_unnamed_columns_are_named_by_position(spark):
    assert read_header_columns(create_csv_records_df(spark, f",{HEADER},")) == [
        "column_1",
        *HEADER.split(","),
        "column_6",
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_sorted_and_round_trips(spark, tmp_path, single_file):
    rows = list(enumerate([None, *generate_edge_case_texts(400, seed=1)]))
    df = create_small_dataframe(spark, rows[::-1], "id bigint, text string")
    path = tmp_path / "out"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_csv(df, str(path), ["id"], single_file)

    file_contents = [part.read_bytes().decode() for part in sorted(path.glob("*.csv"))]
    parts = [list(csv.reader(io.StringIO(text, newline=""))) for text in file_contents]
    assert (len(parts) == 1) == single_file
    assert all(part[0] == ["id", "text"] for part in parts)
    assert [row for part in parts for row in part[1:]] == [
        [str(row_id), text or ""] for row_id, text in rows
    ]
    assert (
        collect_rows(read_csv(spark, str(path), df.schema).orderBy(F.col("id"))) == rows
    )
