"""Synthetic edge-case rows and helpers that add them to a copy of the input tables."""

import json
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from fitgrade.sources import tables

LARGE_INT = 2**40
NAN = float("nan")
NOON = datetime(2026, 2, 3, 12, tzinfo=UTC)
EDGE_CASE_TEXTS = [
    "",
    "\xa0",
    "a (x)",
    "A ",
    "S (a) (b)",
    "No\x1f",
    "ALL",
    "(5%)",
    "😀" * 70,
    "😀" * 69 + "x",
    "S\u200b",
]


def _make_reply(*indices):
    return json.dumps(
        {
            "classifications": [
                {"index": index, "level": 1, "confidence": "low"} for index in indices
            ]
        }
    )


def _make_feature_value_pair(feature, raw_value):
    return {"feature": feature, "raw_value": raw_value}


_LABEL_JSON = (
    '{"k": {"feature": "abs", "value": "a (x)", "level": 0, "confidence": "low"}}'
)

EDGE_CASE_ROWS = {
    tables.CSV_RECORDS_TABLE: [
        {"record_no": LARGE_INT + n, "file_name": "odd.csv", "record": record}
        for n, record in enumerate(
            [
                'a,"b"c',
                '"open',
                " ",
                ",,,",
                "N/A",
                "a,b, 2015 ",
                "a,b,2015",
                "a,b,2015.5",
            ]
        )
    ],
    tables.REISSUED_RECORDS_TABLE: [
        {"record_no": LARGE_INT + n, "file_name": "odd.csv", "record": record}
        for n, record in enumerate(
            [
                '"a","b",2015.0\r',
                'a,17" wheels, "x" \r',
                "a,b,2.015E3",
                "\r",
                'a,"open\r',
            ]
        )
    ],
    tables.RAW_VEHICLES_TABLE: [
        {"row_no": -1},
        {"row_no": LARGE_INT, "curb_weight": NAN, "overall_stars": NAN},
        {"row_no": LARGE_INT + 1, "curb_weight": 0.0, "drive_train": " "},
        *(
            {"row_no": LARGE_INT + 2 + n, "abs": text, "num_of_seating": "٧ or 5"}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ],
    tables.VEHICLE_TABLE: [
        {
            "vehicle_id": LARGE_INT + n,
            "model_yr": year,
            "vehicle_type": vehicle_type,
            "overall_stars": stars,
            "make": make,
        }
        for n, (year, vehicle_type, stars, make) in enumerate(
            [
                (1950, "PC", 3.0, None),
                (2015, "PC", NAN, "A"),
                (None, "MPV", 4.0, ' a, "b"\n'),
                (2015, None, 2.5, None),
                (2015, "pc", 4.0, ""),
                (1961, "TRUCK", 0.1, ""),
            ]
        )
    ],
    tables.EQUIPMENT_TABLE: [
        *(
            {"vehicle_id": LARGE_INT + n, **_make_feature_value_pair("abs", text)}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            {"vehicle_id": LARGE_INT + n, **_make_feature_value_pair("adl", "S")}
            for n in range(1, 5)
        ),
        {"vehicle_id": LARGE_INT, **_make_feature_value_pair("ABS", "S")},
    ],
    tables.LABEL_CACHE_TABLE: [
        {
            **_make_feature_value_pair("abs", "\xa0"),
            "level": 1,
            "confidence": "low",
            "source": "llm",
        }
    ],
    tables.LABEL_FILES_TABLE: [
        {"file_id": LARGE_INT + n, "file_name": "odd.json", "content": content}
        for n, content in enumerate(
            ["", "[]", '{"k": 5}', _LABEL_JSON.replace("0", "2") + " x", _LABEL_JSON]
        )
    ],
    tables.LABEL_BATCHES_TABLE: [
        {"batch_id": LARGE_INT + n, "sent_at": NOON, "pairs": pairs}
        for n, pairs in enumerate(
            [
                [],
                [
                    _make_feature_value_pair(None, "x"),
                    _make_feature_value_pair("abs", "S (a) (b)"),
                    None,
                ],
                [
                    _make_feature_value_pair("abs", "twice"),
                    _make_feature_value_pair("abs", "twice"),
                ],
            ]
        )
    ],
    tables.LABEL_REPLIES_TABLE: [
        {
            "reply_id": LARGE_INT + n,
            "batch_id": LARGE_INT + batch,
            "attempt": 1,
            "replied_at": NOON,
            "status": 200,
            "body": body,
        }
        for n, (batch, body) in enumerate(
            [
                (0, _make_reply()),
                (1, _make_reply(2, 1, 0, -1)),
                (2, _make_reply(0, 0)),
                (2, _make_reply(0, 1) + "!"),
                (2, None),
                (9, ""),
            ]
        )
        for _ in range(2)
    ],
    tables.CHANGES_TABLE: [
        {
            "change_id": LARGE_INT + n,
            "vehicle_id": LARGE_INT + n,
            **_make_feature_value_pair("adl", text),
            "changed_at": NOON,
            "received_at": NOON,
        }
        for n, text in enumerate([None, *EDGE_CASE_TEXTS])
    ],
}

INPUT_TABLES = tuple(EDGE_CASE_ROWS)


def write_edge_case_tables(source_dir, target_dir):
    """Copy the input tables to `target_dir`, prepending the edge-case rows."""
    for name in INPUT_TABLES:
        table = pq.read_table(tables.table_path(source_dir, name))
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, table]),
            tables.table_path(target_dir, name),
            write_statistics=False,
        )


def write_empty_tables(source_dir, target_dir):
    """Write empty copies of the input tables to `target_dir`, preserving their schemas."""
    for name in INPUT_TABLES:
        pq.write_table(
            pq.read_table(tables.table_path(source_dir, name))[:0],
            tables.table_path(target_dir, name),
        )
