"""DuckDB SQL equivalents of the ``deliveries`` queries."""

from fitgrade.functions.text import decimal_digits
from fitgrade.profiles import VEHICLES
from fitgrade.queries.inputs_sql import (
    IS_NON_BLANK,
    folded,
    grade_equipment_sql,
    listed,
    strip_sql,
)

_COLUMN_TYPES = VEHICLES.column_types
_FEATURE_COLUMNS = ", ".join(VEHICLES.features)
_TEXT_COLUMNS = ", ".join(
    name for name, data_type in _COLUMN_TYPES.items() if data_type == "string"
)
_MISSING_TOKENS = f"'', {listed(VEHICLES.missing_tokens)}"
_FIELD_PATTERN = r'"(?:[^"]|"")*"|(?:[^",\n][^,\n]*)?'
_NUMBER_PATTERNS = {
    "bigint": " *[+-]?[0-9]+ *",
    "double": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
}


def _parse_number_sql(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERNS[data_type]}') THEN try_cast({expr} AS {data_type}) END"


def _coerce_number_sql(expr: str, data_type: str) -> str:
    as_float = _parse_number_sql(expr, "double")
    as_integer = f"CASE WHEN {as_float} % 1 = 0 AND abs({as_float}) < {2**53} THEN try_cast({as_float} AS BIGINT) END"
    return (
        f"coalesce({_parse_number_sql(expr, data_type)}, {as_integer})"
        if data_type == "bigint"
        else as_float
    )


def _normalize_drive_train_sql(expr: str) -> str:
    code = f"nullif(upper({strip_sql(expr)}), '')"
    return f"CASE {code} WHEN 'ADW' THEN 'AWD' WHEN '4X4' THEN '4WD' WHEN '4X2' THEN '2WD' ELSE {code} END"


def _normalize_body_frame_sql(expr: str) -> str:
    return f"""CASE WHEN {folded(expr)} IN ('uni-body', 'uni body') THEN 'Uni-Body'
        WHEN {folded(expr)} IN ('body-on-frame', 'body on frame', 'frame-based') THEN 'Body-on-Frame'
        ELSE nullif({strip_sql(expr)}, '') END"""


def _parse_seat_count_sql(expr: str) -> str:
    return f"try_cast(regexp_extract(translate({expr}, {listed(decimal_digits())}), '[0-9]+') AS BIGINT)"


def normalize_fields_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE (nullif(curb_weight, 0) AS curb_weight, {_normalize_drive_train_sql("drive_train")} AS drive_train,
                      {_normalize_body_frame_sql("body_frame")} AS body_frame),
           {_parse_seat_count_sql("num_of_seating")} AS num_of_seating_min
    FROM {table}"""


def unpivot_equipment_sql(table: str, key_column: str) -> str:
    """Build SQL that unpivots a wide table's equipment columns to one row per non-blank value."""
    return f"""SELECT {key_column}, feature, raw_value
    FROM {table} UNPIVOT (raw_value FOR feature IN ({_FEATURE_COLUMNS})) WHERE {IS_NON_BLANK}"""


_TEXT_EXPRS = {
    name: f"texts[{position}]" for position, name in enumerate(_COLUMN_TYPES, start=1)
}
_NUMBER_EXPRS = {
    name: _coerce_number_sql(_TEXT_EXPRS[name], data_type)
    for name, data_type in _COLUMN_TYPES.items()
    if data_type != "string"
}
_TYPED_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in (_TEXT_EXPRS | _NUMBER_EXPRS).items()
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"({_TEXT_EXPRS[name]} IS NOT NULL AND {expr} IS NULL)"
    for name, expr in _NUMBER_EXPRS.items()
)


def _with_loaded_csv_sql(table: str) -> str:
    return f"""
WITH split AS (
    SELECT *, list_transform(regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1),
                             lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM (SELECT * REPLACE (rtrim(ltrim(record, chr(65279)), chr(13)) AS record) FROM {table})
    WHERE {strip_sql("record")} <> '' AND replace(record, '"', '') <> '{",".join(_COLUMN_TYPES)}'
), shaped AS (
    SELECT *, list_transform(fields, lambda f: if(f IN ({_MISSING_TOKENS}), NULL, f)) AS texts,
           CASE WHEN NOT regexp_full_match(record || ',', '(({_FIELD_PATTERN}),)*') THEN 'broken_quoting'
                WHEN len(fields) > {len(_COLUMN_TYPES)} THEN 'too_many_fields' END AS flaw
    FROM split
), checked AS (
    SELECT *, coalesce(flaw, CASE WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' END) AS reason FROM shaped
), accepted AS (
    SELECT record_no, {_TYPED_COLUMNS} FROM checked WHERE reason IS NULL
), kept AS (
    SELECT row_number() OVER (ORDER BY first_no) - 1 AS vehicle_id, * EXCLUDE (first_no)
    FROM (SELECT min(record_no) AS first_no, * EXCLUDE (record_no) FROM accepted GROUP BY ALL)
), loaded_vehicles AS (
    SELECT * EXCLUDE ({_FEATURE_COLUMNS}) FROM ({normalize_fields_sql("kept")})
), loaded_equipment AS (
    {unpivot_equipment_sql("kept", "vehicle_id")}
), loaded_levels AS (
    {grade_equipment_sql("loaded_equipment", "label_cache")}
)"""


WITH_LOADED_CSV = _with_loaded_csv_sql("vehicle_csv")

WITH_DISTINCT_ROWS = """
WITH without_nan AS (
    SELECT * REPLACE (if(isnan(curb_weight), NULL, curb_weight) AS curb_weight,
                      if(isnan(gross_weight), NULL, gross_weight) AS gross_weight,
                      if(isnan(overall_stars), NULL, overall_stars) AS overall_stars)
    FROM raw_vehicles
), kept AS (
    SELECT row_number() OVER (ORDER BY first_no) - 1 AS vehicle_id, first_no AS row_no, * EXCLUDE (first_no)
    FROM (SELECT min(row_no) AS first_no, count(*) AS n_copies, * EXCLUDE (row_no) FROM without_nan GROUP BY ALL)
)"""

CSV_INFER_TYPES = f"""{WITH_LOADED_CSV}, kinds AS (
    SELECT column_name,
           CASE WHEN text IS NULL THEN 'missing' WHEN {_parse_number_sql("text", "bigint")} IS NOT NULL THEN 'integer'
                WHEN {_parse_number_sql("text", "double")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS kind
    FROM (SELECT unnest([{listed(tuple(_COLUMN_TYPES))}]) AS column_name, unnest(texts) AS text
          FROM shaped WHERE flaw IS NULL)
)
SELECT column_name, count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM kinds GROUP BY column_name
"""

CSV_REJECTED_RECORDS = f"""{WITH_LOADED_CSV}
SELECT record_no, file_name, record, reason FROM checked WHERE reason IS NOT NULL
"""

RAW_COLUMN_PROFILE = f"""
WITH counts AS (
    SELECT column_name, raw_value, {IS_NON_BLANK} AS filled, count(*) AS n
    FROM raw_vehicles UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({_TEXT_COLUMNS})) GROUP BY ALL
)
SELECT column_name, coalesce(sum(n) FILTER (raw_value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (raw_value IS NOT NULL AND NOT filled), 0)::BIGINT AS n_blank,
       coalesce(sum(n) FILTER (filled), 0)::BIGINT AS n_filled, count(*) FILTER (filled) AS n_distinct,
       count(DISTINCT {folded("raw_value")}) FILTER (filled) AS n_folded,
       first(raw_value ORDER BY n DESC, raw_value) FILTER (filled) AS top_value,
       coalesce(max(n) FILTER (filled), 0) AS top_count
FROM counts GROUP BY column_name
"""

RECODE_AUDIT = f"""
SELECT column_name, raw_value,
       CASE column_name WHEN 'drive_train' THEN {_normalize_drive_train_sql("raw_value")}
            WHEN 'body_frame' THEN {_normalize_body_frame_sql("raw_value")} ELSE {_parse_seat_count_sql("raw_value")}::VARCHAR END AS clean_value,
       count(*) AS n, clean_value IS DISTINCT FROM raw_value AS changed
FROM raw_vehicles UNPIVOT (raw_value FOR column_name IN (drive_train, body_frame, num_of_seating))
GROUP BY column_name, raw_value
"""

VARIANT_DUPLICATES = f"""{WITH_DISTINCT_ROWS}
SELECT row_no, min(row_no) OVER alike AS first_row_no, count(*) OVER alike AS group_size
FROM ({normalize_fields_sql("kept")}) WINDOW alike AS (PARTITION BY {", ".join(_COLUMN_TYPES)}) QUALIFY group_size > 1
"""

DEDUPE_AND_NUMBER_ROWS = f"""{WITH_DISTINCT_ROWS}
SELECT vehicle_id, row_no, n_copies, make, model, model_yr FROM kept
"""

NORMALIZE_VEHICLE_FIELDS = f"""{WITH_DISTINCT_ROWS}
SELECT row_no, curb_weight, gross_weight, drive_train, body_frame, num_of_seating, num_of_seating_min
FROM ({normalize_fields_sql("without_nan")})
"""

UNPIVOT_EQUIPMENT = unpivot_equipment_sql("raw_vehicles", "row_no")

CLEAN_AND_LOAD = f"""{WITH_LOADED_CSV}
SELECT v.*, (SELECT count(*) FROM loaded_equipment e WHERE e.vehicle_id = v.vehicle_id) AS n_equipment
FROM loaded_vehicles v
"""

RELOAD_AUDIT_COUNTS = f"""{WITH_LOADED_CSV}
SELECT 'vehicles_before' AS metric, count(*) AS value FROM vehicles
UNION ALL SELECT 'equipment_before', count(*) FROM equipment
UNION ALL SELECT 'rejected_records', count(reason) FROM checked
UNION ALL SELECT 'raw_rows', count(*) FROM accepted
UNION ALL SELECT 'raw_columns', 68
UNION ALL SELECT 'duplicate_rows', count(*) - (SELECT count(*) FROM kept) FROM accepted
UNION ALL SELECT 'zero_weights', count(*) FROM kept WHERE curb_weight = 0
UNION ALL SELECT 'vehicle_columns', 15
UNION ALL SELECT 'vehicles', count(*) FROM loaded_vehicles
UNION ALL SELECT 'equipment', count(*) FROM loaded_equipment
UNION ALL SELECT 'equipment_levels', count(*) FROM loaded_levels
UNION ALL SELECT 'vehicle_equipment_score', count(DISTINCT vehicle_id) FROM loaded_levels WHERE level IS NOT NULL
"""

APPEND_DELIVERY = f"""{WITH_DISTINCT_ROWS}, new_cells AS (
    {unpivot_equipment_sql("kept", "row_no")}
)
SELECT vehicle_id, NULL::BIGINT AS source_row_no, make, model_yr, drive_train,
       (SELECT count(*) FROM equipment e WHERE e.vehicle_id = v.vehicle_id) AS n_equipment
FROM vehicles v
UNION ALL
SELECT vehicle_id + (SELECT coalesce(max(vehicle_id) + 1, 0)
                     FROM (SELECT vehicle_id FROM vehicles UNION ALL SELECT vehicle_id FROM equipment)),
       row_no, make, model_yr, {_normalize_drive_train_sql("drive_train")},
       (SELECT count(*) FROM new_cells c WHERE c.row_no = k.row_no)
FROM kept k
"""

SYNC_REISSUED_DELIVERY = f"""
WITH stored AS (
    {WITH_LOADED_CSV} SELECT vehicle_id, struct_pack({", ".join(_COLUMN_TYPES)}) AS fields FROM kept
), edition AS (
    {_with_loaded_csv_sql("reissued_csv")}
    SELECT min(record_no) AS record_no, struct_pack({", ".join(_COLUMN_TYPES)}) AS fields FROM accepted GROUP BY ALL
), matched AS (
    SELECT coalesce(vehicle_id, count(vehicle_id) OVER ()
                                + row_number() OVER (ORDER BY vehicle_id NULLS FIRST, record_no) - 1) AS vehicle_id,
           CASE WHEN stored.vehicle_id IS NULL THEN 'added' WHEN record_no IS NULL THEN 'withdrawn' ELSE 'kept' END
               AS outcome,
           record_no, coalesce(stored.fields, edition.fields) AS fields
    FROM stored FULL JOIN edition ON to_json(stored.fields)::VARCHAR = to_json(edition.fields)::VARCHAR
    WHERE EXISTS (FROM edition)
), spread AS (
    SELECT vehicle_id, outcome, record_no, unnest(fields) FROM matched
), cells AS (
    {unpivot_equipment_sql("(FROM spread WHERE outcome <> 'withdrawn')", "vehicle_id")}
)
SELECT vehicle_id, outcome, record_no, make, model, model_yr, drive_train, overall_stars,
       (SELECT count(*) FROM cells c WHERE c.vehicle_id = v.vehicle_id) AS n_equipment, equipment_score
FROM ({normalize_fields_sql("spread")}) v
LEFT JOIN (SELECT vehicle_id, avg(level) AS equipment_score FROM ({grade_equipment_sql("cells", "label_cache")}) GROUP BY ALL)
    USING (vehicle_id)
"""
