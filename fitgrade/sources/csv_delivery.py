"""Parse the records of a CSV delivery into typed rows and reject malformed records.

Headers and blank records are skipped. Records with too few fields are padded with nulls. A quote inside an unquoted
field is a literal character. A record is rejected for ``broken_quoting`` (an unclosed quoted field, or text after the
closing quote), ``too_many_fields`` or a ``bad_number``. All files must have the same header.
"""

from __future__ import annotations

import csv
import logging
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgrade.functions.evaluation import evaluate_once
from fitgrade.functions.numbers import to_number, to_whole_number
from fitgrade.functions.text import is_filled
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sizing import repartition_for_parallelism
from fitgrade.sources.csv_records import (
    OPEN_QUOTED_FIELD_PATTERN,
    QUOTE_OPTIONS,
    read_lines,
    read_records,
)
from fitgrade.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# Rejection reason for a file header that does not match the delivery's columns.
HEADER_MISMATCH = "other_header"

# Columns added during ingestion.
_RESERVED_COLUMNS = ("record_no", "rejection", "vehicle_id", "n_copies", "fingerprint")

_FIELD_PATTERN = rf'(?:{OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^,\n]*+)'


class DeliveryError(ValueError):
    """Raised when a delivery cannot be loaded at all."""


class Delivery(NamedTuple):
    """Parsed records: ``record_no``, the typed columns, and a ``rejection`` that is null for valid records."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("rejection IS NULL").drop("rejection")

    @property
    def rejected(self) -> DataFrame:
        """The record number, file name, text and rejection reason of each rejected record."""
        return self.rows.filter("rejection IS NOT NULL").select("rejection.*")


def normalize_records(records: DataFrame) -> DataFrame:
    """Strip leading byte order marks and trailing carriage returns, and add the ``unclosed`` flag if missing."""
    record = F.ltrim("record", F.lit("\N{ZERO WIDTH NO-BREAK SPACE}"))
    unclosed = F.col("unclosed") if "unclosed" in records.columns else F.lit(False)
    return records.withColumns(
        {"record": F.rtrim(record, F.lit("\r")), "unclosed": unclosed}
    )


def _build_header_field_pattern(*names: str) -> str:
    return '"? *(?:' + "|".join(map(re.escape, names)) + r') *"?(?:,|\z)'


def is_any_header(profile: Profile) -> Column:
    """Return whether the record looks like a header, i.e. two of its fields are required column names."""
    required = profile.repaired_columns or tuple(profile.column_types)
    pattern = _build_header_field_pattern(*required)
    return F.col("record").rlike(
        rf"(?i)\A(?:(?:(?!{pattern}){_FIELD_PATTERN},)*+{pattern}){{{min(2, len(required))}}}"
    )


def matches_header(columns: Sequence[str], profile: Profile) -> Column:
    """Return whether the record is a header that :func:`read_header_columns` would parse as exactly ``columns``."""
    field_patterns = []
    for pos, column in enumerate(columns, start=1):
        aliases = {**profile.aliases, "": f"column_{pos}"}
        field_patterns.append(
            _build_header_field_pattern(
                column, *(name for name in aliases if aliases[name] == column)
            )
        )
    return F.col("record").rlike(rf"(?iu)\A{''.join(field_patterns)}\z")


def read_header_columns(records: DataFrame, profile: Profile = VEHICLES) -> list[str]:
    """Return the header's lowercased column names, or the profile's columns if the delivery is empty."""
    header = (
        normalize_records(records)
        .filter(is_any_header(profile))
        .select("record")
        .first()
    )
    if header is None:
        if records.filter(is_filled(F.col("record"))).isEmpty():
            return list(profile.column_types)
        raise DeliveryError(
            f"No header names the columns {', '.join(profile.repaired_columns)}."
        )
    return parse_header(header.record, profile)


def parse_header(header: str, profile: Profile = VEHICLES) -> list[str]:
    """Parse a header into column names. Raise :class:`DeliveryError` on duplicate or reserved names."""
    names = [name.strip(" ").lower() for name in next(csv.reader([header]))]
    columns = [
        profile.aliases.get(name, name) or f"column_{pos}"
        for pos, name in enumerate(names, start=1)
    ]
    conflicts = sorted(
        name
        for name, count in Counter([*columns, *_RESERVED_COLUMNS]).items()
        if count > 1
    )
    if conflicts:
        raise DeliveryError(
            f"The header repeats, or loading needs for itself, the names {', '.join(conflicts)}."
        )
    return columns


def _split_fields(
    records: DataFrame, columns: Sequence[str], profile: Profile
) -> DataFrame:
    """Split data records into a ``texts`` array, with nulls for missing values, and set ``reason`` if malformed."""
    record = F.col("record")
    reason = (
        F.when(F.col("unclosed"), "broken_quoting")
        .when(
            record.rlike(
                rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(columns) - 1}}}+\z"
            ),
            F.lit(None),
        )
        .when(
            record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            "too_many_fields",
        )
        .otherwise("broken_quoting")
    )
    fields = F.from_csv(
        record,
        ", ".join(f"_{pos} string" for pos in range(len(columns))),
        QUOTE_OPTIONS,
    )
    missing_tokens = ["", *profile.missing_tokens]
    texts = F.transform(
        F.array("fields.*"), lambda text: F.when(~text.isin(missing_tokens), text)
    )
    return (
        normalize_records(repartition_for_parallelism(records))
        .filter(is_filled(record) & ~matches_header(columns, profile))
        .withColumn("reason", evaluate_once(reason))
        .withColumn("fields", evaluate_once(fields))
        .withColumn("texts", evaluate_once(texts))
        .drop("fields")
    )


def infer_types(
    records: DataFrame, columns: Sequence[str], profile: Profile = VEHICLES
) -> DataFrame:
    """Return each column's inferred type and its counts of missing, integer, decimal and text values.

    Records are scanned without sampling. Missing-value tokens are converted to null first, so "N/A" does not turn a
    numeric column into a string column. An all-null column is inferred as ``double``.
    """
    text = F.col("text")
    kinds = ("missing", "integer", "decimal", "text")
    kind = (
        F.when(text.isNull(), "missing")
        .when(to_number(text, "double").isNull(), "text")
        .when(to_number(text, "bigint").isNull(), "decimal")
        .otherwise("integer")
    )
    valid_records = _split_fields(records, columns, profile).filter("reason IS NULL")
    cells = valid_records.select(F.posexplode("texts").alias("place", "text"))
    column_positions = create_small_dataframe(
        records.sparkSession, [[pos] for pos in range(len(columns))], "place int"
    )
    counts = (
        cells.select("place", kind.alias("kind"))
        .unionByName(column_positions, allowMissingColumns=True)
        .groupBy("place")
        .agg(*(F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in kinds))
    )
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when((F.col("n_integer") > 0) & (F.col("n_decimal") == 0), "bigint")
        .otherwise("double")
    )
    name = F.get(F.lit(list(columns)), "place")
    return counts.select(
        name.alias("column_name"), "*", inferred_type.alias("inferred_type")
    ).drop("place")


def column_types(
    records: DataFrame, columns: Sequence[str], profile: Profile = VEHICLES
) -> dict[str, str]:
    """Map the delivery's columns, in order, to the profile's types. Unknown columns need an extra inference pass."""
    types = profile.column_types
    if unknown := [name for name in columns if name not in types]:
        log.warning(
            "These columns are unknown, so they pass through and are not scored: %s",
            ", ".join(unknown),
        )
        inferred_types = infer_types(records, columns, profile).select(
            "column_name", "inferred_type"
        )
        types = dict(inferred_types.collect()) | types
    return {name: types[name] for name in columns}


def parse_delivery(
    records: DataFrame, types: dict[str, str], profile: Profile = VEHICLES
) -> Delivery:
    """Parse records using the given column order and types. String values are not trimmed."""
    values, has_bad_number = [], F.lit(False)
    for pos, (name, data_type) in enumerate(types.items()):
        value = F.get("texts", pos)
        if data_type != "string":
            number = (
                to_whole_number(value)
                if data_type == "bigint"
                else to_number(value, data_type)
            )
            has_bad_number |= value.isNotNull() & number.isNull()
            value = number
        values.append(value.alias(name))
    reason = F.coalesce("reason", F.when(has_bad_number, "bad_number"))
    final_reason = (
        F.when(is_any_header(profile), HEADER_MISMATCH)
        .otherwise(reason)
        .alias("reason")
    )
    rejection = F.when(
        reason.isNotNull(), F.struct("record_no", "file_name", "record", final_reason)
    )
    return Delivery(
        _split_fields(records, list(types), profile).select(
            "record_no", *values, rejection.alias("rejection")
        )
    )


def read_delivery(
    spark: SparkSession, source: str | DataFrame, profile: Profile = VEHICLES
) -> Delivery:
    """Read a delivery from a CSV file, a directory or a DataFrame of records, taking the columns from its header."""
    if isinstance(source, DataFrame):
        records = source
    elif read_lines(spark.read, source).isEmpty():
        raise DeliveryError(f"There is no CSV data in {source}.")
    else:
        records = read_records(spark, source)
    return parse_delivery(
        records,
        column_types(records, read_header_columns(records, profile), profile),
        profile,
    )
