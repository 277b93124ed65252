"""Streaming ingestion and cleaning of CSV data."""

from __future__ import annotations

import json
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.text import fingerprint
from fitgrade.operators.cleaning import deduplicate_rows, require_columns
from fitgrade.plans.load import append_numbered, number_records
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources import csv_delivery, files
from fitgrade.sources.csv_records import assemble_records, read_lines
from fitgrade.sources.scratch import materialize
from fitgrade.sources.store import Store
from fitgrade.sources.tables import REJECTED_RECORDS_TABLE, SEEN_RECORDS_TABLE
from fitgrade.streaming.sinks import Sink, run_sinks


def stream_csv_deliveries(
    store: Store,
    source: str | DataFrame,
    types: dict[str, str] | None = None,
    every: str | None = None,
    files_per_batch: int = 1000,
    profile: Profile = VEHICLES,
) -> None:
    """Append previously unseen records to the store's vehicles and equipment tables.

    ``source`` is a landing folder of CSV files with headers, or a stream of their records. Unless ``types`` is given,
    the schema is inferred using the first valid header and persisted for restarts. Files with a different header are
    written to ``rejected_records`` in full without stopping the stream. Vehicle ids are stable once assigned.

    Records are deduplicated by fingerprint against the ``seen_records`` table rather than streaming state. This lets
    each micro-batch drop its own duplicates before any shuffle, and the deduplication history needs no expiry.
    """
    if types:
        require_columns(types, profile)
    is_record_stream = isinstance(source, DataFrame)
    reader = store.spark.readStream.option("maxFilesPerTrigger", files_per_batch)

    def process_batch(batch: DataFrame, tag: str) -> None:
        # Fingerprints are written last, so a retry finds the same new records until they are committed.
        if store.has_tag(SEEN_RECORDS_TABLE, tag):
            return
        records = csv_delivery.normalize_records(
            batch if is_record_stream else assemble_records(batch)
        )
        column_types = types or _resolve_column_types(store, records, profile)
        mismatched_files = materialize(
            _find_header_mismatches(
                records, list(column_types), not is_record_stream, profile
            ),
            "strays",
        )
        parsed = csv_delivery.parse_delivery(
            records.join(mismatched_files, "file_name", "left_anti"),
            column_types,
            profile,
        ).rows
        deduplicated = deduplicate_rows(parsed, "record_no").withColumn(
            "fingerprint", fingerprint([*column_types, "rejection"])
        )
        delivery = number_records(_filter_unseen_rows(store, deduplicated))
        mismatched_records = records.join(mismatched_files, "file_name").withColumn(
            "reason", F.lit(csv_delivery.HEADER_MISMATCH)
        )
        store.append(
            REJECTED_RECORDS_TABLE,
            delivery.rejected.unionByName(mismatched_records.drop("unclosed")),
            tag,
        )
        append_numbered(store, delivery.accepted.drop("record_no"), tag, profile)

    run_sinks(
        store,
        Sink(
            "csv",
            source if is_record_stream else read_lines(reader, source),
            process_batch,
        ),
        every=every,
    )


def _resolve_column_types(
    store: Store, records: DataFrame, profile: Profile
) -> dict[str, str]:
    """Load the saved column types, or infer and save them using the first valid header in this batch.

    If there is no valid header, fall back to the profile's types without saving them.
    """
    folder = store.path("csv_layout")
    with suppress(FileNotFoundError):
        return json.loads(
            files.read_text_file(
                store.spark,
                files.join(files.get_latest_version_path(store.spark, folder), "types"),
            )
        )
    headers = records.filter(csv_delivery.is_any_header(profile)).groupBy("file_name")
    first_headers = headers.agg(F.min(F.struct("record_no", "record"))).collect()
    for _, header in sorted(first_header for _, first_header in first_headers):
        with suppress(csv_delivery.DeliveryError):
            columns = csv_delivery.parse_header(header, profile)
            require_columns(columns, profile)
            matching_files = (
                records.filter(csv_delivery.matches_header(columns, profile))
                .select("file_name")
                .distinct()
            )
            matching_records = records.join(
                materialize(matching_files, "files"), "file_name"
            )
            column_types = csv_delivery.column_types(matching_records, columns, profile)
            with files.new_version(store.spark, folder) as version_path:
                files.write_text_file(
                    store.spark,
                    files.join(version_path, "types"),
                    json.dumps(column_types),
                )
            return column_types
    return profile.column_types


def _find_header_mismatches(
    records: DataFrame, columns: list[str], require_header: bool, profile: Profile
) -> DataFrame:
    """Return the files that contain an unexpected header.

    With ``require_header``, also return files that lack the expected header. Set it only when files arrive complete.
    """
    is_expected_header = csv_delivery.matches_header(columns, profile)
    is_mismatch = F.bool_or(
        csv_delivery.is_any_header(profile) & ~is_expected_header
    ) | (~F.bool_or(is_expected_header) & F.lit(require_header))
    return (
        records.groupBy("file_name")
        .agg(is_mismatch.alias("is_stray"))
        .filter("is_stray")
        .select("file_name")
    )


def _filter_unseen_rows(store: Store, df: DataFrame) -> DataFrame:
    """Return the rows with a new fingerprint. Stored fingerprints are filtered during the scan to avoid a shuffle."""
    if not store.has(SEEN_RECORDS_TABLE):
        return df
    df = materialize(df, "arrivals")
    return df.join(
        store.read(SEEN_RECORDS_TABLE, matching=df.select("fingerprint")),
        "fingerprint",
        "left_anti",
    )
