"""Read and write deduplicated web archives, storing each payload once and its duplicates as revisit records.

A *capture* is a row of ``page_id``, ``url``, ``date``, ``http_headers`` and ``payload``. Only headers are shuffled
by payload digest, and hot digests are salted, so no single task has to process every duplicate of a page.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitgrade.llm.documents import pack_columns, text_bytes, unpack_columns
from fitgrade.llm.execution import save_step, use_small_batches
from fitgrade.llm.warc_format import format_record, parse_archive
from fitgrade.operators.joins import lookup_join
from fitgrade.sources import files

_HTML_RESPONSE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_TEXT_FIELDS = [
    "archive",
    "record_id",
    "record_type",
    "page_id",
    "url",
    "date",
    "stated_digest",
    "refers_to_record",
]
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*_TEXT_FIELDS, "problem"], pa.string())
    | dict.fromkeys(["http_headers", "payload"], pa.binary())
)
_HEADER_BYTES = 600
_READ_BATCH_BYTES = 4 << 20


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to captures dated ``captured_at`` (default: now).

    Null HTML becomes an empty payload.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    null_headers = F.lit(None).cast("binary").alias("http_headers")
    return pages.select(
        "page_id",
        "url",
        F.lit(date).alias("date"),
        null_headers,
        text_bytes("html").alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
    compression_level: int = 1,
) -> None:
    """Write one record per capture to ``.warc.gz`` files in a new folder, each record as a separate gzip member.

    Among captures with identical payloads of at least ``min_revisit_bytes``, the one with the smallest ``page_id``
    (nulls last, ties broken by date and record id) is written as the response and the others as revisits.
    ``archive_bytes`` is the approximate maximum uncompressed file size.

    Record ids and digests are regenerated. Rows are deduplicated on id, URL, date and payload. A null id or URL is
    omitted from the header, and spaces and control characters in URLs are percent-encoded. Null payloads default to
    empty, null dates to the Unix epoch, and missing HTTP headers to those of an HTML response. Other columns are
    ignored. Empty input produces a folder with no records.
    """
    spark = captures.sparkSession
    use_small_batches(spark)
    captures = _add_digest_and_record_id(captures)
    headers = captures.withColumn("n_bytes", F.length("payload")).drop(
        "http_headers", "payload"
    )
    headers = save_step(headers, "warc-headers")
    revisits = _find_revisits(headers.where(F.col("n_bytes") >= min_revisit_bytes))
    records = captures.dropDuplicates(["record_id"]).join(revisits, "record_id", "left")

    def format_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _strip_final_zero_byte(format_record(row, compression_level))
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    avg_record_bytes = _HEADER_BYTES + (
        headers.select(F.avg("n_bytes")).first()[0] or 0
    )
    members = records.mapInArrow(format_records, "member binary").select(
        F.col("member").cast("string")
    )
    writer = members.write.option(
        "maxRecordsPerFile", max(1, int(archive_bytes / avg_record_bytes))
    )
    writer.text(folder, compression="none", lineSep="\0")
    for path in files.glob_paths(spark, folder, "part-*.txt"):
        files.rename(spark, path, f"{path.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files, one row per record. Each file must fit in a task's memory.

    Returns the capture columns plus ``archive``, ``record_id``, ``record_type``, ``refers_to_record`` and the header's
    ``stated_digest``. ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from the payload, so they
    are null for revisits. A corrupt file yields the records parsed so far, then a row with the error in ``problem``.
    """
    use_small_batches(spark)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(files.literal(folder))
    )
    records = archives.select("path", "content").mapInArrow(
        _parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    return records.withColumns(
        {"page_id": F.col("page_id").try_cast("bigint"), **payload_cols}
    )


def resolve_revisits(records: DataFrame, *, with_payloads: bool = False) -> DataFrame:
    """Return the response and revisit records, joining each revisit to its original response on ``stated_digest``.

    A revisit gets the response's ``payload_bytes`` and ``payload_digest``, and its ``page_id`` as ``refers_to``. If
    several responses match, the one with the smallest id is used. If none match, all three columns are null.
    Payloads are dropped unless ``with_payloads`` is set, in which case they are also restored for revisits.
    """
    payload_cols = [
        "payload_bytes",
        "payload_digest",
        *(["payload"] if with_payloads else []),
    ]
    records = records.where(F.col("record_type").isin("response", "revisit"))
    records = save_step(
        records if with_payloads else records.drop("payload"), "warc-records"
    )
    first_response = F.min(
        F.struct(F.isnull("page_id").alias("lacks_id"), "page_id", *payload_cols)
    )
    originals = (
        records.where("record_type = 'response'")
        .groupBy("stated_digest")
        .agg(first_response.alias("original"))
    )

    revisits = pack_columns(
        records.where("record_type = 'revisit'"), F.col("stated_digest")
    )
    revisits = lookup_join(revisits, originals, ["stated_digest"])
    original = F.col("original")
    resolved = unpack_columns(
        revisits,
        refers_to=original["page_id"],
        **{name: original[name] for name in payload_cols},
    )
    responses = records.where("record_type = 'response'").withColumn(
        "refers_to", F.lit(None).cast("bigint")
    )
    return responses.unionByName(resolved)


def deduplicate_archives(
    spark: SparkSession, source: str, folder: str, **options: int
) -> None:
    """Rewrite the responses and revisits in ``source`` with :func:`write_archives`, storing each payload once.

    Raises ``ValueError`` before writing any output if a file is corrupt or a revisit's original response is missing.
    """
    records = save_step(read_archives(spark, source), "warc-source")
    if (
        corrupt_record := records.where("problem IS NOT NULL")
        .select("archive", "problem")
        .first()
    ):
        raise ValueError(
            f"{corrupt_record.archive} is damaged: {corrupt_record.problem}"
        )
    captures = resolve_revisits(records, with_payloads=True)
    if orphan := captures.where("payload_digest IS NULL").select("record_id").first():
        raise ValueError(
            f"The response that {orphan.record_id} revisits is not in {source}."
        )
    write_archives(captures, folder, **options)


def _add_digest_and_record_id(captures: DataFrame) -> DataFrame:
    """Fill in defaults and add ``payload_digest`` and a deterministic ``record_id``, stable across task retries."""
    payload = F.coalesce("payload", F.lit(b""))
    default_headers = F.format_string(_HTML_RESPONSE, F.length(payload)).cast("binary")
    captures = captures.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.coalesce("date", F.lit(_UNKNOWN_DATE)).alias("date"),
        F.coalesce(F.nullif("http_headers", F.lit(b"")), default_headers).alias(
            "http_headers"
        ),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    record_hash = F.sha2(
        F.to_json(F.struct("page_id", "url", "date", "payload_digest")), 256
    )
    version_8_uuid = F.regexp_replace(
        record_hash,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
    return captures.withColumn("record_id", version_8_uuid)


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each capture that duplicates a payload, with the header of its ``original``."""
    first_capture = F.min(
        F.struct(
            F.isnull("page_id").alias("lacks_id"), "page_id", "date", "record_id", "url"
        )
    )
    payloads = headers.groupBy("payload_digest").agg(
        first_capture.alias("original"), F.count("*").alias("n_captures")
    )
    originals = save_step(
        payloads.where("n_captures > 1").drop("n_captures"), "warc-originals"
    )
    duplicates = lookup_join(
        headers.select("payload_digest", "record_id"),
        originals,
        ["payload_digest"],
        "inner",
    )
    return (
        duplicates.where("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )


def _strip_final_zero_byte(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark's text writer restores as the line separator.

    The text writer is used because it supports every file system and commits each task exactly once. A member ends
    with the most significant byte of its uncompressed size, which is non-zero only at 16 MB or more. In that case an
    empty member, which readers skip, is appended before stripping.
    """
    return (member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0))[
        :-1
    ]


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for batch in batches:
        for archive in batch.to_pylist():
            for record in parse_archive(archive["content"]):
                records.append({"archive": archive["path"], **record})
                n_bytes += _HEADER_BYTES + len(record.get("payload") or b"")
                if n_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
