"""Table names, keys and schemas, plus readers for a folder of plain Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitgrade.sources import files

CSV_RECORDS_TABLE = "vehicle_csv"
REISSUED_RECORDS_TABLE = "reissued_csv"
RAW_VEHICLES_TABLE = "raw_vehicles"
REJECTED_RECORDS_TABLE = "rejected_records"
VEHICLE_TABLE = "vehicles"
EQUIPMENT_TABLE = "equipment"
SEEN_RECORDS_TABLE = "seen_records"

LABEL_CACHE_TABLE = "label_cache"
LABEL_FILES_TABLE = "cache_files"
LABEL_FILE_PROBLEMS_TABLE = "cache_file_problems"
LABEL_BATCHES_TABLE = "label_batches"
LABEL_REPLIES_TABLE = "label_replies"
FAILED_PAIRS_TABLE = "failed_pairs"
REPLY_VERDICTS_TABLE = "judged_replies"
REPLY_HEALTH_TABLE = "reply_health"

LEVEL_TABLE = "equipment_levels"
SCORE_TABLE = "vehicle_equipment_score"

CHANGES_TABLE = "equipment_changes"
APPLIED_CHANGES_TABLE = "applied_changes"
REJECTED_CHANGES_TABLE = "rejected_changes"

ANALYSIS_REPORT_TABLE = "analysis_report"
RATING_TREND_TABLE = "rating_trend"
ERA_SUMS_TABLE = "era_sums"
ERA_CORRELATION_TABLE = "era_correlation"
MODEL_COMPARISON_TABLE = "model_comparison"
LINEAR_COEFFICIENTS_TABLE = "linear_coefficients"
FOREST_IMPORTANCES_TABLE = "forest_importances"
PREDICTED_RATINGS_TABLE = "predicted_ratings"

# Equipment text is labeled per (feature, value) pair and stored per (vehicle, feature) cell.
PAIR_KEY = ["feature", "raw_value"]
CELL_KEY = ["vehicle_id", "feature"]
LABEL_COLUMNS = [*PAIR_KEY, "level", "confidence", "source"]

_CHANGE_SCHEMA = (
    "change_id bigint, vehicle_id bigint, feature string, raw_value string, "
    "changed_at timestamp, received_at timestamp"
)

# Tables with a fixed schema. The others, notably the vehicles table, keep the columns they are written with.
# ``change_id`` and ``batch_id`` identify the correction or request that produced a row, and are null otherwise.
SCHEMAS = {
    CSV_RECORDS_TABLE: "record_no bigint, file_name string, record string",
    REISSUED_RECORDS_TABLE: "record_no bigint, file_name string, record string",
    REJECTED_RECORDS_TABLE: "record_no bigint, file_name string, record string, reason string",
    EQUIPMENT_TABLE: "vehicle_id bigint, feature string, raw_value string, change_id bigint",
    SEEN_RECORDS_TABLE: "vehicle_id bigint, fingerprint binary",
    LABEL_CACHE_TABLE: (
        "feature string, raw_value string, level int, confidence string, source string, batch_id bigint"
    ),
    LABEL_FILES_TABLE: "file_id bigint, file_name string, content string",
    LABEL_BATCHES_TABLE: (
        "batch_id bigint, sent_at timestamp, pairs array<struct<feature: string, raw_value: string>>"
    ),
    LABEL_REPLIES_TABLE: (
        "reply_id bigint, batch_id bigint, attempt int, replied_at timestamp, status int, body string"
    ),
    FAILED_PAIRS_TABLE: "feature string, raw_value string",
    REPLY_VERDICTS_TABLE: "reply_id bigint, replied_at timestamp, attempt int, verdict string",
    LEVEL_TABLE: "vehicle_id bigint, feature string, level int, source string, unresolved_text string",
    SCORE_TABLE: "vehicle_id bigint, equipment_score double, n_features_scored bigint",
    CHANGES_TABLE: _CHANGE_SCHEMA,
    APPLIED_CHANGES_TABLE: _CHANGE_SCHEMA,
    REJECTED_CHANGES_TABLE: _CHANGE_SCHEMA,
    REPLY_HEALTH_TABLE: (
        "hour_start timestamp, n_replies bigint, n_accepted bigint, n_call_failed bigint, "
        "n_bad_answer bigint, n_retries bigint"
    ),
}

# The non-null primary key of each table that supports upserts.
PRIMARY_KEYS = {
    EQUIPMENT_TABLE: CELL_KEY,
    LEVEL_TABLE: CELL_KEY,
    SCORE_TABLE: ["vehicle_id"],
    APPLIED_CHANGES_TABLE: CELL_KEY,
    REJECTED_CHANGES_TABLE: ["change_id"],
    REPLY_HEALTH_TABLE: ["hour_start"],
}


def table_path(folder: str, table: str) -> str:
    """Return a table's path in a folder of plain Parquet tables. It may be a single file or a folder."""
    return files.join(folder, f"{table}.parquet")


def read_parquet(spark: SparkSession, table: str, *paths: str) -> DataFrame:
    """Read the Parquet files at the given paths, which must all have the same schema."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(*map(files.literal, paths))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from a folder of plain Parquet tables."""
    return read_parquet(spark, table, table_path(folder, table))


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table from a folder of plain Parquet tables as its files arrive."""
    # A glob pattern lets the file source accept a single file as well as a folder.
    pattern = files.join(files.literal(folder), f"{{{table}.parquet}}")
    schema = read_table(spark, folder, table).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model coefficients, using Arrow to avoid Python worker tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
