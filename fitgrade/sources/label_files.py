"""Read and write label caches as JSON documents, the format used for sharing and version control.

Each document is an object mapping ``<feature>||<value>`` to an entry with ``feature``, ``value``, ``level``,
``confidence`` and ``source``. Keys are ignored on read because they are ambiguous when a value contains ``||``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgrade.functions.documents import extract_json_string, parse_json_object
from fitgrade.functions.evaluation import evaluate_once
from fitgrade.functions.text import map_lookup
from fitgrade.operators.numbering import add_row_numbers
from fitgrade.profiles import CONFIDENCE_LEVELS, LEVELS, Profile
from fitgrade.sizing import repartition_for_parallelism
from fitgrade.sources import files
from fitgrade.sources.tables import (
    LABEL_FILES_TABLE,
    PAIR_KEY,
    SCHEMAS,
    create_small_dataframe,
)

# Variant columns preserve the JSON type, which distinguishes the number 1 from the string "1".
_ENTRY_SCHEMA = (
    "feature variant, value variant, level variant, confidence string, source string"
)


def read_label_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one row per document from the given files or folders, oldest first. Missing paths are skipped.

    ``file_id`` is assigned in path order, then by file name within a folder.
    """
    document_dfs = [
        spark.read.text(files.literal(path), wholetext=True).selectExpr(
            f"{path_no} AS path_no",
            "_metadata.file_path AS file_name",
            "value AS content",
        )
        for path_no, path in enumerate(paths)
        if files.exists(spark, path)
    ]
    if not document_dfs:
        return create_small_dataframe(spark, [], SCHEMAS[LABEL_FILES_TABLE])
    return add_row_numbers(
        reduce(DataFrame.union, document_dfs), ["path_no", "file_name"], "file_id"
    ).rows.drop("path_no")


def parse_label_entries(documents: DataFrame) -> DataFrame:
    """Parse documents into one row per entry, plus one row per rejected document.

    ``problem`` is ``rejected_file`` if the content is not a single complete JSON object, ``skipped_entry`` if the
    entry is not a valid label, and null otherwise. Null content is treated as an empty cache.
    """
    content, entry = F.col("content"), F.col("entry")
    # Parsing directly to structs fails if any entry is not an object. Fall back to parsing each entry separately.
    direct_parse = F.map_values(
        parse_json_object(content, f"map<string, struct<{_ENTRY_SCHEMA}>>")
    )
    fallback_parse = F.transform(
        F.map_values(parse_json_object(content, "map<string, variant>")),
        lambda value: F.from_json(F.to_json(value), _ENTRY_SCHEMA),
    )
    entries = (
        repartition_for_parallelism(documents)
        .filter(content.isNotNull())
        .withColumn("entries", evaluate_once(F.coalesce(direct_parse, fallback_parse)))
        .select(
            "file_id",
            "file_name",
            F.col("entries").isNull().alias("rejected"),
            F.posexplode_outer("entries").alias("entry_no", "entry"),
        )
        .filter("rejected OR entry_no IS NOT NULL")
    )
    level = F.to_json(entry["level"]).try_cast("double")
    labels = entries.withColumns(
        {
            "feature": extract_json_string(entry["feature"]),
            "raw_value": extract_json_string(entry["value"]),
            "level": F.when(level.isin(*LEVELS), level.cast("int")),
            "confidence": F.when(
                entry["confidence"].isin(*CONFIDENCE_LEVELS), entry["confidence"]
            ),
            "source": entry["source"],
        }
    )
    is_invalid = F.greatest(
        *(F.col(name).isNull() for name in (*PAIR_KEY, "level", "confidence"))
    )
    problem = F.when(F.col("rejected"), "rejected_file").when(
        is_invalid, "skipped_entry"
    )
    return labels.withColumn("problem", problem).drop("rejected", "entry")


def normalize_feature_names(entries: DataFrame, profile: Profile) -> DataFrame:
    """Lowercase feature names and resolve aliases, matching CSV header normalization."""
    name = F.lower("feature")
    return entries.withColumn(
        "feature", F.coalesce(map_lookup(name, profile.aliases), name)
    )


def deduplicate_labels(entries: DataFrame) -> DataFrame:
    """Keep one valid label per pair: its last entry in the oldest file, since saved labels are immutable."""
    label = F.struct("level", "confidence", "source", "file_id")
    sort_key = F.struct("file_id", -F.col("entry_no"))
    deduplicated = (
        entries.filter("problem IS NULL")
        .groupBy(PAIR_KEY)
        .agg(F.min_by(label, sort_key).alias("label"))
    )
    return deduplicated.select(*PAIR_KEY, "label.*")


def summarize_file_problems(entries: DataFrame) -> DataFrame:
    """Count occurrences of each ``problem`` per file, for files that were rejected or had entries skipped."""
    problems = entries.filter("problem IS NOT NULL")
    return problems.groupBy("file_id", "file_name", "problem").agg(
        F.count("*").alias("n")
    )


def write_label_files(
    labels: DataFrame, path: str, labels_per_file: int = 5000
) -> None:
    """Write a label table to a new folder as JSON documents of about ``labels_per_file`` entries, sorted by key."""
    n_files = labels.count() // labels_per_file + 1
    key = F.concat_ws("||", *PAIR_KEY)
    entry = F.struct(
        "feature", F.col("raw_value").alias("value"), "level", "confidence", "source"
    )
    document = F.to_json(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(key, entry))))
    )
    documents = labels.groupBy(F.pmod(F.xxhash64(*PAIR_KEY), F.lit(n_files))).agg(
        document.alias("content")
    )
    documents.select("content").write.option("maxRecordsPerFile", 1).text(path)
