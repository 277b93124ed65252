"""Queries on labelling requests, replies and the label cache.

Queries that accept a classifier default to the offline classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgrade.classifiers.chat import ChatClassifier
from fitgrade.classifiers.offline import guess_by_initial
from fitgrade.classifiers.protocol import Classifier, prompt_line
from fitgrade.classifiers.requests import METERED_POLICY, assign_batches
from fitgrade.operators import replies
from fitgrade.operators.pairs import pending
from fitgrade.plans.cache import import_labels, merge_replies
from fitgrade.plans.label import label_residual, validate
from fitgrade.queries.inputs import load_equipment_and_labels, create_temp_store
from fitgrade.sources.label_files import (
    parse_label_entries,
    deduplicate_labels,
    read_label_files,
    write_label_files,
)
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    EQUIPMENT_TABLE,
    LABEL_COLUMNS,
    LABEL_BATCHES_TABLE,
    LABEL_CACHE_TABLE,
    LABEL_FILES_TABLE,
    LABEL_REPLIES_TABLE,
    read_table,
)


def _load_replies_and_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LABEL_REPLIES_TABLE), read_table(
        spark, data_dir, LABEL_BATCHES_TABLE
    )


def batch_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch pending values into as few requests as possible and add a prompt line for each value."""
    batches = assign_batches(pending(*load_equipment_and_labels(spark, data_dir)))
    line = prompt_line(F.col("item_index"), F.col("feature"), F.col("raw_value"))
    return batches.items.withColumns(
        {"prompt_line": line, "n_batches": F.lit(batches.n_batches).cast("bigint")}
    )


def classify_residual_values(
    spark: SparkSession, data_dir: str, classifier: Classifier = guess_by_initial
) -> DataFrame:
    """Label all pending core feature values and return the full cache with new labels flagged."""
    store = create_temp_store(spark, data_dir, EQUIPMENT_TABLE, LABEL_CACHE_TABLE)
    report = label_residual(store, classifier)
    return store.read(LABEL_CACHE_TABLE).select(
        *LABEL_COLUMNS, report.asked.added.alias("is_new")
    )


def classify_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pending values using the LLM endpoint in the session config and return the new labels."""
    store = create_temp_store(spark, data_dir, EQUIPMENT_TABLE, LABEL_CACHE_TABLE)
    report = label_residual(
        store, ChatClassifier.from_session(spark), policy=METERED_POLICY
    )
    return (
        store.read(LABEL_CACHE_TABLE).filter(report.asked.added).select(LABEL_COLUMNS)
    )


def classify_chosen_features(
    spark: SparkSession,
    data_dir: str,
    features: str = "abs,crash_data_recorder,agency_backup_camera",
    classifier: Classifier = guess_by_initial,
) -> DataFrame:
    """Label pending values for the given features, core or not, and return per-feature counts."""
    store = create_temp_store(spark, data_dir, EQUIPMENT_TABLE, LABEL_CACHE_TABLE)
    return label_residual(store, classifier, features).by_feature


def validate_classifier(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 40,
    classifier: Classifier = guess_by_initial,
) -> DataFrame:
    """Compare classifier and rule levels on a sample of rule-matched values and report the agreement rate."""
    result = validate(
        create_temp_store(spark, data_dir, EQUIPMENT_TABLE, LABEL_CACHE_TABLE),
        classifier,
        sample_size,
    )
    return result.pairs.withColumns(
        {
            "n_sample": F.lit(result.n_sample).cast("bigint"),
            "n_agree": F.lit(result.n_agree).cast("bigint"),
            "agreement_pct": F.lit(result.agreement_pct),
        }
    )


def check_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged reply against its request and the reply schema, and return the verdicts."""
    return replies.get_reply_verdicts(*_load_replies_and_batches(spark, data_dir))


def parse_reply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair with its label from the first accepted reply to its batch."""
    return replies.get_answered_pairs(*_load_replies_and_batches(spark, data_dir))


def requeue_unanswered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested pairs that are still unlabelled, with their attempt counts."""
    return replies.get_unanswered_pairs(
        *_load_replies_and_batches(spark, data_dir),
        read_table(spark, data_dir, LABEL_CACHE_TABLE),
    )


def label_cache_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import labels from saved JSON files and return each label with its source file ID."""
    return import_labels(
        Store.temporary(spark), read_table(spark, data_dir, LABEL_FILES_TABLE)
    ).added


def label_cache_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert labels and batch IDs from logged replies for uncached pairs, and return the updated cache."""
    store = create_temp_store(
        spark, data_dir, LABEL_CACHE_TABLE, LABEL_BATCHES_TABLE, LABEL_REPLIES_TABLE
    )
    merge_replies(store)
    return store.read(LABEL_CACHE_TABLE)


def label_cache_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the merged cache as JSON label files for sharing and return the labels read back from them."""
    export_dir = Store.temporary(spark).path("labels")
    write_label_files(label_cache_merge(spark, data_dir), export_dir)
    return deduplicate_labels(
        parse_label_entries(read_label_files(spark, export_dir))
    ).select(LABEL_COLUMNS)
