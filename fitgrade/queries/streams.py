"""Streaming queries that process all available files of a source table and return the resulting sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitgrade.classifiers.offline import guess_by_initial
from fitgrade.classifiers.protocol import Classifier
from fitgrade.operators.cleaning import with_cell_count
from fitgrade.operators.pairs import filter_uncached_pairs
from fitgrade.queries.inputs import create_temp_store
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    CHANGES_TABLE,
    CSV_RECORDS_TABLE,
    EQUIPMENT_TABLE,
    ERA_CORRELATION_TABLE,
    LABEL_COLUMNS,
    LABEL_BATCHES_TABLE,
    LABEL_CACHE_TABLE,
    LABEL_REPLIES_TABLE,
    RATING_TREND_TABLE,
    REPLY_HEALTH_TABLE,
    SCORE_TABLE,
    VEHICLE_TABLE,
    stream_table,
)
from fitgrade.streaming.deliveries import stream_csv_deliveries
from fitgrade.streaming.findings import maintain_era_correlation, maintain_rating_trend
from fitgrade.streaming.labels import label_equipment_stream, maintain_reply_health
from fitgrade.streaming.scores import apply_correction_stream, score_equipment_stream


def stream_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV records and return the deduplicated vehicles with their equipment counts."""
    store = Store.temporary(spark)
    stream_csv_deliveries(store, stream_table(spark, data_dir, CSV_RECORDS_TABLE))
    return with_cell_count(store.read(VEHICLE_TABLE), store.read(EQUIPMENT_TABLE)).drop(
        "vehicle_id"
    )


def stream_classify_new_values(
    spark: SparkSession, data_dir: str, classifier: Classifier = guess_by_initial
) -> DataFrame:
    """Label the equipment stream, classifying each new pair once, and return the labels added to the cache."""
    store = create_temp_store(spark, data_dir, LABEL_CACHE_TABLE)
    initial_labels = store.read(LABEL_CACHE_TABLE)
    label_equipment_stream(
        store, stream_table(spark, data_dir, EQUIPMENT_TABLE), classifier
    )
    return filter_uncached_pairs(store.read(LABEL_CACHE_TABLE), initial_labels).select(
        LABEL_COLUMNS
    )


def stream_vehicle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update scores from equipment rows arriving in any order."""
    store = create_temp_store(spark, data_dir, LABEL_CACHE_TABLE)
    score_equipment_stream(store, stream_table(spark, data_dir, EQUIPMENT_TABLE))
    return store.read_or_empty(SCORE_TABLE)


def stream_rescore_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update scores from corrections, handling late, duplicate and out-of-order events."""
    store = create_temp_store(spark, data_dir, EQUIPMENT_TABLE, LABEL_CACHE_TABLE)
    apply_correction_stream(store, stream_table(spark, data_dir, CHANGES_TABLE))
    return store.read(SCORE_TABLE)


def stream_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean rating per year and vehicle type from the vehicle stream."""
    store = Store.temporary(spark)
    maintain_rating_trend(store, stream_table(spark, data_dir, VEHICLE_TABLE))
    return store.read(RATING_TREND_TABLE)


def stream_binned_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the correlation between score and rating per era from the vehicle stream."""
    store = create_temp_store(spark, data_dir, EQUIPMENT_TABLE, LABEL_CACHE_TABLE)
    maintain_era_correlation(store, stream_table(spark, data_dir, VEHICLE_TABLE))
    return store.read(ERA_CORRELATION_TABLE)


def stream_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a labelling run's hourly counts of accepted replies, failed calls, invalid replies and retries."""
    store = create_temp_store(spark, data_dir, LABEL_BATCHES_TABLE)
    maintain_reply_health(store, stream_table(spark, data_dir, LABEL_REPLIES_TABLE))
    return store.read_or_empty(REPLY_HEALTH_TABLE)
