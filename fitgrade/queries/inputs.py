"""Loaders for intermediate tables shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitgrade.operators.joins import prefilter
from fitgrade.operators.levels import grade_core_rows
from fitgrade.operators.populations import comparable_ids
from fitgrade.operators.scores import compute_vehicle_scores
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    EQUIPMENT_TABLE,
    LABEL_CACHE_TABLE,
    VEHICLE_TABLE,
    read_table,
)


def create_temp_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a temporary store seeded with the given tables from ``data_dir``."""
    return Store.temporary(spark).copy_from(data_dir, *tables)


def load_equipment_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the equipment table and the label cache."""
    return read_table(spark, data_dir, EQUIPMENT_TABLE), read_table(
        spark, data_dir, LABEL_CACHE_TABLE
    )


def load_graded_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core equipment rows with their level, source and confidence."""
    return grade_core_rows(*load_equipment_and_labels(spark, data_dir))


def load_vehicles_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the vehicle table and the computed equipment scores."""
    return read_table(spark, data_dir, VEHICLE_TABLE), compute_vehicle_scores(
        load_graded_equipment(spark, data_dir)
    )


def load_vehicles_and_model_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the vehicle table and scores covering at least the vehicles used for model training."""
    vehicles = read_table(spark, data_dir, VEHICLE_TABLE)
    equipment, labels = load_equipment_and_labels(spark, data_dir)
    return vehicles, compute_vehicle_scores(
        grade_core_rows(prefilter(equipment, comparable_ids(vehicles)), labels)
    )
