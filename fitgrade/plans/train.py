"""Train the rating models on a store and predict ratings for vehicles that were never crash-tested."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fitgrade.models.design import (
    TrainTestSplit,
    build_design_matrix,
    holdout,
    select_untested_rows,
)
from fitgrade.models.forest import DEFAULT_FOREST, ForestSettings, importance_table
from fitgrade.models.linear import coefficient_table
from fitgrade.models.rating import RatingModels
from fitgrade.models.validation import compare_models
from fitgrade.operators.populations import comparable_ids
from fitgrade.plans.score import get_current_scores
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.session import run_concurrently
from fitgrade.sources import files
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    FOREST_IMPORTANCES_TABLE,
    LINEAR_COEFFICIENTS_TABLE,
    MODEL_COMPARISON_TABLE,
    PREDICTED_RATINGS_TABLE,
    VEHICLE_TABLE,
)


@dataclass(frozen=True)
class TrainingReport:
    """The fitted models and their stored comparison, coefficient and feature importance tables."""

    models: RatingModels
    comparison: DataFrame
    coefficients: DataFrame
    importances: DataFrame


def build_train_test_split(store: Store, profile: Profile = VEHICLES) -> TrainTestSplit:
    """Split the store's rated vehicles into training and test sets."""
    vehicles = store.read(VEHICLE_TABLE)
    scores = get_current_scores(
        store, profile, needed=comparable_ids(vehicles, profile)
    )
    return holdout(build_design_matrix(vehicles, scores, profile))


def train_models(
    store: Store, settings: ForestSettings = DEFAULT_FOREST, profile: Profile = VEHICLES
) -> TrainingReport:
    """Fit both models on the same split and store their test metrics, coefficients and feature importances."""
    spark = store.spark
    split = build_train_test_split(store, profile)
    models = RatingModels.fit(split, settings, profile)
    tables = run_concurrently(
        spark,
        lambda: store.replace(
            MODEL_COMPARISON_TABLE, compare_models(models, split, profile)
        ).rows,
        lambda: store.replace(
            LINEAR_COEFFICIENTS_TABLE,
            coefficient_table(spark, models.linear).coalesce(1),
        ).rows,
        lambda: store.replace(
            FOREST_IMPORTANCES_TABLE, importance_table(spark, models.forest).coalesce(1)
        ).rows,
    )
    return TrainingReport(models, *tables)


def save_models(store: Store, models: RatingModels) -> str:
    """Save both models as the store's latest version and return its directory."""
    with files.new_version(store.spark, store.path("models")) as model_dir:
        models.save(store.spark, model_dir)
    return model_dir


def predict_ratings(store: Store, profile: Profile = VEHICLES) -> DataFrame:
    """Overwrite and return ``predicted_ratings``: both saved models' predictions for the untested vehicles."""
    models = RatingModels.load(
        store.spark, files.get_latest_version_path(store.spark, store.path("models"))
    )
    predictions = models.predict(
        select_untested_rows(
            store.read(VEHICLE_TABLE), get_current_scores(store, profile), profile
        )
    )
    columns = [
        "vehicle_id",
        profile.year,
        profile.segment,
        "equipment_score",
        "linear_stars",
        "forest_stars",
    ]
    return store.replace(PREDICTED_RATINGS_TABLE, predictions.select(columns)).rows
