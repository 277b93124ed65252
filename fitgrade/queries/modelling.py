"""Queries on the models that predict the crash rating from year, type and equipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitgrade.models import design, fixed_effects, validation
from fitgrade.models.forest import Forest, fit_forest, importance_table
from fitgrade.models.linear import (
    LinearModel,
    coefficient_table,
    fit_linear,
    fit_on_feature_levels,
)
from fitgrade.models.rating import RatingModels, predict
from fitgrade.plans.score import get_current_scores
from fitgrade.plans.train import (
    predict_ratings,
    save_models,
    train_models,
    build_train_test_split,
)
from fitgrade.profiles import VEHICLES
from fitgrade.queries.inputs import (
    load_graded_equipment,
    load_vehicles_and_model_scores,
    load_vehicles_and_scores,
    create_temp_store,
)
from fitgrade.sources.tables import (
    EQUIPMENT_TABLE,
    LABEL_CACHE_TABLE,
    SCORE_TABLE,
    VEHICLE_TABLE,
    read_table,
)

_PREDICTION = ["vehicle_id", VEHICLES.outcome, "prediction"]


def _build_holdout_split(spark: SparkSession, data_dir: str) -> design.TrainTestSplit:
    return design.holdout(model_design_matrix(spark, data_dir))


def _train_linear(split: design.TrainTestSplit) -> LinearModel | None:
    return fit_linear(split.train, design.predictors(), VEHICLES.outcome)


def _train_forest(split: design.TrainTestSplit) -> Forest | None:
    return fit_forest(split.train, split.n_train, design.predictors(), VEHICLES.outcome)


def model_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix: model year, equipment score, vehicle type indicators and the target rating."""
    return design.build_design_matrix(*load_vehicles_and_model_scores(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's assignment in the 80/20 train/test split."""
    return _build_holdout_split(spark, data_dir).rows.select(
        "vehicle_id", "split_rank", "split"
    )


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficients, including the equipment effect controlling for year and type."""
    return coefficient_table(
        spark, _train_linear(_build_holdout_split(spark, data_dir))
    )


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's prediction and the actual rating for each vehicle in the test set."""
    split = _build_holdout_split(spark, data_dir)
    return predict(_train_linear(split), split.test).select(_PREDICTION)


def linear_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model on the test set, per vehicle type and overall."""
    split = _build_holdout_split(spark, data_dir)
    return validation.evaluate_by_segment(predict(_train_linear(split), split.test))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's prediction and the actual rating for each vehicle in the test set."""
    split = _build_holdout_split(spark, data_dir)
    return predict(_train_forest(split), split.test).select(_PREDICTION)


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank year, score and type by random forest feature importance."""
    return importance_table(spark, _train_forest(_build_holdout_split(spark, data_dir)))


def train_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the same split, store their reports and compare them on the test set."""
    return train_models(
        create_temp_store(
            spark, data_dir, VEHICLE_TABLE, EQUIPMENT_TABLE, LABEL_CACHE_TABLE
        )
    ).comparison


def predict_unrated_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save both models, then reload them to predict ratings for vehicles that were never crash-tested."""
    store = create_temp_store(
        spark, data_dir, VEHICLE_TABLE, EQUIPMENT_TABLE, LABEL_CACHE_TABLE
    )
    store.replace(SCORE_TABLE, get_current_scores(store))
    save_models(store, RatingModels.fit(build_train_test_split(store)))
    return predict_ratings(store)


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation metrics for both models, to check their ranking across splits."""
    return validation.cross_validate(_build_holdout_split(spark, data_dir))


def forward_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, predicting each model year from the earlier years."""
    return validation.backtest_by_year(model_design_matrix(spark, data_dir))


def segment_era_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the equipment effect within vehicle type and era, alongside the naive pooled estimate."""
    return fixed_effects.fit_segment_era_fixed_effects(
        design.build_design_rows(*load_vehicles_and_scores(spark, data_dir))
    )


def model_line_year_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of equipment on ratings with model line and year fixed effects."""
    return fixed_effects.within_line_and_year(
        design.build_design_rows(*load_vehicles_and_scores(spark, data_dir))
    )


def feature_level_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one coefficient per core feature to identify predictive equipment, controlling for year and type."""
    model = fit_on_feature_levels(
        read_table(spark, data_dir, VEHICLE_TABLE),
        load_graded_equipment(spark, data_dir),
    )
    return coefficient_table(spark, model)
