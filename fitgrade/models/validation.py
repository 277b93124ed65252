"""Out-of-sample evaluation of the rating models."""

from __future__ import annotations

import operator
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.stats import mean_absolute_error, r_squared
from fitgrade.models.design import TrainTestSplit, indicator_names, predictors
from fitgrade.models.forest import DEFAULT_FOREST, ForestSettings, fit_forest
from fitgrade.models.linear import solve_least_squares
from fitgrade.models.moments import compute_moments_by_group
from fitgrade.models.rating import RatingModels
from fitgrade.operators.joins import lookup_join
from fitgrade.operators.pairs import OVERALL
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.session import run_concurrently
from fitgrade.sources.scratch import materialize
from fitgrade.sources.tables import create_small_dataframe

# Training a second forest keeps the cores busy while the first is between tree levels.
_MAX_CONCURRENT_FORESTS = 2


def _metric_columns(
    prediction_col: str, profile: Profile, prefix: str = ""
) -> list[Column]:
    actual = F.col(profile.outcome)
    predicted = F.col(prediction_col)
    return [
        r_squared(actual, predicted).alias(f"{prefix}r2"),
        mean_absolute_error(actual, predicted).alias(f"{prefix}mae"),
    ]


def evaluate_by_segment(
    predictions_df: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute ``r2`` and ``mae`` per vehicle type and overall, from design rows with predictions."""
    indicators = indicator_names(profile.segment, profile.segments)
    segment = F.coalesce(
        *(F.when(F.col(name) == 1, value) for value, name in indicators.items())
    )
    return (
        predictions_df.withColumn(profile.segment, segment)
        .rollup(profile.segment)
        .agg(F.count("*").alias("n"), *_metric_columns("prediction", profile))
        .fillna({profile.segment: OVERALL})
    )


def compare_models(
    models: RatingModels, split: TrainTestSplit, profile: Profile = VEHICLES
) -> DataFrame:
    """Return one row per model with its ``r2`` and ``mae`` on the same test set."""
    size_cols = [
        F.lit(split.n_train).cast("bigint").alias("n_train"),
        F.lit(split.n_test).cast("bigint").alias("n_test"),
    ]
    metric_structs = [
        F.struct(
            F.lit(name).alias("model"),
            *size_cols,
            *_metric_columns(prediction_col, profile),
        )
        for name, prediction_col in (
            ("linear_regression", "linear_stars"),
            ("random_forest", "forest_stars"),
        )
    ]
    return (
        models.predict(split.test)
        .agg(F.array(*metric_structs).alias("rows"))
        .select(F.inline("rows"))
    )


def cross_validate(
    split: TrainTestSplit,
    n_folds: int = 5,
    settings: ForestSettings = DEFAULT_FOREST,
    profile: Profile = VEHICLES,
) -> DataFrame:
    """Run k-fold cross-validation and return both models' metrics for each fold.

    One pass computes the moments for all linear fits, and the forests are trained two at a time.
    """
    spark = split.rows.sparkSession
    predictor_cols = predictors(profile)
    fold = F.pmod("split_rank", F.lit(n_folds)).cast("int")
    moments = compute_moments_by_group(
        split.rows, [*predictor_cols, profile.outcome], fold
    )

    def evaluate_fold(test_fold: int) -> tuple:
        train_moments = reduce(
            operator.add,
            (
                fold_moments
                for fold_id, fold_moments in moments.items()
                if fold_id != test_fold
            ),
        )
        forest = fit_forest(
            split.rows.filter(fold != test_fold),
            train_moments.n,
            predictor_cols,
            profile.outcome,
            settings,
        )
        predictions_df = RatingModels(
            solve_least_squares(train_moments, predictor_cols), forest
        ).predict(split.rows.filter(fold == test_fold))
        metrics = [
            *_metric_columns("linear_stars", profile, "linear_"),
            *_metric_columns("forest_stars", profile, "forest_"),
        ]
        return (
            test_fold,
            train_moments.n,
            moments[test_fold].n,
            *predictions_df.agg(*metrics).first(),
        )

    fold_ids = list(moments) if len(moments) > 1 else []
    return create_small_dataframe(
        spark,
        run_concurrently(
            spark,
            *(partial(evaluate_fold, fold_id) for fold_id in fold_ids),
            at_most=_MAX_CONCURRENT_FORESTS,
        ),
        "fold int, n_train bigint, n_test bigint, "
        "linear_r2 double, linear_mae double, forest_r2 double, forest_mae double",
    )


def backtest_by_year(
    design: DataFrame, min_training_rows: int = 50, profile: Profile = VEHICLES
) -> DataFrame:
    """Backtest each model year with a linear model trained on all earlier years, using their mean as a baseline.

    This takes two passes regardless of the number of years: one to compute per-year moments, whose cumulative
    sums give the fits, and one to apply each year's coefficients.
    """
    predictor_cols = predictors(profile)
    actual = F.col(profile.outcome)
    design = materialize(design, "design")
    moments = compute_moments_by_group(
        design, [*predictor_cols, profile.outcome], F.col(profile.year)
    )
    model_rows = []
    for year, train_moments in zip(
        list(moments)[1:], accumulate(moments.values()), strict=False
    ):
        if train_moments.n >= min_training_rows:
            model = solve_least_squares(train_moments, predictor_cols)
            model_rows.append(
                (
                    year,
                    train_moments.n,
                    train_moments.mean[-1],
                    model.intercept,
                    list(model.coefficients.values()),
                )
            )
    schema = f"{profile.year} bigint, n_train bigint, baseline double, intercept double, slopes array<double>"
    predicted = sum(
        (F.col(name) * F.col("slopes")[i] for i, name in enumerate(predictor_cols)),
        F.col("intercept"),
    )
    return (
        lookup_join(
            design,
            create_small_dataframe(design.sparkSession, model_rows, schema),
            [profile.year],
            "inner",
        )
        .groupBy(profile.year, "n_train")
        .agg(
            F.count("*").alias("n_test"),
            mean_absolute_error(actual, predicted).alias("mae"),
            F.avg(predicted - actual).alias("bias"),
            mean_absolute_error(actual, F.col("baseline")).alias("baseline_mae"),
        )
    )
