"""Ordinary least squares with a minimum-norm solution for collinear predictors.

The type indicators sum to the intercept column, so many coefficient vectors fit equally well. MLlib's solvers
return an arbitrary one. Solving from the moments gives the minimum-norm solution, in which the indicator
coefficients sum to zero and a constant predictor has a zero coefficient.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgrade.functions.text import quoted
from fitgrade.models.design import build_design_rows, segment_indicators
from fitgrade.models.moments import NOISE_TOLERANCE, Moments, compute_moments
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.scratch import materialize
from fitgrade.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per predictor column."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        """Return the prediction for each row, without clipping it to the rating scale."""
        terms = (
            F.col(quoted(name)) * coefficient
            for name, coefficient in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept))


def solve_least_squares(moments: Moments, predictors: Sequence[str]) -> LinearModel:
    """Return the minimum-norm least-squares fit of the last column in ``moments`` on the other columns."""
    means = moments.mean[:-1]
    scatter = moments.scatter[:-1, :-1]
    has_variance = np.diag(scatter) > NOISE_TOLERANCE * np.diag(moments.products)[:-1]
    scale = np.sqrt(np.diag(scatter)[has_variance])

    # Detect collinearity on the correlation matrix so that the check is scale-invariant.
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter[np.ix_(has_variance, has_variance)] / np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > NOISE_TOLERANCE * len(scale)
    eigenvectors = eigenvectors / scale[:, None]
    identified_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    solution = identified_basis @ (
        identified_basis.T
        @ moments.scatter[:-1, -1][has_variance]
        / eigenvalues[is_nonzero]
    )

    coefficients = np.zeros(len(predictors))
    coefficients[has_variance] = (
        solution - null_basis @ np.linalg.pinv(null_basis) @ solution
    )
    intercept = float(moments.mean[-1] - means @ coefficients)
    return LinearModel(
        intercept, dict(zip(predictors, coefficients.tolist(), strict=True))
    )


def fit_linear(
    df: DataFrame, predictors: Sequence[str], outcome: str
) -> LinearModel | None:
    """Fit a linear model in one pass over the data. Return None for empty input."""
    moments = compute_moments(df, [*predictors, outcome])
    return solve_least_squares(moments, predictors) if moments else None


def coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return one row per ``term`` with its ``coefficient``, or an empty DataFrame if ``model`` is None."""
    terms = {"intercept": model.intercept, **model.coefficients} if model else {}
    return create_small_dataframe(
        spark, terms.items(), "term string, coefficient double"
    )


def fit_on_feature_levels(
    vehicles_df: DataFrame, levels_df: DataFrame, profile: Profile = VEHICLES
) -> LinearModel | None:
    """Regress the rating on year, type and each core feature's level instead of the aggregate score.

    Missing levels are imputed with the feature's mean.
    """
    features = list(profile.core_features)
    pivot_exprs = [
        F.expr(f"max(IF(place = {i}, level, NULL))").alias(name)
        for i, name in enumerate(features)
    ]
    pivoted_df = (
        levels_df.filter(F.col("level").isNotNull())
        .withColumn("place", F.array_position(F.lit(features), F.col("feature")) - 1)
        .groupBy("vehicle_id")
        .agg(*pivot_exprs)
    )
    predictors = [profile.year, *segment_indicators(profile), *features]
    design = materialize(
        build_design_rows(vehicles_df, pivoted_df, profile).select(
            *predictors, profile.outcome
        ),
        "levels",
    )
    means = dict(zip(features, design.agg(*map(F.avg, features)).first(), strict=True))
    imputed_df = design.withColumns(
        {name: F.coalesce(name, F.lit(mean or 0.0)) for name, mean in means.items()}
    )
    return fit_linear(imputed_df, predictors, profile.outcome)
