"""In-memory NumPy reference implementations used to verify the Spark linear models."""

import numpy as np
import pandas as pd

from fitgrade.models import design

PREDICTORS = design.predictors()
STARS = "overall_stars"


def fit_min_norm_least_squares(df, predictors=PREDICTORS):
    x = df[predictors].to_numpy(float)
    y = df[STARS].to_numpy(float)
    x_centred = np.where(np.ptp(x, axis=0) > 0, x - x.mean(axis=0), 0)
    coefficients = np.linalg.lstsq(x_centred, y - y.mean(), rcond=1e-9)[0]
    return y.mean() - x.mean(axis=0) @ coefficients, coefficients


def errors(train, test):
    intercept, coefficients = fit_min_norm_least_squares(train)
    return (
        intercept
        + test[PREDICTORS].to_numpy(float) @ coefficients
        - test[STARS].to_numpy()
    )


def backtest(df, min_training_rows):
    results = []
    for year, test in df.groupby("model_yr"):
        train = df[df.model_yr < year]
        if len(train) >= min_training_rows:
            error = errors(train, test)
            baseline_mae = (test[STARS] - train[STARS].mean()).abs().mean()
            results.append(
                (
                    year,
                    len(train),
                    len(test),
                    np.abs(error).mean(),
                    error.mean(),
                    baseline_mae,
                )
            )
    return results


def cross_validate(ranked_df):
    results = []
    for fold, test in ranked_df.groupby(ranked_df.split_rank % 5):
        error = errors(ranked_df.drop(test.index), test)
        r2 = 1 - np.mean(error**2) / test[STARS].var(ddof=0)
        results.append(
            (fold, len(ranked_df) - len(test), len(test), r2, np.abs(error).mean())
        )
    return results


def fit_line_and_year_effects(df):
    line_dummies = pd.get_dummies(df.groupby(["make", "model"]).ngroup())
    year_dummies = pd.get_dummies(df.model_yr)
    x = np.column_stack([df.equipment_score, line_dummies, year_dummies]).astype(float)
    coefficients = np.linalg.lstsq(x, df[STARS], rcond=1e-9)[0]
    has_slope = np.linalg.matrix_rank(x, tol=1e-7) > np.linalg.matrix_rank(
        x[:, 1:], tol=1e-7
    )
    rmse = np.sqrt(np.mean((x @ coefficients - df[STARS]) ** 2))
    return (
        len(df),
        line_dummies.shape[1],
        year_dummies.shape[1],
        coefficients[0] if has_slope else None,
        rmse,
    )
