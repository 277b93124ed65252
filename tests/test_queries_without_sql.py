"""Test queries with no SQL equivalent on the edge-case tables, using reference implementations or bounds."""

import numpy as np
import pytest

from fitgrade import VEHICLES
from fitgrade.models.design import segment_indicators
from fitgrade.queries import modelling_sql, scoring_sql
from fitgrade.queries.inputs_sql import (
    IS_MAIN_TYPE,
    IS_RATED,
    TOKEN,
    WITH_SCORES,
    YEAR_BIN,
)
from tests import direct_fits
from tests.helpers import assert_rows_equal, run_queries, run_sql

QUERY_NAMES = [
    "cross_validate_models",
    "predict_unrated_vehicles",
    "train_rating_models",
    "forest_predictions",
    "forest_importances",
    "forward_year_backtest",
    "model_line_year_fixed_effects",
    "feature_level_regression",
    "bootstrap_binned_correlation",
    "approx_score_quantiles",
    "approx_feature_cardinality",
    "approx_frequent_residual_values",
]


@pytest.fixture(scope="module")
def result(spark, odd_data):
    results = run_queries(spark, odd_data, QUERY_NAMES)
    return lambda name: results[name].result().to_pandas()


@pytest.fixture(scope="module")
def sql(odd_data):
    return lambda statement: run_sql(odd_data, statement).to_pandas()


@pytest.fixture(scope="module")
def design(sql):
    vehicle_names = sql("SELECT vehicle_id, make, model FROM vehicles")
    return (
        sql(modelling_sql.MODEL_DESIGN_MATRIX)
        .merge(sql(modelling_sql.HOLDOUT_SPLIT))
        .merge(vehicle_names)
    )


def to_tuples(df):
    return list(df.itertuples(index=False, name=None))


def test_cross_validation(result, design):
    assert_rows_equal(
        to_tuples(result("cross_validate_models").iloc[:, :5]),
        direct_fits.cross_validate(design),
    )


def test_backtest(result, design):
    assert_rows_equal(
        to_tuples(result("forward_year_backtest")),
        direct_fits.backtest(design, min_training_rows=50),
    )


def test_model_line_and_year_fixed_effects(result, design):
    assert_rows_equal(
        to_tuples(result("model_line_year_fixed_effects")),
        [direct_fits.fit_line_and_year_effects(design.dropna())],
    )


def test_regression_on_feature_levels(result, sql, design):
    features = list(VEHICLES.core_features)
    levels = sql(scoring_sql.RESOLVE_LEVELS).pivot(
        index="vehicle_id", columns="feature", values="level"
    )
    df = design.join(levels, on="vehicle_id")
    predictors = ["model_yr", *segment_indicators(), *features]
    intercept, slopes = direct_fits.fit_min_norm_least_squares(
        df.fillna(df[features].mean()), predictors
    )
    expected = [("intercept", intercept), *zip(predictors, slopes, strict=True)]
    assert_rows_equal(to_tuples(result("feature_level_regression")), expected, 1e-8)


def test_forest_metrics_use_holdout_predictions(result, design):
    predictions = result("forest_predictions")
    train = design[design.split == "train"]
    assert sorted(predictions.vehicle_id) == sorted(design.vehicle_id.drop(train.index))
    assert predictions.prediction.between(
        train.overall_stars.min(), train.overall_stars.max()
    ).all()

    error = predictions.prediction - predictions.overall_stars
    r2 = 1 - (error**2).mean() / predictions.overall_stars.var(ddof=0)
    metrics = result("train_rating_models").query("model == 'random_forest'")
    assert_rows_equal(
        to_tuples(metrics),
        [("random_forest", len(train), len(predictions), r2, error.abs().mean())],
    )


def test_forest_importances(result):
    ranked = result("forest_importances").sort_values("importance_rank")
    assert sorted(ranked.feature) == sorted(direct_fits.PREDICTORS)
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)


def test_predictions_for_unrated_vehicles(result, sql, design):
    unrated_df = sql(
        f"""{WITH_SCORES} SELECT vehicle_id, model_yr, equipment_score,
            vehicle_type = 'MPV', vehicle_type = 'PC', vehicle_type = 'TRUCK'
        FROM vehicles JOIN scores USING (vehicle_id) WHERE NOT {IS_RATED} AND {IS_MAIN_TYPE} AND model_yr >= 2011"""
    ).set_index("vehicle_id")
    intercept, slopes = direct_fits.fit_min_norm_least_squares(
        design[design.split == "train"]
    )
    expected = intercept + unrated_df.astype(float) @ slopes
    assert_rows_equal(
        to_tuples(result("predict_unrated_vehicles")[["vehicle_id", "linear_stars"]]),
        list(expected.items()),
    )


def test_bootstrap_intervals_contain_correlation(result, sql):
    rated_df = sql(
        f"{WITH_SCORES} SELECT {YEAR_BIN} AS yr_bin, score_full, overall_stars FROM rated_variants"
    ).dropna()
    eras = result("bootstrap_binned_correlation").set_index("yr_bin")
    assert eras.n.to_dict() == rated_df.groupby("yr_bin").size().to_dict()
    for yr_bin, era in eras[eras.n >= 20].iterrows():
        era_df = rated_df[rated_df.yr_bin == yr_bin]
        assert era.corr_full == pytest.approx(
            era_df.score_full.corr(era_df.overall_stars)
        )
        assert -1 <= era.ci_low < era.corr_full < era.ci_high <= 1


def test_score_quantiles(result, sql):
    scores_df = sql(
        f"""{WITH_SCORES} SELECT vehicle_type, {YEAR_BIN} AS yr_bin, equipment_score
        FROM vehicles JOIN scores USING (vehicle_id) WHERE {IS_MAIN_TYPE}"""
    )
    groups = scores_df.groupby(["vehicle_type", "yr_bin"]).equipment_score
    actual = result("approx_score_quantiles")
    assert len(actual) == len(groups.size())
    for vehicle_type, yr_bin, n, *estimates in to_tuples(actual):
        scores = np.sort(groups.get_group((vehicle_type, yr_bin)))
        assert n == len(scores)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert (
                np.abs(np.flatnonzero(scores == estimate) + 1 - quantile * n).min()
                <= n / 100 + 1
            )


def test_approx_feature_cardinality(result, sql):
    exact_counts = sql(
        """SELECT coalesce(feature, 'ALL'), count(*), count(DISTINCT (feature, raw_value))::DOUBLE
        FROM equipment GROUP BY ROLLUP (feature)"""
    )
    assert_rows_equal(
        to_tuples(result("approx_feature_cardinality").astype({"approx_pairs": float})),
        to_tuples(exact_counts),
        0.05,
    )


def test_frequent_tokens(result, sql):
    unmatched_sql = f"{WITH_SCORES} SELECT {TOKEN}, sum(n_rows)::BIGINT FROM core_pairs WHERE rule_level IS NULL GROUP BY 1"
    exact_counts = dict(to_tuples(sql(unmatched_sql)))
    actual = result("approx_frequent_residual_values")
    n = sum(exact_counts.values())
    assert {token for token, count in exact_counts.items() if count >= n / 200} <= set(
        actual.token
    )
    for token, estimate, total in to_tuples(actual):
        assert total == n
        assert abs(estimate - exact_counts[token]) <= n / 400 <= exact_counts[token]
