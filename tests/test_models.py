"""Tests for the rating models against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitgrade import VEHICLES
from fitgrade.models import design, fixed_effects, validation
from fitgrade.models.bootstrap import correlation_intervals
from fitgrade.models.forest import ForestSettings, fit_forest, importance_table
from fitgrade.models.linear import fit_linear
from fitgrade.models.rating import RatingModels, predict
from fitgrade.plans.train import predict_ratings, save_models, train_models
from fitgrade.queries import modelling
from fitgrade.queries.inputs import load_vehicles_and_scores
from fitgrade.sources.tables import EQUIPMENT_TABLE, LABEL_CACHE_TABLE, VEHICLE_TABLE
from tests import direct_fits
from tests.direct_fits import PREDICTORS, STARS
from tests.helpers import assert_rows_equal, collect_rows

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=10)


def generate_synthetic_vehicles(n, seed=0):
    """Return a synthetic design table in which the equipment score has a known effect on the rating."""
    rng = np.random.default_rng(seed)
    score = rng.integers(0, 21, n) / 10
    pdf = pd.DataFrame(
        {
            "vehicle_id": np.arange(n) * 2**33,
            "make": rng.choice(["A", "B"], n),
            "model": rng.integers(0, n // 6 + 1, n).astype(str),
            "model_yr": rng.integers(2011, 2020, n),
            "vehicle_type": rng.choice(VEHICLES.segments, n),
            "equipment_score": score,
            STARS: np.rint(2.5 + score + rng.normal(0, 0.4, n)).clip(1, 5),
        }
    )
    return with_indicators(pdf)


def with_indicators(pdf):
    return pdf.assign(
        **{
            f"vehicle_type_{segment.lower()}": (pdf.vehicle_type == segment) * 1
            for segment in VEHICLES.segments
        }
    )


EDGE_CASE_DESIGNS = {
    "ordinary": lambda pdf: pdf,
    "one row": lambda pdf: pdf[:1],
    "fewer rows than predictors": lambda pdf: pdf[:3],
    "constant score and year": lambda pdf: pdf.assign(
        equipment_score=0.1, model_yr=2015
    ),
    "no trucks": lambda pdf: pdf[pdf.vehicle_type != "TRUCK"],
    "score follows the year": lambda pdf: pdf.assign(
        equipment_score=(pdf.model_yr - 2011) / 7
    ),
}


@pytest.mark.parametrize("case", EDGE_CASE_DESIGNS)
def test_linear_fit_matches_min_norm_least_squares(spark, case):
    pdf = EDGE_CASE_DESIGNS[case](generate_synthetic_vehicles(200))
    model = fit_linear(spark.createDataFrame(pdf), PREDICTORS, STARS)
    intercept, slopes = direct_fits.fit_min_norm_least_squares(pdf)
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        [intercept, *slopes], rel=1e-8, abs=1e-9
    )


def test_holdout_split_is_independent_of_partitioning(spark):
    df = spark.createDataFrame(generate_synthetic_vehicles(101))
    split = design.holdout(df.coalesce(1))
    repartitioned_split = design.holdout(df.repartition(5))
    assert (split.n_train, split.n_test, split.test.count()) == (80, 21, 21)
    assert_rows_equal(split.rows, collect_rows(repartitioned_split.rows))


def test_backtest_trains_only_on_earlier_years(spark):
    pdf = generate_synthetic_vehicles(500)
    pdf.loc[pdf.model_yr == 2011, "equipment_score"] = 0.3
    expected = direct_fits.backtest(pdf, min_training_rows=30)
    assert expected[0][0] == 2012
    assert_rows_equal(
        validation.backtest_by_year(spark.createDataFrame(pdf), min_training_rows=30),
        expected,
    )


def test_cross_validation_tests_every_vehicle_once(spark):
    split = design.holdout(spark.createDataFrame(generate_synthetic_vehicles(403)))
    folds = validation.cross_validate(split, settings=SMALL_FOREST_SETTINGS).collect()
    assert_rows_equal(
        [fold[:5] for fold in folds], direct_fits.cross_validate(split.rows.toPandas())
    )
    assert all(0.3 < fold.forest_r2 < 0.8 for fold in folds)


def test_holdout_ratings_do_not_leak_into_predictions(spark):
    def fit_and_predict(design_df):
        split = design.holdout(design_df)
        return (
            RatingModels.fit(split, SMALL_FOREST_SETTINGS)
            .predict(split.test)
            .drop(STARS)
        )

    df = spark.createDataFrame(generate_synthetic_vehicles(300))
    corrupted_df = design.holdout(df).rows.withColumn(
        STARS, F.expr(f"IF(split = 'test', 99, {STARS})")
    )
    assert_rows_equal(
        fit_and_predict(corrupted_df.select(df.columns)),
        collect_rows(fit_and_predict(df)),
    )


LINE_DESIGNS = {
    "ordinary": (lambda pdf: pdf, True),
    "years that no line connects": (
        lambda pdf: pdf.assign(model_yr=pdf.model_yr + 20 * (pdf.make == "A")),
        True,
    ),
    "one year": (lambda pdf: pdf.assign(model_yr=2015), True),
    "one line per vehicle": (
        lambda pdf: pdf.assign(model=pdf.vehicle_id.astype(str)),
        False,
    ),
    "effects explain the score": (
        lambda pdf: pdf.assign(
            equipment_score=(pdf.model_yr - 2011) / 7 + (pdf.make == "A") / 3
        ),
        False,
    ),
}


@pytest.mark.parametrize("case", LINE_DESIGNS)
def test_line_and_year_fixed_effects_match_dummy_variable_regression(spark, case):
    transform, has_slope = LINE_DESIGNS[case]
    pdf = transform(generate_synthetic_vehicles(150))
    expected = direct_fits.fit_line_and_year_effects(pdf)
    assert (expected[3] is not None) == has_slope
    assert_rows_equal(
        fixed_effects.within_line_and_year(spark.createDataFrame(pdf)), [expected], 1e-6
    )


def test_within_effect_is_null_when_score_varies_only_between_groups(spark):
    pdf = generate_synthetic_vehicles(200)
    pdf["equipment_score"] = 0.1 + 0.6 * pdf.vehicle_type_pc
    pooled_slope = np.polyfit(pdf.equipment_score, pdf[STARS], 1)[0]
    assert_rows_equal(
        fixed_effects.fit_segment_era_fixed_effects(spark.createDataFrame(pdf)),
        [(200, 6, None, None, pooled_slope)],
    )


def test_too_many_years_raises_before_collect(spark, monkeypatch):
    monkeypatch.setattr("fitgrade.models.moments.MAX_GROUPS", 8)
    df = spark.createDataFrame(generate_synthetic_vehicles(200))
    for fit_fn in (fixed_effects.within_line_and_year, validation.backtest_by_year):
        with pytest.raises(ValueError, match="more than 8 years"):
            fit_fn(df.withColumn("model_yr", df.vehicle_id))


def test_forest_recovers_known_signal_regardless_of_partitioning(spark):
    df = spark.createDataFrame(generate_synthetic_vehicles(2000).assign(model_yr=2015))
    forest, repartitioned_forest = (
        fit_forest(train_df, 2000, PREDICTORS, STARS, SMALL_FOREST_SETTINGS)
        for train_df in (df, df.repartition(3))
    )

    importances = importance_table(spark, forest).collect()
    assert importances[0].feature == "equipment_score"
    assert tuple(importances[-1]) == ("model_yr", 0.0, 5)
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert_rows_equal(
        importance_table(spark, repartitioned_forest),
        [tuple(row) for row in importances],
    )

    predictions_pdf = predict(
        forest, spark.createDataFrame(generate_synthetic_vehicles(500, seed=1))
    ).toPandas()
    assert (
        (predictions_pdf.prediction - predictions_pdf[STARS]) ** 2
    ).mean() < 0.5 * predictions_pdf[STARS].var()


def test_forest_outperforms_linear_model_on_large_training_set(spark, large_data):
    linear, forest = (
        modelling.train_rating_models(spark, large_data).orderBy("model").collect()
    )
    assert forest.n_train >= 10_000
    assert forest.r2 > linear.r2


def test_model_holdout_metrics_and_save_load_round_trip(spark, store, medium_data):
    result = train_models(
        store.copy_from(medium_data, VEHICLE_TABLE, EQUIPMENT_TABLE, LABEL_CACHE_TABLE)
    )
    linear, forest = result.comparison.orderBy("model").collect()
    overall_metrics_df = modelling.linear_metrics(spark, medium_data).where(
        "vehicle_type = 'ALL'"
    )
    assert_rows_equal(
        overall_metrics_df, [("ALL", linear.n_test, linear.r2, linear.mae)]
    )
    assert forest.r2 > max(0, linear.r2 - 0.1)
    assert_rows_equal(
        result.importances.where("importance_rank > 3").select("feature"),
        [("vehicle_type_mpv",), ("vehicle_type_pc",)],
    )

    save_models(store, result.models)
    predictions_df = predict_ratings(store)
    expected_df = result.models.predict(
        design.select_untested_rows(*load_vehicles_and_scores(spark, medium_data))
    )
    assert_rows_equal(
        predictions_df, collect_rows(expected_df.select(predictions_df.columns))
    )
    assert (
        predictions_df.count()
        == predictions_df.where(
            "forest_stars BETWEEN 1 AND 5 AND model_yr >= 2011"
        ).count()
        > 0
    )


def test_single_vehicle_yields_empty_training_set(spark):
    split = design.holdout(spark.createDataFrame(generate_synthetic_vehicles(1)))
    expected = [
        ("linear_regression", 0, 1, None, None),
        ("random_forest", 0, 1, None, None),
    ]
    assert_rows_equal(
        validation.compare_models(RatingModels.fit(split), split), expected
    )
    assert validation.cross_validate(split).isEmpty()


def test_bootstrap_intervals_match_numpy_resampling(spark):
    pdf = (
        generate_synthetic_vehicles(400)
        .assign(model_yr=2012)
        .rename(columns={"equipment_score": "score_full"})
    )
    constant_score_pdf = pdf[:30].assign(model_yr=2016, score_full=0.1)
    intervals = (
        correlation_intervals(
            spark.createDataFrame(pd.concat([pdf, constant_score_pdf]))
        )
        .orderBy("yr_bin")
        .collect()
    )

    x = pdf.score_full.to_numpy()
    y = pdf[STARS].to_numpy()
    correlations = [
        np.corrcoef(x[indices], y[indices])[0, 1]
        for indices in np.random.default_rng(1).choice(400, (4000, 400))
    ]
    assert intervals[0][:3] == pytest.approx((2010, 400, np.corrcoef(x, y)[0, 1]))
    assert intervals[0][3:] == pytest.approx(
        np.percentile(correlations, [2.5, 97.5]), abs=0.015
    )
    assert tuple(intervals[1]) == (2015, 30, None, None, None)
