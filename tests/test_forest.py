"""Test the random forest against exhaustive search and the bootstrap distribution. All vehicle data is synthetic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from fitgrade.models import forest, trees
from fitgrade.models.forest import ForestSettings, fit_forest
from fitgrade.models.linear import fit_linear
from fitgrade.models.rating import RatingModels, predict
from tests.helpers import assert_rows_equal, collect_rows

PREDICTORS = ["year", "score"]


def create_training_df(spark, values):
    return spark.createDataFrame(pd.DataFrame(values, columns=[*PREDICTORS, "stars"]))


@pytest.fixture
def blocks(monkeypatch):
    """Capture the data blocks used to train the trees."""
    captured_blocks, build_blocks = [], forest._blocks

    def build_and_capture_blocks(distinct_df):
        training_blocks = build_blocks(distinct_df)
        captured_blocks.extend(training_blocks.collect())
        return training_blocks

    monkeypatch.setattr(forest, "_blocks", build_and_capture_blocks)
    return captured_blocks


def fit_exhaustive_tree(sample, depth, gains):
    """Fit a tree by exhaustive split search and return per-row predictions, adding each predictor's gain to `gains`."""
    stars = sample[:, -1]
    predictions = np.full(len(sample), stars.mean())
    splits = [
        (predictor_idx, x <= value)
        for predictor_idx, x in enumerate(sample.T[:-1])
        for value in np.unique(x)[:-1]
    ]
    if depth and splits:
        errors = [
            sum(stars[mask].var() * mask.sum() for mask in (left_mask, ~left_mask))
            for _, left_mask in splits
        ]
        predictor_idx, left_mask = splits[np.argmin(errors)]
        gains[predictor_idx] += stars.var() * len(stars) - min(errors)
        for mask in (left_mask, ~left_mask):
            predictions[mask] = fit_exhaustive_tree(sample[mask], depth - 1, gains)
    return predictions


def test_each_tree_matches_exhaustive_search_on_its_bootstrap_sample(spark, blocks):
    rng = np.random.default_rng(0)
    year = rng.integers(0, 9, 3000)
    score = rng.integers(0, 21, 3000) / 10
    values = np.column_stack(
        [year, score, np.rint(year / 4 + score + rng.normal(0, 1, 3000))]
    )
    settings = ForestSettings(n_trees=3, max_depth=4)
    model = fit_forest(
        create_training_df(spark, values), len(values), PREDICTORS, "stars", settings
    )

    assert len(blocks) > 1
    distinct_rows = np.concatenate([block["values"] for block in blocks]).reshape(-1, 3)
    gains = np.zeros((3, 2))
    for tree in range(3):
        sample_counts = [
            trees.bootstrap_counts(
                block["count"], [settings.seed, block["block"], tree]
            )
            for block in blocks
        ]
        sample = np.repeat(distinct_rows, np.concatenate(sample_counts), axis=0)
        nodes = np.array(model.nodes, trees.NODE)
        expected = fit_exhaustive_tree(sample, settings.max_depth, gains[tree])
        assert nodes["mean"][trees.find_leaves(nodes, tree, sample)] == pytest.approx(
            expected
        )
    assert list(model.importances().values()) == pytest.approx(
        (gains / gains.sum(axis=1)[:, None]).mean(axis=0)
    )


def test_duplicate_rows_are_aggregated_but_sampled_independently(spark, blocks):
    n_rows = 90_000
    train_df = spark.range(n_rows).selectExpr(
        "id % 3 AS year", "id % 5 AS score", "1 + id % 2 * 2 AS stars"
    )
    model = fit_forest(
        train_df, n_rows, PREDICTORS, "stars", ForestSettings(max_depth=0)
    )
    assert [count for block in blocks for count in block["count"]] == [
        n_rows // 30
    ] * 30
    means = np.array(model.nodes, trees.NODE)["mean"]
    assert len(means) == 200
    assert means.mean() == pytest.approx(2, abs=0.001)
    assert means.std() == pytest.approx(n_rows**-0.5, rel=0.15)


def test_single_training_row_is_used_by_every_tree(spark):
    train_df = create_training_df(spark, [[2015, 1.5, 4.0]])
    model = fit_forest(train_df, 1, PREDICTORS, "stars")
    assert predict(model, train_df).first().prediction == 4
    assert model.importances() == {"year": 0, "score": 0}


def test_uses_quantile_bins_when_distinct_values_exceed_max_bins(spark):
    train_df = spark.range(1000).selectExpr(
        "2015 AS year", "id * id AS score", "IF(id < 750, 1, 5) AS stars"
    )
    model = fit_forest(
        train_df, 1000, PREDICTORS, "stars", ForestSettings(n_trees=2, max_bins=4)
    )
    assert predict(model, train_df).where("prediction = stars").count() == 1000


def test_forest_saved_as_mllib_pipeline_still_loads(spark, tmp_path):
    train_df = create_training_df(
        spark, [[2015, 0.5, 2.0], [2016, 1.5, 4.0], [2017, 1.0, 5.0]]
    )
    stages = [
        VectorAssembler(inputCols=PREDICTORS, outputCol="features"),
        RandomForestRegressor(labelCol="stars"),
    ]
    models = RatingModels(
        fit_linear(train_df, PREDICTORS, "stars"), Pipeline(stages=stages).fit(train_df)
    )
    models.save(spark, str(tmp_path))
    assert_rows_equal(
        RatingModels.load(spark, str(tmp_path)).predict(train_df),
        collect_rows(models.predict(train_df)),
    )
