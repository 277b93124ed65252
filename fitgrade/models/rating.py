"""Training, prediction and persistence for the linear and random forest rating models."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgrade.models.design import TrainTestSplit, predictors
from fitgrade.models.forest import DEFAULT_FOREST, Forest, ForestSettings, fit_forest
from fitgrade.models.linear import LinearModel, fit_linear
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.session import run_concurrently
from fitgrade.sizing import repartition_for_parallelism
from fitgrade.sources import files


def predict(
    model: LinearModel | Forest | PipelineModel | None,
    df: DataFrame,
    output_col: str = "prediction",
) -> DataFrame:
    """Add a prediction column. Return an empty DataFrame if ``model`` is None (no training data)."""
    if model is None:
        return df.limit(0).withColumn(output_col, F.lit(None).cast("double"))
    if isinstance(model, LinearModel):
        return df.withColumn(output_col, model.prediction())
    if isinstance(model, Forest):
        return repartition_for_parallelism(df).withColumn(
            output_col, model.prediction()
        )
    return (
        model.transform(repartition_for_parallelism(df))
        .drop("features")
        .withColumnRenamed("prediction", output_col)
    )


@dataclass(frozen=True)
class RatingModels:
    """A linear model and a forest fitted on the same training set. Both are None if it was empty."""

    linear: LinearModel | None
    forest: Forest | PipelineModel | None

    @classmethod
    def fit(
        cls,
        split: TrainTestSplit,
        settings: ForestSettings = DEFAULT_FOREST,
        profile: Profile = VEHICLES,
    ) -> RatingModels:
        """Fit both models on the split's training set."""
        train_df = split.train
        predictor_cols = predictors(profile)
        linear, forest = run_concurrently(
            train_df.sparkSession,
            lambda: fit_linear(train_df, predictor_cols, profile.outcome),
            lambda: fit_forest(
                train_df, split.n_train, predictor_cols, profile.outcome, settings
            ),
        )
        return cls(linear, forest)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``linear_stars`` and ``forest_stars`` prediction columns."""
        return predict(
            self.forest, predict(self.linear, df, "linear_stars"), "forest_stars"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save both models to a new directory."""
        if isinstance(self.forest, Forest):
            files.write_text_file(
                spark, files.join(model_dir, "forest.json"), self.forest.to_json()
            )
        elif self.forest:
            self.forest.save(files.join(model_dir, "forest"))
        linear_params = asdict(self.linear) if self.linear else None
        files.write_text_file(
            spark, files.join(model_dir, "linear.json"), json.dumps(linear_params)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RatingModels:
        """Load the models written by :meth:`save`. The legacy format stores the forest as an MLlib pipeline."""
        linear_params = json.loads(
            files.read_text_file(spark, files.join(model_dir, "linear.json"))
        )
        if linear_params is None:
            return cls(None, None)
        if files.exists(spark, path := files.join(model_dir, "forest.json")):
            return cls(
                LinearModel(**linear_params),
                Forest.from_json(files.read_text_file(spark, path)),
            )
        return cls(
            LinearModel(**linear_params),
            PipelineModel.load(files.join(model_dir, "forest")),
        )
