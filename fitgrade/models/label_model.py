"""A model trained on cached labels to predict levels without calling the external classifier."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.text import fold, trigrams
from fitgrade.operators.levels import filter_by_features
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.tables import PAIR_KEY

log = logging.getLogger(__name__)


def _normalize_label_text(text: Column) -> Column:
    """Normalize the text and mask multi-digit numbers, since serial numbers and percentages only add noise."""
    return F.regexp_replace(fold(text), "[0-9]{2,}", "00").alias("wording")


def _extract_terms() -> Column:
    """Extract the words, a first-word token and character trigrams (for typo tolerance) from ``wording``."""
    words = F.split("wording", r"\s+")
    padded_text = F.concat(F.lit("^^"), "wording", F.lit("$"))
    return F.concat(
        words, F.array(F.concat(F.lit("^"), words[0])), trigrams(padded_text)
    ).alias("terms")


def fit_label_model(
    labels_df: DataFrame,
    n_buckets: int = 1 << 14,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
) -> PipelineModel | None:
    """Fit a logistic regression of the level on hashed text terms. Return None if there are no labels.

    A text has a similar meaning across features, so its labels are aggregated into one weighted row per level.
    Training stops when the improvement falls below ``tolerance``, and warns if it reaches ``max_iterations`` first.
    """
    if labels_df.isEmpty():
        return None
    train_df = (
        labels_df.groupBy(_normalize_label_text(F.col("raw_value")), "level")
        .count()
        .select("*", _extract_terms())
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_buckets, binary=True
    )
    estimator = LogisticRegression(
        labelCol="level",
        weightCol="count",
        family="multinomial",
        regParam=0.05,
        tol=tolerance,
        maxIter=max_iterations,
    )
    model = estimator.fit(hashing_tf.transform(train_df))
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "The label model has not converged after %d iterations.", max_iterations
        )
    return PipelineModel([hashing_tf, model])


def predict_levels(model: PipelineModel | None, pairs_df: DataFrame) -> DataFrame:
    """Add ``predicted_level`` and its ``probability``. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return pairs_df.limit(0).selectExpr(
            "*", "INT(NULL) AS predicted_level", "DOUBLE(NULL) AS probability"
        )
    predictions_df = model.transform(
        pairs_df.select("*", _normalize_label_text(F.col("raw_value"))).select(
            "*", _extract_terms()
        )
    )
    return predictions_df.select(
        *pairs_df.columns,
        F.col("prediction").cast("int").alias("predicted_level"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def predict_with_holdout(
    pending_df: DataFrame, labels_df: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Predict levels for the pending pairs and for a holdout set used to evaluate the model.

    Three sixteenths of the core labels are held out by a hash of their text, so a holdout text cannot leak
    into training through another feature.
    """
    core_labels_df = filter_by_features(labels_df, profile.core_features)
    is_holdout = F.md5("raw_value") < "3"
    holdout_df = core_labels_df.filter(is_holdout).selectExpr(
        *PAIR_KEY, "'holdout' AS pair_set", "level AS cached_level"
    )
    unlabelled_df = pending_df.selectExpr(*PAIR_KEY, "'pending' AS pair_set")
    pairs_df = holdout_df.unionByName(unlabelled_df, allowMissingColumns=True)
    return predict_levels(fit_label_model(core_labels_df.filter(~is_holdout)), pairs_df)
