"""Design matrix construction and train/test splitting for the rating models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.cohorts import in_main_segment, is_rated
from fitgrade.operators.numbering import add_row_numbers
from fitgrade.operators.populations import comparable_vehicles
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.scratch import materialize

SEED = 42


def indicator_names(column: str, values: Sequence[str]) -> dict[str, str]:
    """Map each value to its indicator column name, in sorted order."""
    return {value: f"{column}_{value.lower()}" for value in sorted(values)}


def one_hot(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Add a 0/1 indicator for every listed value of a column, without dropping a reference category."""
    names = indicator_names(column, values)
    return df.withColumns(
        {
            name: F.col(column).eqNullSafe(value).cast("int")
            for value, name in names.items()
        }
    )


def segment_indicators(profile: Profile = VEHICLES) -> list[str]:
    """Return the indicator column names for the main vehicle types."""
    return list(indicator_names(profile.segment, profile.segments).values())


def predictors(profile: Profile = VEHICLES) -> list[str]:
    """Return the predictor column names: year, equipment score and vehicle type indicators."""
    return [profile.year, "equipment_score", *segment_indicators(profile)]


def build_design_rows(
    vehicles_df: DataFrame, scores_df: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Select the vehicles that have a rating and all predictors, and one-hot encode their type."""
    with_year_df = comparable_vehicles(vehicles_df, scores_df, profile).filter(
        F.col(profile.year).isNotNull()
    )
    return one_hot(with_year_df, profile.segment, profile.segments)


def build_design_matrix(
    vehicles_df: DataFrame, scores_df: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Select the id, predictors and rating from :func:`build_design_rows`, without scaling or centring."""
    return build_design_rows(vehicles_df, scores_df, profile).select(
        "vehicle_id", *predictors(profile), profile.outcome
    )


def select_untested_rows(
    vehicles_df: DataFrame, scores_df: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Select the unrated vehicles eligible for prediction: scored, of a main type and from the rated era."""
    in_rated_era = F.col(profile.year) >= profile.protocol_year
    untested_df = vehicles_df.filter(
        ~is_rated(profile) & in_main_segment(profile) & in_rated_era
    )
    return one_hot(
        untested_df.join(scores_df, "vehicle_id"), profile.segment, profile.segments
    )


class TrainTestSplit(NamedTuple):
    """A design matrix with ``split_rank`` and ``split``, materialized so that every model uses the same rows."""

    rows: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")


def holdout(
    design: DataFrame, test_fraction: Fraction = Fraction(1, 5), seed: int = SEED
) -> TrainTestSplit:
    """Order the vehicles by a seeded hash of their ids and assign the first ``test_fraction`` to the test set.

    Unlike ``randomSplit``, this gives exact sizes and the same split regardless of partitioning.
    """
    sort_key = F.substring(
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("vehicle_id").cast("string"))), 1, 8
    )
    # A range sort reads its input twice, first to sample it, so materialize it to avoid recomputing upstream joins.
    ranked = add_row_numbers(
        materialize(design, "design"), [sort_key, "vehicle_id"], "split_rank"
    )
    n_test = math.ceil(ranked.n_rows * test_fraction)
    split_label = F.when(F.col("split_rank") < n_test, "test").otherwise("train")
    return TrainTestSplit(
        ranked.rows.withColumn("split", split_label), ranked.n_rows - n_test, n_test
    )
