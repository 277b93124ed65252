"""Correlations between equipment and crash ratings, overall and by era.

Equipment and ratings both improve over time, so a pooled correlation mostly measures that shared trend.
Stratifying by era controls for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitgrade.functions.cohorts import is_rated, year_bin
from fitgrade.functions.stats import correlation_from_sums, pearson, slope
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sizing import fits_broadcast, estimate_partition_count

_SCORE_VARIANTS = ("full", "rule_only")


def _correlation_aggregates(profile: Profile) -> list[Column]:
    rating = F.col(profile.outcome)
    return [
        F.count("*").alias("n"),
        pearson(F.col("score_full"), rating).alias("corr_full"),
        pearson(F.col("score_rule_only"), rating).alias("corr_rule_only"),
    ]


def _filter_non_null_year(vehicles: DataFrame, profile: Profile) -> DataFrame:
    return vehicles.filter(F.col(profile.year).isNotNull())


def overall_correlation(
    rated_vehicles: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Return a single row with the rating's correlation with the full and rule-only scores.

    ``n`` counts every vehicle, while each correlation excludes vehicles whose corresponding score is null.
    """
    return rated_vehicles.agg(*_correlation_aggregates(profile))


def correlate_by_era(
    rated_vehicles: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute the :func:`overall_correlation` metrics for each era."""
    return (
        _filter_non_null_year(rated_vehicles, profile)
        .groupBy(year_bin(profile))
        .agg(*_correlation_aggregates(profile))
    )


def era_sums(rated_vehicles: DataFrame, profile: Profile = VEHICLES) -> DataFrame:
    """Compute partial aggregates for :func:`correlate_by_era` per era and score variant, mergeable across batches."""
    x = F.col("x")
    y = F.when(F.col("x").isNotNull(), F.col(profile.outcome))
    scores = _filter_non_null_year(rated_vehicles, profile).unpivot(
        [year_bin(profile), profile.outcome],
        [f"score_{variant}" for variant in _SCORE_VARIANTS],
        "variant",
        "x",
    )
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    return scores.groupBy("yr_bin", "variant").agg(
        F.count("*").alias("n"),
        F.count(x).alias("n_scored"),
        *(F.sum(term).alias(f"sum_{name}") for name, term in terms.items()),
        *(F.min(terms[name]).alias(f"min_{name}") for name in "xy"),
        *(F.max(terms[name]).alias(f"max_{name}") for name in "xy"),
    )


def correlate_by_era_from_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`era_sums` into the :func:`correlate_by_era` result."""

    def centred_sum(a: str, b: str) -> Column:
        return F.sum(f"sum_{a}{b}") - F.try_divide(
            F.sum(f"sum_{a}") * F.sum(f"sum_{b}"), F.sum("n_scored")
        )

    has_variance = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    r = F.when(
        has_variance,
        correlation_from_sums(
            centred_sum("x", "y"), centred_sum("x", "x"), centred_sum("y", "y")
        ),
    )
    correlations = partial_sums.groupBy("yr_bin", "variant").agg(
        F.sum("n").alias("n"), r.alias("r")
    )
    corr_by_variant = {
        name: F.when(F.col("variant") == f"score_{name}", F.col("r"))
        for name in _SCORE_VARIANTS
    }
    return correlations.groupBy("yr_bin").agg(
        F.max("n").alias("n"),
        *(F.max(corr).alias(f"corr_{name}") for name, corr in corr_by_variant.items()),
    )


def correlate_by_segment_and_era(
    comparable_vehicles: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute the correlation and regression slope of rating on score for each segment and era."""
    score = F.col("equipment_score")
    rating = F.col(profile.outcome)
    return (
        _filter_non_null_year(comparable_vehicles, profile)
        .groupBy(profile.segment, year_bin(profile))
        .agg(
            F.count("*").alias("n"),
            pearson(score, rating).alias("corr_score"),
            slope(score, rating).alias("slope"),
        )
    )


def correlate_by_feature_and_era(
    vehicles: DataFrame, levels: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute the mean level and the correlation between level and rating for each feature and era."""
    level = F.col("level")
    rated_vehicles = _filter_non_null_year(vehicles.filter(is_rated(profile)), profile)
    return (
        levels.filter(level.isNotNull())
        .join(
            rated_vehicles.select("vehicle_id", year_bin(profile), profile.outcome),
            "vehicle_id",
        )
        .groupBy("feature", "yr_bin")
        .agg(
            F.count("*").alias("n"),
            F.avg(level).alias("avg_level"),
            pearson(level, F.col(profile.outcome)).alias("corr_level"),
        )
    )


def rating_deltas_by_equipment_change(
    vehicles: DataFrame, levels: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute the mean year-over-year rating change of models, by feature and direction of level change.

    Each step compares means for one make and model in consecutive years, using rated vehicles with a level for
    the feature. Vehicles are averaged first, so each window partition has one row per year regardless of vehicle
    count. There are nearly as many yearly means as cells, so each shuffle's partition count scales with input size.
    """
    model_key = [profile.make, profile.model]
    year = F.col(profile.year)
    rated_vehicles = vehicles.filter(is_rated(profile)).dropna(
        subset=[*model_key, profile.year]
    )
    rated_vehicles = rated_vehicles.select(
        "vehicle_id", *model_key, year, profile.outcome
    )
    cells = levels.filter(F.col("level").isNotNull()).select(
        "vehicle_id", "feature", "level"
    )
    n_partitions = estimate_partition_count(cells, rated_vehicles)
    if not fits_broadcast(rated_vehicles):
        cells, rated_vehicles = (
            df.repartition(n_partitions, "vehicle_id") for df in (cells, rated_vehicles)
        )
    yearly_means = (
        cells.join(rated_vehicles, "vehicle_id")
        .repartition(n_partitions, *model_key, "feature", year)
        .groupBy(*model_key, "feature", year)
        .agg(F.avg("level").alias("level"), F.avg(profile.outcome).alias("stars"))
        .repartition(n_partitions, *model_key, "feature")
    )

    def diff_from_previous(column: Column) -> Column:
        return column - F.lag(column).over(
            Window.partitionBy(*model_key, "feature").orderBy(year)
        )

    level_delta = diff_from_previous(F.col("level"))
    deltas = yearly_means.select(
        "feature",
        F.when(level_delta > 0, "raised")
        .when(level_delta < 0, "lowered")
        .otherwise("kept")
        .alias("step"),
        diff_from_previous(year).alias("years"),
        diff_from_previous(F.col("stars")).alias("stars"),
    )
    return (
        deltas.filter("years = 1")
        .groupBy("feature", "step")
        .agg(F.count("*").alias("n_steps"), F.avg("stars").alias("avg_stars_change"))
    )
