"""Aggregate rating and equipment trends by model year and compare makes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.cohorts import in_main_segment, is_rated, year_bin
from fitgrade.functions.stats import level_counts
from fitgrade.profiles import VEHICLES, Profile


def _aggregate_mean_rating(
    vehicles: DataFrame, group_cols: list[str], profile: Profile
) -> DataFrame:
    mean_rating = F.avg(profile.outcome).alias(f"avg_{profile.outcome}")
    return (
        vehicles.filter(is_rated(profile))
        .groupBy(group_cols)
        .agg(mean_rating, F.count("*").alias("n"))
    )


def aggregate_rating_by_year(
    vehicles: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute the mean rating and number of rated vehicles per model year, across all segments."""
    return _aggregate_mean_rating(vehicles, [profile.year], profile)


def aggregate_rating_by_year_and_segment(
    vehicles: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute the mean rating and number of rated vehicles per model year and main segment."""
    return _aggregate_mean_rating(
        vehicles.filter(in_main_segment(profile)),
        [profile.year, profile.segment],
        profile,
    )


def aggregate_score_and_rating_by_year(
    comparable_vehicles: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute the mean score and rating per model year and segment, weighting all vehicles equally."""
    return comparable_vehicles.groupBy(profile.year, profile.segment).agg(
        F.count("*").alias("n"),
        F.avg("equipment_score").alias("avg_score"),
        F.avg(profile.outcome).alias("avg_stars"),
    )


def compute_feature_adoption(
    vehicles: DataFrame, levels: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute level counts and the share of resolved rows that are standard, per feature and model year."""
    level = F.col("level")
    counts = (
        levels.join(vehicles.select("vehicle_id", profile.year), "vehicle_id")
        .groupBy("feature", profile.year)
        .agg(*level_counts(level), F.count_if(level.isNull()).alias("n_unresolved"))
    )
    n_resolved = F.col("n_absent") + F.col("n_optional") + F.col("n_standard")
    return counts.withColumn("standard_share", F.try_divide("n_standard", n_resolved))


def compute_score_quantiles(
    vehicles: DataFrame,
    scores: DataFrame,
    percentiles: tuple[int, ...] = (10, 50, 90),
    profile: Profile = VEHICLES,
) -> DataFrame:
    """Compute approximate score percentiles per main segment and year bin, with a relative rank error of 0.001."""
    estimates = F.percentile_approx(
        "equipment_score", [percentile / 100 for percentile in percentiles], 1000
    )
    group_stats = (
        vehicles.filter(in_main_segment(profile) & F.col(profile.year).isNotNull())
        .join(scores, "vehicle_id")
        .groupBy(profile.segment, year_bin(profile))
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
    )
    percentile_cols = {
        f"p{percentile}": F.col("estimates")[index]
        for index, percentile in enumerate(percentiles)
    }
    return group_stats.withColumns(percentile_cols).drop("estimates")


def compare_makes_to_peers(
    comparable_vehicles: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute each make's mean score and rating, and their differences from peers of the same segment and year.

    Vehicles are pre-aggregated by model, segment and year. Peer means are derived from those partial sums
    to avoid skew from large makes or peer groups.
    """
    peer_keys = [profile.segment, profile.year]

    def mean_from_sums(partial_sum: Column) -> Column:
        return F.sum(partial_sum) / F.sum("n")

    n = F.col("n")
    score = F.col("score")
    stars = F.col("stars")
    model_totals = (
        comparable_vehicles.dropna(subset=peer_keys)
        .groupBy(profile.make, profile.model, *peer_keys)
        .agg(
            F.count("*").alias("n"),
            F.sum("equipment_score").alias("score"),
            F.sum(profile.outcome).alias("stars"),
        )
    )
    peer_means = model_totals.groupBy(peer_keys).agg(
        mean_from_sums(score).alias("peer_score"),
        mean_from_sums(stars).alias("peer_stars"),
    )
    return (
        model_totals.join(peer_means, peer_keys)
        .groupBy(profile.make)
        .agg(
            F.sum(n).alias("n"),
            F.countDistinct(profile.model).alias("n_models"),
            mean_from_sums(score).alias("avg_score"),
            mean_from_sums(stars).alias("avg_stars"),
            mean_from_sums(score - n * F.col("peer_score")).alias("score_vs_peers"),
            mean_from_sums(stars - n * F.col("peer_stars")).alias("stars_vs_peers"),
        )
    )
