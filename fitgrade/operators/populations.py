"""Join vehicles to their scores and define the vehicle population for each analysis.

Both sides grow with the data and are unique on vehicle id, so the joins have no skew and use no broadcast hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.cohorts import in_main_segment, is_rated, protocol_era, year_bin
from fitgrade.profiles import VEHICLES, Profile


def comparable_ids(vehicles: DataFrame, profile: Profile = VEHICLES) -> DataFrame:
    """Return the ids of rated vehicles in the main segments. Only these need scores for :func:`comparable_vehicles`."""
    return vehicles.filter(is_rated(profile) & in_main_segment(profile)).select(
        "vehicle_id"
    )


def comparable_vehicles(
    vehicles: DataFrame, scores: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Return rated, scored vehicles in the main segments, with the columns of both tables."""
    return vehicles.filter(is_rated(profile) & in_main_segment(profile)).join(
        scores, "vehicle_id"
    )


def dashboard_rows(
    vehicles: DataFrame, scores: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Return the comparable vehicles as a denormalized table for a dashboard."""
    return comparable_vehicles(vehicles, scores, profile).select(
        "vehicle_id",
        *profile.dashboard_columns,
        "equipment_score",
        "n_features_scored",
        protocol_era(profile),
    )


def ratings_with_scores(
    vehicles: DataFrame, score_variants: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Return rated vehicles in any segment that list core equipment, with their full and rule-only scores."""
    rated_vehicles = vehicles.filter(is_rated(profile)).select(
        "vehicle_id", profile.year, profile.outcome
    )
    return rated_vehicles.join(score_variants, "vehicle_id")


def segment_volumes(
    vehicles: DataFrame, scores: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Compute rated vehicle counts, mean score and mean rating per delivered segment, including unexpected codes."""
    return (
        vehicles.filter(is_rated(profile))
        .join(scores, "vehicle_id", "left")
        .groupBy(profile.segment)
        .agg(
            F.count("*").alias("n"),
            F.count("equipment_score").alias("n_scored"),
            F.avg("equipment_score").alias("avg_score"),
            F.avg(profile.outcome).alias("avg_stars"),
        )
    )


def population_sizes(
    vehicles: DataFrame, scores: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Count the vehicles that are rated, scored, both, and exported to the dashboard, per protocol and era."""
    has_rating = is_rated(profile)
    has_score = F.col("equipment_score").isNotNull()
    return (
        vehicles.join(scores, "vehicle_id", "left")
        .groupBy(protocol_era(profile), year_bin(profile))
        .agg(
            F.count("*").alias("n_vehicles"),
            F.count_if(has_rating).alias("n_rated"),
            F.count_if(has_score).alias("n_scored"),
            F.count_if(has_rating & has_score).alias("n_rated_scored"),
            F.count_if(has_rating & has_score & in_main_segment(profile)).alias(
                "n_exported"
            ),
        )
    )
