"""Data quality checks for missing and inconsistent stored data that the analyses silently ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.cohorts import in_main_segment, is_rated
from fitgrade.functions.stats import sum_or_zero
from fitgrade.profiles import VEHICLES, Profile


def integrity_counts(
    vehicles: DataFrame, equipment: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Return one row per ``finding`` with the number of affected vehicles or cells, including zero counts."""
    feature = F.col("feature")
    cell_counts = equipment.groupBy("vehicle_id").agg(
        F.count("*").alias("n_cells"),
        F.count_if(feature.isin(*profile.core_features)).alias("n_core"),
        F.count_if(~feature.isin(*profile.features)).alias("n_unknown"),
    )
    vehicle_exists = F.col("listed").isNotNull()
    has_rating = is_rated(profile)
    year = F.col(profile.year)
    findings = {
        "vehicles_without_equipment": F.count_if(F.col("n_cells").isNull()),
        "vehicles_with_only_unscored_features": F.count_if(
            vehicle_exists & (F.col("n_core") == 0)
        ),
        "vehicles_without_year": F.count_if(vehicle_exists & year.isNull()),
        "ratings_before_the_protocol": F.count_if(
            has_rating & (year < profile.protocol_year)
        ),
        "ratings_outside_the_main_types": F.count_if(
            has_rating & ~in_main_segment(profile).eqNullSafe(True)
        ),
        "cells_of_unknown_vehicles": sum_or_zero(
            F.when(~vehicle_exists, F.col("n_cells"))
        ),
        "cells_of_unknown_features": sum_or_zero(F.col("n_unknown")),
    }
    joined_df = vehicles.withColumn("listed", F.lit(True)).join(
        cell_counts, "vehicle_id", "full"
    )
    counts = joined_df.agg(*(count.alias(name) for name, count in findings.items()))
    return counts.unpivot([], list(findings), "finding", "n")
