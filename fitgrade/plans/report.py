"""Build the analysis report as a single long-format table for charting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.operators import correlation, trends
from fitgrade.operators.pairs import count_distinct_texts
from fitgrade.operators.populations import ratings_with_scores
from fitgrade.operators.scores import compute_score_variants
from fitgrade.plans.score import get_current_levels
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    ANALYSIS_REPORT_TABLE,
    EQUIPMENT_TABLE,
    VEHICLE_TABLE,
)


def write_report(store: Store, profile: Profile = VEHICLES) -> DataFrame:
    """Overwrite and return the ``analysis_report`` table: rating trends, feature cardinality and correlations.

    Each row holds one value, keyed by ``section``, ``period``, ``category`` and ``metric``. Each section uses
    its own vehicle population. No other table is modified.
    """
    vehicles = store.read(VEHICLE_TABLE)
    rated_df = ratings_with_scores(
        vehicles, compute_score_variants(get_current_levels(store, profile)), profile
    )
    cardinality = count_distinct_texts(
        store.read(EQUIPMENT_TABLE), profile.messy_features
    )
    sections = [
        _unpivot_metrics("vehicles", vehicles.agg(F.count("*").alias("n"))),
        _unpivot_metrics(
            "trend_by_year",
            trends.aggregate_rating_by_year(vehicles, profile),
            profile.year,
        ),
        _unpivot_metrics(
            "trend_by_type",
            trends.aggregate_rating_by_year_and_segment(vehicles, profile),
            profile.year,
            profile.segment,
        ),
        _unpivot_metrics("feature_cardinality", cardinality, category="feature"),
        _unpivot_metrics(
            "pooled_correlation", correlation.overall_correlation(rated_df, profile)
        ),
        _unpivot_metrics(
            "binned_correlation",
            correlation.correlate_by_era(rated_df, profile),
            "yr_bin",
        ),
    ]
    return store.replace(
        ANALYSIS_REPORT_TABLE, reduce(DataFrame.unionByName, sections)
    ).rows


def _unpivot_metrics(
    section: str, df: DataFrame, period: str | None = None, category: str | None = None
) -> DataFrame:
    """Unpivot the metric columns into one report row per input row and metric."""
    metric_cols = [name for name in df.columns if name not in (period, category)]
    structs = [
        F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
        for name in metric_cols
    ]
    return df.select(
        F.lit(section).alias("section"),
        (F.col(period) if period else F.lit(None)).cast("bigint").alias("period"),
        (F.col(category) if category else F.lit(None)).cast("string").alias("category"),
        F.inline(F.array(*structs)),
    )
