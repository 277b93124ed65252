"""Analysis queries: trends and the relationship between equipment and crash ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgrade.models.bootstrap import correlation_intervals
from fitgrade.operators import correlation, populations, trends
from fitgrade.operators.integrity import integrity_counts
from fitgrade.operators.scores import summarize_label_impact, compute_score_variants
from fitgrade.plans.export import ExportReport, write_dashboard
from fitgrade.plans.refresh import refresh
from fitgrade.plans.report import write_report
from fitgrade.queries.inputs import (
    load_graded_equipment,
    load_vehicles_and_scores,
    create_temp_store,
)
from fitgrade.sources.csv_export import read_csv
from fitgrade.sources.tables import (
    CSV_RECORDS_TABLE,
    EQUIPMENT_TABLE,
    LABEL_CACHE_TABLE,
    LEVEL_TABLE,
    VEHICLE_TABLE,
    read_table,
)


def _load_comparable_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return populations.comparable_vehicles(*load_vehicles_and_scores(spark, data_dir))


def _run_dashboard_export(spark: SparkSession, data_dir: str) -> ExportReport:
    store = create_temp_store(
        spark, data_dir, VEHICLE_TABLE, EQUIPMENT_TABLE, LABEL_CACHE_TABLE
    )
    return write_dashboard(store, store.path("dashboard"))


def trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean crash rating per model year, ordered by year."""
    return trends.aggregate_rating_by_year(
        read_table(spark, data_dir, VEHICLE_TABLE)
    ).orderBy(F.asc_nulls_last("model_yr"))


def trend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean crash rating per model year for each main vehicle type, ordered by year."""
    trend = trends.aggregate_rating_by_year_and_segment(
        read_table(spark, data_dir, VEHICLE_TABLE)
    )
    return trend.orderBy(F.asc_nulls_last("model_yr"), "vehicle_type")


def score_trend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and mean rating per model year and type, as shown on the dashboard."""
    return trends.aggregate_score_and_rating_by_year(
        _load_comparable_vehicles(spark, data_dir)
    )


def feature_adoption_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's adoption (absent, optional or standard) by model year."""
    return trends.compute_feature_adoption(
        read_table(spark, data_dir, VEHICLE_TABLE),
        load_graded_equipment(spark, data_dir),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment score quantiles per vehicle type and era."""
    return trends.compute_score_quantiles(*load_vehicles_and_scores(spark, data_dir))


def make_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each make's equipment score and rating with vehicles of the same type and year."""
    return trends.compare_makes_to_peers(_load_comparable_vehicles(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle count, mean score and mean rating per type code, to identify types worth analysing."""
    return populations.segment_volumes(*load_vehicles_and_scores(spark, data_dir))


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles in each era that are rated, scored and included in the dashboard."""
    return populations.population_sizes(*load_vehicles_and_scores(spark, data_dir))


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles and cells with data quality issues that exclude them from an analysis or distort it."""
    return integrity_counts(
        read_table(spark, data_dir, VEHICLE_TABLE),
        read_table(spark, data_dir, EQUIPMENT_TABLE),
    )


def score_outcome_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated vehicle's rating with its full and rule-only scores."""
    variants = compute_score_variants(load_graded_equipment(spark, data_dir))
    return populations.ratings_with_scores(
        read_table(spark, data_dir, VEHICLE_TABLE), variants
    )


def score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impact of classifier labels on the scores of rated vehicles."""
    return summarize_label_impact(score_outcome_frame(spark, data_dir))


def pooled_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of both scores with the rating, pooled across all years."""
    return correlation.overall_correlation(score_outcome_frame(spark, data_dir))


def binned_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main result: the correlation of both scores with the rating within each five-year era."""
    return correlation.correlate_by_era(score_outcome_frame(spark, data_dir)).orderBy(
        "yr_bin"
    )


def bootstrap_binned_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each era's correlation with a 95% confidence interval, to distinguish real sign changes from noise."""
    return correlation_intervals(score_outcome_frame(spark, data_dir))


def segment_era_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation and slope between rating and score per vehicle type and era."""
    return correlation.correlate_by_segment_and_era(
        _load_comparable_vehicles(spark, data_dir)
    )


def feature_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's correlation with the rating within each era."""
    return correlation.correlate_by_feature_and_era(
        read_table(spark, data_dir, VEHICLE_TABLE),
        load_graded_equipment(spark, data_dir),
    )


def model_line_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rating changes between years when a model line gains a feature and years when it does not."""
    vehicles = read_table(spark, data_dir, VEHICLE_TABLE)
    return correlation.rating_deltas_by_equipment_change(
        vehicles, load_graded_equipment(spark, data_dir)
    )


def trend_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full analysis report, one row per metric value."""
    return write_report(
        create_temp_store(
            spark, data_dir, VEHICLE_TABLE, EQUIPMENT_TABLE, LABEL_CACHE_TABLE
        )
    )


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard CSV and return the exported rows."""
    return _run_dashboard_export(spark, data_dir).rows


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard CSV and read it back as a downstream consumer would."""
    export = _run_dashboard_export(spark, data_dir)
    return read_csv(spark, export.path, export.rows.schema)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV delivery with the cached labels and return the correlation by era."""
    store = create_temp_store(spark, data_dir, LABEL_CACHE_TABLE)
    refresh(store, read_table(spark, data_dir, CSV_RECORDS_TABLE), run_id="first")
    variants = compute_score_variants(store.read(LEVEL_TABLE))
    return correlation.correlate_by_era(
        populations.ratings_with_scores(store.read(VEHICLE_TABLE), variants)
    ).orderBy("yr_bin")
