"""Test queries against their reference SQL and on empty tables."""

from importlib import import_module

import pytest

from fitgrade.cli import all_queries
from fitgrade.queries import analysis_sql, scoring_sql
from tests.helpers import (
    assert_arrow_tables_equal,
    run_queries,
    run_sql,
    session_settings,
)
from tests.odd_tables import write_empty_tables

# The query that requires a model endpoint is tested separately.
QUERIES = {
    name: query
    for name, query in all_queries().items()
    if name != "classify_with_language_model"
}

REFERENCE_SQL = {
    "stream_vehicle_scores": scoring_sql.BUILD_EQUIPMENT_SCORES,
    "stream_rating_trend": analysis_sql.TREND_BY_TYPE,
    "stream_binned_correlation": analysis_sql.BINNED_CORRELATION,
    **{
        name: sql
        for name, query in QUERIES.items()
        if (
            sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
        )
    },
}

ORDERED_QUERIES = [
    "trend_by_year",
    "trend_by_type",
    "feature_cardinality",
    "binned_correlation",
]

# These queries use a different execution plan when no table is small enough to broadcast.
LOOKUP_QUERIES = [
    "resolve_levels",
    "low_confidence_impact",
    "label_coverage",
    "variant_duplicates",
    "parse_reply_labels",
    "similar_cached_values",
    "value_spelling_families",
    "stream_vehicle_scores",
    "stream_reply_health",
]
ALTERNATE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "Asia/Kolkata",
}

# Row counts for reports that return rows even on empty input.
FIXED_ROW_COUNTS = {
    "approx_feature_cardinality": 1,
    "classify_chosen_features": 3,
    "csv_infer_types": 68,
    "label_agreement": 9,
    "label_coverage": 1,
    "model_line_year_fixed_effects": 1,
    "pooled_correlation": 1,
    "raw_column_profile": 64,
    "reload_audit_counts": 12,
    "score_gap": 1,
    "segment_era_fixed_effects": 1,
    "source_counts": 3,
    "store_integrity": 7,
    "train_rating_models": 2,
    "trend_analysis_report": 4,
}


@pytest.fixture(scope="module")
def results(spark, odd_data):
    return run_queries(spark, odd_data, REFERENCE_SQL)


@pytest.fixture(scope="module")
def results_with_other_settings(spark, odd_data):
    with session_settings(spark, ALTERNATE_SPARK_CONF):
        return run_queries(spark, odd_data, LOOKUP_QUERIES)


@pytest.fixture(scope="module")
def results_without_rows(spark, small_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(small_data, data_dir)
    return run_queries(spark, data_dir, QUERIES)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, odd_data, name):
    actual = results[name].result()
    expected = run_sql(odd_data, REFERENCE_SQL[name])
    assert actual.num_rows > 0
    assert_arrow_tables_equal(actual, expected)
    if name in ORDERED_QUERIES:
        assert actual.column(0).to_pylist() == expected.column(0).to_pylist()


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_query_result_is_independent_of_spark_conf(
    results_with_other_settings, odd_data, name
):
    assert_arrow_tables_equal(
        results_with_other_settings[name].result(),
        run_sql(odd_data, REFERENCE_SQL[name]),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results_without_rows, name):
    assert results_without_rows[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
