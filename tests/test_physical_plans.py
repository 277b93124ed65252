"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from fitgrade.cli import all_queries

LAZY_QUERIES = [
    "approx_feature_cardinality",
    "approx_frequent_residual_values",
    "binned_correlation",
    "conflicting_labels",
    "label_agreement",
    "label_coverage",
    "make_scorecard",
    "model_line_upgrades",
    "pending_pairs",
    "resolve_levels",
    "rule_change_impact",
    "segment_era_fixed_effects",
    "store_integrity",
    "stratified_validation_sample",
    "value_frequency",
]


@pytest.fixture
def plan(spark, small_data, capsys):
    def explain(name, executed=True):
        df = all_queries()[name](spark, small_data)
        if executed:
            df.collect()
        df.explain("formatted")
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_query_runs_in_jvm_and_scans_each_table_once(spark, small_data, plan, name):
    executed_plan = plan(name)
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", executed_plan)
    assert executed_plan.count("Scan parquet") == len(
        all_queries()[name](spark, small_data).inputFiles()
    )


def test_small_label_cache_needs_no_shuffle_for_levels_and_one_for_scores(plan):
    assert " Exchange" not in plan("resolve_levels")
    assert plan("score_variants").count(" Exchange") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    initial_plan = plan("binned_correlation", executed=False)
    assert "In(feature, [abs," in initial_plan
    assert "IsNotNull(overall_stars)" in initial_plan
    assert (
        "struct<vehicle_id:bigint,model_yr:bigint,overall_stars:double>" in initial_plan
    )
    assert "struct<vehicle_id:bigint,feature:string,raw_value:string>" in initial_plan


def test_stratified_sample_applies_window_group_limit_before_shuffle(plan):
    assert plan("stratified_validation_sample").count("WindowGroupLimit") == 2
