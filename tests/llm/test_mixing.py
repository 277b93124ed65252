"""Tests for mixing data sources according to target weights."""

from collections import Counter

import pytest

from fitgrade.llm.mixing import assign_round_robin_weights, mix_documents, plan_mix
from tests.helpers import session_settings
from tests.llm import brute_force
from tests.llm.brute_force import (
    CONFLICTING_COLUMNS,
    create_df,
    collect_sorted_rows,
    with_conflicting_columns,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
DOC_TEXTS_SCHEMA = "doc_id long, source string, text string"


def create_weights_df(spark, **weights):
    return create_df(spark, weights.items(), "source string, weight double")


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = create_df(
        spark, zip(["b", "😀", None, "B", "～", "b", ""]), "source string"
    )
    assert dict(assign_round_robin_weights(sources, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "～": 5,
        "😀": 2,
        None: 1,
    }


def test_plan_meets_source_budgets_regardless_of_partitioning(spark):
    doc_counts = {"hot": 900, "tiny": 3, "small": 95, "middling": 200, None: 150}
    rows = [
        (hash((len(source or ""), n)), source, n % 40)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    weights = {
        "hot": 1.0,
        "tiny": 5.0,
        "small": 3.0,
        "middling": 2.0,
        None: 1.5,
        "wordless": 4.0,
    }
    doc_sizes_df = create_df(spark, [*rows, (0, "wordless", 0)], DOC_SIZES_SCHEMA)
    weights_df = create_df(spark, weights.items(), "source string, weight double")
    plan = plan_mix(doc_sizes_df, weights_df).collect()

    source_sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in weights
    }
    assert len(plan) == len(rows) + 1
    for source, target in brute_force.compute_target_sizes(
        source_sizes, weights
    ).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == round(target)
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(n_epochs % 1 > 0 for n_epochs in epochs) <= 1
        )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert Counter(
            plan_mix(doc_sizes_df.coalesce(1), weights_df).collect()
        ) == Counter(plan)
    assert Counter(plan_mix(doc_sizes_df, weights_df, seed=1).collect()) != Counter(
        plan
    )


def test_plan_handles_edge_case_sizes_weights_and_ids(spark):
    rows = [(1, "a", 4), (1, "a", 4), (None, "a", 2), (2, "a", None), (3, "a", -5)]
    rows += [(4, "b", 50), (5, "c", 50), (6, "d", 9)]
    doc_sizes_df = create_df(spark, rows, DOC_SIZES_SCHEMA).selectExpr(
        "*", "'old' AS taken"
    )
    plan = plan_mix(doc_sizes_df, create_weights_df(spark, a=1.0, b=None, d=-1.0))
    assert plan.columns == [
        "doc_id",
        "source",
        "size",
        "taken",
        "source_size",
        "target",
    ]
    assert collect_sorted_rows(plan, "doc_id", "taken") == [
        (1, 12),
        (1, 12),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
        (6, 0),
        (None, 6),
    ]


def test_mix_upsamples_documents_and_truncates_last_at_word_boundary(spark):
    long_text = " x\n" * 200_000
    rows = [
        (1, "a", " one\t two\nthree "),
        (2, "b", "1 2 3 4 5"),
        (3, "a", None),
        (4, "a", " "),
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows, DOC_TEXTS_SCHEMA)
    ).selectExpr("*", "7 AS size")
    mixed_df = mix_documents(documents, create_weights_df(spark, a=1.0))
    assert mixed_df.columns == documents.columns
    assert collect_sorted_rows(mixed_df, "text") == [
        (" one\t two",),
        *[(" one\t two\nthree ",)] * 2,
    ]
    assert [mixed_df.first()[name] for name in [*CONFLICTING_COLUMNS, "size"]] == [
        *["mine"] * len(CONFLICTING_COLUMNS),
        7,
    ]

    downsampled_df = mix_documents(
        create_df(spark, [(1, "a", long_text)], DOC_TEXTS_SCHEMA),
        create_weights_df(spark, a=1.0),
        share=0.5,
    )
    assert downsampled_df.first().text == long_text[:299_999]
    assert (
        mix_documents(
            documents.limit(0), assign_round_robin_weights(documents.limit(0), (1,))
        ).collect()
        == []
    )
