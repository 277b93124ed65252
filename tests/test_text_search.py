"""Test spelling clusters, similarity search, sketches and the label model against brute-force results.

The texts and their typos are synthetic.
"""

import random
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest

from fitgrade.models.label_model import fit_label_model, predict_levels
from fitgrade.operators import pairs
from fitgrade.operators.similarity import count_candidates, find_similar_labels
from fitgrade.operators.spelling import cluster_spelling_variants
from fitgrade.operators.trends import compute_score_quantiles
from fitgrade.queries import texts
from fitgrade.sources.tables import LABEL_CACHE_TABLE, PAIR_KEY, create_small_dataframe
from tests.helpers import assert_rows_equal, collect_rows, create_table_df

PAIR_COUNTS_SCHEMA = "feature string, raw_value string, n_rows bigint"


def generate_random_texts(count, alphabet, max_length, seed):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def is_one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return max(len(left), len(right)) - prefix_len - suffix_len == 1


def test_spelling_clusters_match_brute_force(spark):
    long_text = "".join(random.Random(0).choices("klmnopq😀", k=192))
    positions = (0, 62, 63, 64, 65, 127, 128, 191, 192)
    variants = [
        long_text[:pos] + inserted + long_text[pos + n_deleted :]
        for pos in positions
        for inserted, n_deleted in (("x", 0), ("y", 1), ("", 1))
    ]
    words = sorted(
        {
            *generate_random_texts(300, "ab😀", 8, seed=1),
            long_text,
            *variants,
            "z" + long_text[1:-1] + "z",
        }
    )
    counts = {word: 1 + index % 3 for index, word in enumerate(words)}

    clusters = {word: {word} for word in words}
    for left, right in combinations([word for word in words if len(word) >= 4], 2):
        if is_one_edit_apart(left, right):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            word,
            2 * counts[word],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for word, cluster in clusters.items()
    ]
    rows = [
        row
        for word, n in counts.items()
        for row in (("abs", word, n), ("adl", f" {word.upper()}", n))
    ]
    assert_rows_equal(
        cluster_spelling_variants(
            create_small_dataframe(spark, rows, PAIR_COUNTS_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_labels_match_brute_force(spark, threshold):
    def get_trigrams(text):
        return {text[pos : pos + 3] for pos in range(len(text) - 2)}

    pending_texts = generate_random_texts(150, "a😀", 14, seed=2)
    cached_texts = generate_random_texts(150, "a😀", 14, seed=3)
    expected = []
    for left, right in product(pending_texts, cached_texts):
        similarity = len(get_trigrams(left) & get_trigrams(right)) / (
            len(get_trigrams(left) | get_trigrams(right)) or 1
        )
        if similarity >= threshold:
            expected.append(("abs", left, f"{right.upper()} ", 1, similarity))
    labels = [
        (feature, f"{text.upper()} ", 1)
        for feature, text in product(("abs", "adl"), cached_texts)
    ]
    pending = create_small_dataframe(
        spark, [("abs", text, 1) for text in pending_texts], PAIR_COUNTS_SCHEMA
    )
    assert_rows_equal(
        find_similar_labels(
            pending, create_table_df(spark, LABEL_CACHE_TABLE, *labels), threshold
        ),
        expected,
    )


def test_candidate_count_scales_linearly_with_texts_and_matches(spark):
    def create_texts_df(start, stop):
        prefix_expr = "elt(INT(id % 3) + 1, 'Std from serial D', 'Order with kit T', 'Option code X')"
        serial_expr = "lpad(STRING(pmod(xxhash64(id), 100000000)), 8, '0')"
        return spark.range(start, stop).selectExpr(
            "STRING(id % 8) AS feature", f"{prefix_expr} || {serial_expr} AS raw_value"
        )

    for n_texts in (1000, 10_000):
        pending = create_texts_df(0, n_texts)
        labels = create_texts_df(n_texts, 2 * n_texts).selectExpr("*", "1 AS level")
        assert (
            count_candidates(pending, labels)
            < n_texts + 100 * find_similar_labels(pending, labels).count()
        )


@pytest.fixture
def long_tail(spark):
    """Return 200,000 rows where three texts account for 30%, 0.5% and 0.24%, and the rest are unique."""
    text_expr = "CASE WHEN place < 3000 THEN 'A' WHEN place < 3050 THEN ' Sd (x)' WHEN place < 3074 THEN 'rare' END"
    df = spark.range(0, 200_000, 1, 4).selectExpr("id", "id % 10000 AS place")
    return df.selectExpr(
        "IF(id < 150000, 'abs', 'adl') AS feature",
        f"nvl({text_expr}, STRING(id)) AS raw_value",
    )


def test_finds_frequent_tokens_in_long_tailed_data(long_tail):
    actual = {
        row.token: row
        for row in pairs.find_frequent_unmatched_tokens(long_tail).collect()
    }
    assert {token: row.approx_rows for token, row in actual.items()} == pytest.approx(
        {"a": 60_000, "sd": 1000}, abs=500
    )
    assert actual["a"].n_residual_rows == 200_000


def test_approx_cardinality_is_within_tolerance(long_tail):
    exact_counts = dict(pairs.count_distinct_texts(long_tail, ["abs", "adl"]).collect())
    actual = pairs.estimate_distinct_texts(long_tail).collect()
    assert {row.feature: row.n_rows for row in actual} == {
        "abs": 150_000,
        "adl": 50_000,
        "ALL": 200_000,
    }
    assert {row.feature: row.approx_pairs for row in actual} == pytest.approx(
        exact_counts | {"ALL": sum(exact_counts.values())}, 0.05
    )


def test_score_quantile_rank_error_is_within_tolerance(spark):
    df = spark.range(30_000).selectExpr(
        "id AS vehicle_id",
        "IF(id < 3, 'MPV', 'PC') AS vehicle_type",
        "2012L AS model_yr",
        "sin(id) AS equipment_score",
    )
    actual = compute_score_quantiles(
        df.drop("equipment_score"), df.select("vehicle_id", "equipment_score")
    )
    for group, ids in zip(
        actual.orderBy("vehicle_type").collect(),
        (np.arange(3), np.arange(3, 30_000)),
        strict=True,
    ):
        assert group.n == len(ids)
        for quantile, estimate in zip((0.1, 0.5, 0.9), group[3:], strict=True):
            rank = 1 + np.abs(np.sort(np.sin(ids)) - estimate).argmin()
            assert abs(rank - quantile * group.n) <= group.n / 100 + 1


def test_label_model_is_accurate_on_unseen_texts(spark, small_data):
    predictions = texts.learned_value_classifier(spark, small_data).collect()
    holdout_rows = [row for row in predictions if row.pair_set == "holdout"]
    assert (
        np.mean([row.predicted_level == row.cached_level for row in holdout_rows])
        > 0.85
    )
    assert all(
        row.predicted_level in (0, 1, 2) and 1 / 3 <= row.probability <= 1
        for row in predictions
    )
    pending = collect_rows(texts.pending_pairs(spark, small_data).select(PAIR_KEY))
    assert_rows_equal(
        [row[:2] for row in predictions if row.pair_set == "pending"], pending
    )


@pytest.mark.parametrize("level", [0, 2])
def test_single_class_model_always_predicts_that_class(spark, level):
    model = fit_label_model(
        create_table_df(spark, LABEL_CACHE_TABLE, ("abs", "Fitted", level))
    )
    unseen_df = create_small_dataframe(
        spark, [("abs", "標準", 1), ("abs", "", 1)], PAIR_COUNTS_SCHEMA
    )
    assert_rows_equal(
        predict_levels(model, unseen_df).select("predicted_level", "probability"),
        [(level, 1.0)] * 2,
    )
