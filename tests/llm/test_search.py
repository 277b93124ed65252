"""Test quantized and segment vector search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitgrade.llm.quantized_search import QuantizedVectors, nearest_neighbours
from fitgrade.llm.segment_search import (
    SegmentIndex,
    multiresolution_statistics,
    quantize_vector,
    top_inner_products,
)
from tests.llm.brute_force import create_df, is_finite, top_k

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 10,
    [1.0, None],
    [math.nan],
    [math.inf, 1.0],
    [-0.5],
    [2.0**-140] * 10,
    [4096.0] * 13,
]


def make_vectors_with_ties_and_edge_cases():
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(size=(400, 10)) * rng.lognormal(size=(400, 1)))
        .astype(np.float32)
        .tolist()
    )
    return [
        (3 * i - 50, vector)
        for i, vector in enumerate([*EDGE_CASE_VECTORS, *vectors, *[vectors[0]] * 200])
    ]


def quantize_embeddings(vectors_df):
    return vectors_df.withColumn("embedding", quantize_vector(F.col("embedding"), 64))


@pytest.mark.parametrize("block_values", [700, 10**6])
def test_nearest_neighbours_are_exact(spark, block_values):
    rows = make_vectors_with_ties_and_edge_cases()
    queries_df, candidates_df = (
        create_df(spark, subset, VECTORS_SCHEMA) for subset in (rows[:70], rows)
    )
    result_df = nearest_neighbours(
        queries_df, candidates_df, 7, block_values=block_values
    )
    valid_rows = [row for row in rows if is_finite(row[1]) and any(row[1])]
    assert sorted(result_df.collect()) == top_k(
        [row for row in valid_rows if row[0] < rows[70][0]], valid_rows, 7
    )


@pytest.mark.parametrize("block_values", [700, 10**6])
def test_top_inner_products_are_exact(spark, block_values):
    rows = make_vectors_with_ties_and_edge_cases()
    queries_df, candidates_df = (
        quantize_embeddings(create_df(spark, subset, VECTORS_SCHEMA))
        for subset in (rows[:70], rows)
    )
    result_df = top_inner_products(
        queries_df, candidates_df, 7, block_values=block_values
    )
    valid_rows = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if is_finite(vector)
    ]
    assert sorted(result_df.collect()) == top_k(
        [row for row in valid_rows if row[0] < rows[70][0]], valid_rows, 7
    )


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [(1, [2**31 + 1, 1]), (2, [2**31 + 1, 2]), (3, [2**31 + 1, 3])]
    vectors_df = create_df(
        spark, [*rows, (4, [2**40])], "vec_id long, embedding array<long>"
    )
    assert sorted(top_inner_products(vectors_df, vectors_df).collect()) == top_k(
        rows, rows, 20
    )


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_search_handles_duplicate_ids_null_ids_and_small_inputs(spark, search):
    rows = [(1, [2]), (1, [2]), (2, [5]), (2, [3]), (None, [9])]
    vectors_df = create_df(spark, rows, "vec_id int, embedding array<int>").selectExpr(
        "*", "0 AS tile_row", "0 AS score"
    )
    assert sorted(search(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]
    empty_df = vectors_df.limit(0)
    single_id_df = vectors_df.filter("vec_id = 1")
    for queries_df, candidates_df in (
        (vectors_df, empty_df),
        (empty_df, vectors_df),
        (single_id_df, single_id_df),
    ):
        assert search(queries_df, candidates_df).collect() == []


def test_quantized_bounds_hold_and_prune_most_pairs():
    queries, candidates = np.split(
        np.random.default_rng(1).normal(size=(3000, 64)), [50]
    )
    lower, upper = QuantizedVectors(candidates).bounds(QuantizedVectors(queries))
    assert ((lower <= queries @ candidates.T) & (queries @ candidates.T <= upper)).all()
    assert len(QuantizedVectors(candidates).search(queries, 20)[0]) < 2 * 20 * len(
        queries
    )


def test_segment_bounds_tighten_and_prune_smooth_vectors():
    walks = np.random.default_rng(2).integers(-9, 10, size=(3000, 61)).cumsum(axis=1)
    queries = walks[:30]
    products = walks[:30] @ walks.T
    bounds = [
        query_stats @ candidate_stats.T
        for query_stats, candidate_stats in zip(
            multiresolution_statistics(queries),
            multiresolution_statistics(walks),
            strict=True,
        )
    ]
    assert (np.diff([*bounds, products], axis=0) < 1e-6).all()
    thresholds = np.sort(products, axis=1)[:, -20]
    assert (
        SegmentIndex(walks)
        .survivors(multiresolution_statistics(queries), slice(None), thresholds)
        .mean()
        < 0.02
    )
    rows, columns, _ = SegmentIndex(walks).search(queries, 20)
    assert (
        sorted(np.column_stack([rows, columns]).tolist())
        == np.argwhere(products >= thresholds[:, None]).tolist()
    )


def test_segment_bounds_prune_most_pairs_of_noisy_vectors():
    noise = np.random.default_rng(3).integers(-20, 21, size=(5000, 64))
    thresholds = np.sort(noise[:30] @ noise.T, axis=1)[:, -20]
    assert (
        SegmentIndex(noise)
        .survivors(multiresolution_statistics(noise[:30]), slice(None), thresholds)
        .mean()
        < 0.05
    )
