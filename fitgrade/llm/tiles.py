"""Block matrix join used by the vector searches.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of blocks forms a tile, which one
task searches for the top ``k`` candidates per query. The per-tile results are then merged with a heap per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitgrade.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    index_within_run,
    run_start_mask,
)

# Upper bound on the average number of vector components per block.
BLOCK_VALUES = 1 << 20

# Smaller blocks are not worth the task overhead, even on an idle cluster.
_MIN_BLOCK_ROWS = 1024
_QUERY_BATCH_SIZE = 64
_LIST_BATCH_SIZE = 1024
_VALUES_PER_BATCH = 1 << 16

# An index is built from a candidate matrix and called with a query matrix and k. It returns query row indices,
# candidate row indices and exact scores, covering at least every pair that ties or beats its query's k-th best score.
SearchIndex = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm: null for a null vector or component, and non-finite for a non-finite component."""
    return F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x
    )


def paired_inner_products(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products for the given pairs. The summation order is fixed, so equal vectors tie across tiles."""
    products = np.zeros(len(rows), queries.dtype)
    batch_size = max(1, _VALUES_PER_BATCH // queries.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] += np.cumsum(
            queries[rows[batch]] * candidates[columns[batch]], axis=1
        )[:, -1]
    return products


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    build_index: Callable[[np.ndarray], SearchIndex],
    score_type: pa.DataType,
    block_values: int,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Candidates with the same id as the query are excluded.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_rows = _choose_block_count(queries, block_values, 1)
    n_columns = _choose_block_count(candidates, block_values, n_cores)
    query_df = _replicate_across_blocks(
        queries, "tile_row", n_rows, "tile_column", n_columns
    )
    candidate_df = _replicate_across_blocks(
        candidates, "tile_column", n_columns, "tile_row", n_rows
    )
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.list_(pa.int64()),
            "score": pa.list_(score_type),
        }
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _top_k_in_tile(query_block, candidate_block, k, build_index, schema), schema
        )

    def merge_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("query_id"),
        )
        for merged in batched(
            (_merge_top_k(*group, k) for group in query_groups), _LIST_BATCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(list(merged), schema)

    keys = ["tile_row", "tile_column"]
    results = (
        query_df.groupBy(keys)
        .cogroup(candidate_df.groupBy(keys))
        .applyInArrow(search_tile, from_arrow_schema(schema))
    )
    top_k = (
        results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_results, results.schema)
    )
    ranked = top_k.select("query_id", F.posexplode(F.arrays_zip("vec_id", "score")))
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _choose_block_count(vectors: DataFrame, block_values: int, n_cores: int) -> int:
    n_vectors, max_dim = vectors.select(
        F.count("*"), F.max(F.array_size("embedding"))
    ).first()
    return max(
        1,
        ceil(n_vectors * (max_dim or 1) / block_values),
        min(n_cores, n_vectors // _MIN_BLOCK_ROWS),
    )


def _replicate_across_blocks(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Deduplicate vectors by id, hash each into a block and replicate it for every block on the other join side."""
    ids = F.col("vec_id").cast("bigint").alias("vec_id")
    deduped = (
        vectors.where("vec_id IS NOT NULL")
        .groupBy(ids)
        .agg(F.min("embedding").alias("embedding"))
    )
    replicas = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    return deduped.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias(block_col),
        replicas.alias(replica_col),
    )


def _top_k_in_tile(
    query_block: pa.Table,
    candidate_block: pa.Table,
    k: int,
    build_index: Callable,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    if not query_block.num_rows or not candidate_block.num_rows:
        return
    blocks = query_block, candidate_block.sort_by("vec_id")
    query_ids, candidate_ids = (block["vec_id"].to_numpy() for block in blocks)
    queries, candidates = _to_padded_matrices(
        blocks, schema.field("score").type.value_type.to_pandas_dtype()
    )
    # Search for k + 1 neighbours, since one of them may be the query itself.
    eligible_rows = _limit_duplicate_vectors(candidates, k + 1)
    index, candidate_ids = (
        build_index(candidates[eligible_rows]),
        candidate_ids[eligible_rows],
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        ids = query_ids[start : start + _QUERY_BATCH_SIZE]
        rows, columns, scores = index(queries[start : start + _QUERY_BATCH_SIZE], k + 1)
        order = np.lexsort((columns, -scores, rows))
        order = order[ids[rows[order]] != candidate_ids[columns[order]]]
        top_k = order[index_within_run(run_start_mask(rows[order])) < k]
        offsets = lengths_to_offsets(np.bincount(rows[top_k], minlength=len(ids)))
        list_arrays = [
            to_list_array(values, offsets)
            for values in (candidate_ids[columns[top_k]], scores[top_k])
        ]
        yield pa.record_batch([ids, *list_arrays], schema=schema)


def _to_padded_matrices(
    blocks: Iterable[pa.Table], dtype: type
) -> Iterator[np.ndarray]:
    """Yield a matrix per block with one vector per row, all zero-padded to the same dimension."""
    lengths = [pc.list_value_length(block["embedding"]).to_numpy() for block in blocks]
    max_dim = max(1, *(length.max() for length in lengths))
    for block, length in zip(blocks, lengths, strict=True):
        matrix = np.zeros((len(length), max_dim), dtype)
        matrix[np.arange(max_dim) < length[:, None]] = pc.list_flatten(
            block["embedding"]
        ).to_numpy()
        yield matrix


def _limit_duplicate_vectors(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the row indices of the first ``max_copies`` occurrences of each distinct vector.

    Earlier rows win ties, so later duplicates can never appear in the search results.
    """
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    return np.sort(
        order[index_within_run(run_start_mask(group_ids[order])) < max_copies]
    )


def _merge_top_k(query_id: int, results: Iterable[dict], k: int) -> dict:
    """Merge one query's per-tile results using a heap of size ``k``."""
    entries = (
        (score, -vec_id)
        for row in results
        for vec_id, score in zip(row["vec_id"], row["score"], strict=True)
    )
    top_k = heapq.nlargest(k, entries)
    return {
        "query_id": query_id,
        "vec_id": [-vec_id for _, vec_id in top_k],
        "score": [score for score, _ in top_k],
    }
