"""Exact top-k search over integer vectors, with coarse-to-fine pruning on segment means and standard deviations.

Over a segment of ``n`` components, the squared distance between two vectors is at least ``n`` times that between their
(mean, standard deviation) pairs (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear
Embedding", CVPR 2012). These statistics preserve a vector's norm, so their inner product is an upper bound on the true
one. A pair is scored exactly only if its bound reaches the query's current k-th best score at every resolution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.llm.arrays import index_within_run, run_start_mask
from fitgrade.llm.tiles import (
    BLOCK_VALUES,
    paired_inner_products,
    search_tiles,
    squared_norm,
)

# Inner products of vectors below this squared norm fit in 64 bits.
_MAX_SQUARED_NORM = 9.2e18

# Tolerance added to every bound, relative to the vectors' norms. It far exceeds double-precision rounding error.
_ROUNDING_TOLERANCE = 1e-9

# Candidate batches start small and grow, so that few candidates are scored before a pruning threshold exists.
_FIRST_LOT, _LARGEST_LOT = 128, 2048

# Above this fraction of remaining pairs, one dense matrix product is faster than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 32


def quantize_vector(vector: Column, steps_per_unit: int) -> Column:
    """Quantize each component as ``floor(steps_per_unit * x)``, or null if null, non-finite or outside int64 range."""
    scaled = F.transform(vector, lambda x: x.cast("double") * steps_per_unit)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding`` (see :func:`quantize_vector`); other columns are ignored.
    A query never matches its own id, and ties go to the smaller id. With fewer than ``k`` candidates, all are returned.

    Rows with a null id are excluded, as are vectors that are null, contain a null, or have a norm large enough for
    scores to overflow 64 bits. Zero vectors are included. For duplicate ids, the vector that sorts first is used.
    Shorter or empty vectors are zero-padded. If either input is empty, the result is empty.
    """
    is_valid = squared_norm(F.col("embedding")) < _MAX_SQUARED_NORM
    valid_inputs = (vectors.filter(is_valid) for vectors in (queries, candidates))
    return search_tiles(
        *valid_inputs,
        k,
        lambda block: SegmentIndex(block).search,
        pa.int64(),
        block_values,
    )


def segment_statistics(vectors: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute the mean and standard deviation of the segment at each start, scaled by the square root of its size."""
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    sums_of_squares = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sums_of_squares[:, sizes > 1])])


def multiresolution_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute segment statistics for the whole vector, then for progressively shorter segments.

    The finest resolution splits three quarters of the two-component segments, which is needed to prune vectors
    that have no smooth regions.
    """
    n_dims, segment_sizes = vectors.shape[1], [2]
    while segment_sizes[-1] < n_dims:
        segment_sizes.append(4 * segment_sizes[-1])
    boundaries = [np.arange(0, n_dims, size) for size in reversed(segment_sizes)]
    return [
        segment_statistics(vectors, starts)
        for starts in (
            *boundaries,
            np.union1d(boundaries[-1], np.arange(3 * n_dims // 4)),
        )
    ]


class SegmentIndex:
    """Integer vectors and their segment statistics, sorted by descending norm since large norms tend to score highest."""

    def __init__(self, vectors: np.ndarray) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        self._order = np.argsort(-norms)
        self._longest = norms.max()
        self._vectors = vectors[self._order]
        self._statistics = multiresolution_statistics(self._vectors)

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, candidate indices and scores of pairs at or above their query's k-th best score."""
        statistics = multiresolution_statistics(queries)
        margins = _ROUNDING_TOLERANCE * np.linalg.norm(queries, axis=1) * self._longest
        thresholds = np.full(len(queries), np.iinfo(np.int64).min)
        top_k = np.empty((3, 0), np.int64)
        for batch in self._lots():
            rows, columns = np.nonzero(
                self.survivors(statistics, batch, thresholds - margins)
            )
            scores = paired_inner_products(queries, self._vectors[batch], rows, columns)
            top_k = np.hstack(
                [
                    top_k,
                    np.stack([rows, self._order[batch][columns], scores])[
                        :, scores >= thresholds[rows]
                    ],
                ]
            )
            rows, _, scores = top_k = top_k[:, np.lexsort((-top_k[2], top_k[0]))]
            is_kth = index_within_run(run_start_mask(rows)) == k - 1
            thresholds[rows[is_kth]] = scores[is_kth]
            top_k = top_k[:, scores >= thresholds[rows]]
        return top_k[0], top_k[1], top_k[2]

    def survivors(
        self, statistics: list[np.ndarray], batch: slice, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the batch's query-candidate pairs whose bound meets the threshold at every resolution."""
        mask = np.ones((len(thresholds), len(self._vectors[batch])), bool)
        for query_stats, candidate_stats in zip(
            statistics, self._statistics, strict=True
        ):
            mask &= (
                _compute_inner_products(query_stats, candidate_stats[batch], mask)
                >= thresholds[:, None]
            )
        return mask

    def _lots(self) -> Iterator[slice]:
        start, size = 0, _FIRST_LOT
        while start < len(self._vectors):
            yield slice(start, start + size)
            start = start + size
            size = min(2 * size, _LARGEST_LOT)


def _compute_inner_products(
    queries: np.ndarray, candidates: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return an inner product matrix in which at least the entries selected by ``mask`` are computed."""
    if np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size:
        return queries @ candidates.T
    rows, columns = np.nonzero(mask)
    products = np.zeros(mask.shape, queries.dtype)
    products[rows, columns] = paired_inner_products(queries, candidates, rows, columns)
    return products
