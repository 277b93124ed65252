"""Maximum inner product search, with candidates pruned using int8 quantization.

Each vector equals its scale times its codes, plus a quantization error. By the Cauchy-Schwarz inequality, the inner
product of two quantized vectors is off by at most ``|error(q)| |c| + |dequantized(q)| |error(c)|``. Only pairs whose
upper bound reaches the query's k-th largest lower bound are rescored on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.llm.tiles import (
    BLOCK_VALUES,
    paired_inner_products,
    search_tiles,
    squared_norm,
)

_INT8_MAX = 127

# Widens every bound by this fraction of the vector norms, far more than the double-precision rounding error.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` by inner product as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id,
    ties go to the smaller id, and all candidates are returned if there are fewer than ``k``. Scores are summed in
    double precision, component by component. The bounds are conservative, so no true neighbour is missed.

    Rows with a null id are excluded, as are vectors that are null, empty or zero, contain a null, or have a
    non-finite norm. Duplicate ids resolve to the vector that sorts first. Shorter vectors are treated as
    zero-padded. If either input is empty, so is the result.
    """
    norm_squared = squared_norm(F.col("embedding"))
    is_valid = (norm_squared > 0) & (norm_squared < float("inf"))
    valid_dfs = (df.filter(is_valid) for df in (queries, candidates))
    return search_tiles(
        *valid_dfs,
        k,
        lambda block: QuantizedVectors(block).search,
        pa.float64(),
        block_values,
    )


class QuantizedVectors:
    """A matrix of non-zero vectors with their int8 codes and quantization error norms."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.scales = np.abs(vectors).max(axis=1) / _INT8_MAX
        codes = np.rint(vectors / self.scales[:, None]).astype(np.int8)
        dequantized = codes * self.scales[:, None]
        self.lengths = np.maximum(
            np.linalg.norm(vectors, axis=1), np.linalg.norm(dequantized, axis=1)
        )
        self.errors = (
            np.linalg.norm(vectors - dequantized, axis=1)
            + _ROUNDING_TOLERANCE * self.lengths
        )
        # NumPy has no fast integer matmul, so store the codes in a float type wide enough to keep every sum exact.
        self.codes = codes.astype(
            np.float32 if vectors.shape[1] * _INT8_MAX**2 < 2**24 else np.float64
        )

    def bounds(self, queries: QuantizedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each query with each vector."""
        estimates = (queries.codes @ self.codes.T) * np.outer(
            queries.scales, self.scales
        )
        margins = np.column_stack([queries.errors, queries.lengths]) @ np.stack(
            [self.lengths, self.errors]
        )
        return estimates - margins, estimates + margins

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, candidate indices and exact scores for pairs that may be in a query's top ``k``."""
        lower, upper = self.bounds(QuantizedVectors(queries))
        kth = max(0, len(self.vectors) - k)
        rows, columns = np.nonzero(
            upper >= np.partition(lower, kth, axis=1)[:, kth, None]
        )
        return (
            rows,
            columns,
            paired_inner_products(queries, self.vectors, rows, columns),
        )
