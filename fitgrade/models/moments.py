"""Sufficient statistics for least squares: means and cross products.

Spark computes them in one pass. Their size depends only on the number of columns, and they are additive
across groups, so one pass covers every validation fold or year.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fitgrade.functions.text import quoted

# Relative tolerance below which a sum of squares is treated as floating-point cancellation error.
NOISE_TOLERANCE = 1e-11

# Per-group sums are solved in driver memory, so guard against grouping by a high-cardinality column such as an id.
MAX_GROUPS = 10_000


@dataclass(frozen=True)
class Moments:
    """The cross-product matrix of a leading column of ones and each column's deviation from ``origin``."""

    origin: np.ndarray
    sums: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two groups. Both must have the same origin."""
        return Moments(self.origin, self.sums + other.sums)

    @property
    def n(self) -> int:
        return int(self.sums[0, 0])

    @property
    def mean(self) -> np.ndarray:
        return self.origin + self.sums[0, 1:] / self.n

    @property
    def products(self) -> np.ndarray:
        """The cross products about the origin."""
        return self.sums[1:, 1:]

    @property
    def scatter(self) -> np.ndarray:
        """The cross products about the means."""
        return self.products - np.outer(self.sums[0, 1:], self.sums[0, 1:]) / self.n


def collect_groups(aggregated_df: DataFrame, rows_per_group: int = 1) -> list[Row]:
    """Collect a grouped aggregate to the driver. Raise ``ValueError`` if it has more than ``MAX_GROUPS`` groups."""
    rows = aggregated_df.take(MAX_GROUPS * rows_per_group + 1)
    if len(rows) > MAX_GROUPS * rows_per_group:
        raise ValueError(
            f"A model cannot have an effect for each of more than {MAX_GROUPS} years or folds."
        )
    return rows


def compute_moments_by_group(
    df: DataFrame,
    columns: Sequence[str],
    group_key: Column,
    origin: Sequence[float] | None = None,
) -> dict[int, Moments]:
    """Compute the moments of non-null columns, grouped by a low-cardinality key such as fold or year.

    The origin defaults to one of the rows, which avoids catastrophic cancellation for large values such as
    years. Each row is exploded once per column, so the number of aggregates is linear in the column count.
    """
    values = [F.col(quoted(name)).cast("double") for name in columns]
    origin = origin or df.select(values).first()
    if origin is None:
        return {}
    names = [f"_{i}" for i in range(len(columns) + 1)]
    deviations = [value - centre for value, centre in zip(values, origin, strict=True)]
    cross_products_df = (
        df.select(group_key, F.lit(1.0), *deviations)
        .toDF("group", *names)
        .select("*", F.posexplode(F.array(*names)))
        .filter("col != 0")
        .groupBy("group", "pos")
        .agg(*(F.expr(f"sum(col * {name})") for name in names))
    )
    sums = defaultdict(lambda: np.zeros((len(names), len(names))))
    for key, row_index, *matrix_row in collect_groups(cross_products_df, len(names)):
        sums[key][row_index] = matrix_row
    return {key: Moments(np.array(origin), sums[key]) for key in sorted(sums)}


def compute_moments(
    df: DataFrame, columns: Sequence[str], origin: Sequence[float] | None = None
) -> Moments | None:
    """Compute the moments of non-null columns over all rows. Return None for empty input."""
    return compute_moments_by_group(df, columns, F.lit(0), origin).get(0)
