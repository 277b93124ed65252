"""Random forest regression, trained level by level from histograms partitioned by tree.

Duplicate rows are indistinguishable to a tree, so they are deduplicated and counted first, and each tree samples
a bootstrap weight per distinct row. This is equivalent to sampling row by row, but the work per tree scales only
with the number of distinct rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fitgrade.models import trees
from fitgrade.models.design import SEED
from fitgrade.operators.numbering import add_row_numbers
from fitgrade.sources.scratch import materialize
from fitgrade.sources.tables import create_small_dataframe

# Serialize the trees module with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(trees)

# A task processes one block and one tree at a time.
_MAX_BLOCK_ROWS = 100_000

_HISTOGRAM = (
    "tree bigint, slots array<bigint>, counts array<double>, sums array<double>"
)
_SPLIT = "node bigint, predictor bigint, bin bigint, gain double, mean double, left_mean double, right_mean double"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Attributes:
        n_trees: The number of trees.
        max_depth: The maximum number of splits between a tree's root and a leaf.
        max_bins: The maximum number of bins per predictor. The default exceeds the number of possible scores.
        seed: The random seed for bootstrap sampling.
    """

    n_trees: int = 200
    max_depth: int = 6
    max_bins: int = 512
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.max_depth < 0 or self.max_bins < 2:
            raise ValueError(
                f"A forest needs a tree, two bins and a depth of at least 0: {self}"
            )


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class Forest:
    """A fitted forest: the predictor names and the nodes of all trees, as tuples matching ``trees.NODE``."""

    predictors: list[str]
    nodes: list[tuple] = field(repr=False)

    def prediction(self) -> Column:
        """Return the mean prediction across trees, or null if any predictor is missing."""
        nodes = np.array(self.nodes, trees.NODE)

        def predict(*columns: pa.Array) -> pa.Array:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            return pa.array(
                trees.mean_prediction(nodes, values), mask=np.isnan(values).any(axis=1)
            )

        return F.arrow_udf(predict, "double")(
            *(F.col(name).cast("double") for name in self.predictors)
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances: each predictor's fraction of a tree's gain, averaged over trees with splits."""
        nodes = np.array(self.nodes, trees.NODE)
        splits = nodes[nodes["gain"] > 0]
        normalized_gains = (
            splits["gain"] / np.bincount(splits["tree"], splits["gain"])[splits["tree"]]
        )
        importances = np.bincount(
            splits["predictor"], normalized_gains, len(self.predictors)
        )
        return dict(
            zip(
                self.predictors,
                (importances / (importances.sum() or 1)).tolist(),
                strict=True,
            )
        )

    def to_json(self) -> str:
        return json.dumps({"predictors": self.predictors, "nodes": self.nodes})

    @classmethod
    def from_json(cls, text: str) -> Forest:
        payload = json.loads(text)
        return cls(payload["predictors"], list(map(tuple, payload["nodes"])))


def fit_forest(
    rows: DataFrame,
    n_rows: int,
    predictors: Sequence[str],
    outcome: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> Forest | None:
    """Fit each tree on a bootstrap sample, trying every predictor at every split. Return None for empty input.

    All values must be finite. The samples depend only on those values and the seed, so they are reproducible on any
    cluster. Only the thresholds and the selected splits are collected to the driver.
    """
    if not n_rows:
        return None
    values = F.array(*(F.col(name).cast("double") for name in (*predictors, outcome)))
    distinct_df = materialize(
        rows.groupBy(*predictors, outcome)
        .count()
        .select(values.alias("values"), "count"),
        "rows",
    )
    thresholds = _compute_split_thresholds(
        distinct_df, len(predictors), settings.max_bins
    )
    blocks_df = _blocks(distinct_df)

    nodes = [(tree, 0, math.inf, tree, 0.0, 0.0) for tree in range(settings.n_trees)]
    frontier_start = 0
    for depth in range(max(settings.max_depth, 1)):
        splits = _collect_best_splits(
            blocks_df, thresholds, nodes, frontier_start, settings
        )
        frontier_start = len(nodes)
        for node, predictor, split_bin, gain, mean, *child_means in sorted(splits):
            tree, left = nodes[node][0], len(nodes)
            if gain > 0 and depth < settings.max_depth:
                nodes[node] = (
                    tree,
                    predictor,
                    float(thresholds[predictor][split_bin]),
                    left,
                    mean,
                    gain,
                )
                nodes += [
                    (tree, 0, math.inf, child, value, 0.0)
                    for child, value in enumerate(child_means, left)
                ]
            else:
                nodes[node] = (tree, 0, math.inf, node, mean, 0.0)
        if frontier_start == len(nodes):
            break
    return Forest(list(predictors), nodes)


def _compute_split_thresholds(
    distinct_df: DataFrame, n_predictors: int, max_bins: int
) -> list[np.ndarray]:
    """Return the midpoints of each predictor's distinct values, or their quantiles if they outnumber ``max_bins``."""
    values_df = distinct_df.select(
        F.posexplode(F.slice("values", 1, n_predictors))
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("pos").orderBy("col"))
    smallest_values = (
        values_df.withColumn("rank", rank)
        .filter(F.col("rank") <= max_bins + 1)
        .collect()
    )

    def compute_thresholds(predictor_index: int) -> np.ndarray:
        sorted_values = np.sort(
            [row.col for row in smallest_values if row.pos == predictor_index]
        )
        if len(sorted_values) <= max_bins:
            midpoints = (sorted_values[:-1] + sorted_values[1:]) / 2
            # The midpoint of two adjacent floats may round up to the larger one and fail to separate them.
            return np.where(
                midpoints < sorted_values[1:], midpoints, sorted_values[:-1]
            )
        ranked = add_row_numbers(
            values_df.filter(F.col("pos") == predictor_index), ["col"], "rank"
        )
        boundary_ranks = [ranked.n_rows * i // max_bins - 1 for i in range(1, max_bins)]
        return np.sort(
            [
                row.col
                for row in ranked.rows.filter(
                    F.col("rank").isin(boundary_ranks)
                ).collect()
            ]
        )

    return [
        compute_thresholds(predictor_index) for predictor_index in range(n_predictors)
    ]


def _blocks(distinct_df: DataFrame) -> DataFrame:
    """Hash-partition the distinct rows into sorted blocks.

    Each block shuffles one histogram per node, so the block count grows slowly until blocks reach ``_MAX_BLOCK_ROWS``.
    """
    n_rows = distinct_df.count()
    n_blocks = max(
        1, math.ceil(math.sqrt(n_rows) / 16), math.ceil(n_rows / _MAX_BLOCK_ROWS)
    )
    block_id = F.pmod(F.xxhash64("values"), F.lit(n_blocks)).cast("int").alias("block")
    blocks_df = distinct_df.groupBy(block_id).agg(
        F.sort_array(F.collect_list(F.struct("values", "count"))).alias("rows")
    )
    flattened_df = blocks_df.select(
        "block", F.flatten("rows.values").alias("values"), "rows.count"
    )
    return materialize(flattened_df.repartitionById(n_blocks, "block"), "blocks")


def _collect_best_splits(
    blocks_df: DataFrame,
    thresholds: list[np.ndarray],
    current_nodes: list[tuple],
    frontier_start: int,
    settings: ForestSettings,
) -> list[Row]:
    """Collect the best split for every node from index ``frontier_start`` onwards, in one pass over the blocks."""
    nodes = np.array(current_nodes, trees.NODE)
    n_trees = settings.n_trees
    seed = settings.seed
    n_predictors = len(thresholds)
    n_bins = max(map(len, thresholds)) + 1

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, values, row_counts in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            values, row_counts = (
                values.values.to_numpy().reshape(-1, n_predictors + 1),
                row_counts.values.to_numpy(),
            )
            if not np.isfinite(values).all():
                raise ValueError("A forest learns from finite values only.")
            bins = np.column_stack(
                [
                    np.searchsorted(bin_edges, values[:, i])
                    for i, bin_edges in enumerate(thresholds)
                ]
            )
            for tree in range(n_trees):
                weights = trees.bootstrap_counts(
                    row_counts, [seed, block_id.as_py(), tree]
                )
                node_ids = trees.find_leaves(nodes, tree, values)
                if (is_active := (node_ids >= frontier_start) & (weights > 0)).any():
                    histogram = trees.build_histogram(
                        node_ids[is_active],
                        bins[is_active],
                        weights[is_active],
                        (weights * values[:, -1])[is_active],
                        n_bins,
                    )
                    list_arrays = [
                        pa.ListArray.from_arrays([0, len(array)], array)
                        for array in histogram
                    ]
                    yield pa.record_batch(
                        [np.array([tree], np.int64), *list_arrays],
                        ["tree", "slots", "counts", "sums"],
                    )

    def select_splits(histograms: pa.Table) -> pa.Table:
        arrays = (
            histograms[name].combine_chunks().flatten().to_numpy()
            for name in ("slots", "counts", "sums")
        )
        return pa.table(trees.find_best_splits(*arrays, n_predictors, n_bins))

    n_partitions = min(n_trees, blocks_df.sparkSession.sparkContext.defaultParallelism)
    histograms_df = blocks_df.mapInArrow(build_histograms, _HISTOGRAM).repartition(
        n_partitions, "tree"
    )
    return histograms_df.groupBy("tree").applyInArrow(select_splits, _SPLIT).collect()


def importance_table(spark: SparkSession, forest: Forest | None) -> DataFrame:
    """Return feature importances in descending order, or an empty DataFrame if ``forest`` is None."""
    importances = forest.importances() if forest else {}
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank)
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, importance_rank int"
    )
