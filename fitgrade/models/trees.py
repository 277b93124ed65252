"""Executor-side random forest routines: tree traversal, histogram building and split selection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Root nodes are stored first. A row goes to node ``left``, or ``left + 1`` if its predictor exceeds the threshold.
# A leaf points to itself. ``gain`` is the reduction in squared error from the node's split.
NODE = np.dtype(
    [
        ("tree", "i8"),
        ("predictor", "i8"),
        ("threshold", "f8"),
        ("left", "i8"),
        ("mean", "f8"),
        ("gain", "f8"),
    ]
)

# Relative tolerance for treating floating-point values as equal.
_NOISE = 1e-9


def find_leaves(nodes: np.ndarray, tree: int, values: np.ndarray) -> np.ndarray:
    """Traverse one tree and return the leaf node id for each row of predictor values."""
    row_indices = np.arange(len(values))
    node_ids = np.full(len(values), tree)
    while not np.array_equal(left := nodes["left"][node_ids], node_ids):
        node_ids = left + (
            values[row_indices, nodes["predictor"][node_ids]]
            > nodes["threshold"][node_ids]
        )
    return node_ids


def mean_prediction(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the mean prediction across trees for each row of predictor values."""
    distinct_rows, inverse = np.unique(values, axis=0, return_inverse=True)
    n_trees = nodes["tree"].max() + 1
    return (
        sum(
            nodes["mean"][find_leaves(nodes, tree, distinct_rows)]
            for tree in range(n_trees)
        )[inverse.ravel()]
        / n_trees
    )


def bootstrap_counts(row_counts: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Sample a bootstrap count for each distinct row, retrying until the sample is non-empty.

    Each input row is drawn Poisson(1) times, so n identical rows are drawn Poisson(n) times in total.
    """
    rng = np.random.default_rng([component % 2**64 for component in seed])
    while True:
        if (counts := rng.poisson(row_counts)).any():
            return counts


def build_histogram(
    node_ids: np.ndarray,
    bins: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    width: int,
) -> list[np.ndarray]:
    """Build a sparse histogram of the rows at ``node_ids``: the non-empty slots with their counts and sums.

    A slot is a flattened (node, predictor, bin) index, with at most ``width`` bins per predictor.
    """
    n_predictors = bins.shape[1]
    min_node_id = node_ids.min()
    slots = (
        (((node_ids - min_node_id) * n_predictors)[:, None] + np.arange(n_predictors))
        * width
        + bins
    ).ravel()
    counts, sums = (
        np.bincount(slots, np.repeat(values, n_predictors)) for values in (counts, sums)
    )
    nonempty_slots = np.flatnonzero(counts > 0)
    return [
        nonempty_slots + min_node_id * n_predictors * width,
        counts[nonempty_slots],
        sums[nonempty_slots],
    ]


def find_best_splits(
    slots: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    n_predictors: int,
    width: int,
) -> dict:
    """Find each node's best split, taking the first on ties. A ``gain`` of 0 means there is no useful split."""
    slots, inverse = np.unique(slots, return_inverse=True)
    histogram_ids, bins = np.divmod(slots, width)
    nodes, predictors = np.divmod(histogram_ids, n_predictors)
    prefix_sums = np.cumsum(
        [np.bincount(inverse + 1, counts), np.bincount(inverse + 1, sums)], axis=1
    )
    start_totals, end_totals = (
        prefix_sums[:, np.searchsorted(histogram_ids, histogram_ids, side)]
        for side in ("left", "right")
    )
    (n_left, left_sum), (n_right, right_sum) = (
        prefix_sums[:, 1:] - start_totals,
        end_totals - prefix_sums[:, 1:],
    )
    left_mean = left_sum / n_left
    right_mean = right_sum / np.maximum(n_right, 1)
    gains = n_left * n_right / (n_left + n_right) * (left_mean - right_mean) ** 2
    gains[np.isclose(left_mean, right_mean, rtol=_NOISE, atol=0)] = 0

    _, node_offsets, node_inverse = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    tied_indices = np.flatnonzero(
        gains >= np.maximum.reduceat(gains, node_offsets)[node_inverse] * (1 - _NOISE)
    )
    best_indices = tied_indices[np.searchsorted(tied_indices, node_offsets)]
    candidates = {"node": nodes, "predictor": predictors, "bin": bins, "gain": gains}
    means = {
        "mean": (left_sum + right_sum) / (n_left + n_right),
        "left_mean": left_mean,
        "right_mean": right_mean,
    }
    return {name: values[best_indices] for name, values in (candidates | means).items()}
