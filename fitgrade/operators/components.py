"""Connected components by star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fitgrade.operators.joins import lookup_join
from fitgrade.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two numeric columns, in either order.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges, signature = _checkpoint_edges(directed_edges.filter("node != root"))
    while True:
        edges, new_signature = _checkpoint_edges(_small_star(_large_star(edges)))
        if new_signature == signature:
            return edges
        signature = new_signature


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the distinct edges, observing their count and checksum during the write to detect convergence."""
    observation = Observation()
    observed_edges = edges.distinct().observe(
        observation, F.count("*"), F.bit_xor(F.xxhash64("node", "root"))
    )
    return materialize(observed_edges, "links"), observation.get


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(_min_neighbours(edges), "node").select(
        source_node.alias("node"), F.col("lowest").alias("root")
    )
