"""Cluster spelling variants so that each cluster needs only one manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitgrade.functions.text import fold
from fitgrade.operators.components import connected_components
from fitgrade.operators.joins import lookup_join
from fitgrade.operators.numbering import add_row_numbers
from fitgrade.sizing import get_shuffle_partitions
from fitgrade.sources.scratch import materialize

# Long texts are hashed in chunks of this many code points.
_CHUNK_LENGTH = 64


def cluster_spelling_variants(pairs: DataFrame, min_length: int = 4) -> DataFrame:
    """Cluster the normalized texts of counted pairs into connected components at edit distance 1.

    Returns each text with its row count, its cluster's size and the cluster's most frequent text. Texts shorter
    than ``min_length`` remain singletons, because unrelated short codes are often only one edit apart.
    """
    text_counts = pairs.groupBy(fold(F.col("raw_value")).alias("text")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    # Assign ids by descending frequency so that a cluster's smallest id identifies its canonical text.
    texts = add_row_numbers(text_counts, [F.desc("n_rows"), "text"], "node").rows
    members = connected_components(
        build_single_edit_edges(texts.filter(F.length("text") >= min_length))
    )
    cluster_sizes = members.groupBy("root").agg((F.count("*") + 1).alias("family_size"))
    canonical_texts = texts.select(
        F.col("node").alias("root"), F.col("text").alias("family_value")
    )
    clusters = materialize(cluster_sizes.join(canonical_texts, "root"), "families")
    assignments = lookup_join(members, clusters, ["root"]).unionByName(
        clusters.withColumn("node", F.col("root"))
    )
    return texts.join(assignments, "node", "left").select(
        F.col("text").alias("folded_value"),
        "n_rows",
        F.coalesce("family_value", "text").alias("family_value"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges between the ``node`` ids of distinct texts, connecting those at edit distance 1.

    Patterns are generated by placing a wildcard at each code point and insertion position. Two texts share a
    pattern if and only if they are one edit apart, so linking each text to the pattern's smallest node id avoids
    enumerating all pairs. Group size is bounded because a pattern matches at most one text per character.

    Patterns are compared by 128-bit hashes. The text outside the wildcard's chunk is hashed once per chunk
    to avoid quadratic cost on long texts.
    """
    text, width, start, chunk, offset = map(
        F.col, ("text", "width", "start", "piece", "offset")
    )
    # A wildcard consumes zero or one code point. Adjust the chunk length so both widths give the same pattern length.
    chunk_length = _CHUNK_LENGTH - 1 + width
    chunks = (
        # Each text explodes into many patterns, so repartition even small inputs for full parallelism.
        texts.repartition(get_shuffle_partitions(texts.sparkSession), "node")
        .select("node", text, F.explode(F.array(F.lit(0), F.lit(1))).alias("width"))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.length(text) - width, F.lit(_CHUNK_LENGTH))
            ),
        )
        .select(
            "node",
            width,
            F.substr(text, start + 1, chunk_length).alias("piece"),
            F.concat(
                F.md5(F.left(text, start)),
                F.md5(F.substr(text, start + chunk_length + 1)),
            ).alias("rest"),
        )
    )
    pattern = [
        F.col("rest"),
        F.left(chunk, offset),
        F.substr(chunk, offset + width + 1),
    ]
    hashes = chunks.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length(chunk) - width))
    ).select(
        "node",
        *(F.xxhash64(F.lit(half), *pattern).alias(half) for half in ("high", "low")),
    )
    min_node = F.min("node").over(Window.partitionBy("high", "low"))
    return hashes.select("node", min_node.alias("first")).filter("node != first")
