"""SimHash near-duplicate detection that connects every pair within the Hamming distance threshold.

Each distinct fingerprint probes the nearby anchors of a covering code and is compared with the fingerprints whose home
bucket is that anchor. Oversized buckets are split into tiles. Each tile emits a spanning forest instead of all matching
pairs, so the edge count stays proportional to the fingerprint count regardless of cluster size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.llm.arrays import parent_indices, ranges, text_chunks
from fitgrade.llm.covering import generate_probes
from fitgrade.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    pack_columns,
    text_bytes,
    unpack_columns,
)
from fitgrade.llm.execution import save_step, use_small_batches
from fitgrade.llm.words import WordIndex
from fitgrade.operators.components import connected_components
from fitgrade.operators.joins import lookup_join

SHINGLE_SEED = 42

# At distance 3, a second code block needs 4x the probes but 1/1000 of the comparisons, which pays off from
# about this many distinct fingerprints. Both settings find the same matches.
_SECOND_BLOCK_THRESHOLD = 100_000_000

_FINGERPRINT_BATCH_SIZE = 512
_COMPARISON_BATCH_SIZE = 1 << 18


def near_duplicate_groups(documents: DataFrame, **options: int) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Options:
        shingle_words: Words per shingle, 3 by default. See :func:`fingerprint`.
        max_distance: Maximum Hamming distance at which two fingerprints are connected, 3 by default.
        code_blocks: Number of code blocks per anchor, 1 or 2. Defaults to whichever is cheaper.
        tile_size: Approximate maximum number of fingerprints on each side of a tile.

    A text that is null or has no words gets fingerprint 0 and is matched like any other. Duplicate rows each produce
    an output row. Null ids sort last, and a component with only null ids has a null ``component_id``. Other columns
    are ignored, and an empty input gives an empty result.
    """
    fingerprints, members, representatives = _cluster_documents(documents, **options)
    groups = save_step(
        lookup_join(members, representatives, ["root"]).select(
            "fingerprint", "keeper.doc_id"
        ),
        "groups",
    )
    grouped = lookup_join(
        fingerprints,
        groups.withColumnRenamed("doc_id", "component_id"),
        ["fingerprint"],
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` group, preserving all its columns."""
    *_, representatives = _cluster_documents(documents, **options)
    rows = pack_columns(documents, *key_columns()).dropDuplicates(DOC_KEY_COLUMNS)
    return unpack_columns(
        rows.join(representatives.select("keeper.*"), DOC_KEY_COLUMNS, "left_semi")
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a binary text column as a signed integer.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words, or all words of a shorter text, is then
    joined with spaces and hashed with XXH64. An output bit is set if it is set in more than half of those hashes.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(chunk, shingle_words)
                    for _, chunk in text_chunks(texts)
                ]
            )
        )

    return simhash(text)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, code_blocks: int, tile_size: int
) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
                chunk = batch["fingerprint"][
                    start : start + _FINGERPRINT_BATCH_SIZE
                ].to_numpy()
                rows, anchors, is_home = generate_probes(
                    chunk, max_distance, code_blocks
                )
                yield pa.record_batch(
                    {"anchor": anchors, "fingerprint": chunk[rows], "is_home": is_home}
                )

    def emit_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = (
                [side.values.to_numpy() for side in tile]
                for tile in zip(*batch.columns, strict=True)
            )
            nodes, roots = np.hstack(
                [find_spanning_edges(*tile, max_distance) for tile in tiles]
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    probe_schema = "anchor bigint, fingerprint bigint, is_home boolean"
    probes = fingerprints.select("fingerprint").mapInArrow(emit_probes, probe_schema)
    return _build_comparison_tiles(probes, tile_size).mapInArrow(
        emit_tile_edges, "node bigint, root bigint"
    )


def find_spanning_edges(
    build_side: np.ndarray, probe_side: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a spanning forest of the matches between the two sides as a two-row array.

    Each column pairs a non-root fingerprint with its root, the smallest fingerprint in its component.
    """
    nodes, roots = None, np.empty(0, np.int64)
    chunk_size = max(1, _COMPARISON_BATCH_SIZE // max(1, len(probe_side)))
    for start in range(0, len(build_side), chunk_size):
        chunk = build_side[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ probe_side).view(np.uint64))
        left, right = np.divmod(
            np.flatnonzero((distances <= max_distance) & (distances > 0)),
            len(probe_side),
        )
        if len(left):
            if nodes is None:
                nodes, node_indices = np.unique(
                    np.concatenate([build_side, probe_side]), return_inverse=True
                )
                roots = np.arange(len(nodes))
            roots = _union_components(
                roots, node_indices[start + left], node_indices[len(build_side) + right]
            )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return (
        np.stack([nodes[non_roots], nodes[roots[non_roots]]])
        if len(non_roots)
        else np.empty((2, 0), np.int64)
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges using union-find with path compression, keeping the smaller root, and return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = WordIndex([text.lower() for text in texts])
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    rows = parent_indices(n_shingles)
    starts = ranges(words.firsts, n_shingles)
    digests = words.digests(
        starts, starts + widths[rows], xxhash.xxh64_digest, SHINGLE_SEED
    )
    # Building a histogram for each byte of the hashes is much cheaper than summing their bits directly.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bit_counts = [
        np.bincount(rows * 256 + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in np.frombuffer(digests, np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1)
        .view(">i8")
        .ravel()
        .astype(np.int64)
    )


def _build_comparison_tiles(probes: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that pair each fingerprint in its home bucket with every probe of that bucket.

    Each tile holds two fingerprint lists: ``residents`` (the build side) and ``visitors`` (the probe side).
    """
    side_counts = {"n_rows": F.count_if("is_home"), "n_columns": F.count("*")}
    grid_sizes = probes.groupBy("anchor").agg(
        *(F.ceil(n / tile_size).alias(name) for name, n in side_counts.items())
    )
    skewed_anchors = save_step(grid_sizes.filter("n_columns > 1"), "crowded-anchors")
    probes_with_grid = (
        lookup_join(probes, skewed_anchors, ["anchor"])
        .fillna(1, list(side_counts))
        .filter("n_rows > 0")
    )
    row, column = (
        F.pmod(F.xxhash64("fingerprint", F.lit(name)), name) for name in side_counts
    )

    # Replicate build-side fingerprints across a row of the anchor's tile grid, and probe-side ones down a column.
    is_build_side = F.col("is_resident")
    replica_index = F.col("step")
    sides = F.when(F.col("is_home"), F.lit([True, False])).otherwise(F.lit([False]))
    n_replicas = F.when(is_build_side, F.col("n_columns")).otherwise(F.col("n_rows"))
    replica_indices = F.sequence(F.lit(0), n_replicas - 1)
    replicated = probes_with_grid.withColumn(
        "is_resident", F.explode(sides)
    ).withColumn("step", F.explode(replica_indices))
    tile_id = F.when(is_build_side, row * F.col("n_columns") + replica_index).otherwise(
        replica_index * F.col("n_columns") + column
    )
    tiles = replicated.groupBy("anchor", tile_id.alias("tile")).agg(
        F.collect_list(F.when(is_build_side, F.col("fingerprint"))).alias("residents"),
        F.collect_list(F.when(~is_build_side, F.col("fingerprint"))).alias("visitors"),
    )
    return tiles.filter(F.array_size("residents") > 0).select("residents", "visitors")


def _cluster_documents(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    code_blocks: int | None = None,
    tile_size: int = 16_384,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``fingerprint``, each fingerprint's component ``root``, and each root's first document."""
    if (
        shingle_words < 1
        or tile_size < 1
        or not 0 <= max_distance <= 64
        or code_blocks not in (None, 1, 2)
    ):
        raise ValueError(
            "Sizes must be at least 1, the distance 0 to 64, and the code's blocks 1 or 2."
        )
    use_small_batches(documents.sparkSession)
    fingerprints = documents.select(
        "doc_id",
        *key_columns(),
        fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
    )
    fingerprints = save_step(fingerprints, "fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("keeper")
    )
    distinct = save_step(distinct, "distinct-fingerprints")

    code_blocks = code_blocks or (
        1 if distinct.count() < _SECOND_BLOCK_THRESHOLD else 2
    )
    roots = connected_components(
        build_fingerprint_edges(distinct, max_distance, code_blocks, tile_size)
    )
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = save_step(
        members.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    return (
        fingerprints,
        members.drop("keeper"),
        members.groupBy("root").agg(F.min("keeper").alias("keeper")),
    )
