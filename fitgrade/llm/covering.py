"""Anchor points for Hamming-distance search, based on the binary Golay code.

Every 23-bit string is within 3 bits of exactly one of the 4,096 codewords. An anchor consists of one codeword for
each of a fingerprint's lowest 23-bit blocks, and the nearest anchor is its *home* anchor. If two fingerprints
differ in ``d`` bits, each is within the covering radius plus ``d`` of the other's home anchor, so they are guaranteed
to share a bucket (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances", ICDT 2014).
"""

from __future__ import annotations

import numpy as np

from fitgrade.llm.arrays import lengths_to_offsets, parent_indices, ranges

# Golay code parameters: length, dimension, covering radius and generator polynomial.
BLOCK_BITS = 23
MESSAGE_BITS = 12
COVERING_RADIUS = 3
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def golay_codewords() -> np.ndarray:
    """Return all Golay codewords: the multiples of the generator polynomial over GF(2)."""
    codewords = np.zeros(1, np.uint32)
    for shift in range(MESSAGE_BITS):
        codewords = np.concatenate(
            [codewords, codewords ^ np.uint32(_GENERATOR_POLYNOMIAL << shift)]
        )
    return codewords


def generate_probes(
    fingerprints: np.ndarray, max_distance: int, n_blocks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate anchor probes, returning each probe's fingerprint index, anchor and home-anchor flag.

    The distance beyond the covering radius, summed over all blocks, is at most ``max_distance``. Each pair needs only
    one comparison, so a deterministic, balanced rule picks the probe direction between any two anchors.
    """
    codewords = golay_codewords()
    rows = np.arange(len(fingerprints))
    anchors, excess = np.zeros_like(rows), np.zeros_like(rows)
    for block in range(n_blocks):
        bits = (fingerprints >> block * BLOCK_BITS & (1 << BLOCK_BITS) - 1).astype(
            np.uint32
        )
        distances = np.bitwise_count(bits[:, None] ^ codewords).ravel()
        matches = np.flatnonzero(distances <= COVERING_RADIUS + max_distance)
        n_matches = np.bincount(matches >> MESSAGE_BITS, minlength=len(bits))
        parents, matches = (
            parent_indices(n_matches[rows]),
            matches[ranges(lengths_to_offsets(n_matches)[rows], n_matches[rows])],
        )
        excess = (
            excess[parents]
            + np.maximum(distances[matches], COVERING_RADIUS)
            - COVERING_RADIUS
        )
        anchors = anchors[parents] << MESSAGE_BITS | matches % len(codewords)
        rows, anchors, excess = (
            values[excess <= max_distance]
            for values in (rows[parents], anchors, excess)
        )
    home_anchors = anchors[excess == 0][rows]
    should_probe = (excess == 0) | (
        (np.bitwise_count(home_anchors ^ anchors) % 2 == 1) == (home_anchors < anchors)
    )
    return rows[should_probe], anchors[should_probe], excess[should_probe] == 0
