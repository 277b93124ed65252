"""Match unlabelled texts to labelled texts with a set similarity join.

Similar sets must share one of their rarest trigrams (the prefix filter of Chaudhuri et al., ICDE 2006), and the
prefix length depends on both set sizes. The join key is therefore the feature, a prefix trigram and the size bands
of both sides. This keeps most frequent trigrams out of the join key without introducing false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.text import fold, trigrams
from fitgrade.operators.joins import lookup_join
from fitgrade.sizing import get_shuffle_partitions
from fitgrade.sources.scratch import materialize
from fitgrade.sources.tables import PAIR_KEY

# Floating-point tolerance so that the filters do not drop matches at the threshold.
_EPSILON = 1e-9

# Set sizes within a band differ by less than this factor.
_BAND_RATIO = 1.2

_SIGNATURE_COLUMNS = ["feature", "gram", "band", "known_band"]


def find_similar_labels(
    pairs: DataFrame, labels: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """For each pair, return all labels of the same feature with a text similarity of at least ``threshold``.

    Similarity is the Jaccard index of the normalized texts' trigram sets. The search is exact and runs on
    distinct normalized texts, so variants that differ only in case or padding are compared once.
    """
    query_pairs = materialize(_add_text_id(pairs.select(PAIR_KEY)), "wanted")
    known_labels = _add_text_id(labels.select(*PAIR_KEY, "level"))
    query_sets = _build_trigram_sets(query_pairs)
    known_sets = _build_trigram_sets(known_labels)
    candidates = _generate_candidates(query_sets, known_sets, threshold).distinct()

    n_shared = F.array_size(F.array_intersect("grams", "known_grams"))
    similarities = (
        lookup_join(
            candidates,
            known_sets.selectExpr("id AS known_id", "grams AS known_grams"),
            ["known_id"],
            "inner",
        )
        .join(query_sets, "id")
        .withColumn("n_shared", n_shared)
        .selectExpr(
            "id",
            "known_id",
            "n_shared / (size(grams) + size(known_grams) - n_shared) AS similarity",
        )
    )
    matches = query_pairs.join(
        similarities.filter(F.col("similarity") >= threshold), "id"
    )
    cached_labels = known_labels.selectExpr(
        "id AS known_id", "raw_value AS cached_value", "level AS cached_level"
    )
    labelled_matches = lookup_join(matches, cached_labels, ["known_id"], "inner")
    return labelled_matches.select(
        *PAIR_KEY, "cached_value", "cached_level", "similarity"
    )


def count_candidates(
    pairs: DataFrame, labels: DataFrame, threshold: float = 0.6
) -> int:
    """Count the candidate join rows of :func:`find_similar_labels` to estimate its cost before running it."""
    return _generate_candidates(
        _build_trigram_sets(_add_text_id(pairs)),
        _build_trigram_sets(_add_text_id(labels)),
        threshold,
    ).count()


def _add_text_id(pairs: DataFrame) -> DataFrame:
    """Add the normalized ``text`` and an ``id`` hash of feature and text, used as a compact shuffle key."""
    normalized = pairs.withColumn("text", fold(F.col("raw_value")))
    return normalized.withColumn(
        "id", F.unhex(F.md5(F.to_json(F.array("feature", "text"))))
    )


def _build_trigram_sets(pairs: DataFrame) -> DataFrame:
    distinct_texts = pairs.select("id", "feature", "text").distinct()
    # Partition by id so that each set can be exploded and regrouped without another shuffle.
    partitioned_texts = distinct_texts.repartition(
        get_shuffle_partitions(pairs.sparkSession), "id"
    )
    return partitioned_texts.select(
        "id", "feature", trigrams(F.col("text")).alias("grams")
    )


def _generate_candidates(
    query_sets: DataFrame, known_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate (``id``, ``known_id``) pairs, with one row per shared signature."""
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    frequencies = (
        known_sets.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    )
    frequencies = materialize(frequencies, "frequencies")
    index = _build_prefix_signatures(known_sets, frequencies, threshold)
    index = index.toDF(
        "feature",
        "gram",
        "known_band",
        "band",
        "known_id",
        "known_size",
        "known_n_left",
    )
    index = materialize(index, "signatures")
    joined = lookup_join(
        _build_prefix_signatures(query_sets, frequencies, threshold),
        index,
        _SIGNATURE_COLUMNS,
        "inner",
    )
    can_reach_min_overlap = F.least("n_left", "known_n_left") >= _min_overlap(
        F.col("size"), F.col("known_size"), threshold
    )
    return joined.filter(can_reach_min_overlap).select("id", "known_id")


def _min_overlap(size: Column, other_size: Column, threshold: float) -> Column:
    return (size + other_size) * (threshold / (1 + threshold)) - _EPSILON


def _size_band(size: Column) -> Column:
    return F.floor(F.log(_BAND_RATIO, size)).cast("int")


def _build_prefix_signatures(
    trigram_sets: DataFrame, frequencies: DataFrame, threshold: float
) -> DataFrame:
    """Emit each set's rarest trigrams per compatible size band, while the minimum overlap is still reachable."""
    grams = lookup_join(
        trigram_sets.select("id", "feature", F.explode("grams").alias("gram")),
        frequencies,
        ["gram"],
    )
    ranked = grams.groupBy("id", "feature").agg(
        F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("ranked")
    )
    size, n_left = F.col("size"), F.col("n_left")
    min_match_size = F.ceil(size * threshold - _EPSILON)
    max_match_size = F.floor(n_left * (1 + threshold) / threshold - size + _EPSILON)
    return (
        ranked.select(
            "id",
            "feature",
            F.array_size("ranked").alias("size"),
            F.posexplode("ranked"),
        )
        .withColumn("n_left", size - F.col("pos"))
        .filter(F.col("col.count").isNotNull() & (max_match_size >= min_match_size))
        .withColumn(
            "known_band",
            F.explode(
                F.sequence(_size_band(min_match_size), _size_band(max_match_size))
            ),
        )
        .select(
            "feature",
            "col.gram",
            _size_band(size).alias("band"),
            "known_band",
            "id",
            size,
            n_left,
        )
    )
