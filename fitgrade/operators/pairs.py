"""Count distinct equipment texts, find those that need a label, and sample pairs for label validation.

A pair is a feature and an exact text value. Rows are partially aggregated per pair before any shuffle, so
even a value that makes up a third of the table does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitgrade.functions.rules import rule_token
from fitgrade.functions.stats import sum_or_zero
from fitgrade.functions.text import is_filled
from fitgrade.operators.levels import filter_by_features, with_rule_level
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sizing import fits_broadcast
from fitgrade.sources.tables import PAIR_KEY

# Name of the grand total row.
OVERALL = "ALL"


def pair_counts(
    equipment: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Count rows (``n_rows``) per distinct pair, optionally restricted to the given features."""
    df = equipment if features is None else filter_by_features(equipment, features)
    return df.groupBy(PAIR_KEY).agg(F.count("*").alias("n_rows"))


def filter_residual_pairs(pairs: DataFrame, profile: Profile = VEHICLES) -> DataFrame:
    """Return the non-blank pairs that match no rule."""
    is_residual = F.col("rule_level").isNull() & is_filled(F.col("raw_value"))
    return with_rule_level(pairs, profile).filter(is_residual).drop("rule_level")


def filter_rule_covered_pairs(
    pairs: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Return the pairs that match a rule, with their ``rule_level``."""
    return with_rule_level(pairs, profile).filter(F.col("rule_level").isNotNull())


def filter_uncached_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the pairs with no cached label. Feature and text must match exactly, including case and whitespace."""
    if not fits_broadcast(labels) and fits_broadcast(pairs):
        # An anti join cannot broadcast its left side, so filter the large label cache first to avoid shuffling it.
        labels = labels.join(pairs.select(PAIR_KEY), PAIR_KEY, "left_semi")
    return pairs.join(labels, PAIR_KEY, "left_anti")


def pending(
    equipment: DataFrame, labels: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Return the core pairs that still need classification, with their row counts."""
    return filter_uncached_pairs(
        filter_residual_pairs(pair_counts(equipment, profile.core_features), profile),
        labels,
    )


def pair_shares(equipment: DataFrame) -> DataFrame:
    """Return each pair's row count (``n``) and its ``share`` of the feature's rows.

    Totals are joined because a window would put all pairs of a feature in a single partition.
    """
    counts = pair_counts(equipment).withColumnRenamed("n_rows", "n")
    totals = counts.groupBy("feature").agg(F.sum("n").alias("n_feature"))
    return counts.join(totals, "feature").select(
        *PAIR_KEY, "n", (F.col("n") / F.col("n_feature")).alias("share")
    )


def count_distinct_texts(equipment: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the exact distinct text count for each given feature, in descending order."""
    return (
        filter_by_features(equipment, features)
        .groupBy("feature")
        .agg(F.countDistinct("raw_value").alias("n_distinct_values"))
        .orderBy(F.desc("n_distinct_values"), "feature")
    )


def estimate_distinct_texts(equipment: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return exact row counts and approximate distinct pair counts, per feature and overall.

    Only HyperLogLog sketches are shuffled, never texts. The default sketch size gives a standard error below 1%.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("raw_value"), sketch_bits)
    feature_counts = equipment.groupBy("feature").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(sketch).alias("approx_pairs"),
    )
    totals = [
        sum_or_zero(F.col(name)).alias(name) for name in ("n_rows", "approx_pairs")
    ]
    return feature_counts.unionByName(
        feature_counts.agg(F.lit(OVERALL).alias("feature"), *totals)
    )


def find_frequent_unmatched_tokens(
    equipment: DataFrame, min_share: float = 0.005, profile: Profile = VEHICLES
) -> DataFrame:
    """Find candidates for new rules: tokens that make up at least ``min_share`` of the core rows matching no rule.

    A frequent-items sketch finds them in one pass, without shuffling the long tail of rare texts. Its
    error is less than a quarter of ``min_share``, so no token below half that share is returned.
    """
    core_df = with_rule_level(
        filter_by_features(equipment, profile.core_features), profile
    )
    tokens = core_df.filter(F.col("rule_level").isNull()).select(
        rule_token(F.col("raw_value")).alias("token")
    )
    top_k = math.ceil(2 / min_share)
    summary_df = tokens.agg(
        F.expr(f"approx_top_k(token, {top_k}, {10 * top_k})").alias("top"),
        F.count("*").alias("n_residual_rows"),
    )
    top_tokens = summary_df.select(
        F.inline("top").alias("token", "approx_rows"), "n_residual_rows"
    )
    return top_tokens.filter(
        F.col("approx_rows") >= F.col("n_residual_rows") * (0.75 * min_share)
    )


def head_sample(
    pairs: DataFrame, sample_size: int, profile: Profile = VEHICLES
) -> DataFrame:
    """Return the first ``sample_size`` rule-covered pairs, ordered by feature and text."""
    return (
        filter_rule_covered_pairs(pairs, profile)
        .orderBy(PAIR_KEY)
        .limit(sample_size)
        .select(*PAIR_KEY, "rule_level")
    )


def stratified_sample(
    pairs: DataFrame, per_stratum: int = 5, seed: int = 42, profile: Profile = VEHICLES
) -> DataFrame:
    """Return a deterministic sample of up to ``per_stratum`` rule-covered pairs for each feature and level.

    Spark also applies the rank limit before the shuffle, so no task receives a whole stratum.
    """
    stratum_columns = ["feature", "rule_level"]
    covered_pairs = filter_rule_covered_pairs(pairs, profile)
    seeded_hash = F.md5(
        F.concat(F.lit(f"{seed}:"), "feature", F.lit("||"), "raw_value")
    )
    rank = F.row_number().over(
        Window.partitionBy(stratum_columns).orderBy(seeded_hash, "raw_value")
    )
    sampled_pairs = covered_pairs.withColumn("sample_rank", rank).filter(
        F.col("sample_rank") <= per_stratum
    )
    sizes = covered_pairs.groupBy(stratum_columns).agg(
        F.count("*").alias("stratum_pairs")
    )
    return sampled_pairs.join(sizes, stratum_columns).select(
        *PAIR_KEY, "rule_level", "sample_rank", "stratum_pairs"
    )
