"""Bootstrap confidence intervals for the correlation in each era."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.cohorts import year_bin
from fitgrade.functions.stats import correlation_from_sums, varies
from fitgrade.models.design import SEED
from fitgrade.profiles import VEHICLES, Profile


def correlation_intervals(
    rated_df: DataFrame,
    n_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = SEED,
    profile: Profile = VEHICLES,
) -> DataFrame:
    """Compute the correlation of ``score_full`` and rating per era, with a Poisson bootstrap percentile interval.

    Each vehicle has a Poisson(1) weight in a resample, so ``k`` vehicles with the same score and rating have
    a combined Poisson(``k``) weight. Vehicles are therefore pre-aggregated by score and rating. Both have low
    cardinality, which makes the cost of resampling independent of the number of vehicles.
    """
    x = F.col("x")
    y = F.col("y")
    weight = F.col("weight")
    points_df = (
        rated_df.select(year_bin(profile), "score_full", profile.outcome)
        .toDF("yr_bin", "x", "y")
        .dropna()
    )
    counts_df = points_df.groupBy("yr_bin", x, y).count()
    resample_weights = _poisson_draws(
        F.col("count"), F.xxhash64(F.lit(seed), "yr_bin", x, y), n_resamples
    )
    # Sample 0 is the original data.
    weighted_df = counts_df.select(
        "*",
        F.posexplode(F.concat(F.array("count"), resample_weights)).alias(
            "sample", "weight"
        ),
    )

    def centred_cross_product(a: Column, b: Column) -> Column:
        return F.sum(weight * a * b) - F.sum(weight * a) * F.sum(weight * b) / F.sum(
            weight
        )

    r = F.when(
        varies(x) & varies(y),
        correlation_from_sums(
            centred_cross_product(x, y),
            centred_cross_product(x, x),
            centred_cross_product(y, y),
        ),
    )
    samples_df = (
        weighted_df.filter(weight > 0)
        .groupBy("yr_bin", "sample")
        .agg(F.sum(weight).alias("n"), r.alias("r"))
    )
    is_original = F.col("sample") == 0
    tail_prob = (1 - confidence_level) / 2
    ci_bounds = F.percentile(
        F.when(~is_original, F.col("r")), [tail_prob, 1 - tail_prob]
    )
    return samples_df.groupBy("yr_bin").agg(
        F.max(F.when(is_original, F.col("n"))).alias("n"),
        F.max(F.when(is_original, F.col("r"))).alias("corr_full"),
        ci_bounds[0].alias("ci_low"),
        ci_bounds[1].alias("ci_high"),
    )


def _poisson_draws(mean: Column, seed: Column, n_draws: int) -> Column:
    """Sample an array of Poisson counts per row. Per-row seeds keep task retries deterministic."""

    @F.arrow_udf("array<bigint>")
    def sample_poisson(means: pa.Array, seeds: pa.Array) -> pa.Array:
        rows = zip(means.to_numpy(), seeds.to_numpy().astype(np.uint64), strict=True)
        draws = [
            np.random.default_rng(row_seed).poisson(row_mean, n_draws)
            for row_mean, row_seed in rows
        ]
        return pa.array(draws, pa.list_(pa.int64()))

    return sample_poisson(mean, seed)
