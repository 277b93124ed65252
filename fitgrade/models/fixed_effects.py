"""Fixed-effects regressions of the rating on the equipment score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.cohorts import year_bin
from fitgrade.functions.stats import correlation_from_sums, sum_or_zero, varies
from fitgrade.models.moments import NOISE_TOLERANCE, collect_groups, compute_moments
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.scratch import materialize
from fitgrade.sources.tables import create_small_dataframe


def fit_segment_era_fixed_effects(
    design: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Return one row with the slope and correlation within (type, era) groups, plus the naive pooled slope.

    Centring each group and pooling the rows is equivalent to adding the groups' centred sums, so a single
    aggregation is enough.
    """
    score = F.col("equipment_score")
    rating = F.col(profile.outcome)
    group_cols = [profile.segment, "yr_bin"]
    sums_df = (
        design.select("*", year_bin(profile))
        .groupingSets([group_cols, []], *group_cols)
        .agg(
            (F.grouping_id() == 0).alias("is_group"),
            F.count("*").alias("n"),
            F.when(varies(score), F.regr_sxx(rating, score))
            .otherwise(0.0)
            .alias("sxx"),
            F.when(varies(rating), F.regr_syy(rating, score))
            .otherwise(0.0)
            .alias("syy"),
            F.regr_sxy(rating, score).alias("sxy"),
        )
    )

    def sum_over_groups(name: str) -> Column:
        return sum_or_zero(F.when(F.col("is_group"), F.col(name)))

    return sums_df.agg(
        sum_over_groups("n").alias("n"),
        F.count_if("is_group").alias("n_groups"),
        F.try_divide(sum_over_groups("sxy"), sum_over_groups("sxx")).alias(
            "within_slope"
        ),
        correlation_from_sums(
            sum_over_groups("sxy"), sum_over_groups("sxx"), sum_over_groups("syy")
        ).alias("within_corr"),
        F.max(F.when(~F.col("is_group"), F.try_divide("sxy", "sxx"))).alias(
            "pooled_slope"
        ),
    )


def within_line_and_year(design: DataFrame, profile: Profile = VEHICLES) -> DataFrame:
    """Regress the rating on the score with model line and year fixed effects, returning one summary row.

    There are too many model lines to one-hot encode, but they can be partialled out exactly (Frisch-Waugh-Lovell):
    the within-line cross products are those of all rows minus those of the line totals. Spark computes both.
    The remaining system has one unknown per year and is solved without iteration.
    """
    spark = design.sparkSession
    schema = "n bigint, n_lines bigint, n_years bigint, slope double, rmse double"
    line_key = [profile.make, profile.model]
    selected_df = design.dropna(subset=line_key).select(
        *line_key, profile.year, "equipment_score", profile.outcome
    )
    df = materialize(selected_df.toDF("make", "model", "year", "x", "y"), "lines")
    years, cross_products = _cross_products_with_years(df)
    if not years:
        return create_small_dataframe(spark, [(0, 0, 0, None, None)], schema)

    year_counts = [F.count_if(F.col("year") == year) for year in years]
    scaled_totals = [
        total / F.sqrt(F.count("*")) for total in (*year_counts, F.sum("x"), F.sum("y"))
    ]
    total_cols = [f"total_{i}" for i in range(len(scaled_totals))]
    line_totals_df = (
        df.groupBy("make", "model")
        .agg(*scaled_totals)
        .toDF("make", "model", *total_cols)
    )
    line_moments = compute_moments(
        line_totals_df, total_cols, origin=[0.0] * len(total_cols)
    )

    n = int(np.trace(cross_products[:-2, :-2]))
    (sxx, sxy), (_, syy) = _partial_out_years(
        cross_products - line_moments.products, NOISE_TOLERANCE * n
    )
    slope = float(sxy / sxx) if sxx > NOISE_TOLERANCE * cross_products[-2, -2] else None
    rmse = float(np.sqrt(max(syy - (slope or 0) * sxy, 0) / n))
    return create_small_dataframe(
        spark, [(n, line_moments.n, len(years), slope, rmse)], schema
    )


def _cross_products_with_years(df: DataFrame) -> tuple[list[int], np.ndarray]:
    """Return the distinct years and the cross-product matrix of the year indicators, ``x`` and ``y``."""
    agg_exprs = map(
        F.expr,
        ("count(*)", "sum(x)", "sum(y)", "sum(x * x)", "sum(x * y)", "sum(y * y)"),
    )
    year_rows = collect_groups(df.groupBy("year").agg(*agg_exprs))
    year_stats = np.array([row[1:] for row in year_rows], dtype=float).reshape(-1, 6)
    xx, xy, yy = year_stats[:, 3:].sum(axis=0)
    year_sums = year_stats[:, 1:3]
    cross_products = np.block(
        [
            [np.diag(year_stats[:, 0]), year_sums],
            [year_sums.T, np.array([[xx, xy], [xy, yy]])],
        ]
    )
    return [row.year for row in year_rows], cross_products


def _partial_out_years(cross_products: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the residual cross products of the last two columns after partialling out the year indicators."""
    eigenvalues, eigenvectors = np.linalg.eigh(cross_products[:-2, :-2])
    is_nonzero = eigenvalues > tolerance
    explained = (
        eigenvectors[:, is_nonzero].T
        @ cross_products[:-2, -2:]
        / np.sqrt(eigenvalues[is_nonzero])[:, None]
    )
    return cross_products[-2:, -2:] - explained.T @ explained
