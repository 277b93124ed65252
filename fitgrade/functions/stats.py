"""Statistical aggregates that return null, rather than NaN or an error, when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitgrade.profiles import LEVEL_NAMES


def sum_or_zero(count: Column) -> Column:
    """Sum a count column, returning 0 for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def level_counts(level: Column) -> list[Column]:
    """Count the rows at each level as ``n_absent``, ``n_optional`` and ``n_standard``."""
    return [
        F.count_if(level == value).alias(f"n_{name}")
        for value, name in LEVEL_NAMES.items()
    ]


def varies(value: Column) -> Column:
    """Return whether the group has at least two distinct non-null values.

    Variance is unreliable here: merging partial aggregates leaves it slightly above zero for constants like 0.1.
    """
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def correlation_from_sums(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute Pearson's r from centred sums of products, clamped to [-1, 1]; null if either variance is zero."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(
        (sxx > 0) & (syy > 0) & ~F.isnan(r),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)),
    )


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r over rows where both values are non-null; null if either is constant in those rows."""
    both_not_null = x.isNotNull() & y.isNotNull()
    r = correlation_from_sums(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x))
    return F.when(
        varies(F.when(both_not_null, x)) & varies(F.when(both_not_null, y)), r
    )


def slope(x: Column, y: Column) -> Column:
    """Compute the least-squares slope of ``y`` on ``x``, with an intercept; null if ``x`` is constant."""
    return F.when(
        varies(F.when(y.isNotNull(), x)),
        F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x)),
    )


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error (MAE) of the predictions."""
    return F.avg(F.abs(predicted - actual))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination (R-squared); null if the actual values have no variance."""
    error = predicted - actual
    return F.when(
        varies(actual), 1 - F.try_divide(F.avg(error * error), F.var_pop(actual))
    )
