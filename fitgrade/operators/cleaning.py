"""Clean the wide rows of a delivery and split them into vehicle and equipment tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.numbers import nan_to_null, placeholder_to_null
from fitgrade.functions.text import (
    canonical_label,
    first_integer,
    is_filled,
    normalize_code,
    quoted,
)
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.csv_delivery import DeliveryError


def require_columns(columns: Iterable[str], profile: Profile = VEHICLES) -> None:
    """Raise a :class:`DeliveryError` if any column required by :func:`repair` is missing."""
    missing_columns = sorted(set(profile.repaired_columns) - set(columns))
    if missing_columns:
        raise DeliveryError(
            f"The delivery lacks the columns {', '.join(missing_columns)}."
        )


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns(
        {name: nan_to_null(F.col(quoted(name))) for name in float_columns}
    )


def deduplicate_rows(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate on all columns except ``position_col``, keeping the first row and the row count as ``n_copies``.

    Nulls compare equal and strings must match exactly. Partial aggregation collapses duplicates before the
    shuffle, so heavily duplicated rows do not cause skew.
    """
    value_columns = [quoted(name) for name in df.columns if name != position_col]
    first_position = F.min(position_col).alias(position_col)
    return (
        without_nan(df)
        .groupBy(value_columns)
        .agg(first_position, F.count("*").alias("n_copies"))
    )


def text_cleaning_expressions(
    profile: Profile = VEHICLES, text: Column | None = None
) -> dict[str, Column]:
    """Map each repaired text column to its cleaning expression, using ``text`` as the input if given."""

    def get_input_column(name: str) -> Column:
        return F.col(name) if text is None else text

    return {
        **{
            name: normalize_code(get_input_column(name), fixes)
            for name, fixes in profile.code_fixes.items()
        },
        **{
            name: canonical_label(get_input_column(name), spellings)
            for name, spellings in profile.spellings.items()
        },
        **{
            name: first_integer(get_input_column(name))
            for name in profile.counts_in_text
        },
    }


def repair(df: DataFrame, profile: Profile = VEHICLES) -> DataFrame:
    """Null out placeholders, normalize codes and spellings, and parse counts from free text. Idempotent."""
    require_columns(df.columns, profile)
    numeric_exprs = {
        name: placeholder_to_null(F.col(name), value)
        for name, value in profile.placeholders.items()
    }
    text_exprs = {
        profile.counts_in_text.get(name, name): expr
        for name, expr in text_cleaning_expressions(profile).items()
    }
    return without_nan(df).withColumns(numeric_exprs | text_exprs)


def has_placeholder(profile: Profile = VEHICLES) -> Column:
    """Return a predicate matching raw rows that contain a numeric placeholder."""
    condition = F.lit(False)
    for name, value in profile.placeholders.items():
        condition |= F.col(name) == value
    return condition


def drop_equipment_columns(df: DataFrame, profile: Profile = VEHICLES) -> DataFrame:
    """Drop the equipment columns and keep all others, including those not defined in the profile."""
    return df.drop(*profile.features)


def equipment_cells(
    df: DataFrame, key_col: str, profile: Profile = VEHICLES
) -> DataFrame:
    """Unpivot non-blank equipment cells into rows of ``key_col``, ``feature`` and untrimmed ``raw_value``.

    Equipment columns missing from the input are skipped. A vehicle's cells stay contiguous, which
    lets scoring partially aggregate them before its shuffle.
    """
    columns = set(df.columns)
    features = [name for name in profile.features if name in columns]
    casts_sql = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in features)
    cells = df.select(
        key_col, F.posexplode(F.expr(f"array({casts_sql})").cast("array<string>"))
    )
    feature = F.get(F.lit(features).cast("array<string>"), "pos")
    return (
        cells.filter(is_filled(F.col("col")))
        .select(key_col, feature, "col")
        .toDF(key_col, "feature", "raw_value")
    )


def with_cell_count(
    vehicles: DataFrame, cells: DataFrame, output_col: str = "n_equipment"
) -> DataFrame:
    """Add a column with each vehicle's row count in ``cells``, or 0 if it has none."""
    counts = cells.groupBy("vehicle_id").agg(F.count("*").alias(output_col))
    return vehicles.join(counts, "vehicle_id", "left").fillna({output_col: 0})
