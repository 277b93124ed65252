"""Strict numeric parsing and missing-value handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept strings such as "1d", "0x1p3" and "inf", which are not numbers in the source data.
_NUMBER_PATTERNS = {
    "bigint": r"\A *+[+-]?[0-9]++ *+\z",
    "double": r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z",
}


def to_number(text: Column, data_type: str) -> Column:
    """Parse the text as a ``bigint`` or ``double``, ignoring surrounding spaces. Return null if it is invalid."""
    # Spaces, signs, decimal points and digits all sort before ":", so the comparison skips the regex for most words.
    return F.when(
        (text < ":") & text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type)
    )


def to_whole_number(text: Column) -> Column:
    """Parse the text as a ``bigint``, also accepting integers exported as floats, such as "2011.0" or "2.011E3"."""
    as_float = to_number(text, "double")
    is_safe_integer = (as_float % 1 == 0) & (F.abs(as_float) < 2**53)
    return F.coalesce(
        to_number(text, "bigint"), F.when(is_safe_integer, as_float.try_cast("bigint"))
    )


def is_known(number: Column) -> Column:
    """Return whether a number is neither null nor NaN."""
    return number.isNotNull() & ~F.isnan(number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(number), number)


def placeholder_to_null(number: Column, placeholder: float) -> Column:
    """Replace the given missing-value placeholder with null."""
    return F.when(number != placeholder, number)
