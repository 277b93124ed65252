"""Column expressions for cleaning and parsing text: whitespace, case, spelling variants and embedded numbers."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\s\x1c-\x1f\x85\p{Z}]"


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: Column) -> Column:
    """Trim and lowercase text for comparisons that ignore padding and case."""
    return F.lower(strip(text))


def is_filled(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return text.isNotNull() & (F.ltrim(text, F.lit(WHITE_SPACE)) != "")


def map_lookup(key: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry)), key
    )


def normalize_code(text: Column, corrections: Mapping[str, str]) -> Column:
    """Trim and uppercase a code, correcting it if it exactly matches a known typo; return null if blank."""
    code = F.upper(strip(text))
    return F.when(is_filled(text), F.coalesce(map_lookup(code, corrections), code))


def canonical_label(text: Column, spellings: Mapping[str, str]) -> Column:
    """Map a label to its canonical spelling, ignoring case. Unknown labels are trimmed and blanks become null."""
    return F.when(
        is_filled(text), F.coalesce(map_lookup(fold(text), spellings), strip(text))
    )


@cache
def decimal_digits() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def first_integer(text: Column) -> Column:
    """Parse the first digit sequence as an integer ("8 or 7" gives 8); return null on no match or overflow."""
    normalized = F.translate(text.cast("string"), *decimal_digits())
    return F.regexp_substr(normalized, F.lit("[0-9]+")).try_cast("bigint")


def trigrams(text: Column) -> Column:
    """Extract the distinct code point trigrams in a single pass over the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def fingerprint(columns: Iterable[str]) -> Column:
    """Compute a SHA-256 row hash that ignores column order and treats missing and null columns alike."""
    return F.unhex(F.sha2(F.to_json(F.struct(*map(quoted, sorted(columns)))), 256))
