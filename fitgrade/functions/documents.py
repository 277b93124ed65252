"""Strict parsing of JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, wrap the text in an array followed
    by its own digest as a sentinel. The digest is parsed at index 1 only if the text is a single complete value.
    """
    digest = F.md5(text)
    json_array = F.concat(F.lit("["), text, F.lit(',{"digest":"'), digest, F.lit('"}]'))
    parsed_digest = F.get(
        F.from_json(json_array, "array<struct<digest: string>>", _STRICT_JSON_OPTIONS),
        1,
    )["digest"]
    return text.isNotNull() & text.rlike(r"\A\s*+\{") & parsed_digest.eqNullSafe(digest)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the text with a struct or map schema. Return null unless it is exactly one JSON object."""
    return F.from_json(F.when(is_json_object(text), text), schema, _STRICT_JSON_OPTIONS)


def extract_json_string(variant: Column) -> Column:
    """Return the value of a variant that holds a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))
