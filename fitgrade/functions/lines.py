"""Serialize a parsed CSV record as a single CSV line, which roughly halves its shuffle size.

Each column in a shuffled row has eight bytes of overhead, even if it is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fitgrade.functions.text import quoted

# Quote every field and disable trimming so that text round-trips unchanged.
_CSV_OPTIONS = {
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_csv_line(schema: StructType) -> Column:
    """Serialize the schema's columns as a CSV line.

    Two rows produce the same line if and only if they are equal in these columns. Empty strings count as null.
    """

    def normalize_field(field: StructField) -> Column:
        column = F.col(quoted(field.name))
        # Adding zero normalizes -0.0 to 0.0, so these equal values serialize identically.
        return column + 0.0 if field.dataType == DoubleType() else column

    return F.to_csv(F.struct(*map(normalize_field, schema)), _CSV_OPTIONS)


def from_csv_line(line: Column, schema: StructType) -> Column:
    """Parse a line produced by :func:`to_csv_line` back into a struct."""
    # Use positional field names because the parser treats the name ``_corrupt_record`` specially.
    positional_schema = ", ".join(
        f"_{index} {field.dataType.simpleString()}"
        for index, field in enumerate(schema)
    )
    return F.from_csv(line, positional_schema, _CSV_OPTIONS).cast(schema)
