"""Document keys and pass-through column helpers for the corpus operators.

A document is a row with an integer ``doc_id`` and a ``text``. These rules apply to every operator:

- Null text is treated as empty.
- Documents are ordered by id, nulls last, with ties broken by a hash of the text.
- Rows with the same id and text are duplicates of one document, and all get the same result.
- Other columns pass through unless the operator adds a column with the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-null key columns used to identify and sort documents.
DOC_KEY_COLUMNS = ["doc_key", "text_key"]

_MAX_DOC_ID = 2**63 - 1


def text_bytes(text_col: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Derive the ``DOC_KEY_COLUMNS`` from ``doc_id`` and ``text``."""
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return [doc_key.alias("doc_key"), F.xxhash64(text_bytes()).alias("text_key")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each row's key columns and its ``text`` as bytes."""
    return documents.select(*key_columns(), text_bytes().alias("text"))


def pack_columns(df: DataFrame, *working_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with working columns."""
    return df.select(F.struct("*").alias("row"), *working_columns)


def unpack_columns(packed_df: DataFrame, **new_cols: Column) -> DataFrame:
    """Unpack the struct from :func:`pack_columns` and add ``new_cols``, replacing columns with the same name."""
    original_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(
            original_cols
            | {name: column.alias(name) for name, column in new_cols.items()}
        ).values()
    )


def stash_columns(documents: DataFrame) -> DataFrame:
    """Pack the input columns so that operators cannot overwrite them, exposing only ``doc_id`` and ``text``."""
    return pack_columns(documents, F.col("doc_id"), F.col("text")).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )


def restore_columns(documents: DataFrame) -> DataFrame:
    """Restore exactly the columns passed to :func:`stash_columns`, keeping the current ``text``."""
    return unpack_columns(documents, text=F.col("text"))
