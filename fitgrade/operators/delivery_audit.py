"""Profile a delivery and preview the effects of cleaning before it is loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.stats import sum_or_zero
from fitgrade.functions.text import fingerprint, fold, quoted
from fitgrade.operators.cleaning import (
    deduplicate_rows,
    repair,
    text_cleaning_expressions,
)
from fitgrade.operators.joins import lookup_join
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.scratch import materialize
from fitgrade.sources.tables import create_small_dataframe


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n``) per ``raw_value``, including null, in each of the given text columns."""
    values = F.array(*map(quoted, columns)).cast("array<string>")
    cells = df.select(F.posexplode(values).alias("place", "raw_value"))
    counts = cells.groupBy("place", "raw_value").agg(F.count("*").alias("n"))
    column_name = F.get(F.lit(list(columns)).cast("array<string>"), "place")
    return counts.select(column_name.alias("column_name"), "raw_value", "n")


def count_recodings(df: DataFrame, profile: Profile = VEHICLES) -> DataFrame:
    """Return each raw value in the repaired text columns with its cleaned value and row count.

    A frequent value that stays unchanged is a candidate for the profile's fixes.
    """
    raw_value = F.col("raw_value")
    cleaning_exprs = text_cleaning_expressions(profile, raw_value)
    clean_value = F.coalesce(
        *(
            F.when(F.col("column_name") == name, expr.cast("string"))
            for name, expr in cleaning_exprs.items()
        )
    )
    return (
        _value_counts(df, list(cleaning_exprs))
        .filter(raw_value.isNotNull())
        .select("column_name", raw_value, clean_value.alias("clean_value"), "n")
        .withColumn("changed", ~F.col("clean_value").eqNullSafe(raw_value))
    )


def find_duplicates_after_cleaning(
    df: DataFrame, position_col: str, profile: Profile = VEHICLES
) -> DataFrame:
    """Find rows that are distinct in the raw data but become duplicates after cleaning.

    Each result includes the first position and size of its duplicate group. Rows are matched by digest,
    so the wide columns are shuffled only once.
    """
    value_columns = [name for name in df.columns if name != position_col]
    cleaned_df = repair(deduplicate_rows(df, position_col), profile)
    digests = materialize(
        cleaned_df.select(position_col, fingerprint(value_columns).alias("digest")),
        "digests",
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(
            F.min(position_col).alias(f"first_{position_col}"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return lookup_join(
        digests, materialize(duplicate_groups, "groups"), ["digest"], "inner"
    ).drop("digest")


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank, non-blank and distinct counts and the most frequent value for each text column.

    Exact values are counted in a single scan, then rolled up by normalized value and by column.
    """
    columns = [name for name, data_type in df.dtypes if data_type == "string"]
    n, normalized_value = F.col("n"), F.col("folded")
    value_stats = (
        _value_counts(df, columns)
        .groupBy("column_name", fold(F.col("raw_value")).alias("folded"))
        .agg(
            F.sum(n).alias("n"),
            F.count("*").alias("n_spellings"),
            F.min(F.struct((-n).alias("rank"), "raw_value")).alias("top"),
        )
    )
    column_names_df = create_small_dataframe(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    has_value = normalized_value != ""
    most_frequent = F.min(F.when(has_value, F.col("top")))
    return (
        value_stats.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(F.when(normalized_value.isNull(), n)).alias("n_null"),
            sum_or_zero(F.when(~has_value, n)).alias("n_blank"),
            sum_or_zero(F.when(has_value, n)).alias("n_filled"),
            sum_or_zero(F.when(has_value, F.col("n_spellings"))).alias("n_distinct"),
            F.count_if(has_value).alias("n_folded"),
            most_frequent["raw_value"].alias("top_value"),
            F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_count"),
        )
    )
