"""Grade equipment rows as absent, optional or standard using rules, falling back to cached labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.functions.rules import rule_level, rule_token
from fitgrade.functions.text import map_lookup
from fitgrade.operators.joins import lookup_join, semi_join
from fitgrade.profiles import BY_LABEL, BY_RULE, SOURCES, UNRESOLVED, VEHICLES, Profile
from fitgrade.sizing import fits_broadcast
from fitgrade.sources.scratch import materialize
from fitgrade.sources.tables import CELL_KEY


def filter_by_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Filter to the given features by exact match. The predicate is pushed down to the Parquet scan."""
    return df.filter(F.col("feature").isin(*features))


def with_rule_level(df: DataFrame, profile: Profile = VEHICLES) -> DataFrame:
    """Add ``rule_level``, which is null where no rule matches ``raw_value``."""
    return df.withColumn(
        "rule_level", rule_level(F.col("raw_value"), profile.rule_levels)
    )


def grade_texts(equipment: DataFrame, profile: Profile = VEHICLES) -> DataFrame:
    """Return the rule token, level, confidence and row count for each distinct text."""
    value_counts = equipment.groupBy("raw_value").agg(F.count("*").alias("n_rows"))
    level = map_lookup(F.col("token"), profile.rule_levels)
    return value_counts.withColumn("token", rule_token(F.col("raw_value"))).select(
        "raw_value",
        "token",
        level.alias("level"),
        F.when(level.isNotNull(), "high").alias("confidence"),
        "n_rows",
    )


def grade_core_rows(
    df: DataFrame, labels: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Filter a DataFrame of pairs to core features and add ``level``, ``source`` and ``confidence``.

    Rules take precedence over labels, and a label must match the feature and text exactly. ``confidence``
    comes from the label, if one was used. A small label cache is broadcast to avoid a shuffle. With a large
    cache, the few rows that match no rule are split off, and only they and their labels are shuffled.
    """
    has_rule_level = F.col("rule_level").isNotNull()
    # Rows resolved by a rule get a null join key to skip the label lookup.
    core_df = with_rule_level(
        filter_by_features(df, profile.core_features), profile
    ).withColumn("unread", F.when(~has_rule_level, F.col("raw_value")))
    label_lookup = labels.selectExpr(
        "feature", "raw_value AS unread", "level AS label_level", "confidence"
    )
    join_keys = ["feature", "unread"]
    if fits_broadcast(label_lookup):
        joined_df = lookup_join(core_df, label_lookup, join_keys)
    else:
        unmatched_df = materialize(core_df.filter(~has_rule_level), "missed")
        fallback_df = lookup_join(
            unmatched_df,
            semi_join(label_lookup, unmatched_df.select(join_keys)),
            join_keys,
        )
        joined_df = fallback_df.unionByName(
            core_df.filter(has_rule_level), allowMissingColumns=True
        )
    source = (
        F.when(has_rule_level, BY_RULE)
        .when(F.col("label_level").isNotNull(), BY_LABEL)
        .otherwise(UNRESOLVED)
    )
    level = F.coalesce("rule_level", "label_level")
    return joined_df.select(
        *df.columns, level.alias("level"), source.alias("source"), "confidence"
    )


def level_columns() -> list[Column | str]:
    """Return the level table projection for graded rows. Unresolved cells keep their text for later labelling."""
    unresolved_text = F.when(F.col("source") == UNRESOLVED, F.col("raw_value"))
    return [*CELL_KEY, "level", "source", unresolved_text.alias("unresolved_text")]


def equipment_levels(
    equipment: DataFrame, labels: DataFrame, profile: Profile = VEHICLES
) -> DataFrame:
    """Build the level table: one row per core equipment cell, with its level and source."""
    return grade_core_rows(equipment, labels, profile).select(level_columns())


def count_by_source(levels: DataFrame) -> DataFrame:
    """Count level rows per source, including sources with no rows."""
    counts = levels.agg(
        *(F.count_if(F.col("source") == source).alias(source) for source in SOURCES)
    )
    return counts.unpivot([], list(SOURCES), "source", "n")
