"""Mix sources to target weights using only built-in Spark functions.

Each source's documents are ordered pseudo-randomly by hash and sampled in that order, over repeated epochs, until
the source's budget is met exactly. Hashes are uniform, so equal-width hash ranges partition any source evenly. A
document's offset is the running total within its range plus the totals of all preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fitgrade.llm.documents import pack_columns, unpack_columns
from fitgrade.llm.execution import save_step
from fitgrade.llm.words import truncate_to_words, word_count
from fitgrade.operators.numbering import add_row_numbers
from fitgrade.sizing import get_shuffle_partitions

# Ranges are hash-partitioned across tasks, so each task needs many ranges to avoid skew from one large source.
_RANGES_PER_TASK = 16


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources_df = add_row_numbers(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "source_no"
    ).rows
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return sources_df.select(
        "source",
        F.get(weights, (F.col("source_no") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    sized_df: DataFrame,
    weights_df: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how much of each document to sample, adding ``source_size``, ``target`` and ``taken``.

    ``sized_df`` has ``doc_id``, ``source`` and a ``size`` in words or tokens; ``weights_df`` has ``source`` and
    ``weight``. A budget of ``share`` times the total size is allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed by weight. A source's ``taken`` sums to its rounded
    ``target``, so at most one of its documents is partially sampled. The result is independent of partitioning.

    Null is treated as a separate source. Null or negative sizes and weights count as 0, as do missing weights, and
    duplicate weights are summed. Every row counts, including duplicates and rows with a null id; rows with the same
    source, id and size are interchangeable. Other columns pass through unless an added column has the same name.
    Empty input produces an empty plan.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share must not be negative, and at least one epoch must be allowed."
        )
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    sort_key = F.xxhash64(F.lit(seed), "doc_id", size)
    range_bits = (
        _RANGES_PER_TASK * get_shuffle_partitions(sized_df.sparkSession)
    ).bit_length()
    keyed_df = save_step(
        pack_columns(
            sized_df, _source_key(), size.alias("size"), sort_key.alias("key")
        ),
        "sized",
    )
    keyed_df = keyed_df.withColumn("range", F.shiftright("key", 64 - range_bits))

    ranges_df = save_step(
        keyed_df.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges"
    )
    sources_df = ranges_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    range_offset = _cumulative_size_before(
        Window.partitionBy("source").orderBy("range")
    ).alias("before_range")
    targets_df = _allocate_source_targets(sources_df, weights_df, share, max_epochs)
    ranges_df = ranges_df.select("source", "range", range_offset).join(
        targets_df, "source"
    )

    range_window = Window.partitionBy("source", "range").orderBy(
        "key", "row.doc_id", "size"
    )
    offsets_df = keyed_df.join(ranges_df, ["source", "range"]).withColumns(
        {
            "before": F.col("before_range") + _cumulative_size_before(range_window),
            "budget": F.round("target").cast("bigint"),
        }
    )
    sampled_size = F.expr(
        "IF(size = 0, 0, budget DIV source_size * size + least(size, greatest(0, budget % source_size - before)))"
    )
    return unpack_columns(
        offsets_df,
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=sampled_size,
    )


def mix_documents(
    documents: DataFrame, weights_df: DataFrame, **options: float
) -> DataFrame:
    """Build the mix by word count, with one row per sampled document and epoch and the original columns.

    The document that exhausts a source's budget is truncated after the last sampled word. Texts that are null or
    have no words are never sampled. See :func:`plan_mix` for the options and other edge cases.
    """
    sized_df = pack_columns(
        documents,
        F.col("doc_id"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
    )
    sampled_df = plan_mix(sized_df, weights_df, **options).filter("taken > 0")
    epochs_df = sampled_df.withColumn(
        "left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    text, remaining = F.col("row.text"), F.col("left")
    return unpack_columns(
        epochs_df,
        text=F.when(
            remaining < F.col("size"), truncate_to_words(text, remaining)
        ).otherwise(text),
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def _cumulative_size_before(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")


def _allocate_source_targets(
    sources_df: DataFrame, weights_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the size per unit weight until sources below their cap absorb the remainder."""
    weights_df = weights_df.groupBy(_source_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    sources_df = save_step(
        sources_df.join(weights_df, "source", "left").withColumn("weight", weight),
        "sources",
    )
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources_df.select(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.select(
                "source",
                "source_size",
                F.least(capacity, weight * level).alias("target"),
            )
        level = next_level
