"""Join helpers for large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.sizing import fits_broadcast, get_shuffle_partitions

# Maximum number of keys to salt, which bounds the size of the hot key broadcast.
# Any other key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1000

# Salts are hash-partitioned, so each task needs many of them to balance the load.
_SALTS_PER_TASK = 16

# The Bloom filter has at most 2 ** _FILTER_WORD_BITS 64-bit words, which bounds its broadcast size.
_FILTER_WORD_BITS = 21

# Maximum number of id ranges pushed down to a scan.
_MAX_RANGES = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table (``left`` or ``inner``) with a broadcast join if it is small, otherwise a salted join."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a ``left`` or ``inner`` shuffle join, salting the hot keys of ``df`` to reduce skew.

    Each key's salt count is proportional to its share of the rows, so only lookup rows for the most frequent
    keys are replicated. The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    join_keys = list(join_keys)
    n_salt_buckets = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    key_counts = (
        df.dropna(subset=join_keys).groupBy(join_keys).agg(F.count("*").alias("_n"))
    )
    share = F.col("_n") / key_counts.agg(F.sum("_n")).scalar()
    hot_keys = F.broadcast(
        key_counts.orderBy(F.desc("_n"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, F.ceil(share * n_salt_buckets).alias("_salts"))
    )
    n_salts = F.coalesce(F.col("_salts"), F.lit(1))
    salted_df = df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join on all columns of ``keys_df``. Only rows that pass :func:`prefilter` are shuffled."""
    candidates = prefilter(df, keys_df)
    return (
        candidates
        if fits_broadcast(keys_df)
        else candidates.join(keys_df, keys_df.columns, "left_semi")
    )


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows matching ``keys_df`` on its columns, plus possible false positives, without shuffling ``df``.

    If the keys are too large to broadcast, a blocked Bloom filter of bounded size is broadcast instead. Its
    false positive rate grows with the number of keys.
    """
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter), may_match, "left_semi")


def within_ranges(keys_df: DataFrame, key_col: str) -> Column:
    """Build a range predicate covering every value in an integer column of ``keys_df``, so scans can skip pages.

    Values are grouped into equal-width buckets, and each non-empty bucket contributes one range.
    """
    key = F.col(key_col)
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    buckets = keys_df.dropna(subset=key_col).groupBy(
        F.floor((key - float(min_key)) * _MAX_RANGES / (max_key - min_key + 1.0))
    )
    return reduce(
        lambda acc, x: acc | x,
        (
            key.between(*row[1:])
            for row in buckets.agg(F.min(key), F.max(key)).collect()
        ),
    )
