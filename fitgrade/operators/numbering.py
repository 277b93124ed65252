"""Assign consecutive row numbers without shuffling all rows into a single partition."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgrade.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the per-partition row index in this many low bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """Rows stored in sorted range partitions. ``firsts`` holds each partition's start offset, then the row count."""

    placed: DataFrame
    firsts: list[int]
    name: str

    @property
    def n_rows(self) -> int:
        return self.firsts[-1]

    @property
    def rows(self) -> DataFrame:
        """All rows, with the row number as the first column."""
        return self._with_numbers(self.placed)

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the rows numbered in ``[start, stop)``. Only the row groups containing them are read."""
        row_id = F.col("_place")
        return self._with_numbers(
            self.placed.filter(
                (row_id >= self._place_of(start)) & (row_id < self._place_of(stop))
            )
        )

    def _place_of(self, row_number: int) -> int:
        partition_id = bisect_right(self.firsts, row_number) - 1
        return (partition_id << _ROW_BITS) + row_number - self.firsts[partition_id]

    def _with_numbers(self, indexed_df: DataFrame) -> DataFrame:
        partition_offset = F.get(
            F.from_json(F.lit(str(self.firsts)), "array<bigint>"), _partition_id()
        )
        row_number = partition_offset + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
        return indexed_df.select(row_number.alias(self.name), "*").drop("_place")


def _partition_id() -> Column:
    return F.shiftright("_place", _ROW_BITS).cast("int")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Assign zero-based row numbers in the given order, which must have no ties.

    Rows are range-partitioned, sorted and materialized once with their index within the partition. The row
    number is that index plus the sizes of all preceding partitions, so only one count per partition is
    collected. All consumers see the same row numbers without recomputing the input.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), output_col
    )
    partition_sizes = dict(indexed_df.groupBy(_partition_id()).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)),
        initial=0,
    )
    return NumberedRows(indexed_df, list(offsets), output_col)
