"""Partitioning and broadcast decisions based on Spark's plan statistics, without triggering a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Below this on-disk size, the overhead of an extra stage outweighs the gain in parallelism.
_MIN_REPARTITION_BYTES = 256 * 1024

# Equipment rows take a few bytes each on disk, but about 100 bytes in memory during a sort or aggregation.
_STORED_BYTES_PER_TASK = 4 * 1024 * 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate a partition count that keeps partitions small, based on the size of the DataFrames' sources.

    By default, Spark coalesces partitions by compressed size and never exceeds ``spark.sql.shuffle.partitions``.
    This function falls back to that setting only when a source's size is unknown.
    """
    spark = dfs[0].sparkSession
    plan_leaves = [
        df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs
    ]
    sizes = [
        int(scans.apply(i).stats().sizeInBytes())
        for scans in plan_leaves
        for i in range(scans.size())
    ]
    if max(sizes) >= _get_sql_conf(dfs[0]).defaultSizeInBytes():
        return get_shuffle_partitions(spark)
    return max(
        spark.sparkContext.defaultParallelism, -(-sum(sizes) // _STORED_BYTES_PER_TASK)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before an expensive step if the input has too few splits to use every core.

    Each Parquet row group is read by one task, so a medium-sized table could otherwise run on a single core. A table
    with a full split for every core is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _MIN_REPARTITION_BYTES
        < _estimate_size_bytes(df)
        < n_cores * _get_sql_conf(df).filesMaxPartitionBytes()
    ):
        return df.repartition(n_cores)
    return df


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
