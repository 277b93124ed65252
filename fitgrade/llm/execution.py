"""Helpers that limit the cluster memory and disk usage of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitgrade.sources.scratch import materialize

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a size. This does not affect results.

    Token ids and hashes use several times the memory of their text, which Spark's default does not account for.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def save_step(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize an intermediate result in the shared scratch directory and clean up its shuffle files.

    Spark otherwise keeps them until the next garbage collection, so a job would need disk space for all steps at once.
    An explicit shuffle cleanup setting on the session is respected.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df, step_name)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, step_name)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)
