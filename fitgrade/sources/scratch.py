"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fitgrade.sources import files

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, since only there do all tasks see the same temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the current scope or the application ends."""
    return files.join(
        _scoped_folder.get() or _get_application_folder(spark),
        f"{prefix}-{uuid4().hex}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder and delete it on exit, so long-running jobs do not accumulate files."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.close()


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        _application_folders[key] = files.TemporaryFolder(spark, parent).path
    return _application_folders[key]


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the scratch folder as Parquet and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and allows column pruning in each downstream read.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(files.literal(path))
