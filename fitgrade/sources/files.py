"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal(path: str) -> str:
    """Escape glob characters in a path, for readers that expand patterns."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", str(path))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern, or an empty list if the folder is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, join(literal(folder), pattern))
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_next_version_path(spark: SparkSession, folder: str) -> str:
    versions = [int(path[-6:]) for path in glob_paths(spark, folder, "[0-9]" * 6)]
    return join(folder, f"{max(versions, default=0) + 1:06d}")


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the next version path in a folder and, on success, commit it as the latest with a marker file."""
    path = _get_next_version_path(spark, folder)
    yield path
    write_text_file(spark, join(path, "_FINISHED"))


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version that :func:`new_version` committed in a folder."""
    if not (markers := glob_paths(spark, folder, "*/_FINISHED")):
        raise FileNotFoundError(f"Nothing has been saved in {folder} yet.")
    return markers[-1].removesuffix("/_FINISHED")


@contextmanager
def publishing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path and, on success, rename it to ``name`` in the folder.

    On failure, any existing target is left unchanged. On success, it is archived as a version under ``_earlier``.
    """
    with closing(TemporaryFolder(spark, folder, "_staging")) as staging:
        staged_path = join(staging.path, name)
        target_path = join(folder, name)
        yield staged_path
        with ExitStack() as rollback:
            if exists(spark, target_path):
                file_system, archive_folder = _get_fs_and_path(
                    spark, join(folder, "_earlier")
                )
                file_system.mkdirs(archive_folder)
                rename(
                    spark,
                    target_path,
                    backup_path := _get_next_version_path(
                        spark, join(folder, "_earlier")
                    ),
                )
                rollback.callback(rename, spark, backup_path, target_path)
            rename(spark, staged_path, target_path)
            rollback.pop_all()


class TemporaryFolder:
    """A temporary folder under ``parent`` that is deleted on close or when the application exits."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "fitgrade"
    ) -> None:
        self.path = join(parent, f"{prefix}-{uuid4().hex}")
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def outlive_application(self) -> None:
        """Cancel deletion on exit so that a later run can use the folder. Closing still deletes it."""
        self._file_system.cancelDeleteOnExit(self._made)

    def close(self) -> None:
        """Delete the folder."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)
