"""A store of Parquet tables that remain readable even if a job fails mid-write.

Overwriting a Parquet folder deletes its contents first, and appends are not idempotent. Each write therefore goes
to a new numbered subfolder (a part), which is committed only once Spark writes its ``_SUCCESS`` marker::

    equipment/000001-replace                  full table snapshot
    equipment/000002-append_5c1e07aa-march    appended rows, named with their schema checksum and load tag
    equipment/000003-upsert                   changed and deleted rows, by key
    equipment/000004-delete                   ids of vehicles whose rows are all deleted

Write cost scales with the affected rows rather than the table size. Files are never deleted:
:meth:`Store.superseded` lists the folders a retention policy may drop. Only one job may write a table at a time.
"""

from __future__ import annotations

import re
import zlib
from itertools import groupby, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fitgrade.functions.text import quoted
from fitgrade.operators.joins import semi_join, within_ranges
from fitgrade.sources import files
from fitgrade.sources.scratch import new_scratch_path
from fitgrade.sources.tables import (
    PRIMARY_KEYS,
    SCHEMAS,
    read_parquet,
    create_small_dataframe,
    table_path,
)

_TAG_PATTERN = r"[\w.-]+"
_PART_NAME_PATTERN = re.compile(
    rf"(\d+)-(replace|link|append_[0-9a-f]+|upsert|upserts|delete|compact|drop)(?:-({_TAG_PATTERN}))?"
)


class WriteResult(NamedTuple):
    """The rows of a single write, read back from storage, and their count."""

    rows: DataFrame
    n_rows: int


class _Part(NamedTuple):
    number: int
    kind: str
    tag: str | None
    path: str

    @property
    def layout(self) -> str:
        """The key that groups parts into a single scan. Merged and unmerged upserts share a layout."""
        return "upsert" if self.kind == "upserts" else self.kind


def _get_parts_since_last(parts: list[_Part], *kinds: str) -> list[_Part]:
    start = max(
        (index for index, part in enumerate(parts) if part.kind in ("drop", *kinds)),
        default=0,
    )
    return [part for part in parts[start:] if part.kind != "drop"]


def _union_with_schema_merge(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union by name, allowing missing columns. Shared columns that are strings on one side are cast to string."""
    shared_columns = set(left.columns) & set(right.columns)
    columns_to_cast = {
        name
        for name, dtype in set(left.dtypes) ^ set(right.dtypes)
        if dtype == "string" and name in shared_columns
    }
    casts = {name: F.col(quoted(name)).cast("string") for name in columns_to_cast}
    return left.withColumns(casts).unionByName(
        right.withColumns(casts), allowMissingColumns=True
    )


def _get_latest_upserts(upserts: DataFrame, key: list[str]) -> DataFrame:
    recency_rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("_part")))
    return upserts.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def _apply_upserts(
    df: DataFrame | None, upserts: DataFrame, key: list[str], n_writes: int
) -> DataFrame:
    """Merge the latest upsert per key into ``df``, removing keys whose latest upsert is a tombstone."""
    latest_upserts = _get_latest_upserts(upserts, key) if n_writes > 1 else upserts
    active_upserts = latest_upserts.filter("NOT _deleted").drop("_deleted", "_part")
    return (
        active_upserts
        if df is None
        else df.join(upserts, key, "left_anti").unionByName(active_upserts)
    )


class Store:
    """A collection of named tables under one root folder.

    Every ``compact_after`` upserts are merged into one part. The full table is rewritten only if upserts make up at
    least ``compact_share`` of its bytes at that point, so the amortized cost of a change is independent of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compact_after: int = 32,
        compact_share: float = 0.25,
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.compact_after = compact_after
        self.compact_share = compact_share

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in scratch space, deleted when the current scope or the application ends."""
        return cls(spark, new_scratch_path(spark, "store"))

    def copy_from(self, folder: str, *tables: str) -> Store:
        """Shallow-clone tables from a folder of plain Parquet tables and return the store.

        A clone references the source files, which must stay in place. Later writes affect only the clone.
        """
        for table in tables:
            source_path = files.qualify_path(self.spark, table_path(folder, table))
            if not files.exists(self.spark, source_path):
                raise FileNotFoundError(source_path)
            part = self._new_part(table, "link")
            files.write_text_file(
                self.spark, files.join(part.path, "_TARGET"), source_path
            )
            files.write_text_file(self.spark, files.join(part.path, "_SUCCESS"))
        return self

    def path(self, *names: str) -> str:
        """Return a path under the store root, for example for a model or a checkpoint."""
        return files.join(self.root, *names)

    def has(self, table: str) -> bool:
        """Return whether the table has been written and not dropped since."""
        return bool(self._live_parts(table))

    def version(self, table: str) -> int:
        """Return the table version, which increases with every commit and is 0 before the first."""
        return max((part.number for part in self._parts(table)), default=0)

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the returned DataFrame.

        ``matching`` restricts the result to rows with the given key column values. The filter is applied before
        upserts are merged and does not shuffle the table. Id keys also prune the scan to the relevant ranges.
        """
        df, range_filter = None, F.lit(True)
        if matching is not None and matching.dtypes[0][1] == "bigint":
            range_filter = within_ranges(matching, matching.columns[0])
        for layout, group in groupby(
            self._live_parts(table), key=lambda part: part.layout
        ):
            parts = list(group)
            parts_df = self._scan(table, parts)
            if layout == "delete":
                df = df.join(parts_df, parts_df.columns, "left_anti").select(
                    *map(quoted, df.columns)
                )
                continue
            if matching is not None:
                parts_df = semi_join(parts_df.filter(range_filter), matching)
            if layout == "upsert":
                df = _apply_upserts(df, parts_df, PRIMARY_KEYS[table], len(parts))
            else:
                df = parts_df if df is None else _union_with_schema_merge(df, parts_df)
        if df is None:
            raise FileNotFoundError(f"The store at {self.root} has no table '{table}'.")
        return df

    def read_or_empty(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a fixed-schema table like :meth:`read`, returning an empty DataFrame if it does not exist."""
        return (
            self.read(table, matching)
            if self.has(table)
            else create_small_dataframe(self.spark, [], SCHEMAS[table])
        )

    def replace(self, table: str, df: DataFrame) -> WriteResult:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(self._new_part(table, "replace"), df)

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> WriteResult:
        """Append rows. Appending again with the same tag is a no-op, so tagged loads are idempotent."""
        if tag is not None and self.has_tag(table, tag):
            return WriteResult(df.limit(0), 0)
        # The checksum lets appends with the same schema be read in one scan without inspecting their files.
        kind = f"append_{zlib.crc32(df.schema.simpleString().encode()):08x}"
        return self._write(self._new_part(table, kind, tag), df)

    def has_tag(self, table: str, tag: str) -> bool:
        """Return whether a write with this tag has been committed since the table was last replaced."""
        return tag in self._tagged(table)

    def appended(self, table: str, tag: str) -> DataFrame:
        """Return the rows that were appended with the given tag."""
        return read_parquet(self.spark, table, self._tagged(table)[tag])

    def upsert(
        self,
        table: str,
        df: DataFrame,
        delete_where: Column | None = None,
        tag: str | None = None,
    ) -> WriteResult:
        """Insert or update one row per key, or delete the key where ``delete_where`` is true.

        As with :meth:`append`, a second write with the same tag is a no-op.
        """
        if tag is not None and self.has_tag(table, tag):
            return WriteResult(df.limit(0), 0)
        part = self._new_part(table, "upsert", tag)
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        metadata_columns = {"_deleted": is_deleted, "_part": F.lit(part.number)}
        result = self._write(part, df.withColumns(metadata_columns))
        self._merge_upserts(table)
        return WriteResult(result.rows.drop(*metadata_columns), result.n_rows)

    def delete(self, table: str, keys: DataFrame) -> None:
        """Delete the rows that match ``keys`` on all of its columns. Do nothing if the table does not exist."""
        if self.has(table):
            self._write(self._new_part(table, "delete"), keys)

    def compact(self, table: str) -> WriteResult:
        """Rewrite the table as a single part, sorted by its primary key if any, preserving its rows and tags."""
        df = self.read(table)
        return self._write(
            self._new_part(table, "compact"),
            df.orderBy(PRIMARY_KEYS[table]) if table in PRIMARY_KEYS else df,
        )

    def drop(self, *tables: str) -> None:
        """Mark tables as dropped without deleting their files."""
        for table in filter(self.has, tables):
            files.write_text_file(
                self.spark, files.join(self._new_part(table, "drop").path, "_SUCCESS")
            )

    def superseded(self, table: str) -> list[str]:
        """List the folders whose Parquet files are no longer read. Keep their marker files, which record the tags."""
        live_parts = self._live_parts(table)
        return [part.path for part in self._parts(table) if part not in live_parts]

    def _listed(self, table: str, marker: str = "") -> list[_Part]:
        globbed_paths = files.glob_paths(self.spark, self.path(table), "*" + marker)
        paths = [path.removesuffix(marker) for path in globbed_paths]
        matches = [
            (_PART_NAME_PATTERN.fullmatch(path.rsplit("/", 1)[1]), path)
            for path in paths
        ]
        return sorted(
            _Part(int(match[1]), match[2], match[3], path)
            for match, path in matches
            if match
        )

    def _parts(self, table: str) -> list[_Part]:
        return self._listed(table, "/_SUCCESS")

    def _live_parts(self, table: str) -> list[_Part]:
        live_parts = []
        for part in _get_parts_since_last(
            self._parts(table), "replace", "link", "compact"
        ):
            while (
                part.kind == "upserts"
                and live_parts
                and live_parts[-1].kind == "upsert"
            ):
                live_parts.pop()
            live_parts.append(part)
        return live_parts

    def _merge_upserts(self, table: str) -> None:
        live_parts = self._live_parts(table)
        unmerged_parts = list(
            takewhile(lambda part: part.kind == "upsert", reversed(live_parts))
        )
        if len(unmerged_parts) < self.compact_after:
            return
        sizes = {
            part: files.size(self.spark, self._data_path(part)) for part in live_parts
        }
        if sum(
            sizes[part] for part in live_parts if part.layout == "upsert"
        ) >= self.compact_share * sum(sizes.values()):
            self.compact(table)
        else:
            self._write(
                self._new_part(table, "upserts"),
                _get_latest_upserts(
                    self._scan(table, unmerged_parts), PRIMARY_KEYS[table]
                ),
            )

    def _tagged(self, table: str) -> dict[str, str]:
        return {
            part.tag: part.path
            for part in _get_parts_since_last(self._parts(table), "replace", "link")
            if part.tag
        }

    def _new_part(self, table: str, kind: str, tag: str | None = None) -> _Part:
        if tag is not None and not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"A tag holds only letters, digits, '_', '.' and '-', not {tag!r}."
            )
        number = 1 + max((part.number for part in self._listed(table)), default=0)
        name = f"{number:06d}-{kind}" + (f"-{tag}" if tag else "")
        return _Part(number, kind, tag, self.path(table, name))

    def _write(self, part: _Part, df: DataFrame) -> WriteResult:
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("n")).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            part.path
        )
        written_df = self.spark.read.schema(df.schema).parquet(files.literal(part.path))
        return WriteResult(written_df, observation.get["n"])

    def _data_path(self, part: _Part) -> str:
        return (
            files.read_text_file(self.spark, files.join(part.path, "_TARGET"))
            if part.kind == "link"
            else part.path
        )

    def _scan(self, table: str, parts: list[_Part]) -> DataFrame:
        """Read parts that share a layout in a single scan."""
        paths = [self._data_path(part) for part in parts]
        if parts[0].layout == "upsert":
            reader = self.spark.read.schema(
                f"{SCHEMAS[table]}, _deleted boolean, _part int"
            )
            return reader.parquet(*map(files.literal, paths))
        if parts[0].layout == "delete":
            return self.spark.read.parquet(*map(files.literal, paths))
        return read_parquet(self.spark, table, *paths)
