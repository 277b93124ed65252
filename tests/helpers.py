"""Test helpers for building small inputs, running DuckDB queries and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitgrade.classifiers.offline import guess_by_initial
from fitgrade.classifiers.protocol import Classifier, parse_prompt_pairs
from fitgrade.cli import all_queries
from fitgrade.sources import tables
from fitgrade.sources.store import Store


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    """Run the named queries concurrently, since each is too small to use all cores."""
    queries = all_queries()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(rows) == len(
        expected
    ), f"{len(rows)} rows instead of {len(expected)}: {rows[:20]}"
    for actual_row, expected_row in zip(
        _sort_rows(rows), _sort_rows(expected), strict=True
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else a == b
            )
            assert is_equal, f"{actual_row} instead of {expected_row}"


def assert_arrow_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns, types and rows. Timestamps are compared as UTC instants."""

    def to_schema_and_rows(table: pa.Table) -> tuple[list, list[tuple]]:
        columns = [
            c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
            for c in table.columns
        ]
        schema = list(
            zip(table.column_names, (column.type for column in columns), strict=True)
        )
        return schema, list(
            zip(*(column.to_pylist() for column in columns), strict=True)
        )

    (schema, rows), (expected_schema, expected_rows) = to_schema_and_rows(
        actual
    ), to_schema_and_rows(expected)
    assert schema == expected_schema, f"{schema} instead of {expected_schema}"
    assert_rows_equal(rows, expected_rows)


def create_table_df(spark: SparkSession, table: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with the named table's schema, padding omitted trailing columns with nulls."""
    n_columns = len(StructType.fromDDL(tables.SCHEMAS[table]))
    return tables.create_small_dataframe(
        spark,
        [(*row, *[None] * (n_columns - len(row))) for row in rows],
        tables.SCHEMAS[table],
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Sequence[str | None],
) -> list:
    """Apply a column function to each text and collect the results."""
    df = tables.create_small_dataframe(spark, [[text] for text in texts], "text string")
    return [
        value for (value,) in df.coalesce(1).select(function(F.col("text"))).collect()
    ]


def recording_classifier(prompt_dir: Path, refused: str | None = None) -> Classifier:
    """Return an offline classifier that saves each prompt to ``prompt_dir`` and raises if it contains ``refused``."""
    prompt_dir.mkdir(exist_ok=True)

    def classify(prompt: str) -> str:
        (prompt_dir / uuid4().hex).write_text(prompt)
        if refused and refused in prompt:
            raise ConnectionError("refused")
        return guess_by_initial(prompt)

    return classify


def read_prompted_texts(prompt_dir: Path) -> list[str]:
    """Return the sorted texts from all prompts saved by a recording classifier."""
    return sorted(
        text
        for path in prompt_dir.iterdir()
        for _, text in parse_prompt_pairs(path.read_text())
    )


class SimulatedCrash(Exception):
    """Raised to simulate a crash in fault injection tests."""


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Inject a crash just before the given table is written, and assert that the block raises it."""
    original_write = Store._write

    def write_or_crash(store: Store, part, df: DataFrame):
        if Path(part.path).parent.name == table:
            raise SimulatedCrash(f"stopped at {table}")
        return original_write(store, part, df)

    with mock.patch.object(Store, "_write", write_or_crash), pytest.raises(
        Exception, match=f"stopped at {table}"
    ):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, overrides: dict[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` metrics for the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["rows_read"] += stage.inputRecords()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["bytes_shuffled"] += stage.shuffleWriteBytes()
