"""RFC 4180 CSV exports with a header row, for tools that only read flat files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitgrade.sources import files
from fitgrade.sources.csv_records import QUOTE_OPTIONS

_CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    single_file: bool = False,
) -> None:
    """Write a DataFrame as CSV to a new directory. Nulls are written as empty fields.

    Rows are sorted within and across part files, in file name order. ``single_file`` moves all rows to one
    partition, so use it only for small exports.
    """
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*order_by)
        if single_file
        else df.orderBy(*order_by)
    )
    sorted_df.write.csv(path, **_CSV_OPTIONS)


def publish_csv(
    df: DataFrame,
    output_dir: str,
    name: str,
    order_by: Sequence[Column | str],
    single_file: bool = False,
) -> str:
    """Write CSV to a staging path, then replace ``name`` in ``output_dir`` once the write has completed.

    Return the published path: one CSV file if ``single_file`` is set, otherwise a directory of part files.
    """
    spark = df.sparkSession
    with files.publishing(spark, output_dir, name) as staging_path:
        parts_dir = f"{staging_path}-parts" if single_file else staging_path
        write_csv(df, parts_dir, order_by, single_file)
        if single_file:
            files.rename(
                spark, *files.glob_paths(spark, parts_dir, "part-*"), staging_path
            )
    return files.join(output_dir, name)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. As in most tools, empty strings are read as null."""
    return spark.read.csv(
        files.literal(path),
        schema,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
