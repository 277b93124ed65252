"""Split CSV files into numbered records, in parallel even within a single large file.

Quoted fields may contain newlines, so Spark's ``multiLine`` reader uses one task per file. It also exposes
neither a record's position nor its raw text. This module instead reads files line by line in regular input blocks.
Each block is summarized without a shuffle for both possible start states (outside or inside a quoted field), and a
pass over one row per block then resolves the actual state (the two-pass approach of Ge et al., "Speculative
Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019). Only records that span blocks are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from fitgrade.sources import csv_blocks
from fitgrade.sources.scratch import materialize

# RFC 4180 quoting. By default, Spark escapes with a backslash and drops a NUL that precedes a quote.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\uffff"}

# Matches a quoted field up to, but not including, its closing quote.
OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'

# A quote only opens a quoted field at the start of the field. Elsewhere (17" wheels) it is literal text.
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{OPEN_QUOTED_FIELD_PATTERN}\z'

# Each record is assembled in a single task, so a quoted field that exceeds this size is treated as unclosed.
MAX_RECORD_BYTES = 64 * 1024 * 1024


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files at a path as lines, each with its file name and block start offset."""
    return reader.text(str(path), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a CSV file, folder or glob pattern; see :func:`assemble_records`."""
    return assemble_records(read_lines(spark.read, path))


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble the lines from :func:`read_lines` into rows of ``record_no``, ``file_name`` and ``record``.

    Records are numbered from 0 by file name and position, and their trailing line break is removed. Lines from
    an unclosed quote to the end of the file are not merged: each becomes its own row, flagged as ``unclosed``.
    """
    text = F.col("text")
    has_quote = text.contains('"')
    lines = lines.withColumns(
        {
            "block_id": F.xxhash64("file_name", "block"),
            "opens": has_quote & text.rlike(_ENDS_IN_QUOTES_PATTERN),
            "stays": ~has_quote
            | F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN),
        }
    )
    line_stats = lines.withColumn("n_bytes", F.octet_length(text)).drop("text")
    summaries = line_stats.mapInArrow(
        csv_blocks.summarize, from_arrow_schema(csv_blocks.BLOCK_SUMMARY_SCHEMA)
    )
    blocks = materialize(
        _assign_record_offsets(_resolve_block_quote_states(summaries)), "blocks"
    )

    # Safe to broadcast: a few numbers per input block, much smaller than the file listing Spark already holds.
    bounded_lines = lines.join(
        F.broadcast(
            blocks.select("block_id", "body_start", "body_stop", "body_record")
        ),
        "block_id",
    )
    records = bounded_lines.mapInArrow(
        csv_blocks.whole_records, from_arrow_schema(csv_blocks.RECORD_SCHEMA)
    )
    records = records.withColumn("unclosed", F.lit(False))
    if not (
        spanned_blocks := blocks.where("body_start > 0 OR body_stop < n_lines")
    ).isEmpty():
        records = records.unionByName(
            _assemble_cross_block_records(
                lines.join(F.broadcast(spanned_blocks), "block_id")
            )
        )
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return records.select("record_no", "file_name", record.alias("record"), "unclosed")


def _resolve_block_quote_states(summaries: DataFrame) -> DataFrame:
    """Resolve whether each block starts inside a quoted field, then derive its body's bounds and record count.

    A block whose end state is the same for both start states resets the quote state. Any other block preserves or
    toggles it, just as a single line does.
    """
    file_window = Window.partitionBy("file_name").orderBy("block")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    opens_quote, stays_quoted, flipped = map(
        F.col, ("outside.ends_inside", "inside.ends_inside", "flipped")
    )
    base_state = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != flipped), ignorenulls=True
    ).over(running_window)
    return (
        summaries.withColumn(
            "flipped",
            F.count_if(opens_quote & ~stays_quoted).over(running_window) % 2 == 1,
        )
        .withColumn("ends_inside", F.coalesce(base_state, F.lit(False)) != flipped)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .selectExpr(
            "*",
            "IF(starts_inside, coalesce(inside.first_end, n_lines), 0) AS body_start",
        )
        .selectExpr(
            "*",
            "coalesce(IF(starts_inside, inside, outside).last_end, body_start) AS body_stop",
            "IF(starts_inside, greatest(inside.n_ends - 1, 0), outside.n_ends) AS n_whole",
            "starts_inside AND inside.n_ends > 0 AS head_ends",
        )
    )


def _assign_record_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each block's starting record numbers and flag heads and tails that follow an unclosed quote.

    Each tail starts a cross-block record. These records are indexed per file.
    """
    file_window = Window.partitionBy("file_name").orderBy("block")
    record_window = Window.partitionBy("file_name", "head_of")
    has_tail = (F.col("body_stop") < F.col("n_lines")).cast("int")
    spanned_bytes = F.sum(
        F.expr("IF(starts_inside AND NOT head_ends, n_bytes, 0)")
    ).over(record_window)
    n_records = F.expr(
        "n_in_head + n_whole + IF(tail_unclosed, n_lines - body_stop, 0)"
    )
    return (
        blocks.withColumn("head_of", F.sum(has_tail).over(file_window) - has_tail)
        .withColumn(
            "head_unclosed",
            ~F.bool_or("head_ends").over(record_window)
            | (spanned_bytes > MAX_RECORD_BYTES),
        )
        .withColumn(
            "tail_unclosed", F.lead("head_unclosed", default=True).over(file_window)
        )
        .withColumn(
            "n_in_head", F.expr("IF(head_unclosed, body_start, INT(head_ends))")
        )
        # An unpartitioned window is acceptable here because there is only one row per input block.
        .withColumn(
            "head_record",
            F.sum(n_records).over(Window.orderBy("file_name", "block")) - n_records,
        )
        .selectExpr(
            "xxhash64(file_name, block) AS block_id",
            *(
                "n_lines",
                "body_start",
                "body_stop",
                "head_of",
                "head_unclosed",
                "tail_unclosed",
                "head_record",
            ),
            "head_record + n_in_head AS body_record",
            "head_record + n_in_head + n_whole AS tail_record",
        )
    )


def _assemble_cross_block_records(lines: DataFrame) -> DataFrame:
    """Assemble the records that span blocks. Each gets its record number from the block in which it ends."""
    edge_lines = lines.mapInArrow(
        csv_blocks.edge_lines, f"{lines.schema.toDDL()}, line bigint"
    )
    in_head = F.col("line") < F.col("body_start")
    head = F.expr(
        "(head_of AS crossing, head_unclosed AS unclosed, head_record AS first, line AS place)"
    )
    tail = F.expr(
        "(head_of + 1 AS crossing, tail_unclosed AS unclosed, tail_record AS first, line - body_stop AS place)"
    )
    edge_lines = edge_lines.select(
        "file_name",
        "block",
        "text",
        F.when(in_head, head).otherwise(tail).alias("edge"),
    )
    edge_lines = materialize(
        edge_lines.select("file_name", "block", "text", "edge.*"), "edges"
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "text")))
    merged_records = (
        edge_lines.where("NOT unclosed")
        .groupBy("file_name", "crossing", "unclosed")
        .agg(
            F.max("first").alias("record_no"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
    )
    unclosed_lines = edge_lines.where("unclosed").selectExpr(
        "first + place AS record_no", "file_name", "text", "unclosed"
    )
    return unclosed_lines.unionByName(merged_records.drop("crossing"))
