"""Checkpointed ``foreachBatch`` sinks that write streams to a store."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fitgrade.sources import files
from fitgrade.sources.scratch import scratch_scope
from fitgrade.sources.store import Store


class Sink(NamedTuple):
    """A streaming DataFrame and its micro-batch handler.

    ``write`` receives the micro-batch and a tag that stays the same when the batch is replayed after a restart.
    It must be idempotent, either by appending under the tag or by upserting by key.
    """

    name: str
    stream: DataFrame
    write: Callable[[DataFrame, str], object]
    output_mode: str = "append"


def has_started(store: Store, sink_name: str) -> bool:
    """Return whether the store has a checkpoint from a previous run of the sink."""
    return files.exists(store.spark, _get_checkpoint_path(store, sink_name))


def run_sinks(store: Store, *sinks: Sink, every: str | None = None) -> None:
    """Process all available data, or trigger at interval ``every`` until stopped. Stop all sinks if one fails."""
    with ExitStack() as cleanup:
        active_queries = []
        for sink in sinks:
            active_queries.append(_start_query(store, sink, every))
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _start_query(store: Store, sink: Sink, every: str | None) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch ids but also gets a new query id, so including it keeps tags unique.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(store.spark):
            sink.write(batch_df, f"{sink.name}-{query_id[:8]}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        sink.stream.writeStream.outputMode(sink.output_mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    return writer.start(checkpointLocation=_get_checkpoint_path(store, sink.name))


def _get_checkpoint_path(store: Store, sink_name: str) -> str:
    return store.path("checkpoints", sink_name)
