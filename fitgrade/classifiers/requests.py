"""Batch (feature, text) pairs into classifier requests and send them from Spark tasks."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitgrade import classifiers
from fitgrade.classifiers.journal import RequestJournal
from fitgrade.classifiers.protocol import STATUS_OK, Classifier, is_valid_reply, prompt
from fitgrade.operators.numbering import NumberedRows, add_row_numbers
from fitgrade.sources.tables import PAIR_KEY

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(classifiers)

# reply_id = batch_id * _REPLY_IDS_PER_BATCH + attempt
_REPLY_IDS_PER_BATCH = 100

# Transient client errors: Request Timeout, Conflict, Too Early and Too Many Requests. No other 4xx is retried.
_RETRYABLE_CLIENT_ERRORS = (408, 409, 425, 429)

# Logging and caching a chunk of batches takes about a dozen Spark jobs regardless of its size. To amortize that
# overhead, grow the next chunk by this factor whenever one finishes within this many seconds.
_FAST_CHUNK_SECONDS = 60
_CHUNK_GROWTH_FACTOR = 4

# Cap chunk growth to limit the number of files in one journal.
_MAX_BATCHES_PER_CHUNK = 20_000

_ATTEMPT_SCHEMA = pa.schema(
    {
        "reply_id": pa.int64(),
        "batch_id": pa.int64(),
        "attempt": pa.int32(),
        "replied_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class RequestPolicy:
    """Batching, retry and concurrency settings for classifier requests.

    Attributes:
        batch_size: Maximum number of pairs per request.
        attempts: Maximum number of attempts per request. A non-retryable error ends them early.
        first_wait_seconds: Backoff after the first failure. Doubles after each subsequent failure.
        longest_wait_seconds: Cap on the delay that a service can request through ``Retry-After``.
        concurrency: Maximum number of in-flight requests. Set it from the service's rate limit; None uses
            every core of the cluster.
        batches_per_task: Number of requests each task sends in the first chunk. Labels are cached and progress
            is reported after each chunk, and chunks grow as long as they finish quickly. Each answer is
            persisted on arrival regardless of this setting.
        give_up_after: If set, assume the service is down and stop after this many consecutive chunks produce no
            labels. Also disables chunk growth. By default every pair is sent.
    """

    batch_size: int = 25
    attempts: int = 3
    first_wait_seconds: float = 2.0
    longest_wait_seconds: float = 300.0
    concurrency: int | None = None
    batches_per_task: int = 50
    give_up_after: int | None = None

    def __post_init__(self) -> None:
        counts = (
            self.batch_size,
            self.attempts,
            self.concurrency,
            self.batches_per_task,
            self.give_up_after,
        )
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(f"Sizes and counts must be at least 1: {self}")
        if self.attempts >= _REPLY_IDS_PER_BATCH:
            raise ValueError(
                f"A request is tried fewer than {_REPLY_IDS_PER_BATCH} times."
            )

    def n_tasks(self, spark: SparkSession) -> int:
        """Return the number of parallel tasks. Each task sends its requests sequentially."""
        return self.concurrency or spark.sparkContext.defaultParallelism

    def next_portion(self, n_batches: int, seconds: float) -> int:
        """Return the number of batches in the next chunk, given the previous chunk's size and duration."""
        if self.give_up_after or seconds >= _FAST_CHUNK_SECONDS:
            return n_batches
        return max(
            n_batches, min(n_batches * _CHUNK_GROWTH_FACTOR, _MAX_BATCHES_PER_CHUNK)
        )


DEFAULT_POLICY = RequestPolicy()

# Conservative defaults for a paid, rate-limited service.
METERED_POLICY = RequestPolicy(concurrency=8, batches_per_task=25)


@dataclass(frozen=True)
class BatchedPairs:
    """Numbered pairs split into fixed-size batches. Only the last batch may be partial."""

    numbered: NumberedRows
    batch_size: int

    @property
    def n_pairs(self) -> int:
        return self.numbered.n_rows

    @property
    def n_batches(self) -> int:
        return -(-self.n_pairs // self.batch_size)

    @property
    def items(self) -> DataFrame:
        """The pairs with their 1-based ``batch_no`` and 0-based ``item_index``."""
        return self._dealt(self.numbered.rows)

    def portion(self, offset: int, n_batches: int) -> DataFrame:
        """Return the items of up to ``n_batches`` batches, skipping the first ``offset`` batches."""
        return self._dealt(
            self.numbered.between(
                offset * self.batch_size, (offset + n_batches) * self.batch_size
            )
        )

    def _dealt(self, pairs: DataFrame) -> DataFrame:
        size = self.batch_size
        return pairs.selectExpr(
            *PAIR_KEY,
            f"pair_no DIV {size} + 1 AS batch_no",
            f"INT(pair_no % {size}) AS item_index",
        )


def assign_batches(
    pairs: DataFrame,
    batch_size: int = DEFAULT_POLICY.batch_size,
    first_by: Sequence[str] = (),
) -> BatchedPairs:
    """Assign distinct pairs to batches, ordered by the ``first_by`` columns and then by feature and text."""
    sort_cols = [*first_by, *PAIR_KEY]
    return BatchedPairs(
        add_row_numbers(pairs.select(sort_cols), sort_cols, "pair_no"), batch_size
    )


def build_request_rows(items: DataFrame, after_id: int = 0) -> DataFrame:
    """Build one request log row per batch of pairs, with batch ids starting after ``after_id``."""
    sorted_items = F.sort_array(
        F.collect_list(F.struct("item_index", F.struct(*PAIR_KEY).alias("pair")))
    )
    batches = items.groupBy("batch_no").agg(sorted_items["pair"].alias("pairs"))
    batch_id = F.col("batch_no") + after_id
    return batches.select(
        batch_id.alias("batch_id"), F.current_timestamp().alias("sent_at"), "pairs"
    )


def request_with_retries(
    classifier: Classifier, prompt_text: str, n_pairs: int, policy: RequestPolicy
) -> Iterator[dict]:
    """Call the classifier with exponential backoff and yield the result of each attempt.

    Stops on a valid reply, a non-retryable error or the attempt limit. Exceptions are recorded as results,
    because raising would make Spark retry the whole task and incur its cost again.
    """
    retry_after = 0.0
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            backoff = policy.first_wait_seconds * 2 ** (attempt - 2)
            time.sleep(max(backoff, min(retry_after, policy.longest_wait_seconds)))
        try:
            status, body, retry_after = STATUS_OK, classifier(prompt_text), 0.0
        except Exception as error:
            status, body, retry_after = (
                _get_http_status(error),
                f"{type(error).__name__}: {error}",
                _parse_retry_after(error),
            )
        yield {
            "attempt": attempt,
            "replied_at": datetime.now(UTC),
            "status": status,
            "body": body,
        }
        is_non_retryable = (
            status in range(400, 500) and status not in _RETRYABLE_CLIENT_ERRORS
        )
        if is_non_retryable or (status == STATUS_OK and is_valid_reply(body, n_pairs)):
            return


def _parse_retry_after(error: Exception) -> float:
    """Return the error response's ``Retry-After`` delay in seconds, or 0 if it is missing or not an integer."""
    headers = (
        getattr(error, "headers", None)
        or getattr(getattr(error, "response", None), "headers", None)
        or {}
    )
    seconds = str(headers.get("Retry-After", "")).strip()
    return float(seconds) if seconds.isdecimal() else 0.0


def _get_http_status(error: Exception) -> int | None:
    """Return the HTTP status code from a client library's exception, if present."""
    status = getattr(error, "status_code", None) or getattr(error, "status", None)
    return status if isinstance(status, int) else None


def send_batches(
    batches: DataFrame, classifier: Classifier, journal_dir: str, policy: RequestPolicy
) -> DataFrame:
    """Send each batch to the classifier and return one reply log row per attempt.

    A task journals each request's result before sending the next request. Journaled requests are not resent,
    so a failed task loses at most its in-flight request.
    """

    def load_or_send_batch(batch: dict, journal: RequestJournal) -> list[dict]:
        batch_id = batch["batch_id"]
        if not (attempts := journal.load(batch_id)):
            attempts = [
                {
                    "reply_id": batch_id * _REPLY_IDS_PER_BATCH + result["attempt"],
                    "batch_id": batch_id,
                    **result,
                }
                for result in request_with_retries(
                    classifier, batch["prompt"], batch["n_pairs"], policy
                )
            ]
            journal.save(batch_id, attempts)
        return attempts

    def classify_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        journal = RequestJournal(journal_dir)
        for record_batch in record_batches:
            attempts = [
                attempt
                for batch in record_batch.to_pylist()
                for attempt in load_or_send_batch(batch, journal)
            ]
            yield pa.RecordBatch.from_pylist(attempts, _ATTEMPT_SCHEMA)

    pairs = F.col("pairs")
    requests_df = batches.select(
        "batch_id", prompt(pairs).alias("prompt"), F.array_size(pairs).alias("n_pairs")
    )
    n_tasks = policy.n_tasks(batches.sparkSession)
    partitioned_df = requests_df.repartitionById(
        n_tasks, (F.col("batch_id") % n_tasks).cast("int")
    )
    return partitioned_df.mapInArrow(
        classify_partition, from_arrow_schema(_ATTEMPT_SCHEMA)
    )
