"""Classify texts that the rules cannot resolve, caching labels to avoid paying for duplicate requests.

Requests and replies are logged in ``label_batches`` and ``label_replies``. The append-only ``label_cache`` table
is the source of truth for which pairs still need a label. A missing cache is treated as empty.
Each chunk's replies are journaled in the store until they are logged, so the next run can recover them.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fitgrade.classifiers.protocol import Classifier
from fitgrade.classifiers.requests import (
    DEFAULT_POLICY,
    BatchedPairs,
    RequestPolicy,
    assign_batches,
    send_batches,
    build_request_rows,
)
from fitgrade.functions.stats import level_counts
from fitgrade.functions.text import is_filled
from fitgrade.operators.levels import with_rule_level
from fitgrade.operators.pairs import head_sample, pair_counts, filter_uncached_pairs
from fitgrade.operators.replies import get_answered_pairs
from fitgrade.plans.cache import merge_replies
from fitgrade.profiles import BY_LABEL, VEHICLES, Profile
from fitgrade.sources import files
from fitgrade.sources.scratch import materialize
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    EQUIPMENT_TABLE,
    FAILED_PAIRS_TABLE,
    LABEL_COLUMNS,
    LABEL_BATCHES_TABLE,
    LABEL_CACHE_TABLE,
    LABEL_REPLIES_TABLE,
    PAIR_KEY,
    SCHEMAS,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

_JOURNAL_DIR = "label_journals"


class LabellingFailed(RuntimeError):
    """Raised when some requests exhaust their retries. Labels from successful requests are still saved."""


@dataclass(frozen=True)
class LabelRequestSummary:
    """Counts of pairs and batches sent, and the resulting cache size. Batch ids start at ``after_id + 1``."""

    n_pairs: int
    n_batches: int
    n_cached: int
    after_id: int

    @property
    def added(self) -> Column:
        """Predicate matching the label cache rows added by these batches."""
        return (
            F.col("batch_id")
            .between(self.after_id + 1, self.after_id + self.n_batches)
            .eqNullSafe(True)
        )


@dataclass(frozen=True)
class LabelReport:
    """Counts of distinct, residual (unmatched by rules) and uncached residual pairs, and the final cache size."""

    n_pairs: int
    n_residual: int
    n_uncached: int
    n_cached: int
    asked: LabelRequestSummary = field(repr=False)
    by_feature: DataFrame = field(repr=False)


@dataclass(frozen=True)
class ValidationReport:
    """Agreement rate between the classifier and the rules, plus the sampled pairs with both levels."""

    n_sample: int
    n_agree: int
    agreement_pct: float
    pairs: DataFrame = field(repr=False)

    @property
    def disagreements(self) -> DataFrame:
        return self.pairs.filter("NOT agrees").select(
            *PAIR_KEY, "rule_level", "llm_level"
        )


def parse_features(
    features: str | Sequence[str] | None, profile: Profile = VEHICLES
) -> list[str]:
    """Parse distinct feature names from a sequence or comma-separated string. ``None`` selects the core features."""
    if features is None:
        return list(profile.core_features)
    names = (
        [name.strip() for name in features.split(",")]
        if isinstance(features, str)
        else features
    )
    return list(dict.fromkeys(filter(None, names)))


def label_pairs(
    store: Store,
    pairs: DataFrame,
    classifier: Classifier,
    policy: RequestPolicy = DEFAULT_POLICY,
) -> LabelRequestSummary:
    """Send uncached pairs to the classifier and cache the returned labels. Expects distinct pairs.

    Pairs are sent in ascending order of failure count, so those that the service rejects do not block the rest.

    Raises:
        LabellingFailed: if a request never received an acceptable reply. All other requests are still sent and saved,
            unless the policy's ``give_up_after`` limit is reached. Rerun to retry the remaining pairs.
    """
    after_id, n_cached = _recover_logged_labels(store)
    batched_pairs = _batch_by_failure_count(
        store,
        filter_uncached_pairs(pairs, store.read_or_empty(LABEL_CACHE_TABLE)),
        policy.batch_size,
    )
    n_sent = n_saved = n_consecutive_failures = 0
    n_batches = policy.n_tasks(store.spark) * policy.batches_per_task
    while n_sent < batched_pairs.n_batches:
        start_time = time.monotonic()
        n_added = _label_batches(
            store,
            build_request_rows(batched_pairs.portion(n_sent, n_batches), after_id),
            classifier,
            policy,
        )
        n_sent = n_sent + n_batches
        n_batches = policy.next_portion(n_batches, time.monotonic() - start_time)
        n_saved = n_saved + n_added
        n_consecutive_failures = 0 if n_added else n_consecutive_failures + 1
        log.info("Saved labels for %d of %d pairs", n_saved, batched_pairs.n_pairs)
        if n_consecutive_failures == policy.give_up_after:
            break
    if n_saved < batched_pairs.n_pairs:
        sent_pairs = (
            store.read(LABEL_BATCHES_TABLE)
            .filter(F.col("batch_id") > after_id)
            .select(F.inline("pairs"))
        )
        store.append(
            FAILED_PAIRS_TABLE,
            filter_uncached_pairs(sent_pairs, store.read(LABEL_CACHE_TABLE)),
        )
        raise LabellingFailed(
            f"{batched_pairs.n_pairs - n_saved} of {batched_pairs.n_pairs} pairs got no label; see the table {LABEL_REPLIES_TABLE}."
        )
    return LabelRequestSummary(
        batched_pairs.n_pairs, batched_pairs.n_batches, n_cached + n_saved, after_id
    )


def label_residual(
    store: Store,
    classifier: Classifier,
    features: str | Sequence[str] | None = None,
    policy: RequestPolicy = DEFAULT_POLICY,
    profile: Profile = VEHICLES,
) -> LabelReport:
    """Label the selected features' stored texts that the rules cannot resolve. A rerun sends no new requests."""
    features = parse_features(features, profile)
    is_residual = F.col("rule_level").isNull()
    observation = Observation()
    non_blank_pairs = pair_counts(store.read(EQUIPMENT_TABLE), features).filter(
        is_filled(F.col("raw_value"))
    )
    metrics = [F.count("*").alias("all"), F.count_if(is_residual).alias("unread")]
    pairs = materialize(
        with_rule_level(non_blank_pairs, profile).observe(observation, *metrics),
        "pairs",
    )
    request_summary = label_pairs(store, pairs.filter(is_residual), classifier, policy)
    labels = store.read_or_empty(LABEL_CACHE_TABLE)
    report = LabelReport(
        n_pairs=observation.get["all"],
        n_residual=observation.get["unread"],
        n_uncached=request_summary.n_pairs,
        n_cached=request_summary.n_cached,
        asked=request_summary,
        by_feature=_summarize_by_feature(features, pairs, labels, request_summary),
    )
    log.info("%s", report)
    return report


def validate(
    store: Store,
    classifier: Classifier,
    sample_size: int = 40,
    features: str | Sequence[str] | None = None,
    policy: RequestPolicy = DEFAULT_POLICY,
    profile: Profile = VEHICLES,
) -> ValidationReport:
    """Evaluate the classifier on a sample of rule-resolved texts before using it on the residual texts.

    Cached labels are reused and new ones are cached. Each pair counts once, regardless of its row count.
    """
    pairs = pair_counts(store.read(EQUIPMENT_TABLE), parse_features(features, profile))
    sample = materialize(head_sample(pairs, sample_size, profile), "sample")
    request_summary = label_pairs(store, sample, classifier, policy)
    comparison = sample.join(store.read_or_empty(LABEL_CACHE_TABLE), PAIR_KEY).select(
        *PAIR_KEY,
        "rule_level",
        F.col("level").alias("llm_level"),
        (~request_summary.added).alias("was_cached"),
        (F.col("rule_level") == F.col("level")).alias("agrees"),
    )
    n_sample, n_agree = comparison.agg(F.count("*"), F.count_if("agrees")).first()
    report = ValidationReport(
        n_sample, n_agree, 100 * n_agree / n_sample if n_sample else 0.0, comparison
    )
    log.info("%s", report)
    return report


def _batch_by_failure_count(
    store: Store, pairs: DataFrame, batch_size: int
) -> BatchedPairs:
    if not store.has(FAILED_PAIRS_TABLE):
        return assign_batches(pairs, batch_size)
    failure_counts = (
        store.read(FAILED_PAIRS_TABLE)
        .groupBy(PAIR_KEY)
        .agg(F.count("*").alias("n_failures"))
    )
    return assign_batches(
        pairs.join(failure_counts, PAIR_KEY, "left"),
        batch_size,
        first_by=["n_failures"],
    )


def _label_batches(
    store: Store, batches: DataFrame, classifier: Classifier, policy: RequestPolicy
) -> int:
    """Log and send the batches, log their replies, cache the labels and return the number added."""
    batches = store.append(LABEL_BATCHES_TABLE, batches).rows
    journal = files.TemporaryFolder(
        store.spark,
        files.qualify_path(store.spark, store.path(_JOURNAL_DIR)),
        "journal",
    )
    journal.outlive_application()
    replies = store.append(
        LABEL_REPLIES_TABLE,
        send_batches(batches, classifier, journal.path, policy),
        _get_journal_tag(journal.path),
    ).rows
    journal.close()
    labels = get_answered_pairs(replies, batches).withColumn("source", F.lit(BY_LABEL))
    return store.append(
        LABEL_CACHE_TABLE, labels.select(*LABEL_COLUMNS, "batch_id")
    ).n_rows


def _get_journal_tag(journal_path: str) -> str:
    return journal_path.rsplit("/", 1)[1]


def _recover_logged_labels(store: Store) -> tuple[int, int]:
    """Cache any labels received by an interrupted run. Return the highest batch id in use and the cache size."""
    for journal_path in files.glob_paths(
        store.spark, store.path(_JOURNAL_DIR), "journal-*"
    ):
        if not store.has_tag(LABEL_REPLIES_TABLE, _get_journal_tag(journal_path)):
            recovered_replies = store.spark.read.json(
                files.literal(journal_path),
                SCHEMAS[LABEL_REPLIES_TABLE],
                mode="DROPMALFORMED",
            )
            # Without coalesce, Spark would launch a task and write a file for every few dozen of these small files.
            store.append(
                LABEL_REPLIES_TABLE,
                recovered_replies.coalesce(store.spark.sparkContext.defaultParallelism),
                _get_journal_tag(journal_path),
            )
    max_batch_id = F.coalesce(F.max("batch_id"), F.lit(0))
    last_cached_id, n_cached = (
        store.read_or_empty(LABEL_CACHE_TABLE).agg(max_batch_id, F.count("*")).first()
    )
    last_sent_id = (
        store.read(LABEL_BATCHES_TABLE).agg(max_batch_id).first()[0]
        if store.has(LABEL_BATCHES_TABLE)
        else 0
    )
    if last_sent_id > last_cached_id:
        n_cached = merge_replies(store, after_id=last_cached_id).n_cached
    return max(last_sent_id, last_cached_id), n_cached


def _summarize_by_feature(
    features: list[str],
    pairs: DataFrame,
    labels: DataFrame,
    request_summary: LabelRequestSummary,
) -> DataFrame:
    added_level = F.when(request_summary.added, F.col("level"))
    pair_stats = pairs.groupBy("feature").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("rule_level").isNull()).alias("n_residual"),
    )
    cache_stats = labels.groupBy("feature").agg(
        F.count(added_level).alias("n_added"),
        *level_counts(added_level),
        F.count("*").alias("n_cached_after"),
    )
    features_df = create_small_dataframe(
        pairs.sparkSession, [[name] for name in features], "feature string"
    )
    return (
        features_df.join(pair_stats, "feature", "left")
        .join(cache_stats, "feature", "left")
        .fillna(0)
    )
