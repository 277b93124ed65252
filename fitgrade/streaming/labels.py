"""Streaming jobs that label new equipment texts and monitor classifier reply health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgrade.classifiers.protocol import Classifier
from fitgrade.classifiers.requests import DEFAULT_POLICY, RequestPolicy
from fitgrade.operators.levels import filter_by_features
from fitgrade.operators.pairs import filter_residual_pairs
from fitgrade.operators.replies import aggregate_hourly_health, validate_replies
from fitgrade.plans.label import parse_features, label_pairs
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.scratch import materialize
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    REPLY_VERDICTS_TABLE,
    LABEL_BATCHES_TABLE,
    PAIR_KEY,
    REPLY_HEALTH_TABLE,
)
from fitgrade.streaming.sinks import Sink, run_sinks


def label_equipment_stream(
    store: Store,
    equipment: DataFrame,
    classifier: Classifier,
    features: str | Sequence[str] | None = None,
    policy: RequestPolicy = DEFAULT_POLICY,
    every: str | None = None,
    profile: Profile = VEHICLES,
) -> None:
    """Label the texts that cannot be parsed in a stream of equipment rows.

    The persisted label cache is the only state: cached pairs are never sent to the classifier, even after a restart.
    """
    residual_pairs = filter_residual_pairs(
        filter_by_features(equipment, parse_features(features, profile)), profile
    ).select(PAIR_KEY)
    sink = Sink(
        "new_texts",
        residual_pairs,
        lambda pairs, _: label_pairs(store, pairs.distinct(), classifier, policy),
    )
    run_sinks(store, sink, every=every)


def maintain_reply_health(
    store: Store, replies: DataFrame, every: str | None = None
) -> None:
    """Incrementally update the hourly ``reply_health`` table, counting each reply once even if late or redelivered.

    Verdicts are stored in ``judged_replies``, and each micro-batch only counts reply ids not yet in that table.
    Unlike streaming state, the table needs no watermark, and bursts of redeliveries are deduplicated before the
    shuffle. Replies are validated against the requests in the store at the time they arrive.
    """

    def update_health(batch_df: DataFrame, tag: str) -> None:
        distinct_replies = materialize(batch_df.distinct(), "replies")
        existing_verdicts = store.read_or_empty(
            REPLY_VERDICTS_TABLE, matching=distinct_replies.select("reply_id")
        )
        requests = store.read_or_empty(
            LABEL_BATCHES_TABLE, matching=distinct_replies.select("batch_id")
        )
        new_verdicts = validate_replies(
            distinct_replies.join(existing_verdicts, "reply_id", "left_anti"), requests
        )
        store.append(
            REPLY_VERDICTS_TABLE,
            new_verdicts.select("reply_id", "replied_at", "attempt", "verdict"),
            tag,
        )
        batch_counts = aggregate_hourly_health(
            store.appended(REPLY_VERDICTS_TABLE, tag)
        )
        combined_counts = batch_counts.unionByName(
            store.read_or_empty(
                REPLY_HEALTH_TABLE, matching=batch_counts.select("hour_start")
            )
        )
        totals = combined_counts.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in batch_counts.columns[1:])
        )
        store.upsert(REPLY_HEALTH_TABLE, totals, tag=tag)

    run_sinks(store, Sink("reply_health", replies, update_health), every=every)
