"""Populate the label cache from label files and logged replies, without calling a classifier.

Both jobs are insert-only: they add uncached pairs and never update existing labels.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fitgrade.operators.pairs import filter_uncached_pairs
from fitgrade.operators.replies import get_answered_pairs, get_earliest_labels
from fitgrade.profiles import Profile
from fitgrade.session import run_concurrently
from fitgrade.sources.label_files import (
    summarize_file_problems,
    parse_label_entries,
    deduplicate_labels,
    normalize_feature_names,
)
from fitgrade.sources.scratch import materialize
from fitgrade.sources.store import Store, WriteResult
from fitgrade.sources.tables import (
    LABEL_BATCHES_TABLE,
    LABEL_CACHE_TABLE,
    LABEL_FILE_PROBLEMS_TABLE,
    LABEL_REPLIES_TABLE,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportReport:
    """Counts of rejected files and skipped entries, plus the added labels with their ``file_id``."""

    n_rejected_files: int
    n_skipped_entries: int
    n_added: int
    added: DataFrame = field(repr=False)


@dataclass(frozen=True)
class MergeReport:
    """Number of labels added and the cache size after the merge."""

    n_added: int
    n_cached: int


def add_labels(store: Store, labels: DataFrame) -> WriteResult:
    """Append labels for uncached pairs to the cache. Expects one label per pair."""
    return store.append(
        LABEL_CACHE_TABLE,
        filter_uncached_pairs(labels, store.read_or_empty(LABEL_CACHE_TABLE)),
    )


def import_labels(
    store: Store, documents: DataFrame, header_profile: Profile | None = None
) -> ImportReport:
    """Import valid labels from the JSON documents returned by ``sources.label_files.read_label_files``.

    Files that were rejected or had entries skipped are recorded in ``cache_file_problems``. If ``header_profile``
    is given, feature names are treated as that profile's CSV headers and normalized. Otherwise they are unchanged.
    """
    entries = parse_label_entries(documents)
    if header_profile:
        entries = normalize_feature_names(entries, header_profile)
    observation = Observation()
    metrics = [
        F.count_if(F.col("problem") == name).alias(name)
        for name in ("rejected_file", "skipped_entry")
    ]
    entries = materialize(entries.observe(observation, *metrics), "entries")
    write_result, _ = run_concurrently(
        store.spark,
        lambda: add_labels(store, deduplicate_labels(entries)),
        lambda: store.replace(
            LABEL_FILE_PROBLEMS_TABLE, summarize_file_problems(entries)
        ),
    )
    report = ImportReport(
        observation.get["rejected_file"],
        observation.get["skipped_entry"],
        write_result.n_rows,
        write_result.rows,
    )
    log.info("%s", report)
    return report


def merge_replies(store: Store, after_id: int | None = None) -> MergeReport:
    """Merge labels from the reply log into the cache, limited to batch ids above ``after_id`` if given."""
    batch_filter = F.lit(True) if after_id is None else F.col("batch_id") > after_id
    answered_pairs = get_answered_pairs(
        *(
            store.read_or_empty(table).filter(batch_filter)
            for table in (LABEL_REPLIES_TABLE, LABEL_BATCHES_TABLE)
        )
    )
    write_result = add_labels(store, get_earliest_labels(answered_pairs))
    report = MergeReport(write_result.n_rows, store.read(LABEL_CACHE_TABLE).count())
    log.info("%s", report)
    return report
