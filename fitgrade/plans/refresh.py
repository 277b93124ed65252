"""Resumable end-to-end pipeline from raw CSV to analysis results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from fitgrade.models.forest import DEFAULT_FOREST, ForestSettings
from fitgrade.plans.export import write_dashboard
from fitgrade.plans.load import load_csv
from fitgrade.plans.report import write_report
from fitgrade.plans.score import build_scores
from fitgrade.plans.train import train_models
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.session import run_concurrently
from fitgrade.sources import files
from fitgrade.sources.store import Store

log = logging.getLogger(__name__)


def refresh(
    store: Store,
    source: str | DataFrame,
    run_id: str,
    output_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
    profile: Profile = VEHICLES,
) -> list[str]:
    """Load a CSV delivery, score it with the cached labels, then run the export, report and training stages.

    Each stage writes a completion marker under ``run_id``. Reuse the id to resume an interrupted run, or pass
    a new one to start over. The dashboard is written to ``output_dir``, by default the store's ``dashboard``
    directory. Returns the stages executed by this call.
    """
    executed_stages = []

    def run_stage(stage: str, job: Callable[[], object]) -> None:
        marker_path = store.path("runs", run_id, f"{stage}.done")
        if files.exists(store.spark, marker_path):
            log.info("Run %s has already finished the stage %s", run_id, stage)
            return
        job()
        files.write_text_file(store.spark, marker_path)
        executed_stages.append(stage)

    run_stage("load", partial(load_csv, store, source, profile))
    run_stage("score", partial(build_scores, store, profile))
    run_concurrently(
        store.spark,
        lambda: run_stage(
            "export",
            partial(
                write_dashboard,
                store,
                output_dir or store.path("dashboard"),
                profile=profile,
            ),
        ),
        lambda: run_stage("report", partial(write_report, store, profile)),
        lambda: run_stage("train", partial(train_models, store, settings, profile)),
    )
    return executed_stages
