"""Export the denormalized table used by the dashboard."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fitgrade.operators.populations import dashboard_rows
from fitgrade.plans.score import get_current_scores
from fitgrade.profiles import VEHICLES, Profile
from fitgrade.sources.csv_export import publish_csv
from fitgrade.sources.scratch import materialize
from fitgrade.sources.store import Store
from fitgrade.sources.tables import VEHICLE_TABLE

log = logging.getLogger(__name__)

DASHBOARD_FILE_NAME = "dashboard.csv"


@dataclass(frozen=True)
class ExportReport:
    """Output path, row count and rows of a CSV export."""

    path: str
    n_rows: int
    rows: DataFrame = field(repr=False)


def write_dashboard(
    store: Store, output: str, single_file: bool = False, profile: Profile = VEHICLES
) -> ExportReport:
    """Write the rated, scored vehicles in the main segments as CSV, sorted by model year.

    The export is published to ``<output>/dashboard.csv`` as a directory of CSV files, or as one file if
    ``single_file`` is set. The previous export is replaced only after the new one is complete.
    """
    observation = Observation()
    extract = dashboard_rows(
        store.read(VEHICLE_TABLE), get_current_scores(store, profile), profile
    )
    rows = materialize(
        extract.observe(observation, F.count("*").alias("n")), "dashboard"
    )
    # Including vehicle_id in the sort key also lets a large year be split across several files.
    path = publish_csv(
        rows,
        output,
        DASHBOARD_FILE_NAME,
        [F.asc_nulls_last(profile.year), "vehicle_id"],
        single_file,
    )
    report = ExportReport(path, observation.get["n"], rows)
    log.info("%s", report)
    return report
