"""Run the jobs from the command line: ``python -m fitgrade <job> --help``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fitgrade.classifiers.chat import ChatClassifier
from fitgrade.classifiers.offline import guess_by_initial
from fitgrade.classifiers.requests import METERED_POLICY
from fitgrade.operators.replies import get_answered_pairs, get_earliest_labels
from fitgrade.plans import (
    cache,
    correct,
    export,
    label,
    load,
    refresh,
    report,
    score,
    sync,
    train,
    update,
)
from fitgrade.profiles import VEHICLES
from fitgrade.queries import (
    analysis,
    deliveries,
    labelling,
    modelling,
    scoring,
    streams,
    texts,
)
from fitgrade.session import build_session
from fitgrade.sources.csv_delivery import DeliveryError
from fitgrade.sources.label_files import read_label_files, write_label_files
from fitgrade.sources.store import Store
from fitgrade.sources.tables import (
    CHANGES_TABLE,
    EQUIPMENT_TABLE,
    LABEL_BATCHES_TABLE,
    LABEL_CACHE_TABLE,
    LABEL_REPLIES_TABLE,
    RAW_VEHICLES_TABLE,
    SCORE_TABLE,
    VEHICLE_TABLE,
    read_parquet,
    read_table,
    stream_table,
)
from fitgrade.streaming.deliveries import stream_csv_deliveries
from fitgrade.streaming.findings import maintain_era_correlation, maintain_rating_trend
from fitgrade.streaming.labels import label_equipment_stream, maintain_reply_health
from fitgrade.streaming.scores import apply_correction_stream, score_equipment_stream

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            deliveries,
            texts,
            labelling,
            scoring,
            analysis,
            modelling,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show_dataframes(args: Namespace, *dfs: DataFrame) -> None:
    for df in dfs:
        df.show(args.rows, truncate=60)


def _build_labelling_kwargs(store: Store, args: Namespace) -> dict:
    return {
        "classifier": (
            guess_by_initial
            if args.offline
            else ChatClassifier.from_session(store.spark)
        ),
        "features": args.features,
        "policy": replace(
            METERED_POLICY,
            concurrency=args.concurrency,
            give_up_after=args.give_up_after,
        ),
        "profile": args.profile,
    }


def _copy(store: Store, args: Namespace) -> None:
    """Create tables as shallow clones of plain Parquet tables, without copying any data."""
    store.copy_from(args.folder, *args.tables)


def _load(store: Store, args: Namespace) -> None:
    """Overwrite the vehicle and equipment tables with a cleaned CSV delivery."""
    print(load.load_csv(store, args.source, args.profile))


def _append(store: Store, args: Namespace) -> None:
    """Append a cleaned CSV delivery, unless one with the same name is already loaded."""
    print(load.append_csv(store, args.source, args.name, args.profile))


def _sync(store: Store, args: Namespace) -> None:
    """Sync the store with a new full snapshot of its CSV source. Unchanged vehicles keep their ids."""
    print(sync.sync_csv(store, args.source, args.profile))


def _update(store: Store, args: Namespace) -> None:
    """Ingest new vehicles, corrections and labels, update the scores and republish the dashboard."""
    spark = store.spark
    log_tables = (LABEL_REPLIES_TABLE, LABEL_BATCHES_TABLE)
    inputs = update.Arrivals(
        delivery=args.delivery
        and read_parquet(spark, RAW_VEHICLES_TABLE, args.delivery),
        changes=args.changes and read_parquet(spark, CHANGES_TABLE, args.changes),
        labels=args.log
        and get_earliest_labels(
            get_answered_pairs(
                *(read_table(spark, args.log, name) for name in log_tables)
            )
        ),
    )
    print(
        update.update_and_publish(
            store, inputs, args.output, args.single_file, args.profile
        )
    )


def _import_labels(store: Store, args: Namespace) -> None:
    """Import JSON label files into the label cache."""
    print(
        cache.import_labels(
            store, read_label_files(store.spark, *args.paths), args.profile
        )
    )


def _export_labels(store: Store, args: Namespace) -> None:
    """Export the label cache as JSON label files to a new directory."""
    write_label_files(store.read(LABEL_CACHE_TABLE), args.output)


def _validate(store: Store, args: Namespace) -> None:
    """Validate the classifier against the levels assigned by the keyword rules."""
    result = label.validate(
        store, sample_size=args.sample_size, **_build_labelling_kwargs(store, args)
    )
    _show_dataframes(args, result.disagreements)
    print(result)


def _label(store: Store, args: Namespace) -> None:
    """Use the classifier to label texts that match no keyword rule."""
    print(label.label_residual(store, **_build_labelling_kwargs(store, args)))


def _merge_replies(store: Store, args: Namespace) -> None:
    """Backfill the label cache from the reply log, without calling the classifier."""
    print(cache.merge_replies(store))


def _score(store: Store, args: Namespace) -> None:
    """Rebuild the levels and scores from the rules and the cached labels."""
    print(score.build_scores(store, args.profile))


def _rescore(store: Store, args: Namespace) -> None:
    """Incrementally update the levels and scores affected by new labels."""
    print(score.apply_new_labels(store, args.profile))


def _correct(store: Store, args: Namespace) -> None:
    """Apply a Parquet table of corrections to the equipment table, and update the scores if they exist."""
    changes = read_parquet(store.spark, CHANGES_TABLE, args.changes)
    if store.has(SCORE_TABLE):
        print(correct.correct_and_rescore(store, changes, args.profile))
    else:
        print(correct.apply_changes(store, changes))


def _export(store: Store, args: Namespace) -> None:
    """Publish the dashboard as dashboard.csv in a folder."""
    print(export.write_dashboard(store, args.output, args.single_file, args.profile))


def _report(store: Store, args: Namespace) -> None:
    """Write the trend and correlation report, and show the correlations."""
    _show_dataframes(
        args,
        report.write_report(store, args.profile).filter("section LIKE '%correlation'"),
    )


def _train(store: Store, args: Namespace) -> None:
    """Train, evaluate and save both rating models."""
    result = train.train_models(store, profile=args.profile)
    _show_dataframes(args, result.comparison, result.coefficients, result.importances)
    print("Saved the models in", train.save_models(store, result.models))


def _predict(store: Store, args: Namespace) -> None:
    """Predict ratings for untested vehicles with the most recently trained models."""
    _show_dataframes(args, train.predict_ratings(store, args.profile))


def _refresh(store: Store, args: Namespace) -> None:
    """Run the full pipeline on a CSV delivery. Reuse a run name to resume that run."""
    executed_stages = refresh.refresh(
        store, args.source, args.name, args.output, profile=args.profile
    )
    print("Stages run:", ", ".join(executed_stages) or "none")


def _follow(store: Store, args: Namespace) -> None:
    """Run a streaming job that updates the store from new files in a directory."""

    def read_stream(table: str) -> DataFrame:
        return stream_table(store.spark, args.folder, table)

    interval, profile = args.every, args.profile
    {
        "csv": lambda: stream_csv_deliveries(
            store, args.folder, every=interval, profile=profile
        ),
        "texts": lambda: label_equipment_stream(
            store,
            read_stream(EQUIPMENT_TABLE),
            every=interval,
            **_build_labelling_kwargs(store, args),
        ),
        "replies": lambda: maintain_reply_health(
            store, read_stream(LABEL_REPLIES_TABLE), interval
        ),
        "equipment": lambda: score_equipment_stream(
            store, read_stream(EQUIPMENT_TABLE), interval, profile
        ),
        "corrections": lambda: apply_correction_stream(
            store, read_stream(CHANGES_TABLE), interval, profile
        ),
        "trend": lambda: maintain_rating_trend(
            store, read_stream(VEHICLE_TABLE), interval, profile
        ),
        "correlation": lambda: maintain_era_correlation(
            store, read_stream(VEHICLE_TABLE), interval, profile
        ),
    }[args.stream]()


def _compact(store: Store, args: Namespace) -> None:
    """Compact a table and list the data directories that are no longer needed."""
    store.compact(args.table)
    print("\n".join(store.superseded(args.table)))


def _show_table(store: Store, args: Namespace) -> None:
    """Show a stored table."""
    _show_dataframes(args, store.read(args.table))


def _parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to show"
    )
    store_parser = ArgumentParser(add_help=False, parents=[common_parser])
    store_parser.add_argument("store", help="the store's folder")
    store_parser.add_argument(
        "--agency", help="what the rating agency's columns start with in the files"
    )
    labelling_parser = ArgumentParser(add_help=False)
    labelling_parser.add_argument(
        "--features",
        type=str.lower,
        help="comma-separated features; the core ones by default",
    )
    labelling_parser.add_argument(
        "--concurrency",
        type=int,
        default=METERED_POLICY.concurrency,
        help="requests at once",
    )
    labelling_parser.add_argument(
        "--give-up-after",
        type=int,
        help="stop after so many portions in a row without a label",
    )
    labelling_parser.add_argument(
        "--offline",
        action="store_true",
        help="cache first-letter guesses; for trial stores only",
    )

    parser = ArgumentParser(
        prog="fitgrade",
        description="Grade vehicle equipment and relate it to crash ratings.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable[[Store, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[store_parser, *parents],
        )
        command.set_defaults(run=handler)
        return command

    csv_help = "a file or folder of headed CSV files"
    command = add_job("copy", _copy)
    command.add_argument("folder", help="a folder of <table>.parquet")
    command.add_argument("tables", nargs="+")
    add_job("load", _load).add_argument("source", help=csv_help)
    command = add_job("append", _append)
    command.add_argument("source", help=csv_help)
    command.add_argument("name", help="the delivery's name")
    add_job("sync", _sync).add_argument("source", help=csv_help)
    command = add_job("update", _update)
    command.add_argument("output", help="the dashboard's folder")
    command.add_argument(
        "--delivery", help="a Parquet table of typed rows, in order of row_no"
    )
    command.add_argument("--changes", help="a Parquet table of corrections")
    command.add_argument(
        "--log", help="a folder with label_batches.parquet and label_replies.parquet"
    )
    command.add_argument("--single-file", action="store_true")
    add_job("import-labels", _import_labels).add_argument(
        "paths", nargs="+", help="files or folders, oldest first"
    )
    add_job("export-labels", _export_labels).add_argument("output")
    add_job("validate", _validate, labelling_parser).add_argument(
        "--sample-size", type=int, default=40
    )
    add_job("label", _label, labelling_parser)
    add_job("merge-replies", _merge_replies)
    add_job("score", _score)
    add_job("rescore", _rescore)
    add_job("correct", _correct).add_argument("changes")
    command = add_job("export", _export)
    command.add_argument("output")
    command.add_argument("--single-file", action="store_true")
    add_job("report", _report)
    add_job("train", _train)
    add_job("predict", _predict)
    command = add_job("refresh", _refresh)
    command.add_argument("source", help=csv_help)
    command.add_argument("name", help="the run's name")
    command.add_argument(
        "--output", help="where the dashboard goes; inside the store by default"
    )
    command = add_job("follow", _follow, labelling_parser)
    command.add_argument(
        "stream",
        choices=[
            "csv",
            "texts",
            "replies",
            "equipment",
            "corrections",
            "trend",
            "correlation",
        ],
    )
    command.add_argument(
        "folder", help="the folder of CSV files, or the one that holds <table>.parquet"
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    add_job("compact", _compact).add_argument("table")
    add_job("show", _show_table).add_argument("table")

    command = subparsers.add_parser(
        "query",
        help="Run one query on a folder of Parquet tables.",
        parents=[common_parser],
    )
    command.add_argument(
        "query", choices=sorted(all_queries()), metavar="query", help="%(choices)s"
    )
    command.add_argument("folder")
    command.add_argument(
        "--output", help="write the result as Parquet into this new folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fitgrade").setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    if "run" in args:
        args.profile = VEHICLES.with_agency(args.agency) if args.agency else VEHICLES
        try:
            args.run(Store(spark, args.store), args)
        except (DeliveryError, FileNotFoundError, label.LabellingFailed) as error:
            raise SystemExit(f"fitgrade: {error}") from error
    elif args.output:
        all_queries()[args.query](spark, args.folder).write.parquet(args.output)
    else:
        _show_dataframes(args, all_queries()[args.query](spark, args.folder))
