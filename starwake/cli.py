"""Command-line interface, with one subcommand per scheduled or ad hoc job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame

from starwake import schemas
from starwake.days import NotEnoughData, day_range
from starwake.ml.explain import score_contributions
from starwake.ml.registry import ModelNotFoundError, Registry
from starwake.operators import serving
from starwake.operators.audit import calendar_report, get_source_events
from starwake.operators.profiling import label_profile
from starwake.operators.sketches import reach
from starwake.plans import experiments, features, ingest, scoring, training
from starwake.plans.export import export_parquet
from starwake.plans.loading import (
    TABLE_IMPORTERS,
    import_gold_folders,
    import_silver_folders,
    import_tables,
)
from starwake.rules import FLAG_THRESHOLD, LABELS, RETENTION_DAYS, SEED
from starwake.session import build_session, scratch_removed, create_small_dataframe
from starwake.sources.bronze import SourceUnreachableError
from starwake.sources.lake import Lake
from starwake.streaming.feeds import Inbox, run_available_now
from starwake.streaming.ingest import gold_stream, star_window_stream
from starwake.streaming.momentum import feature_stream, label_stream
from starwake.streaming.scoring import alert_stream, score_stream

log = logging.getLogger("starwake")

_Arguments = argparse.Namespace
_CommandHandler = Callable[[Lake, _Arguments], DataFrame | None]

_ROWS_PER_PAGE = 500

# Maps each stream name to its builder function and the schema of its Parquet input.
_STREAMS = {
    "gold": (gold_stream, schemas.SILVER),
    "star-windows": (star_window_stream, schemas.SILVER),
    "features": (feature_stream, schemas.GOLD),
    "labels": (label_stream, schemas.GOLD),
    "alerts": (alert_stream, schemas.MODEL_INPUT),
    "scores": (score_stream, schemas.MODEL_INPUT),
}

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_OPTION = {"action": "store_true"}
_OPTIONS = {
    "first": {"type": date.fromisoformat, "help": "the first day, as YYYY-MM-DD"},
    "last": {"type": date.fromisoformat, "help": "the last day, included"},
    "label": {"choices": LABELS},
    "stream": {"choices": _STREAMS},
    "tables": {"choices": TABLE_IMPORTERS, "nargs": "+"},
    "models": {"nargs": "+", "help": "saved model names"},
    "repo_id": {"type": int},
    "--first": _DATE_OPTION | {"help": "default: from the beginning"},
    "--last": _DATE_OPTION | {"help": "default: to the end"},
    "--day": _DATE_OPTION | {"help": "default: the latest"},
    "--as-of": _DATE_OPTION
    | {"help": "the day on which the job runs; default: today in UTC"},
    "--source": {
        "required": True,
        "help": "the folder or HTTP address that serves the hourly files",
    },
    "--input": {"required": True, "help": "the folder to read"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--keep-days": {"type": int, "default": RETENTION_DAYS},
    "--days-per-commit": {"type": int, "default": ingest.DAYS_PER_COMMIT},
    "--resume": _FLAG_OPTION
    | {"help": "pass over the days that the last backfill of this range committed"},
    "--seed": {"type": int, "default": SEED},
    "--keep-evidence": _FLAG_OPTION
    | {"help": "store faulty lines and reach summaries before staging is cleared"},
    "--trending": _FLAG_OPTION | {"help": "score with the trending model too"},
    "--stored-features": _FLAG_OPTION
    | {"help": "label the features table instead of computing features from gold"},
    "--if-better": _FLAG_OPTION
    | {
        "help": "save the new model only if it beats the current one, and expire nothing"
    },
    "--cards": _FLAG_OPTION
    | {"help": "show links and formatted figures instead of raw values"},
    "--follow": _FLAG_OPTION
    | {"help": "keep running instead of stopping once caught up"},
    "--view": {"choices": ("counts", "viral", "trending", "hot"), "default": "viral"},
    "--sort-by": {"choices": serving.VIRAL_SORT_COLUMNS, "default": "viral_prob"},
    "--stars": {
        "type": int,
        "nargs": 2,
        "default": (0, None),
        "metavar": ("MIN", "MAX"),
    },
    "--forks": {
        "type": int,
        "nargs": 2,
        "default": (0, None),
        "metavar": ("MIN", "MAX"),
    },
    "--threshold": {"type": float, "default": FLAG_THRESHOLD},
}

_COMMANDS: dict[str, tuple[_CommandHandler, Sequence[str]]] = {}


def _register_command(
    name: str, *options: str
) -> Callable[[_CommandHandler], _CommandHandler]:
    def register(handler: _CommandHandler) -> _CommandHandler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("daily", "--source", "--as-of", "--trending", "--keep-evidence")
def _run_daily(lake: Lake, args: _Arguments) -> None:
    """Ingest yesterday's data and publish its predictions."""
    scoring.run_daily(lake, args.source, args.as_of, args.trending, args.keep_evidence)


@_register_command("ingest", "--source", "--as-of", "--keep-evidence")
def _ingest(lake: Lake, args: _Arguments) -> None:
    """Ingest yesterday's archive files into gold."""
    ingest.ingest_yesterday(lake, args.source, args.as_of, args.keep_evidence)


@_register_command(
    "backfill",
    "first",
    "last",
    "--source",
    "--keep-evidence",
    "--days-per-commit",
    "--resume",
)
def _backfill(lake: Lake, args: _Arguments) -> None:
    """Backfill gold from the archive files for a date range."""
    commit_options = {"days_per_commit": args.days_per_commit, "resume": args.resume}
    ingest.ingest_days(
        lake, args.source, args.first, args.last, args.keep_evidence, **commit_options
    )


@_register_command("start", "first", "--source", "--as-of", "--seed")
def _bootstrap(lake: Lake, args: _Arguments) -> None:
    """Backfill up to yesterday, train a viral model and publish its first predictions."""
    scoring.bootstrap_from_archive(lake, args.source, args.first, args.as_of, args.seed)


@_register_command("land", "first", "last", "--source")
def _ingest_bronze(lake: Lake, args: _Arguments) -> DataFrame:
    """Copy archive files to bronze without running downstream steps."""
    return ingest.land_hours(lake, args.source, args.first, args.last)


@_register_command("audit-hours", "first", "last")
def _audit_hours(lake: Lake, args: _Arguments) -> DataFrame:
    """Show which hourly bronze files are missing, corrupt or readable."""
    return ingest.audit_hours(lake, args.first, args.last).orderBy(
        "archive_date", "archive_hour"
    )


@_register_command("silver", "first", "last")
def _build_silver(lake: Lake, args: _Arguments) -> None:
    """Parse bronze into silver."""
    ingest.bronze_to_silver(lake, day_range(args.first, args.last))


@_register_command("events", "repo_id", "--day")
def _show_events(lake: Lake, args: _Arguments) -> DataFrame:
    """Show the silver events for one repository and date."""
    return get_source_events(lake.silver.read(), args.day, args.repo_id).orderBy(
        "archive_hour", "event_seq"
    )


@_register_command("recount", "--first", "--last")
def _rebuild_gold(lake: Lake, args: _Arguments) -> None:
    """Rebuild gold from silver."""
    ingest.recompute_gold(lake, lake.silver.read(), args.first, args.last)


@_register_command("resume")
def _resume_ingest(lake: Lake, args: _Arguments) -> DataFrame:
    """Resume an ingest that was interrupted between silver and gold."""
    return ingest.recover_gold(lake).orderBy("archive_date")


@_register_command("reach")
def _show_distinct_counts(lake: Lake, args: _Arguments) -> DataFrame:
    """Show distinct repositories and actors per day and week, for days ingested with --keep-evidence."""
    return reach(lake.reach.read()).orderBy("archive_date")


@_register_command("calendar")
def _show_calendar(lake: Lake, args: _Arguments) -> DataFrame:
    """Show gold's date coverage, gaps and dates eligible for training."""
    return calendar_report(lake.gold.read())


@_register_command("expire", "--as-of", "--keep-days")
def _expire_gold(lake: Lake, args: _Arguments) -> DataFrame:
    """Delete gold data older than the retention period."""
    return ingest.expire_gold_with_report(lake, args.as_of, args.keep_days)


@_register_command("retired")
def _list_unused_folders(lake: Lake, args: _Arguments) -> None:
    """List folders that are no longer referenced by any table."""
    for folder in lake.retired_folders():
        print(folder)


@_register_command("import", "tables", "--input")
def _import(lake: Lake, args: _Arguments) -> None:
    """Load exported Parquet tables into the lake."""
    import_tables(lake, args.input, *args.tables)


@_register_command("import-gold", "--input")
def _import_gold(lake: Lake, args: _Arguments) -> None:
    """Load daily counts from year=/month=/day= partitions into gold."""
    import_gold_folders(lake, args.input)


@_register_command("import-silver", "--input", "--first", "--last")
def _import_silver(lake: Lake, args: _Arguments) -> DataFrame:
    """Aggregate events from year=/month=/day= partitions into gold."""
    return import_silver_folders(lake, args.input, args.first, args.last)


@_register_command("export", "--output")
def _export(lake: Lake, args: _Arguments) -> None:
    """Export gold and the predictions as plain Parquet at fixed paths."""
    export_parquet(lake, args.output)


@_register_command("features", "--first", "--last")
def _build_features(lake: Lake, args: _Arguments) -> None:
    """Overwrite the features table from gold."""
    features.build_features(lake, lake.gold.read(), args.first, args.last)


@_register_command("refresh", "first", "last")
def _refresh_features(lake: Lake, args: _Arguments) -> DataFrame:
    """Merge changes from reprocessed gold dates into the features table."""
    changes = features.refresh_days(lake, day_range(args.first, args.last))
    return (
        changes.groupBy("archive_date", "change")
        .count()
        .orderBy("archive_date", "change")
    )


@_register_command("label", "--stored-features")
def _build_training_table(lake: Lake, args: _Arguments) -> None:
    """Overwrite the training table."""
    features.build_training(
        lake, lake.gold.read(), lake.features.read() if args.stored_features else None
    )


@_register_command("profile")
def _profile(lake: Lake, args: _Arguments) -> DataFrame:
    """Show the training table's size and class balance."""
    return label_profile(lake.training.read())


@_register_command("train", "label", "--seed")
def _train(lake: Lake, args: _Arguments) -> DataFrame:
    """Train a neural network on the training table and save it as the label's unversioned model."""
    return training.train_and_save_network(
        lake, lake.training.read(), args.label, args.seed
    ).report


@_register_command("train-trees", "--seed")
def _train_trees(lake: Lake, args: _Arguments) -> DataFrame:
    """Train and save boosted trees for the trending label."""
    return training.train_and_save_trending_trees(
        lake, lake.training.read(), args.seed
    ).report


@_register_command("leaderboard", "label", "--seed")
def _leaderboard(lake: Lake, args: _Arguments) -> DataFrame:
    """Compare all classifiers and feature scaling methods on the training table."""
    return experiments.leaderboard(lake.training.read(), args.label, seed=args.seed)


@_register_command("retrain", "--as-of", "--if-better", "--seed")
def _retrain(lake: Lake, args: _Arguments) -> None:
    """Train a new viral model version on gold, promote it and expire old gold data."""
    if args.if_better:
        training.retrain_and_promote(lake, lake.gold.read(), args.as_of, seed=args.seed)
    else:
        training.retrain(lake, args.as_of, args.seed)


@_register_command("compare", "models")
def _compare(lake: Lake, args: _Arguments) -> DataFrame:
    """Compare saved viral models on the training table."""
    return scoring.compare_versions(
        lake.training.read(), Registry(lake.networks.read()), args.models
    )


@_register_command("rank-labelled")
def _rank_labelled(lake: Lake, args: _Arguments) -> DataFrame:
    """Rank the training rows by the latest viral model's score."""
    return scoring.rank_labelled(
        lake.training.read(), Registry(lake.networks.read())
    ).orderBy("rank")


@_register_command("explain", "--threshold")
def _explain(lake: Lake, args: _Arguments) -> DataFrame:
    """Show feature contributions to the score of each flagged prediction."""
    network = Registry(lake.networks.read()).load_latest("viral")
    return score_contributions(lake.predictions.read(), network, args.threshold)


@_register_command("backtest")
def _backtest(lake: Lake, args: _Arguments) -> DataFrame:
    """Replay daily scoring over gold."""
    return scoring.backtest(lake.gold.read(), Registry(lake.networks.read())).orderBy(
        "archive_date"
    )


@_register_command("predict", "--as-of", "--trending")
def _predict(lake: Lake, args: _Arguments) -> None:
    """Score yesterday's data and publish the predictions."""
    scoring.predict_yesterday(lake, args.as_of, args.trending)


@_register_command(
    "show", "--view", "--sort-by", "--stars", "--forks", "--threshold", "--cards"
)
def _show(lake: Lake, args: _Arguments) -> DataFrame:
    """Show KPIs or a top-N list from the published predictions."""
    predictions = lake.predictions.read()
    filters = serving.Filters(*args.stars, *args.forks, args.threshold)
    if args.view == "counts":
        return serving.compute_kpis(predictions, filters)
    view_builders = {
        "viral": partial(serving.viral_list, sort_by=args.sort_by),
        "trending": serving.trending_list,
        "hot": serving.hot_list,
    }
    ranked_df = view_builders[args.view](predictions, filters)
    return serving.cards(ranked_df, "rank") if args.cards else ranked_df


@_register_command("deliver", "first", "last", "--output")
def _deliver_to_streams(lake: Lake, args: _Arguments) -> None:
    """Publish full days of gold for the features and labels streams, which read them with --input 'OUTPUT/from-*'."""
    days = day_range(args.first, args.last)
    Inbox(lake.spark, args.output).deliver(lake.gold.read(days), days)


@_register_command("stream", "stream", "--input", "--follow")
def _stream(lake: Lake, args: _Arguments) -> None:
    """Run a streaming query that updates a table from a folder of incoming Parquet files."""
    build_stream, schema = _STREAMS[args.stream]
    writer = build_stream(
        lake.spark.readStream.schema(schema).parquet(args.input), lake
    )
    if args.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starwake", description="Find the repositories that are about to take off."
    )
    parser.add_argument(
        "--lake",
        required=True,
        help="the storage folder, on any file system that Spark can reach",
    )
    parser.add_argument(
        "--save-report",
        metavar="FOLDER",
        help="write the report to a new Parquet folder, unprinted",
    )
    parser.set_defaults(first=None, last=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, as_of=datetime.now(UTC).date())
    return parser


def _print(report: DataFrame) -> None:
    """Print all rows one page at a time, to avoid collecting the whole report on the driver."""
    display_df = report.select(
        *(report[name].cast("string") for name in report.columns)
    )
    rows = display_df.toLocalIterator()
    for page in iter(lambda: list(islice(rows, _ROWS_PER_PAGE)), []):
        create_small_dataframe(report.sparkSession, page, display_df.schema).show(
            len(page), truncate=False
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print or save its report if it has one, and return the exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.first and args.last and args.last < args.first:
        parser.error("the last day comes before the first")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    with scratch_removed(spark):
        try:
            report = args.run(Lake(spark, args.lake), args)
        except (
            NotEnoughData,
            ModelNotFoundError,
            SourceUnreachableError,
            FileNotFoundError,
        ) as exc:
            log.error("%s", exc)
            return 1
        if report is not None and args.save_report:
            report.write.parquet(args.save_report)
        elif report is not None:
            _print(report)
    return 0
