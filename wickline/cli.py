"""CLI with one subcommand per job. Exits with status 1 if a job or its preconditions fail."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from importlib import import_module
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from wickline.functions.times import as_utc
from wickline.models.boosting import CAUTIOUS, STANDARD, Boosting, TooFewRowsError
from wickline.models.store import ModelStore, NoModelError
from wickline.plans import (
    cleaning,
    features,
    ingest,
    refresh,
    serving,
    training,
    validation,
)
from wickline.plans.incremental import merge_load
from wickline.plans.layout import Lake
from wickline.session import build_session
from wickline.sources.exports import PredictionExports
from wickline.sources.folders import Folder
from wickline.sources.keyed_layers import KeyedLayer
from wickline.sources.layers import Layer, NoDataError
from wickline.sources.publishing import list_stale_folders
from wickline.sources.raw_folder import read_raw_candles
from wickline.sources.tables import Tables
from wickline.streaming import candles as candle_streams
from wickline.streaming import feeds as feed_streams

log = logging.getLogger(__name__)

_MAX_SHOWN_ROWS = 100


class Run:
    """The Spark session, parsed options and resolved paths for one CLI invocation."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.as_of = as_utc(options.as_of or datetime.now(UTC))
        self.tables = Tables(spark, options.tables)
        path_overrides = {
            field.name: getattr(options, field.name) for field in fields(Lake)
        }
        self.lake = replace(
            Lake.under(options.lake), **{k: v for k, v in path_overrides.items() if v}
        )

    def settings(self, default: Boosting) -> Boosting:
        return replace(default, trees=self.options.trees or default.trees)

    def model_data(self) -> training.ModelData:
        return training.ModelData(self.spark, self.lake.features)

    def expected_assets(self) -> int:
        return (
            self.options.expected_assets or ingest.scheduled_assets(self.tables).count()
        )


def _find_query(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"wickline.queries.{module_name}"), function_name)
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


Command = Callable[[Run], bool | None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}
_OPTIONS = {
    "--trees": {
        "type": int,
        "help": "number of trees, or the ceiling for early stopping",
    },
    "--expected-assets": {
        "type": int,
        "help": "default: the number of scheduled assets",
    },
    "--model-date": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "default: all",
    },
    "--interval": {
        "help": "keep polling, such as '30 seconds'; default: catch up and end"
    },
    "--files-per-batch": {"type": int},
    "--output": {"metavar": "FOLDER", "help": "where to store the whole result"},
    "query": {
        "type": _find_query,
        "help": "module and name, such as audits.coverage_gaps",
    },
    "load": {"help": "a Parquet file or folder of raw candles"},
    "table": {"help": "the folder of a stored table"},
    "name": {"help": "an asset's name, in any case"},
    "stream": {
        "choices": ["pages", "clean", "features", "signals", "loads", "trades", "board"]
    },
}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command.__name__.strip("_").replace("_", "-")] = (command, options)
        return command

    return register


def _show(df: DataFrame) -> None:
    df.show(_MAX_SHOWN_ROWS, truncate=False)


def _show_and_check_report(report_df: DataFrame) -> bool:
    _show(report_df)
    return report_df.filter(col("status") != "ok").isEmpty()


@_register_command()
def _daily(run: Run) -> bool:
    """Ingest, clean and validate, and rebuild the features if every check passes."""
    return refresh.daily_refresh(run.tables, run.lake, run.as_of).passed


@_register_command("--trees")
def _weekly(run: Run) -> bool:
    """Refresh, then retrain with early stopping, evaluate and export predictions."""
    return refresh.weekly_retrain(
        run.tables, run.lake, run.as_of, run.settings(CAUTIOUS)
    ).passed


@_register_command("--trees")
def _rebuild(run: Run) -> bool:
    """Run all seven stages, from ingest to evaluation."""
    settings = run.settings(STANDARD), run.settings(CAUTIOUS)
    return _show_and_check_report(
        refresh.full_rebuild(run.tables, run.lake, run.as_of, *settings)
    )


@_register_command()
def _ingest(run: Run) -> None:
    """Build the raw layer from landed responses."""
    ingest.build_raw_layer(run.tables, run.lake.raw, run.lake.reports, run.as_of)


@_register_command()
def _asset_lake(run: Run) -> None:
    """Run diagnostics on landed candles and write typed rows partitioned by asset."""
    ingest.build_asset_lake(run.tables, run.lake.by_asset, run.lake.reports, run.as_of)


@_register_command()
def _clean(run: Run) -> None:
    """Build the clean layer from the raw folder."""
    cleaning.build_clean_layer(run.spark, run.lake.raw, run.lake.clean)


@_register_command("load")
def _merge(run: Run) -> None:
    """Incrementally merge a load of raw files into the clean and feature layers."""
    load_df = read_raw_candles(run.spark, run.options.load)
    assets_df = run.tables.read("assets")
    merge_load(load_df, assets_df, run.lake.clean, run.lake.features)


@_register_command()
def _quarantine(run: Run) -> None:
    """Split the raw folder into accepted and rejected candles."""
    cleaning.quarantine_bad_candles(
        run.spark, run.lake.raw, run.lake.accepted, run.lake.quarantine
    )


@_register_command()
def _expire(run: Run) -> None:
    """Remove candles older than the lookback window from the clean layer."""
    _show(cleaning.expire_old_candles(run.spark, run.lake.clean, run.as_of))


@_register_command("--expected-assets")
def _validate(run: Run) -> bool:
    """Run the data quality checks on the clean layer."""
    expected_assets = run.expected_assets()
    return validation.validate_clean_layer(
        run.spark, run.lake.clean, expected_assets, run.as_of
    ).passed


@_register_command()
def _features(run: Run) -> None:
    """Build the feature layer from the clean layer."""
    features.build_feature_layer(run.spark, run.lake.clean, run.lake.features)


@_register_command("--expected-assets")
def _publish(run: Run) -> bool:
    """Clean the raw folder, and rebuild the features if every check passes."""
    expected_assets = run.expected_assets()
    summary_df = features.publish_if_valid(
        run.spark, run.lake.raw, run.lake, expected_assets, run.as_of
    )
    _show(summary_df)
    return summary_df.first().published


@_register_command("--trees")
def _train(run: Run) -> None:
    """Cross-validate, fit and activate the price model."""
    training_args = (run.model_data(), run.lake.models, run.as_of.date())
    _show(training.train_price_model(*training_args, run.settings(STANDARD)))


@_register_command("--trees")
def _retrain(run: Run) -> None:
    """Select the number of trees by early stopping, then refit and activate the model."""
    training_args = (run.model_data(), run.lake.models, run.as_of.date())
    _show(training.retrain_calibrated_model(*training_args, run.settings(CAUTIOUS)))


@_register_command()
def _evaluate(run: Run) -> None:
    """Evaluate the active model and export its predictions."""
    _show(training.publish_evaluation(run.model_data(), run.lake))


@_register_command()
def _models(run: Run) -> bool:
    """List the stored model versions and whether each loads."""
    return _show_and_check_report(ModelStore(run.spark, run.lake.models).status())


@_register_command("--model-date")
def _metrics(run: Run) -> None:
    """Recompute error metrics from the CSV exports."""
    exports = PredictionExports(run.spark, run.lake.exports)
    _show(serving.compute_export_metrics(exports, run.options.model_date))


@_register_command()
def _score(run: Run) -> None:
    """Score every complete feature row with the active model and write the predictions."""
    serving.publish_predictions(
        run.spark, run.lake.features, run.lake.models, run.lake.predictions
    )


@_register_command()
def _signals(run: Run) -> None:
    """Publish a signal for every registered asset."""
    assets_df = run.tables.read("assets")
    serving.publish_signals(
        assets_df, run.lake.features, run.lake.models, run.lake.signals
    )


@_register_command()
def _answer(run: Run) -> None:
    """Build responses to the logged signal requests from the published signals."""
    serving.publish_request_responses(
        run.tables.read("signal_requests"), run.lake.signals, run.lake.answers
    )


@_register_command("name")
def _history(run: Run) -> None:
    """Show the latest stored features for one asset."""
    history_df = serving.read_asset_history(
        run.spark, run.lake.features, run.options.name
    )
    _show(history_df.orderBy(desc("timestamp")))


@_register_command()
def _board(run: Run) -> None:
    """Publish each feed's market board."""
    serving.publish_market_board(run.tables, run.lake.board)


@_register_command("query", "--output")
def _query(run: Run) -> None:
    """Run a predefined query on the landed tables, and show or write its result."""
    query = run.options.query
    query_kwargs = (
        {"as_of": run.as_of} if "as_of" in signature(query).parameters else {}
    )
    result_df = query(run.spark, run.tables.folder, **query_kwargs)
    _show(
        Layer(run.spark, run.options.output).replace(result_df)
        if run.options.output
        else result_df
    )


@_register_command("table")
def _fold(run: Run) -> None:
    """Compact a merged or streamed table so that its base files include all changes."""
    layer = KeyedLayer.open(run.spark, run.options.table)
    if layer is None:
        raise NoDataError(f"{run.options.table} is not a table that takes changes")
    layer.fold()


@_register_command("table")
def _unused(run: Run) -> None:
    """List folders left by a table's superseded or incomplete writes, which can be deleted."""
    for folder in list_stale_folders(Folder(run.spark, run.options.table)):
        print(folder)


@_register_command("stream", "--interval", "--files-per-batch")
def _stream(run: Run) -> None:
    """Run a streaming job that updates a table as new files land."""
    stream_args = (run.spark, f"{run.lake.streams}/{run.options.stream}")
    stream = {
        "pages": lambda: feed_streams.CandlePageStream(
            *stream_args, run.tables.read("assets")
        ),
        "trades": lambda: feed_streams.TradeCandleStream(*stream_args),
        "board": lambda: feed_streams.MarketBoardStream(*stream_args),
        "clean": lambda: candle_streams.CleanCandleStream(*stream_args),
        "features": lambda: candle_streams.FeatureStream(
            *stream_args, run.tables.read("assets")
        ),
        "loads": lambda: candle_streams.LoadMonitorStream(*stream_args),
        "signals": lambda: candle_streams.SignalStream(
            *stream_args, ModelStore(run.spark, run.lake.models).load()
        ),
    }[run.options.stream]()
    landing_path = run.tables.path(stream.source)
    stream.start(
        landing_path, run.options.interval, run.options.files_per_batch
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--tables", default="tables", help="the folder of landed tables"
    )
    common_parser.add_argument(
        "--lake", default="lake", help="the folder that holds all output"
    )
    common_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the present; default: now"
    )
    folder_group = common_parser.add_argument_group(
        "single folders, if not where --lake puts them"
    )
    for field in fields(Lake):
        folder_group.add_argument(f"--{field.name.replace('_', '-')}", metavar="FOLDER")

    parser = argparse.ArgumentParser(
        prog="wickline", description="Market time series on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (command, options) in _COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit status, building a session if `spark` is not given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        failed = options.command(Run(spark or build_session(), options)) is False
    except (NoDataError, NoModelError, TooFewRowsError) as error:
        log.error("%s", error)
        failed = True
    log.info(
        "Job %s after %.1f s",
        "failed" if failed else "finished",
        time.monotonic() - start_time,
    )
    return int(failed)
