"""Publish user-facing outputs: signals, predictions, error metrics and the market board."""

import logging
from collections.abc import Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.models.store import ModelStore
from wickline.operators.boards import get_latest_polls, build_display_board
from wickline.operators.joins import broadcast_if_small, materialize_lookup
from wickline.operators.metrics import export_metrics, format_prediction_export
from wickline.operators.registry import filter_asset
from wickline.operators.signals import build_request_responses, build_latest_signals
from wickline.operators.splits import filter_usable_rows
from wickline.reports import create_report_df
from wickline.schemas import HISTORY_EXPORT
from wickline.sources.exports import PredictionExports
from wickline.sources.keyed_layers import read_layer
from wickline.sources.layers import Layer
from wickline.sources.responses import HTTP_OK, decode_polls
from wickline.sources.tables import Tables
from wickline.workspace import checkpoint_df

log = logging.getLogger(__name__)

_METRICS_SCHEMA = (
    "model_date date, status string, samples bigint, mae double, rmse double"
)


def publish_signals(
    assets: DataFrame, feature_folder: str, model_folder: str, signal_folder: str
) -> DataFrame:
    """Overwrite the signal table using the active model; raise `NoModelError` if there is none."""
    spark = assets.sparkSession
    saved_model = ModelStore(spark, model_folder).load()
    signals = build_latest_signals(
        read_layer(spark, feature_folder), assets, saved_model.score
    )
    return Layer(spark, signal_folder).replace(signals)


def publish_request_responses(
    requests: DataFrame, signal_folder: str, response_folder: str
) -> DataFrame:
    """Overwrite the stored responses to a request log, using the published signals."""
    signals = Layer(requests.sparkSession, signal_folder).read()
    return Layer(requests.sparkSession, response_folder).replace(
        build_request_responses(requests, signals)
    )


def publish_predictions(
    spark: SparkSession, feature_folder: str, model_folder: str, prediction_folder: str
) -> DataFrame:
    """Score every complete feature row with the active model and overwrite the prediction table."""
    saved_model = ModelStore(spark, model_folder).load()
    input_df = saved_model.recode(filter_usable_rows(read_layer(spark, feature_folder)))
    return Layer(spark, prediction_folder).replace(
        saved_model.model.predictions(input_df)
    )


def read_asset_history(
    spark: SparkSession, feature_folder: str, asset_name: str
) -> DataFrame:
    """Read all stored feature rows for one asset, matching its name case-insensitively."""
    return filter_asset(read_layer(spark, feature_folder), asset_name)


def publish_market_board(tables: Tables, board_folder: str) -> DataFrame:
    """Overwrite the stored board with each feed's latest successful poll.

    Older polls are parsed only as a fallback for feeds whose latest response is invalid.
    """
    successful_df = tables.read("market_snapshots").filter(
        col("http_status") == HTTP_OK
    )
    latest_ids = materialize_lookup(
        get_latest_polls(successful_df).select("snapshot_id")
    )
    valid_df = checkpoint_df(
        decode_polls(successful_df.join(latest_ids, "snapshot_id", "left_semi"))
    )
    fallback_df = successful_df.join(
        broadcast_if_small(valid_df.select("feed_id")), "feed_id", "left_anti"
    )
    polls_df = valid_df.unionByName(get_latest_polls(decode_polls(fallback_df)))
    return Layer(tables.spark, board_folder).replace(
        build_display_board(polls_df, tables.read("assets"))
    )


def export_past_predictions(
    predictions: DataFrame, export_folder: str
) -> PredictionExports:
    """Overwrite the CSV exports of stored predictions, one per model date."""
    exports = PredictionExports(predictions.sparkSession, export_folder, HISTORY_EXPORT)
    exports.replace(format_prediction_export(predictions))
    return exports


def compute_export_metrics(
    exports: PredictionExports, model_dates: Sequence[date] | None = None
) -> DataFrame:
    """Compute error metrics from the CSV exports for `model_dates`, or for all dates by default.

    A missing export gets the status `not_evaluated`, and an unreadable one gets `error`.
    """
    stored_dates = exports.dates()
    requested_dates = stored_dates if model_dates is None else set(model_dates)

    def collect_metrics(dates: set[date]) -> list[tuple]:
        try:
            return export_metrics(exports.read(dates)).collect()
        except (PySparkException, Py4JJavaError):
            if len(dates) > 1:
                return [row for day in dates for row in collect_metrics({day})]
            log.exception("The export of %s cannot be read", *dates)
            return [(*dates, "error", None, None, None)]

    missing_rows = [
        (day, "not_evaluated", None, None, None)
        for day in requested_dates - stored_dates
    ]
    return create_report_df(
        exports.spark,
        collect_metrics(requested_dates & stored_dates) + missing_rows,
        _METRICS_SCHEMA,
    )
