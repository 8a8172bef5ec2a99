"""Backfill and audit the model versions for past run dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if

from wickline.functions.times import timestamp_lit, utc_midnight
from wickline.models.boosting import STANDARD, Boosting, PriceModel, fit, side_by_side
from wickline.models.store import ModelStore
from wickline.operators.metrics import error_metrics
from wickline.operators.splits import filter_usable_rows
from wickline.plans.training import read_features
from wickline.reports import create_report_df
from wickline.schemas import TARGET

_AUDIT_SCHEMA = "model_date date, run_no int, train_rows bigint, is_active boolean, status string, rmse double"


def backfill_model_versions(
    spark: SparkSession,
    feature_folder: str,
    model_folder: str,
    run_dates: Sequence[date],
    settings: Boosting = STANDARD,
) -> DataFrame:
    """Fit and save a model on the rows before each run date, skipping runs with no training data.

    Returns one row per version written, with the last run that wrote it and its training RMSE.
    A version's status is `ok` only if it loads and its predictions match those before saving.
    """
    features = read_features(spark, feature_folder)
    store = ModelStore(spark, model_folder)

    def get_training_rows(day: date) -> DataFrame:
        return filter_usable_rows(features).filter(
            col("timestamp") < timestamp_lit(utc_midnight(day))
        )

    row_counts = {day: get_training_rows(day).count() for day in set(run_dates)}
    runs = [(run_no, day) for run_no, day in enumerate(run_dates, 1) if row_counts[day]]
    model_dates = [day for _, day in runs]
    fitted_models = side_by_side(
        spark,
        lambda day: fit(get_training_rows(day), row_counts[day], settings),
        model_dates,
    )
    for (run_no, day), model in zip(runs, fitted_models, strict=True):
        store.save_version(model, day, features, row_counts[day], run_no)
    models_by_date = dict(zip(model_dates, fitted_models, strict=True))

    def audit_version(version: Row) -> tuple:
        day, run_no, train_rows, is_active, status = version
        rmse = None
        if status == "ok":
            mismatch_count, rmse = _compare_models(
                models_by_date[day], store.load(day).model, get_training_rows(day)
            )
            status = "error" if mismatch_count else "ok"
        return day, run_no, train_rows, is_active, status, rmse

    saved_versions = [
        version
        for version in store.status().collect()
        if version.model_date in models_by_date
    ]
    return create_report_df(
        spark, side_by_side(spark, audit_version, saved_versions), _AUDIT_SCHEMA
    )


def _compare_models(
    original: PriceModel, loaded: PriceModel, df: DataFrame
) -> tuple[int, float]:
    """Return the number of mismatched predictions and the loaded model's RMSE."""
    expected_df = original.score(df).withColumnsRenamed(
        {"predicted": "expected", TARGET: "actual"}
    )
    mismatch_count = count_if(col("predicted") != col("expected")).alias("differences")
    metrics = loaded.score(expected_df).agg(mismatch_count, *error_metrics()).first()
    return metrics.differences, metrics.rmse
