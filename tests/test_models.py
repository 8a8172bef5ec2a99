"""Tests for model training, evaluation, persistence and serving. Small ensembles keep them fast."""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from tests.odd_market import NOW
from tests.support import (
    collect_column,
)
from wickline.operators.features import feature_table
from wickline.operators.splits import TrainingSet
from wickline.queries import modelling, streams
from wickline.schemas import MODEL_INPUTS
from wickline.streaming.candles import SignalStream

TODAY = NOW.date()


def reference_metrics(predictions):
    actual = np.array([row["actual"] for row in predictions])
    error = actual - np.array([row["predicted"] for row in predictions])
    r2 = (
        1 - np.mean(error**2) / actual.var()
        if np.ptp(actual)
        else float(not error.any())
    )
    return pytest.approx((np.abs(error).mean(), math.sqrt(np.mean(error**2)), r2))


def get_metrics(row):
    return row["mae"], row["rmse"], row["r2"]


def test_folds_assign_remainder_to_first_training_split():
    assert [(f.train_rows, f.test_rows) for f in TrainingSet(None, 20).folds] == [
        (train_rows, 3) for train_rows in (5, 8, 11, 14, 17)
    ]
    assert TrainingSet(None, 5).folds == []
    assert TrainingSet(None, 7).holdout.train_rows == 5


@pytest.mark.parametrize(
    "query",
    [
        modelling.train_price_model,
        modelling.retrain_calibrated_model,
        modelling.evaluate_model,
        modelling.score_history,
        modelling.feature_importance,
        modelling.walk_forward_predictions,
        modelling.early_stopping_curve,
        modelling.next_day_forecast,
        modelling.model_version_store,
        modelling.per_asset_models,
        modelling.weekly_retrain,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


def test_full_rebuild_reports_failed_and_skipped_stages(spark, empty_folder):
    stages_df = modelling.full_rebuild(spark, empty_folder)
    assert collect_column(stages_df, "status", "stage_no") == [
        *["ok"] * 4,
        "failed",
        "skipped",
        "skipped",
    ]
