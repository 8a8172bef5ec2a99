"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from tests.support import require_data_folder, collect_records, run_sql
from wickline.operators.metrics import ERROR_QUANTILES
from wickline.operators.profiling import FEATURE_QUANTILES, PROFILED_FEATURES
from wickline.queries import audits, monitoring
from wickline.queries.sql import build_statement


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    is_sample = request.param == "sample"
    return (
        require_data_folder("sf0.01")
        if is_sample
        else request.getfixturevalue(f"{request.param}_folder")
    )


def assert_within_rank_error(row, values, quantiles, rank_error):
    values = sorted(values)
    for name, quantile in quantiles.items():
        low = values[max(math.floor((quantile - rank_error) * len(values)), 1) - 1]
        high = values[
            min(math.ceil((quantile + rank_error) * len(values)), len(values)) - 1
        ]
        assert low - 1e-9 * abs(low) <= row[name] <= high + 1e-9 * abs(high)


def test_feature_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in run_sql(build_statement("feature_table"), folder).to_pylist():
        for name in PROFILED_FEATURES:
            if row[name] is not None:
                groups[name, row["timestamp"].date().replace(day=1)].append(row[name])
    for row in collect_records(audits.approx_feature_quantiles(spark, folder)):
        values = groups.pop((row["feature"], row["month_start"]))
        assert row["value_count"] == len(values)
        assert_within_rank_error(row, values, FEATURE_QUANTILES, 0.01)
    assert not groups


def test_error_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in run_sql(build_statement("measurable_predictions"), folder).to_pylist():
        groups[row["model_date"], row["crypto"]].append(row["error"])
    for row in collect_records(monitoring.approx_error_quantiles(spark, folder)):
        errors = groups.pop((row["model_date"], row["crypto"]))
        assert (row["samples"], row["max_error"]) == (len(errors), max(errors))
        assert_within_rank_error(row, errors, ERROR_QUANTILES, 0.005)
    assert not groups


def test_duplicate_profile(spark, folder):
    groups = defaultdict(list, total=[])
    for row in run_sql("SELECT crypto, open_time FROM raw_candles", folder).to_pylist():
        for period in (f"{row['open_time']:%Y-%m}", "total"):
            groups[period].append((row["crypto"], row["open_time"]))
    for row in collect_records(audits.approx_duplicate_profile(spark, folder)):
        keys = groups.pop(row["period"])
        assert (
            row["row_count"]
            == len(keys)
            == row["approx_candles"] + row["approx_repeats"]
        )
        assert row["approx_repeats"] >= 0
        assert row["approx_candles"] == pytest.approx(len(set(keys)), rel=0.05, abs=2)
        assert row["approx_assets"] == pytest.approx(len(dict(keys)), rel=0.05, abs=2)
    assert not groups
