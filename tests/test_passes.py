"""Tests that jobs avoid unnecessary scans, sorts and shuffles."""

from dataclasses import replace

import pytest

from tests.support import configured
from wickline.operators import features, metrics, registry, splits
from wickline.queries import common, modelling, streams


@pytest.fixture
def tables_given_to(monkeypatch):
    """Return a helper that spies on a module function and records each call's first argument."""

    def install_spy(module, name):
        captured_dfs = []
        original_fn = getattr(module, name)

        def spy(df, *args, **kwargs):
            captured_dfs.append(df)
            return original_fn(df, *args, **kwargs)

        monkeypatch.setattr(module, name, spy)
        return captured_dfs

    return install_spy


def test_walk_forward_folds_sort_only_key_columns(spark, odd_folder, tables_given_to):
    sort_inputs = tables_given_to(splits, "number_rows")
    assert modelling.walk_forward_folds(spark, odd_folder).count() == 6
    assert [df.columns for df in sort_inputs] == [["timestamp", "crypto"]]


def test_baseline_prunes_feature_columns_before_sorting(
    spark, odd_folder, tables_given_to
):
    window_inputs = tables_given_to(metrics, "over_series")
    sort_inputs = tables_given_to(splits, "number_rows")
    assert not modelling.persistence_baseline(spark, odd_folder).isEmpty()
    assert [splits.get_model_inputs(df) for df in window_inputs + sort_inputs] == [
        [],
        [],
    ]


def test_frozen_code_join_does_not_shuffle_asset_into_one_partition(spark):
    df = spark.range(4000, numPartitions=4).selectExpr("'Alpha' AS crypto", "id")
    assets_df = spark.createDataFrame(
        [("ALPHA", 3), ("Beta", 4)], "crypto string, frozen_code int"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        encoded_df = registry.with_frozen_codes(df, assets_df)
        rows = encoded_df.selectExpr("crypto_encoded", "spark_partition_id()").collect()
    assert set(map(tuple, rows)) == {(3, partition_id) for partition_id in range(4)}


def test_features_read_candles_from_parquet(spark, odd_folder, tables_given_to):
    source_dfs = tables_given_to(common, "feature_table")
    common.features(spark, odd_folder)
    assert {file.rpartition(".")[2] for file in source_dfs[0].inputFiles()} == {
        "parquet"
    }
