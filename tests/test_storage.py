"""Tests for storage layers, CSV exports, the per-asset lake and scratch folders."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, raise_error, when
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    at,
    create_candle_df,
    collect_column,
    create_df,
    collect_records,
    count_parquet_rows,
)
from wickline import schemas, workspace
from wickline.operators.cleaning import clean_candles
from wickline.plans.serving import export_past_predictions, compute_export_metrics
from wickline.sources.asset_lake import AssetLake
from wickline.sources.folders import Folder, TemporaryFolder
from wickline.sources.keyed_layers import KeyedLayer, truncate_to_month, read_layer
from wickline.sources.layers import Layer
from wickline.sources.publishing import list_stale_folders


def create_failing_df(spark):
    return spark.range(8).filter(
        when(col("id") == 7, raise_error("stopped")).otherwise(True)
    )


def create_keyed_layer(spark, path):
    return KeyedLayer(
        spark, str(path), schemas.CANDLE_KEY, truncate_to_month("open_time")
    )


def test_parquet_readers_see_only_current_version(spark, tmp_path):
    # This complete version of file 3 replaces the earlier one, which was cut off by mistake.
    path = str(tmp_path / "a table")
    initial_df = Layer(spark, path).replace(spark.range(3))
    Layer(spark, path).replace(initial_df.filter("id > 0"))
    assert collect_column(spark.read.parquet(path), "id") == [1, 2]
    assert pq.read_table(path).num_rows == count_parquet_rows(path) == 2
    assert len(list_stale_folders(Folder(spark, path))) == 1


def test_failed_write_leaves_layer_unchanged(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        layer.replace(create_failing_df(spark))
    assert collect_column(layer.read(), "id") == [0, 1, 2]


def test_failed_first_write_leaves_existing_parquet_readable(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    layer = Layer(spark, str(tmp_path / "plain"))
    with pytest.raises(Exception, match="stopped"):
        layer.replace(create_failing_df(spark))
    assert collect_column(layer.read(), "id") == [0, 1, 2]


@pytest.mark.parametrize(("renames", "rows"), [(0, 3), (1, 5), (2, 5)])
def test_interrupted_commit_leaves_old_or_new_version(
    spark, tmp_path, monkeypatch, renames, rows
):
    layer = Layer(spark, str(tmp_path / "table"))
    original_move_to = Folder.move_to
    completed_moves = []
    layer.replace(spark.range(3))

    def move_or_interrupt(folder, target):
        if len(completed_moves) == renames:
            raise InterruptedError
        completed_moves.append(original_move_to(folder, target))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_interrupt)
        layer.replace(spark.range(5))
    assert layer.read().count() == count_parquet_rows(tmp_path / "table") == rows


def test_update_writes_only_changed_rows_until_compaction(spark, tmp_path):
    layer = create_keyed_layer(spark, tmp_path / "table")
    path = str(tmp_path / "table")
    layer.update(None, create_candle_df(spark, {"A": [1] * 1000}))
    expected_df = create_candle_df(spark, {"A": [1] * 30 + [2] + [1] * 967, "B": [3]})
    for _ in range(2):
        layer.update(layer.read(), expected_df)
        assert count_parquet_rows(tmp_path) == 1000 + 4
    assert_same_rows(read_layer(spark, path), expected_df)

    KeyedLayer.open(spark, path).fold()
    assert_same_rows(spark.read.parquet(path).drop("period"), expected_df)
    assert_same_rows(layer.read(), expected_df)


def test_full_refresh_layer_rejects_incremental_updates(spark, tmp_path):
    candles_df = Layer(spark, str(tmp_path)).replace(
        create_candle_df(spark, {"A": [1]})
    )
    with pytest.raises(ValueError, match="replaced as a whole"):
        create_keyed_layer(spark, tmp_path).update(None, candles_df)


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    names = [
        "",
        " ",
        " pad ",
        "a,b",
        '"',
        '""',
        'x"y',
        "\\",
        '\\"',
        "#c",
        "null",
        "é币😀",
        "\t",
    ]
    names += [
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\n",
        "end\r",
        "\\N",
        "\N{BYTE ORDER MARK}x",
        "a\0b",
    ]
    rows = [
        (n, date(2025, 1, 2), name, at(1e-6), 0.1 + 0.2, 5e-324)
        for n, name in enumerate(names)
    ]
    predictions_df = create_df(spark, rows, schemas.PAST_PREDICTIONS)
    exported_df = export_past_predictions(predictions_df, str(tmp_path)).read()
    actual_df = exported_df.withColumnRenamed("timestamp", "open_time").select(
        *predictions_df.columns
    )
    assert collect_records(actual_df, "prediction_id") == collect_records(
        predictions_df, "prediction_id"
    )

    (file,) = tmp_path.rglob("*.csv")
    with file.open(newline="", encoding="utf-8") as csv_file:
        assert sorted(row["crypto"] for row in csv.DictReader(csv_file)) == sorted(
            names
        )


def test_corrupt_export_is_reported_as_error(spark, tmp_path):
    rows = [(day, date(2025, 1, day), "A", at(0), 4.0, 1.0) for day in (1, 8)]
    exports = export_past_predictions(
        create_df(spark, rows, schemas.PAST_PREDICTIONS), str(tmp_path)
    )
    (file,) = tmp_path.glob("model_date=2025-01-01/*.csv")
    # Simulate corruption by adding a file with a malformed number.
    file.with_name("more.csv").write_text(file.read_text().replace("4.0", "4.#"))
    assert collect_column(compute_export_metrics(exports), "status", "model_date") == [
        "error",
        "ok",
    ]


def test_asset_lake_reads_each_asset_from_one_partition(spark, tmp_path):
    series = {
        "A/b": [1, 2],
        "a/B": [3],
        "A b": [4],
        "币": [5],
        "": [6],
        "2.0": [7],
        "é" * 300: [8],
    }
    candles_df = create_candle_df(spark, series)
    lake = AssetLake(spark, str(tmp_path))
    for _ in range(2):
        lake.replace(candles_df)
    assert_same_rows(lake.read().drop("asset_key"), candles_df)
    assert (
        spark.read.parquet(str(tmp_path)).count() == count_parquet_rows(tmp_path) == 8
    )
    assert collect_column(lake.read_asset("币"), "close_price") == [5]

    asset_files = set(
        collect_column(
            lake.read_asset("A/B").select(input_file_name().alias("file")), "file"
        )
    )
    assert len({Path(file).parent for file in asset_files}) == 1
    assert collect_column(lake.read_asset("A/B"), "close_price") == [1, 2, 3]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = workspace.create_scratch_folder(spark)
    assert folder.startswith(spark.sparkContext.getCheckpointDir())
    assert folder != workspace.create_scratch_folder(spark)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_stored_step_deletes_only_its_own_intermediate_tables(spark):
    intermediate_dfs = []

    @workspace.stored_step
    def double_ids(df, times):
        intermediate_dfs.append(
            workspace.materialize_to_parquet(df.selectExpr("2 * id AS id"))
        )
        intermediate_dfs.append(
            double_ids(intermediate_dfs[-1], times - 1)
            if times > 1
            else intermediate_dfs[-1]
        )
        return intermediate_dfs[-1]

    input_df = workspace.materialize_to_parquet(spark.range(3))
    result_df = double_ids(input_df, 2)
    assert (
        collect_column(input_df, "id", "id"),
        collect_column(result_df, "id", "id"),
    ) == ([0, 1, 2], [0, 4, 8])
    files = [file for df in intermediate_dfs for file in df.inputFiles()]
    assert files and not any(Folder(spark, file).exists() for file in files)


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, tmp_path)
