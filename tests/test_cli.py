"""End-to-end tests that run jobs through the CLI."""

from tests.odd_market import NOW
from tests.support import assert_same_rows, collect_column
from wickline.cli import main
from wickline.plans.layout import Lake
from wickline.sources.layers import Layer


def make_cli_runner(spark, tables_dir, lake_dir):
    common_args = [
        "--tables",
        tables_dir,
        "--lake",
        str(lake_dir),
        "--as-of",
        NOW.isoformat(),
    ]
    return lambda job, *options: main([job, *common_args, *options], spark)


def test_downstream_jobs_run_on_merged_lake(spark, odd_folder, tmp_path):
    run = make_cli_runner(spark, odd_folder, tmp_path)
    lake = Lake.under(str(tmp_path))
    assert run("merge", f"{odd_folder}/raw_candles.parquet") == 0
    assert (run("fold", lake.features), run("fold", lake.models)) == (0, 1)
    merged_df = spark.read.parquet(lake.features).drop("crypto_encoded", "period")
    assert run("features", "--features", str(tmp_path / "rebuilt")) == 0
    assert_same_rows(
        merged_df, Layer(spark, str(tmp_path / "rebuilt")).read().drop("crypto_encoded")
    )


def test_invalid_raw_data_is_cleaned_but_not_published(spark, odd_folder, tmp_path):
    run = make_cli_runner(spark, odd_folder, tmp_path)
    raw_args = ("--raw", f"{odd_folder}/raw_candles.parquet")
    assert run("clean") == 1
    assert run("clean", *raw_args) == 0
    assert run("quarantine", *raw_args) == 0
    assert run("expire") == 0
    assert run("validate") == 1
    assert run("publish", *raw_args) == 1
    assert not (tmp_path / "features").exists()
    assert (
        run("query", "audits.asset_quality_report", "--output", str(tmp_path / "why"))
        == 0
    )
    assert False in collect_column(Layer(spark, str(tmp_path / "why")).read(), "passed")
    assert run("stream", "loads") == 0
    assert not Layer(spark, str(tmp_path / "streams/loads/loads")).read().isEmpty()
