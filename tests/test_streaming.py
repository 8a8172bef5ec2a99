"""Tests that streams converge to the batch result despite out-of-order data and restarts."""

import pytest

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    create_df,
    run_sql,
    run_with_crash,
    write_parquet,
)
from wickline.queries.sql import build_statement
from wickline.sources.tables import SCHEMAS, Tables
from wickline.streaming.candles import (
    CleanCandleStream,
    FeatureStream,
    LoadMonitorStream,
)
from wickline.streaming.feeds import (
    CandlePageStream,
    MarketBoardStream,
    TradeCandleStream,
)

JOBS = [
    (CleanCandleStream, False, "clean_candles"),
    (FeatureStream, True, "frozen_features"),
    (LoadMonitorStream, False, "load_quality"),
    (CandlePageStream, True, "named_page_candles"),
    (TradeCandleStream, False, "candles_from_trades"),
    (MarketBoardStream, False, "latest_quote_board"),
]


@pytest.mark.parametrize(
    ("job", "needs_assets", "name"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_stream_matches_batch_after_out_of_order_input_and_replay(
    spark, tmp_path, odd_rows, odd_folder, job, needs_assets, name
):
    extra_args = [Tables(spark, odd_folder).read("assets")] if needs_assets else []
    result = run_with_crash(
        lambda: job(spark, str(tmp_path / "job"), *extra_args),
        odd_rows[job.source],
        tmp_path / "landing",
    )
    assert_same_rows(result, run_sql(build_statement(name), odd_folder))


def test_malformed_payload_leaves_board_unchanged(spark, tmp_path):
    job = MarketBoardStream(spark, str(tmp_path / "job"), size=1)
    # Synthetic payloads; the second body is intentionally truncated.
    polls = [
        ('[{"id":"a","market_cap":9},{"id":"b","market_cap":5}]', ["a"]),
        ('[{"id":"b","market_cap":99},{"id', ["a"]),
        ('[{"id":"a","market_cap":null}]', ["b"]),
    ]
    for snapshot_id, (body, expected_coin_ids) in enumerate(polls):
        poll = (snapshot_id, 1, at(snapshot_id), 200, body)
        write_parquet(
            tmp_path / "landing" / f"{snapshot_id}.parquet", [poll], SCHEMAS[job.source]
        )
        assert (
            collect_column(job.catch_up(str(tmp_path / "landing")), "coin_id")
            == expected_coin_ids
        )


def test_trade_batch_reads_only_affected_hour_partitions(spark, tmp_path):
    job = TradeCandleStream(spark, str(tmp_path))
    schema = SCHEMAS["trades"]
    job.apply(
        create_df(spark, [(n, "A", at(n / 2), 1.0, 1.0) for n in range(8)], schema), 0
    )
    # Corrupt every hourly partition except the last, so reading any of them would fail.
    for file in sorted(tmp_path.glob("trades/*/*.parquet"))[:-1]:
        file.write_text("not Parquet")
    job.apply(
        create_df(
            spark, [(7, "A", at(3.5), 1.0, 1.0), (8, "A", at(3.1), 2.0, 1.0)], schema
        ),
        1,
    )
    assert collect_column(job.read(), "trade_count", "open_time") == [2, 2, 2, 3]
