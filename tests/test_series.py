"""Tests for the operators that chunk long series, checked against pure Python results."""

import random
import statistics

import pytest
from pyspark.sql.functions import count, lag

from tests.support import (
    collect_column,
    configured,
    create_df,
    get_physical_plan,
    collect_records,
)
from wickline.operators.joins import (
    BROADCAST_THRESHOLD_KEY,
    asof_join,
    materialize_lookup,
)
from wickline.operators.ordering import number_rows
from wickline.operators.rolling import pooled_deviation, with_rolling_statistic
from wickline.operators.series import (
    CHUNK_ROWS_KEY,
    forward_fill,
    find_skewed_keys,
    over_series,
    with_position,
)

SERIES_LENGTHS = {
    "long": 700,
    None: 250,
    "also long": 101,
    "at the limit": 100,
    "single": 1,
}
SCHEMA = "key string, step bigint, value double"


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    return {
        key: [rng.uniform(1, 9) for _ in range(length)]
        for key, length in SERIES_LENGTHS.items()
    }


def create_series_df(spark, values):
    rows = [
        (key, step, value) for key in values for step, value in enumerate(values[key])
    ]
    return create_df(spark, random.Random(2).sample(rows, len(rows)), SCHEMA)


def collect_by_key(df, column):
    grouped = {}
    for row in collect_records(df, "key", "step"):
        grouped.setdefault(row["key"], []).append(row[column])
    return grouped


def test_skewed_keys_are_sorted_by_row_count_descending(spark, as_if_large, values):
    assert find_skewed_keys(create_series_df(spark, values), "key") == [
        "long",
        None,
        "also long",
    ]


@pytest.mark.parametrize("dominant", [{}, {"dominant": 30}])
def test_only_dominant_keys_are_skewed_and_all_rows_are_preserved(spark, dominant):
    lengths = {str(key): 3 for key in range(40)} | dominant
    df = create_series_df(
        spark, {key: [1.0] * length for key, length in lengths.items()}
    )
    with configured(spark, {CHUNK_ROWS_KEY: 2}):
        assert find_skewed_keys(df, "key") == list(dominant)
        positioned_df = with_position(df, "key", ["step"])
    assert collect_by_key(positioned_df, "position") == {
        key: [*range(length)] for key, length in lengths.items()
    }


@pytest.mark.parametrize("lookback", [1, 100, 230])
def test_chunks_include_lookback_rows_and_have_bounded_size(
    spark, as_if_large, values, lookback
):
    def add_window_columns(df, series_spec):
        lagged = lag("value", lookback).over(series_spec.window)
        return df.withColumns(
            {"earlier": lagged, "seen": count("*").over(series_spec.so_far)}
        )

    result_df = over_series(
        create_series_df(spark, values), "key", ["step"], lookback, add_window_columns
    )
    expected = {
        key: ([None] * lookback + series)[: len(series)]
        for key, series in values.items()
    }
    assert collect_by_key(result_df, "earlier") == expected
    assert max(collect_column(result_df, "seen")) <= 100 + lookback


def test_with_position_adds_position_and_length(spark, as_if_large, values):
    positioned_df = with_position(create_series_df(spark, values), "key", ["step"])
    assert collect_by_key(positioned_df, "position") == {
        key: list(range(n)) for key, n in SERIES_LENGTHS.items()
    }
    assert collect_by_key(positioned_df, "length") == {
        key: [n] * n for key, n in SERIES_LENGTHS.items()
    }


def test_forward_fill_spans_all_null_chunks(spark, as_if_large):
    sparse_values = {
        "a": [None, 1.0, 2.0, *[None] * 600, 3.0, None],
        "b": [None] * 150,
        "c": [4.0, None],
    }
    filled_df = forward_fill(
        create_series_df(spark, sparse_values), "key", ["step"], "value"
    )
    assert collect_by_key(filled_df, "value") == {
        "a": [None, 1.0, *[2.0] * 601, 3.0, 3.0],
        "b": [None] * 150,
        "c": [4.0, 4.0],
    }


def test_asof_join_handles_skewed_event_times(spark, as_if_large):
    rng = random.Random(3)
    events = [
        (rng.choice("aaab?"), rng.choice([20, rng.randrange(60)]), n)
        for n in range(600)
    ]
    history = [(rng.choice("ab"), rng.randrange(5, 50), n) for n in range(80)]
    joined_df = asof_join(
        create_df(spark, events, "key string, asked int, event int"),
        create_df(spark, history, "key string, known int, version int"),
        "key",
        ["asked", "event"],
        ["known", "version"],
    )
    expected = [
        max(
            (h[1:] for h in history if h[0] == key and h[1] <= event_time),
            default=(None, None),
        )
        for key, event_time, _ in events
    ]
    assert [
        (row["known"], row["version"]) for row in collect_records(joined_df, "event")
    ] == expected


def test_rows_are_numbered_by_code_point_across_partitions(spark, as_if_large):
    names = [
        prefix + str(n)
        for prefix in ("a", "Z", "é", "\N{FULLWIDTH TILDE}", "😀", "")
        for n in range(40)
    ]
    numbered_df, row_count = number_rows(
        create_df(spark, zip(names), "name string"), ["name"], "number"
    )
    assert row_count == len(names)
    assert dict(numbered_df.collect()) == {
        name: number for number, name in enumerate(sorted(names))
    }


@pytest.mark.parametrize("span", [1, 2, 7, 120])
def test_rolling_stddev_is_accurate_after_outlier_leaves_window(
    spark, as_if_large, values, span
):
    prices_by_key = {**values, "peg": [0.1, 1e12, *[0.1] * 300, 0.1001, *[0.1] * 130]}

    def add_rolling_stddev(df, series_spec):
        numbered_df = df.withColumns(series_spec.numbering)
        return with_rolling_statistic(
            numbered_df, "spread", pooled_deviation, "value", series_spec, span
        )

    result_df = over_series(
        create_series_df(spark, prices_by_key),
        "key",
        ["step"],
        span - 1,
        add_rolling_stddev,
    )
    stddevs = collect_by_key(result_df, "spread")
    for key, prices in prices_by_key.items():
        windows = [
            prices[max(0, end - span) : end] for end in range(1, len(prices) + 1)
        ]
        assert stddevs[key] == [
            (
                pytest.approx(statistics.stdev(window), rel=1e-9, abs=0)
                if len(window) > 1
                else None
            )
            for window in windows
        ]


@pytest.mark.parametrize(("bound", "broadcast"), [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_threshold(
    spark, as_if_large, bound, broadcast
):
    with configured(spark, {BROADCAST_THRESHOLD_KEY: bound}):
        joined_df = spark.range(1000).join(materialize_lookup(spark.range(50)), "id")
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast
    assert joined_df.count() == 50


@pytest.mark.parametrize("size", [8_000, 32_000])
def test_window_partition_size_stays_bounded_as_table_grows(spark, size):
    def add_row_numbers(df, series_spec):
        return df.withColumns(series_spec.numbering)

    input_df = spark.range(size).selectExpr("id div 20 AS key", "id AS step")
    with configured(spark, {CHUNK_ROWS_KEY: "100"}):
        windowed_df = over_series(input_df, "key", ["step"], 1, add_row_numbers)
        for result_df in (windowed_df, with_position(input_df, "key", ["step"])):
            partition_sizes = result_df.rdd.glom().map(len).collect()
            assert sum(partition_sizes) == size and max(partition_sizes) < 1600
