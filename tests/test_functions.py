"""Unit tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from tests.support import collect_column, create_df
from wickline.functions import labels, numbers, payloads, signals, text, times

NAN, INF = float("nan"), float("inf")


def check(spark, column_fn, data_type, cases):
    input_df = create_df(
        spark, enumerate(value for value, _ in cases), f"place int, value {data_type}"
    )
    results = collect_column(
        input_df.withColumn("result", column_fn(col("value"))), "result", "place"
    )
    assert list(zip((value for value, _ in cases), results)) == cases


def test_only_finite_decimal_strings_are_parsed(spark):
    valid_cases = [
        ("1.5", 1.5),
        (" \t+7\r\n", 7.0),
        ("-1.5E-2", -0.015),
        (".5", 0.5),
        ("5.", 5.0),
    ]
    invalid_values = [
        None,
        "",
        " ",
        "-",
        ".",
        "1e",
        "1 2",
        "1,234.5",
        "12.5d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
    ]
    cases = valid_cases + [
        (value, None)
        for value in [*invalid_values, "\x011", "1\N{NO-BREAK SPACE}", "١٢", "--1"]
    ]
    check(
        spark,
        lambda value: numbers.finite_or_null(numbers.parse_decimal(value)),
        "string",
        cases,
    )


def test_percent_change_is_null_for_zero_or_null_base(spark):
    cases = [(100.0, 3.0), (-103.0, -200.0), (0.0, None), (None, None)]
    check(spark, lambda base: numbers.percent_change(lit(103.0), base), "double", cases)


def test_out_of_range_epoch_millis_are_null(spark):
    start_ms, end_ms = -9214560000000, 9214646400000
    cases = [
        (start_ms, datetime(1678, 1, 1, tzinfo=UTC)),
        (end_ms - 1, datetime(2261, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)),
        *((value, None) for value in (start_ms - 1, end_ms, 2**63 - 1, None)),
    ]
    check(spark, times.from_epoch_millis, "bigint", cases)


def test_timestamp_parsing_defaults_to_utc(spark):
    timestamp_strings = [
        "2025-06-01",
        "2025-06-01 00:00",
        " 2025-06-01T00:00:00 ",
        "2025-06-01T00:00:00Z",
    ]
    cases = [(text, datetime(2025, 6, 1, tzinfo=UTC)) for text in timestamp_strings]
    cases += [
        ("2025-06-01 02:00:00+02:00", datetime(2025, 6, 1, tzinfo=UTC)),
        ("soon", None),
    ]
    check(
        spark,
        times.parse_utc,
        "string",
        [*cases, ("", None), ("-", None), (None, None)],
    )


def test_calendar_features_use_utc_and_start_week_on_sunday(spark):
    def build_calendar_array(timestamp):
        return array(*times.calendar_features(timestamp).values())

    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC)
    cases = [(datetime(2025, 6, 1, tzinfo=UTC), [0, 1, 6]), (before_epoch, [23, 4, 12])]
    check(spark, build_calendar_array, "timestamp", cases)
    check(spark, times.utc_date, "timestamp", [(before_epoch, date(1969, 12, 31))])


def test_add_hours_ignores_daylight_saving(spark):
    cases = [
        (datetime(2025, 3, 8, 12, tzinfo=UTC), datetime(2025, 3, 9, 12, tzinfo=UTC))
    ]
    check(spark, lambda timestamp: times.add_hours(timestamp, 24), "timestamp", cases)


def test_price_label(spark):
    cases = [
        (1234.5, "$1,234.50"),
        (2.675, "$2.68"),
        (1.0, "$1.00"),
        (0.999999996, "$1.00"),
        (0.5, "$0.50"),
        (0.000012345, "$0.00001235"),
        (5e-9, "$0.00000001"),
        (0.0, "$0.00"),
        (-1234.567, "-$1,234.567"),
        *((value, "-") for value in (None, NAN, INF)),
    ]
    check(spark, labels.price_label, "double", cases)


def test_change_label_and_class(spark):
    cases = [
        (1.005, ["▲ 1.01%", "positive"]),
        (0.0, ["▲ 0.00%", "positive"]),
        (-0.0, ["▲ 0.00%", "positive"]),
        (-0.001, ["▼ 0.00%", "negative"]),
        (-1234.5, ["▼ 1234.50%", "negative"]),
        (None, ["-", "negative"]),
        (NAN, ["-", "negative"]),
    ]
    check(
        spark,
        lambda v: array(labels.change_label(v), labels.change_class(v)),
        "double",
        cases,
    )


def test_direction_and_confidence(spark):
    check(
        spark,
        signals.direction,
        "double",
        [(3.0, "up"), (0.0, "down"), (None, "no_data")],
    )
    check(spark, signals.confidence, "double", [(3.0, 0.3), (-20.0, 1.0), (None, 0.0)])


def test_risk_level(spark):
    cases = [
        (2.0, "low"),
        (2.01, "medium"),
        (5.0, "medium"),
        (5.01, "high"),
        (NAN, "low"),
        (None, "low"),
    ]
    check(spark, signals.risk_level, "double", cases)


def test_trend_line(spark):
    cases = [
        ([10.0, 11.0, 13.0, 12.0, 12.0], [0, 0, 0, 33.33, 100, 66.67, 66.67]),
        ([2.0, 1.0], [100] * 6 + [0]),
        ([4.0] * 7, [0] * 7),
        ([], [50] * 7),
        (None, [50] * 7),
    ]
    check(spark, signals.trend_line, "array<double>", cases)


def test_search_is_literal_trimmed_and_case_insensitive(spark):
    def is_match(query):
        return text.matches_query(
            text.normalize_search_query(query), lit("Café (100%)"), lit(None)
        )

    matching_queries = [None, " ", "\N{IDEOGRAPHIC SPACE}CAFÉ\t", "(1", "0%"]
    cases = [(query, True) for query in matching_queries] + [
        (query, False) for query in ("cafe", "c_f", ".", "c%")
    ]
    check(spark, is_match, "string", cases)


@pytest.mark.parametrize(
    ("texts", "well_formed"),
    [
        (
            ["[]", ' {"a": [1, null]}\n', "null", "-1.5e3", '"text"', '{"a":1,"a":2}'],
            True,
        ),
        (
            [
                "",
                "[1,",
                "[1]]",
                "[] x",
                "[][]",
                "[1],[2]",
                '1,"a":2',
                "['a']",
                "[NaN]",
                "[01]",
            ],
            False,
        ),
        (
            ["[1,]", "{a:1}", '["\n"]', '["\\x"]', "[1] // note", "[+1]", "[.5]", None],
            False,
        ),
    ],
)
def test_is_json_requires_exactly_one_valid_value(spark, texts, well_formed):
    check(spark, payloads.is_json, "string", [(body, well_formed) for body in texts])
