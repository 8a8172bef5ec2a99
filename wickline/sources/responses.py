"""Decoders for landed HTTP responses: exchange pages, market-cap histories and market polls.

A response is rejected entirely unless it has status 200 and a well-formed body with the expected
top-level structure. Within a valid body, a malformed candle or field does not affect the others.
All decoders also support streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    forall,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from wickline.functions.numbers import finite_or_null, try_cast_integer
from wickline.functions.payloads import (
    allow_duplicate_json_keys,
    is_json,
    variant_to_long,
    variant_to_string,
    parse_json,
)
from wickline.functions.times import from_epoch_millis
from wickline.schemas import CANDLE_NUMERIC_COLUMNS

HTTP_OK = 200
EPOCH_YEAR = 1970

# An exchange candle is a 12-field array: open time, OHLCV values, close time, five unused fields.
CANDLE_FIELD_COUNT = 12
OPEN_TIME_INDEX = 0
FIRST_NUMERIC_INDEX = 1
CLOSE_TIME_INDEX = 6

# Maps each quote column to its source field in a market record and the type to parse it as.
QUOTE_FIELDS = {
    "coin_id": ("id", "string"),
    "name": ("name", "string"),
    "symbol": ("symbol", "string"),
    "image": ("image", "string"),
    "market_cap_rank": ("market_cap_rank", "double"),
    "current_price": ("current_price", "double"),
    "market_cap": ("market_cap", "double"),
    "change_24h_pct": ("price_change_percentage_24h", "double"),
    "sparkline": ("sparkline_in_7d", "struct<price: array<double>>"),
}
QUOTE_COLUMNS = tuple(QUOTE_FIELDS)


def _parse_candles() -> Column:
    return parse_json(col("body"), "array<array<variant>>")


def _parse_market_caps() -> Column:
    return parse_json(col("body"), "struct<market_caps: array<array<double>>>")[
        "market_caps"
    ]


def _parse_quotes(columns: Sequence[str] = ("coin_id",)) -> Column:
    fields = ", ".join("{}: {}".format(*QUOTE_FIELDS[name]) for name in columns)
    return parse_json(col("body"), f"array<struct<{fields}>>")


_PARSERS_BY_SOURCE = {
    "candle_pages": _parse_candles,
    "cap_responses": _parse_market_caps,
    "market_snapshots": _parse_quotes,
}


def _has_no_null_items(items: Column) -> Column:
    return coalesce(forall(items, lambda item: item.isNotNull()), lit(False))


def _parse_valid_responses(responses: DataFrame, items: Column) -> DataFrame:
    """Return the valid responses, replacing the body with the parsed array `items`.

    Exploding a filtered one-element array parses each body once, whereas a `where` on the parsed
    column would be pushed down and parse it again.
    """
    successful_df = responses.filter(col("http_status") == HTTP_OK)
    valid_items = explode(F.filter(array(items), _has_no_null_items))
    return successful_df.withColumn("items", valid_items).drop("body")


def decode_candle_pages(pages: DataFrame) -> DataFrame:
    """Return one row per well-formed candle, including duplicates, with OHLCV values as strings."""
    allow_duplicate_json_keys(pages.sparkSession)
    candle = col("candle")
    exploded_df = _parse_valid_responses(pages, _parse_candles()).select(
        "page_id",
        "symbol",
        "fetched_at",
        posexplode("items").alias("position", "candle"),
    )
    candles_df = exploded_df.filter(size(candle) == CANDLE_FIELD_COUNT).select(
        "page_id",
        "position",
        "symbol",
        "fetched_at",
        variant_to_long(get(candle, OPEN_TIME_INDEX)).alias("open_time"),
        *(
            variant_to_string(get(candle, index)).alias(name)
            for index, name in enumerate(CANDLE_NUMERIC_COLUMNS, FIRST_NUMERIC_INDEX)
        ),
        variant_to_long(get(candle, CLOSE_TIME_INDEX)).alias("close_time"),
    )
    timestamped_df = candles_df.withColumn(
        "open_time", from_epoch_millis(col("open_time"), EPOCH_YEAR)
    )
    return timestamped_df.filter(col("open_time").isNotNull())


def decode_cap_responses(responses: DataFrame) -> DataFrame:
    """Return one row per market-cap observation, including duplicates."""
    pair = col("pair")
    exploded_df = _parse_valid_responses(responses, _parse_market_caps()).select(
        "response_id",
        "aggregator_id",
        "fetched_at",
        posexplode("items").alias("position", "pair"),
    )
    observations_df = exploded_df.filter(size(pair) == 2).withColumns(
        {
            "observed_at": from_epoch_millis(
                try_cast_integer(get(pair, 0), "bigint"), EPOCH_YEAR
            ),
            "market_cap": finite_or_null(get(pair, 1)),
        }
    )
    return observations_df.filter(col("observed_at").isNotNull()).drop("pair")


def decode_polls(
    snapshots: DataFrame, columns: Sequence[str] = QUOTE_COLUMNS
) -> DataFrame:
    """Return one row per valid poll, including empty ones, with its records in the `quotes` array.

    Only the requested quote `columns` are decoded; omitting the sparkline saves the most work.
    """
    quotes = transform(
        "items",
        lambda record: struct(
            *(_extract_quote_field(record, name) for name in columns)
        ),
    )
    polls_df = _parse_valid_responses(snapshots, _parse_quotes(columns))
    return polls_df.select(
        "snapshot_id", "feed_id", "fetched_at", quotes.alias("quotes")
    )


def decode_quotes(
    snapshots: DataFrame, columns: Sequence[str] = QUOTE_COLUMNS
) -> DataFrame:
    """Return one row per quote record in each valid poll."""
    exploded_df = _parse_valid_responses(snapshots, _parse_quotes(columns)).select(
        "snapshot_id",
        "feed_id",
        "fetched_at",
        posexplode("items").alias("position", "record"),
    )
    quote_columns = (_extract_quote_field(col("record"), name) for name in columns)
    return exploded_df.select(
        "snapshot_id", "position", "feed_id", "fetched_at", *quote_columns
    )


def _extract_quote_field(record: Column, column: str) -> Column:
    field, data_type = QUOTE_FIELDS[column]
    value = finite_or_null(record[field]) if data_type == "double" else record[field]
    if column == "market_cap_rank":
        value = try_cast_integer(value, "int")
    elif column == "sparkline":
        value = value["price"]
    return value.alias(column)


def rejected_responses(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the responses that the decoders skip, each with its first matching rejection reason.

    `sources` maps `candle_pages`, `cap_responses` or `market_snapshots` to its DataFrame.
    """
    return reduce(
        DataFrame.union,
        (_get_rejected_responses(name, df) for name, df in sources.items()),
    )


def _get_rejected_responses(source: str, responses: DataFrame) -> DataFrame:
    allow_duplicate_json_keys(responses.sparkSession)
    body = col("body")
    reason = (
        when(~col("http_status").eqNullSafe(HTTP_OK), "bad_status")
        .when(body.isNull() | ~body.rlike(r"\S"), "no_body")
        .when(_has_no_null_items(_PARSERS_BY_SOURCE[source]()), None)
        .when(is_json(body), "wrong_shape")
        .otherwise("not_json")
    )
    return responses.select(
        lit(source).alias("source"),
        col(responses.columns[0]).alias("source_id"),
        "fetched_at",
        "http_status",
        explode(array_compact(array(reason))).alias("reason"),
    )
