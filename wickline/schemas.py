"""Explicit schemas for the landed tables and the storage layers."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CANDLE_KEY = ("crypto", "open_time")
CANDLE_NUMERIC_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
)

ASSETS = _build_schema(
    crypto=STRING,
    exchange_symbol=STRING,
    aggregator_id=STRING,
    frozen_code=LONG,
    scheduled=BOOLEAN,
)
CANDLE_PAGES = _build_schema(
    page_id=LONG, symbol=STRING, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)
CAP_RESPONSES = _build_schema(
    response_id=LONG,
    aggregator_id=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
MARKET_SNAPSHOTS = _build_schema(
    snapshot_id=LONG, feed_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)
TRADES = _build_schema(
    trade_id=LONG, symbol=STRING, trade_time=TIMESTAMP, price=DOUBLE, quantity=DOUBLE
)
PAST_PREDICTIONS = _build_schema(
    prediction_id=LONG,
    model_date=DATE,
    crypto=STRING,
    open_time=TIMESTAMP,
    actual=DOUBLE,
    predicted=DOUBLE,
)
SIGNAL_REQUESTS = _build_schema(request_id=LONG, requested_at=TIMESTAMP, coin=STRING)
BOARD_SEARCHES = _build_schema(
    search_id=LONG, feed_id=LONG, searched_at=TIMESTAMP, search_text=STRING
)

RAW_CANDLES = _build_schema(
    row_id=LONG,
    crypto=STRING,
    open_time=TIMESTAMP,
    **dict.fromkeys(CANDLE_NUMERIC_COLUMNS, STRING),
    close_time=LONG,
    market_cap=DOUBLE,
    loaded_at=TIMESTAMP,
)
CANDLES = _build_schema(
    crypto=STRING,
    open_time=TIMESTAMP,
    **dict.fromkeys(CANDLE_NUMERIC_COLUMNS, DOUBLE),
    close_time=TIMESTAMP,
    market_cap=DOUBLE,
)
CANDLE_COLUMNS = tuple(CANDLES.names)

FEATURES = _build_schema(
    crypto=STRING,
    timestamp=TIMESTAMP,
    price_usd=DOUBLE,
    market_cap=DOUBLE,
    change_1h_pct=DOUBLE,
    change_24h_pct=DOUBLE,
    change_7d_pct=DOUBLE,
    volatility_30d=DOUBLE,
    rsi_14=DOUBLE,
    volume_24h=DOUBLE,
    crypto_encoded=INT,
    hour=INT,
    day_of_week=INT,
    month=INT,
)
FEATURE_KEY = ("crypto", "timestamp")
TARGET = "price_usd"
MODEL_INPUTS = tuple(
    name for name in FEATURES.names if name not in (*FEATURE_KEY, TARGET)
)

EVALUATION_EXPORT = _build_schema(
    crypto=STRING, timestamp=TIMESTAMP, actual=DOUBLE, predicted=DOUBLE, error=DOUBLE
)
HISTORY_EXPORT = StructType([StructField("prediction_id", LONG), *EVALUATION_EXPORT])
