"""Build asset signals and responses to signal requests.

Requests may use any casing, so coin names are matched case-insensitively.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    upper,
    when,
)

from wickline.functions.numbers import finite_or_null, percent_change
from wickline.functions.signals import (
    NO_DATA,
    SIGNAL_DECIMALS,
    TREND_POINTS,
    UNKNOWN_RISK,
    confidence,
    direction,
    risk_level,
    trend_line,
)
from wickline.functions.text import normalize_coin_name
from wickline.operators.joins import asof_join, materialize_lookup, never_broadcast
from wickline.operators.ordering import keep_last_per_group
from wickline.operators.registry import (
    deduplicate_requests,
    flag_supported,
    get_supported_coins,
)
from wickline.operators.series import find_skewed_keys

Scorer = Callable[[DataFrame], DataFrame]
"""A function that adds a `predicted` column to feature rows."""

_COIN_ORDER = ("timestamp", "crypto")


def _get_recent_rows(features: DataFrame, num_rows: int) -> DataFrame:
    keyed_df = features.select(normalize_coin_name("crypto").alias("coin"), "*")
    return keep_last_per_group(keyed_df, ["coin"], _COIN_ORDER, num_rows)


def _collect_ordered_prices() -> Column:
    """Aggregate a coin's rows from `_get_recent_rows` into a price array, oldest first."""
    return sort_array(collect_list(struct(*_COIN_ORDER, "price_usd")))["price_usd"]


def _risk_level_or_unknown(variation: Column) -> Column:
    return when(variation.isNull(), UNKNOWN_RISK).otherwise(
        risk_level(col("volatility_30d"))
    )


def _round_signal_value(value: Column) -> Column:
    return F.round(coalesce(value, lit(0.0)), SIGNAL_DECIMALS)


def get_latest_per_coin(features: DataFrame) -> DataFrame:
    """Return the latest feature row for each coin, with its risk level."""
    return _get_recent_rows(features, 1).withColumn(
        "risk_level", risk_level(col("volatility_30d"))
    )


def normalized_trend(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute each registered asset's trend line from its latest prices, one row per point."""
    by_coin = _get_recent_rows(prices, TREND_POINTS).groupBy("coin")
    recent_df = by_coin.agg(_collect_ordered_prices().alias("last"))
    joined_df = assets.select("crypto").join(
        recent_df, normalize_coin_name("crypto") == col("coin"), "left"
    )
    points = posexplode(trend_line(col("last"))).alias("point", "trend_value")
    return joined_df.select("crypto", points).withColumn("point", col("point") + 1)


def build_latest_signals(
    features: DataFrame, assets: DataFrame, scorer: Scorer
) -> DataFrame:
    """Build one signal per registered asset from its latest feature row.

    An asset with no history or a zero price gets a neutral signal marked `no_data`.
    """
    latest_row = max_by(struct(*features.columns), struct(*_COIN_ORDER))
    recent_df = (
        _get_recent_rows(features, TREND_POINTS)
        .groupBy("coin")
        .agg(latest_row.alias("newest"), _collect_ordered_prices().alias("last"))
        .select("coin", "last", "newest.*")
    )
    scored_df = scorer(recent_df.filter(col("price_usd") != 0)).drop("crypto")
    joined_df = assets.select("crypto").join(
        scored_df, normalize_coin_name("crypto") == col("coin"), "left"
    )

    variation = percent_change(col("predicted"), col("price_usd"))
    rounded_confidence = _round_signal_value(confidence(variation))

    def zero_if_no_data(col_name: str) -> Column:
        return when(variation.isNull(), 0.0).otherwise(col(col_name))

    return joined_df.select(
        "crypto",
        upper("crypto").alias("coin"),
        direction(variation).alias("prediction"),
        rounded_confidence.alias("probability"),
        zero_if_no_data("price_usd").alias("current_price"),
        zero_if_no_data("predicted").alias("predicted_price"),
        _round_signal_value(variation).alias("variation_pct"),
        zero_if_no_data("market_cap").alias("market_cap"),
        trend_line(col("last")).alias("trend_data"),
        _risk_level_or_unknown(variation).alias("risk_level"),
        rounded_confidence.alias("confidence"),
    )


def build_live_signals(scored_df: DataFrame) -> DataFrame:
    """Build an unrounded signal for each scored feature row."""
    variation = percent_change(col("predicted"), col("price_usd"))
    return scored_df.select(
        "crypto",
        "timestamp",
        col("price_usd").alias("current_price"),
        when(variation.isNull(), 0.0)
        .otherwise(col("predicted"))
        .alias("predicted_price"),
        coalesce(variation, lit(0.0)).alias("variation_pct"),
        direction(variation).alias("prediction"),
        _risk_level_or_unknown(variation).alias("risk_level"),
    )


def signal_history(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Derive a signal from each stored prediction, using the risk level of its candle."""
    volatility_df = features.select(
        "crypto", col("timestamp").alias("open_time"), "volatility_30d"
    )
    variation = percent_change(
        finite_or_null(col("predicted")), finite_or_null(col("actual"))
    )
    return predictions.join(
        never_broadcast(volatility_df), ["crypto", "open_time"], "left"
    ).select(
        "prediction_id",
        "model_date",
        "crypto",
        "open_time",
        direction(variation).alias("prediction"),
        _round_signal_value(variation).alias("variation_pct"),
        _round_signal_value(confidence(variation)).alias("confidence"),
        _risk_level_or_unknown(variation).alias("risk_level"),
    )


def build_request_responses(requests: DataFrame, signals: DataFrame) -> DataFrame:
    """Join requests to the `build_latest_signals` output; unmatched coins are `unsupported`."""
    response_cols = [
        "prediction",
        "current_price",
        "predicted_price",
        "confidence",
        "risk_level",
    ]
    lookup_df = signals.select(
        normalize_coin_name("crypto").alias("_coin"), *response_cols
    ).distinct()
    joined_df = deduplicate_requests(requests.select("request_id", "coin")).join(
        materialize_lookup(lookup_df),
        normalize_coin_name("coin") == col("_coin"),
        "left",
    )
    status = _request_status(col("_coin").isNotNull(), col("prediction") != NO_DATA)
    return joined_df.select(
        "request_id", status, upper("_coin").alias("coin"), *response_cols
    )


def features_at_request_time(
    requests: DataFrame, features: DataFrame, assets: DataFrame
) -> DataFrame:
    """Look up the requested asset's price and risk level as of each request's timestamp."""
    feature_cols = ["timestamp", "price_usd", "change_24h_pct", "rsi_14"]
    supported_coins = get_supported_coins(assets)
    keyed_requests = requests.withColumn("coin", normalize_coin_name("coin"))
    history_df = features.select(
        normalize_coin_name("crypto").alias("coin"),
        "crypto",
        *feature_cols,
        risk_level(col("volatility_30d")).alias("risk_level"),
    )
    joined_df = asof_join(
        flag_supported(
            deduplicate_requests(keyed_requests), col("coin"), supported_coins
        ),
        history_df.join(supported_coins, "coin", "left_semi"),
        "coin",
        ["requested_at", "request_id"],
        _COIN_ORDER,
        find_skewed_keys(
            keyed_requests.select("coin").union(history_df.select("coin")), "coin"
        ),
    )
    status = _request_status(col("supported"), col("timestamp").isNotNull())
    return joined_df.select("request_id", status, *feature_cols, "risk_level")


def _request_status(is_supported: Column, has_data: Column) -> Column:
    return (
        when(~is_supported, "unsupported")
        .when(has_data, "ok")
        .otherwise(NO_DATA)
        .alias("status")
    )
