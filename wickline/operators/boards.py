"""Market boards: the top coins by market cap, built from feed polls or stored candles."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    lag,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    unix_date,
    upper,
    when,
)

from wickline.functions.labels import change_class, change_label, price_label
from wickline.functions.text import (
    normalize_coin_name,
    matches_query,
    null_to_empty,
    normalize_search_query,
)
from wickline.functions.times import lookback_start, utc_date
from wickline.operators.features import compute_daily_changes
from wickline.operators.joins import asof_join
from wickline.operators.ordering import top_n_per_group, keep_last_per_group, top_n_rows
from wickline.operators.registry import flag_supported, get_supported_coins
from wickline.operators.series import SeriesSpec, over_series
from wickline.workspace import checkpoint_df

BOARD_SIZE = 100
SPARKLINE_DAYS = 7
POLL_ORDER = ("fetched_at", "snapshot_id")


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return the latest poll for each feed."""
    return keep_last_per_group(polls, ["feed_id"], POLL_ORDER)


def feed_status(snapshots: DataFrame, rejected: DataFrame) -> DataFrame:
    """Summarize each feed's latest poll status, last successful update, and poll/failure counts."""
    reasons = rejected.select(col("source_id").alias("snapshot_id"), "reason")
    polls = snapshots.select("feed_id", *POLL_ORDER).join(
        reasons, "snapshot_id", "left"
    )
    return polls.groupBy("feed_id").agg(
        max_by(coalesce("reason", lit("ok")), struct(*POLL_ORDER)).alias("status"),
        F.max("fetched_at").alias("polled_at"),
        F.max(when(col("reason").isNull(), col("fetched_at"))).alias("updated_at"),
        count("*").alias("polls"),
        count("reason").alias("failed_polls"),
    )


def build_display_board(polls: DataFrame, assets: DataFrame) -> DataFrame:
    """Format the quotes of decoded polls for display, flagging coins found in the registry."""
    exploded = polls.select(
        "feed_id", "snapshot_id", posexplode("quotes").alias("position", "quote")
    )
    quotes = exploded.select("*", "quote.*")
    change = col("change_24h_pct")
    return flag_supported(
        quotes, col("coin_id"), assets.select("aggregator_id")
    ).select(
        "feed_id",
        "position",
        "snapshot_id",
        "market_cap_rank",
        "coin_id",
        "name",
        upper(null_to_empty(col("symbol"))).alias("symbol"),
        "current_price",
        price_label(col("current_price")).alias("price_label"),
        change_label(change).alias("change_label"),
        change_class(change).alias("change_class"),
        "sparkline",
        "supported",
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each coin's latest quote across all feeds. Streaming state is one row per coin."""
    payload = struct(*(name for name in quotes.columns if name != "coin_id"))
    latest_quote = max_by(payload, struct(*POLL_ORDER, "position"))
    valid_quotes = quotes.filter(col("coin_id").isNotNull())
    return (
        valid_quotes.groupBy("coin_id")
        .agg(latest_quote.alias("quote"))
        .select("coin_id", "quote.*")
    )


def top_by_market_cap(
    df: DataFrame, name_col: str, rank_col: str, limit: int = BOARD_SIZE
) -> DataFrame:
    """Rank the top `limit` rows by non-null market cap from 1; ties sort by `name_col` ascending."""
    with_market_cap = df.filter(col("market_cap").isNotNull())
    return top_n_rows(with_market_cap, [desc("market_cap"), name_col], limit, rank_col)


def search_boards(searches: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the quotes matching each search, from its feed's latest poll as of the search time.

    `polls` should be checkpointed. Its quotes need only `coin_id`, `name` and `symbol`.
    """
    joined = asof_join(
        searches, polls, "feed_id", ["searched_at", "search_id"], POLL_ORDER
    )
    exploded = joined.withColumn(
        "query", normalize_search_query(col("search_text"))
    ).select(
        "search_id",
        "snapshot_id",
        "query",
        posexplode("quotes").alias("position", "quote"),
    )
    matches = exploded.filter(
        matches_query(col("query"), col("quote.name"), col("quote.symbol"))
    )
    return matches.select("search_id", "position", "snapshot_id", "quote.*")


def compute_rank_changes(polls: DataFrame) -> DataFrame:
    """Return coins that entered, left or changed rank between consecutive polls of a feed.

    `polls` should contain only valid polls and be checkpointed.
    """

    def with_previous(df: DataFrame, series: SeriesSpec) -> DataFrame:
        return df.withColumn("before", lag("after").over(series.window))

    rankings = polls.select(
        "feed_id", *POLL_ORDER, col("quotes.coin_id").alias("after")
    )
    paired = over_series(rankings, "feed_id", POLL_ORDER, 1, with_previous)
    changed = paired.filter(col("before") != col("after"))
    exploded_ids = posexplode(concat("before", "after")).alias("offset", "coin_id")
    entries = changed.select(
        "feed_id", *POLL_ORDER, size("before").alias("old_size"), exploded_ids
    )

    position = col("offset") + 1
    old_size = col("old_size")
    old_rank = col("old_place")
    new_rank = col("new_place")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
    )
    group_cols = ("snapshot_id", "coin_id", "feed_id", "fetched_at")
    return (
        entries.filter(col("coin_id").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.min(when(position <= old_size, position)).alias("old_place"),
            F.min(when(position > old_size, position - old_size)).alias("new_place"),
        )
        .filter(~old_rank.eqNullSafe(new_rank))
        .select(
            *group_cols,
            movement.otherwise("down").alias("movement"),
            old_rank,
            new_rank
        )
    )


def board_from_candles(
    candles: DataFrame, assets: DataFrame, as_of: datetime, limit: int = BOARD_SIZE
) -> DataFrame:
    """Build a market board from the week of clean candles ending at `as_of`."""
    timestamp = col("timestamp")
    last_week = checkpoint_df(
        compute_daily_changes(candles, lookback_start(as_of, SPARKLINE_DAYS), as_of)
    )
    latest = keep_last_per_group(last_week, ["crypto"], ["timestamp"])
    top_assets = top_by_market_cap(latest, "crypto", "market_cap_rank", limit).select(
        "market_cap_rank",
        "crypto",
        timestamp.alias("quote_time"),
        col("price_usd").alias("current_price"),
        "market_cap",
        "change_24h_pct",
    )
    # Join first so that sparkline prices are collected only for the top `limit` assets.
    top_prices = last_week.select("crypto", timestamp, "price_usd").join(
        broadcast(top_assets), "crypto"
    )
    sparkline = sort_array(collect_list(struct(timestamp, "price_usd")))["price_usd"]
    board = top_prices.groupBy(*top_assets.columns).agg(sparkline.alias("sparkline"))
    return flag_supported(
        board, normalize_coin_name("crypto"), get_supported_coins(assets)
    )


def daily_top_market_cap(candles: DataFrame, limit: int = BOARD_SIZE) -> DataFrame:
    """Return the end-of-day market cap rankings, with each asset's rank on the previous day."""
    with_market_cap = candles.filter(col("market_cap").isNotNull())
    with_date = with_market_cap.withColumn("candle_date", utc_date(col("open_time")))
    daily_closes = keep_last_per_group(
        with_date, ["crypto", "candle_date"], ["open_time"]
    )
    ranked = top_n_per_group(
        daily_closes,
        ["candle_date"],
        [desc("market_cap"), "crypto"],
        limit,
        "market_cap_rank",
    )
    # Each asset has at most one row per day at this point.
    asset_window = Window.partitionBy("crypto").orderBy(unix_date("candle_date"))
    previous_day = asset_window.rangeBetween(-1, -1)
    return ranked.select(
        "candle_date",
        "market_cap_rank",
        "crypto",
        "market_cap",
        col("close_price").alias("price_usd"),
        F.max("market_cap_rank").over(previous_day).alias("previous_rank"),
    )
