"""Asset registry lookups and label encoding of asset names for models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from wickline.functions.text import normalize_coin_name
from wickline.operators.joins import broadcast_if_small, materialize_lookup
from wickline.operators.ordering import number_rows

UNKNOWN_CODE = -1


def get_supported_coins(assets: DataFrame) -> DataFrame:
    """Return the distinct lowercase names that callers may request, in the column `coin`."""
    return assets.select(normalize_coin_name("crypto").alias("coin")).distinct()


def flag_supported(df: DataFrame, value: Column, allowed_df: DataFrame) -> DataFrame:
    """Add a non-null `supported` flag: whether `value` is in the single-column `allowed_df`."""
    lookup_df = allowed_df.toDF("_allowed").distinct()
    joined_df = df.join(lookup_df, value == col("_allowed"), "left")
    return joined_df.withColumn("supported", col("_allowed").isNotNull()).drop(
        "_allowed"
    )


def filter_asset(df: DataFrame, name: str | None) -> DataFrame:
    """Filter to one asset, matching its name case-insensitively."""
    return df.filter(normalize_coin_name("crypto") == normalize_coin_name(lit(name)))


def build_rank_codes(df: DataFrame) -> DataFrame:
    """Label-encode distinct asset names as `crypto_encoded`, from 0 in code point order.

    A new name shifts the codes after it, so a model is saved with the codes it was trained on.
    """
    codes_df, _ = number_rows(
        df.select("crypto").distinct(), ["crypto"], "crypto_encoded"
    )
    return codes_df.withColumn("crypto_encoded", col("crypto_encoded").cast("int"))


def with_asset_codes(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add `crypto_encoded` by exact name match on `build_rank_codes` output or a stored copy."""
    encoded_df = df.join(broadcast_if_small(codes_df), "crypto", "left")
    return encoded_df.fillna(UNKNOWN_CODE, "crypto_encoded")


def with_frozen_codes(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Add `crypto_encoded` from the registry's manually maintained codes, ignoring name case."""
    codes_df = assets.groupBy(normalize_coin_name("crypto").alias("_coin")).agg(
        F.min("frozen_code").alias("crypto_encoded")
    )
    # Materialize the lookup: joining the aggregate directly would send all rows of a skewed asset
    # to one task.
    join_condition = normalize_coin_name("crypto") == col("_coin")
    joined_df = df.drop("crypto_encoded").join(
        materialize_lookup(codes_df), join_condition, "left"
    )
    return joined_df.drop("_coin").fillna(UNKNOWN_CODE, "crypto_encoded")


def compare_codes(candles: DataFrame, assets: DataFrame) -> DataFrame:
    """Compare each asset name's rank code with its frozen code.

    Where they differ, a model trained on one encoding and served with the other misidentifies the
    asset.
    """
    rank_codes_df = build_rank_codes(candles).withColumnRenamed(
        "crypto_encoded", "rank_code"
    )
    comparison_df = with_frozen_codes(rank_codes_df, assets).withColumnRenamed(
        "crypto_encoded", "frozen_code"
    )
    return comparison_df.withColumn("agrees", col("rank_code") == col("frozen_code"))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop exact duplicates of logged signal requests."""
    return requests.distinct()


def count_requests_by_coin(requests: DataFrame) -> DataFrame:
    """Count distinct requests per coin, ignoring case."""
    non_null_df = requests.filter(col("coin").isNotNull())
    deduped_df = deduplicate_requests(
        non_null_df.select("request_id", normalize_coin_name("coin").alias("coin"))
    )
    return deduped_df.groupBy("coin").agg(count("*").alias("request_count"))


def get_most_requested_coin(requests: DataFrame) -> str | None:
    """Return the most requested coin, or None if there is none. Ties break by code point order."""
    top_row = (
        count_requests_by_coin(requests).orderBy(desc("request_count"), "coin").first()
    )
    return top_row["coin"] if top_row else None


def registry_coverage(
    assets: DataFrame, raw_df: DataFrame, requests: DataFrame
) -> DataFrame:
    """List every coin in the registry, raw data or requests, numbered in code point order."""
    raw_counts_df = (
        raw_df.groupBy("crypto")
        .count()
        .groupBy(normalize_coin_name("crypto").alias("coin"))
        .agg(F.sum("count").alias("raw_rows"), count("*").alias("spellings"))
    )
    all_coins_df = (
        get_supported_coins(assets)
        .withColumn("supported", lit(True))
        .join(raw_counts_df, "coin", "full")
        .join(count_requests_by_coin(requests), "coin", "full")
        .fillna({"supported": False, "raw_rows": 0, "spellings": 0, "request_count": 0})
    )
    indexed_df, _ = number_rows(all_coins_df, ["coin"], "position")
    return indexed_df.select(
        "coin",
        (col("position") + 1).alias("position"),
        "supported",
        "raw_rows",
        "spellings",
        "request_count",
    )
