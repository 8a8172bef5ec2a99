"""Evaluation metrics for any DataFrame with `actual` and `predicted` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    grouping,
    lag,
    lit,
    max_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wickline.functions.numbers import finite_or_null, is_finite
from wickline.functions.times import add_hours, utc_date
from wickline.operators.joins import never_broadcast
from wickline.operators.ordering import keep_last_per_group
from wickline.operators.profiling import approx_quantile_aggregates
from wickline.operators.series import SeriesSpec, over_series, with_position
from wickline.operators.splits import (
    assign_test_fold,
    is_usable,
    build_projected_training_set,
)
from wickline.workspace import checkpoint_df

METRICS = ("mae", "rmse", "r2")
EXPORT_DECIMALS = 4
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_PREDICTION_KEY = ("model_date", "crypto", "open_time")


def absolute_error() -> Column:
    return F.abs(col("actual") - col("predicted"))


def error_metrics() -> list[Column]:
    """Return aggregate expressions for `mae` and `rmse`."""
    error = absolute_error()
    # RMSE >= MAE mathematically, but rounding can break this when all errors are equal.
    rmse = greatest(sqrt(avg(error * error)), avg(error))
    return [avg(error).alias("mae"), rmse.alias("rmse")]


def regression_metrics(min_rows: int = 2) -> list[Column]:
    """Return aggregate expressions for `samples`, `mae`, `rmse` and `r2`.

    If `actual` is constant, r2 is 1 for a perfect fit and 0 otherwise. It is null for groups with
    fewer than `min_rows` rows.
    """
    error = absolute_error()
    r2 = (
        when(count("*") < min_rows, None)
        .when(F.min("actual") == F.max("actual"), (F.max(error) == 0).cast("double"))
        .otherwise(1 - try_divide(avg(error * error), var_pop("actual")))
    )
    return [count("*").alias("samples"), *error_metrics(), r2.alias("r2")]


def metrics_by_asset(
    scored_df: DataFrame, by: Sequence[str] = (), min_rows: int = 2
) -> DataFrame:
    """Compute per-asset and overall metrics in one pass. Per-asset r2 uses the asset's own mean."""
    is_total = grouping("crypto") == 1
    grouped = scored_df.groupingSets([[*by, "crypto"], [*by]], *by, "crypto")
    scope = when(is_total, "total").otherwise("asset").alias("scope")
    metrics_df = grouped.agg(scope, *regression_metrics(min_rows)).fillna("", "crypto")
    return metrics_df.filter(col("samples") > 0).select(
        *by, "scope", "crypto", "samples", *METRICS
    )


def compute_fold_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), min_rows: int = 2
) -> DataFrame:
    """Compute metrics per `fold`, plus their unweighted mean in a row with a null `fold`."""
    per_fold_df = scored_df.groupBy(*by, "fold").agg(*regression_metrics(min_rows))
    summary_df = per_fold_df.groupingSets([[*by, "fold"], [*by]], *by, "fold").agg(
        F.sum("samples").alias("samples"), *(avg(name).alias(name) for name in METRICS)
    )
    split_label = coalesce(
        concat(lit("fold_"), col("fold").cast("string")), lit("mean")
    )
    return summary_df.withColumn("split", split_label)


def format_prediction_export(predictions: DataFrame) -> DataFrame:
    """Format predictions for dashboards: null out non-finite values and add the absolute error."""
    cleaned_df = predictions.withColumns(
        {n: finite_or_null(col(n)) for n in ("actual", "predicted")}
    )
    return cleaned_df.withColumnRenamed("open_time", "timestamp").withColumn(
        "error", absolute_error()
    )


def export_metrics(export_df: DataFrame) -> DataFrame:
    """Compute rounded error metrics per model date. `samples` includes rows with null values."""
    metrics_df = export_df.groupBy("model_date").agg(
        count("*").alias("samples"), *error_metrics()
    )
    rounded_cols = (
        F.round(name, EXPORT_DECIMALS).alias(name) for name in ("mae", "rmse")
    )
    return metrics_df.select(
        "model_date", lit("ok").alias("status"), "samples", *rounded_cols
    )


def filter_evaluable_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows where both `actual` and `predicted` are finite."""
    return predictions.filter(is_finite(col("actual")) & is_finite(col("predicted")))


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per model version and candle, dropping it if not evaluable."""
    return filter_evaluable_predictions(
        keep_last_per_group(predictions, _PREDICTION_KEY, ["prediction_id"])
    )


def fold_metric_summary(predictions: DataFrame) -> DataFrame:
    """Compute each model version's metrics on consecutive time-based folds, plus their mean."""
    order = ["open_time", "crypto", "prediction_id"]
    indexed_df = with_position(
        filter_evaluable_predictions(predictions), "model_date", order
    )
    folds_df = indexed_df.withColumn(
        "fold", assign_test_fold(col("position"), col("length"))
    )
    summary_df = compute_fold_metrics(
        folds_df.filter(col("fold").isNotNull()), ["model_date"]
    )
    return summary_df.select("model_date", "split", "samples", *METRICS)


def compare_model_versions(predictions: DataFrame) -> DataFrame:
    """Compare each model version with the previous one, per asset, on the candles both scored."""
    dates_df = predictions.agg(sort_array(collect_set("model_date")).alias("dates"))
    version_pairs_df = dates_df.select(
        "dates", posexplode("dates").alias("place", "model_date")
    ).select("model_date", get("dates", col("place") - 1).alias("previous_date"))
    # A candle has at most one row per model date.
    version_window = Window.partitionBy("crypto", "open_time").orderBy("model_date")
    error = absolute_error()
    previous_error = col("previous_error")
    comparison_df = (
        get_latest_predictions(predictions)
        .withColumn("previous_date", lag("model_date").over(version_window))
        .withColumn("previous_error", lag(error).over(version_window))
        .groupBy("model_date", "crypto", "previous_date")
        .agg(
            count("*").alias("shared_rows"),
            avg(error).alias("mae"),
            avg(previous_error).alias("previous_mae"),
            count_if(error < previous_error).alias("better_rows"),
            count_if(error > previous_error).alias("worse_rows"),
        )
    )
    consecutive_df = comparison_df.join(
        version_pairs_df, ["model_date", "previous_date"], "left_semi"
    )
    return consecutive_df.select(*comparison_df.columns)


def direction_hit_rate(predictions: DataFrame) -> DataFrame:
    """Compute next-hour directional accuracy per version and asset. No change counts as down."""
    latest_df = get_latest_predictions(predictions)
    next_hour_df = latest_df.select(
        "model_date",
        "crypto",
        add_hours(col("open_time"), -1).alias("open_time"),
        col("actual").alias("next_actual"),
    )
    predicted_up = col("predicted") > col("actual")
    actual_up = col("next_actual") > col("actual")
    counts_df = (
        latest_df.join(never_broadcast(next_hour_df), list(_PREDICTION_KEY))
        .groupBy("model_date", "crypto")
        .agg(
            count("*").alias("calls"),
            count_if(predicted_up).alias("up_calls"),
            count_if(predicted_up == actual_up).alias("hits"),
        )
    )
    return counts_df.withColumn("hit_rate", col("hits") / col("calls"))


def daily_error_trend(predictions: DataFrame) -> DataFrame:
    """Compute error metrics and the worst prediction (oldest on ties) per version and candle date."""
    sort_key = struct(
        absolute_error().alias("error"), bitwise_not("prediction_id").alias("age")
    )
    worst_candle = max_by(struct("crypto", "open_time"), sort_key)
    return (
        filter_evaluable_predictions(predictions)
        .groupBy("model_date", utc_date(col("open_time")).alias("candle_date"))
        .agg(
            count("*").alias("samples"),
            count_distinct("crypto").alias("asset_count"),
            *error_metrics(),
            F.max(absolute_error()).alias("worst_error"),
            worst_candle["crypto"].alias("worst_crypto"),
            worst_candle["open_time"].alias("worst_time"),
        )
    )


def estimate_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the absolute error per model version and asset."""
    return (
        filter_evaluable_predictions(predictions)
        .groupBy("model_date", "crypto")
        .agg(
            count("*").alias("samples"),
            *approx_quantile_aggregates(absolute_error(), ERROR_QUANTILES),
            F.max(absolute_error()).alias("max_error"),
        )
    )


def persistence_baseline(features: DataFrame) -> DataFrame:
    """Compute holdout metrics for a naive baseline that predicts the previous price."""

    def add_naive_forecast(df: DataFrame, spec: SeriesSpec) -> DataFrame:
        price = col("price_usd")
        return df.withColumns(
            {"actual": price, "predicted": lag(price).over(spec.window)}
        )

    usable_flag = is_usable(features).alias("usable")
    prices_df = checkpoint_df(
        features.select("crypto", "timestamp", "price_usd", usable_flag)
    )
    scored_df = over_series(prices_df, "crypto", ["timestamp"], 1, add_naive_forecast)
    training_set = build_projected_training_set(
        scored_df.filter("usable"), "actual", "predicted"
    )
    return metrics_by_asset(training_set.holdout.test(training_set.rows))
