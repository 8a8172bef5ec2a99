"""Fixed-horizon price forecasting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wickline.functions.times import add_hours
from wickline.models.boosting import STANDARD, Boosting, fit
from wickline.operators.joins import never_broadcast
from wickline.operators.splits import find_holdout_start, filter_usable_rows
from wickline.workspace import materialize_to_parquet

HORIZON_HOURS = 24
FORECAST_SCHEMA = (
    "crypto string, timestamp timestamp, target_time timestamp, train_rows bigint, "
    "current_price double, actual double, predicted double"
)


def forecast_holdout(
    features: DataFrame,
    horizon_hours: int = HORIZON_HOURS,
    settings: Boosting = STANDARD,
) -> DataFrame:
    """Forecast the price `horizon_hours` ahead for every row of the holdout period.

    To prevent leakage of holdout prices, a row is used for training only if its label also predates
    the holdout period. `features` is read repeatedly and should be materialized or cached.
    """
    holdout_start = find_holdout_start(features)
    labels = features.select(
        "crypto",
        col("timestamp").alias("target_time"),
        col("price_usd").alias("actual"),
    )
    with_target_time = filter_usable_rows(features).withColumn(
        "target_time", add_hours(col("timestamp"), horizon_hours)
    )
    labelled = materialize_to_parquet(
        with_target_time.join(
            never_broadcast(labels), ["crypto", "target_time"], "left"
        )
    )

    train_df = labelled.filter(
        col("actual").isNotNull() & (col("target_time") < holdout_start)
    )
    num_train_rows = train_df.count()
    model = fit(train_df, num_train_rows, settings, label="actual")
    return model.score(labelled.filter(col("timestamp") >= holdout_start)).select(
        "crypto",
        "timestamp",
        "target_time",
        lit(num_train_rows).cast("bigint").alias("train_rows"),
        col("price_usd").alias("current_price"),
        "actual",
        "predicted",
    )
