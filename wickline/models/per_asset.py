"""Per-asset ridge regression, so that high-priced coins do not dominate low-priced ones.

Fitting needs only sums of products, which Spark computes as ordinary distributed aggregates,
so an asset's full history is never collected in one place.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    get,
    pandas_udf,
    sqrt,
    when,
)

from wickline.functions.numbers import integer_divide
from wickline.operators.joins import broadcast_if_small, materialize_lookup
from wickline.operators.series import profile_key_skew, with_position
from wickline.operators.splits import (
    HOLDOUT_TRAIN_PERCENT,
    get_model_inputs,
    filter_usable_rows,
)
from wickline.schemas import TARGET
from wickline.workspace import checkpoint_df

MIN_ROWS = 10
# Added to the diagonal of the correlation matrix to keep it invertible with collinear inputs.
RIDGE_PENALTY = 1e-3


def fit_ridge(
    train_df: DataFrame, input_cols: Sequence[str], penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit one model per asset, returning `means` (inputs, then target) and the input `weights`."""
    columns = [*input_cols, TARGET]
    # Use a constant column's value as its mean so that it centers to exactly zero.
    mean_exprs = (
        when(F.min(c) == F.max(c), F.min(c)).otherwise(avg(c)) for c in columns
    )
    means = checkpoint_df(
        train_df.groupBy("crypto").agg(array(*mean_exprs).alias("means"))
    )
    centered = train_df.join(broadcast_if_small(means), "crypto").select(
        "crypto", *_center_columns(columns)
    )
    pairs = combinations_with_replacement(columns, 2)
    products = expr(
        "array({})".format(", ".join(f"sum(`{a}` * `{b}`)" for a, b in pairs))
    )
    asset_stats = (
        centered.groupBy("crypto").agg(products.alias("products")).join(means, "crypto")
    )
    weights = _solve_ridge_weights(col("products"), len(input_cols), penalty)
    return asset_stats.select("crypto", "means", weights.alias("weights"))


def score_ridge(
    df: DataFrame, models: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Add `predicted` from each asset's model, and its mean training price as `baseline`."""
    baseline = get("means", len(input_cols))
    terms = (
        deviation * get("weights", i)
        for i, deviation in enumerate(_center_columns(input_cols))
    )
    joined = df.join(materialize_lookup(models), "crypto")
    scored = joined.withColumns(
        {"baseline": baseline, "predicted": sum(terms, baseline)}
    )
    return scored.drop("means", "weights")


def evaluate_per_asset_holdout(
    features: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Return per-asset model and mean-baseline RMSE on a chronological train/test split."""
    input_cols = get_model_inputs(features)
    skew_profile = profile_key_skew(features, "crypto")
    indexed = with_position(
        filter_usable_rows(features), "crypto", ["timestamp"], *skew_profile
    )
    is_train = col("position") < integer_divide(
        col("length") * HOLDOUT_TRAIN_PERCENT, 100
    )
    eligible = checkpoint_df(indexed.where(col("length") >= min_rows))
    scored = score_ridge(
        eligible, fit_ridge(eligible.where(is_train), input_cols), input_cols
    )

    def rmse(prediction_col: str, in_split: Column) -> Column:
        return sqrt(avg(when(in_split, F.pow(col(TARGET) - col(prediction_col), 2))))

    return scored.groupBy("crypto").agg(
        count_if(is_train).alias("train_rows"),
        count_if(~is_train).alias("test_rows"),
        rmse("baseline", is_train).alias("baseline_train_rmse"),
        rmse("baseline", ~is_train).alias("baseline_test_rmse"),
        rmse("predicted", is_train).alias("train_rmse"),
        rmse("predicted", ~is_train).alias("test_rmse"),
    )


def _center_columns(columns: Sequence[str]) -> list[Column]:
    return [(col(name) - get("means", i)).alias(name) for i, name in enumerate(columns)]


def _solve_ridge_weights(products: Column, width: int, penalty: float) -> Column:
    """Solve each asset's normal equations, given their upper triangle with the target last."""

    @pandas_udf("array<double>")
    def solve(upper_triangles: pd.Series) -> pd.Series:
        row_idx, col_idx = np.triu_indices(width + 1)
        sums = np.zeros((len(upper_triangles), width + 1, width + 1))
        sums[:, row_idx, col_idx] = sums[:, col_idx, row_idx] = np.stack(
            upper_triangles.to_numpy()
        )
        gram = sums[:, :width, :width]
        moment = sums[:, :width, width]
        scale = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))
        scale = np.where(scale > 0, scale, 1.0)
        correlation = gram / scale[:, :, None] / scale[:, None, :] + penalty * np.eye(
            width
        )
        weights = (
            np.linalg.solve(correlation, (moment / scale)[:, :, None])[:, :, 0] / scale
        )
        return pd.Series(list(weights))

    return solve(products)
