"""Join strategy hints and an as-of join, for cases Spark does not plan on its own."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, to_json

from wickline.operators.series import forward_fill
from wickline.workspace import checkpoint_df

BROADCAST_THRESHOLD_KEY = "spark.wickline.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024


def fits_broadcast(table: DataFrame) -> bool:
    """Eagerly measure a stored or checkpointed table and check it against the broadcast threshold."""
    threshold_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= threshold_bytes


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed table if it passes `fits_broadcast`.

    Spark cannot tell at planning time that an aggregate of a large table is small, and would
    shuffle the other side before finding out. A table over the threshold falls back to a shuffle
    join, where adaptive query execution handles skewed keys.
    """
    return broadcast(table) if fits_broadcast(table) else table


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Checkpoint a derived lookup table so it is computed once, then apply `broadcast_if_small`."""
    return broadcast_if_small(checkpoint_df(table))


def never_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, to prevent a broadcast.

    Spark estimates table size from the compressed source files, which can be 100x too low.
    """
    return table.hint("merge")


def asof_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    event_order: Sequence[str],
    history_order: Sequence[str],
    skewed_keys: Sequence | None = None,
) -> DataFrame:
    """Left join each event to the latest `history` row with the same key at or before its time.

    `event_order` and `history_order` list the time column followed by tiebreakers; among history
    rows with the same time, the one that sorts last is used. The inputs must share no column but
    `key`. They are unioned and history is forward-filled, so each event matches at most one row.
    """
    event_time, *event_tiebreakers = event_order
    history_time, *history_tiebreakers = history_order
    payload = struct(*(name for name in history.columns if name != key))
    history_rows = history.select(
        key,
        *history_tiebreakers,
        col(history_time).alias("_at"),
        lit(False).alias("_is_event"),
        payload.alias("_found"),
    )
    event_rows = events.withColumns({"_at": col(event_time), "_is_event": lit(True)})
    timeline = event_rows.unionByName(history_rows, allowMissingColumns=True)
    order_cols = ["_at", "_is_event", *history_tiebreakers, *event_tiebreakers]
    filled = forward_fill(timeline, key, order_cols, "_found", skewed_keys)
    return filled.filter("_is_event").select(*events.columns, "_found.*")
