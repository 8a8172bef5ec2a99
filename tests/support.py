"""Helpers for building small inputs and comparing results."""

import math
import os
import random
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline import schemas
from wickline.operators.joins import BROADCAST_THRESHOLD_KEY
from wickline.operators.series import CHUNK_ROWS_KEY
from wickline.session import build_session
from wickline.sources.tables import SCHEMAS

# A Sunday.
START = datetime(2025, 6, 1, tzinfo=UTC)
# Rounded columns may differ by one step when the exact value is a rounding tie.
ROUNDING_STEPS = {"variation_pct": 1e-4, "confidence": 1e-4, "trend_value": 1e-2}
# Force the large-data code paths on small inputs: chunk series and disable broadcast joins.
LARGE_DATA_SETTINGS = {
    CHUNK_ROWS_KEY: "100",
    BROADCAST_THRESHOLD_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def start_session() -> SparkSession:
    """Start a small local session. Its time zone has DST and a half-hour offset; neither should affect results."""
    overrides = {
        "spark.driver.memory": "6g",
        # Compilation and class loading dominate the runtime on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[4]", overrides)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def require_data_folder(name: str) -> str:
    """Return the path to a sample dataset, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def count_parquet_rows(folder) -> int:
    """Count the rows in all Parquet files under a folder, including hidden files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def create_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, struct), struct)


def make_raw_candle(
    row_id: int, crypto: str, hour: float, close, loaded: float = 0, **overrides
) -> dict:
    """Build a raw candle record that is valid unless `close` or `overrides` make it invalid."""
    defaults = {"open_price": "5", "high_price": "9", "low_price": "1", "volume": "2"}
    metadata = {
        "row_id": row_id,
        "crypto": crypto,
        "open_time": at(hour),
        "loaded_at": at(loaded),
    }
    return {
        **metadata,
        **defaults,
        "close_price": str(close),
        "market_cap": 1e6,
        **overrides,
    }


def create_candle_df(spark: SparkSession, closes: dict[str, list[float]]) -> DataFrame:
    """Create valid hourly candles from `START` with the given closes. Volumes count up from 1."""
    rows = [
        (
            name,
            at(hour),
            5.0,
            9.0,
            1.0,
            float(close),
            hour + 1.0,
            at(hour + 1),
            1e3 * close,
        )
        for name, series in closes.items()
        for hour, close in enumerate(series)
    ]
    return create_df(spark, rows, schemas.CANDLES)


def write_parquet(path: Path, rows, schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def write_tables(folder: Path, **tables) -> str:
    """Write every source table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def run_with_crash(make_job, rows, landing_dir):
    """Stream shuffled rows from three files, crashing and restarting once.

    The second batch is applied but not checkpointed, so the restarted job replays it.
    """
    job = make_job()
    shuffled = random.Random(9).sample(rows, len(rows))

    def write_part(part):
        write_parquet(
            landing_dir / f"{part}.parquet", shuffled[part::3], SCHEMAS[job.source]
        )

    def apply_then_crash(batch_df, batch_id, apply=job.apply):
        apply(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped before saving progress")

    write_part(0)
    write_part(1)
    job.apply = apply_then_crash
    with pytest.raises(StreamingQueryException, match="stopped before saving progress"):
        job.catch_up(str(landing_dir), files_per_batch=1)
    write_part(2)
    return make_job().catch_up(str(landing_dir), files_per_batch=1)


def collect_records(df: DataFrame, *order: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by the `order` columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: _sort_key(row[n] for n in order)
    )


def collect_column(df: DataFrame, name: str, *order: str) -> list:
    return [row[name] for row in collect_records(df, *(order or [name]))]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order.

    Doubles must match to nine significant digits and zeros exactly, except for `r2` and
    the columns in `ROUNDING_STEPS`, which also have an absolute tolerance.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if "double" not in str(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(
                    *pair, name
                ), f"{name}: {pair} in {actual.slice(index, 1).to_pylist()}"


def _describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in schema]


def _sort_key(values) -> list:
    return [(value is not None, value) for value in values]


def _values_match(actual, expected, column_name: str) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        # r2 is computed by subtracting from 1, so it needs an absolute tolerance near 0.
        tolerance = 1.001 * ROUNDING_STEPS.get(
            column_name, 1e-12 if column_name == "r2" else 0
        )
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, column_name) for a, b in zip(actual, expected)
        )
    return actual == expected
