"""Shared storage for intermediate results that must survive executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.folders import Folder, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LIBRARY_ARCHIVE_NAME = "wickline.zip"

# Tables materialized so far by the innermost running `stored_step`.
_step_tables: ContextVar[list[TemporaryFolder]] = ContextVar("step_tables")
_distribution_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wickline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that lasts until the application exits."""
    return _create_temp_folder(spark).path


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless the session already distributes it."""
    package_dir = Path(__file__).resolve().parent
    sc = spark.sparkContext
    with _distribution_lock:
        if not package_dir.is_dir() or any(
            path.endswith(LIBRARY_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        archive_file = Folder(spark, create_scratch_folder(spark)).child(
            LIBRARY_ARCHIVE_NAME
        )
        archive_file.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_file.path)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so that repeated reads do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to a Parquet table in a scratch folder and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives Spark size
    statistics. The upstream shuffle files are cleaned up as soon as it is written.
    """
    spark = df.sparkSession
    folder = _create_temp_folder(spark)
    _step_tables.get([]).append(folder)
    path = folder.child("rows").path
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def stored_step(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `build` to materialize its result and then delete its intermediate tables.

    Intermediate tables are those that `build` writes with `materialize_to_parquet`. A multi-step
    job therefore needs scratch space for its largest step rather than for all steps combined.
    """

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        intermediate_tables = []
        token = _step_tables.set(intermediate_tables)
        try:
            df = build(*args, **kwargs)
        finally:
            _step_tables.reset(token)
        result = materialize_to_parquet(df)
        for table in intermediate_tables:
            table.discard()
        return result

    return wrapper


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(
        spark, f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    )
