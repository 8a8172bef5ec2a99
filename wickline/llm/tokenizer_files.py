"""Helpers for locating and reading tokenizer vocabulary files."""

import os

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Give the folder of {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{directory}/{filename}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or any URL that Spark can read.

    This runs on the driver; executors receive the contents by broadcast.
    """
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()
