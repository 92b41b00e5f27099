"""Where the text jobs find their tables and tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer's file in the folder that TOKENIZER_DIR names on all machines."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
