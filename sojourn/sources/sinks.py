"""Writers for job outputs, and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# State names can begin or end with blanks, which are kept.
AS_STORED = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write `df` as one delimited text file with a header into folder `path`, overwriting it.

    Meant for small report tables (one row per state); the single output
    file keeps the rows in the order of `df`.
    """
    df.coalesce(1).write.mode("overwrite").options(sep=sep, **AS_STORED).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|") -> DataFrame:
    """Read back what write_delimited wrote."""
    return spark.read.schema(schema).options(sep=sep, **AS_STORED).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write `df` as a Parquet table."""
    df.write.mode(mode).parquet(path)
