"""Cutting lineage where one intermediate table feeds several branches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sojourn.session import run_dir, shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and return it read back.

    Used where several branches of one job read the same shuffled table:
    without it each branch prunes different columns and re-runs the scan and
    shuffles. The checkpoint is reliable storage, so a lost executor costs a
    re-read rather than a recomputation from the raw feed, and the written
    table keeps its partitioning.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        shared_dir(spark)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet into a new folder of the shared folder and read it back.

    The plan before runs once, and a lost executor costs a re-read of the table.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
