"""Idempotent micro-batch outputs for streaming jobs.

A micro-batch may run again after a failure, with the same batch id and the
same input. Every output here is written to a folder named by the batch id
(overwriting it) and only then recorded in a commit log, so a rerun replaces
its own output and readers see either the old or the new state, never half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = T.StructType([T.StructField("batch", T.LongType())])


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows that Spark knows to be empty, so it plans no work for it."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class CommitLog:
    """Batch ids whose outputs are complete, as a small append-only table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch: int) -> None:
        self.spark.range(1).select(F.lit(int(batch)).cast("long").alias("batch")).write.mode("append").parquet(self.path)

    def table(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return empty_table(self.spark, COMMITS)
            raise

    def latest(self, before: int | None = None) -> int | None:
        t = self.table()
        if before is not None:
            t = t.where(F.col("batch") < before)
        row = t.agg(F.max("batch").alias("m")).collect()[0]
        return row.m


class VersionedTable:
    """A small table rewritten whole for every batch (e.g. counts per hour and state)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self.log = CommitLog(spark, f"{path}/_commits")

    def read(self, before: int | None = None) -> DataFrame:
        v = self.log.latest(before)
        if v is None:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={v}")

    def write(self, df: DataFrame, batch: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/v={batch}")
        self.log.commit(batch)
