"""Tables that batches change in place, bucket by bucket.

A batch rewrites the buckets that it touches, into a folder of its own, and
records them only when all are written. So a reader sees a batch whole or not at
all, a batch that runs again replaces its own output, and the table can be read
as it was before any batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.operators.events import current_versions
from sojourn.streaming.sinks import empty_table

BUCKET = "_bucket"


class BucketTable:
    """Rows in numbered buckets; `bucket` is the SQL expression of a row's number."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, bucket: str):
        self.spark, self.path, self.schema, self.bucket = spark, path, schema, bucket
        self.commits = T.StructType([T.StructField("batch", T.LongType()), T.StructField(BUCKET, T.LongType())])

    def _committed(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.commits).parquet(f"{self.path}/_commits")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return empty_table(self.spark, self.commits)
            raise

    def touched(self, rows: DataFrame) -> list[int]:
        """The numbers of the buckets that these rows belong to."""
        return [r[0] for r in rows.select(F.expr(self.bucket).cast("long")).distinct().collect() if r[0] is not None]

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of some buckets only; with `before`, as they were before that batch."""
        done = self._committed()
        if before is not None:
            done = done.where(F.col("batch") < before)
        if buckets is not None:
            done = done.where(F.col(BUCKET).isin(buckets))
        latest = [f"{r[1]}/{r[0]}" for r in done.groupBy(BUCKET).agg(F.max("batch")).collect()]
        if not latest:
            return empty_table(self.spark, self.schema)
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, *self.commits.fields]))
        # On folder names alone, so no other folder is read.
        current = F.concat_ws("/", "batch", BUCKET).isin(latest)
        return stored.parquet(f"{self.path}/rows").where(current).select(self.schema.fieldNames())

    def write(self, rows: DataFrame, buckets: list[int], batch: int) -> None:
        """Replace the content of `buckets` by `rows`, all of which belong there.

        Rows of a bucket are brought together first, as otherwise every task
        would write a file into every bucket; Spark splits buckets that are too large for a task.
        """
        names = self.schema.fieldNames()
        numbered = rows.select(*names, F.expr(self.bucket).cast("long").alias(BUCKET))
        numbered.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.path}/rows/batch={batch}")
        numbers = F.array(*[F.lit(int(b)) for b in buckets]).cast("array<bigint>")
        self.spark.range(0, 1, 1, 1).select(F.lit(int(batch)).cast("long").alias("batch"), F.explode(numbers).alias(BUCKET)).write.mode(
            "append"
        ).parquet(f"{self.path}/_commits")


class CurrentRows:
    """The current version of every row of a feed, one stored row per id.

    Ids are numbered in order of arrival, so buckets of `span` ids hold what
    arrived together: a batch touches the latest ones, and a few of its
    corrections' and late rows'.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, span: int = 100_000):
        self.spark, self.path, self.schema = spark, path, schema
        self.table = BucketTable(spark, f"{path}/current", schema, f"floor(id / {span})")

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Let every row that was recorded later than the stored one with its id replace it."""
        buckets = self.table.touched(rows)
        fresh = current_versions(rows.select(self.schema.fieldNames()))
        held = self.table.read(buckets, before=batch)
        pairs = fresh.select("id", F.struct("*").alias("after")).join(
            held.select("id", F.struct("*").alias("before")), "id", "left"
        )
        later = F.col("before").isNull() | (F.col("after.recorded_at") > F.col("before.recorded_at"))
        pairs.where(later).select("before", "after").write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch}")
        after = self.changes(batch).select("after.*")
        self.table.write(held.join(self.replaced(batch), "id", "left_anti").unionByName(after), buckets, batch)

    def changes(self, batch: int) -> DataFrame:
        """What a batch replaced: the row `before`, null for a new id, and `after`."""
        row = T.StructType(self.schema.fields)
        schema = T.StructType([T.StructField("before", row), T.StructField("after", row)])
        return self.spark.read.schema(schema).parquet(f"{self.path}/changes/batch={batch}")

    def replaced(self, batch: int) -> DataFrame:
        """The ids that a batch gave a later version; new ids, mostly the bulk of a batch, aren't among them."""
        return self.changes(batch).where("before.id is not null").select("before.id")

    def read(self, before: int | None = None) -> DataFrame:
        return self.table.read(before=before)


def differences(changes: DataFrame) -> DataFrame:
    """The rows of changed events with `sign`: -1 as they were before, 1 as they are now."""
    before = changes.where(F.col("before").isNotNull()).select("before.*", F.lit(-1).alias("sign"))
    return before.unionByName(changes.select("after.*", F.lit(1).alias("sign")))
