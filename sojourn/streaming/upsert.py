"""Day-by-day merge of the event feed into a current-events table, and refresh of the chain models.

The target holds one row per event id. A day's rows replace the stored ones that
were recorded earlier, and only the buckets of ids that the day touches are read
and written. Merging a day again changes nothing, and a progress table records the
last merged day. A restart resumes with that day, since more of its rows may have been
delivered after it was merged.

The segment models depend on transitions only through additive edge counts
(rows and minutes per segment and state pair), and transitions depend only on
the events of their own encounter. After each merge a refresh therefore recomputes the
transitions of the encounters it touched, before and after it,
subtracts the old edges, adds the new ones, and re-solves only the segments
whose edges changed; every other segment keeps its rows. The models keep their
own position among the merges, so a stop between merge and refresh loses nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.functions.lineage import stored
from sojourn.operators import markov as mk
from sojourn.operators import sampling as sp
from sojourn.operators.events import decode_states
from sojourn.operators.transitions import transitions
from sojourn.session import run_dir
from sojourn.sources.tables import FLOW_EVENTS_SCHEMA
from sojourn.spec import DEFAULT_SPEC, FlowSpec
from sojourn.streaming.buckets import CurrentRows, differences
from sojourn.streaming.sinks import VersionedTable, empty_table

DAY = "_day"
MERGE = "_merge"
PROGRESS = T.StructType([T.StructField("batch", T.LongType()), T.StructField("last_day", T.DateType())])


class CurrentEventsTable:
    """Current events merged from day batches of the feed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.rows = CurrentRows(spark, path, FLOW_EVENTS_SCHEMA)

    def _progress(self) -> DataFrame:
        try:
            return self.spark.read.schema(PROGRESS).parquet(f"{self.path}/_progress")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return empty_table(self.spark, PROGRESS)
            raise

    def last_applied(self) -> tuple[int, dt.date | None]:
        """The highest batch number and the latest day applied so far (re-applying an old day moves neither)."""
        row = self._progress().agg(F.max("batch").alias("b"), F.max("last_day").alias("d")).collect()[0]
        return (row.b if row.b is not None else -1, row.d)

    def apply(self, rows: DataFrame, batch: int, last_day: dt.date) -> None:
        """Merge the rows of one or more whole days, of which `last_day` is the last."""
        self.rows.merge(rows, batch)
        self.spark.createDataFrame([(int(batch), last_day)], PROGRESS).write.mode("append").parquet(
            f"{self.path}/_progress"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Current events; with `before`, as they were before that batch."""
        return self.rows.read(before)


def feed_days(feed: DataFrame) -> list[dt.date]:
    """The batch days present in the feed, in order (one per calendar day, so a short list)."""
    day = F.to_date("recorded_at").alias(DAY)
    return [r[0] for r in feed.select(day).distinct().orderBy(DAY).collect()]


def split_by_merge(feed: DataFrame, starts: list[dt.date]) -> DataFrame:
    """The feed's rows in a folder per merge, named by its first day, so that the feed is read once for all merges.

    `starts` are these first days; earlier rows are left out.
    """
    day = F.to_date("recorded_at")
    start = F.array_max(F.filter(F.array(*[F.lit(d) for d in starts]), lambda first: first <= day))
    rows = feed.withColumn(MERGE, start).where(F.col(MERGE).isNotNull())
    path = run_dir(feed.sparkSession, "pending-days")
    rows.write.partitionBy(MERGE).parquet(path)
    return feed.sparkSession.read.schema(rows.schema).parquet(path)


def upsert_days(
    spark: SparkSession, feed: DataFrame, target: str, days_at_once: int = 366,
    after_merge: Callable[[CurrentEventsTable, int], None] | None = None,
) -> CurrentEventsTable:
    """Merge the feed's days in order, resuming with the last one merged.

    The result doesn't depend on how many days of a backlog are merged at
    once; the latest version of an id wins in any case. `after_merge` is called with
    the table and the number of each merge when it is complete.
    """
    table = CurrentEventsTable(spark, target)
    batch, last = table.last_applied()
    pending = [d for d in feed_days(feed) if last is None or d >= last]
    merges = [pending[start : start + days_at_once] for start in range(0, len(pending), days_at_once)]
    rows = split_by_merge(feed, [days[0] for days in merges]) if merges else feed
    for days in merges:
        batch += 1
        table.apply(rows.where(F.col(MERGE) == F.lit(days[0])), batch, days[-1])
        if after_merge is not None:
            after_merge(table, batch)
    return table


# -------------------------------------------------------------- model refresh

EDGE_SCHEMA = T.StructType(
    [T.StructField("pred_var", T.StringType()), T.StructField("pred_val", T.StringType()),
     T.StructField("state", T.StringType()), T.StructField("next_state", T.StringType()),
     T.StructField("n_pair", T.LongType()), T.StructField("sum_minutes", T.LongType())]
)
MODEL_SCHEMA = T.StructType(
    [T.StructField("pred_var", T.StringType()), T.StructField("pred_val", T.StringType()),
     T.StructField("starting_from", T.StringType()), T.StructField("state", T.StringType()),
     T.StructField("predicted_duration", T.DoubleType())]
)
SEGMENT = ["pred_var", "pred_val"]


class ModelTable:
    """Per-segment chain predictions kept equal to those over the applied events."""

    def __init__(self, spark: SparkSession, path: str, lookups: dict[str, DataFrame], spec: FlowSpec = DEFAULT_SPEC):
        self.spark, self.lookups, self.spec = spark, lookups, spec
        self.edges = VersionedTable(spark, f"{path}/edges", EDGE_SCHEMA)
        self.models = VersionedTable(spark, f"{path}/models", MODEL_SCHEMA)

    def _changed_edges(self, events: DataFrame) -> DataFrame:
        """What the edge counts of events with `sign` 1 are above those of events with -1.

        An encounter's events before and after a merge pass as two cases, so that one run does for both.
        """
        version = F.when(F.col("sign") < 0, "-").otherwise("+")
        decoded = decode_states(events, self.lookups["flow_types"]).withColumn("case_id", F.concat(version, "case_id"))
        trans = transitions(decoded, self.lookups["doctors"], self.lookups["visit_types"],
                            self.lookups["location_pods"], self.lookups["time_periods"], self.spec)
        signed = trans.withColumn("sign", F.when(F.col("case_id").startswith("-"), -1).otherwise(1))
        edges = mk.edge_counts(sp.segment_rows(signed, self.spec), SEGMENT, weight="sign")
        return edges.where("n_pair != 0 or sum_minutes != 0")

    def catch_up(self, events: CurrentEventsTable, batch: int) -> None:
        """Refresh the models for all merges up to `batch` that they haven't followed yet."""
        latest = self.models.log.latest()
        for number in range(0 if latest is None else latest + 1, batch + 1):
            self.refresh(events, number)

    def refresh(self, events: CurrentEventsTable, batch: int) -> None:
        """Make the version for a merge from the one before it.

        Touched are the encounters that the changed events belong to now and
        those that held them before, as corrections move events.
        """
        changes = events.rows.changes(batch)
        touched = changes.select("before.encounter_number").union(changes.select("after.encounter_number")).distinct()
        # Their other events are the same before and after the merge.
        others = events.read(batch).join(touched, "encounter_number", "left_semi").join(
            events.rows.replaced(batch), "id", "left_anti"
        ).withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1))))
        # Current events all have an id.
        versions = others.unionByName(differences(changes).where("id is not null"))
        # Stored, as the edges and the list of changed segments both need it.
        delta = stored(self._changed_edges(versions), "changed-edges")
        old_edges = self.edges.read(before=batch)
        edges = (
            old_edges.unionByName(delta)
            .groupBy(*SEGMENT, "state", "next_state")
            .agg(F.sum("n_pair").alias("n_pair"), F.sum("sum_minutes").alias("sum_minutes"))
            .where(F.col("n_pair") != 0)
        )
        changed = delta.select(*SEGMENT).distinct()
        self.edges.write(edges, batch)
        edges = self.edges.read(before=batch + 1)
        fitted = mk.fit_chains(edges.join(changed, SEGMENT, "left_semi"), SEGMENT, self.spec)
        fresh = fitted.predictions().select(*MODEL_SCHEMA.fieldNames())
        kept = self.models.read(before=batch).join(changed, SEGMENT, "left_anti")
        self.models.write(kept.unionByName(fresh), batch)

    def read(self) -> DataFrame:
        return self.models.read()
