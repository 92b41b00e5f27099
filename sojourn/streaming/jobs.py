"""Streaming jobs that keep tables current as event feeds arrive.

A feed is read as a file stream; lookups are static. Late rows, re-sends
and corrections are handled the same way as in the batch jobs: per event id
the version recorded last counts, however late it arrives. Progress is kept
in the stream's checkpoint, and each micro-batch's output is idempotent (see
`buckets` and `sinks`), so a stop and restart from the checkpoint gives the same tables.

Every job merges a micro-batch into its table of current events, one row per
id. What the merge replaced tells what each changed event added before
and adds now; only these differences are worked on, with Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.functions.scalar import wall_clock
from sojourn.operators.events import complete_cases, event_features, local_steps
from sojourn.operators.transitions import EVENT_COLUMNS, TRANSITION_COLUMNS, paired_transitions
from sojourn.functions.lineage import stored
from sojourn.plans.stays import with_all_types
from sojourn.sources.tables import FLOW_EVENTS_SCHEMA
from sojourn.spec import DEFAULT_SPEC, FlowSpec
from sojourn.streaming.buckets import BucketTable, CurrentRows, differences
from sojourn.streaming.sinks import VersionedTable


def read_feed(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The event feed folder (files at any depth, e.g. one subfolder per delivery) as a stream."""
    return (
        spark.readStream.schema(FLOW_EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(feed_dir)
    )


def follow(feed: DataFrame, columns: tuple[str, ...], out_dir: str, apply: Callable[[CurrentRows, int], None]) -> None:
    """Merge all input available now into current events, resuming where the last run stopped.

    `apply` is called after every merge with the table of current events and the number of the batch.
    Of the events only `columns` are read and kept, besides their id and the time they were recorded.
    """
    schema = T.StructType([f for f in FLOW_EVENTS_SCHEMA if f.name in ("id", "recorded_at", *columns)])
    current = CurrentRows(feed.sparkSession, f"{out_dir}/events", schema)

    def sink(rows: DataFrame, batch: int) -> None:
        current.merge(rows, batch)
        apply(current, batch)

    q = (
        feed.select(schema.fieldNames()).writeStream.outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ------------------------------------------------------------- hourly counts

COUNT_SCHEMA = T.StructType(
    [T.StructField("hour", T.TimestampNTZType()), T.StructField("state", T.StringType()),
     T.StructField("n_events", T.LongType())]
)


def hour_of(time: Column) -> Column:
    """The start of a wall-clock time's hour, whatever the session's time zone."""
    return F.timestamp_add("HOUR", F.hour(time), F.to_date(time).cast("timestamp_ntz"))


def live_state_counts(spark: SparkSession, feed: DataFrame, flow_types: DataFrame, out_dir: str) -> DataFrame:
    """Maintain events per (hour of event time, state) over current events; return the table."""
    types = flow_types.select(F.col("id").alias("flow_type_id"), F.col("name").alias("state"))
    table = VersionedTable(spark, f"{out_dir}/counts", COUNT_SCHEMA)

    def apply(current: CurrentRows, batch: int) -> None:
        changed = differences(current.changes(batch)).where("event_time is not null").join(types, "flow_type_id")
        moved = changed.select(hour_of(F.col("event_time")).alias("hour"), "state", F.col("sign").alias("n_events"))
        merged = table.read(before=batch).unionByName(moved).groupBy("hour", "state").agg(
            F.sum("n_events").alias("n_events")
        )
        table.write(merged.where("n_events != 0"), batch)

    follow(feed, ("event_time", "flow_type_id"), out_dir, apply)
    return table.read()


# ---------------------------------------------------------------- transitions

MONTH = "year(_day) * 12 + month(_day)"
DAY_EVENTS_SCHEMA = T.StructType(
    [T.StructField("_day", T.DateType())]
    + [
        T.StructField(c, {"event_time": T.TimestampNTZType(), "case_id": T.StringType(), "state": T.StringType()}.get(c, T.LongType()))
        for c in EVENT_COLUMNS
    ]
)
DAY_TRANSITIONS_SCHEMA = T.StructType(
    [T.StructField("_day", T.DateType())]
    + [T.StructField(c, T.LongType() if c == "duration" else T.StringType()) for c in TRANSITION_COLUMNS]
)
CASE_DAY = ["case_id", "_day"]


class TransitionsTable:
    """The transitions of one feed, kept by encounter and day.

    A changed event concerns the day it was on, in the encounter that held it,
    the day it is on now, and in both encounters the last day before with an
    event, as that day's last step leads to the next one. Only these days are made
    anew, so no encounter is worked on or stored as a whole. Transitions are kept
    for all encounters; which of these are complete is decided on reading.
    """

    COLUMNS = ("encounter_number", "event_time", "flow_type_id", "doctor_id", "visit_type_id", "location_pod_id", "date_id")

    def __init__(self, spark: SparkSession, path: str, lookups: dict[str, DataFrame], spec: FlowSpec = DEFAULT_SPEC):
        self.lookups, self.spec = lookups, spec
        self.events = BucketTable(spark, f"{path}/days", DAY_EVENTS_SCHEMA, MONTH)
        self.rows = BucketTable(spark, f"{path}/transitions", DAY_TRANSITIONS_SCHEMA, MONTH)

    def placed(self, events: DataFrame) -> DataFrame:
        """Timed events of a known state with their encounter and day."""
        types = self.lookups["flow_types"].select(F.col("id").alias("flow_type_id"), F.col("name").alias("state"))
        return (
            events.where("event_time is not null").join(types, "flow_type_id")
            .withColumns({"case_id": F.col("encounter_number"), "_day": F.to_date("event_time")})
        )

    def apply(self, current: CurrentRows, batch: int) -> None:
        changed = stored(self.placed(differences(current.changes(batch))), "changed-events")
        touched = stored(changed.select(CASE_DAY).distinct(), "touched-days")
        months = self.events.touched(touched)
        held = self.events.read(months, before=batch).join(current.replaced(batch), "id", "left_anti")
        now = changed.where("sign = 1").select(DAY_EVENTS_SCHEMA.fieldNames())
        self.events.write(held.unionByName(now), months, batch)

        # All days of the touched encounters; of the table only two columns are read.
        days = self.events.read(before=batch + 1).select(CASE_DAY).join(
            touched.select("case_id").distinct(), "case_id", "left_semi"
        )
        known = days.withColumn("touched", F.lit(False)).unionByName(touched.withColumn("touched", F.lit(True))).groupBy(
            CASE_DAY
        ).agg(F.max("touched").alias("touched"))
        order = Window.partitionBy("case_id").orderBy("_day")
        # The day before a touched one leads to it, or past it if it is empty now. So these two are
        # made anew, for which the day after them is needed as well.
        needed = stored(known.withColumns({
            "stale": F.col("touched") | F.lead("touched", 1, False).over(order),
            "follows": F.lag("touched", 1, False).over(order),
        }).where("stale or follows"), "days-around")
        stale = needed.where("stale").select(CASE_DAY)
        events = self.events.read(self.events.touched(needed), before=batch + 1).join(needed, CASE_DAY, "left_semi")
        stepped = local_steps(stored(events.drop("_day"), "stale-events"))
        fresh = paired_transitions(stepped, self.spec).join(stale, CASE_DAY, "left_semi")
        tables = (self.lookups[n] for n in ("doctors", "visit_types", "location_pods", "time_periods"))
        months = self.rows.touched(stale)
        kept = self.rows.read(months, before=batch).join(stale, CASE_DAY, "left_anti")
        columns = DAY_TRANSITIONS_SCHEMA.fieldNames()
        self.rows.write(kept.unionByName(event_features(fresh, *tables).select(columns)), months, batch)

    def read(self) -> DataFrame:
        """The transitions of the encounters that are complete now."""
        cases = complete_cases(self.events.read(), self.spec)
        return self.rows.read().join(cases, "case_id", "left_semi").select(*TRANSITION_COLUMNS)


def transitions_table(spark: SparkSession, feed: DataFrame, lookups: dict[str, DataFrame], out_dir: str,
                      spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Maintain the transitions table; only the encounters' days that a micro-batch touches are made anew."""
    table = TransitionsTable(spark, out_dir, lookups, spec)
    follow(feed, TransitionsTable.COLUMNS, out_dir, table.apply)
    return table.read()


def joint_transitions(spark: SparkSession, feeds: dict[str, DataFrame], lookups: dict[str, DataFrame], out_dir: str,
                      spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Maintain one transitions table for several clinics, each with a feed of its own, and write it.

    Ids and encounter numbers belong to their clinic, so each keeps its own
    progress and state, and it doesn't matter which feed arrives first. The table gets a
    column `clinic` with the feed's name and one folder per clinic, replaced on every run.
    """
    for clinic, feed in feeds.items():
        rows = transitions_table(spark, feed, lookups, f"{out_dir}/{clinic}", spec)
        rows.write.mode("overwrite").parquet(f"{out_dir}/joint/clinic={clinic}")
    schema = T.StructType([*[f for f in DAY_TRANSITIONS_SCHEMA if f.name != "_day"], T.StructField("clinic", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/joint").select("clinic", *TRANSITION_COLUMNS)


# ------------------------------------------------------------- length of stay

HIST_SCHEMA = T.StructType(
    [T.StructField("stay", T.LongType()), T.StructField("visit_type", T.StringType()),
     T.StructField("n_cases", T.LongType())]
)
STAY_SUM_SCHEMA = T.StructType(
    [T.StructField("encounter_number", T.StringType()), T.StructField("visit_type", T.StringType()),
     T.StructField("minutes", T.LongType()), T.StructField("known", T.LongType())]
)
# Sums of an encounter are found again by a hash of its number.
STAY_BUCKETS = 64


def _kept_stays(sums: DataFrame, sign: int) -> DataFrame:
    """Stays of (encounter, visit type) sums that the report keeps, each counted `sign` times."""
    kept = sums.where((F.col("known") > 0) & (F.col("minutes") > 0))
    return kept.select(F.col("minutes").alias("stay"), "visit_type", F.lit(sign).cast("long").alias("n_cases"))


def length_of_stay(spark: SparkSession, feed: DataFrame, visit_types: DataFrame, out_dir: str,
                   spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Maintain the length-of-stay histogram; a changed stay moves its count to the new stay.

    Each micro-batch sums its differences per (encounter, visit type), updates
    the stored sums of these, and moves their histogram counts. Sums are combined
    before the shuffle, so an encounter with very many events is spread like any other rows.

    Returns the histogram with an '(All)' row per stay.
    """
    vis = visit_types.select(F.col("id").alias("visit_type_id"), F.col("name").alias("visit_type"))
    bucket = f"pmod(xxhash64(encounter_number), {STAY_BUCKETS})"
    sums = BucketTable(spark, f"{out_dir}/stays", STAY_SUM_SCHEMA, bucket)
    table = VersionedTable(spark, f"{out_dir}/histogram", HIST_SCHEMA)
    key = ["encounter_number", "visit_type"]

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(F.sum("minutes").alias("minutes"), F.sum("known").alias("known"))

    def apply(current: CurrentRows, batch: int) -> None:
        counted = differences(current.changes(batch)).where(
            F.col("appointment_time") >= wall_clock(spec.report_since)
        ).join(vis, "visit_type_id")
        delta = stored(added(counted.select(
            *key, (F.coalesce("minutes", F.lit(0)) * F.col("sign")).cast("long").alias("minutes"),
            (F.col("minutes").isNotNull().cast("long") * F.col("sign")).alias("known"),
        )), "changed-stays")
        buckets = sums.touched(delta)
        # The sums as they were and as they are now, side by side.
        held = sums.read(buckets, before=batch).select(*key, "minutes", "known", F.struct("minutes", "known").alias("held"))
        both = stored(held.unionByName(delta, allowMissingColumns=True).groupBy(*key).agg(
            F.sum("minutes").alias("minutes"), F.sum("known").alias("known"),
            F.sum("held.minutes").alias("held_minutes"), F.sum("held.known").alias("held_known"),
        ), "merged-stays")
        changed = both.where("not (held_minutes <=> minutes and held_known <=> known)")
        before = changed.select(*key, F.col("held_minutes").alias("minutes"), F.col("held_known").alias("known"))
        moved = _kept_stays(before, -1).unionByName(_kept_stays(changed, 1))
        merged = table.read(before=batch).unionByName(moved).groupBy("stay", "visit_type").agg(
            F.sum("n_cases").alias("n_cases")
        )
        sums.write(both.where("known > 0"), buckets, batch)
        table.write(merged.where("n_cases != 0"), batch)

    follow(feed, ("encounter_number", "visit_type_id", "appointment_time", "minutes"), out_dir, apply)
    return with_all_types(table.read(), ["stay"], weight="n_cases").select("stay", "visit_type", "n_cases")
