"""Jobs over the raw feed: the clean current-events table and its quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.operators import quality as qa
from sojourn.operators.events import current_versions
from sojourn.session import run_dir
from sojourn.sources.sinks import write_table
from sojourn.sources.tables import FLOW_EVENTS_SCHEMA, FlowTables

LOOKUPS = ("flow_types", "doctors", "visit_types", "location_pods", "time_periods", "patients")


def feed_counts(feed: DataFrame) -> DataFrame:
    """Rows read, exact re-sent copies and superseded versions of the feed, in one row.

    A re-sent copy repeats an (id, recorded_at) version; a superseded version
    is a distinct version of an id other than its latest.
    """
    versions = feed.groupBy("id", "recorded_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    return per_id.agg(
        F.sum("_rows").cast("long").alias("rows_read"),
        (F.sum("_rows") - F.sum("_versions")).cast("long").alias("resent_copies"),
        (F.sum("_versions") - F.count(F.lit(1))).cast("long").alias("superseded_versions"),
        F.count(F.lit(1)).cast("long").alias("current_events"),
    )


def write_current_events(spark: SparkSession, feed_path: str, out_path: str) -> DataFrame:
    """Read the feed with its declared schema, write the current events keyed by id, return the counts.

    The table is written partitioned by nothing and clustered by id (the
    shuffle of the version window), so later readers need no further dedupe.
    """
    feed = spark.read.schema(FLOW_EVENTS_SCHEMA).parquet(feed_path)
    write_table(current_versions(feed), out_path)
    return feed_counts(feed)


def current_flow_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every event id, written as a clean table and read back.

    A table `counts` beside it has the rows read, re-sent copies and superseded versions.
    """
    folder = run_dir(spark, "current_flow_events")
    out = f"{folder}/current"
    counts = write_current_events(spark, f"{tables_dir.rstrip('/')}/flow_events.parquet", out)
    write_table(counts, f"{folder}/counts")
    return spark.read.schema(FLOW_EVENTS_SCHEMA).parquet(out)


def _flagged(t: FlowTables) -> DataFrame:
    lookups = {name: getattr(t, name) for name in LOOKUPS}
    return qa.flag_events(current_versions(t.flow_events), lookups)


def write_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the failing current events with their failed rules; return the per-rule counts."""
    flagged = _flagged(FlowTables(spark, tables_dir))
    write_table(qa.quarantine(flagged), out_path)
    return qa.rule_counts(flagged)


def flow_event_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule, how many current events were checked and how many fail; failures are quarantined."""
    counts = write_quarantine(spark, tables_dir, f"{run_dir(spark, 'flow_event_checks')}/quarantine")
    return counts
