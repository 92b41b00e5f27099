"""Jobs that apply the feed day by day: the current-events merge and the model-table refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.session import run_dir
from sojourn.sources.tables import FlowTables
from sojourn.spec import DEFAULT_SPEC, FlowSpec
from sojourn.streaming.upsert import ModelTable, upsert_days

LOOKUPS = ("flow_types", "doctors", "visit_types", "location_pods", "time_periods")


def run_upsert(spark: SparkSession, tables_dir: str, target: str, days_at_once: int = 366) -> DataFrame:
    """Merge the feed under tables_dir into the current-events table at `target` (resumable)."""
    feed = FlowTables(spark, tables_dir).flow_events
    return upsert_days(spark, feed, target, days_at_once).read()


def flow_event_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-events table after merging every day batch of the feed in day order."""
    return run_upsert(spark, tables_dir, f"{run_dir(spark, 'flow_event_upsert')}/current")


def run_model_refresh(spark: SparkSession, tables_dir: str, target: str, days_at_once: int = 366,
                      spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Merge the feed day by day and refresh the segment models (resumable)."""
    t = FlowTables(spark, tables_dir)
    models = ModelTable(spark, f"{target}/models", {n: getattr(t, n) for n in LOOKUPS}, spec)
    current = upsert_days(spark, t.flow_events, f"{target}/current", days_at_once, models.catch_up)
    models.catch_up(current, current.last_applied()[0])
    return models.read()


def model_table_refresh(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-segment chain predictions kept current while the feed is merged day by day."""
    return run_model_refresh(spark, tables_dir, run_dir(spark, "model_table_refresh"), spec=spec)
