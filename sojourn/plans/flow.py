"""Jobs over the event log: current events, steps, cases, features and transitions.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.lineage import stored
from sojourn.operators import events as ev
from sojourn.operators.spellings import completed_by_repair, right_spellings
from sojourn.operators.transitions import TRANSITION_COLUMNS
from sojourn.operators.transitions import transitions as build_transitions
from sojourn.sources.tables import FlowTables
from sojourn.spec import CALENDAR_SPEC, DEFAULT_SPEC, FlowSpec


def current_events(tables: FlowTables) -> DataFrame:
    """Current version of every event id of the feed, all columns as stored."""
    return ev.current_versions(tables.flow_events)


def decoded_events(tables: FlowTables) -> DataFrame:
    """Current, timed events with their state name and case id."""
    return ev.decode_states(current_events(tables), tables.flow_types)


def transitions_frame(tables: FlowTables, spec: FlowSpec = DEFAULT_SPEC, keep_event: bool = False) -> DataFrame:
    return build_transitions(
        decoded_events(tables), tables.doctors, tables.visit_types, tables.location_pods, tables.time_periods,
        spec, keep_event=keep_event,
    )


def event_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current event with its step: tied event times share a step, steps have no gaps."""
    t = FlowTables(spark, tables_dir)
    return ev.event_steps(decoded_events(t)).select("id", "case_id", "state", "event_time", "step")


def step_successors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current event paired with every event of its case's next step (NULLs for the last step)."""
    t = FlowTables(spark, tables_dir)
    stepped = ev.local_steps(stored(decoded_events(t).select("id", "case_id", "state", "event_time"), "events"))
    pairs = ev.successor_pairs(stepped)
    return pairs.select(
        "id", "case_id", "state", "event_time", "successor_id", "successor_state", "successor_time"
    )


def complete_cases(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Encounters that arrive and check out under a single visit type."""
    return ev.complete_cases(decoded_events(FlowTables(spark, tables_dir)), spec)


def incomplete_cases(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Encounters left out of modelling, with the counts that exclude them."""
    return ev.incomplete_cases(decoded_events(FlowTables(spark, tables_dir)), spec)


def event_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doctor, visit type, location and calendar labels of every current event that has all four."""
    t = FlowTables(spark, tables_dir)
    return ev.event_features(current_events(t), t.doctors, t.visit_types, t.location_pods, t.time_periods).select(
        "id", "doctor", "visit_type", "location", "month_name", "day_of_week", "hour"
    )


def transitions(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The transitions table over the whole log, written as Parquet and read back."""
    return stored(transitions_frame(FlowTables(spark, tables_dir), spec), "transitions")


def transitions_by_calendar(spark: SparkSession, tables_dir: str, spec: FlowSpec = CALENDAR_SPEC) -> DataFrame:
    """The transitions with the month, weekday and hour of the time period that their event is filed under."""
    return transitions_frame(FlowTables(spark, tables_dir), spec).select(
        *TRANSITION_COLUMNS, "month_name", "day_of_week", "hour"
    )


def repaired_events(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """All current events under their encounter's right spelling, written as a table, and the spellings.

    The number that an event was filed under stays in the column filed_number.
    """
    current = current_events(FlowTables(spark, tables_dir))
    spellings = stored(right_spellings(current), "spellings")
    filed = current.withColumn("filed_number", F.col("encounter_number"))
    repaired = filed.join(spellings, "encounter_number", "left").withColumn(
        "encounter_number", F.coalesce("repaired_number", "encounter_number")
    )
    return stored(repaired.select(*current.columns, "filed_number"), "repaired-events"), spellings


def encounter_number_repair(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Every current event filed under a misspelled encounter number, and whether the repair completes its encounter."""
    repaired, spellings = repaired_events(spark, tables_dir)
    filed = repaired.withColumn("encounter_number", F.col("filed_number"))
    decoded = ev.decode_states(filed, FlowTables(spark, tables_dir).flow_types)
    completed = completed_by_repair(decoded, spellings, spec).select(
        F.col("case_id").alias("repaired_number"), F.lit(True).alias("completed")
    )
    misspelled = repaired.where("filed_number != encounter_number").select(
        "id", F.col("filed_number").alias("encounter_number"), F.col("encounter_number").alias("repaired_number")
    )
    return misspelled.join(completed, "repaired_number", "left").select(
        "id", "encounter_number", "repaired_number", F.coalesce("completed", F.lit(False)).alias("completes_case")
    )


def hourly_state_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events entering each state per weekday and hour of day, with distinct encounters."""

    t = FlowTables(spark, tables_dir)
    periods = t.time_periods.select(
            F.col("id").alias("_per_id"), "day_of_week", F.hour("date_time_stamp").cast("int").alias("hour")
        )
    return (
        decoded_events(t)
        .join(periods, F.col("date_id") == F.col("_per_id"), "inner")
        .groupBy("day_of_week", "hour", "state")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("case_id").alias("n_cases"))
    )
