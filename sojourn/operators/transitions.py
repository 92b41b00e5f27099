"""State-to-state transitions with whole-minute durations.

The rules, in order:

* only current, timed, decoded events of complete cases take part (a case is
  complete when judged over all years, ignoring order);
* each event pairs with every event of its case's next distinct time;
* a pair is kept when the event time is on or after `spec.since` and the event
  is absorbing or its successor's state differs (a run of one state keeps
  only its last event; a last-step event survives only if absorbing);
* the next state of the absorbing state is itself; the duration is the number
  of minute boundaries crossed to the successor's time, 0 without one;
* per (case, next state, event time) the lowest event id wins;
* the winning event's doctor, visit type, location and time period are joined
  in; an event lacking any of them is dropped.

The decoded events are stored once; the complete-case test, the table of days
and the pairing read only the columns that they need of that copy. Events
before `spec.since` are left out of the pairing, as they are no later event's successor;
of these only the ones that start or end a case are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.scalar import minute_boundaries, wall_clock
from sojourn.functions.lineage import stored
from sojourn.operators.events import complete_cases, event_features, local_steps, successor_pairs
from sojourn.spec import DEFAULT_SPEC, FlowSpec

TRANSITION_COLUMNS = ("case_id", "location", "doctor", "visit_type", "state", "next_state", "duration")


EVENT_COLUMNS = ("id", "case_id", "state", "event_time", "doctor_id", "visit_type_id", "location_pod_id", "date_id")


def paired_transitions(
    stepped: DataFrame, spec: FlowSpec = DEFAULT_SPEC, cases: DataFrame | None = None
) -> DataFrame:
    """Deduplicated transitions of events with `local_steps`, before the feature join.

    Keeps the event's id and foreign keys, so that the features can be
    attached afterwards, and its `_day`. If `cases` is given, only those take part.
    """
    absorbing = F.lit(spec.absorbing_state)
    pairs = successor_pairs(stepped, cases, fields=("state", "event_time"))
    kept = pairs.where(F.col("event_time") >= wall_clock(spec.since)).where(
        (F.col("state") == absorbing) | (F.col("state") != F.col("successor_state"))
    )
    shaped = kept.withColumn(
        "next_state", F.when(F.col("state") == absorbing, absorbing).otherwise(F.col("successor_state"))
    ).withColumn(
        "duration",
        minute_boundaries(F.col("event_time"), F.coalesce("successor_time", "event_time")).cast("long"),
    )
    # _day is a function of event_time, so adding it to the key changes no group
    # but lets the window reuse the (case_id, _day) partitioning of the pairs. Next
    # states come last in the key, so that the pairs are almost in order already.
    # The first has none before it; few share a key, so limiting each by its rank first would only cost time.
    w = Window.partitionBy("_day", "case_id", "event_time", "next_state").orderBy("id")
    return (
        shaped.withColumn("_earlier", F.lag(F.lit(True)).over(w))
        .where("_earlier is null")
        .drop("_earlier", "successor_state", "successor_time")
    )


def raw_transitions(decoded: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Deduplicated transitions of complete cases before the feature join."""
    recent = F.col("event_time") >= wall_clock(spec.since)
    ends = F.col("state").isin(spec.start_state, spec.absorbing_state)
    events = stored(decoded.select(*EVENT_COLUMNS).where(recent | ends), "events")
    stepped = local_steps(events.where(recent))
    return paired_transitions(stepped, spec, complete_cases(events, spec)).drop("_day")


def transitions(decoded: DataFrame, doctors: DataFrame, visit_types: DataFrame, location_pods: DataFrame,
                time_periods: DataFrame, spec: FlowSpec = DEFAULT_SPEC, keep_event: bool = False) -> DataFrame:
    """The transitions table: case_id, the predictors, state, next_state, duration.

    `decoded` are current events with state names (see `decode_states`).
    Predictors are any of location, doctor, visit_type, month_name, day_of_week and hour.
    With keep_event the event's id and time are kept as well.
    """
    raw = raw_transitions(decoded, spec)
    featured = event_features(raw, doctors, visit_types, location_pods, time_periods)
    cols = ["case_id", *spec.predictors, "state", "next_state", "duration"] + (["id", "event_time"] if keep_event else [])
    return featured.select(*cols)
