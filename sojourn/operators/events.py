"""From the raw feed to decoded, stepped events.

The feed repeats rows (re-sends) and sends later versions of an event
(corrections); the current version of an event is the one recorded last.
Steps number a case's distinct event times. They are computed per
(case, calendar day) and stitched together with per-day offsets, so a case
with a very large number of events is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.lineage import materialize, stored
from sojourn.spec import DEFAULT_SPEC, FlowSpec


def current_versions(feed: DataFrame, key: str = "id", version: str = "recorded_at") -> DataFrame:
    """Keep, per `key`, the row with the greatest `version`.

    Rows equal in (key, version) are copies of one another, so whichever of
    them is kept is the same row. The row_number == 1 filter lets Spark limit
    each key to one row before the shuffle as well as after it.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return feed.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def decode_states(events: DataFrame, flow_types: DataFrame) -> DataFrame:
    """Give each timed event its state name and case id.

    Events without an event time or whose flow type matches no lookup row are
    dropped. Names and encounter numbers are kept exactly as stored.
    """
    types = flow_types.select(F.col("id").alias("_ft_id"), F.col("name").alias("state"))
    return (
        events.where(F.col("event_time").isNotNull())
        .join(types, F.col("flow_type_id") == F.col("_ft_id"), "inner")
        .drop("_ft_id")
        .withColumn("case_id", F.col("encounter_number"))
    )


def _with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("_day", F.to_date("event_time"))


def local_steps(events: DataFrame) -> DataFrame:
    """Number distinct event times within each (case, day), adding `_day` and `_local_step`.

    Days come first in the sort order, as they are compared faster than case ids that begin alike.
    """
    w = Window.partitionBy("_day", "case_id").orderBy("event_time")
    return _with_day(events).withColumn("_local_step", F.dense_rank().over(w))


def case_days(stepped: DataFrame) -> DataFrame:
    """One row per (case, day): its number of distinct times and the steps before it."""
    days = stepped.groupBy("case_id", "_day").agg(F.max("_local_step").alias("_day_steps"))
    w = Window.partitionBy("case_id").orderBy("_day")
    return days.withColumn(
        "_step_offset",
        F.coalesce(F.sum("_day_steps").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )


def event_steps(events: DataFrame) -> DataFrame:
    """Add `step`: 1 + the number of distinct earlier event times of the same case.

    Tied events share a step and steps have no gaps.
    """
    stepped = materialize(local_steps(events))
    days = case_days(stepped).select("case_id", "_day", "_step_offset")
    return (
        stepped.join(days, ["case_id", "_day"], "inner")
        .withColumn("step", (F.col("_local_step") + F.col("_step_offset")).cast("int"))
        .drop("_day", "_local_step", "_step_offset")
    )


SUCCESSOR_FIELDS = ("id", "state", "event_time")


SUCCESSOR_NAMES = {"id": "successor_id", "state": "successor_state", "event_time": "successor_time"}


def successor_pairs(
    stepped: DataFrame, cases: DataFrame | None = None, fields: tuple[str, ...] = SUCCESSOR_FIELDS
) -> DataFrame:
    """Pair every event with each event of its case's next distinct time.

    `stepped` is the output of `local_steps`, best of a stored table, since it is
    read twice: for the rows and, much reduced, for the first steps of each day.

    Ties fan out: an event followed by k tied events yields k rows. An event
    of the case's last step yields one row whose successor columns
    (successor_id, successor_state, successor_time) are NULL. With fewer
    `fields`, successors equal in these count once, so tied events don't multiply.
    If `cases` (a table of case_id) is given, only those cases take part.

    The output keeps the (case_id, _day) partitioning of the step window and
    carries `_day`, so later per-case-and-time windows need no new shuffle.
    Within a day the next step comes from a one-step window frame; the last
    step of a day pairs with the first step of the case's next day through a
    join with a table of days. Only events at the start of such a next day are
    looked up for it; the days are stored first, so that Spark knows how few these are.
    """
    successor = F.struct(*[F.col(c).alias(SUCCESSOR_NAMES[c]) for c in fields])
    none = F.struct(*[F.lit(None).cast(stepped.schema[c].dataType).alias(SUCCESSOR_NAMES[c]) for c in fields])

    days = stepped.groupBy("case_id", "_day").agg(F.min("event_time").alias("_first_time"))
    if cases is not None:
        days = days.join(cases, "case_id", "left_semi")
    w_day = Window.partitionBy("case_id").orderBy("_day")
    days = stored(days.select("case_id", "_day", F.lead("_first_time").over(w_day).alias("event_time")), "case-days")
    followed = days.where("event_time is not null").withColumnRenamed("_day", "_day_before")
    firsts = stepped.join(followed, ["event_time", "case_id"]).groupBy("case_id", F.col("_day_before").alias("_day")).agg(
        F.collect_set(successor).alias("_next_firsts")
    )
    days = days.drop("event_time").join(firsts, ["_day", "case_id"], "left")

    w_next = Window.partitionBy("_day", "case_id").orderBy("_local_step").rangeBetween(1, 1)
    paired = stepped.join(days, ["_day", "case_id"]).withColumn("_succs", F.collect_set(successor).over(w_next))
    following = F.when(F.size("_succs") > 0, F.col("_succs")).otherwise(F.coalesce("_next_firsts", F.array(none)))
    kept = [c for c in stepped.columns if c != "_local_step"]
    return paired.select(*kept, F.explode(following).alias("_succ")).select(*kept, "_succ.*")


def event_features(events: DataFrame, doctors: DataFrame, visit_types: DataFrame,
                   location_pods: DataFrame, time_periods: DataFrame) -> DataFrame:
    """Attach doctor, visit type, location and calendar labels by inner joins.

    An event whose doctor, visit type, location or time period matches no
    lookup row (including NULL keys) is dropped. Lookup values are kept as
    stored, NULL names included.
    """
    doc = doctors.select(F.col("id").alias("_doc_id"), F.col("name_last").alias("doctor"))
    vis = visit_types.select(F.col("id").alias("_vis_id"), F.col("name").alias("visit_type"))
    loc = location_pods.select(F.col("id").alias("_loc_id"), F.col("location_code").alias("location"))
    per = time_periods.select(
            F.col("id").alias("_per_id"),
            "month_name",
            "day_of_week",
            F.hour("date_time_stamp").cast("int").alias("hour"),
        )
    return (
        events.join(doc, F.col("doctor_id") == F.col("_doc_id"), "inner")
        .join(vis, F.col("visit_type_id") == F.col("_vis_id"), "inner")
        .join(loc, F.col("location_pod_id") == F.col("_loc_id"), "inner")
        .join(per, F.col("date_id") == F.col("_per_id"), "inner")
        .drop("_doc_id", "_vis_id", "_loc_id", "_per_id")
    )


def endpoint_counts(events: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per case with start or absorbing events: distinct (state, visit type) rows and distinct visit types.

    A NULL visit_type_id counts as a value for the rows but not for the
    distinct visit types. Event order and year are ignored.
    """
    ends = (
        events.where(F.col("state").isin(spec.start_state, spec.absorbing_state))
        .select("case_id", "state", "visit_type_id")
        .distinct()
    )
    return ends.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_endpoint_rows"),
        F.count_distinct("visit_type_id").alias("n_visit_types"),
    )


def complete_cases(events: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Cases that both start and end under a single visit type: the modelled population.

    These are the cases with two endpoint rows and one visit type in `endpoint_counts`. With one
    visit type, a state has a row for it and a row for NULL at most, so one grouping tells.
    """
    visit = F.col("visit_type_id")
    ends = sorted({spec.start_state, spec.absorbing_state})
    rows = {
        f"_{i}_{kind}": F.max((F.col("state") == state) & seen)
        for i, state in enumerate(ends) for kind, seen in (("typed", visit.isNotNull()), ("untyped", visit.isNull()))
    }
    found = events.where(F.col("state").isin(ends)).groupBy("case_id").agg(
        F.min(visit).alias("_least"), F.max(visit).alias("_greatest"), *[c.alias(name) for name, c in rows.items()]
    )
    n_rows = sum((F.col(name).cast("int") for name in rows), F.lit(0))
    return found.where((F.col("_least") == F.col("_greatest")) & (n_rows == 2)).select("case_id")


def incomplete_cases(events: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Cases left out of modelling, with the two counts that decide it (0 when a case has no endpoint)."""
    cases = events.select("case_id").distinct()
    counts = endpoint_counts(events, spec)
    return (
        cases.join(counts, "case_id", "left")
        .select(
            "case_id",
            F.coalesce("n_endpoint_rows", F.lit(0)).cast("long").alias("n_endpoint_rows"),
            F.coalesce("n_visit_types", F.lit(0)).cast("long").alias("n_visit_types"),
        )
        .where(~((F.col("n_endpoint_rows") == 2) & (F.col("n_visit_types") == 1)))
    )


def moved_events(feed: DataFrame) -> DataFrame:
    """Corrections that moved an event to another case: id, moved_at, from_encounter, to_encounter, events_left.

    Successive versions of an id are compared; copies of one count once.
    events_left is the number of ids whose last version is in from_encounter.
    """
    versions = feed.select("id", "recorded_at", "encounter_number").dropDuplicates(["id", "recorded_at"])
    order = Window.partitionBy("id").orderBy("recorded_at")
    compared = versions.withColumns({
        "from_encounter": F.lag("encounter_number").over(order), "_later": F.lead("recorded_at").over(order),
    })
    compared = materialize(compared)
    left = compared.where("_later is null").groupBy(F.col("encounter_number").alias("from_encounter")).agg(
        F.count(F.lit(1)).alias("events_left")
    )
    return compared.where("from_encounter != encounter_number").join(left, "from_encounter", "left").select(
        "id",
        F.col("recorded_at").alias("moved_at"),
        "from_encounter",
        F.col("encounter_number").alias("to_encounter"),
        F.coalesce("events_left", F.lit(0)).cast("long").alias("events_left"),
    )
