"""How long encounters were in each state, hour by hour, and the routes they took.

Both read the stepped events of `events.event_steps`. No encounter is held as a
whole: its steps are numbered, and what follows a step is found by joining or by
windows over (case, day), so one with very many events is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.lineage import materialize
from sojourn.operators.events import local_steps
from sojourn.spec import DEFAULT_SPEC, FlowSpec

HOUR = 3_600_000_000


def case_step_times(stepped: DataFrame) -> DataFrame:
    """One row per step of a case: its day, time and the time of the case's next step (NULL for the last).

    `stepped` is the output of `local_steps`. The next step of a day's last one
    is the first of the case's next day, which is looked up in a table with one
    row per case and day.
    """
    steps = stepped.groupBy("case_id", "_day", "_local_step").agg(F.min("event_time").alias("event_time"))
    within = Window.partitionBy("case_id", "_day").orderBy("_local_step")
    firsts = steps.groupBy("case_id", "_day").agg(F.min("event_time").alias("_first"))
    days = firsts.withColumn("_next_first", F.lead("_first").over(Window.partitionBy("case_id").orderBy("_day")))
    return (
        steps.withColumn("_next", F.lead("event_time").over(within))
        .join(days.drop("_first"), ["case_id", "_day"])
        .withColumn("next_time", F.coalesce("_next", "_next_first"))
        .drop("_next", "_next_first")
    )


def state_stays(decoded: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Every stay of an encounter in a state: case_id, state, start and end.

    A stay lasts from an event to the case's next distinct event time. Tied
    events put the encounter in each of their states, once each. The absorbing
    state and the last step of a case begin no stay.
    """
    stepped = materialize(local_steps(decoded.select("case_id", "state", "event_time")))
    entered = stepped.where(F.col("state") != spec.absorbing_state).select(
        "case_id", "_day", "_local_step", "state"
    ).distinct()
    steps = case_step_times(stepped).where(F.col("next_time").isNotNull())
    return entered.join(steps, ["case_id", "_day", "_local_step"]).select(
        "case_id", "state", F.col("event_time").alias("start"), F.col("next_time").alias("end")
    )


def micros(time: Column) -> Column:
    """A wall-clock time as microseconds since 1970, whatever the session's time zone."""
    seconds = (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")
    hours = F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)
    return hours * HOUR + F.minute(time).cast("long") * 60_000_000 + seconds


def hour_number(time: Column) -> Column:
    """The whole hours in a number of microseconds."""
    return ((time - F.pmod(time, F.lit(HOUR))) / HOUR).cast("long")


def hour_start(hour: Column) -> Column:
    """The wall-clock time that a number of hours since 1970 stands for."""
    return F.timestamp_add("HOUR", hour, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def hourly_census(stays: DataFrame) -> DataFrame:
    """Per clock hour and state with a stay in it: distinct encounters and their minutes there.

    A stay is cut into its first hour, its last one and the whole hours
    between. The first two are rows of their own; the whole hours are counted
    from how many such runs have begun and ended, so a stay of many months
    costs no more rows than a short one. Encounters come and go in the same way: one
    that leaves a state and returns within the hour counts once.
    """
    spans = stays.select(
        "case_id", "state", micros(F.col("start")).alias("start"), micros(F.col("end")).alias("end")
    ).withColumns({
        "first": hour_number(F.col("start")),
        # The end is excluded, so a stay until ten o'clock isn't in the hour from ten on.
        "last": hour_number(F.col("end") - 1),
    })
    parts = spans.select(
        "state",
        F.explode(
            F.when(
                F.col("first") == F.col("last"),
                F.array(_change(F.col("first"), 0, F.col("end") - F.col("start"))),
            ).otherwise(
                F.array(
                    _change(F.col("first"), 0, (F.col("first") + 1) * HOUR - F.col("start")),
                    _change(F.col("last"), 0, F.col("end") - F.col("last") * HOUR),
                    _change(F.col("first") + 1, 1, F.lit(0)),
                    _change(F.col("last"), -1, F.lit(0)),
                )
            )
        ).alias("c"),
    ).select("state", "c.*", F.lit(0).alias("cases"))
    changes = parts.unionByName(_case_changes(spans)).groupBy("state", "hour").agg(
        F.sum("whole").alias("whole"), F.sum("micros").alias("micros"), F.sum("cases").alias("cases")
    )
    # One row per state and hour in which something changes; running sums carry on between them.
    order = Window.partitionBy("state").orderBy("hour")
    running = changes.select(
        "state", "hour", "micros",
        F.sum("whole").over(order).alias("whole"), F.sum("cases").over(order).alias("cases"),
        F.lead("hour").over(order).alias("until"),
    )
    # Between two changes each hour is alike, and only the first holds parts of hours.
    hours = running.where("cases > 0").select(
        "state", "micros", "whole", "cases", F.col("hour").alias("_from"),
        F.explode(F.sequence("hour", F.coalesce(F.col("until") - 1, F.col("hour")))).alias("_hour"),
    )
    inside = F.when(F.col("_hour") == F.col("_from"), F.col("micros")).otherwise(0)
    return hours.select(
        hour_start(F.col("_hour")).alias("hour"),
        "state",
        F.col("cases").cast("long").alias("n_cases"),
        ((inside + F.col("whole") * HOUR) / 60_000_000).alias("occupied_minutes"),
    )


def _change(hour: Column, whole: int, micros_there: Column) -> Column:
    return F.struct(
        hour.cast("long").alias("hour"), F.lit(whole).alias("whole"), micros_there.cast("long").alias("micros")
    )


def _case_changes(spans: DataFrame) -> DataFrame:
    """+1 in the hour where an encounter begins to count for a state, -1 in the hour after its last.

    Stays of one encounter and state never overlap in time, but they can meet in an
    hour. Such a hour counts twice at first and is taken back once for each
    pair of stays that follow one another in it.
    """
    ends = spans.select(
        "state",
        F.explode(
            F.array(
                F.struct(F.col("first").alias("hour"), F.lit(1).alias("cases")),
                F.struct((F.col("last") + 1).alias("hour"), F.lit(-1).alias("cases")),
            )
        ).alias("c"),
    ).select("state", "c.*")
    # Per encounter, state and hour the number of stays that begin or end there, beyond one.
    touched = spans.select(
        "case_id", "state", F.explode(F.array_distinct(F.array("first", "last"))).alias("hour")
    ).groupBy("case_id", "state", "hour").agg((F.count(F.lit(1)) - 1).alias("again")).where("again > 0")
    back = touched.select(
        "state",
        F.explode(
            F.array(
                F.struct("hour", (-F.col("again")).alias("cases")),
                F.struct((F.col("hour") + 1).alias("hour"), F.col("again").alias("cases")),
            )
        ).alias("c"),
    ).select("state", "c.*")
    return ends.unionByName(back).select("state", "hour", F.lit(0).alias("whole"), F.lit(0).cast("long").alias("micros"), "cases")


def pathways(decoded: DataFrame) -> DataFrame:
    """The route of every case: case_id, pathway and the minutes from its first to its last event.

    A step's entry is its distinct states in code-point order, joined with '+'; an
    entry equal to the one before is left out. Steps are sorted and collapsed per
    case and day, and only what is left of each day is put together.
    """
    stepped = materialize(local_steps(decoded.select("case_id", "state", "event_time")))
    steps = stepped.groupBy("case_id", "_day", "_local_step").agg(
        F.array_join(F.array_sort(F.collect_set("state")), "+").alias("entry"), F.min("event_time").alias("time")
    )
    order = Window.partitionBy("case_id", "_day").orderBy("_local_step")
    changed = steps.withColumn("before", F.lag("entry").over(order)).withColumn(
        "kept", F.when(F.col("before").isNull() | (F.col("entry") != F.col("before")), F.struct("_local_step", "entry"))
    )
    days = changed.groupBy("case_id", "_day").agg(
        F.array_sort(F.collect_list("kept")).getField("entry").alias("entries"),
        F.min("time").alias("first"), F.max("time").alias("last"),
    )
    by_day = Window.partitionBy("case_id").orderBy("_day")
    again = F.element_at(F.lag("entries").over(by_day), -1) == F.element_at("entries", 1)
    joined = days.withColumn(
        "entries", F.when(again, F.slice("entries", 2, F.size("entries"))).otherwise(F.col("entries"))
    ).groupBy("case_id").agg(
        F.array_sort(F.collect_list(F.struct("_day", "entries"))).getField("entries").alias("entries"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    )
    minutes = (micros(F.col("last")) - micros(F.col("first"))) / 60_000_000
    return joined.select("case_id", F.array_join(F.flatten("entries"), " > ").alias("pathway"), minutes.alias("minutes"))


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: n and the exact median of a number that isn't negative, as (key, n, median).

    Rows are first counted by the number's whole part. Only those in the one or
    two whole parts that hold the middle are put in order, so a key with very
    many different values is not sorted by one task.
    """
    parted = rows.withColumn("_part", F.floor(value))
    counts = parted.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(key).orderBy("_part")
    ranked = counts.withColumns({
        "_before": F.sum("_c").over(order) - F.col("_c"), "n": F.sum("_c").over(Window.partitionBy(key)),
    }).withColumns({"_low": F.floor((F.col("n") + 1) / 2), "_high": F.floor(F.col("n") / 2) + 1})

    def holds(place: str) -> Column:
        return (F.col("_before") < F.col(place)) & (F.col(place) <= F.col("_before") + F.col("_c"))

    middle = ranked.where(holds("_low") | holds("_high"))
    inside = Window.partitionBy(key, "_part").orderBy(value)
    placed = parted.join(middle, [key, "_part"]).withColumn("_place", F.row_number().over(inside) + F.col("_before"))
    return placed.where("_place in (_low, _high)").groupBy(key).agg(
        F.first("n").alias("n"), F.avg(value).alias("median")
    )
