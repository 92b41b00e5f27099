"""Whether the state before the present one helps to tell which comes next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.lineage import materialize
from sojourn.operators.events import local_steps
from sojourn.spec import DEFAULT_SPEC, FlowSpec

# Of one case, by one task.
PLACES_AT_ONCE = 10_000


def route_entries(decoded: DataFrame) -> DataFrame:
    """The entries of every case's route: case_id, place (from 1, without gaps) and states.

    An entry is the sorted array of a step's distinct states; one equal to the
    entry before is left out. Steps are compared and numbered per case and day,
    and only one row per day is looked at to join the days.
    """
    # Cases chosen by a join lie whole in one partition; their days are spread again.
    days = decoded.select("case_id", "state", "event_time").repartition("case_id", F.to_date("event_time"))
    stepped = materialize(local_steps(days))
    steps = stepped.groupBy("case_id", "_day", "_local_step").agg(F.array_sort(F.collect_set("state")).alias("states"))
    order = Window.partitionBy("case_id", "_day").orderBy("_local_step")
    before = F.lag("states").over(order)
    # Whether a day's first step begins an entry is known only from the day before, so it counts apart.
    numbered = materialize(
        steps.withColumn("_new", (before.isNotNull() & (before != F.col("states"))).cast("long"))
        .withColumn("_local", F.sum("_new").over(order))
    )
    days = numbered.groupBy("case_id", "_day").agg(
        F.min_by("states", "_local_step").alias("_first"), F.max_by("states", "_local_step").alias("_last"),
        F.max("_local").alias("_later"),
    )
    by_day = Window.partitionBy("case_id").orderBy("_day")
    last = F.lag("_last").over(by_day)
    opened = days.withColumn("_opens", (last.isNull() | (last != F.col("_first"))).cast("long"))
    # Up to a day's first entry, which may have begun on an earlier day.
    start = F.sum(F.col("_opens") + F.col("_later")).over(by_day) - F.col("_later")
    offsets = opened.select("case_id", "_day", "_opens", start.alias("_start"))
    return (
        numbered.join(offsets, ["case_id", "_day"])
        .where((F.col("_new") == 1) | ((F.col("_local_step") == 1) & (F.col("_opens") == 1)))
        .select("case_id", (F.col("_start") + F.col("_local")).alias("place"), "states")
    )


def memory_check(entries: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state, a likelihood-ratio test that the next state doesn't depend on the previous one.

    Takes every choice of one state from each of three entries in a row, where
    the middle one isn't absorbing and differs from both others. Returns state, n
    (choices), g (the statistic), degrees_of_freedom and information_bits, what
    the previous state tells about the next one on average.
    """
    # A long route is compared in blocks of places; each also gets the entries just before and after it.
    def block(shift: int) -> Column:
        return F.floor((F.col("place") + shift) / PLACES_AT_ONCE)

    blocks = entries.withColumn("_block", F.explode(F.array_distinct(F.array(block(-1), block(0), block(1)))))
    order = Window.partitionBy("case_id", "_block").orderBy("place")
    met = blocks.select(
        F.lag("states").over(order).alias("previous"), F.col("states").alias("state"),
        F.lead("states").over(order).alias("next"), (F.col("_block") == block(0)).alias("_own"),
    )
    triples = met.where("_own and previous is not null and next is not null").drop("_own")
    for role in ("previous", "state", "next"):
        triples = triples.withColumn(role, F.explode(role))
    counts = materialize(
        triples.where(F.col("state") != spec.absorbing_state).where("state != previous and state != next")
        .groupBy("state", "previous", "next").agg(F.count(F.lit(1)).alias("k"))
    )

    def total(*by: str) -> Column:
        return F.sum("k").over(Window.partitionBy("state", *by)).cast("double")

    part = F.col("k") * F.ln(F.col("k") * total() / (total("previous") * total("next")))
    return (
        counts.withColumn("_part", part).groupBy("state").agg(
            F.sum("k").alias("n"),
            (2 * F.sum("_part")).alias("g"),
            ((F.count_distinct("previous") - 1) * (F.count_distinct("next") - 1)).alias("degrees_of_freedom"),
        )
        .withColumn("information_bits", F.col("g") / (2 * F.col("n") * F.ln(F.lit(2.0))))
    )
