"""Jobs about encounters over time: census, routes, forecasts, tests on later years and moved events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.functions.lineage import materialize
from sojourn.functions.scalar import safe_div
from sojourn.operators import markov as mk
from sojourn.operators import stays_over_time as st
from sojourn.operators.events import complete_cases, moved_events
from sojourn.plans.chains import SEGMENT, global_chain, segment_chains, transitions_table
from sojourn.plans.flow import decoded_events, transitions_frame
from sojourn.sources.tables import FlowTables
from sojourn.spec import DEFAULT_SPEC, FlowSpec


def hourly_census(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per clock hour and state, how many encounters were in it and for how many minutes."""
    return st.hourly_census(st.state_stays(decoded_events(FlowTables(spark, tables_dir)), spec))


def encounter_pathways(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The routes that complete encounters take, with their number, share and median minutes."""
    events = materialize(
        decoded_events(FlowTables(spark, tables_dir)).select("case_id", "state", "event_time", "visit_type_id")
    )
    routes = materialize(st.pathways(events.join(complete_cases(events, spec), "case_id", "left_semi")))
    found = st.exact_medians(routes, "pathway", "minutes")
    return found.select(
        "pathway",
        F.col("n").alias("n_cases"),
        safe_div(F.col("n"), routes.agg(F.count(F.lit(1))).scalar()).alias("share"),
        F.col("median").alias("median_minutes"),
    )


def open_encounter_forecast(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The state that each encounter without a check-out is in, and the minutes it is expected to take from there.

    Time already spent in the state isn't subtracted. The minutes are NULL for
    a state that the global chain doesn't know as a transient one.
    """
    events = decoded_events(FlowTables(spark, tables_dir))
    latest = events.groupBy("case_id").agg(
        F.max(F.struct("event_time", "id", "state")).alias("last"),
        F.bool_or(F.col("state") == spec.absorbing_state).alias("closed"),
    ).where("not closed").select("case_id", "last.state", F.col("last.event_time").alias("since"))
    chain = global_chain(transitions_table(spark, tables_dir, spec), spec)
    left = chain.visits().join(chain.totals().select("state", "mean_minutes"), "state").groupBy(
        F.col("starting_from").alias("state")
    ).agg(F.sum(F.col("expected_visits") * F.col("mean_minutes")).alias("expected_minutes"))
    return latest.join(left, "state", "left").select("case_id", "state", "since", "expected_minutes")


def yearly_backtest(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per year and visit type, the error of the minutes expected from earlier years' encounters.

    An encounter belongs to the year of its earliest transition. Edge counts and
    encounters are summed per year once, and every test year adds up the years before it.
    """
    rows = transitions_frame(FlowTables(spark, tables_dir), spec, keep_event=True)
    case_year = F.year(F.min("event_time").over(Window.partitionBy("case_id")))
    dated = materialize(rows.withColumn("year", case_year).select(
        "case_id", "year", "visit_type", "state", "next_state", "duration"
    ))
    years = dated.select("year").distinct()
    tested = years.join(years.agg(F.min("year").alias("first")), F.col("year") > F.col("first")).select(
        F.col("year").alias("test_year")
    )
    typed = dated.where("visit_type is not null")
    cases = typed.groupBy("year", "visit_type", "case_id").agg(F.sum("duration").alias("minutes"))
    keys = ["test_year", "visit_type"]

    def earlier(per_year: DataFrame) -> DataFrame:
        return per_year.join(tested, F.col("year") < F.col("test_year"))

    edges = earlier(mk.edge_counts(typed, ["year", "visit_type"])).groupBy(*keys, "state", "next_state").agg(
        F.sum("n_pair").alias("n_pair"), F.sum("sum_minutes").alias("sum_minutes")
    )
    expected = mk.fit_chains(edges, keys, spec).expected_total()
    counts = cases.groupBy("year", "visit_type").agg(F.count(F.lit(1)).alias("n_cases"))
    n_train = earlier(counts).groupBy(*keys).agg(F.sum("n_cases").alias("n_train"))
    observed = cases.withColumnRenamed("year", "test_year").join(tested, "test_year", "left_semi")
    return (
        observed.join(expected, keys, "left").groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.first("expected_total").alias("expected_total"),
            F.avg("minutes").alias("mean_observed"),
            F.avg(F.abs(F.col("minutes") - F.col("expected_total"))).alias("mae"),
        )
        .join(n_train, keys, "left")
        .select(*keys, F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"), "n_test", "expected_total",
                "mean_observed", "mae")
    )


def event_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every correction of the annex's feed that moved an event to another encounter."""
    return moved_events(FlowTables(spark, tables_dir).annex_events)


def summed_segment_predictions(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Every segment chain's visits and minutes as a sum over transitions, beside the solved minutes."""
    chains = segment_chains(transitions_table(spark, tables_dir, spec), spec)
    solved = chains.predictions().select(*SEGMENT, "state", F.col("predicted_duration").alias("solved_duration"))
    starts = chains.solution.where("status = 'ok'").select(*SEGMENT, "start").distinct()
    sums = mk.summed_visits(starts, chains.edges, SEGMENT, spec)
    means = chains.totals().select(*SEGMENT, "state", "mean_minutes")
    return sums.join(means, [*SEGMENT, "state"]).join(solved, [*SEGMENT, "state"]).select(
        *SEGMENT, "starting_from", "state", "summed_visits",
        (F.col("summed_visits") * F.col("mean_minutes")).alias("summed_duration"), "solved_duration",
    )
