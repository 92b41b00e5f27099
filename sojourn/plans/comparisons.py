"""Jobs that compare doctors and clinics, plan visit lengths and test what the chains assume."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.lineage import materialize
from sojourn.functions.scalar import safe_div
from sojourn.operators import events as ev
from sojourn.operators.memory import memory_check, route_entries
from sojourn.operators.transitions import transitions
from sojourn.operators.visit_length import visit_lengths
from sojourn.plans.chains import SEGMENT, global_chain, segment_chains, transitions_table
from sojourn.plans.flow import decoded_events
from sojourn.sources.tables import FlowTables
from sojourn.spec import DEFAULT_SPEC, FlowSpec


def doctor_case_mix_report(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per doctor, the minutes of their encounters against what the same mix of work takes on average.

    A transition is expected to take the mean minutes of all transitions with
    its state, location and visit type, NULLs being values of their own. The
    standard error comes from how far single encounters are from what is expected of them.
    """
    mix = ["state", "location", "visit_type"]
    rows = transitions_table(spark, tables_dir, spec).where("doctor is not null")
    # Summed per encounter first, so that a doctor with very many rows costs no task more than others.
    cells = materialize(
        rows.groupBy("doctor", "case_id", *mix).agg(F.count(F.lit(1)).alias("n"), F.sum("duration").alias("minutes"))
    )
    usual = cells.groupBy(*mix).agg((F.sum("minutes") / F.sum("n")).alias("usual"))
    usual = usual.select("usual", *[F.col(c).alias(f"_{c}") for c in mix])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in mix]
    cases = cells.join(usual, same).groupBy("doctor", "case_id").agg(
        F.sum("minutes").alias("observed"), F.sum(F.col("n") * F.col("usual")).alias("expected")
    )
    apart = F.col("observed") - F.col("expected")
    return cases.groupBy("doctor").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.sum("observed").alias("observed_minutes"),
        F.sum("expected").alias("expected_minutes"),
        F.sqrt(F.sum(apart * apart)).alias("_error"),
    ).select(
        "doctor", "n_cases", "observed_minutes", "expected_minutes",
        safe_div(F.col("observed_minutes"), F.col("expected_minutes")).alias("ratio"),
        safe_div(F.col("_error"), F.col("expected_minutes")).alias("standard_error"),
    )


def markov_memory_check(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state, whether the state before it helps to tell which comes next, over the routes of complete encounters."""
    events = materialize(
        decoded_events(FlowTables(spark, tables_dir)).select("case_id", "state", "event_time", "visit_type_id")
    )
    return memory_check(route_entries(events.join(ev.complete_cases(events, spec), "case_id", "left_semi")), spec)


def visit_length_percentiles(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per visit type and state, the minutes within which 50, 75, 90 and 95 percent of encounters check out."""
    trans = transitions_table(spark, tables_dir, spec).where("visit_type is not null")
    typed = trans.select(F.lit("visit_type").alias("pred_var"), F.col("visit_type").alias("pred_val"), "state", "next_state", "duration")
    solvable = segment_chains(trans, replace(spec, predictors=("visit_type",))).status().where("status = 'ok'")
    found = visit_lengths(typed.join(solvable.select(*SEGMENT), SEGMENT, "left_semi"), SEGMENT, spec=spec)
    return found.drop("pred_var").withColumnRenamed("pred_val", "visit_type")


def clinic_comparison(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state, the visits and minutes expected before check-out in the main clinic and in the annex.

    Each clinic has a chain of its own; a state that one of them has no
    prediction for is NULL there.
    """
    t = FlowTables(spark, tables_dir)

    def predicted(feed: DataFrame, clinic: str) -> DataFrame:
        decoded = ev.decode_states(ev.current_versions(feed), t.flow_types)
        rows = transitions(decoded, t.doctors, t.visit_types, t.location_pods, t.time_periods, spec)
        return global_chain(rows, spec).predictions().select(
            "state", F.col("expected_visits").alias(f"{clinic}_visits"), F.col("predicted_duration").alias(f"{clinic}_minutes")
        )

    return predicted(t.flow_events, "main").join(predicted(t.annex_events, "annex"), "state", "full")
