"""Markov-chain jobs: one global chain, one chain per segment, and bootstrapped segment chains.

A segment is a (pred_var, pred_val) pair: a predictor column of the
transitions table and one of its non-NULL values. Every job fits all its
models in the same Spark job, keyed by the model columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.functions.lineage import materialize, stored
from sojourn.functions.scalar import safe_div
from sojourn.operators import markov as mk
from sojourn.operators import sampling as sp
from sojourn.plans.flow import transitions_frame
from sojourn.sources.tables import FlowTables
from sojourn.spec import DEFAULT_SPEC, FlowSpec

SEGMENT = ["pred_var", "pred_val"]
REPLICATE = ["pred_var", "pred_val", "replicate"]


def transitions_table(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The transitions, stored once because every chain job reads them several times, each time other columns."""
    return stored(transitions_frame(FlowTables(spark, tables_dir), spec), "transitions")


# ---------------------------------------------------------------- global chain

def global_chain(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> mk.Chains:
    return mk.fit_chains(mk.edge_counts(trans, []), [], spec)


def global_chain_predictions(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Expected minutes in each transient state before absorption, from one chain over all transitions."""
    chains = global_chain(transitions_table(spark, tables_dir, spec), spec)
    return chains.predictions().select(
        "starting_from", "state", "expected_visits", "mean_minutes", "predicted_duration"
    )


def global_expected_visits(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """N = (I - Q)^-1 of the global chain, one row per ordered pair of transient states."""
    return global_chain(transitions_table(spark, tables_dir, spec), spec).visits()


def global_transition_matrix(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The full transition matrix of the global chain, zero where a pair was never observed."""
    edges = mk.edge_counts(transitions_table(spark, tables_dir, spec), [])
    return mk.transition_matrix(edges, [])


def global_model_status(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Status, validity, number of states and number of transitions of the global chain."""
    trans = transitions_table(spark, tables_dir, spec)
    chains = global_chain(trans, spec)
    validity = mk.matrix_validity(chains.edges, [], spec).select("validity")
    status = chains.status().select("status")
    return trans.agg(
        F.count_distinct("state").cast("int").alias("n_states"), F.count(F.lit(1)).alias("n_rows")
    ).select(
        F.coalesce(status.scalar(), F.lit("no_absorbing")).alias("status"),
        F.coalesce(validity.scalar(), F.lit("Valid")).alias("validity"),
        "n_states",
        "n_rows",
    )


def observed_vs_expected_visits(spark: SparkSession, tables_dir: str,
                                spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean observed visits per encounter to each state beside the global chain's expected visits."""
    trans = transitions_table(spark, tables_dir, spec)
    preds = global_chain(trans, spec).predictions().select("state", "expected_visits")
    n_cases = trans.agg(F.count_distinct("case_id")).scalar()
    rows = trans.groupBy("state").agg(F.count(F.lit(1)).alias("n_rows"))
    n_rows = F.coalesce("n_rows", F.lit(0))
    return (
        preds.join(rows, "state", "left")
        .select("state", "expected_visits", n_rows.alias("n_rows"), safe_div(n_rows, n_cases).alias("observed_visits"))
        .withColumn("difference", F.col("observed_visits") - F.col("expected_visits"))
    )


def most_likely_next_state(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """For every state, the most frequent next state (ties in code-point order) and its share."""
    counts = mk.transition_counts(mk.edge_counts(transitions_table(spark, tables_dir, spec), []), [])
    w = Window.partitionBy("state").orderBy(F.col("n_pair").desc(), "next_state")
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "state", "next_state", safe_div(F.col("n_pair"), F.col("n_state")).alias("probability"),
        F.col("n_state").alias("n"),
    )


# ------------------------------------------------------ segment chains (weight 1)

def segment_chain_edges(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    return mk.edge_counts(sp.segment_rows(trans, spec), SEGMENT)


def segment_chains(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC, starting_from: str | None = None) -> mk.Chains:
    return mk.fit_chains(segment_chain_edges(trans, spec), SEGMENT, spec, starting_from)


def segment_cases(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct encounters of each segment: the population bootstrap samples are drawn from."""
    rows = sp.segment_rows(transitions_table(spark, tables_dir, spec), spec)
    return rows.select(*SEGMENT, "case_id").distinct()


def segment_sizes(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment, its numbers of distinct encounters and of transitions."""
    rows = sp.segment_rows(transitions_table(spark, tables_dir, spec), spec)
    return rows.groupBy(*SEGMENT).agg(
        F.count_distinct("case_id").alias("n_cases"), F.count(F.lit(1)).alias("n_transitions")
    )


def approx_segment_case_counts(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC,
                               rsd: float = 0.01) -> DataFrame:
    """Approximate distinct encounters per segment (HyperLogLog++, relative standard deviation `rsd`)."""
    rows = sp.segment_rows(transitions_table(spark, tables_dir, spec), spec)
    return rows.groupBy(*SEGMENT).agg(F.approx_count_distinct("case_id", rsd).cast("long").alias("n_cases_approx"))


def segment_transition_counts(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment and observed pair, the pair count and the state's total."""
    return mk.transition_counts(segment_chain_edges(transitions_table(spark, tables_dir, spec), spec), SEGMENT)


def segment_transition_probabilities(spark: SparkSession, tables_dir: str,
                                     spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment, probability of each observed (state, next_state)."""
    return mk.transition_probabilities(
        segment_chain_edges(transitions_table(spark, tables_dir, spec), spec), SEGMENT
    )


def segment_mean_state_duration(spark: SparkSession, tables_dir: str,
                                spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment and state, the number of transitions out of it and their mean minutes."""
    totals = mk.state_totals(segment_chain_edges(transitions_table(spark, tables_dir, spec), spec), SEGMENT)
    return totals.select(*SEGMENT, "state", "n", "mean_minutes")


def segment_state_index(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment, the position of each state in its chain."""
    return mk.state_index(segment_chain_edges(transitions_table(spark, tables_dir, spec), spec), SEGMENT, spec)


def segment_transition_matrix(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment, the full transition matrix over its states."""
    m = mk.transition_matrix(segment_chain_edges(transitions_table(spark, tables_dir, spec), spec), SEGMENT)
    return m.select(*SEGMENT, "from_state", "to_state", "probability")


def segment_matrix_validity(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment, the extreme row sums of its matrix and whether they lie in the valid band."""
    return mk.matrix_validity(segment_chain_edges(transitions_table(spark, tables_dir, spec), spec), SEGMENT, spec)


def segment_model_status(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment, whether its chain can be solved and why not, with its transient-state count."""
    return segment_chains(transitions_table(spark, tables_dir, spec), spec).status()


def segment_expected_visits(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per solvable segment, expected visits to each transient state from each transient start."""
    return segment_chains(transitions_table(spark, tables_dir, spec), spec).visits()


def segment_predictions(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    return segment_chains(trans, spec).predictions().select(
        *SEGMENT, "starting_from", "state", "predicted_duration"
    )


def segment_expected_state_duration(spark: SparkSession, tables_dir: str,
                                    spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per solvable segment, expected minutes in each transient state from its default start."""
    return segment_predictions(transitions_table(spark, tables_dir, spec), spec)


def calendar_segment_predictions(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Expected minutes in each state for every month, weekday and hour of the day, each with a chain of its own."""
    calendar = replace(spec, predictors=("month_name", "day_of_week", "hour"))
    return segment_predictions(transitions_frame(FlowTables(spark, tables_dir), calendar), calendar)


def segment_expected_total_duration(spark: SparkSession, tables_dir: str,
                                    spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per solvable segment, expected minutes from start to absorption beside the observed mean per case."""
    trans = transitions_table(spark, tables_dir, spec)
    total = segment_chains(trans, spec).expected_total()
    per_case = sp.segment_rows(trans, spec).groupBy(*SEGMENT, "case_id").agg(F.sum("duration").alias("_case"))
    observed = per_case.groupBy(*SEGMENT).agg(F.avg("_case").alias("mean_observed"))
    return total.join(observed, SEGMENT, "left").select(*SEGMENT, "expected_total", "mean_observed")


def segment_predictions_from_start(spark: SparkSession, tables_dir: str, starting_from: str = "Arrived",
                                   spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment, expected minutes in each state from `starting_from`, with the chain's status.

    Segments whose chain is not ok (including no_start, when the state is
    not transient in the segment) get one row with NULL state and duration.
    """
    chains = segment_chains(transitions_table(spark, tables_dir, spec), spec, starting_from=starting_from)
    ok = chains.predictions().select(*SEGMENT, F.lit("ok").alias("status"), "state", "predicted_duration")
    other = chains.status().where(F.col("status") != "ok").select(
        *SEGMENT, "status", F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("double").alias("predicted_duration"),
    )
    return ok.unionByName(other)


def slowest_doctor_per_state(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC,
                             top: int = 3) -> DataFrame:
    """For each state, the doctors whose chains expect the most minutes in it (top three by default)."""
    preds = segment_predictions(transitions_table(spark, tables_dir, spec), spec).where(
        F.col("pred_var") == "doctor"
    )
    w = Window.partitionBy("state").orderBy(F.col("predicted_duration").desc(), "pred_val")
    return preds.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "state", "rank", F.col("pred_val").alias("doctor"), "predicted_duration"
    )


def slowest_doctors(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC,
                    top: int = 10) -> DataFrame:
    """The doctors whose chains expect the longest time from start to absorption (top ten by default)."""
    total = segment_chains(transitions_table(spark, tables_dir, spec), spec).expected_total().where(
        F.col("pred_var") == "doctor"
    )
    w = Window.orderBy(F.col("expected_total").desc(), "pred_val")
    return total.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        F.col("pred_val").alias("doctor"), "expected_total", "rank"
    )


# ------------------------------------------------------------ bootstrapped chains

def bootstrap_draws(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    cases = sp.segment_rows(trans, spec).select(*SEGMENT, "case_id").distinct()
    return sp.bootstrap_cases(cases, spec)


def bootstrap_cases(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Ten bootstrap samples per segment, each drawing 30% of its encounters with replacement."""
    return bootstrap_draws(transitions_table(spark, tables_dir, spec), spec)


class BootstrapModels:
    """The bootstrapped chains of every segment and replicate, and their summaries."""

    def __init__(self, trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC):
        self.spec = spec
        numbered = sp.numbered_cases(sp.segment_rows(trans, spec).select(*SEGMENT, "case_id").distinct(), spec)
        self.sizes = materialize(sp.segment_draws(numbered, spec))
        drawn = sp.drawn_rows(trans, sp.numbered_weights(numbered, spec), spec)
        edges = mk.replicate_edges(drawn, SEGMENT, spec.n_replicates)
        self.chains = mk.fit_chains(edges, REPLICATE, spec)
        self.keys = self.sizes.select(
            *SEGMENT, F.explode(F.sequence(F.lit(0), F.lit(spec.n_replicates - 1))).alias("replicate")
        )

    def models(self) -> DataFrame:
        status = self.chains.status(self.keys)
        validity = mk.matrix_validity(self.chains.edges, REPLICATE, self.spec).select(*REPLICATE, "validity")
        total = self.chains.expected_total()
        return (
            status.join(self.sizes, SEGMENT, "inner")
            .join(validity, REPLICATE, "left")
            .join(total, REPLICATE, "left")
            .select(
                *SEGMENT,
                F.col("replicate").cast("int"),
                "n_cases",
                "n_draws",
                "status",
                F.when(F.col("status") != "no_absorbing", F.col("validity")).alias("validity"),
                F.when(F.col("status") == "ok", F.col("expected_total")).alias("expected_total"),
            )
        )

    def bagged(self) -> DataFrame:
        """Per segment and state, the mean prediction over replicates before the first failed one."""
        status = self.chains.status(self.keys)
        first_failed = status.groupBy(*SEGMENT).agg(
            F.min(F.when(F.col("status") != "ok", F.col("replicate"))).alias("_first_failed")
        )
        preds = self.chains.predictions().join(first_failed, SEGMENT, "inner").where(
            F.col("_first_failed").isNull() | (F.col("replicate") < F.col("_first_failed"))
        )
        return preds.groupBy(*SEGMENT, "state").agg(
            F.avg("predicted_duration").alias("predicted_duration"),
            F.count(F.lit(1)).cast("int").alias("n_replicates"),
        )


def segment_models(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Status, validity and expected total of ten bootstrapped chains per segment, written as a table and read back."""
    return stored(BootstrapModels(transitions_table(spark, tables_dir, spec), spec).models(), "segment-models")


def bagged_predictions(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment and state, the bootstrap mean of the expected minutes in that state."""
    return BootstrapModels(transitions_table(spark, tables_dir, spec), spec).bagged()


def bootstrap_segment_predictions(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per segment, replicate and state, the expected minutes of every bootstrapped chain that can be solved."""
    models = BootstrapModels(transitions_table(spark, tables_dir, spec), spec)
    return models.chains.predictions().select(
        *SEGMENT, F.col("replicate").cast("int"), "starting_from", "state", "predicted_duration"
    )
