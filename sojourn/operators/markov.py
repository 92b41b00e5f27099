"""Absorbing Markov chains for many models at once.

A model is identified by its key columns (none for one global chain; for
example (pred_var, pred_val, replicate) for bootstrapped segment chains).
Spark reduces the transitions of every model to weighted edge counts; only
those edge tables, at most (number of states)^2 rows per model, reach the
grouped NumPy step that inverts I - Q.

Conventions, per model:

* states are the values seen as a current state; targets seen only as a next
  state have no row or column in the matrix, so a row may sum below 1;
* transient states are those other than the absorbing state, in code-point
  order; the default start state is the first of them;
* status, first that applies: no_absorbing (the absorbing state never occurs
  as a state, or the sample is empty), no_transient, singular (I - Q is not
  invertible: some transient state cannot reach a transient state with an
  edge leaving the transient set), no_start (a requested start state is not
  transient), ok.

Kemeny and Snell, Finite Markov Chains (1960), give the theory: for an
absorbing chain N = (I - Q)^-1 holds the expected visits to each transient
state from each transient start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.functions.lineage import materialize
from sojourn.functions.scalar import safe_div
from sojourn.session import ship_library
from sojourn.spec import DEFAULT_SPEC, FlowSpec

STATUS_ORDER = ("no_absorbing", "no_transient", "singular", "no_start", "ok")


def edge_counts(rows: DataFrame, keys: list[str], weight: str | None = None,
                n_col: str | None = None, sum_col: str | None = None) -> DataFrame:
    """Weighted edge counts per model: keys, state, next_state, n_pair, sum_minutes.

    Rows are transitions (state, next_state, duration), or pre-aggregated
    transitions carrying their row count `n_col` and minute total `sum_col`;
    `weight` multiplies both (a case drawn twice counts twice).
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    n = F.col(n_col).cast("long") if n_col else F.lit(1).cast("long")
    s = F.col(sum_col).cast("long") if sum_col else F.col("duration").cast("long")
    return rows.groupBy(*keys, "state", "next_state").agg(
        F.sum(w * n).alias("n_pair"), F.sum(w * s).alias("sum_minutes")
    )


def replicate_edges(drawn: DataFrame, keys: list[str], n_replicates: int) -> DataFrame:
    """Weighted edge counts per model and replicate, of transitions with an array of `weights`, one per replicate.

    Every transition is counted once for all replicates; pairs that a replicate doesn't hold have no row in it.
    """
    counts = [
        F.struct(
            F.lit(r).alias("replicate"), F.sum(F.col("weights")[r]).alias("n_pair"),
            F.sum(F.col("weights")[r] * F.col("duration")).alias("sum_minutes"),
        )
        for r in range(n_replicates)
    ]
    edges = drawn.groupBy(*keys, "state", "next_state").agg(F.array(*counts).alias("_counts"))
    return edges.select(*keys, "state", "next_state", F.inline("_counts")).where("n_pair > 0").select(
        *keys, "replicate", "state", "next_state", "n_pair", "sum_minutes"
    )


def state_totals(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Per model and state: n (weighted rows out of the state) and mean_minutes."""
    return edges.groupBy(*keys, "state").agg(
        F.sum("n_pair").alias("n"), F.sum("sum_minutes").alias("sum_minutes")
    ).withColumn("mean_minutes", safe_div(F.col("sum_minutes"), F.col("n")))


def transition_counts(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Observed pairs with n_pair and n_state, the state's total."""
    totals = state_totals(edges, keys).select(*keys, "state", F.col("n").alias("n_state"))
    return edges.join(totals, [*keys, "state"]).select(*keys, "state", "next_state", "n_pair", "n_state")


def transition_probabilities(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Observed pairs only: probability = n_pair / n_state, no smoothing."""
    return transition_counts(edges, keys).select(
        *keys, "state", "next_state", safe_div(F.col("n_pair"), F.col("n_state")).alias("probability")
    )


def state_index(edges: DataFrame, keys: list[str], spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Position of each state of a model: transient ones in code-point order, the absorbing one last."""
    states = edges.select(*keys, "state").distinct()
    order = Window.partitionBy(*keys).orderBy((F.col("state") == spec.absorbing_state).cast("int"), "state")
    return states.withColumn("position", (F.row_number().over(order) - 1).cast("int"))


def transition_matrix(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Every ordered pair of a model's states with n_pair and probability (0 where unobserved)."""
    return _matrix_counts(edges, keys).select(
        *keys,
        "from_state",
        "to_state",
        "n_pair",
        F.coalesce(safe_div(F.col("n_pair"), F.col("n_from")), F.lit(0.0)).alias("probability"),
    )


def _matrix_counts(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Every ordered pair of a model's states with n_pair and n_from, the rows out of from_state."""
    totals = state_totals(edges, keys)
    states = totals.groupBy(*keys).agg(F.collect_list("state").alias("_states"))
    pairs = states.select(*keys, F.explode("_states").alias("from_state"), "_states").select(
        *keys, "from_state", F.explode("_states").alias("to_state")
    )
    observed = edges.select(
        *keys, F.col("state").alias("from_state"), F.col("next_state").alias("to_state"), "n_pair"
    )
    n_from = totals.select(*keys, F.col("state").alias("from_state"), F.col("n").alias("n_from"))
    return (
        pairs.join(observed, [*keys, "from_state", "to_state"], "left")
        .join(n_from, [*keys, "from_state"], "inner")
        .select(
            *keys,
            "from_state",
            "to_state",
            F.coalesce("n_pair", F.lit(0)).cast("long").alias("n_pair"),
            "n_from",
        )
    )


def matrix_validity(edges: DataFrame, keys: list[str], spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per model: min and max row sum of the matrix and 'Valid' if all lie in [low, high].

    A row's counts are added before the one division, so a sum of exactly 0.99 is 0.99.
    """
    rows = _matrix_counts(edges, keys).groupBy(*keys, "from_state")
    row_sum = safe_div(F.sum("n_pair"), F.max("n_from"))
    sums = rows.agg(F.coalesce(row_sum, F.lit(0.0)).alias("_row_sum"))
    return sums.groupBy(*keys).agg(
        F.min("_row_sum").alias("min_row_sum"), F.max("_row_sum").alias("max_row_sum")
    ).withColumn(
        "validity",
        F.when(
            (F.col("min_row_sum") >= spec.validity_low) & (F.col("max_row_sum") <= spec.validity_high), "Valid"
        ).otherwise("Invalid"),
    )


def _solve_one(pdf: pd.DataFrame, absorbing: str, start: str | None) -> tuple[str, int, str | None, list]:
    """Status, transient count, start state and N entries for one model's edges."""
    seen = sorted(set(pdf["state"]))
    transient = [s for s in seen if s != absorbing]
    if absorbing not in seen:
        return "no_absorbing", len(transient), None, []
    if not transient:
        return "no_transient", 0, None, []
    idx = {s: i for i, s in enumerate(transient)}
    k = len(transient)
    n_state = pdf.groupby("state")["n_pair"].sum()
    q = np.zeros((k, k))
    leaves = np.zeros(k, dtype=bool)
    for s, t, n in zip(pdf["state"], pdf["next_state"], pdf["n_pair"]):
        if s == absorbing or n <= 0:
            continue
        if t in idx:
            q[idx[s], idx[t]] += n / n_state[s]
        else:
            leaves[idx[s]] = True
    adj = q > 0
    reach = np.eye(k, dtype=bool)
    while True:
        nxt = reach | ((reach.astype(np.int64) @ adj.astype(np.int64)) > 0)
        if (nxt == reach).all():
            break
        reach = nxt
    if not (reach[:, leaves].any(axis=1)).all():
        return "singular", k, None, []
    chosen = start if start is not None else transient[0]
    if chosen not in idx:
        return "no_start", k, None, []
    n_mat = np.linalg.solve(np.eye(k) - q, np.eye(k))
    n_mat = np.where(reach, n_mat, 0.0)
    entries = [(a, b, float(n_mat[i, j])) for i, a in enumerate(transient) for j, b in enumerate(transient)]
    return "ok", k, chosen, entries


def _solution_schema(keys_schema: list[T.StructField]) -> T.StructType:
    return T.StructType(
        keys_schema
        + [
            T.StructField("status", T.StringType()),
            T.StructField("n_transient", T.IntegerType()),
            T.StructField("start", T.StringType()),
            T.StructField("starting_from", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("expected_visits", T.DoubleType()),
        ]
    )


def solve_chains(edges: DataFrame, keys: list[str], spec: FlowSpec = DEFAULT_SPEC,
                 starting_from: str | None = None) -> DataFrame:
    """Per model: status, n_transient, start, and for ok models one row per N entry.

    Non-ok models get a single row with NULL starting_from, state and
    expected_visits. The grouped step sees only the model's edge counts.
    """
    absorbing = spec.absorbing_state
    key_fields = [f for f in edges.schema.fields if f.name in keys]
    key_fields = sorted(key_fields, key=lambda f: keys.index(f.name))
    schema = _solution_schema(key_fields)
    src = edges.select(*keys, "state", "next_state", "n_pair")
    grouping = list(keys)
    if not keys:
        src = src.withColumn("_model", F.lit(0))
        grouping = ["_model"]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        status, k, start, entries = _solve_one(pdf, absorbing, starting_from)
        key_vals = {c: pdf[c].iloc[0] for c in keys}
        if not entries:
            rows = [dict(key_vals, status=status, n_transient=k, start=start, starting_from=None, state=None,
                         expected_visits=None)]
        else:
            rows = [dict(key_vals, status=status, n_transient=k, start=start, starting_from=a, state=b,
                         expected_visits=v) for a, b, v in entries]
        return pd.DataFrame(rows, columns=schema.fieldNames())

    ship_library(edges.sparkSession)
    # The edge table is tiny, so adaptive execution would merge it into one
    # partition; the solve is Python work per model, so spread the models.
    spread = src.repartition(edges.sparkSession.sparkContext.defaultParallelism, *grouping)
    return spread.groupBy(*grouping).applyInPandas(solve, schema)


@dataclass
class Chains:
    """Edge counts and their solution for a set of models sharing key columns."""

    edges: DataFrame
    solution: DataFrame
    keys: list[str]
    spec: FlowSpec

    def totals(self) -> DataFrame:
        return state_totals(self.edges, self.keys)

    def status(self, expected_keys: DataFrame | None = None) -> DataFrame:
        """keys, status, n_transient; models listed in expected_keys but absent are no_absorbing."""
        st = self.solution.groupBy(*self.keys).agg(
            F.first("status").alias("status"), F.first("n_transient").alias("n_transient")
        ) if self.keys else self.solution.select("status", "n_transient").distinct()
        if expected_keys is not None:
            st = expected_keys.join(st, self.keys, "left").select(
                *self.keys,
                F.coalesce("status", F.lit("no_absorbing")).alias("status"),
                F.coalesce("n_transient", F.lit(0)).cast("int").alias("n_transient"),
            )
        return st

    def visits(self) -> DataFrame:
        """Expected visits N[starting_from, state] of ok models."""
        return self.solution.where(F.col("status") == "ok").select(
            *self.keys, "starting_from", "state", "expected_visits"
        )

    def predictions(self) -> DataFrame:
        """Expected minutes in each transient state from the model's start state."""
        v = self.solution.where((F.col("status") == "ok") & (F.col("starting_from") == F.col("start")))
        means = self.totals().select(*self.keys, "state", "mean_minutes")
        return v.join(means, [*self.keys, "state"], "inner").select(
            *self.keys,
            "starting_from",
            "state",
            "expected_visits",
            "mean_minutes",
            (F.col("expected_visits") * F.col("mean_minutes")).alias("predicted_duration"),
        )

    def expected_total(self) -> DataFrame:
        """Expected minutes from the start state until absorption, per ok model."""
        return self.predictions().groupBy(*self.keys).agg(F.sum("predicted_duration").alias("expected_total"))


def fit_chains(edges: DataFrame, keys: list[str], spec: FlowSpec = DEFAULT_SPEC,
               starting_from: str | None = None) -> Chains:
    """Materialize the (small) edge table once and solve every model on it."""
    edges = materialize(edges)
    return Chains(edges, materialize(solve_chains(edges, keys, spec, starting_from)), keys, spec)


def _sum_visits(pdf: pd.DataFrame, absorbing: str, start: str, tolerance: float) -> tuple[list[str], np.ndarray]:
    """Expected visits from `start` as the sum of the chances to be in each state after 0, 1, 2, ... transitions.

    Each round doubles the transitions summed: with S the sum over the first m
    and P the chances after m, it goes on to S + P S and P P. Nothing is subtracted, so
    small values keep their digits. What is left to add to a state is at most
    the chance to be in any transient state after m transitions, over one less
    the largest such chance, times the state's largest sum.
    """
    states = sorted(set(pdf["state"]) - {absorbing})
    place = {s: i for i, s in enumerate(states)}
    step = np.zeros((len(states), len(states)))
    totals = pdf.groupby("state")["n_pair"].sum()
    for s, t, n in zip(pdf["state"], pdf["next_state"], pdf["n_pair"]):
        if s in place and t in place:
            step[place[s], place[t]] += n / totals[s]
    sums, at = np.eye(len(states)), place[start]
    while True:
        staying = step.sum(axis=1)
        if staying.max() < 1:
            rest = staying[at] / (1 - staying.max()) * sums.max(axis=0)
            if (rest <= tolerance * sums[at])[sums[at] > 0].all() and not (step[at][sums[at] == 0] > 0).any():
                return states, sums[at]
        sums = sums + step @ sums
        step = step @ step


def summed_visits(solved: DataFrame, edges: DataFrame, keys: list[str], spec: FlowSpec = DEFAULT_SPEC,
                  tolerance: float = 1e-8) -> DataFrame:
    """Expected visits of solvable chains, summed over transitions instead of solved: keys, starting_from, state, summed_visits.

    `solved` names the models and their start states (keys, start); their chains must be solvable.
    The sum goes on until what is left changes no value by more than a relative `tolerance`.
    """
    absorbing = spec.absorbing_state
    rows = edges.join(solved, keys).select(*keys, "start", "state", "next_state", "n_pair")
    fields = [f for k in keys for f in edges.schema.fields if f.name == k]
    schema = T.StructType(
        [*fields, T.StructField("starting_from", T.StringType()), T.StructField("state", T.StringType()),
         T.StructField("summed_visits", T.DoubleType())]
    )

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        start = pdf["start"].iloc[0]
        states, visits = _sum_visits(pdf, absorbing, start, tolerance)
        made = {k: pdf[k].iloc[0] for k in keys}
        return pd.DataFrame({**made, "starting_from": start, "state": states, "summed_visits": visits})

    ship_library(edges.sparkSession)
    return rows.groupBy(*keys).applyInPandas(add_up, schema)
