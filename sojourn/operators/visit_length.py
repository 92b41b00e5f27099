"""How long visits take: percentiles of the time until a chain ends."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.session import ship_library
from sojourn.spec import DEFAULT_SPEC, FlowSpec

# What a probability may fall short of a share by rounding alone.
ROUNDING = 5e-10


def ending_times(pdf: pd.DataFrame, absorbing: str, shares: tuple[float, ...]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Per transient state, the least minutes by which each share of visits has ended, and the mean.

    `pdf` has one row (state, next_state, duration, n) per distinct transition
    of a chain that surely ends. The chance to end within m minutes follows from
    those for fewer minutes, one transition earlier; it is worked out for one
    minute after the other until the largest share is reached everywhere. Transitions
    that take no time link chances of the same minute, a small linear system.
    """
    pdf = pdf[pdf["state"] != absorbing]
    states = sorted(set(pdf["state"]))
    place = {s: i for i, s in enumerate(states)}
    k = len(states)
    source = pdf["state"].map(place).to_numpy()
    # Position k stands for the end.
    target = pdf["next_state"].map(place).fillna(k).astype(int).to_numpy()
    minutes, n = pdf["duration"].to_numpy(np.int64), pdf["n"].to_numpy(np.float64)
    chance = n / np.bincount(source, n, minlength=k)[source]

    moves = np.zeros((k, k + 1))
    np.add.at(moves, (source, target), chance)
    means = np.linalg.solve(np.eye(k) - moves[:, :k], np.bincount(source, chance * minutes, minlength=k))

    at_once = np.zeros((k, k + 1))
    now = minutes == 0
    np.add.at(at_once, (source[now], target[now]), chance[now])
    settle = np.linalg.inv(np.eye(k) - at_once[:, :k])
    by_time = np.argsort(minutes, kind="stable")
    by_time = by_time[minutes[by_time] > 0]
    source, target, minutes, chance = source[by_time], target[by_time], minutes[by_time], chance[by_time]

    ended = np.zeros((1024, k + 1))
    ended[:, k] = 1
    found = np.full((k, len(shares)), -1, np.int64)
    m = 0
    while (found < 0).any():
        if m == len(ended):
            ended = np.concatenate([ended, np.zeros_like(ended)])
            ended[m:, k] = 1
        possible = np.searchsorted(minutes, m, side="right")
        earlier = chance[:possible] * ended[m - minutes[:possible], target[:possible]]
        ended[m, :k] = settle @ (np.bincount(source[:possible], earlier, minlength=k) + at_once[:, k])
        reached = ended[m, :k, None] >= np.array(shares) - ROUNDING
        found[reached & (found < 0)] = m
        m += 1
    return states, found, means


def visit_lengths(rows: DataFrame, keys: list[str], shares: tuple[float, ...] = (0.5, 0.75, 0.9, 0.95),
                  spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per model and transient state: starting_from, p50, p75, ... (one per share) and mean_minutes.

    `rows` are the transitions of chains that can be solved. Each visit takes its
    next state and the minutes until then together from one of its state's rows.
    Only distinct transitions with their number reach the task of a model, at
    most one for each pair of states and number of minutes.
    """
    counted = rows.groupBy(*keys, "state", "next_state", "duration").agg(F.count(F.lit(1)).alias("n"))
    names = [f"p{round(100 * s)}" for s in shares]
    fields = [f for c in keys for f in counted.schema.fields if f.name == c]
    schema = T.StructType(
        [*fields, T.StructField("starting_from", T.StringType()), *[T.StructField(p, T.LongType()) for p in names],
         T.StructField("mean_minutes", T.DoubleType())]
    )
    absorbing = spec.absorbing_state

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        states, found, means = ending_times(pdf, absorbing, shares)
        made = {c: pdf[c].iloc[0] for c in keys} | {"starting_from": states}
        return pd.DataFrame({**made, **dict(zip(names, found.T, strict=True)), "mean_minutes": means})

    ship_library(rows.sparkSession)
    return counted.groupBy(*keys).applyInPandas(solve, schema)
