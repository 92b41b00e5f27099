"""Column roles and model settings shared by all operators."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class FlowSpec:
    """What the operators need to know about a flow log.

    start_state / absorbing_state name the states that open and close a case.
    predictors are the segment columns of the transitions table, in the order
    the blend uses them. since is the lower bound on event times that the
    transitions keep; report_since the bound on appointment times the
    length-of-stay reports keep.
    """

    start_state: str = "Arrived"
    absorbing_state: str = "Check-out"
    predictors: tuple[str, ...] = ("location", "doctor", "visit_type")
    since: dt.datetime = dt.datetime(2016, 1, 1)
    report_since: dt.datetime = dt.datetime(2015, 1, 1)
    seed: int = 42
    n_replicates: int = 10
    sample_fraction: str = "0.3"
    test_fraction: str = "0.2"
    n_folds: int = 5
    n_alphas: int = 100
    alpha_eps: float = 0.001
    outlier_threshold: int = 2
    validity_low: float = 0.99
    validity_high: float = 1.01


DEFAULT_SPEC = FlowSpec()
# With the calendar of the event's time period as further predictors.
CALENDAR_SPEC = FlowSpec(predictors=("location", "doctor", "visit_type", "month_name", "day_of_week", "hour"))
