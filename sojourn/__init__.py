"""sojourn: patient-flow analytics on Spark.

Turns a clinic's timestamped event log into state-to-state transitions, fits
absorbing Markov chains for every segment (doctor, location, visit type) at
once, removes duration outliers, blends the segment predictions with a
cross-validated non-negative Lasso per state, and reports length-of-stay
histograms. Every operator is a function from DataFrame to DataFrame; the
`plans` package wires them to the on-disk tables.
"""

from sojourn.spec import FlowSpec, DEFAULT_SPEC

__all__ = ["FlowSpec", "DEFAULT_SPEC"]
