"""Descriptive summaries of the transitions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.plans.chains import transitions_table
from sojourn.spec import DEFAULT_SPEC, FlowSpec

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def state_duration_summary(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (state, next_state): count, mean, exact median, minimum and maximum minutes."""
    trans = transitions_table(spark, tables_dir, spec)
    return trans.groupBy("state", "next_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("duration").alias("mean_minutes"),
        F.median("duration").cast("double").alias("median_minutes"),
        F.min("duration").alias("min_minutes"),
        F.max("duration").alias("max_minutes"),
    )


def approx_state_duration_quantiles(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC,
                                    accuracy: int = 10_000) -> DataFrame:
    """Per state: exact count and approximate quartiles and 90th percentile of minutes.

    Uses Spark's mergeable quantile sketch; each reported value is an
    observed duration whose rank is within n / accuracy of the target rank.
    """
    trans = transitions_table(spark, tables_dir, spec)
    q = F.percentile_approx("duration", list(QUANTILES), accuracy)
    out = trans.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "state", "n", *[F.col("_q")[i].cast("long").alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)]
    )


def case_durations(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per encounter: modelled transitions, their total minutes, distinct states and whether it checks out."""
    trans = transitions_table(spark, tables_dir, spec)
    return trans.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_transitions"),
        F.sum("duration").cast("long").alias("total_minutes"),
        F.count_distinct("state").alias("n_states"),
        F.bool_or(F.col("state") == spec.absorbing_state).alias("visits_check_out"),
    )
