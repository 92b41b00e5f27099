"""Checks of current events against the lookups and simple plausibility rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rule names, in report order, and the lookup each key rule checks.
KEY_RULES = (
    ("unknown_flow_type", "flow_type_id", "flow_types"),
    ("unknown_doctor", "doctor_id", "doctors"),
    ("unknown_visit_type", "visit_type_id", "visit_types"),
    ("unknown_location", "location_pod_id", "location_pods"),
    ("unknown_period", "date_id", "time_periods"),
    ("unknown_patient", "patient_id", "patients"),
)
RULES = ("missing_event_time",) + tuple(r for r, _, _ in KEY_RULES) + ("implausible_minutes",)
MINUTES_LIMIT = 1440


def flag_events(current: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Add a boolean column per rule (True = fails) and `failed_rules`, the names of the failed ones.

    Key rules fail when the key is NULL or matches no lookup id; each lookup's
    ids are joined in with a left join (broadcast when small enough).
    """
    out = current
    for rule, key, table in KEY_RULES:
        ids = lookups[table].select(F.col("id").alias(f"_{rule}_id")).distinct()
        out = out.join(ids, F.col(key) == F.col(f"_{rule}_id"), "left").withColumn(
            rule, F.col(f"_{rule}_id").isNull()
        ).drop(f"_{rule}_id")
    out = out.withColumn("missing_event_time", F.col("event_time").isNull()).withColumn(
        "implausible_minutes",
        F.col("minutes").isNull() | (F.col("minutes") < 0) | (F.col("minutes") >= MINUTES_LIMIT),
    )
    names = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return out.withColumn("failed_rules", names)


def rule_counts(flagged: DataFrame) -> DataFrame:
    """One row per rule, all present: n_checked events and n_failed among them."""
    totals = flagged.agg(
        F.count(F.lit(1)).alias("n_checked"), *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES]
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return totals.selectExpr("n_checked", f"stack({len(RULES)}, {stack}) as (rule, n_failed)").select(
        "rule", F.col("n_checked").cast("long"), F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed")
    )


def quarantine(flagged: DataFrame) -> DataFrame:
    """Current events failing at least one rule, with the names of their failed rules."""
    return flagged.where(F.size("failed_rules") > 0).drop(*RULES)
