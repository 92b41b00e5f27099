"""Length-of-stay reports from the recorded minutes of each encounter.

Stays sum the `minutes` staff recorded, not gaps between event times, over
current events with appointments on or after `spec.report_since`. An
encounter with two visit types has one stay per visit type, so it counts
twice in the all-types subtotal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.functions.scalar import age_bin, stay_bin, wall_clock
from sojourn.plans.flow import current_events
from sojourn.sources.tables import FlowTables
from sojourn.spec import DEFAULT_SPEC, FlowSpec

ALL_TYPES = "(All)"


def _report_events(t: FlowTables, spec: FlowSpec) -> DataFrame:
    vis = t.visit_types.select(F.col("id").alias("_vis_id"), F.col("name").alias("visit_type"))
    return (
        current_events(t)
        .where(F.col("appointment_time") >= wall_clock(spec.report_since))
        .join(vis, F.col("visit_type_id") == F.col("_vis_id"), "inner")
    )


def _with_age(events: DataFrame, patients: DataFrame) -> DataFrame:
    ages = patients.select(F.col("id").alias("_pat_id"), age_bin(F.col("age")).alias("age_bin"))
    return events.join(ages, F.col("patient_id") == F.col("_pat_id"), "inner")


def stays(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per keys: stay = sum of minutes (NULLs ignored, negatives counted), kept when above 0."""
    return (
        events.groupBy(*keys)
        .agg(F.sum("minutes").cast("long").alias("stay"))
        .where(F.col("stay") > 0)
        .withColumn("stay_bin", stay_bin(F.col("stay")))
    )


def with_all_types(rows: DataFrame, keys: list[str], weight: str | None = None) -> DataFrame:
    """Count `rows` (or sum their `weight`) per (keys, visit_type), plus an '(All)' row per keys.

    Both levels come from one grouping-sets aggregation, so the rows are read
    and shuffled once and the subtotal is combined map-side like the detail.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = rows.groupingSets([[*keys, "visit_type"], keys], *keys, "visit_type").agg(
        measure.cast("long").alias("n_cases"), F.grouping("visit_type").alias("_subtotal")
    )
    label = F.when(F.col("_subtotal") == 1, F.lit(ALL_TYPES)).otherwise(F.col("visit_type"))
    return counted.withColumn("visit_type", label).drop("_subtotal")


def encounter_stays(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Total recorded minutes of every encounter and visit type, with its stay bin."""
    t = FlowTables(spark, tables_dir)
    return stays(_report_events(t, spec), ["encounter_number", "visit_type"]).select(
        "encounter_number", "visit_type", "stay", "stay_bin"
    )


def encounter_stays_by_age(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Binned total recorded minutes per encounter, visit type and patient age band."""
    t = FlowTables(spark, tables_dir)
    ev = _with_age(_report_events(t, spec), t.patients)
    return stays(ev, ["encounter_number", "visit_type", "age_bin"]).select(
        "encounter_number", "visit_type", "age_bin", "stay", "stay_bin"
    )


def stay_histogram(stay_rows: DataFrame) -> DataFrame:
    return with_all_types(stay_rows, ["stay"]).select("stay", "visit_type", "n_cases")


def length_of_stay_report(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Encounters per exact stay and visit type, with an '(All)' subtotal per stay."""
    t = FlowTables(spark, tables_dir)
    return stay_histogram(stays(_report_events(t, spec), ["encounter_number", "visit_type"]))


def length_of_stay_by_age_report(spark: SparkSession, tables_dir: str,
                                 spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Encounters per stay bin, age band and visit type, with an '(All)' subtotal per bin and band."""
    t = FlowTables(spark, tables_dir)
    rows = stays(_with_age(_report_events(t, spec), t.patients), ["encounter_number", "visit_type", "age_bin"])
    aged = rows.where(F.col("age_bin").isNotNull())
    return with_all_types(aged, ["stay_bin", "age_bin"]).select("stay_bin", "age_bin", "visit_type", "n_cases")


def stay_histogram_slice(spark: SparkSession, tables_dir: str, visit_type: str = "Follow-up",
                         spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The (stay, n_cases) series of one visit type, or of '(All)'."""
    return length_of_stay_report(spark, tables_dir, spec).where(F.col("visit_type") == visit_type).select(
        "stay", "n_cases"
    )


def stay_by_age_slice(spark: SparkSession, tables_dir: str, visit_type: str = ALL_TYPES, age_bin: str = "50-60",
                      spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The (stay_bin, n_cases) series of one age band, for one visit type or all together."""
    return length_of_stay_by_age_report(spark, tables_dir, spec).where(
        (F.col("visit_type") == visit_type) & (F.col("age_bin") == age_bin)
    ).select("stay_bin", "n_cases")


def rank_visit_types(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Visit types and '(All)' ranked by their tallest stay bin."""
    peaks = length_of_stay_report(spark, tables_dir, spec).groupBy("visit_type").agg(
        F.max("n_cases").alias("peak")
    )
    w = Window.orderBy(F.col("peak").desc(), "visit_type")
    return peaks.withColumn("rank", F.row_number().over(w).cast("int"))


def monthly_length_of_stay(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per appointment month and visit type: encounters and their mean and exact median stay."""
    t = FlowTables(spark, tables_dir)
    keys = ["encounter_number", "visit_type"]
    ev = _report_events(t, spec)
    dated = ev.groupBy(*keys).agg(
        F.sum("minutes").cast("long").alias("stay"), F.min("appointment_time").alias("_first_appt")
    ).where(F.col("stay") > 0)
    return dated.groupBy(F.trunc(F.to_date("_first_appt"), "month").alias("month"), "visit_type").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.avg("stay").alias("mean_stay"),
        F.median("stay").cast("double").alias("median_stay"),
    )


def patient_age_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient with the report's ten-year age band."""
    return FlowTables(spark, tables_dir).patients.select("id", "age", age_bin(F.col("age")).alias("age_bin"))
