"""Encounter numbers that differ only in case or in blanks around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators.events import complete_cases
from sojourn.spec import DEFAULT_SPEC, FlowSpec


def right_spellings(events: DataFrame) -> DataFrame:
    """Numbers with several spellings: each spelling (encounter_number) with the right one (repaired_number).

    Spellings are of one number if they are equal in lower case and without white
    space at both ends. The right one is on most events; ties go to the first in
    code-point order.
    """
    plain = F.lower(F.regexp_replace("encounter_number", r"(?U)^\s+|\s+$", ""))
    spelled = events.where("encounter_number is not null").groupBy("encounter_number").agg(F.count(F.lit(1)).alias("n"))
    return (
        spelled.groupBy(plain.alias("_plain")).agg(
            F.min(F.struct(-F.col("n"), "encounter_number")).getField("encounter_number").alias("repaired_number"),
            F.collect_list("encounter_number").alias("_spellings"),
        )
        .where(F.size("_spellings") > 1)
        .select(F.explode("_spellings").alias("encounter_number"), "repaired_number")
    )


def completed_by_repair(decoded: DataFrame, spellings: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Cases (case_id) that are complete once every event carries its right spelling, but not before.

    Only events of numbers with several spellings are looked at; no other case changes.
    """
    known = decoded.select("case_id", "state", "visit_type_id").join(
        spellings, F.col("case_id") == F.col("encounter_number")
    )
    repaired = known.select(F.col("repaired_number").alias("case_id"), "state", "visit_type_id")
    return complete_cases(repaired, spec).join(complete_cases(known, spec), "case_id", "left_anti")
