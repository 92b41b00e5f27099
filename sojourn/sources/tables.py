"""Declared schemas of the flow log and its lookup tables, and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLOW_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("encounter_number", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("flow_type_id", T.LongType()),
        T.StructField("doctor_id", T.LongType()),
        T.StructField("visit_type_id", T.LongType()),
        T.StructField("location_pod_id", T.LongType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("appointment_time", T.TimestampNTZType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

LOOKUP_SCHEMAS = {
    "flow_types": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
    "visit_types": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
    "location_pods": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("location_code", T.StringType())]
    ),
    "doctors": T.StructType([T.StructField("id", T.LongType()), T.StructField("name_last", T.StringType())]),
    "time_periods": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("month_name", T.StringType()),
            T.StructField("day_of_week", T.StringType()),
            T.StructField("date_time_stamp", T.TimestampNTZType()),
        ]
    ),
    "patients": T.StructType([T.StructField("id", T.LongType()), T.StructField("age", T.IntegerType())]),
}

SCHEMAS = {"flow_events": FLOW_EVENTS_SCHEMA, "annex_events": FLOW_EVENTS_SCHEMA, **LOOKUP_SCHEMAS}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class FlowTables:
    """Lazy access to the flow log and lookups stored under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
