"""Wall-clock arithmetic and sums at the edge of what is valid."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sojourn.functions.scalar import minute_boundaries, wall_clock
from sojourn.operators.markov import matrix_validity


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_minutes_on_the_night_the_clocks_change(new_york):
    rows = [("2016-03-13 02:30:00", "2016-03-13 03:10:00", 40), ("2016-11-05 23:59:59", "2016-11-06 02:00:00", 121)]
    frame = new_york.createDataFrame(rows, "a string, b string, expected long")
    a, b = F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")
    assert [r.m for r in frame.select(minute_boundaries(a, b).alias("m")).collect()] == [40, 121]
    bound = new_york.range(1).select(wall_clock(dt.datetime(2016, 1, 1)).cast("string").alias("t")).first().t
    assert bound == "2016-01-01 00:00:00"


def test_ninety_nine_of_a_hundred_is_valid(spark):
    edges = [("x", "A", "A", 29), ("x", "A", "B", 35), ("x", "A", "Check-out", 35), ("x", "A", "Elsewhere", 1)]
    edges += [("x", "B", "A", 5), ("x", "Check-out", "Check-out", 5)]
    edges += [("y", "A", "A", 98), ("y", "A", "Elsewhere", 2)]
    frame = spark.createDataFrame([(*e, 0) for e in edges], "k string, state string, next_state string, n_pair long, sum_minutes long")
    assert {r.k: r.validity for r in matrix_validity(frame, ["k"]).collect()} == {"x": "Valid", "y": "Invalid"}
