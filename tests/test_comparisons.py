"""Comparisons of doctors and clinics, lengths of visits and the memory of routes, on made-up visits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sojourn.operators.memory import memory_check, route_entries
from sojourn.operators.spellings import right_spellings
from sojourn.operators.visit_length import ending_times
from sojourn.plans import chains, comparisons
from sojourn.sources.tables import FlowTables

from conftest import ts, write_tables

SHARES = (0.5, 0.75, 0.9, 0.95)


def edges(rows):
    return pd.DataFrame(rows, columns=["state", "next_state", "duration", "n"])


def test_visit_lengths_of_a_worked_example():
    rows = [
        ("Arrived", "Waiting", 2, 1), ("Arrived", "Waiting", 4, 1), ("Waiting", "Exam", 10, 1), ("Waiting", "Exam", 20, 1), ("Waiting", "Exam", 6, 1),
        ("Exam", "Waiting", 10, 1), ("Exam", "Check-out", 20, 1), ("Exam", "Check-out", 30, 1), ("Check-out", "Check-out", 0, 2),
    ]
    states, found, means = ending_times(edges(rows), "Check-out", SHARES)
    lengths = dict(zip(states, [[*p, round(m, 9)] for p, m in zip(found.tolist(), means, strict=True)], strict=True))
    assert lengths["Exam"] == [30, 46, 60, 78, 36] and lengths["Waiting"] == [40, 56, 76, 90, 48]


def test_visit_lengths_with_moves_that_take_no_time():
    rows = [("A", "B", 0, 1), ("B", "A", 0, 1), ("B", "Lost", 5000, 1), ("Check-out", "Check-out", 0, 1)]
    states, found, means = ending_times(edges(rows), "Check-out", (0.5,))
    assert (states, found.tolist(), means.tolist()) == (["A", "B"], [[5000], [5000]], [5000, 5000])


def test_memory_of_a_worked_example(spark):
    """Two routes over several days, each taken twice; what comes before B tells what comes after."""
    rows = []
    for case, route in {"1": "ABBC", "2": "ABC", "3": "DBE", "4": "DBBE"}.items():
        rows += [(case, state, ts(f"2016-05-{1 + i // 2:02d} 0{1 + i}:00:00")) for i, state in enumerate(route)]
    frame = spark.createDataFrame(rows, "case_id string, state string, event_time timestamp_ntz")
    entries = route_entries(frame)
    assert {(r.case_id, r.place, *r.states) for r in entries.where("case_id in (1, 4)").collect()} == {
        ("1", 1, "A"), ("1", 2, "B"), ("1", 3, "C"), ("4", 1, "D"), ("4", 2, "B"), ("4", 3, "E")
    }
    (found,) = memory_check(entries).collect()
    assert tuple(found) == ("B", 4, pytest.approx(8 * np.log(2)), 1, pytest.approx(1))


def test_memory_of_a_route_longer_than_a_block(spark, monkeypatch):
    """Entries at the edges of blocks keep both neighbours, and no array is sorted to be aggregated."""
    monkeypatch.setattr("sojourn.operators.memory.PLACES_AT_ONCE", 3)
    route = "ABCABDABCBACDBABCDAB"
    rows = [(case, place, [state]) for case in "xy" for place, state in enumerate(route, 1)]
    found = memory_check(spark.createDataFrame(rows, "case_id string, place long, states array<string>"))
    assert {r.state: r.n for r in found.collect()} == {s: 2 * route[1:-1].count(s) for s in "ABCD"}


def test_right_spelling_is_on_most_events(spark):
    numbers = ["EN1", "EN1", "en1 ", " EN1", "EN2", "en2", "EN3", None]
    found = right_spellings(spark.createDataFrame([(n,) for n in numbers], "encounter_number string"))
    assert {tuple(r) for r in found.collect()} == {
        ("EN1", "EN1"), ("en1 ", "EN1"), (" EN1", "EN1"), ("EN2", "EN2"), ("en2", "EN2")
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clinics_equal_chains_of_their_own(spark, data_dir, tmp_path, folder):
    tables = FlowTables(spark, f"{data_dir}/{folder}")
    lookups = ("flow_types", "visit_types", "location_pods", "doctors", "time_periods")
    annex = write_tables(spark, tmp_path, {"flow_events": tables.annex_events, **{n: getattr(tables, n) for n in lookups}})
    found = {r.state: r for r in comparisons.clinic_comparison(spark, tables.tables_dir).collect()}
    for clinic, folder in (("main", tables.tables_dir), ("annex", annex)):
        expected = {r.state: (r.expected_visits, r.predicted_duration) for r in chains.global_chain_predictions(spark, folder).collect()}
        got = {s: (r[f"{clinic}_visits"], r[f"{clinic}_minutes"]) for s, r in found.items() if r[f"{clinic}_visits"] is not None}
        assert got.keys() == expected.keys()
        assert all(got[s] == pytest.approx(expected[s]) for s in got)


def test_mean_visit_lengths_follow_from_expected_visits(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = comparisons.visit_length_percentiles(spark, tables).toPandas()
    typed = F.col("pred_var") == "visit_type"
    visits = chains.segment_expected_visits(spark, tables).where(typed)
    minutes = chains.segment_mean_state_duration(spark, tables).where(typed)
    expected = visits.join(minutes, ["pred_val", "state"]).groupBy("pred_val", "starting_from").agg(
        F.sum(F.col("expected_visits") * F.col("mean_minutes")).alias("expected")
    ).toPandas()
    both = found.merge(expected, left_on=["visit_type", "starting_from"], right_on=["pred_val", "starting_from"])
    assert len(both) == len(found) == len(expected) > 0
    assert np.allclose(both["mean_minutes"], both["expected"])
    assert (found["p50"] <= found["p75"]).all() and (found["p90"] <= found["p95"]).all()


def test_replicates_average_to_the_bagged_predictions(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    status = chains.segment_models(spark, tables).toPandas()
    first_failed = status[status["status"] != "ok"].groupby(["pred_var", "pred_val"])["replicate"].min().rename("failed")
    rows = chains.bootstrap_segment_predictions(spark, tables).toPandas().join(first_failed, on=["pred_var", "pred_val"])
    used = rows[rows["failed"].isna() | (rows["replicate"] < rows["failed"])]
    keys = ["pred_var", "pred_val", "state"]
    bagged = chains.bagged_predictions(spark, tables).toPandas().set_index(keys)["predicted_duration"].sort_index()
    assert np.allclose(used.groupby(keys)["predicted_duration"].mean().sort_index(), bagged)
