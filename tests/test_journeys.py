"""Worked examples of the jobs about encounters over time, on made-up visits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sojourn.functions.lineage import materialize
from sojourn.operators import markov as mk
from sojourn.operators import stays_over_time as st
from sojourn.operators.events import moved_events
from sojourn.plans import blend, flow, journeys
from sojourn.sources.tables import FlowTables
from sojourn.spec import CALENDAR_SPEC

from conftest import frame, ts, write_tables

STATES = {1: "Arrived", 2: "Waiting", 3: "Exam", 4: "Lab", 5: "Check-out"}


def decoded(spark, rows):
    events = [(case, STATES[flow], ts(when)) for case, flow, when in rows]
    return spark.createDataFrame(events, "case_id string, state string, event_time timestamp_ntz")


def test_a_stay_is_cut_at_full_hours(spark):
    rows = [("a", 3, "2016-05-01 09:50:00"), ("a", 5, "2016-05-01 11:10:00")]
    census = st.hourly_census(st.state_stays(decoded(spark, rows))).orderBy("hour").collect()
    assert [(r.hour.hour, r.state, r.n_cases, r.occupied_minutes) for r in census] == [
        (9, "Exam", 1, 10), (10, "Exam", 1, 60), (11, "Exam", 1, 10)
    ]


def test_occupied_minutes_add_up_to_all_stays(spark):
    """Also for stays of many months, and for a case that returns to a state within the hour."""
    rows = [("long", 2, "2015-12-31 23:59:59.5"), ("long", 3, "2016-09-01 00:00:00"), ("long", 5, "2016-09-01 03:00:00")]
    for minute in range(0, 50, 5):
        rows.append(("back", 2 + minute // 5 % 2, f"2016-03-01 09:{minute:02d}:00"))
    rows += [("back", 5, "2016-03-01 10:00:00"), ("back", 1, "2016-03-01 10:30:00")]
    stays = st.state_stays(decoded(spark, rows))
    census = materialize(st.hourly_census(stays))
    length = stays.agg(F.sum(st.micros(F.col("end")) - st.micros(F.col("start"))) / 60_000_000).collect()[0][0]
    assert census.agg(F.sum("occupied_minutes")).collect()[0][0] == pytest.approx(length, abs=1e-6)
    nine = {r.state: r.n_cases for r in census.where("hour = timestamp_ntz'2016-03-01 09:00:00'").collect()}
    assert nine == {"Waiting": 2, "Exam": 1}
    assert census.where("hour >= timestamp_ntz'2016-03-01 10:00:00' and n_cases > 1").count() == 0


def test_pathways_join_tied_states_and_leave_out_repeats(spark):
    rows = [
        ("a", 1, "2016-05-01 09:00:00"), ("a", 2, "2016-05-01 09:05:00"), ("a", 2, "2016-05-01 09:10:00"),
        ("a", 4, "2016-05-01 09:20:00"), ("a", 3, "2016-05-01 09:20:00"), ("a", 5, "2016-05-01 10:00:00"),
        # Over several days: what a day begins with is compared with the end of the day before.
        ("b", 1, "2016-05-01 23:00:00"), ("b", 2, "2016-05-01 23:30:00"), ("b", 2, "2016-05-02 01:00:00"),
        ("b", 2, "2016-05-04 01:00:00"), ("b", 5, "2016-05-04 02:00:00"),
    ]
    found = {r.case_id: (r.pathway, r.minutes) for r in st.pathways(decoded(spark, rows)).collect()}
    assert found == {
        "a": ("Arrived > Waiting > Exam+Lab > Check-out", 60), "b": ("Arrived > Waiting > Check-out", 51 * 60)
    }


@pytest.mark.parametrize("n", [1, 2, 7, 100])
def test_exact_medians(spark, n):
    values = np.random.default_rng(n).exponential(3, n).round(3)
    rows = spark.createDataFrame([("k", float(v)) for v in values] + [("one", 2.5)], "key string, value double")
    found = {r.key: (r.n, r.median) for r in st.exact_medians(rows, "key", "value").collect()}
    assert found == {"k": (n, pytest.approx(np.median(values))), "one": (1, 2.5)}


def test_an_event_moved_away_and_back_gives_two_rows(spark):
    def version(i, case, day):
        when = ts(f"2016-01-{day:02d} 08:00:00")
        return (i, case, when, 1, 1, 1, 1, 1, 1, when, 5, when)

    rows = [version(1, "a", 1), version(1, "b", 2), version(1, "b", 2), version(1, "a", 3), version(2, "b", 1), version(2, "b", 4)]
    found = moved_events(frame(spark, "annex_events", rows)).orderBy("moved_at").collect()
    assert [(r.id, r.moved_at.day, r.from_encounter, r.to_encounter, r.events_left) for r in found] == [
        (1, 2, "a", "b", 1), (1, 3, "b", "a", 1)
    ]


def chain(spark, edges):
    return spark.createDataFrame(edges, "model string, state string, next_state string, n_pair long, sum_minutes long")


def test_summed_visits_equal_solved_ones_also_for_slow_chains(spark):
    edges = chain(spark, [
        ("m", "Arrived", "Waiting", 2, 6), ("m", "Waiting", "Exam", 3, 36), ("m", "Exam", "Waiting", 1, 10),
        ("m", "Exam", "Check-out", 2, 50), ("m", "Check-out", "Check-out", 2, 0),
        ("slow", "A", "B", 1, 1), ("slow", "B", "A", 9_999_999, 1), ("slow", "B", "Check-out", 1, 1),
        ("slow", "Check-out", "Check-out", 1, 0), ("slow", "Z", "A", 1, 1),
    ])
    fitted = mk.fit_chains(edges, ["model"])
    starts = fitted.solution.where("status = 'ok'").select("model", "start").distinct()
    summed = {(r.model, r.state): r.summed_visits for r in mk.summed_visits(starts, fitted.edges, ["model"]).collect()}
    solved = {(r.model, r.state): r.expected_visits for r in fitted.predictions().collect()}
    assert {s: summed["m", s] for s in ("Arrived", "Exam", "Waiting")} == pytest.approx(
        {"Arrived": 1, "Exam": 1.5, "Waiting": 1.5}
    )
    assert summed.keys() == solved.keys() and summed["slow", "Z"] == 0
    assert all(summed[k] == pytest.approx(solved[k], rel=1e-6) for k in solved)


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    """Two finished visits, which fit the chain, and three open ones."""
    visits = {
        "c1": [(1, 0), (2, 2), (3, 12), (5, 32)], "c2": [(1, 0), (2, 4), (3, 24), (2, 34), (3, 40), (5, 70)],
        "new": [(1, 0)], "waits": [(1, 0), (2, 9)], "seen": [(1, 0), (3, 9), (4, 9)],
    }
    start = pd.Timestamp("2016-02-01 09:00:00")
    events = []
    for case, steps in visits.items():
        for flow_type, minute in steps:
            when = (start + pd.Timedelta(minutes=minute)).to_pydatetime()
            events.append((len(events), case, when, flow_type, 1, 1, 1, 1, 1, when, 5, when))
    return write_tables(spark, tmp_path_factory.mktemp("clinic"), {
        "flow_events": frame(spark, "flow_events", events),
        "flow_types": frame(spark, "flow_types", list(STATES.items())),
        "visit_types": frame(spark, "visit_types", [(1, "New")]),
        "location_pods": frame(spark, "location_pods", [(1, "N1")]),
        "doctors": frame(spark, "doctors", [(1, "Okafor")]),
        "time_periods": frame(spark, "time_periods", [(1, "February", "Monday", ts("2016-02-01 09:00:00"))]),
    })


def test_open_encounters_are_forecast_from_their_latest_state(spark, clinic):
    found = {r.case_id: (r.state, r.expected_minutes) for r in journeys.open_encounter_forecast(spark, clinic).collect()}
    # Lab has the highest id of the tied events, and the chain doesn't know it.
    assert found == {"new": ("Arrived", pytest.approx(51)), "waits": ("Waiting", pytest.approx(48)), "seen": ("Lab", None)}


def test_yearly_backtest_equals_fits_made_from_scratch(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = flow.transitions_frame(FlowTables(spark, tables), keep_event=True).toPandas()
    rows["year"] = rows.groupby("case_id")["event_time"].transform("min").dt.year
    found = journeys.yearly_backtest(spark, tables).toPandas()
    last = int(rows["year"].max())
    earlier, tested = rows[rows["year"] < last], rows[rows["year"] == last]
    fitted = mk.fit_chains(
        mk.edge_counts(spark.createDataFrame(earlier[["visit_type", "state", "next_state", "duration"]]), ["visit_type"]),
        ["visit_type"],
    ).expected_total().toPandas().set_index("visit_type")["expected_total"]
    assert sorted(found["test_year"].unique()) == sorted(rows["year"].unique())[1:]
    for r in found[found["test_year"] == last].itertuples():
        observed = tested[tested["visit_type"] == r.visit_type].groupby("case_id")["duration"].sum()
        assert (r.n_test, r.mean_observed) == (len(observed), pytest.approx(observed.mean()))
        assert r.n_train == earlier[earlier["visit_type"] == r.visit_type]["case_id"].nunique()
        expected = fitted.get(r.visit_type, np.nan)
        assert r.expected_total == pytest.approx(expected, nan_ok=True)
        assert r.mae == pytest.approx((observed - expected).abs().mean(), nan_ok=True)


def test_reports_are_written_in_order(spark, data_dir, tmp_path):
    """With six predictors, each of which gets a weight of its own."""
    tables = f"{data_dir}/sf0.001"
    metrics, row = blend.write_evaluation_report(spark, tables, str(tmp_path), spec=CALENDAR_SPEC)
    (file,), (third,) = ([*map(str, (tmp_path / p).glob("*.csv"))] for p in ("metrics", "nth_state_metrics"))
    table = pd.read_csv(file, sep="|")
    assert list(table.columns) == blend.METRIC_COLUMNS and list(table["state"]) == sorted(table["state"])
    assert (table["n_test"] == np.ceil((table["n_test"] + table["n_train"]) / 5)).all()
    assert table["mae_train"].dropna().ge(0).all() and table["r2_test"].dropna().le(1).all()
    assert pd.read_csv(third, sep="|").equals(table[2:3].reset_index(drop=True))
    weights = blend.lasso_state_fit(spark, tables, CALENDAR_SPEC)
    assert [c for c in weights.columns if c.startswith("w_")] == [f"w_{p}" for p in CALENDAR_SPEC.predictors]
