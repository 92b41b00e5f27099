"""Worked examples with small hand-made tables, including the odd cases each rule exists for."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sojourn.operators import lasso as ls
from sojourn.operators import markov as mk
from sojourn.operators import outliers as ol
from sojourn.operators import sampling as sp
from sojourn.operators.events import (
    complete_cases,
    current_versions,
    decode_states,
    endpoint_counts,
    local_steps,
    successor_pairs,
)
from sojourn.operators.transitions import transitions
from sojourn.plans import chains, stays
from sojourn.spec import DEFAULT_SPEC

from conftest import frame, ts, write_tables

STATES = [(1, "Arrived"), (2, "Waiting"), (4, "Exam"), (9, "Check-out"), (10, "waiting ")]
NAMES = {name: i for i, name in STATES}


def lookups(spark):
    return dict(
        doctors=frame(spark, "doctors", [(1, "Smith"), (2, None)]),
        visit_types=frame(spark, "visit_types", [(1, "New"), (2, "Return")]),
        location_pods=frame(spark, "location_pods", [(1, "POD-A")]),
        time_periods=frame(spark, "time_periods", [(1, "March", "Tuesday", ts("2016-03-01 09:00:00"))]),
    )


def event(i, case, state, when, doctor=1, visit=1, recorded=None, minutes=5):
    day = when if " " in when or "T" in when else None
    t = ts(when if day else f"2016-03-01 {when}")
    return (i, case, t, NAMES[state], doctor, visit, 1, 1, 100, t, minutes, recorded or ts("2019-01-01 00:00:00"))


# Made-up encounters; each case exercises one rule of the transitions job.
CASES = [
    event(1, "A", "Arrived", "09:00:59"), event(2, "A", "Waiting", "09:01:00"), event(3, "A", "Exam", "09:11:00"),
    event(4, "A", "Check-out", "09:31:00"),
    event(5, "B", "Arrived", "09:00:00"), event(6, "B", "Waiting", "09:05:00"), event(7, "B", "Waiting", "09:15:00"),
    event(8, "B", "Check-out", "09:20:00"),
    event(9, "C", "Arrived", "09:00:00"), event(10, "C", "Exam", "09:10:00"), event(11, "C", "Waiting", "09:10:00"),
    event(12, "C", "Check-out", "09:30:00"),
    event(13, "D", "Arrived", "09:00:00"), event(14, "D", "Check-out", "09:10:00"), event(15, "D", "Exam", "09:25:00"),
    event(16, "E", "Arrived", "09:00:00"), event(17, "E", "Exam", "09:10:00"),
    event(18, "F", "Arrived", "09:00:00"), event(19, "F", "Check-out", "09:10:00", visit=2),
    event(20, "G", "Arrived", "2015-12-31 23:50:00"), event(21, "G", "Exam", "2016-01-01 00:05:00"),
    event(22, "G", "Check-out", "2016-01-01 00:20:00"),
    event(23, "H", "Arrived", "09:00:00"), event(24, "H", "Exam", "09:10:00", doctor=1999),
    event(25, "H", "Check-out", "09:30:00"),
]

EXPECTED = {
    ("A", "Arrived", "Waiting", 1), ("A", "Waiting", "Exam", 10), ("A", "Exam", "Check-out", 20),
    ("A", "Check-out", "Check-out", 0),
    ("B", "Arrived", "Waiting", 5), ("B", "Waiting", "Check-out", 5), ("B", "Check-out", "Check-out", 0),
    ("C", "Arrived", "Exam", 10), ("C", "Arrived", "Waiting", 10), ("C", "Exam", "Check-out", 20),
    ("C", "Check-out", "Check-out", 0),
    ("D", "Arrived", "Check-out", 10), ("D", "Check-out", "Check-out", 15),
    ("G", "Exam", "Check-out", 15), ("G", "Check-out", "Check-out", 0),
    ("H", "Arrived", "Exam", 10), ("H", "Check-out", "Check-out", 0),
}


def run_transitions(spark, rows):
    lk = lookups(spark)
    current = current_versions(frame(spark, "flow_events", rows))
    decoded = decode_states(current, frame(spark, "flow_types", STATES))
    return transitions(decoded, lk["doctors"], lk["visit_types"], lk["location_pods"], lk["time_periods"])


def test_transitions_worked_example(spark):
    got = run_transitions(spark, CASES).collect()
    assert len(got) == 17
    assert {(r.case_id, r.state, r.next_state, r.duration) for r in got} == EXPECTED


def test_transitions_cross_midnight_and_multi_day_cases(spark):
    # A made-up encounter spanning three days, so successors cross day boundaries.
    rows = [
        event(1, "M", "Arrived", "2016-03-01 23:58:00"), event(2, "M", "Exam", "2016-03-02 00:03:00"),
        event(3, "M", "Waiting", "2016-03-02 00:03:00"), event(4, "M", "Check-out", "2016-03-04 08:00:00"),
    ]
    got = {(r.state, r.next_state, r.duration) for r in run_transitions(spark, rows).collect()}
    assert got == {("Arrived", "Exam", 5), ("Arrived", "Waiting", 5), ("Exam", "Check-out", 3357),
                   ("Check-out", "Check-out", 0)}


def test_transitions_ignore_copies_and_follow_corrections(spark):
    base = CASES[:4]
    resent = base + [base[1]]
    corrected = base + [event(2, "A", "Exam", "09:01:00", recorded=ts("2019-02-01 00:00:00"))]
    got = sorted((r.state, r.next_state, r.duration) for r in run_transitions(spark, resent).collect())
    assert got == sorted(e[1:] for e in EXPECTED if e[0] == "A")
    fixed = {(r.state, r.next_state, r.duration) for r in run_transitions(spark, corrected).collect()}
    assert fixed == {("Arrived", "Exam", 1), ("Exam", "Check-out", 20), ("Check-out", "Check-out", 0)}


def trans_rows(spark, rows):
    return spark.createDataFrame(
        [(c, "POD-A", "Smith", "New", s, n, d) for c, s, n, d in rows],
        "case_id string, location string, doctor string, visit_type string, state string, next_state string, "
        "duration long",
    )


LOOP = [
    ("X", "Arrived", "Waiting", 2), ("X", "Waiting", "Exam", 10), ("X", "Exam", "Check-out", 20),
    ("X", "Check-out", "Check-out", 0),
    ("Y", "Arrived", "Waiting", 4), ("Y", "Waiting", "Exam", 20), ("Y", "Exam", "Waiting", 10),
    ("Y", "Waiting", "Exam", 6), ("Y", "Exam", "Check-out", 30), ("Y", "Check-out", "Check-out", 0),
]


def test_chain_with_a_loop(spark):
    ch = chains.global_chain(trans_rows(spark, LOOP))
    preds = {r.state: r for r in ch.predictions().collect()}
    expected = {"Arrived": (1, 3, 3), "Exam": (1.5, 20, 30), "Waiting": (1.5, 12, 18)}
    assert set(preds) == set(expected)
    for state, values in expected.items():
        r = preds[state]
        assert (r.expected_visits, r.mean_minutes, r.predicted_duration) == pytest.approx(values)
    visits = {(r.starting_from, r.state): r.expected_visits for r in ch.visits().collect()}
    assert visits[("Exam", "Exam")] == pytest.approx(1.5)
    assert visits[("Exam", "Waiting")] == pytest.approx(0.5)
    assert visits[("Exam", "Arrived")] == 0.0
    total = ch.expected_total().collect()[0].expected_total
    assert total == pytest.approx(51.0)
    assert mk.matrix_validity(ch.edges, []).collect()[0].validity == "Valid"


@pytest.mark.parametrize(
    "edges, status, validity",
    [
        ([("Arrived", "Exam"), ("Exam", "Check-out")], "no_absorbing", "Invalid"),
        ([("Check-out", "Check-out")], "no_transient", "Valid"),
        ([("Exam", "Waiting"), ("Waiting", "Exam"), ("Check-out", "Check-out")], "singular", "Valid"),
        ([("Arrived", "Exam"), ("Arrived", "Check-out"), ("Check-out", "Check-out")], "ok", "Invalid"),
        ([("Waiting", "Exam"), ("Exam", "Check-out"), ("Check-out", "Check-out")], "ok", "Valid"),
    ],
)
def test_degenerate_chains(spark, edges, status, validity):
    rows = trans_rows(spark, [("Z", s, n, 1) for s, n in edges])
    ch = chains.global_chain(rows)
    assert ch.status().collect()[0].status == status
    assert mk.matrix_validity(ch.edges, []).collect()[0].validity == validity


def test_requested_start_state(spark):
    rows = trans_rows(spark, [("Z", s, n, 1) for s, n in
                              [("Waiting", "Exam"), ("Exam", "Check-out"), ("Check-out", "Check-out")]])
    default = {r.state: r.predicted_duration for r in chains.global_chain(rows).predictions().collect()}
    assert default == {"Exam": 1.0, "Waiting": 0.0}
    edges = mk.edge_counts(rows, [])
    assert mk.fit_chains(edges, [], starting_from="Arrived").status().collect()[0].status == "no_start"


@pytest.mark.parametrize(
    "durations, median, low, high, kept",
    [
        ([1, 2, 3, 4, 5, 6, 100], 4, 1, 42, [2, 3, 4, 5, 6]),
        ([1, 2, 3, 4, 5, 6, 7, 8], 4.5, 1, 1, [3, 4, 5, 6]),
        ([5, 5, 5, 90], 5, 0, 0, [5, 5, 5, 90]),
        ([0, 0, 0], 0, 0, None, [0, 0, 0]),
    ],
)
def test_outliers(spark, durations, median, low, high, kept):
    rows = trans_rows(spark, [(f"c{i}", "Exam", "Check-out", d) for i, d in enumerate(durations)])
    counts = ol.duration_counts(rows)
    meds = ol.group_medians(counts).collect()
    assert meds[0].median == median
    sides = {r.side: r.spread for r in ol.side_stats(counts, ol.group_medians(counts)).collect()}
    assert sides.get("low") == pytest.approx(low)
    assert sides.get("high") == (pytest.approx(high) if high is not None else None)
    assert sorted(r.duration for r in ol.outlier_inliers(rows).collect()) == kept


def test_outlier_scores_divide_by_zero(spark):
    rows = trans_rows(spark, [(f"c{i}", "Exam", "Check-out", d) for i, d in enumerate([5, 5, 5, 90])])
    scores = {r.duration: r.score for r in ol.outlier_scores(rows).collect()}
    assert scores == {5: 0.0, 90: float("inf")}


def test_seeded_hash(spark):
    from sojourn.functions.scalar import seeded_hash

    got = spark.range(1).select(seeded_hash(42, F.lit("a"), F.lit(0)).alias("h")).collect()[0].h
    assert got == 1056994697073940307


def test_complete_cases_take_one_grouping(spark):
    """Cases with two endpoint rows and one visit type are found by a single shuffle."""
    visits = {
        "both": [("Arrived", 1), ("Check-out", 1), ("Exam", 2)], "twice": [("Arrived", 1), ("Arrived", 1), ("Check-out", 1)],
        "mixed": [("Arrived", 1), ("Check-out", 2)], "open": [("Arrived", 1)], "untyped": [("Arrived", None), ("Check-out", None)],
        "half typed": [("Arrived", 1), ("Check-out", None)], "arrivals": [("Arrived", 1), ("Arrived", None)],
        "three": [("Arrived", 1), ("Arrived", None), ("Check-out", 1)],
    }
    rows = [(case, *end) for case, ends in visits.items() for end in ends]
    events = spark.createDataFrame(rows, "case_id string, state string, visit_type_id long")
    counted = endpoint_counts(events).where("n_endpoint_rows = 2 and n_visit_types = 1")
    found = complete_cases(events)
    assert {r.case_id for r in found.collect()} == {r.case_id for r in counted.collect()} == {"both", "twice", "half typed", "arrivals"}
    assert found._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 2


def test_next_day_is_looked_up_without_ranking_events(spark):
    """A day's last event is followed by all tied events that begin the case's next day."""
    rows = [
        (1, "x", "A", ts("2016-05-01 09:00:00")), (2, "x", "B", ts("2016-05-01 10:00:00")), (3, "x", "C", ts("2016-05-04 08:00:00")),
        (4, "x", "D", ts("2016-05-04 08:00:00")), (5, "x", "E", ts("2016-05-04 09:00:00")), (6, "y", "A", ts("2016-05-04 08:00:00")),
    ]
    events = spark.createDataFrame(rows, "id long, case_id string, state string, event_time timestamp_ntz")
    pairs = successor_pairs(local_steps(events))
    assert sorted((r.id, r.successor_id or 0) for r in pairs.collect()) == [(1, 2), (2, 3), (2, 4), (3, 5), (4, 5), (5, 0), (6, 0)]
    assert "WindowGroupLimit" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_segment_sizes_follow_from_the_numbered_cases(spark):
    cases = [("doctor", "Smith", f"case{i}") for i in range(15)] + [("location", "L", "case0")]
    numbered = sp.numbered_cases(spark.createDataFrame(cases, "pred_var string, pred_val string, case_id string"))
    assert sorted(tuple(r) for r in sp.segment_draws(numbered).collect()) == [("doctor", "Smith", 15, 4), ("location", "L", 1, 0)]


def test_draws_take_the_transitions_of_their_segment(spark):
    """A case drawn for one doctor brings only that doctor's transitions, as often as it was drawn."""
    trans = spark.createDataFrame(
        [("1", "L", "Smith", None, "A", "B", 5), ("1", "L", "Jones", "New", "B", "C", 7), ("2", "L", "Smith", "New", "A", "C", 9)],
        "case_id string, location string, doctor string, visit_type string, state string, next_state string, duration long",
    )
    draws = spark.createDataFrame(
        [("doctor", "Smith", 0, "1", 2), ("location", "L", 3, "1", 1), ("visit_type", "New", 1, "2", 1)],
        "pred_var string, pred_val string, replicate int, case_id string, weight long",
    )
    assert sorted(tuple(r) for r in sp.drawn_rows(trans, draws).collect()) == [
        ("doctor", "Smith", 0, 2, "A", "B", 5), ("location", "L", 3, 1, "A", "B", 5),
        ("location", "L", 3, 1, "B", "C", 7), ("visit_type", "New", 1, 1, "A", "C", 9),
    ]


def test_drawn_cases_are_sorted_by_a_hash(spark):
    """Case ids that begin alike aren't compared letter by letter to tell them apart."""
    trans = spark.createDataFrame(
        [("1", "L", "Smith", "New", "A", "B", 5)],
        "case_id string, location string, doctor string, visit_type string, state string, next_state string, duration long",
    )
    draws = spark.createDataFrame([("doctor", "Smith", "1", [1])], "pred_var string, pred_val string, case_id string, weights array<long>")
    plan = sp.drawn_rows(trans, draws.hint("merge"))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [xxhash64(case_id" in plan


def test_replicates_are_counted_in_one_pass(spark):
    """A transition meets its case once, with the case's weights in all replicates."""
    drawn = spark.createDataFrame(
        [("Smith", [2, 0, 1], "A", "B", 5), ("Smith", [0, 0, 3], "A", "B", 7)],
        "pred_val string, weights array<long>, state string, next_state string, duration long",
    )
    edges = mk.replicate_edges(drawn, ["pred_val"], 3)
    assert sorted(tuple(r) for r in edges.collect()) == [("Smith", 0, "A", "B", 2, 10), ("Smith", 2, "A", "B", 4, 26)]
    cases = spark.createDataFrame([("doctor", "Smith", f"case{i}") for i in range(10)], "pred_var string, pred_val string, case_id string")
    weights = [r.weights for r in sp.case_weights(cases).collect()]
    assert len(weights) <= 10 and [sum(w) for w in zip(*weights)] == [3] * 10


def test_predictions_are_sent_to_the_rows(spark):
    """Rows aren't shuffled to get their predictions, however large Spark takes an unmeasured table to be."""
    from sojourn.plans.blend import attach_predictions

    rows = spark.createDataFrame(
        [("1", "L", "Smith", "New", "A", 5)],
        "case_id string, location string, doctor string, visit_type string, state string, duration long",
    )
    predictions = spark.createDataFrame(
        [("location", "L", "A", 1.0), ("doctor", "Smith", "A", 2.0), ("visit_type", "New", "A", 3.0)],
        "pred_var string, pred_val string, state string, predicted_duration double",
    )
    found = attach_predictions(rows, predictions)
    assert [tuple(r) for r in found.collect()] == [("1", "L", "Smith", "New", "A", 5, 1.0, 2.0, 3.0)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n, draws", [(1, 0), (2, 1), (5, 2), (10, 3), (15, 4), (25, 8), (35, 10)])
def test_bootstrap_sizes(spark, n, draws):
    cases = spark.createDataFrame([("doctor", "Smith", f"case{i}") for i in range(n)],
                                  "pred_var string, pred_val string, case_id string")
    drawn = sp.bootstrap_cases(cases)
    sums = {r.replicate: r.total for r in drawn.groupBy("replicate").agg(F.sum("weight").alias("total")).collect()}
    if draws == 0:
        assert sums == {}
    else:
        assert sums == {r: draws for r in range(10)}
    assert set(r.case_id for r in drawn.collect()) <= {f"case{i}" for i in range(n)}
    again = sorted(tuple(r) for r in sp.bootstrap_cases(cases.repartition(3)).collect())
    assert again == sorted(tuple(r) for r in drawn.collect())


@pytest.mark.parametrize("n, n_test", [(1, 1), (2, 1), (5, 1), (6, 2), (7, 2), (10, 2), (11, 3)])
def test_holdout_sizes(spark, n, n_test):
    rows = spark.createDataFrame([("Exam", f"case{i}") for i in range(n)], "state string, case_id string")
    split = sp.holdout_split(rows, "state", ["case_id"]).collect()
    assert sum(r.split == "test" for r in split) == n_test
    folds = [r.fold for r in split if r.split == "train"]
    counts = [folds.count(f) for f in range(5)]
    assert max(counts) - min(counts) <= 1 and all(r.fold is None for r in split if r.split == "test")


def test_bagging_stops_at_first_failed_replicate(spark):
    class Fake(chains.BootstrapModels):
        def __init__(self, status, preds):
            self.keys = None
            self.chains = type("C", (), {})()
            self.chains.status = lambda keys: status
            self.chains.predictions = lambda: preds

    status = spark.createDataFrame(
        [("doctor", "A", 0, "ok"), ("doctor", "A", 1, "ok"), ("doctor", "A", 2, "singular"), ("doctor", "A", 3, "ok"),
         ("doctor", "B", 0, "singular"), ("doctor", "B", 1, "ok"),
         ("doctor", "C", 0, "ok"), ("doctor", "C", 1, "ok"), ("doctor", "C", 2, "ok")],
        "pred_var string, pred_val string, replicate int, status string",
    )
    preds = spark.createDataFrame(
        [("doctor", "A", 0, "Exam", 10.0), ("doctor", "A", 1, "Exam", 20.0), ("doctor", "A", 3, "Exam", 90.0),
         ("doctor", "B", 1, "Exam", 5.0),
         ("doctor", "C", 0, "Exam", 10.0), ("doctor", "C", 2, "Exam", 20.0)],
        "pred_var string, pred_val string, replicate int, state string, predicted_duration double",
    )
    got = {(r.pred_val, r.state): r.predicted_duration for r in Fake(status, preds).bagged().collect()}
    assert got == {("A", "Exam"): 15.0, ("C", "Exam"): 15.0}


def lasso_frame(spark, xs, ys, extra=None):
    rows = [("Exam", float(x), float(extra if extra is not None else 0.0), float(y)) for x, y in zip(xs, ys)]
    return spark.createDataFrame(rows, "state string, x double, c double, duration double")


def test_lasso_path_worked_example(spark):
    xs = [1, 2, 3, 4, 5]
    df = lasso_frame(spark, xs, [2 * x + 1 for x in xs])
    grid = ls.lasso_table(df, ["x"], ["x"], "grid")
    alphas = [r.alpha for r in grid.orderBy("alpha_index").collect()]
    assert alphas[0] == pytest.approx(1.264911, rel=1e-6)
    assert len(alphas) == 100 and alphas[-1] == pytest.approx(0.001 * alphas[0])
    mom = ls.moments(ls.shifted(df, ["x"]), 1, fold=None).toPandas()
    prob = ls.StateProblem(mom, 1, DEFAULT_SPEC)
    for ratio, w, b in [(1, 0, 7), (0.5, 1, 4), (0.001, 1.998, 1.006)]:
        b0, wv = ls.fit_moments(prob.total, ratio * alphas[0], prob.scale)
        assert wv[0] == pytest.approx(w, abs=1e-9)
        assert prob.original(b0, wv) == pytest.approx(b, abs=1e-9)


def test_lasso_sign_constraint_and_constant_feature(spark):
    xs = [1, 2, 3, 4, 5]
    df = lasso_frame(spark, xs, [13 - 2 * x for x in xs], extra=3.0)
    path = ls.lasso_table(df, ["x", "c"], ["x", "c"], "path").collect()
    assert path == [] or all(r.w_x == 0 and r.w_c == 0 and r.intercept == pytest.approx(7) for r in path)
    up = lasso_frame(spark, xs, [2 * x + 1 for x in xs], extra=3.0)
    fits = ls.lasso_table(up, ["x", "c"], ["x", "c"], "path").orderBy("alpha_index").collect()
    assert fits[0].w_c == 0.0 and all(r.w_c == 0.0 for r in fits)
    assert fits[-1].w_x == pytest.approx(1.998, abs=1e-9)


def test_lasso_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 3)) + np.array([5.0, 1.0, -2.0])
    x[:, 2] = x[:, 0] * 0.5 + rng.normal(scale=0.1, size=60)
    y = 1.5 * x[:, 0] + 0.2 * x[:, 1] - 0.3 * x[:, 2] + rng.normal(size=60)
    rows = [("S", *map(float, xi), float(yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "state string, a double, b double, c double, duration double")
    fits = ls.lasso_table(df, ["a", "b", "c"], ["a", "b", "c"], "path").orderBy("alpha_index").collect()
    xc, yc = x - x.mean(0), y - y.mean()
    s = np.sqrt((xc ** 2).sum(0))
    grid_w = np.stack(np.meshgrid(*[np.linspace(0, 3, 61)] * 3), -1).reshape(-1, 3)
    for r in fits[::20]:
        w = np.array([r.w_a, r.w_b, r.w_c])
        assert (w >= 0).all()
        obj = lambda v: ((yc[:, None] - xc @ v.T) ** 2).sum(0) / (2 * 60) + r.alpha * (v @ s)
        assert obj(w[None, :])[0] <= obj(grid_w).min() + 1e-9
        assert r.intercept == pytest.approx(y.mean() - x.mean(0) @ w)


def test_stay_bins_and_subtotals(spark, tmp_path):
    from sojourn.functions.scalar import age_bin, stay_bin

    ages = spark.createDataFrame([(a,) for a in [0, 5, 6, 45, 46, 55, 56]], "age int")
    assert [r.b for r in ages.select(age_bin(F.col("age")).alias("b")).collect()] == [
        "0-10", "0-10", "10-20", "40-50", "50-60", "50-60", "60-70"]
    st = spark.createDataFrame([(s,) for s in [1, 7, 8, 17, 18, 30]], "s long")
    assert [r.b for r in st.select(stay_bin(F.col("s")).alias("b")).collect()] == [5, 5, 15, 15, 25, 35]

    def ev(i, enc, visit, minutes):
        return (i, enc, ts("2016-01-01 09:00:00"), 1, 1, visit, 1, 1, 100, ts("2016-01-01 09:00:00"), minutes,
                ts("2016-01-02 00:00:00"))

    feed = frame(spark, "flow_events", [ev(1, "a", 1, 10), ev(2, "a", 1, 20), ev(3, "b", 1, 30), ev(4, "b", 2, 30),
                                        ev(5, "c", 1, 0)])
    folder = write_tables(spark, tmp_path, {
        "flow_events": feed, "visit_types": frame(spark, "visit_types", [(1, "New"), (2, "Return")]),
    })
    got = {(r.stay, r.visit_type, r.n_cases) for r in stays.length_of_stay_report(spark, folder).collect()}
    assert got == {(30, "New", 2), (30, "Return", 1), (30, "(All)", 3)}
