"""Cross-checks of jobs whose output no single SQL statement states.

Approximate jobs are held to their error bounds against exact answers
computed in pandas; derived jobs are checked against the jobs they derive
from, or re-scored by brute force from their own rows.
"""

import math

import numpy as np
import pandas as pd
import pytest

from sojourn.plans import blend, chains, flow, summaries

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_quantiles_within_rank_error(spark, tables):
    durations = flow.transitions(spark, tables).select("state", "duration").toPandas()
    got = summaries.approx_state_duration_quantiles(spark, tables).toPandas()
    assert sorted(got["state"]) == sorted(durations["state"].unique())
    for row in got.itertuples():
        values = np.sort(durations.loc[durations["state"] == row.state, "duration"].to_numpy())
        n = len(values)
        assert row.n == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = getattr(row, col)
            assert v in values, (row.state, col)
            # ranks (1-based) held by the value v in the sorted durations
            first, last = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            target = q * n
            gap = 0.0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert gap <= 0.01 * n + 1, (row.state, col, v, first, last, target)


def test_approx_case_counts_close_to_exact(spark, tables):
    exact = chains.segment_sizes(spark, tables).select("pred_var", "pred_val", "n_cases").toPandas()
    approx = chains.approx_segment_case_counts(spark, tables).toPandas()
    both = exact.merge(approx, on=["pred_var", "pred_val"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    rel = (both["n_cases_approx"] - both["n_cases"]).abs() / both["n_cases"]
    assert (rel <= 0.05).mean() >= 0.95
    assert (rel <= 0.1).all()


def test_global_model_status_counts_the_transitions(spark, tables):
    trans = flow.transitions(spark, tables).toPandas()
    status = chains.global_model_status(spark, tables).toPandas()
    assert len(status) == 1
    row = status.iloc[0]
    assert row["n_rows"] == len(trans)
    assert row["n_states"] == trans["state"].nunique()
    assert row["status"] == "ok"
    assert row["validity"] == "Valid"


def test_predictions_from_default_start_equal_expected_durations(spark, tables):
    key = ["pred_var", "pred_val", "state"]
    start = chains.segment_predictions_from_start(spark, tables).toPandas()
    expected = chains.segment_expected_state_duration(spark, tables).toPandas()
    status = chains.segment_model_status(spark, tables).toPandas()
    ok = start[start["status"] == "ok"]
    assert len(ok) == len(expected)
    merged = ok.merge(expected, on=key, suffixes=("", "_exp"))
    assert len(merged) == len(expected)
    assert np.allclose(merged["predicted_duration"], merged["predicted_duration_exp"], atol=1e-9)
    # every segment that cannot be solved shows up once, with its reason
    failed = start[start["status"] != "ok"]
    assert failed["state"].isna().all()
    assert not failed.duplicated(["pred_var", "pred_val"]).any()
    not_ok = status[status["status"] != "ok"]
    assert set(zip(failed["pred_var"], failed["pred_val"])) <= set(zip(not_ok["pred_var"], not_ok["pred_val"]))


def rescore(rows: pd.DataFrame) -> pd.DataFrame:
    """R-squared about each group's own mean and mean absolute error, by brute force."""
    out = []
    for (state, split), g in rows.groupby(["state", "split"]):
        err = g["duration"] - g["predicted"]
        sst = ((g["duration"] - g["duration"].mean()) ** 2).sum()
        sse = (err ** 2).sum()
        r2 = 1 - sse / sst if sst > 0 else (1.0 if sse == 0 else 0.0)
        out.append({"state": state, "split": split, "r2": r2, "mae": err.abs().mean()})
    return pd.DataFrame(out)


def test_blend_predictions_rescore_to_the_state_fit(spark, tables):
    pred = blend.blend_predictions(spark, tables).toPandas()
    fits = blend.lasso_state_fit(spark, tables).toPandas().set_index("state")
    assert set(pred["state"]) == set(fits.index[fits["r2_train"].notna()])
    for row in rescore(pred).itertuples():
        fit = fits.loc[row.state]
        assert math.isclose(row.r2, fit[f"r2_{row.split}"], rel_tol=1e-6, abs_tol=1e-9), (row.state, row.split)
        assert math.isclose(row.mae, fit[f"mae_{row.split}"], rel_tol=1e-6, abs_tol=1e-9), (row.state, row.split)


def test_evaluation_report_sizes_follow_the_split(spark, tables):
    frame = blend.regression_frame(spark, tables).groupBy("state").count().toPandas().set_index("state")
    report = blend.evaluation_report(spark, tables).toPandas().set_index("state")
    assert sorted(report.index) == sorted(frame.index)
    for state, row in report.iterrows():
        n = frame.loc[state, "count"]
        assert row["n_train"] + row["n_test"] == n
        assert row["n_test"] == -(-n // 5)  # a fifth of the rows, rounded up
