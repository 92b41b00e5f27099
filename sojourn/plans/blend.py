"""Outlier removal, regression frames and the per-state Lasso blend of segment predictions.

The target of the blend is the inlier minutes an encounter spent in a state;
its features are the chain predictions of the encounter's location, doctor
and visit type segments at that state. The chains are fitted on all
transitions, before the split, so test rows also inform the features: test
scores are not a clean hold-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.lineage import materialize, stored
from sojourn.operators import lasso as ls
from sojourn.operators import outliers as ol
from sojourn.operators import sampling as sp
from sojourn.plans.chains import BootstrapModels, segment_predictions, transitions_table
from sojourn.session import run_dir
from sojourn.sources.sinks import read_delimited, write_delimited
from sojourn.spec import CALENDAR_SPEC, DEFAULT_SPEC, FlowSpec

ROW_KEY = ["case_id", "location", "doctor", "visit_type"]


def _features(spec: FlowSpec) -> list[str]:
    return [f"{p}_prediction" for p in spec.predictors]


# ------------------------------------------------------------------- outliers

def outlier_group_medians(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact median transition minutes per state and location."""
    counts = ol.duration_counts(transitions_table(spark, tables_dir, spec))
    return ol.group_medians(counts).select("state", "location", "n", "median")


def outlier_side_spread(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state and location, each side's count, mean and mean absolute deviation about that mean."""
    counts = ol.duration_counts(transitions_table(spark, tables_dir, spec))
    return ol.side_stats(counts, ol.group_medians(counts)).drop("_dev")


def outlier_scores(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Every transition with its group median, side spread and score."""
    scored = ol.outlier_scores(transitions_table(spark, tables_dir, spec), spec)
    return scored.select(*ROW_KEY, "state", "next_state", "duration", "median", "spread", "score")


def outlier_inliers(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The transitions within twice their side's spread of their state-and-location median."""
    return ol.outlier_inliers(transitions_table(spark, tables_dir, spec), spec)


def targets(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    return ol.case_state_totals(ol.outlier_inliers(trans, spec), spec)


def case_state_totals(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Inlier minutes per encounter, predictors and state: the blend's target."""
    return targets(transitions_table(spark, tables_dir, spec), spec)


# --------------------------------------------------------- regression frames

def attach_predictions(target_rows: DataFrame, predictions: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Join each predictor's segment prediction at the row's state; rows lacking any drop.

    `predictions` has pred_var, pred_val, state, predicted_duration; it holds
    one row per segment and state, so its size is bounded by the lookups. It is
    stored first: knowing its size, Spark sends it to the rows instead of shuffling them for each predictor.
    """
    predictions = stored(predictions.select("pred_var", "pred_val", "state", "predicted_duration"), "predictions")
    out = target_rows
    for p in spec.predictors:
        pr = predictions.where(F.col("pred_var") == p).select(
            F.col("pred_val").alias(p), "state", F.col("predicted_duration").alias(f"{p}_prediction")
        )
        out = out.join(pr, [p, "state"], "inner")
    return out.select("case_id", *spec.predictors, "state", "duration", *_features(spec))


def full_frame(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    return attach_predictions(targets(trans, spec), segment_predictions(trans, spec), spec)


def bagged_frame(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    return attach_predictions(targets(trans, spec), BootstrapModels(trans, spec).bagged(), spec)


def full_regression_frame(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Targets with the unsampled segment predictions of their location, doctor and visit type."""
    return full_frame(transitions_table(spark, tables_dir, spec), spec)


def regression_frame(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Targets with the bagged segment predictions of their location, doctor and visit type."""
    return bagged_frame(transitions_table(spark, tables_dir, spec), spec)


def split_frame(frame: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    return sp.holdout_split(frame, "state", ["case_id", *spec.predictors], spec)


def state_holdout_split(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Each state's regression rows split into exactly ceil(20%) test rows and five training folds."""
    split = split_frame(full_regression_frame(spark, tables_dir, spec), spec)
    return split.select("case_id", *spec.predictors, "state", "split", "fold")


# ----------------------------------------------------------------- the Lasso

def lasso_alpha_grid(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state, the hundred penalties of the non-negative Lasso path over all its rows."""
    frame = materialize(full_regression_frame(spark, tables_dir, spec))
    return ls.lasso_table(frame, _features(spec), list(spec.predictors), "grid", spec)


def lasso_path_fit(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state and penalty, the blend fitted on all rows of the state."""
    frame = materialize(full_regression_frame(spark, tables_dir, spec))
    return ls.lasso_table(frame, _features(spec), list(spec.predictors), "path", spec)


def blend_in_sample_scores(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state and penalty, R-squared and mean absolute error of the path fit on its own rows."""
    frame = materialize(full_regression_frame(spark, tables_dir, spec))
    path = ls.lasso_table(frame, _features(spec), list(spec.predictors), "path", spec)
    pred = ls.predict(frame, path, _features(spec), list(spec.predictors))
    return ls.scores(pred, ["state", "alpha_index"]).select("state", "alpha_index", "r2", "mae")


def training_rows(split: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Training rows of states with at least n_folds of them."""
    train = split.where(F.col("split") == "train")
    enough = train.groupBy("state").count().where(F.col("count") >= spec.n_folds).select("state")
    return train.join(enough, "state", "left_semi")


def lasso_cv_error(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state and penalty, the five-fold cross-validated mean squared error on training rows."""
    split = stored(split_frame(full_regression_frame(spark, tables_dir, spec), spec), "split")
    return ls.lasso_table(training_rows(split, spec), _features(spec), list(spec.predictors), "cv", spec,
                          fold="fold")


def state_fits(split: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state with enough training rows: the cross-validated fit and its train and test scores."""
    names = list(spec.predictors)
    fits = ls.lasso_table(training_rows(split, spec), _features(spec), names, "fit", spec, fold="fold")
    fits = materialize(fits)
    pred = ls.predict(split, fits, _features(spec), names)
    sc = ls.scores(pred, ["state", "split"])
    wide = sc.groupBy("state").agg(
        F.first(F.when(F.col("split") == "train", F.col("n")), ignorenulls=True).alias("n_train"),
        F.first(F.when(F.col("split") == "test", F.col("n")), ignorenulls=True).alias("n_test"),
        F.first(F.when(F.col("split") == "train", F.col("r2")), ignorenulls=True).alias("r2_train"),
        F.first(F.when(F.col("split") == "test", F.col("r2")), ignorenulls=True).alias("r2_test"),
        F.first(F.when(F.col("split") == "train", F.col("mae")), ignorenulls=True).alias("mae_train"),
        F.first(F.when(F.col("split") == "test", F.col("mae")), ignorenulls=True).alias("mae_test"),
    )
    return fits.join(wide, "state", "inner")


def lasso_state_fit(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state, the cross-validated non-negative Lasso blend and its training and test scores."""
    split = stored(split_frame(full_regression_frame(spark, tables_dir, spec), spec), "split")
    return state_fits(split, spec).select(
        "state", "alpha", "intercept", *[f"w_{p}" for p in spec.predictors],
        "r2_train", "r2_test", "mae_train", "mae_test",
    )


def blend_predictions(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Blended expected minutes for every regression row of a fitted state, beside the observed minutes."""
    split = stored(split_frame(full_regression_frame(spark, tables_dir, spec), spec), "split")
    fits = state_fits(split, spec).select("state", "intercept", *[f"w_{p}" for p in spec.predictors])
    pred = ls.predict(split, fits, _features(spec), list(spec.predictors))
    return pred.select("case_id", *spec.predictors, "state", "split", "duration", "predicted")


METRIC_COLUMNS = ["state", "n_train", "n_test", "r2_train", "r2_test", "mae_train", "mae_test"]


def evaluation_metrics(trans: DataFrame, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per state with regression rows: sizes, and R-squared and MAE per split (NULL if unfitted)."""
    split = stored(split_frame(bagged_frame(trans, spec), spec), "split")
    sizes = split.groupBy("state").agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test"),
    )
    fitted = state_fits(split, spec).select("state", "r2_train", "r2_test", "mae_train", "mae_test")
    return sizes.join(fitted, "state", "left").select(*METRIC_COLUMNS)


def nth_row(metrics: DataFrame, n: int = 2) -> DataFrame:
    """The metrics row at 0-based position n in state order; empty if there are n or fewer states."""
    return metrics.orderBy("state").offset(n).limit(1)


METRICS_SCHEMA = "state string, n_train long, n_test long, r2_train double, r2_test double, mae_train double, mae_test double"


def write_evaluation_report(spark: SparkSession, tables_dir: str, out_dir: str, n: int = 2,
                            spec: FlowSpec = DEFAULT_SPEC) -> tuple[str, str]:
    """Write the metrics ordered by state, and the n-th state's row, as pipe-separated files.

    Returns the two output folders (each holding one part file with a header).
    Both are overwritten.
    """
    metrics = materialize(evaluation_metrics(transitions_table(spark, tables_dir, spec), spec))
    all_path, nth_path = f"{out_dir}/metrics", f"{out_dir}/nth_state_metrics"
    write_delimited(metrics.orderBy("state"), all_path)
    write_delimited(nth_row(metrics, n), nth_path)
    return all_path, nth_path


def evaluation_report(spark: SparkSession, tables_dir: str, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """Per state, training and test R-squared and MAE of the blend of bagged segment predictions.

    Written as a pipe-separated file, beside one with the third state's row, and read back.
    """
    metrics, _ = write_evaluation_report(spark, tables_dir, run_dir(spark, "evaluation_report"), spec=spec)
    return read_delimited(spark, metrics, METRICS_SCHEMA)


def calendar_evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluation report with month, weekday and hour as further predictors."""
    return evaluation_report(spark, tables_dir, CALENDAR_SPEC)


def nth_state_metrics(spark: SparkSession, tables_dir: str, n: int = 2, spec: FlowSpec = DEFAULT_SPEC) -> DataFrame:
    """The metrics row of the n-th state (0-based, default the third), written as its own file and read back."""
    _, row = write_evaluation_report(spark, tables_dir, run_dir(spark, "nth_state_metrics"), n, spec)
    return read_delimited(spark, row, METRICS_SCHEMA)
