"""Non-negative Lasso blends per group, fitted from sufficient statistics.

The model for a group (a state) is  y = b + sum_j w_j x_j  with w >= 0,
minimising  SSE / (2n) + alpha * sum_j s_j w_j,  where s_j is the L2 norm of
the centred feature j (the penalty of a Lasso on features scaled to unit
norm). The penalty grid runs from alpha_max = max_j |Sxy_j| / (n s_j), the
smallest penalty giving all-zero weights, down to eps * alpha_max in n_alphas
log-spaced steps.

Spark reduces all rows of a group to moments (counts, sums and
cross-products, taken about the group's means to limit cancellation) per
fold; fitting reads only those, so the grouped NumPy step sees a few rows per
group however many rows the group has. Each fold's model is fitted on the
total moments minus its own, and its held-out error follows from its own.

For a handful of features the problem is solved exactly: the optimum lies on
a face of the non-negative orthant where the free weights solve the
stationarity equations, so every face is tried and the feasible solution of
least objective is taken. Beyond MAX_EXACT_FEATURES a cyclic coordinate
descent (Friedman, Hastie and Tibshirani, 2010) to a tight tolerance is used.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.session import ship_library
from sojourn.spec import DEFAULT_SPEC, FlowSpec

MAX_EXACT_FEATURES = 10
CONSTANT_TOL = 1e-24


# ------------------------------------------------------------------ Spark side

def shifted(frame: DataFrame, features: list[str], target: str = "duration", group: str = "state") -> DataFrame:
    """Add per-group means _m_<j> and _m_y and the shifted columns _x<j>, _y."""
    means = frame.groupBy(group).agg(
        *[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(features)], F.avg(target).alias("_m_y")
    )
    out = frame.join(means, group)
    for i, c in enumerate(features):
        out = out.withColumn(f"_x{i}", F.col(c) - F.col(f"_m_{i}"))
    return out.withColumn("_y", F.col(target).cast("double") - F.col("_m_y"))


def moments(shifted_rows: DataFrame, n_features: int, group: str = "state", fold: str | None = "fold") -> DataFrame:
    """Per group and fold (fold -1 when fold is None): n, sums, cross-products and the shift."""
    p = n_features
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("_y").alias("sy"), F.sum(F.col("_y") * F.col("_y")).alias("syy")]
    aggs += [F.sum(f"_x{j}").alias(f"sx{j}") for j in range(p)]
    aggs += [F.sum(F.col(f"_x{j}") * F.col("_y")).alias(f"sxy{j}") for j in range(p)]
    aggs += [F.sum(F.col(f"_x{j}") * F.col(f"_x{k}")).alias(f"sxx{j}_{k}") for j in range(p) for k in range(j, p)]
    aggs += [F.first(f"_m_{j}").alias(f"m{j}") for j in range(p)] + [F.first("_m_y").alias("my")]
    fold_col = F.col(fold).cast("int") if fold else F.lit(-1)
    return shifted_rows.withColumn("_fold", fold_col).groupBy(group, "_fold").agg(*aggs).withColumnRenamed(
        "_fold", "fold"
    )


# ------------------------------------------------------------------ NumPy side

class Moments:
    """Raw moments of shifted data, addable and subtractable."""

    def __init__(self, n, sx, sy, sxx, sxy, syy):
        self.n, self.sx, self.sy, self.sxx, self.sxy, self.syy = float(n), sx, float(sy), sxx, sxy, float(syy)

    @classmethod
    def from_row(cls, row: pd.Series, p: int) -> "Moments":
        sxx = np.zeros((p, p))
        for j in range(p):
            for k in range(j, p):
                sxx[j, k] = sxx[k, j] = row[f"sxx{j}_{k}"]
        return cls(row["n"], np.array([row[f"sx{j}"] for j in range(p)], dtype=float), row["sy"], sxx,
                   np.array([row[f"sxy{j}"] for j in range(p)], dtype=float), row["syy"])

    def __add__(self, o):
        return Moments(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.sxx + o.sxx, self.sxy + o.sxy,
                       self.syy + o.syy)

    def __sub__(self, o):
        return Moments(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.sxx - o.sxx, self.sxy - o.sxy,
                       self.syy - o.syy)

    def centred(self):
        mx, my = self.sx / self.n, self.sy / self.n
        cxx = self.sxx - self.n * np.outer(mx, mx)
        cxy = self.sxy - self.n * mx * my
        cyy = self.syy - self.n * my * my
        return mx, my, cxx, cxy, cyy


def feature_norms(cxx: np.ndarray, n: float, scale: np.ndarray) -> np.ndarray:
    """L2 norms of the centred features; numerically constant features get 0."""
    d = np.clip(np.diag(cxx), 0.0, None)
    d = np.where(d <= CONSTANT_TOL * n * np.maximum(1.0, scale * scale), 0.0, d)
    return np.sqrt(d)


def alpha_max(n: float, cxy: np.ndarray, s: np.ndarray) -> float:
    live = s > 0
    if not live.any():
        return 0.0
    return float(np.max(np.abs(cxy[live]) / (n * s[live])))


def alpha_grid(amax: float, n_alphas: int, eps: float) -> np.ndarray:
    return amax * eps ** (np.arange(n_alphas) / (n_alphas - 1))


def _objective(w, cxx, cxy, cyy, n, alpha, s):
    return (cyy - 2 * w @ cxy + w @ cxx @ w) / (2 * n) + alpha * (s @ w)


def nn_lasso(cxx: np.ndarray, cxy: np.ndarray, cyy: float, n: float, alpha: float, s: np.ndarray) -> np.ndarray:
    """Weights w >= 0 minimising SSE/(2n) + alpha * s.w for centred moments."""
    p = len(cxy)
    live = [j for j in range(p) if s[j] > 0]
    rhs = cxy - n * alpha * s
    if len(live) > MAX_EXACT_FEATURES:
        return _coordinate_descent(cxx, rhs, live, p)
    best_w, best_f = np.zeros(p), _objective(np.zeros(p), cxx, cxy, cyy, n, alpha, s)
    for size in range(1, len(live) + 1):
        for face in itertools.combinations(live, size):
            idx = list(face)
            sol, *_ = np.linalg.lstsq(cxx[np.ix_(idx, idx)], rhs[idx], rcond=None)
            if (sol < -1e-12 * max(1.0, np.abs(sol).max())).any():
                continue
            w = np.zeros(p)
            w[idx] = np.clip(sol, 0.0, None)
            f = _objective(w, cxx, cxy, cyy, n, alpha, s)
            if f < best_f - 1e-15 * max(1.0, abs(best_f)):
                best_w, best_f = w, f
    return best_w


def _coordinate_descent(cxx, rhs, live, p, tol=1e-12, max_sweeps=100_000):
    w = np.zeros(p)
    for _ in range(max_sweeps):
        delta = 0.0
        for j in live:
            r = rhs[j] - cxx[j] @ w + cxx[j, j] * w[j]
            new = max(0.0, r) / cxx[j, j]
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta <= tol * max(1.0, np.abs(w).max()):
            break
    return w


def fit_moments(m: Moments, alpha: float, scale: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept (in shifted coordinates) and weights at one penalty."""
    mx, my, cxx, cxy, cyy = m.centred()
    s = feature_norms(cxx, m.n, scale)
    w = nn_lasso(cxx, cxy, cyy, m.n, alpha, s)
    return my - mx @ w, w


def sse(m: Moments, b: float, w: np.ndarray) -> float:
    """Sum of squared errors of y - b - w.x over the rows summarised by m."""
    return m.syy - 2 * b * m.sy - 2 * w @ m.sxy + m.n * b * b + 2 * b * (w @ m.sx) + w @ m.sxx @ w


class StateProblem:
    """The moments of one group's folds and what is fitted from them."""

    def __init__(self, pdf: pd.DataFrame, p: int, spec: FlowSpec):
        self.p, self.spec = p, spec
        self.shift_x = np.array([pdf[f"m{j}"].iloc[0] for j in range(p)], dtype=float)
        self.shift_y = float(pdf["my"].iloc[0])
        self.folds = {int(r["fold"]): Moments.from_row(r, p) for _, r in pdf.iterrows()}
        total = None
        for m in self.folds.values():
            total = m if total is None else total + m
        self.total = total
        self.scale = np.abs(self.shift_x)

    def grid(self) -> tuple[float, np.ndarray | None]:
        _, _, cxx, cxy, _ = self.total.centred()
        s = feature_norms(cxx, self.total.n, self.scale)
        amax = alpha_max(self.total.n, cxy, s)
        if amax <= 0:
            return 0.0, None
        return amax, alpha_grid(amax, self.spec.n_alphas, self.spec.alpha_eps)

    def original(self, b: float, w: np.ndarray) -> float:
        """Intercept in the data's own coordinates."""
        return b + self.shift_y - self.shift_x @ w

    def cv_errors(self, alphas: np.ndarray) -> np.ndarray:
        errs = np.zeros((len(self.folds), len(alphas)))
        for i, (_, held) in enumerate(sorted(self.folds.items())):
            train = self.total - held
            for a, alpha in enumerate(alphas):
                b, w = fit_moments(train, alpha, self.scale)
                errs[i, a] = max(sse(held, b, w), 0.0) / held.n
        return errs.mean(axis=0)

    def best_alpha(self) -> float:
        amax, alphas = self.grid()
        if alphas is None:
            return 0.0
        cv = self.cv_errors(alphas)
        best = cv.min()
        ok = np.where(cv <= best + 1e-9 * max(abs(best), 1e-300))[0]
        return float(alphas[ok].max())


def _problem_frames(mom: DataFrame, p: int, spec: FlowSpec, kind: str, names: list[str]) -> DataFrame:
    """Run one kind of computation per group on the moment rows."""
    w_fields = [T.StructField(f"w_{nm}", T.DoubleType()) for nm in names]
    schemas = {
        "grid": T.StructType([T.StructField("state", T.StringType()), T.StructField("alpha_index", T.IntegerType()),
                              T.StructField("alpha", T.DoubleType())]),
        "path": T.StructType([T.StructField("state", T.StringType()), T.StructField("alpha_index", T.IntegerType()),
                              T.StructField("alpha", T.DoubleType()), T.StructField("intercept", T.DoubleType())]
                             + w_fields),
        "cv": T.StructType([T.StructField("state", T.StringType()), T.StructField("alpha_index", T.IntegerType()),
                            T.StructField("alpha", T.DoubleType()), T.StructField("cv_mse", T.DoubleType())]),
        "fit": T.StructType([T.StructField("state", T.StringType()), T.StructField("alpha", T.DoubleType()),
                             T.StructField("intercept", T.DoubleType())] + w_fields),
    }
    schema = schemas[kind]
    cols = schema.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        state = pdf["state"].iloc[0]
        prob = StateProblem(pdf, p, spec)
        rows = []
        if kind == "grid":
            _, alphas = prob.grid()
            if alphas is not None:
                rows = [(state, i, float(a)) for i, a in enumerate(alphas)]
        elif kind == "path":
            _, alphas = prob.grid()
            if alphas is not None:
                for i, a in enumerate(alphas):
                    b, w = fit_moments(prob.total, a, prob.scale)
                    rows.append((state, i, float(a), float(prob.original(b, w)), *map(float, w)))
        elif kind == "cv":
            _, alphas = prob.grid()
            if alphas is not None and len(prob.folds) == spec.n_folds:
                cv = prob.cv_errors(alphas)
                rows = [(state, i, float(a), float(e)) for i, (a, e) in enumerate(zip(alphas, cv))]
        else:
            alpha = prob.best_alpha() if len(prob.folds) == spec.n_folds else 0.0
            b, w = fit_moments(prob.total, alpha, prob.scale)
            rows = [(state, float(alpha), float(prob.original(b, w)), *map(float, w))]
        return pd.DataFrame(rows, columns=cols)

    ship_library(mom.sparkSession)
    # A few moment rows per state: spread the states so their solves run in parallel.
    spread = mom.repartition(mom.sparkSession.sparkContext.defaultParallelism, "state")
    return spread.groupBy("state").applyInPandas(run, schema)


def lasso_table(frame: DataFrame, features: list[str], names: list[str], kind: str,
                spec: FlowSpec = DEFAULT_SPEC, fold: str | None = None) -> DataFrame:
    """Grid ('grid'), path fits ('path'), cross-validated errors ('cv') or the chosen fit ('fit').

    `frame` holds state, duration and the feature columns; with `fold`, the
    rows carry fold numbers 0..n_folds-1 and 'cv'/'fit' use them.
    """
    mom = moments(shifted(frame, features), len(features), fold=fold)
    return _problem_frames(mom, len(features), spec, kind, names)


def predict(rows: DataFrame, fits: DataFrame, features: list[str], names: list[str],
            keys: list[str] = ("state",)) -> DataFrame:
    """rows joined to their group's fit, with `predicted` = intercept + w . x."""
    joined = rows.join(fits, list(keys), "inner")
    pred = F.col("intercept")
    for c, nm in zip(features, names):
        pred = pred + F.col(f"w_{nm}") * F.col(c)
    return joined.withColumn("predicted", pred)


def scores(predicted: DataFrame, group: list[str], target: str = "duration") -> DataFrame:
    """r2 (1 - SSE/SST about the group's own mean; a constant target scores 1 if matched, else 0) and mae."""
    err = F.col(target) - F.col("predicted")
    agg = predicted.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(target).alias("_var"),
        F.avg(F.abs(err)).alias("mae"),
    )
    sst = F.col("_var") * F.col("n")
    r2 = F.when(sst > 0, 1 - F.col("_sse") / sst).when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return agg.withColumn("r2", r2).drop("_sse", "_var")
