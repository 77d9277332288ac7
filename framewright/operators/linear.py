"""Least squares from one aggregate of centred moments.

``moments`` computes, in a single pass over the complete rows, the count,
the means and the population covariance of every pair of columns.  Spark's
covariance aggregates merge centred partial sums, which keeps precision that
raw sums of squares lose.  Every later fit (a multiple regression, each round
of recursive elimination, univariate scores) is a small p x p solve on the
driver, so refitting never rescans the rows.  Collinear features get the
minimum-norm solution through the pseudo-inverse, as least-squares solvers do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewright.functions.columns import as_double, col, require_columns
from framewright.operators.relational import all_present


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariance matrix of complete rows."""

    columns: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def index(self, name: str) -> int:
        return self.columns.index(name)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present."""
    return df.where(all_present(columns))


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """One aggregate of count, means and pairwise covariances over complete rows."""
    require_columns(df, columns)
    cols = list(columns)
    rows = complete_rows(df, cols).select(*[as_double(col(c)).alias(f"m{i}") for i, c in enumerate(cols)])
    aggs = [F.count("*").alias("n")]
    aggs += [F.avg(f"m{i}").alias(f"a{i}") for i in range(len(cols))]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(f"m{i}", f"m{j}").alias(f"c{i}_{j}"))
    r = rows.agg(*aggs).first()
    p = len(cols)
    mean = np.array([r[f"a{i}"] if r[f"a{i}"] is not None else np.nan for i in range(p)], dtype=float)
    cov = np.full((p, p), np.nan)
    for i in range(p):
        for j in range(i, p):
            v = r[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return Moments(cols, int(r["n"]), mean, cov)


@dataclass(frozen=True)
class LinearModel:
    """``intercept + sum(coef * x)``; without rows to fit, all of them are None."""

    intercept: float | None
    coefficients: Mapping[str, float | None]

    def predict(self, df: DataFrame, output: str = "yhat") -> DataFrame:
        """Add the prediction; NULL where an input is NULL or the model is undefined."""
        if self.intercept is None:
            return df.withColumn(output, F.lit(None).cast("double"))
        expr = F.lit(float(self.intercept))
        for c, b in self.coefficients.items():
            expr = expr + F.lit(float(b)) * as_double(col(c))
        return df.withColumn(output, expr)

    def terms(self, spark) -> DataFrame:
        """``(term, coefficient)``: 'intercept' first, then each feature; NULL if the model is undefined."""
        rows = [("intercept", self.intercept), *self.coefficients.items()]
        return spark.createDataFrame(rows, "term string, coefficient double")


def solve(m: Moments, target: str, features: Sequence[str]) -> LinearModel:
    """Least squares of ``target`` on ``features`` with intercept, from moments."""
    if m.n == 0:
        return LinearModel(None, {f: None for f in features})
    ix = [m.index(f) for f in features]
    iy = m.index(target)
    sxx = m.cov[np.ix_(ix, ix)]
    sxy = m.cov[ix, iy]
    # Standardised units tell collinear features from ones in small units; constant features get no weight.
    d = np.sqrt(np.clip(np.diag(sxx), 0, None))
    varies = ~(d <= 1e-10 * np.abs(m.mean[ix]))
    d = d[varies]
    values, vectors = np.linalg.eigh(sxx[np.ix_(varies, varies)] / np.outer(d, d))
    free = values <= 1e-10 * values.max(initial=0.0)
    fit = vectors[:, ~free] @ (vectors[:, ~free].T @ (sxy[varies] / d) / values[~free]) / d
    if free.any():
        # Of all solutions, take the one of smallest norm in the features' own units.
        same = vectors[:, free] / d[:, None]
        basis, _ = np.linalg.qr(same / np.linalg.norm(same, axis=0))
        fit = fit - basis @ (basis.T @ fit)
    beta = np.zeros(len(ix))
    beta[varies] = fit
    intercept = float(m.mean[iy] - beta @ m.mean[ix])
    return LinearModel(intercept, {f: float(b) for f, b in zip(features, beta)})


def fit_ols(df: DataFrame, target: str, features: Sequence[str]) -> LinearModel:
    """Least squares over rows where the target and every feature are present."""
    return solve(moments(df, [*features, target]), target, features)


def ols_simple(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``(n, slope, intercept)`` of ``y`` on ``x``; constant x gives slope 0 and mean y."""
    xs, ys = as_double(col(x)), as_double(col(y))
    n = F.regr_count(ys, xs)
    slope = F.coalesce(F.try_divide(F.regr_sxy(ys, xs), F.regr_sxx(ys, xs)), F.lit(0.0))
    return df.agg(n.alias("n"), F.regr_avgx(ys, xs).alias("ax"), F.regr_avgy(ys, xs).alias("ay"), slope.alias("b")).select(
        "n",
        F.when(F.col("n") > 0, F.col("b")).alias("slope"),
        F.when(F.col("n") > 0, F.col("ay") - F.col("b") * F.col("ax")).alias("intercept"),
    )


def fit_simple(df: DataFrame, x: str, y: str) -> LinearModel:
    """The ``ols_simple`` line as a model."""
    r = ols_simple(df, x, y).first()
    return LinearModel(r["intercept"], {x: r["slope"] if r["slope"] is not None else 0.0})
