"""Linear models, feature selection, scalers and encoders against brute force with NumPy and pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from framewright.functions.normal import norm_ppf
from framewright.operators.encode import one_hot
from framewright.operators.linear import fit_ols, moments
from framewright.operators.scale import fit_minmax, fit_quantile, fit_robust, fit_standard
from framewright.operators.selection import f_scores, rfe, select_kbest


def _regression_frame(n: int = 400, seed: int = 7) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 4)) * [1.0, 3.0, 0.5, 2.0]
    y = 2.0 + X @ np.array([1.5, -0.2, 4.0, 0.01]) + rng.normal(scale=0.3, size=n)
    pdf = pd.DataFrame(X, columns=["a", "b", "c", "d"])
    pdf["y"] = y
    pdf.loc[3, "a"] = np.nan  # incomplete rows are left out of every fit
    pdf.loc[5, "y"] = np.nan
    return pdf


def _lstsq(pdf: pd.DataFrame, features: list[str], target: str = "y") -> np.ndarray:
    full = pdf.dropna(subset=[*features, target])
    A = np.column_stack([np.ones(len(full)), full[features].to_numpy()])
    return np.linalg.lstsq(A, full[target].to_numpy(), rcond=None)[0]


def test_ols_matches_least_squares(spark):
    pdf = _regression_frame()
    model = fit_ols(spark.createDataFrame(pdf), "y", ["a", "b", "c", "d"])
    want = _lstsq(pdf, ["a", "b", "c", "d"])
    got = [model.intercept, *[model.coefficients[f] for f in "abcd"]]
    np.testing.assert_allclose(got, want, rtol=1e-8, atol=1e-10)


def test_rfe_matches_repeated_refits(spark):
    pdf = _regression_frame()
    remaining = ["a", "b", "c", "d"]
    removed = []
    while len(remaining) > 2:
        coefs = _lstsq(pdf.dropna(subset=["a", "b", "c", "d", "y"]), remaining)[1:]
        weakest = remaining[int(np.argmin(np.abs(coefs)))]
        removed.append(weakest)
        remaining.remove(weakest)
    got = {r["feature"]: r["ranking"] for r in rfe(spark.createDataFrame(pdf), "y", ["a", "b", "c", "d"], 2).collect()}
    assert {f for f, rank in got.items() if rank == 1} == set(remaining)
    assert got[removed[0]] == 3 and got[removed[1]] == 2


def test_f_scores_and_kbest(spark):
    pdf = _regression_frame()
    full = pdf.dropna()
    n = len(full)
    want = {}
    for f in "abcd":
        r = np.corrcoef(full[f], full["y"])[0, 1]
        want[f] = r * r / (1 - r * r) * (n - 2)
    df = spark.createDataFrame(pdf)
    got = {r["feature"]: r["score"] for r in f_scores(df, "y", list("abcd")).collect()}
    for f in "abcd":
        assert math.isclose(got[f], want[f], rel_tol=1e-9)
    best = [r["feature"] for r in select_kbest(df, "y", list("abcd"), 2).collect()]
    top = sorted(want, key=want.get)[-2:]
    assert best == [f for f in "abcd" if f in top]  # returned in input order


def test_moments_skip_incomplete_rows(spark):
    pdf = _regression_frame()
    m = moments(spark.createDataFrame(pdf), ["a", "y"])
    full = pdf.dropna(subset=["a", "y"])
    assert m.n == len(full)
    np.testing.assert_allclose(m.cov, np.cov(full[["a", "y"]].to_numpy().T, bias=True), rtol=1e-9)


def test_linear_scalers_match_their_formulas(spark):
    pdf = pd.DataFrame({"x": [1.0, 2.0, 2.0, 4.0, 10.0, None], "k": range(6)})
    df = spark.createDataFrame(pdf)
    x = pdf.x.dropna()
    cases = {
        "minmax": (fit_minmax, (pdf.x - x.min()) / (x.max() - x.min())),
        "standard": (fit_standard, (pdf.x - x.mean()) / x.std(ddof=0)),
        "robust": (fit_robust, (pdf.x - x.median()) / (x.quantile(0.75) - x.quantile(0.25))),
    }
    for name, (fit, want) in cases.items():
        model = fit(df, ["x"])
        got = model.transform(df, keep=["k"]).orderBy("k").toPandas()["x_scaled"]
        np.testing.assert_allclose(got.to_numpy(dtype=float), want.to_numpy(dtype=float), rtol=1e-12, err_msg=name)
    mm = fit_minmax(df, ["x"])
    restored = mm.inverse(mm.with_scaled(df)).orderBy("k").toPandas()
    np.testing.assert_allclose(restored["x_restored"].to_numpy(dtype=float), pdf.x.to_numpy(dtype=float))


def _quantile_transform(x: np.ndarray, fit_values: np.ndarray, n_quantiles: int = 1000) -> np.ndarray:
    """Empirical-CDF mapping: landmarks at evenly spaced probabilities, averaged two-way interpolation."""
    clean = fit_values[~np.isnan(fit_values)]
    m = min(n_quantiles, len(clean))
    refs = np.linspace(0, 1, m)
    q = np.quantile(clean, refs)
    q = np.maximum.accumulate(q)
    out = 0.5 * (np.interp(x, q, refs) - np.interp(-x, -q[::-1], -refs[::-1]))
    out = np.where(x < q[0] + 1e-7, 0.0, out)
    out = np.where(x > q[-1] - 1e-7, 1.0, out)
    return np.where(np.isnan(x), np.nan, out)


@pytest.mark.parametrize("n_quantiles", [1000, 10])
def test_quantile_uniform_matches_brute_force(spark, n_quantiles):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.exponential(size=300), np.full(40, 0.5), [np.nan, np.nan]])
    pdf = pd.DataFrame({"k": range(len(x)), "x": x})
    df = spark.createDataFrame(pdf)
    model = fit_quantile(df, ["x"], n_quantiles=n_quantiles)
    got = model.transform(df, keep=["k"]).orderBy("k").toPandas()["x_uniform"].to_numpy(dtype=float)
    np.testing.assert_allclose(got, _quantile_transform(x, x, n_quantiles), rtol=1e-9, atol=1e-12)


def test_inverse_normal_cdf(spark):
    ps = [1e-7, 0.001, 0.025, 0.3, 0.5, 0.8, 0.975, 0.999, 1 - 1e-7]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(norm_ppf(df.p)).collect()]
    from statistics import NormalDist

    want = [NormalDist().inv_cdf(p) for p in ps]
    np.testing.assert_allclose(got, want, rtol=1e-8, atol=1e-9)


def test_one_hot_matches_get_dummies(spark):
    pdf = pd.DataFrame({"k": [1, 2, 3, 4, 5], "c": ["b", "a", None, "b", "Fiber optic"], "v": [1, 2, 3, 4, 5]})
    df = spark.createDataFrame(pdf)
    for drop_first in (False, True):
        got = one_hot(df, ["c"], drop_first=drop_first).orderBy("k").toPandas()
        want = pd.get_dummies(pdf[["k", "v", "c"]], columns=["c"], drop_first=drop_first, dtype=int)
        want.columns = [c.lower().replace(" ", "_") for c in want.columns]
        assert list(got.columns) == list(want.columns)
        np.testing.assert_array_equal(got.to_numpy(), want.to_numpy())


def test_scalers_fitted_on_counts_equal_separate_fits(spark):
    from framewright.operators.quantiles import sorted_counts
    from framewright.operators.scale import fit_from_counts, fit_minmax, fit_standard

    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({"x": rng.lognormal(size=500), "y": rng.integers(0, 9, 500).astype(float)})
    pdf.loc[::11, "x"] = np.nan
    pdf["none"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None).values.tolist(), "x double, y double, none double")
    columns = ["x", "y", "none"]
    minmax, standard, robust, quantile = fit_from_counts(sorted_counts(df, columns), columns, n_quantiles=50)
    assert minmax == fit_minmax(df, columns)
    assert robust == fit_robust(df, columns)
    assert quantile == fit_quantile(df, columns, n_quantiles=50)
    want = fit_standard(df, columns)
    for c in ("x", "y"):
        assert (standard.centre[c], standard.scale[c]) == pytest.approx((want.centre[c], want.scale[c]), rel=1e-12)
    assert (standard.centre["none"], standard.scale["none"]) == (None, None)
