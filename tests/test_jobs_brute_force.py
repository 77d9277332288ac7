"""Jobs without a SQL statement, checked on the small register against brute force in NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from framewright.plans import register


@pytest.fixture(scope="module")
def table(small_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{small_dir}/properties_2017.parquet")


def _lstsq(pdf: pd.DataFrame, target: str, features: list[str]) -> np.ndarray:
    full = pdf.dropna(subset=[*features, target])
    A = np.column_stack([np.ones(len(full)), full[features].to_numpy(dtype=float)])
    return np.linalg.lstsq(A, full[target].to_numpy(dtype=float), rcond=None)[0]


def test_ols_multiple_matches_least_squares(spark, small_dir, table):
    got = {r["term"]: r["coefficient"] for r in register.ols_multiple(spark, small_dir).collect()}
    want = _lstsq(table, register.VALUE, register.MODEL_FEATURES)
    names = ["intercept", *register.MODEL_FEATURES]
    np.testing.assert_allclose([got[n] for n in names], want, rtol=1e-6, atol=1e-6)


def test_rfe_matches_repeated_refits(spark, small_dir, table):
    full = table.dropna(subset=[*register.MODEL_FEATURES, register.VALUE])
    remaining = list(register.MODEL_FEATURES)
    removed = []
    while len(remaining) > 3:
        coefs = _lstsq(full, register.VALUE, remaining)[1:]
        weakest = remaining[int(np.argmin(np.abs(coefs)))]
        removed.append(weakest)
        remaining.remove(weakest)
    got = {r["feature"]: r["ranking"] for r in register.rfe(spark, small_dir).collect()}
    assert {f for f, rank in got.items() if rank == 1} == set(remaining)
    for i, f in enumerate(reversed(removed)):
        assert got[f] == i + 2


def test_quantile_uniform_matches_the_empirical_cdf(spark, small_dir, table):
    got = register.quantile_uniform(spark, small_dir).toPandas().set_index("parcelid")
    for c in register.SCALED_COLUMNS:
        x = table[c].to_numpy(dtype=float)
        clean = x[~np.isnan(x)]
        refs = np.linspace(0, 1, min(1000, len(clean)))
        q = np.maximum.accumulate(np.quantile(clean, refs))
        want = 0.5 * (np.interp(x, q, refs) - np.interp(-x, -q[::-1], -refs[::-1]))
        want = np.where(x < q[0] + 1e-7, 0.0, np.where(x > q[-1] - 1e-7, 1.0, want))
        want = pd.Series(np.where(np.isnan(x), np.nan, want), index=table.parcelid)
        np.testing.assert_allclose(got[f"{c}_uniform"].reindex(want.index).to_numpy(dtype=float),
                                   want.to_numpy(), rtol=1e-9, atol=1e-12)


def test_quantiles_approx_meet_the_rank_bound(spark, small_dir, table):
    rows = register.quantiles_approx(spark, small_dir).collect()
    for c in register.QUANTILE_COLUMNS:
        vals = np.sort(table[c].dropna().to_numpy(dtype=float))
        m = len(vals)
        mine = sorted((r["p"], r["value"]) for r in rows if r["column_name"] == c)
        assert len(mine) == 99
        assert all(a[1] <= b[1] for a, b in zip(mine, mine[1:]))
        for p, v in mine:
            below = np.searchsorted(vals, v, side="left")
            at_or_below = np.searchsorted(vals, v, side="right")
            assert below <= p * m + 0.001 * m and at_or_below >= p * m - 0.001 * m


def test_count_distinct_approx_within_five_percent(spark, small_dir, table):
    got = {r["column_name"]: r["n_distinct_approx"] for r in register.count_distinct_approx(spark, small_dir).collect()}
    for c, n in got.items():
        exact = table[c].dropna().nunique()
        assert abs(n - exact) <= 0.05 * exact


def test_profile_by_split_matches_pandas(spark, small_dir):
    from framewright.plans import homes

    split = homes.wrangle_homes(spark, small_dir).toPandas()
    got = {r["split"]: r for r in homes.profile_by_split(spark, small_dir).collect()}
    assert set(got) == set(split["split"])
    for name, part in split.groupby("split"):
        r = got[name]
        assert r["n_rows"] == len(part)
        for m in homes.PROFILE_MEASURES:
            x = part[m].astype(float)
            assert abs(r[f"mean_{m}"] - x.mean()) <= 1e-9 * max(1.0, abs(x.mean()))
            assert abs(r[f"sd_{m}"] - x.std(ddof=0)) <= 1e-9 * max(1.0, x.std(ddof=0))


def test_synthetic_table_meets_its_statistical_bounds(spark, mid_dir):
    from framewright.plans import subscribers

    pdf = subscribers.synthetic_table(spark, mid_dir).toPandas()
    n = len(pdf)
    assert n == len(pd.read_parquet(f"{mid_dir}/customers.parquet"))
    assert sorted(pdf["row_id"]) == list(range(n))
    assert not pdf.isna().any().any()
    levels = {"favorite_animal": 5, "favorite_vegetable": 3, "favorite_fruit": 3, "wears_glasses": 2}
    for column, k in levels.items():
        shares = pdf[column].value_counts(normalize=True)
        assert len(shares) == k
        assert (shares - 1 / k).abs().max() <= 2.5 / np.sqrt(n)
    x = pdf["netflix_consumption"]
    assert abs(x.mean() - 10) <= 10 / np.sqrt(n) and abs(x.std() - 2) <= 10 / np.sqrt(n)
    tabs = pdf["open_browser_tabs"]
    assert tabs.between(2, 89).all() and abs(tabs.mean() - 45.5) <= 140 / np.sqrt(n)


@pytest.fixture(scope="module")
def bill_rows(mid_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{mid_dir}/bills.parquet")


def test_category_points_keep_at_most_200_real_tips_per_day(spark, mid_dir, bill_rows):
    from framewright.plans import bills

    got = bills.category_points(spark, mid_dir).toPandas()
    assert got["bill_id"].is_unique
    eligible = bill_rows.dropna(subset=["tip", "day"])
    for day, part in eligible.groupby("day"):
        mine = got[got["day"] == day]
        assert len(mine) == min(200, len(part))
        merged = mine.merge(part[["bill_id", "tip"]], on="bill_id", suffixes=("", "_stored"))
        assert len(merged) == len(mine) and (merged["tip"] == merged["tip_stored"]).all()


def test_scale_splits_use_train_extremes_only(spark, mid_dir, bill_rows):
    from framewright.plans import bills

    got = bills.scale_splits(spark, mid_dir).toPandas().merge(bill_rows, on="bill_id")
    assert len(got) == len(bill_rows)
    train = got[got["split"] == "train"]
    for c in ("total_bill", "tip"):
        lo, hi = train[c].min(), train[c].max()
        want = (got[c] - lo) / (hi - lo)
        np.testing.assert_allclose(got[f"{c}_scaled"].to_numpy(dtype=float), want.to_numpy(dtype=float), rtol=1e-12)
        assert got.loc[got[c].isna(), f"{c}_scaled"].isna().all()


def test_quantile_normal_is_the_clipped_inverse_cdf_of_the_uniform(spark, small_dir):
    from statistics import NormalDist

    u = register.quantile_uniform(spark, small_dir).toPandas().set_index("parcelid")
    z = register.quantile_normal(spark, small_dir).toPandas().set_index("parcelid").reindex(u.index)
    for c in register.SCALED_COLUMNS:
        for p, got in zip(u[f"{c}_uniform"], z[f"{c}_normal"]):
            if pd.isna(p):
                assert pd.isna(got)
            else:
                want = NormalDist().inv_cdf(min(max(p, 1e-7), 1 - 1e-7))
                assert abs(got - want) <= 1e-8 * max(1.0, abs(want))


def test_compare_selectors_agree_with_numpy_on_train_rows(spark, mid_dir, bill_rows):
    from framewright.plans import bills

    labels = bills.split_random(spark, mid_dir).toPandas()
    df = bill_rows.rename(columns={"size": "party_size"}).merge(labels, on="bill_id")
    df["price_per_person"] = df["total_bill"] / df["party_size"].where(df["party_size"] != 0)
    df["tip_percentage"] = df["tip"] / df["total_bill"].where(df["total_bill"] != 0)
    features = ["total_bill", "party_size", "price_per_person", "tip_percentage"]
    train = df[df["split"] == "train"].dropna(subset=[*features, "tip"])
    n = len(train)
    scores = {}
    for f in features:
        r = np.corrcoef(train[f], train["tip"])[0, 1]
        scores[f] = r * r / (1 - r * r) * (n - 2)
    got = {r["feature"]: r for r in bills.compare_selectors(spark, mid_dir).collect()}
    for f in features:
        assert abs(got[f]["f_score"] - scores[f]) <= 1e-6 * scores[f]
    best = set(sorted(scores, key=scores.get)[-2:])
    assert {f for f, r in got.items() if r["kbest_selected"]} == best
    remaining = list(features)
    while len(remaining) > 2:
        coefs = _lstsq(train, "tip", remaining)[1:]
        remaining.pop(int(np.argmin(np.abs(coefs))))
    assert {f for f, r in got.items() if r["rfe_selected"]} == set(remaining)


def test_scaling_histograms_count_each_non_null_value_once(spark, small_dir, table):
    got = register.scaling_histograms(spark, small_dir).toPandas()
    sums = got.groupby(["column_name", "scaler", "stage"])["count"].sum()
    assert len(sums) == 14
    for (column, _scaler, _stage), total in sums.items():
        assert total == table[column].notna().sum()
