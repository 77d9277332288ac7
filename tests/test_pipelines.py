"""Values of the home and subscriber pipelines, recomputed in pandas from the rows of each split."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from framewright.operators.split import split_sizes
from framewright.plans import homes, overview, subscribers
from framewright.session import output_path


@pytest.fixture(scope="module")
def sold(spark, small_dir):
    """The cleaned sold homes with their split; labels depend on the seed and keys only."""
    return homes.wrangle_homes(spark, small_dir).toPandas()


@pytest.fixture(scope="module")
def accounts(spark, small_dir):
    return subscribers.prep_subscribers(spark, small_dir).toPandas()


def _fit(rows, features, target="tax_value"):
    x = np.column_stack([np.ones(len(rows)), rows[features].astype(float)])
    return np.linalg.lstsq(x, rows[target].astype(float), rcond=None)[0]


def _predict(beta, rows, features):
    return beta[0] + rows[features].astype(float).to_numpy() @ beta[1:]


def _saved(spark, data_dir, *parts):
    """The table that the last run saved."""
    folder = output_path(spark, data_dir, *parts).removeprefix("file:")
    return spark.read.parquet(max((f.path for f in os.scandir(folder)), key=os.path.getmtime)).toPandas()


def test_wrangled_homes_are_the_clean_ones_in_exact_shares(sold, small_dir):
    assert_same_rows(sold.drop(columns="split"), duck(small_dir).execute(homes.CLEAN_HOMES_SQL).df())
    assert tuple(sold.split.value_counts()[["train", "validate", "test"]]) == split_sizes(len(sold))


def test_prepared_accounts_are_the_clean_ones_with_equal_churn_shares(accounts, small_dir):
    assert_same_rows(accounts.drop(columns="split"), duck(small_dir).execute(subscribers.CLEAN_SUBSCRIBERS_SQL).df())
    sizes = accounts.split.value_counts()
    assert tuple(sizes[["train", "validate", "test"]]) == split_sizes(len(accounts))
    churned = accounts.groupby("split").churn.sum()
    assert (abs(churned - sizes * accounts.churn.mean()) < 2).all()


def test_explored_homes_are_lines_through_the_train_rows(spark, small_dir, sold):
    train = sold[sold.split == "train"].astype({c: float for c in homes.EXPLORE_COLUMNS})
    rows = homes.explore_homes(spark, small_dir).collect()
    assert rows
    for r in rows:
        slope, intercept = np.polyfit(train[r["x"]], train[r["y"]], 1)
        np.testing.assert_allclose([r["slope"], r["intercept"]], [slope, intercept], rtol=1e-6, atol=1e-6)
        assert r["corr"] == pytest.approx(train[r["x"]].corr(train[r["y"]]))


def test_explored_accounts_are_means_of_the_train_rows(spark, small_dir, accounts):
    train = accounts[accounts.split == "train"]
    rows = subscribers.explore_subscribers(spark, small_dir).where("con_column = 'monthly_charges'").collect()
    assert rows
    for r in rows:
        assert r["mean"] == pytest.approx(train[train[r["cat_column"]] == r["level"]].monthly_charges.mean())
        assert r["overall_mean"] == pytest.approx(train.monthly_charges.mean())


def test_modelled_home_values_follow_the_saved_splits_and_fits(spark, small_dir):
    got = homes.model_home_values(spark, small_dir).toPandas()
    labelled = _saved(spark, small_dir, "model_home_values", "splits")
    fits = _saved(spark, small_dir, "model_home_values", "fits").set_index("predictor")
    train, validate = (labelled[labelled.split == s] for s in ("train", "validate"))
    assert sorted(got.transaction_id) == sorted(validate.transaction_id)
    rows = got.merge(validate.drop_duplicates("transaction_id"), on="transaction_id")
    for x in ("bathrooms", "bedrooms"):
        beta = _fit(train, [x])
        np.testing.assert_allclose(fits.loc[x, ["intercept", "slope"]].astype(float), beta, rtol=1e-6)
        np.testing.assert_allclose(rows[f"pred_{x}"], _predict(beta, rows, [x]), rtol=1e-6)
    chosen = _saved(spark, small_dir, "model_home_values", "selected_features")
    f = train[homes.MODEL_FEATURES].astype(float).corrwith(train.tax_value).abs()
    assert set(chosen[chosen.selector == "select_kbest"].feature) == set(f.nlargest(3).index)


def test_evaluated_models_match_least_squares(spark, small_dir, sold):
    got = homes.evaluate_home_models(spark, small_dir).toPandas()
    assert len(got) == 12
    train = sold[sold.split == "train"]
    for r in got.itertuples():
        features, part = r.features.split(","), sold[sold.split == r.split]
        error = _predict(_fit(train, features), part, features) - part.tax_value
        assert (r.n, r.rmse) == (len(part), pytest.approx(np.sqrt((error**2).mean())))
        assert r.baseline_rmse == pytest.approx(part.tax_value.std(ddof=0))
        assert r.beats_baseline == (r.rmse < r.baseline_rmse)
    best = got[got.split == "validate"].sort_values("rmse", kind="stable").model.iloc[0]
    assert set(got[got.chosen].model) == {best}


def test_every_single_family_home_gets_an_estimate(spark, small_dir, sold):
    got = homes.estimate_all_homes(spark, small_dir)
    features = ["bedrooms", "bathrooms", "sqft"]
    beta = _fit(sold, features)
    register = duck(small_dir).execute(
        "SELECT parcelid, bedroomcnt AS bedrooms, bathroomcnt AS bathrooms, calculatedfinishedsquarefeet AS sqft, "
        "taxvaluedollarcnt AS tax_value FROM properties_2017 WHERE propertylandusetypeid IN (261, 275)"
    ).df()
    register["estimate"] = _predict(beta, register, features)
    register["residual"] = register.tax_value - register.estimate
    assert_same_rows(got.toPandas(), register[["parcelid", "tax_value", "estimate", "residual"]])


def test_churn_model_minimises_the_penalised_loss(spark, small_dir, accounts):
    got = subscribers.model_churn(spark, small_dir).toPandas()
    assert len(got) == len(accounts)
    train = got[got.split == "train"]
    assert train.churn_probability.mean() == pytest.approx(train.churn.mean(), abs=1e-6)
    # At the minimum, the loss falls in no feature: its slope equals that of the penalty.
    weights = _saved(spark, small_dir, "model_churn", "weights").set_index("term").weight.drop("intercept")
    x = accounts[accounts.split == "train"].set_index("customer_id")[list(weights.index)].astype(float)
    z = ((x - x.mean()) / x.std(ddof=0).replace(0, 1)).groupby(level=0).first().loc[train.customer_id]
    slope = z.to_numpy().T @ (train.churn_probability - train.churn).to_numpy() / len(train) + 0.01 * weights.to_numpy()
    assert abs(slope).max() < 1e-5
    # With so few accounts only the train rows are sure to gain.
    losses = _saved(spark, small_dir, "model_churn", "losses").set_index("split").loc["train"]
    assert losses.log_loss < losses.share_log_loss
    p = np.where(train.churn == 1, train.churn_probability, 1 - train.churn_probability)
    assert losses.log_loss == pytest.approx(-np.log(p).mean())


def test_refreshed_extracts_replace_the_saved_ones(spark, small_dir, tmp_path):
    for name in ("properties_2017", "predictions_2017", "propertylandusetype", "customers",
                 *(t for t, _k, _l in subscribers.LOOKUPS)):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    before = homes.acquire_all_homes(spark, folder).count()
    os.unlink(tmp_path / "properties_2017.parquet")
    register = spark.read.parquet(f"{small_dir}/properties_2017.parquet")
    register.where(F.col("parcelid") % 2 == 0).write.parquet(str(tmp_path / "properties_2017.parquet"))
    report = {r["extract"]: r for r in overview.refresh_extracts(spark, folder).collect()}
    after = homes.acquire_all_homes(spark, folder)
    assert after.count() == report["acquire_all_homes"]["n_rows"] < before
    assert report["acquire_all_homes"]["complete_rows"] == after.na.drop().count()
    assert report["acquire_subscribers"]["n_columns"] == 24
