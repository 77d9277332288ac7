"""Splits after a shuffle, collinear least squares, absent levels and repeated writes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from framewright.operators import split
from framewright.operators.encode import fit_levels
from framewright.operators.linear import fit_ols
from framewright.plans import bills, homes, subscribers
from framewright.session import output_path


def test_split_keeps_every_row_of_a_shuffled_frame(spark):
    left = spark.range(60_000).select("id", F.when(F.col("id") % 2 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"))
    joined = left.hint("merge").join(spark.range(60_000).hint("merge"), "id").repartition("k")
    got = dict(map(tuple, split.assign_split(joined.select("k"), ["k"], seed=123).groupBy("split").count().collect()))
    assert sum(got.values()) == 60_000
    assert got[split.TEST] == 12_000


@pytest.mark.parametrize("case", ["constant", "repeated", "units"])
def test_collinear_features_get_the_smallest_solution(spark, case):
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=200), draw.normal(size=200)
    x = {
        "constant": np.stack([a, np.full(200, 2016.0), b], 1),
        "repeated": np.stack([a, a, b], 1),
        "units": np.stack([a, np.full(200, 5.0), b * 1e6 + 1e7], 1),
    }[case]
    y = 3 * a - 2 * b + draw.normal(size=200) / 10
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "p double, q double, r double, y double")
    model = fit_ols(df, "y", ["p", "q", "r"])
    want = np.linalg.pinv(x - x.mean(0), rcond=1e-12) @ (y - y.mean())
    assert np.allclose(list(model.coefficients.values()), want, rtol=1e-6, atol=1e-10)


def test_indicators_are_named_by_their_level(spark, small_dir):
    accounts = subscribers.acquire_subscribers(spark, small_dir).where("multiple_lines != 'No phone service'")
    cleaned = subscribers.clean_accounts(accounts)
    assert "no_phone_service" not in cleaned.columns
    assert cleaned.where("has_multiple_lines = 1").count() == accounts.where("multiple_lines = 'Yes'").count() > 0


def test_columns_may_have_many_levels(spark):
    assert len(fit_levels(spark.range(1500).select(F.col("id").cast("string").alias("c")), ["c"])["c"]) == 1500


def test_second_sink_run_replaces_the_first(spark, small_dir):
    first = set(subscribers.csv_sink(spark, small_dir).inputFiles())
    second = subscribers.csv_sink(spark, small_dir)
    assert second.count() == spark.read.parquet(f"{small_dir}/customers.parquet").count()
    assert not first & set(second.inputFiles())


def test_fitted_ends_of_a_constant_column(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/bills.parquet").withColumn("tip", F.lit(3.0)).write.parquet(f"{tmp_path}/bills.parquet")
    bills.scale_splits(spark, str(tmp_path)).count()
    fitted = spark.read.parquet(output_path(spark, str(tmp_path), "scale_splits", "fitted", "*")).where("column_name = 'tip'")
    assert [(r.min_value, r.max_value) for r in fitted.collect()] == [(3.0, 3.0)]


def test_log_error_by_county(spark, small_dir, matches_sql):
    matches_sql(homes.logerror_by_county(spark, small_dir), homes.LOGERROR_BY_COUNTY_SQL, small_dir)


def test_residuals_by_bill_sum_to_zero(spark, small_dir):
    rows = bills.residuals_by_bill(spark, small_dir).collect()
    assert len(rows) == 20
    assert abs(sum(r.n * (r.mean_residual or 0) for r in rows)) < 1e-6
