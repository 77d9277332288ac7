"""Profiles and chart summaries against pandas and NumPy on rows the tests build."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from framewright.operators import profile, summaries


def _frame(spark):
    pdf = pd.DataFrame(
        {
            "k": range(12),
            "n": [1.0, 2.0, 2.0, None, 5.0, 5.0, 5.0, 2.0, 9.0, None, 1.0, 1.0],
            "t": ["a", "b", "b", None, "", " a", "a", "a", "b", None, "c", "c"],
        }
    )
    schema = "k long, n double, t string"
    return pdf, spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None).values.tolist(), schema)


def test_profile_table_matches_pandas(spark):
    pdf, df = _frame(spark)
    got = {r["column_name"]: r for r in profile.profile_table(df).collect()}
    for c in pdf.columns:
        s = pdf[c]
        r = got[c]
        assert r["non_null"] == s.notna().sum() and r["null_count"] == s.isna().sum()
        assert r["n_distinct"] == s.nunique()
    assert got["n"]["min_value"] == 1.0 and got["n"]["max_value"] == 9.0
    assert abs(got["n"]["mean"] - pdf.n.mean()) < 1e-12
    assert got["t"]["min_value"] is None and got["t"]["data_type"] == "string"


def test_null_counts_and_table_info(spark):
    pdf, df = _frame(spark)
    nulls = {r["column_name"]: r["null_count"] for r in profile.null_counts(df).collect()}
    assert nulls == {"k": 0, "n": 2, "t": 2}
    info = [(r["column_name"], r["position"], r["data_type"], r["non_null"]) for r in profile.table_info(df).collect()]
    assert sorted(info, key=lambda x: x[1]) == [("k", 1, "bigint", 12), ("n", 2, "double", 10), ("t", 3, "string", 10)]


def test_mode_keeps_every_tie(spark):
    pdf, df = _frame(spark)
    got = sorted((r["mode_value"], r["count"]) for r in profile.column_mode(df, ["n"]).collect())
    counts = pdf.n.value_counts()
    want = sorted((float(v), int(counts.max())) for v in pdf.n.mode())
    assert got == want


def test_value_counts_order_and_shares(spark):
    pdf, df = _frame(spark)
    got = [(r["value"], r["count"]) for r in profile.value_counts(df, "t").orderBy("rank").collect()]
    counts = pdf.t.value_counts()
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert got == [(k, int(v)) for k, v in want]
    shares = {r["value"]: r["share"] for r in profile.value_shares(df, "t").collect()}
    for k, v in pdf.t.value_counts(normalize=True).items():
        assert abs(shares[k] - v) < 1e-12


def test_share_and_count_where_treat_null_as_false(spark):
    pdf, df = _frame(spark)
    share = profile.share_where(df, F.col("n") > 1.5).first()[0]
    assert abs(share - (pdf.n > 1.5).mean()) < 1e-12
    assert profile.count_where(df, F.col("t") == "a").first()[0] == (pdf.t == "a").sum()


def test_corr_matrix_uses_pairwise_complete_rows(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(200, 3)), columns=["a", "b", "c"])
    pdf.loc[::9, "a"] = np.nan
    pdf.loc[::13, "c"] = np.nan
    rows = pdf.astype(object).where(pdf.notna(), None).values.tolist()
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["x"], r["y"]): r["corr"] for r in profile.corr_matrix(df, ["a", "b", "c"]).collect()}
    want = pdf.corr()
    for (x, y), v in got.items():
        assert abs(v - want.loc[x, y]) < 1e-9


def test_approximate_distinct_count_is_close(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("v"))
    got = profile.count_distinct_approx(df, ["v"], rsd=0.02).first()["n_distinct_approx"]
    assert abs(got - 5000) <= 5000 * 0.06


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(9)
    x = rng.gamma(2.0, size=500)
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double")
    got = summaries.histogram(df, "x", 12).orderBy("bin").toPandas()
    counts, edges = np.histogram(x, bins=12)
    np.testing.assert_array_equal(got["count"].to_numpy(), counts)
    np.testing.assert_allclose(got["lo"].to_numpy(), edges[:-1], rtol=1e-12)
    np.testing.assert_allclose(got["hi"].to_numpy(), edges[1:], rtol=1e-12)


def test_histogram_of_a_constant_column_has_every_bin(spark):
    df = spark.createDataFrame([(3.0,)] * 4, "x double")
    got = summaries.histogram(df, "x", 4).orderBy("bin").collect()
    assert [r["count"] for r in got] == [0, 0, 4, 0]
    assert len(got) == 4 and got[0]["lo"] == 2.5 and got[-1]["hi"] == 3.5


def test_category_points_caps_each_level(spark):
    rows = [("Sat", i, float(i)) for i in range(500)] + [("Sun", 1000 + i, 1.0) for i in range(30)] + [(None, 9, 1.0)]
    df = spark.createDataFrame(rows, "day string, k long, tip double")
    got = summaries.category_points(df, "day", "k", "tip", per_level=100).toPandas()
    assert got.groupby("day").size().to_dict() == {"Sat": 100, "Sun": 30}
    again = summaries.category_points(df.repartition(5), "day", "k", "tip", per_level=100).toPandas()
    assert sorted(got.k) == sorted(again.k)


def test_category_boxes_match_pandas(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"g": rng.choice(["x", "y"], 300), "v": rng.normal(size=300)})
    pdf.loc[::17, "v"] = 8.0  # outliers
    df = spark.createDataFrame(pdf)
    got = {r["g"]: r for r in summaries.category_boxes(df, "g", "v").collect()}
    for g, part in pdf.groupby("g"):
        r = got[g]
        q1, q3 = part.v.quantile(0.25), part.v.quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert abs(r["q1"] - q1) < 1e-12 and abs(r["q3"] - q3) < 1e-12
        assert r["n_outliers"] == ((part.v < lo) | (part.v > hi)).sum()
        assert r["whisker_high"] == part.v[part.v <= hi].max()


def test_row_numbers_in_parallel_match_one_window(spark):
    from pyspark.sql import Window

    from framewright.operators.ranking import row_numbers

    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"v": rng.permutation(3000), "c": rng.integers(0, 40, 3000)})
    df = spark.createDataFrame(pdf).repartition(6)
    order = [F.desc("c"), F.asc("v")]
    # A bound of 10 rows forces the sorted, checkpointed, per-partition numbering.
    got = row_numbers(df, order, "rank", single_task_rows=10).toPandas().sort_values("rank")
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).toPandas().sort_values("rank")
    assert got["rank"].tolist() == list(range(1, 3001))
    assert got["v"].tolist() == want["v"].tolist()


def test_scaling_histograms_edges_from_raw_extremes_match_the_data(spark, small_dir, odd_dir):
    from framewright.plans import register

    cols = ["column_name", "scaler", "stage", "bin"]
    for data_dir in (small_dir, odd_dir):
        fast = register.scaling_histograms(spark, data_dir).orderBy(*cols).collect()
        slow = register.scaling_histograms(spark, data_dir, known_extremes=False).orderBy(*cols).collect()
        assert len(fast) == len(slow) == 1100
        for a, b in zip(fast, slow):
            assert tuple(a) == tuple(b)


def test_category_boxes_with_many_groups_match_pandas(spark):
    # 60 levels, one holding a third of the rows.
    rng = np.random.default_rng(12)
    g = np.concatenate([np.full(1500, "hot"), rng.choice([f"g{i:02d}" for i in range(59)], 3000)])
    pdf = pd.DataFrame({"g": g, "v": np.round(rng.normal(size=4500), 2)})
    pdf.loc[::13, "v"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None).values.tolist(), "g string, v double")
    boxes = {r["g"]: r for r in summaries.category_boxes(df.repartition(7), "g", "v").collect()}
    assert set(boxes) == set(pdf.g)
    for level, part in pdf.dropna().groupby("g"):
        r = boxes[level]
        assert r["n"] == len(part)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert abs(r[name] - part.v.quantile(p)) < 1e-12
        q1, q3 = part.v.quantile(0.25), part.v.quantile(0.75)
        assert r["n_outliers"] == ((part.v < q1 - 1.5 * (q3 - q1)) | (part.v > q3 + 1.5 * (q3 - q1))).sum()


def test_row_numbers_in_parallel_with_nulls_and_ties(spark):
    from framewright.operators.ranking import row_numbers

    rows = [(None,)] * 5 + [(1,)] * 40 + [(i,) for i in range(2, 300)]
    df = spark.createDataFrame(rows, "v long").repartition(4)
    got = row_numbers(df, [F.asc("v")], "pos", single_task_rows=10).toPandas()
    assert sorted(got["pos"]) == list(range(1, len(rows) + 1))
    ordered = got.sort_values("pos")["v"].tolist()
    assert all(pd.isna(x) for x in ordered[:5])  # NULL first in ascending order
    rest = ordered[5:]
    assert rest == sorted(rest)


def test_pair_regressions_leave_undefined_figures_null(spark):
    rows = [(1.0, float(i), 5.0) for i in range(6)]  # x constant, z constant
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = {(r["x"], r["y"]): r for r in summaries.pair_regressions(df, ["x", "y", "z"]).collect()}
    for pair in (("x", "y"), ("x", "z")):
        r = got[pair]
        assert r["n"] == 6 and r["slope"] is None and r["intercept"] is None and r["corr"] is None
        assert r["resid_se"] is None
    r = got[("y", "z")]
    assert r["slope"] == 0.0 and r["corr"] is None and r["resid_se"] == 0.0
