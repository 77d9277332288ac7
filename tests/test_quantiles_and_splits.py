"""Exact quantiles and exact-size splits against brute force on rows the tests build."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from framewright.functions.columns import row_hash
from framewright.operators.quantiles import exact_order_statistics, exact_quantiles, grouped_quantile_frame
from framewright.operators.split import assign_split, split_shapes, split_sizes
from quotas import share_quota

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _values(seed: int = 1) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    # Spread values, one heavy repeated value, small integers and NULLs.
    x = np.concatenate([rng.normal(size=3000), np.full(2500, 3.0), rng.integers(0, 5, 500).astype(float)])
    pdf = pd.DataFrame({"x": x, "g": rng.integers(0, 3, len(x)).astype(str)})
    pdf.loc[::7, "x"] = np.nan
    return pdf


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_quantiles_match_linear_interpolation(spark, coalesce):
    # Without merging, the sorted values span several partitions; results must not depend on it.
    pdf = _values()
    df = spark.createDataFrame(pdf).repartition(5)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, coalesce)
    try:
        got = [r["value"] for r in exact_quantiles(df, ["x"], PROBS)]
    finally:
        spark.conf.set(key, before)
    want = pdf.x.quantile(PROBS).to_numpy()
    np.testing.assert_allclose(got, want, rtol=0, atol=1e-12)


def test_grouped_quantiles_with_repeated_values(spark):
    pdf = _values(2)
    df = spark.createDataFrame(pdf).repartition(4)
    res = {r["g"]: r for r in grouped_quantile_frame(df, "g", "x", PROBS).collect()}
    for g, part in pdf.groupby("g"):
        got = [res[g][f"q{i}"] for i in range(len(PROBS))]
        np.testing.assert_allclose(got, part.x.quantile(PROBS).to_numpy(), rtol=0, atol=1e-12)


def test_quantiles_of_tiny_and_empty_columns(spark):
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert [r["value"] for r in exact_quantiles(small, ["x"], [0.25, 0.5, 0.75])] == [1.75, 2.5, 3.25]
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r["value"] for r in exact_quantiles(empty, ["x"], [0.5])] == [None]
    nan = spark.createDataFrame([(float("nan"),), (1.0,), (5.0,)], "x double")
    assert [r["value"] for r in exact_quantiles(nan, ["x"], [0.5])] == [3.0]


def test_split_sizes_follow_the_two_stage_rule():
    assert split_sizes(100) == (56, 24, 20)
    assert split_sizes(7) == (3, 2, 2)
    assert split_sizes(1) == (0, 0, 1)
    assert split_sizes(0) == (0, 0, 0)


def test_share_quota_is_proportional_and_complete():
    q = share_quota(10, {"a": 5, "b": 3, "c": 2})
    assert sum(q.values()) == 10 and q == {"a": 5, "b": 3, "c": 2}
    q = share_quota(3, {"No": 7, "Yes": 3})
    assert q == {"No": 2, "Yes": 1}


def test_split_has_exact_sizes_and_ignores_layout(spark):
    df = spark.range(0, 1003).withColumn("v", F.col("id") * 2)
    a = assign_split(df, ["id"]).select("id", "split")
    b = assign_split(df.repartition(7), ["id"]).select("id", "split")
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    train, validate, test = split_sizes(1003)
    assert counts == {"train": train, "validate": validate, "test": test}
    diff = a.join(b.withColumnRenamed("split", "s2"), "id").where(F.col("split") != F.col("s2")).count()
    assert diff == 0
    shapes = {r["split"]: (r["n_rows"], r["n_columns"]) for r in split_shapes(assign_split(df, ["id"])).collect()}
    assert shapes == {"train": (train, 2), "validate": (validate, 2), "test": (test, 2)}


def test_split_of_repeated_rows_still_has_exact_sizes(spark):
    # A third of the rows are copies of one row; copies share a hash and are cut by rank.
    rows = [(i, float(i)) for i in range(200)] + [(999, 1.0)] * 100
    df = spark.createDataFrame(rows, "k long, v double").repartition(3)
    out = assign_split(df, ["k", "v"])
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    train, validate, test = split_sizes(300)
    assert counts == {"train": train, "validate": validate, "test": test}
    assert out.count() == 300


def test_stratified_split_keeps_class_shares(spark):
    rows = [(i, "Yes" if i % 4 == 0 else "No") for i in range(400)] + [(1000, None), (1001, None)]
    df = spark.createDataFrame(rows, "id long, churn string")
    out = assign_split(df, ["id"], stratify="churn")
    got = {(r["churn"], r["split"]): r["count"] for r in out.groupBy("churn", "split").count().collect()}
    train, validate, test = split_sizes(402)
    tests = share_quota(test, {"Yes": 100, "No": 300, None: 2})
    vals = share_quota(validate, {k: c - tests[k] for k, c in {"Yes": 100, "No": 300, None: 2}.items()})
    for cls, total in {"Yes": 100, "No": 300, None: 2}.items():
        assert got.get((cls, "test"), 0) == tests[cls]
        assert got.get((cls, "validate"), 0) == vals[cls]
        assert got.get((cls, "train"), 0) == total - tests[cls] - vals[cls]


@pytest.mark.parametrize("seed", [1, 123])
def test_split_depends_on_seed_only_through_the_hash(spark, seed):
    df = spark.range(0, 50)
    first = {r["id"]: r["split"] for r in assign_split(df, ["id"], seed=seed).collect()}
    again = {r["id"]: r["split"] for r in assign_split(df.coalesce(1), ["id"], seed=seed).collect()}
    assert first == again


def test_cuts_inside_a_copy_group_spread_over_partitions(spark):
    # 400 copies of one key across four partitions: both cuts fall inside the copy group.
    rows = [(7, "same")] * 400 + [(i, f"k{i}") for i in range(10)]
    df = spark.createDataFrame(rows, "k long, t string").repartition(4)
    for stratify in (None, "t"):
        out = assign_split(df, ["k", "t"], stratify=stratify)
        got = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
        if stratify is None:
            train, validate, test = split_sizes(410)
            assert got == {"train": train, "validate": validate, "test": test}
        copies = {r["split"]: r["count"] for r in out.where("t = 'same'").groupBy("split").count().collect()}
        assert sum(copies.values()) == 400
        if stratify is None:
            assert len(copies) == 3
        assert out.count() == 410


def test_every_rank_of_several_columns(spark):
    pdf = _values(3)
    pdf["y"] = -pdf.x.fillna(1.0)
    pdf["none"] = np.nan
    stats = exact_order_statistics(spark.createDataFrame(pdf).repartition(3), ["x", "none", "y"], range)
    for c in ("x", "none", "y"):
        want = np.sort(pdf[c].dropna().to_numpy())
        n, values = stats[c]
        assert n == len(want)
        np.testing.assert_array_equal([values[i] for i in range(n)], want)


def test_grouped_quantile_frame_splits_a_hot_group_over_partitions(spark):
    rng = np.random.default_rng(13)
    g = np.concatenate([np.full(3000, "hot"), rng.choice(["a", "b", "c"], 3000)])
    pdf = pd.DataFrame({"g": g, "v": rng.normal(size=6000)})
    df = spark.createDataFrame(pdf)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep the eight sorted partitions, so the hot group spans several
    try:
        got = {r["g"]: r for r in grouped_quantile_frame(df, "g", "v", PROBS).collect()}
    finally:
        spark.conf.set(key, before)
    for level, part in pdf.groupby("g"):
        r = got[level]
        assert r["n"] == len(part)
        got_q = [r[f"q{i}"] for i in range(len(PROBS))]
        np.testing.assert_allclose(got_q, part.v.quantile(PROBS).to_numpy(), rtol=0, atol=1e-12)


def test_many_class_split_equals_ranks_by_hash(spark):
    # Forty classes and NULL, one class holding a third of the rows.
    rng = np.random.default_rng(14)
    cls = np.concatenate([np.full(700, "hot"), rng.choice([f"c{i:02d}" for i in range(39)], 1400)])
    df = spark.createDataFrame([(i, str(c)) for i, c in enumerate(cls)] + [(9999, None)], "id long, cls string")
    got = {r["id"]: r["split"] for r in assign_split(df.repartition(5), ["id"], stratify="cls").collect()}
    members = {}
    for r in df.withColumn("u", F.shiftrightunsigned(row_hash(123, F.col("id")), 11)).orderBy("u").collect():
        members.setdefault(r["cls"], []).append(r["id"])
    counts = {c: len(ids) for c, ids in members.items()}
    _train, validate, test = split_sizes(len(got))
    tests = share_quota(test, counts)
    vals = share_quota(validate, {c: n - tests[c] for c, n in counts.items()})
    want = {}
    for c, ids in members.items():
        for at, i in enumerate(ids):
            want[i] = "test" if at < tests[c] else "validate" if at < tests[c] + vals[c] else "train"
    assert got == want


@pytest.mark.parametrize("stratify", [None, "c"])
def test_split_of_empty_and_tiny_frames(spark, stratify):
    for rows, want in (([], {}), ([(1, "a")], {"test": 1}), ([(1, "a"), (2, None)], {"test": 1, "validate": 1})):
        df = spark.createDataFrame(rows, "id long, c string")
        out = assign_split(df, ["id"], stratify=stratify)
        got = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
        if stratify is None or not rows:
            assert got == want
        else:
            assert sum(got.values()) == len(rows)
