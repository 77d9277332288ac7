"""Ranks selected by leading bits, stratified cut points and shared correlation sums against plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from framewright.operators.profile import corr_matrix
from framewright.operators.quantiles import ordered_bits, select_ranks
from framewright.operators.split import assign_split, split_sizes

EXTREMES = [-math.inf, -1.7e308, -2.5, -1.0, -5e-324, 0.0, 5e-324, 2.2e-308, 1.0, math.nextafter(1.0, 2.0), 2.5, 1.7e308, math.inf]


def test_bits_have_the_order_of_the_doubles(spark):
    df = spark.createDataFrame([(x,) for x in [*EXTREMES, -0.0]], "x double")
    got = {r.x: r.b for r in df.select("x", ordered_bits(df.x).alias("b")).collect()}
    assert [got[x] for x in EXTREMES] == sorted(got.values())
    assert len(set(got.values())) == len(EXTREMES)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.floats(allow_nan=False), st.sampled_from([0.0, 1.0, 1.0000000000000002])), min_size=1, max_size=60))
def test_every_rank_is_the_sorted_value(spark, xs):
    df = spark.createDataFrame([(x, None) for x in [*xs, None, math.nan]], "x double, none double").repartition(3)
    found = select_ranks(df, ["x", "none"], range)
    assert found["none"] == (0, {})
    assert found["x"] == (len(xs), dict(enumerate(sorted(xs))))


def test_stratified_sizes_with_copies_many_classes_and_nulls(spark):
    rows = [(i, f"class {i % 97}") for i in range(2000)] + [(5, "class 5")] * 700 + [(i, None) for i in range(31)] + [(1, "lone")]
    df = spark.createDataFrame(rows, "id long, label string")
    got = assign_split(df, ["id"], stratify="label").toPandas()
    assert Counter(map(tuple, got[["id", "label"]].itertuples(index=False))) == Counter(rows)
    sizes = got["split"].value_counts()
    assert (sizes["train"], sizes["validate"], sizes["test"]) == split_sizes(len(rows))
    shares = pd.crosstab(got["label"].fillna("missing"), got["split"])
    n = shares.sum(axis=1)
    assert (shares["test"] - n * sizes["test"] / len(rows)).abs().max() < 1


def test_correlations_with_missing_values_and_large_means(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=400)
    pdf = pd.DataFrame({"x": x + 1e9, "y": x * 2 + rng.normal(size=400) + 1e7, "z": rng.normal(size=400), "constant": 0.1, "none": np.nan})
    pdf.loc[::3, "y"], pdf.loc[::7, "z"], pdf.loc[5:9, "constant"] = np.nan, np.nan, np.nan
    columns = list(pdf)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None).values.tolist(), ", ".join(f"{c} double" for c in columns))
    got = {(r.x, r.y): (r.n, r["corr"]) for r in corr_matrix(df, columns).collect()}
    assert got.keys() == {(a, b) for a in columns for b in columns}
    for (a, b), (n, corr) in got.items():
        both = pdf[[a, b]].dropna() if a != b else pdf[[a]].dropna()
        assert n == len(both)
        if {a, b} & {"constant", "none"}:
            assert corr is None
        else:
            assert corr == pytest.approx(1.0 if a == b else np.corrcoef(both[a] - both[a].mean(), both[b] - both[b].mean())[0, 1], abs=1e-7)
    empty = corr_matrix(df.limit(0), ["x", "y"]).collect()
    assert sorted((r.x, r.y, r.n, r["corr"]) for r in empty) == [(a, b, 0, None) for a in "xy" for b in "xy"]
