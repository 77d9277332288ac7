"""Property tests: generated inputs against brute force."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from framewright.operators.quantiles import exact_quantiles
from framewright.operators.split import split_sizes
from quotas import share_quota

values = st.lists(
    st.one_of(
        st.none(),
        st.just(float("nan")),
        st.sampled_from([0.0, -0.0, 1.0, 2.5]),  # repeats
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    ),
    min_size=0,
    max_size=60,
)
probabilities = st.lists(st.floats(min_value=0.0, max_value=1.0), min_size=1, max_size=4)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, ps=probabilities, parts=st.sampled_from([1, 3]))
def test_exact_quantiles_equal_numpy(spark, xs, ps, parts):
    df = spark.createDataFrame([(x,) for x in xs], "x double").repartition(parts)
    got = [r["value"] for r in exact_quantiles(df, ["x"], ps)]
    clean = np.array([x for x in xs if x is not None and not math.isnan(x)], dtype=float)
    for p, g in zip(ps, got):
        if clean.size == 0:
            assert g is None
        else:
            want = float(np.quantile(clean, p))
            assert math.isclose(g, want, rel_tol=1e-12, abs_tol=1e-9), (p, g, want)


@given(n=st.integers(min_value=0, max_value=10**12))
def test_split_sizes_add_up_and_follow_the_shares(n):
    train, validate, test = split_sizes(n)
    assert train + validate + test == n and min(train, validate, test) >= 0
    assert test == -(-n * 2 // 10)  # ceil(0.2 n) in integers
    assert validate == -(-(n - test) * 3 // 10)


@given(total=st.integers(min_value=0, max_value=10**6),
       counts=st.dictionaries(st.one_of(st.none(), st.text(max_size=3)), st.integers(min_value=1, max_value=10**6),
                              min_size=1, max_size=6))
def test_share_quota_is_complete_and_proportional(total, counts):
    n = sum(counts.values())
    total = min(total, n)
    quota = share_quota(total, counts)
    assert sum(quota.values()) == total
    for k, c in counts.items():
        exact = total * c / n
        assert math.floor(exact) <= quota[k] <= math.floor(exact) + 1
