"""Feature selection from one moments aggregate.

* ``f_scores``: univariate regression F statistic ``r^2 / (1 - r^2) (n - 2)``.
* ``select_kbest``: the k highest scores; +Infinity first, undefined scores
  last, ties to the later feature; names reported in input order.
* ``rfe``: recursive elimination, refitting least squares and dropping the
  feature with the smallest absolute coefficient (ties: the earlier one)
  until k remain.  Every refit reuses the same covariance matrix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from framewright.operators.linear import Moments, moments, solve


def f_score_rows(m: Moments, target: str, features: Sequence[str]) -> list[dict]:
    """One dict per feature: feature, position, n, r, score."""
    iy = m.index(target)
    out = []
    for pos, f in enumerate(features, start=1):
        i = m.index(f)
        vx, vy, cxy = float(m.cov[i, i]), float(m.cov[iy, iy]), float(m.cov[i, iy])
        r = None
        score = None
        if m.n > 0 and vx > 0 and vy > 0 and not math.isnan(vx + vy + cxy):
            r = max(-1.0, min(1.0, cxy / math.sqrt(vx * vy)))
            score = math.inf if abs(r) == 1.0 else r * r / (1 - r * r) * (m.n - 2)
        out.append({"feature": f, "position": pos, "n": m.n, "r": r, "score": score})
    return out


def kbest(rows: list[dict], k: int) -> list[dict]:
    """The k best score rows, returned in input order."""
    def key(row):
        s = row["score"]
        return (0, 0.0, row["position"]) if s is None else (1, s, row["position"])

    chosen = sorted(rows, key=key)[-k:] if k > 0 else []
    return sorted(chosen, key=lambda r: r["position"])


def rfe_ranking(m: Moments, target: str, features: Sequence[str], k: int) -> dict[str, int]:
    """Ranking per feature: 1 for the kept ones, larger for earlier removals.  Without rows all coefficients count as zero."""
    remaining = list(features)
    ranking = {f: 1 for f in features}
    removed = []
    while len(remaining) > k:
        model = solve(m, target, remaining)
        weakest = min(remaining, key=lambda f: (abs(model.coefficients[f] or 0.0), remaining.index(f)))
        removed.append(weakest)
        remaining.remove(weakest)
    for i, f in enumerate(reversed(removed)):
        ranking[f] = i + 2
    return ranking


def f_scores(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """``(feature, position, n, r, score)`` over rows with the target and all features present."""
    m = moments(df, [*features, target])
    rows = f_score_rows(m, target, features)
    return _frame(df.sparkSession, rows, "feature string, position int, n bigint, r double, score double")


def select_kbest(df: DataFrame, target: str, features: Sequence[str], k: int) -> DataFrame:
    """``(feature, position, score)`` of the k features with the highest F scores."""
    m = moments(df, [*features, target])
    rows = kbest(f_score_rows(m, target, features), k)
    return _frame(df.sparkSession, [{x: r[x] for x in ("feature", "position", "score")} for r in rows],
                  "feature string, position int, score double")


def rfe(df: DataFrame, target: str, features: Sequence[str], k: int) -> DataFrame:
    """``(feature, ranking, selected)`` of recursive feature elimination down to k features."""
    m = moments(df, [*features, target])
    ranking = rfe_ranking(m, target, features, k)
    rows = [{"feature": f, "ranking": ranking[f], "selected": ranking[f] == 1} for f in features]
    return _frame(df.sparkSession, rows, "feature string, ranking bigint, selected boolean")


def _frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = [s.strip().split(" ")[0] for s in schema.split(",")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)
