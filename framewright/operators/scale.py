"""Scalers with a fit step (one aggregate) and a native transform.

Linear scalers share one model, ``(x - centre) / scale``, with a zero scale
replaced by 1.  Fitting ignores missing values and transforming keeps them.

* min-max: centre = min, scale = max - min
* standard: centre = mean, scale = population standard deviation
* robust: centre = median, scale = q3 - q1 (exact quantiles)

The quantile transform maps values through the empirical distribution:
``min(1000, n)`` exact landmarks, linear interpolation between distinct
landmarks, the midpoint probability on a run of tied landmarks, 0 and 1 at
the ends.  The normal variant applies the inverse normal CDF to the clipped
uniform value.  Landmark lookup is a JVM binary search (``Bucketizer``)
followed by array element access, so no Python runs per row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewright.functions.columns import as_double, col, double_array, require_columns
from framewright.functions.normal import with_norm_ppf
from framewright.operators.quantiles import exact_order_statistics, interpolate, ranks_for, ranks_of_counts, select_ranks

BOUNDS_THRESHOLD = 1e-7
ROBUST_PROBS = (0.25, 0.5, 0.75)
CLIP_LOW, CLIP_HIGH = 1e-7, 1 - 1e-7


@dataclass(frozen=True)
class LinearScaler:
    """``(x - centre) / scale`` per column."""

    centre: Mapping[str, float | None]
    scale: Mapping[str, float | None]

    def only(self, column: str) -> LinearScaler:
        """The scaler of one column."""
        return LinearScaler({column: self.centre[column]}, {column: self.scale[column]})

    def transform(self, df: DataFrame, suffix: str = "_scaled", keep: Sequence[str] = ()) -> DataFrame:
        """Scaled columns named ``column + suffix`` beside the ``keep`` columns."""
        exprs = [
            ((as_double(col(c)) - F.lit(self.centre[c])) / F.lit(self.scale[c])).alias(c + suffix)
            for c in self.centre
        ]
        return df.select(*[col(k) for k in keep], *exprs)

    def with_scaled(self, df: DataFrame, suffix: str = "_scaled") -> DataFrame:
        """All columns of ``df`` plus the scaled columns."""
        return df.withColumns(
            {c + suffix: (as_double(col(c)) - F.lit(self.centre[c])) / F.lit(self.scale[c]) for c in self.centre}
        )

    def inverse(self, df: DataFrame, suffix: str = "_scaled", out_suffix: str = "_restored",
                keep: Sequence[str] = ()) -> DataFrame:
        """Back to original units: ``z * scale + centre``."""
        exprs = [
            (col(c + suffix) * F.lit(self.scale[c]) + F.lit(self.centre[c])).alias(c + out_suffix)
            for c in self.centre
        ]
        return df.select(*[col(k) for k in keep], *exprs)


def _nonzero(v: float | None) -> float | None:
    if v is None:
        return None
    return 1.0 if v == 0 else float(v)


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> LinearScaler:
    require_columns(df, columns)
    aggs = []
    for c in columns:
        aggs += [F.min(as_double(col(c))).alias(f"lo{c}"), F.max(as_double(col(c))).alias(f"hi{c}")]
    r = df.agg(*aggs).first()
    centre = {c: r[f"lo{c}"] for c in columns}
    scale = {c: _nonzero(None if r[f"lo{c}"] is None else r[f"hi{c}"] - r[f"lo{c}"]) for c in columns}
    return LinearScaler(centre, scale)


def fit_standard(df: DataFrame, columns: Sequence[str]) -> LinearScaler:
    require_columns(df, columns)
    aggs = []
    for c in columns:
        aggs += [F.avg(as_double(col(c))).alias(f"m{c}"), F.stddev_pop(as_double(col(c))).alias(f"s{c}")]
    r = df.agg(*aggs).first()
    return LinearScaler({c: r[f"m{c}"] for c in columns}, {c: _nonzero(r[f"s{c}"]) for c in columns})


def fit_robust(df: DataFrame, columns: Sequence[str]) -> LinearScaler:
    """Median and interquartile range, exact and linearly interpolated."""
    require_columns(df, columns)
    return _robust_model(select_ranks(df, columns, lambda m: ranks_for(m, ROBUST_PROBS)))


@dataclass(frozen=True)
class QuantileScaler:
    """Landmarks ``(values, probabilities)`` per column of the empirical distribution."""

    landmarks: Mapping[str, tuple[list[float], list[float]]]

    def only(self, column: str) -> QuantileScaler:
        """The scaler of one column."""
        return QuantileScaler({column: self.landmarks[column]})

    def _uniform(self, df: DataFrame, c: str, out: str) -> DataFrame:
        values, probs = self.landmarks[c]
        if not values:
            return df.withColumn(out, F.lit(None).cast("double"))
        pmin: dict[float, float] = {}
        pmax: dict[float, float] = {}
        for x, p in zip(values, probs):
            pmin[x] = min(p, pmin.get(x, p))
            pmax[x] = max(p, pmax.get(x, p))
        distinct = sorted(pmin)
        u = double_array(distinct)
        lo_p = double_array(pmin[v] for v in distinct)
        hi_p = double_array(pmax[v] for v in distinct)
        mid = double_array((pmin[v] + pmax[v]) / 2 for v in distinct)
        x_name, b_name = f"__x_{out}", f"__b_{out}"
        x = as_double(col(c))
        staged = df.withColumn(x_name, F.coalesce(x, F.lit(math.nan)))
        staged = Bucketizer(
            splits=[-math.inf, *distinct, math.inf], inputCol=x_name, outputCol=b_name, handleInvalid="keep"
        ).transform(staged)
        # Each landmark array enters the plan once, as a column, and is then read by position.
        arrays = {f"__u_{out}": u, f"__lo_{out}": lo_p, f"__hi_{out}": hi_p, f"__mid_{out}": mid}
        staged = staged.withColumns(arrays)
        b = F.col(b_name).cast("int")  # 1-based index of the largest landmark <= x
        k = len(distinct)
        # Clamped to the array, since NULL inputs (bucketed as NaN past the end) are looked up too.
        at, after = F.least(F.greatest(b, F.lit(1)), F.lit(k)), F.least(b + 1, F.lit(k))
        picks = {
            f"__ub_{out}": F.element_at(F.col(f"__u_{out}"), at),
            f"__un_{out}": F.element_at(F.col(f"__u_{out}"), after),
            f"__plo_{out}": F.element_at(F.col(f"__lo_{out}"), after),
            f"__phi_{out}": F.element_at(F.col(f"__hi_{out}"), at),
            f"__pmid_{out}": F.element_at(F.col(f"__mid_{out}"), at),
        }
        staged = staged.withColumns(picks)
        xv, u_b, u_next = F.col(x_name), F.col(f"__ub_{out}"), F.col(f"__un_{out}")
        slope_num = F.col(f"__plo_{out}") - F.col(f"__phi_{out}")
        inner = F.when(xv == u_b, F.col(f"__pmid_{out}")).otherwise(
            F.col(f"__phi_{out}") + (xv - u_b) / (u_next - u_b) * slope_num
        )
        value = (
            F.when(xv < F.lit(distinct[0] + BOUNDS_THRESHOLD), F.lit(0.0))
            .when(xv > F.lit(distinct[-1] - BOUNDS_THRESHOLD), F.lit(1.0))
            .otherwise(inner)
        )
        return staged.withColumn(out, F.when(x.isNotNull(), value)).drop(x_name, b_name, *arrays, *picks)

    @staticmethod
    def with_normal(df: DataFrame, uniform: str, output: str) -> DataFrame:
        """Add the standard-normal output from the uniform one: clipped, then the inverse normal CDF; NULL stays NULL.

        ``greatest`` and ``least`` skip NULL arguments, so the NULL test comes first.
        """
        clipped = F.least(F.greatest(F.col(uniform), F.lit(CLIP_LOW)), F.lit(CLIP_HIGH))
        return with_norm_ppf(df, F.when(F.col(uniform).isNotNull(), clipped), output)

    def transform(self, df: DataFrame, output: str = "uniform", keep: Sequence[str] = ()) -> DataFrame:
        """Columns ``column_uniform`` in [0, 1], or ``column_normal`` on the standard normal scale."""
        out = df
        names = []
        for c in self.landmarks:
            name = f"{c}_{output}"
            out = self._uniform(out, c, name)
            if output == "normal":
                out = self.with_normal(out, name, name)
            elif output != "uniform":
                raise ValueError("output must be 'uniform' or 'normal'")
            names.append(name)
        return out.select(*[col(k) for k in keep], *[F.col(n) for n in names])


def _landmark_probs(m: int, n_quantiles: int) -> list[float]:
    k = min(n_quantiles, m)
    return [0.0] if k == 1 else [i / (k - 1) for i in range(k)]


def _quantile_model(stats: dict, n_quantiles: int) -> QuantileScaler:
    landmarks = {}
    for c, (m, vals) in stats.items():
        if m == 0:
            landmarks[c] = ([], [])
            continue
        ps = _landmark_probs(m, n_quantiles)
        qs = [interpolate(m, vals, p) for p in ps]
        # Interpolation can break monotonicity by one ulp; keep landmarks sorted.
        for i in range(1, len(qs)):
            qs[i] = max(qs[i], qs[i - 1])
        landmarks[c] = (qs, ps)
    return QuantileScaler(landmarks)


def _robust_model(stats: dict) -> LinearScaler:
    centre, scale = {}, {}
    for c, (m, vals) in stats.items():
        q1, q2, q3 = (interpolate(m, vals, p) for p in ROBUST_PROBS)
        centre[c] = q2
        scale[c] = _nonzero(None if q1 is None else q3 - q1)
    return LinearScaler(centre, scale)


def fit_quantile(df: DataFrame, columns: Sequence[str], n_quantiles: int = 1000) -> QuantileScaler:
    """Exact interpolated quantiles at ``i / (m - 1)``, ``m = min(n_quantiles, n)``, from every row."""
    require_columns(df, columns)
    stats = exact_order_statistics(df, columns, lambda m: ranks_for(m, _landmark_probs(m, n_quantiles)))
    return _quantile_model(stats, n_quantiles)


def fit_from_counts(
    counts: DataFrame, columns: Sequence[str], n_quantiles: int = 1000
) -> tuple[LinearScaler, LinearScaler, LinearScaler, QuantileScaler]:
    """The min-max, standard, robust and quantile scalers from the ``sorted_counts`` of the columns."""
    n, value = F.col("n"), F.col("value")
    ranges = {r["stream"]: r for r in counts.groupBy("stream").agg(
        F.min(value).alias("low"), F.max(value).alias("high"), (F.sum(value * n) / F.sum(n)).alias("mean")
    ).collect()}
    low, high, mean = ({c: ranges[i][name] if i in ranges else None for i, c in enumerate(columns)} for name in ("low", "high", "mean"))
    centre = F.array(*[F.lit(mean[c]).cast("double") for c in columns])[F.col("stream")]
    spread = dict(map(tuple, counts.groupBy("stream").agg(F.sqrt(F.sum((value - centre) ** 2 * n) / F.sum(n))).collect()))
    stats = ranks_of_counts(counts, columns, lambda m: ranks_for(m, [*ROBUST_PROBS, *_landmark_probs(m, n_quantiles)]))
    minmax = LinearScaler(low, {c: _nonzero(None if low[c] is None else high[c] - low[c]) for c in columns})
    standard = LinearScaler(mean, {c: _nonzero(spread.get(i)) for i, c in enumerate(columns)})
    return minmax, standard, _robust_model(stats), _quantile_model(stats, n_quantiles)
