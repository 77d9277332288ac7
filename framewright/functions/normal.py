"""Standard normal quantile function as a native Column expression.

Spark has no inverse normal CDF.  This is Wichura's algorithm AS 241
(PPND16, Applied Statistics 37, 1988), accurate to about 1e-16, written with
Column arithmetic so it runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coefficients of AS 241 (PPND16), as published.
# Central region |p - 0.5| <= 0.425: numerator A, denominator B.
A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
     1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
     3.3430575583588128105e4, 2.5090809287301226727e3]
B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
     2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
     5.2264952788528545610e3]
# Intermediate tail, r <= 5: numerator C, denominator D.
C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
     3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
     2.27238449892691845833e-2, 7.74545014278341407640e-4]
D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
     1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
     1.05075007164441684324e-9]
# Far tail, r > 5: numerator E, denominator F.
E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
     2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
     2.71155556874348757815e-5, 2.01033439929228813265e-7]
F_ = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coeffs: list[float], x: Column) -> Column:
    """Horner evaluation of sum(coeffs[i] * x**i)."""
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def _quantile(p: Column, q: Column, r_central: Column, r_tail: Column) -> Column:
    central = q * _poly(A, r_central) / _poly(B, r_central)
    mid = _poly(C, r_tail - F.lit(1.6)) / _poly(D, r_tail - F.lit(1.6))
    far = _poly(E, r_tail - F.lit(5.0)) / _poly(F_, r_tail - F.lit(5.0))
    tail = F.when(r_tail <= F.lit(5.0), mid).otherwise(far)
    signed_tail = F.when(q < F.lit(0.0), -tail).otherwise(tail)
    value = F.when(F.abs(q) <= F.lit(0.425), central).otherwise(signed_tail)
    return F.when((p > F.lit(0.0)) & (p < F.lit(1.0)), value)


def _arguments(p: Column) -> tuple[Column, Column, Column]:
    q = p - F.lit(0.5)
    return q, F.lit(0.180625) - q * q, F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))


def norm_ppf(p: Column) -> Column:
    """Quantile of the standard normal distribution; NULL outside (0, 1).

    The formula names its argument some seventy times, and generated code
    repeats it as often, so ``p`` should be a plain column.
    """
    p = p.cast("double")
    return _quantile(p, *_arguments(p))


def with_norm_ppf(df: DataFrame, p: Column, output: str) -> DataFrame:
    """Add ``norm_ppf`` of any expression as a column, computing its arguments once per row."""
    names = [f"__{part}_{output}" for part in ("p", "q", "central", "tail")]
    staged = df.withColumn(names[0], p.cast("double"))
    staged = staged.withColumns(dict(zip(names[1:], _arguments(F.col(names[0])))))
    return staged.withColumn(output, _quantile(*map(F.col, names))).drop(*names)
