"""Regression error metrics, each computed in a single aggregate.

``y`` is the actual value and ``yhat`` the prediction, both columns of one
frame.  ``n`` counts every evaluated row, missing values included; sums skip
rows where an operand is missing; ``ybar`` is the mean of the evaluated
rows' actual values (not of a training set).

* SSE = sum (y - yhat)^2, MSE = SSE / n, RMSE = sqrt(MSE)
* ESS = sum (yhat - ybar)^2 = count(yhat) (var_pop(yhat) + (mean(yhat) - ybar)^2)
* TSS = sum (y - ybar)^2 = count(y) var_pop(y)
* R^2 explained = ESS / TSS; R^2 standard = 1 - SSE / TSS
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewright.functions.columns import as_double, col

# A model beats the mean only when its RMSE is lower by more than this relative margin.
RELATIVE_MARGIN = 1e-12


def residuals(df: DataFrame, y: str, yhat: str, output: str = "residual") -> DataFrame:
    """Add ``y - yhat`` (actual minus predicted)."""
    return df.withColumn(output, as_double(col(y)) - as_double(col(yhat)))


def _error_columns(y: Column, yhat: Column) -> dict[str, Column]:
    ybar = F.avg(y)
    n = F.count(F.lit(1))
    sse = F.sum((y - yhat) * (y - yhat))
    ess = F.count(yhat) * (F.var_pop(yhat) + (F.avg(yhat) - ybar) * (F.avg(yhat) - ybar))
    tss = F.count(y) * F.var_pop(y)
    mse = F.try_divide(sse, n)
    return {"n": n, "sse": sse, "ess": ess, "tss": tss, "mse": mse, "rmse": F.sqrt(mse),
            "baseline_mse": F.try_divide(tss, n), "baseline_rmse": F.sqrt(F.try_divide(tss, n))}


def error_summary(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """One row with every model and baseline figure, from one aggregate."""
    cols = _error_columns(as_double(col(y)), as_double(col(yhat)))
    return df.agg(*[c.alias(k) for k, c in cols.items()])


def beats(model: Column, baseline: Column) -> Column:
    """Strictly lower error, beyond a relative margin."""
    return F.coalesce((baseline - model) > F.lit(RELATIVE_MARGIN) * F.abs(baseline), F.lit(False))


def regression_errors(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """One row ``(n, sse, ess, tss, mse, rmse)``."""
    return error_summary(df, y, yhat).select("n", "sse", "ess", "tss", "mse", "rmse")


def r2_scores(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """One row ``(r2_explained, r2_standard)``; NULL when TSS is 0 or missing."""
    s = error_summary(df, y, yhat)
    tss = F.when(F.col("tss") != 0, F.col("tss"))
    return s.select(
        F.try_divide(F.col("ess"), tss).alias("r2_explained"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), tss)).alias("r2_standard"),
    )


def baseline_mean_errors(df: DataFrame, y: str) -> DataFrame:
    """One row ``(n, sse, mse, rmse)`` of always predicting the mean of ``y``."""
    ys = as_double(col(y))
    n = F.count(F.lit(1))
    sse = F.count(ys) * F.var_pop(ys)
    return df.agg(n.alias("n"), sse.alias("sse")).select(
        "n", "sse", F.try_divide(F.col("sse"), F.col("n")).alias("mse"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("n"))).alias("rmse"),
    )


def better_than_baseline(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """One row ``(model_rmse, baseline_rmse, beats)``."""
    s = error_summary(df, y, yhat)
    return s.select(
        F.col("rmse").alias("model_rmse"),
        F.col("baseline_rmse"),
        beats(F.col("rmse"), F.col("baseline_rmse")).alias("beats"),
    )


def baseline_comparison(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """Rows SSE, MSE, RMSE: ``(metric, model_error, baseline_error, beats_baseline)``."""
    s = error_summary(df, y, yhat)
    items = [
        F.struct(F.lit(name).alias("metric"), F.col(m).alias("model_error"), F.col(b).alias("baseline_error"),
                 beats(F.col(m), F.col(b)).alias("beats_baseline"))
        for name, m, b in (("SSE", "sse", "tss"), ("MSE", "mse", "baseline_mse"), ("RMSE", "rmse", "baseline_rmse"))
    ]
    return s.select(F.inline(F.array(*items)))


def baseline_predict(df: DataFrame, y: str, output: str = "baseline") -> DataFrame:
    """Add the mean of ``y`` as a constant prediction, its residual and squared residual.

    The mean is one aggregate value and enters the projection as a literal.
    """
    mean = df.agg(F.avg(as_double(col(y)))).first()[0]
    out = df.withColumn(output, F.lit(mean).cast("double"))
    resid = as_double(col(y)) - F.col(output)
    return out.withColumn("residual", resid).withColumn("residual_sq", F.col("residual") * F.col("residual"))
