"""Jobs over restaurant bills: features, splits, fits, error metrics and chart tables.

The bill table is the modelling playground: tip is the target and total
bill the main predictor.  Metric jobs evaluate a fixed stand-in prediction,
``0.15 * total_bill``, so their figures can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewright.functions.columns import col, safe_divide
from framewright.operators import metrics, selection, split, summaries
from framewright.operators.linear import fit_simple, moments, ols_simple as simple_fit
from framewright.operators.scale import fit_minmax
from framewright.session import read_table, run_path, save_table

# Stand-in prediction evaluated by the metric jobs: a flat 15 % tip.
STAND_IN_RATE = 0.15
SELECTOR_FEATURES = ["total_bill", "party_size", "price_per_person", "tip_percentage"]


def bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bills")


def stand_in(df: DataFrame) -> DataFrame:
    """Add ``yhat = 0.15 * total_bill``."""
    return df.withColumn("yhat", F.lit(STAND_IN_RATE) * col("total_bill"))


def with_ratios(df: DataFrame) -> DataFrame:
    """Add ``price_per_person`` and ``tip_percentage`` (a fraction); NULL on a NULL or zero divisor."""
    return df.withColumns({
        "price_per_person": safe_divide(col("total_bill"), col("party_size")),
        "tip_percentage": safe_divide(col("tip"), col("total_bill")),
    })


def _complete(df: DataFrame) -> DataFrame:
    return df.where(col("tip").isNotNull() & col("total_bill").isNotNull())


# -- features and splits -----------------------------------------------------

def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = bills(spark, data_dir).select("bill_id", "total_bill", "tip", col("size").alias("party_size"))
    return with_ratios(df)


RATIO_FEATURES_SQL = """
SELECT bill_id, total_bill, tip, size AS party_size,
       total_bill / nullif(size, 0) AS price_per_person, tip / nullif(total_bill, 0) AS tip_percentage
FROM bills
"""


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size 56/24/20 split of the bills by a seeded hash of the bill id."""
    return split.assign_split(bills(spark, data_dir).select("bill_id"), ["bill_id"], seed=123)


def scale_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaling of bill and tip fitted on train rows only and applied to every split."""
    labelled = split.assign_split(bills(spark, data_dir).select("bill_id", "total_bill", "tip"), ["bill_id"], seed=123)
    labelled = save_table(labelled, run_path(spark, data_dir, "scale_splits", "splits"))
    model = fit_minmax(labelled.where(F.col("split") == split.TRAIN), ["total_bill", "tip"])
    ends = [F.struct(F.lit(c).alias("column_name"), F.min(c).alias("min_value"), F.max(c).alias("max_value")) for c in model.centre]
    fitted = labelled.where(F.col("split") == split.TRAIN).agg(F.array(*ends).alias("ends")).select(F.inline("ends"))
    fitted.write.mode("errorifexists").parquet(run_path(spark, data_dir, "scale_splits", "fitted"))
    return model.transform(labelled, "_scaled", keep=["bill_id", "split"])


def compare_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-score selection against recursive elimination (k = 2) for predicting the tip, on train rows."""
    df = bills(spark, data_dir).withColumnRenamed("size", "party_size")
    df = with_ratios(df)
    labelled = save_table(split.assign_split(df, ["bill_id"], seed=123),
                          run_path(spark, data_dir, "compare_selectors", "splits"))
    train = labelled.where(F.col("split") == split.TRAIN)
    m = moments(train, [*SELECTOR_FEATURES, "tip"])
    scores = selection.f_score_rows(m, "tip", SELECTOR_FEATURES)
    best = {r["feature"] for r in selection.kbest(scores, 2)}
    ranking = selection.rfe_ranking(m, "tip", SELECTOR_FEATURES, 2)
    rows = [(r["feature"], r["score"], r["feature"] in best, ranking[r["feature"]], ranking[r["feature"]] == 1)
            for r in scores]
    return spark.createDataFrame(
        rows, "feature string, f_score double, kbest_selected boolean, rfe_ranking bigint, rfe_selected boolean"
    )


# -- fits --------------------------------------------------------------------

def ols_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of tip on total bill."""
    return simple_fit(bills(spark, data_dir), "total_bill", "tip")


OLS_SIMPLE_SQL = """
SELECT regr_count(tip, total_bill)::BIGINT AS n,
       CASE WHEN regr_count(tip, total_bill) > 0 THEN coalesce(regr_sxy(tip, total_bill) / nullif(regr_sxx(tip, total_bill), 0), 0) END AS slope,
       CASE WHEN regr_count(tip, total_bill) > 0 THEN regr_avgy(tip, total_bill)
            - coalesce(regr_sxy(tip, total_bill) / nullif(regr_sxx(tip, total_bill), 0), 0) * regr_avgx(tip, total_bill) END AS intercept
FROM bills
"""


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted tip of every bill beside the actual tip."""
    df = bills(spark, data_dir)
    model = fit_simple(_complete(df), "total_bill", "tip")
    return model.predict(df, "yhat").select("bill_id", "tip", "yhat")


PREDICT_SQL = "WITH f AS (" + OLS_SIMPLE_SQL + ") SELECT bill_id, tip, intercept + slope * total_bill AS yhat FROM bills, f"


def baseline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    df = bills(spark, data_dir).select("bill_id", "tip")
    return metrics.baseline_predict(df, "tip")


BASELINE_PREDICT_SQL = """
SELECT bill_id, tip, (SELECT avg(tip) FROM bills) AS baseline, tip - (SELECT avg(tip) FROM bills) AS residual,
       (tip - (SELECT avg(tip) FROM bills)) * (tip - (SELECT avg(tip) FROM bills)) AS residual_sq
FROM bills
"""


def fit_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the fitted tip line beside always predicting the mean tip, on the same rows."""
    rows = _complete(bills(spark, data_dir))
    model = fit_simple(rows, "total_bill", "tip")
    s = metrics.error_summary(model.predict(rows, "yhat"), "tip", "yhat")
    slope = F.lit(model.coefficients["total_bill"]).cast("double")
    intercept = F.lit(model.intercept).cast("double")
    verdict = metrics.beats(F.col("rmse"), F.col("baseline_rmse"))
    items = [
        F.struct(F.lit(name).alias("metric"), F.col(m).cast("double").alias("model_value"),
                 b.cast("double").alias("baseline_value"))
        for name, m, b in (("SSE", "sse", F.col("tss")), ("ESS", "ess", F.lit(0.0)), ("TSS", "tss", F.col("tss")),
                           ("MSE", "mse", F.col("baseline_mse")), ("RMSE", "rmse", F.col("baseline_rmse")))
    ]
    return s.select(F.inline(F.array(*items)), verdict.alias("beats_baseline")).select(
        "metric", "model_value", "baseline_value", "beats_baseline", slope.alias("slope"), intercept.alias("intercept")
    )


FIT_AND_EVALUATE_SQL = """
WITH b AS (SELECT tip AS y, total_bill AS x FROM bills WHERE tip IS NOT NULL AND total_bill IS NOT NULL),
f AS (SELECT coalesce(regr_sxy(y, x) / nullif(regr_sxx(y, x), 0), 0) AS slope,
             regr_avgy(y, x) - coalesce(regr_sxy(y, x) / nullif(regr_sxx(y, x), 0), 0) * regr_avgx(y, x) AS intercept
      FROM b),
m AS (SELECT avg(y) AS ybar, count(*) AS n FROM b),
e AS (SELECT any_value(n) AS n, sum((y - (intercept + slope * x)) * (y - (intercept + slope * x))) AS sse,
             sum((intercept + slope * x - ybar) * (intercept + slope * x - ybar)) AS ess,
             sum((y - ybar) * (y - ybar)) AS tss
      FROM b, f, m),
v AS (SELECT coalesce(sqrt(tss / n) - sqrt(sse / n) > 1e-12 * abs(sqrt(tss / n)), false) AS beats FROM e)
SELECT 'SSE' AS metric, sse AS model_value, tss AS baseline_value, beats AS beats_baseline, slope, intercept FROM e, v, f
UNION ALL SELECT 'ESS', ess, 0.0, beats, slope, intercept FROM e, v, f
UNION ALL SELECT 'TSS', tss, tss, beats, slope, intercept FROM e, v, f
UNION ALL SELECT 'MSE', sse / n, tss / n, beats, slope, intercept FROM e, v, f
UNION ALL SELECT 'RMSE', sqrt(sse / n), sqrt(tss / n), beats, slope, intercept FROM e, v, f
"""


# -- stand-in prediction metrics ----------------------------------------------

def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    df = stand_in(bills(spark, data_dir).select("bill_id", "tip", "total_bill"))
    return metrics.residuals(df, "tip", "yhat").select("bill_id", "tip", "yhat", "residual")


RESIDUALS_SQL = "SELECT bill_id, tip, 0.15 * total_bill AS yhat, tip - 0.15 * total_bill AS residual FROM bills"


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_errors(stand_in(bills(spark, data_dir)), "tip", "yhat")


_ERRORS_CTE = """
WITH b AS (SELECT tip AS y, 0.15 * total_bill AS yhat FROM bills),
m AS (SELECT avg(y) AS ybar, count(*) AS n FROM b),
e AS (SELECT any_value(n)::BIGINT AS n, sum((y - yhat) * (y - yhat)) AS sse,
             sum(CASE WHEN yhat IS NOT NULL THEN (yhat - ybar) * (yhat - ybar) END) AS ess,
             sum(CASE WHEN y IS NOT NULL THEN (y - ybar) * (y - ybar) END) AS tss
      FROM b, m)
"""

REGRESSION_ERRORS_SQL = _ERRORS_CTE + "SELECT n, sse, ess, tss, sse / n AS mse, sqrt(sse / n) AS rmse FROM e"


def r2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.r2_scores(stand_in(bills(spark, data_dir)), "tip", "yhat")


R2_SCORES_SQL = _ERRORS_CTE + "SELECT ess / nullif(tss, 0) AS r2_explained, 1 - sse / nullif(tss, 0) AS r2_standard FROM e"


def baseline_mean_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.baseline_mean_errors(bills(spark, data_dir), "tip")


BASELINE_MEAN_ERRORS_SQL = _ERRORS_CTE + "SELECT n, tss AS sse, tss / n AS mse, sqrt(tss / n) AS rmse FROM e"


def better_than_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.better_than_baseline(stand_in(bills(spark, data_dir)), "tip", "yhat")


BETTER_THAN_BASELINE_SQL = _ERRORS_CTE + """
SELECT sqrt(sse / n) AS model_rmse, sqrt(tss / n) AS baseline_rmse,
       coalesce(sqrt(tss / n) - sqrt(sse / n) > 1e-12 * abs(sqrt(tss / n)), false) AS beats FROM e
"""


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.baseline_comparison(stand_in(bills(spark, data_dir)), "tip", "yhat")


BASELINE_COMPARISON_SQL = _ERRORS_CTE + """
SELECT 'SSE' AS metric, sse AS model_error, tss AS baseline_error,
       coalesce(tss - sse > 1e-12 * abs(tss), false) AS beats_baseline FROM e
UNION ALL SELECT 'MSE', sse / n, tss / n, coalesce(tss / n - sse / n > 1e-12 * abs(tss / n), false) FROM e
UNION ALL SELECT 'RMSE', sqrt(sse / n), sqrt(tss / n),
       coalesce(sqrt(tss / n) - sqrt(sse / n) > 1e-12 * abs(sqrt(tss / n)), false) FROM e
"""


# -- chart tables ------------------------------------------------------------

def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.pair_density(bills(spark, data_dir), "total_bill", "tip", 20)


PAIR_DENSITY_SQL = """
WITH v AS (SELECT total_bill AS x, tip AS y FROM bills WHERE total_bill IS NOT NULL AND tip IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo,
             CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi FROM v)
SELECT least(floor((x - xlo) / ((xhi - xlo) / 20)) + 1, 20)::INT AS xbin,
       least(floor((y - ylo) / ((yhi - ylo) / 20)) + 1, 20)::INT AS ybin, count(*) AS count
FROM v, s GROUP BY 1, 2
"""

PAIR_COLUMNS = ["total_bill", "tip", "size"]


def pair_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every two bill measures are distributed together, and each on its own."""
    return summaries.pair_densities(bills(spark, data_dir), PAIR_COLUMNS, 20)


def _pair_densities_sql() -> str:
    parts = []
    for i, x in enumerate(PAIR_COLUMNS):
        for y in PAIR_COLUMNS[i:]:
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {x}::DOUBLE AS xv, {y}::DOUBLE AS yv FROM bills")
    return f"""
WITH v AS (SELECT * FROM ({" UNION ALL ".join(parts)}) WHERE xv IS NOT NULL AND yv IS NOT NULL),
s AS (SELECT x, y, CASE WHEN min(xv) = max(xv) THEN min(xv) - 0.5 ELSE min(xv) END AS xlo,
             CASE WHEN min(xv) = max(xv) THEN 1 ELSE max(xv) - min(xv) END / 20 AS xw,
             CASE WHEN min(yv) = max(yv) THEN min(yv) - 0.5 ELSE min(yv) END AS ylo,
             CASE WHEN min(yv) = max(yv) THEN 1 ELSE max(yv) - min(yv) END / 20 AS yw FROM v GROUP BY x, y),
b AS (SELECT x, y, least(floor((xv - xlo) / xw) + 1, 20)::INT AS xbin,
             least(floor((yv - ylo) / yw) + 1, 20)::INT AS ybin, xlo, xw, ylo, yw FROM v JOIN s USING (x, y))
SELECT x, y, xbin, ybin, xlo + (xbin - 1) * xw AS x_lo, ylo + (ybin - 1) * yw AS y_lo, count(*) AS count
FROM b GROUP BY ALL
"""


PAIR_DENSITIES_SQL = _pair_densities_sql()


def pair_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.pair_regressions(bills(spark, data_dir), PAIR_COLUMNS)


def _pair_sql() -> str:
    parts = []
    for i, x in enumerate(PAIR_COLUMNS):
        for y in PAIR_COLUMNS[i + 1:]:
            sxx, syy, sxy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_sxy({y}, {x})"
            slope = f"CASE WHEN {sxx} > 0 THEN {sxy} / {sxx} END"
            parts.append(
                f"SELECT '{x}' AS x, '{y}' AS y, regr_count({y}, {x})::BIGINT AS n, {slope} AS slope, "
                f"regr_avgy({y}, {x}) - ({slope}) * regr_avgx({y}, {x}) AS intercept, "
                f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END AS corr, "
                f"CASE WHEN regr_count({y}, {x}) >= 3 AND {sxx} > 0 THEN "
                f"sqrt(greatest(0, {syy} - {sxy} * {sxy} / {sxx}) / (regr_count({y}, {x}) - 2)) END AS resid_se FROM bills"
            )
    return " UNION ALL ".join(parts)


PAIR_REGRESSIONS_SQL = _pair_sql()


def category_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.category_boxes(bills(spark, data_dir), "day", "tip")


CATEGORY_BOXES_SQL = """
WITH q AS (SELECT day, quantile_cont(tip, 0.25) AS q1, quantile_cont(tip, 0.5) AS median, quantile_cont(tip, 0.75) AS q3
           FROM bills WHERE tip IS NOT NULL AND day IS NOT NULL GROUP BY day)
SELECT b.day, count(*)::BIGINT AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(CASE WHEN tip >= q1 - 1.5 * (q3 - q1) THEN tip END) AS whisker_low,
       max(CASE WHEN tip <= q3 + 1.5 * (q3 - q1) THEN tip END) AS whisker_high,
       count(*) FILTER (WHERE tip < q1 - 1.5 * (q3 - q1) OR tip > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM bills b JOIN q ON q.day = b.day WHERE tip IS NOT NULL GROUP BY b.day
"""


def category_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 200 tips per day, chosen by a seeded hash of the bill id."""
    return summaries.category_points(bills(spark, data_dir), "day", "bill_id", "tip", 200, seed=123)


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.residual_profile(bills(spark, data_dir), "total_bill", "tip", 20)


def residuals_by_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of the tip fit over bins of the bill, to see whether the line misses more at some amounts."""
    return summaries.residual_profile(bills(spark, data_dir), "total_bill", "tip", 20, by="total_bill")


def fit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.fit_curve(bills(spark, data_dir), "total_bill", "tip", 50)


def _bins_sql(expr_x: str, bins: int, value_aggs: str, where: str, extra_cte: str = "") -> str:
    return f"""
WITH {extra_cte} v AS (SELECT * FROM rows WHERE {where}),
s AS (SELECT CASE WHEN min({expr_x}) = max({expr_x}) THEN min({expr_x}) - 0.5 ELSE min({expr_x}) END AS lo,
             CASE WHEN min({expr_x}) = max({expr_x}) THEN max({expr_x}) + 0.5 ELSE max({expr_x}) END AS hi FROM v),
bins AS (SELECT range::INT AS bin FROM range(1, {bins + 1})),
c AS (SELECT least(floor(({expr_x} - lo) / ((hi - lo) / {bins})) + 1, {bins})::INT AS bin, count(*) AS n, {value_aggs}
      FROM v, s GROUP BY 1)
"""


RESIDUAL_PROFILE_SQL = (
    "WITH f AS (" + OLS_SIMPLE_SQL + "), rows AS (SELECT tip, total_bill, tip - (intercept + slope * total_bill) AS r "
    "FROM bills, f WHERE tip IS NOT NULL AND total_bill IS NOT NULL), "
    + _bins_sql("tip", 20, "avg(r) AS mean_residual, min(r) AS min_residual, max(r) AS max_residual", "true")
    .replace("WITH", "", 1)
    + "SELECT bins.bin, s.lo + (bins.bin - 1) * ((s.hi - s.lo) / 20) AS lo, s.lo + bins.bin * ((s.hi - s.lo) / 20) AS hi, "
    "coalesce(c.n, 0)::BIGINT AS n, mean_residual, min_residual, max_residual "
    "FROM bins CROSS JOIN s LEFT JOIN c ON c.bin = bins.bin"
)

FIT_CURVE_SQL = (
    "WITH f AS (" + OLS_SIMPLE_SQL + "), rows AS (SELECT tip, total_bill FROM bills "
    "WHERE tip IS NOT NULL AND total_bill IS NOT NULL), "
    + _bins_sql("total_bill", 50, "avg(tip) AS observed_mean", "true").replace("WITH", "", 1)
    + ", g AS (SELECT range::INT AS i, (SELECT min(total_bill) FROM rows) + range * ((SELECT max(total_bill) FROM rows) "
    "- (SELECT min(total_bill) FROM rows)) / 49 AS x FROM range(0, 50)) "
    "SELECT g.i, g.x, f.intercept + f.slope * g.x AS yhat, coalesce(c.n, 0)::BIGINT AS n, c.observed_mean "
    "FROM g CROSS JOIN f LEFT JOIN c ON c.bin = g.i + 1"
)

