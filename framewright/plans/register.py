"""Jobs over the property register (``properties_2017``).

Each job is a function of ``(spark, data_dir)`` that reads the register from
``data_dir`` and returns a DataFrame.  Where a job's result can be stated in
SQL, a constant ``<NAME>_SQL`` beside it gives the same result for DuckDB
over the same tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewright.functions.columns import col
from framewright.operators import clean, profile, selection, summaries
from framewright.operators.linear import fit_ols
from framewright.operators.quantiles import approx_quantile_table, quantile_table, sorted_counts
from framewright.operators.scale import fit_from_counts, fit_minmax, fit_quantile, fit_robust, fit_standard
from framewright.session import read_table

REGISTER = "properties_2017"
LIVING_AREA = "calculatedfinishedsquarefeet"
VALUE = "taxvaluedollarcnt"
SCALED_COLUMNS = [LIVING_AREA, VALUE]
MODEL_FEATURES = ["bedroomcnt", "bathroomcnt", LIVING_AREA, "yearbuilt", "lotsizesquarefeet", "latitude"]
OUTLIER_COLUMNS = ["bedroomcnt", "bathroomcnt", LIVING_AREA, VALUE, "taxamount"]
CORR_COLUMNS = ["bedroomcnt", "bathroomcnt", LIVING_AREA, VALUE, "yearbuilt", "taxamount"]
TARGET_CORR_COLUMNS = CORR_COLUMNS + ["lotsizesquarefeet", "garagecarcnt"]


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTER)


# -- distributions -----------------------------------------------------------

def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Living area in 25 equal-width bins, empty bins included."""
    return summaries.histogram(register(spark, data_dir), LIVING_AREA, 25)


def histogram_sql(table: str, column: str, bins: int) -> str:
    """DuckDB text of the equal-width histogram rule over ``table.column``."""
    return f"""
WITH v AS (SELECT {column}::DOUBLE AS x FROM {table} WHERE {column} IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
bins AS (SELECT range::INT AS bin FROM range(1, {bins + 1})),
c AS (SELECT least(floor((x - lo) / ((hi - lo) / {bins})) + 1, {bins})::INT AS bin, count(*) AS n FROM v, s GROUP BY 1)
SELECT bins.bin, s.lo + (bins.bin - 1) * ((s.hi - s.lo) / {bins}) AS lo, s.lo + bins.bin * ((s.hi - s.lo) / {bins}) AS hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM bins CROSS JOIN s LEFT JOIN c ON c.bin = bins.bin
"""


HISTOGRAM_SQL = histogram_sql(REGISTER, LIVING_AREA, 25)


#: What becomes of a column, in order: scaler, stage and number of bins.
SCALING_STREAMS = [
    ("none", "original", 25), ("minmax", "scaled", 100), ("standard", "scaled", 100), ("robust", "scaled", 100),
    ("uniform", "scaled", 100), ("normal", "scaled", 100), ("minmax", "restored", 25),
]


def scaling_histograms(spark: SparkSession, data_dir: str, known_extremes: bool = True) -> DataFrame:
    """Histograms of living area and value: raw (25 bins), after five scalers (100), restored (25).

    The rows of each distinct value are counted once.  All scalers are fitted
    on these counts, and only distinct values are scaled and binned.  Every
    stream is a non-decreasing map of one raw column, so its minimum and
    maximum are the map applied to the raw minimum and maximum, which gives
    the bin edges; ``known_extremes=False`` takes them from all values instead.
    """
    counts = sorted_counts(register(spark, data_dir), SCALED_COLUMNS)
    minmax, standard, robust, quantile = fit_from_counts(counts, SCALED_COLUMNS)

    def streams(frame: DataFrame) -> DataFrame:
        """``(id, value, bins, n)`` of ``frame``'s ``(stream, value, n)`` in every stream of its column."""
        parts = []
        for i, c in enumerate(SCALED_COLUMNS):
            staged = frame.where(F.col("stream") == i).select(F.col("value").alias(c), "n")
            for name, scaler in (("minmax", minmax), ("standard", standard), ("robust", robust)):
                staged = scaler.only(c).with_scaled(staged, f"_{name}")
            staged = quantile.only(c).transform(staged, "uniform", keep=staged.columns)
            staged = quantile.with_normal(staged, f"{c}_uniform", f"{c}_normal")
            restored = F.col(f"{c}_minmax") * F.lit(minmax.scale[c]) + F.lit(minmax.centre[c])
            values = [F.col(c), *[F.col(f"{c}_{name}") for name, *_ in SCALING_STREAMS[1:-1]], restored]
            items = [
                F.struct(F.lit(len(SCALING_STREAMS) * i + j).alias("id"), value.cast("double").alias("value"), F.lit(bins).alias("bins"))
                for j, (value, (*_, bins)) in enumerate(zip(values, SCALING_STREAMS))
            ]
            parts.append(staged.select("n", F.inline(F.array(*items))))
        return parts[0].union(parts[1])

    extremes = None
    if known_extremes:
        ends = [(i, end, 1) for i, c in enumerate(SCALED_COLUMNS) if minmax.centre[c] is not None
                for end in (minmax.centre[c], quantile.landmarks[c][0][-1])]
        found: dict[int, list] = {}
        for r in streams(spark.createDataFrame(ends, counts.schema)).collect():
            found.setdefault(r["id"], []).append((r["value"], r["bins"]))
        extremes = [(key, min(values)[0], max(values)[0], values[0][1]) for key, values in found.items()]
    binned = summaries.binned(streams(counts), "value", "bins", ["id"], extremes=extremes, weight="n")
    names = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(scaler).alias("scaler"), F.lit(stage).alias("stage"))
        for c in SCALED_COLUMNS for scaler, stage, _ in SCALING_STREAMS
    ])
    return binned.select(names[F.col("id")].alias("names"), *binned.columns[1:]).select("names.*", *binned.columns[1:])


# -- cleaning ----------------------------------------------------------------

DROP_NULLS_COLUMNS = ["parcelid", "bedroomcnt", "bathroomcnt", LIVING_AREA, VALUE, "yearbuilt", "taxamount", "fips"]


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows with no missing value among the modelling columns."""
    return clean.drop_nulls(register(spark, data_dir).select(*DROP_NULLS_COLUMNS))


DROP_NULLS_SQL = """
SELECT parcelid, bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt, yearbuilt, taxamount, fips
FROM properties_2017
WHERE parcelid IS NOT NULL AND bedroomcnt IS NOT NULL AND bathroomcnt IS NOT NULL
  AND calculatedfinishedsquarefeet IS NOT NULL AND taxvaluedollarcnt IS NOT NULL AND yearbuilt IS NOT NULL
  AND taxamount IS NOT NULL AND fips IS NOT NULL
"""


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing assessed values and tax amounts filled with each column's median."""
    df = register(spark, data_dir).select("parcelid", VALUE, "taxamount")
    return clean.impute_median(df, [VALUE, "taxamount"])


IMPUTE_MEDIAN_SQL = """
SELECT parcelid,
       coalesce(taxvaluedollarcnt, (SELECT quantile_cont(taxvaluedollarcnt, 0.5) FROM properties_2017)) AS taxvaluedollarcnt,
       coalesce(taxamount, (SELECT quantile_cont(taxamount, 0.5) FROM properties_2017)) AS taxamount
FROM properties_2017
"""


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inside the 1.5 IQR fences of five measures, fenced column by column."""
    df = register(spark, data_dir).select("parcelid", *OUTLIER_COLUMNS)
    return clean.remove_outliers(df, OUTLIER_COLUMNS, 1.5)


def _outlier_sql() -> str:
    steps = ["r0 AS (SELECT parcelid, bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt, "
             "taxamount FROM properties_2017)"]
    for i, c in enumerate(OUTLIER_COLUMNS):
        steps.append(
            f"q{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM r{i}), "
            f"r{i + 1} AS (SELECT r{i}.* FROM r{i}, q{i} WHERE {c} > q1 - 1.5 * (q3 - q1) AND {c} < q3 + 1.5 * (q3 - q1))"
        )
    return "WITH " + ", ".join(steps) + f" SELECT * FROM r{len(OUTLIER_COLUMNS)}"


REMOVE_OUTLIERS_SQL = _outlier_sql()


# -- scaling -----------------------------------------------------------------

def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    df = register(spark, data_dir).select("parcelid", *SCALED_COLUMNS)
    return fit_minmax(df, SCALED_COLUMNS).transform(df, "_scaled", keep=["parcelid"])


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    df = register(spark, data_dir).select("parcelid", *SCALED_COLUMNS)
    return fit_standard(df, SCALED_COLUMNS).transform(df, "_scaled", keep=["parcelid"])


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    df = register(spark, data_dir).select("parcelid", *SCALED_COLUMNS)
    return fit_robust(df, SCALED_COLUMNS).transform(df, "_scaled", keep=["parcelid"])


def scale_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale, then restore the original units with the fitted scaler."""
    df = register(spark, data_dir).select("parcelid", *SCALED_COLUMNS)
    model = fit_minmax(df, SCALED_COLUMNS)
    scaled = model.transform(df, "_scaled", keep=["parcelid"])
    return model.inverse(scaled, "_scaled", "_restored", keep=["parcelid"])


def _linear_scale_sql(centre: str, scale: str, suffix: str) -> str:
    parts = []
    for c in SCALED_COLUMNS:
        cen = centre.format(c=c)
        sc = scale.format(c=c)
        parts.append(f"(p.{c} - ({cen})) / (SELECT CASE WHEN s = 0 THEN 1 ELSE s END FROM (SELECT {sc} AS s FROM properties_2017)) AS {c}{suffix}")
    return "SELECT p.parcelid, " + ", ".join(parts) + " FROM properties_2017 p"


SCALE_MINMAX_SQL = _linear_scale_sql("SELECT min({c}) FROM properties_2017", "max({c}) - min({c})", "_scaled")
SCALE_STANDARD_SQL = _linear_scale_sql("SELECT avg({c}) FROM properties_2017", "stddev_pop({c})", "_scaled")
SCALE_ROBUST_SQL = _linear_scale_sql(
    "SELECT quantile_cont({c}, 0.5) FROM properties_2017",
    "quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)",
    "_scaled",
)
SCALE_INVERSE_SQL = "SELECT parcelid, " + ", ".join(f"{c} AS {c}_restored" for c in SCALED_COLUMNS) + " FROM properties_2017"


def quantile_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values mapped to [0, 1] through 1000 exact landmarks of the empirical distribution."""
    df = register(spark, data_dir).select("parcelid", *SCALED_COLUMNS)
    return fit_quantile(df, SCALED_COLUMNS).transform(df, "uniform", keep=["parcelid"])


def quantile_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values mapped to the standard normal scale through the empirical distribution."""
    df = register(spark, data_dir).select("parcelid", *SCALED_COLUMNS)
    return fit_quantile(df, SCALED_COLUMNS).transform(df, "normal", keep=["parcelid"])


# -- models and selection ----------------------------------------------------

def ols_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of assessed value on six measures, with intercept: one row per term."""
    return fit_ols(register(spark, data_dir), VALUE, MODEL_FEATURES).terms(spark)


def f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.f_scores(register(spark, data_dir), VALUE, MODEL_FEATURES)


def _f_scores_sql() -> str:
    feats = MODEL_FEATURES
    where = " AND ".join(f"{c} IS NOT NULL" for c in [VALUE, *feats])
    rows = []
    for i, f in enumerate(feats, start=1):
        rows.append(
            f"SELECT '{f}' AS feature, {i} AS position, count(*) AS n, "
            f"regr_sxy({VALUE}, {f}) / sqrt(nullif(regr_sxx({VALUE}, {f}) * regr_syy({VALUE}, {f}), 0)) AS r FROM rows"
        )
    return (
        f"WITH rows AS (SELECT * FROM properties_2017 WHERE {where}), s AS ({' UNION ALL '.join(rows)}) "
        "SELECT feature, position::INT AS position, n::BIGINT AS n, r, "
        "CASE WHEN abs(r) = 1 THEN 'Infinity'::DOUBLE ELSE r * r / (1 - r * r) * (n - 2) END AS score FROM s"
    )


F_SCORES_SQL = _f_scores_sql()


def select_kbest(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.select_kbest(register(spark, data_dir), VALUE, MODEL_FEATURES, 3)


SELECT_KBEST_SQL = (
    "WITH s AS (" + F_SCORES_SQL + "), k AS (SELECT feature, position, score, "
    "row_number() OVER (ORDER BY score DESC NULLS LAST, position DESC) AS rk FROM s) "
    "SELECT feature, position, score FROM k WHERE rk <= 3"
)


def rfe(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.rfe(register(spark, data_dir), VALUE, MODEL_FEATURES, 3)


# -- profiles ----------------------------------------------------------------

def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_info(register(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(register(spark, data_dir))


def column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_range(register(spark, data_dir))


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_mean(register(spark, data_dir))


def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with exactly three bedrooms and more than two bathrooms."""
    return profile.count_where(register(spark, data_dir), (col("bedroomcnt") == 3) & (col("bathroomcnt") > 2))


COUNT_WHERE_SQL = "SELECT count(*)::BIGINT AS n FROM properties_2017 WHERE bedroomcnt = 3 AND bathroomcnt > 2"


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(register(spark, data_dir), "regionidzip")


VALUE_COUNTS_SQL = """
SELECT regionidzip AS value, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, regionidzip ASC) AS rank
FROM properties_2017 WHERE regionidzip IS NOT NULL GROUP BY regionidzip
"""


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_mode(register(spark, data_dir), ["yearbuilt", "bedroomcnt"])


COLUMN_MODE_SQL = """
WITH c AS (
  SELECT 'yearbuilt' AS column_name, yearbuilt AS mode_value, count(*) AS count FROM properties_2017
  WHERE yearbuilt IS NOT NULL GROUP BY yearbuilt
  UNION ALL
  SELECT 'bedroomcnt', bedroomcnt, count(*) FROM properties_2017 WHERE bedroomcnt IS NOT NULL GROUP BY bedroomcnt)
SELECT column_name, mode_value, count FROM c
WHERE count = (SELECT max(count) FROM c c2 WHERE c2.column_name = c.column_name)
"""

DISTINCT_COLUMNS = ["regionidzip", "yearbuilt", "propertyzoningdesc", "propertycountylandusecode"]


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_distinct(register(spark, data_dir), DISTINCT_COLUMNS)


COUNT_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS n_distinct FROM properties_2017" for c in DISTINCT_COLUMNS
)

APPROX_DISTINCT_COLUMNS = ["parcelid", "regionidzip", "latitude", "propertyzoningdesc"]


def count_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts from HyperLogLog++ sketches with 1 % standard error."""
    return profile.count_distinct_approx(register(spark, data_dir), APPROX_DISTINCT_COLUMNS, 0.01)


QUANTILE_COLUMNS = [VALUE, LIVING_AREA]


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles and median of assessed value and living area."""
    return quantile_table(register(spark, data_dir), QUANTILE_COLUMNS, [0.25, 0.5, 0.75])


QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {p} AS p, quantile_cont({c}, {p}) AS value FROM properties_2017"
    for c in QUANTILE_COLUMNS for p in (0.25, 0.5, 0.75)
)


def quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 1..99 with rank error at most 0.1 % of the count (sketch accuracy 10,000)."""
    probs = [round(i / 100, 2) for i in range(1, 100)]
    return approx_quantile_table(register(spark, data_dir), QUANTILE_COLUMNS, probs, accuracy=10_000)


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.corr_matrix(register(spark, data_dir), CORR_COLUMNS)


def _corr_sql() -> str:
    parts = []
    for a in CORR_COLUMNS:
        for b in CORR_COLUMNS:
            if a == b:
                corr = f"CASE WHEN regr_sxx({a}, {a}) > 0 THEN 1.0 END"
            else:
                corr = (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
                        f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")
            parts.append(f"SELECT '{a}' AS x, '{b}' AS y, regr_count({b}, {a})::BIGINT AS n, {corr} AS corr FROM properties_2017")
    return " UNION ALL ".join(parts)


CORR_MATRIX_SQL = _corr_sql()


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.target_correlations(register(spark, data_dir), TARGET_CORR_COLUMNS, VALUE)


def _target_corr_sql() -> str:
    parts = []
    for c in TARGET_CORR_COLUMNS:
        if c == VALUE:
            corr = f"CASE WHEN regr_sxx({c}, {c}) > 0 THEN 1.0 END"
        else:
            corr = (f"CASE WHEN regr_sxx({VALUE}, {c}) > 0 AND regr_syy({VALUE}, {c}) > 0 THEN "
                    f"regr_sxy({VALUE}, {c}) / sqrt(regr_sxx({VALUE}, {c}) * regr_syy({VALUE}, {c})) END")
        parts.append(f"SELECT '{c}' AS column_name, {corr} AS corr FROM properties_2017")
    return ("WITH c AS (" + " UNION ALL ".join(parts) + ") SELECT column_name, corr, "
            "row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name ASC) AS rank FROM c")


TARGET_CORRELATIONS_SQL = _target_corr_sql()


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five register rows with the smallest parcel ids."""
    return profile.head(register(spark, data_dir), "parcelid", 5)


HEAD_SQL = "SELECT * FROM properties_2017 ORDER BY parcelid LIMIT 5"


def counts_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.counts_by_value(register(spark, data_dir), "bedroomcnt")


COUNTS_BY_VALUE_SQL = """
SELECT bedroomcnt AS value, count(*) AS count, row_number() OVER (ORDER BY bedroomcnt) AS position
FROM properties_2017 WHERE bedroomcnt IS NOT NULL GROUP BY bedroomcnt
"""

ZONING_PATTERN = "^LAR[0-9]"


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose zoning text matches ``^LAR[0-9]`` (case-sensitive, untrimmed)."""
    from framewright.operators.relational import filter_regex

    return filter_regex(register(spark, data_dir), "propertyzoningdesc", ZONING_PATTERN, ["parcelid", "propertyzoningdesc"])


FILTER_CONTAINS_SQL = """
SELECT parcelid, propertyzoningdesc FROM properties_2017 WHERE regexp_matches(propertyzoningdesc, '^LAR[0-9]')
"""


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_table(register(spark, data_dir))


# The register's columns and their Spark types, in table order.
REGISTER_TYPES = [
    ("parcelid", "bigint"), ("propertylandusetypeid", "bigint"), ("bedroomcnt", "double"),
    ("bathroomcnt", "double"), ("calculatedfinishedsquarefeet", "double"), ("taxvaluedollarcnt", "double"),
    ("yearbuilt", "double"), ("taxamount", "double"), ("regionidcounty", "double"), ("fips", "double"),
    ("regionidzip", "double"), ("latitude", "double"), ("longitude", "double"), ("lotsizesquarefeet", "double"),
    ("garagecarcnt", "double"), ("poolcnt", "double"), ("structuretaxvaluedollarcnt", "double"),
    ("landtaxvaluedollarcnt", "double"), ("assessmentyear", "double"), ("propertycountylandusecode", "string"),
    ("propertyzoningdesc", "string"),
]


def _profile_sql(name: str, dtype: str) -> str:
    number = dtype in ("bigint", "double")
    stat = (lambda f: f"{f}({name})::DOUBLE") if number else (lambda f: "NULL::DOUBLE")
    return (
        f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, count({name})::BIGINT AS non_null, "
        f"(count(*) - count({name}))::BIGINT AS null_count, count(DISTINCT {name})::BIGINT AS n_distinct, "
        f"{stat('min')} AS min_value, {stat('max')} AS max_value, {stat('avg')} AS mean FROM properties_2017"
    )


PROFILE_TABLE_SQL = " UNION ALL ".join(_profile_sql(n, t) for n, t in REGISTER_TYPES)

TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {i + 1}::INTEGER AS position, '{t}' AS data_type, count({n})::BIGINT AS non_null "
    "FROM properties_2017"
    for i, (n, t) in enumerate(REGISTER_TYPES)
)
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, (count(*) - count({n}))::BIGINT AS null_count FROM properties_2017"
    for n, _t in REGISTER_TYPES
)
_NUMERIC = [n for n, t in REGISTER_TYPES if t in ("bigint", "double")]
COLUMN_RANGE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, min({n})::DOUBLE AS min_value, max({n})::DOUBLE AS max_value FROM properties_2017"
    for n in _NUMERIC
)
COLUMN_MEAN_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count({n})::BIGINT AS n, avg({n})::DOUBLE AS mean FROM properties_2017"
    for n in _NUMERIC
)
