"""Home-value pipeline: acquire, clean, split, explore and model assessed values.

DataFrame-level building blocks (``sold_homes``, ``all_homes``,
``clean_sold_homes``, ...) take frames; the jobs take ``(spark, data_dir)``,
read the register, land-use lookup and transaction log, and persist their
extracts (versioned, see ``framewright.sources.cache``) and split
assignments (one folder per run) below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewright.functions.columns import col
from framewright.operators import clean, selection, split, summaries
from framewright.operators.linear import fit_ols, moments, solve
from framewright.operators.quantiles import grouped_quantile_frame
from framewright.operators.relational import filter_open_range, filter_prefix, select_columns, small_side
from framewright.session import output_path, read_table, run_path, save_table
from framewright.sources.cache import cached_extract

# Land uses kept by the sold-homes extract, compared exactly.
SINGLE_FAMILY = ("Single Family Residential", "Inferred Single Family Residential")
# Land-use code of the all-homes extract (single family residential).
SINGLE_FAMILY_CODE = 261
SALE_YEAR = "2017"

SOLD_MEASURES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "sqft",
    "taxvaluedollarcnt": "tax_value",
    "yearbuilt": "yr_built",
    "taxamount": "tax_amount",
    "regionidcounty": "county_id",
    "fips": "fips",
}
ALL_MEASURES = {k: v for k, v in SOLD_MEASURES.items() if k != "regionidcounty"}
OUTLIER_COLUMNS = ["bedrooms", "bathrooms", "sqft", "tax_value", "tax_amount"]
SPLIT_KEY = ["parcelid", "transaction_id"]
EXPLORE_COLUMNS = ["bedrooms", "bathrooms", "sqft", "tax_value"]
MODEL_FEATURES = ["bedrooms", "bathrooms", "sqft", "yr_built", "county_id", "fips"]
TARGET = "tax_value"


# -- building blocks ---------------------------------------------------------

def sold_homes(register: DataFrame, land_use: DataFrame, transactions: DataFrame,
               year: str = SALE_YEAR, land_uses=SINGLE_FAMILY) -> DataFrame:
    """One row per (register row, transaction) pair of single-family homes sold in ``year``.

    The land-use lookup is filtered first and broadcast after a size check;
    the register meets the transaction log in a shuffle join on parcel id.
    Transactions are not deduplicated.
    """
    uses = land_use.where(col("propertylandusedesc").isin(list(land_uses))).select("propertylandusetypeid")
    homes = register.join(small_side(uses), "propertylandusetypeid")
    sales = filter_prefix(transactions, "transactiondate", year).select("parcelid", col("id").alias("transaction_id"))
    joined = homes.join(sales, "parcelid")
    return joined.select(
        "parcelid", "transaction_id", *[col(src).alias(dst) for src, dst in SOLD_MEASURES.items()]
    )


def all_homes(register: DataFrame, land_use_id: int = SINGLE_FAMILY_CODE) -> DataFrame:
    """Every register row of one land-use code, with seven renamed measures."""
    return select_columns(
        register.where(col("propertylandusetypeid") == land_use_id), {"parcelid": "parcelid", **ALL_MEASURES}
    )


def all_homes_query(table: str = "properties_2017", quote: str = '"') -> str:
    """SQL text of the all-homes extract for a relational database holding the register.

    ``quote`` is the database's identifier quote, so lower-case names survive
    databases that fold unquoted names to upper case.
    """
    def q(name: str) -> str:
        return f"{quote}{name}{quote}"

    cols = [q("parcelid")] + [f"{q(src)} AS {q(dst)}" for src, dst in ALL_MEASURES.items()]
    return f"SELECT {', '.join(cols)} FROM {q(table)} WHERE {q('propertylandusetypeid')} = {SINGLE_FAMILY_CODE}"


def clean_sold_homes(df: DataFrame, drop_target: bool = False) -> DataFrame:
    """Sequential 1.5 IQR fences, range filters, NULL removal, integer and label casts.

    The target (``tax_value``) is kept for the modelling steps that follow;
    ``drop_target=True`` removes it once the filters that use it have run.
    """
    out = clean.remove_outliers(df, OUTLIER_COLUMNS, 1.5)
    out = filter_open_range(out, "sqft", 500, 2500)
    out = filter_open_range(out, "tax_value", 500, 800000)
    out = clean.drop_nulls(out)
    out = clean.cast_int(out, ["bedrooms", "sqft", "tax_amount"])
    out = clean.cast_category(out, ["yr_built"])
    return out.drop(TARGET) if drop_target else out


def clean_all_homes(df: DataFrame) -> DataFrame:
    """Median-fill both tax columns, drop other NULLs, truncate every column to bigint."""
    out = clean.impute_median(df, ["tax_value", "tax_amount"])
    out = clean.drop_nulls(out)
    return clean.cast_int(out)


# -- jobs --------------------------------------------------------------------

def _sold_extract(spark: SparkSession, data_dir: str, use_cache: bool = True) -> DataFrame:
    path = output_path(spark, data_dir, "extracts", "sold_homes")
    return cached_extract(
        spark,
        path,
        lambda: sold_homes(
            read_table(spark, data_dir, "properties_2017"),
            read_table(spark, data_dir, "propertylandusetype"),
            read_table(spark, data_dir, "predictions_2017"),
        ),
        use_cache,
    )


def _all_extract(spark: SparkSession, data_dir: str, use_cache: bool = True) -> DataFrame:
    path = output_path(spark, data_dir, "extracts", "all_homes")
    return cached_extract(spark, path, lambda: all_homes(read_table(spark, data_dir, "properties_2017")), use_cache)


def acquire_sold_homes(spark: SparkSession, data_dir: str, use_cache: bool = True) -> DataFrame:
    """Single-family homes sold in 2017, saved once as a shared extract and reused.

    ``use_cache=False`` builds the extract again, and later jobs read the new one.
    """
    return _sold_extract(spark, data_dir, use_cache)


ACQUIRE_SOLD_HOMES_SQL = """
SELECT p.parcelid, t.id AS transaction_id, p.bedroomcnt AS bedrooms, p.bathroomcnt AS bathrooms,
       p.calculatedfinishedsquarefeet AS sqft, p.taxvaluedollarcnt AS tax_value, p.yearbuilt AS yr_built,
       p.taxamount AS tax_amount, p.regionidcounty AS county_id, p.fips
FROM properties_2017 p
JOIN propertylandusetype l USING (propertylandusetypeid)
JOIN predictions_2017 t ON t.parcelid = p.parcelid
WHERE l.propertylandusedesc IN ('Single Family Residential', 'Inferred Single Family Residential')
  AND t.transactiondate LIKE '2017%'
"""


def acquire_all_homes(spark: SparkSession, data_dir: str, use_cache: bool = True) -> DataFrame:
    """Every register row of land-use code 261, saved once as a shared extract and reused unless ``use_cache`` is off."""
    return _all_extract(spark, data_dir, use_cache)


ACQUIRE_ALL_HOMES_SQL = """
SELECT parcelid, bedroomcnt AS bedrooms, bathroomcnt AS bathrooms, calculatedfinishedsquarefeet AS sqft,
       taxvaluedollarcnt AS tax_value, yearbuilt AS yr_built, taxamount AS tax_amount, fips
FROM properties_2017 WHERE propertylandusetypeid = 261
"""


def cached_acquire(spark: SparkSession, data_dir: str, use_cache: bool = True) -> DataFrame:
    """The all-homes extract: the saved copy when complete and allowed, else recomputed and saved."""
    return _all_extract(spark, data_dir, use_cache)


CACHED_ACQUIRE_SQL = ACQUIRE_ALL_HOMES_SQL


def clean_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sold-homes extract after outlier fences, range filters, NULL removal and casts."""
    return clean_sold_homes(_sold_extract(spark, data_dir))


def _clean_homes_sql() -> str:
    steps = ["r0 AS (" + ACQUIRE_SOLD_HOMES_SQL + ")"]
    for i, c in enumerate(OUTLIER_COLUMNS):
        steps.append(
            f"q{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM r{i}), "
            f"r{i + 1} AS (SELECT r{i}.* FROM r{i}, q{i} WHERE {c} > q1 - 1.5 * (q3 - q1) AND {c} < q3 + 1.5 * (q3 - q1))"
        )
    last = f"r{len(OUTLIER_COLUMNS)}"
    steps.append(
        f"kept AS (SELECT * FROM {last} WHERE sqft > 500 AND sqft < 2500 AND tax_value > 500 AND tax_value < 800000 "
        "AND parcelid IS NOT NULL AND transaction_id IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL "
        "AND yr_built IS NOT NULL AND tax_amount IS NOT NULL AND county_id IS NOT NULL AND fips IS NOT NULL)"
    )
    return (
        "WITH " + ", ".join(steps) + " SELECT parcelid, transaction_id, trunc(bedrooms)::BIGINT AS bedrooms, bathrooms, "
        "trunc(sqft)::BIGINT AS sqft, tax_value, CAST(trunc(yr_built)::BIGINT AS VARCHAR) AS yr_built, "
        "trunc(tax_amount)::BIGINT AS tax_amount, county_id, fips FROM kept"
    )


CLEAN_HOMES_SQL = _clean_homes_sql()


def clean_homes_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-homes extract with median-filled tax columns, other NULLs dropped, all bigint."""
    return clean_all_homes(_all_extract(spark, data_dir))


CLEAN_HOMES_IMPUTED_SQL = """
WITH a AS (""" + ACQUIRE_ALL_HOMES_SQL + """),
m AS (SELECT quantile_cont(tax_value, 0.5) AS mv, quantile_cont(tax_amount, 0.5) AS ma FROM a),
f AS (SELECT parcelid, bedrooms, bathrooms, sqft, coalesce(tax_value, mv) AS tax_value, yr_built,
             coalesce(tax_amount, ma) AS tax_amount, fips FROM a, m)
SELECT trunc(parcelid)::BIGINT AS parcelid, trunc(bedrooms)::BIGINT AS bedrooms, trunc(bathrooms)::BIGINT AS bathrooms,
       trunc(sqft)::BIGINT AS sqft, trunc(tax_value)::BIGINT AS tax_value, trunc(yr_built)::BIGINT AS yr_built,
       trunc(tax_amount)::BIGINT AS tax_amount, trunc(fips)::BIGINT AS fips
FROM f WHERE bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND sqft IS NOT NULL AND tax_value IS NOT NULL
  AND yr_built IS NOT NULL AND tax_amount IS NOT NULL AND fips IS NOT NULL
"""


def wrangle_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sold homes with an exact-size 56/24/20 split label, saved as one table."""
    labelled = split.assign_split(clean_homes(spark, data_dir), SPLIT_KEY, seed=123)
    return save_table(labelled, run_path(spark, data_dir, "wrangle_homes", "splits"))


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each split of the cleaned homes."""
    return split.split_shapes(wrangle_homes(spark, data_dir))


# Columns of the cleaned homes: the two keys and the sold-homes measures.
CLEAN_COLUMN_COUNT = 2 + len(SOLD_MEASURES)

SPLIT_SHAPES_SQL = f"""
WITH c AS ({CLEAN_HOMES_SQL}),
n AS (SELECT count(*) AS n FROM c),
t AS (SELECT n, (n * 2 + 9) // 10 AS test FROM n),
v AS (SELECT n, test, ((n - test) * 3 + 9) // 10 AS validate FROM t)
SELECT 'train' AS split, (n - test - validate)::BIGINT AS n_rows, {CLEAN_COLUMN_COUNT}::INTEGER AS n_columns FROM v
UNION ALL SELECT 'validate', validate::BIGINT, {CLEAN_COLUMN_COUNT}::INTEGER FROM v
UNION ALL SELECT 'test', test::BIGINT, {CLEAN_COLUMN_COUNT}::INTEGER FROM v
"""


PROFILE_MEASURES = ["tax_value", "sqft", "bedrooms", "bathrooms"]


def profile_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the splits look alike: rows, and mean and population spread of four measures, per split.

    ``(split, n_rows, mean_<m>, sd_<m> ...)``, one row per split of the
    cleaned homes; a split that differs markedly from the others points at a
    skewed assignment.  One aggregate over the saved split table.
    """
    labelled = wrangle_homes(spark, data_dir)
    aggs = [F.count("*").alias("n_rows")]
    for m in PROFILE_MEASURES:
        aggs += [F.avg(col(m).cast("double")).alias(f"mean_{m}"), F.stddev_pop(col(m).cast("double")).alias(f"sd_{m}")]
    return labelled.groupBy("split").agg(*aggs)


def logerror_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population spread of the earlier valuation's log error per sale month.

    ``(sale_month, n, mean_logerror, sd_logerror)`` over single-family homes,
    each sale once: rows equal in id are copies, so one row per id is kept
    (copies are combined map-side), and a semi join on parcel id keeps the
    single-family sales without repeating any row.  Late arrivals count in the
    month of their sale date; sales without a date are left out.
    """
    log = read_table(spark, data_dir, "predictions_2017")
    sales = log.where(col("transactiondate").isNotNull()).dropDuplicates(["id"])
    uses = read_table(spark, data_dir, "propertylandusetype").where(col("propertylandusedesc").isin(list(SINGLE_FAMILY)))
    parcels = read_table(spark, data_dir, "properties_2017").join(small_side(uses.select("propertylandusetypeid")),
                                                                  "propertylandusetypeid").select("parcelid")
    kept = sales.join(parcels, "parcelid", "left_semi")
    return kept.groupBy(F.substring(col("transactiondate"), 1, 7).alias("sale_month")).agg(
        F.count("*").alias("n"), F.avg("logerror").alias("mean_logerror"), F.stddev_pop("logerror").alias("sd_logerror")
    )


LOGERROR_BY_MONTH_SQL = f"""
WITH s AS (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017 WHERE transactiondate IS NOT NULL),
h AS (SELECT parcelid FROM properties_2017 JOIN propertylandusetype USING (propertylandusetypeid)
      WHERE propertylandusedesc IN ({", ".join(repr(u) for u in SINGLE_FAMILY)}))
SELECT substr(transactiondate, 1, 7) AS sale_month, count(*)::BIGINT AS n, avg(logerror) AS mean_logerror,
       stddev_pop(logerror) AS sd_logerror
FROM s WHERE parcelid IN (SELECT parcelid FROM h) GROUP BY 1
"""


def logerror_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log error of earlier valuations per county and sale quarter of single-family homes.

    ``(county_id, quarter, n, mean_logerror, sd_logerror, mean_abs_logerror)``; the absolute
    errors don't cancel out.  Copies of a sale count once, and sales without a valid date
    are left out.
    """
    sales = read_table(spark, data_dir, "predictions_2017").dropDuplicates(["id"])
    day = F.when(col("transactiondate").rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_date(F.substring("transactiondate", 1, 10), "yyyy-MM-dd"))
    uses = read_table(spark, data_dir, "propertylandusetype").where(col("propertylandusedesc").isin(list(SINGLE_FAMILY)))
    homes = read_table(spark, data_dir, "properties_2017").join(small_side(uses.select("propertylandusetypeid")), "propertylandusetypeid")
    sold = sales.withColumn("day", day).where("day IS NOT NULL").join(
        homes.select("parcelid", col("regionidcounty").alias("county_id")), "parcelid"
    )
    return sold.groupBy("county_id", F.concat_ws("-Q", F.year("day"), F.quarter("day")).alias("quarter")).agg(
        F.count("*").alias("n"), F.avg("logerror").alias("mean_logerror"), F.stddev_samp("logerror").alias("sd_logerror"),
        F.avg(F.abs("logerror")).alias("mean_abs_logerror"),
    )


LOGERROR_BY_COUNTY_SQL = f"""
WITH s AS (SELECT DISTINCT id, parcelid, logerror, try_cast(substr(transactiondate, 1, 10) AS DATE) AS day FROM predictions_2017)
SELECT regionidcounty AS county_id, year(day) || '-Q' || quarter(day) AS quarter, count(*)::BIGINT AS n,
       avg(logerror) AS mean_logerror, stddev_samp(logerror) AS sd_logerror, avg(abs(logerror)) AS mean_abs_logerror
FROM s JOIN properties_2017 USING (parcelid) JOIN propertylandusetype USING (propertylandusetypeid)
WHERE day IS NOT NULL AND propertylandusedesc IN ({", ".join(repr(u) for u in SINGLE_FAMILY)}) GROUP BY 1, 2
"""


def explore_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression line, correlation and residual spread for each pair of continuous columns, on train rows."""
    train = wrangle_homes(spark, data_dir).where(F.col("split") == split.TRAIN)
    return summaries.pair_regressions(train, EXPLORE_COLUMNS)


def model_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, split, rank features two ways (k = 3), fit two one-predictor lines, predict validation rows.

    One moments aggregate over the train rows serves the F scores, every
    round of recursive elimination and both one-predictor fits.  The split
    assignment, the chosen features and the fitted lines are saved beside the
    predictions.
    """
    extract = _sold_extract(spark, data_dir).drop("tax_amount")
    prepared = clean.cast_int(clean.drop_nulls(extract), ["bedrooms", "sqft", "yr_built", "fips"])
    labelled = save_table(
        split.assign_split(prepared, SPLIT_KEY, seed=123),
        run_path(spark, data_dir, "model_home_values", "splits"),
    )
    train = labelled.where(F.col("split") == split.TRAIN)
    m = moments(train, [*MODEL_FEATURES, TARGET])
    kbest = [r["feature"] for r in selection.kbest(selection.f_score_rows(m, TARGET, MODEL_FEATURES), 3)]
    ranking = selection.rfe_ranking(m, TARGET, MODEL_FEATURES, 3)
    chosen = [("select_kbest", f) for f in kbest] + [("rfe", f) for f in MODEL_FEATURES if ranking[f] == 1]
    spark.createDataFrame(chosen, "selector string, feature string").write.mode("errorifexists").parquet(
        run_path(spark, data_dir, "model_home_values", "selected_features")
    )
    fits = {x: solve(m, TARGET, [x]) for x in ("bathrooms", "bedrooms")}
    spark.createDataFrame(
        [(x, fit.coefficients[x], fit.intercept) for x, fit in fits.items()],
        "predictor string, slope double, intercept double",
    ).write.mode("errorifexists").parquet(run_path(spark, data_dir, "model_home_values", "fits"))
    validate = labelled.where(F.col("split") == split.VALIDATE)
    out = fits["bathrooms"].predict(validate, "pred_bathrooms")
    out = fits["bedrooms"].predict(out, "pred_bedrooms")
    return out.select("parcelid", "transaction_id", "tax_value", "pred_bathrooms", "pred_bedrooms")


def _single_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows of single-family homes, sold or not."""
    uses = read_table(spark, data_dir, "propertylandusetype").where(col("propertylandusedesc").isin(list(SINGLE_FAMILY)))
    return read_table(spark, data_dir, "properties_2017").join(small_side(uses.select("propertylandusetypeid")), "propertylandusetypeid")


def quarantine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that the sold-homes extract loses through bad data, each once with the first reason that applies.

    The reasons are a missing or malformed date, a parcel that the register lacks, and a
    land use that the lookup lacks.  The sales are saved as a table of their own.
    """
    uses = read_table(spark, data_dir, "propertylandusetype").select("propertylandusetypeid", F.lit(True).alias("known"))
    parcels = read_table(spark, data_dir, "properties_2017").join(small_side(uses), "propertylandusetypeid", "left")
    parcels = parcels.groupBy("parcelid").agg(F.coalesce(F.max("known"), F.lit(False)).alias("known_use"))
    reason = (
        F.when(~F.coalesce(col("transactiondate").rlike("^[0-9]{4}"), F.lit(False)), "no date")
        .when(col("known_use").isNull(), "unknown parcel")
        .when(~col("known_use"), "unknown land use")
    )
    sales = read_table(spark, data_dir, "predictions_2017").dropDuplicates(["id"]).join(parcels, "parcelid", "left")
    bad = sales.select(col("id").alias("transaction_id"), "parcelid", "transactiondate", reason.alias("reason")).where("reason IS NOT NULL")
    return cached_extract(spark, output_path(spark, data_dir, "quarantined_sales"), lambda: bad, use_cache=False)


QUARANTINE_SALES_SQL = """
WITH s AS (SELECT DISTINCT id, parcelid, transactiondate FROM predictions_2017),
r AS (SELECT id AS transaction_id, parcelid, transactiondate, CASE
    WHEN transactiondate IS NULL OR NOT regexp_matches(transactiondate, '^[0-9]{4}') THEN 'no date'
    WHEN parcelid IS NULL OR parcelid NOT IN (SELECT parcelid FROM properties_2017 WHERE parcelid IS NOT NULL) THEN 'unknown parcel'
    WHEN parcelid NOT IN (SELECT parcelid FROM properties_2017 JOIN propertylandusetype USING (propertylandusetypeid)
                          WHERE parcelid IS NOT NULL) THEN 'unknown land use' END AS reason FROM s)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def compare_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed value per square foot of every single-family home against the median of its postal zone.

    A home without a zone has no median, and a ratio to a median of zero is NULL.
    """
    homes = _single_family(spark, data_dir).where(
        col("taxvaluedollarcnt").isNotNull() & (col("calculatedfinishedsquarefeet") > 0)
    ).select("parcelid", col("regionidzip").alias("zone"),
             (col("taxvaluedollarcnt") / col("calculatedfinishedsquarefeet")).alias("value_per_sqft"))
    zones = grouped_quantile_frame(homes.where("zone IS NOT NULL"), "zone", "value_per_sqft", [0.5])
    return homes.join(small_side(zones), "zone", "left").select(
        "parcelid", "zone", "value_per_sqft", F.col("n").alias("zone_homes"), F.col("q0").alias("zone_median"),
        F.try_divide("value_per_sqft", "q0").alias("ratio"),
    )


COMPARE_ASSESSMENTS_SQL = f"""
WITH h AS (SELECT parcelid, regionidzip AS zone, taxvaluedollarcnt / calculatedfinishedsquarefeet AS value_per_sqft
           FROM properties_2017 JOIN propertylandusetype USING (propertylandusetypeid)
           WHERE propertylandusedesc IN ({", ".join(repr(u) for u in SINGLE_FAMILY)})
             AND taxvaluedollarcnt IS NOT NULL AND calculatedfinishedsquarefeet > 0),
z AS (SELECT zone, count(*) AS zone_homes, median(value_per_sqft) AS zone_median FROM h WHERE zone IS NOT NULL GROUP BY zone)
SELECT parcelid, h.zone, value_per_sqft, zone_homes, zone_median, value_per_sqft / nullif(zone_median, 0) AS ratio
FROM h LEFT JOIN z ON h.zone = z.zone
"""


def estimate_all_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated value of every single-family home, sold or not, by a fit on the cleaned sold homes.

    Homes that cleaning would remove are estimated too; a missing measure leaves the
    estimate NULL.  The fitted terms are saved.
    """
    measures = {"bedroomcnt": "bedrooms", "bathroomcnt": "bathrooms", "calculatedfinishedsquarefeet": "sqft"}
    fit = fit_ols(clean_homes(spark, data_dir), TARGET, list(measures.values()))
    save_table(fit.terms(spark), run_path(spark, data_dir, "estimate_all_homes", "fit"))
    homes = select_columns(_single_family(spark, data_dir), {"parcelid": "parcelid", "taxvaluedollarcnt": TARGET, **measures})
    return fit.predict(homes, "estimate").select(
        "parcelid", TARGET, "estimate", (F.col(TARGET) - F.col("estimate")).alias("residual")
    )


def evaluate_home_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of four linear models of home value on every split, beside each split's mean, and the model to choose.

    The models are fitted on train rows and the one with the smallest validation error is
    chosen; of models that tie, the first.  Without rows in every split there is no result.
    The fitted terms are saved.
    """
    rows = wrangle_homes(spark, data_dir).select("split", TARGET, *[col(f).cast("double").alias(f) for f in MODEL_FEATURES])
    m = moments(rows.where(F.col("split") == split.TRAIN), [*MODEL_FEATURES, TARGET])
    best = {r["feature"] for r in selection.kbest(selection.f_score_rows(m, TARGET, MODEL_FEATURES), 3)}
    ranking = selection.rfe_ranking(m, TARGET, MODEL_FEATURES, 3)
    features = {
        "bathrooms": ["bathrooms"], "bedrooms": ["bedrooms"],
        "kbest": [f for f in MODEL_FEATURES if f in best], "rfe": [f for f in MODEL_FEATURES if ranking[f] == 1],
    }
    fits = {name: solve(m, TARGET, used) for name, used in features.items()}
    terms = [(name, t, v) for name, fit in fits.items() for t, v in [("intercept", fit.intercept), *fit.coefficients.items()]]
    save_table(spark.createDataFrame(terms, "model string, term string, coefficient double"),
               run_path(spark, data_dir, "evaluate_home_models", "fits"))
    for name, fit in fits.items():
        rows = fit.predict(rows, f"by_{name}")
    errors = [F.sqrt(F.avg((F.col(TARGET) - F.col(f"by_{name}")) ** 2)).alias(name) for name in fits]
    found = rows.groupBy("split").agg(F.count("*").alias("n"), F.stddev_pop(TARGET).alias("baseline"), *errors).collect()
    by_split = {r["split"]: r for r in found}
    out = []
    if len(by_split) == 3:
        validate = by_split[split.VALIDATE]
        least = min(validate[name] for name in fits)
        chosen = next(name for name in fits if validate[name] <= least * (1 + 1e-9))
        out = [
            (name, s, ",".join(used), r["n"], r[name], r["baseline"], r[name] < r["baseline"] * (1 - 1e-12), name == chosen)
            for name, used in features.items() for s, r in by_split.items()
        ]
    return spark.createDataFrame(out, "model string, split string, features string, n long, rmse double, "
                                      "baseline_rmse double, beats_baseline boolean, chosen boolean")
