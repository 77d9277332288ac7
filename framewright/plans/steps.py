"""Single-step jobs: one operator each, over the given tables.

The pipelines in ``homes``, ``subscribers`` and ``bills`` chain these steps;
here each runs on its own so it can be checked, timed and reused alone.  Each
job is a function of ``(spark, data_dir)``; ``<NAME>_SQL`` beside a job states
its result for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewright.functions.columns import col
from framewright.operators import clean, metrics, relational, split
from framewright.operators.linear import fit_simple
from framewright.plans.bills import bills, stand_in
from framewright.plans.homes import SINGLE_FAMILY_CODE
from framewright.plans.register import REGISTER_TYPES, register
from framewright.plans.subscribers import LOOKUPS
from framewright.session import read_table

# -- projections -------------------------------------------------------------

# Register columns and the names the extracts give them.
MEASURE_NAMES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "sqft",
    "taxvaluedollarcnt": "tax_value",
}
DROPPED = ["propertycountylandusecode", "propertyzoningdesc", "assessmentyear"]


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel id and four measures under their extract names, in that order."""
    return relational.select_columns(register(spark, data_dir), {"parcelid": "parcelid", **MEASURE_NAMES})


SELECT_COLUMNS_SQL = "SELECT parcelid, " + ", ".join(f"{a} AS {b}" for a, b in MEASURE_NAMES.items()) + \
    " FROM properties_2017"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register column, four renamed; a mapped name the register lacks is ignored."""
    return relational.rename_columns(register(spark, data_dir), {**MEASURE_NAMES, "garage_spaces_total": "garages"})


RENAME_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{n} AS {MEASURE_NAMES[n]}" if n in MEASURE_NAMES else n for n, _t in REGISTER_TYPES
) + " FROM properties_2017"


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register without its two text codes and the assessment year."""
    return relational.drop_columns(register(spark, data_dir), DROPPED)


DROP_COLUMNS_SQL = "SELECT " + ", ".join(n for n, _t in REGISTER_TYPES if n not in DROPPED) + " FROM properties_2017"


# -- filters -----------------------------------------------------------------

def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels with living area strictly between 500 and 2,500 square feet."""
    df = register(spark, data_dir).select("parcelid", "calculatedfinishedsquarefeet")
    return relational.filter_open_range(df, "calculatedfinishedsquarefeet", 500, 2500)


FILTER_RANGE_SQL = """
SELECT parcelid, calculatedfinishedsquarefeet FROM properties_2017
WHERE calculatedfinishedsquarefeet > 500 AND calculatedfinishedsquarefeet < 2500
"""

# Land-use codes of single-family homes, stated and inferred.
SINGLE_FAMILY_CODES = [SINGLE_FAMILY_CODE, 275]


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels whose land-use code is one of the single-family codes."""
    df = register(spark, data_dir).select("parcelid", "propertylandusetypeid")
    return df.where(col("propertylandusetypeid").isin(SINGLE_FAMILY_CODES))


FILTER_IN_SQL = f"""
SELECT parcelid, propertylandusetypeid FROM properties_2017
WHERE propertylandusetypeid IN ({", ".join(str(c) for c in SINGLE_FAMILY_CODES)})
"""


def filter_date_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose date text starts with 2017 (a time of day may follow the date)."""
    log = read_table(spark, data_dir, "predictions_2017").select("id", "parcelid", "transactiondate")
    return relational.filter_prefix(log, "transactiondate", "2017")


FILTER_DATE_PREFIX_SQL = """
SELECT id, parcelid, transactiondate FROM predictions_2017 WHERE starts_with(transactiondate, '2017')
"""


# -- casts -------------------------------------------------------------------

CAST_COLUMNS = ["bedroomcnt", "calculatedfinishedsquarefeet", "taxamount"]


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms, living area and tax truncated toward zero as bigint; NULL stays NULL."""
    return clean.cast_int(register(spark, data_dir).select("parcelid", *CAST_COLUMNS), CAST_COLUMNS)


CAST_INT_SQL = "SELECT parcelid, " + ", ".join(f"trunc({c})::BIGINT AS {c}" for c in CAST_COLUMNS) + \
    " FROM properties_2017"


def cast_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year built as an integer-valued text label."""
    return clean.cast_category(register(spark, data_dir).select("parcelid", "yearbuilt"), ["yearbuilt"])


CAST_CATEGORY_SQL = "SELECT parcelid, trunc(yearbuilt)::BIGINT::VARCHAR AS yearbuilt FROM properties_2017"


# -- joins -------------------------------------------------------------------

def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel with its land-use description; the lookup is broadcast after a size check."""
    df = register(spark, data_dir).select("parcelid", "propertylandusetypeid")
    lookup = read_table(spark, data_dir, "propertylandusetype")
    return relational.join_lookup(df, lookup, "propertylandusetypeid")


JOIN_LOOKUP_SQL = """
SELECT propertylandusetypeid, parcelid, propertylandusedesc
FROM properties_2017 JOIN propertylandusetype USING (propertylandusetypeid)
"""


def join_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (parcel, recorded sale) pair: one row per match, copies of a sale kept."""
    parcels = register(spark, data_dir).select("parcelid", "taxvaluedollarcnt")
    sales = read_table(spark, data_dir, "predictions_2017").select("id", "parcelid", "logerror")
    return parcels.join(sales, "parcelid")


JOIN_TRANSACTIONS_SQL = """
SELECT parcelid, taxvaluedollarcnt, id, logerror FROM properties_2017 JOIN predictions_2017 USING (parcelid)
"""


# Subscriber account columns in table order.
ACCOUNT_COLUMNS = [
    "customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure", "phone_service", "multiple_lines",
    "internet_service_type_id", "online_security", "online_backup", "device_protection", "tech_support",
    "streaming_tv", "streaming_movies", "contract_type_id", "paperless_billing", "payment_type_id",
    "monthly_charges", "total_charges", "churn",
]


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts joined to all three lookups, every column kept; each join key once, keys first."""
    dims = [(read_table(spark, data_dir, table), key) for table, key, _label in LOOKUPS]
    return relational.join_star(read_table(spark, data_dir, "customers"), dims)


def _join_star_sql() -> str:
    keys = [key for _t, key, _l in LOOKUPS]
    first = list(reversed(keys)) + [c for c in ACCOUNT_COLUMNS if c not in keys] + [label for _t, _k, label in LOOKUPS]
    joins = " ".join(f"JOIN {table} USING ({key})" for table, key, _l in LOOKUPS)
    return f"SELECT {', '.join(first)} FROM customers {joins}"


JOIN_STAR_SQL = _join_star_sql()


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted tip line and the mean-tip baseline, side by side on the bill key."""
    df = bills(spark, data_dir).select("bill_id", "total_bill", "tip")
    line = fit_simple(df.where(col("tip").isNotNull() & col("total_bill").isNotNull()), "total_bill", "tip")
    fitted = line.predict(df, "line").select("bill_id", "tip", "line")
    baseline = metrics.baseline_predict(df.select("bill_id", "tip"), "tip").select("bill_id", "baseline")
    return relational.align_columns(fitted, baseline, "bill_id")


ALIGN_COLUMNS_SQL = """
WITH f AS (SELECT regr_slope(tip, total_bill) AS b, regr_intercept(tip, total_bill) AS a, avg(tip) AS m FROM bills)
SELECT bill_id, tip, a + b * total_bill AS line, m AS baseline FROM bills, f
"""


# -- features, target and splits ---------------------------------------------

def features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows of the 56/24/20 bill split as bill key, numeric features and the tip."""
    df = bills(spark, data_dir).select("bill_id", "total_bill", col("size").alias("party_size"), "tip")
    labelled = split.assign_split(df, ["bill_id"], seed=123)
    _features, frame = relational.features_target(
        labelled.where(F.col("split") == split.TRAIN), "tip", key="bill_id"
    )
    return frame


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber rows split 56/24/20 with exact sizes, the churn share kept in every split."""
    df = read_table(spark, data_dir, "customers").select("customer_id", "churn")
    return split.assign_split(df, ["customer_id"], seed=123, stratify="churn")


# -- single error figures of the stand-in tip prediction ---------------------

def _figure(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return metrics.error_summary(stand_in(bills(spark, data_dir)), "tip", "yhat").select(name)


def sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of squared residuals."""
    return _figure(spark, data_dir, "sse")


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSE divided by the number of bills."""
    return _figure(spark, data_dir, "mse")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square root of the MSE."""
    return _figure(spark, data_dir, "rmse")


def ess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained sum of squares around the mean tip."""
    return _figure(spark, data_dir, "ess")


def tss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sum of squares of the tip around its mean."""
    return _figure(spark, data_dir, "tss")


def r2_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """ESS over TSS."""
    return metrics.r2_scores(stand_in(bills(spark, data_dir)), "tip", "yhat").select("r2_explained")


def r2_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One minus SSE over TSS."""
    return metrics.r2_scores(stand_in(bills(spark, data_dir)), "tip", "yhat").select("r2_standard")


# The figures' own SQL, over the same stand-in prediction.
_FIGURES_CTE = """
WITH b AS (SELECT tip AS y, 0.15 * total_bill AS yhat FROM bills),
m AS (SELECT avg(y) AS ybar, count(*) AS n FROM b),
e AS (SELECT any_value(n) AS n, sum((y - yhat) * (y - yhat)) AS sse,
             sum(CASE WHEN yhat IS NOT NULL THEN (yhat - ybar) * (yhat - ybar) END) AS ess,
             sum(CASE WHEN y IS NOT NULL THEN (y - ybar) * (y - ybar) END) AS tss
      FROM b, m)
"""
SSE_SQL = _FIGURES_CTE + "SELECT sse FROM e"
MSE_SQL = _FIGURES_CTE + "SELECT sse / n AS mse FROM e"
RMSE_SQL = _FIGURES_CTE + "SELECT sqrt(sse / n) AS rmse FROM e"
ESS_SQL = _FIGURES_CTE + "SELECT ess FROM e"
TSS_SQL = _FIGURES_CTE + "SELECT tss FROM e"
R2_EXPLAINED_SQL = _FIGURES_CTE + "SELECT ess / nullif(tss, 0) AS r2_explained FROM e"
R2_STANDARD_SQL = _FIGURES_CTE + "SELECT 1 - sse / nullif(tss, 0) AS r2_standard FROM e"
