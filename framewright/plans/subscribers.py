"""Subscriber-churn pipeline: acquire, tidy, encode, split and explore accounts.

The customer table meets three small lookups (internet service, contract and
payment types) in broadcast joins; encoding learns its levels in one
aggregate; the stratified split keeps the churn share in every split.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewright.functions.columns import col, months_to_years as years_of, parse_number
from framewright.operators import clean, encode, profile, split, summaries
from framewright.operators.relational import drop_columns, join_star, rename_columns
from framewright.operators.scale import fit_standard
from framewright.session import output_path, read_table, run_path, save_table
from framewright.sources.cache import cached_extract
from framewright.sources.files import read_csv, write_csv
from framewright.sources.synthetic import synthetic_table as make_synthetic

LOOKUPS = [
    ("internet_service_types", "internet_service_type_id", "internet_service_type"),
    ("contract_types", "contract_type_id", "contract_type"),
    ("payment_types", "payment_type_id", "payment_type"),
]
ID_COLUMNS = ["customer_id", "internet_service_type_id", "contract_type_id", "payment_type_id"]
DROP_FIRST_COLUMNS = [
    "gender", "partner", "dependents", "online_security", "online_backup", "phone_service",
    "device_protection", "tech_support", "streaming_tv", "streaming_movies", "paperless_billing", "churn",
]
FULL_COLUMNS = ["multiple_lines", "contract_type", "internet_service_type", "payment_type"]
# Indicator renames of the drop-first columns; every other ``x_yes`` becomes ``x``.
DROP_FIRST_RENAMES = {"gender_male": "is_male", "partner_yes": "has_partner",
                      "dependents_yes": "has_dependents", "churn_yes": "churn"}
# Names of the full indicators by the level they stand for.
FULL_NAMES = {
    "multiple_lines": {"No": "one_line", "No phone service": "no_phone_service", "Yes": "has_multiple_lines"},
    "contract_type": {"Month-to-month": "month_to_month", "One year": "one_year", "Two year": "two_year"},
    "internet_service_type": {"DSL": "dsl_int", "Fiber optic": "fiber_int", "None": "no_internet"},
    "payment_type": {
        "Bank transfer (automatic)": "bt_auto", "Credit card (automatic)": "cc_auto",
        "Electronic check": "elecc_nonauto", "Mailed check": "mailc_nonauto",
    },
}
CATEGORY_COLUMNS = ["gender", "partner", "multiple_lines", "tech_support"]
EXPLORE_CATEGORIES = ["contract_type", "internet_service_type", "payment_type"]


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers")


# -- building blocks ---------------------------------------------------------

def subscriber_accounts(accounts: DataFrame, internet: DataFrame, contract: DataFrame, payment: DataFrame) -> DataFrame:
    """Accounts with their three labels; each key once, account columns in their own order."""
    joined = join_star(accounts, [(internet, "internet_service_type_id"), (contract, "contract_type_id"),
                                  (payment, "payment_type_id")])
    return joined.select(*[col(c) for c in accounts.columns], *[col(label) for _t, _k, label in LOOKUPS])


def tidy_accounts(df: DataFrame) -> DataFrame:
    """Remove repeated rows first, then the account id and the three lookup ids."""
    return drop_columns(clean.drop_duplicates(df), ID_COLUMNS)


def clean_accounts(df: DataFrame, levels: dict[str, list[str]] | None = None, dedupe: bool = False) -> DataFrame:
    """Numeric total charges, drop-first and full indicators, fixed names.

    Repeated rows are kept unless ``dedupe=True`` removes them first.
    """
    if dedupe:
        df = clean.drop_duplicates(df)
    levels = levels if levels is not None else encode.fit_levels(df, DROP_FIRST_COLUMNS + FULL_COLUMNS)
    levels = {**levels, "churn": sorted({"No", "Yes", *levels["churn"]})}  # the label stays, also if all accounts have the same
    out = df.withColumn("total_charges", parse_number(col("total_charges")))
    first = encode.OneHotModel({c: levels[c] for c in DROP_FIRST_COLUMNS}, drop_first=True)
    full = encode.OneHotModel({c: levels[c] for c in FULL_COLUMNS}, drop_first=False)
    renames: dict[str, str] = {}
    for _src, name, _lv in first.output_columns():
        if name in DROP_FIRST_RENAMES:
            renames[name] = DROP_FIRST_RENAMES[name]
        elif name.endswith("_yes"):
            renames[name] = name[: -len("_yes")]
    for c, name, for_levels in full.output_columns():
        if for_levels[0] in FULL_NAMES[c]:
            renames[name] = FULL_NAMES[c][for_levels[0]]
    out = first.transform(out, drop_source=True)
    out = full.transform(out, drop_source=False)
    out = drop_columns(out, ["payment_type_id", "contract_type_id"])
    return rename_columns(out, {"internet_service_type_id": "internet_type", **renames})


# -- jobs --------------------------------------------------------------------

def _accounts_extract(spark: SparkSession, data_dir: str, use_cache: bool = True) -> DataFrame:
    path = output_path(spark, data_dir, "extracts", "subscribers")
    return cached_extract(
        spark,
        path,
        lambda: subscriber_accounts(customers(spark, data_dir), *[read_table(spark, data_dir, t) for t, _k, _l in LOOKUPS]),
        use_cache,
    )


def acquire_subscribers(spark: SparkSession, data_dir: str, use_cache: bool = True) -> DataFrame:
    """Accounts joined to their three labels, saved once as a shared extract and reused.

    ``use_cache=False`` builds the extract again, and later jobs read the new one.
    """
    return _accounts_extract(spark, data_dir, use_cache)


ACQUIRE_SUBSCRIBERS_SQL = """
SELECT c.*, i.internet_service_type, k.contract_type, p.payment_type
FROM customers c
JOIN internet_service_types i ON i.internet_service_type_id = c.internet_service_type_id
JOIN contract_types k ON k.contract_type_id = c.contract_type_id
JOIN payment_types p ON p.payment_type_id = c.payment_type_id
"""


def tidy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tidy_accounts(_accounts_extract(spark, data_dir))


TIDY_SUBSCRIBERS_SQL = (
    "SELECT gender, senior_citizen, partner, dependents, tenure, phone_service, multiple_lines, online_security, "
    "online_backup, device_protection, tech_support, streaming_tv, streaming_movies, paperless_billing, "
    "monthly_charges, total_charges, churn, internet_service_type, contract_type, payment_type FROM "
    "(SELECT DISTINCT * FROM (" + ACQUIRE_SUBSCRIBERS_SQL + "))"
)


def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_accounts(_accounts_extract(spark, data_dir))


# The levels of the encoded account columns, sorted by code point.
ACCOUNT_LEVELS = {
    **{c: ["No", "Yes"] for c in ("partner", "dependents", "phone_service", "paperless_billing", "churn")},
    **{c: ["No", "No internet service", "Yes"] for c in (
        "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies")},
    "gender": ["Female", "Male"],
    "multiple_lines": ["No", "No phone service", "Yes"],
    "contract_type": ["Month-to-month", "One year", "Two year"],
    "internet_service_type": ["DSL", "Fiber optic", "None"],
    "payment_type": ["Bank transfer (automatic)", "Credit card (automatic)", "Electronic check", "Mailed check"],
}


def _clean_subscribers_sql() -> str:
    number = (r"CASE WHEN regexp_matches(regexp_replace(total_charges, '^\s+|\s+$', '', 'g'), "
              r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
              r"THEN TRY_CAST(regexp_replace(total_charges, '^\s+|\s+$', '', 'g') AS DOUBLE) END")
    cols = ["customer_id", "senior_citizen", "tenure", "multiple_lines", "internet_service_type_id AS internet_type",
            "monthly_charges", f"{number} AS total_charges", "internet_service_type", "contract_type", "payment_type"]
    for c in DROP_FIRST_COLUMNS:
        for level in ACCOUNT_LEVELS[c][1:]:
            name = f"{c}_{level.lower().replace(' ', '_')}"
            name = DROP_FIRST_RENAMES.get(name, name[: -len("_yes")] if name.endswith("_yes") else name)
            cols.append(f"coalesce({c} = {level!r}, false)::INTEGER AS {name}")
    for c in FULL_COLUMNS:
        for level, name in FULL_NAMES[c].items():
            cols.append(f"coalesce({c} = {level!r}, false)::INTEGER AS {name}")
    return f"SELECT {', '.join(cols)} FROM ({ACQUIRE_SUBSCRIBERS_SQL})"


CLEAN_SUBSCRIBERS_SQL = _clean_subscribers_sql()


def prep_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accounts split 56/24/20 with the churn share kept in every split, saved as one table."""
    labelled = split.assign_split(clean_subscribers(spark, data_dir), ["customer_id"], seed=123, stratify="churn")
    return save_table(labelled, run_path(spark, data_dir, "prep_subscribers", "splits"))


def explore_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, interval and overall mean of charges and tenure years per category level, on train rows."""
    train = prep_subscribers(spark, data_dir).where(F.col("split") == split.TRAIN)
    train = train.withColumn("tenure_years", years_of(col("tenure")))
    return summaries.category_means(train, EXPLORE_CATEGORIES, ["monthly_charges", "tenure_years"])


def model_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every prepared account, by a logistic fit on the train rows.

    Features are standardised by the train rows and their weights lightly penalised, so the
    fit is unique for collinear ones too; a missing feature counts as the train mean.  With
    one outcome only, that is everyone's probability, and without train rows it is NULL.
    The weights, and the mean log loss per split beside that of the train share, are saved.
    """
    rows = prep_subscribers(spark, data_dir)
    indicators = [f.name for f in rows.schema if f.dataType.simpleString() == "int" and f.name != "churn"]
    features = list(dict.fromkeys(["senior_citizen", "tenure", "monthly_charges", *indicators]))
    train = rows.where(F.col("split") == split.TRAIN)
    share = train.agg(F.avg("churn")).first()[0]
    kept = ["customer_id", "split", "churn"]
    if share is None:
        return rows.select(*kept, F.lit(None).cast("double").alias("churn_probability"))
    scaler = fit_standard(train, features)
    scaled = scaler.transform(rows, suffix="", keep=kept).fillna(0.0, features)
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(scaled)
    probability = F.lit(float(share))
    if 0 < share < 1:
        # The penalty is half of regParam times the squared weights.
        fitted = LogisticRegression(labelCol="churn", regParam=0.01, standardization=False, tol=1e-13, maxIter=1000).fit(
            vectors.where(F.col("split") == split.TRAIN)
        )
        vectors = fitted.transform(vectors)
        probability = vector_to_array("probability")[1]
        weights = [("intercept", float(fitted.intercept)), *zip(features, map(float, fitted.coefficients))]
        save_table(spark.createDataFrame(weights, "term string, weight double"), run_path(spark, data_dir, "model_churn", "weights"))
    scored = vectors.select(*kept, probability.alias("churn_probability"))

    def loss(p: Column) -> Column:
        return F.avg(-F.log(F.when(F.col("churn") == 1, p).otherwise(1 - p)))

    losses = scored.groupBy("split").agg(loss(F.col("churn_probability")).alias("log_loss"), loss(F.lit(float(share))).alias("share_log_loss"))
    save_table(losses, run_path(spark, data_dir, "model_churn", "losses"))
    return scored


def mean_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly charge of accounts that churned."""
    return profile.mean_where(customers(spark, data_dir), col("churn") == "Yes", "monthly_charges", "mean_monthly_charges")


MEAN_WHERE_SQL = "SELECT count(*) AS n, avg(monthly_charges) AS mean_monthly_charges FROM customers WHERE churn = 'Yes'"


def share_where(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.share_where(customers(spark, data_dir), col("churn") == "Yes")


SHARE_WHERE_SQL = "SELECT avg(CASE WHEN churn = 'Yes' THEN 1.0 ELSE 0.0 END)::DOUBLE AS share FROM customers"


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_shares(customers(spark, data_dir), "payment_type_id")


VALUE_SHARES_SQL = """
SELECT payment_type_id AS value, count(*) AS count,
       count(*) / (SELECT count(payment_type_id) FROM customers) AS share
FROM customers WHERE payment_type_id IS NOT NULL GROUP BY payment_type_id
"""


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month fibre accounts with more than a year of tenure."""
    df = customers(spark, data_dir)
    return df.where((col("contract_type_id") == 1) & (col("internet_service_type_id") == 2) & (col("tenure") > 12))


FILTER_COMPARE_SQL = "SELECT * FROM customers WHERE contract_type_id = 1 AND internet_service_type_id = 2 AND tenure > 12"


def months_to_years(spark: SparkSession, data_dir: str) -> DataFrame:
    df = customers(spark, data_dir)
    return df.select("customer_id", "tenure", years_of(col("tenure")).alias("tenure_years"))


MONTHS_TO_YEARS_SQL = "SELECT customer_id, tenure, round_even(tenure / 12.0, 0)::BIGINT AS tenure_years FROM customers"


def to_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    df = customers(spark, data_dir)
    return df.select("customer_id", "total_charges", parse_number(col("total_charges")).alias("total_charges_num"))


TO_NUMERIC_SQL = r"""
SELECT customer_id, total_charges,
       CASE WHEN regexp_matches(regexp_replace(total_charges, '^\s+|\s+$', '', 'g'),
                                '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(regexp_replace(total_charges, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_charges_num
FROM customers
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    df = customers(spark, data_dir).select("customer_id", "multiple_lines", "online_security")
    return encode.one_hot(df, ["multiple_lines", "online_security"])


def _indicator_sql(column: str, levels: list[str]) -> str:
    names = {}
    for level in levels:
        names.setdefault(f"{column}_{level.lower().replace(' ', '_')}", []).append(level)
    return ", ".join(
        f"coalesce({column} IN ({', '.join(repr(v) for v in lvs)}), false)::INTEGER AS {name}" for name, lvs in names.items()
    )


# The levels the customer table holds, sorted by code point.
CUSTOMER_LEVELS = {
    "multiple_lines": ["No", "No phone service", "Yes"],
    "online_security": ["No", "No internet service", "Yes"],
    "gender": ["Female", "Male"],
    "partner": ["No", "Yes"],
    "tech_support": ["No", "No internet service", "Yes"],
    "churn": ["No", "Yes"],
}

ONE_HOT_SQL = (
    "SELECT customer_id, "
    + ", ".join(_indicator_sql(c, CUSTOMER_LEVELS[c]) for c in ("multiple_lines", "online_security"))
    + " FROM customers"
)


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    df = customers(spark, data_dir).select("customer_id", "gender", "partner", "tech_support", "churn")
    return encode.one_hot(df, ["gender", "partner", "tech_support", "churn"], drop_first=True)


ONE_HOT_DROP_FIRST_SQL = (
    "SELECT customer_id, "
    + ", ".join(_indicator_sql(c, CUSTOMER_LEVELS[c][1:]) for c in ("gender", "partner", "tech_support", "churn"))
    + " FROM customers"
)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_duplicates(customers(spark, data_dir))


DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM customers"


def category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    df = customers(spark, data_dir)
    return summaries.category_means(df, CATEGORY_COLUMNS, ["monthly_charges", "tenure"])


CATEGORY_MEANS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS cat_column, {c}::VARCHAR AS level, '{v}' AS con_column, count({v})::BIGINT AS n,
       avg({v}::DOUBLE) AS mean,
       CASE WHEN count({v}) >= 2 THEN avg({v}::DOUBLE) - 1.96 * stddev_samp({v}::DOUBLE) / sqrt(count({v})) END AS ci_low,
       CASE WHEN count({v}) >= 2 THEN avg({v}::DOUBLE) + 1.96 * stddev_samp({v}::DOUBLE) / sqrt(count({v})) END AS ci_high,
       (SELECT avg({v}::DOUBLE) FROM customers) AS overall_mean
FROM customers WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in CATEGORY_COLUMNS for v in ("monthly_charges", "tenure")
)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts as header CSV in place of the last run's copy and read them back with their schema."""
    df = customers(spark, data_dir)
    path = output_path(spark, data_dir, "csv_sink", "customers")
    write_csv(df, path, mode="overwrite")
    return read_csv(spark, path, df.schema)


CSV_SINK_SQL = "SELECT * FROM customers"


def synthetic_table(spark: SparkSession, data_dir: str, seed: int = 406) -> DataFrame:
    """Seeded preference table with one row per account row (repeated rows counted)."""
    n = customers(spark, data_dir).count()
    return make_synthetic(spark, n, seed)
