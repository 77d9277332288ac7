"""Jobs that look at several tables at once."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewright.functions.columns import col
from framewright.operators import profile
from framewright.plans import homes, subscribers
from framewright.session import read_table

RAW_TABLES = ["properties_2017", "predictions_2017", "customers", "bills"]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each raw table, in one job."""
    return profile.table_shape({t: read_table(spark, data_dir, t) for t in RAW_TABLES})


def table_shape_sql(columns: dict[str, int]) -> str:
    """DuckDB text for the row counts, given each table's column count."""
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, {n}::INT AS n_columns FROM {t}"
        for t, n in columns.items()
    )


# Column counts of the raw tables as delivered.
TABLE_COLUMNS = {"properties_2017": 21, "predictions_2017": 4, "customers": 21, "bills": 8}
TABLE_SHAPE_SQL = table_shape_sql(TABLE_COLUMNS)


def refresh_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three saved extracts anew and report the rows, columns and complete rows that each now holds.

    Later jobs read the new copies; one left by a stopped run is never read.
    """
    jobs = {
        "acquire_sold_homes": homes.acquire_sold_homes,
        "acquire_all_homes": homes.acquire_all_homes,
        "acquire_subscribers": subscribers.acquire_subscribers,
    }
    rows = []
    for name, job in jobs.items():
        extract = job(spark, data_dir, use_cache=False)
        complete = reduce(and_, [col(c).isNotNull() for c in extract.columns])
        n, whole = extract.agg(F.count("*"), F.count_if(complete)).first()
        rows.append((name, n, len(extract.columns), whole))
    return spark.createDataFrame(rows, "extract string, n_rows long, n_columns int, complete_rows long")
