"""Cleaning: missing values, duplicates, outliers and type conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewright.functions.columns import col, parse_number, require_columns, truncate_to_long
from framewright.operators.quantiles import exact_quantiles


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any column (or in ``subset``)."""
    return df.na.drop("any", subset=list(subset) if subset else None)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in every column (NULL equals NULL).

    Spark combines copies map-side before the shuffle, so a group of copies
    holding a large share of the table never reaches one task whole.
    """
    return df.dropDuplicates()


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column's non-missing values."""
    return {r["column"]: r["value"] for r in exact_quantiles(df, columns, [0.5])}


def impute_median(df: DataFrame, columns: Sequence[str], medians: dict[str, float | None] | None = None) -> DataFrame:
    """Fill missing values with each column's median; the columns become doubles.

    Widening first keeps a median such as 2.5 intact in an integer column.
    """
    require_columns(df, columns)
    medians = medians if medians is not None else column_medians(df, columns)
    return df.withColumns(
        {c: F.coalesce(col(c).cast("double"), F.lit(medians[c]).cast("double")) for c in columns}
    )


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """(q1 - k iqr, q3 + k iqr) of a column's non-missing values."""
    q = exact_quantiles(df, [column], [0.25, 0.75])
    q1, q3 = q[0]["value"], q[1]["value"]
    if q1 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def remove_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Remove rows outside the IQR fences of each column, column by column in order.

    Each column's quartiles come from the rows that survived the columns
    before it, so order matters.  Bounds are strict and NULL fails; a zero IQR
    removes every row.  Fences enter the plan as literals, so the plan stays a
    chain of filters rather than growing self-joins.
    """
    require_columns(df, columns)
    out = df
    for c in columns:
        low, high = iqr_fences(out, c, k)
        if low is None:
            out = out.where(F.lit(False))
            continue
        out = out.where((col(c) > F.lit(low)) & (col(c) < F.lit(high)))
    return out


def cast_int(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Truncate chosen columns (default all) toward zero as bigint; absent names are skipped."""
    names = [c for c in (columns if columns is not None else df.columns) if c in df.columns]
    return df.withColumns({c: truncate_to_long(col(c)) for c in names})


def cast_category(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn numbers into integer-valued text labels, e.g. 1987.0 -> '1987'."""
    names = [c for c in columns if c in df.columns]
    return df.withColumns({c: truncate_to_long(col(c)).cast("string") for c in names})


def to_numeric(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Parse text as a number; text that is not a decimal number becomes NULL."""
    return df.withColumn(output or column, parse_number(col(column)))
