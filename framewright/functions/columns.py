"""Column-expression helpers shared by every operator.

All helpers return native ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)

# A decimal number: optional sign, digits with at most one decimal point,
# optional exponent.  Anything else ('1d', '1,5', 'inf', 'NaN', '') is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col(name: str) -> Column:
    """Reference a column by its exact name, even with dots, spaces or brackets."""
    return F.col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integral, floating and decimal columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``KeyError`` naming every requested column the frame lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")


def as_double(c: Column) -> Column:
    """Cast to double and turn NaN into NULL, so NaN never sorts above every number."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient, NULL when either side is NULL or the divisor is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def parse_number(text: Column) -> Column:
    """Text to double after trimming white space; NULL unless the text is a decimal number."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def months_to_years(months: Column, mode: str = "round") -> Column:
    """Months as whole years: rounded half to even (default) or floored."""
    years = months.cast("double") / F.lit(12.0)
    if mode == "floor":
        return F.floor(years).cast("long")
    if mode != "round":
        raise ValueError("mode must be 'round' or 'floor'")
    return F.bround(years, 0).cast("long")


def truncate_to_long(c: Column) -> Column:
    """Cast toward zero; NULL and NaN stay NULL instead of raising."""
    return F.when(~F.isnan(c.cast("double")), c).cast("long")


def row_hash(seed: int, *cols: Column | str) -> Column:
    """64-bit hash of a seed and key columns; the same on any cluster layout."""
    return F.xxhash64(F.lit(seed), *cols)


def unit_uniform(seed: int, tag: str, *cols: Column | str) -> Column:
    """Pseudo-random double in [0, 1) derived from the seed, a tag and key columns."""
    h = row_hash(seed, F.lit(tag), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def level_name(level: str) -> str:
    """Indicator-column suffix of a category level: lower case, spaces as underscores."""
    return level.lower().replace(" ", "_")


def double_array(values: Iterable[float]) -> Column:
    """A constant ``array<double>``.

    The values travel as one text instead of one expression object per element,
    which keeps plans with thousands of landmarks quick to build; the optimizer
    turns it into a literal.  Python's ``repr`` of a float reads back to the same double.
    """
    text = ",".join(repr(float(v)) for v in values)
    return F.split(F.lit(text), ",").cast("array<double>") if text else F.array().cast("array<double>")
