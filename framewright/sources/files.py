"""File sources and sinks: Parquet tables and header CSV exports.

CSV options are chosen so a write followed by a read returns the same rows:
fields holding commas or quotes are quoted with RFC-4180 doubling, leading
and trailing spaces are kept on both sides, a NULL is an empty unquoted field
and empty text is written as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# Spark turns every field equal to ``nullValue`` into NULL, a quoted empty
# field included.  Quoted empty fields are therefore read as this marker and
# mapped back to empty text in string columns.
_EMPTY_MARK = "\u0000empty\u0000"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = True
) -> DataFrame:
    """Header CSV with a declared schema (or inferred types when none is given).

    ``multi_line`` lets a quoted field hold line breaks; each file is then
    parsed by one task, which keeps full parallelism for the many part files
    that ``write_csv`` produces.  Turn it off for a few very large files known
    to hold no line breaks inside fields, so Spark can split them.
    """
    reader = spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"})
    reader = reader.option("emptyValue", _EMPTY_MARK).option("multiLine", str(multi_line).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *[
            F.when(F.col(f"`{c}`") == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
            if c in text else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header CSV files without an index column.

    By default an existing ``path`` is an error; pass ``mode="overwrite"`` to
    replace output the caller owns.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
