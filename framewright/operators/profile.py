"""Profiling aggregates: shapes, missing values, ranges, frequencies, correlations.

Each profile is one aggregate over the table (all columns at once), turned
into a long result with ``inline`` of an array of structs.  Frequency tables
group by value first, so copies of a hot value are combined map-side, and
only the aggregated (value, count) rows are ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewright.functions.columns import FLOATING_TYPES, INTEGRAL_TYPES, as_double, col, numeric_columns, require_columns
from framewright.operators.ranking import row_numbers


def _long(df: DataFrame, items: list[Column]) -> DataFrame:
    return df.agg(F.array(*items).alias("__a")).select(F.inline("__a"))


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows, n_columns)`` for each named table, in one job."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("long"), F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_info(df: DataFrame) -> DataFrame:
    """``(column_name, position, data_type, non_null)`` for every column."""
    items = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(col(f.name)).alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _long(df, items)


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)``; empty text is a value, not a NULL."""
    items = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(col(c).isNull()).alias("null_count")) for c in df.columns
    ]
    return _long(df, items)


def column_range(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, min_value, max_value)`` of numeric columns, as doubles."""
    names = list(columns) if columns is not None else numeric_columns(df)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.min(as_double(col(c))).alias("min_value"),
            F.max(as_double(col(c))).alias("max_value"),
        )
        for c in names
    ]
    return _long(df, items)


def column_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n, mean)`` of numeric columns over their non-missing values."""
    names = list(columns) if columns is not None else numeric_columns(df)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(as_double(col(c))).alias("n"),
            F.avg(as_double(col(c))).alias("mean"),
        )
        for c in names
    ]
    return _long(df, items)


def mean_where(df: DataFrame, condition: Column, column: str, name: str | None = None) -> DataFrame:
    """One row: ``n`` rows passing the test and the mean of ``column`` among them."""
    kept = df.where(condition)
    return kept.agg(F.count("*").alias("n"), F.avg(as_double(col(column))).alias(name or f"mean_{column}"))


def count_where(df: DataFrame, condition: Column) -> DataFrame:
    """One row: the number of rows passing the test (NULL fails)."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias("n"))


def share_where(df: DataFrame, condition: Column) -> DataFrame:
    """One row: share of all rows passing the test; NULL counts as not passing."""
    return df.agg(F.avg(F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0))).alias("share"))


def _counts(df: DataFrame, column: str) -> DataFrame:
    return df.where(col(column).isNotNull()).groupBy(col(column).alias("value")).agg(F.count("*").alias("count"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(value, count, rank)``: most frequent first, ties by value.

    Ranks are positions among the distinct values (never the table's rows),
    numbered in parallel when there are many of them.
    """
    return row_numbers(_counts(df, column), [F.desc("count"), F.asc("value")], "rank")


def counts_by_value(df: DataFrame, column: str) -> DataFrame:
    """``(value, count, position)`` ordered by value, as behind a bar chart."""
    return row_numbers(_counts(df, column), [F.asc("value")], "position")


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """``(value, count, share)`` with shares of the non-missing total."""
    counts = _counts(df, column)
    total = df.agg(F.count(col(column))).first()[0]
    return counts.select(
        "value", "count", F.try_divide(F.col("count").cast("double"), F.lit(total).cast("double")).alias("share")
    )


def column_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, mode_value, count)``: every most frequent value of each column."""
    require_columns(df, columns)
    items = [F.struct(F.lit(c).alias("column_name"), as_double(col(c)).alias("mode_value")) for c in columns]
    long = df.select(F.inline(F.array(*items))).where(F.col("mode_value").isNotNull())
    counts = long.groupBy("column_name", "mode_value").agg(F.count("*").alias("count"))
    top = counts.groupBy("column_name").agg(F.max("count").alias("count"))
    return counts.join(top, ["column_name", "count"]).select("column_name", "mode_value", "count")


def _value_counts_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(cid, i, d, s, cnt)``: rows per (column, value), NULL included as its own value.

    Each column's value sits in one typed slot (integral as ``i``, floating
    point as ``d``, anything else, decimals included, as text ``s``), so
    values are compared exactly as stored.  Grouping by value combines copies map-side, so a value
    held by a third of all rows costs one row per task before the shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    items = []
    for i, name in enumerate(columns):
        c = col(name)
        t = types[name]
        integral = isinstance(t, INTEGRAL_TYPES)
        fractional = isinstance(t, FLOATING_TYPES)
        items.append(
            F.struct(
                F.lit(i).alias("cid"),
                (c.cast("long") if integral else F.lit(None).cast("long")).alias("i"),
                (c.cast("double") if fractional else F.lit(None).cast("double")).alias("d"),
                (F.lit(None).cast("string") if integral or fractional else c.cast("string")).alias("s"),
            )
        )
    long = df.select(F.inline(F.array(*items)))
    return long.groupBy("cid", "i", "d", "s").agg(F.count("*").alias("cnt"))


def count_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, n_distinct)``: exact distinct non-missing values, text compared as stored.

    One job for all columns: (column, value) pairs are counted with map-side
    combining and then counted per column, instead of one expanded copy of
    the table per distinct aggregate.
    """
    require_columns(df, columns)
    names = F.array(*[F.lit(c) for c in columns])
    present = F.col("i").isNotNull() | F.col("d").isNotNull() | F.col("s").isNotNull()
    per = _value_counts_long(df, columns).groupBy("cid").agg(F.count_if(present).alias("n_distinct"))
    return per.select(F.element_at(names, F.col("cid") + 1).alias("column_name"), "n_distinct")


def count_distinct_approx(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """``(column_name, n_distinct_approx)`` from HyperLogLog++ sketches (relative error ``rsd``)."""
    items = [
        F.struct(F.lit(c).alias("column_name"), F.approx_count_distinct(col(c), rsd).alias("n_distinct_approx"))
        for c in columns
    ]
    return _long(df, items)


def _correlations(df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """``(x, y, n, corr)`` for pairs of columns by position, each over the rows where both are present.

    All pairs share one aggregate of plain sums and products, grouped by which
    columns are missing.  Values are taken from their column's mean first, so
    a large mean costs no precision.  A pair then adds up the groups that have
    both columns.  A column that is constant in them has no correlation, and
    otherwise one with itself of exactly 1.
    """
    p = range(len(columns))
    values = df.select(*[as_double(col(c)).alias(f"v{i}") for i, c in enumerate(columns)])
    means = values.agg(*[F.avg(f"v{i}") for i in p]).first()
    centred = values.select("*", *[(F.col(f"v{i}") - F.lit(means[i])).alias(f"c{i}") for i in p])
    needed = sorted({*pairs, *((i, i) for i in p)})
    sums = centred.groupBy(*[F.col(f"v{i}").isNotNull().alias(f"has{i}") for i in p]).agg(
        F.count("*").alias("n"),
        *[f(f"v{i}").alias(f"{name}{i}") for i in p for name, f in (("low", F.min), ("high", F.max))],
        *[F.sum(f"c{i}").alias(f"s{i}") for i in p],
        *[F.sum(F.col(f"c{i}") * F.col(f"c{j}")).alias(f"s{i}_{j}") for i, j in needed],
    )
    parts = ("n", "sx", "sy", "sxx", "syy", "sxy", "low_x", "high_x", "low_y", "high_y")
    of_pair = [
        F.when(F.col(f"has{i}") & F.col(f"has{j}"), F.struct(F.lit(i).alias("x"), F.lit(j).alias("y"), *[
            F.col(c).alias(name) for name, c in zip(parts, (
                "n", f"s{i}", f"s{j}", f"s{i}_{i}", f"s{j}_{j}", f"s{i}_{j}", f"low{i}", f"high{i}", f"low{j}", f"high{j}"))
        ]))
        for i, j in pairs
    ]
    total = sums.select(F.inline(F.array_compact(F.array(*of_pair)))).groupBy("x", "y").agg(*[
        {"l": F.min, "h": F.max}.get(c[0], F.sum)(c).alias(c) for c in parts
    ])
    sxx, syy, sxy = (F.col(f"s{a}{b}") - F.col(f"s{a}") * F.col(f"s{b}") / F.col("n") for a, b in ("xx", "yy", "xy"))
    corr = F.when(F.col("x") == F.col("y"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(sxy, F.sqrt(sxx * syy)))))
    varies = (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    found = total.select("x", "y", "n", F.when(varies, corr).alias("corr"))
    listed = df.sparkSession.createDataFrame(list(pairs), "x int, y int")
    return listed.join(F.broadcast(found), ["x", "y"], "left").withColumn("n", F.coalesce("n", F.lit(0)))


def _names(columns: Sequence[str], position: str) -> Column:
    return F.array(*[F.lit(c) for c in columns])[F.col(position)]


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(x, y, n, corr)`` for every ordered pair, each over rows where both are present.

    The diagonal is exactly 1 unless the column is constant.
    """
    require_columns(df, columns)
    found = _correlations(df, columns, [(i, j) for i in range(len(columns)) for j in range(i, len(columns))])
    x, y = _names(columns, "x"), _names(columns, "y")
    both = F.array(F.struct(x.alias("x"), y.alias("y")), F.when(F.col("x") != F.col("y"), F.struct(y.alias("x"), x.alias("y"))))
    return found.select(F.inline(F.array_compact(both)).alias("a", "b"), "n", "corr").toDF("x", "y", "n", "corr")


def target_correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """``(column_name, corr, rank)`` with the target; by signed corr descending, NULL last."""
    names = list(dict.fromkeys([*columns, target]))
    found = _correlations(df, names, [tuple(sorted((names.index(c), names.index(target)))) for c in columns])
    other = F.when(F.col("x") == names.index(target), F.col("y")).otherwise(F.col("x"))
    w = Window.orderBy(F.desc_nulls_last("corr"), F.asc("column_name"))
    return found.select(other.alias("x"), "corr").select(_names(names, "x").alias("column_name"), "corr").withColumn(
        "rank", F.row_number().over(w).cast("long"))


def head(df: DataFrame, order_by: str | Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by key; planned as a distributed top-k, not a full sort."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[col(k) for k in keys]).limit(n)


def profile_table(df: DataFrame) -> DataFrame:
    """One job over every column: type, NULLs, exact distinct count, and range and mean of numbers.

    Everything derives from the per-(column, value) counts of
    ``_value_counts_long``: the NULL group gives the NULL count, the other
    groups the distinct count, and weighted sums give the mean.  NaN counts as
    a value but is left out of the range and the mean.
    """
    fields = df.schema.fields
    names = [f.name for f in fields]
    numeric = set(numeric_columns(df))
    present = F.col("i").isNotNull() | F.col("d").isNotNull() | F.col("s").isNotNull()
    x = F.coalesce(F.col("i").cast("double"), F.when(~F.isnan("d"), F.col("d")), F.col("s").try_cast("double"))
    per = _value_counts_long(df, names).groupBy("cid").agg(
        F.sum(F.when(present, F.col("cnt")).otherwise(F.lit(0))).alias("non_null"),
        F.sum(F.when(~present, F.col("cnt")).otherwise(F.lit(0))).alias("null_count"),
        F.count_if(present).alias("n_distinct"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
        F.try_divide(F.sum(x * F.col("cnt")), F.sum(F.when(x.isNotNull(), F.col("cnt")))).alias("mean"),
    )
    meta = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.lit(f.name in numeric).alias("numeric"))
            for f in fields
        ]
    )
    m = F.element_at(meta, F.col("cid") + 1)
    num = m["numeric"]
    return per.select(
        m["column_name"].alias("column_name"),
        m["data_type"].alias("data_type"),
        F.col("non_null").cast("long").alias("non_null"),
        F.col("null_count").cast("long").alias("null_count"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        F.when(num, F.col("min_value")).alias("min_value"),
        F.when(num, F.col("max_value")).alias("max_value"),
        F.when(num, F.col("mean")).alias("mean"),
    )
