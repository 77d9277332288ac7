"""Projections, filters and joins.

Everything here is a thin, declarative composition of DataFrame calls, so
Catalyst pushes filters and column pruning into the scan.  The only policy
decision is join strategy for lookup tables: a lookup side is broadcast only
after its row count is checked against a bound; otherwise the planner (and
adaptive execution) picks a shuffle join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewright.functions.columns import as_double, col, require_columns

# Largest lookup table broadcast to every task without further thought.
BROADCAST_MAX_ROWS = 1_000_000


def select_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep columns in the given order; a mapping renames ``source -> alias``."""
    if isinstance(columns, Mapping):
        require_columns(df, columns.keys())
        return df.select(*[col(src).alias(dst) for src, dst in columns.items()])
    require_columns(df, columns)
    return df.select(*[col(c) for c in columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names the frame lacks are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns; a name the frame lacks is an error."""
    require_columns(df, columns)
    return df.drop(*columns)


def filter_open_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep ``low < x < high`` (open on both sides); NULL fails."""
    c = col(column)
    return df.where((c > F.lit(low)) & (c < F.lit(high)))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Keep rows whose text starts with ``prefix``; NULL fails."""
    return df.where(col(column).cast("string").startswith(prefix))


def filter_regex(df: DataFrame, column: str, pattern: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Keep rows where a case-sensitive regular expression is found in the text, then project."""
    out = df.where(col(column).rlike(pattern))
    return out.select(*[col(c) for c in keep]) if keep else out


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``.

    The count of a Parquet lookup is answered from file footers, so the check
    is cheap; a side that grows past the bound is left to the planner.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_lookup(df: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Equi-join to a lookup table on shared key names; each key appears once."""
    return df.join(small_side(lookup, max_rows), key, how)


def join_star(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, str]],
              max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner-join a fact table to several dimensions, each on its own key; all columns kept."""
    out = fact
    for dim, key in dimensions:
        out = join_lookup(out, dim, key, "inner", max_rows)
    return out


def align_columns(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Place the columns of two frames side by side, aligned on a key (full outer)."""
    return left.join(right, key, "full")


def features_target(df: DataFrame, target: str, key: str | None = None,
                    exclude: Sequence[str] = ("split",)) -> tuple[list[str], DataFrame]:
    """Feature names (all but key, target and ``exclude``) and the frame ``key, features, target``."""
    skip = {target, *exclude, *( [key] if key else [])}
    features = [c for c in df.columns if c not in skip]
    cols = ([key] if key else []) + features + [target]
    return features, df.select(*[col(c) for c in cols])


def all_present(columns: Sequence[str]) -> Column:
    """True where every listed numeric column holds a number (neither NULL nor NaN)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & as_double(col(c)).isNotNull()
    return cond
