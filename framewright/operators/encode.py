"""One-hot encoding with data-dependent output columns.

Fitting finds the distinct non-missing levels of every category column in
one aggregate (values are combined map-side, so only distinct levels reach
the driver; each becomes an output column).  Applying the model is a single
projection of ``value = level`` tests cast to int.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewright.functions.columns import col, level_name, require_columns


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-missing levels of each column, sorted by code point."""
    require_columns(df, columns)
    items = [F.struct(F.lit(c).alias("c"), col(c).cast("string").alias("v")) for c in columns]
    levels = (
        df.select(F.inline(F.array(*items)))
        .where(F.col("v").isNotNull())
        .groupBy("c", "v")
        .agg(F.lit(1).alias("one"))
        .select("c", "v")
        .collect()
    )
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in levels:
        out[r["c"]].append(r["v"])
    for vals in out.values():
        vals.sort()
    return out


@dataclass(frozen=True)
class OneHotModel:
    """Fitted levels; ``drop_first`` omits each column's first level."""

    levels: Mapping[str, Sequence[str]]
    drop_first: bool = False

    def output_columns(self) -> list[tuple[str, str, list[str]]]:
        """(source column, output name, levels it stands for), in output order."""
        out = []
        for c, levels in self.levels.items():
            use = list(levels[1:] if self.drop_first else levels)
            names: dict[str, list[str]] = {}
            for lv in use:
                names.setdefault(f"{c}_{level_name(lv)}", []).append(lv)
            out += [(c, name, lvs) for name, lvs in names.items()]
        return out

    def transform(self, df: DataFrame, drop_source: bool = True) -> DataFrame:
        """Add one int indicator per level; NULL or an unseen level gives all zeros."""
        exprs = {}
        for c, name, lvs in self.output_columns():
            value = col(c).cast("string")
            exprs[name] = F.coalesce(value.isin(lvs), F.lit(False)).cast("int")
        keep = [x for x in df.columns if not (drop_source and x in self.levels) and x not in exprs]
        return df.select(*[col(x) for x in keep], *[e.alias(n) for n, e in exprs.items()])


def one_hot(df: DataFrame, columns: Sequence[str], drop_first: bool = False) -> DataFrame:
    """Fit and apply one-hot encoding, replacing the source columns."""
    model = OneHotModel(fit_levels(df, columns), drop_first)
    return model.transform(df)
