"""Seeded synthetic tables that are identical on any cluster layout.

Every value is a function of ``(seed, column name, row_id)`` through a 64-bit
hash, so rows do not depend on partitioning, task order or retries.
Uniform draws use the top 53 hash bits; normal draws use the Box-Muller
transform of two independent uniforms.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewright.functions.columns import unit_uniform

# Default preference columns: name -> levels, each drawn uniformly.
PREFERENCE_LEVELS = {
    "favorite_animal": ["cat", "dog", "frog", "lemur", "panda"],
    "favorite_vegetable": ["brussel sprouts", "potato", "squash"],
    "favorite_fruit": ["banana", "apple", "blueberries"],
    "wears_glasses": ["yes", "no"],
}


def uniform_choice(seed: int, name: str, levels: Sequence[str], row_id: Column) -> Column:
    u = unit_uniform(seed, name, row_id)
    idx = F.floor(u * F.lit(len(levels))).cast("int") + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v in levels]), idx)


def normal_draw(seed: int, name: str, mean: float, sd: float, row_id: Column) -> Column:
    u1 = F.lit(1.0) - unit_uniform(seed, name + "#1", row_id)  # in (0, 1]
    u2 = unit_uniform(seed, name + "#2", row_id)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def integer_draw(seed: int, name: str, low: int, high: int, row_id: Column) -> Column:
    """Uniform integer in ``[low, high]`` inclusive."""
    u = unit_uniform(seed, name, row_id)
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("long")


def synthetic_table(
    spark: SparkSession,
    n_rows: int,
    seed: int = 406,
    categories: Mapping[str, Sequence[str]] = PREFERENCE_LEVELS,
    normals: Mapping[str, tuple[float, float]] | None = None,
    integers: Mapping[str, tuple[int, int]] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``row_id`` 0..n-1 with uniform categories, normal values and integers."""
    normals = {"netflix_consumption": (10.0, 2.0)} if normals is None else normals
    integers = {"open_browser_tabs": (2, 89)} if integers is None else integers
    ids = spark.range(0, n_rows, numPartitions=num_partitions).withColumnRenamed("id", "row_id")
    rid = F.col("row_id")
    cols = [rid]
    cols += [uniform_choice(seed, k, v, rid).alias(k) for k, v in categories.items()]
    cols += [normal_draw(seed, k, m, s, rid).alias(k) for k, (m, s) in normals.items()]
    cols += [integer_draw(seed, k, lo, hi, rid).alias(k) for k, (lo, hi) in integers.items()]
    return ids.select(*cols)
