"""Exact and approximate quantiles without collecting a column into one task.

``F.percentile`` is exact but keeps every distinct value of a group in one
task's memory, which does not hold for a register of billions of rows.

``select_ranks`` finds a few ranks, such as quartiles or cut points, without
sorting.  Doubles have the order of their bits, so counting rows by the
leading bits tells which small range of values holds a wanted rank.  Only that
range is counted again, by its next bits, until one value is left.  Each pass
is one aggregate of bounded size, and columns of few distinct values need one.

``exact_order_statistics`` serves many ranks at once, such as the landmarks of
a quantile transform.  It counts the rows of each distinct value, so a value
that holds a third of all rows is one counted row before anything is shuffled.
The counted values are sorted by range over many partitions and pinned by a
checkpoint.  The row total of every partition then tells which partitions hold
the wanted ranks, and a running total inside those finds the values.

Interpolation follows the linear rule: with ``m`` sorted values ``v`` and
``h = (m - 1) p`` the quantile is ``v[floor h] + (h - floor h)(v[ceil h] - v[floor h])``.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewright.functions.columns import as_double, col
from framewright.session import checkpoint_root


def _positions(m: int, p: float) -> tuple[int, int, float]:
    h = (m - 1) * p
    lo = math.floor(h)
    hi = math.ceil(h)
    return lo, hi, h - lo


def interpolate(m: int, values: dict[int, float], p: float) -> float | None:
    """Linearly interpolated quantile ``p`` from the order statistics of ``m`` values."""
    if m == 0:
        return None
    lo, hi, frac = _positions(m, p)
    a, b = values[lo], values[hi]
    return a + frac * (b - a) if hi != lo else a


def ranks_for(m: int, probs: Iterable[float]) -> set[int]:
    """The 0-based ranks among ``m`` values that interpolation at ``probs`` needs."""
    return {r for p in probs for r in _positions(m, p)[:2]} if m else set()


#: How many further bits each counting pass looks at: first the sign, the exponent and six bits of the fraction.
BIT_STEPS = (18, 15, 15, 16)


def ordered_bits(x: Column) -> Column:
    """A double as a bigint of the same order.  Both zeros give the same."""
    bits = F.call_function("java_method", F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), x + F.lit(0.0)).cast("long")
    return F.when(x < 0, bits.bitwiseXOR(F.lit(2**63 - 1))).otherwise(bits)


def _streams(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The non-missing values of every column as ``(stream, value)``."""
    streams = [F.struct(F.lit(i).alias("stream"), as_double(col(c)).alias("value")) for i, c in enumerate(columns)]
    return df.select(F.inline(F.array(*streams))).where(F.col("value").isNotNull())


def select_ranks(
    df: DataFrame, columns: Sequence[str], ranks: Callable[[int], Iterable[int]]
) -> dict[str, tuple[int, dict[int, float]]]:
    """For every column: its count of non-missing values, and the values at the 0-based ranks ``ranks(count)``.

    Meant for a few ranks.  The driver sees at most ``2**18`` counts for a column, and fewer for a wanted rank.
    """
    if not columns:
        return {}
    rows = _streams(df, columns).withColumn("bits", ordered_bits(F.col("value")))
    sizes, found = [0] * len(columns), [{} for _ in columns]
    wanted: dict[tuple[int, int], list[tuple[int, int]]] = {}  # of a range of values: ranks in it, and in the column
    seen = 0
    for step in BIT_STEPS:
        if seen:
            open_ranges = [
                f"stream = {i} AND shiftright(bits, {64 - seen}) IN ({', '.join(str(lead) for j, lead in wanted if j == i)})"
                for i in sorted({i for i, _ in wanted})
            ]
            rows = rows.where(" OR ".join(f"({c})" for c in open_ranges))
        ranges = rows.groupBy("stream", F.shiftright("bits", 64 - seen - step).alias("lead")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
        )
        inside: dict[tuple[int, int], list] = {}
        for r in sorted(ranges.collect()):
            inside.setdefault((r["stream"], r["lead"] >> step if seen else 0), []).append(r)
        if not seen:
            for (i, _), parts in inside.items():
                sizes[i] = sum(r["n"] for r in parts)
                wanted[i, 0] = [(rank, rank) for rank in sorted(set(ranks(sizes[i])))]
        narrower: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for (i, lead), places in wanted.items():
            parts = iter(inside[i, lead])
            part, before = next(parts), 0
            for place, rank in places:
                while place >= before + part["n"]:
                    before += part["n"]
                    part = next(parts)
                if part["low"] == part["high"]:
                    found[i][rank] = part["low"]
                else:
                    narrower.setdefault((i, part["lead"]), []).append((place - before, rank))
        wanted, seen = narrower, seen + step
        if not wanted:
            break
    return dict(zip(columns, zip(sizes, found)))


def sorted_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows have each value: ``(stream, value, n)``, sorted by range and stored; ``stream`` is the column's position."""
    checkpoint_root(df.sparkSession)
    counted = _streams(df, columns).groupBy("stream", "value").agg(F.count("*").alias("n"))
    return counted.orderBy("stream", "value").checkpoint()


def exact_order_statistics(
    df: DataFrame, columns: Sequence[str], ranks: Callable[[int], Iterable[int]]
) -> dict[str, tuple[int, dict[int, float]]]:
    """As ``select_ranks``, for any number of ranks."""
    return ranks_of_counts(sorted_counts(df, columns), columns, ranks) if columns else {}


def ranks_of_counts(
    counts: DataFrame, columns: Sequence[str], ranks: Callable[[int], Iterable[int]]
) -> dict[str, tuple[int, dict[int, float]]]:
    """As ``select_ranks``, for any number of ranks, from the ``sorted_counts`` of the columns."""
    spark = counts.sparkSession
    ordered = counts.withColumn("piece", F.spark_partition_id())

    # Positions run through all columns, one after the other.
    sizes, pieces = [0] * len(columns), {}
    for piece, stream, n in ordered.groupBy("piece", "stream").agg(F.sum("n")).collect():
        sizes[stream] += n
        pieces[piece] = pieces.get(piece, 0) + n
    first = [0, *accumulate(sizes)]
    wanted = sorted({first[i] + r for i, n in enumerate(sizes) if n for r in ranks(n)})
    found: list[dict[int, float]] = [{} for _ in columns]
    if wanted:
        starts, at = [], 0
        for piece, n in sorted(pieces.items()):
            if bisect_left(wanted, at) < bisect_left(wanted, at + n):
                starts.append((piece, at))
            at += n
        running = F.sum("n").over(Window.partitionBy("piece").orderBy("stream", "value"))
        last = (F.col("start") + running - 1).cast("double")
        placed = ordered.join(F.broadcast(spark.createDataFrame(starts, "piece int, start long")), "piece").select(
            "stream", "value", (last - F.col("n")).alias("before"), last.alias("last")
        )
        # How many wanted positions lie up to each end of a value's rows: where the two differ, the value has some.
        edges = [-math.inf, *map(float, wanted), math.inf]
        counted_off = Bucketizer(splitsArray=[edges] * 2, inputCols=["before", "last"], outputCols=["from", "to"])
        for r in counted_off.transform(placed).where(F.col("from") < F.col("to")).collect():
            for position in wanted[int(r["from"]) : int(r["to"])]:
                found[r["stream"]][position - first[r["stream"]]] = r["value"]
    return {c: (n, values) for c, n, values in zip(columns, sizes, found)}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> list[dict]:
    """Linearly interpolated quantiles: one dict per (column, p).

    Each dict holds ``column``, ``p``, ``value`` (None when the column has no
    value) and ``n``.
    """
    stats = select_ranks(df, columns, lambda m: ranks_for(m, probs))
    return [
        {"column": c, "p": float(p), "value": interpolate(m, values, p), "n": m}
        for c, (m, values) in stats.items() for p in probs
    ]


def quantile_table(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles as a frame ``(column_name, p, value)``."""
    rows = [(r["column"], r["p"], r["value"]) for r in exact_quantiles(df, columns, probs)]
    return df.sparkSession.createDataFrame(rows, "column_name string, p double, value double")


PIECE_BROADCAST_ROWS = 1_000_000


def ranks_within_groups(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with ``__rank`` (0-based position by ``order`` within its ``group``) and ``__size`` (the group's rows).

    Rows are sorted by (group, order) with range partitioning, so a group
    holding a third of all rows spans many partitions, and checkpointed, which
    pins every partition and its order.  One aggregate counts each (group,
    partition) piece and notes its first position; a window over the pieces of
    each group (at most one per partition) turns the counts into offsets.  A
    row's rank is its piece offset plus its place in the piece, with no
    further shuffle of the rows.  Rows equal in (group, order) get distinct
    ranks in an arbitrary but fixed order.  NULL is a group of its own.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    pinned = df.withColumn("__g", col(group)).orderBy("__g", *[col(c) for c in order]).checkpoint(eager=True).withColumns(
        {"__pid": F.spark_partition_id(), "__pos": F.monotonically_increasing_id()}
    )
    pieces = pinned.groupBy("__g", "__pid").agg(F.count("*").alias("__cnt"), F.min("__pos").alias("__first"))
    in_group = Window.partitionBy("__g")
    pieces = pieces.select(
        F.col("__g").alias("__pg"), F.col("__pid").alias("__ppid"), "__first",
        (F.sum("__cnt").over(in_group.orderBy("__pid")) - F.col("__cnt")).alias("__off"),
        F.sum("__cnt").over(in_group).alias("__size"),
    )
    small = pieces.limit(PIECE_BROADCAST_ROWS + 1).count() <= PIECE_BROADCAST_ROWS
    side = F.broadcast(pieces) if small else pieces
    joined = pinned.join(side, F.col("__g").eqNullSafe(F.col("__pg")) & (F.col("__pid") == F.col("__ppid")))
    return joined.withColumn("__rank", (F.col("__off") + F.col("__pos") - F.col("__first")).cast("long")).drop(
        "__g", "__pg", "__pid", "__ppid", "__pos", "__first", "__off"
    )


def grouped_quantile_frame(df: DataFrame, by: str, column: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles per group for any number of groups: ``(by, n, q0, q1, ...)``, one row per group.

    ``q{i}`` is the linearly interpolated quantile ``probs[i]``.  Ranks come
    from ``ranks_within_groups`` (no group is ever held by one task), and only
    the rows at the wanted ranks are kept and combined per group.
    """
    rows = df.select(col(by).alias("__by"), as_double(col(column)).alias("__x")).where(F.col("__x").isNotNull())
    ranked = ranks_within_groups(rows, "__by", "__x")
    rank, n1 = F.col("__rank"), F.col("__size") - F.lit(1)
    wanted = F.array(*[e for p in probs for e in (F.floor(n1 * F.lit(float(p))), F.ceil(n1 * F.lit(float(p))))])
    kept = ranked.where(F.array_contains(wanted.cast("array<bigint>"), rank)).select(
        "__by", "__size", F.struct(rank.alias("r"), F.col("__x").alias("x")).alias("__rx")
    )
    per_group = kept.groupBy("__by").agg(
        F.first("__size").alias("n"), F.map_from_entries(F.collect_set("__rx")).alias("__m")
    )
    out = [F.col("__by").alias(by), F.col("n")]
    for i, p in enumerate(probs):
        h = (F.col("n") - F.lit(1)) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        a, b = F.element_at("__m", lo.cast("bigint")), F.element_at("__m", hi.cast("bigint"))
        out.append((a + (h - lo) * (b - a)).alias(f"q{i}"))
    return per_group.select(*out)


def approx_quantile_table(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles ``(column_name, p, value)`` with rank error at most ``count / accuracy``.

    Uses mergeable Greenwald-Khanna sketches, so memory per column is bounded
    by ``accuracy`` whatever the row count; values never decrease with ``p``.
    """
    arr = F.array(*[F.lit(float(p)) for p in probs])
    items = [
        F.struct(F.lit(c).alias("column_name"), F.percentile_approx(as_double(col(c)), arr, accuracy).alias("values"))
        for c in columns
    ]
    return (
        df.agg(F.array(*items).alias("a"))
        .select(F.explode("a").alias("s"))
        .select("s.column_name", "s.values", F.posexplode(arr).alias("pos", "p"))
        .select("column_name", "p", F.element_at("values", F.col("pos") + 1).alias("value"))
    )
