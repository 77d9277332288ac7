"""Tables behind exploratory charts.

Each chart becomes a Spark job returning the numbers the chart would show.
Output size depends on bins, categories or a per-level cap, never on the row
count.  Bin rule (shared by every histogram): ``B`` equal-width bins over
``[min, max]`` (a constant column widened by 0.5 each way); value ``x`` goes
to bin ``min(B, floor((x - lo) / w) + 1)``, so the maximum lands in the last
bin.  Bin edges come from a one-row (or one-row-per-group) aggregate joined by
broadcast, so binning and counting run in a single job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewright.functions.columns import as_double, col, row_hash
from framewright.operators.linear import fit_simple
from framewright.operators.quantiles import grouped_quantile_frame
from framewright.operators.relational import small_side


MAX_EDGE_GROUPS = 10_000


def _edges(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return F.when(same, lo - F.lit(0.5)).otherwise(lo), F.when(same, hi + F.lit(0.5)).otherwise(hi)


def bin_of(x: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """1-based equal-width bin of ``x`` over ``[lo, hi]``: the maximum in the last bin, the minimum in the first.

    NULL for a NULL ``x`` (``greatest`` and ``least`` would otherwise skip it).
    """
    w = (hi - lo) / bins
    return F.when(x.isNotNull(), F.greatest(F.least(F.floor((x - lo) / w) + F.lit(1), bins), F.lit(1))).cast("int")


def binned(
    df: DataFrame,
    value: str,
    bins: int | str,
    group_cols: Sequence[str] = (),
    aggs: dict[str, Column] | None = None,
    include_empty: bool = True,
    extremes: Sequence[tuple] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Histogram of ``value`` per group: ``(*groups, bin, lo, hi, count, *aggs)``.

    ``extremes``, when the caller knows them, are rows ``(*groups, min, max,
    bins)`` of every group; the edge pass over ``df`` is then skipped.
    ``weight`` names a column that says how many rows each row stands for.

    ``bins`` is a number or the name of a per-group column holding one.  The
    group-edge table has one row per group.  Up to ``MAX_EDGE_GROUPS`` groups
    it is collected once and joined back as a local table, so the input is
    read twice (edges, then counts) however often the edges are used; with
    more groups the edge aggregate stays distributed and is joined by the
    planner's choice.
    """
    groups = list(group_cols)
    v = as_double(col(value))
    rows = df.where(v.isNotNull()).withColumn("__v", v)
    b_expr = F.lit(bins) if isinstance(bins, int) else F.first(col(bins))
    if extremes is None:
        stats = rows.groupBy(*[col(g) for g in groups]).agg(
            F.min("__v").alias("__min"), F.max("__v").alias("__max"), b_expr.cast("int").alias("__bins")
        )
    else:
        schema = T.StructType(
            [df.schema[g] for g in groups]
            + [T.StructField("__min", T.DoubleType()), T.StructField("__max", T.DoubleType()),
               T.StructField("__bins", T.IntegerType())]
        )
        stats = df.sparkSession.createDataFrame([tuple(e) for e in extremes], schema)
    lo, hi = _edges(F.col("__min"), F.col("__max"))
    stats = stats.select(*[col(g) for g in groups], lo.alias("__lo"), hi.alias("__hi"), "__bins")
    edges = stats.limit(MAX_EDGE_GROUPS + 1).collect()
    small = len(edges) <= MAX_EDGE_GROUPS
    if small:
        stats = df.sparkSession.createDataFrame(edges, stats.schema)
    side = F.broadcast(stats) if small else stats
    if groups:
        joined = rows.join(side, groups)
    else:
        # A single edge row: its values enter the plan as literals.
        e = edges[0] if edges else {"__lo": None, "__hi": None, "__bins": None}
        consts = {"__lo": F.lit(e["__lo"]).cast("double"), "__hi": F.lit(e["__hi"]).cast("double"),
                  "__bins": F.lit(e["__bins"]).cast("int")}
        joined = rows.withColumns(consts)
    joined = joined.withColumn("bin", bin_of(F.col("__v"), F.col("__lo"), F.col("__hi"), F.col("__bins")))
    extra = aggs or {}
    counted = joined.groupBy(*[col(g) for g in groups], "bin").agg(
        (F.sum(col(weight)) if weight else F.count("*")).alias("count"), *[e.alias(k) for k, e in extra.items()]
    )
    if include_empty:
        frame = stats.select(*[col(g) for g in groups], "__lo", "__hi", "__bins",
                             F.explode(F.sequence(F.lit(1), F.col("__bins"))).alias("bin"))
        out = frame.join(counted, [*groups, "bin"], "left")
    else:
        out = counted.join(side, groups) if groups else counted.withColumns(consts)
    w = (F.col("__hi") - F.col("__lo")) / F.col("__bins")
    return out.select(
        *[col(g) for g in groups],
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + (F.col("bin") - 1) * w).alias("lo"),
        (F.col("__lo") + F.col("bin") * w).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        *[F.col(k) for k in extra],
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """``(bin, lo, hi, count)`` with empty bins included; counts sum to the non-missing values."""
    return binned(df, column, bins)


def pair_density(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """``(xbin, ybin, count)`` of non-empty cells over rows with both values present."""
    xv, yv = as_double(col(x)), as_double(col(y))
    rows = df.where(xv.isNotNull() & yv.isNotNull()).select(xv.alias("__x"), yv.alias("__y"))
    stats = rows.agg(F.min("__x").alias("ax"), F.max("__x").alias("bx"), F.min("__y").alias("ay"), F.max("__y").alias("by"))
    xlo, xhi = _edges(F.col("ax"), F.col("bx"))
    ylo, yhi = _edges(F.col("ay"), F.col("by"))
    e = stats.select(xlo.alias("xlo"), xhi.alias("xhi"), ylo.alias("ylo"), yhi.alias("yhi")).first()
    b = F.lit(bins)
    edge = {k: F.lit(e[k]).cast("double") for k in ("xlo", "xhi", "ylo", "yhi")}
    return (
        rows.select(bin_of(F.col("__x"), edge["xlo"], edge["xhi"], b).alias("xbin"),
                    bin_of(F.col("__y"), edge["ylo"], edge["yhi"], b).alias("ybin"))
        .groupBy("xbin", "ybin")
        .agg(F.count("*").alias("count"))
    )


def pair_densities(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """``(x, y, xbin, ybin, x_lo, y_lo, count)`` of non-empty cells for every pair of columns, in order.

    A column paired with itself gives its histogram.  Each pair spans the rows with both
    values present.  Two passes serve all pairs: one for their extremes, one for the counts.
    """
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i:]]
    rows = df.select(*[as_double(col(c)).alias(c) for c in columns])
    both = [col(x).isNotNull() & col(y).isNotNull() for x, y in pairs]
    ends = rows.agg(*[
        f(F.when(present, col(c))) for pair, present in zip(pairs, both) for c in pair for f in (F.min, F.max)
    ]).first()
    cells = []
    for i, ((x, y), present) in enumerate(zip(pairs, both)):
        if ends[4 * i] is None:
            continue
        cell = [F.lit(x).alias("x"), F.lit(y).alias("y")]
        lows = []
        for axis, c, at in (("x", x, 4 * i), ("y", y, 4 * i + 2)):
            lo, hi = _edges(F.lit(ends[at]), F.lit(ends[at + 1]))
            place = bin_of(col(c), lo, hi, F.lit(bins))
            cell.append(place.alias(f"{axis}bin"))
            lows.append((lo + (place - 1) * ((hi - lo) / bins)).alias(f"{axis}_lo"))
        cells.append(F.when(present, F.struct(*cell, *lows)))
    if not cells:
        return df.sparkSession.createDataFrame([], "x string, y string, xbin int, ybin int, x_lo double, y_lo double, count long")
    listed = rows.select(F.explode(F.array_compact(F.array(*cells))).alias("cell")).select("cell.*")
    return listed.groupBy("x", "y", "xbin", "ybin", "x_lo", "y_lo").agg(F.count("*").alias("count"))


def pair_regressions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(x, y, n, slope, intercept, corr, resid_se)`` for every pair with x before y."""
    items = []
    for i, a in enumerate(columns):
        for bname in columns[i + 1:]:
            xs, ys = as_double(col(a)), as_double(col(bname))
            n = F.regr_count(ys, xs)
            sxx, syy, sxy = F.regr_sxx(ys, xs), F.regr_syy(ys, xs), F.regr_sxy(ys, xs)
            slope = F.when(sxx > 0, F.try_divide(sxy, sxx))
            intercept = F.regr_avgy(ys, xs) - slope * F.regr_avgx(ys, xs)
            # Clamped inside the condition: greatest and least skip NULL, which would turn "undefined" into 1.
            corr = F.when((sxx > 0) & (syy > 0),
                          F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(sxy, F.sqrt(sxx * syy)))))
            ssr = F.when(sxx > 0, F.greatest(F.lit(0.0), syy - F.try_divide(sxy * sxy, sxx)))
            resid_se = F.when(n >= 3, F.sqrt(F.try_divide(ssr, (n - F.lit(2)).cast("double"))))
            items.append(F.struct(
                F.lit(a).alias("x"), F.lit(bname).alias("y"), n.alias("n"), slope.alias("slope"),
                intercept.alias("intercept"), corr.alias("corr"),
                resid_se.alias("resid_se"),
            ))
    return df.agg(F.array(*items).alias("__a")).select(F.inline("__a"))


def category_means(df: DataFrame, cat_cols: Sequence[str], con_cols: Sequence[str], z: float = 1.96) -> DataFrame:
    """Mean with a normal-theory interval per category level and value column, beside the overall mean.

    ``(cat_column, level, con_column, n, mean, ci_low, ci_high, overall_mean)``
    """
    items = [
        F.struct(F.lit(c).alias("cat_column"), col(c).cast("string").alias("level"),
                 F.lit(v).alias("con_column"), as_double(col(v)).alias("value"))
        for c in cat_cols for v in con_cols
    ]
    long = df.select(F.inline(F.array(*items))).where(F.col("level").isNotNull())
    grouped = long.groupBy("cat_column", "level", "con_column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )
    overall_items = [F.struct(F.lit(v).alias("con_column"), F.avg(as_double(col(v))).alias("overall_mean")) for v in con_cols]
    overall = df.agg(F.array(*overall_items).alias("__a")).select(F.inline("__a"))
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n"))
    return grouped.join(F.broadcast(overall), "con_column").select(
        "cat_column", "level", "con_column", "n", "mean",
        F.when(F.col("n") >= 2, F.col("mean") - half).alias("ci_low"),
        F.when(F.col("n") >= 2, F.col("mean") + half).alias("ci_high"),
        "overall_mean",
    )


def category_boxes(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Box-plot statistics per level: quartiles, inclusive whiskers and outlier count.

    ``(group, n, q1, median, q3, whisker_low, whisker_high, n_outliers)``.
    There may be any number of levels: their quartiles stay distributed.
    """
    v = as_double(col(value))
    rows = df.where(v.isNotNull() & col(group).isNotNull())
    table = small_side(grouped_quantile_frame(rows, group, value, [0.25, 0.5, 0.75]).select(
        col(group), F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ))
    lo = F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    x = as_double(col(value))
    return (
        rows.join(table, group)
        .groupBy(col(group))
        .agg(
            F.count("*").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
            F.first("q3").alias("q3"), F.min(F.when(x >= lo, x)).alias("whisker_low"),
            F.max(F.when(x <= hi, x)).alias("whisker_high"), F.count_if((x < lo) | (x > hi)).alias("n_outliers"),
        )
    )


def category_points(df: DataFrame, group: str, key: str, value: str, per_level: int = 200, seed: int = 406) -> DataFrame:
    """Up to ``per_level`` rows per level, chosen by a seeded hash of the key (not by value).

    ``row_number() <= k`` lets Spark keep at most k rows per level in each
    task before the shuffle, so a level holding most rows never moves whole.
    """
    rows = df.where(col(value).isNotNull() & col(group).isNotNull())
    w = Window.partitionBy(col(group)).orderBy(row_hash(seed, col(key)), col(key))
    return (
        rows.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= per_level)
        .select(col(group), col(key), col(value))
    )


def residual_profile(df: DataFrame, x: str, y: str, bins: int = 20, by: str | None = None) -> DataFrame:
    """Least-squares residuals of ``y`` on ``x`` summarised over bins of ``by``, the actual ``y`` if not given."""
    rows = df.where(as_double(col(x)).isNotNull() & as_double(col(y)).isNotNull())
    model = fit_simple(rows, x, y)
    with_res = model.predict(rows, "__yhat").withColumn("__res", as_double(col(y)) - F.col("__yhat"))
    out = binned(with_res, by or y, bins, aggs={
        "mean_residual": F.avg("__res"), "min_residual": F.min("__res"), "max_residual": F.max("__res")})
    return out.withColumnRenamed("count", "n")


def fit_curve(df: DataFrame, x: str, y: str, points: int = 50) -> DataFrame:
    """Fitted line on an even grid of ``x`` beside the observed mean ``y`` of the matching bin.

    ``(i, x, yhat, n, observed_mean)`` for ``i = 0 .. points - 1``.
    """
    rows = df.where(as_double(col(x)).isNotNull() & as_double(col(y)).isNotNull())
    model = fit_simple(rows, x, y)
    hist = binned(rows, x, points, aggs={"observed_mean": F.avg(as_double(col(y)))})
    stats = rows.agg(F.min(as_double(col(x))).alias("mn"), F.max(as_double(col(x))).alias("mx"))
    grid = stats.select(F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"), "mn", "mx").select(
        F.col("i").cast("int").alias("i"),
        (F.col("mn") + F.col("i") * (F.col("mx") - F.col("mn")) / F.lit(points - 1)).alias("x"),
    )
    b = model.coefficients.get(x)
    yhat = F.lit(None).cast("double") if model.intercept is None else F.lit(model.intercept) + F.lit(b) * F.col("x")
    return grid.withColumn("yhat", yhat).join(
        F.broadcast(hist.select((F.col("bin") - 1).alias("i"), F.col("count").alias("n"), "observed_mean")), "i", "left"
    ).select("i", "x", "yhat", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "observed_mean")
