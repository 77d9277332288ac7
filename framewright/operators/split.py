"""Reproducible train / validate / test splits of exact sizes.

Rows are ordered by a seeded 53-bit hash of their key columns.  With ``n``
rows, the first ``ceil(0.2 n)`` in that order are test, the next
``ceil(0.3 (n - test))`` validate and the rest train (56 / 24 / 20).  The
order depends only on the seed and the key values, so the assignment is the
same whatever the partitioning or file layout; only copies of a key are told
apart by where they lie.

Without classes no row is shuffled: the two cut points are order statistics of
the hash, found by its leading bits, and the split label is a plain projection.
Rows that share a hash value with a cut point (copies of a key, or a rare
collision) are the only rows ranked individually.

The stratified variant shares each quota among the classes of a label column
in proportion to their counts (floors first, leftover rows by largest
remainder, ties to the smaller class value, NULL last).  Rows are counted by
class and leading bits of the hash, which gives the two buckets of each class
where its quotas end.  All other rows are labelled by their bucket; only those
in the two buckets are ranked.  Counts, quotas and cut points are tables of
their own, so there may be any number of classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewright.functions.columns import col, row_hash
from framewright.operators.quantiles import ranks_within_groups, select_ranks
from framewright.operators.ranking import row_numbers
from framewright.operators.relational import small_side
from framewright.session import checkpoint_root

TRAIN, VALIDATE, TEST = "train", "validate", "test"
_U = "__split_u"
_BUCKET = "__split_bucket"
_ROW = "__split_row"


def _ceil_fraction(n: int, fraction: float) -> int:
    f = Fraction(str(fraction)) * n
    return int(-(-f.numerator // f.denominator))


def split_sizes(n: int, test_fraction: float = 0.2, validate_fraction: float = 0.3) -> tuple[int, int, int]:
    """(train, validate, test) sizes: test = ceil(f n), validate = ceil(g (n - test))."""
    test = _ceil_fraction(n, test_fraction)
    validate = _ceil_fraction(n - test, validate_fraction)
    return n - test - validate, validate, test


def share_quota(classes: DataFrame, total: int, count: str, name: str) -> DataFrame:
    """Add ``name``: how many of ``total`` rows each class gets, in proportion to its ``count``.

    ``classes`` has one row per class, named in the column ``class``.
    """
    n = classes.agg(F.sum(count)).first()[0] or 0
    # Decimals, as the product of two row counts can exceed a bigint.
    product = F.lit(total).cast("decimal(19,0)") * F.col(count).cast("decimal(19,0)")
    shares = classes.withColumn("__product", product).withColumns({
        "__floor": F.expr(f"__product div {max(n, 1)}"), "__rest": F.col("__product") % F.lit(max(n, 1)),
    })
    left = (total if n else 0) - (shares.agg(F.sum("__floor")).first()[0] or 0)
    placed = row_numbers(shares, [F.desc("__rest"), F.asc_nulls_last("class")], "__place")
    return placed.withColumn(name, F.col("__floor") + (F.col("__place") <= left).cast("long")).drop(
        "__product", "__floor", "__rest", "__place")


def _hash_rank_value(key_cols: Sequence[str], seed: int) -> Column:
    # 53 bits so the value is exact as a double.
    return F.shiftrightunsigned(row_hash(seed, *[col(c) for c in key_cols]), 11).cast("double")


def assign_split(
    df: DataFrame,
    key_cols: Sequence[str],
    *,
    seed: int = 123,
    test_fraction: float = 0.2,
    validate_fraction: float = 0.3,
    stratify: str | None = None,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split_col`` with 'train', 'validate' or 'test' to every row of ``df``."""
    base = df.withColumn(_U, _hash_rank_value(key_cols, seed))
    if stratify is not None:
        return _assign_by_class(base, key_cols, stratify, split_col, test_fraction, validate_fraction)

    u = F.col(_U)

    def cuts(n: int) -> tuple[int, int]:
        _train, validate, test = split_sizes(n, test_fraction, validate_fraction)
        return test, test + validate

    n, values = select_ranks(base, [_U], lambda n: [r - 1 for r in cuts(n) if r])[_U]
    if not n:
        return df.withColumn(split_col, F.lit(None).cast("string"))
    ends = cuts(n)
    last_test, last_validate = (values[r - 1] if r else None for r in ends)

    # How many rows lie below and on each cut value, to detect ties that a cut splits.
    cut_values = sorted({v for v in (last_test, last_validate) if v is not None})
    counts = base.agg(*[F.count_if(c) for v in cut_values for c in (u < v, u == v)]).first()
    split_ties = {}
    for i, v in enumerate(cut_values):
        below, equal = counts[2 * i], counts[2 * i + 1]
        if any(below < r < below + equal for r in ends):
            split_ties[v] = below

    label = _label(*(F.lit(False) if v is None else u <= v for v in (last_test, last_validate)))
    plain = base.withColumn(split_col, label)
    if not split_ties:
        return plain.drop(_U)
    tied = u.isin(list(split_ties))
    ranked = ranks_within_groups(_with_row_ids(base.where(tied)), _U, *key_cols, _ROW)
    first = F.coalesce(*[F.when(u == v, F.lit(below)) for v, below in split_ties.items()])
    rank = first + F.col("__rank")
    ranked = ranked.withColumn(split_col, _label(*(rank < r for r in ends))).drop("__rank", "__size", _ROW)
    return plain.where(~tied).unionByName(ranked).drop(_U)


def _label(is_test: Column, is_at_most_validate: Column) -> Column:
    return F.when(is_test, TEST).when(is_at_most_validate, VALIDATE).otherwise(TRAIN)


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Number the rows, and store them so that the numbers stay.  They spread copies of a key over many tasks when sorted."""
    checkpoint_root(df.sparkSession)
    return df.withColumn(_ROW, F.monotonically_increasing_id()).checkpoint()


def _assign_by_class(base: DataFrame, key_cols: Sequence[str], stratify: str, split_col: str,
                     test_fraction: float, validate_fraction: float) -> DataFrame:
    """Stratified split: the hash bucket of each row against those where the quotas of its class end."""
    checkpoint_root(base.sparkSession)
    base = base.withColumn(_BUCKET, F.floor(F.col(_U) / 2**37).cast("int"))  # 2**16 buckets of near-equal size
    counts = base.groupBy(col(stratify).alias("class"), _BUCKET).agg(F.count("*").alias("rows")).checkpoint()
    classes = counts.groupBy("class").agg(F.sum("rows").alias("n")).checkpoint()
    _train, validate, test = split_sizes(classes.agg(F.sum("n")).first()[0] or 0, test_fraction, validate_fraction)
    quotas = share_quota(classes, test, "n", "test").withColumn("rest", F.col("n") - F.col("test"))
    quotas = share_quota(quotas, validate, "rest", "validate").select(
        F.col("class").alias("__class"), F.col("test").alias("__r1"), (F.col("test") + F.col("validate")).alias("__r2")
    )
    # A quota ends in the first bucket with rows beyond it; the rows before that bucket are counted.
    last = F.sum("rows").over(Window.partitionBy("class").orderBy(_BUCKET))
    placed = counts.withColumn("last", last).join(quotas, F.col("class").eqNullSafe(F.col("__class")))
    before = F.struct(F.col(_BUCKET).alias("bucket"), (F.col("last") - F.col("rows")).alias("rows"))
    ends = placed.groupBy("__class", "__r1", "__r2").agg(
        *[F.min(F.when(F.col("last") > F.col(f"__r{i}"), before)).alias(f"__end{i}") for i in (1, 2)]
    ).checkpoint()
    joined = base.join(small_side(ends), col(stratify).eqNullSafe(F.col("__class")))

    bucket = F.col(_BUCKET)
    first, second = (F.coalesce(F.col(f"__end{i}.bucket"), F.lit(2**16)) for i in (1, 2))
    at_end = (bucket == first) | (bucket == second)
    plain = joined.where(~at_end).withColumn(split_col, _label(bucket < first, bucket < second))
    tied = joined.where(at_end).withColumn("__part", F.struct(col(stratify), bucket))
    ranked = ranks_within_groups(_with_row_ids(tied), "__part", _U, *key_cols, _ROW)
    rank = F.col("__rank") + F.when(bucket == first, F.col("__end1.rows")).otherwise(F.col("__end2.rows"))
    ranked = ranked.withColumn(split_col, _label(rank < F.col("__r1"), rank < F.col("__r2"))).drop("__part", "__rank", "__size", _ROW)
    return plain.unionByName(ranked).drop("__class", "__r1", "__r2", "__end1", "__end2", _U, _BUCKET)


def split_frames(df: DataFrame, split_col: str = "split") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The (train, validate, test) views of a frame carrying a split column."""
    return tuple(df.where(F.col(split_col) == s).drop(split_col) for s in (TRAIN, VALIDATE, TEST))


def split_shapes(df: DataFrame, split_col: str = "split") -> DataFrame:
    """Rows and columns (split label excluded) of each split: ``(split, n_rows, n_columns)``."""
    n_cols = len(df.columns) - 1
    labels = df.sparkSession.createDataFrame([(s,) for s in (TRAIN, VALIDATE, TEST)], "split string")
    counts = df.groupBy(F.col(split_col).alias("split")).agg(F.count("*").alias("n_rows"))
    return labels.join(F.broadcast(counts), "split", "left").select(
        "split",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.lit(n_cols).cast("int").alias("n_columns"),
    )
