"""Exact top-k search by inner product: columnar branch and bound.

Both sides are packed into blocks that hold their vectors dimension by dimension, in the
narrowest whole numbers that fit.  Every query block meets every candidate block once, and
each such pair is a group of its own, so a task holds one pair at a time.  Within a pair,
some queries at a time add up their scores over a few dimensions, those where the queries
are largest first.  What the remaining dimensions can still add lies within the product of
the two remaining lengths, so after each step the candidates that can no longer reach any
query's k best are dropped.  The best of each block pair are then ranked per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewright.llm.components import pin

#: Vectors in a block of candidates and of queries.
CANDIDATE_BLOCK = 16384
QUERY_BLOCK = 16384
#: Dimensions added up between two rounds of dropping candidates.
STEP = 32
#: Queries scored together, and candidates: few at first, which tell what the others must reach.
TOGETHER = 256
FIRST, NEXT = 512, 4096


def _best(row: np.ndarray, at: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of every row, the smaller ``at`` first among equals, with their rank from zero."""
    order = np.lexsort((at, -score, row))
    row, at, score = row[order], at[order], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return tuple(x[rank < k] for x in (row, at, score, rank))


def _search(wanted: np.ndarray, own: np.ndarray, ids: np.ndarray, columns: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every row of ``wanted``, the positions and scores of its ``k`` best columns, leaving out those with its own id.

    ``ids`` ascend, so of equal scores the first ones stay.
    """
    dims = np.argsort(-np.abs(wanted.astype(float)).sum(axis=0), kind="stable")
    wanted, columns = wanted[:, dims], columns[dims]
    step = len(dims) if columns.dtype == object else STEP  # bounds are doubles, too coarse for larger numbers
    # A little slack covers the rounding of the bounds; the scores themselves are exact.
    rests = {
        start: (
            (np.sqrt(np.square(wanted[:, start:], dtype=float).sum(axis=1)) * (1 + 1e-5)).astype(columns.dtype),
            np.sqrt(np.square(columns[start:], dtype=float).sum(axis=0)).astype(columns.dtype),
        )
        for start in range(step, len(dims), step)
    }
    same = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
    found = []
    for first in range(0, len(own), TOGETHER):
        asked = wanted[first : first + TOGETHER]
        mine = [x[first : first + TOGETHER] for x in same]
        least = np.full(len(asked), -np.inf, columns.dtype)
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, columns.dtype)
        begin = 0
        while begin < len(ids):
            end = min(begin + (NEXT if begin else FIRST), len(ids))
            alive, part = np.arange(begin, end), columns[:, begin:end]
            score = asked[:, :step] @ part[:step]
            for start, (of_query, of_column) in rests.items():
                reach = score + np.outer(of_query[first : first + TOGETHER], of_column[alive])
                keep = (reach > (least - 2)[:, None]).any(axis=0)
                if not keep.all():
                    alive, part, score = alive[keep], part[:, keep], score[:, keep]
                score += asked[:, start : start + step] @ part[start : start + step]
            for i in np.flatnonzero((mine[0] < end) & (mine[1] > np.maximum(mine[0], begin))):
                score[i, slice(*np.searchsorted(alive, (mine[0][i], mine[1][i])))] = -np.inf
            row, at = np.nonzero(score > least[:, None])
            *best, rank = _best(*map(np.concatenate, zip(best, (row, alive[at], score[row, at]))), k)
            least[best[0][rank == k - 1]] = best[2][rank == k - 1]
            begin = end
        found.append((best[0] + first, *best[1:]))
    return tuple(map(np.concatenate, zip(*found)))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in the narrowest type that holds them all."""
    low, high = int(values.min(initial=0)), int(values.max(initial=0))
    return values.astype(next(t for t in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)).tobytes()


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector",
    candidate_block: int = CANDIDATE_BLOCK, query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both frames hold whole-number vectors (``array<bigint>``) under ``vector``.  Returns
    ``query_id, rank, <key>, score``; equal scores rank the smaller key first.  A query is
    never matched with rows of its own key, and gets fewer than ``k`` rows if there are no
    more.  Query rows that share a key are each searched for.  Rows with a null key or
    vector, an empty vector or a null component take no part; vectors of different lengths
    are not compared.  Scores are exact up to the range of a bigint.
    """

    def blocks(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        usable = F.col(key).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull())
        rows = df.where(usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("v"))
        # Stored, so that a row keeps its number; dealt by it, copies of a row spread over all blocks.
        rows = pin(rows.withColumn("row", F.monotonically_increasing_id()))
        n = 1 + rows.count() // size
        rows = rows.withColumn("n_dims", F.size("v")).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n)).cast("int"))

        def pack(group: pa.Table) -> pa.Table:
            dims = group.column("n_dims")[0].as_py()
            ids, row = (group.column(c).to_numpy().astype("<i8") for c in ("id", "row"))
            v = group.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            order = np.argsort(ids, kind="stable")
            return pa.table({
                name: group.column("block")[:1],
                "n_dims": group.column("n_dims")[:1],
                f"{name}_ids": pa.array([ids[order].tobytes()], pa.binary()),
                f"{name}_rows": pa.array([row[order].tobytes()], pa.binary()),
                f"{name}_columns": pa.array([_packed(v[order].T)], pa.binary()),
            })

        schema = f"{name} int, n_dims int, {name}_ids binary, {name}_rows binary, {name}_columns binary"
        return rows.groupBy("block", "n_dims").applyInArrow(pack, schema), n

    candidates, n_candidate = blocks(vectors, candidate_block, "candidate")
    candidates = candidates.drop("candidate_rows")
    asked, n_query = blocks(queries, query_block, "query")
    # Every query block meets every candidate block once; the pair is the key, which spreads the work evenly.
    pair = ["query", "candidate", "n_dims"]
    candidates = candidates.withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(n_query - 1))))
    asked = asked.withColumn("candidate", F.explode(F.sequence(F.lit(0), F.lit(n_candidate - 1))))

    def search(query: pa.Table, candidate: pa.Table) -> pa.Table:
        names = ["query_row", "query_id", key, "score"]
        if not query.num_rows or not candidate.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in names})

        def column(side: pa.Table, name: str) -> np.ndarray:
            return np.frombuffer(side.column(name)[0].as_buffer(), "<i8")

        def vectors_of(side: pa.Table, name: str, n: int) -> np.ndarray:
            data, dims = side.column(name)[0].as_buffer(), side.column("n_dims")[0].as_py()
            return np.frombuffer(data, f"<i{data.size // (dims * n)}").reshape(dims, n)

        rows, own, ids = column(query, "query_rows"), column(query, "query_ids"), column(candidate, "candidate_ids")
        wanted, columns = vectors_of(query, "query_columns", len(own)), vectors_of(candidate, "candidate_columns", len(ids))
        # Floats add whole numbers exactly up to 2**24 and doubles up to 2**53; beyond that Python's integers do.
        largest = len(columns) * max(max(abs(int(x.min())), abs(int(x.max()))) for x in (wanted, columns)) ** 2
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object
        at, found, score = _search(np.ascontiguousarray(wanted.T, kind), own, ids, columns.astype(kind), k)
        if kind is object:
            score = [min(max(int(s), -(2**63)), 2**63 - 1) for s in score]
        return pa.table(dict(zip(names, map(pa.array, (rows[at], own[at], ids[found], np.array(score, dtype=np.int64))))))

    found = asked.groupBy(*pair).cogroup(candidates.groupBy(*pair)).applyInArrow(
        search, f"query_row long, query_id long, {key} long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), key)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", key, "score")
