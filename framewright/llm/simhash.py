"""Near-duplicate documents by SimHash fingerprints and the generalised pigeonhole principle.

A fingerprint's 64 bits are dealt into groups of correlated bits.  If two fingerprints
differ in at most ``d`` bits and the groups have thresholds ``t`` with the sum of ``t + 1``
over ``d``, the two differ in at most ``t`` bits of some group.  Dynamic programming picks
the thresholds with the fewest expected candidates; a threshold of -1 leaves a group out.
Fingerprints that meet in a group are compared in full.  A bucket that is still too large
is split by applying the same principle to its remaining bits, so it needs no cap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewright.llm.components import components, pin

BITS = 64
#: Fingerprints in a bucket beyond which it is split by further bits.
BUCKET_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero if it has no words."""
    words = (text or "").encode("utf-8").lower().split()  # both touch ASCII characters only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts[:-size].tolist(), (starts[size:] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: tuple[str, ...], text: str, shingle_words: int) -> DataFrame:
    """The columns ``keep`` and ``fingerprint`` (bigint) of every row."""

    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(*keep, of_texts(text).alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _mask(bits: list[int]) -> int:
    return _signed(sum(1 << b for b in bits))


def _bits(mask: int) -> list[int]:
    return [b for b in range(BITS) if mask >> b & 1]


def _together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have each pair of bits set, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
                x = np.unpackbits(x, axis=1, bitorder="little").astype(np.float32)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
    total = np.zeros(BITS * BITS)
    for cell, n in cells:
        total[cell] = n
    return total.reshape(BITS, BITS)


def _correlated_groups(together: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Deal the bits into groups of near-equal width, each grown by the bit most correlated with it."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    corr = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(corr, 0)
    left, result = set(range(BITS)), []
    for g in range(groups):
        width = len(left) // (groups - g)
        group = [max(sorted(left), key=lambda b: corr[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < width:
            group.append(max(sorted(left), key=lambda b: corr[b, group].sum()))
            left.remove(group[-1])
        result.append(group)
    return result


def allocate_thresholds(cost: list[list[float]], units: int) -> list[int]:
    """The thresholds ``t`` of least total cost whose ``t + 1`` add up to ``units``; ``cost[g][u]`` is for ``t = u - 1``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for of_group in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for u in range(units - used + 1):
                if used + u not in step or total + of_group[u] < step[used + u][0]:
                    step[used + u] = (total + of_group[u], [*chosen, u - 1])
        best = step
    return best[units][1]


def _probes(prints: DataFrame, distance: int) -> list[tuple[int, int]]:
    """Group masks and the bits to flip before looking up, for the thresholds with the fewest candidates."""
    n = prints.count()
    together = _together(prints)
    groups = _correlated_groups(together, n, distance + 2)
    masks = F.array(*[F.lit(_mask(g)) for g in groups])
    sizes = (
        prints.select("fingerprint", F.posexplode(masks).alias("group", "mask"))
        .groupBy("group", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value")).count()
        .groupBy("group").agg(F.sum(F.col("count") * (F.col("count") - 1.0) / 2)).collect()
    )
    equal = dict(map(tuple, sizes))
    share = np.diag(together) / max(n, 1)
    differ = 2 * share * (1 - share)
    cost = []
    for g, bits in enumerate(groups):
        # Pairs that differ in s bits of the group, from those that are equal in it and each bit's odds to differ.
        ways = np.array([1.0])
        for odds in differ[bits] / (1 - differ[bits]):
            ways = np.convolve(ways, [1.0, odds])[: distance + 1]
        near = np.cumsum(ways)
        keys = np.cumsum([comb(len(bits), s) for s in range(distance + 1)])
        cost.append([0.0, *(equal.get(g, 0.0) * near[s] + n * float(keys[s]) for s in range(distance + 1))])
    probes = []
    for bits, threshold in zip(groups, allocate_thresholds(cost, distance + 1)):
        for flips in range(threshold + 1):
            probes += [(_mask(bits), _mask(list(chosen))) for chosen in combinations(bits, flips)]
    return probes


def _split_large(keys: DataFrame, distance: int, bucket_rows: int) -> DataFrame:
    """Split buckets of more than ``bucket_rows`` by groups of their remaining bits, until none is left or can be."""
    done = None
    while True:
        splits = {}
        large = pin(keys.groupBy("mask", "value").count().where(F.col("count") > bucket_rows).drop("count"))
        for (mask,) in large.select("mask").distinct().collect():
            rest = [b for b in range(BITS) if not mask >> b & 1]
            if 1 << len(rest) > bucket_rows:  # else distinct fingerprints can't exceed the bound by much
                splits[mask] = [_mask(rest[i :: distance + 1]) for i in range(distance + 1)]
        if not splits:
            return keys if done is None else done.union(keys)
        large = large.where(F.col("mask").isin(list(splits)))
        small = keys.join(large, ["mask", "value"], "left_anti")
        done = small if done is None else done.union(small)
        finer = F.coalesce(*[F.when(F.col("mask") == m, F.array(*map(F.lit, parts))) for m, parts in splits.items()])
        keys = pin(
            keys.join(large, ["mask", "value"]).select("fingerprint", "mask", "value", F.explode(finer).alias("more")).select(
                "fingerprint",
                F.col("mask").bitwiseOR(F.col("more")).alias("mask"),
                F.col("value").bitwiseOR(F.col("fingerprint").bitwiseAND(F.col("more"))).alias("value"),
            )
        )


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every node to the smallest node of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == root).all():
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new


def _links(bucket: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars over the fingerprints of each run of equal ``bucket`` that lie within ``distance`` bits."""
    at, shift = np.arange(len(prints) - 1), 1
    found_a, found_b, n = [], [], 0
    while len(at := at[at + shift < len(prints)]) and len(at := at[bucket[at] == bucket[at + shift]]):
        differ = (prints[at] ^ prints[at + shift]).view(np.uint64)  # of a signed number, its magnitude's bits are counted
        near = at[np.bitwise_count(differ) <= distance]
        found_a.append(prints[near])
        found_b.append(prints[near + shift])
        if (n := n + len(near)) > 1_000_000:
            a, b = _stars(np.concatenate(found_a), np.concatenate(found_b))
            found_a, found_b, n = [a], [b], 0
        shift += 1
    if not found_a:
        return prints[:0], prints[:0]
    return _stars(np.concatenate(found_a), np.concatenate(found_b))


def link(prints: DataFrame, distance: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``fingerprint`` values within ``distance`` bits of each other."""
    probes = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(f).alias("flip")) for m, f in _probes(prints, distance)])
    keys = prints.select("fingerprint", F.explode(probes).alias("p")).select(
        "fingerprint", "p.mask", F.col("fingerprint").bitwiseXOR(F.col("p.flip")).bitwiseAND(F.col("p.mask")).alias("value")
    )
    keys = _split_large(keys, distance, bucket_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), dtype=np.int64)
        for batch in (*batches, None):
            if batch is not None:
                held = np.concatenate([held, np.array([batch.column(i).to_numpy() for i in range(3)], dtype=np.int64)], axis=1)
            mask, value, fingerprint = held
            new = np.concatenate([[True], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])])[: len(mask)]
            # The last bucket may go on in the next batch.
            end = len(mask) if batch is None else int(np.flatnonzero(new)[-1]) if len(mask) else 0
            a, b = _links(np.cumsum(new)[:end], fingerprint[:end], distance)
            held = held[:, end:]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    sorted_keys = keys.select("mask", "value", "fingerprint").repartition("mask", "value").sortWithinPartitions("mask", "value")
    return sorted_keys.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, key: str = "doc_id", text: str = "text",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """``<key>, fingerprint, component_id`` for every row of ``docs``.

    Words are runs without ASCII white space, with A-Z in lower case; shingles of
    ``shingle_words`` words count as often as they occur.  Rows whose fingerprints differ in
    at most ``max_distance`` bits are linked, and ``component_id`` is the smallest key that
    links lead to.  A text without words, null included, has fingerprint zero and is linked
    like any other.  Repeated rows are each returned; a null key is never a component id
    unless its component has no other.
    """
    rows = pin(fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), ("key",), "text", shingle_words))
    firsts = rows.groupBy("fingerprint").agg(F.min("key").alias("first"))
    roots = components(link(pin(firsts.select("fingerprint")), max_distance, bucket_rows))
    joined = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = joined.join(ids, "root").select("fingerprint", "component_id")
    return rows.join(of_print, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
