"""Dealing records into shards of even size that keep linked records together.

Balanced label propagation: every record's label is its shard.  In each round the labels of
linked records are counted per link, and joined back every record moves to the shard where most
of its neighbours are.  Shards have quotas; where more records want to go than fit, those
of small links go first, and the rest fill the room elsewhere in one stretch per shard.
Rounds end when no fewer links are cut.  Records without links fill the shards up last, so
the sizes come out exactly even.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewright.llm.components import pin
from framewright.operators.quantiles import ranks_within_groups

#: Rounds of propagation at most; a few are enough, as all records of a link want the same shard.
ROUNDS = 10


def _deal(place: Column, room: Sequence[int]) -> tuple[Column, Column]:
    """The shard in whose share of ``room`` a place lies, and the place within that share."""
    ends = list(accumulate(room))
    shard = F.lit(len(room) - 1)
    for i, end in reversed(list(enumerate(ends[:-1]))):
        shard = F.when(place < end, F.lit(i)).otherwise(shard)
    starts = F.array(*[F.lit(end - n).cast("long") for end, n in zip(ends, room)])
    return shard.cast("int"), place - starts[shard]


def _wishes(labels: DataFrame, shards: int) -> DataFrame:
    """Add ``wish``, the shard with most neighbours, to every record of ``row, links, shard``; ties fall alike within a link."""
    members = labels.select("row", "shard", F.explode("links").alias("link"))
    votes = members.groupBy("link", "shard").agg(F.count("*").alias("n"))
    votes = votes.groupBy("link").agg(F.collect_list(F.struct("shard", "n")).alias("votes"))  # one per shard at most
    of_row = members.join(votes, "link").groupBy("row").agg(
        F.first("shard").alias("shard"), F.count("*").alias("links"), F.min("link").alias("first"),
        F.flatten(F.collect_list("votes")).alias("votes"),
    )

    def weight(shard: Column) -> Column:
        # A record is among the voters of each of its links, but has one vote only.
        own = F.when(F.col("shard") == shard, 1 - F.col("links")).otherwise(0).cast("long")
        of_shard = F.filter("votes", lambda v: v["shard"] == shard)
        return F.struct(F.aggregate(of_shard, own, lambda n, v: n + v["n"]), F.xxhash64("first", shard), shard.alias("shard"))

    best = F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), weight))["shard"]
    return of_row.select("row", best.cast("int").alias("wish"))


def _cut(labels: DataFrame) -> int:
    """How many records lie apart from most others of a link."""
    votes = labels.select("shard", F.explode("links").alias("link")).groupBy("link", "shard").agg(F.count("*").alias("n"))
    apart = votes.groupBy("link").agg((F.sum("n") - F.max("n")).alias("n"))
    return apart.agg(F.sum("n")).first()[0] or 0


def _sizes(labels: DataFrame, shards: int) -> list[int]:
    found = dict(map(tuple, labels.groupBy("shard").count().collect()))
    return [found.get(s, 0) for s in range(shards)]


def _within_quotas(wishes: DataFrame, quotas: Sequence[int]) -> DataFrame:
    """Give every record the shard that it wants, or one with room if that is full."""
    ranked = ranks_within_groups(wishes, "wish", "crowd", "first", "row").drop("__size").withColumn("shard", F.col("wish"))
    wanted = _sizes(ranked, len(quotas))
    room = [max(quota - n, 0) for quota, n in zip(quotas, wanted)]
    fits = F.col("__rank") < F.array(*[F.lit(q).cast("long") for q in quotas])[F.col("wish")]
    kept = ranked.where(fits).drop("__rank")
    if all(n <= quota for n, quota in zip(wanted, quotas)):
        return pin(kept)
    moved = ranks_within_groups(ranked.where(~fits).drop("__rank").withColumn("all", F.lit(0)), "all", "crowd", "first", "row")
    moved = moved.withColumn("shard", _deal(F.col("__rank"), room)[0]).select(*kept.columns)
    return pin(kept.union(moved))


def assign_shards(records: DataFrame, shards: int, links: Sequence[str], rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` to every row of ``records``.

    Rows with the same value in a column of ``links`` are linked; a null links nothing.  The
    shards' numbers of rows differ by one at most.  Linked rows are in one shard where the
    quotas allow it, and a link larger than a shard is spread over as few as have room.  Slots
    number the rows of a shard without gaps from 0.  Columns named like the new ones are replaced.
    The rows are stored once on the way, so leave out long columns and join them by key later.
    """
    records = records.drop("shard", "slot")
    whole = F.struct(*[F.col(c) for c in records.columns]).alias("record")
    values = F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(i), F.col(c))) for i, c in enumerate(links)])
    rows = pin(records.select(F.monotonically_increasing_id().alias("row"), F.array_compact(values).alias("links"), whole))

    # Only links of several rows count.  The largest of a row's links tells how crowded it is.
    sizes = ranks_within_groups(rows.select("row", F.explode("links").alias("link")), "link", "row").where("__size > 1")
    linked = pin(sizes.groupBy("row").agg(
        F.collect_list("link").alias("links"), F.max("__size").alias("crowd"), F.min("link").alias("first"),
    ).withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int")))

    n = rows.count()
    quotas = [n // shards + (s < n % shards) for s in range(shards)]
    best, least = None, None
    for _ in range(rounds):
        wishes = linked.drop("shard").join(_wishes(linked, shards), "row")
        linked = _within_quotas(wishes, quotas).drop("wish")
        cut = _cut(linked)
        if least is not None and cut >= least:
            break
        best, least = linked, cut
        if not cut:
            break

    room = [quota - size for quota, size in zip(quotas, _sizes(best, shards))]
    alone = rows.select("row").join(best.select("row"), "row", "left_anti").withColumn("all", F.lit(0))
    alone = ranks_within_groups(alone, "all", "row").withColumn("shard", _deal(F.col("__rank"), room)[0])
    placed = ranks_within_groups(best.select("row", "shard").union(alone.select("row", "shard")), "shard", "row")
    return rows.join(placed, "row").select("record.*", "shard", F.col("__rank").alias("slot"))
