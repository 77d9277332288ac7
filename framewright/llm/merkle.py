"""A Merkle manifest of a table, and a check of records against it by climbing from leaf to root.

The records of a tree are its leaves, in the order of their keys; every few consecutive nodes
are hashed into one until one is left, and the last nodes of all trees make up one more tree
in the same way.  Levels are built a stride at a time, so a shuffle serves several levels and a
page holds a bounded number of nodes.  Each stored node is linked to the node at the top of its
page and knows the siblings on the way.  All leaves of a page share the way from its top to the
root, so a recursive query follows the links once for each page and appends the siblings.  The
digest of the record at hand is folded along both parts of the way up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewright.llm.components import pin
from framewright.operators.quantiles import ranks_within_groups
from framewright.session import checkpoint_root, save_table

#: Nodes hashed into one.
ARITY = 3
#: Levels that a page spans.  It holds up to ``ARITY ** LEVELS`` nodes, so 9 levels of 3 take some tens of megabytes.
LEVELS = 9
#: Steps up the tree of trees are counted from here.
_UPPER = 100


def record_digest(columns: Sequence[Column]) -> Column:
    """The SHA-256 of a record: each value as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _text(digest: Column) -> Column:
    """Digests are hashed as hexadecimal text and stored as bytes."""
    return F.lower(F.hex(digest))


def _levels(digests: Column, whole: Column, arity: int, levels: int) -> Column:
    """The digests of a page's nodes level by level.  A ``whole`` tree ends as soon as one node is left."""

    def above(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / arity).cast("int"))
        return F.transform(runs, lambda r: F.sha2(F.array_join(F.slice(nodes, r * arity + 1, F.lit(arity)), ""), 256))

    def add(built: Column, _: Column) -> Column:
        last = F.element_at(built, -1)
        return F.when(whole & (F.size(last) == 1), built).otherwise(F.concat(built, F.array(above(last))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(levels)), F.array(digests), add)


def _path(at: Column, built: Column, arity: int, levels: int) -> Column:
    """The siblings before and after a page's node number ``at`` and those above it, up to the top of the page."""
    spans = F.array(*[F.lit(arity**i) for i in range(levels + 1)])

    def siblings(level: Column) -> Column:
        nodes, own = built[level], F.floor(at / spans[level]).cast("int")
        first = own - own % arity
        return F.struct(
            F.unhex(F.array_join(F.slice(nodes, first + 1, own - first), "")).alias("before"),
            F.unhex(F.array_join(F.slice(nodes, own + 2, first + arity - own - 1), "")).alias("after"),
        )

    return F.when(F.size(built) > 1, F.transform(F.sequence(F.lit(0), F.size(built) - 2), siblings)).otherwise(F.array().cast(
        "array<struct<before:binary,after:binary>>"))


def _grow(nodes: DataFrame, step: int, then: int | None, arity: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash the nodes of every tree together until one is left.

    ``nodes`` has ``tree, place, size, node, digest, record``: a place among the ``size`` nodes
    of its tree, and an id.  Returns the stored nodes of each stride, linked to the id of their
    parent and the step that it belongs to, and the last node of each tree, whose next step is ``then``.
    """
    stored, done, span = [], [], arity**levels
    while True:
        members = F.sort_array(F.collect_list(F.struct("place", "node", "digest", "record")))
        page = F.floor(F.col("place") / span).alias("page")
        pages = pin(nodes.groupBy("tree", page).agg(F.first("size").alias("size"), members.alias("members")))
        whole = F.col("size") <= span
        pages = pages.withColumn("built", _levels(F.transform("members.digest", _text), whole, arity, levels))
        parent = F.when(whole, F.lit(then)).otherwise(step + 1).cast("int")
        linked = F.transform("members", lambda m, at: F.struct(
            F.lit(step).alias("step"), m["node"].alias("node"), m["digest"].alias("digest"), m["record"].alias("record"),
            parent.alias("next_step"), F.col("members")[0]["node"].alias("parent"), _path(at, F.col("built"), arity, levels).alias("path"),
        ))
        stored.append(pages.select(F.inline(linked)))
        tops = pages.select(
            "tree", F.col("page").alias("place"), F.ceil(F.col("size") / span).alias("size"), F.col("members")[0]["node"].alias("node"),
            F.unhex(F.element_at("built", -1)[0]).alias("digest"), F.lit(None).cast(nodes.schema["record"].dataType).alias("record"), whole.alias("whole"),
        )
        done.append(tops.where("whole"))
        nodes = pin(tops.where("not whole").drop("whole"))
        if nodes.isEmpty():
            last = done[0]
            for more in done[1:]:
                last = last.union(more)
            return stored, last.drop("whole")
        step += 1


@contextmanager
def _unbounded_recursion(spark: SparkSession) -> Iterator[None]:
    """Let recursive queries return any number of rows.  How often they recur is bounded by the height of the tree."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


CLIMB = """
WITH RECURSIVE climb(first_step, first_node, subroot, step, node, path) AS (
  SELECT step, node, CASE WHEN step = {upper} THEN digest END, next_step, parent, path FROM {nodes} WHERE step <= {upper}
  UNION ALL
  SELECT c.first_step, c.first_node, CASE WHEN n.step = {upper} THEN n.digest ELSE c.subroot END, n.next_step, n.parent, concat(c.path, n.path)
  FROM climb c JOIN {nodes} n ON c.step = n.step AND c.node = n.node
)
SELECT first_step, first_node, subroot, path FROM climb WHERE step IS NULL
"""

FOLD = """
SELECT record.key, digest AS leaf, subroot,
       aggregate(concat(l.path, w.path), X'', (p, s) -> concat(p, s.before, s.after)) AS proof,
       aggregate(concat(l.path, w.path), record.claimed, (d, s) -> unhex(sha2(lower(hex(concat(s.before, d, s.after))), 256))) AS folded
FROM {leaves} l JOIN {ways} w ON l.next_step = w.first_step AND l.parent = w.first_node
"""


def ways_to_root(nodes: DataFrame, path: str) -> DataFrame:
    """``first_step, first_node, subroot, path``: all siblings between a node of a record tree and the root.  Saved at ``path``."""
    with _unbounded_recursion(nodes.sparkSession):
        return save_table(nodes.sparkSession.sql(CLIMB, nodes=nodes, upper=_UPPER), path)


def check_records(records: DataFrame, arity: int = ARITY, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``records`` and check each one against it: ``key, leaf, subroot, root, proof, folded``.

    ``records`` has ``key``, ``tree``, ``digest`` (of the record as it was stored) and
    ``claimed`` (of the record as it is now), both as lower-case hexadecimal text.  Trees are
    ordered by name and leaves by key, nulls first; records equal in both are ordered by
    digest, and repeated ones are leaves of their own.  ``proof`` holds the siblings from
    leaf to root, 32 bytes each.  A record is intact if ``folded`` equals ``root``.
    """
    spark = records.sparkSession
    leaves = pin(records.select("key", "tree", F.unhex("digest").alias("digest"), F.unhex("claimed").alias("claimed")).withColumn("node", F.monotonically_increasing_id()))
    ranked = ranks_within_groups(leaves, "tree", "key", "digest", "node").select(
        "tree", F.col("__rank").alias("place"), F.col("__size").alias("size"), "node", "digest", F.struct("key", "claimed").alias("record")
    )
    (first, *rest), subroots = _grow(ranked, 0, _UPPER, arity, levels)
    one = subroots.select(F.lit(0).alias("all"), F.col("tree").alias("name"), "node", "digest", "record")
    ranked = ranks_within_groups(pin(one), "all", "name").select(
        F.col("all").alias("tree"), F.col("__rank").alias("place"), F.col("__size").alias("size"), "node", "digest", "record"
    )
    upper, last = _grow(ranked, _UPPER, None, arity, levels)
    root = last.select(_text(F.col("digest"))).first()
    nodes = upper[0]
    for more in (*upper[1:], *rest):
        nodes = nodes.union(more)
    folder = f"{checkpoint_root(spark)}/manifest-{uuid4().hex}"
    first = save_table(first, f"{folder}/leaves")
    nodes = save_table(nodes.drop("record"), f"{folder}/nodes")
    # Saved, the ways have a known size, so few of them are broadcast and the leaves stay where they are.
    ways = ways_to_root(nodes, f"{folder}/ways")
    climbed = spark.sql(FOLD, leaves=first, ways=ways)
    digests = {c: _text(F.col(c)).alias(c) for c in ("leaf", "subroot", "folded")}
    return climbed.select(
        "key", digests["leaf"], digests["subroot"], F.lit(root[0] if root else None).cast("string").alias("root"), "proof", digests["folded"]
    )
