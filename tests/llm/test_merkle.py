"""The manifest and its checks against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from framewright.llm import merkle
from framewright.llm.merkle import check_records, record_digest
from framewright.llm.queries import check_documents


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf the siblings before and after it on each level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % arity
            paths[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + arity])))
        nodes = [sha("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)]
        at = [i // arity for i in at]
    return nodes[0], paths


def expected(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """``key, leaf, subroot, root, proof, folded`` for rows of ``key, tree, digest, claimed``."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda t: (t is not None, (t or "").encode()))
    below = {t: tree([r[2] for r in groups[t]], arity) for t in names}
    root, above = tree([below[t][0] for t in names], arity)
    found = []
    for t, upper in zip(names, above):
        for (key, _, digest, claimed), path in zip(groups[t], below[t][1]):
            folded, proof = claimed, ""
            for before, after in path + upper:
                folded, proof = sha(before + folded + after), proof + before + after
            found.append((key, digest, below[t][0], root, proof, folded))
    return found


@pytest.mark.parametrize("levels", [1, 2, 9])
def test_proofs_and_roots_equal_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 2, "b": 3, "a": 40, "é": 10, "z": 4}
    rows = [(i, t, sha(f"{t}{i}"), sha(f"{t}{i}" if i % 3 else "altered")) for t, n in sizes.items() for i in range(n)]
    rows += [(None, "a", sha("no key"), sha("no key"))] + [(5, "b", sha("again"), sha("again"))] * 2
    records = spark.createDataFrame(rows, "key long, tree string, digest string, claimed string")
    got = [(r.key, r.leaf, r.subroot, r.root, bytes(r.proof).hex(), r.folded) for r in check_records(records, levels=levels).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


@pytest.mark.parametrize("levels, ways", [(2, 5 + 1 + 1), (9, 2)])
def test_leaves_of_a_page_share_one_way_to_the_root(spark, monkeypatch, levels, ways):
    rows = [(i or None, "a" if i < 40 else None, sha(f"{i}"), sha(f"{i}")) for i in range(43)]
    saved, save = [], merkle.ways_to_root
    monkeypatch.setattr(merkle, "ways_to_root", lambda *args: saved.append(save(*args)) or saved[0])
    records = spark.createDataFrame(rows, "key long, tree string, digest string, claimed string")
    got = [(r.key, r.leaf, r.subroot, r.root, bytes(r.proof).hex(), r.folded) for r in check_records(records, levels=levels).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    assert saved[0].count() == ways


def test_records_are_digested_by_length_and_value(spark):
    row = spark.sql("SELECT 12L AS id, CAST(NULL AS STRING) AS lang, 'né' AS text").select(
        record_digest([F.col("id"), F.col("lang"), F.col("text")])).first()
    assert row[0] == sha("2:12-3:né")


@pytest.mark.parametrize("n", [0, 1])
def test_tables_of_no_and_one_record(spark, n):
    rows = [(1, "a", sha("x"), sha("x"))] * n
    got = check_records(spark.createDataFrame(rows, "key long, tree string, digest string, claimed string")).collect()
    assert [tuple(r) for r in got] == [(1, sha("x"), sha("x"), sha("x"), b"", sha("x"))] * n


def test_only_altered_documents_fail(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    altered = (F.col("doc_id") % 7 == 0) & F.col("text").isNotNull()
    got = check_documents(documents.withColumn("received", F.when(altered, F.concat("text", F.lit("."))).otherwise(F.col("text"))), "received")
    assert got.count() == documents.count()
    assert {r.doc_id for r in got.where("not verified").collect()} == {r.doc_id for r in documents.where(altered).collect()}
