"""Shards are even, numbered without gaps, and keep linked rows together where they fit."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from framewright.llm.queries import shard_documents
from framewright.llm.sharding import assign_shards


def placed(spark, rows, shards, links=("group",)):
    """The rows with their shard, after checks that hold for any input."""
    names = ", ".join(f"{c} string" for c in links)
    got = [tuple(r) for r in assign_shards(spark.createDataFrame(rows, f"id long, {names}"), shards, links).collect()]
    assert Counter(r[:-2] for r in got) == Counter(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r[-2]].append(r[-1])
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return got


def spread(got, column=1):
    """The number of rows and shards of each link."""
    found = defaultdict(list)
    for r in got:
        if r[column] is not None:
            found[r[column]].append(r[-2])
    return {link: (len(shards), len(set(shards))) for link, shards in found.items()}


def test_links_stay_whole_and_a_huge_one_is_spread_thinly(spark):
    rows = [(i, "huge") for i in range(700)]
    rows += [(1000 + i, f"pair {i // 2}") for i in range(300)] + [(2000 + i, f"five {i // 5}") for i in range(300)]
    rows += [(3000 + i, None if i % 2 else f"single {i}") for i in range(500)] + [(None, "pair 0"), (7, "seven"), (7, "seven")]
    found = spread(placed(spark, rows, 8))
    quota = len(rows) // 8
    assert found.pop("huge")[1] <= 700 // quota + 3
    assert {link for link, (_, shards) in found.items() if shards > 1} == set()


def test_rows_with_links_of_two_kinds(spark):
    # Chains: each row shares one value with the row before it and another with the row after it.
    rows = [(100 * c + i, f"{c} {i // 2}", f"{c} {(i + 1) // 2}") for c in range(40) for i in range(6)]
    got = placed(spark, rows, 4, ("left", "right"))
    found = [*spread(got, 1).values(), *spread(got, 2).values()]
    cut = sum(shards > 1 for n, shards in found if n > 1)
    assert cut < sum(n > 1 for n, _ in found) / 3  # dealt at random, three quarters would be cut


@pytest.mark.parametrize("rows", [[], [(1, "a")], [(1, "a"), (1, "a"), (2, None)], [(i, "a") for i in range(50)]])
def test_small_tables_and_one_link_for_all(spark, rows):
    placed(spark, rows, 8)


def test_documents_of_equal_text_share_a_shard(spark, odd_dir):
    texts = Counter((r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect())
    got = shard_documents(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter({
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode())): n for (doc_id, text), n in texts.items()})
    shards = defaultdict(set)
    for r in got:
        shards[r.text_crc32, r.size].add(r.shard)
    assert max(map(len, shards.values())) == 1
