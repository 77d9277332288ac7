"""Fill-in-the-middle texts against plain string slicing, and the rank index against the values it holds."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framewright.llm.fill_in_middle import RankIndex, fill_in_middle, restore
from framewright.llm.queries import fill_in_middle_texts


def expected(doc_id, text):
    """The cuts, by slicing the text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


# Invented texts: scripts of one to four bytes a character, look-alikes of the sentinels, and a long mixture.
TEXTS = [
    None, "", "a", "ab\n", "Straße über Öl", "漢字とかな交じり", "😀😃 emoji 😄", "<P", "S><M", "has <S> inside", "é",
    "plain words " * 3000 + "漢字" * 5000 + "ü" * 700 + "tail",
]


def test_cuts_equal_slicing_and_restore_exactly(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 12)] + [(None, "no key", "x"), (7, "again", "x"), (7, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    got = fill_in_middle(docs, keep=("doc_id", "text", "n")).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], r["text"])
        assert r["restored"] == (r["text"] or "")


def test_job_returns_digests_of_every_document(spark, small_dir):
    got = {r["doc_id"]: r for r in fill_in_middle_texts(spark, small_dir).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert got.keys() == texts.keys()
    for doc_id, r in got.items():
        *cut, output = expected(doc_id, texts[doc_id])
        assert [r["n"], r["form"], r["prefix_chars"], r["middle_chars"]] == cut
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((texts[doc_id] or "").encode()).hexdigest()


def test_no_rows_and_unusable_sentinels(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(docs).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle(docs, sentinels=("<P>", "<P>", "<M>"))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 400)), max_size=40), st.integers(1, 120))
def test_rank_index_is_exact(stretches, max_error):
    steps = np.concatenate([[0], *(np.full(n, width) for width, n in stretches)]).astype(np.int64)
    values = np.cumsum(steps)
    index = RankIndex(values, max_error)
    assert (index[np.arange(len(values))] == values).all()
    assert np.abs(index.differences.astype(int)).max() <= max_error + 1
