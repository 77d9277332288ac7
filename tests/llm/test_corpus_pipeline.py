"""Steps of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_every_group_stays_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{p}{n}" for n in range(60)) for p in "abc")
    rows = [(1, one), (1, one), (1, two), (2, two), (None, one), (None, three), (None, three), (3, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, one), (1, two), (None, three)]


def test_stages_return_all_columns_whatever_their_names(spark, small_dir):
    names = ["toxicity", "passages", "hits", "items", "row", "number", "place", "document", "hashes", "key", "_row"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in names])
    before = {r.doc_id: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert 0.5 * len(before) < len(rows) <= len(before)
        assert all(r[c] == before[r.doc_id][c] for r in rows for c in names)


def test_run_keeps_clean_documents_and_encodes_them(spark, mid_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, mid_dir).collect()
    assert rows and {r.doc_id for r in rows} <= texts.keys()
    assert all(r.n_tokens == len(r.ids) for r in rows)
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    left = [labels[r.doc_id] for r in rows if labels.get(r.doc_id) is not None]
    assert left.count(0) > 10 * left.count(1)
