"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenise ``documents``.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and works on all
that the step before it kept; ``run`` writes each result as Parquet and reads it back.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewright.llm import bpe, decontaminate, simhash, spans, toxicity
from framewright.session import checkpoint_root, read_table

#: Documents with this toxicity or more are rejected.
MAX_TOXICITY = 0.3


def _as_rows(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row`` beside its text, so that no name of a column can clash with those of a stage."""
    return docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents with significant toxic passages, as learned from the labelled ones; empty texts stay."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(_as_rows(docs), model, keep=("row",))
    return scored.where(F.col("toxicity") < MAX_TOXICITY).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, one with the smallest id; rows without an id come last.

    All texts without words, null included, are one group.
    """
    # Ids may repeat or be missing, so the text tells rows apart; rows equal in both are copies, of which one stays.
    place = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), F.xxhash64("text").alias("content"))
    placed = _as_rows(docs).withColumn("place", place)
    groups = simhash.near_duplicates(placed, shingle_words=3, max_distance=2, key="place")
    kept = groups.where(F.col("place").eqNullSafe(F.col("component_id"))).select("place")
    return placed.select("place", "row").join(kept, "place", "left_semi").dropDuplicates(["place"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    cut = spans.remove_repeats(docs)
    return cut.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold ten consecutive words of a benchmark item."""
    found = decontaminate.find_passages(_as_rows(docs), read_table(spark, data_dir, "benchmark"), keep=("row",))
    return found.where(F.size("hits") == 0).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every remaining document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, path).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token ids of what remains."""
    folder = f"{checkpoint_root(spark)}/corpus-pipeline-{uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
