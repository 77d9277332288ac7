"""Jobs that apply the text operators to the tables of a folder.

Each is a function of ``(spark, data_dir)``.  Texts, ids and spans are reduced to counts and
digests, which are easy to compare between runs.  Tokenizer files come from the folder that
the environment variable ``TOKENIZER_DIR`` names on the machine that starts the job.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewright.llm import (
    bpe, chat, decontaminate, fill_in_middle, merkle, quality, sharding, simhash, spans, token_files, topk, toxicity, wordpiece,
)
from framewright.session import checkpoint_root, read_table

#: Scores from here on predict label 1.
THRESHOLD = 0.3


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _key_hash(parts: int) -> Column:
    """Deals documents into ``parts``, one of which is held out from fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    path = _tokenizer("word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one, components scaled to whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    initial, continuing = wordpiece.sentencepiece_vocabulary(_tokenizer("piece_bpe_32k.model"))
    return wordpiece.token_counts(read_table(spark, data_dir, "documents"), initial, continuing, mark=wordpiece.MARK)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how many sentences went."""
    cleaned = spans.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_sentences", "n_removed")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words from benchmark items, and which items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontaminate.find_passages(*tables, window_words=10)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by rules learned from four fifths of the labelled ones."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _key_hash(5) == 0
    model = quality.fit_quality(documents, labels.where(~held_out))
    score = F.col("quality")
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by terms learned from three quarters of the labelled ones."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _key_hash(4) == 2
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    score = F.col("toxicity")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as equal-length token sequences, then read back where each one starts and a checksum of its ids."""
    folder = f"{checkpoint_root(spark)}/token-sequences-{uuid4().hex}"
    documents = read_table(spark, data_dir, "documents")
    files = token_files.write_token_files(documents, _tokenizer("word_bpe_49k.json"), folder, end_id=1)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def check_documents(documents: DataFrame, received: str) -> DataFrame:
    """Check the texts in the column ``received`` against a manifest of ``documents``, one tree for each source."""
    def digest(text: str) -> Column:
        return merkle.record_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    records = documents.select(F.col("doc_id").alias("key"), F.col("source").alias("tree"), digest("text").alias("digest"), digest(received).alias("claimed"))
    return merkle.check_records(records).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equally many documents that keep documents of equal text together."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("same_text")
    )
    return sharding.assign_shards(documents, shards=8, links=["same_text"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` as training text, and read turns and learned text back from the output."""
    messages = turns.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts"))
    whole = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat.read_chats(chat.format_chats(messages)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(whole, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
