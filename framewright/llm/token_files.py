"""Packing a tokenised corpus into Arrow stream files of equal-length sequences.

Documents are written in the order of their keys.  Each task writes one file whose batches
hold fixed-size lists of token ids and of a mask that tells tokens from the padding at the
file's end, and a second file that tells where each document starts.  Memory-mapped, any
sequence or document can be read without copying the rest.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewright.llm.components import pin
from framewright.llm.tokenizer import share_tokenizer, word_encoder

#: Token ids in a sequence, and sequences in a batch.
SEQUENCE = 2048
BATCH = 256
#: Documents encoded at a time.
ENCODED_ROWS = 256


class SequenceWriter:
    """Cuts a stream of token ids into equal-length sequences and writes them in batches."""

    def __init__(self, sink, kind: np.dtype, length: int):
        self.length, self.kind = length, kind
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.size = 0

    def write(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.kind))
        self.size += len(ids)
        if self.size >= self.length * BATCH:
            self._flush(self.size // self.length)

    def _flush(self, sequences: int) -> None:
        ids = np.concatenate(self.held)
        whole = np.zeros(sequences * self.length, self.kind)
        used = min(len(ids), len(whole))
        whole[:used] = ids[:used]
        columns = [pa.array(whole), pa.array(np.arange(len(whole)) < used)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.stream.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.held, self.size = [ids[used:]], len(ids) - used

    def close(self) -> None:
        if self.size:
            self._flush(-(-self.size // self.length))
        self.stream.close()


class TokenFile:
    """Random access to one file; local files are memory-mapped and nothing is copied."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        if isinstance(store, fs.LocalFileSystem):
            store = fs.LocalFileSystem(use_mmap=True)
        self.batches = [b for b in pa.ipc.open_stream(store.open_input_file(name))]
        self.ends = np.cumsum([b.num_rows for b in self.batches])

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of a sequence."""
        at = int(np.searchsorted(self.ends, number, side="right"))
        batch = self.batches[at]
        row = number - int(self.ends[at]) + batch.num_rows
        return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values.to_numpy(zero_copy_only=False)

    def tokens(self) -> np.ndarray:
        """All ids without the padding, in order."""
        if not self.batches:
            return np.zeros(0, "<u4")
        return np.concatenate([
            b.column(0).flatten().to_numpy()[b.column(1).flatten().to_numpy(zero_copy_only=False)] for b in self.batches
        ])


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text",
    sequence: int = SEQUENCE,
) -> DataFrame:
    """Write all of ``docs`` below ``folder`` and return the list of files: ``part, path, documents_path, start, n_tokens``.

    ``folder`` is a URI or absolute path that all executors share.  Every document is
    followed by ``end_id``; a null text is empty.  Keys ascend, nulls first, and rows with
    equal keys are in a fixed order of their texts.  ``start`` counts the tokens of earlier files.  A task
    that runs twice writes new files, and only those of the run that counts are listed.
    """
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path)
    spec = json.loads(tokenizer.value)
    largest = max([end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer.value), np.array([end_id], "<u4").tobytes()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, part, tokens = uuid4().hex, None, 0
        index_schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        for batch in (b.slice(at, ENCODED_ROWS) for b in batches for at in range(0, b.num_rows, ENCODED_ROWS)):
            if part is None:
                part = batch.column("part")[0].as_py()
                sink, index_sink = (store.open_output_stream(f"{base}/{name}.{x}.arrows") for x in ("tokens", "documents"))
                sequences, index = SequenceWriter(sink, kind, sequence), pa.ipc.new_stream(index_sink, index_schema)
            coded = [c + end for c in encoder.encode(batch.column("text").to_pylist())]
            sizes = np.array([len(c) // 4 for c in coded], np.int64)
            starts = tokens + np.cumsum(sizes) - sizes
            index.write_batch(pa.RecordBatch.from_arrays([batch.column("key"), pa.array(starts), pa.array(sizes)], schema=index_schema))
            sequences.write(np.frombuffer(b"".join(coded), "<u4"))
            tokens += int(sizes.sum())
        if part is not None:
            sequences.close()
            index.close()
            sink.close()
            index_sink.close()
            yield pa.RecordBatch.from_pylist([{
                "part": part, "path": f"{folder}/{name}.tokens.arrows", "documents_path": f"{folder}/{name}.documents.arrows",
                "n_tokens": tokens,
            }])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # By text too, so that rows which share a key needn't share a file.
    by_text = F.xxhash64("text")
    ordered = rows.repartitionByRange("key", by_text).sortWithinPartitions("key", by_text, "text").withColumn("part", F.spark_partition_id().cast("long"))
    files = pin(ordered.mapInArrow(write, "part long, path string, documents_path string, n_tokens long"))
    # One row per file, so one task can add them up.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("part", "path", "documents_path", F.coalesce(before, F.lit(0)).cast("long").alias("start"), "n_tokens")


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read every listed file back: ``<key>, start, n_tokens, ids`` per document.

    ``start`` counts the tokens of all earlier documents, and ``ids`` holds the document's
    ids with its end id, packed as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                tokens = TokenFile(file["path"]).tokens()
                for documents in TokenFile(file["documents_path"]).batches:
                    starts, sizes = documents.column("start").to_numpy(), documents.column("n_tokens").to_numpy()
                    ids = [tokens[a : a + n].astype("<u4").tobytes() for a, n in zip(starts, sizes)]
                    yield pa.RecordBatch.from_arrays(
                        [documents.column("key"), pa.array(starts + file["start"]), documents.column("n_tokens"), pa.array(ids, pa.binary())],
                        [key, "start", "n_tokens", "ids"],
                    )

    listed = files.select("path", "documents_path", "start")
    spread = listed.repartition(max(listed.count(), 1), "path")  # a named number stays, so every file may get its own task
    return spread.mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids binary")
