"""Byte-pair encoding of a corpus through a table of its distinct words, and decoding.

A corpus repeats its words, so running the merges once per distinct word is much less
work than running them once per occurrence.  Documents are dealt into blocks of bounded
size.  Each block lists its distinct words in a fixed order; the lists of all blocks meet
by word, where every distinct word is encoded once; the ids return to the block and are
matched with its words by their position in the list.  A very common word costs one entry
per block, and a row that is repeated very often one per batch of input, so no key is hot.

A block has a bounded number of lists, so that they grow in proportion to the corpus.  For
the same reason a corpus of more than 32 GB has a table of distinct words for every 32 GB.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewright.llm.tokenizer import encode_words, load_tokenizer, share_tokenizer

#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: Most word lists of a block, and blocks that share a table of distinct words.
LISTS = 256
TABLE_BLOCKS = 4096
#: Rows decoded at a time.
DECODED_ROWS = 512


def _word_lists(texts: Iterable[bytes], count: int) -> dict[int, list[bytes]]:
    """The distinct words, dealt to at most ``count`` sorted lists by a hash of the word."""
    distinct: set[bytes] = set()
    for text in texts:
        distinct.update(text.split())
    lists: defaultdict[int, list[bytes]] = defaultdict(list)
    for word in sorted(distinct):
        lists[zlib.crc32(word) % count].append(word)
    return lists


def pack_rows(docs: DataFrame, keep: tuple[str, ...], text: str, blocks: int) -> DataFrame:
    """``block, row, text, copies``: rows dealt into ``blocks`` blocks, with compressed texts.

    Equal rows of a batch become one with their number, so a block stays small if one row
    makes up much of the table.  The block depends on the row alone and is the same on a retry.
    """
    digest = F.xxhash64(*keep, text)
    rows = docs.select(
        F.pmod(digest, F.lit(blocks)).cast("int").alias("block"),
        F.struct(*keep).alias("row"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        digest.alias("digest"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor().compress
        for batch in batches:
            row, texts = batch.column("row"), batch.column("text")
            first: dict[int, int] = {}
            copies: dict[int, int] = {}
            for i, d in enumerate(batch.column("digest").to_pylist()):
                at = first.setdefault(d, i)
                same = at == i or texts[at].equals(texts[i]) and row[at].as_py() == row[i].as_py()
                at = at if same else i
                copies[at] = copies.get(at, 0) + 1
            kept = pa.array(copies.keys(), pa.int64())
            packed = pa.array([squeeze(texts[i].as_py().encode("utf-8")) for i in copies], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("block").take(kept), row.take(kept), packed, pa.array(copies.values(), pa.int32())],
                ["block", "row", "text", "copies"],
            )

    return rows.mapInArrow(pack, f"block int, row {rows.schema['row'].dataType.simpleString()}, text binary, copies int")


def encode(
    docs: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text",
    block_bytes: int = BLOCK_BYTES, most_lists: int = LISTS, table_blocks: int = TABLE_BLOCKS,
) -> DataFrame:
    """The columns ``keep`` and ``ids``, the token ids of the whole ``text``, for every row.

    The ids are those of the tokenizers library without added special tokens.  A null or
    blank text has an empty list.  Repeated rows are each returned, and no column of the
    input can clash with the work columns; ``keep`` may not hold ``ids``.
    """
    if "ids" in keep:
        raise ValueError("the column name ids is taken by the result")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + total // block_bytes
    count = min(blocks, most_lists)
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path)
    packed = pack_rows(docs, keep, text, blocks)
    row_type = packed.schema["row"].dataType.simpleString()
    packed = packed.repartition(blocks, "block")

    def texts_of(block: pa.Table) -> Iterator[bytes]:
        expand = zstandard.ZstdDecompressor().decompress
        return (expand(t.as_py()) for t in block.column("text"))

    def list_words(block: pa.Table) -> pa.Table:
        lists, number = _word_lists(texts_of(block), count), block.column("block")[0].as_py()
        squeeze = zstandard.ZstdCompressor().compress
        return pa.table({
            "table": pa.array([number // table_blocks] * len(lists), pa.int32()),
            "slot": pa.array(lists.keys(), pa.int32()),
            "block": pa.array([number] * len(lists), pa.int32()),
            "words": pa.array([squeeze(b" ".join(words)) for words in lists.values()], pa.binary()),
        })

    def encode_once(lists: pa.Table) -> pa.Table:
        expand, squeeze = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor().compress
        model, known, sizes, ids = load_tokenizer(tokenizer.value), {}, [], []
        for words in lists.column("words"):  # one list at a time, so that only distinct words stay in memory
            split = expand(words.as_py()).split()
            encode_words(model, (w for w in split if w not in known), known)
            coded = [known[w] for w in split]
            sizes.append(squeeze(np.array([len(c) for c in coded], "<u4").tobytes()))
            ids.append(squeeze(b"".join(coded)))
        return pa.table({
            "block": lists.column("block"), "slot": lists.column("slot"),
            "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary()),
        })

    def join_by_position(block: pa.Table, coded: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        lists, ids = _word_lists(texts_of(block), count), {}
        for slot, sizes, packed in zip(*(coded.column(c).to_pylist() for c in ("slot", "sizes", "ids"))):
            ends = np.cumsum(np.frombuffer(expand(sizes), "<u4"), dtype=np.int64).tolist()
            packed = expand(packed)
            ids.update(zip(lists[slot], (packed[a:b] for a, b in zip([0, *ends], ends))))
        texts = [b"".join(map(ids.__getitem__, text.split())) for text in texts_of(block)]
        offsets = np.concatenate([[0], np.cumsum([len(t) // 4 for t in texts])]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(texts), "<i4"))
        return pa.table({"row": block.column("row"), "copies": block.column("copies"), "ids": pa.ListArray.from_arrays(offsets, values)})

    words = packed.groupBy("block").applyInArrow(list_words, "table int, slot int, block int, words binary")
    coded = words.groupBy("table", "slot").applyInArrow(encode_once, "block int, slot int, sizes binary, ids binary")
    joined = packed.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(
        join_by_position, f"row {row_type}, copies int, ids array<int>"
    )
    return joined.select("row", "ids", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("row.*", "ids")


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "ids", result: str = "decoded") -> DataFrame:
    """Add the text of ``ids`` as column ``result``, replacing a column of that name.

    Each id is joined to its piece in the vocabulary, and the pieces of a row are put
    together with single spaces, as the tokenizers library does for a file that names no
    decoder.  An empty list gives an empty text, a null list null; unknown ids are skipped.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec.get("decoder"):
        raise ValueError("only files without a decoder of their own can be decoded by joining pieces")
    by_id = {i: piece for piece, i in spec["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"] for t in spec["added_tokens"]}
    # The vocabulary is fixed by the file, so its table can go to every task.
    pieces = encoded.sparkSession.sparkContext.broadcast([by_id.get(i) for i in range(max(by_id, default=-1) + 1)])
    source = encoded.drop(result)

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces.value, pa.string())
        for batch in (b.slice(at, DECODED_ROWS) for b in batches for at in range(0, b.num_rows, DECODED_ROWS)):
            column = batch.column(ids)
            flat = column.flatten()
            known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(table)))
            found = table.take(pc.if_else(known, flat, None))
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0))]).astype(np.int32)
            if found.null_count:
                kept = np.concatenate([[0], np.cumsum(np.asarray(found.is_valid()))])
                ends, found = kept[ends].astype(np.int32), found.drop_null()
            texts = pc.binary_join(pa.ListArray.from_arrays(ends, found), " ")
            texts = pc.if_else(column.is_valid(), texts, None)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, result])

    return source.mapInArrow(put_together, T.StructType([*source.schema.fields, T.StructField(result, T.StringType())]))
