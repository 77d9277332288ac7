"""Encoding with a tokenizers file, one white-space separated word at a time.

The tokenizers this serves never merge across ASCII white space, so a text's ids are
the ids of its words in order.  Words repeat, so each is encoded once and looked up.
"""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Iterable
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Marks cut off the end of a word; those left out can end a contraction or a special token.
_END_MARKS = "".join(c for c in string.punctuation if c not in "'<>|[]").encode()


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send the tokenizer file's content to the executors.  Its size is that of a fixed vocabulary."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=1)
def load_tokenizer(content: str):
    """A tokenizer that encodes on the calling thread only, without padding or truncation."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@lru_cache(maxsize=1)
def _letters(tokenizer) -> dict[int, str]:
    """What the tokenizer turns each Latin letter into before its model sees it.

    Empty unless it treats letters one by one and leaves a run of them whole.  Words of
    these letters can go straight to the model, which takes a quarter of the time.
    """

    def prepare(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    found = {ord(c): prepare(c) for c in map(chr, range(0x250)) if c.isalpha()}
    table = {c: pieces[0] for c, pieces in found.items() if len(pieces) == 1}
    one_by_one = prepare("".join(map(chr, table))) == ["".join(table.values())]
    added = any(t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values())
    return table if one_by_one and not added else {}


def _base(word: bytes) -> tuple[bytes, bytes]:
    """A word without the punctuation at its end, and that.

    The tokenizer never joins it with a letter or digit before it.  It ignores case, so
    plain ASCII words are put in lower case too.
    """
    stem = word.rstrip(_END_MARKS)
    if not stem[-1:].isalnum():
        return word, b""
    return stem.lower() if stem.isalpha() else stem, word[len(stem) :]


def encode_words(tokenizer, words: Iterable[bytes], known: dict[bytes, bytes] | None = None) -> dict[bytes, bytes]:
    """Add the ids of each word, as little-endian unsigned 32-bit integers, to ``known`` and return it."""
    known = {} if known is None else known
    letters, model = _letters(tokenizer), tokenizer.model

    def ids_of(part: bytes) -> bytes:
        if part not in known:
            text = part.decode("utf-8")
            if all(map(letters.__contains__, map(ord, text))):
                ids = [t.id for t in model.tokenize(text.translate(letters))]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            known[part] = struct.pack(f"<{len(ids)}I", *ids)
        return known[part]

    for word in words:
        stem, marks = _base(word)
        known[word] = ids_of(stem) + ids_of(marks) if marks else ids_of(stem)
    return known


class WordEncoder:
    """Encodes whole texts in one task, keeping the ids of words it has met.

    When it has met more than ``max_words`` words it starts afresh, which costs time but
    changes no result.
    """

    def __init__(self, content: str, max_words: int = 800_000):
        self.tokenizer = load_tokenizer(content)
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, packed as by :func:`encode_words`; a null text has none."""
        if len(self.known) > self.max_words:
            self.known = {}
        packed = []
        for text in texts:
            words = (text or "").encode("utf-8").split()
            ids = list(map(self.known.get, words))
            new = [at for at, i in enumerate(ids) if i is None]
            encode_words(self.tokenizer, {words[at] for at in new}, self.known)
            for at in new:
                ids[at] = self.known[words[at]]
            packed.append(b"".join(ids))
        return packed


@lru_cache(maxsize=1)
def word_encoder(content: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(content)
