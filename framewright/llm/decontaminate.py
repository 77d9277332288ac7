"""Finding benchmark passages in documents: Wu-Manber search over words.

A passage is a window of consecutive words of a benchmark item.  Searching moves along a
document by blocks of two words: a shift table tells how far the next window could end
from here, so most positions are skipped.  Where a window may end, the block and the
window's first word select the few to compare word by word.
"""

from __future__ import annotations

import string
from collections import defaultdict
from functools import cached_property

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewright.llm.components import pin

#: Bytes of benchmark text searched for in one job.  A task's search tables take some hundred times as much memory.
PATTERN_BYTES = 1 << 20

_KEPT = (string.ascii_letters + string.digits).encode()
_TO_WORDS = bytes(ord(chr(b).lower()) if b in _KEPT else b if b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8").translate(_TO_WORDS).split()


class WindowSearch:
    """Finds windows of one length.  ``windows`` maps each window's words to the items that hold it."""

    def __init__(self, windows: dict[tuple[bytes, ...], set]):
        self.windows = windows
        self.length = len(next(iter(windows)))
        self.block = min(2, self.length)
        self.skip = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.bucket: defaultdict[tuple, list[tuple[bytes, ...]]] = defaultdict(list)
        for window in windows:
            for end in range(self.block, self.length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.skip), self.length - end)
            self.bucket[window[-self.block :], window[0]].append(window)

    def find(self, words: list[bytes]) -> list[tuple[int, tuple[bytes, ...]]]:
        """The start and the words of every occurrence."""
        found, end, size, block = [], self.length, self.length, self.block
        while end <= len(words):
            last = tuple(words[end - block : end])
            step = self.shift.get(last, self.skip)
            if not step:
                for window in self.bucket.get((last, words[end - size]), ()):
                    if tuple(words[end - size : end]) == window:
                        found.append((end - size, window))
                step = 1
            end += step
        return found


def searches(items: list[tuple[int | None, str | None]], window_words: int) -> list[WindowSearch]:
    """One search per window length; an item shorter than a window is one window of its own."""
    by_length: defaultdict[int, defaultdict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        size = min(window_words, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[start : start + size])].add(item)
    return [WindowSearch(dict(windows)) for _, windows in sorted(by_length.items())]


class Patterns:
    """A part of the benchmark, sent as text; each Python worker builds the search tables when it first needs them."""

    def __init__(self, items: list[tuple[int | None, str | None]], window_words: int):
        self.items = items
        self.window_words = window_words

    @cached_property
    def searches(self) -> list[WindowSearch]:
        return searches(self.items, self.window_words)


def _search(patterns: Broadcast):
    """A column function that finds the broadcast windows in whole texts."""

    @F.pandas_udf("n_words int, hits array<int>, items array<bigint>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, hits, items = words_of(text), set(), set()
            for one in patterns.value.searches:
                for start, window in one.find(words):
                    hits.update(range(start, start + one.length))
                    items |= one.windows[window]
            rows.append((len(words), sorted(hits), sorted(i for i in items if i is not None)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return search


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, keep: tuple[str, ...] = ("doc_id",), text: str = "text",
    item: str = "item_id", item_text: str = "text", pattern_bytes: int = PATTERN_BYTES,
) -> DataFrame:
    """The columns ``keep``, ``n_words``, ``hits`` and ``items`` for every row of ``docs``.

    ``hits`` lists the positions of the document's words that lie inside an occurrence of
    any window of ``benchmark``, and ``items`` the ids of the items those windows come from,
    each once.  A null text has no words; a null item id is never listed, but its words are
    hits.  A benchmark of more than ``pattern_bytes`` is searched for part by part, each in a
    job of its own that stores its finds, so memory doesn't grow with the benchmark.
    """
    spark = docs.sparkSession
    total = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    parts = 1 + total // pattern_bytes
    part = F.pmod(F.xxhash64(item, item_text), F.lit(parts))

    def search(number: int):
        items = [tuple(r) for r in benchmark.where(part == number).select(item, item_text).distinct().collect()]
        return _search(spark.sparkContext.broadcast(Patterns(items, window_words)))

    if parts == 1:
        return docs.select(*keep, search(0)(text).alias("_found")).select(*keep, "_found.*")
    # Rows are stored with a number, by which the finds of all parts come together.
    rows = pin(docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("number")))
    first = pin(rows.select("row", "number", search(0)("text").alias("found")))
    finds = first.select("number", "found.hits", "found.items")
    for number in range(1, parts):
        found = rows.select("number", search(number)("text").alias("found")).select("number", "found.hits", "found.items")
        finds = finds.union(pin(found.where(F.size("hits") > 0)))
    merged = finds.where(F.size("hits") > 0).groupBy("number").agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items"))
    )
    none = (F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in (("hits", "array<int>"), ("items", "array<bigint>")))
    return first.select("row", "number", "found.n_words").join(merged, "number", "left").select("row.*", "n_words", *none)
