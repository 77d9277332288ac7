"""Removing passages that repeat across a corpus, as sliding runs of sentences.

Every run of several consecutive sentences is hashed, starting and ending at each sentence.
Long sentences are cut further where their own words say so, so a passage that begins or ends
inside sentences, or has no sentence ends, is cut at the same places in every copy.  Runs
meet by hash, the document with the smallest key keeps its copy, and what a later copy
covers is removed.  Single sentences and short lines are never compared alone, so common
phrases stay.

All characters of several texts are hashed together as one polynomial.  Its running sums
give the hash of any run, so the cost does not depend on how many runs overlap.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fewest sentences and words in a run.
MIN_SENTENCES = 2
MIN_WORDS = 20
#: Sentences of more words are cut further, at least once in any stretch of ``CUT_WORDS`` words.
LONG_SENTENCE = 14
CUT_WORDS = 14
#: Characters hashed together, unless one text has more.
HASHED_CHARS = 1 << 17

_ENDS = re.compile(r"[.!?]\s+|[。！？\n]\s*")
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACE, _ALONE, _STOP, _WIDE_STOP = 1, 2, 4, 8


def sentences(text: str) -> list[str]:
    """Cut a text after sentence ends and line breaks; the parts put together are the text."""
    cuts = _sentence_cuts(text)
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _sentence_cuts(text: str) -> list[int]:
    cuts = [0, *(m.end() for m in _ENDS.finditer(text))]
    return cuts if cuts[-1] == len(text) and len(cuts) > 1 else [*cuts, len(text)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """What each character of the basic plane is, and a hash of it that is the same in lower case."""
    kinds = np.zeros(1 << 16, np.uint8)
    lower = np.arange(1 << 16, dtype=np.uint64)
    for code in range(1 << 16):
        char = chr(code)
        if char.isspace():
            kinds[code] = _SPACE
        elif len(char.lower()) == 1:
            lower[code] = ord(char.lower())
    # Scripts without spaces between words: Thai to Khmer, kana, ideographs and their punctuation.
    for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3001, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF01, 0xFFEF)):
        kinds[first : last + 1] = _ALONE
    for char in ".!?":
        kinds[ord(char)] |= _STOP
    for char in "。！？":
        kinds[ord(char)] |= _WIDE_STOP
    return kinds, _mixed((lower + np.uint64(1)) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the polynomial's base, and their inverses."""
    bases = (_BASE, pow(_BASE, -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.array([1] + [b] * n, np.uint64)) for b in bases)


@dataclass(frozen=True)
class Runs:
    """Runs of sentences by the number of their text, with their hash and their first and last character."""

    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _chosen_cuts(hashes: np.ndarray, text: np.ndarray, within: int) -> np.ndarray:
    """The places with the smallest hash of any ``within`` neighbours of a text."""
    if len(hashes) < within:
        return np.zeros(0, np.int64)
    groups = np.lib.stride_tricks.sliding_window_view(hashes, within)
    at = np.flatnonzero(text[: len(groups)] == text[within - 1 :])
    chosen = np.unique(groups.argmin(axis=1)[at] + at)
    # Where the same words come again and again, every place is as good as the next: one in ``within`` is enough.
    same = np.concatenate([[False], (np.diff(hashes[chosen]) == 0) & (np.diff(chosen) < within)])[: len(chosen)]
    since = chosen - chosen[np.maximum.accumulate(np.where(same, 0, np.arange(len(chosen))))]
    return chosen[~same | np.concatenate([[True], np.diff(since // within) > 0])[: len(chosen)]]


def hash_runs(texts: Sequence[str], min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> Runs:
    """The shortest long-enough run that starts, and that ends, at each sentence of each text.

    Case and white space don't count.  In scripts without spaces two characters count as a word.
    """
    kinds_of, hash_of = _characters()
    begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    basic = np.minimum(codes, 0xFFFF)
    kinds, values = kinds_of[basic], hash_of[basic]
    if len(beyond := np.flatnonzero(codes > 0xFFFF)):
        kinds[beyond] = np.where(codes[beyond] >= 0x20000, _ALONE, 0)
        values[beyond] = _mixed((codes[beyond].astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))

    # From here on white space is left out, and characters are counted without it.
    at = np.flatnonzero(kinds != _SPACE)
    kinds, n = kinds[at], len(at)
    powers, inverses = _powers(1 << max(n, HASHED_CHARS).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[at] * powers[:n], dtype=np.uint64)])

    def digest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _mixed((sums[b] - sums[a]) * inverses[a])

    opens = np.searchsorted(at, begins)  # where texts begin
    alone, gap = (kinds & _ALONE) > 0, np.concatenate([[True], np.diff(at) > 1])[:n]
    new_text = np.zeros(n + 1, bool)
    new_text[opens] = True
    word = gap | new_text[:n] | alone
    word[1:] |= alone[:-1]
    new_sentence = np.zeros(n + 1, bool)
    new_sentence[1:] = (kinds & _WIDE_STOP) > 0
    new_sentence[1:n] |= ((kinds[:-1] & _STOP) > 0) & gap[1:]
    new_sentence[np.searchsorted(at, np.flatnonzero(codes == 10))] = True
    new_sentence |= new_text

    # Words by their first character; lengths are in half words.
    words = np.flatnonzero(word)
    text = np.searchsorted(opens, words, side="right") - 1
    total = np.concatenate([[0], np.cumsum(2 - alone[words])])
    starts = new_sentence[words]
    sentence = np.flatnonzero(starts)
    length = np.diff(total[np.append(sentence, len(words))])
    in_long = np.repeat(length > 2 * LONG_SENTENCE, np.diff(np.append(sentence, len(words))))
    ends = np.append(words, n)
    pairs = digest(words, np.minimum(ends[np.minimum(np.arange(len(words)) + 2, len(words))], opens[text + 1]))
    chosen = _chosen_cuts(pairs, text, CUT_WORDS)
    starts[chosen] |= in_long[chosen]

    # Parts of sentences by their first word; the part after a text's last one begins where the text ends.
    part = np.flatnonzero(starts)
    of_text = text[part]
    first_of, end_of = (np.searchsorted(of_text, of_text, side=side) for side in ("left", "right"))
    reach, count = total[np.append(part, len(words))], np.arange(len(part))
    to = np.maximum(count + min_sentences, np.searchsorted(reach, reach[:-1] + 2 * min_words))
    since = np.minimum(count + 1 - min_sentences, np.searchsorted(reach, reach[1:] - 2 * min_words, side="right") - 1)
    size = len(part) + 1
    forward, backward = to <= end_of, since >= first_of
    runs = np.unique(np.concatenate([count[forward] * size + to[forward], since[backward] * size + count[backward] + 1]))
    a, b = runs // size, runs % size
    edges = np.append(words[part], n)
    places = np.append(at, len(codes))[edges]
    number = of_text[a]
    first = np.where(a == first_of[a], 0, places[a] - begins[number])
    last = np.where(b == end_of[a], begins[number + 1], places[b]) - begins[number]
    return Runs(number, digest(edges[a], edges[b]).view(np.int64), first, last)


def _grouped(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about ``HASHED_CHARS`` together, each group with the number of its first."""
    held, chars, start = [], 0, 0
    for i, text in enumerate(texts):
        if held and chars + len(text or "") > HASHED_CHARS:
            yield start, held
            held, chars, start = [], 0, i
        held.append(text or "")
        chars += len(text or "")
    if held:
        yield start, held


def _cut(text: str, first: list[int], last: list[int]) -> tuple[str, int]:
    """A text without the given stretches, which come in order, and how many sentences lost something."""
    cuts, kept, at, gone = _sentence_cuts(text), [], 0, set()
    for start, end in zip(first, last):
        if end > at:
            start = max(start, at)
            kept.append(text[at:start])
            gone.update(range(bisect_right(cuts, start) - 1, bisect_left(cuts, end)))
            at = end
    return "".join([*kept, text[at:]]), len(gone)


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS,
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the columns ``n_sentences`` and ``n_removed``.

    A passage repeats if a run of at least ``min_sentences`` sentences, or parts of long ones,
    and ``min_words`` words occurs more than once; any stretch of 50 words holds such a run.
    Its first occurrence, by key and then by position, stays.  Of a stretch that begins or
    ends inside a long sentence, up to ``CUT_WORDS`` words may stay at that end.  ``n_removed``
    counts the sentences that went, in whole or in part.
    A null text stays null, and a document that only repeats others ends up empty.  Rows
    equal in key and text count as one document and are each returned.  Of documents that
    share a key, an arbitrary but fixed one comes first; those without a key come last.  Runs
    are told apart by 64-bit hashes, so about one run in 10**7 would be cut wrongly in a
    corpus of 10**12 runs.  Columns named like the two new ones are replaced; any other
    column may have any name.
    """
    docs = docs.select(F.struct(*[F.col(c) for c in docs.columns if c not in ("n_sentences", "n_removed")]).alias("row"))
    place, whole = F.col("row")[key], F.col("row")[text]
    if isinstance(docs.schema["row"].dataType[key].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        place = F.coalesce(place.cast("long"), F.lit(2**63 - 1))  # one number is less to shuffle than a pair
    else:
        place = F.struct(place.isNull(), place)
    docs = docs.withColumns({"place": place, "document": F.xxhash64(F.col("row")[key], whole), "text": whole})

    @F.pandas_udf("array<bigint>")
    def hashed(texts: pd.Series) -> pd.Series:
        found = []
        for _, group in _grouped(texts):
            runs = hash_runs(group, min_sentences, min_words)
            ends = np.searchsorted(runs.text, np.arange(len(group) + 1))
            found += [np.unique(runs.hash[a:b]) for a, b in zip(ends, ends[1:])]
        return pd.Series(found, dtype=object)

    # Each run is moved once: beside the others like it, it sees the document that keeps its copy.
    runs = docs.select("place", "document", F.explode(hashed("text")).alias("hash"))
    keeper = F.first("document").over(Window.partitionBy("hash").orderBy("place", "document"))
    # A set, as copies of a row bring the same runs again.
    later = (
        runs.select("document", "hash", keeper.alias("keeper")).where("document != keeper")
        .groupBy("document").agg(F.collect_set("hash").alias("hashes"))
    )

    @F.pandas_udf("text string, n_sentences int, n_removed int")
    def cut(texts: pd.Series, elsewhere: pd.Series) -> pd.DataFrame:
        rows = []
        for start, group in _grouped(texts):
            runs = hash_runs(group, min_sentences, min_words)
            order = np.lexsort((runs.last, runs.first, runs.text))
            number, hashes, first, last = (x[order] for x in (runs.text, runs.hash, runs.first, runs.last))
            # All but the first occurrence in a text go, and those that an earlier document has.
            alike = np.lexsort((hashes, number))  # keeps the order of equal ones
            goes = np.zeros(len(number), bool)
            goes[alike[1:]] = (np.diff(number[alike]) == 0) & (np.diff(hashes[alike]) == 0)
            ends = np.searchsorted(number, np.arange(len(group) + 1))
            for i, (whole, a, b) in enumerate(zip(group, ends, ends[1:]), start):
                if elsewhere[i] is not None:
                    goes[a:b] |= np.isin(hashes[a:b], elsewhere[i])
                gone = a + np.flatnonzero(goes[a:b])
                n = len(_sentence_cuts(whole)) - 1 if texts[i] else 0
                rows.append((*_cut(whole, first[gone].tolist(), last[gone].tolist()), n) if len(gone) else (texts[i], 0, n))
        return pd.DataFrame(rows, columns=["text", "n_removed", "n_sentences"])[["text", "n_sentences", "n_removed"]]

    joined = docs.select("row", "document").join(later, "document", "left").select("row", cut(F.col("row")[text], "hashes").alias("cut"))
    fields = [F.col("cut.text").alias(f) if f == text else F.col("row")[f].alias(f) for f in docs.schema["row"].dataType.names]
    return joined.select(*fields, "cut.n_sentences", "cut.n_removed")
