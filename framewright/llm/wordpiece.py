"""Greedy word-piece counts by a linear longest-match automaton.

A word is cut from the left into the longest pieces the vocabulary has.  Instead of
backing up when a longer piece fails, a trie over the vocabulary carries, at every node,
a failure link and the number of pieces that following it completes.  Each character is
read once, and only counts are added up; no piece is ever built.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: What sentencepiece puts before every word.  It can also be a piece of its own.
MARK = "▁"


class PieceCounter:
    """Counts the greedy pieces of single words.

    ``initial`` pieces may start a word and ``continuing`` ones follow another piece.  A
    word that the greedy cut cannot finish counts as one unknown piece.
    """

    def __init__(self, initial: Iterable[str], continuing: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]  # node 0 starts a word, node 1 follows a piece
        ends = set()
        for root, pieces in enumerate((initial, continuing)):
            for piece in pieces:
                node = root
                for char in piece:
                    if char not in self.next[node]:
                        self.next[node][char] = len(self.next)
                        self.next.append({})
                    node = self.next[node][char]
                if piece:
                    ends.add(node)
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0, 1]
        while level:
            deeper = []
            for parent in level:
                for char, node in self.next[parent].items():
                    deeper.append(node)
                    if node in ends:
                        self.fail[node], self.popped[node] = 1, 1
                        continue
                    at, pieces = self.fail[parent], self.popped[parent]
                    while at is not None and char not in self.next[at]:
                        at, pieces = self.fail[at], pieces + self.popped[at]
                    if at is not None:
                        self.fail[node], self.popped[node] = self.next[at][char], pieces
            level = deeper

    def count(self, word: str) -> int:
        if not word:
            return 0
        node, pieces = 0, 0
        for char in word:
            while char not in self.next[node]:
                if self.fail[node] is None:
                    return 1
                pieces += self.popped[node]
                node = self.fail[node]
            node = self.next[node][char]
        while node != 1:
            if self.fail[node] is None:
                return 1
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces


def sentencepiece_vocabulary(path: str) -> tuple[list[str], list[str]]:
    """The pieces of a sentencepiece model that start a word, with their ``MARK``, and those that continue one."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    return [p for p in pieces if p.startswith(MARK)], [p for p in pieces if not p.startswith(MARK)]


def token_counts(
    docs: DataFrame, initial: list[str], continuing: list[str], keep: tuple[str, ...] = ("doc_id",), text: str = "text",
    max_words: int = 1_000_000, mark: str = "",
) -> DataFrame:
    """The columns ``keep``, ``n_words`` and ``n_tokens`` for every row, over the whole ``text``.

    Words are separated by white space, and each is cut with ``mark`` before it, as the
    ``initial`` pieces have it.  A null or blank text has no words.  Tasks remember the
    counts of up to ``max_words`` words and then start afresh.
    """
    # A vocabulary has a fixed size, so its automaton can go to every task.
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(initial, continuing))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        known = counter.value.__dict__.setdefault("known", {})
        rows = []
        for text in texts:
            words = (text or "").split()
            if len(known) > max_words:
                known.clear()
            for word in set(words):
                if word not in known:
                    known[word] = counter.value.count(mark + word)
            rows.append((len(words), sum(map(known.__getitem__, words))))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return docs.select(*keep, count(text).alias("_counts")).select(*keep, "_counts.*")
