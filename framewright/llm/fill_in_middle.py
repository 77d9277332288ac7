"""Fill-in-the-middle training texts, cut at characters that a learned rank index finds.

Characters take one to four bytes, so the byte at which the k-th one starts has to be looked
up.  The starts of all characters in a group of texts form a rising line that a few straight
segments follow within a small error.  A segment predicts the byte of a cut, and the stored
difference of that character corrects it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Largest distance in bytes between a segment and a character's start; differences take one byte each.
MAX_ERROR = 120
#: Bytes of text that share an index, unless one text is longer.
INDEXED_BYTES = 4 << 20

_RESULT = ("n", "form", "prefix_chars", "middle_chars", "output")


class RankIndex:
    """The values of a rising sequence by their rank, kept as straight segments and a small difference for each."""

    def __init__(self, values: np.ndarray, max_error: int = MAX_ERROR):
        starts, slopes, at = [], [], 0
        while at < len(values):
            # The slopes that keep all values since ``at`` within the error narrow until none is left.
            low, high, end, ahead = 0.0, np.inf, at + 1, 256
            while end < len(values):
                y = values[end : end + ahead] - values[at]
                x = np.arange(end - at, end - at + len(y))
                lows = np.maximum(np.maximum.accumulate((y - max_error) / x), low)
                highs = np.minimum(np.minimum.accumulate((y + max_error) / x), high)
                fits = int(np.argmax(lows > highs)) if lows[-1] > highs[-1] else len(y)
                if fits:
                    low, high = lows[fits - 1], highs[fits - 1]
                end += fits
                if fits < len(y):
                    break
                ahead *= 2
            starts.append(at)
            slopes.append((low + high) / 2 if end > at + 1 else 0.0)
            at = end
        self.starts, self.slopes = np.array(starts, np.int64), np.array(slopes)
        self.firsts = values[self.starts]
        ranks = np.arange(len(values))
        segment = np.repeat(np.arange(len(starts)), np.diff([*starts, len(values)]))
        self.differences = (values - self._predict(ranks, segment)).astype(np.int8)

    def _predict(self, ranks: np.ndarray, segment: np.ndarray) -> np.ndarray:
        return self.firsts[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks, np.searchsorted(self.starts, ranks, side="right") - 1) + self.differences[ranks]


def cut_texts(
    texts: list[bytes], first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[bytes, bytes, bytes]]]:
    """Cut each text after ``first % (n + 1)`` and ``second % (n + 1)`` of its ``n`` characters, whichever is less first.

    Returns ``n``, the characters before each of the two cuts, and the three parts.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    ranks = np.searchsorted(starts, begins)
    n = np.diff(ranks)
    a, b = first % (n + 1), second % (n + 1)
    a, b = np.minimum(a, b), np.maximum(a, b)
    index = RankIndex(starts)
    cuts = zip(begins[:-1].tolist(), index[ranks[:-1] + a].tolist(), index[ranks[:-1] + b].tolist(), begins[1:].tolist())
    return n, a, b, [(joined[w:x], joined[x:y], joined[y:z]) for w, x, y, z in cuts]


def _groups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Neighbouring texts that together have about ``INDEXED_BYTES``."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > INDEXED_BYTES:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def fill_in_middle(
    docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), key: str = "doc_id", text: str = "text", seed: int = 1,
    plain_percent: int = 10, suffix_first_percent: int = 20, sentinels: Sequence[str] = SENTINELS,
) -> DataFrame:
    """The columns ``keep``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every row.

    A text of ``n`` characters is cut into prefix, middle and suffix at two places that
    depend on ``seed`` and the key alone.  ``form`` tells how ``output`` orders them: ``psm``
    puts the prefix first, ``spm`` the suffix, both the middle last, each part after its
    sentinel.  A ``plain`` text stays as it is: the given share, empty and null texts (null
    becomes empty), and texts that hold a sentinel themselves, so that :func:`restore` is
    exact.  Repeated rows get the same cuts, a null key counts as an empty one, and a column
    of ``keep`` named like a new one is replaced.
    """
    if any(s[:1] in other[1:] for s in sentinels for other in sentinels) or len(set(sentinels)) < 3 or not all(sentinels):
        raise ValueError("sentinels must differ, and their first characters may not occur later in one")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chance = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = (whole == "") | (chance[2] % 100 >= 100 - plain_percent)
    for sentinel in sentinels:
        plain = plain | F.contains(whole, F.lit(sentinel))
    form = F.when(plain, "plain").when(chance[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    row = F.struct(*[F.col(c) for c in keep if c not in _RESULT])
    rows = docs.select(row.alias("row"), whole.alias("text"), chance[0].alias("first"), chance[1].alias("second"), form.alias("form"))
    prefix_mark, suffix_mark, middle_mark = (s.encode("utf-8") for s in sentinels)

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _groups(pc.binary_length(batch.column("text")).to_pylist()):
                part = batch.slice(start, stop - start)
                texts = part.column("text").cast(pa.binary()).to_pylist()
                n, a, b, pieces = cut_texts(texts, part.column("first").to_numpy(), part.column("second").to_numpy())
                forms, output = part.column("form").to_pylist(), []
                for whole, form, (prefix, middle, suffix) in zip(texts, forms, pieces):
                    if form == "psm":
                        whole = b"".join((prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle))
                    elif form == "spm":
                        whole = b"".join((suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle))
                    output.append(whole)
                plain = np.array([f == "plain" for f in forms])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(n), part.column("form"), pa.array(a, mask=plain), pa.array(b - a, mask=plain),
                     pa.array(output, pa.binary()).cast(pa.string())],
                    ["row", *_RESULT],
                )

    kinds = (T.LongType(), T.StringType(), T.LongType(), T.LongType(), T.StringType())
    schema = T.StructType([rows.schema["row"], *(T.StructField(c, kind) for c, kind in zip(_RESULT, kinds))])
    return rows.mapInArrow(arrange, schema).select("row.*", *_RESULT)


def restore(output: Column, form: Column, sentinels: Sequence[str] = SENTINELS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, "|".join(rf"\Q{s}\E" for s in sentinels), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
