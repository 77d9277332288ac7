"""Toxicity of documents by maximum-scoring segments of token log-odds.

Labelled documents give every word its log-odds between toxic and clean text, smoothed by
a Dirichlet prior from the whole corpus and drawn towards zero by its uncertainty.  Rare words
without evidence of their own share that of their stem.  A linear scan
finds all maximal segments of a document's token scores.  How often clean text of the same
length reaches such scores by chance follows an extreme-value law, fitted on clean
documents; that tells which segments are significant and gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewright.llm.components import pin
from framewright.llm.labels import labelled_sample

#: First letters of a word that make its stem.
STEM = 4
#: What every word takes from a segment's score, besides its own log-odds.
GAP_COST = 0.25
#: Standard errors by which log-odds are drawn towards zero, and words that counts are smoothed with.
CAUTION = 3.0
PRIOR_WORDS = 20_000
#: A segment is significant if clean text has one as high with at most this chance.
SIGNIFICANT = 0.05

# Scripts without spaces between words: Thai to Khmer, kana and ideographs.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_WORD = re.compile(rf"[^\W\d_{_UNSPACED}]+")
_WORD_OR_PAIR = re.compile(rf"([^\W\d_{_UNSPACED}]+)|(?=([{_UNSPACED}]{{2}}))")
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
# A letter of another script, for Spark's expressions.  Threads that match a class with && and ^ slow each other down in Java; this has none.
_LETTER = rf"\p{{L}}(?<![{_UNSPACED}])"


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case; in scripts without spaces, every two neighbouring characters."""
    text = (text or "").lower()
    if not _ANY_UNSPACED.search(text):
        return _WORD.findall(text)
    return [word or pair for word, pair in _WORD_OR_PAIR.findall(text)]


def stems_of(text: str) -> Column:
    """The different stems in the column ``text``: the first letters of words, or pairs in scripts without spaces."""
    first_letters = F.regexp_extract_all(F.lower(text), F.lit(rf"(?<!{_LETTER})(?:{_LETTER}){{1,{STEM}}}"), F.lit(0))
    pairs = F.regexp_extract_all(F.col(text), F.lit(rf"(?=([{_UNSPACED}]{{2}}))"), F.lit(1))
    return F.array_distinct(F.concat(first_letters, pairs))


@dataclass(frozen=True)
class ToxicityModel:
    #: Log-odds of words, and of stems for all other words.
    words: dict[str, float]
    stems: dict[str, float]
    #: Clean text has ``rate * exp(-decay * s)`` segments of score ``s`` or more per word.
    rate: float
    decay: float
    #: Logistic curve from the surprise of the best segment to the probability of the label.
    slope: float = 1.0
    intercept: float = 0.0

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the log of the chance that clean text of this length has a segment of ``score`` or more."""
        if score <= 0:
            return 0.0
        expected = math.log(self.rate * max(n_words, 1)) - self.decay * score
        return -math.log(-math.expm1(-math.exp(expected))) if expected > -30 else -expected


def segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence as ``(first, last, score)``, in linear time."""
    # First and last position, the running totals before and after, and the nearest earlier entry that starts lower.
    found: list[tuple[int, int, float, float, int]] = []
    totals = list(accumulate(scores, initial=0.0))
    for position in [i for i, score in enumerate(scores) if score > 0]:
        first, left, right = position, totals[position], totals[position + 1]
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= right:
                break
            first, left = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((first, position, left, right, lower))
    return [(first, last, right - left) for first, last, left, right, _ in found]


def _scan(text: str | None, model: ToxicityModel) -> tuple[int, list[tuple[int, int, float]]]:
    """The number of words and the maximal segments of a text."""
    words, stems = words_of(text), model.stems
    scores = [(stems.get(w[:STEM], 0.0) if weight is None else weight) - GAP_COST for w, weight in zip(words, map(model.words.get, words))]
    return len(words), segments(scores)


def _log_odds(counts: DataFrame, name: str) -> dict[str, float]:
    """The log-odds of ``counts`` (``name, toxic, clean, prior``) that differ from zero by more than their uncertainty."""
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return {}

    def of(count: str, total: int) -> Column:
        smoothed = F.col(count) + F.col("prior")
        return F.log(smoothed / F.greatest(total + PRIOR_WORDS - smoothed, F.lit(1.0)))

    error = CAUTION * F.sqrt(1 / (F.col("toxic") + F.col("prior")) + 1 / (F.col("clean") + F.col("prior")))
    odds = of("toxic", toxic) - of("clean", clean)
    weight = F.signum(odds) * (F.abs(odds) - error)
    return {r[0]: r[1] for r in counts.where(F.abs(odds) > error).select(name, weight).collect()}


def _weigh(docs: DataFrame, sample: DataFrame, key: str, text: str) -> tuple[dict[str, float], dict[str, float]]:
    """The log-odds of words, and those of stems over the words that have none of their own.

    Both need several labelled documents each, so their number is bounded by the sample's size.
    """
    # A document counts once for each of its words, so one that repeats a word is no stronger evidence.
    stems = pin(docs.select(F.explode(stems_of(text)).alias("stem")).groupBy("stem").agg(F.count("*").alias("n")))
    total = stems.agg(F.sum("n")).first()[0] or 1
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample.withColumnRenamed(key, "key")), "key")

    def counts(of: Callable[[str | None], set[str]], name: str) -> DataFrame:
        @F.pandas_udf("array<string>")
        def terms(texts: pd.Series) -> pd.Series:
            return pd.Series([list(of(t)) for t in texts], dtype=object)

        return labelled.select("label", F.explode(terms("text")).alias(name)).groupBy(name).agg(
            F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))

    # The corpus tells how common a stem is, and the labelled documents how its words share that.
    words = pin(counts(lambda t: set(words_of(t)), "word").withColumn("stem", F.substring("word", 1, STEM)))
    of_stem = words.groupBy("stem").agg(F.sum(F.col("toxic") + F.col("clean")).alias("known"))
    share = (F.col("toxic") + F.col("clean")) / F.col("known")
    prior = F.greatest(F.coalesce("n", F.lit(1)) * share * (PRIOR_WORDS / total), F.lit(1e-6))
    own = _log_odds(words.join(of_stem, "stem").join(stems, "stem", "left").withColumn("prior", prior), "word")
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(own))
    rest = counts(lambda t: {w[:STEM] for w in set(words_of(t)) - shared.value}, "stem")
    prior = F.greatest(F.coalesce("n", F.lit(1)) * (PRIOR_WORDS / total), F.lit(1e-6))
    return own, _log_odds(pin(rest.join(stems, "stem", "left").withColumn("prior", prior)), "stem")


def _logistic(surprise: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that fit the counts of both labels at each surprise; the counts are smoothed so that they stay finite."""
    n_toxic, n_clean = toxic.sum(), clean.sum()
    target = (toxic * (n_toxic + 1) / (n_toxic + 2) + clean / (n_clean + 2)) / (toxic + clean)
    x, weight, fit = np.stack([surprise, np.ones_like(surprise)]), toxic + clean, np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -30, 30)))
        slope = x @ (weight * (target - p)) - 1e-3 * fit
        curve = (x * (weight * p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fit = fit + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return max(float(fit[0]), 0.0), float(fit[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from the labelled rows of ``docs``; the token prior counts all of ``docs``.

    Without documents of both labels the model has no words and finds nothing toxic.
    """
    sample = pin(labelled_sample(labels, label, key))
    words, stems = _weigh(docs, sample, key, text)
    shared = docs.sparkSession.sparkContext.broadcast(ToxicityModel(words, stems, 1.0, 1.0))

    @F.pandas_udf("n_words long, n_segments long, total double, best double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            n_words, found = _scan(t, shared.value)
            scores = [s for _, _, s in found]
            rows.append((n_words, len(found), float(sum(scores)), max(scores, default=0.0)))
        return pd.DataFrame(rows, columns=["n_words", "n_segments", "total", "best"])

    known = docs.select(key, text).join(F.broadcast(sample), key).select("label", scan(text).alias("s")).select("label", "s.*")
    known = pin(known)
    clean = known.where("label = 0").agg(F.sum("n_words"), F.sum("n_segments"), F.sum("total")).first()
    n_words, n_segments, score = (x or 0 for x in clean)
    model = ToxicityModel(words, stems, max(n_segments, 1) / max(n_words, 1), n_segments / score if n_segments else 1.0)

    @F.pandas_udf("double")
    def surprise(best: pd.Series, n_words: pd.Series) -> pd.Series:
        return pd.Series([round(min(model.surprise(b, n), 50.0), 1) for b, n in zip(best, n_words)], dtype=float)

    # Rounded and capped, the surprises have at most 501 values.
    counts = known.groupBy(surprise("best", "n_words").alias("x")).agg(F.sum("label"), F.sum(1 - F.col("label"))).collect()
    if not (words or stems) or not counts:
        return replace(model, intercept=-5.0)
    slope, intercept = _logistic(*np.array([tuple(r) for r in counts], dtype=float).T)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text", significant: float = SIGNIFICANT,
) -> DataFrame:
    """The columns ``keep``, ``toxicity`` (0 to 1) and ``passages`` for every row, over the whole ``text``.

    ``passages`` lists the significant segments by their first and last word, counted from
    zero, with their score.  A null or empty text has none and gets the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("toxicity double, passages array<struct<first:int,last:int,score:double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        m, rows, least = shared.value, [], -math.log(significant)
        for t in texts:
            n_words, found = _scan(t, m)
            best = m.surprise(max((s for _, _, s in found), default=0.0), n_words)
            passages = [{"first": a, "last": b, "score": s} for a, b, s in found if m.surprise(s, n_words) >= least]
            rows.append((1 / (1 + math.exp(-m.slope * min(best, 50.0) - m.intercept)), passages))
        return pd.DataFrame(rows, columns=["toxicity", "passages"])

    return docs.select(*keep, score(text).alias("_scored")).select(*keep, "_scored.*")
