"""Document quality by a sparse ensemble of rules over text statistics.

Shallow trees grown on labelled documents propose rules: each path from a root is a
conjunction of bounds on statistics such as the share of symbols or of distinct words.  A
lasso-penalised logistic regression keeps the few rules that matter, and these are compiled
into one column expression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewright.llm.components import pin
from framewright.llm.labels import labelled_sample

#: The statistics of a text, in the order of the trees' features.
STATISTICS = (
    "n_chars", "n_words", "mean_word", "upper_share", "digit_share", "mark_share", "symbol_share", "line_share",
    "distinct_share", "top_word_share", "repeat_share",
)
TREES = 20
DEPTH = 3
LASSO = 0.001

_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[b for b in range(128) if chr(b).isupper()]] = 1
_KINDS[[b for b in range(128) if chr(b).isdigit()]] = 2
_KINDS[list(b".,;:'\"?-()")] = 3
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:'\"?-()"]] = 4
_KINDS[ord("\n")] = 5


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic lies within its bounds: ``(name, is_upper_bound, bound)``."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(and_, [F.col(name) <= bound if upper else F.col(name) > bound for name, upper, bound in self.bounds])


@dataclass(frozen=True)
class QualityModel:
    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def column(self) -> Column:
        """The probability of good quality as an expression over the statistics."""
        total = sum((F.when(rule.column(), weight).otherwise(0.0) for rule, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _statistics(text: str | None) -> tuple[float, ...]:
    raw = (text or "").encode("utf-8")
    words = raw.split()
    size, n = max(len(raw), 1), max(len(words), 1)
    kinds = np.bincount(_KINDS[np.frombuffer(raw, np.uint8)], minlength=6) / size
    counts = Counter(words)
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return (
        float(len(text or "")), float(len(words)), sum(map(len, words)) / n, *map(float, kinds[1:6]),
        len(counts) / n, max(counts.values(), default=0) / n, repeats / n,
    )


def with_statistics(docs: DataFrame, keep: tuple[str, ...], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the statistics of every whole text; null counts as empty."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_statistics(t) for t in texts], columns=list(STATISTICS), dtype=float)

    return docs.select(F.struct(*keep).alias("row"), measure(text).alias("s")).select("row", "s.*")


def _paths(node, bounds: tuple[tuple[str, bool, float], ...] = ()) -> set[Rule]:
    """A rule for every node below the root of a tree."""
    found = {Rule(tuple(sorted(bounds)))} if bounds else set()
    if node.subtreeDepth():
        name, bound = STATISTICS[node.split().featureIndex()], node.split().threshold()
        found |= _paths(node.leftChild(), (*bounds, (name, True, bound)))
        found |= _paths(node.rightChild(), (*bounds, (name, False, bound)))
    return found


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> QualityModel:
    """Learn from the labelled rows of ``docs``.  With one label only, every text gets a score near it; with none, 0.5."""
    sample = F.broadcast(pin(labelled_sample(labels, label, key)))
    known = pin(with_statistics(docs.select(key, text).join(sample, key), ("label",), text).select("row.label", *STATISTICS))
    counts = dict(map(tuple, known.groupBy("label").count().collect()))
    if len(counts) < 2:
        return QualityModel((), 0.0 if not counts else 5.0 if 1 in counts else -5.0)
    features = known.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird").fit(features)
    rules = sorted(set().union(*(_paths(tree._call_java("rootNode")) for tree in forest.trees)), key=lambda r: r.bounds)
    held = F.array(*[rule.column().cast("double") for rule in rules])
    table = pin(known.select("label", held.alias("held"))).select("label", array_to_vector("held").alias("features"))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(table)
    kept = [(rule, float(w)) for rule, w in zip(rules, fit.coefficients) if w]
    return QualityModel(tuple(kept), float(fit.intercept))


def score_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``quality`` (0 to 1, higher is better) for every row, over the whole ``text``."""
    return with_statistics(docs, keep, text).select("row.*", model.column().alias("quality"))
