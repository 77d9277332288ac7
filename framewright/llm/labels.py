"""Labelled rows that a text classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most.  This bounds the table sent to every task.
MAX_LABELS = 200_000


def labelled_sample(labels: DataFrame, label: str, key: str = "doc_id", max_rows: int = MAX_LABELS) -> DataFrame:
    """Up to ``max_rows`` rows of ``<key>, label`` (0 or 1), the same ones on every run; null labels and keys are left out.

    A key with several labels counts as 1 if any of them is.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    return known.groupBy(key).agg(F.max((F.col(label) > 0).cast("int")).alias("label")).orderBy(F.xxhash64(key), key).limit(max_rows)
