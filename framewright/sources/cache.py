"""Cached extracts in shared storage.

Every build of an extract is written as Parquet into a new version folder
below the extract's path, named so that later builds sort after earlier
ones.  Spark's commit protocol writes the ``_SUCCESS`` marker only after
every task has committed, so a version left behind by a stopped job has no
marker and is never read.  Nothing is ever overwritten or removed: a reader
of an older version keeps its files while a newer one is built.  Readers
always get written files back, which also cuts the lineage of whatever built
the extract.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"
VERSION_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed write (its success marker exists)."""
    marker, fs = _fs(spark, path.rstrip("/") + "/" + MARKER)
    return bool(fs.exists(marker))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder below ``path``, or None."""
    root, fs = _fs(spark, path.rstrip("/"))
    if not fs.exists(root):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(VERSION_PREFIX) and is_complete(spark, f"{path.rstrip('/')}/{name}"):
            return f"{path.rstrip('/')}/{name}"
    return None


def cached_extract(spark: SparkSession, path: str, build: Callable[[], DataFrame], use_cache: bool = True) -> DataFrame:
    """The newest saved extract below ``path`` when one is complete and allowed; otherwise build and save a new one."""
    if use_cache:
        found = latest_version(spark, path)
        if found is not None:
            return spark.read.parquet(found)
    target = f"{path.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    build().write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
