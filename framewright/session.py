"""Session-level helpers: where tables live and where jobs may write.

Jobs that persist results (cached extracts, split assignments, fitted
models) write below the shared folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage (HDFS, S3, ABFS, ...).  Only a ``local[...]`` session without the
setting gets a fresh temporary folder, because there every task runs on the
same machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a random child folder; keep everything beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "jobs can persist extracts and cut lineage"
        )
    root = tempfile.mkdtemp(prefix="framewright-")
    sc.setCheckpointDir(root)
    return root


def data_key(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path below the shared folder for an output derived from ``data_dir``."""
    return "/".join([checkpoint_root(spark), "framewright", data_key(data_dir), *parts])


def run_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A fresh folder below ``output_path`` for one run's intermediate table.

    A table that a returned DataFrame reads lazily must never be overwritten
    by a later run, so every run writes its own folder.
    """
    return output_path(spark, data_dir, *parts, f"run-{uuid.uuid4().hex[:12]}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table.

    Reading the written files back cuts the lineage: later stages start from
    stable files instead of recomputing the plan, which also makes them
    survive executor loss cheaply.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
