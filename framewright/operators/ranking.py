"""Positions in a table-wide order without moving the table into one task.

A window with no partition columns runs in a single task, which is only
acceptable for a frame of proven small size.  ``row_numbers`` checks the size
with a bounded count and, past the bound, numbers rows in parallel: the frame
is sorted with range partitioning and checkpointed (which pins each sorted
partition and its rows), one small aggregate counts the rows of every
partition, the driver turns those counts into starting offsets, and every
partition is numbered on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewright.session import checkpoint_root

SINGLE_TASK_ROWS = 100_000


def row_numbers(df: DataFrame, order: Sequence[Column], name: str, single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Add ``name``: the 1-based position of each row when the frame is sorted by ``order``."""
    if df.limit(single_task_rows + 1).count() <= single_task_rows:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    spark = df.sparkSession
    checkpoint_root(spark)
    pid, offset = "__rank_pid", "__rank_offset"
    pinned = df.orderBy(*order).checkpoint(eager=True).withColumn(pid, F.spark_partition_id())
    sizes = sorted((r[pid], r["count"]) for r in pinned.groupBy(pid).count().collect())
    starts, running = [], 0
    for p, n in sizes:
        starts.append((p, running))
        running += n
    table = spark.createDataFrame(starts, f"{pid} int, {offset} long")
    w = Window.partitionBy(pid).orderBy(*order)
    return (
        pinned.join(F.broadcast(table), pid)
        .withColumn(name, (F.col(offset) + F.row_number().over(w)).cast("long"))
        .drop(pid, offset)
    )
