"""Dealing the rows of a table to tasks by a key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows that one task gets of a large table.
ROWS_PER_TASK = 1_000_000


def deal_by(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK, rows: int | None = None) -> DataFrame:
    """Bring rows with equal keys together, with about ``rows_per_task`` rows in a task however large the table is.

    Left alone, Spark merges small partitions by their compressed size, and rows of a few
    numbers need many times that in memory.  The table is counted unless ``rows`` says about
    how many rows it has.
    """
    spark = df.sparkSession
    tasks = math.ceil((df.count() if rows is None else rows) / rows_per_task)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # No fewer than Spark's own number, or joins would deal the rows again.
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
