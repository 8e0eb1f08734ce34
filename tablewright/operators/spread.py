"""Dealing rows to as many tasks as they need.

A shuffle has a fixed number of partitions, so each task's share grows with the
table.  Jobs that hold their share in memory - sorts, joins, distinct counts,
training - number their partitions by the rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int:
    """How many tasks the rows of a stored table need.

    Parquet files know their number of rows, so this reads none of them.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))

