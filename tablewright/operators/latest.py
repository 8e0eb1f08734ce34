"""Latest or first row per key: the building block of current-state tables.

A row-number filter over a window partitioned by the key lets Spark add a
per-partition group limit before the shuffle, so each map task forwards at
most one row per key and the exchange carries little more than one row per
distinct key.  Keys such as payment or statement ids are near-unique, so no
window partition is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per value of ``keys``, the first row by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def drop_repeated_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows repeated exactly (re-deliveries that are full copies).

    Rows equal in ``keys`` must be copies.  Only the keys are compared, so columns that
    a query does not use are neither read nor shuffled.
    """
    return df.dropDuplicates(list(keys))
