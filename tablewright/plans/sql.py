"""SQL entry point with bound parameters.

Values are bound with named (``:name``) or positional (``?``) markers and
table names with ``IDENTIFIER(:name)``; nothing is pasted into the SQL text,
so a value holding quotes or SQL is compared as a plain value.  DataFrames
passed as keyword arguments are referenced in the text as ``{name}``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_params(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, Any] | Sequence[Any] | None = None,
    **frames: DataFrame,
) -> DataFrame:
    """Run ``sql`` with ``params`` bound as values and ``frames`` as relations."""
    if params is None:
        return spark.sql(sql, **frames)
    if isinstance(params, Mapping):
        params = dict(params)
    else:
        params = list(params)
    return spark.sql(sql, args=params, **frames)
