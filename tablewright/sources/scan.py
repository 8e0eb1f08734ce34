"""Lazy table scans.

A scan only declares where the data lives; Catalyst later prunes columns and
pushes filters into the file reader, so callers select and filter freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a stored table lazily by path and format.

    Parquet and ORC carry their own schema; for text formats pass ``schema``
    so nothing is inferred.  Extra keyword arguments become reader options.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
