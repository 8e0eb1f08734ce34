"""Loading CSV and JSON files against a declared schema, keeping rejected records.

Files are parsed once in ``PERMISSIVE`` mode with a corrupt-record column and
the parse is staged to Parquet.  Good and rejected rows are then read from
the staged copy, so both come from the same parse, and a rejected record is
found whatever columns a caller later selects (Spark's CSV reader would
otherwise skip parsing unselected columns and miss their errors).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt_record"


def load_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType,
    stage_path: str,
    **options: str,
) -> tuple[DataFrame, DataFrame]:
    """Parse ``path`` once; return (good rows, rejected rows with raw text).

    ``good`` has exactly ``schema``'s columns.  ``rejected`` has the same
    columns as parsed (fields that did parse keep their values) plus
    ``_corrupt_record`` with the record's raw text.  CSV input is read with
    a header by default.
    """
    if fmt not in ("csv", "json"):
        raise ValueError("load_files reads csv or json")
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])
    reader = (
        spark.read.format(fmt)
        .schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    )
    if fmt == "csv":
        reader = reader.option("header", "true")
    reader = reader.options(**options)
    reader.load(path).write.mode("errorifexists").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    good = staged.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    rejected = staged.where(F.col(CORRUPT_COLUMN).isNotNull())
    return good, rejected


def load_with_flag(good: DataFrame, rejected: DataFrame, schema: StructType, key_cols: list[str]) -> DataFrame:
    """One row per record: key columns as parsed, other fields NULL when rejected."""
    others = [f.name for f in schema.fields if f.name not in key_cols]
    ok = good.select(*key_cols, *others, F.lit(False).alias("rejected"))
    bad = rejected.select(
        *key_cols,
        *[F.lit(None).cast(schema[c].dataType).alias(c) for c in others],
        F.lit(True).alias("rejected"),
    )
    return ok.unionByName(bad)
