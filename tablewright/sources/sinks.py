"""Writing results: named tables, appends, partition overwrites, lossless exports.

Every write states its mode and options explicitly instead of relying on
session settings, which belong to whoever owns the session.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tablewright.session import unique_name
from tablewright.sources.day_table import row_hash


def create_table_as(
    df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Store ``df`` as table ``name`` with its files at ``path``; read it back.

    Fails, changing nothing, when a table of that name already exists.
    """
    writer = df.write.format("parquet").option("path", path).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by name.

    A column of ``df`` missing from the table is an error.  Appending the
    same rows twice stores them twice.
    """
    spark = df.sparkSession
    table_cols = set(spark.table(name).columns)
    extra = [c for c in df.columns if c not in table_cols]
    if extra:
        raise ValueError(f"columns not in table {name}: {extra}")
    view = unique_name("append_source")
    df.createOrReplaceTempView(view)
    try:
        spark.sql(
            "INSERT INTO IDENTIFIER(:target) BY NAME SELECT * FROM IDENTIFIER(:source)",
            args={"target": name, "source": view},
        )
    finally:
        spark.catalog.dropTempView(view)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of the table at ``path`` present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# Text formats keep microseconds and offsets; CSV keeps NULL apart from the
# empty string, spaces, quotes, commas and line breaks.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def text_options(fmt: str, null_value: str = "\\N") -> dict[str, str]:
    """Writer and reader options that make a CSV or JSON export lossless."""
    common = {
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
        "dateFormat": "yyyy-MM-dd",
        "encoding": "UTF-8",
    }
    if fmt == "csv":
        return {
            **common,
            "header": "true",
            "nullValue": null_value,
            "quote": '"',
            "escape": '"',
            "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
    if fmt == "json":
        return common
    return {}


def _nested(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]


def export_result(
    df: DataFrame, path: str, fmt: str, null_value: str = "\\N", **options: str
) -> None:
    """Write ``df`` as CSV, JSON (lines), ORC or Parquet so it reads back unchanged.

    CSV cannot hold nested values, so arrays, maps and structs are written
    as JSON text and decoded again by :func:`read_export`.
    """
    if fmt not in ("csv", "json", "orc", "parquet"):
        raise ValueError(f"unsupported export format {fmt}")
    out = df
    if fmt == "csv":
        out = df.withColumns({c: F.to_json(c) for c in _nested(df.schema)})
    opts = {**text_options(fmt, null_value), **options}
    out.write.format(fmt).options(**opts).mode("errorifexists").save(path)


def read_export(
    spark: SparkSession, path: str, fmt: str, schema: StructType, null_value: str = "\\N", **options: str
) -> DataFrame:
    """Read an export written by :func:`export_result` with the given schema."""
    opts = {**text_options(fmt, null_value), **options}
    if fmt == "csv":
        nested = _nested(schema)
        flat = StructType(
            [StructField(f.name, StringType(), True) if f.name in nested else f for f in schema.fields]
        )
        df = spark.read.format("csv").schema(flat).options(**opts).load(path)
        return df.withColumns({c: F.from_json(c, schema[c].dataType) for c in nested})
    reader = spark.read.format(fmt).options(**opts)
    if fmt == "json":
        reader = reader.schema(schema)
    return reader.load(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def row_differences(reference: DataFrame, others: Mapping[str, DataFrame]) -> DataFrame:
    """Per distinct row, how many more of it each of the ``others`` has: ``__n0``, ``__n1``, ...

    Rows are told apart by two 64-bit hashes of all their columns, so no
    texts are shuffled.
    """
    names = list(others)

    def hashed(df: DataFrame, counts: list[int]) -> DataFrame:
        df = df.select(*reference.columns)
        tags = [F.lit(n).alias(f"__d{i}") for i, n in enumerate(counts)]
        return df.select(row_hash(df, 1).alias("__h1"), row_hash(df, 2).alias("__h2"), *tags)

    tagged = hashed(reference, [-1] * len(names))
    for i, name in enumerate(names):
        tagged = tagged.unionByName(hashed(others[name], [int(j == i) for j in range(len(names))]))
    return tagged.groupBy("__h1", "__h2").agg(*[F.sum(f"__d{i}").alias(f"__n{i}") for i in range(len(names))])


def differing(reference: DataFrame, others: Mapping[str, DataFrame]) -> list[str]:
    """Names of the ``others`` that differ from ``reference`` as multisets.

    One aggregation for all of them: a table equals the reference when every
    row nets to zero.
    """
    names = list(others)
    flags = row_differences(reference, others).agg(
        *[F.max(F.when(F.col(f"__n{i}") != 0, 1).otherwise(0)).alias(f"__bad{i}") for i in range(len(names))]
    ).first()
    return [name for i, name in enumerate(names) if flags is not None and flags[f"__bad{i}"]]


def export_and_verify(
    spark: SparkSession,
    df: DataFrame,
    out_dir: str,
    formats: Iterable[str],
    null_value: str = "\\N",
) -> Mapping[str, DataFrame]:
    """Export ``df`` in each format, read each back and compare with ``df``.

    Raises ``ValueError`` naming the formats whose read-back differs.
    Returns the read-back DataFrames by format.
    """
    back: dict[str, DataFrame] = {}
    for fmt in formats:
        path = f"{out_dir}/{fmt}"
        export_result(df, path, fmt, null_value)
        back[fmt] = read_export(spark, path, fmt, df.schema, null_value)
    bad = differing(df, back)
    if bad:
        raise ValueError(f"export read back differently in: {', '.join(bad)}")
    return back
