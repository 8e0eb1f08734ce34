"""Intermediate tables in the shared folder, so that a lost executor costs one stage."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import new_scratch_dir


# Spark keeps shuffle files until the driver collects garbage, which may be long after their use.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FILTER_BITS = 2**26


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    The lineage ends here: later jobs read the files, from any executor, instead
    of repeating the work.  The shuffle files behind it are deleted once it is written.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def maybe_in(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``found``; none of the others is lost.

    A bitmap of ``FILTER_BITS`` hashes, 8 MB at any size of the data, goes to all tasks, so
    wide rows can leave before a join shuffles them.
    """
    place = F.pmod(F.xxhash64(F.lit("bitmap"), F.col(key)), F.lit(FILTER_BITS)) + 1
    bits = found.select(F.bitmap_bucket_number(place).alias("__part"), F.bitmap_bit_position(place).alias("bit"))
    bits = bits.groupBy("__part").agg(F.bitmap_construct_agg("bit").alias("__bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), at % 8)), F.lit(2)) == 1
    near = rows.withColumn("__part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "__part")
    return near.where(is_set).select(*(F.col(f"`{name}`") for name in rows.columns))


def text_digest(text_col: str) -> Column:
    """SHA-256 of a text; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")), 256))


def matched(docs: DataFrame, found: DataFrame, keys: list[Column], how: str) -> DataFrame:
    """The rows of ``docs`` whose ``keys`` are in ``found`` (left_semi) or are not (left_anti).

    ``found`` has one column for each key; null matches null.
    """
    names = [f"__found_{i}" for i in range(len(keys))]
    same = reduce(and_, (key.eqNullSafe(F.col(name)) for key, name in zip(keys, names)))
    return docs.join(found.toDF(*names), same, how)


def without_texts(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose id and text digest are not in ``dropped``.

    Ids alone may repeat or be null.  All columns of ``docs`` stay as they are.
    """
    keys = [F.col(f"`{id_col}`").cast("bigint"), F.col("__text_digest")]
    marked = docs.withColumn("__text_digest", text_digest(text_col))
    return matched(marked, dropped, keys, "left_anti").drop("__text_digest")
