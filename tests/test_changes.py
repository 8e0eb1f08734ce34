"""Row changes on small built tables, NULLs and repeated keys included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.operators.changes import delete_where, merge_upsert, update_where
from tests.compare import spark_rows

TARGET = [(1, 10, 20), (2, None, 30), (3, 50, 60), (None, 70, 80)]
SOURCE = [(2, 21, None), (4, 41, 42), (None, 71, 81)]
SCHEMA = "id int, a int, b int"


def _rows(df):
    return sorted(spark_rows(df), key=repr)


def test_delete_keeps_unknown(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    assert _rows(delete_where(t, "a > 20")) == sorted([(1, 10, 20), (2, None, 30)], key=repr)


def test_update_reads_old_row(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    got = _rows(update_where(t, F.col("a") > 20, {"a": F.col("b"), "b": F.col("a")}))
    assert got == sorted([(1, 10, 20), (2, None, 30), (3, 60, 50), (None, 80, 70)], key=repr)


def test_upsert_nulls_never_match(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    got = _rows(merge_upsert(t, s, ["id"]))
    want = [(1, 10, 20), (2, 21, None), (3, 50, 60), (4, 41, 42), (None, 70, 80), (None, 71, 81)]
    assert got == sorted(want, key=repr)
    again = merge_upsert(merge_upsert(t, s, ["id"]).checkpoint(), s.where("id IS NOT NULL"), ["id"])
    assert _rows(again) == sorted(want, key=repr)


def test_upsert_repeated_source_key_fails(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE + [(2, 99, 99)], SCHEMA)
    with pytest.raises(Exception, match="more than once"):
        merge_upsert(t, s, ["id"]).collect()


def test_anti_join_semantics(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    ids = sorted((r.id for r in t.join(s, "id", "left_anti").collect()), key=repr)
    assert ids == sorted([1, 3, None], key=repr)
