"""Sinks and loaders: stored tables, appends, partition overwrites, exports, rejects."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.plans import tables as tbl
from tablewright.sources import files, sinks
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (tbl.create_table_as_orders, tbl.CREATE_TABLE_AS_SQL),
    (tbl.append_rows_orders, tbl.APPEND_ROWS_SQL),
    (tbl.overwrite_partitions_orders, tbl.OVERWRITE_PARTITIONS_SQL),
    (tbl.export_events, tbl.EXPORT_RESULT_SQL),
    (tbl.export_payments_lossless, tbl.EXPORT_PAYMENTS_LOSSLESS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    df = query(spark, base)
    cols, expected = duckdb_rows(base, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, query.__name__)


def test_create_table_as_refuses_existing_name(spark, sf001):
    name, _ = tbl.store_status_f_orders(spark, sf001)
    before = spark.table(name).count()
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    with pytest.raises(AnalysisException):
        sinks.create_table_as(orders, name, tempfile.mkdtemp(prefix="cta-"))
    assert spark.table(name).count() == before


def test_append_rejects_unknown_column_and_is_not_idempotent(spark, sf001):
    name, stored = tbl.store_status_f_orders(spark, sf001)
    n = stored.count()
    extra = spark.table(name).limit(3).withColumn("surprise", F.lit(1))
    with pytest.raises(ValueError):
        sinks.append_rows(extra, name)
    rows = spark.table(name).limit(3).checkpoint()
    sinks.append_rows(rows, name)
    sinks.append_rows(rows, name)
    assert spark.table(name).count() == n + 6


def test_partition_overwrite_is_repeatable_and_keeps_other_files(spark, sf001):
    path = tempfile.mkdtemp(prefix="parts-") + "/t"
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    orders.write.partitionBy("o_orderstatus").parquet(path)
    untouched = sorted(os.listdir(f"{path}/o_orderstatus=F"))
    new = orders.where((F.col("o_orderstatus") == "P") & (F.col("o_orderkey") % 2 == 0))
    sinks.overwrite_partitions(new, path, ["o_orderstatus"])
    first = sorted(spark_rows(spark.read.parquet(path)))
    sinks.overwrite_partitions(new, path, ["o_orderstatus"])
    assert sorted(spark_rows(spark.read.parquet(path))) == first
    assert sorted(os.listdir(f"{path}/o_orderstatus=F")) == untouched


def test_csv_round_trip_of_awkward_strings(spark):
    # Made-up values: empty, NULL, separators, quotes, line breaks, padding, accents.
    values = ["", None, "a,b", 'say "hi"', "two\nlines", " pad ", "é"]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v string")
    out = tempfile.mkdtemp(prefix="csv-") + "/x"
    back = sinks.export_and_verify(spark, df, out, ["csv", "json", "orc", "parquet"])
    assert sorted(spark_rows(back["csv"]), key=repr) == sorted(spark_rows(df), key=repr)


def test_export_detects_a_difference(spark):
    # A real string equal to the NULL marker cannot survive CSV: the check must fail.
    df = spark.createDataFrame([(1, "\\N")], "id int, v string")
    with pytest.raises(ValueError):
        sinks.export_and_verify(spark, df, tempfile.mkdtemp(prefix="csv-") + "/x", ["csv"])
    ok = sinks.export_and_verify(spark, df, tempfile.mkdtemp(prefix="csv-") + "/y", ["csv"], null_value="<null>")
    assert spark_rows(ok["csv"]) == [(1, "\\N")]


def test_load_files_json_rejects(spark):
    # Made-up JSON records: a good one, a wrongly typed field and a truncated record.
    src = tempfile.mkdtemp(prefix="json-")
    with open(f"{src}/a.json", "w") as fh:
        fh.write('{"id":1,"v":1.5}\n{"id":2,"v":"bad"}\n{"id":3\n')
    from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

    schema = StructType([StructField("id", IntegerType()), StructField("v", DoubleType())])
    good, bad = files.load_files(spark, src, "json", schema, tempfile.mkdtemp(prefix="stage-") + "/s")
    assert spark_rows(good) == [(1, 1.5)]
    got = sorted(spark_rows(bad.select("id", "v", "_corrupt_record")), key=repr)
    assert got == sorted([(2, None, '{"id":2,"v":"bad"}'), (None, None, '{"id":3')], key=repr)
    assert good.count() + bad.count() == 3
    assert bad.select("id").count() == 2


def test_compared_rows_are_shuffled_as_hashes(spark):
    schema = "text string, tags array<string>"
    rows = spark.createDataFrame([("a", ["x"]), ("a", ["x"]), ("", []), (None, None)], schema)
    others = {
        "same": spark.createDataFrame([(None, None), ("", []), ("a", ["x"]), ("a", ["x"])], schema),
        "fewer": spark.createDataFrame([("a", ["x"]), ("", []), (None, None)], schema),
        "nulls": spark.createDataFrame([("a", ["x"]), ("a", ["x"]), (None, []), (None, None)], schema),
    }
    assert sinks.row_differences(rows, others).columns == ["__h1", "__h2", "__n0", "__n1", "__n2"]
    assert sinks.differing(rows, others) == ["fewer", "nulls"]
