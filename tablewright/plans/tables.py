"""Storing, appending, partition-replacing and exporting tables.

Acceptance jobs for the sinks in :mod:`tablewright.sources.sinks`: each
writes below a fresh folder of the session's shared scratch area and
returns what a reader sees afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import new_scratch_dir, unique_name
from tablewright.sources.scan import read_table
from tablewright.sources.sinks import (
    append_rows,
    create_table_as,
    export_and_verify,
    overwrite_partitions,
)

CREATE_TABLE_AS_SQL = "SELECT * FROM orders WHERE o_orderstatus = 'F'"


def store_status_f_orders(spark: SparkSession, base_dir: str) -> tuple[str, DataFrame]:
    """Store the status-F orders as a new named table; return name and rows."""
    name = unique_name("orders_status_f")
    orders = read_table(spark, base_dir, "orders")
    stored = create_table_as(
        orders.where(F.col("o_orderstatus") == "F"), name, new_scratch_dir(spark, name)
    )
    return name, stored


def create_table_as_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status-F orders stored as a named table and read back."""
    return store_status_f_orders(spark, base_dir)[1]


APPEND_ROWS_SQL = "SELECT * FROM orders WHERE o_orderstatus IN ('F', 'O')"


def append_rows_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status-O orders, columns reversed, appended by name to the status-F table."""
    name, _ = store_status_f_orders(spark, base_dir)
    orders = read_table(spark, base_dir, "orders")
    reversed_cols = list(reversed(orders.columns))
    append_rows(orders.where(F.col("o_orderstatus") == "O").select(*reversed_cols), name)
    return spark.table(name)


OVERWRITE_PARTITIONS_SQL = """
SELECT * FROM orders WHERE o_orderstatus IS DISTINCT FROM 'P' OR o_orderkey % 2 = 0
"""


def overwrite_partitions_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders partitioned by status; the P partition replaced by its even keys."""
    path = new_scratch_dir(spark, "orders_by_status")
    orders = read_table(spark, base_dir, "orders")
    orders.write.mode("errorifexists").partitionBy("o_orderstatus").parquet(path)
    replacement = orders.where((F.col("o_orderstatus") == "P") & (F.col("o_orderkey") % 2 == 0))
    overwrite_partitions(replacement, path, ["o_orderstatus"])
    return spark.read.parquet(path).select(*orders.columns)


EXPORT_RESULT_SQL = "SELECT * FROM events"


def export_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events exported as CSV, JSON, ORC and Parquet, each verified; CSV read back."""
    events = read_table(spark, base_dir, "events")
    back = export_and_verify(
        spark, events, new_scratch_dir(spark, "events_export"), ["csv", "json", "orc", "parquet"]
    )
    return back["csv"]


EXPORT_PAYMENTS_LOSSLESS_SQL = "SELECT * FROM payments"


def export_payments_lossless(spark: SparkSession, base_dir: str, null_value: str = "\\N") -> DataFrame:
    """Payments exported as CSV and JSON Lines, both verified; CSV read back."""
    payments = read_table(spark, base_dir, "payments")
    back = export_and_verify(
        spark, payments, new_scratch_dir(spark, "payments_export"), ["csv", "json"], null_value
    )
    return back["csv"]
