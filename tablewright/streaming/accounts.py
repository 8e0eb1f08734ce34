"""Keeping the account master current from the change stream.

The master is stored merge-on-read: the snapshot it started from plus a log
of winning changes.  A streaming aggregation keeps, per account in the state
store, the change with the highest ``change_seq`` seen so far, so an older
change arriving late never replaces a newer one (a delete included).  Each
micro-batch appends only the accounts it touched to the log, in its own
``batch=<id>`` folder, and records the batch as committed; readers apply the
committed log to the snapshot, latest ``change_seq`` per account winning.
Changes without an account id go to a reject folder by a second query.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.accounts import IMAGE_COLUMNS, change_log, read_master
from tablewright.streaming.common import run_stream

CHANGE_FIELDS = ["change_seq", "op", "changed_at", *IMAGE_COLUMNS]


def bootstrap_master(spark: SparkSession, snapshot: DataFrame, table_root: str) -> None:
    """Store the snapshot the master starts from, unless it is already stored."""
    try:
        spark.read.parquet(f"{table_root}/snapshot")
    except AnalysisException:
        snapshot.write.parquet(f"{table_root}/snapshot")


def start_account_upsert(
    stream: DataFrame, table_root: str, rejects_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each increment of the change stream into the account master."""
    spark = stream.sparkSession
    rejects = stream.where(F.col("account_id").isNull()).writeStream.format("parquet").option(
        "path", rejects_root
    ).outputMode("append")
    run_stream(rejects, f"{checkpoint}/rejects", available_now)

    output = change_log(spark, table_root)
    latest = (
        stream.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max(F.struct(*CHANGE_FIELDS)).alias("latest"))
        .select("account_id", "latest.*")
    )

    writer = latest.writeStream.outputMode("update").foreachBatch(output.write)
    return run_stream(writer, f"{checkpoint}/upserts", available_now)


def read_account_master(spark: SparkSession, table_root: str) -> DataFrame:
    """The account master: snapshot with the committed changes applied."""
    return read_master(spark, table_root)
