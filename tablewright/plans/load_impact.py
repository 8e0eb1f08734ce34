"""What a bad load may have spoilt: the tables its data spread to, since when, and who read them.

A statement spreads the data if it started once one of its sources was already reached; its
target is reached when it ends.  So the order of statements counts, and plain lineage, which
ignores time, would report too much.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.sqltext import referenced_tables, write_target
from tablewright.plans.statements import LINEAGE_TYPES, statements_once
from tablewright.session import checkpointed

LOADED_TABLE = "fin.payments_raw"
LOADED_AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def spread(writes: DataFrame, table: str, loaded_at: dt.datetime) -> DataFrame:
    """When the data of ``table`` reached each table, and by which statement.

    ``writes`` has ``statement_id, source, target, started_at, ended_at``.  Each round follows
    the writes from the tables that were reached earlier than known before, so it ends after
    as many rounds as the longest chain has tables.  Only one row per table is carried along.
    """
    spark = writes.sparkSession
    start = F.lit(loaded_at).cast("timestamp")
    reached = spark.range(1).select(
        F.lit(table).alias("table_name"), start.alias("reached_at"), F.lit(None).cast("string").alias("statement_id")
    )
    # Statements that ended before the load, or started before it, can't have read its data.
    later = checkpointed(writes.where((F.col("started_at") >= start) & (F.col("ended_at") >= F.col("started_at"))))
    reached = fresh = checkpointed(reached)
    while not fresh.isEmpty():
        sources = fresh.select(F.col("table_name").alias("source"), "reached_at")
        arrivals = later.join(sources, "source").where("started_at >= reached_at").select(
            F.col("target").alias("table_name"), F.col("ended_at").alias("reached_at"), "statement_id"
        )
        # NULL sorts first, so the load itself stays the cause for the loaded table.
        first = F.min(F.struct("reached_at", "statement_id")).alias("first")
        best = reached.unionByName(arrivals).groupBy("table_name").agg(first).select("table_name", "first.*")
        best = checkpointed(best)
        known = reached.select("table_name", F.col("reached_at").alias("known_at"))
        fresh = best.join(known, "table_name", "left").where("known_at IS NULL OR reached_at < known_at")
        fresh = checkpointed(fresh.drop("known_at"))
        reached = best
    return reached


def load_impact(statements: DataFrame, table: str = LOADED_TABLE, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Every table that data loaded into ``table`` at ``loaded_at`` may have reached.

    Returns ``table_name``, ``reached_at``, the ``statement_id`` that reached it, and how many
    finished SELECT statements (``n_reads``) of how many users (``n_users``) read it since.
    ``statements`` holds each statement once.
    """
    done = statements.where(F.col("status") == "FINISHED")
    named = F.explode(referenced_tables("statement_text"))
    writes = (
        done.where(F.upper("statement_type").isin(*LINEAGE_TYPES))
        .select("statement_id", "started_at", "ended_at", write_target("statement_text", "statement_type").alias("target"),
                named.alias("source"))
        .where(F.col("target").isNotNull() & (F.col("source") != F.col("target")))
    )
    reached = spread(writes, table, loaded_at)
    reads = done.where((F.upper("statement_type") == "SELECT") & (F.col("started_at") >= F.lit(loaded_at))).select(
        "user_name", "started_at", named.alias("table_name")
    )
    # Counted per user first, so that a table which everybody reads is no single group.
    per_user = (
        reads.join(reached.select("table_name", "reached_at"), "table_name")
        .where("started_at >= reached_at")
        .groupBy("table_name", "user_name").agg(F.count("*").alias("n"))
    )
    counts = per_user.groupBy("table_name").agg(F.sum("n").alias("reads"), F.count("user_name").alias("users"))
    return reached.join(counts, "table_name", "left").select(
        "table_name", "reached_at", "statement_id",
        F.coalesce("reads", F.lit(0)).cast("long").alias("n_reads"),
        F.coalesce("users", F.lit(0)).cast("long").alias("n_users"),
    )


def bad_load_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The impact of the load of raw payments on 2026-03-01 00:00 UTC."""
    return load_impact(statements_once(spark, base_dir))
