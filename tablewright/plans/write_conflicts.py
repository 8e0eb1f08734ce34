"""Statements that wrote the same table at the same time, the cause of failed concurrent updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.sqltext import TABLE_NAME, mask_literals
from tablewright.functions.time import MICROS_PER_SECOND
from tablewright.operators.overlap import overlapping_pairs
from tablewright.plans.statements import statements_once
from tablewright.session import checkpointed

# The keyword before the table that each type of statement writes.
WRITES_AFTER = {
    "INSERT": "INTO", "MERGE": "INTO", "COPY": "INTO", "CREATE": "TABLE", "UPDATE": "UPDATE", "DELETE": "FROM",
}


def written_table(text: Column | str, statement_type: Column) -> Column:
    """The table that a statement writes, lower-cased; NULL if it names none."""
    clean = mask_literals(text)
    found = F.lit(None).cast("string")
    for kind, keyword in WRITES_AFTER.items():
        name = F.regexp_extract(clean, rf"(?i)\b{keyword}\s+{TABLE_NAME}", 1)
        found = F.when(F.upper(statement_type) == kind, name).otherwise(found)
    return F.lower(F.when(found != "", found))


def concurrent_writes(statements: DataFrame) -> DataFrame:
    """Pairs of statements that wrote the same table at the same time, and for how long."""
    writes = statements.where(F.col("started_at") < F.col("ended_at")).select(
        "statement_id", "started_at", "ended_at",
        written_table("statement_text", F.col("statement_type")).alias("table_name"),
    )
    writes = checkpointed(writes.where(F.col("table_name").isNotNull()))
    pairs = overlapping_pairs(writes, ["table_name"], "statement_id", "started_at", "ended_at")
    return pairs.select(
        "table_name",
        F.col("first_id").alias("first_statement_id"),
        F.col("second_id").alias("second_statement_id"),
        (F.col("overlap_micros") / F.lit(float(MICROS_PER_SECOND))).alias("overlap_seconds"),
    )


def concurrent_table_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements of the log that were writing the same table at the same time."""
    return concurrent_writes(statements_once(spark, base_dir))
