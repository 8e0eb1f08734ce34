"""Reports and table changes built on the landed payment files.

The landing table keeps every raw line with its file name, line number and
landing time, so file-level reports need no file access: the same parsing
rules as the loader run directly on the stored lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import new_scratch_dir
from tablewright.sources.landing import first_landing, parse_landed_lines
from tablewright.sources.scan import read_table


def landed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed records of every landed file as first landed."""
    return parse_landed_lines(first_landing(read_table(spark, base_dir, "landing_lines")))


def file_report(landing_lines: DataFrame) -> DataFrame:
    """Per file: format, landings, first landing, records, rejects and share."""
    landings = landing_lines.groupBy("file_name").agg(
        F.count_distinct("landed_at").alias("n_landings"),
        F.min("landed_at").alias("first_landed_at"),
    )
    records = parse_landed_lines(first_landing(landing_lines))
    counts = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("rejected"), 1)).alias("n_rejected"),
    )
    out = landings.join(counts, "file_name", "left").select(
        "file_name",
        F.lower(F.regexp_extract("file_name", r"\.([^./]+)\z", 1)).alias("fmt"),
        "n_landings",
        "first_landed_at",
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
    )
    return out.withColumn(
        "reject_share",
        F.when(F.col("n_records") > 0, F.col("n_rejected").cast("double") / F.col("n_records")),
    )


def landing_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Format, landings, records and rejects of every landed file."""
    return file_report(read_table(spark, base_dir, "landing_lines"))


def append_widening(spark: SparkSession, table_path: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``table_path``, widening its schema.

    Columns match by name: new files carry their own columns, and reading
    with schema merging gives every row all columns, NULL where a file lacks
    one.  Earlier files are not rewritten.
    """
    rows.write.mode("append").parquet(table_path)
    return spark.read.option("mergeSchema", "true").parquet(table_path)


def schema_evolution_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments table plus the good landed records, gaining ``source_file``."""
    path = new_scratch_dir(spark, "payments_widened")
    payments = read_table(spark, base_dir, "payments")
    payments.write.mode("errorifexists").parquet(path)
    good = landed_records(spark, base_dir).where(~F.col("rejected")).select(
        "payment_id", "account_id", "amount", "currency", "method", "status", "created_at",
        F.col("file_name").alias("source_file"),
    )
    table = append_widening(spark, path, good)
    return table.select(*payments.columns, "source_file")
