"""Continuous ingestion of landed payment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.sources.landing import (
    SCHEME_AND_SLASHES,
    LandingTables,
    strip_scheme,
    load_log,
    parse_landed_lines,
)
from tablewright.session import checkpointed
from tablewright.streaming.common import run_stream


def landed_file_stream(spark: SparkSession, landing_root: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """New files under ``landing_root`` as (file_name, content), each file once.

    A batch is bounded by bytes, so many small files don't make many batches.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        .load(landing_root)
    )
    prefix = strip_scheme(landing_root) + "/"
    rel = F.regexp_replace(F.col("_metadata.file_path"), SCHEME_AND_SLASHES, "")
    staged = files.select(rel.alias("__rel"), "value").where(F.col("__rel").startswith(prefix))
    return staged.select(F.expr(f"substring(__rel, {len(prefix) + 1})").alias("file_name"), "value")


def start_landing_ingest(
    spark: SparkSession, landing_root: str, tables: LandingTables, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse files as they land; raw rows, rejects and log entries per batch.

    The file source remembers which paths it has read; the load log adds a
    second guard so a file name landing again is never loaded twice.  Each
    batch writes to its own ``batch=<id>`` folders (rewritten on replay)
    and appends its log entries last, which commits it.
    """
    stream = landed_file_stream(spark, landing_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id:010d}"
        log = load_log(spark, tables)
        files = batch
        if log is not None:
            done = log.where(F.col("batch") != tag).select("file_name")
            files = files.join(done, "file_name", "left_anti")
        files = files.dropDuplicates(["file_name"])
        lines = files.select(
            "file_name", F.posexplode(F.split("value", "\n", -1)).alias("__pos", "line")
        ).select("file_name", (F.col("__pos") + 1).cast("int").alias("line_no"), "line")
        records = checkpointed(parse_landed_lines(lines).withColumn("batch", F.lit(tag)))
        records.where(~F.col("rejected")).drop("rejected", "batch").write.mode("overwrite").parquet(
            f"{tables.raw}/batch={tag}"
        )
        records.where(F.col("rejected")).select("file_name", "line_no", "raw").write.mode(
            "overwrite"
        ).parquet(f"{tables.quarantine}/batch={tag}")
        counts = records.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("rejected"), 1)).alias("n_rejected")
        )
        entries = files.select("file_name").join(counts, "file_name", "left").select(
            "file_name",
            F.lit(tag).alias("batch"),
            F.current_timestamp().alias("loaded_at"),
            F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
            F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
        )
        if log is not None and log.where(F.col("batch") == tag).limit(1).count() > 0:
            return
        entries.coalesce(1).write.mode("append").parquet(tables.log)

    return run_stream(stream.writeStream.foreachBatch(write), checkpoint, available_now)
