"""A table in a folder per day whose files can be merged while others read it.

Every write makes new files in a folder of its own, ``data/run=<n>/day=<date>``.  A log says
for each day which run holds it.  Readers follow the log, so a run that stopped part way is
never seen, and a day switches from its old files to the new ones at once.  Files that a later
run replaced stay until they are cleared away, for readers that still use them.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tablewright.session import checkpointed

MB = 1 << 20
# With this setting Spark writes that many folders a task as rows come, without sorting them first.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def row_hash(df: DataFrame, seed: int) -> Column:
    """A hash of all columns of a row that tells NULL, empty text and empty lists apart."""
    parts = [F.lit(seed)]
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        parts.append(value.isNull())
        nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        parts.append(F.to_json(value, {"ignoreNullFields": "false"}) if nested else value)
    return F.xxhash64(*parts)


def day_checksums(rows: DataFrame, day_col: str) -> DataFrame:
    """Per day the number of rows and two sums of row hashes: equal for equal multisets of rows."""
    hashed = rows.select(
        F.col(day_col).alias("day"),
        *[row_hash(rows.drop(day_col), seed).cast("decimal(20,0)").alias(f"h{seed}") for seed in (1, 2)],
    )
    return hashed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("h1").alias("sum_1"), F.sum("h2").alias("sum_2")
    )


class DayTable:
    """The table stored below ``root``; ``day_col`` is the column that names a row's day."""

    def __init__(self, spark: SparkSession, root: str, day_col: str):
        self.spark, self.root, self.day_col = spark, root.rstrip("/"), day_col

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def _next_run(self) -> int:
        """A number above all runs before; by the clock, so that a stopped run's folder is never used again."""
        log = self._log()
        last = None if log is None else log.agg(F.max("run")).first()[0]
        return max(time.time_ns(), (last or 0) + 1)

    def _write(self, rows: DataFrame, run: int, one_day_a_task: bool = False) -> DataFrame:
        """Write the files of a run, which nobody reads before :meth:`_commit`; read them back.

        Rows are sorted by day in memory, unless each task has those of one day only.
        """
        path = f"{self.root}/data/run={run}"
        before = self.spark.conf.get(_OPEN_FILES)
        if one_day_a_task:
            self.spark.conf.set(_OPEN_FILES, 1)
        try:
            rows.write.partitionBy(self.day_col).parquet(path)
        finally:
            self.spark.conf.set(_OPEN_FILES, before)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _commit(self, days: DataFrame, run: int) -> None:
        """Let readers find the given days in the files of ``run``."""
        days.select("day", F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def replace_days(self, rows: DataFrame) -> None:
        """Store rows; days that the table already has are replaced whole."""
        run = self._next_run()
        self._commit(self._write(rows, run).select(F.col(self.day_col).alias("day")).distinct(), run)

    def read(self, files: bool = False) -> DataFrame:
        """The table's rows; with ``files``, the path and size of the file of each row too."""
        current = self._log().groupBy("day").agg(F.max("run").alias("run"))
        stored = self.spark.read.option("basePath", f"{self.root}/data").parquet(f"{self.root}/data")
        extra = ["_metadata.file_path", "_metadata.file_size"] if files else []
        rows = stored.select("*", *extra).withColumnRenamed("run", "__run")
        # The log has one row a day, so the planner prunes the folders of other runs by it.
        latest = current.select(F.col("day").alias("__day"), F.col("run").alias("__current"))
        kept = (rows[self.day_col] == latest["__day"]) & (rows["__run"] == latest["__current"])
        return rows.join(latest, kept).drop("__run", "__day", "__current")

    def files(self) -> DataFrame:
        """Number of files and bytes of each day: ``day``, ``n_files``, ``n_bytes``.  Reads no rows' values."""
        each = self.read(files=True).select(F.col(self.day_col).alias("day"), "file_path", "file_size").distinct()
        return each.groupBy("day").agg(F.count("*").alias("n_files"), F.sum("file_size").alias("n_bytes"))

    def scattered_days(self, target_bytes: int) -> DataFrame:
        """Days with more files than they need: more than one if they fit into one, else over twice as many."""
        needed = F.ceil(F.col("n_bytes") / F.lit(target_bytes)).cast("int")
        days = self.files().withColumn("needed", needed)
        return days.where(F.col("n_files") > F.when(F.col("needed") == 1, 1).otherwise(2 * F.col("needed")))

    def compact(self, spread_by: str, target_bytes: int = 128 * MB) -> int:
        """Merge the files of scattered days into files of about ``target_bytes``; return the days rewritten.

        Rows of a day are dealt to its files by a hash of ``spread_by``, a column with many
        different values.  The rows written are compared with those read, and any difference
        fails the job before readers see the new files.  Days that are compact keep their
        files, so running it again rewrites nothing.  Merged files are smaller than their
        parts, so a day that turns out to need fewer files gets another pass.
        """
        done = 0
        while True:
            days = checkpointed(self.scattered_days(target_bytes))
            n_files = days.agg(F.sum("needed")).first()[0]
            if not n_files:
                return done
            run = self._next_run()
            rows = self.read()
            # Files are numbered through over all days: one task writes each.
            before = [(r.day, r.needed) for r in days.select("day", "needed").collect()]
            numbered, first = [], 0
            for day, needed in before:
                numbered.append((day, needed, first))
                first += needed
            plan = self.spark.createDataFrame(numbered, "__day date, __needed int, __first int")
            old = rows.join(plan, rows[self.day_col] == plan["__day"])
            number = F.col("__first") + F.pmod(F.xxhash64(spread_by), F.col("__needed")).cast("int")
            new = self._write(old.repartitionById(first, number).select(*rows.columns), run, one_day_a_task=True)
            same = day_checksums(old.select(*rows.columns), self.day_col).exceptAll(day_checksums(new, self.day_col))
            if not same.isEmpty():
                raise RuntimeError(f"merging files of {self.root} changed rows; run {run} is not used")
            self._commit(days, run)
            done += len(before)
