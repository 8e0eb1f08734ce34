"""Daily settled and refunded totals per currency, maintained incrementally.

The totals table is partitioned by ``pay_date``.  A refresh looks only at
payment rows ingested since the previous refresh, finds the days they touch
(a payment's day is the UTC date of its ``created_at``, the same for all its
states), recomputes just those days from the current states of their
payments and replaces exactly those partitions.  A touched day that no
longer has any settled or refunded payment has its partition removed.  The
high-water mark of ``ingested_at`` is stored after each refresh, so late
rows are picked up by the next refresh whatever their event time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.clean import currency_code
from tablewright.functions.time import utc_date
from tablewright.plans.payments import current_states
from tablewright.session import checkpointed, new_scratch_dir
from tablewright.sources.scan import read_table

TOTALS_DDL = (
    "currency STRING, n_settled BIGINT, settled_amount DECIMAL(28,2), "
    "n_refunded BIGINT, refunded_amount DECIMAL(28,2), pay_date DATE"
)


def daily_totals(states: DataFrame) -> DataFrame:
    """Settled and refunded counts and exact sums per (pay_date, currency)."""
    kept = states.where(F.col("status").isin("settled", "refunded")).select(
        utc_date("created_at").alias("pay_date"),
        currency_code("currency").alias("currency"),
        "status",
        "amount",
    )
    settled = F.col("status") == "settled"
    refunded = F.col("status") == "refunded"
    return kept.groupBy("pay_date", "currency").agg(
        F.count(F.when(settled, 1)).alias("n_settled"),
        F.coalesce(F.sum(F.when(settled, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("settled_amount"),
        F.count(F.when(refunded, 1)).alias("n_refunded"),
        F.coalesce(F.sum(F.when(refunded, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("refunded_amount"),
    )


REFRESH_DAILY_PAYMENT_TOTALS_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
  FROM payments) WHERE rn = 1)
SELECT CAST(created_at AS DATE) AS pay_date, upper(trim(currency)) AS currency,
       count(*) FILTER (WHERE status = 'settled') AS n_settled,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'settled'), 0) AS DECIMAL(28,2)) AS settled_amount,
       count(*) FILTER (WHERE status = 'refunded') AS n_refunded,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'refunded'), 0) AS DECIMAL(28,2)) AS refunded_amount
FROM cur WHERE status IN ('settled', 'refunded') GROUP BY 1, 2
"""


class DailyTotalsTable:
    """The day-partitioned totals table stored at ``root/data``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"

    @property
    def _runs(self) -> str:
        return f"{self.root}/_runs"

    def high_water_mark(self):
        try:
            row = self.spark.read.parquet(self._runs).agg(F.max("ingested_through")).first()
        except AnalysisException:
            return None
        return row[0]

    def refresh(self, payments: DataFrame, until=None) -> int:
        """Apply rows ingested after the mark (and up to ``until``); return days rewritten."""
        mark = self.high_water_mark()
        fresh = payments
        if mark is not None:
            fresh = fresh.where(F.col("ingested_at") > F.lit(mark))
        if until is not None:
            fresh = fresh.where(F.col("ingested_at") <= F.lit(until))
        per_day = fresh.groupBy(utc_date("created_at").alias("pay_date")).agg(
            F.max("ingested_at").alias("through")
        ).collect()
        if not per_day:
            return 0
        days = [r.pay_date for r in per_day]
        through = max(r.through for r in per_day)
        touched = self.spark.createDataFrame([(d,) for d in days], "pay_date date")
        arrived = payments.where(F.col("ingested_at") <= F.lit(through))
        in_days = arrived.join(
            F.broadcast(touched), utc_date(arrived["created_at"]) == touched["pay_date"], "left_semi"
        )
        totals = checkpointed(daily_totals(current_states(in_days)))
        stored = self.stored_days()
        # One task per day writes that day's partition: one file per day, not
        # one per day and shuffle partition.
        totals.repartition("pay_date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("pay_date").parquet(self.data)
        kept = {r.pay_date for r in totals.select("pay_date").distinct().collect()}
        # A touched day without settled or refunded payments keeps no rows:
        # its partition is overwritten with an empty file.
        empty = self.spark.createDataFrame([], TOTALS_DDL).drop("pay_date")
        for day in (d for d in days if d not in kept and d in stored):
            empty.write.mode("overwrite").parquet(f"{self.data}/pay_date={day.isoformat()}")
        self.spark.createDataFrame([(through,)], "ingested_through timestamp").write.mode(
            "append"
        ).parquet(self._runs)
        return len(days)

    def stored_days(self) -> set:
        """Days that currently have a partition with rows."""
        try:
            stored = self.spark.read.schema(TOTALS_DDL).parquet(self.data)
        except AnalysisException:
            return set()
        return {r.pay_date for r in stored.select("pay_date").distinct().collect()}

    def read(self) -> DataFrame:
        return self.spark.read.schema(TOTALS_DDL).parquet(self.data).select(
            "pay_date", "currency", "n_settled", "settled_amount", "n_refunded", "refunded_amount"
        )


def refresh_daily_payment_totals(spark: SparkSession, base_dir: str, refreshes: int = 3) -> DataFrame:
    """Totals table after ``refreshes`` incremental runs over the arrival history.

    Each run sees the rows ingested by its cut-off, the way a scheduled job
    would; late rows reach the table through the run after they arrive, and
    the last run takes everything.
    """
    payments = read_table(spark, base_dir, "payments")
    table = DailyTotalsTable(spark, new_scratch_dir(spark, "daily_totals"))
    first, last = payments.agg(
        F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))
    ).first()
    if first is not None:
        for k in range(1, refreshes):
            cutoff = first + (last - first) * k // refreshes
            table.refresh(payments, until=F.timestamp_micros(F.lit(cutoff)))
        table.refresh(payments)
    return table.read()
