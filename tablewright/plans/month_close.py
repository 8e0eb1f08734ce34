"""Restatements after month close: how late payment records moved a month's settled totals.

A month closes when the next one begins.  What finance reported then rests on the records that
had arrived; the final totals rest on all records.  Both views are taken in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.clean import currency_code
from tablewright.functions.time import MICROS_PER_DAY, utc_month
from tablewright.sources.scan import read_table

MONTH_CLOSE_RESTATEMENTS_SQL = """
WITH m AS (SELECT DISTINCT payment_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM payments),
v AS (
  SELECT m.month, true AS closed, p.*,
         row_number() OVER (PARTITION BY m.payment_id, m.month ORDER BY updated_at DESC, ingested_at DESC) AS rn
  FROM m JOIN payments p USING (payment_id) WHERE p.ingested_at < m.month + INTERVAL 1 MONTH
  UNION ALL
  SELECT m.month, false, p.*,
         row_number() OVER (PARTITION BY m.payment_id, m.month ORDER BY updated_at DESC, ingested_at DESC)
  FROM m JOIN payments p USING (payment_id))
SELECT month, upper(trim(currency)) AS currency,
       count(*) FILTER (WHERE closed) AS closed_count,
       CAST(coalesce(sum(amount) FILTER (WHERE closed), 0) AS DECIMAL(28,2)) AS closed_amount,
       count(*) FILTER (WHERE NOT closed) AS final_count,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT closed), 0) AS DECIMAL(28,2)) AS final_amount
FROM v WHERE rn = 1 AND status = 'settled' AND date_trunc('month', created_at) = month
GROUP BY 1, 2
"""


def close_micros(month: Column) -> Column:
    """The instant a month closes, in microseconds since the epoch."""
    return F.unix_date(F.add_months(month, 1)).cast("long") * F.lit(MICROS_PER_DAY)


def settled_views(payments: DataFrame) -> DataFrame:
    """Settled payments by month as seen at its close and finally: ``closed``, month, currency, amount.

    All steps use the partitioning by ``payment_id``.  A payment's records normally share their
    ``created_at``; where they don't, each of their months is looked at by itself.
    """
    record = F.struct("updated_at", "ingested_at", "status", "created_at", "currency", "amount")
    months = F.collect_set(utc_month("created_at")).over(Window.partitionBy("payment_id"))
    by_month = payments.select("payment_id", record.alias("r"), months.alias("months")).select(
        "payment_id", "r", F.explode("months").alias("month")
    )
    in_time = F.unix_micros("r.ingested_at") < close_micros(F.col("month"))
    views = by_month.groupBy("payment_id", "month").agg(
        F.max(F.when(in_time, F.col("r"))).alias("closed"), F.max("r").alias("final")
    )
    both = views.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("closed"), F.col("closed").alias("r")),
                F.struct(F.lit(False).alias("closed"), F.col("final").alias("r")),
            )
        ).alias("v"),
    )
    counted = (F.col("v.r.status") == "settled") & (utc_month("v.r.created_at") == F.col("month"))
    return both.where(counted).select(
        "v.closed", "month", currency_code("v.r.currency").alias("currency"), F.col("v.r.amount").alias("amount")
    )


def restatements(payments: DataFrame) -> DataFrame:
    """Settled count and amount per month and currency, at close and finally."""
    closed = F.col("closed")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    return settled_views(payments).groupBy("month", "currency").agg(
        F.count(F.when(closed, 1)).alias("closed_count"),
        total(closed).alias("closed_amount"),
        F.count(F.when(~closed, 1)).alias("final_count"),
        total(~closed).alias("final_amount"),
    )


def month_close_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each month's settled totals moved after the month was closed."""
    return restatements(read_table(spark, base_dir, "payments"))
