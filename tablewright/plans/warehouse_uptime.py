"""Uptime of the SQL warehouses per day, the basis of their bill.

A statement keeps its warehouse up while it runs and for ``auto_stop_minutes`` afterwards.
Overlapping stretches count once, so uptime is the time with at least one such hold.  There
are few warehouses and many statements: each warehouse is cut into hours, and the number of
holds at the start of an hour is carried over from the hours before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, utc_midnight
from tablewright.operators.prefix import running_sums
from tablewright.plans.statements import STATEMENTS_ONCE_CTE, statements_once
from tablewright.session import checkpointed
from tablewright.sources.scan import read_table

FIRST_DAY, END_DAY = "2026-01-01", "2026-07-01"

WAREHOUSE_UPTIME_DAILY_SQL = f"""
WITH {STATEMENTS_ONCE_CTE},
s AS (
  SELECT st.warehouse_id, greatest(epoch_us(started_at), epoch_us(TIMESTAMP '{FIRST_DAY}')) AS a,
         least(epoch_us(ended_at), stop) AS run_end,
         least(coalesce(epoch_us(ended_at) + auto_stop_minutes * 60000000::BIGINT, stop), stop) AS b
  FROM st JOIN (SELECT *, least(coalesce(epoch_us(retired_at), 9e15::BIGINT), epoch_us(TIMESTAMP '{END_DAY}')) AS stop
                FROM warehouses) w USING (warehouse_id)
  WHERE started_at < ended_at),
spans AS (SELECT warehouse_id, true AS up, a, b FROM s WHERE a < b
          UNION ALL SELECT warehouse_id, false, a, run_end FROM s WHERE a < run_end),
g AS (SELECT *, a > max(b) OVER (PARTITION BY warehouse_id, up ORDER BY a, b
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap FROM spans),
n AS (SELECT *, sum(CASE WHEN coalesce(gap, true) THEN 1 ELSE 0 END)
                OVER (PARTITION BY warehouse_id, up ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS k FROM g),
u AS (SELECT warehouse_id, up, k, min(a) AS a, max(b) AS b FROM n GROUP BY ALL),
d AS (SELECT warehouse_id, up, a, b, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS day FROM u),
t AS (SELECT warehouse_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, up, a // 86400000000 = day AS began,
             (least(b, (day + 1) * 86400000000) - greatest(a, day * 86400000000)) / 1e6 AS seconds FROM d)
SELECT warehouse_id, day, sum(seconds) FILTER (WHERE up) AS up_seconds,
       sum(CASE WHEN up THEN seconds ELSE -seconds END) AS idle_seconds, count(*) FILTER (WHERE up AND began) AS n_starts
FROM t GROUP BY 1, 2
"""


def warehouse_holds(
    statements: DataFrame, warehouses: DataFrame, first_day: str = FIRST_DAY, end_day: str = END_DAY
) -> DataFrame:
    """When each statement ran (``start`` to ``run_end``) and held its warehouse up (to ``up_end``).

    In microseconds, within the report period and before the warehouse was retired.
    """
    rules = warehouses.select(
        "warehouse_id", "auto_stop_minutes",
        F.least(F.unix_micros("retired_at"), F.unix_micros(utc_midnight(end_day))).alias("stop"),
    )
    stops = F.unix_micros("ended_at") + F.col("auto_stop_minutes").cast("long") * F.lit(60 * MICROS_PER_SECOND)
    held = statements.where(F.col("started_at") < F.col("ended_at")).join(rules, "warehouse_id").select(
        "warehouse_id",
        F.greatest(F.unix_micros("started_at"), F.unix_micros(utc_midnight(first_day))).alias("start"),
        F.least(F.unix_micros("ended_at"), "stop").alias("run_end"),
        # NULL minutes mean that it never stops by itself; least() then takes the stop alone.
        F.least(stops, "stop").alias("up_end"),
    )
    return held.where(F.col("start") < F.col("up_end"))


def _hour(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS_PER_HOUR)).cast("long")


def daily_uptime(holds: DataFrame) -> DataFrame:
    """Up and idle seconds and number of starts per warehouse and UTC day; reads ``holds`` twice.

    The number of holds changes only at their ends.  Every hour that a warehouse may be up gets
    an instant of its own, so a stretch without changes is known in each hour it covers.
    """
    running = F.greatest("start", "run_end")  # a run that ended before the period never shows
    changes = holds.select(
        "warehouse_id",
        F.inline(
            F.array(
                F.struct(F.col("start").alias("t"), F.lit(1).alias("up"), F.lit(1).alias("run")),
                F.struct(running.alias("t"), F.lit(0).alias("up"), F.lit(-1).alias("run")),
                F.struct(F.col("up_end").alias("t"), F.lit(-1).alias("up"), F.lit(0).alias("run")),
            )
        ),
    )
    span = holds.groupBy("warehouse_id").agg(F.min("start").alias("from"), F.max("up_end").alias("to"))
    hours = span.select(
        "warehouse_id", F.explode(F.sequence(_hour(F.col("from")) + 1, _hour(F.col("to")))).alias("hour")
    ).select("warehouse_id", (F.col("hour") * F.lit(MICROS_PER_HOUR)).alias("t"), F.lit(0).alias("up"), F.lit(0).alias("run"))
    instants = (
        changes.unionByName(hours).groupBy("warehouse_id", "t").agg(F.sum("up").alias("up"), F.sum("run").alias("run"))
        .withColumn("hour", _hour(F.col("t")))
    )
    levels = running_sums(
        instants, ["warehouse_id"], [F.col("t").asc()], "hour", {"n_up": F.col("up"), "n_run": F.col("run")}
    )
    in_hour = Window.partitionBy("warehouse_id", "hour").orderBy("t")
    until = F.coalesce(F.lead("t").over(in_hour), (F.col("hour") + 1) * F.lit(MICROS_PER_HOUR))
    stretches = levels.withColumn("length", until - F.col("t")).where(F.col("n_up") > 0)
    day = F.date_from_unix_date(F.floor(F.col("t") / F.lit(MICROS_PER_DAY)).cast("int"))
    second = F.lit(float(MICROS_PER_SECOND))
    return stretches.groupBy("warehouse_id", day.alias("day")).agg(
        (F.sum("length") / second).alias("up_seconds"),
        (F.sum(F.when(F.col("n_run") == 0, F.col("length")).otherwise(0)) / second).alias("idle_seconds"),
        F.count(F.when(F.col("n_up") == F.col("up"), 1)).alias("n_starts"),
    )


def warehouse_uptime_daily(
    spark: SparkSession, base_dir: str, first_day: str = FIRST_DAY, end_day: str = END_DAY
) -> DataFrame:
    """Uptime, idle time and starts of every warehouse by UTC day."""
    holds = warehouse_holds(
        statements_once(spark, base_dir), read_table(spark, base_dir, "warehouses"), first_day, end_day
    )
    return daily_uptime(checkpointed(holds))
