"""Distinct paying accounts in any period of days, from small stored summaries.

An account that pays on several days of a period counts once, so daily counts don't add up.
Each day keeps a HyperLogLog sketch of its accounts instead: 16 KB at most, whatever the number
of payments, and sketches of several days merge into that of the days together.  The relative
standard error is 0.8%, so an estimate is practically never off by 5%.

Merging the same payments again changes nothing.  A run therefore only adds the sketches of
the rows that arrived, under the days they belong to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.time import utc_date
from tablewright.session import new_scratch_dir
from tablewright.sources.batches import BatchOutput
from tablewright.sources.scan import read_table

LG_BUCKETS = 14
EPOCH = dt.date(1970, 1, 1)

Period = tuple[dt.date, dt.date]


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.hll_union_agg("accounts").alias("accounts"))


def daily_sketches(spark: SparkSession, table_root: str) -> BatchOutput:
    """The stored sketches; readers merge what several runs added to a day."""
    return BatchOutput(spark, table_root, "sketches", _merged)


def add_payers(spark: SparkSession, table_root: str, payments: DataFrame) -> None:
    """Add newly arrived payment rows to the summaries of their days."""
    output = daily_sketches(spark, table_root)
    last = output.last_committed()
    sketches = payments.groupBy(utc_date("created_at").alias("day")).agg(
        F.hll_sketch_agg("account_id", LG_BUCKETS).alias("accounts")
    )
    output.write(sketches, 0 if last is None else last + 1)


def covering_spans(first_day: dt.date, last_day: dt.date) -> list[tuple[int, int]]:
    """The fewest spans ``(level, number)`` that make up a period.

    Span ``n`` of level ``k`` has the ``2^k`` days from day ``n * 2^k`` since 1970.  A period of
    ``d`` days needs at most ``2 log2(d)`` of them.
    """
    start, stop, level, out = (first_day - EPOCH).days, (last_day - EPOCH).days + 1, 0, []
    while start < stop:
        if start % 2:
            out.append((level, start))
            start += 1
        if stop % 2:
            stop -= 1
            out.append((level, stop))
        start, stop, level = start // 2, stop // 2, level + 1
    return out


def payers_in_periods(spark: SparkSession, table_root: str, periods: Iterable[Period]) -> DataFrame:
    """About how many distinct accounts paid in each period, its first and last day included.

    Days are merged into spans of 2, 4, 8... days once, and each period merges the few spans
    that cover it.  Payments are not read.
    """
    asked = [(a, b, level, number) for a, b in dict.fromkeys(periods) for level, number in covering_spans(a, b) or [(0, None)]]
    wanted = spark.createDataFrame(asked, "first_day date, last_day date, level int, number long")
    levels = range(max((row[2] for row in asked), default=0) + 1)
    day = F.unix_date("day").cast("long")
    spans = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright(day, k).alias("number")) for k in levels])
    merged = (
        daily_sketches(spark, table_root).read().select(F.inline(spans), "accounts")
        .groupBy("level", "number").agg(F.hll_union_agg("accounts").alias("accounts"))
    )
    found = wanted.join(merged, ["level", "number"], "left").groupBy("first_day", "last_day").agg(
        F.hll_union_agg("accounts").alias("accounts")
    )
    estimate = F.coalesce(F.hll_sketch_estimate("accounts"), F.lit(0)).cast("double")
    return found.select("first_day", "last_day", estimate.alias("n_payers_est"))


def trailing_periods(days: Iterable[dt.date], lengths: Iterable[int] = (7, 30, 90)) -> list[Period]:
    """The periods of the given lengths that end on each day."""
    lengths = list(lengths)
    return [(day - dt.timedelta(days=n - 1), day) for day in days for n in lengths]


def payers_any_period(spark: SparkSession, base_dir: str, periods: Iterable[Period] | None = None) -> DataFrame:
    """Distinct payers of each period; by default of the 7, 30 and 90 days up to each day with payments.

    The summaries are built in two runs, split by arrival, as a scheduled job would.
    """
    payments = read_table(spark, base_dir, "payments")
    root = new_scratch_dir(spark, "daily_payers")
    half = payments.agg(F.avg(F.unix_micros("ingested_at")).cast("long")).first()[0]
    early = F.unix_micros("ingested_at") <= F.lit(half)
    for rows in (payments, payments.where(False)) if half is None else (payments.where(early), payments.where(~early)):
        add_payers(spark, root, rows)
    if periods is None:
        days = daily_sketches(spark, root).read().select("day").collect()
        periods = trailing_periods(sorted(r.day for r in days))
    return payers_in_periods(spark, root, periods)
