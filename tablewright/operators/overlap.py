"""Pairs of time spans that overlap, without comparing all spans of a group.

Of two overlapping spans one starts while the other runs.  Each span is entered into the time
slots that it covers, and looked up in the slot where it starts; so a pair meets in exactly one
slot.  Slots come in several widths, each ``STEP`` times the one before: a span uses the width
that suits its length and covers few slots however long it is, and a long span doesn't make
short ones meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.time import MICROS_PER_SECOND

FIRST_WIDTH = MICROS_PER_SECOND
STEP = 8
WIDTHS = 14  # the widest slot lasts 17,000 years


def overlapping_pairs(spans: DataFrame, groups: Sequence[str], id_col: str, start: str, end: str) -> DataFrame:
    """Every pair of spans of a group that run at the same time, for any length of time.

    Spans run from ``start`` up to but not including ``end`` (timestamps); empty ones have no
    pairs.  Returns ``groups``, ``first_id`` (the span that starts earlier, or has the smaller
    id), ``second_id`` and ``overlap_micros``.
    """
    spans = spans.where(F.col(start) < F.col(end)).select(
        *groups, F.col(id_col).alias("id"), F.unix_micros(start).alias("a"), F.unix_micros(end).alias("b")
    )
    widths = F.array(*[F.lit(FIRST_WIDTH * STEP**i) for i in range(WIDTHS)])
    # The narrowest slots that are at least an eighth of the span.
    fitting = F.filter(widths, lambda w: w * STEP >= F.col("b") - F.col("a"))
    entered = spans.withColumn("width", F.array_min(fitting)).withColumn(
        "slot", F.explode(F.sequence(F.floor(F.col("a") / F.col("width")), F.floor((F.col("b") - 1) / F.col("width"))))
    )
    used = entered.select(*groups, "width").distinct()
    looked_up = spans.join(used, list(groups)).withColumn("slot", F.floor(F.col("a") / F.col("width")))
    keys = [*groups, "width", "slot"]
    first = entered.select(*keys, F.col("id").alias("first_id"), F.col("a").alias("a1"), F.col("b").alias("b1"))
    second = looked_up.select(*keys, F.col("id").alias("second_id"), F.col("a").alias("a2"), F.col("b").alias("b2"))
    starts_later = (F.col("a2") > F.col("a1")) | (
        (F.col("a2") == F.col("a1")) & (F.col("second_id") > F.col("first_id"))
    )
    met = first.join(second, keys).where(starts_later & (F.col("a2") < F.col("b1")))
    return met.select(
        *groups, "first_id", "second_id", (F.least("b1", "b2") - F.col("a2")).alias("overlap_micros")
    )
