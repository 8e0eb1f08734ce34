"""Exact quantiles per group without sorting whole groups in one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer and ``ORDER BY`` inside a window sorts a whole group in one task;
both break when one group holds a large share of the rows.  This operator
finds the exact order statistics in two passes:

1. count rows per (group, bucket), where the bucket is a fine monotone
   function of the value (0.1% wide on a log scale), and locate, by running
   counts over buckets, the bucket holding each wanted rank;
2. re-read only the rows of those buckets, count them per distinct value and
   walk the running count to the wanted rank.

Both passes are partial aggregations; only the per-bucket and per-value
count tables are windowed, and those are small.  The result uses linear
interpolation between order statistics: for quantile q over n sorted values
v0..v(n-1), h = (n-1)q and the value is v[floor h] + (h - floor h) *
(v[floor h + 1] - v[floor h]).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_UNIT = 1000.0


def _bucket(v: Column) -> Column:
    # Non-decreasing in v: sign(v) * floor(1000 * ln(1 + |v|)).
    mag = F.floor(F.log1p(F.abs(v)) * F.lit(_BUCKETS_PER_UNIT))
    return F.when(v < 0, -mag).otherwise(mag).cast("long")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Per group: ``n`` and one column per entry of ``quantiles`` (name -> q).

    NULL values are ignored; groups without values do not appear.
    """
    group_cols = list(group_cols)
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("__v")).where(
        F.col("__v").isNotNull() & ~F.isnan("__v")
    )
    vals = vals.withColumn("__b", _bucket(F.col("__v")))
    per_bucket = vals.groupBy(*group_cols, "__b").agg(F.count(F.lit(1)).alias("__c"))
    upto = Window.partitionBy(*group_cols).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = per_bucket.select(
        *group_cols,
        "__b",
        (F.sum("__c").over(upto) - F.col("__c")).alias("__lo"),
        F.sum("__c").over(upto).alias("__hi"),
        F.sum("__c").over(Window.partitionBy(*group_cols)).alias("n"),
    )
    # Wanted ranks (0-based) per group: floor(h) and floor(h) + 1 for each quantile.
    names = list(quantiles)
    wanted = buckets.select(*group_cols, "n").distinct()
    wanted = wanted.select(
        *group_cols,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("q_name"),
                        ((F.col("n") - 1) * F.lit(float(q))).alias("h"),
                    )
                    for name, q in quantiles.items()
                ]
            )
        ).alias("__q"),
    ).select(*group_cols, "n", "__q.q_name", "__q.h")
    wanted = wanted.withColumn("__r0", F.floor("h").cast("long")).withColumn(
        "__r1", F.least(F.col("__r0") + 1, F.col("n") - 1)
    )
    ranks = wanted.select(*group_cols, F.explode(F.array("__r0", "__r1")).alias("__r")).distinct()
    located = ranks.join(buckets, group_cols).where(
        (F.col("__r") >= F.col("__lo")) & (F.col("__r") < F.col("__hi"))
    ).select(*group_cols, "__r", "__b", "__lo")
    target_buckets = located.select(*group_cols, "__b").distinct()
    per_value = (
        vals.join(target_buckets, [*group_cols, "__b"], "left_semi")
        .groupBy(*group_cols, "__b", "__v")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    upto_v = Window.partitionBy(*group_cols, "__b").orderBy("__v").rowsBetween(
        Window.unboundedPreceding, 0
    )
    value_ranges = per_value.select(
        *group_cols,
        "__b",
        "__v",
        (F.sum("__c").over(upto_v) - F.col("__c")).alias("__vlo"),
        F.sum("__c").over(upto_v).alias("__vhi"),
    )
    picked = located.join(value_ranges, [*group_cols, "__b"]).where(
        (F.col("__r") - F.col("__lo") >= F.col("__vlo")) & (F.col("__r") - F.col("__lo") < F.col("__vhi"))
    ).select(*group_cols, "__r", "__v")
    lo = picked.select(*group_cols, F.col("__r").alias("__r0"), F.col("__v").alias("__v0"))
    hi = picked.select(*group_cols, F.col("__r").alias("__r1"), F.col("__v").alias("__v1"))
    values = wanted.join(lo, [*group_cols, "__r0"]).join(hi, [*group_cols, "__r1"])
    values = values.withColumn(
        "__x",
        F.col("__v0") + (F.col("h") - F.col("__r0")) * (F.col("__v1") - F.col("__v0")),
    )
    return values.groupBy(*group_cols, "n").pivot("q_name", names).agg(F.first("__x"))
