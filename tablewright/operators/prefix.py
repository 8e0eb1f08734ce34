"""Running totals that stay parallel when one group holds a large share of rows.

A window ``partitionBy(group).orderBy(...)`` sends a whole group to one task,
so a marketplace account or a busy warehouse becomes one long-running task.
Here each group is cut into chunks along the ordering (for example by day):

1. running sums inside each (group, chunk) window - many small partitions;
2. per (group, chunk) totals - a partial aggregation;
3. an exclusive running sum of the chunk totals per group - one row per
   chunk, so even the hottest group has few rows here;
4. the chunk offset joined back and added.

The chunk column must not decrease along the ordering within a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def chunk_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_col: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Per (group, chunk): the sum of ``values`` over all earlier chunks.

    Returns ``group_cols``, ``chunk_col`` and one ``<name>_before`` column per
    value, zero for a group's first chunk.
    """
    totals = df.groupBy(*group_cols, chunk_col).agg(
        *[F.sum(v).alias(f"__t_{n}") for n, v in values.items()]
    )
    earlier = Window.partitionBy(*group_cols).orderBy(chunk_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return totals.select(
        *group_cols,
        chunk_col,
        *[
            F.coalesce(F.sum(f"__t_{n}").over(earlier), F.lit(0)).alias(f"{n}_before")
            for n in values
        ],
    )


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    chunk_col: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add inclusive running sums of ``values`` per group in ``order``.

    Each entry of ``values`` maps an output column name to the expression
    summed.  Results equal ``sum(v) OVER (PARTITION BY group ORDER BY order
    ROWS UNBOUNDED PRECEDING)``; ties in ``order`` are broken arbitrarily, so
    pass a total order when positions matter.
    """
    group_cols = list(group_cols)
    staged = df.withColumns({f"__v_{n}": v for n, v in values.items()})
    inside = Window.partitionBy(*group_cols, chunk_col).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.withColumns({f"__l_{n}": F.sum(f"__v_{n}").over(inside) for n in values})
    offsets = chunk_offsets(
        staged, group_cols, chunk_col, {n: F.col(f"__v_{n}") for n in values}
    )
    keys = [*group_cols, chunk_col]
    renamed = offsets.select(
        *[F.col(c).alias(f"__k_{c}") for c in keys],
        *[F.col(f"{n}_before") for n in values],
    )
    cond = F.lit(True)
    for c in keys:
        cond = cond & local[c].eqNullSafe(renamed[f"__k_{c}"])
    joined = local.join(renamed, cond, "inner")
    out = joined.withColumns({n: F.col(f"__l_{n}") + F.col(f"{n}_before") for n in values})
    drop = [f"__v_{n}" for n in values] + [f"__l_{n}" for n in values]
    drop += [f"{n}_before" for n in values] + [f"__k_{c}" for c in keys]
    return out.drop(*drop)


def earlier_max(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], chunk_col: str, value: Column, name: str
) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the rows before this one in its group, NULL for the first.

    Chunks keep a hot group parallel, as in :func:`running_sums`.
    """
    keys = [*group_cols, chunk_col]
    staged = df.withColumn("__value", value)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("__inside", F.max("__value").over(inside))
    most = staged.groupBy(*keys).agg(F.max("__value").alias("__most"))
    chunks = Window.partitionBy(*group_cols).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    carried = most.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.max("__most").over(chunks).alias("__carried"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    found = local.join(carried, same).withColumn(name, F.greatest("__inside", "__carried"))
    return found.drop("__value", "__inside", "__carried", *[f"__k_{k}" for k in keys])
