"""Row changes on tables stored as plain files: update, delete and upsert.

Parquet tables have no row-level ``UPDATE``/``DELETE``/``MERGE``, so each change
is a rewrite expressed as a query: the functions return the new table contents
and the caller writes them to a new location (readers keep the old version
until the new one is committed).

Semantics follow SQL three-valued logic: a row whose condition is NULL is
neither updated nor deleted, and NULL keys never match in an upsert.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _expr(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def update_where(
    df: DataFrame, condition: Column | str, assignments: Mapping[str, Column | str]
) -> DataFrame:
    """Set columns where ``condition`` is true; all assignments read the old row.

    ``assignments`` maps a column name to a new value (a Column or a SQL
    expression).  Values are cast back to the column's type, so the schema is
    unchanged.  One projection, no shuffle.
    """
    unknown = [c for c in assignments if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns in assignment: {unknown}")
    hit = F.coalesce(_expr(condition), F.lit(False))
    types = dict(df.dtypes)
    new_cols = {
        name: F.when(hit, _expr(value).cast(types[name])).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return df.withColumns(new_cols)


def delete_where(df: DataFrame, condition: Column | str) -> DataFrame:
    """Drop rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(_expr(condition), F.lit(False)))


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``.

    Matched target rows are replaced whole by the source row; unmatched source
    rows are inserted; target rows without a source row stay.  NULL keys never
    match, so a NULL-key target row stays and a NULL-key source row is added.
    Two source rows with the same non-NULL key make the job fail when it runs.

    The plan is one anti-join of target against source plus a union; the
    duplicate check rides on the same hash partitioning of the source as the
    join, so it adds no extra shuffle.
    """
    keys = list(keys)
    missing = [c for c in target.columns if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns: {missing}")
    all_keys = F.lit(True)
    for k in keys:
        all_keys = all_keys & F.col(k).isNotNull()
    per_key = Window.partitionBy(*keys)
    checked = (
        source.select(*target.columns)
        .withColumn("__rows_per_key", F.count(F.lit(1)).over(per_key))
        .where(
            F.when(
                all_keys & (F.col("__rows_per_key") > 1),
                F.raise_error(F.lit("merge_upsert: source holds a key more than once")),
            ).isNull()
        )
        .drop("__rows_per_key")
    )
    # Renamed key columns keep the join unambiguous when target and source
    # derive from the same table.
    source_keys = checked.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)])
    join_cond = [F.col(k) == F.col(f"__key_{i}") for i, k in enumerate(keys)]
    kept = target.join(source_keys, join_cond, "left_anti")
    return kept.unionByName(checked)
