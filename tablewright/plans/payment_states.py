"""A current-state payments table kept up to date by merging arriving rows.

The table keeps two parts, written per merge run and made visible together
when the run is committed:

* ``states`` - one row per (payment, ``updated_at``) with the values of its
  latest delivery and the first and last arrival times;
* ``current`` - one row per payment: its newest state, first arrival and
  number of distinct states.

A merge collapses the arriving rows per state, combines them with the
stored states of the payments they touch, and writes only those payments'
states and current rows; readers take each payment's latest run.  Merging the same rows again changes nothing, and a
state older than the stored one never replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.latest import first_per_key
from tablewright.session import checkpointed, new_scratch_dir
from tablewright.sources.scan import read_table
from tablewright.sources.batches import BatchOutput

STATE_VALUES = ["account_id", "amount", "currency", "method", "status", "created_at"]


def collapse_states(rows: DataFrame) -> DataFrame:
    """One row per (payment_id, updated_at): latest delivery's values, arrival span."""
    keyed = Window.partitionBy("payment_id", "updated_at")
    latest = rows.select(
        "payment_id", "updated_at", *STATE_VALUES, "ingested_at",
        F.min("ingested_at").over(keyed).alias("first_ingested_at"),
    )
    return first_per_key(latest, ["payment_id", "updated_at"], [F.col("ingested_at").desc()]).select(
        "payment_id", "updated_at", *STATE_VALUES,
        F.col("ingested_at").alias("last_ingested_at"), "first_ingested_at",
    )


def current_from_states(states: DataFrame) -> DataFrame:
    """Current row per payment from its collapsed states."""
    per_payment = Window.partitionBy("payment_id")
    ranked = states.select(
        "*",
        F.min("first_ingested_at").over(per_payment).alias("first_seen_at"),
        F.count(F.lit(1)).over(per_payment).cast("int").alias("n_states"),
    )
    newest = first_per_key(
        ranked, ["payment_id"], [F.col("updated_at").desc(), F.col("last_ingested_at").desc()]
    )
    return newest.select(
        "payment_id", "account_id", "amount", "currency", "method", "status", "created_at",
        "updated_at", "first_seen_at", "n_states",
    )


def _latest_state_rows(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["payment_id", "updated_at"], [F.col("batch").desc()]).drop("batch")


def _latest_current_rows(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["payment_id"], [F.col("batch").desc()]).drop("batch")


def state_outputs(spark: SparkSession, table_root: str) -> tuple[BatchOutput, BatchOutput]:
    """The ``states`` and ``current`` parts of the table, one committed run log."""
    return (
        BatchOutput(spark, table_root, "states", _latest_state_rows),
        BatchOutput(spark, table_root, "current", _latest_current_rows),
    )


def merge_payment_rows(spark: SparkSession, table_root: str, rows: DataFrame) -> DataFrame:
    """Merge arriving payment rows into the current-state table; return its new contents.

    Each merge writes only the payments it touched: their combined states and
    their new current rows, as one run committed after both are written.
    Readers take each payment's rows from its latest run, so a merge costs
    the size of the arriving rows plus a lookup of the touched payments'
    stored states, not a rewrite of the table.
    """
    states_out, current_out = state_outputs(spark, table_root)
    last = states_out.last_committed()
    run = 0 if last is None else last + 1
    arriving = checkpointed(collapse_states(rows))
    if last is None:
        merged = arriving
    else:
        touched = arriving.select("payment_id").distinct()
        stored = states_out.read().join(touched, "payment_id", "left_semi")
        merged = checkpointed(collapse_states_of_collapsed(stored.unionByName(arriving)))
    states_out.write_rows(merged, run)
    current_out.write_rows(current_from_states(merged), run)
    states_out.commit(run, siblings=(current_out,))
    return current_out.read()


def collapse_states_of_collapsed(states: DataFrame) -> DataFrame:
    """Combine collapsed state rows describing the same (payment, state)."""
    keyed = Window.partitionBy("payment_id", "updated_at")
    spans = states.select(
        "*", F.min("first_ingested_at").over(keyed).alias("__first")
    )
    newest = first_per_key(spans, ["payment_id", "updated_at"], [F.col("last_ingested_at").desc()])
    return newest.drop("first_ingested_at").withColumnRenamed("__first", "first_ingested_at").select(
        "payment_id", "updated_at", *STATE_VALUES, "last_ingested_at", "first_ingested_at"
    )


def current_payment_states(spark: SparkSession, base_dir: str, merges: int = 2) -> DataFrame:
    """Current-state table built by merging the payment rows in arrival slices.

    The rows are merged in ``merges`` slices of arrival time, then the whole
    input is merged once more to show a rerun changes nothing.
    """
    payments = read_table(spark, base_dir, "payments")
    root = new_scratch_dir(spark, "current_payment_states")
    first, last = payments.agg(
        F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))
    ).first()
    if first is None:
        return merge_payment_rows(spark, root, payments)
    bounds = [first - 1] + [first + (last - first) * k // merges for k in range(1, merges)] + [last]
    arrival = F.unix_micros("ingested_at")
    for lo, hi in zip(bounds, bounds[1:]):
        merge_payment_rows(spark, root, payments.where((arrival > F.lit(lo)) & (arrival <= F.lit(hi))))
    return merge_payment_rows(spark, root, payments)
