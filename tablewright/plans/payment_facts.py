"""The payment fact table: payments with their account as it stood when they were created.

Reports by plan or country must not change when an account moves to another plan later, so
each payment carries the account's plan, country and status of its own time.  They come from
the account snapshot and the change feed: of the changes made up to then, the one with the
highest ``change_seq`` counts, in whatever order changes arrived or were made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.time import utc_date
from tablewright.operators.asof import highest_before
from tablewright.plans.payments import CURRENT_STATES_CTE, current_states
from tablewright.session import checkpointed, new_scratch_dir
from tablewright.sources.scan import read_table

PAYMENT_FIELDS = ["payment_id", "account_id", "created_at", "status", "currency", "amount"]
ACCOUNT_FIELDS = ["plan", "country", "status"]

BUILD_PAYMENT_FACTS_SQL = f"""
WITH {CURRENT_STATES_CTE},
ch AS (SELECT DISTINCT ON (change_seq) * FROM account_changes WHERE account_id IS NOT NULL),
hit AS (
  SELECT c.payment_id, h.op, h.plan, h.country, h.status,
         row_number() OVER (PARTITION BY c.payment_id ORDER BY h.change_seq DESC) AS rn
  FROM cur c JOIN ch h ON h.account_id = c.account_id AND h.changed_at <= c.created_at)
SELECT c.payment_id, c.account_id, c.created_at, c.status, c.currency, c.amount,
       coalesce(h.op <> 'D', a.account_id IS NOT NULL) AS account_known,
       CASE WHEN h.op IS NULL THEN a.plan WHEN h.op <> 'D' THEN h.plan END AS plan,
       CASE WHEN h.op IS NULL THEN a.country WHEN h.op <> 'D' THEN h.country END AS country,
       CASE WHEN h.op IS NULL THEN a.status WHEN h.op <> 'D' THEN h.status END AS account_status
FROM cur c LEFT JOIN (SELECT * FROM hit WHERE rn = 1) h ON h.payment_id = c.payment_id
LEFT JOIN accounts a ON a.account_id = c.account_id
"""


def account_events(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """What is known of each account: its snapshot row, which any change outranks, and its changes."""
    known = snapshot.select(
        "account_id", F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_seq"), F.lit("I").alias("op"), *ACCOUNT_FIELDS,
    )
    return known.unionByName(changes.select(*known.columns))


def payment_facts(payments: DataFrame, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per payment: its current state, and the account as of ``created_at``.

    ``payments`` is used twice, so pass a stored table of current states.
    """
    # NULL sorts below every change_seq, so the snapshot counts only where no change does.
    event = F.struct("change_seq", "op", *ACCOUNT_FIELDS)
    found = highest_before(
        payments.select(*PAYMENT_FIELDS), "account_id", "created_at",
        account_events(snapshot, changes), "account_id", "changed_at", event, "__account",
    )
    known = F.coalesce(F.col("__account.op") != "D", F.lit(False))
    return found.select(
        *PAYMENT_FIELDS,
        known.alias("account_known"),
        F.when(known, F.col("__account.plan")).alias("plan"),
        F.when(known, F.col("__account.country")).alias("country"),
        F.when(known, F.col("__account.status")).alias("account_status"),
    )


def write_payment_facts(
    payments: DataFrame, snapshot: DataFrame, changes: DataFrame, path: str
) -> DataFrame:
    """Build the fact table at ``path``, in a folder per UTC day of ``created_at``, and read it back.

    Rows are dealt by day and payment, so a busy day becomes several files and a quiet one a
    single file.  ``path`` must not exist yet; readers switch to it once it is complete.
    """
    current = checkpointed(current_states(payments).select(*PAYMENT_FIELDS))
    facts = payment_facts(current, snapshot, changes).withColumn("pay_date", utc_date("created_at"))
    facts.repartitionByRange("pay_date", "payment_id").write.partitionBy("pay_date").parquet(path)
    # Given the schema, an empty table can be read too.
    return payments.sparkSession.read.schema(facts.schema).parquet(path).drop("pay_date")


def build_payment_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table of all stored payments, written and read back."""
    return write_payment_facts(
        read_table(spark, base_dir, "payments"),
        read_table(spark, base_dir, "accounts"),
        read_table(spark, base_dir, "account_changes"),
        new_scratch_dir(spark, "payment_facts"),
    )
