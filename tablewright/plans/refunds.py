"""Clearing refunds: which earlier payments each refund pays back, oldest first.

Laid end to end in their order, the payments of an account and currency cover a line of
money, and so do the sums that its refunds take.  As the oldest money goes first, a refund
takes from exactly those payments whose stretch of the line overlaps its own.  What refunds
fail to take is the greatest lead that refunds ever had over payments, a running maximum.
So no loop over an account's history is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.time import utc_date
from tablewright.operators.prefix import earlier_max, running_sums
from tablewright.plans.payments import CURRENT_STATES_CTE, current_states
from tablewright.session import checkpointed
from tablewright.sources.scan import read_table

GROUP = ["account_id", "currency"]
PIECES_PER_SLOT = 1_000

CLEAR_REFUNDS_SQL = f"""
WITH {CURRENT_STATES_CTE},
moves AS (
  SELECT payment_id, account_id, upper(trim(currency)) AS currency, created_at,
         CASE WHEN status = 'settled' THEN amount ELSE 0 END AS paid,
         CASE WHEN status = 'refunded' THEN -amount ELSE 0 END AS refunded
  FROM cur WHERE account_id IS NOT NULL
   AND (status = 'settled' AND amount > 0 OR status = 'refunded' AND amount < 0)),
sums AS (
  SELECT *, sum(paid) OVER w AS p, sum(refunded) OVER w AS r FROM moves
  WINDOW w AS (PARTITION BY account_id, currency ORDER BY created_at, payment_id ROWS UNBOUNDED PRECEDING)),
missed AS (
  SELECT *, greatest(0, max(r - p) OVER w) AS missed FROM sums
  WINDOW w AS (PARTITION BY account_id, currency ORDER BY created_at, payment_id ROWS UNBOUNDED PRECEDING)),
steps AS (
  SELECT *, coalesce(lag(missed) OVER w, 0) AS missed_before FROM missed
  WINDOW w AS (PARTITION BY account_id, currency ORDER BY created_at, payment_id)),
taken AS (SELECT *, r - refunded - missed_before AS low, r - missed AS high FROM steps WHERE refunded > 0)
SELECT t.payment_id AS refund_id, s.payment_id, t.account_id, t.currency,
       CAST(least(s.p, t.high) - greatest(s.p - s.paid, t.low) AS DECIMAL(18, 2)) AS cleared_amount
FROM taken t JOIN steps s ON s.account_id = t.account_id AND s.currency IS NOT DISTINCT FROM t.currency
 AND s.paid > 0 AND s.p > t.low AND s.p - s.paid < t.high
WHERE t.high > t.low
UNION ALL
SELECT payment_id, NULL, account_id, currency, CAST(missed - missed_before AS DECIMAL(18, 2))
FROM taken WHERE missed > missed_before
"""


def _stretches(moves: DataFrame) -> DataFrame:
    """Each payment's and refund's stretch ``low`` to ``high`` in cents, and what a refund ``missed``."""
    order = [F.col("created_at"), F.col("payment_id")]
    summed = running_sums(moves, GROUP, order, "day", {"all_paid": F.col("paid"), "all_refunded": F.col("refunded")})
    lead = F.col("all_refunded") - F.col("all_paid")
    led = earlier_max(summed, GROUP, order, "day", lead, "most_before")
    before = F.greatest(F.coalesce("most_before", F.lit(0)), F.lit(0))
    missed = F.greatest(before, lead)
    is_refund = F.col("refunded") > 0
    return led.select(
        "payment_id", *GROUP, is_refund.alias("is_refund"),
        F.when(is_refund, F.col("all_refunded") - F.col("refunded") - before)
        .otherwise(F.col("all_paid") - F.col("paid")).cast("decimal(38,0)").alias("low"),
        F.when(is_refund, F.col("all_refunded") - missed).otherwise(F.col("all_paid")).cast("decimal(38,0)").alias("high"),
        F.when(is_refund, missed - before).otherwise(0).alias("missed"),
    )


def _overlaps(stretches: DataFrame) -> DataFrame:
    """The cents that each refund takes from each payment.

    The line of an account is cut into slots that hold about ``PIECES_PER_SLOT`` payments, so
    a busy account is spread over tasks.  In a slot, every stretch meets the one of the other
    kind that began last before it: one sort, and no pairs but those that overlap.
    """
    width = stretches.where(~F.col("is_refund")).groupBy(*GROUP).agg(
        F.ceil(F.max("high") / F.count("*") * PIECES_PER_SLOT).cast("decimal(38,0)").alias("width")
    ).toDF("__account", "__currency", "width")
    same = F.col("account_id").eqNullSafe(F.col("__account")) & F.col("currency").eqNullSafe(F.col("__currency"))
    slots = F.expr("explode(sequence(low div width, (high - 1) div width))")
    cut = stretches.where("high > low").join(width, same).withColumn("slot", slots)
    start = F.greatest(F.col("low"), (F.col("slot") * F.col("width")).cast("decimal(38,0)"))
    end = F.least(F.col("high"), ((F.col("slot") + 1) * F.col("width")).cast("decimal(38,0)"))
    piece = F.struct(start.alias("start"), end.alias("end"), F.col("payment_id").alias("id"))
    so_far = Window.partitionBy(*GROUP, "slot").orderBy("start")
    met = cut.select(*GROUP, "slot", "is_refund", start.alias("start"), piece.alias("piece")).select(
        *GROUP, "is_refund",
        F.max(F.when(~F.col("is_refund"), F.col("piece"))).over(so_far).alias("p"),
        F.max(F.when(F.col("is_refund"), F.col("piece"))).over(so_far).alias("r"),
    )
    # Two that begin together meet once, at the refund.
    once = F.col("is_refund") | (F.col("r.start") < F.col("p.start"))
    shared = F.least("p.end", "r.end") - F.greatest("p.start", "r.start")
    pairs = met.where(once & F.col("p").isNotNull() & F.col("r").isNotNull() & (shared > 0))
    return pairs.groupBy(F.col("r.id").alias("refund_id"), F.col("p.id").alias("payment_id"), *GROUP).agg(
        F.sum(shared).alias("cents")
    )


def cleared_refunds(states: DataFrame) -> DataFrame:
    """What each refund pays back, one row per refund and payment that it takes from.

    ``states`` holds each payment once.  Settled payments are open from their ``created_at``;
    refunds, whose amount is negative, take from the open ones of their account and currency.
    A rest that finds nothing open is a row without ``payment_id``; later payments don't cover it.
    """
    cents = (F.abs("amount") * 100).cast("decimal(20,0)")
    paid = (F.col("status") == "settled") & (F.col("amount") > 0)
    refunded = (F.col("status") == "refunded") & (F.col("amount") < 0)
    moves = states.where(F.col("account_id").isNotNull() & (paid | refunded)).select(
        "payment_id", "account_id", F.upper(F.trim("currency")).alias("currency"), "created_at",
        utc_date("created_at").alias("day"),
        F.when(paid, cents).otherwise(0).alias("paid"), F.when(refunded, cents).otherwise(0).alias("refunded"),
    )
    stretches = checkpointed(_stretches(moves))
    rest = stretches.where("missed > 0").select(
        F.col("payment_id").alias("refund_id"), F.lit(None).cast("bigint").alias("payment_id"), *GROUP,
        F.col("missed").alias("cents"),
    )
    amount = (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return _overlaps(stretches).unionByName(rest).select(
        "refund_id", "payment_id", *GROUP, amount.alias("cleared_amount")
    )


def clear_refunds(spark: SparkSession, base_dir: str) -> DataFrame:
    """All refunds of ``payments``, cleared against earlier payments of their account."""
    return cleared_refunds(current_states(read_table(spark, base_dir, "payments")))
