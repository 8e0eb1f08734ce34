"""Alerts that later rows may change or withdraw, kept while the payment streams run.

* :func:`start_stuck_payment_alerts` - payments that stay pending for too long;
* :func:`start_takeover_alerts` - payments made soon after their account's details changed.

Rows count however late they arrive, so nothing is dropped by a watermark.  The state store
keeps what is known of each payment and returns it whenever the payment is touched.  A batch
works out the alerts of the payments that its rows concern, compares them with the alerts that
stand, and writes only the differences: alerts raised, changed or withdrawn.  A batch that is
replayed after it was committed writes nothing, so no alert is raised twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.time import MICROS_PER_HOUR, utc_date
from tablewright.operators.latest import drop_repeated_rows, first_per_key
from tablewright.session import checkpointed
from tablewright.sources.batches import BatchOutput
from tablewright.streaming.common import run_stream


def _newest(*keys: str):
    def fold(rows: DataFrame) -> DataFrame:
        return first_per_key(rows, keys, [F.col("batch").desc()]).drop("batch")

    return fold


def alerts_output(spark: SparkSession, table_root: str) -> BatchOutput:
    """The changes of each batch; readers take each payment's newest, which may be a withdrawal."""
    return BatchOutput(spark, table_root, "alerts", _newest("payment_id"))


def read_alerts(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The alerts that stand after all committed batches."""
    alerts = alerts_output(spark, table_root).read()
    return None if alerts is None else alerts.where("active").drop("active")


def _pass_by(batch: DataFrame) -> None:
    """Run through a batch that was written before, so that the state store takes it in."""
    batch.write.format("noop").mode("overwrite").save()


def alert_changes(standing: DataFrame | None, judged: DataFrame) -> DataFrame:
    """The rows of ``judged`` that raise, change or withdraw an alert.

    ``judged`` has ``payment_id``, the columns of an alert, and ``active``: whether it is one.
    """
    if standing is None:
        return judged.where("active")
    columns = [c for c in judged.columns if c not in ("payment_id", "active")]
    before = standing.select(F.col("payment_id").alias("__id"), F.struct(*columns).alias("__before"))
    both = judged.join(before, judged["payment_id"] == before["__id"], "left")
    differs = ~F.struct(*columns).eqNullSafe(F.col("__before"))
    changed = F.when(F.col("active"), differs).otherwise(F.col("__id").isNotNull())
    return both.where(changed).select(*judged.columns)


# ------------------------------------------------------------- stuck payments


def _watched(spark: SparkSession, table_root: str) -> BatchOutput:
    """What was last known of each payment with a pending record, under each of its pending days."""
    return BatchOutput(spark, table_root, "watched", _newest("payment_id", "pending_day"))


def _clock(spark: SparkSession, table_root: str) -> BatchOutput:
    return BatchOutput(spark, table_root, "clock", lambda rows: rows.agg(F.max("micros").alias("micros")))


def start_stuck_payment_alerts(
    stream: DataFrame, table_root: str, checkpoint: str, limit_hours: int = 48, available_now: bool = True
) -> StreamingQuery:
    """Alert on payments that were pending for more than ``limit_hours``, or still are.

    A payment is pending from the smallest ``updated_at`` of its pending records to the smallest
    one of another status that is not earlier.  The clock for open ones is the greatest
    ``updated_at`` seen.  As it moves on, payments become overdue that no new row concerns; they
    are found among the watched payments of the days that the clock has passed.
    """
    spark = stream.sparkSession
    alerts, watched, clock = alerts_output(spark, table_root), _watched(spark, table_root), _clock(spark, table_root)
    pending = F.col("status").eqNullSafe("pending")
    states = stream.groupBy("payment_id").agg(
        F.collect_set(F.when(pending, F.col("updated_at"))).alias("pending"),
        F.collect_set(F.when(~pending, F.col("updated_at"))).alias("others"),
    )
    limit = limit_hours * MICROS_PER_HOUR

    def write(batch: DataFrame, batch_id: int) -> None:
        last = alerts.last_committed()
        if last is not None and batch_id <= last:
            return _pass_by(batch)
        since = F.array_min("pending")
        known = checkpointed(
            batch.select(
                "payment_id", since.alias("pending_since"),
                F.array_min(F.filter("others", lambda t: t >= since)).alias("resolved_at"),
                F.array_distinct(F.transform("pending", utc_date)).alias("days"),
                F.greatest(F.array_max("pending"), F.array_max("others")).alias("latest"),
            )
        )
        before = None if last is None else clock.read().first()[0]
        now = max((m for m in (before, known.agg(F.max(F.unix_micros("latest"))).first()[0]) if m is not None), default=None)
        if now is None:
            return

        def overdue(at: Column) -> Column:
            return at - F.unix_micros("pending_since") > F.lit(limit)

        fields = ["payment_id", "pending_since", "resolved_at"]
        concerned = known.where(F.col("pending_since").isNotNull()).select(*fields)
        if before is not None:
            passed = F.col("pending_day").between(
                *(utc_date(F.timestamp_micros(F.lit(at - limit))) for at in (before, now))
            )
            fresh = watched.read().where(passed & F.col("resolved_at").isNull())
            fresh = fresh.where(overdue(F.lit(now)) & ~overdue(F.lit(before))).select(*fields).distinct()
            concerned = concerned.unionByName(fresh.join(known, "payment_id", "left_anti"))
        ended = F.coalesce(F.unix_micros("resolved_at"), F.lit(now))
        alerts.write_rows(
            alert_changes(read_alerts(spark, table_root), concerned.withColumn("active", overdue(ended))), batch_id
        )
        watched.write_rows(known.select(*fields, F.explode("days").alias("pending_day")), batch_id)
        clock.write_rows(spark.createDataFrame([(now,)], "micros long"), batch_id)
        alerts.commit(batch_id, siblings=(watched, clock))

    return run_stream(states.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


# ----------------------------------------------------------- account takeover


def _seen_changes(spark: SparkSession, table_root: str) -> BatchOutput:
    return BatchOutput(
        spark, table_root, "changes", lambda rows: drop_repeated_rows(rows, ["change_seq", "day"]).drop("batch")
    )


def _seen_payments(spark: SparkSession, table_root: str) -> BatchOutput:
    """The current record of each payment, under each day that it was ever dated."""
    return BatchOutput(spark, table_root, "payments", _newest("payment_id", "day"))


def _near(payments: DataFrame, changes: DataFrame, window: int) -> DataFrame:
    """Payments with each change of their account made at most ``window`` microseconds before.

    They meet by account and by each slot of that length which such a change may lie in.
    """
    slot = F.floor(F.unix_micros("created_at") / F.lit(window))
    looking = payments.withColumn("__slot", F.explode(F.array(slot, slot - 1)))
    made = changes.select(
        "account_id", "change_seq", "changed_at", F.floor(F.unix_micros("changed_at") / F.lit(window)).alias("__slot")
    )
    age = F.unix_micros("created_at") - F.unix_micros("changed_at")
    return looking.join(made, ["account_id", "__slot"]).where(age.between(0, window)).drop("__slot")


def _on_days_of(rows: DataFrame, time_col: str, before: int = 0, after: int = 0) -> Column:
    """Whether ``day`` lies in the span of the rows' times, widened by microseconds: stored files are skipped by it."""
    first, last = rows.agg(F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))).first()
    if first is None:
        return F.lit(False)
    return F.col("day").between(*(utc_date(F.timestamp_micros(F.lit(t))) for t in (first - before, last + after)))


def start_takeover_alerts(
    payments: DataFrame,
    changes: DataFrame,
    table_root: str,
    checkpoint: str,
    window_hours: int = 24,
    available_now: bool = True,
) -> StreamingQuery:
    """Alert on payments made within ``window_hours`` after an update of their account.

    Both streams feed one query, so that a payment and a change that arrive together see each
    other.  A payment is judged by its newest record, and again whenever a change arrives that
    was made shortly before it; so it makes no difference which stream runs ahead.
    """
    spark = payments.sparkSession
    window = window_hours * MICROS_PER_HOUR
    alerts, seen_changes, seen_payments = (f(spark, table_root) for f in (alerts_output, _seen_changes, _seen_payments))
    null_time = F.lit(None).cast("timestamp")
    records = payments.select(
        F.lit("payment").alias("kind"), F.col("payment_id").alias("id"), "updated_at", "ingested_at",
        "account_id", F.col("created_at").alias("at"),
    )
    updates = changes.where((F.col("op") == "U") & F.col("account_id").isNotNull()).select(
        F.lit("change").alias("kind"), F.col("change_seq").alias("id"), null_time.alias("updated_at"),
        null_time.alias("ingested_at"), "account_id", F.col("changed_at").alias("at"),
    )
    newest = records.unionByName(updates).groupBy("kind", "id").agg(
        F.max(F.struct("updated_at", "ingested_at", "account_id", "at")).alias("r"),
        F.collect_set(utc_date("at")).alias("days"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        last = alerts.last_committed()
        if last is not None and batch_id <= last:
            return _pass_by(batch)
        touched = checkpointed(batch.select("kind", "id", "r.account_id", "r.at", "days"))
        paid = touched.where("kind = 'payment'").select(
            F.col("id").alias("payment_id"), "account_id", F.col("at").alias("created_at"), "days"
        )
        changed = touched.where("kind = 'change'").select(
            F.col("id").alias("change_seq"), "account_id", F.col("at").alias("changed_at"), utc_date("at").alias("day")
        )
        fields = ["payment_id", "account_id", "created_at"]
        concerned, known_changes = paid.select(*fields), changed
        if last is not None:
            earlier = seen_payments.read().where(_on_days_of(changed, "changed_at", after=window))
            hit = _near(earlier.select(*fields).distinct(), changed, window).select(*fields).distinct()
            concerned = checkpointed(concerned.unionByName(hit.join(paid, "payment_id", "left_anti")))
            stored_changes = seen_changes.read().where(_on_days_of(concerned, "created_at", before=window))
            known_changes = drop_repeated_rows(changed.unionByName(stored_changes), ["change_seq"])
        found = _near(concerned, known_changes, window).groupBy("payment_id").agg(
            F.count("*").alias("n_changes"), F.max("changed_at").alias("last_changed_at")
        )
        judged = concerned.join(found, "payment_id", "left").withColumn("active", F.col("n_changes").isNotNull())
        alerts.write_rows(alert_changes(read_alerts(spark, table_root), judged), batch_id)
        seen_changes.write_rows(changed, batch_id)
        seen_payments.write_rows(paid.select(*fields, F.explode("days").alias("day")), batch_id)
        alerts.commit(batch_id, siblings=(seen_changes, seen_payments))

    return run_stream(newest.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)
