"""Incrementally maintained daily totals equal the full computation."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tablewright.plans import daily_totals as dtot
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def test_refresh_matches_full_result(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        cols, want = duckdb_rows(base, dtot.REFRESH_DAILY_PAYMENT_TOTALS_SQL)
        got = dtot.refresh_daily_payment_totals(spark, base)
        assert got.columns == cols
        assert_same_rows(spark_rows(got), want, folder)


def test_refresh_touches_only_new_days_and_drops_emptied_days(spark):
    # Made-up payments: two days; the second refresh refunds-then-fails day two.
    rows = [
        (1, 10, "5.00", "usd", "settled", "2026-01-01 10:00:00", "2026-01-01 10:00:00", "2026-01-01 10:00:01"),
        (2, 11, "7.00", "EUR", "settled", "2026-01-02 10:00:00", "2026-01-02 10:00:00", "2026-01-02 10:00:01"),
    ]
    later = [
        (2, 11, "7.00", "EUR", "failed", "2026-01-02 10:00:00", "2026-01-03 10:00:00", "2026-01-03 10:00:01"),
    ]
    schema = (
        "payment_id long, account_id long, amount string, currency string, status string, "
        "created_at string, updated_at string, ingested_at string"
    )

    def frame(data):
        df = spark.createDataFrame(data, schema)
        return df.select(
            "payment_id", "account_id", F.col("amount").cast("decimal(18,2)").alias("amount"),
            "currency", "status", *[F.to_timestamp(c).alias(c) for c in ("created_at", "updated_at", "ingested_at")],
        )

    root = tempfile.mkdtemp(prefix="totals-")
    table = dtot.DailyTotalsTable(spark, root)
    assert table.refresh(frame(rows)) == 2
    day_one = f"{root}/data/pay_date=2026-01-01"
    before = {f: os.path.getmtime(os.path.join(day_one, f)) for f in os.listdir(day_one)}
    assert table.refresh(frame(rows + later)) == 1
    after = {f: os.path.getmtime(os.path.join(day_one, f)) for f in os.listdir(day_one)}
    assert before == after
    got = spark_rows(table.read())
    assert [(str(r[0]), r[1], r[2]) for r in got] == [("2026-01-01", "USD", 1)]
    assert table.refresh(frame(rows + later)) == 0
