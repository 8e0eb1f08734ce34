"""Distinct payers of any period against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tablewright.functions.time import utc_date
from tablewright.plans import payer_periods
from tablewright.session import new_scratch_dir


def _exact(payments):
    per_day = defaultdict(set)
    for day, account in payments.select(utc_date("created_at"), "account_id").distinct().collect():
        per_day[day] |= {account} - {None}
    return per_day


def _count(per_day, first, last):
    return len(set().union(*(per_day.get(first + dt.timedelta(days=i), set()) for i in range((last - first).days + 1))))


def test_every_default_period_is_within_five_percent(spark, data_root):
    per_day = _exact(spark.read.parquet(f"{data_root}/sf0.1/payments.parquet"))
    rows = payer_periods.payers_any_period(spark, f"{data_root}/sf0.1").collect()
    assert {(r.first_day, r.last_day) for r in rows} == set(payer_periods.trailing_periods(per_day))
    assert len(rows) == 3 * len(per_day)
    for r in rows:
        exact = _count(per_day, r.first_day, r.last_day)
        assert abs(r.n_payers_est - exact) <= 0.05 * exact, r


def test_repeats_empty_periods_and_null_accounts(spark):
    at = dt.datetime(2026, 2, 1, 12)
    rows = [(i % 50, at + dt.timedelta(days=i % 10)) for i in range(500)] + [(None, at + dt.timedelta(days=20))]
    payments = spark.createDataFrame(rows, "account_id long, created_at timestamp")
    root = new_scratch_dir(spark, "payers")
    day = at.date()
    periods = [(day, day), (day, day + dt.timedelta(days=9)), (day + dt.timedelta(days=20),) * 2, (dt.date(2020, 1, 1), dt.date(2021, 1, 1))]
    found = []
    for part in payments, payments.where(F.col("account_id") < 9), payments.limit(0):
        payer_periods.add_payers(spark, root, part)
        found.append({(r[0], r[1]): r[2] for r in payer_periods.payers_in_periods(spark, root, periods).collect()})
    assert found[0] == found[1] == found[2] == dict(zip(periods, [5.0, 50.0, 0.0, 0.0]))


def test_spans_cover_a_period_exactly():
    for first in range(0, 40, 3):
        for length in range(0, 70):
            a = payer_periods.EPOCH + dt.timedelta(days=first)
            spans = payer_periods.covering_spans(a, a + dt.timedelta(days=length))
            days = [d for level, n in spans for d in range(n << level, (n + 1) << level)]
            assert sorted(days) == list(range(first, first + length + 1)) and len(spans) <= 13
