"""Refunds cleared against earlier payments, against SQL and a queue in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from tablewright.plans import refunds
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_refunds_match_sql(spark, data_root, size):
    got = spark_rows(refunds.clear_refunds(spark, f"{data_root}/{size}"))
    _, want = duckdb_rows(f"{data_root}/{size}", refunds.CLEAR_REFUNDS_SQL)
    assert_same_rows(got, want)


def _cleared(rows):
    """Work through the payments in order, with a queue of what is open."""
    waiting, out = defaultdict(deque), []
    for payment, account, currency, created, status, amount in sorted(rows, key=lambda r: (r[3], r[0])):
        if account is None or amount is None:
            continue
        key = account, currency and currency.strip().upper()
        if status == "settled" and amount > 0:
            waiting[key].append([payment, amount])
        elif status == "refunded" and amount < 0:
            rest = -amount
            while rest and waiting[key]:
                part = min(rest, waiting[key][0][1])
                out.append((payment, waiting[key][0][0], *key, part))
                rest -= part
                waiting[key][0][1] -= part
                if not waiting[key][0][1]:
                    waiting[key].popleft()
            if rest:
                out.append((payment, None, *key, rest))
    return out


def test_refunds_of_a_busy_account(spark, monkeypatch):
    monkeypatch.setattr(refunds, "PIECES_PER_SLOT", 7)
    rng = random.Random(5)
    rows = []
    for i in range(3000):  # a third belongs to one account; many share an instant
        status = rng.choice(["settled", "settled", "refunded", "refunded", "failed"])
        amount = Decimal(rng.choice([1, 100, 250, 99999, rng.randint(1, 5000)])) / 100
        rows.append((
            i, rng.choice([1, 1, 2, 3, 4, None]), rng.choice(["EUR", " eur", None]),
            dt.datetime(2026, 3, 1) + dt.timedelta(hours=rng.randrange(900)), status,
            rng.choice([None, Decimal(0), -amount]) if rng.random() < 0.05 else -amount if status == "refunded" else amount,
        ))
    fields = "payment_id long, account_id long, currency string, created_at timestamp, status string, amount decimal(18,2)"
    got = refunds.cleared_refunds(spark.createDataFrame(rows, fields).repartition(5))
    want = _cleared(rows)
    assert any(r[1] is None for r in want) and len(want) > 800
    assert_same_rows(spark_rows(got), want)
    assert refunds.cleared_refunds(spark.createDataFrame([], fields)).count() == 0
