"""The payment fact table, month-close restatements and file compaction."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.functions.time import utc_date
from tablewright.plans import daily_totals, month_close, payment_facts
from tablewright.session import new_scratch_dir
from tablewright.sources.day_table import DayTable, day_checksums
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

START = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_facts_match_sql(spark, data_root, size):
    got = payment_facts.build_payment_facts(spark, f"{data_root}/{size}")
    _, want = duckdb_rows(f"{data_root}/{size}", payment_facts.BUILD_PAYMENT_FACTS_SQL)
    assert_same_rows(spark_rows(got), want)


def _facts_of(payments, accounts, changes):
    """The account of each payment by looking through all changes."""
    out = {}
    for payment_id, account, created in payments:
        seen = [c for c in changes if account is not None and c[1] == account and c[3] <= created]
        row = max(seen)[2:] if seen else ("I", None, *accounts[account]) if account in accounts else ("D",)
        out[payment_id] = (False, None, None, None) if row[0] == "D" else (True, *row[2:])
    return out


def test_facts_do_not_depend_on_the_order_of_changes(spark):
    rng = random.Random(9)
    accounts = {i: (rng.choice(["free", "pro"]), rng.choice(["DE", None]), "active") for i in range(1, 6)}
    changes = []
    for seq in range(400):  # account 1 is very busy; sequence and time disagree; several share an instant
        image = ("basic", rng.choice(["FR", None]), f"s{seq}")
        op = rng.choice("IUUD")
        at = START + dt.timedelta(minutes=rng.randrange(8000))
        changes.append((seq, rng.choice([1, 1, 1, 2, 3, 9]), op, at, *(image if op != "D" else (None,) * 3)))
    payments = [
        (i, rng.choice([1, 1, 2, 3, 4, 9, 10, None]), rng.choice(changes)[3] + dt.timedelta(seconds=rng.randint(-1, 1)))
        for i in range(600)
    ]
    want = _facts_of(payments, accounts, changes)
    facts = spark.createDataFrame(
        [(p, a, t, "settled", "EUR", None) for p, a, t in payments],
        "payment_id long, account_id long, created_at timestamp, status string, currency string, amount decimal(18,2)",
    )
    snapshot = spark.createDataFrame([(k, *v) for k, v in accounts.items()], "account_id long, plan string, country string, status string")
    fields = "change_seq long, account_id long, op string, changed_at timestamp, plan string, country string, status string"
    for order in changes, rng.sample(changes + changes[:50], 450):
        rows = payment_facts.payment_facts(facts, snapshot, spark.createDataFrame(order, fields).repartition(5)).collect()
        assert {r.payment_id: tuple(r[6:]) for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_restatements_match_sql(spark, data_root, size):
    got = month_close.month_close_restatements(spark, f"{data_root}/{size}")
    _, want = duckdb_rows(f"{data_root}/{size}", month_close.MONTH_CLOSE_RESTATEMENTS_SQL)
    assert_same_rows(spark_rows(got), want)


def test_restatements_agree_with_daily_totals_and_ignore_repeats(spark, data_root):
    payments = spark.read.parquet(f"{data_root}/sf0.01/payments.parquet")
    once = month_close.restatements(payments)
    late = payments.withColumn("ingested_at", F.expr("ingested_at + INTERVAL 400 DAYS"))
    again = month_close.restatements(payments.unionByName(late))
    assert sorted(again.collect()) == sorted(once.collect())
    days = daily_totals.refresh_daily_payment_totals(spark, f"{data_root}/sf0.01").where("n_settled > 0")
    months = days.groupBy(F.trunc("pay_date", "month"), "currency").agg(F.sum("n_settled"), F.sum("settled_amount"))
    final = once.where("final_count > 0").select("month", "currency", "final_count", "final_amount")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, months.collect()))


def test_compaction(spark, data_root):
    payments = spark.read.parquet(f"{data_root}/sf0.01/payments.parquet").where("created_at < '2026-01-09'")
    odd = payments.limit(40).withColumns({"metadata": F.lit(""), "tags": F.array().cast("array<string>")})
    rows = payments.unionByName(odd).unionByName(odd).withColumn("day", utc_date("created_at"))
    table = DayTable(spark, new_scratch_dir(spark, "day-table"), "day")
    table.replace_days(rows.repartition(6, "payment_id"))
    before = {r.day: r for r in table.files().collect()}
    assert all(r.n_files > 2 for r in before.values())
    want = Counter(map(str, rows.collect()))

    # A run that stops before its commit leaves the table as it is.
    table._write(rows.limit(5), table._next_run())
    assert Counter(map(str, table.read().select(rows.columns).collect())) == want

    target = 20_000
    assert table.compact("payment_id", target) >= len(before)
    for r in table.files().collect():
        needed = -(-r.n_bytes // target)
        assert r.n_files == 1 if needed == 1 else r.n_files <= 2 * needed
    assert Counter(map(str, table.read().select(rows.columns).collect())) == want
    files = {r[0] for r in table.read(files=True).select("file_path").distinct().collect()}
    assert table.compact("payment_id", target) == 0
    assert {r[0] for r in table.read(files=True).select("file_path").distinct().collect()} == files


def test_merged_files_are_written_without_a_sort(spark, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    days = F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % 5).cast("int"))
    rows = spark.range(0, 500, 1, 4).select("id", days.alias("day"))
    table = DayTable(spark, new_scratch_dir(spark, "unsorted-day-table"), "day")
    before, used = spark.conf.get(setting), []
    writer = type(rows.write)
    write = writer.parquet

    def parquet(self, path, *args, **options):
        if "/data/run=" in path:
            used.append(spark.conf.get(setting))
        return write(self, path, *args, **options)

    monkeypatch.setattr(writer, "parquet", parquet)
    table.replace_days(rows)
    assert table.compact("id") == 5
    assert used == [before, "1"] and spark.conf.get(setting) == before
    assert sorted(spark_rows(table.read().select("id", "day"))) == sorted(spark_rows(rows))
    assert {r.n_files for r in table.files().collect()} == {1}


def test_checksums_tell_odd_values_apart(spark):
    fields = "day int, a string, b string, c array<string>"
    rows = [("", None, None), (None, "", None), (None, None, []), (None, None, [None]), (None, None, [""]), ("x", None, None),
            (None, "x", None), (None, None, ["a, b"]), (None, None, ["a", "b"]), (None, None, None)]
    found = day_checksums(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], fields), "day").collect()
    assert len({r.sum_1 for r in found}) == len({r.sum_2 for r in found}) == len(rows)
