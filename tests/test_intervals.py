"""Warehouse uptime and concurrent writes against SQL and sweeps over all pairs."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tablewright.operators.overlap import overlapping_pairs
from tablewright.plans import warehouse_uptime, write_conflicts
from tablewright.plans.statements import statements_once
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

START = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_uptime_matches_sql(spark, data_root, size):
    got = warehouse_uptime.warehouse_uptime_daily(spark, f"{data_root}/{size}")
    _, want = duckdb_rows(f"{data_root}/{size}", warehouse_uptime.WAREHOUSE_UPTIME_DAILY_SQL)
    assert_same_rows(spark_rows(got), want)


def _minutes(m):
    return None if m is None else START + dt.timedelta(minutes=m)


def test_uptime_of_touching_endless_and_retired_stretches(spark):
    day = 24 * 60
    warehouses = [(1, 10, None), (2, None, None), (3, None, day + 60), (4, 0, -5)]
    runs = [
        (1, 0, 5), (1, 15, 20), (1, 31, 32), (1, day - 5, day + 5), (1, 40, 40), (1, None, 50),
        (2, 60, 70), (3, 30, 40), (3, 35, 36), (4, 1, 2), (9, 1, 2),
    ]
    statements = spark.createDataFrame(
        [(w, _minutes(a), _minutes(b)) for w, a, b in runs], "warehouse_id int, started_at timestamp, ended_at timestamp"
    )
    rules = spark.createDataFrame(
        [(w, stop, _minutes(retired)) for w, stop, retired in warehouses],
        "warehouse_id int, auto_stop_minutes int, retired_at timestamp",
    )
    holds = warehouse_uptime.warehouse_holds(statements, rules, "2026-03-01", "2026-03-03")
    got = {
        (r.warehouse_id, r.day.day): (r.up_seconds / 60, r.idle_seconds / 60, r.n_starts)
        for r in warehouse_uptime.daily_uptime(holds).collect()
    }
    assert got == {
        (1, 1): (30 + 11 + 5, 20 + 10, 3), (1, 2): (15, 10, 0),
        (2, 1): (day - 60, day - 70, 1), (2, 2): (day, day, 0),
        (3, 1): (day - 30, day - 40, 1), (3, 2): (60, 60, 0),
    }


def _pairs(rows):
    """All overlapping pairs of (group, id, start, end) by comparing everything."""
    out = set()
    for g, i, a, b in rows:
        for h, j, c, d in rows:
            if g == h and (a, i) < (c, j) and a < b and c < d and c < b:
                out.add((g, i, j, (min(b, d) - c) // dt.timedelta(microseconds=1)))
    return out


def test_overlapping_pairs(spark):
    rng = random.Random(6)
    rows = [("busy", "very long", START, START + dt.timedelta(days=400))]
    for i in range(300):
        begin = START + dt.timedelta(seconds=rng.randrange(5000))
        length = dt.timedelta(microseconds=rng.choice([0, 1, 10**6, 8 * 10**6, 10**8, rng.randrange(10**9)]))
        rows.append((rng.choice(["busy", "quiet"]), f"s{i}", begin, begin + length))
    spans = spark.createDataFrame(rows, "g string, id string, a timestamp, b timestamp")
    got = [tuple(r) for r in overlapping_pairs(spans, ["g"], "id", "a", "b").collect()]
    assert len(got) == len(set(got)) and set(got) == _pairs(rows)


def test_concurrent_writes_of_the_log(spark, sf001):
    keyword = {**dict.fromkeys(["INSERT", "MERGE", "COPY"], "INTO"), "CREATE": "TABLE", "UPDATE": "UPDATE", "DELETE": "FROM"}
    # Writes in the log are short; a day longer, many of them overlap.
    log = statements_once(spark, sf001).withColumn("ended_at", F.expr("ended_at + INTERVAL 1 DAY"))
    rows = []
    for r in log.where("started_at < ended_at").collect():
        clean = re.sub(r"'(?:[^']|'')*'|--[^\n]*", " ? ", r.statement_text)
        name = r"\s+(?:IF\s+NOT\s+EXISTS\s+)?(\w+\.\w+)"
        found = re.search(rf"\b{keyword.get(r.statement_type, 'never')}{name}", clean, re.I | re.A)
        if found:
            rows.append((found[1].lower(), r.statement_id, r.started_at, r.ended_at))
    got = write_conflicts.concurrent_writes(log).withColumn(
        "micros", F.round(F.col("overlap_seconds") * 1e6).cast("long")
    )
    found, want = [tuple(r) for r in got.drop("overlap_seconds").collect()], _pairs(rows)
    assert want and len(found) == len(set(found)) and set(found) == want
