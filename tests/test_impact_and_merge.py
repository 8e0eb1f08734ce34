"""The spread of a bad load and the merging of duplicate accounts, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tablewright.plans import account_merge, load_impact
from tablewright.plans.accounts import identity_clusters
from tablewright.session import new_scratch_dir
from tablewright.sources.scan import read_table
from tests.compare import assert_same_rows, spark_rows

START = dt.datetime(2026, 3, 1)


def _impact(log, table):
    """Try all statements again and again until no table is reached earlier."""
    reached = {table: (START, "")}
    changed = True
    while changed:
        changed = False
        for sid, kind, target, source, begin, end, _ in log:
            if kind == "SELECT" or source == target or begin is None or end is None or end < begin:
                continue
            if source in reached and reached[source][0] <= begin and (end, sid) < reached.get(target, (dt.datetime.max, "")):
                reached[target], changed = (end, sid), True
    out = []
    for name, (at, sid) in reached.items():
        users = [r[6] for r in log if r[1] == "SELECT" and r[3] == name and r[4] is not None and r[4] >= at]
        out.append((name, at, sid or None, len(users), len(set(users) - {None})))
    return out


def test_impact_follows_time(spark):
    rng = random.Random(3)
    log = []
    for i in range(700):
        begin = START + dt.timedelta(minutes=rng.randrange(-300, 900))
        end = rng.choice([begin, begin + dt.timedelta(minutes=rng.randrange(90)), begin - dt.timedelta(minutes=1), None])
        kind = rng.choice(["INSERT", "MERGE", "CREATE", "SELECT"])
        target, source = (f"s.t{rng.randrange(25)}" for _ in "ab")
        log.append((f"q{i:03}", kind, target, source, rng.choice([begin] * 9 + [None]), end, rng.choice(["ann", "bo", None])))
    text = {
        "INSERT": "INSERT INTO {} SELECT * FROM {}", "MERGE": "MERGE INTO {} USING {} ON 1 = 1",
        "CREATE": "CREATE TABLE {} AS SELECT * FROM {}", "SELECT": "SELECT 's.t1' /* {} */ FROM {}",
    }
    rows = [(s, k, text[k].format(t, f), "FINISHED", b, e, u) for s, k, t, f, b, e, u in log]
    rows.append(("q", "INSERT", "INSERT INTO s.failed SELECT * FROM s.t0", "FAILED", START, START, "ann"))
    fields = "statement_id string, statement_type string, statement_text string, status string, started_at timestamp, ended_at timestamp, user_name string"
    table = spark.createDataFrame(rows, fields)
    want = _impact(log, "s.t0")
    assert len(want) > 15
    assert_same_rows(spark_rows(load_impact.load_impact(table, "s.t0", START.replace(tzinfo=dt.timezone.utc))), want)


def test_impact_on_the_log(spark, sf001):
    rows = load_impact.bad_load_impact(spark, sf001).collect()
    assert [r.statement_id for r in rows if r.table_name == load_impact.LOADED_TABLE] == [None]
    assert len({r.table_name for r in rows}) == len(rows) and all(r.n_users <= r.n_reads for r in rows)


def test_merged_accounts(spark, sf001):
    accounts, payments = read_table(spark, sf001, "accounts"), read_table(spark, sf001, "payments")
    out = new_scratch_dir(spark, "test-merge")
    got = account_merge.merge_accounts(accounts, payments, out)
    group = {r.account_id: r.cluster_id for r in identity_clusters(accounts).collect()}
    members, paid = defaultdict(list), defaultdict(set)
    for r in accounts.collect():
        members[group[r.account_id]].append(r)
    for r in payments.select("account_id", "payment_id").collect():
        paid[group.get(r.account_id)].add(r.payment_id)
    want = []
    for new, rows in members.items():
        first = min(rows, key=lambda r: r.account_id)
        rows = sorted(rows, key=lambda r: (-r.updated_at.timestamp(), r.account_id))
        parents = [group.get(r.parent_account_id, r.parent_account_id) for r in rows]
        values = [[r[c] for r in rows] for c in account_merge.LATEST_FIELDS[:-1]] + [[p for p in parents if p != new]]
        want.append((
            new, first.account_ref, *(next((v for v in column if v is not None), None) for column in values),
            sum(r.balance for r in rows if r.balance is not None), min(r.opened_at for r in rows),
            rows[0].updated_at, len(rows), len(paid[new]),
        ))
    assert len(want) < len(group)
    assert_same_rows(spark_rows(got), want)
    moved = spark.read.parquet(f"{out}/payments")
    assert moved.columns == payments.columns and moved.count() == payments.count()
    others = [c for c in payments.columns if c != "account_id"]
    digest = F.sum(F.xxhash64(*[F.col(c).cast("string") for c in others]).cast("decimal(38,0)"))
    assert moved.agg(digest).first() == payments.agg(digest).first()
    assert spark.read.parquet(f"{out}/moves").count() == len(group)
