"""Account master jobs against SQL on DuckDB and brute-force checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.plans import accounts as acc
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (acc.apply_account_changes, acc.APPLY_ACCOUNT_CHANGES_SQL),
    (acc.account_history_scd2, acc.ACCOUNT_HISTORY_SCD2_SQL),
    (acc.change_feed_lag_stats, acc.CHANGE_FEED_LAG_STATS_SQL),
    (acc.validate_accounts, acc.VALIDATE_ACCOUNTS_SQL),
    (acc.normalize_account_contacts, acc.NORMALIZE_ACCOUNT_CONTACTS_SQL),
    (acc.snapshot_diff, acc.SNAPSHOT_DIFF_SQL),
    (acc.referential_integrity_check, acc.REFERENTIAL_INTEGRITY_CHECK_SQL),
    (acc.erase_account_data, acc.ERASE_ACCOUNT_DATA_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    df = query(spark, base)
    cols, expected = duckdb_rows(base, sql)
    assert sorted(df.columns) == sorted(cols)
    df = df.select(*cols)
    assert_same_rows(spark_rows(df), expected, query.__name__)


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent.setdefault(r[0], r[0])
    by_key = {}
    for aid, email, phone in rows:
        for k in (("e", email), ("p", phone)):
            if k[1]:
                by_key.setdefault(k, []).append(aid)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for aid in parent:
        groups.setdefault(find(aid), []).append(aid)
    return {aid: (min(g), len(g)) for g in groups.values() for aid in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    accounts = spark.read.parquet(f"{base}/accounts.parquet")
    norm = acc.normalized_contacts(accounts).select("account_id", "email_norm", "phone_digits")
    expected = _union_find_clusters([tuple(r) for r in norm.collect()])
    got = {r.account_id: (r.cluster_id, r.cluster_size) for r in acc.account_identity_clusters(spark, base).collect()}
    assert got == expected


def _brute_hierarchy(accounts, settled):
    ids = {a for a, _ in accounts}
    parent = {a: p for a, p in accounts if p is not None and p != a and p in ids}
    out = {}
    for a in ids:
        chain, seen, x, cyc = [], {a}, a, False
        while x in parent:
            x = parent[x]
            if x in seen:
                cyc = True
                break
            seen.add(x)
            chain.append(x)
        out[a] = (chain, cyc)
    on_cycle = set()
    for a in ids:
        x, seen = a, []
        while x in parent and x not in seen:
            seen.append(x)
            x = parent[x]
        if x in seen:
            on_cycle.update(seen[seen.index(x):])
    result = {}
    for a in ids:
        chain, cyc = out[a]
        desc = [b for b in ids if b != a and a in out[b][0]]
        if cyc:
            root = depth = None
        else:
            root, depth = (chain[-1] if chain else a), len(chain)
        if a in on_cycle:
            nd = st = None
        else:
            nd = len(desc)
            st = settled.get(a, 0) + sum(settled.get(b, 0) for b in desc)
        result[a] = (root, depth, nd, st)
    return result


def test_hierarchy_rollup_matches_brute_force(spark):
    # Made-up hierarchy: a chain, a two-cycle with a child, a self-parent and a dangling parent.
    rows = [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 4), (7, 7), (8, 99), (9, 3)]
    accounts = spark.createDataFrame(rows, "account_id long, parent_account_id long")
    settled = {1: 2, 3: 1, 4: 5, 6: 1, 9: 4}
    settled_df = spark.createDataFrame(list(settled.items()), "account_id long, n long")
    got = {
        r.account_id: (r.root_account_id, r.depth, r.n_descendants, r.subtree_settled)
        for r in acc.hierarchy_rollup(accounts, settled_df).collect()
    }
    assert got == _brute_hierarchy(rows, settled)


def test_hierarchy_on_tables(spark, sf001):
    df = acc.account_hierarchy_rollup(spark, sf001)
    accounts = spark.read.parquet(f"{sf001}/accounts.parquet")
    assert df.count() == accounts.count()


def test_merge_is_order_independent_and_idempotent(spark, sf001):
    snapshot = spark.read.parquet(f"{sf001}/accounts.parquet")
    changes = spark.read.parquet(f"{sf001}/account_changes.parquet")
    whole = acc.applied_accounts(snapshot, changes)
    early = changes.where(F.col("ingested_at") < "2026-03-15")
    late = changes.where(F.col("ingested_at") >= "2026-03-15")
    # Each merge is materialised, as a job commits every version it writes.
    state = acc.merge_account_changes(acc.master_state(snapshot), late).checkpoint()
    state = acc.merge_account_changes(state, early).checkpoint()
    state = acc.merge_account_changes(state, changes).checkpoint()
    assert sorted(spark_rows(acc.visible_accounts(state))) == sorted(spark_rows(whole))


def test_history_across_slices_matches_single_window(spark, monkeypatch, data_root):
    # Narrow slices force every account's changes across many slices.
    base = f"{data_root}/odd"
    snapshot = spark.read.parquet(f"{base}/accounts.parquet")
    changes = spark.read.parquet(f"{base}/account_changes.parquet")
    wide = sorted(spark_rows(acc.account_history(snapshot, changes)), key=repr)
    monkeypatch.setattr(acc, "HISTORY_SEQ_SLICE", 2)
    narrow = sorted(spark_rows(acc.account_history(snapshot, changes)), key=repr)
    assert narrow == wide


def test_apply_job_in_two_runs_equals_one(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    snapshot = spark.read.parquet(f"{sf001}/accounts.parquet")
    changes = spark.read.parquet(f"{sf001}/account_changes.parquet")
    root = str(tmp_path / "master")
    acc.apply_account_changes_job(spark, snapshot, changes.where(F.col("ingested_at") < "2026-04-01"), root)
    two = acc.apply_account_changes_job(spark, snapshot, changes, root)
    again = acc.apply_account_changes_job(spark, snapshot, changes, root)
    want = sorted(spark_rows(acc.applied_accounts(snapshot, changes)))
    assert sorted(spark_rows(two)) == want
    assert sorted(spark_rows(again)) == want
    assert spark.read.parquet(f"{root}/rejects").count() == changes.where("account_id IS NULL").count()
