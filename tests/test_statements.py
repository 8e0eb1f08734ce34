"""Statement-log reports against DuckDB SQL and brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest

from tablewright.plans import statements as stm
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (stm.warehouse_usage_daily, stm.WAREHOUSE_USAGE_DAILY_SQL),
    (stm.slow_statements_top, stm.SLOW_STATEMENTS_TOP_SQL),
    (stm.statement_duration_percentiles, stm.STATEMENT_DURATION_PERCENTILES_SQL),
    (stm.failed_statement_errors, stm.FAILED_STATEMENT_ERRORS_SQL),
    (stm.queue_wait_by_hour, stm.QUEUE_WAIT_BY_HOUR_SQL),
    (stm.user_busy_share, stm.USER_BUSY_SHARE_SQL),
    (stm.user_sessions, stm.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    df = query(spark, base)
    cols, expected = duckdb_rows(base, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, query.__name__)


def _statements(base):
    _, rows = duckdb_rows(base, "SELECT DISTINCT ON (statement_id) * FROM statements")
    cols, _ = duckdb_rows(base, "SELECT * FROM statements LIMIT 0")
    return [dict(zip(cols, r)) for r in rows]


def _fingerprint(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        c = text[i]
        if c == "'":
            j = i + 1
            while j < len(text):
                if text[j] == "'" and j + 1 < len(text) and text[j + 1] == "'":
                    j += 2
                elif text[j] == "'":
                    break
                else:
                    j += 1
            if j < len(text):
                out.append("?")
                i = j + 1
                continue
            out.append(text[i:])
            break
        if text.startswith("--", i):
            j = text.find("\n", i)
            i = len(text) if j < 0 else j
            continue
        out.append(c)
        i += 1
    t = "".join(out)
    t = re.sub(r":[A-Za-z_][A-Za-z0-9_]*", "?", t)
    t = re.sub(r"(?<![\w.])[0-9]+(?:\.[0-9]+)?(?![\w.])", "?", t)
    t = re.sub(r"\([\s,?]*\?[\s,?]*\)", "(?)", t)
    t = re.sub(r"\s+", " ", t.lower()).strip()
    return t[:-1].rstrip(" ") if t.endswith(";") else t


def test_fingerprints_match_python(spark, sf001):
    rows = _statements(sf001)
    expected = defaultdict(lambda: [0, set(), None, 0.0])
    for r in rows:
        e = expected[_fingerprint(r["statement_text"])]
        e[0] += 1
        e[1].add(r["user_name"])
        e[2] = r["submitted_at"] if e[2] is None else min(e[2], r["submitted_at"])
        if r["started_at"] and r["ended_at"]:
            e[3] += (r["ended_at"] - r["started_at"]).total_seconds()
    want = [(k, v[0], len(v[1]), v[2], v[3]) for k, v in expected.items()]
    got = spark_rows(stm.statement_fingerprints(spark, sf001))
    assert_same_rows(got, want, "fingerprints")


def test_fingerprint_rules(spark):
    # Made-up statements exercising literals, comments, markers and numbers.
    texts = [
        "SELECT * FROM t WHERE a = 'x''y' -- note 'q'\n AND b IN (1, 2, 3);",
        "select *\tfrom T where A = 'z' and b in (4,5) ;",
        "SELECT x1, 2.5, t.3a FROM s WHERE d = :day",
        "SELECT '--not a comment' FROM t",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "statement_text string")
    from tablewright.functions.sqltext import sql_fingerprint

    got = [r[0] for r in df.select(sql_fingerprint("statement_text")).collect()]
    assert got == [_fingerprint(t) for t in texts]
    assert got[0] == "select * from t where a = ? and b in (?)"
    assert got[1] == got[0]


def test_peak_concurrency_matches_sweep(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        rows = [r for r in _statements(base) if r["started_at"] and r["ended_at"]]
        per = defaultdict(list)
        for r in rows:
            s = r["started_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            e = r["ended_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            if s < e:
                per[r["warehouse_id"]].append((s, e))
        want = []
        for wh, ivs in per.items():
            days = set()
            for s, e in ivs:
                d = s.date()
                while dt.datetime.combine(d, dt.time()) < e:
                    days.add(d)
                    d += dt.timedelta(days=1)
            for d in days:
                lo = dt.datetime.combine(d, dt.time())
                hi = lo + dt.timedelta(days=1)
                pts = sorted({lo} | {t for s, e in ivs for t in (s, e) if lo <= t < hi})
                best, at = -1, None
                for p in pts:
                    n = sum(1 for s, e in ivs if s <= p < e)
                    if n > best:
                        best, at = n, p
                want.append((wh, d, best, at))
        got = spark_rows(stm.warehouse_peak_concurrency(spark, base))
        assert_same_rows(got, want, f"peak {folder}")


def _tables(text):
    from tests.test_statements import _mask

    return _mask(text)


def _mask(text: str) -> str:
    return _fingerprint_keep_case(text)


def _fingerprint_keep_case(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        c = text[i]
        if c == "'":
            j = i + 1
            while j < len(text):
                if text[j] == "'" and j + 1 < len(text) and text[j + 1] == "'":
                    j += 2
                elif text[j] == "'":
                    break
                else:
                    j += 1
            if j < len(text):
                out.append("?")
                i = j + 1
                continue
            out.append(text[i:])
            break
        if text.startswith("--", i):
            j = text.find("\n", i)
            i = len(text) if j < 0 else j
            continue
        out.append(c)
        i += 1
    return "".join(out)


REF = re.compile(
    r"\b(?:FROM|JOIN|INTO|UPDATE|USING|TABLE)\s+(?:IF\s+NOT\s+EXISTS\s+)?([A-Za-z0-9_]+\.[A-Za-z0-9_]+)",
    re.I,
)


def test_table_reference_counts_match_python(spark, sf001):
    rows = _statements(sf001)
    agg = defaultdict(lambda: [0, set(), 0])
    for r in rows:
        for name in {m.lower() for m in REF.findall(_mask(r["statement_text"]))}:
            a = agg[name]
            a[0] += 1
            a[1].add(r["user_name"])
            a[2] += r["status"] == "FAILED"
    want = [(k, v[0], len(v[1]), v[2]) for k, v in agg.items()]
    assert_same_rows(spark_rows(stm.table_reference_counts(spark, sf001)), want, "refs")


def test_lineage_closure_matches_bfs(spark, sf001):
    rows = _statements(sf001)
    direct = defaultdict(set)
    for r in rows:
        if r["status"] != "FINISHED" or r["statement_type"].upper() not in ("INSERT", "MERGE", "CREATE"):
            continue
        masked = _mask(r["statement_text"])
        if r["statement_type"].upper() == "CREATE":
            m = re.search(r"\bTABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?([A-Za-z0-9_]+\.[A-Za-z0-9_]+)", masked, re.I)
        else:
            m = re.search(r"\bINTO\s+([A-Za-z0-9_]+\.[A-Za-z0-9_]+)", masked, re.I)
        if not m:
            continue
        target = m.group(1).lower()
        for src in {n.lower() for n in REF.findall(masked)}:
            if src != target:
                direct[(src, target)].add(r["statement_id"])
    adj = defaultdict(set)
    for s, t in direct:
        adj[s].add(t)
    want = []
    for start in list(adj):
        dist, frontier = {}, [start]
        d = 0
        while frontier:
            d += 1
            nxt = []
            for u in frontier:
                for v in adj.get(u, ()):
                    if v not in dist:
                        dist[v] = d
                        nxt.append(v)
            frontier = nxt
        for v, h in dist.items():
            if v != start:
                want.append((start, v, h, len(direct.get((start, v), ())) if h == 1 else 0))
    assert_same_rows(spark_rows(stm.table_lineage_closure(spark, sf001)), want, "lineage")


def test_parameter_usage_matches_python(spark, sf001):
    rows = _statements(sf001)
    agg = defaultdict(lambda: [set(), set()])
    for r in rows:
        try:
            obj = json.loads(r["params"]) if r["params"] is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            val = None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
            agg[(k, val)][0].add(r["statement_id"])
            agg[(k, val)][1].add(r["user_name"])
    want = [(k, v, len(a[0]), len(a[1])) for (k, v), a in agg.items()]
    assert_same_rows(spark_rows(stm.parameter_usage(spark, sf001)), want, "params")


def test_approx_quantiles_rank_error(spark, sf001):
    rows = [r for r in _statements(sf001) if r["status"] == "FINISHED" and r["started_at"] and r["ended_at"]]
    per = defaultdict(list)
    for r in rows:
        per[r["warehouse_id"]].append((r["ended_at"] - r["started_at"]).total_seconds())
    got = {r.warehouse_id: r for r in stm.approx_duration_quantiles(spark, sf001).collect()}
    assert set(got) == set(per)
    for wh, vals in per.items():
        vals.sort()
        n = len(vals)
        assert got[wh].n == n
        for q, v in ((0.5, got[wh].p50), (0.95, got[wh].p95), (0.99, got[wh].p99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert any(lo <= k <= hi for k in ranks), (wh, q)


def test_heavy_hitters_bounds(spark, sf001):
    rows = _statements(sf001)
    counts = Counter(_fingerprint(r["statement_text"]) for r in rows)
    n = len(rows)
    got = {r.fingerprint: r.est_count for r in stm.heavy_hitter_fingerprints(spark, sf001).collect()}
    for fp, c in counts.items():
        if c >= 0.01 * n:
            assert fp in got
        if c < 0.005 * n:
            assert fp not in got
    for fp, est in got.items():
        assert abs(est - counts[fp]) <= 0.001 * n


def test_statement_cost_by_fingerprint_matches_python(spark, sf001):
    _, wh = duckdb_rows(sf001, "SELECT warehouse_id, size FROM warehouses")
    size = dict(wh)
    agg = defaultdict(lambda: [0, 0.0])
    for r in _statements(sf001):
        if r["started_at"] and r["ended_at"]:
            a = agg[(_fingerprint(r["statement_text"]), size.get(r["warehouse_id"]))]
            a[0] += 1
            a[1] += (r["ended_at"] - r["started_at"]).total_seconds()
    want = [(k[0], k[1], n, s, s / n) for k, (n, s) in agg.items()]
    assert_same_rows(spark_rows(stm.statement_cost_by_fingerprint(spark, sf001)), want, "cost")
