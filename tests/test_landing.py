"""Landed-file parsing and loading against an independent Python parser."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.plans import landing as land
from tablewright.sources import landing as src
from tablewright.streaming.landing import start_landing_ingest
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

HEADER = "payment_id,account_id,amount,currency,method,status,created_at"
TS = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?")


def _csv_fields(raw):
    fields, i, n = [], 0, len(raw)
    while True:
        if i < n and raw[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if raw[j] == '"':
                    if j + 1 < n and raw[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(raw[j])
                j += 1
            fields.append("".join(buf))
            j += 1
            if j < n and raw[j] != ",":
                return None
        else:
            j = raw.find(",", i)
            j = n if j < 0 else j
            text = raw[i:j]
            if '"' in text:
                return None
            fields.append(text)
        if j >= n:
            return fields
        i = j + 1


def _typed(vals):
    def integer(v, required=False):
        if v is None:
            if required:
                raise ValueError
            return None
        if not re.fullmatch(r"-?[0-9]+", v):
            raise ValueError
        x = int(v)
        if not -(2**63) <= x < 2**63:
            raise ValueError
        return x

    pid = integer(vals[0], True)
    aid = integer(vals[1])
    if vals[2] is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", vals[2]):
        raise ValueError
    amount = Decimal(vals[2])
    created = None
    if vals[6] is not None:
        m = TS.fullmatch(vals[6])
        if not m:
            raise ValueError
        created = dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}{m.group(3) or ''}")
    return [pid, aid, amount, vals[3], vals[4], vals[5], created]


def py_parse(file_name, line_no, line):
    raw = line[:-1] if line.endswith("\r") else line
    raw = raw[1:] if raw.startswith("﻿") else raw
    fmt = file_name.rsplit(".", 1)[-1].lower()
    if raw.strip() == "" or (fmt == "csv" and raw == HEADER):
        return None
    try:
        if fmt == "csv":
            f = _csv_fields(raw)
            if f is None or len(f) != 7:
                raise ValueError
            vals = [x if x != "" else None for x in f]
        else:
            obj = json.loads(raw, parse_float=Decimal)
            if not isinstance(obj, dict):
                raise ValueError
            vals = []
            for k in src.LANDED_FIELDS:
                v = obj.get(k)
                if v is None:
                    vals.append(None)
                elif k in ("payment_id", "account_id"):
                    if isinstance(v, bool) or not isinstance(v, int):
                        raise ValueError
                    vals.append(str(v))
                elif k == "amount":
                    if isinstance(v, bool) or not isinstance(v, (int, Decimal, str)):
                        raise ValueError
                    vals.append(str(v))
                else:
                    vals.append(v if isinstance(v, str) else str(v))
        return [file_name, line_no, *_typed(vals), False, raw]
    except (ValueError, json.JSONDecodeError):
        return [file_name, line_no, None, None, None, None, None, None, None, True, raw]


def _first_landing_lines(base):
    _, rows = duckdb_rows(
        base,
        "SELECT DISTINCT file_name, line_no, line FROM landing_lines l WHERE landed_at = "
        "(SELECT min(landed_at) FROM landing_lines m WHERE m.file_name = l.file_name)",
    )
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_parser_matches_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    want = [r for r in (py_parse(*row) for row in _first_landing_lines(base)) if r is not None]
    got = spark_rows(land.landed_records(spark, base))
    assert_same_rows(got, want, f"parse {folder}")


def test_made_up_lines(spark):
    # Made-up landed lines covering quoting, BOM, CR, blanks and bad values.
    lines = [
        ("a.csv", 1, "﻿" + HEADER + "\r"),
        ("a.csv", 2, '1,2,3.50,USD,"card, gift",settled,2026-01-01T00:00:00Z\r'),
        ("a.csv", 3, '2,,1.2.3,USD,card,settled,2026-01-01 00:00:00'),
        ("a.csv", 4, '3,5,"unterminated,USD,card,settled,2026-01-01 00:00:00'),
        ("a.csv", 5, ""),
        ("a.csv", 6, '4,5,-0.5,,card,settled,14/03/2026 10:00'),
        ("b.json", 1, '{"payment_id": 7, "amount": 12.5, "channel": "x"}'),
        ("b.json", 2, '{"payment_id": "8", "amount": "1"}'),
        ("b.json", 3, '{"payment_id": 9, "amount": "1"'),
        ("b.json", 4, '{"account_id": 9, "amount": "1"}'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): r for r in src.parse_landed_lines(df).collect()}
    assert set(got) == {(f, n) for f, n, _ in lines} - {("a.csv", 1), ("a.csv", 5)}
    assert got[("a.csv", 2)].method == "card, gift" and not got[("a.csv", 2)].rejected
    assert got[("a.csv", 2)].raw.endswith("Z")
    for key in [("a.csv", 3), ("a.csv", 4), ("a.csv", 6), ("b.json", 2), ("b.json", 3), ("b.json", 4)]:
        assert got[key].rejected, key
        assert got[key].payment_id is None
    assert got[("b.json", 1)].amount == Decimal("12.50") and got[("b.json", 1)].account_id is None


def _write_files(root, lines):
    files = {}
    for name, no, line in sorted(lines, key=lambda r: (r[0], r[1])):
        files.setdefault(name, []).append(line)
    for name, content in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(content))


def test_ingest_files_once_and_resume(spark, sf001):
    lines = _first_landing_lines(sf001)
    want = [r for r in (py_parse(*row) for row in lines) if r is not None]
    root = tempfile.mkdtemp(prefix="landing-test-")
    _write_files(f"{root}/files", lines)
    tables = src.LandingTables(f"{root}/tables")
    n_files = len({r[0] for r in lines})
    assert src.ingest_landed_files(spark, f"{root}/files", tables, max_files=2) == 2
    # A batch folder written by a stopped run is never committed to the log.
    spark.createDataFrame([("x", 1)], "file_name string, line_no int").write.parquet(
        f"{tables.raw}/batch=abandoned"
    )
    assert src.ingest_landed_files(spark, f"{root}/files", tables) == n_files - 2
    assert src.ingest_landed_files(spark, f"{root}/files", tables) == 0
    raw = src.read_raw_payments(spark, tables)
    good = [w[:9] for w in want if not w[9]]
    assert_same_rows(spark_rows(raw.select(*[c for c in src.RECORD_COLUMNS[:9]])), good, "raw")
    bad = [(w[0], w[1], w[10]) for w in want if w[9]]
    assert_same_rows(spark_rows(src.read_quarantine(spark, tables)), bad, "quarantine")


def test_file_report(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        _, meta = duckdb_rows(
            base,
            "SELECT file_name, count(DISTINCT landed_at), min(landed_at) FROM landing_lines GROUP BY 1",
        )
        parsed = [r for r in (py_parse(*row) for row in _first_landing_lines(base)) if r is not None]
        want = []
        for name, n_land, first in meta:
            recs = [p for p in parsed if p[0] == name]
            n, bad = len(recs), sum(1 for p in recs if p[9])
            want.append((name, name.rsplit(".", 1)[-1].lower(), n_land, first, n, bad, bad / n if n else None))
        assert_same_rows(spark_rows(land.landing_file_report(spark, base)), want, f"report {folder}")


def test_schema_evolution_append(spark, sf001):
    out = land.schema_evolution_append(spark, sf001)
    payments = spark.read.parquet(f"{sf001}/payments.parquet")
    good = land.landed_records(spark, sf001).where(~F.col("rejected"))
    assert out.count() == payments.count() + good.count()
    assert out.where(F.col("source_file").isNull()).count() == payments.count()
    assert out.where(F.col("source_file").isNotNull() & F.col("ingested_at").isNotNull()).count() == 0


def test_only_the_objects_own_keys_count(spark):
    # Made-up records whose amounts and ids also stand in nested objects.
    lines = {
        '{"x":{"amount":5},"payment_id":1,"amount":12.50}': (1, Decimal("12.50")),
        '{"payment_id":2,"amount":"3.10","a":{"b":{"c":[{"amount":"9"}]}}}': (2, Decimal("3.10")),
        '{"payment_id":3,"x":{"amount":5}}': None,
        '{"x":{"payment_id":4},"amount":5}': None,
        '{"payment_id":5,"amount":NaN}': None,
        '{"payment_id":6,"amount":1,"note":"\\ud800"}': (6, Decimal("1.00")),
        '{"payment_id":7,"amount":1} {}': None,
        '{"payment_id":8.0,"amount":1}': None,
    }
    rows = [("a.json", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.raw: None if r.rejected else (r.payment_id, r.amount) for r in src.parse_landed_lines(df).collect()}
    assert got == lines


def test_many_small_files_land_in_one_batch(spark, tmp_path):
    # Made-up payment records.
    (tmp_path / "files").mkdir()
    for i in range(60):
        (tmp_path / "files" / f"{i}.csv").write_text(f"{i},1,2.50,EUR,card,settled,2026-01-01T00:00:00Z\n")
    tables = src.LandingTables(f"{tmp_path}/tables")
    start_landing_ingest(spark, f"{tmp_path}/files", tables, f"{tmp_path}/checkpoint")
    assert src.load_log(spark, tables).select("batch").distinct().count() == 1
    assert src.read_raw_payments(spark, tables).count() == 60
