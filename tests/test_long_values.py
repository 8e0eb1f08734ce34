"""Very long literals and fields, and the spelling of JSON numbers."""

from __future__ import annotations

from decimal import Decimal

from tablewright.functions.sqltext import referenced_tables, sql_fingerprint
from tablewright.plans.statements import parameter_pairs
from tablewright.sources.landing import first_landing, parse_landed_lines


def test_long_literals(spark):
    text = "SELECT '" + "x''y" * 50_000 + "' FROM a.b -- " + "z" * 200_000
    got = spark.createDataFrame([(text,)], "t string").select(sql_fingerprint("t"), referenced_tables("t")).first()
    assert got[0] == "select ? from a.b" and got[1] == ["a.b"]


def test_landed_amounts_and_shapes(spark):
    # Made-up records, some damaged on purpose.
    record = '"payment_id":{},"account_id":2,"amount":{},"currency":"EUR","method":"card","status":"ok","created_at":"2026-01-02 03:04:05"'
    amounts = ["12345678.90", "12.500", "1e2", '"7.25"', "null", "0.10"]
    lines = ["{" + record.format(i, a) + "}" for i, a in enumerate(amounts)]
    lines += ["{" + record.format(6, 1) + "} more", "{" + record.format(7, 1).replace('"', "'") + "}"]
    lines += ["{" + record.format(8, 1) + '} {"a":1}']
    rows = [("a.json", i, line) for i, line in enumerate(lines)]
    rows.append(("b.csv", 9, '9,2,3.50,"' + 'e""' * 80_000 + '",card,ok,2026-01-02 03:04:05'))
    got = parse_landed_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()
    kept = {r.line_no: r.amount for r in got if not r.rejected}
    assert kept == {0: Decimal("12345678.90"), 3: Decimal("7.25"), 5: Decimal("0.10"), 9: Decimal("3.50")}


def test_repeated_landing_rows_count_once(spark):
    rows = [("a.csv", 1, "x", 1), ("a.csv", 1, "x", 1), ("a.csv", 1, "x", 2), ("a.csv", 2, "y", 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at int")
    assert first_landing(lines).count() == 2


def test_parameter_numbers_keep_their_spelling(spark):
    given = ['{"a":1.50,"b":1e3,"c":[1.0,"x"],"d":null,"e":true}', '{"a":1} junk', "{'a':1}", "[1]", None]
    rows = [(str(i), "u", p) for i, p in enumerate(given)]
    got = parameter_pairs(spark.createDataFrame(rows, "statement_id string, user_name string, params string"))
    assert {(r.param_name, r.param_value) for r in got.collect()} == {
        ("a", "1.50"), ("b", "1e3"), ("c", '[1.0,"x"]'), ("d", None), ("e", "true"),
    }
