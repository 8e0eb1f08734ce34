"""Relational queries against their SQL statement run on DuckDB."""

from __future__ import annotations

import pytest

from tablewright.plans import core
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (core.join_star, core.JOIN_STAR_SQL),
    (core.scan_orders, core.SCAN_TABLE_SQL),
    (core.filter_project, core.FILTER_PROJECT_SQL),
    (core.join_outer, core.JOIN_OUTER_SQL),
    (core.join_semi_anti, core.JOIN_SEMI_ANTI_SQL),
    (core.agg_group, core.AGG_GROUP_SQL),
    (core.agg_rollup, core.AGG_ROLLUP_SQL),
    (core.window_analytic, core.WINDOW_ANALYTIC_SQL),
    (core.top_k, core.TOP_K_SQL),
    (core.set_ops, core.SET_OPS_SQL),
    (core.scalar_exprs, core.SCALAR_EXPRS_SQL),
    (core.sql_params_orders, core.SQL_PARAMS_SQL),
    (core.update_orders, core.UPDATE_WHERE_SQL),
    (core.delete_orders, core.DELETE_WHERE_SQL),
    (core.upsert_orders, core.MERGE_UPSERT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    df = query(spark, sf001)
    cols, expected = duckdb_rows(sf001, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, query.__name__)


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    for query, sql in CASES:
        df = query(spark, odd)
        cols, expected = duckdb_rows(odd, sql)
        assert_same_rows(spark_rows(df), expected, query.__name__)


def test_window_analytic_across_days_matches_plain_window(spark, tmp_path):
    # Made-up events: one busy user over several days, NULL times and values, a day with one row.
    import datetime as dt

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = []
    base = dt.datetime(2024, 1, 1, 23, 0, 0)
    for i in range(40):
        ts = None if i % 13 == 0 else base + dt.timedelta(hours=5 * i)
        value = None if i % 7 == 0 else float((i * 37) % 11)
        rows.append((i, ts, 1, ["view", "click", None][i % 3], value, "{}"))
    rows.append((100, base + dt.timedelta(days=30), 2, "view", 1.0, "{}"))
    rows.append((101, base + dt.timedelta(days=30), None, "view", 2.0, "{}"))
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "events.parquet"))
    got = sorted(spark_rows(core.window_analytic(spark, str(tmp_path))), key=repr)
    events = spark.read.parquet(str(tmp_path / "events.parquet"))
    order = [F.col(c).asc_nulls_first() for c in ("ts", "event_id", "event_type", "value", "props")]
    w = Window.partitionBy("user_id").orderBy(*order)
    want = events.select(
        "event_id", "user_id", "ts", F.row_number().over(w).cast("int"),
        F.lag("event_type").over(w), F.max("value").over(w.rowsBetween(-2, 0)),
    )
    assert got == sorted(spark_rows(want), key=repr)


def test_json_key_keeps_its_spelling_and_needs_one_object(spark, tmp_path):
    # Made-up property texts, most of them broken on purpose.
    cases = {
        '{"k": 1.50}': "1.50",
        '{"k":1e3, "other": {"k": 2}}': "1e3",
        ' {"k":"a}]"} ': "a}]",
        '{"k":1} junk': None,
        '{"k":1}} junk': None,
        '{"k":1}] junk': None,
        '{"k":1}, {"k":2}': None,
        '{"k":1}, "w":2': None,
        "{'k':1}": None,
        '{"a":{"k":1.50},"k":1.5}': "1.5",
        '{"a":{"k":2.0},"k":"2"}': "2",
        '{"k":{"b":[1.0,true,null,"x"]}}': '{"b":[1.0,true,null,"x"]}',
        '{"k":NaN}': None,
        '{"k":1,"a":Infinity}': None,
        '{"k":"a\\ud800b"}': "a\ufffdb",
        '{"k":1': None,
        '{"other":1}': None,
        "": None,
        None: None,
    }
    rows = [(i, "2026-01-01 00:00:00", "view", 1.5, props) for i, props in enumerate(cases)]
    events = spark.createDataFrame(rows, "event_id long, ts string, event_type string, value double, props string")
    events.withColumn("ts", events["ts"].cast("timestamp")).write.parquet(f"{tmp_path}/events.parquet")
    found = {r["event_id"]: r["k"] for r in core.scalar_exprs(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
