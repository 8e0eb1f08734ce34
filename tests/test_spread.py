"""Jobs that hold their share of the rows in memory get more tasks for more rows."""

from __future__ import annotations

import pytest

from tablewright.operators import spread
from tablewright.plans import core, payments


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_semi_and_anti_join_are_dealt_by_the_rows(spark, tmp_path, small_tasks):
    spark.range(500).selectExpr("id o_orderkey").write.parquet(f"{tmp_path}/orders.parquet")
    spark.range(1000).selectExpr("id * 2 % 600 l_orderkey").write.parquet(f"{tmp_path}/lineitem.parquet")
    tagged = core.join_semi_anti(spark, str(tmp_path))
    assert "RepartitionByExpression [o_orderkey" in _plan(tagged) and ", 50" in _plan(tagged)
    assert {r.o_orderkey: r.has_lines for r in tagged.collect()} == {i: i % 2 == 0 for i in range(500)}


def test_distinct_accounts_are_dealt_by_the_rows(spark, tmp_path, small_tasks):
    spark.range(1000).selectExpr(
        "id payment_id", "id % 7 account_id", "' eur' currency", "if(id % 2 = 0, 'card', 'wallet') method",
        "'settled' status", "timestamp_seconds(id) updated_at", "timestamp_seconds(id) ingested_at",
    ).write.parquet(f"{tmp_path}/payments.parquet")
    cube = payments.payment_mix_cube(spark, str(tmp_path))
    assert any("RepartitionByExpression [account_id" in x and ", 50" in x for x in _plan(cube).splitlines())
    got = {(r.method, r.gid): (r.n_payments, r.n_accounts) for r in cube.collect()}
    assert got[None, 7] == (1000, 7) and got["card", 0] == (500, 7) and len(got) == 12
