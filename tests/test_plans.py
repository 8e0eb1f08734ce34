"""Physical plans: pushdown, pruning, no cartesian products or row-at-a-time Python,
and results that do not depend on how the input files are split."""

from __future__ import annotations

import os

import pytest

from tablewright.plans import accounts, core, payments, statements
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

BATCH_QUERIES = [
    core.join_star, core.join_outer, core.join_semi_anti, core.agg_group, core.agg_rollup,
    core.window_analytic, core.top_k, core.set_ops, core.scalar_exprs, core.filter_project,
    payments.current_payment_states, payments.collapse_redeliveries, payments.tag_counts,
    payments.payment_mix_cube, payments.account_running_balance, payments.payment_amount_outliers,
    payments.account_cohort_retention, payments.payments_usd_asof, payments.monthly_revenue_by_plan,
    payments.top_accounts_per_country, payments.table_profile, payments.payment_metadata_flatten,
    accounts.snapshot_diff, accounts.account_history_scd2, accounts.referential_integrity_check,
    accounts.normalize_account_contacts,
    statements.warehouse_usage_daily, statements.statement_fingerprints, statements.user_sessions,
    statements.warehouse_peak_concurrency, statements.statement_duration_percentiles,
    statements.table_reference_counts, statements.parameter_usage, statements.user_busy_share,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_cartesian_or_row_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad
    # Spark can't compose accents and spells JSON numbers anew, so these read each text in Python, once.
    in_python = (accounts.normalize_account_contacts, core.scalar_exprs, statements.parameter_usage)
    assert plan.count("ArrowEvalPython") == (query in in_python)


def test_flagship_pushes_filter_and_prunes_columns(spark, sf001):
    text = core.join_star(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "EqualTo(o_orderstatus,F)" in text
    assert "ReadSchema: struct<l_orderkey:bigint,l_extendedprice:double,l_discount:double>" in text


def test_current_states_limit_rows_before_the_shuffle(spark, sf001):
    plan = _plan(payments.tag_counts(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The sf0.01 tables rewritten as seven files each, rows shuffled."""
    root = tmp_path_factory.mktemp("split")
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            df = spark.read.parquet(f"{sf001}/{f}")
            df.repartition(7).write.parquet(str(root / f))
    return str(root)


SQL_CASES = [
    (core.window_analytic, core.WINDOW_ANALYTIC_SQL),
    (core.join_star, core.JOIN_STAR_SQL),
    (payments.current_payment_states, payments.CURRENT_PAYMENT_STATES_SQL),
    (payments.account_running_balance, payments.ACCOUNT_RUNNING_BALANCE_SQL),
    (payments.monthly_revenue_by_plan, payments.MONTHLY_REVENUE_BY_PLAN_SQL),
    (payments.account_cohort_retention, payments.ACCOUNT_COHORT_RETENTION_SQL),
    (payments.table_profile, payments.TABLE_PROFILE_SQL),
    (accounts.apply_account_changes, accounts.APPLY_ACCOUNT_CHANGES_SQL),
    (accounts.account_history_scd2, accounts.ACCOUNT_HISTORY_SCD2_SQL),
    (statements.user_sessions, statements.USER_SESSIONS_SQL),
    (statements.statement_duration_percentiles, statements.STATEMENT_DURATION_PERCENTILES_SQL),
    (statements.warehouse_usage_daily, statements.WAREHOUSE_USAGE_DAILY_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_results_do_not_depend_on_file_split(spark, split_tables, query, sql):
    cols, want = duckdb_rows(split_tables, sql)
    assert_same_rows(spark_rows(query(spark, split_tables)), want, query.__name__)
