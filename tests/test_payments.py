"""Payment reports against SQL statements of the same result run on DuckDB."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablewright.plans import payment_states as pst
from tablewright.plans import payments as pay
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (pay.current_payment_states, pay.CURRENT_PAYMENT_STATES_SQL),
    (pst.current_payment_states, pay.CURRENT_PAYMENT_STATES_SQL),
    (pay.collapse_redeliveries, pay.COLLAPSE_REDELIVERIES_SQL),
    (pay.daily_distinct_payers, pay.DAILY_DISTINCT_PAYERS_SQL),
    (pay.late_arrival_report, pay.LATE_ARRIVAL_REPORT_SQL),
    (pay.refund_rate_by_method, pay.REFUND_RATE_BY_METHOD_SQL),
    (pay.tag_counts, pay.TAG_COUNTS_SQL),
    (pay.settled_by_method_pivot, pay.SETTLED_BY_METHOD_PIVOT_SQL),
    (pay.payment_mix_cube, pay.PAYMENT_MIX_CUBE_SQL),
    (pay.account_running_balance, pay.ACCOUNT_RUNNING_BALANCE_SQL),
    (pay.payment_amount_outliers, pay.PAYMENT_AMOUNT_OUTLIERS_SQL),
    (pay.account_cohort_retention, pay.ACCOUNT_COHORT_RETENTION_SQL),
    (pay.fx_daily_filled, pay.FX_DAILY_FILLED_SQL),
    (pay.payments_usd_asof, pay.PAYMENTS_USD_ASOF_SQL),
    (pay.monthly_revenue_by_plan, pay.MONTHLY_REVENUE_BY_PLAN_SQL),
    (pay.top_accounts_per_country, pay.TOP_ACCOUNTS_PER_COUNTRY_SQL),
    (pay.table_profile, pay.TABLE_PROFILE_SQL),
    (pay.payment_status_transitions, pay.PAYMENT_STATUS_TRANSITIONS_SQL),
    (pay.daily_active_accounts_by_plan, pay.DAILY_ACTIVE_ACCOUNTS_BY_PLAN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    df = query(spark, base)
    cols, expected = duckdb_rows(base, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, query.__name__)


def test_approx_daily_payers_within_five_percent(spark, sf001):
    est = {r.pay_date: r.n_payers_est for r in pay.approx_daily_payers(spark, sf001).collect()}
    exact = {r.pay_date: r.n_payers for r in pay.daily_distinct_payers(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, day


def test_stratified_sample_is_reproducible_and_sized(spark, sf001):
    a = pay.stratified_payment_sample(spark, sf001)
    b = pay.stratified_payment_sample(spark, sf001).repartition(7)
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))
    states = pay.current_states(spark.read.parquet(f"{sf001}/payments.parquet"))
    strata = states.groupBy(F.upper(F.trim("currency")).alias("s")).count().collect()
    got = dict(
        a.groupBy(F.upper(F.trim("currency")).alias("s")).count().rdd.map(tuple).collect()
    )
    f = 0.01
    for row in strata:
        k = got.get(row.s, 0)
        assert abs(k - f * row["count"]) <= 4 * math.sqrt(f * (1 - f) * row["count"]) + 1


def test_metadata_flatten_types(spark):
    # Made-up metadata objects covering wrong types, nesting and invalid JSON.
    rows = [
        (1, '{"order_ref": "A-1", "ip_risk": 0.5, "device": "ios", "shipping": {"country": "DE", "express": true}, "note": null}'),
        (2, '{"order_ref": 12, "ip_risk": "high", "promo": "X", "shipping": "none"}'),
        (3, "{not json"),
        (4, None),
        (5, '{"ip_risk": 3}'),
    ]
    df = spark.createDataFrame(rows, "payment_id long, metadata string")
    got = {r.payment_id: r for r in pay.flatten_payment_metadata(df).collect()}
    assert got[1].order_ref == "A-1" and got[1].ip_risk == 0.5 and got[1].ship_express is True
    assert got[1].ship_country == "DE" and got[1].has_note is True
    assert got[2].order_ref is None and got[2].ip_risk is None and got[2].promo == "X"
    assert got[2].ship_country is None and got[2].has_note is False
    assert all(getattr(got[3], c) is None for c in got[3].__fields__ if c != "payment_id")
    assert got[4].has_note is None
    assert got[5].ip_risk == 3.0


def test_profile_ignores_session_time_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = spark_rows(pay.table_profile(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(shifted, key=repr) == sorted(spark_rows(pay.table_profile(spark, sf001)), key=repr)


def test_state_merge_is_idempotent_and_ignores_stale_states(spark, tmp_path):
    # Made-up state records of one payment: pending, settled, then a late stale pending copy.
    import datetime as dt

    t0 = dt.datetime(2026, 2, 1, 12, 0, 0)
    schema = (
        "payment_id long, account_id long, amount decimal(18,2), currency string, method string, "
        "status string, created_at timestamp, updated_at timestamp, ingested_at timestamp"
    )

    def rows(*items):
        from decimal import Decimal

        return spark.createDataFrame(
            [(7, 1, Decimal("3.00"), "USD", "card", st, t0, t0 + dt.timedelta(minutes=u), t0 + dt.timedelta(minutes=i))
             for st, u, i in items],
            schema,
        )

    root = str(tmp_path / "states")
    pst.merge_payment_rows(spark, root, rows(("pending", 0, 1)))
    pst.merge_payment_rows(spark, root, rows(("settled", 5, 6)))
    after = spark_rows(pst.merge_payment_rows(spark, root, rows(("pending", 0, 90))))
    assert [(r[5], r[9]) for r in after] == [("settled", 2)]
    assert after[0][8] == t0 + dt.timedelta(minutes=1)
    again = spark_rows(pst.merge_payment_rows(spark, root, rows(("pending", 0, 90))))
    assert again == after
