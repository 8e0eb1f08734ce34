"""Payment reporting: current states, daily and monthly rollups, FX conversion.

``payments`` holds one row per payment state and re-delivery.  Most reports
first reduce it to *current states* - per payment the row with the greatest
``updated_at``, then the greatest ``ingested_at`` - a shuffle on the
near-unique ``payment_id`` with a group limit before the exchange.

Reports then aggregate with partial (map-side) aggregation, so hot accounts
and currencies (the marketplace account, USD) are combined before any
shuffle.  Calendar fields are taken in UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.clean import currency_code
from tablewright.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    utc_date,
    utc_month,
)
from tablewright.operators.asof import asof_daily_lookup, fill_daily
from tablewright.operators.latest import first_per_key
from tablewright.operators.prefix import running_sums
from tablewright.operators.spread import tasks_for
from tablewright.sources.scan import read_table

PAYMENT_COLUMNS = [
    "payment_id", "account_id", "amount", "currency", "method", "status",
    "created_at", "updated_at", "ingested_at", "card_country", "metadata", "tags", "disputed",
]

# Current state of each payment, shared by the SQL statements below.
CURRENT_STATES_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id
                                 ORDER BY updated_at DESC, ingested_at DESC) AS rn
    FROM payments) WHERE rn = 1)
"""


def current_states(payments: DataFrame) -> DataFrame:
    """Per payment the row with greatest ``updated_at``, then ``ingested_at``."""
    return first_per_key(
        payments, ["payment_id"], [F.col("updated_at").desc(), F.col("ingested_at").desc()]
    )


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_states(read_table(spark, base_dir, "payments"))


CURRENT_PAYMENT_STATES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id
                               ORDER BY updated_at DESC, ingested_at DESC) AS rn,
         min(ingested_at) OVER (PARTITION BY payment_id) AS first_seen_at
  FROM payments),
states AS (SELECT payment_id, CAST(count(DISTINCT updated_at) AS INT) AS n_states
           FROM payments GROUP BY payment_id)
SELECT r.payment_id, account_id, amount, currency, method, status, created_at, updated_at,
       first_seen_at, n_states
FROM ranked r JOIN states s USING (payment_id) WHERE rn = 1
"""


def current_payment_states_of(payments: DataFrame) -> DataFrame:
    """One row per payment: its latest state, first arrival and state count.

    One shuffle on ``payment_id``: all window functions share the partitioning
    and the sort by (``updated_at`` desc, ``ingested_at`` desc).
    """
    by_payment = Window.partitionBy("payment_id")
    latest_first = by_payment.orderBy(F.col("updated_at").desc(), F.col("ingested_at").desc())
    by_state = by_payment.orderBy(F.col("updated_at").desc())
    ranked = payments.select(
        "payment_id", "account_id", "amount", "currency", "method", "status",
        "created_at", "updated_at",
        F.row_number().over(latest_first).alias("__rn"),
        F.min("ingested_at").over(by_payment).alias("first_seen_at"),
        F.dense_rank().over(by_state).alias("__state_rank"),
    )
    states = ranked.withColumn(
        "n_states", F.max("__state_rank").over(by_payment).cast("int")
    )
    return states.where(F.col("__rn") == 1).drop("__rn", "__state_rank")


def current_payment_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state payments table computed from all stored state records."""
    return current_payment_states_of(read_table(spark, base_dir, "payments"))


COLLAPSE_REDELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id, updated_at ORDER BY ingested_at) AS rn,
         count(*) OVER (PARTITION BY payment_id, updated_at) AS n_deliveries
  FROM payments) WHERE rn = 1
"""


def collapse_redeliveries_of(payments: DataFrame) -> DataFrame:
    """One row per (payment, state): first arrival plus its delivery count."""
    key = Window.partitionBy("payment_id", "updated_at")
    cols = [c for c in payments.columns if c != "n_deliveries"]
    return (
        payments.select(
            *cols,
            F.row_number().over(key.orderBy(F.col("ingested_at").asc())).alias("__rn"),
            F.count(F.lit(1)).over(key).alias("n_deliveries"),
        )
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def collapse_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove repeated deliveries of payment state records."""
    return collapse_redeliveries_of(read_table(spark, base_dir, "payments"))


DAILY_DISTINCT_PAYERS_SQL = """
SELECT CAST(created_at AS DATE) AS pay_date, count(DISTINCT account_id) AS n_payers,
       count(DISTINCT payment_id) AS n_payments
FROM payments GROUP BY 1
"""


def daily_distinct_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct paying accounts and payments per UTC day."""
    payments = read_table(spark, base_dir, "payments")
    return payments.groupBy(utc_date("created_at").alias("pay_date")).agg(
        F.count_distinct("account_id").alias("n_payers"),
        F.count_distinct("payment_id").alias("n_payments"),
    )


def approx_daily_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct paying accounts per day from a HyperLogLog++ sketch.

    Sketches are built per partition and merged, so memory per group is fixed
    (a few KB) and the result does not depend on how rows are split.  A 1%
    relative standard deviation keeps each day well within 5% of exact.
    """
    payments = read_table(spark, base_dir, "payments")
    return payments.groupBy(utc_date("created_at").alias("pay_date")).agg(
        F.approx_count_distinct("account_id", rsd=0.01).cast("double").alias("n_payers_est")
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT CAST(updated_at AS DATE) AS day,
         epoch_us(ingested_at) - epoch_us(updated_at) AS delay_us
  FROM payments)
SELECT day,
       CASE WHEN delay_us <= 300000000 THEN 'on_time'
            WHEN delay_us <= 3600000000 THEN 'minutes'
            WHEN delay_us <= 86400000000 THEN 'hours' ELSE 'days' END AS bucket,
       count(*) AS n_rows, CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per UTC day of ``updated_at`` and lateness bucket, with worst delay."""
    payments = read_table(spark, base_dir, "payments")
    delay = micros_between("updated_at", "ingested_at")
    bucket = (
        F.when(delay <= 5 * 60 * MICROS_PER_SECOND, "on_time")
        .when(delay <= MICROS_PER_HOUR, "minutes")
        .when(delay <= 24 * MICROS_PER_HOUR, "hours")
        .otherwise("days")
    )
    return (
        payments.select(utc_date("updated_at").alias("day"), bucket.alias("bucket"), delay.alias("__d"))
        .groupBy("day", "bucket")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.floor(F.max("__d") / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_delay_seconds"),
        )
    )


REFUND_RATE_BY_METHOD_SQL = f"""
WITH {CURRENT_STATES_CTE}
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, method,
       count(*) FILTER (WHERE status = 'settled') AS n_settled,
       count(*) FILTER (WHERE status = 'refunded') AS n_refunded,
       count(*) FILTER (WHERE status = 'refunded') * 1.0 / count(*) AS refund_rate
FROM cur WHERE status IN ('settled', 'refunded') GROUP BY 1, 2
"""


def refund_rate_by_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly refund rate per payment method over current states."""
    cur = _current(spark, base_dir).where(F.col("status").isin("settled", "refunded"))
    counts = cur.groupBy(utc_month("created_at").alias("month"), "method").agg(
        F.count(F.when(F.col("status") == "settled", 1)).alias("n_settled"),
        F.count(F.when(F.col("status") == "refunded", 1)).alias("n_refunded"),
    )
    return counts.withColumn(
        "refund_rate",
        F.col("n_refunded").cast("double") / (F.col("n_settled") + F.col("n_refunded")).cast("double"),
    )


TAG_COUNTS_SQL = f"""
WITH {CURRENT_STATES_CTE},
t AS (SELECT payment_id, unnest(tags) AS tag FROM cur)
SELECT tag, count(DISTINCT payment_id) AS n_payments, count(*) AS n_uses
FROM t WHERE tag IS NOT NULL GROUP BY tag
"""


def tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and uses per tag over current states.

    Counted per (payment, tag) first, then per tag - two partial
    aggregations and no distinct-count expansion.
    """
    tags = (
        _current(spark, base_dir)
        .select("payment_id", F.explode("tags").alias("tag"))
        .where(F.col("tag").isNotNull())
    )
    per_payment = tags.groupBy("payment_id", "tag").agg(F.count(F.lit(1)).alias("__uses"))
    return per_payment.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("__uses").cast("long").alias("n_uses")
    )


PAYMENT_METHODS = ["card", "bank_transfer", "wallet", "voucher"]

SETTLED_BY_METHOD_PIVOT_SQL = f"""
WITH {CURRENT_STATES_CTE}
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(*) FILTER (WHERE method = 'card') AS card,
       count(*) FILTER (WHERE method = 'bank_transfer') AS bank_transfer,
       count(*) FILTER (WHERE method = 'wallet') AS wallet,
       count(*) FILTER (WHERE method = 'voucher') AS voucher
FROM cur WHERE status = 'settled' GROUP BY 1
"""


def settled_by_method_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled payments per month with one count column per method.

    The pivot values are listed, so Spark needs no extra job to find them.
    """
    settled = _current(spark, base_dir).where(F.col("status") == "settled")
    pivoted = (
        settled.groupBy(utc_month("created_at").alias("month"))
        .pivot("method", PAYMENT_METHODS)
        .agg(F.count(F.lit(1)))
    )
    return pivoted.select(
        "month", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in PAYMENT_METHODS]
    )


PAYMENT_MIX_CUBE_SQL = f"""
WITH {CURRENT_STATES_CTE}
SELECT upper(trim(currency)) AS currency, method, status,
       CAST(grouping(upper(trim(currency)), method, status) AS INT) AS gid,
       count(*) AS n_payments, count(DISTINCT account_id) AS n_accounts
FROM cur GROUP BY CUBE (upper(trim(currency)), method, status)
"""


def payment_mix_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and distinct accounts over every subset of currency, method, status."""
    payments = read_table(spark, base_dir, "payments")
    tasks = tasks_for(payments)
    cur = current_states(payments.repartition(tasks, "payment_id")).withColumn("currency", currency_code("currency"))
    # Every row counts in eight subsets, so each account's payments are added up first.
    per_account = cur.groupBy("currency", "method", "status", "account_id").agg(F.count(F.lit(1)).alias("n"))
    return per_account.repartition(tasks, "account_id").cube("currency", "method", "status").agg(
        F.grouping_id().cast("int").alias("gid"),
        F.sum("n").alias("n_payments"),
        F.count_distinct("account_id").alias("n_accounts"),
    ).select("currency", "method", "status", "gid", "n_payments", "n_accounts")


ACCOUNT_RUNNING_BALANCE_SQL = f"""
WITH {CURRENT_STATES_CTE}
SELECT account_id, upper(trim(currency)) AS currency, payment_id, created_at, amount,
       row_number() OVER w AS seq,
       CAST(sum(amount) OVER w AS DECIMAL(28,2)) AS running_total
FROM cur WHERE status IN ('settled', 'refunded') AND account_id IS NOT NULL
WINDOW w AS (PARTITION BY account_id, upper(trim(currency)) ORDER BY created_at, payment_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def account_running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running settled-minus-refunded total per account and currency.

    Groups are cut into UTC days so the marketplace account is spread over
    many tasks; day totals carry the running sum across days.
    """
    cur = (
        _current(spark, base_dir)
        .where(F.col("status").isin("settled", "refunded") & F.col("account_id").isNotNull())
        .select(
            "account_id",
            currency_code("currency").alias("currency"),
            "payment_id",
            "created_at",
            "amount",
            utc_date("created_at").alias("__day"),
        )
    )
    out = running_sums(
        cur,
        ["account_id", "currency"],
        [F.col("created_at").asc(), F.col("payment_id").asc()],
        "__day",
        {"seq": F.lit(1).cast("long"), "running_total": F.col("amount").cast("decimal(28,2)")},
    )
    return out.select(
        "account_id", "currency", "payment_id", "created_at", "amount",
        F.col("seq").cast("long").alias("seq"),
        F.col("running_total").cast("decimal(28,2)").alias("running_total"),
    )


PAYMENT_AMOUNT_OUTLIERS_SQL = f"""
WITH {CURRENT_STATES_CTE},
s AS (SELECT payment_id, account_id, upper(trim(currency)) AS currency, amount
      FROM cur WHERE status = 'settled' AND account_id IS NOT NULL),
g AS (SELECT account_id, currency, avg(CAST(amount AS DOUBLE)) AS mean,
             stddev_pop(CAST(amount AS DOUBLE)) AS std, count(*) AS n
      FROM s GROUP BY 1, 2)
SELECT payment_id, s.account_id, s.currency, amount, mean, std,
       (CAST(amount AS DOUBLE) - mean) / std AS z
FROM s JOIN g USING (account_id, currency)
WHERE n >= 20 AND std > 0 AND abs(CAST(amount AS DOUBLE) - mean) > 4 * std
"""


def payment_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled payments more than four standard deviations from their group mean.

    Group statistics come from a partial aggregation; the join back to the
    payments is a shuffle join whose skewed partitions (the marketplace
    account) adaptive execution splits.
    """
    settled = (
        _current(spark, base_dir)
        .where((F.col("status") == "settled") & F.col("account_id").isNotNull())
        .select("payment_id", "account_id", currency_code("currency").alias("currency"), "amount")
    )
    amount = F.col("amount").cast("double")
    stats = (
        settled.groupBy("account_id", "currency")
        .agg(
            F.avg(amount).alias("mean"),
            F.stddev_pop(amount).alias("std"),
            F.count(F.lit(1)).alias("__n"),
        )
        .where((F.col("__n") >= 20) & (F.col("std") > 0))
        .drop("__n")
    )
    joined = settled.join(stats, ["account_id", "currency"])
    return joined.where(F.abs(amount - F.col("mean")) > 4 * F.col("std")).select(
        "payment_id", "account_id", "currency", "amount", "mean", "std",
        ((amount - F.col("mean")) / F.col("std")).alias("z"),
    )


ACCOUNT_COHORT_RETENTION_SQL = f"""
WITH {CURRENT_STATES_CTE},
act AS (SELECT DISTINCT account_id, CAST(date_trunc('month', created_at) AS DATE) AS m
        FROM cur WHERE status = 'settled' AND account_id IS NOT NULL),
coh AS (SELECT account_id, min(m) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, CAST(o AS INT) AS month_offset
         FROM sizes, range(0, 6) t(o)
         WHERE cohort_month + to_months(CAST(o AS INT)) <= DATE '2026-06-01'),
hits AS (SELECT cohort_month,
                CAST(datediff('month', cohort_month, m) AS INT) AS month_offset,
                count(*) AS n_active
         FROM act JOIN coh USING (account_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.month_offset, coalesce(h.n_active, 0) AS n_active, g.cohort_size
FROM grid g LEFT JOIN hits h USING (cohort_month, month_offset)
"""


def account_cohort_retention(
    spark: SparkSession, base_dir: str, last_month: str = "2026-06-01", horizon: int = 5
) -> DataFrame:
    """Accounts active per month after their first settled month, offsets 0-5.

    ``last_month`` is the last complete month of the data; offsets past it
    are not reported.
    """
    active = (
        _current(spark, base_dir)
        .where((F.col("status") == "settled") & F.col("account_id").isNotNull())
        .select("account_id", utc_month("created_at").alias("month"))
        .distinct()
    )
    # An account has at most one row per month here, so the per-account
    # window is small even for the busiest account.
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("account_id")))
    hits = with_cohort.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("n_active"))
    # Every account is active in its cohort month: offset 0 gives the size.
    sizes = hits.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("n_active").alias("cohort_size")
    )
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("month_offset"),
    ).where(F.add_months("cohort_month", F.col("month_offset")) <= F.lit(last_month).cast("date"))
    out = grid.join(hits, ["cohort_month", "month_offset"], "left")
    return out.select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
    )


def _variant_is(v, *kinds: str):
    """True when the variant value's type name starts with one of ``kinds``."""
    name = F.schema_of_variant(v)
    cond = F.lit(False)
    for k in kinds:
        cond = cond | name.startswith(k)
    return v.isNotNull() & cond


_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")


def flatten_payment_metadata(df: DataFrame) -> DataFrame:
    """Typed columns from the JSON ``metadata`` object of each row.

    The text is parsed once into a variant; each field keeps its value only
    when the JSON type matches (text, number or boolean).  NULL or invalid
    metadata gives NULL in every column.
    """
    v = F.try_parse_json("metadata")
    staged = df.select("payment_id", v.alias("__v"))
    obj = _variant_is(F.col("__v"), "OBJECT")

    def field(path: str):
        return F.try_variant_get(F.col("__v"), path, "variant")

    def text(path: str):
        f = field(path)
        return F.when(obj & _variant_is(f, "STRING"), F.try_variant_get(F.col("__v"), path, "string"))

    def number(path: str):
        f = field(path)
        return F.when(obj & _variant_is(f, *_NUMBER_KINDS), F.try_variant_get(F.col("__v"), path, "double"))

    def boolean(path: str):
        f = field(path)
        return F.when(obj & _variant_is(f, "BOOLEAN"), F.try_variant_get(F.col("__v"), path, "boolean"))

    shipping_is_object = _variant_is(field("$.shipping"), "OBJECT")
    return staged.select(
        "payment_id",
        text("$.order_ref").alias("order_ref"),
        number("$.ip_risk").alias("ip_risk"),
        text("$.device").alias("device"),
        text("$.promo").alias("promo"),
        F.when(shipping_is_object, text("$.shipping.country")).alias("ship_country"),
        F.when(shipping_is_object, boolean("$.shipping.express")).alias("ship_express"),
        F.when(obj, field("$.note").isNotNull()).alias("has_note"),
    )


def payment_metadata_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed metadata columns per current payment state."""
    return flatten_payment_metadata(_current(spark, base_dir))


FX_DAILY_FILLED_SQL = """
WITH b AS (SELECT currency, min(rate_date) AS first_date FROM fx_rates GROUP BY 1),
days AS (SELECT currency, CAST(unnest(generate_series(first_date, DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT d.currency, d.day, f.usd_per_unit, f.rate_date AS source_date, f.rate_date <> d.day AS filled
FROM days d ASOF JOIN fx_rates f ON d.currency = f.currency AND d.day >= f.rate_date
"""


def fx_daily_filled(spark: SparkSession, base_dir: str, end_date: str = "2026-06-30") -> DataFrame:
    """One FX rate per currency and calendar day, carried over gaps."""
    filled = fill_daily(
        read_table(spark, base_dir, "fx_rates"), "currency", "rate_date", ["usd_per_unit"], end_date
    )
    return filled.select(
        "currency",
        "day",
        "usd_per_unit",
        "source_date",
        (F.col("source_date") != F.col("day")).alias("filled"),
    )


def with_usd_amount(facts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``currency`` (cleaned), ``rate_date``, ``usd_per_unit`` and ``amount_usd``.

    The rate is the latest published on or before the UTC creation day;
    the product is rounded half away from zero to cents.
    """
    staged = facts.withColumn("currency", currency_code("currency"))
    joined = asof_daily_lookup(
        staged, F.col("currency"), utc_date("created_at"), fx_rates, "currency", "rate_date",
        ["usd_per_unit"],
    )
    return joined.withColumn(
        "amount_usd", F.round(F.col("amount") * F.col("usd_per_unit"), 2).cast("decimal(38,2)")
    )


PAYMENTS_USD_ASOF_SQL = f"""
WITH {CURRENT_STATES_CTE},
c AS (SELECT payment_id, upper(trim(currency)) AS currency, amount, CAST(created_at AS DATE) AS d FROM cur)
SELECT c.payment_id, c.currency, c.amount, f.rate_date, f.usd_per_unit,
       CAST(round(c.amount * f.usd_per_unit, 2) AS DECIMAL(38,2)) AS amount_usd
FROM c ASOF LEFT JOIN fx_rates f ON c.currency = f.currency AND c.d >= f.rate_date
"""


def payments_usd_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current payment states converted to US dollars at the creation day's rate."""
    cur = _current(spark, base_dir).select("payment_id", "currency", "amount", "created_at")
    out = with_usd_amount(cur, read_table(spark, base_dir, "fx_rates"))
    return out.select("payment_id", "currency", "amount", "rate_date", "usd_per_unit", "amount_usd")


MONTHLY_REVENUE_BY_PLAN_SQL = f"""
WITH {CURRENT_STATES_CTE},
c AS (SELECT payment_id, account_id, upper(trim(currency)) AS currency, amount,
             CAST(created_at AS DATE) AS d FROM cur WHERE status = 'settled'),
u AS (SELECT c.*, CAST(round(c.amount * f.usd_per_unit, 2) AS DECIMAL(38,2)) AS amount_usd
      FROM c ASOF LEFT JOIN fx_rates f ON c.currency = f.currency AND c.d >= f.rate_date)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, a.plan, count(*) AS n_payments,
       CAST(sum(amount_usd) AS DECIMAL(38,2)) AS revenue_usd,
       count(*) FILTER (WHERE amount_usd IS NULL) AS n_unpriced
FROM u LEFT JOIN accounts a ON u.account_id = a.account_id
GROUP BY 1, 2
"""


def monthly_revenue_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled revenue in US dollars per month and account plan.

    Payments are summed per (account, month) before the join to the
    accounts, so the join and its shuffle see one row per active account and
    month rather than one per payment.
    """
    settled = _current(spark, base_dir).where(F.col("status") == "settled").select(
        "account_id", "currency", "amount", "created_at"
    )
    priced = with_usd_amount(settled, read_table(spark, base_dir, "fx_rates"))
    per_account = priced.groupBy("account_id", utc_month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("amount_usd").alias("__usd"),
        F.count(F.when(F.col("amount_usd").isNull(), 1)).alias("__unpriced"),
    )
    plans = read_table(spark, base_dir, "accounts").select(
        F.col("account_id").alias("__aid"), "plan"
    )
    joined = per_account.join(plans, per_account["account_id"] == plans["__aid"], "left")
    return joined.groupBy("month", "plan").agg(
        F.sum("__n").cast("long").alias("n_payments"),
        F.sum("__usd").cast("decimal(38,2)").alias("revenue_usd"),
        F.sum("__unpriced").cast("long").alias("n_unpriced"),
    )


TOP_ACCOUNTS_PER_COUNTRY_SQL = f"""
WITH {CURRENT_STATES_CTE},
n AS (SELECT account_id, count(*) AS n_settled FROM cur WHERE status = 'settled' GROUP BY 1),
r AS (SELECT a.country, n.account_id, n.n_settled,
             row_number() OVER (PARTITION BY a.country ORDER BY n.n_settled DESC, n.account_id) AS rank
      FROM n JOIN accounts a ON a.account_id = n.account_id)
SELECT country, CAST(rank AS INT) AS rank, account_id, n_settled FROM r WHERE rank <= 5
"""


def top_accounts_per_country(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` accounts with most settled payments in each account country.

    A rank filter over the country window lets Spark keep only the top
    ``k`` rows per country in each task before the shuffle.
    """
    counts = (
        _current(spark, base_dir)
        .where(F.col("status") == "settled")
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_settled"))
    )
    accounts = read_table(spark, base_dir, "accounts").select("account_id", "country")
    ranked = counts.join(accounts, "account_id").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("country").orderBy(F.col("n_settled").desc(), F.col("account_id").asc())
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "country", F.col("rank").cast("int").alias("rank"), "account_id", "n_settled"
    )


def stratified_sample_of(states: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample at ``fraction`` within each currency stratum.

    Each payment is kept when a seeded hash of its id falls below the
    fraction, so the sample is reproducible, independent of partitioning and
    needs no shuffle; every stratum is sampled at the same rate.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("payment_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return states.where(u < F.lit(fraction))


def stratified_payment_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 1% sample of current payment states per currency."""
    sample = stratified_sample_of(_current(spark, base_dir), 0.01, 17)
    return sample.select(
        "payment_id", "account_id", "amount", "currency", "method", "status", "created_at"
    )


# ------------------------------------------------------------------ profile


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values, min and max as text.

    Each column is profiled by its own aggregation over a scan of that column
    alone (Parquet reads only the column), with a single distinct count, so
    Spark needs no row expansion; the per-column results are unioned into
    one job.  Lists are compared whole for distinctness and get no minimum
    or maximum.
    """
    parts = []
    for c, t in df.dtypes:
        nested = t.startswith(("array", "map", "struct"))
        one = df.select(F.col(c).alias("v"))
        lo = F.lit(None).cast("string") if nested else _as_text_after(F.min("v"), t)
        hi = F.lit(None).cast("string") if nested else _as_text_after(F.max("v"), t)
        parts.append(
            one.agg(
                F.count(F.lit(1)).alias("n_rows"),
                (F.count(F.lit(1)) - F.count("v")).alias("n_nulls"),
                F.count_distinct("v").cast("long").alias("n_distinct"),
                lo.alias("min_value"),
                hi.alias("max_value"),
            ).select(F.lit(c).alias("column_name"), "*")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _as_text_after(value, dtype: str):
    if dtype == "timestamp":
        return F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if dtype == "timestamp_ntz":
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile of the payments table."""
    return column_profile(read_table(spark, base_dir, "payments"))


def _profile_sql_part(column: str, kind: str) -> str:
    if kind == "list":
        lo = hi = "NULL::VARCHAR"
    elif kind == "timestamp":
        lo = f"strftime(min({column}), '%Y-%m-%d %H:%M:%S.%f')"
        hi = f"strftime(max({column}), '%Y-%m-%d %H:%M:%S.%f')"
    else:
        lo, hi = f"CAST(min({column}) AS VARCHAR)", f"CAST(max({column}) AS VARCHAR)"
    return (
        f"SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_nulls, "
        f"count(DISTINCT {column}) AS n_distinct, {lo} AS min_value, {hi} AS max_value FROM payments"
    )


# Column profile of payments: one SELECT per column, by column kind.
TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql_part(c, k)
    for c, k in [
        ("payment_id", "value"), ("account_id", "value"), ("amount", "value"),
        ("currency", "value"), ("method", "value"), ("status", "value"),
        ("created_at", "timestamp"), ("updated_at", "timestamp"), ("ingested_at", "timestamp"),
        ("card_country", "value"), ("metadata", "value"), ("tags", "list"), ("disputed", "value"),
    ]
)


# ------------------------------------------------------------- transitions

PAYMENT_STATUS_TRANSITIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (payment_id, updated_at) payment_id, updated_at, status, method, created_at
           FROM payments ORDER BY payment_id, updated_at, ingested_at),
t AS (SELECT payment_id, method, created_at, status AS to_status, updated_at,
             lag(status) OVER (PARTITION BY payment_id ORDER BY updated_at) AS from_status,
             lag(updated_at) OVER (PARTITION BY payment_id ORDER BY updated_at) AS prev_at
      FROM s)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, method, from_status, to_status,
       count(*) AS n_transitions,
       avg((epoch_us(updated_at) - epoch_us(prev_at)) / 1e6) AS avg_seconds
FROM t WHERE from_status IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def payment_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How payments move between states: transitions per month and method, with mean delay.

    Re-deliveries are collapsed to one row per (payment, state); each state
    is paired with the payment's previous state.  The window is per payment,
    a handful of rows even for the busiest account.
    """
    payments = read_table(spark, base_dir, "payments")
    states = first_per_key(
        payments.select("payment_id", "updated_at", "status", "method", "created_at", "ingested_at"),
        ["payment_id", "updated_at"],
        [F.col("ingested_at").asc()],
    )
    by_payment = Window.partitionBy("payment_id").orderBy("updated_at")
    steps = states.select(
        "method",
        "created_at",
        F.lag("status").over(by_payment).alias("from_status"),
        F.col("status").alias("to_status"),
        seconds_between(F.lag("updated_at").over(by_payment), F.col("updated_at")).alias("__wait"),
    ).where(F.col("from_status").isNotNull())
    return steps.groupBy(utc_month("created_at").alias("month"), "method", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.avg("__wait").alias("avg_seconds")
    )


DAILY_ACTIVE_ACCOUNTS_BY_PLAN_SQL = f"""
WITH {CURRENT_STATES_CTE},
d AS (SELECT DISTINCT account_id, CAST(created_at AS DATE) AS day
      FROM cur WHERE status = 'settled' AND account_id IS NOT NULL)
SELECT d.day, a.plan, count(*) AS n_accounts
FROM d LEFT JOIN accounts a ON a.account_id = d.account_id
GROUP BY 1, 2
"""


def daily_active_accounts_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with a settled payment per UTC day and account plan.

    Payments are reduced to distinct (account, day) pairs before the join
    to the accounts, so the join sees one row per active account and day;
    accounts missing from the master fall in plan NULL.
    """
    active = (
        _current(spark, base_dir)
        .where((F.col("status") == "settled") & F.col("account_id").isNotNull())
        .select("account_id", utc_date("created_at").alias("day"))
        .distinct()
    )
    plans = read_table(spark, base_dir, "accounts").select(F.col("account_id").alias("__aid"), "plan")
    joined = active.join(plans, active["account_id"] == plans["__aid"], "left")
    return joined.groupBy("day", "plan").agg(F.count(F.lit(1)).alias("n_accounts"))
