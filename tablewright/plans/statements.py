"""Warehouse statement log analytics: usage, run times, fingerprints, lineage.

The log repeats some statements exactly (same ``statement_id``); every report
counts a statement once, by first dropping the repeated rows - a hash
aggregation with partial aggregation before the shuffle.  The loading service sends a tenth of
all statements and there are few warehouses, so per-user and per-warehouse
orderings are cut into daily chunks (see :mod:`tablewright.operators.prefix`)
instead of sorting one user or warehouse in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.jsontext import json_members
from tablewright.functions.sqltext import referenced_tables, sql_fingerprint, write_target
from tablewright.functions.time import (
    MICROS_PER_DAY,
    micros_between,
    seconds_between,
    utc_date,
    utc_hour,
    utc_month,
)
from tablewright.operators.graph import transitive_closure
from tablewright.operators.latest import drop_repeated_rows
from tablewright.operators.prefix import chunk_offsets, running_sums
from tablewright.operators.quantiles import exact_quantiles
from tablewright.session import checkpointed
from tablewright.sources.scan import read_table

STATEMENTS_ONCE_CTE = "st AS (SELECT DISTINCT ON (statement_id) * FROM statements)"


def statements_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The statement log with repeated deliveries removed.

    Rows equal in ``statement_id`` are full copies, so dropping repeated
    rows keeps each statement once.
    """
    return drop_repeated_rows(read_table(spark, base_dir, "statements"), ["statement_id"])


def _run_seconds():
    return seconds_between("started_at", "ended_at")


WAREHOUSE_USAGE_DAILY_SQL = f"""
WITH {STATEMENTS_ONCE_CTE}
SELECT st.warehouse_id, w.name AS warehouse_name, CAST(submitted_at AS DATE) AS day,
       count(*) AS n_statements,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'CANCELED') AS n_canceled,
       count(DISTINCT user_name) AS n_users,
       coalesce(sum((epoch_us(ended_at) - epoch_us(started_at)) / 1e6), 0) AS busy_seconds,
       CAST(coalesce(sum(bytes_read), 0) AS BIGINT) AS bytes_read
FROM st LEFT JOIN warehouses w ON w.warehouse_id = st.warehouse_id
GROUP BY 1, 2, 3
"""


def warehouse_usage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements, failures, users, busy time and bytes per warehouse and day.

    Aggregated per (warehouse, day) first; the fixed warehouse table is
    joined to the small result.
    """
    st = statements_once(spark, base_dir)
    usage = st.groupBy("warehouse_id", utc_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("n_failed"),
        F.count(F.when(F.col("status") == "CANCELED", 1)).alias("n_canceled"),
        F.count_distinct("user_name").alias("n_users"),
        F.coalesce(F.sum(_run_seconds()), F.lit(0.0)).alias("busy_seconds"),
        F.coalesce(F.sum("bytes_read"), F.lit(0)).cast("long").alias("bytes_read"),
    )
    names = read_table(spark, base_dir, "warehouses").select(
        F.col("warehouse_id").alias("__wid"), F.col("name").alias("warehouse_name")
    )
    out = usage.join(names, usage["warehouse_id"] == names["__wid"], "left")
    return out.select(
        "warehouse_id", "warehouse_name", "day", "n_statements", "n_failed", "n_canceled",
        "n_users", "busy_seconds", "bytes_read",
    )




def statement_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements grouped by normalised text: count, users, first seen, run time."""
    st = statements_once(spark, base_dir).withColumn("fingerprint", sql_fingerprint("statement_text"))
    return st.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count_distinct("user_name").alias("n_users"),
        F.min("submitted_at").alias("first_submitted"),
        F.coalesce(F.sum(_run_seconds()), F.lit(0.0)).alias("total_seconds"),
    )


def heavy_hitter_fingerprints(
    spark: SparkSession, base_dir: str, report_share: float = 0.0075, support: float = 0.005
) -> DataFrame:
    """Fingerprints with at least ``report_share`` of all statements, with counts.

    Candidates come from Spark's frequent-items sketch (Karp, Schenker and
    Papadimitriou), which keeps at most ``1/support`` counters per partition
    and finds every item above ``support`` (with some false positives).
    The candidates - a bounded list - are then counted exactly in one more
    pass, and those reaching ``report_share`` of the statements are reported.
    """
    st = statements_once(spark, base_dir).select(sql_fingerprint("statement_text").alias("fingerprint"))
    st = checkpointed(st)
    n = st.count()
    if n == 0:
        return spark.createDataFrame([], "fingerprint string, est_count bigint")
    freq = st.freqItems(["fingerprint"], support).first()[0]
    candidates = spark.createDataFrame([(f,) for f in freq if f is not None], "fingerprint string")
    counts = st.join(F.broadcast(candidates), "fingerprint").groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return counts.where(F.col("est_count") >= F.lit(report_share * n))


SLOW_STATEMENTS_TOP_SQL = f"""
WITH {STATEMENTS_ONCE_CTE},
d AS (SELECT statement_id, warehouse_id, user_name, bytes_read,
             CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000) AS BIGINT) AS duration_ms
      FROM st WHERE status = 'FINISHED' AND started_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY duration_ms DESC, statement_id) AS INT) AS rank,
       statement_id, warehouse_id, user_name, duration_ms, bytes_read
FROM d ORDER BY duration_ms DESC, statement_id LIMIT 20
"""


def slow_statements_top(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` longest-running finished statements, ties by id."""
    st = statements_once(spark, base_dir).where(
        (F.col("status") == "FINISHED") & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    )
    d = st.select(
        "statement_id", "warehouse_id", "user_name", "bytes_read",
        F.floor(micros_between("started_at", "ended_at") / F.lit(1000)).cast("long").alias("duration_ms"),
    )
    order = [F.col("duration_ms").desc(), F.col("statement_id").asc()]
    top = d.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "statement_id", "warehouse_id", "user_name", "duration_ms", "bytes_read",
    )


STATEMENT_DURATION_PERCENTILES_SQL = f"""
WITH {STATEMENTS_ONCE_CTE},
d AS (SELECT warehouse_id, statement_type, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS s
      FROM st WHERE status = 'FINISHED' AND started_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT warehouse_id, statement_type, count(*) AS n,
       quantile_cont(s, 0.5) AS p50, quantile_cont(s, 0.9) AS p90, quantile_cont(s, 0.99) AS p99
FROM d GROUP BY 1, 2
"""


def _finished_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    st = statements_once(spark, base_dir).where(
        (F.col("status") == "FINISHED") & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    )
    return st.withColumn("duration", _run_seconds())


def statement_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p50/p90/p99 run time per warehouse and statement type."""
    d = _finished_durations(spark, base_dir)
    q = exact_quantiles(d, ["warehouse_id", "statement_type"], "duration", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("warehouse_id", "statement_type", F.col("n").cast("long").alias("n"), "p50", "p90", "p99")


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run-time quantiles per warehouse from a bounded-memory sketch.

    ``percentile_approx`` with accuracy 1000 guarantees a rank error of at
    most n/1000 and always returns observed values.
    """
    d = _finished_durations(spark, base_dir)
    agg = d.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration", [0.5, 0.95, 0.99], 1000).alias("__q"),
    )
    return agg.select(
        "warehouse_id", "n",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"), F.col("__q")[2].alias("p99"),
    )


FAILED_STATEMENT_ERRORS_SQL = f"""
WITH {STATEMENTS_ONCE_CTE}
SELECT warehouse_id,
       CASE WHEN regexp_matches(error_message, '^\\[[^\\]]*\\]')
            THEN regexp_extract(error_message, '^\\[([^\\]]*)\\]', 1) ELSE 'OTHER' END AS error_class,
       count(*) AS n_failed, count(DISTINCT user_name) AS n_users, max(submitted_at) AS last_submitted_at
FROM st WHERE status = 'FAILED' GROUP BY 1, 2
"""


def error_class(message) -> F.Column:
    """Bracketed class name at the start of an error message, else OTHER."""
    has = F.coalesce(message.rlike(r"^\[[^\]]*\]"), F.lit(False))
    return F.when(has, F.regexp_extract(message, r"^\[([^\]]*)\]", 1)).otherwise(F.lit("OTHER"))


def failed_statement_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures per warehouse and error class."""
    st = statements_once(spark, base_dir).where(F.col("status") == "FAILED")
    return st.groupBy("warehouse_id", error_class(F.col("error_message")).alias("error_class")).agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.count_distinct("user_name").alias("n_users"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


QUEUE_WAIT_BY_HOUR_SQL = f"""
WITH {STATEMENTS_ONCE_CTE},
w AS (SELECT warehouse_id, CAST(hour(submitted_at) AS INT) AS hour,
             (epoch_us(started_at) - epoch_us(submitted_at)) / 1e6 AS wait
      FROM st WHERE started_at IS NOT NULL)
SELECT warehouse_id, hour, count(*) AS n_started, avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM w GROUP BY 1, 2
"""


def queue_wait_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queueing delay per warehouse and UTC hour of submission."""
    st = statements_once(spark, base_dir).where(F.col("started_at").isNotNull())
    wait = seconds_between("submitted_at", "started_at")
    return st.groupBy("warehouse_id", utc_hour("submitted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_started"),
        F.avg(wait).alias("avg_wait_seconds"),
        F.max(wait).alias("max_wait_seconds"),
    )




def parameter_pairs(statements: DataFrame) -> DataFrame:
    """(statement_id, user_name, param_name, param_value) per named parameter.

    Statements whose ``params`` is not a JSON object have none.
    """
    given = statements.where(F.col("params").isNotNull())
    staged = given.select("statement_id", "user_name", json_members("params").alias("__m"))
    pairs = staged.select("statement_id", "user_name", F.explode("__m").alias("param_name", "__v"))
    return pairs.select("statement_id", "user_name", "param_name", F.col("__v.value").alias("param_value"))


def parameter_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements and users per named parameter value."""
    pairs = parameter_pairs(statements_once(spark, base_dir))
    return pairs.groupBy("param_name", "param_value").agg(
        F.count_distinct("statement_id").alias("n_statements"),
        F.count_distinct("user_name").alias("n_users"),
    )


def table_reference_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements, users and failures per table named in the SQL text."""
    st = statements_once(spark, base_dir)
    refs = st.select(
        "user_name", "status", F.explode(referenced_tables("statement_text")).alias("table_name")
    )
    return refs.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count_distinct("user_name").alias("n_users"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("n_failed"),
    )


USER_BUSY_SHARE_SQL = f"""
WITH {STATEMENTS_ONCE_CTE},
b AS (SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, warehouse_id, user_name,
             sum((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS busy_seconds
      FROM st WHERE started_at IS NOT NULL AND ended_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT month, warehouse_id, user_name, busy_seconds,
       busy_seconds / nullif(sum(busy_seconds) OVER (PARTITION BY month, warehouse_id), 0) AS share
FROM b
"""


def user_busy_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's share of a warehouse's busy time per month."""
    st = statements_once(spark, base_dir).where(
        F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    )
    busy = st.groupBy(utc_month("started_at").alias("month"), "warehouse_id", "user_name").agg(
        F.sum(_run_seconds()).alias("busy_seconds")
    )
    total = F.sum("busy_seconds").over(Window.partitionBy("month", "warehouse_id"))
    return busy.withColumn("share", F.col("busy_seconds") / F.when(total != 0, total))


USER_SESSIONS_SQL = f"""
WITH {STATEMENTS_ONCE_CTE},
g AS (SELECT user_name, submitted_at,
             CASE WHEN lag(submitted_at) OVER w IS NULL
                    OR submitted_at - lag(submitted_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM st WINDOW w AS (PARTITION BY user_name ORDER BY submitted_at)),
n AS (SELECT user_name, submitted_at,
             sum(brk) OVER (PARTITION BY user_name ORDER BY submitted_at
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT user_name, CAST(session_no AS INT) AS session_no, min(submitted_at) AS session_start,
       max(submitted_at) AS session_end, count(*) AS n_statements
FROM n GROUP BY 1, 2
"""


def sessions_of(events: DataFrame, user_col: str, time_col: str, gap_minutes: int = 30) -> DataFrame:
    """Work sessions per user: a gap of more than ``gap_minutes`` starts a new one.

    Each user is cut into UTC days.  The previous event of a day's first row
    is the last event of the user's previous active day, found from per-day
    bounds; session numbers are running counts of session starts, carried
    across days by per-day offsets.
    """
    gap = gap_minutes * 60 * 1_000_000
    # Events at the same instant always share a session: count them once.
    staged = (
        events.groupBy(F.col(user_col).alias("__u"), F.col(time_col).alias("__t"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__day", utc_date("__t"))
    )
    days = staged.groupBy("__u", "__day").agg(F.max("__t").alias("__last"))
    prev_last = days.select(
        F.col("__u").alias("__pu"),
        F.col("__day").alias("__pday"),
        F.lag("__last").over(Window.partitionBy("__u").orderBy("__day")).alias("__prev_day_last"),
    )
    in_day = Window.partitionBy("__u", "__day").orderBy("__t")
    with_prev = staged.withColumn("__prev", F.lag("__t").over(in_day))
    with_prev = with_prev.join(
        prev_last,
        (with_prev["__u"] == prev_last["__pu"]) & (with_prev["__day"] == prev_last["__pday"]),
    ).withColumn("__prev", F.coalesce("__prev", "__prev_day_last"))
    starts = F.col("__prev").isNull() | (F.unix_micros("__t") - F.unix_micros("__prev") > F.lit(gap))
    flagged = with_prev.withColumn("__start", starts.cast("long"))
    numbered = running_sums(
        flagged, ["__u"], [F.col("__t").asc()], "__day", {"session_no": F.col("__start")}
    )
    return numbered.groupBy(F.col("__u").alias(user_col), F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("__t").alias("session_start"),
        F.max("__t").alias("session_end"),
        F.sum("__n").cast("long").alias("n_statements"),
    )


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's statements split into sessions at gaps over thirty minutes."""
    return sessions_of(statements_once(spark, base_dir), "user_name", "submitted_at", 30)


def peak_concurrency(intervals: DataFrame, group_col: str) -> DataFrame:
    """Per group and UTC day: most intervals running at once and when first reached.

    ``intervals`` has ``group_col``, ``start`` and ``end`` (half-open; empty
    intervals never run).  Concurrency changes only at interval bounds, so
    the running sum of +1 at starts and -1 at ends, taken after all changes
    at an instant, is the concurrency from that instant on.  Days are chunks
    of the running sum; a day's starting level is the sum of all earlier
    days, so a statement crossing midnight counts on both days.
    """
    iv = intervals.where(F.col("start") < F.col("end")).select(group_col, "start", "end")
    deltas = iv.select(group_col, F.col("start").alias("t"), F.lit(1).alias("d")).unionByName(
        iv.select(group_col, F.col("end").alias("t"), F.lit(-1).alias("d"))
    )
    per_instant = deltas.groupBy(group_col, "t").agg(F.sum("d").alias("d")).withColumn(
        "day", utc_date("t")
    )
    # Every day an interval touches, including days with no bound inside.
    touched = iv.select(
        group_col,
        F.explode(
            F.sequence(
                utc_date("start"),
                utc_date(F.timestamp_micros(F.unix_micros("end") - F.lit(1))),
            )
        ).alias("day"),
    ).distinct()
    day_deltas = per_instant.select(group_col, "day", "d").unionByName(
        touched.select(group_col, "day", F.lit(0).alias("d"))
    )
    starts_at = chunk_offsets(day_deltas, [group_col], "day", {"level": F.col("d")}).join(
        touched, [group_col, "day"]
    )
    running = running_sums(per_instant, [group_col], [F.col("t").asc()], "day", {"level": F.col("d")})
    in_day = running.join(touched, [group_col, "day"]).select(group_col, "day", "t", "level")
    # The level at the very start of the day, unless a bound falls exactly there.
    day_start = F.timestamp_micros((F.unix_date("day").cast("long") * F.lit(MICROS_PER_DAY)))
    openings = starts_at.select(
        group_col, "day", day_start.alias("t"), F.col("level_before").alias("level")
    ).join(in_day.select(group_col, "day", "t"), [group_col, "day", "t"], "left_anti")
    candidates = in_day.unionByName(openings)
    # Highest level first, then the earliest instant.
    best = candidates.groupBy(group_col, "day").agg(
        F.max(F.struct(F.col("level"), (-F.unix_micros("t")).alias("neg_t"))).alias("__b")
    )
    return best.select(
        group_col,
        "day",
        F.col("__b.level").cast("long").alias("peak"),
        F.timestamp_micros(-F.col("__b.neg_t")).alias("peak_at"),
    )


def warehouse_peak_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak number of statements running at once per warehouse and day."""
    st = statements_once(spark, base_dir).where(
        F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    )
    iv = st.select("warehouse_id", F.col("started_at").alias("start"), F.col("ended_at").alias("end"))
    return peak_concurrency(iv, "warehouse_id")


LINEAGE_TYPES = ["INSERT", "MERGE", "CREATE"]


def lineage_edges(statements: DataFrame) -> DataFrame:
    """Direct (upstream, downstream, n_statements) edges from finished writes."""
    writes = statements.where(
        (F.col("status") == "FINISHED") & F.upper("statement_type").isin(*LINEAGE_TYPES)
    ).select(
        "statement_id",
        write_target("statement_text", "statement_type").alias("downstream"),
        referenced_tables("statement_text").alias("__refs"),
    ).where(F.col("downstream").isNotNull())
    pairs = writes.select(
        "statement_id", "downstream", F.explode("__refs").alias("upstream")
    ).where(F.col("upstream") != F.col("downstream"))
    return pairs.groupBy("upstream", "downstream").agg(
        F.count_distinct("statement_id").alias("n_statements")
    )


def table_lineage_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything downstream of every table, with the shortest hop count."""
    direct = checkpointed(lineage_edges(statements_once(spark, base_dir)))
    closure = transitive_closure(direct, "upstream", "downstream")
    out = closure.where(F.col("src") != F.col("dst")).join(
        direct.select(F.col("upstream").alias("src"), F.col("downstream").alias("dst"), "n_statements"),
        ["src", "dst"],
        "left",
    )
    return out.select(
        F.col("src").alias("upstream"),
        F.col("dst").alias("downstream"),
        F.col("hops").cast("int").alias("hops"),
        F.when(F.col("hops") == 1, F.col("n_statements")).otherwise(F.lit(0)).cast("long").alias("n_statements"),
    )


def statement_cost_by_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busy time per query shape and warehouse size, to rank the costliest shapes.

    Statements are counted once; busy time is ``ended_at - started_at`` of
    statements that ran.  Aggregated per (fingerprint, warehouse id) first,
    then joined to the fixed warehouse table for its size.
    """
    st = statements_once(spark, base_dir).where(
        F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    )
    per_wh = st.groupBy(sql_fingerprint("statement_text").alias("fingerprint"), "warehouse_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum(_run_seconds()).alias("__busy")
    )
    sizes = read_table(spark, base_dir, "warehouses").select(
        F.col("warehouse_id").alias("__wid"), F.col("size").alias("warehouse_size")
    )
    joined = per_wh.join(sizes, per_wh["warehouse_id"] == sizes["__wid"], "left")
    return joined.groupBy("fingerprint", "warehouse_size").agg(
        F.sum("__n").cast("long").alias("n_statements"),
        F.sum("__busy").alias("busy_seconds"),
        (F.sum("__busy") / F.sum("__n")).alias("avg_seconds"),
    )
