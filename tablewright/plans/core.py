"""Relational queries over the order/line star schema and the events table.

Each query is a function of ``(spark, base_dir)`` returning a lazy DataFrame;
``base_dir`` holds one Parquet table per name.  The plans are declarative so
Catalyst prunes columns, pushes filters into the scans and picks join
strategies (broadcast only below the planner's size threshold, otherwise a
shuffle join; adaptive execution re-plans at runtime).

``*_SQL`` constants state the same results in plain SQL over views named like
the tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.jsontext import json_members
from tablewright.operators.changes import delete_where, merge_upsert, update_where
from tablewright.operators.spread import tasks_for
from tablewright.plans.sql import sql_params
from tablewright.session import unique_name
from tablewright.sources.scan import read_table, scan_table, table_path

# Revenue of orders with one status, by region and order year.  Prices are
# rounded to cents and discounts to hundredths before multiplying, and the
# sum is exact (decimal) so it does not depend on how rows are partitioned.
REVENUE_BY_REGION_YEAR_SQL = """
SELECT r_name, CAST(year(o_orderdate) AS INT) AS order_year, count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2))
                * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM {lineitem} AS l
JOIN {orders} AS o ON l.l_orderkey = o.o_orderkey
JOIN {customer} AS c ON o.o_custkey = c.c_custkey
JOIN {nation} AS n ON c.c_nationkey = n.n_nationkey
JOIN {region} AS r ON n.n_regionkey = r.r_regionkey
WHERE o.o_orderstatus = :status
GROUP BY r_name, year(o_orderdate)
"""

JOIN_STAR_SQL = """
SELECT r_name, CAST(year(o_orderdate) AS INT) AS order_year, count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2))
                * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE o_orderstatus = 'F'
GROUP BY 1, 2
"""


def revenue_by_region_year(spark: SparkSession, base_dir: str, status: str = "F") -> DataFrame:
    """Revenue of lines whose order has ``status``, by region and order year."""
    frames = {
        name: read_table(spark, base_dir, name)
        for name in ("lineitem", "orders", "customer", "nation", "region")
    }
    return sql_params(spark, REVENUE_BY_REGION_YEAR_SQL, {"status": status}, **frames)


def join_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star join lines-orders-customers-nations-regions: status-F revenue."""
    return revenue_by_region_year(spark, base_dir, "F")


SCAN_TABLE_SQL = "SELECT o_orderkey, o_orderdate, o_totalprice FROM orders"


def scan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, date and price of every order, read lazily from its stored path."""
    orders = scan_table(spark, table_path(base_dir, "orders"), "parquet")
    return orders.select("o_orderkey", "o_orderdate", "o_totalprice")


FILTER_PROJECT_SQL = """
SELECT p_partkey, p_name, p_type, p_size,
       CASE WHEN p_size < 20 THEN 'small' ELSE 'large' END AS band
FROM part
WHERE p_size BETWEEN 10 AND 30 AND p_name LIKE '%widget%' AND p_type IN ('ECONOMY', 'PROMO')
"""


def filter_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parts of size 10-30 named like widget of type ECONOMY or PROMO, banded."""
    part = read_table(spark, base_dir, "part")
    return part.where(
        F.col("p_size").between(10, 30)
        & F.col("p_name").contains("widget")
        & F.col("p_type").isin("ECONOMY", "PROMO")
    ).select(
        "p_partkey",
        "p_name",
        "p_type",
        "p_size",
        F.when(F.col("p_size") < 20, "small").otherwise("large").alias("band"),
    )


JOIN_OUTER_SQL = """
SELECT o_orderkey, count(l_orderkey) AS n_lines
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderkey
"""


def join_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count per order, zero for orders without lines.

    Lines are counted per key first (partial aggregation before the
    shuffle), then outer-joined to the orders, so the join sees one row per
    key instead of every line.
    """
    orders = read_table(spark, base_dir, "orders").select("o_orderkey")
    counts = (
        read_table(spark, base_dir, "lineitem")
        .where(F.col("l_orderkey").isNotNull())
        .groupBy("l_orderkey")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    joined = orders.join(counts, orders.o_orderkey == counts.l_orderkey, "left")
    return joined.select("o_orderkey", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


JOIN_SEMI_ANTI_SQL = """
SELECT o_orderkey, EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey) AS has_lines
FROM orders
"""


def join_semi_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag every order by whether any line refers to it (semi and anti join)."""
    orders = read_table(spark, base_dir, "orders").select("o_orderkey")
    lines = read_table(spark, base_dir, "lineitem").select(F.col("l_orderkey").alias("o_orderkey"))
    tasks = tasks_for(lines)
    orders, lines = orders.repartition(tasks, "o_orderkey"), lines.repartition(tasks, "o_orderkey")
    with_lines = orders.join(lines, "o_orderkey", "left_semi").withColumn("has_lines", F.lit(True))
    without = orders.join(lines, "o_orderkey", "left_anti").withColumn("has_lines", F.lit(False))
    return with_lines.unionByName(without)


AGG_GROUP_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS n_lines, count(DISTINCT l_partkey) AS n_parts,
       sum(l_quantity) AS total_qty, min(l_shipdate) AS first_ship, max(l_shipdate) AS last_ship
FROM lineitem GROUP BY l_returnflag, l_linestatus
"""


def agg_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grouped and distinct aggregates of lines by return flag and line status."""
    lines = read_table(spark, base_dir, "lineitem")
    return lines.groupBy("l_returnflag", "l_linestatus").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("l_partkey").alias("n_parts"),
        F.sum("l_quantity").alias("total_qty"),
        F.min("l_shipdate").alias("first_ship"),
        F.max("l_shipdate").alias("last_ship"),
    )


AGG_ROLLUP_SQL = """
SELECT o_orderstatus, o_orderpriority,
       CAST(grouping(o_orderstatus) * 2 + grouping(o_orderpriority) AS INT) AS level,
       count(*) AS n_orders
FROM orders GROUP BY ROLLUP (o_orderstatus, o_orderpriority)
"""


def agg_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order counts rolled up over status then priority, with grouping level."""
    orders = read_table(spark, base_dir, "orders")
    return orders.rollup("o_orderstatus", "o_orderpriority").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_orders"),
    ).select("o_orderstatus", "o_orderpriority", "level", "n_orders")


WINDOW_ANALYTIC_SQL = """
SELECT event_id, user_id, ts,
       CAST(row_number() OVER w AS INT) AS rn,
       lag(event_type) OVER w AS prev_type,
       max(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS max_value_3
FROM events
WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST,
             event_type NULLS FIRST, value NULLS FIRST, props NULLS FIRST)
"""


def window_analytic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user row number, previous event type and a three-row sliding max.

    Each user's events are cut into days of ``ts`` (NULL times first) so a
    very active user is spread over many tasks.  Inside a day, plain window
    functions apply; across days, each day's row count, last event type and
    last two values are carried forward from the user's earlier days (one
    small row per user and day).
    """
    events = read_table(spark, base_dir, "events")
    order_cols = ("ts", "event_id", "event_type", "value", "props")
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    chunk = F.coalesce(F.unix_date(F.to_date("ts")), F.lit(-(2**31)))
    staged = events.select("event_id", "user_id", "ts", "event_type", "value", "props", chunk.alias("__day"))
    in_day = Window.partitionBy("user_id", "__day").orderBy(*order)
    whole_day = Window.partitionBy("user_id", "__day")
    local = staged.select(
        "event_id", "user_id", "ts", "event_type", "value", "__day",
        F.row_number().over(in_day).alias("__pos"),
        F.count(F.lit(1)).over(whole_day).alias("__size"),
        F.lag("event_type").over(in_day).alias("__lag_type"),
        F.max("value").over(in_day.rowsBetween(-2, Window.currentRow)).alias("__max3"),
        F.lag("value", 1).over(in_day).alias("__v1"),
    )
    tails = (
        local.where(F.col("__pos") >= F.col("__size") - 1)
        .groupBy("user_id", "__day")
        .agg(
            F.first("__size").alias("__n"),
            F.max_by("event_type", "__pos").alias("__last_type"),
            F.transform(
                F.array_sort(F.collect_list(F.struct("__pos", "value"))), lambda x: x["value"]
            ).alias("__tail"),
        )
    )
    earlier = Window.partitionBy("user_id").orderBy("__day")
    carried = tails.select(
        F.col("user_id").alias("__u"),
        F.col("__day").alias("__d"),
        F.coalesce(
            F.sum("__n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__before"),
        F.lag("__last_type").over(earlier).alias("__prev_type"),
        F.flatten(F.collect_list("__tail").over(earlier.rowsBetween(-2, -1))).alias("__carry"),
    )
    joined = local.join(
        carried,
        local["user_id"].eqNullSafe(carried["__u"]) & (local["__day"] == carried["__d"]),
    )
    carry_last = F.element_at(F.col("__carry"), -1)
    carry_second = F.element_at(F.col("__carry"), -2)
    first_row = F.col("__pos") == 1
    max3 = (
        F.when(first_row, F.greatest("value", F.when(F.size("__carry") >= 1, carry_last),
                                     F.when(F.size("__carry") >= 2, carry_second)))
        .when(F.col("__pos") == 2, F.greatest("value", "__v1", F.when(F.size("__carry") >= 1, carry_last)))
        .otherwise(F.col("__max3"))
    )
    return joined.select(
        "event_id",
        "user_id",
        "ts",
        (F.col("__before") + F.col("__pos")).cast("int").alias("rn"),
        F.when(first_row, F.col("__prev_type")).otherwise(F.col("__lag_type")).alias("prev_type"),
        max3.alias("max_value_3"),
    )


TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS INT) AS rank,
       o_orderkey, o_custkey, o_totalprice
FROM orders ORDER BY o_totalprice DESC NULLS LAST, o_orderkey LIMIT 10
"""


def top_k_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-priced orders, ties broken by key, with their rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most ``k`` rows per partition; the rank is numbered over those ``k``.
    """
    order = [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()]
    top = (
        read_table(spark, base_dir, "orders")
        .select("o_orderkey", "o_custkey", "o_totalprice")
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "o_orderkey",
        "o_custkey",
        "o_totalprice",
    )


def top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-priced orders."""
    return top_k_orders(spark, base_dir, 10)


SET_OPS_SQL = """
WITH a AS (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1995),
     b AS (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1996)
SELECT 'union' AS op, o_custkey AS c_custkey FROM (SELECT * FROM a UNION SELECT * FROM b)
UNION ALL
SELECT 'intersect', o_custkey FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL
SELECT 'except', o_custkey FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""


def set_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct union, intersection and difference of 1995 and 1996 customers."""
    orders = read_table(spark, base_dir, "orders").select("o_custkey", "o_orderdate")
    a = orders.where(F.year("o_orderdate") == 1995).select(F.col("o_custkey").alias("c_custkey"))
    b = orders.where(F.year("o_orderdate") == 1996).select(F.col("o_custkey").alias("c_custkey"))
    union = a.union(b).distinct().select(F.lit("union").alias("op"), "c_custkey")
    inter = a.intersect(b).select(F.lit("intersect").alias("op"), "c_custkey")
    diff = a.subtract(b).select(F.lit("except").alias("op"), "c_custkey")
    return union.unionByName(inter).unionByName(diff)


SCALAR_EXPRS_SQL = """
SELECT event_id, upper(event_type) AS event_type_upper, CAST(ts AS DATE) AS event_date,
       CAST(floor(value) AS BIGINT) AS value_floor,
       CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS k
FROM events
"""


def scalar_exprs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-case type, date, floored value and JSON key ``k`` per event."""
    return read_table(spark, base_dir, "events").select(
        "event_id",
        F.upper("event_type").alias("event_type_upper"),
        F.to_date("ts").alias("event_date"),
        F.floor("value").cast("long").alias("value_floor"),
        json_members("props")["k"]["value"].alias("k"),
    )


# Orders with one status above a price, from a table named by a parameter.
ORDERS_BY_STATUS_MIN_PRICE_SQL = """
SELECT * FROM IDENTIFIER(:table_name)
WHERE o_orderstatus = :status AND o_totalprice > :min_price
"""

SQL_PARAMS_SQL = "SELECT * FROM orders WHERE o_orderstatus = 'F' AND o_totalprice > 400000"


def orders_by_status_min_price(
    spark: SparkSession, orders: DataFrame, status: str, min_price: float
) -> DataFrame:
    """Bind the table as an identifier and the filter values as parameters."""
    view = unique_name("orders")
    orders.createOrReplaceTempView(view)
    return sql_params(
        spark,
        ORDERS_BY_STATUS_MIN_PRICE_SQL,
        {"table_name": view, "status": status, "min_price": min_price},
    )


def sql_params_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status-F orders priced above 400000, all values bound as parameters."""
    return orders_by_status_min_price(spark, read_table(spark, base_dir, "orders"), "F", 400000.0)


UPDATE_WHERE_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate,
       CASE WHEN o_totalprice > 400000 THEN '1-URGENT' ELSE o_orderpriority END AS o_orderpriority
FROM orders
"""


def update_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set priority 1-URGENT on orders priced above 400000."""
    orders = read_table(spark, base_dir, "orders")
    return update_where(orders, F.col("o_totalprice") > 400000, {"o_orderpriority": F.lit("1-URGENT")})


DELETE_WHERE_SQL = """
SELECT * FROM orders WHERE NOT coalesce(nullif(o_orderstatus, 'P') = 'F', false)
"""


def delete_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete orders where ``nullif(o_orderstatus, 'P') = 'F'`` (NULL keeps the row)."""
    orders = read_table(spark, base_dir, "orders")
    return delete_where(orders, "nullif(o_orderstatus, 'P') = 'F'")


MERGE_UPSERT_SQL = """
SELECT * FROM orders WHERE o_orderkey % 3 <> 0 AND o_orderkey % 2 <> 0
UNION ALL
SELECT o_orderkey, o_custkey, 'U' AS o_orderstatus, o_totalprice, o_orderdate, o_orderpriority
FROM orders WHERE o_orderkey % 2 = 0
"""


def upsert_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert even-key orders with status U into the orders whose key % 3 <> 0."""
    orders = read_table(spark, base_dir, "orders")
    target = orders.where(F.col("o_orderkey") % 3 != 0)
    source = orders.where(F.col("o_orderkey") % 2 == 0).withColumn("o_orderstatus", F.lit("U"))
    return merge_upsert(target, source, ["o_orderkey"])
