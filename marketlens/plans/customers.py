"""Customers as persons: ids that belong together, and moves between value segments over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.components import connected_components
from marketlens.operators.relational import join_bounded
from marketlens.plans.shop import customer_segments, order_revenue, staged_models
from marketlens.session import prepare_session
from marketlens.sources.tables import scan_table

#: white space of any script at either end
_MARGIN = r"(?U)^\s+|\s+$"


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Per customer id: the smallest id of the same person, and how many ids that person has.

    Ids that share an e-mail address, whatever its case and surrounding blanks,
    are one person, and so are ids linked over others. Each id of an address is
    linked to the address's smallest id alone, so an address shared by many ids
    gives as many links as ids, not pairs.
    """
    email = F.lower(F.regexp_replace("email", _MARGIN, ""))
    used = customers.select("customer_id", email.alias("email")).where("email != ''").distinct()
    shared = used.groupBy("email").agg(F.min("customer_id").alias("low"), F.max("customer_id").alias("high")).where("low < high")
    links = join_bounded(used, shared, "email").select(F.col("customer_id").alias("a"), F.col("low").alias("b"))
    persons = connected_components(links)
    sizes = persons.groupBy("component").agg(F.count("id").alias("size"))
    grouped = join_bounded(persons, sizes, "component").withColumnRenamed("id", "customer_id")
    return customers.select("customer_id").distinct().join(grouped, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("ids")
    )


def customer_segment_moves(customers: DataFrame, orders_revenue: DataFrame) -> DataFrame:
    """Per month: how many customers ended it in another value segment than the month before.

    Revenue is summed per customer and month, then added up over the months;
    only months with orders can change a segment. Customers start without
    purchases. Orders without a date or of unknown customers are left out.
    """
    known = customers.select("customer_id").distinct()
    monthly = orders_revenue.where("order_date IS NOT NULL").groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("net_order_revenue").alias("net"))
    in_order = Window.partitionBy("customer_id").orderBy("month")
    upto = monthly.join(known, "customer_id", "left_semi").withColumn("lifetime_revenue", F.coalesce(F.sum("net").over(in_order), F.lit(0)))
    segments = customer_segments(upto).withColumnRenamed("customer_segment", "to_segment")
    moves = segments.withColumn("from_segment", F.lag("to_segment", 1, "no_purchase").over(in_order)).where("from_segment != to_segment")
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count("customer_id").alias("customers"))


def run_customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    return customer_identity_groups(scan_table(prepare_session(spark), source, "shop_customers"))


def run_customer_segment_moves(spark: SparkSession, source: str) -> DataFrame:
    models = staged_models(prepare_session(spark), source)
    return customer_segment_moves(models["stg_customers"], order_revenue(models["stg_orders"], models["stg_order_items"]))


# --- DuckDB SQL stating each result independently; the tests compare with it ---

CUSTOMER_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE used AS (
  SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM shop_customers
),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM used a JOIN used b ON a.email = b.email AND a.email <> ''),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
persons AS (SELECT a AS customer_id, min(b) AS person_id, count(*) AS ids FROM reached GROUP BY a)
SELECT DISTINCT customer_id, coalesce(person_id, customer_id) AS person_id, coalesce(ids, 1) AS ids
FROM shop_customers LEFT JOIN persons USING (customer_id)
"""

CUSTOMER_SEGMENT_MOVES_SQL = """
WITH gross AS (SELECT order_id, sum(quantity * unit_price) AS gross FROM shop_order_items GROUP BY order_id),
net AS (
  SELECT customer_id, order_date, CASE WHEN status = 'completed' THEN gross ELSE 0 END AS net
  FROM shop_orders LEFT JOIN gross USING (order_id)
  WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shop_customers)
),
months AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(order_date)) FROM net), (SELECT max(order_date) FROM net), INTERVAL 1 MONTH))::DATE AS month),
ends AS (
  SELECT customer_id, month, coalesce(sum(net), 0) AS revenue
  FROM (SELECT DISTINCT customer_id FROM net) CROSS JOIN months LEFT JOIN net USING (customer_id)
  WHERE order_date < month + INTERVAL 1 MONTH GROUP BY ALL
),
segments AS (
  SELECT *, CASE WHEN revenue >= 200 THEN 'high_value' WHEN revenue >= 100 THEN 'mid_value' WHEN revenue > 0 THEN 'low_value' ELSE 'no_purchase' END AS segment FROM ends
),
moves AS (SELECT month, lag(segment, 1, 'no_purchase') OVER (PARTITION BY customer_id ORDER BY month) AS from_segment, segment AS to_segment FROM segments)
SELECT month, from_segment, to_segment, count(*) AS customers FROM moves WHERE from_segment <> to_segment GROUP BY ALL
"""
