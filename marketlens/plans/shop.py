"""The shop's customer-analytics job: staging, order and customer roll-ups, the
customer and product marts, their data-quality suite and quarantines.

Layers: raw tables -> staged models (typed, lazily evaluated) -> order revenue
and customer history -> marts, stored as Parquet. Roll-ups aggregate the child
table before joining it to its parent, so each join meets one row per key and
the shuffle carries partial aggregates instead of raw lines; the result still
has the bag semantics of joining first (a repeated parent row doubles its
children).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.quality import Check, check_relationships, missing_keys, quality_report
from marketlens.operators.relational import join_bounded
from marketlens.session import job_dir, prepare_session
from marketlens.sources.seeds import read_seed
from marketlens.sources.sinks import materialize_table, materialize_view
from marketlens.sources.tables import SCHEMAS, scan_table

ACCEPTED_ORDER_STATUSES = ("completed", "refunded", "cancelled")
SEGMENT_LABELS = ("high_value", "mid_value", "low_value", "no_purchase")


# --- staging ---------------------------------------------------------------


def stage_customers(raw: DataFrame) -> DataFrame:
    """Typed customers with a display name and a lower-cased (untrimmed) e-mail."""
    return raw.select(
        F.col("customer_id").cast("bigint"),
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        F.lower("email").alias("email"),
        F.col("signup_date").cast("date"),
        "country",
        "state",
        "marketing_channel",
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Typed orders; status text is kept as stored."""
    return raw.select(
        F.col("order_id").cast("bigint"),
        F.col("customer_id").cast("bigint"),
        F.col("order_date").cast("date"),
        "status",
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Typed order lines with the exact decimal line revenue ``quantity * unit_price``."""
    quantity = F.col("quantity").cast("int")
    price = F.col("unit_price").cast("decimal(10,2)")
    return raw.select(
        F.col("order_item_id").cast("bigint"),
        F.col("order_id").cast("bigint"),
        F.col("product_id").cast("bigint"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
        (quantity * price).alias("gross_item_revenue"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Typed catalogue rows; tags are not carried."""
    return raw.select(
        F.col("product_id").cast("bigint"),
        "product_name",
        "category",
        F.col("launch_date").cast("date"),
        F.col("is_active").cast("boolean"),
    )


# --- roll-ups ----------------------------------------------------------------


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: lines, units, gross revenue, and net revenue of completed orders.

    Lines are summed per order and copies of an order row are counted, both
    combined map-side; each distinct order row then meets its order's sums
    once and scales them by its number of copies. This equals joining every
    copy to every line (a repeated order row doubles its lines), but no key
    held by many rows, lines or copies, is ever shuffled row by row. Net
    revenue is the gross for status ``completed`` (NULL without lines) and 0
    for any other status.
    """
    per_order = items.groupBy("order_id").agg(
        F.count("order_item_id").alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("gross_item_revenue").alias("_gross"),
    )
    keys = ["order_id", "customer_id", "order_date", "status"]
    copies = orders.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
    k = F.col("_k")
    rolled = copies.join(per_order, "order_id", "left").select(
        *keys,
        (F.coalesce(F.col("_lines"), F.lit(0)) * k).cast("bigint").alias("item_count"),
        (F.col("_units") * k).cast("bigint").alias("total_units"),
        (F.col("_gross") * k).cast("decimal(31,2)").alias("gross_order_revenue"),
    )
    net = F.when(F.col("status") == "completed", F.col("gross_order_revenue")).otherwise(
        F.lit(0).cast("decimal(31,2)")
    )
    return rolled.withColumn("net_order_revenue", net.cast("decimal(31,2)"))


CUSTOMER_KEYS = ["customer_id", "customer_name", "email", "signup_date", "state", "marketing_channel"]


def customer_order_history(customers: DataFrame, orders_revenue: DataFrame) -> DataFrame:
    """Per staged customer row: completed-order dates, order counts by status,
    lifetime net revenue and mean completed order value (0 when none).

    Orders are rolled up per customer id and copies of a customer row are
    counted, both combined map-side; each distinct customer row meets its
    roll-up once and scales counts and sums by its copies, so a repeated
    customer row doubles its orders while its dates and mean stay the same.
    """
    done = F.col("status") == "completed"
    per_customer = orders_revenue.groupBy("customer_id").agg(
        F.min(F.when(done, F.col("order_date"))).alias("_first"),
        F.max(F.when(done, F.col("order_date"))).alias("_last"),
        F.count("order_id").alias("_total"),
        F.count(F.when(done, F.col("order_id"))).alias("_completed"),
        F.count(F.when(F.col("status") == "refunded", F.col("order_id"))).alias("_refunded"),
        F.count(F.when(F.col("status") == "cancelled", F.col("order_id"))).alias("_cancelled"),
        F.sum("net_order_revenue").alias("_net"),
        F.sum(F.when(done, F.col("net_order_revenue"))).alias("_done_net"),
        F.count(F.when(done, F.col("net_order_revenue"))).alias("_done_n"),
    )
    copies = customers.groupBy(*CUSTOMER_KEYS).agg(F.count(F.lit(1)).alias("_k"))
    joined = copies.join(per_customer, "customer_id", "left")
    k = F.col("_k")

    def times_k(col: str):
        return (F.coalesce(F.col(col), F.lit(0)) * k).cast("bigint")

    mean = F.try_divide(F.col("_done_net"), F.col("_done_n"))
    return joined.select(
        *CUSTOMER_KEYS,
        F.col("_first").alias("first_order_date"),
        F.col("_last").alias("last_order_date"),
        times_k("_total").alias("total_orders"),
        times_k("_completed").alias("completed_orders"),
        times_k("_refunded").alias("refunded_orders"),
        times_k("_cancelled").alias("cancelled_orders"),
        F.coalesce(F.col("_net") * k, F.lit(0)).cast("decimal(38,2)").alias("lifetime_revenue"),
        F.coalesce(mean, F.lit(0)).cast("decimal(35,6)").alias("avg_completed_order_value"),
    )


def customer_segments(history: DataFrame, high=200, mid=100) -> DataFrame:
    """Add ``customer_segment`` from lifetime revenue; bounds are inclusive and
    zero or negative revenue is ``no_purchase``."""
    rev = F.col("lifetime_revenue")
    segment = (
        F.when(rev >= F.lit(high), F.lit("high_value"))
        .when(rev >= F.lit(mid), F.lit("mid_value"))
        .when(rev > F.lit(0), F.lit("low_value"))
        .otherwise(F.lit("no_purchase"))
    )
    return history.withColumn("customer_segment", segment)


def customer_analytics_mart(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """The customer mart from staged customers, orders and lines."""
    return customer_segments(customer_order_history(customers, order_revenue(orders, items)))


PRODUCT_KEYS = ["product_id", "product_name", "category", "is_active"]


def product_performance_mart(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: distinct orders by status, completed units and revenue.

    Two-level aggregation replaces three filtered distinct counts: lines are
    first reduced per (product, order) with status flags, then per product,
    so no ``Expand`` multiplies the rows. Lines of missing orders count
    nowhere; a repeated order row doubles its lines' units and revenue.
    A NULL quantity or revenue sum stays NULL, as over the raw lines.
    """
    done = F.col("status") == "completed"
    # lines summed per (product, order) before meeting orders: a hot order's
    # lines are combined map-side, and each order row still counts them once
    lines = items.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("_q"), F.sum("gross_item_revenue").alias("_g")
    )
    lines = lines.join(orders.select("order_id", "status"), "order_id", "inner")
    per_order = lines.groupBy("product_id", "order_id").agg(
        F.max(done).alias("_c"),
        F.max(F.col("status") == "refunded").alias("_r"),
        F.max(F.col("status") == "cancelled").alias("_x"),
        F.sum(F.when(done, F.col("_q"))).alias("_units"),
        F.sum(F.when(done, F.col("_g"))).alias("_rev"),
    )
    per_product = per_order.groupBy("product_id").agg(
        F.count_if(F.col("_c")).alias("_completed"),
        F.count_if(F.col("_r")).alias("_refunded"),
        F.count_if(F.col("_x")).alias("_cancelled"),
        F.sum("_units").alias("_units"),
        F.sum("_rev").alias("_rev"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        products.select(*PRODUCT_KEYS)
        .join(per_product, "product_id", "left")
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.coalesce(F.max("_completed"), zero).cast("bigint").alias("completed_orders"),
            F.sum("_units").cast("bigint").alias("units_sold"),
            F.sum("_rev").cast("decimal(31,2)").alias("gross_revenue"),
            F.coalesce(F.max("_refunded"), zero).cast("bigint").alias("refunded_orders"),
            F.coalesce(F.max("_cancelled"), zero).cast("bigint").alias("cancelled_orders"),
        )
    )


def segment_summary(mart: DataFrame) -> DataFrame:
    """Rows and exact lifetime revenue per customer segment of the mart."""
    return mart.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_revenue").cast("decimal(38,2)").alias("lifetime_revenue"),
    )


def mart_revenue_reconciliation(customer_mart: DataFrame, product_mart: DataFrame) -> DataFrame:
    """Completed revenue as seen by each mart and the difference; zero on clean data.

    Both totals come from one aggregate over a tagged union of the two marts.
    """
    tagged = customer_mart.select(
        F.col("lifetime_revenue").cast("decimal(38,2)").alias("_c"), F.lit(None).cast("decimal(38,2)").alias("_p")
    ).unionByName(
        product_mart.select(
            F.lit(None).cast("decimal(38,2)").alias("_c"), F.col("gross_revenue").cast("decimal(38,2)").alias("_p")
        )
    )
    totals = tagged.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("decimal(38,2)").alias("customer_total"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("decimal(38,2)").alias("product_total"),
    )
    return totals.withColumn(
        "difference", (F.col("customer_total") - F.col("product_total")).cast("decimal(38,2)")
    )


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup-month cohort and months since signup: customers with a
    completed order in that month, out of the cohort's customers.

    A customer's cohort is the month of its earliest signup date (a customer
    re-sent with another row stays one customer); customers without a signup
    date and orders of unknown customers are left out, as are orders dated
    before the cohort month. Activity is reduced to distinct (customer, month)
    pairs before the join, and cohort sizes (one row per month) are joined as
    a counted broadcast.
    """
    cohorts = (
        customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.trunc(F.min("signup_date"), "month").alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (
        orders.where((F.col("status") == "completed") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("order_month"))
        .distinct()
    )
    since = F.months_between("order_month", "cohort_month").cast("int")
    counts = (
        active.join(cohorts, "customer_id", "inner")
        .withColumn("months_since", since)
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    out = join_bounded(counts, sizes, "cohort_month", "inner")
    return out.select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


# --- data quality --------------------------------------------------------------

SHOP_CHECKS = (
    Check("stg_customers", "customer_id", "unique"),
    Check("stg_customers", "customer_id", "not_null"),
    Check("stg_customers", "email", "unique"),
    Check("stg_customers", "email", "not_null"),
    Check("stg_products", "product_id", "unique"),
    Check("stg_products", "product_id", "not_null"),
    Check("stg_products", "category", "not_null"),
    Check("stg_orders", "order_id", "unique"),
    Check("stg_orders", "order_id", "not_null"),
    Check("stg_orders", "customer_id", "not_null"),
    Check("stg_orders", "customer_id", "relationships", parent="stg_customers", parent_field="customer_id"),
    Check("stg_orders", "status", "accepted_values", values=ACCEPTED_ORDER_STATUSES),
    Check("stg_order_items", "order_item_id", "unique"),
    Check("stg_order_items", "order_item_id", "not_null"),
    Check("stg_order_items", "order_id", "relationships", parent="stg_orders", parent_field="order_id"),
    Check("stg_order_items", "product_id", "relationships", parent="stg_products", parent_field="product_id"),
    Check("mart_customer_analytics", "customer_id", "unique"),
    Check("mart_customer_analytics", "customer_id", "not_null"),
    Check("mart_customer_analytics", "customer_segment", "accepted_values", values=SEGMENT_LABELS),
    Check("mart_product_performance", "product_id", "unique"),
    Check("mart_product_performance", "product_id", "not_null"),
)

KEY_COLUMNS = (
    ("stg_customers", "customer_id"),
    ("stg_customers", "email"),
    ("stg_products", "product_id"),
    ("stg_orders", "order_id"),
    ("stg_order_items", "order_item_id"),
)


def duplicate_key_report(models: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL key values found in two or more rows of the staged models."""
    parts = []
    for model, column in KEY_COLUMNS:
        counted = (
            models[model]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2)
        )
        parts.append(counted.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unexpected_order_status(orders: DataFrame) -> DataFrame:
    """Statuses outside the accepted list (case-sensitive, untrimmed) with their row counts."""
    status = F.col("status")
    return (
        orders.where(status.isNotNull() & ~status.isin(list(ACCEPTED_ORDER_STATUSES)))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose non-NULL customer id matches no customer; every copy is kept.

    Missing customer ids come from distinct ids, and orders are picked by a
    semi join with that set, so orders are not shuffled by customer id.
    """
    return check_relationships(orders, "customer_id", customers, "customer_id").select(
        "order_id", "customer_id", "order_date", "status"
    )


def orphan_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose order or product does not exist, flagged per missing key.

    Missing ids are found from distinct ids only (item ids combined map-side,
    anti-joined with the parents), and lines are then flagged by joining that
    missing-id set, broadcast once counted small. Lines are never shuffled by
    order or product id, so an order holding a large share of all lines does
    not land in one task.
    """
    def missing(col: str, parent: DataFrame, flag: str) -> DataFrame:
        return missing_keys(items, col, parent, col).withColumn(flag, F.lit(True))

    cols = ["order_item_id", "order_id", "product_id", "quantity", "unit_price"]
    flagged = join_bounded(items.select(*cols), missing("order_id", orders, "missing_order"), "order_id", "left")
    flagged = join_bounded(flagged, missing("product_id", products, "missing_product"), "product_id", "left")
    return flagged.select(
        *cols,
        F.coalesce(F.col("missing_order"), F.lit(False)).alias("missing_order"),
        F.coalesce(F.col("missing_product"), F.lit(False)).alias("missing_product"),
    ).where(F.col("missing_order") | F.col("missing_product"))


# --- runners over a folder of raw tables ---------------------------------------


def staged_models(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The four staged models over the raw shop tables in ``source``."""
    return {
        "stg_customers": stage_customers(scan_table(spark, source, "shop_customers")),
        "stg_orders": stage_orders(scan_table(spark, source, "shop_orders")),
        "stg_order_items": stage_order_items(scan_table(spark, source, "shop_order_items")),
        "stg_products": stage_products(scan_table(spark, source, "shop_products")),
    }


def build_customer_marts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """The whole job: stage, model, store both marts (replacing earlier builds)
    and return the data-quality report over the staged models and stored marts.

    Staged models are published as temporary views under their model names;
    they are not stored, and later steps inline their plans.
    """
    prepare_session(spark)
    models = {name: materialize_view(df, name) for name, df in staged_models(spark, source).items()}
    customer_mart = customer_analytics_mart(models["stg_customers"], models["stg_orders"], models["stg_order_items"])
    product_mart = product_performance_mart(models["stg_products"], models["stg_order_items"], models["stg_orders"])
    models["mart_customer_analytics"] = materialize_table(customer_mart, f"{target}/mart_customer_analytics")
    models["mart_product_performance"] = materialize_table(product_mart, f"{target}/mart_product_performance")
    return quality_report(spark, models, SHOP_CHECKS)


SEED_TABLES = ("shop_customers", "shop_orders", "shop_order_items", "shop_products")


def seed_schema(table: str) -> T.StructType:
    """The declared columns that a CSV file can hold; lists, such as product tags, are left out."""
    return T.StructType([f for f in SCHEMAS[table] if not isinstance(f.dataType, T.ArrayType)])


def marts_from_seeds(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the four shop tables from CSV seeds in ``folder``, build both marts and
    return their rows in one table.

    Raw tables and marts are stored under ``target``, replacing earlier builds.
    Storing the raw tables parses every value once, so a malformed one stops
    the job also in columns that no mart uses.
    """
    customers, orders, items, products = [
        materialize_table(read_seed(spark, f"{folder}/{t}", seed_schema(t)), f"{target}/{t}") for t in SEED_TABLES
    ]
    orders, items = stage_orders(orders), stage_order_items(items)
    customer_mart = customer_analytics_mart(stage_customers(customers), orders, items)
    product_mart = product_performance_mart(stage_products(products), items, orders)
    return mart_rows(
        materialize_table(customer_mart, f"{target}/mart_customer_analytics"), materialize_table(product_mart, f"{target}/mart_product_performance")
    )


def mart_rows(customer_mart: DataFrame, product_mart: DataFrame) -> DataFrame:
    """Both marts below each other: name, category, completed orders and revenue of every customer and product."""
    columns = {"customer": ("customer_id", "customer_name", "customer_segment", "lifetime_revenue"), "product": ("product_id", "product_name", "category", "gross_revenue")}
    parts = [
        mart.select(
            F.lit(kind).alias("mart"), F.col(key).alias("id"), F.col(name).alias("name"), F.col(category).alias("category"),
            "completed_orders", F.col(revenue).cast("decimal(38,2)").alias("revenue"),
        )
        for mart, (kind, (key, name, category, revenue)) in zip((customer_mart, product_mart), columns.items())
    ]
    return parts[0].union(parts[1])


def run_build_customer_marts(spark: SparkSession, source: str) -> DataFrame:
    return build_customer_marts(spark, source, job_dir(spark, "customer_marts", source))


def run_stage_customers(spark: SparkSession, source: str) -> DataFrame:
    return stage_customers(scan_table(prepare_session(spark), source, "shop_customers"))


def run_stage_orders(spark: SparkSession, source: str) -> DataFrame:
    return stage_orders(scan_table(prepare_session(spark), source, "shop_orders"))


def run_stage_order_items(spark: SparkSession, source: str) -> DataFrame:
    return stage_order_items(scan_table(prepare_session(spark), source, "shop_order_items"))


def run_stage_products(spark: SparkSession, source: str) -> DataFrame:
    return stage_products(scan_table(prepare_session(spark), source, "shop_products"))


def run_order_revenue(spark: SparkSession, source: str) -> DataFrame:
    m = staged_models(prepare_session(spark), source)
    return order_revenue(m["stg_orders"], m["stg_order_items"])


def run_customer_order_history(spark: SparkSession, source: str) -> DataFrame:
    m = staged_models(prepare_session(spark), source)
    return customer_order_history(m["stg_customers"], order_revenue(m["stg_orders"], m["stg_order_items"]))


def run_customer_analytics_mart(spark: SparkSession, source: str) -> DataFrame:
    m = staged_models(prepare_session(spark), source)
    return customer_analytics_mart(m["stg_customers"], m["stg_orders"], m["stg_order_items"])


def run_product_performance_mart(spark: SparkSession, source: str) -> DataFrame:
    m = staged_models(prepare_session(spark), source)
    return product_performance_mart(m["stg_products"], m["stg_order_items"], m["stg_orders"])


def run_segment_summary(spark: SparkSession, source: str) -> DataFrame:
    return segment_summary(run_customer_analytics_mart(spark, source))


def run_mart_revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    m = staged_models(prepare_session(spark), source)
    customer_mart = customer_analytics_mart(m["stg_customers"], m["stg_orders"], m["stg_order_items"])
    product_mart = product_performance_mart(m["stg_products"], m["stg_order_items"], m["stg_orders"])
    return mart_revenue_reconciliation(customer_mart, product_mart)


def run_customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    m = staged_models(prepare_session(spark), source)
    return customer_cohort_retention(m["stg_customers"], m["stg_orders"])


def run_duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    return duplicate_key_report(staged_models(prepare_session(spark), source))


def run_unexpected_order_status(spark: SparkSession, source: str) -> DataFrame:
    return unexpected_order_status(scan_table(prepare_session(spark), source, "shop_orders"))


def run_orphan_orders(spark: SparkSession, source: str) -> DataFrame:
    """Write the orphan orders to a quarantine table and return it."""
    prepare_session(spark)
    found = orphan_orders(scan_table(spark, source, "shop_orders"), scan_table(spark, source, "shop_customers"))
    return materialize_table(found, f"{job_dir(spark, 'quarantine', source)}/orphan_orders")


def run_orphan_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Write the orphan order lines to a quarantine table and return it."""
    prepare_session(spark)
    found = orphan_order_items(
        scan_table(spark, source, "shop_order_items"),
        scan_table(spark, source, "shop_orders"),
        scan_table(spark, source, "shop_products"),
    )
    return materialize_table(found, f"{job_dir(spark, 'quarantine', source)}/orphan_order_items")


# --- DuckDB SQL stating each result independently; the tests compare with it ---

STAGED_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS customer_name,
       lower(email) AS email, signup_date, country, state, marketing_channel
FROM shop_customers
"""

STAGED_ORDERS_SQL = "SELECT order_id, customer_id, order_date, status FROM shop_orders"

STAGED_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price,
       CAST(quantity AS DECIMAL(10,0)) * unit_price AS gross_item_revenue
FROM shop_order_items
"""

STAGED_PRODUCTS_SQL = "SELECT product_id, product_name, category, launch_date, is_active FROM shop_products"

ORDER_REVENUE_SQL = f"""
WITH headers AS (SELECT *, count(*) AS copies FROM ({STAGED_ORDERS_SQL}) GROUP BY ALL),
     baskets AS (
       SELECT order_id, count(*) AS n_lines, sum(quantity) AS units, sum(gross_item_revenue) AS gross
       FROM ({STAGED_ORDER_ITEMS_SQL}) GROUP BY order_id)
SELECT order_id, customer_id, order_date, status,
       copies * coalesce(n_lines, 0) AS item_count, copies * units AS total_units, copies * gross AS gross_order_revenue,
       if(status = 'completed', copies * gross, 0) AS net_order_revenue
FROM headers LEFT JOIN baskets USING (order_id)
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH people AS (
       SELECT customer_id, customer_name, email, signup_date, state, marketing_channel, count(*) AS copies
       FROM ({STAGED_CUSTOMERS_SQL}) GROUP BY ALL),
     done AS (
       SELECT customer_id, min(order_date) AS since, max(order_date) AS latest, count(*) AS n, avg(net_order_revenue) AS mean
       FROM ({ORDER_REVENUE_SQL}) WHERE status = 'completed' GROUP BY customer_id),
     placed AS (
       SELECT customer_id, count(*) AS n, count_if(status = 'refunded') AS refunded, count_if(status = 'cancelled') AS cancelled,
              sum(net_order_revenue) AS net
       FROM ({ORDER_REVENUE_SQL}) WHERE order_id IS NOT NULL GROUP BY customer_id)
SELECT people.* EXCLUDE (copies), since AS first_order_date, latest AS last_order_date,
       copies * coalesce(placed.n, 0) AS total_orders, copies * coalesce(done.n, 0) AS completed_orders,
       copies * coalesce(refunded, 0) AS refunded_orders, copies * coalesce(cancelled, 0) AS cancelled_orders,
       copies * coalesce(net, 0) AS lifetime_revenue, coalesce(mean, 0) AS avg_completed_order_value
FROM people LEFT JOIN placed USING (customer_id) LEFT JOIN done USING (customer_id)
"""

CUSTOMER_MART_SQL = f"""
SELECT *, CASE WHEN lifetime_revenue >= 200 THEN 'high_value'
               WHEN lifetime_revenue >= 100 THEN 'mid_value'
               WHEN lifetime_revenue > 0 THEN 'low_value'
               ELSE 'no_purchase' END AS customer_segment
FROM ({CUSTOMER_ORDER_HISTORY_SQL})
"""

PRODUCT_MART_SQL = f"""
WITH sales AS (
       SELECT product_id, order_id, status, sum(quantity) AS units, sum(gross_item_revenue) AS gross
       FROM ({STAGED_ORDER_ITEMS_SQL}) JOIN ({STAGED_ORDERS_SQL}) USING (order_id) GROUP BY ALL),
     by_status AS (SELECT product_id, status, count(*) AS n, sum(units) AS units, sum(gross) AS gross FROM sales GROUP BY ALL),
     catalogue AS (SELECT product_id, product_name, category, is_active, count(*) AS copies FROM ({STAGED_PRODUCTS_SQL}) GROUP BY ALL)
SELECT c.* EXCLUDE (copies), coalesce(d.n, 0) AS completed_orders, copies * d.units AS units_sold, copies * d.gross AS gross_revenue,
       coalesce(r.n, 0) AS refunded_orders, coalesce(x.n, 0) AS cancelled_orders
FROM catalogue c
LEFT JOIN by_status d ON d.product_id = c.product_id AND d.status = 'completed'
LEFT JOIN by_status r ON r.product_id = c.product_id AND r.status = 'refunded'
LEFT JOIN by_status x ON x.product_id = c.product_id AND x.status = 'cancelled'
"""

SEGMENT_SUMMARY_SQL = f"""
SELECT customer_segment, count(*) AS customers, sum(lifetime_revenue) AS lifetime_revenue
FROM ({CUSTOMER_MART_SQL}) GROUP BY customer_segment
"""

MART_RECONCILIATION_SQL = f"""
SELECT c.t AS customer_total, p.t AS product_total, c.t - p.t AS difference
FROM (SELECT coalesce(sum(lifetime_revenue), 0) AS t FROM ({CUSTOMER_MART_SQL})) c,
     (SELECT coalesce(sum(gross_revenue), 0) AS t FROM ({PRODUCT_MART_SQL})) p
"""

DUPLICATE_KEYS_SQL = f"""
SELECT 'stg_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS n
FROM ({STAGED_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'stg_customers', 'email', email, count(*)
FROM ({STAGED_CUSTOMERS_SQL}) WHERE email IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'stg_products', 'product_id', CAST(product_id AS VARCHAR), count(*)
FROM shop_products WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'stg_orders', 'order_id', CAST(order_id AS VARCHAR), count(*)
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'stg_order_items', 'order_item_id', CAST(order_item_id AS VARCHAR), count(*)
FROM shop_order_items WHERE order_item_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
"""

UNEXPECTED_STATUS_SQL = """
SELECT status, count(*) AS n FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('completed', 'refunded', 'cancelled')
GROUP BY status
"""

ORPHAN_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.status FROM shop_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT * FROM (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
         (i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)) AS missing_order,
         (i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)) AS missing_product
  FROM shop_order_items i
) WHERE missing_order OR missing_product
"""

CUSTOMER_MARTS_QUALITY_SQL = f"""
WITH c AS ({STAGED_CUSTOMERS_SQL}), o AS ({STAGED_ORDERS_SQL}), i AS ({STAGED_ORDER_ITEMS_SQL}),
     p AS ({STAGED_PRODUCTS_SQL}), mc AS ({CUSTOMER_MART_SQL}), mp AS ({PRODUCT_MART_SQL})
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM (
  SELECT 'stg_customers' AS model, 'customer_id' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT customer_id FROM c WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', (SELECT count(*) FROM c WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_customers', 'email', 'unique',
         (SELECT count(*) FROM (SELECT email FROM c WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_customers', 'email', 'not_null', (SELECT count(*) FROM c WHERE email IS NULL)
  UNION ALL SELECT 'stg_products', 'product_id', 'unique',
         (SELECT count(*) FROM (SELECT product_id FROM p WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_products', 'product_id', 'not_null', (SELECT count(*) FROM p WHERE product_id IS NULL)
  UNION ALL SELECT 'stg_products', 'category', 'not_null', (SELECT count(*) FROM p WHERE category IS NULL)
  UNION ALL SELECT 'stg_orders', 'order_id', 'unique',
         (SELECT count(*) FROM (SELECT order_id FROM o WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', (SELECT count(*) FROM o WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', (SELECT count(*) FROM o WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'customer_id', 'relationships',
         (SELECT count(*) FROM o WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'stg_orders', 'status', 'accepted_values',
         (SELECT count(DISTINCT status) FROM o WHERE status IS NOT NULL AND status NOT IN ('completed', 'refunded', 'cancelled'))
  UNION ALL SELECT 'stg_order_items', 'order_item_id', 'unique',
         (SELECT count(*) FROM (SELECT order_item_id FROM i WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_order_items', 'order_item_id', 'not_null', (SELECT count(*) FROM i WHERE order_item_id IS NULL)
  UNION ALL SELECT 'stg_order_items', 'order_id', 'relationships',
         (SELECT count(*) FROM i WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL))
  UNION ALL SELECT 'stg_order_items', 'product_id', 'relationships',
         (SELECT count(*) FROM i WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL))
  UNION ALL SELECT 'mart_customer_analytics', 'customer_id', 'unique',
         (SELECT count(*) FROM (SELECT customer_id FROM mc WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'mart_customer_analytics', 'customer_id', 'not_null', (SELECT count(*) FROM mc WHERE customer_id IS NULL)
  UNION ALL SELECT 'mart_customer_analytics', 'customer_segment', 'accepted_values',
         (SELECT count(DISTINCT customer_segment) FROM mc WHERE customer_segment IS NOT NULL
            AND customer_segment NOT IN ('high_value', 'mid_value', 'low_value', 'no_purchase'))
  UNION ALL SELECT 'mart_product_performance', 'product_id', 'unique',
         (SELECT count(*) FROM (SELECT product_id FROM mp WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'mart_product_performance', 'product_id', 'not_null', (SELECT count(*) FROM mp WHERE product_id IS NULL)
)
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH cohorts AS (
  SELECT customer_id, date_trunc('month', min(signup_date)) AS cohort_month FROM shop_customers
  WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month),
active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS order_month FROM shop_orders
  WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
counts AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.order_month) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM active a JOIN cohorts c ON a.customer_id = c.customer_id
  WHERE a.order_month >= c.cohort_month
  GROUP BY 1, 2)
SELECT CAST(k.cohort_month AS DATE) AS cohort_month, k.months_since, s.cohort_customers, k.active_customers,
       k.active_customers / s.cohort_customers AS retention
FROM counts k JOIN sizes s ON k.cohort_month = s.cohort_month
"""
