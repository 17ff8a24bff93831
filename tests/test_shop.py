import datetime as dt
from decimal import Decimal

import pytest

from marketlens.plans import shop
from oracle import assert_same

D = dt.date

CASES = [
    ("stage_customers", shop.run_stage_customers, shop.STAGED_CUSTOMERS_SQL),
    ("stage_orders", shop.run_stage_orders, shop.STAGED_ORDERS_SQL),
    ("stage_order_items", shop.run_stage_order_items, shop.STAGED_ORDER_ITEMS_SQL),
    ("stage_products", shop.run_stage_products, shop.STAGED_PRODUCTS_SQL),
    ("order_revenue", shop.run_order_revenue, shop.ORDER_REVENUE_SQL),
    ("customer_order_history", shop.run_customer_order_history, shop.CUSTOMER_ORDER_HISTORY_SQL),
    ("customer_analytics_mart", shop.run_customer_analytics_mart, shop.CUSTOMER_MART_SQL),
    ("product_performance_mart", shop.run_product_performance_mart, shop.PRODUCT_MART_SQL),
    ("segment_summary", shop.run_segment_summary, shop.SEGMENT_SUMMARY_SQL),
    ("mart_revenue_reconciliation", shop.run_mart_revenue_reconciliation, shop.MART_RECONCILIATION_SQL),
    ("duplicate_key_report", shop.run_duplicate_key_report, shop.DUPLICATE_KEYS_SQL),
    ("unexpected_order_status", shop.run_unexpected_order_status, shop.UNEXPECTED_STATUS_SQL),
    ("orphan_orders", shop.run_orphan_orders, shop.ORPHAN_ORDERS_SQL),
    ("orphan_order_items", shop.run_orphan_order_items, shop.ORPHAN_ORDER_ITEMS_SQL),
    ("build_customer_marts", shop.run_build_customer_marts, shop.CUSTOMER_MARTS_QUALITY_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, run, sql):
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source)


def _garden_shop(spark):
    """An invented garden shop: five customers, three products, seven orders."""
    customers = spark.createDataFrame(
        [(i, name, "Moss", f"{name}@garden.test", D(2022, 4, 1), "NZ", None, "fair") for i, name in enumerate(["Ada", "Ben", "Cleo", "Dov", "Eva"], 11)],
        "customer_id long, first_name string, last_name string, email string, signup_date date, "
        "country string, state string, marketing_channel string",
    )
    spade, seeds, bench = 1, 2, 3
    baskets = {
        (1, 11, D(2022, 5, 1), "completed"): [(spade, 3, "10.50"), (seeds, 1, "7.25")],
        (2, 11, D(2022, 6, 10), "refunded"): [(seeds, 2, "7.25")],
        (3, 12, D(2022, 6, 11), "completed"): [(bench, 1, "260.00")],
        (4, 13, D(2022, 7, 1), "cancelled"): [(spade, 1, "10.50")],
        (5, 14, D(2022, 7, 2), "completed"): [(spade, 2, "10.50")],
        (6, 14, D(2022, 8, 15), "completed"): [(seeds, 4, "7.25")],
        (7, 14, D(2022, 9, 9), "completed"): [(bench, 1, "70.10")],
    }
    orders = spark.createDataFrame(list(baskets), "order_id long, customer_id long, order_date date, status string")
    lines = [(order[0], *line) for order, basket in baskets.items() for line in basket]
    items = spark.createDataFrame(
        [(n, o, p, q, Decimal(price)) for n, (o, p, q, price) in enumerate(lines)],
        "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)",
    )
    products = spark.createDataFrame(
        [(spade, "Spade", "tools", D(2021, 1, 1), True), (seeds, "Seeds", "plants", D(2021, 1, 1), True), (bench, "Bench", None, D(2021, 1, 1), False)],
        "product_id long, product_name string, category string, launch_date date, is_active boolean",
    )
    return shop.stage_customers(customers), shop.stage_orders(orders), shop.stage_order_items(items), shop.stage_products(products)


def test_marts_worked_out_by_hand(spark):
    c, o, i, p = _garden_shop(spark)
    mart = shop.customer_analytics_mart(c, o, i)
    found = {r.customer_id: (r.total_orders, r.completed_orders, r.lifetime_revenue, r.customer_segment) for r in mart.collect()}
    assert found == {
        11: (2, 1, Decimal("38.75"), "low_value"),
        12: (1, 1, Decimal("260.00"), "high_value"),
        13: (1, 0, Decimal("0.00"), "no_purchase"),
        14: (3, 3, Decimal("120.10"), "mid_value"),
        15: (0, 0, Decimal("0.00"), "no_purchase"),
    }
    dov = mart.where("customer_id = 14").first()
    assert (dov.first_order_date, dov.last_order_date) == (D(2022, 7, 2), D(2022, 9, 9))
    assert dov.avg_completed_order_value == Decimal("40.033333")
    products = shop.product_performance_mart(p, i, o)
    sold = {r.product_name: (r.completed_orders, r.units_sold, r.gross_revenue, r.refunded_orders, r.cancelled_orders) for r in products.collect()}
    assert sold == {
        "Spade": (2, 5, Decimal("52.50"), 0, 1),
        "Seeds": (2, 5, Decimal("36.25"), 1, 0),
        "Bench": (2, 2, Decimal("330.10"), 0, 0),
    }
    totals = shop.mart_revenue_reconciliation(mart, products).first()
    assert totals.customer_total == totals.product_total == Decimal("418.85") and totals.difference == 0


def test_edge_rows(spark):
    """Completed order without lines, repeated order and customer rows, boundary revenue."""
    c = shop.stage_customers(spark.createDataFrame(
        [(1, "A", None, "X@Y.com ", None, None, None, None), (1, "A", None, "X@Y.com ", None, None, None, None),
         (2, "B", "C", None, None, None, None, None), (3, "D", "E", None, None, None, None, None)],
        "customer_id long, first_name string, last_name string, email string, signup_date date, "
        "country string, state string, marketing_channel string"))
    o = shop.stage_orders(spark.createDataFrame(
        [(10, 1, D(2024, 1, 1), "completed"), (11, 1, D(2024, 1, 2), "completed"),
         (12, 2, D(2024, 1, 3), "completed"), (12, 2, D(2024, 1, 3), "completed"),
         (13, 3, D(2024, 1, 4), "Completed"), (14, None, D(2024, 1, 5), "completed")],
        "order_id long, customer_id long, order_date date, status string"))
    i = shop.stage_order_items(spark.createDataFrame(
        [(1, 10, 1, 2, Decimal("50.00")), (2, 12, 1, 1, Decimal("100.00")), (3, 12, 1, None, Decimal("5.00")),
         (4, 13, 2, 1, Decimal("9.99"))],
        "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)"))
    rev = {r.order_id: r for r in shop.order_revenue(o, i).collect()}
    assert rev[11].item_count == 0 and rev[11].gross_order_revenue is None and rev[11].net_order_revenue is None
    assert rev[12].item_count == 4 and rev[12].total_units == 2 and rev[12].gross_order_revenue == Decimal("200.00")
    assert rev[13].net_order_revenue == 0
    rows = shop.customer_analytics_mart(c, o, i).collect()
    by_id = {r.customer_id: r for r in rows}
    assert len(rows) == 3 and by_id[1].email == "x@y.com " and by_id[1].customer_name is None
    # customer 1 appears twice: its orders double, its mean does not change
    assert by_id[1].total_orders == 4 and by_id[1].lifetime_revenue == Decimal("200.00")
    assert by_id[1].avg_completed_order_value == Decimal("100.000000") and by_id[1].customer_segment == "high_value"
    assert by_id[2].lifetime_revenue == Decimal("200.00") and by_id[2].total_orders == 1
    assert by_id[3].lifetime_revenue == 0 and by_id[3].customer_segment == "no_purchase"
    assert by_id[3].completed_orders == 0 and by_id[3].total_orders == 1


def test_quality_report_flags_corrupt_rows(spark, odd):
    report = {(r.model, r.column_name, r.check_name): r for r in shop.run_build_customer_marts(spark, odd).collect()}
    assert len(report) == 21
    assert not report[("stg_orders", "status", "accepted_values")].passed
    assert not report[("stg_customers", "customer_id", "unique")].passed
    assert report[("mart_product_performance", "product_id", "not_null")].passed


def test_rerun_gives_same_marts(spark, sf0001):
    first = sorted(tuple(r) for r in shop.run_build_customer_marts(spark, sf0001).collect())
    second = sorted(tuple(r) for r in shop.run_build_customer_marts(spark, sf0001).collect())
    assert first == second


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cohort_retention_matches_duckdb_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same(shop.run_customer_cohort_retention(spark, source), shop.CUSTOMER_COHORT_RETENTION_SQL, source)


def test_cohort_retention_edges(spark):
    c = shop.stage_customers(spark.createDataFrame(
        [(1, "A", "B", None, D(2024, 1, 15), None, None, None), (1, "A", "B", None, D(2024, 2, 1), None, None, None),
         (2, "C", "D", None, D(2024, 1, 31), None, None, None), (3, "E", "F", None, None, None, None, None)],
        "customer_id long, first_name string, last_name string, email string, signup_date date, "
        "country string, state string, marketing_channel string"))
    o = shop.stage_orders(spark.createDataFrame(
        [(10, 1, D(2024, 1, 20), "completed"), (11, 1, D(2024, 1, 25), "completed"), (12, 1, D(2024, 3, 2), "completed"),
         (13, 2, D(2024, 3, 9), "refunded"), (14, 3, D(2024, 1, 9), "completed"), (15, 9, D(2024, 1, 9), "completed"),
         (16, 2, D(2023, 12, 9), "completed")],
        "order_id long, customer_id long, order_date date, status string"))
    got = {(r.cohort_month, r.months_since): (r.cohort_customers, r.active_customers, r.retention)
           for r in shop.customer_cohort_retention(c, o).collect()}
    assert got == {(D(2024, 1, 1), 0): (2, 1, 0.5), (D(2024, 1, 1), 2): (2, 1, 0.5)}
