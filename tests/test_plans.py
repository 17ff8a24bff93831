"""Physical-plan properties that matter at scale."""

import re

import pytest

from marketlens.plans import attach_rate, cohort, engagement, revenue, rules, shop, text, visibility


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


STATELESS = [
    shop.run_customer_analytics_mart, shop.run_product_performance_mart, shop.run_duplicate_key_report,
    revenue.run_revenue_per_job, revenue.run_approx_weekly_job_count, attach_rate.run_segment_attach_rate,
    attach_rate.run_attach_rate_avg_over_jobs, engagement.run_occupation_engagement_all,
    visibility.run_partner_visibility_report, visibility.run_partner_visibility_daily, cohort.run_title_ctr_report,
    cohort.run_title_ctr_report_mobile_all, cohort.run_approx_top_clicked_titles, rules.run_phrase_rules,
    rules.run_stem_rules, text.run_normalize_spelling, text.run_spelling_change_counts, text.run_tag_facets,
]


@pytest.mark.parametrize("run", STATELESS, ids=[r.__name__ for r in STATELESS])
def test_no_python_or_cartesian_nodes(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_revenue_report_scans_its_table_once(spark, sf001):
    plan = _plan(revenue.run_revenue_per_job(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2023-08-21), LessThan(day,2023-08-28)" in plan


def test_newest_row_uses_group_limit(spark, sf001):
    plan = _plan(visibility.run_latest_job_visibility(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2


def test_product_mart_has_no_expand(spark, sf001):
    assert "Expand" not in _plan(shop.run_product_performance_mart(spark, sf001))


def test_cohort_report_reads_only_needed_columns(spark, sf001):
    plan = _plan(cohort.run_title_ctr_report(spark, sf001))
    scan = [line for line in plan.splitlines() if "impressions.parquet" in line][0]
    assert "logged_at" not in scan and "title#" not in scan


def test_no_estimate_based_broadcast(spark, sf001):
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"


def test_cohort_join_is_a_counted_broadcast(spark, sf001):
    plan = _plan(cohort.run_title_ctr_report(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # impressions are shuffled once, by title; the other exchange gathers the distinct cohort
    assert plan.count("hashpartitioning(title_id") == 1
    assert not re.search(r"hashpartitioning\(title_id#\d+L?, account_id", plan)


def test_daily_partner_series_is_one_plan_without_day_loop(spark, sf001):
    plan = _plan(visibility.run_partner_visibility_daily(spark, sf001))
    # each input table is scanned a bounded number of times, not once per day
    assert plan.count("rule_snapshots.parquet") == 1
    assert plan.count("job_snapshots.parquet") == 1
    assert plan.count("visibility_updates.parquet") <= 2


def test_orphan_quarantines_never_shuffle_lines_by_key(spark, sf001):
    # order lines and orders meet only through distinct ids and a broadcast missing-id set
    from marketlens.sources.tables import scan_table

    items = scan_table(spark, sf001, "shop_order_items")
    orders = scan_table(spark, sf001, "shop_orders")
    products = scan_table(spark, sf001, "shop_products")
    customers = scan_table(spark, sf001, "shop_customers")
    for df in (shop.orphan_order_items(items, orders, products), shop.orphan_orders(orders, customers)):
        plan = _plan(df)
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_join_bounded_falls_back_to_a_shuffle_above_the_bound(spark):
    from marketlens.operators.relational import join_bounded

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    below = _plan(join_bounded(big, small, "k", "inner", max_rows=10))
    above = _plan(join_bounded(big, small, "k", "inner", max_rows=9))
    assert "BroadcastHashJoin" in below
    assert "BroadcastHashJoin" not in above and "SortMergeJoin" in above
    assert join_bounded(big, small, "k", "inner", max_rows=9).count() == 10
