"""Clicks by last job title, group comparison and the weekly dashboard against SQL and plain formulas."""

import datetime as dt
import math
import random

import pytest
from oracle import assert_same

from marketlens.plans import clicks, dashboard


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_equal_sql(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert assert_same(clicks.run_clicked_titles_by_last_title(spark, source), clicks.CLICKED_TITLES_BY_LAST_TITLE_SQL, source)
    assert assert_same(clicks.run_test_group_ctr_lift(spark, source), clicks.GROUP_CTR_LIFT_SQL, source)
    assert assert_same(dashboard.run_weekly_country_dashboard(spark, source), dashboard.WEEKLY_COUNTRY_DASHBOARD_SQL, source)


def day(n):
    return dt.date(2025, 1, n)


def test_current_resume_with_ties_and_an_active_account(spark):
    resumes = [(1, day(3), "nurse"), (1, day(3), "cook"), (1, day(3), "cook"), (1, day(3), None), (1, day(6), None), (1, day(9), "pilot"), (2, day(5), "clerk"), (None, day(1), "x")]
    days = [(1, day(n)) for n in range(1, 12)] * 40 + [(2, day(4)), (3, day(4))]
    got = clicks.titles_when_shown(spark.createDataFrame(days, "account_id long, date date"), spark.createDataFrame(resumes, "account_id long, date date, last_title string"))
    want = {(1, day(n), t) for n in (3, 4, 5) for t in ("nurse", "cook")} | {(1, day(n), "pilot") for n in (9, 10, 11)}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_error_equals_the_formula_on_single_rows(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["control", "test_a"]), draw.choice([1, 1, 1, 2, 3, 4]), draw.choice([0, 0, 1, None])) for _ in range(300)]
    rows += [("single", 5, 1), ("flat", 6, 1), ("flat", 6, 0), ("flat", 7, 1), ("flat", 7, 0), ("spider", 1, 1), (None, 1, 1), ("test_a", None, 1)]
    got = {r.grp: r for r in clicks.group_ctr_lift(spark.createDataFrame(rows, "grp string, account_id long, clicked int")).collect()}
    assert set(got) == {"control", "test_a", "single", "flat"}
    error = {}
    for grp, row in got.items():
        mine = [(a, c or 0) for g, a, c in rows if g == grp and a is not None]
        ctr, accounts = sum(c for _, c in mine) / len(mine), {a for a, _ in mine}
        assert (row.accounts, row.impressions, row.ctr) == (len(accounts), len(mine), pytest.approx(ctr))
        if len(accounts) > 1:
            apart = [sum(c - ctr for a, c in mine if a == account) for account in accounts]
            error[grp] = math.sqrt(len(accounts) / (len(accounts) - 1) * sum(x * x for x in apart)) / len(mine)
            assert row.std_error == pytest.approx(error[grp])
    a, control = got["test_a"], got["control"]
    assert a.z == pytest.approx((a.ctr - control.ctr) / math.hypot(error["test_a"], error["control"])) and a.lift == pytest.approx(a.ctr / control.ctr - 1)
    assert got["single"].std_error is None and got["single"].z is None and got["flat"].std_error == 0 and control.z is None and control.lift is None


def test_weeks_found_on_one_side_only(spark):
    daily = spark.createDataFrame([("2023-08-22", "US", "a", 5), ("2023-08-22", "US", None, 1), ("2023-08-22", "", "a", 5), ("2023-08-15", "FR", None, None)], "day string, country string, job_hash string, revenue_cents long")
    seen = spark.createDataFrame(
        [("2023-08-28 01:00:00", 1, "US", 50461, 1, 2), ("2023-08-21 01:00:00", 2, "US", 50461, None, 0)],
        "hour string, job_id long, country string, feed_id long, classes_attached int, classes_defined int",
    ).selectExpr("*", "'organic' AS visibility_level", "'' AS sponsored_status", "0 AS dupe_status", "0 AS age_days")
    got = {tuple(r) for r in dashboard.weekly_country_dashboard(daily, seen).collect()}
    week = lambda n: dt.date(2023, 8, n)
    assert got == {(week(21), "US", 6, 1, 0.06, 1, 0.0), (week(28), "US", None, None, None, 1, 0.5), (week(14), "FR", None, 0, None, None, None)}
