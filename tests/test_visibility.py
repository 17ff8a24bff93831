import pytest
from pyspark.sql import functions as F

from marketlens.plans import visibility as v
from oracle import assert_same

CASES = [
    ("blocking_rules", v.run_blocking_rules, v.BLOCKING_RULES_SQL),
    ("latest_job_visibility", v.run_latest_job_visibility, v.LATEST_JOB_VISIBILITY_SQL),
    ("blocked_jobs", v.run_blocked_jobs, v.BLOCKED_JOBS_SQL),
    ("partner_feeds", v.run_partner_feeds, v.PARTNER_FEEDS_SQL),
    ("partner_visibility_report", v.run_partner_visibility_report, v.PARTNER_VISIBILITY_REPORT_SQL),
    ("matched_rule_counts", v.run_matched_rule_counts, v.MATCHED_RULE_COUNTS_SQL),
    ("jobs_per_blocking_rule", v.run_jobs_per_blocking_rule, v.JOBS_PER_BLOCKING_RULE_SQL),
    ("partner_visibility_daily", v.run_partner_visibility_daily, v.PARTNER_VISIBILITY_DAILY_SQL),
    ("partner_visibility_by_rule_tag", v.run_partner_visibility_by_rule_tag, v.PARTNER_VISIBILITY_BY_RULE_TAG_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, run, sql):
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source)


def test_daily_series_day_equals_single_day_report(spark, sf001):
    daily = v.run_partner_visibility_daily(spark, sf001).where(F.col("day") == F.lit(v.REPORT_DAY).cast("date"))
    single = v.run_partner_visibility_report(spark, sf001)
    a = sorted(tuple(r)[1:] for r in daily.collect())
    b = sorted(tuple(r) for r in single.collect())
    assert a == b and a


def test_report_order_and_subtotals(spark, sf001):
    rows = v.run_partner_visibility_report(spark, sf001).collect()
    assert rows
    groups = [r.country_group for r in rows]
    assert groups == sorted(groups)
    for g in set(groups):
        sub = [r for r in rows if r.country_group == g]
        assert sub[-1].is_subtotal and sub[-1].feed_type == "SUBTOTAL"
        assert sub[-1].job_count <= sum(r.job_count for r in sub[:-1])


def _updates(spark, rows):
    return spark.createDataFrame(
        rows, "unixtime long, job_id long, feed_id long, visibility int, rule_ids array<string>, current_country string"
    )


def test_restored_job_and_ties(spark):
    day_end = 1745452799
    ups = _updates(spark, [
        (day_end - 100, 1, 5, 0, ["7"], "US"),  # job 1 hidden, then restored
        (day_end - 10, 1, 5, 2, ["7"], "US"),
        (day_end - 10, 2, 5, 0, ["7", "x", None], "US"),  # job 2 tied: one hidden, one visible
        (day_end - 10, 2, 5, 1, [], "US"),
        (day_end - 10, 3, 50461, 0, ["7"], "US"),  # indexed feed: excluded
        (day_end - 5, 4, 5, 0, ["8"], "US"),  # names only a risk rule
        (day_end - 5, 5, 5, None, ["7"], "US"),  # NULL status is not hidden
    ])
    rules = spark.createDataFrame(
        [(1745366500, 7, "nowhere", ["1", None], ["cat_spam"], None),
         (1745366500, 8, "nowhere", ["997"], ["cat_risk"], None)],
        "unixtime long, rule_id long, visibility string, tag_ids array<string>, tags array<string>, deleted_at long",
    )
    # rule 7's tag array holds a NULL without the risk tag: unknown, so excluded
    blocking = v.blocking_rules(rules, 1745366400, day_end)
    assert blocking.count() == 0
    rules2 = spark.createDataFrame(
        [(1745366500, 7, "nowhere", ["1"], ["cat_spam"], None), (1745366500, 8, "nowhere", ["997"], ["x"], None)],
        "unixtime long, rule_id long, visibility string, tag_ids array<string>, tags array<string>, deleted_at long",
    )
    blocking = v.blocking_rules(rules2, 1745366400, day_end)
    latest = v.latest_job_visibility(ups, 1742688000, day_end)
    assert latest.where("job_id = 2").count() == 2
    blocked = sorted(r.job_id for r in v.blocked_jobs(latest, blocking).collect())
    assert blocked == [2]


def test_report_recounts_subtotals_and_groups_nulls(spark):
    start, end = 1745366400, 1745452799
    snaps = spark.createDataFrame(
        [
            (start + 10, 1, "US", 5, "xml"),
            (start + 20, 1, "US", 5, "jobapi"),  # one job under two feed types
            (start + 30, 2, None, 5, None),  # NULL country and feed type
            (start + 40, 3, "JP", 50461, "xml"),  # indexed feed: excluded
            (start + 50, 4, "", 6, "xml"),  # feed not a partner feed
            (start + 60, 5, "JP", 5, "xml"),  # not blocked
            (end + 1, 6, "US", 5, "xml"),  # next day
        ],
        "unixtime long, job_id long, country string, feed_id long, feed_type string",
    )
    blocked = spark.createDataFrame([(1,), (2,), (3,), (4,), (6,)], "job_id long")
    feeds = spark.createDataFrame([(5,), (50461,)], "feed_id long")
    rows = [tuple(r) for r in v.partner_visibility_report(snaps, blocked, feeds, start, end).collect()]
    assert rows == [
        ("RoW", None, False, 1),
        ("RoW", "SUBTOTAL", True, 1),
        ("US", "jobapi", False, 1),
        ("US", "xml", False, 1),
        ("US", "SUBTOTAL", True, 1),
    ]
