import pytest
from pyspark.sql import functions as F

from marketlens.plans import attach_rate, engagement, revenue
from oracle import assert_same

CASES = [
    ("revenue_per_job", revenue.run_revenue_per_job, revenue.REVENUE_PER_JOB_WEEK_SQL),
    ("revenue_per_job_weekly", revenue.run_revenue_per_job_weekly, revenue.REVENUE_PER_JOB_ALL_WEEKS_SQL),
    ("segment_attach_rate", attach_rate.run_segment_attach_rate, attach_rate.SEGMENT_ATTACH_RATE_SQL),
    ("attach_rate_daily_series", attach_rate.run_attach_rate_daily_series, attach_rate.ATTACH_RATE_ALL_DAYS_SQL),
    ("single_occupation_attach_rate", attach_rate.run_single_occupation_attach_rate,
     attach_rate.SINGLE_OCCUPATION_ATTACH_RATE_SQL),
    ("attach_rate_by_feed_type", attach_rate.run_attach_rate_by_feed_type, attach_rate.ATTACH_RATE_BY_FEED_TYPE_SQL),
    ("attach_rate_avg_over_jobs", attach_rate.run_attach_rate_avg_over_jobs, attach_rate.ATTACH_RATE_MEAN_OVER_JOBS_SQL),
    ("occupation_engagement_long", engagement.run_occupation_engagement_long, engagement.ENGAGEMENT_NL_ASSISTANTS_SQL),
    ("occupation_engagement_all", engagement.run_occupation_engagement_all, engagement.ENGAGEMENT_ALL_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, run, sql):
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source)


def test_revenue_report_is_ordered(spark, sf001):
    rows = revenue.run_revenue_per_job(spark, sf001).collect()
    occ = [r.occupation for r in rows]
    assert occ == sorted(occ, reverse=True)
    for a, b in zip(rows, rows[1:]):
        if a.occupation == b.occupation:
            assert a.country <= b.country


def test_revenue_edge_rows(spark):
    daily = spark.createDataFrame(
        [
            ("2023-08-20", "US", ["o1"], "h1", 100),  # Sunday: week of 08-14
            ("2023-08-21", "US", ["o1", "o1", ""], "h1", 1),  # Monday, repeated id counts twice
            ("2023-08-22", "US", ["o2"], None, 7),  # only NULL hashes: no jobs
            ("2023-08-22", "", ["o1"], "h2", 5),
            ("2023-08-23", "US", ["o3"], "h3", 1),
            ("2023-08-23", "US", ["o3"], "h4", 2),
            ("2023-08-23", "US", ["o3"], "h5", None),
        ],
        "day string, country string, occupations array<string>, job_hash string, revenue_cents long",
    )
    got = {(str(r.week), r.occupation): r for r in revenue.revenue_per_job(daily).collect()}
    assert got[("2023-08-14", "o1")].revenue_cents == 100
    assert got[("2023-08-21", "o1")].revenue_cents == 2 and got[("2023-08-21", "o1")].job_count == 1
    assert got[("2023-08-21", "o2")].job_count == 0 and got[("2023-08-21", "o2")].revenue_per_job is None
    # 3 cents over 3 jobs is 1 cent per job: 0.01 currency units
    assert got[("2023-08-21", "o3")].revenue_per_job == pytest.approx(0.01)
    assert len(got) == 4


def test_approx_weekly_job_count_within_bound(spark, sf001):
    daily = spark.read.parquet(f"{sf001}/job_revenue_daily.parquet")
    rows = revenue.revenue_by_occupation(daily)
    exact = rows.groupBy("week", "occupation", "country").agg(F.count_distinct("job_hash").alias("exact"))
    est = revenue.run_approx_weekly_job_count(spark, sf001)
    both = exact.join(est, ["week", "occupation", "country"], "full").collect()
    assert both
    for r in both:
        assert r.exact is not None and r.est_jobs is not None
        if r.exact == 0:
            assert r.est_jobs == 0
        else:
            assert abs(r.est_jobs - r.exact) <= 0.05 * r.exact


def test_approx_revenue_median_rank_bound(spark, sf001):
    est = {r.occupation: r.median_cents for r in revenue.run_approx_revenue_median(spark, sf001).collect()}
    daily = spark.read.parquet(f"{sf001}/job_revenue_daily.parquet")
    vals = (
        daily.where(F.col("revenue_cents").isNotNull())
        .select(F.explode("occupations").alias("o"), "revenue_cents")
        .where((F.col("o").isNotNull()) & (F.col("o") != ""))
        .groupBy("o").agg(F.sort_array(F.collect_list("revenue_cents")).alias("v"))
        .collect()
    )
    assert len(vals) == len(est)
    for r in vals:
        v, m = r.v, est[r.o]
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == m]
        assert ranks and any(abs(k - 0.5 * n) <= 0.01 * n + 1 for k in ranks)
