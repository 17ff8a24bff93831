import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.columns import ratio_text
from marketlens.plans import cohort as c
from marketlens.sources.tables import scan_table
from oracle import assert_same

CASES = [
    ("qualified_cohort", c.run_qualified_cohort, c.QUALIFIED_COHORT_SQL),
    ("title_ctr_report", c.run_title_ctr_report, c.TITLE_CTR_REPORT_SQL),
    ("title_ctr_report_mobile_all", c.run_title_ctr_report_mobile_all, c.TITLE_CTR_REPORT_MOBILE_ALL_SQL),
    ("associate_title_ctr", c.run_associate_title_ctr, c.ASSOCIATE_TITLE_CTR_SQL),
    ("title_ctr_by_device", c.run_title_ctr_by_device, c.TITLE_CTR_BY_DEVICE_SQL),
    ("ctr_report_reconciliation", c.run_ctr_report_reconciliation, c.CTR_REPORT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, run, sql):
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source)


def test_ratio_text_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 32), (0, 5), (2, 3), (5, 0), (None, 4), (1, 1)], "n long, d long")
    got = [r.t for r in df.select(ratio_text("n", "d").alias("t")).collect()]
    assert got == ["0.0313", "0.0000", "0.6667", None, None, "1.0000"]


def test_top_k_order_and_laws(spark, sf001):
    rows = c.run_title_ctr_report(spark, sf001).collect()
    assert 0 < len(rows) <= 100
    keys = [(-(r.qualified_clicks if r.qualified_clicks is not None else -1), r.title_id) for r in rows]
    assert keys == sorted(keys)
    for r in c.run_title_ctr_by_device(spark, sf001).collect():
        assert r.qualified_clicks <= r.all_clicks and r.qualified_rows <= r.all_rows


def test_cohort_edge_rows(spark):
    d = dt.date
    resumes = spark.createDataFrame(
        [
            (1, d(2020, 1, 1), "us", "yes", "law school", "attorney", None),
            (1, d(2020, 1, 1), "us", "no", "law school", "attorney", None),  # second résumé: one qualifying is enough
            (2, d(2020, 1, 1), "US", "yes", "law", "attorney", None),  # case matters
            (3, d(2020, 1, 1), "us", "yes", "law", "attorney assistant", None),
            (None, d(2020, 1, 1), "us", "yes", "attorney", "attorney", None),
            (4, d(2010, 1, 1), "us", "yes", "law", "attorney", None),
            (5, d(2020, 1, 1), "us", "yes", None, "attorney", None),
        ],
        "account_id long, date date, country string, searchable string, degree string, last_title string, "
        "summary string",
    )
    got = sorted((r.account_id is None, r.account_id) for r in c.qualified_cohort(resumes).collect())
    assert got == [(False, 1), (True, None)]


def test_approx_title_reach_within_bound(spark, sf001):
    imp = spark.read.parquet(f"{sf001}/impressions.parquet")
    exact = {r.title_id: r.exact for r in imp.groupBy("title_id").agg(F.count_distinct("account_id").alias("exact")).collect()}
    est = {r.title_id: r.est_accounts for r in c.run_approx_title_reach(spark, sf001).collect()}
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert (est[t] == 0) if n == 0 else abs(est[t] - n) <= 0.05 * n


def test_top_clicked_titles_bounds(spark, odd):
    imp = spark.read.parquet(f"{odd}/impressions.parquet").where(F.col("title_id").isNotNull())
    exact = {r.title_id: r.c for r in imp.groupBy("title_id").agg(F.coalesce(F.sum("clicked"), F.lit(0)).alias("c")).collect()}
    n = sum(exact.values())
    got = {r.title_id: r.est_clicks for r in c.run_approx_top_clicked_titles(spark, odd).collect()}
    assert {t for t, v in exact.items() if v > 0.01 * n} <= set(got)
    assert all(exact[t] > 0.005 * n and abs(v - exact[t]) <= 0.001 * n for t, v in got.items())


def test_ctr_quantiles_rank_bound(spark, sf001):
    imp = spark.read.parquet(f"{sf001}/impressions.parquet").where(F.col("title_id").isNotNull())
    per = imp.groupBy("device", "title_id").agg(
        (F.coalesce(F.sum("clicked"), F.lit(0)) / F.count(F.lit(1))).alias("ctr"))
    values = {}
    for r in per.collect():
        values.setdefault(r.device, []).append(r.ctr)
    for r in c.run_approx_title_ctr_quantiles(spark, sf001).collect():
        v = sorted(values[r.device])
        n = len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_weekly_reach_from_daily_sketches(spark, odd):
    imp = spark.read.parquet(f"{odd}/impressions.parquet")
    exact = {
        (r.week, r.title_id): r.n
        for r in imp.groupBy(F.trunc("date", "week").alias("week"), "title_id")
        .agg(F.count_distinct("account_id").alias("n")).collect()
    }
    est = {(r.week, r.title_id): r.est_accounts for r in c.run_weekly_title_reach(spark, odd).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0) if n == 0 else abs(est[k] - n) <= 0.05 * n


def test_cohort_through_sql_with_named_parameters(spark, odd):
    resumes = spark.read.parquet(f"{odd}/resumes.parquet")
    via_sql = sorted(r.account_id or -1 for r in c.qualified_cohort_sql(resumes, view="resumes_params").collect())
    via_df = sorted(r.account_id or -1 for r in c.qualified_cohort(resumes).collect())
    assert via_sql == via_df and via_df
    # another binding of the same text gives the same rows as the DataFrame form with those values
    other = c.qualified_cohort_sql(resumes, view="resumes_params", title="a", degree="e", exclude_title="zz")
    same = c.qualified_cohort(resumes, title="a", degree="e", exclude_title="zz")
    assert sorted(r.account_id or -1 for r in other.collect()) == sorted(r.account_id or -1 for r in same.collect())


def test_reports_under_a_hot_account(spark):
    # made-up impressions: account 1 holds a third of all rows and is in the cohort
    import random

    rnd = random.Random(7)
    d, ts = dt.date(2025, 1, 10), dt.datetime(2025, 1, 10)
    rows = []
    for i in range(3000):
        account = 1 if i % 3 == 0 else rnd.randint(2, 400)
        clicked = rnd.choice([0, 1, None])
        device = rnd.choice(["desktop", "mobile"])
        rows.append((d, account, rnd.randint(1, 30), "us", rnd.choice(["control", "test_a"]), clicked, device, "t", ts))
    imp = spark.createDataFrame(
        rows, "date date, account_id long, title_id long, country string, grp string, clicked int, device string, "
        "title string, logged_at timestamp")
    members = {1} | set(range(2, 60))
    cohort_df = spark.createDataFrame([(a,) for a in members], "account_id long")
    got = {(r.title_id, r.device): r for r in c.title_ctr_by_device(imp, cohort_df, as_of="2025-02-01").collect()}
    want = {}
    for _, acc, title, _, _, clicked, device, _, _ in rows:
        w = want.setdefault((title, device), [0, 0, 0, 0])
        q = acc in members
        w[0] += q
        w[1] += (clicked or 0) if q else 0
        w[2] += 1
        w[3] += clicked or 0
    assert set(got) == set(want)
    for key, (qr, qc, ar, ac) in want.items():
        r = got[key]
        assert (r.qualified_rows, r.qualified_clicks, r.all_rows, r.all_clicks) == (qr, qc, ar, ac)


def test_a_cohort_too_large_to_broadcast_gives_the_same_counts(spark, sf001):
    rows = c.report_impressions(scan_table(spark, sf001, "impressions"), "2024-10-30")
    # one account holds every other impression
    rows = rows.withColumn("account_id", F.when(F.xxhash64("title_id", "logged_at") % 2 == 0, F.lit(7)).otherwise(F.col("account_id")))
    members = scan_table(spark, sf001, "resumes").select("account_id").distinct()

    def measures(limit):
        counts = c.flagged_counts(rows, members, match=F.col("title").contains("a"), max_members=limit)
        return sorted(counts.groupBy("title_id", "device", "qualified").agg(F.sum("rows"), F.sum("clicks"), F.max("match")).collect(), key=str)

    assert measures(0) == measures(10**9)
