import datetime as dt
import math

from pyspark.sql import functions as F

from marketlens.plans import propensity


def _impressions(spark, rows):
    return spark.createDataFrame(
        rows,
        "date date, account_id long, title_id long, country string, grp string, clicked int, device string, "
        "title string, logged_at timestamp",
    )


def test_model_recovers_a_strong_signal(spark):
    # made-up traffic: mobile impressions are clicked far more often than desktop ones
    d, ts = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)
    rows = []
    for i in range(4000):
        mobile = i % 2 == 0
        clicked = int((i % 10) < (6 if mobile else 1))
        rows.append((d, i, 1 + i % 4, "us", "control", clicked, "mobile" if mobile else "desktop", "t", ts))
    imp = _impressions(spark, rows)
    cohort = spark.createDataFrame([(1,)], "account_id long")
    out = propensity.click_propensity(imp, cohort).collect()
    assert {r.title_id for r in out} == {1, 2, 3, 4}
    assert all(r.holdout_auc > 0.75 for r in out)
    by_title = {r.title_id: r for r in out}
    # titles 1 and 3 are shown on mobile only (even i), titles 2 and 4 on desktop only
    assert by_title[1].predicted_ctr > 3 * by_title[2].predicted_ctr
    for r in out:
        assert abs(r.predicted_ctr - r.observed_ctr) < 0.05


def test_scores_every_title_with_calibrated_rates(spark, sf001):
    out = propensity.run_click_propensity_model(spark, sf001)
    rows = out.collect()
    imp = spark.read.parquet(f"{sf001}/impressions.parquet").where(F.col("clicked").isNotNull())
    titles = imp.select("title_id").distinct().count()
    assert len(rows) == titles
    total = sum(r.impressions for r in rows)
    predicted = sum(r.predicted_ctr * r.impressions for r in rows) / total
    observed = sum(r.clicks for r in rows) / total
    assert math.isclose(predicted, observed, rel_tol=0.1)
    assert all(0.0 <= r.predicted_ctr <= 1.0 for r in rows)
