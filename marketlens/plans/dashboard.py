"""The job-posting dashboard: weekly revenue per job beside job volume and attach rate, by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import ratio_rounded
from marketlens.plans.attach_rate import SEGMENT_COUNTRIES, eligible_snapshots
from marketlens.session import prepare_session
from marketlens.sources.tables import scan_table


def weekly_country_dashboard(daily: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per week and country found in ``daily`` revenue or in job ``snapshots``.

    Both are aggregated to weeks and countries apart, each at its own grain:
    revenue rows once each, whatever their occupations, and snapshot rows per
    job first, so that each job weighs the same in the attach rate. The two
    results are then laid over each other; what only one side knows leaves the
    other's columns NULL.
    """
    keys = ["week", "country"]
    paid = daily.where("country != ''").select(F.trunc(F.try_to_date("day", "yyyy-MM-dd"), "week").alias("week"), "country", "job_hash", "revenue_cents")
    revenue = paid.groupBy(*keys).agg(F.sum("revenue_cents").alias("revenue_cents"), F.count_distinct("job_hash").alias("paid_jobs"))
    seen = eligible_snapshots(snapshots, countries=SEGMENT_COUNTRIES)
    per_job = seen.groupBy(F.trunc("day", "week").alias("week"), "country", "job_id").agg(
        F.sum(F.coalesce("classes_attached", F.lit(0))).alias("attached"), F.sum("classes_defined").alias("defined")
    )
    volume = per_job.groupBy(*keys).agg(F.count("job_id").alias("job_volume"), F.avg(F.col("attached") / F.greatest("defined", F.lit(1))).alias("attach_rate"))
    both = revenue.unionByName(volume, allowMissingColumns=True)
    merged = both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("revenue_cents", "paid_jobs", "job_volume", "attach_rate")])
    per_paid_job = ratio_rounded("revenue_cents", "paid_jobs", 4, then_divide_by=100)
    return merged.select(*keys, "revenue_cents", "paid_jobs", per_paid_job.alias("revenue_per_job"), "job_volume", "attach_rate")


def run_weekly_country_dashboard(spark: SparkSession, source: str) -> DataFrame:
    prepare_session(spark)
    return weekly_country_dashboard(scan_table(spark, source, "job_revenue_daily"), scan_table(spark, source, "job_snapshots"))


# --- DuckDB SQL stating the result independently; the tests compare with it ---

WEEKLY_COUNTRY_DASHBOARD_SQL = f"""
WITH revenue AS (
  SELECT CAST(date_trunc('week', CAST(day AS DATE)) AS DATE) AS week, country, CAST(sum(revenue_cents) AS BIGINT) AS revenue_cents, count(DISTINCT job_hash) AS paid_jobs
  FROM job_revenue_daily WHERE country <> '' GROUP BY ALL
),
jobs AS (
  SELECT CAST(date_trunc('week', CAST(hour[1:10] AS DATE)) AS DATE) AS week, country, job_id,
         sum(coalesce(classes_attached, 0)) / greatest(sum(classes_defined), 1) AS rate
  FROM job_snapshots
  WHERE (visibility_level IN ('jobalert', 'organic') OR (visibility_level = 'sponsored' AND sponsored_status = 'spon_active'))
    AND dupe_status <> 1 AND age_days = 0 AND feed_id = 50461 AND classes_defined >= 0 AND country IN {SEGMENT_COUNTRIES}
  GROUP BY ALL
),
volume AS (SELECT week, country, count(*) AS job_volume, avg(rate) AS attach_rate FROM jobs GROUP BY ALL)
SELECT week, country, revenue_cents, paid_jobs,
       CASE WHEN paid_jobs > 0 THEN sign(revenue_cents) * ((abs(revenue_cents)::HUGEINT * 20000 + paid_jobs) // (2 * paid_jobs)) / 10000.0 / 100 END AS revenue_per_job,
       job_volume, attach_rate
FROM revenue FULL JOIN volume USING (week, country)
"""
