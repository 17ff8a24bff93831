"""Revenue per job: weekly revenue, distinct jobs and revenue per job by
occupation and country, plus approximate variants for very large tables.

A job's daily revenue goes in full to each of its occupations, so occupations
do not add up to a total. One aggregate over one scan computes both the sum
and the distinct job count; aggregating them separately and joining the two
back on the keys would scan the table twice for the same result, as the
filters leave no NULL keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import ratio_rounded
from marketlens.session import prepare_session
from marketlens.sources.tables import scan_table, scan_time_range

REPORT_WEEK_START = "2023-08-21"
REPORT_WEEK_END = "2023-08-28"  # exclusive


def revenue_by_occupation(daily: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily revenue rows, one per non-empty occupation, with their Monday week.

    ``start`` (inclusive) and ``end`` (exclusive) compare the ``yyyy-MM-dd``
    text column as stored, so the bound is pushed to the Parquet scan.
    Rows need a non-empty country; NULL and empty arrays yield no rows. A
    malformed day gives a NULL week instead of failing the whole job.
    """
    rows = scan_time_range(daily, "day", start, end, closed="left")
    rows = rows.where(F.col("country").isNotNull() & (F.col("country") != ""))
    rows = rows.select(
        F.trunc(F.try_to_date("day", "yyyy-MM-dd"), "week").alias("week"),
        F.explode("occupations").alias("occupation"),
        "country",
        "job_hash",
        "revenue_cents",
    )
    return rows.where(F.col("occupation").isNotNull() & (F.col("occupation") != ""))


def revenue_per_job(daily: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per week, occupation and country: revenue, distinct jobs and revenue per job.

    ``revenue_per_job`` is ``round(cents / jobs, 4) / 100`` with the exact
    quotient rounded half away from zero; NULL without jobs or revenue.
    """
    grouped = revenue_by_occupation(daily, start, end).groupBy("week", "occupation", "country").agg(
        F.sum("revenue_cents").alias("revenue_cents"),
        F.count_distinct("job_hash").alias("job_count"),
    )
    return grouped.withColumn(
        "revenue_per_job", ratio_rounded("revenue_cents", "job_count", 4, then_divide_by=100)
    )


def approx_weekly_job_count(daily: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per week, occupation and country: an estimate of distinct non-NULL jobs.

    A DataSketches HLL sketch per group is exact while the group is small and
    then keeps a fixed 2^lg_k-register state (relative standard error about
    0.8% at 14), so memory does not grow with the number of jobs.
    """
    sketch = F.hll_sketch_agg("job_hash", lg_k)
    return (
        revenue_by_occupation(daily)
        .groupBy("week", "occupation", "country")
        .agg(F.hll_sketch_estimate(sketch).alias("est_jobs"))
    )


def approx_revenue_median(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per occupation: an approximate median of daily revenue over job-days.

    ``percentile_approx`` returns one of the values, within a rank error of
    about ``n / accuracy``, from a bounded-size summary per group.
    """
    rows = daily.where(F.col("revenue_cents").isNotNull()).select(
        F.explode("occupations").alias("occupation"), "revenue_cents"
    )
    rows = rows.where(F.col("occupation").isNotNull() & (F.col("occupation") != ""))
    return rows.groupBy("occupation").agg(
        F.percentile_approx("revenue_cents", 0.5, accuracy).cast("bigint").alias("median_cents")
    )


def run_revenue_per_job(spark: SparkSession, source: str) -> DataFrame:
    """The report for the week of 2023-08-21, ordered by occupation descending, then country."""
    daily = scan_table(prepare_session(spark), source, "job_revenue_daily")
    report = revenue_per_job(daily, REPORT_WEEK_START, REPORT_WEEK_END)
    return report.orderBy(F.col("occupation").desc_nulls_last(), F.col("country").asc_nulls_last())


def run_revenue_per_job_weekly(spark: SparkSession, source: str) -> DataFrame:
    return revenue_per_job(scan_table(prepare_session(spark), source, "job_revenue_daily"))


def run_approx_weekly_job_count(spark: SparkSession, source: str) -> DataFrame:
    return approx_weekly_job_count(scan_table(prepare_session(spark), source, "job_revenue_daily"))


def run_approx_revenue_median(spark: SparkSession, source: str) -> DataFrame:
    return approx_revenue_median(scan_table(prepare_session(spark), source, "job_revenue_daily"))


def _revenue_sql(where: str) -> str:
    return f"""
SELECT week, occupation, country, revenue_cents, job_count,
       CASE WHEN job_count = 0 OR revenue_cents IS NULL THEN NULL
            ELSE (sign(revenue_cents) * ((abs(revenue_cents) * 20000 + job_count) // (2 * job_count)) / 10000.0) / 100.0
       END AS revenue_per_job
FROM (
  SELECT CAST(date_trunc('week', CAST(day AS DATE)) AS DATE) AS week, occupation, country,
         sum(revenue_cents) AS revenue_cents, count(DISTINCT job_hash) AS job_count
  FROM (SELECT day, country, job_hash, revenue_cents, unnest(occupations) AS occupation
        FROM job_revenue_daily WHERE country <> '' {where})
  WHERE occupation <> ''
  GROUP BY 1, 2, 3
)
"""


REVENUE_PER_JOB_WEEK_SQL = _revenue_sql("AND day >= '2023-08-21' AND day < '2023-08-28'")
REVENUE_PER_JOB_ALL_WEEKS_SQL = _revenue_sql("")
