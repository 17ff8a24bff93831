"""Segment-class attach rate of new, visible, non-duplicate jobs of the indexed feed.

A job's rate for a day is the sum, over its hourly snapshot rows, of attached /
defined classes (terms with no defined classes skipped), rounded to 4 places.
Variants: one day or every day, a mean over jobs, and jobs with exactly one
occupation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import str_count_char
from marketlens.session import prepare_session
from marketlens.sources.tables import scan_table, scan_time_range

INDEXED_FEED = 50461
REPORT_DAY_START = "2023-08-21 00:00:00"
REPORT_DAY_END = "2023-08-22 00:00:00"  # exclusive
# Countries of the segment report, in report order.
SEGMENT_COUNTRIES = (
    "US", "CA", "DE", "FR", "GB", "NL", "AU", "MX", "ES", "BR", "IT", "IE", "BE", "CH", "SE", "PL", "SG", "IN", "JP",
)


def eligible_snapshots(
    snapshots: DataFrame,
    start: str | None = None,
    end: str | None = None,
    feed: int | None = INDEXED_FEED,
    countries=SEGMENT_COUNTRIES,
) -> DataFrame:
    """Snapshot rows of new (age 0), visible, non-duplicate jobs of ``feed`` (None:
    of every feed, also an unknown one) with a defined class count, in ``[start, end)`` of the sortable ``hour`` text.

    Every comparison is exact and a NULL fails it. The country list is a
    filter on a grouping key, so it is applied to rows before aggregation.
    """
    level = F.col("visibility_level")
    visible = level.isin("jobalert", "organic") | (
        (level == "sponsored") & (F.col("sponsored_status") == "spon_active")
    )
    rows = scan_time_range(snapshots, "hour", start, end, closed="left")
    cond = (
        visible
        & (F.col("dupe_status") != 1)
        & (F.col("age_days") == 0)
        & (F.col("classes_defined") >= 0)
    )
    if feed is not None:
        cond = cond & (F.col("feed_id") == feed)
    if countries is not None:
        cond = cond & F.col("country").isin(list(countries))
    return rows.where(cond).withColumn("day", F.try_to_date(F.substring("hour", 1, 10), "yyyy-MM-dd"))


def _rate_term() -> Column:
    defined = F.col("classes_defined")
    return F.when(defined != 0, F.col("classes_attached").cast("double") / defined.cast("double"))


def summed_attach_rate(rows: DataFrame) -> DataFrame:
    """Per (day, country, occupation, job_id): the rounded sum of rate terms; groups
    whose sum is NULL (no usable term) are dropped."""
    return (
        rows.groupBy("day", "country", "occupation", "job_id")
        .agg(F.round(F.sum(_rate_term()), 4).alias("attach_rate"))
        .where(F.col("attach_rate").isNotNull())
    )


def occupations_with_one_underscore(rows: DataFrame) -> DataFrame:
    """A row per occupation code with at most one underscore (NULL codes dropped)."""
    out = rows.withColumn("occupation", F.explode("occupations"))
    return out.where(F.col("occupation").isNotNull() & (str_count_char("occupation", "_") <= 1))


def segment_attach_rate(snapshots: DataFrame, start=REPORT_DAY_START, end=REPORT_DAY_END) -> DataFrame:
    return summed_attach_rate(occupations_with_one_underscore(eligible_snapshots(snapshots, start, end)))


def single_occupation_attach_rate(snapshots: DataFrame, start=REPORT_DAY_START, end=REPORT_DAY_END) -> DataFrame:
    """As the segment rate, but only rows whose occupation list has exactly one
    element, which must not be NULL."""
    rows = eligible_snapshots(snapshots, start, end).where(F.size("occupations") == 1)
    rows = rows.withColumn("occupation", F.col("occupations")[0]).where(F.col("occupation").isNotNull())
    return summed_attach_rate(rows)


def attach_rate_avg_over_jobs(snapshots: DataFrame, start=REPORT_DAY_START, end=REPORT_DAY_END) -> DataFrame:
    """Per (day, country, occupation): the mean over jobs of sum(attached) /
    max(sum(defined), 1), NULLs counted as 0, and the number of jobs.

    Two aggregations: per job first (partial aggregates shuffle on the job
    key), then per group.
    """
    rows = occupations_with_one_underscore(eligible_snapshots(snapshots, start, end))
    per_job = rows.groupBy("day", "country", "occupation", "job_id").agg(
        F.sum(F.coalesce(F.col("classes_attached"), F.lit(0))).alias("_a"),
        F.sum(F.coalesce(F.col("classes_defined"), F.lit(0))).alias("_d"),
    )
    ratio = F.col("_a").cast("double") / F.greatest(F.col("_d"), F.lit(1)).cast("double")
    return per_job.groupBy("day", "country", "occupation").agg(
        F.count(F.lit(1)).alias("jobs"), F.avg(ratio).alias("avg_attach_rate")
    )


def attach_rate_by_feed_type(snapshots: DataFrame, start=REPORT_DAY_START, end=REPORT_DAY_END) -> DataFrame:
    """Per (day, country, occupation, feed_type) over all feeds: the jobs with a rate and the mean of their rates.

    A job's rate is the unrounded sum of its terms within the group, so a job
    seen under two feed types has a rate in each. Groups without any are left out.
    """
    rows = occupations_with_one_underscore(eligible_snapshots(snapshots, start, end, feed=None))
    keys = ["day", "country", "occupation", "feed_type"]
    per_job = rows.groupBy(*keys, "job_id").agg(F.sum(_rate_term()).alias("rate")).where("rate IS NOT NULL")
    return per_job.groupBy(*keys).agg(F.count("rate").alias("jobs"), F.avg("rate").alias("attach_rate"))


def run_attach_rate_by_feed_type(spark: SparkSession, source: str) -> DataFrame:
    return attach_rate_by_feed_type(scan_table(prepare_session(spark), source, "job_snapshots"))


def run_segment_attach_rate(spark: SparkSession, source: str) -> DataFrame:
    return segment_attach_rate(scan_table(prepare_session(spark), source, "job_snapshots"))


def run_attach_rate_daily_series(spark: SparkSession, source: str) -> DataFrame:
    return segment_attach_rate(scan_table(prepare_session(spark), source, "job_snapshots"), None, None)


def run_single_occupation_attach_rate(spark: SparkSession, source: str) -> DataFrame:
    return single_occupation_attach_rate(scan_table(prepare_session(spark), source, "job_snapshots"))


def run_attach_rate_avg_over_jobs(spark: SparkSession, source: str) -> DataFrame:
    return attach_rate_avg_over_jobs(scan_table(prepare_session(spark), source, "job_snapshots"))


_COUNTRY_LIST_SQL = ", ".join(f"'{c}'" for c in SEGMENT_COUNTRIES)
_ELIGIBLE_SQL = f"""
SELECT *, CAST(substr(hour, 1, 10) AS DATE) AS day FROM job_snapshots
WHERE (visibility_level IN ('jobalert', 'organic') OR (visibility_level = 'sponsored' AND sponsored_status = 'spon_active'))
  AND dupe_status <> 1 AND age_days = 0 AND feed_id = 50461 AND classes_defined >= 0
  AND country IN ({_COUNTRY_LIST_SQL})
"""


def _summed_sql(hour_filter: str) -> str:
    return f"""
SELECT day, country, occupation, job_id,
       round(sum(CASE WHEN classes_defined <> 0 THEN CAST(classes_attached AS DOUBLE) / classes_defined END), 4) AS attach_rate
FROM (SELECT *, unnest(occupations) AS occupation FROM ({_ELIGIBLE_SQL}) WHERE 1 = 1 {hour_filter})
WHERE occupation IS NOT NULL AND length(occupation) - length(replace(occupation, '_', '')) <= 1
GROUP BY 1, 2, 3, 4
HAVING attach_rate IS NOT NULL
"""


SEGMENT_ATTACH_RATE_SQL = _summed_sql("AND hour >= '2023-08-21 00:00:00' AND hour < '2023-08-22 00:00:00'")
ATTACH_RATE_ALL_DAYS_SQL = _summed_sql("")

SINGLE_OCCUPATION_ATTACH_RATE_SQL = f"""
SELECT day, country, occupations[1] AS occupation, job_id,
       round(sum(CASE WHEN classes_defined <> 0 THEN CAST(classes_attached AS DOUBLE) / classes_defined END), 4) AS attach_rate
FROM ({_ELIGIBLE_SQL})
WHERE hour >= '2023-08-21 00:00:00' AND hour < '2023-08-22 00:00:00'
  AND len(occupations) = 1 AND occupations[1] IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING attach_rate IS NOT NULL
"""

ATTACH_RATE_MEAN_OVER_JOBS_SQL = f"""
SELECT day, country, occupation, count(*) AS jobs, avg(CAST(a AS DOUBLE) / greatest(d, 1)) AS avg_attach_rate
FROM (
  SELECT day, country, occupation, job_id,
         sum(coalesce(classes_attached, 0)) AS a, sum(coalesce(classes_defined, 0)) AS d
  FROM (SELECT *, unnest(occupations) AS occupation FROM ({_ELIGIBLE_SQL})
        WHERE hour >= '2023-08-21 00:00:00' AND hour < '2023-08-22 00:00:00')
  WHERE occupation IS NOT NULL AND length(occupation) - length(replace(occupation, '_', '')) <= 1
  GROUP BY 1, 2, 3, 4
)
GROUP BY 1, 2, 3
"""

ATTACH_RATE_BY_FEED_TYPE_SQL = f"""
WITH rows AS (
  SELECT CAST(hour[1:10] AS DATE) AS day, country, unnest(occupations) AS occupation, feed_type, job_id,
         CASE WHEN classes_defined <> 0 THEN CAST(classes_attached AS DOUBLE) / classes_defined END AS term
  FROM job_snapshots
  WHERE hour >= '2023-08-21 00:00:00' AND hour < '2023-08-22 00:00:00' AND dupe_status <> 1 AND age_days = 0 AND classes_defined >= 0
    AND (visibility_level IN ('jobalert', 'organic') OR (visibility_level = 'sponsored' AND sponsored_status = 'spon_active'))
    AND country IN {SEGMENT_COUNTRIES}
),
jobs AS (
  SELECT day, country, occupation, feed_type, job_id, sum(term) AS rate FROM rows
  WHERE length(occupation) - length(replace(occupation, '_', '')) <= 1 GROUP BY ALL HAVING sum(term) IS NOT NULL
)
SELECT day, country, occupation, feed_type, count(*) AS jobs, avg(rate) AS attach_rate FROM jobs GROUP BY ALL
"""
