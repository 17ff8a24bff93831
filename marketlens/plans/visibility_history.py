"""Job visibility over time: which status held when, and how long partner jobs stayed blocked.

A job's moments are the distinct times of its updates, and what a moment names
holds until the job's next moment. Updates are reduced to one row per job and
moment first, combined before the shuffle, so the windows per job see neither
repeated rows nor several rows of one time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import try_bigint
from marketlens.operators.relational import join_bounded
from marketlens.plans.visibility import (
    DAY_SECONDS,
    HIDDEN,
    INDEXED_FEED,
    PARTNER_LABEL,
    REPORT_DAY,
    blocking_rules,
    month_before,
)
from marketlens.session import prepare_session
from marketlens.sources.tables import epoch_seconds, scan_table


def job_visibility_history(updates: DataFrame) -> DataFrame:
    """Per job and status, the unbroken intervals [valid_from, valid_to) during which the status held.

    A status, NULL included, holds from a moment that names it until the job's
    next moment that does not; several can hold at once. ``valid_to`` is NULL
    for statuses named by the job's last moment. Moments are numbered, and
    those of one status that follow each other without a gap form an interval.
    """
    in_order = Window.partitionBy("job_id").orderBy("unixtime")
    moments = updates.groupBy("job_id", "unixtime").agg(F.collect_set(F.struct("visibility")).alias("named"))
    moments = moments.withColumns({"number": F.row_number().over(in_order), "until": F.lead("unixtime").over(in_order)})
    named = moments.select("job_id", "unixtime", "number", "until", F.inline("named"))
    of_status = Window.partitionBy("job_id", "visibility").orderBy("unixtime")
    runs = named.withColumn("run", F.col("number") - F.row_number().over(of_status))
    return runs.groupBy("job_id", "visibility", "run").agg(
        F.min("unixtime").alias("valid_from"), F.max_by("until", "number").alias("valid_to")
    ).drop("run")


def blocked_time(updates: DataFrame, blocking: DataFrame, start: int, end: int) -> DataFrame:
    """Per job: ``seconds`` within [start, end) during which a blocking rule hid it, and whether it ends ``blocked``.

    A moment blocks when one of its updates is hidden and names a rule of
    ``blocking``. Updates before ``start`` count too, as they may still hold;
    none may be at or after ``end``.
    """
    named = updates.select("job_id", "unixtime", F.explode_outer(F.when(F.col("visibility") == HIDDEN, F.col("rule_ids"))).alias("rule"))
    named = named.select("job_id", "unixtime", try_bigint("rule").alias("rule_id"))
    flagged = join_bounded(named, blocking.select("rule_id").distinct().withColumn("blocks", F.lit(True)), "rule_id", "left")
    moments = flagged.groupBy("job_id", "unixtime").agg(F.coalesce(F.max("blocks"), F.lit(False)).alias("blocks"))
    until = F.lead("unixtime", 1, end).over(Window.partitionBy("job_id").orderBy("unixtime"))
    held = F.greatest(F.col("until") - F.greatest("unixtime", F.lit(start)), F.lit(0))
    return moments.withColumn("until", until).groupBy("job_id").agg(
        F.sum(F.when(F.col("blocks"), held).otherwise(0)).alias("seconds"), F.max_by("blocks", "unixtime").alias("blocked")
    )


def partner_blocked_time(
    updates: DataFrame, rules: DataFrame, apps: DataFrame, day: str = REPORT_DAY, excluded_feed: int = INDEXED_FEED
) -> DataFrame:
    """Per partner app: its jobs, how many were blocked in the month up to the end of ``day``, at its end, and for how long.

    An app is a partner when a snapshot of the month labels it so, and owns
    the feeds of those snapshots. A job belongs to every app that owns the
    feed of any of its updates. Apps without jobs are kept with zeros.
    """
    midnight, start = epoch_seconds(day), epoch_seconds(month_before(day))
    end = midnight + DAY_SECONDS
    seen = updates.where((F.col("feed_id") != excluded_feed) & (F.col("unixtime") < end))
    per_job = blocked_time(seen, blocking_rules(rules, midnight, end - 1), start, end)
    partners = apps.where(F.col("unixtime").between(start, midnight) & F.array_contains("labels", PARTNER_LABEL))
    owned = partners.select("app_id", F.explode("feed_ids").alias("feed_id")).distinct()
    jobs = join_bounded(seen.select("job_id", "feed_id").distinct(), owned, "feed_id").select("app_id", "job_id").distinct()
    counted = jobs.join(per_job, "job_id").groupBy("app_id").agg(
        F.count("job_id").alias("jobs"),
        F.count_if(F.col("seconds") > 0).alias("blocked_jobs"),
        F.count_if("blocked").alias("blocked_at_end"),
        F.sum("seconds").alias("blocked_seconds"),
    )
    counts = ["jobs", "blocked_jobs", "blocked_at_end", "blocked_seconds"]
    return partners.select("app_id").distinct().join(counted, "app_id", "left").fillna(0, counts).select("app_id", *counts)


def run_job_visibility_history(spark: SparkSession, source: str) -> DataFrame:
    return job_visibility_history(scan_table(prepare_session(spark), source, "visibility_updates"))


def run_partner_blocked_time(spark: SparkSession, source: str) -> DataFrame:
    prepare_session(spark)
    return partner_blocked_time(*[scan_table(spark, source, t) for t in ("visibility_updates", "rule_snapshots", "partner_apps")])


# --- DuckDB SQL stating each result independently; the tests compare with it ---

JOB_VISIBILITY_HISTORY_SQL = """
WITH named AS (SELECT DISTINCT job_id, unixtime, visibility FROM visibility_updates),
moments AS (
  SELECT job_id, unixtime, lag(unixtime) OVER (PARTITION BY job_id ORDER BY unixtime) AS before
  FROM (SELECT DISTINCT job_id, unixtime FROM named)
),
-- every status of the job at every moment, and whether the moment names it
held AS (
  SELECT m.job_id, m.unixtime, m.before, s.visibility, n.job_id IS NOT NULL AS holds
  FROM moments m
  JOIN (SELECT DISTINCT job_id, visibility FROM named) s ON s.job_id = m.job_id
  LEFT JOIN named n ON n.job_id = m.job_id AND n.unixtime = m.unixtime AND n.visibility IS NOT DISTINCT FROM s.visibility
),
changes AS (
  SELECT *, lag(holds, 1, false) OVER (PARTITION BY job_id, visibility ORDER BY unixtime) AS held_before FROM held
)
SELECT job_id, visibility, unixtime AS valid_from, next_change AS valid_to
FROM (
  SELECT *, lead(unixtime) OVER (PARTITION BY job_id, visibility ORDER BY unixtime) AS next_change
  FROM changes WHERE holds <> held_before
)
WHERE holds
"""

PARTNER_BLOCKED_TIME_SQL = """
WITH blocking AS (
  SELECT DISTINCT rule_id FROM rule_snapshots
  WHERE unixtime BETWEEN 1745366400 AND 1745452799 AND deleted_at IS NULL AND visibility = 'nowhere'
    AND len(tag_ids) > 0 AND len(list_filter(tag_ids, lambda t: t IS NULL OR t = '997')) = 0
    AND tags IS NOT NULL AND len(list_filter(tags, lambda t: t IS NULL OR t = 'cat_risk')) = 0
),
seen AS (
  SELECT *, coalesce(visibility = 0 AND list_has_any(list_transform(rule_ids, lambda r: TRY_CAST(r AS BIGINT)), (SELECT list(rule_id) FROM blocking)), false) AS blocks
  FROM visibility_updates WHERE feed_id <> 50461 AND unixtime <= 1745452799
),
moments AS (SELECT job_id, unixtime, bool_or(blocks) AS blocks FROM seen GROUP BY job_id, unixtime),
spans AS (SELECT *, lead(unixtime) OVER (PARTITION BY job_id ORDER BY unixtime) AS until FROM moments),
per_job AS (
  SELECT job_id, coalesce(sum(greatest(coalesce(until, 1745452800) - greatest(unixtime, 1742688000), 0)) FILTER (WHERE blocks), 0) AS seconds,
         bool_or(blocks AND until IS NULL) AS at_end
  FROM spans GROUP BY job_id
),
apps AS (
  SELECT app_id, feed_ids FROM partner_apps
  WHERE unixtime BETWEEN 1742688000 AND 1745366400 AND list_contains(labels, 'jobs_platform_partner')
),
owned AS (
  SELECT DISTINCT a.app_id, s.job_id FROM (SELECT app_id, unnest(feed_ids) AS feed_id FROM apps) a JOIN seen s USING (feed_id)
)
SELECT a.app_id, count(o.job_id) AS jobs, count(*) FILTER (WHERE seconds > 0) AS blocked_jobs,
       count(*) FILTER (WHERE at_end) AS blocked_at_end, CAST(coalesce(sum(seconds), 0) AS BIGINT) AS blocked_seconds
FROM (SELECT DISTINCT app_id FROM apps) a LEFT JOIN owned o USING (app_id) LEFT JOIN per_job p USING (job_id)
GROUP BY a.app_id
"""
