"""Partner job visibility: how many jobs of partner feeds a non-risk rule hides everywhere.

Chain for one report day D:

1. blocking rules: D's rule snapshots that hide everywhere, are not deleted and
   carry no risk tag (a row per rule and tag id);
2. latest visibility: each job's newest update in the month up to D (ties kept);
3. blocked jobs: jobs whose newest status is hidden and names a blocking rule;
4. partner feeds: feeds of apps labelled as platform partners in the month up to D;
5. the report: D's job snapshots on a partner feed that are blocked, counted
   per country group and feed type with a recounted subtotal per group.

The daily series recomputes the report for many days in one plan: updates are
first reduced to one row per job and day, and only those rows are fanned out
to the report days whose window covers them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import epoch_day, try_bigint
from marketlens.operators.relational import agg_subtotals, join_bounded, latest_per_key
from marketlens.session import prepare_session
from marketlens.sources.tables import epoch_seconds, scan_table

REPORT_DAY = "2025-04-23"
SERIES_FIRST_DAY = "2025-04-16"
SERIES_LAST_DAY = "2025-04-29"
INDEXED_FEED = 50461  # the indexed feed; its jobs are not partner jobs
RISK_TAG_ID = "997"
RISK_TAG = "cat_risk"
HIDE_EVERYWHERE = "nowhere"
HIDDEN = 0
PARTNER_LABEL = "jobs_platform_partner"
DAY_SECONDS = 86_400


def month_before(day: str) -> str:
    d = dt.date.fromisoformat(day)
    year, month = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
    last = (dt.date(year + (month // 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last)).isoformat()


def _day_bounds(day: str) -> tuple[int, int]:
    start = epoch_seconds(day)
    return start, start + DAY_SECONDS - 1


def _blocking_rows(rules: DataFrame, start: int, end: int) -> DataFrame:
    """Rule snapshot rows in ``[start, end]`` that hide everywhere, are not
    deleted and carry no risk tag. A NULL tag array, or one holding a NULL but
    not the tag, makes the containment test unknown and drops the row."""
    return rules.where(
        F.col("unixtime").between(start, end)
        & F.col("deleted_at").isNull()
        & (F.col("visibility") == HIDE_EVERYWHERE)
        & ~F.array_contains("tag_ids", RISK_TAG_ID)
        & ~F.array_contains("tags", RISK_TAG)
    )


def blocking_rules(rules: DataFrame, start: int, end: int) -> DataFrame:
    """One row per distinct (rule_id, tag_id) of the blocking rules; tag ids are
    read as integers (NULL if not one). A rule without tag ids has no row."""
    rows = _blocking_rows(rules, start, end).select("rule_id", F.explode("tag_ids").alias("_tag"))
    return rows.select(
        "rule_id", F.col("_tag").try_cast("int").alias("tag_id"), F.lit(HIDE_EVERYWHERE).alias("visibility")
    ).distinct()


def latest_job_visibility(updates: DataFrame, start: int, end: int, excluded_feed: int = INDEXED_FEED) -> DataFrame:
    """Each job's newest updates in ``[start, end]`` outside ``excluded_feed``;
    every row tied for newest is kept. Filters apply before the choice."""
    rows = updates.where(F.col("unixtime").between(start, end) & (F.col("feed_id") != excluded_feed))
    rows = rows.select("job_id", "unixtime", "feed_id", "visibility", "rule_ids", "current_country")
    return latest_per_key(rows, ["job_id"], "unixtime")


def hidden_rule_matches(latest: DataFrame) -> DataFrame:
    """(job_id, rule_id) named by newest rows with status hidden; ids are read
    as integers and anything else matches nothing."""
    rows = latest.where(F.col("visibility") == HIDDEN).select("job_id", F.explode("rule_ids").alias("_rule"))
    return rows.select("job_id", try_bigint("_rule").alias("rule_id")).where(F.col("rule_id").isNotNull())


def _rule_ids(blocking: DataFrame) -> DataFrame:
    return blocking.select("rule_id").distinct()


def blocked_jobs(latest: DataFrame, blocking: DataFrame) -> DataFrame:
    """Distinct jobs whose newest hidden rows name at least one blocking rule.

    Blocking rules come from a catalogue of bounded size; the semi join
    broadcasts them once counted small enough.
    """
    matched = join_bounded(hidden_rule_matches(latest), _rule_ids(blocking), "rule_id", "left_semi")
    return matched.select("job_id").distinct().withColumn("last_visibility", F.lit(HIDE_EVERYWHERE))


def matched_rule_counts(latest: DataFrame, blocking: DataFrame) -> DataFrame:
    """Per blocked job: distinct blocking rules named, and those with a tag id."""
    flags = blocking.groupBy("rule_id").agg(F.max(F.col("tag_id").isNotNull()).alias("_tagged"))
    pairs = join_bounded(hidden_rule_matches(latest).distinct(), flags, "rule_id", "inner")
    return pairs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("matched_rules"),
        F.count_if(F.col("_tagged")).cast("bigint").alias("matched_rules_with_tag"),
    )


def jobs_per_blocking_rule(latest: DataFrame, blocking: DataFrame) -> DataFrame:
    """Per blocking rule: how many blocked jobs' newest hidden rows name it (0 if none).

    Jobs are counted per rule before meeting the rule list, so a rule naming
    millions of jobs is combined map-side rather than shuffled as one key.
    """
    per_rule = hidden_rule_matches(latest).distinct().groupBy("rule_id").agg(F.count(F.lit(1)).alias("_n"))
    counted = join_bounded(per_rule, _rule_ids(blocking), "rule_id", "left_semi")
    return join_bounded(_rule_ids(blocking), counted, "rule_id", "left").select(
        "rule_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("blocked_jobs")
    )


def partner_feeds(apps: DataFrame, start: int, end: int, label: str = PARTNER_LABEL) -> DataFrame:
    """Distinct non-NULL feed ids of apps carrying ``label`` in ``[start, end]``."""
    rows = apps.where(F.col("unixtime").between(start, end) & F.array_contains("labels", label))
    feeds = rows.select(F.explode("feed_ids").alias("feed_id"))
    return feeds.where(F.col("feed_id").isNotNull()).distinct()


def country_group(col: str = "country") -> Column:
    c = F.col(col)
    return F.when(c == "US", F.lit("US")).when(c == "JP", F.lit("JP")).otherwise(F.lit("RoW"))


def _count_with_subtotals(jobs: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct jobs per (keys..., country_group, feed_type) plus a recounted
    subtotal per (keys..., country_group)."""
    pairs = jobs.select(*keys, country_group().alias("country_group"), "feed_type", "job_id").distinct()
    out = agg_subtotals(pairs, [*keys, "country_group"], "feed_type", F.count_distinct("job_id"))
    return out.withColumnRenamed("_measure", "job_count")


def partner_visibility_report(
    snapshots: DataFrame, blocked: DataFrame, feeds: DataFrame, start: int, end: int,
    excluded_feed: int = INDEXED_FEED,
) -> DataFrame:
    """Blocked jobs of partner feeds in snapshots of ``[start, end]``, by country
    group and feed type, with a subtotal per country group; sorted with details
    before each subtotal."""
    jobs = snapshots.where(F.col("unixtime").between(start, end) & (F.col("feed_id") != excluded_feed))
    # the report counts distinct jobs: collapse hourly rows and copies map-side
    # before any join, so a job with very many snapshot rows is one row per key
    jobs = jobs.select("job_id", "country", "feed_type", "feed_id").distinct()
    jobs = join_bounded(jobs, feeds, "feed_id", "left_semi")
    jobs = jobs.join(blocked.select("job_id"), "job_id", "left_semi")
    return _count_with_subtotals(jobs, []).orderBy(
        "country_group", "is_subtotal", F.col("feed_type").asc_nulls_first()
    )


# --- the report recomputed for a range of days, in one plan ---------------------------


def _report_days(first_day: str, last_day: str) -> list[str]:
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def _days_literal(days: list[str]) -> Column:
    return F.array(*[F.lit(d).cast("date") for d in days])


def _daily_parts(
    snapshots: DataFrame,
    updates: DataFrame,
    rules: DataFrame,
    apps: DataFrame,
    first_day: str,
    last_day: str,
    excluded_feed: int,
) -> dict[str, DataFrame]:
    """The pieces of the partner report for every day D in ``[first_day, last_day]``:
    blocking (day, rule_id, tag_id), matched (day, job_id, rule_id) of newest
    hidden rows, and partner snapshot rows of D whose job is blocked."""
    days = _report_days(first_day, last_day)
    days_col = _days_literal(days)
    first_start, _ = _day_bounds(days[0])
    _, last_end = _day_bounds(days[-1])
    window_start = epoch_seconds(month_before(days[0]))

    # blocking rules (and their tag ids) per report day
    block = _blocking_rows(rules, first_start, last_end).select(
        epoch_day("unixtime").alias("day"), "rule_id", F.explode("tag_ids").alias("_tag")
    )
    block = block.select("day", "rule_id", F.col("_tag").try_cast("int").alias("tag_id")).distinct()
    block_ids = block.select("day", "rule_id").distinct()

    # newest update time per (report day, job)
    ups = updates.where(F.col("unixtime").between(window_start, last_end) & (F.col("feed_id") != excluded_feed))
    per_day = ups.groupBy("job_id", epoch_day("unixtime").alias("_uday")).agg(F.max("unixtime").alias("_ts"))
    covers = F.filter(days_col, lambda d: (d >= F.col("_uday")) & (F.add_months(d, -1) <= F.col("_uday")))
    newest = (
        per_day.select("job_id", "_ts", F.explode(covers).alias("day"))
        .groupBy("day", "job_id")
        .agg(F.max("_ts").alias("unixtime"))
    )
    hidden = ups.where(F.col("visibility") == HIDDEN).select(
        "job_id", "unixtime", F.explode("rule_ids").alias("_rule")
    )
    # distinct before the join: copies of one update would otherwise form a hot (job, time) key
    hidden = hidden.select("job_id", "unixtime", try_bigint("_rule").alias("rule_id")).where(
        F.col("rule_id").isNotNull()
    ).distinct()
    matched = newest.join(hidden, ["job_id", "unixtime"], "inner").select("day", "job_id", "rule_id")
    matched = join_bounded(matched, block_ids, ["day", "rule_id"], "left_semi").distinct()
    blocked = matched.select("day", "job_id").distinct()

    # partner feeds per report day
    in_window = F.filter(
        days_col,
        lambda d: (F.unix_date(F.add_months(d, -1)).cast("bigint") * DAY_SECONDS <= F.col("unixtime"))
        & (F.col("unixtime") <= F.unix_date(d).cast("bigint") * DAY_SECONDS),
    )
    labelled = apps.where(
        F.col("unixtime").between(window_start, epoch_seconds(days[-1])) & F.array_contains("labels", PARTNER_LABEL)
    )
    feeds = labelled.select(F.explode(in_window).alias("day"), "feed_ids")
    feeds = feeds.select("day", F.explode("feed_ids").alias("feed_id")).where(F.col("feed_id").isNotNull()).distinct()

    jobs = snapshots.where(F.col("unixtime").between(first_start, last_end) & (F.col("feed_id") != excluded_feed))
    jobs = jobs.select(epoch_day("unixtime").alias("day"), "job_id", "country", "feed_type", "feed_id").distinct()
    jobs = join_bounded(jobs, feeds, ["day", "feed_id"], "left_semi")
    jobs = jobs.join(blocked, ["day", "job_id"], "left_semi")
    return {"blocking": block, "matched": matched, "jobs": jobs}


def partner_visibility_daily(
    snapshots: DataFrame,
    updates: DataFrame,
    rules: DataFrame,
    apps: DataFrame,
    first_day: str = SERIES_FIRST_DAY,
    last_day: str = SERIES_LAST_DAY,
    excluded_feed: int = INDEXED_FEED,
) -> DataFrame:
    """The partner report for every day D in ``[first_day, last_day]``.

    For D: rules and snapshots of D; updates from the same calendar day a
    month earlier to D's end, newest chosen in that window; apps from a month
    earlier to D's midnight. The newest update of a job up to D's end lies in
    D's window exactly when that window holds any update of the job, so it is
    the newest of the job's per-day maxima over the window's days. Updates
    are therefore reduced to one row per (job, day) before being fanned out to
    the report days, and only hidden rows' rule ids are joined back.
    """
    parts = _daily_parts(snapshots, updates, rules, apps, first_day, last_day, excluded_feed)
    return _count_with_subtotals(parts["jobs"], ["day"])


def partner_visibility_by_rule_tag(
    snapshots: DataFrame,
    updates: DataFrame,
    rules: DataFrame,
    apps: DataFrame,
    first_day: str = SERIES_FIRST_DAY,
    last_day: str = SERIES_LAST_DAY,
    excluded_feed: int = INDEXED_FEED,
) -> DataFrame:
    """Per report day and blocking-rule tag id: distinct blocked partner jobs
    whose newest hidden rows name a blocking rule carrying that tag (a job
    counts once per tag; a NULL tag id, from text that is no integer, is a
    group). The same windows as the daily report."""
    parts = _daily_parts(snapshots, updates, rules, apps, first_day, last_day, excluded_feed)
    partner_jobs = parts["jobs"].select("day", "job_id").distinct()
    tagged = parts["matched"].join(partner_jobs, ["day", "job_id"], "left_semi")
    tagged = join_bounded(tagged, parts["blocking"], ["day", "rule_id"], "inner")
    return (
        tagged.select("day", "tag_id", "job_id")
        .distinct()
        .groupBy("day", "tag_id")
        .agg(F.count(F.lit(1)).alias("blocked_partner_jobs"))
    )


# --- runners -------------------------------------------------------------------------


def _report_inputs(spark: SparkSession, source: str, day: str = REPORT_DAY):
    prepare_session(spark)
    rules = scan_table(spark, source, "rule_snapshots")
    updates = scan_table(spark, source, "visibility_updates")
    day_start, day_end = _day_bounds(day)
    blocking = blocking_rules(rules, day_start, day_end)
    latest = latest_job_visibility(updates, epoch_seconds(month_before(day)), day_end)
    return blocking, latest


def run_blocking_rules(spark: SparkSession, source: str) -> DataFrame:
    start, end = _day_bounds(REPORT_DAY)
    return blocking_rules(scan_table(prepare_session(spark), source, "rule_snapshots"), start, end)


def run_latest_job_visibility(spark: SparkSession, source: str) -> DataFrame:
    return _report_inputs(spark, source)[1]


def run_blocked_jobs(spark: SparkSession, source: str) -> DataFrame:
    blocking, latest = _report_inputs(spark, source)
    return blocked_jobs(latest, blocking)


def run_matched_rule_counts(spark: SparkSession, source: str) -> DataFrame:
    blocking, latest = _report_inputs(spark, source)
    return matched_rule_counts(latest, blocking)


def run_jobs_per_blocking_rule(spark: SparkSession, source: str) -> DataFrame:
    blocking, latest = _report_inputs(spark, source)
    return jobs_per_blocking_rule(latest, blocking)


def run_partner_feeds(spark: SparkSession, source: str) -> DataFrame:
    apps = scan_table(prepare_session(spark), source, "partner_apps")
    return partner_feeds(apps, epoch_seconds(month_before(REPORT_DAY)), epoch_seconds(REPORT_DAY))


def run_partner_visibility_report(spark: SparkSession, source: str) -> DataFrame:
    blocking, latest = _report_inputs(spark, source)
    feeds = run_partner_feeds(spark, source)
    start, end = _day_bounds(REPORT_DAY)
    snapshots = scan_table(spark, source, "job_snapshots")
    return partner_visibility_report(snapshots, blocked_jobs(latest, blocking), feeds, start, end)


def run_partner_visibility_by_rule_tag(spark: SparkSession, source: str) -> DataFrame:
    prepare_session(spark)
    return partner_visibility_by_rule_tag(
        scan_table(spark, source, "job_snapshots"),
        scan_table(spark, source, "visibility_updates"),
        scan_table(spark, source, "rule_snapshots"),
        scan_table(spark, source, "partner_apps"),
    )


def run_partner_visibility_daily(spark: SparkSession, source: str) -> DataFrame:
    prepare_session(spark)
    return partner_visibility_daily(
        scan_table(spark, source, "job_snapshots"),
        scan_table(spark, source, "visibility_updates"),
        scan_table(spark, source, "rule_snapshots"),
        scan_table(spark, source, "partner_apps"),
    )


# --- DuckDB SQL stating each result independently; the tests compare with it ---


def _no_null_elements(col: str) -> str:
    return f"{col} IS NOT NULL AND len(list_filter({col}, lambda x: x IS NULL)) = 0"


def partner_report_sql(day: str) -> dict[str, str]:
    """DuckDB SQL of each step of the partner report for one day."""
    start, end = _day_bounds(day)
    month_start = epoch_seconds(month_before(day))
    midnight = epoch_seconds(day)
    blocking = f"""
SELECT DISTINCT rule_id, TRY_CAST(tag AS INTEGER) AS tag_id, 'nowhere' AS visibility
FROM (SELECT rule_id, unnest(tag_ids) AS tag FROM rule_snapshots
      WHERE unixtime BETWEEN {start} AND {end} AND deleted_at IS NULL AND visibility = 'nowhere'
        AND {_no_null_elements('tag_ids')} AND {_no_null_elements('tags')}
        AND NOT list_contains(tag_ids, '997') AND NOT list_contains(tags, 'cat_risk'))
"""
    latest = f"""
SELECT job_id, unixtime, feed_id, visibility, rule_ids, current_country FROM (
  SELECT *, rank() OVER (PARTITION BY job_id ORDER BY unixtime DESC) AS r FROM visibility_updates
  WHERE unixtime BETWEEN {month_start} AND {end} AND feed_id <> 50461)
WHERE r = 1
"""
    matches = f"""
SELECT DISTINCT job_id, TRY_CAST(rid AS BIGINT) AS rule_id
FROM (SELECT job_id, unnest(rule_ids) AS rid FROM ({latest}) WHERE visibility = 0)
WHERE TRY_CAST(rid AS BIGINT) IN (SELECT rule_id FROM ({blocking}))
"""
    blocked = f"SELECT DISTINCT job_id, 'nowhere' AS last_visibility FROM ({matches})"
    feeds = f"""
SELECT DISTINCT feed_id FROM (
  SELECT unnest(feed_ids) AS feed_id FROM partner_apps
  WHERE unixtime BETWEEN {month_start} AND {midnight} AND list_contains(labels, 'jobs_platform_partner'))
WHERE feed_id IS NOT NULL
"""
    report = f"""
WITH j AS (
  SELECT CASE WHEN country = 'US' THEN 'US' WHEN country = 'JP' THEN 'JP' ELSE 'RoW' END AS country_group,
         feed_type, job_id
  FROM job_snapshots
  WHERE unixtime BETWEEN {start} AND {end} AND feed_id <> 50461
    AND feed_id IN (SELECT feed_id FROM ({feeds}))
    AND job_id IN (SELECT job_id FROM ({blocked})))
SELECT country_group, feed_type, false AS is_subtotal, count(DISTINCT job_id) AS job_count FROM j GROUP BY 1, 2
UNION ALL
SELECT country_group, 'SUBTOTAL', true, count(DISTINCT job_id) FROM j GROUP BY 1
"""
    matched_counts = f"""
SELECT m.job_id, count(*) AS matched_rules,
       count(*) FILTER (WHERE m.rule_id IN (SELECT rule_id FROM ({blocking}) WHERE tag_id IS NOT NULL))
         AS matched_rules_with_tag
FROM ({matches}) m GROUP BY m.job_id
"""
    by_tag = f"""
WITH j AS (
  SELECT DISTINCT job_id FROM job_snapshots
  WHERE unixtime BETWEEN {start} AND {end} AND feed_id <> 50461
    AND feed_id IN (SELECT feed_id FROM ({feeds}))
    AND job_id IN (SELECT job_id FROM ({blocked})))
SELECT b.tag_id, count(DISTINCT m.job_id) AS blocked_partner_jobs
FROM ({matches}) m JOIN j ON m.job_id = j.job_id JOIN ({blocking}) b ON m.rule_id = b.rule_id
GROUP BY b.tag_id
"""
    per_rule = f"""
SELECT r.rule_id, count(m.job_id) AS blocked_jobs
FROM (SELECT DISTINCT rule_id FROM ({blocking})) r
LEFT JOIN ({matches}) m ON r.rule_id = m.rule_id
GROUP BY r.rule_id
"""
    return {
        "blocking_rules": blocking,
        "latest_job_visibility": latest,
        "blocked_jobs": blocked,
        "partner_feeds": feeds,
        "partner_visibility_report": report,
        "matched_rule_counts": matched_counts,
        "jobs_per_blocking_rule": per_rule,
        "partner_visibility_by_rule_tag": by_tag,
    }


_REPORT_DAY_SQL = partner_report_sql(REPORT_DAY)
BLOCKING_RULES_SQL = _REPORT_DAY_SQL["blocking_rules"]
LATEST_JOB_VISIBILITY_SQL = _REPORT_DAY_SQL["latest_job_visibility"]
BLOCKED_JOBS_SQL = _REPORT_DAY_SQL["blocked_jobs"]
PARTNER_FEEDS_SQL = _REPORT_DAY_SQL["partner_feeds"]
PARTNER_VISIBILITY_REPORT_SQL = _REPORT_DAY_SQL["partner_visibility_report"]
MATCHED_RULE_COUNTS_SQL = _REPORT_DAY_SQL["matched_rule_counts"]
JOBS_PER_BLOCKING_RULE_SQL = _REPORT_DAY_SQL["jobs_per_blocking_rule"]
PARTNER_VISIBILITY_DAILY_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{d}' AS day, * FROM ({partner_report_sql(d)['partner_visibility_report']})"
    for d in _report_days(SERIES_FIRST_DAY, SERIES_LAST_DAY)
)
PARTNER_VISIBILITY_BY_RULE_TAG_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{d}' AS day, * FROM ({partner_report_sql(d)['partner_visibility_by_rule_tag']})"
    for d in _report_days(SERIES_FIRST_DAY, SERIES_LAST_DAY)
)
