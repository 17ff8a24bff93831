"""Cohort click-through: how a qualified cohort of job seekers (here US attorneys)
clicks on job titles compared with everyone, over desktop and mobile impressions.

Impressions are the largest table and one logged-out or crawler-like account
can hold a large share of rows. A cohort counted small is broadcast to the
impressions, so they are shuffled once, as partial sums per title. Otherwise
they are first reduced to one row per (title, account, device), and the hot
account meets the join with one row per title and device.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import date_offset, ratio_text
from marketlens.operators.relational import BROADCAST_ROW_LIMIT, top_k
from marketlens.session import prepare_session
from marketlens.sources.tables import scan_table

# Parameters of the attorney cohort report.
COUNTRY = "us"
SEARCHABLE = "yes"
RESUMES_SINCE = "2011-01-01"
DEGREE_PATTERN = "law|attorney"
TITLE_PATTERN = "attorney"
EXCLUDED_TITLE_PATTERN = "assistant"
EXCLUDED_GROUPS = ("privileged", "spider")
AS_OF = "2025-04-30"
MONTHS = 6
TOP_K = 100


def qualified_cohort(
    resumes: DataFrame,
    country: str = COUNTRY,
    since: str = RESUMES_SINCE,
    degree: str = DEGREE_PATTERN,
    title: str = TITLE_PATTERN,
    exclude_title: str = EXCLUDED_TITLE_PATTERN,
    before: str | None = None,
) -> DataFrame:
    """Distinct accounts with a searchable résumé in ``country`` whose degree and
    last title match the patterns (case-sensitive search) and whose title does
    not match ``exclude_title``. A NULL in any tested column fails."""
    cond = (
        (F.col("date") >= F.lit(since).cast("date"))
        & (F.col("country") == country)
        & (F.col("searchable") == SEARCHABLE)
        & F.col("degree").rlike(degree)
        & F.col("last_title").rlike(title)
        & ~F.col("last_title").rlike(exclude_title)
    )
    if before is not None:
        cond = cond & (F.col("date") < F.lit(before).cast("date"))
    return resumes.where(cond).select("account_id").distinct()


QUALIFIED_COHORT_QUERY = """
SELECT DISTINCT account_id FROM {view}
WHERE date >= CAST(:since AS DATE) AND country = :country AND searchable = :searchable
  AND degree RLIKE :degree AND last_title RLIKE :title AND NOT last_title RLIKE :exclude_title
"""


def qualified_cohort_sql(
    resumes: DataFrame,
    view: str = "resumes",
    country: str = COUNTRY,
    since: str = RESUMES_SINCE,
    degree: str = DEGREE_PATTERN,
    title: str = TITLE_PATTERN,
    exclude_title: str = EXCLUDED_TITLE_PATTERN,
) -> DataFrame:
    """The cohort through the SQL API: one query text with named parameters
    bound by ``spark.sql(..., args=...)``. Values are bound, not spliced into
    the text, so patterns need no quoting; the plan equals the DataFrame form."""
    resumes.createOrReplaceTempView(view)
    args = {
        "since": since,
        "country": country,
        "searchable": SEARCHABLE,
        "degree": degree,
        "title": title,
        "exclude_title": exclude_title,
    }
    return resumes.sparkSession.sql(QUALIFIED_COHORT_QUERY.format(view=view), args=args)


def report_impressions(
    impressions: DataFrame,
    since,
    until=None,
    country: str = COUNTRY,
    excluded_groups: Sequence[str] = EXCLUDED_GROUPS,
) -> DataFrame:
    """Impressions of the report window (``until`` exclusive) in ``country``,
    without NULL or excluded groups."""
    cond = (
        (F.col("date") >= F.lit(since).cast("date"))
        & (F.col("country") == country)
        & F.col("grp").isNotNull()
        & ~F.col("grp").isin(list(excluded_groups))
    )
    if until is not None:
        cond = cond & (F.col("date") < F.lit(until).cast("date"))
    return impressions.where(cond)


def flagged_counts(rows: DataFrame, cohort: DataFrame, clicked: Column | None = None, match: Column | None = None,
                   max_members: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Parts of the counts per title and device (``rows``, ``clicks``, and ``match``
    if given), flagged ``qualified`` when their account is in the cohort.

    A cohort of at most ``max_members`` accounts is broadcast to the impressions,
    and each part is one impression. A larger one meets one row per (title,
    account, device), so that a hot account is combined before the shuffle.
    ``clicks`` is NULL where no clicked value is known, so sums over the parts
    behave as sums over the impressions.
    """
    columns = {"rows": F.lit(1).cast("bigint"), "clicks": F.col("clicked") if clicked is None else clicked}
    if match is not None:
        columns["match"] = match
    parts = rows.select("title_id", "account_id", "device", *[c.alias(name) for name, c in columns.items()])
    members = cohort.where(F.col("account_id").isNotNull()).withColumn("qualified", F.lit(True))
    if members.count() <= max_members:
        members = F.broadcast(members)
    else:
        merged = [(F.max if name == "match" else F.sum)(name).alias(name) for name in columns]
        parts = parts.groupBy("title_id", "account_id", "device").agg(*merged)
    flagged = parts.join(members, "account_id", "left")
    return flagged.withColumn("qualified", F.coalesce(F.col("qualified"), F.lit(False)))


def _ranked(per_title: DataFrame, k: int) -> DataFrame:
    order = [F.col("qualified_clicks").desc_nulls_last(), F.col("title_id").asc_nulls_last()]
    return top_k(per_title, order, k)


def _format(per_title: DataFrame) -> DataFrame:
    return per_title.select(
        "title_id",
        "qualified_clicks",
        ratio_text("qualified_clicks", "qualified_rows").alias("qualified_ctr"),
        "all_clicks",
        ratio_text("all_clicks", "all_rows").alias("all_ctr"),
    )


def _title_measures(counts: DataFrame, *extra: Column) -> DataFrame:
    q = F.col("qualified")
    return counts.groupBy("title_id").agg(
        F.sum(F.when(q, F.col("clicks")).otherwise(F.lit(0))).alias("qualified_clicks"),
        F.sum(F.when(q, F.col("rows")).otherwise(F.lit(0))).alias("qualified_rows"),
        F.sum("clicks").alias("all_clicks"),
        F.sum("rows").alias("all_rows"),
        *extra,
    )


def cohort_ctr(
    impressions: DataFrame,
    cohort: DataFrame,
    as_of: str = AS_OF,
    months: int = MONTHS,
    k: int = TOP_K,
) -> DataFrame:
    """Per title: cohort and overall clicks and click-through over ``months``
    months before ``as_of`` (no upper bound); the top ``k`` by cohort clicks,
    ties by smaller title id. Rates are exact ratios as 4-decimal text; the
    top-k is taken before formatting, so only ``k`` rows are formatted."""
    rows = report_impressions(impressions, date_offset(as_of, months))
    per_title = _title_measures(flagged_counts(rows, cohort))
    return _format(_ranked(per_title, k))


def cohort_ctr_matching_titles(
    impressions: DataFrame,
    cohort: DataFrame,
    word: str = "associate",
    as_of: str = AS_OF,
    months: int = MONTHS,
    k: int = TOP_K,
) -> DataFrame:
    """The cohort report over titles shown at least once with ``word`` in their
    text (case-sensitive); a kept title's measures use all its rows."""
    rows = report_impressions(impressions, date_offset(as_of, months))
    counts = flagged_counts(rows, cohort, match=F.coalesce(F.col("title").contains(word), F.lit(False)))
    per_title = _title_measures(counts, F.max("match").alias("match")).where(F.col("match"))
    return _format(_ranked(per_title, k))


def cohort_ctr_mobile_all(
    impressions: DataFrame,
    cohort: DataFrame,
    as_of: str = AS_OF,
    months: int = MONTHS,
    k: int = TOP_K,
) -> DataFrame:
    """The second reading: cohort measures over both devices, overall measures
    over mobile rows only, an exclusive end at ``as_of``, NULL clicks as 0."""
    rows = report_impressions(impressions, date_offset(as_of, months), until=as_of)
    counts = flagged_counts(rows, cohort, clicked=F.coalesce(F.col("clicked"), F.lit(0)))
    q, mobile = F.col("qualified"), F.col("device") == "mobile"
    per_title = counts.groupBy("title_id").agg(
        F.sum(F.when(q, F.col("clicks")).otherwise(F.lit(0))).alias("qualified_clicks"),
        F.sum(F.when(q, F.col("rows")).otherwise(F.lit(0))).alias("qualified_rows"),
        F.sum(F.when(mobile, F.col("clicks")).otherwise(F.lit(0))).alias("all_clicks"),
        F.sum(F.when(mobile, F.col("rows")).otherwise(F.lit(0))).alias("all_rows"),
    )
    return _format(_ranked(per_title, k))


def title_ctr_by_device(impressions: DataFrame, cohort: DataFrame, as_of: str = AS_OF, months: int = MONTHS) -> DataFrame:
    """Per title and device: cohort and overall rows and clicks, for every title."""
    rows = report_impressions(impressions, date_offset(as_of, months))
    counts = flagged_counts(rows, cohort)
    q = F.col("qualified")
    zero = F.lit(0).cast("bigint")
    return counts.groupBy("title_id", "device").agg(
        F.sum(F.when(q, F.col("rows")).otherwise(zero)).alias("qualified_rows"),
        F.coalesce(F.sum(F.when(q, F.col("clicks"))), zero).alias("qualified_clicks"),
        F.sum("rows").alias("all_rows"),
        F.coalesce(F.sum("clicks"), zero).alias("all_clicks"),
    )


def ctr_report_reconciliation(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of each reading, titles in both, and the second as a percent of the first.

    Both inputs hold one row per title (a NULL title id is one title). They are
    tagged, unioned and counted in one aggregate, with no join.
    """
    tagged = first.select("title_id", F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        second.select("title_id", F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per_title = tagged.groupBy("title_id").agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    counts = per_title.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("first_rows"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("second_rows"),
        F.count_if((F.col("_a") == 1) & (F.col("_b") == 1)).cast("bigint").alias("common_titles"),
    )
    return counts.withColumn(
        "pct", F.try_divide(F.col("second_rows") * 100.0, F.col("first_rows").cast("double"))
    )


# --- approximate impression statistics ----------------------------------------------


def approx_title_reach(impressions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per title (NULL is a title): estimated distinct non-NULL accounts.

    A DataSketches HLL sketch per title: exact while a title's set is small
    (list and set modes), then a fixed 2^lg_k-register sketch with a relative
    standard error of about 1.04 / sqrt(2^lg_k) (0.8% at 14). Sketches merge,
    so partial aggregates stay small whatever the number of accounts.
    """
    sketch = F.hll_sketch_agg("account_id", lg_k)
    return impressions.groupBy("title_id").agg(F.hll_sketch_estimate(sketch).alias("est_accounts"))


def daily_reach_sketches(impressions: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of distinct accounts per (date, title). Stored
    once, these answer reach over any period without rescanning impressions."""
    return impressions.groupBy("date", "title_id").agg(F.hll_sketch_agg("account_id", lg_k).alias("sketch"))


def weekly_title_reach(impressions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per Monday week and title: estimated distinct accounts, from the union of
    the title's daily sketches (an account seen on several days counts once)."""
    daily = daily_reach_sketches(impressions, lg_k)
    merged = daily.groupBy(F.trunc("date", "week").alias("week"), "title_id").agg(
        F.hll_union_agg("sketch").alias("_sketch")
    )
    return merged.select("week", "title_id", F.hll_sketch_estimate("_sketch").alias("est_accounts"))


def approx_title_ctr_quantiles(impressions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device: approximate 50th, 90th and 99th percentiles of per-title CTR."""
    per_title = impressions.where(F.col("title_id").isNotNull()).groupBy("device", "title_id").agg(
        (F.coalesce(F.sum("clicked"), F.lit(0)).cast("double") / F.count(F.lit(1)).cast("double")).alias("ctr")
    )
    q = per_title.groupBy("device").agg(F.percentile_approx("ctr", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("device", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def top_clicked_titles(impressions: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles drawing more than ``share`` of all clicks, with their clicks.

    Clicks per title are counted exactly: the aggregate is combined map-side,
    so each task ships one row per title it saw, and the total is a scalar
    subquery over the same per-title counts. Exact counts meet any error
    bound a sketch would be allowed.
    """
    per_title = (
        impressions.where(F.col("title_id").isNotNull())
        .groupBy("title_id")
        .agg(F.coalesce(F.sum("clicked"), F.lit(0)).cast("bigint").alias("est_clicks"))
    )
    total = per_title.select(F.sum("est_clicks")).scalar()
    return per_title.where(F.col("est_clicks") > total * F.lit(share))


# --- runners -----------------------------------------------------------------------------


def _inputs(spark: SparkSession, source: str, before: str | None = None):
    prepare_session(spark)
    resumes = scan_table(spark, source, "resumes")
    impressions = scan_table(spark, source, "impressions")
    return impressions, qualified_cohort(resumes, before=before)


def run_qualified_cohort(spark: SparkSession, source: str) -> DataFrame:
    return qualified_cohort(scan_table(prepare_session(spark), source, "resumes"))


def run_title_ctr_report(spark: SparkSession, source: str) -> DataFrame:
    return cohort_ctr(*_inputs(spark, source))


def run_title_ctr_report_mobile_all(spark: SparkSession, source: str) -> DataFrame:
    return cohort_ctr_mobile_all(*_inputs(spark, source, before=AS_OF))


def run_associate_title_ctr(spark: SparkSession, source: str) -> DataFrame:
    return cohort_ctr_matching_titles(*_inputs(spark, source))


def run_title_ctr_by_device(spark: SparkSession, source: str) -> DataFrame:
    return title_ctr_by_device(*_inputs(spark, source))


def run_ctr_report_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return ctr_report_reconciliation(run_title_ctr_report(spark, source), run_title_ctr_report_mobile_all(spark, source))


def run_approx_title_reach(spark: SparkSession, source: str) -> DataFrame:
    return approx_title_reach(scan_table(prepare_session(spark), source, "impressions"))


def run_weekly_title_reach(spark: SparkSession, source: str) -> DataFrame:
    return weekly_title_reach(scan_table(prepare_session(spark), source, "impressions"))


def run_approx_title_ctr_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return approx_title_ctr_quantiles(scan_table(prepare_session(spark), source, "impressions"))


def run_approx_top_clicked_titles(spark: SparkSession, source: str) -> DataFrame:
    return top_clicked_titles(scan_table(prepare_session(spark), source, "impressions"))


# --- DuckDB SQL stating each result independently; the tests compare with it ---


def _cohort_sql(before: str = "") -> str:
    return f"""
SELECT DISTINCT account_id FROM resumes
WHERE date >= DATE '2011-01-01' AND country = 'us' AND searchable = 'yes'
  AND regexp_matches(degree, 'law|attorney') AND regexp_matches(last_title, 'attorney')
  AND NOT regexp_matches(last_title, 'assistant') {before}
"""


def _text_ratio(n: str, d: str) -> str:
    units = f"(({n}) * 20000 + ({d})) // (2 * ({d}))"
    return (
        f"CASE WHEN ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"CAST({units} // 10000 AS VARCHAR) || '.' || lpad(CAST({units} % 10000 AS VARCHAR), 4, '0') END"
    )


_IMPRESSIONS_SQL = """
SELECT i.*, (q.account_id IS NOT NULL) AS qualified FROM impressions i
LEFT JOIN ({cohort}) q ON i.account_id = q.account_id
WHERE i.date >= DATE '2024-10-30' {until} AND i.country = 'us' AND i.grp IS NOT NULL
  AND i.grp NOT IN ('privileged', 'spider')
"""

QUALIFIED_COHORT_SQL = _cohort_sql()

_TITLE_MEASURES_SQL = f"""
SELECT title_id,
       sum(CASE WHEN qualified THEN clicked ELSE 0 END) AS qualified_clicks,
       count(*) FILTER (WHERE qualified) AS qualified_rows,
       sum(clicked) AS all_clicks, count(*) AS all_rows,
       bool_or(coalesce(contains(title, 'associate'), false)) AS has_word
FROM ({_IMPRESSIONS_SQL.format(cohort=_cohort_sql(), until='')})
GROUP BY title_id
"""


def _top_sql(measures: str, where: str = "") -> str:
    return f"""
SELECT title_id, qualified_clicks, {_text_ratio('qualified_clicks', 'qualified_rows')} AS qualified_ctr,
       all_clicks, {_text_ratio('all_clicks', 'all_rows')} AS all_ctr
FROM ({measures}) {where}
ORDER BY qualified_clicks DESC NULLS LAST, title_id ASC NULLS LAST
LIMIT 100
"""


TITLE_CTR_REPORT_SQL = _top_sql(_TITLE_MEASURES_SQL)
ASSOCIATE_TITLE_CTR_SQL = _top_sql(_TITLE_MEASURES_SQL, "WHERE has_word")

_MOBILE_ALL_MEASURES_SQL = f"""
SELECT title_id,
       sum(CASE WHEN qualified THEN coalesce(clicked, 0) ELSE 0 END) AS qualified_clicks,
       count(*) FILTER (WHERE qualified) AS qualified_rows,
       sum(CASE WHEN device = 'mobile' THEN coalesce(clicked, 0) ELSE 0 END) AS all_clicks,
       count(*) FILTER (WHERE device = 'mobile') AS all_rows
FROM ({_IMPRESSIONS_SQL.format(cohort=_cohort_sql("AND date < DATE '2025-04-30'"), until="AND i.date < DATE '2025-04-30'")})
GROUP BY title_id
"""

TITLE_CTR_REPORT_MOBILE_ALL_SQL = _top_sql(_MOBILE_ALL_MEASURES_SQL)

TITLE_CTR_BY_DEVICE_SQL = f"""
SELECT title_id, device,
       count(*) FILTER (WHERE qualified) AS qualified_rows,
       coalesce(sum(clicked) FILTER (WHERE qualified), 0) AS qualified_clicks,
       count(*) AS all_rows, coalesce(sum(clicked), 0) AS all_clicks
FROM ({_IMPRESSIONS_SQL.format(cohort=_cohort_sql(), until='')})
GROUP BY title_id, device
"""

CTR_REPORT_RECONCILIATION_SQL = f"""
WITH a AS ({TITLE_CTR_REPORT_SQL}), b AS ({TITLE_CTR_REPORT_MOBILE_ALL_SQL})
SELECT (SELECT count(*) FROM a) AS first_rows, (SELECT count(*) FROM b) AS second_rows,
       (SELECT count(*) FROM a WHERE EXISTS (SELECT 1 FROM b WHERE b.title_id IS NOT DISTINCT FROM a.title_id))
         AS common_titles,
       CASE WHEN (SELECT count(*) FROM a) = 0 THEN NULL
            ELSE 100.0 * (SELECT count(*) FROM b) / (SELECT count(*) FROM a) END AS pct
"""
