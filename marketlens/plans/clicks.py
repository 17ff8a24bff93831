"""Who clicks what: titles clicked by holders of each last job title, and click-through of test groups.

Impressions are summed per account before anything else, combined before the
shuffle, so an account that holds a large share of all rows weighs no more
than the titles and days it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import date_offset
from marketlens.plans.cohort import AS_OF, EXCLUDED_GROUPS, MONTHS, report_impressions
from marketlens.session import prepare_session
from marketlens.sources.tables import scan_table

CONTROL = "control"


def _clicks() -> Column:
    return F.sum(F.coalesce("clicked", F.lit(0))).cast("bigint").alias("clicks")


def titles_when_shown(days: DataFrame, resumes: DataFrame) -> DataFrame:
    """For each (account_id, date) of ``days``, the ``last_title`` values of the résumé current on that date.

    Current are the account's rows with the latest date not after it. All
    distinct non-NULL titles among them count; if there are none, the day has
    no row, and older résumés do not step in. The résumés are merged into the
    account's days in order of date, so no day is paired with several résumés.
    """
    versions = resumes.where("account_id IS NOT NULL").groupBy("account_id", "date").agg(F.collect_set("last_title").alias("titles"))
    marks = versions.withColumn("shown", F.lit(False)).unionByName(
        days.select("account_id", "date").distinct().withColumn("shown", F.lit(True)), allowMissingColumns=True
    )
    # the frame ends with all rows of the same date, so a résumé of that day counts
    upto = Window.partitionBy("account_id").orderBy("date")
    current = marks.withColumn("current", F.last("titles", ignorenulls=True).over(upto))
    return current.where("shown").select("account_id", "date", F.explode("current").alias("last_title"))


def clicked_titles_by_last_title(impressions: DataFrame, resumes: DataFrame, as_of: str = AS_OF, months: int = MONTHS, k: int = 10) -> DataFrame:
    """Per last job title, the ``k`` titles its holders clicked most in the months before ``as_of``, ties by smaller id."""
    rows = report_impressions(impressions, date_offset(as_of, months)).where("account_id IS NOT NULL AND title_id IS NOT NULL")
    shown = rows.groupBy("account_id", "date", "title_id").agg(F.count("title_id").alias("impressions"), _clicks())
    held = titles_when_shown(rows, resumes)
    totals = shown.join(held, ["account_id", "date"]).groupBy("last_title", "title_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    order = Window.partitionBy("last_title").orderBy(F.desc("clicks"), "title_id")
    ranked = totals.where("clicks > 0").withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("last_title", "position", "title_id", "impressions", "clicks")


def group_ctr_lift(impressions: DataFrame, control: str = CONTROL) -> DataFrame:
    """Per group: click-through with a standard error by account, and its lift and z-score against ``control``.

    Impressions of one account are not independent, so the error comes from
    whole accounts: with n impressions and c clicks of each of k accounts,
    sqrt(k / (k - 1) * sum((c - ctr * n)^2)) / N. The sum is put together from
    exact sums of c^2, c * n and n^2, so one pass over the accounts is enough.
    """
    rows = impressions.where(F.col("account_id").isNotNull() & F.col("grp").isNotNull() & ~F.col("grp").isin(list(EXCLUDED_GROUPS)))
    accounts = rows.groupBy("grp", "account_id").agg(F.count("account_id").alias("n"), _clicks().alias("c"))
    product = lambda a, b: F.sum(F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")).cast("double")
    groups = accounts.groupBy("grp").agg(
        F.count("account_id").alias("accounts"), F.sum("n").alias("impressions"), F.sum("c").alias("clicks"),
        product("c", "c").alias("cc"), product("c", "n").alias("cn"), product("n", "n").alias("nn"),
    )
    groups = groups.withColumn("ctr", F.col("clicks") / F.col("impressions"))
    apart = F.col("cc") - 2 * F.col("ctr") * F.col("cn") + F.col("ctr") ** 2 * F.col("nn")
    # what rounding leaves of equal rates is no difference
    apart = F.when(apart > F.col("cc") * 1e-14, apart).otherwise(0.0)
    spread = F.when(F.col("accounts") > 1, F.sqrt(F.col("accounts") / (F.col("accounts") - 1) * apart) / F.col("impressions"))
    groups = groups.withColumn("std_error", spread)
    # one row per group from here on
    everywhere = Window.partitionBy(F.lit(0))
    of_control = lambda c: F.max(F.when(F.col("grp") == control, F.col(c))).over(everywhere)
    base, other = of_control("ctr"), F.col("grp") != control
    error = F.sqrt(F.col("std_error") ** 2 + of_control("std_error") ** 2)
    return groups.select(
        "grp", "accounts", "impressions", "clicks", "ctr", "std_error",
        F.when(other, F.try_divide("ctr", base) - 1).alias("lift"), F.when(other, F.try_divide(F.col("ctr") - base, error)).alias("z"),
    )


def run_clicked_titles_by_last_title(spark: SparkSession, source: str) -> DataFrame:
    prepare_session(spark)
    return clicked_titles_by_last_title(scan_table(spark, source, "impressions"), scan_table(spark, source, "resumes"))


def run_test_group_ctr_lift(spark: SparkSession, source: str) -> DataFrame:
    return group_ctr_lift(scan_table(prepare_session(spark), source, "impressions"))


# --- DuckDB SQL stating each result independently; the tests compare with it ---

CLICKED_TITLES_BY_LAST_TITLE_SQL = """
WITH shown AS (
  SELECT * FROM impressions
  WHERE date >= DATE '2024-10-30' AND country = 'us' AND grp NOT IN ('privileged', 'spider')
    AND account_id IS NOT NULL AND title_id IS NOT NULL
),
latest AS (
  SELECT s.account_id, s.date, max(r.date) AS since
  FROM (SELECT DISTINCT account_id, date FROM shown) s JOIN resumes r ON r.account_id = s.account_id AND r.date <= s.date
  GROUP BY ALL
),
held AS (
  SELECT DISTINCT l.account_id, l.date, r.last_title
  FROM latest l JOIN resumes r ON r.account_id = l.account_id AND r.date = l.since WHERE r.last_title IS NOT NULL
),
totals AS (
  SELECT last_title, title_id, count(*) AS impressions, CAST(sum(coalesce(clicked, 0)) AS BIGINT) AS clicks
  FROM shown JOIN held USING (account_id, date) GROUP BY ALL
)
SELECT last_title, CAST(row_number() OVER (PARTITION BY last_title ORDER BY clicks DESC, title_id) AS INTEGER) AS position, title_id, impressions, clicks
FROM totals WHERE clicks > 0 QUALIFY position <= 10
"""

GROUP_CTR_LIFT_SQL = """
WITH shown AS (
  SELECT grp, account_id, coalesce(clicked, 0) AS clicked FROM impressions
  WHERE account_id IS NOT NULL AND grp NOT IN ('privileged', 'spider')
),
rates AS (SELECT grp, count(DISTINCT account_id) AS accounts, count(*) AS impressions, CAST(sum(clicked) AS BIGINT) AS clicks, avg(clicked) AS ctr FROM shown GROUP BY grp),
per_account AS (SELECT grp, account_id, sum(clicked - ctr) AS apart FROM shown JOIN rates USING (grp) GROUP BY ALL),
errors AS (SELECT grp, CASE WHEN count(*) > 1 THEN sqrt(count(*) / (count(*) - 1) * sum(apart * apart)) END AS total FROM per_account GROUP BY grp),
groups AS (SELECT grp, accounts, impressions, clicks, ctr, total / impressions AS std_error FROM rates JOIN errors USING (grp))
SELECT g.*, CASE WHEN g.grp <> 'control' AND c.ctr <> 0 THEN g.ctr / c.ctr - 1 END AS lift,
       CASE WHEN g.grp <> 'control' AND g.std_error + c.std_error > 0 THEN (g.ctr - c.ctr) / sqrt(g.std_error ** 2 + c.std_error ** 2) END AS z
FROM groups g LEFT JOIN groups c ON c.grp = 'control'
"""
