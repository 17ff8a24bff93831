"""Monthly engagement of job seekers per occupation, as a long metric table.

Counts from the pre-aggregated monthly fact are summed over job types and
repeated rows, then unpivoted into one row per metric; an undefined ratio is
kept as a NULL value row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.relational import unpivot_metrics
from marketlens.session import prepare_session
from marketlens.sources.tables import scan_table

KEYS = ["month", "top_level_label", "occupation_label", "country"]
METRICS = ["engaged_js", "engaged_js_w_pc", "placeholder_pct_eng_pc"]

REPORT_SINCE = "2023-05-01"
REPORT_OCCUPATION = "Executive & Personal Assistants"
REPORT_COUNTRIES = ("NL",)


def engagement_metrics_long(
    facts: DataFrame,
    since: str | None = None,
    occupation: str | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Per month, top-level label, occupation and country: engaged seekers, the
    connected subset and their ratio, as three ``(metric_name, value)`` rows.

    Labels and countries are compared as stored (case and blanks matter).
    """
    rows = facts.where(F.col("top_level_label").isNotNull())
    if since is not None:
        rows = rows.where(F.col("month") >= F.lit(since).cast("date"))
    if occupation is not None:
        rows = rows.where(F.col("occupation_label") == occupation)
    if countries is not None:
        rows = rows.where(F.col("country").isin(list(countries)))
    wide = rows.groupBy(*KEYS).agg(
        F.coalesce(F.sum("engaged"), F.lit(0)).cast("double").alias("engaged_js"),
        F.coalesce(F.sum("engaged_connected"), F.lit(0)).cast("double").alias("engaged_js_w_pc"),
    )
    wide = wide.withColumn("placeholder_pct_eng_pc", F.try_divide(F.col("engaged_js_w_pc"), F.col("engaged_js")))
    return unpivot_metrics(wide, KEYS, METRICS)


def run_occupation_engagement_long(spark: SparkSession, source: str) -> DataFrame:
    facts = scan_table(prepare_session(spark), source, "occupation_monthly")
    return engagement_metrics_long(facts, REPORT_SINCE, REPORT_OCCUPATION, REPORT_COUNTRIES)


def run_occupation_engagement_all(spark: SparkSession, source: str) -> DataFrame:
    return engagement_metrics_long(scan_table(prepare_session(spark), source, "occupation_monthly"))


def _engagement_sql(where: str) -> str:
    return f"""
WITH wide AS (
  SELECT month, top_level_label, occupation_label, country,
         CAST(coalesce(sum(engaged), 0) AS DOUBLE) AS e, CAST(coalesce(sum(engaged_connected), 0) AS DOUBLE) AS c
  FROM occupation_monthly WHERE top_level_label IS NOT NULL {where}
  GROUP BY 1, 2, 3, 4)
SELECT month, top_level_label, occupation_label, country, 'engaged_js' AS metric_name, e AS value FROM wide
UNION ALL SELECT month, top_level_label, occupation_label, country, 'engaged_js_w_pc', c FROM wide
UNION ALL SELECT month, top_level_label, occupation_label, country, 'placeholder_pct_eng_pc',
                 CASE WHEN e = 0 THEN NULL ELSE c / e END FROM wide
"""


ENGAGEMENT_NL_ASSISTANTS_SQL = _engagement_sql(
    "AND month >= DATE '2023-05-01' AND occupation_label = 'Executive & Personal Assistants' AND country = 'NL'"
)
ENGAGEMENT_ALL_SQL = _engagement_sql("")
