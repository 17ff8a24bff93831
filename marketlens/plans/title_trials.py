"""Trial runs of title rules: how many titles and impressions a rule would catch before it goes live.

Rules and titles are never crossed. Each distinct title is cut into words
once, and its words look up an index of keywords by their first word; a longer
keyword is then compared with the words that follow. Titles in which the same
keywords stand at the same places are one case from there on, and only a case
and the rules of its own keywords meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import has_null_element
from marketlens.operators.relational import join_bounded
from marketlens.plans.rules import STEM_MACROS, parse_templates, stem_phrases
from marketlens.session import prepare_session
from marketlens.sources.tables import scan_table

TITLE_FIELD = "title"


def words_of(text: Column) -> Column:
    """The lower-cased runs of letters and digits, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def title_cases(impressions: DataFrame, keywords: DataFrame) -> DataFrame:
    """(case_id, titles, impressions, hits): titles grouped by the ``keywords`` (array column ``words``) in them.

    ``hits`` lists each keyword found, with the place of its first word and
    the place after its last one. Titles without any keyword are left out.
    """
    titles = impressions.where(F.col("title").isNotNull()).groupBy(F.lower("title").alias("title")).agg(F.count("title").alias("impressions"))
    placed = titles.select("title", "impressions", words_of(F.col("title")).alias("in_title"))
    placed = placed.select("*", F.posexplode("in_title").alias("start", "first"))
    keywords = keywords.where(F.size("words") > 0).select("words").distinct().withColumn("first", F.col("words")[0])
    end = F.col("start") + F.size("words")
    found = join_bounded(placed, keywords, "first").where(F.slice("in_title", F.col("start") + 1, F.size("words")) == F.col("words"))
    hits = found.groupBy("title").agg(
        F.first("impressions").alias("impressions"), F.array_sort(F.collect_list(F.struct("words", "start", end.alias("end")))).alias("hits")
    )
    cases = hits.groupBy("hits").agg(F.count("title").alias("titles"), F.sum("impressions").alias("impressions"))
    return cases.withColumn("case_id", F.sha2(F.to_json("hits"), 256))


def title_rule_dry_run(rules: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per title rule: distinct titles and impressions caught by its phrase form and by its grouped form.

    The phrase form wants a left keyword directly followed by a right one, the
    grouped form one of each anywhere. A rule with several definitions over
    time catches what any of them does. Keywords match as whole words in order,
    whatever their case; accents matter.
    """
    usable = F.col("field") == TITLE_FIELD
    for side in ("words_left", "words_right"):
        usable &= (F.size(side) > 0) & ~has_null_element(F.col(side))
    defined = rules.where(usable).select("rule_id", "words_left", "words_right").distinct()
    numbered = defined.withColumn("definition", F.xxhash64("words_left", "words_right"))
    side = lambda c, left: numbered.select("rule_id", "definition", F.explode(c).alias("words"), F.lit(left).alias("left"))
    sides = side("words_left", True).union(side("words_right", False)).withColumn("words", words_of(F.col("words"))).distinct()
    cases = title_cases(impressions, sides)
    pairs = join_bounded(cases.select("case_id", "titles", "impressions", F.inline("hits")), sides, "words")
    ends, starts = F.collect_set(F.when(F.col("left"), F.col("end"))), F.collect_set(F.when(~F.col("left"), F.col("start")))
    matched = pairs.groupBy("rule_id", "definition", "case_id").agg(
        F.first("titles").alias("titles"), F.first("impressions").alias("impressions"), F.arrays_overlap(ends, starts).alias("phrase"),
        ((F.size(ends) > 0) & (F.size(starts) > 0)).alias("grouped"),
    ).where("grouped")
    caught = matched.groupBy("rule_id", "case_id").agg(F.max("phrase").alias("phrase"), F.first("titles").alias("titles"), F.first("impressions").alias("impressions"))
    phrase = lambda c: F.sum(F.when(F.col("phrase"), F.col(c)).otherwise(0))
    counts = caught.groupBy("rule_id").agg(
        phrase("titles").alias("phrase_titles"), phrase("impressions").alias("phrase_impressions"),
        F.sum("titles").alias("grouped_titles"), F.sum("impressions").alias("grouped_impressions"),
    )
    return defined.select("rule_id").distinct().join(counts, "rule_id", "left").fillna(0, counts.columns[1:])


def stem_template_dry_run(rules: DataFrame, impressions: DataFrame, macros=STEM_MACROS) -> DataFrame:
    """Per rule and stem template: distinct titles and impressions in which one of its phrases occurs.

    Templates that name an unknown macro are left out. Phrases are expanded
    once per distinct template, and different phrases with the same words are
    one keyword.
    """
    wanted = rules.where((F.col("field") == TITLE_FIELD) & F.col("template").isNotNull()).select("rule_id", "template").distinct()
    known = parse_templates(wanted, macros).where("_known").select("rule_id", "template")
    templates = known.select(F.lit(0).alias("rule_id"), "template").distinct()
    phrases = stem_phrases(templates, macros).select("template", words_of(F.col("phrase")).alias("words")).distinct()
    cases = title_cases(impressions, phrases).select("case_id", "titles", "impressions", F.explode(F.array_distinct("hits.words")).alias("words"))
    caught = join_bounded(cases, phrases, "words").select("template", "case_id", "titles", "impressions").distinct()
    counts = caught.groupBy("template").agg(F.sum("titles").alias("titles"), F.sum("impressions").alias("impressions"))
    return known.join(counts, "template", "left").select("rule_id", "template", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("titles", "impressions")])


def run_title_rule_dry_run(spark: SparkSession, source: str) -> DataFrame:
    prepare_session(spark)
    return title_rule_dry_run(scan_table(spark, source, "rule_snapshots"), scan_table(spark, source, "impressions"))


def run_stem_template_dry_run(spark: SparkSession, source: str) -> DataFrame:
    prepare_session(spark)
    return stem_template_dry_run(scan_table(spark, source, "rule_snapshots"), scan_table(spark, source, "impressions"))


# --- DuckDB SQL stating the first result independently, by trying every rule on every title ---

TITLE_RULE_DRY_RUN_SQL = r"""
WITH titles AS (
  SELECT lower(title) AS title, count(*) AS n,
         ' ' || array_to_string(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+'), ' ') || ' ' AS line
  FROM impressions WHERE title IS NOT NULL GROUP BY ALL
),
lists AS (
  SELECT DISTINCT rule_id, words_left, words_right FROM rule_snapshots
  WHERE field = 'title' AND len(words_left) > 0 AND len(words_right) > 0
    AND len(list_filter(words_left || words_right, lambda w: w IS NULL)) = 0
),
defined AS (
  SELECT rule_id, list_filter(list_transform(words_left, lambda w: array_to_string(regexp_extract_all(lower(w), '[\p{L}\p{Nd}]+'), ' ')), lambda w: w <> '') AS l,
         list_filter(list_transform(words_right, lambda w: array_to_string(regexp_extract_all(lower(w), '[\p{L}\p{Nd}]+'), ' ')), lambda w: w <> '') AS r
  FROM lists
),
tried AS (
  SELECT rule_id, title, any_value(n) AS n,
         bool_or(len(list_filter(l, lambda a: len(list_filter(r, lambda b: contains(line, ' ' || a || ' ' || b || ' '))) > 0)) > 0) AS phrase,
         bool_or(len(list_filter(l, lambda a: contains(line, ' ' || a || ' '))) > 0 AND len(list_filter(r, lambda b: contains(line, ' ' || b || ' '))) > 0) AS grouped
  FROM defined, titles GROUP BY rule_id, title
)
SELECT rule_id, count(*) FILTER (WHERE phrase) AS phrase_titles, CAST(coalesce(sum(n) FILTER (WHERE phrase), 0) AS BIGINT) AS phrase_impressions,
       count(*) FILTER (WHERE grouped) AS grouped_titles, CAST(coalesce(sum(n) FILTER (WHERE grouped), 0) AS BIGINT) AS grouped_impressions
FROM tried GROUP BY rule_id
"""
