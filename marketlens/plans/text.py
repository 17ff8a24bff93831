"""Text jobs over whole tables: British-to-American spelling of résumé summaries,
the words each summary had changed, change counts, and product tag facets.

Tokens are the pieces between single spaces (two spaces give an empty token),
matched exactly and case-sensitively, so punctuation glued to a word keeps it
unchanged. The dictionary is small and fixed, so it travels inside the plan as
a literal map and every row is rewritten where it is read, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import map_literal
from marketlens.operators.relational import join_bounded
from marketlens.session import prepare_session
from marketlens.sources.tables import scan_table

# British spellings and their American replacements.
BRITISH_TO_AMERICAN: dict[str, str] = {
    "flavour": "flavor",
    "humour": "humor",
    "labour": "labor",
}


def tokens(col: str) -> Column:
    """The text split at every single space; NULL text gives NULL."""
    return F.split(F.col(col), " ", -1)


def normalized_text(col: str, dictionary: Mapping[str, str] = BRITISH_TO_AMERICAN) -> Column:
    """Each token equal to a dictionary key replaced by its value, re-joined with
    single spaces; nothing else in the text changes."""
    lookup = map_literal(dictionary)
    return F.array_join(F.transform(tokens(col), lambda t: F.coalesce(F.try_element_at(lookup, t), t)), " ")


def replaced_tokens(col: str, dictionary: Mapping[str, str] = BRITISH_TO_AMERICAN) -> Column:
    """The tokens that the dictionary replaces, in text order with repeats."""
    lookup = map_literal(dictionary)
    return F.filter(tokens(col), lambda t: F.map_contains_key(lookup, t))


def normalize_spelling(docs: DataFrame, col: str = "summary", keys=("account_id", "date"),
                       dictionary: Mapping[str, str] = BRITISH_TO_AMERICAN) -> DataFrame:
    return docs.select(*keys, normalized_text(col, dictionary).alias(col))


def normalize_spelling_with_table(docs: DataFrame, dictionary: DataFrame, col: str = "summary",
                                  keys=("account_id", "date")) -> DataFrame:
    """The spelling rewrite with a dictionary table (``source``, ``target``) too
    large to travel as a literal map.

    Tokens are exploded with their positions and left-joined to the
    dictionary, which is broadcast only after a count shows it is small
    enough; otherwise the join is shuffled and AQE splits partitions of very
    frequent tokens. Each document's tokens are then put back in order. A
    document is one group, so the largest group is one whole text. Row ids
    are taken right after the scan and each document is built in one
    aggregation, so repeated rows stay separate rows and NULL texts stay NULL.
    """
    with_id = docs.select(*keys, col).withColumn("_doc", F.monotonically_increasing_id())
    toks = with_id.select("_doc", *keys, F.posexplode_outer(tokens(col)).alias("_pos", "_tok"))
    words = dictionary.select(F.col("source").alias("_tok"), F.col("target").alias("_rep")).dropDuplicates(["_tok"])
    joined = join_bounded(toks, words, "_tok", "left")
    token = F.struct("_pos", F.coalesce("_rep", "_tok").alias("_t"))
    rebuilt = joined.groupBy("_doc", *keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("_pos").isNotNull(), token))).alias("_parts"),
        F.max("_pos").alias("_last"),
    )
    text = F.when(F.col("_last").isNotNull(), F.array_join(F.transform("_parts", lambda p: p["_t"]), " "))
    return rebuilt.select(*keys, text.alias(col))


def changed_words(docs: DataFrame, col: str = "summary", keys=("account_id", "date"),
                  dictionary: Mapping[str, str] = BRITISH_TO_AMERICAN) -> DataFrame:
    return docs.select(*keys, replaced_tokens(col, dictionary).alias("changed_words"))


def spelling_change_counts(docs: DataFrame, col: str = "summary",
                           dictionary: Mapping[str, str] = BRITISH_TO_AMERICAN) -> DataFrame:
    """Per dictionary entry: replaced tokens over all rows, and rows with at least
    one. Each row contributes one entry per distinct word it changed, so the
    shuffle carries at most dictionary-size rows per document."""
    changed = docs.select(replaced_tokens(col, dictionary).alias("_changed"))
    per_row = changed.select(
        F.explode(
            F.transform(
                F.array_distinct("_changed"),
                lambda w: F.struct(w.alias("source_word"), F.size(F.filter("_changed", lambda t: t == w)).alias("_n")),
            )
        ).alias("_w")
    ).select("_w.*")
    counts = per_row.groupBy("source_word").agg(
        F.sum("_n").cast("bigint").alias("replacements"), F.count(F.lit(1)).alias("rows_changed")
    )
    entries = F.array(
        *[F.struct(F.lit(k).alias("source_word"), F.lit(v).alias("target_word")) for k, v in dictionary.items()]
    )
    words = docs.sparkSession.range(1).select(F.inline(entries))
    zero = F.lit(0).cast("bigint")
    # counts hold at most one row per dictionary word, a proven bound, so they
    # are the broadcast side; the right join keeps every dictionary entry
    return F.broadcast(counts).join(words, "source_word", "right").select(
        "source_word",
        "target_word",
        F.coalesce("replacements", zero).alias("replacements"),
        F.coalesce("rows_changed", zero).alias("rows_changed"),
    )


def tag_facets(products: DataFrame, key: str = "category", tags: str = "tags", sep: str = "_") -> DataFrame:
    """Per collection and facet: the sorted distinct ``facet_value`` tags.

    The facet is the text before the first ``sep``; tags without ``sep`` have
    no facet and tags starting with it (an empty facet) are skipped.
    Tags are deduplicated before they are gathered, so a facet's list holds
    only its distinct tags.
    """
    rows = products.where(F.col(key).isNotNull()).select(key, F.explode(tags).alias("tag"))
    rows = rows.where(F.col("tag").isNotNull() & F.col("tag").contains(sep) & ~F.col("tag").startswith(sep))
    rows = rows.select(key, F.substring_index("tag", sep, 1).alias("facet"), "tag").distinct()
    return rows.groupBy(key, "facet").agg(F.array_sort(F.collect_list("tag")).alias("tags"))


def run_normalize_spelling(spark: SparkSession, source: str) -> DataFrame:
    return normalize_spelling(scan_table(prepare_session(spark), source, "resumes"))


def run_changed_words(spark: SparkSession, source: str) -> DataFrame:
    return changed_words(scan_table(prepare_session(spark), source, "resumes"))


def run_spelling_change_counts(spark: SparkSession, source: str) -> DataFrame:
    return spelling_change_counts(scan_table(prepare_session(spark), source, "resumes"))


def run_tag_facets(spark: SparkSession, source: str) -> DataFrame:
    return tag_facets(scan_table(prepare_session(spark), source, "shop_products"))


# --- DuckDB SQL stating each result independently; the tests compare with it ---

_REPLACE_SQL = "CASE t WHEN 'flavour' THEN 'flavor' WHEN 'humour' THEN 'humor' WHEN 'labour' THEN 'labor' ELSE t END"

NORMALIZED_SUMMARIES_SQL = f"""
SELECT account_id, date,
       CASE WHEN summary IS NULL THEN NULL
            ELSE array_to_string(list_transform(string_split(summary, ' '), lambda t: {_REPLACE_SQL}), ' ') END AS summary
FROM resumes
"""

CHANGED_WORDS_SQL = """
SELECT account_id, date,
       CASE WHEN summary IS NULL THEN NULL
            ELSE list_filter(string_split(summary, ' '), lambda t: t IN ('flavour', 'humour', 'labour')) END
         AS changed_words
FROM resumes
"""

SPELLING_CHANGE_COUNTS_SQL = """
WITH rows AS (
  SELECT row_number() OVER () AS r, string_split(summary, ' ') AS toks FROM resumes WHERE summary IS NOT NULL),
hits AS (SELECT r, tok FROM (SELECT r, unnest(toks) AS tok FROM rows) WHERE tok IN ('flavour', 'humour', 'labour')),
d AS (SELECT * FROM (VALUES ('flavour', 'flavor'), ('humour', 'humor'), ('labour', 'labor')) AS v(source_word, target_word))
SELECT d.source_word, d.target_word, count(h.tok) AS replacements, count(DISTINCT h.r) AS rows_changed
FROM d LEFT JOIN hits h ON h.tok = d.source_word
GROUP BY d.source_word, d.target_word
"""

TAG_FACETS_SQL = """
SELECT category, facet, list_sort(list(tag)) AS tags FROM (
  SELECT DISTINCT category, split_part(tag, '_', 1) AS facet, tag
  FROM (SELECT category, unnest(tags) AS tag FROM shop_products WHERE category IS NOT NULL)
  WHERE tag IS NOT NULL AND contains(tag, '_') AND NOT starts_with(tag, '_'))
GROUP BY category, facet
"""
