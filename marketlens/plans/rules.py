"""Keyword-rule generation for title search: phrase, grouped and term rules from
keyword lists, and stem templates whose ``{{macro}}`` slots expand to every
spelling variant.

Every rule is a row and every step a built-in array expression, so rules are
built where the rows are. Stem expansion grows as the product of the slot
sizes; phrases are numbered and decoded from their position (leftmost slot
varying slowest), which lets the work be cut into fixed-size chunks spread
over tasks instead of one task building a whole template's phrase list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import has_null_element
from marketlens.operators.relational import join_bounded
from marketlens.session import default_parallelism, prepare_session
from marketlens.sources.tables import scan_table

# Stem macros of French title rules: each slot name and its variants, in expansion order.
# The curly mark in fr_' is U+2018 (left single quotation mark).
STEM_MACROS: dict[str, tuple[str, ...]] = {
    "fr_'": ("", "d'", "d‘", "l'", "l‘"),
    "fr_e": ("e", "è", "é", "ê"),
    "fr_s": ("", "s"),
    "fr_lesa": ("l", "le", "les", "ux"),
}

SLOT_PATTERN = r"\{\{([^{}]+)\}\}"
SLOT_SPLIT = r"\{\{[^{}]+\}\}"
CHUNK = 4096  # phrases generated per task row


# --- keyword-list rules -----------------------------------------------------------


def rule_definitions(rules: DataFrame) -> DataFrame:
    """Distinct rule definitions over all snapshots."""
    return rules.select("rule_id", "field", "words_left", "words_right").distinct()


def _usable(field: Column, *lists: Column) -> Column:
    ok = field.isNotNull()
    for words in lists:
        ok = ok & words.isNotNull() & (F.size(words) > 0) & ~has_null_element(words)
    return ok


def phrase_rule_text(field: Column, left: Column, right: Column) -> Column:
    """``field:("a x" OR "a y" OR ...)``: every left word before every right word,
    left list outermost; NULL when the field, a list or a word is missing."""
    phrases = F.flatten(
        F.transform(left, lambda a: F.transform(right, lambda b: F.concat(F.lit('"'), a, F.lit(" "), b, F.lit('"'))))
    )
    text = F.concat(field, F.lit(":("), F.array_join(phrases, " OR "), F.lit(")"))
    return F.when(_usable(field, left, right), text)


def grouped_rule_text(field: Column, left: Column, right: Column) -> Column:
    """``field:((a OR b) (x OR y))``: the factored form of the phrase rule."""
    text = F.concat(
        field, F.lit(":(("), F.array_join(left, " OR "), F.lit(") ("), F.array_join(right, " OR "), F.lit("))")
    )
    return F.when(_usable(field, left, right), text)


def term_rule_text(field: Column, words: Column) -> Column:
    """``field:(a OR b)``: the words of one list, unquoted."""
    text = F.concat(field, F.lit(":("), F.array_join(words, " OR "), F.lit(")"))
    return F.when(_usable(field, words), text)


def _rules(definitions: DataFrame, text: Column) -> DataFrame:
    return definitions.select("rule_id", text.alias("rule_text")).distinct()


def phrase_rules(rules: DataFrame) -> DataFrame:
    d = rule_definitions(rules)
    return _rules(d, phrase_rule_text(F.col("field"), F.col("words_left"), F.col("words_right")))


def grouped_rules(rules: DataFrame) -> DataFrame:
    d = rule_definitions(rules)
    return _rules(d, grouped_rule_text(F.col("field"), F.col("words_left"), F.col("words_right")))


def term_rules(rules: DataFrame) -> DataFrame:
    return _rules(rule_definitions(rules), term_rule_text(F.col("field"), F.col("words_left")))


# --- stem templates ------------------------------------------------------------------


def _macro_map(macros: Mapping[str, Sequence[str]]) -> Column:
    parts: list[Column] = []
    for name, variants in macros.items():
        parts += [F.lit(name), F.array(*[F.lit(v) for v in variants]).cast("array<string>")]
    return F.create_map(*parts)


def parse_templates(templates: DataFrame, macros: Mapping[str, Sequence[str]] = STEM_MACROS) -> DataFrame:
    """Add the template's literal pieces, each slot's variants, the phrase count
    ``_n`` and per-slot strides; ``_known`` is false when a slot names an
    unknown macro."""
    t = F.col("template")
    slots = F.regexp_extract_all(t, F.lit(SLOT_PATTERN), 1)
    variants = F.transform(slots, lambda s: F.try_element_at(_macro_map(macros), s))
    out = templates.select(
        "*",
        F.split(t, SLOT_SPLIT, -1).alias("_lit"),
        variants.alias("_var"),
    )
    out = out.withColumn("_known", ~F.exists("_var", lambda v: v.isNull()))
    out = out.withColumn("_size", F.transform("_var", lambda v: F.size(v).cast("bigint")))
    n_slots = F.size("_size")
    out = out.withColumn(
        "_stride",
        F.transform(
            "_size",
            lambda _x, i: F.aggregate(
                F.slice("_size", i + 2, n_slots - i - 1), F.lit(1).cast("bigint"), lambda acc, y: acc * y
            ),
        ),
    )
    return out.withColumn(
        "_n", F.when(F.col("_known"), F.aggregate("_size", F.lit(1).cast("bigint"), lambda acc, y: acc * y))
    )


def phrase_at(p: Column) -> Column:
    """The phrase at 0-based position ``p`` of a parsed template: each slot takes
    variant ``(p // stride) % size``, so the leftmost slot varies slowest. The
    integer quotient divides an exact multiple of the stride, so it stays exact."""

    def digit(i):
        stride = F.col("_stride")[i]
        quotient = ((p - F.pmod(p, stride)) / stride).cast("bigint")
        return (F.pmod(quotient, F.col("_size")[i]) + 1).cast("int")

    pieces = F.transform("_var", lambda v, i: F.concat(F.element_at(v, digit(i)), F.element_at("_lit", i + 2)))
    return F.concat(F.element_at("_lit", 1), F.array_join(pieces, ""))


def _chunks(parsed: DataFrame, spark: SparkSession, chunk: int) -> DataFrame:
    """One row per chunk of ``chunk`` positions, spread over tasks by an explicit
    repartition (AQE keeps its partition count, so chunks are not merged back
    into one task)."""
    n_chunks = F.floor((F.col("_n") + (chunk - 1)) / chunk).cast("bigint")
    out = parsed.where(F.col("_n") > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1))
    )
    parts = default_parallelism(spark)
    out = out.repartition(parts, "rule_id", "template", "_chunk")
    lo = F.col("_chunk") * chunk
    hi = F.least(F.col("_n"), lo + chunk) - 1
    return out.withColumn("_lo", lo).withColumn("_hi", hi)


def stem_phrases(templates: DataFrame, macros=STEM_MACROS, chunk: int = CHUNK) -> DataFrame:
    """A row ``(rule_id, template, position, phrase)`` per phrase of each distinct
    template, positions from 1 in expansion order. A template without slots is
    its own single phrase; one naming an unknown macro yields nothing."""
    spark = templates.sparkSession
    parsed = parse_templates(templates.where(F.col("template").isNotNull()).select("rule_id", "template").distinct(), macros)
    chunks = _chunks(parsed.where(F.col("_known")), spark, chunk)
    rows = chunks.withColumn("_p", F.explode(F.sequence("_lo", "_hi")))
    return rows.select("rule_id", "template", (F.col("_p") + 1).cast("int").alias("position"), phrase_at(F.col("_p")).alias("phrase"))


def stem_rules(templates: DataFrame, macros=STEM_MACROS, chunk: int = CHUNK) -> DataFrame:
    """Per distinct (rule_id, field, template): ``field:("p1" OR "p2" ...)`` with
    all phrases quoted in expansion order; NULL for a NULL field or an unknown
    macro. Chunks are joined in parallel and only the chunk texts of one
    template meet in the final concatenation."""
    spark = templates.sparkSession
    keys = ["rule_id", "field", "template"]
    defs = templates.where(F.col("template").isNotNull()).select(*keys).distinct()
    parsed = parse_templates(defs, macros)
    chunks = _chunks(parsed.where(F.col("_known")), spark, chunk)
    quoted = F.transform(F.sequence("_lo", "_hi"), lambda p: F.concat(F.lit('"'), phrase_at(p), F.lit('"')))
    texts = chunks.select(*keys, "_chunk", F.array_join(quoted, " OR ").alias("_text"))
    joined = texts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_chunk", "_text"))).alias("_parts"))
    body = F.array_join(F.transform("_parts", lambda s: s["_text"]), " OR ")
    built = joined.select(*keys, F.concat(F.col("field"), F.lit(":("), body, F.lit(")")).alias("rule_text"))
    return join_bounded(defs, built, keys, "left").select(*keys, "rule_text")


# --- runners --------------------------------------------------------------------------


def _rules_table(spark: SparkSession, source: str) -> DataFrame:
    return scan_table(prepare_session(spark), source, "rule_snapshots")


def run_phrase_rules(spark: SparkSession, source: str) -> DataFrame:
    return phrase_rules(_rules_table(spark, source))


def run_grouped_rules(spark: SparkSession, source: str) -> DataFrame:
    return grouped_rules(_rules_table(spark, source))


def run_term_rules(spark: SparkSession, source: str) -> DataFrame:
    return term_rules(_rules_table(spark, source))


def run_stem_phrases(spark: SparkSession, source: str) -> DataFrame:
    return stem_phrases(_rules_table(spark, source))


def run_stem_rules(spark: SparkSession, source: str) -> DataFrame:
    return stem_rules(_rules_table(spark, source))


# --- DuckDB SQL stating each result independently; the tests compare with it ---

_DEFS_SQL = "SELECT DISTINCT rule_id, field, words_left, words_right FROM rule_snapshots"


def _ok(*lists: str) -> str:
    parts = ["field IS NOT NULL"]
    for name in lists:
        parts.append(f"{name} IS NOT NULL AND len({name}) > 0 AND len(list_filter({name}, lambda w: w IS NULL)) = 0")
    return " AND ".join(parts)


PHRASE_RULES_SQL = f"""
SELECT DISTINCT rule_id,
  CASE WHEN {_ok('words_left', 'words_right')} THEN
    field || ':(' || array_to_string(flatten(list_transform(words_left,
        lambda a: list_transform(words_right, lambda b: '"' || a || ' ' || b || '"'))), ' OR ') || ')'
  END AS rule_text
FROM ({_DEFS_SQL})
"""

GROUPED_RULES_SQL = f"""
SELECT DISTINCT rule_id,
  CASE WHEN {_ok('words_left', 'words_right')} THEN
    field || ':((' || array_to_string(words_left, ' OR ') || ') (' || array_to_string(words_right, ' OR ') || '))'
  END AS rule_text
FROM ({_DEFS_SQL})
"""

TERM_RULES_SQL = f"""
SELECT DISTINCT rule_id,
  CASE WHEN {_ok('words_left')} THEN field || ':(' || array_to_string(words_left, ' OR ') || ')' END AS rule_text
FROM ({_DEFS_SQL})
"""
