import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from marketlens.plans import rules, text
from oracle import assert_same

CASES = [
    ("phrase_rules", rules.run_phrase_rules, rules.PHRASE_RULES_SQL),
    ("grouped_rules", rules.run_grouped_rules, rules.GROUPED_RULES_SQL),
    ("term_rules", rules.run_term_rules, rules.TERM_RULES_SQL),
    ("normalize_spelling", text.run_normalize_spelling, text.NORMALIZED_SUMMARIES_SQL),
    ("changed_words", text.run_changed_words, text.CHANGED_WORDS_SQL),
    ("spelling_change_counts", text.run_spelling_change_counts, text.SPELLING_CHANGE_COUNTS_SQL),
    ("tag_facets", text.run_tag_facets, text.TAG_FACETS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, run, sql):
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source)


GOLDEN = "{{fr_'}}h{{fr_e}}b{{fr_e}}rgement{{fr_s}} loca{{fr_lesa}}"


def _templates(spark, rows):
    return spark.createDataFrame(rows, "rule_id long, field string, template string")


def test_stem_rule_golden(spark):
    df = _templates(spark, [(1, "title", GOLDEN)])
    phrases = rules.stem_phrases(df).orderBy("position").collect()
    assert len(phrases) == 640
    assert phrases[0].phrase == "hebergement local" and phrases[-1].phrase == "l‘hêbêrgements locaux"
    rule = rules.stem_rules(df).collect()[0].rule_text
    assert len(rule.encode()) == 18180
    digest = hashlib.sha256((rule + "\n").encode()).hexdigest()
    assert digest == "44dbe9d7449507e28be822be02a344ef6986162bd754b84804a72a8af70623ab"


def test_stem_chunks_match_single_chunk(spark):
    df = _templates(spark, [(1, "title", GOLDEN), (2, "title", "{{fr_s}}x{{fr_s}}")])
    small = rules.stem_rules(df, chunk=7).orderBy("rule_id").collect()
    big = rules.stem_rules(df).orderBy("rule_id").collect()
    assert small == big
    ph = rules.stem_phrases(df, chunk=7).where("rule_id = 2").orderBy("position").collect()
    assert [r.phrase for r in ph] == ["x", "xs", "sx", "sxs"]


def test_stem_edge_templates(spark):
    df = _templates(spark, [(1, "title", "plain"), (2, "title", "a{{fr_x}}"), (3, None, "{{fr_s}}b"), (4, "t", None)])
    ph = {(r.rule_id, r.position): r.phrase for r in rules.stem_phrases(df).collect()}
    assert ph == {(1, 1): "plain", (3, 1): "b", (3, 2): "sb"}
    rr = {r.rule_id: r.rule_text for r in rules.stem_rules(df).collect()}
    assert rr == {1: 'title:("plain")', 2: None, 3: None}


def _brute_force(template):
    names = re.findall(r"\{\{([^{}]+)\}\}", template)
    lits = re.split(r"\{\{[^{}]+\}\}", template)
    if any(n not in rules.STEM_MACROS for n in names):
        return None
    out = []
    for combo in itertools.product(*[rules.STEM_MACROS[n] for n in names]):
        s = lits[0]
        for v, lit in zip(combo, lits[1:]):
            s += v + lit
        out.append(s)
    return out


def test_stem_phrases_match_brute_force_on_table(spark, odd):
    table = spark.read.parquet(f"{odd}/rule_snapshots.parquet")
    got = {}
    for r in rules.stem_phrases(table).collect():
        got.setdefault((r.rule_id, r.template), {})[r.position] = r.phrase
    templates = table.where(F.col("template").isNotNull()).select("rule_id", "template").distinct().collect()
    assert templates
    for t in templates:
        want = _brute_force(t.template)
        have = got.get((t.rule_id, t.template))
        if want is None:
            assert have is None
        else:
            assert [have[i + 1] for i in range(len(want))] == want and len(have) == len(want)


def test_phrase_and_grouped_examples(spark):
    df = spark.createDataFrame(
        [(1, "title", ["a", "b"], ["x", "y"]), (2, "title", [], ["x"]), (3, None, ["a"], ["x"]),
         (4, "title", ["a", None], ["x"]), (5, "title", ["engineer", "engineers"], None)],
        "rule_id long, field string, words_left array<string>, words_right array<string>")
    p = {r.rule_id: r.rule_text for r in rules.phrase_rules(df).collect()}
    g = {r.rule_id: r.rule_text for r in rules.grouped_rules(df).collect()}
    t = {r.rule_id: r.rule_text for r in rules.term_rules(df).collect()}
    assert p[1] == 'title:("a x" OR "a y" OR "b x" OR "b y")' and g[1] == "title:((a OR b) (x OR y))"
    assert p[2] is None and p[3] is None and p[4] is None and g[5] is None
    assert t[5] == "title:(engineer OR engineers)" and t[2] is None


def test_spelling_rules(spark):
    # made-up sample sentences for the test
    df = spark.createDataFrame(
        [(1, None, "I love the flavour but labour  is hard, Labour flavour, humour"), (2, None, None), (3, None, "")],
        "account_id long, date date, summary string")
    out = {r.account_id: r.summary for r in text.normalize_spelling(df).collect()}
    assert out[1] == "I love the flavor but labor  is hard, Labour flavour, humor"
    assert out[2] is None and out[3] == ""
    twice = text.normalize_spelling(text.normalize_spelling(df))
    assert {r.account_id: r.summary for r in twice.collect()} == out
    ch = {r.account_id: r.changed_words for r in text.changed_words(df).collect()}
    assert ch[1] == ["flavour", "labour", "humour"] and ch[2] is None and ch[3] == []
    counts = {r.source_word: (r.replacements, r.rows_changed) for r in text.spelling_change_counts(df).collect()}
    assert counts == {"flavour": (1, 1), "labour": (1, 1), "humour": (1, 1)}


def test_tag_facets_example(spark):
    df = spark.createDataFrame(
        [(1, "c", ["color_red", "color_blue", "size_x_l", "sale", "_odd", None, "Color_Red", "color_"]),
         (2, "c", ["color_red"]), (3, None, ["size_m"]), (4, "d", None)],
        "product_id long, category string, tags array<string>")
    got = {(r.category, r.facet): r.tags for r in text.tag_facets(df).collect()}
    assert got == {("c", "color"): ["color_", "color_blue", "color_red"], ("c", "size"): ["size_x_l"],
                   ("c", "Color"): ["Color_Red"]}


def test_dictionary_table_path_matches_literal_map(spark, odd):
    docs = spark.read.parquet(f"{odd}/resumes.parquet")
    dictionary = spark.createDataFrame(list(text.BRITISH_TO_AMERICAN.items()), "source string, target string")
    a = sorted(map(str, (tuple(r) for r in text.normalize_spelling(docs).collect())))
    b = sorted(map(str, (tuple(r) for r in text.normalize_spelling_with_table(docs, dictionary).collect())))
    assert a == b
