"""Trial runs of title rules against every rule or phrase tried on every title."""

import re
from collections import Counter

import pytest
from oracle import assert_same

from marketlens.plans import title_trials as trials
from marketlens.plans.rules import stem_phrases

WORD = re.compile(r"[^\W_]+")


def words(text):
    return WORD.findall(text.lower())


def places(keyword, title):
    k = words(keyword)
    return [i for i in range(len(title) - len(k) + 1) if k and title[i : i + len(k)] == k]


def test_rules_equal_a_loop_over_rules_and_titles(spark):
    rules = [
        (1, "title", ["senior", "Lead"], ["data engineer", "dev"]),
        (1, "title", ["junior"], ["dev"]),
        (2, "title", ["a b", "--"], ["b", "c"]),
        (3, "title", ["été"], ["!?"]),
        (4, "title", [], ["x"]),
        (5, "title", ["x", None], ["x"]),
        (6, "company", ["senior"], ["dev"]),
        (7, "title", ["b"], ["b"]),
        (7, "title", ["b"], ["b"]),
    ]
    titles = ["Senior  data-engineer", "SENIOR DATA-ENGINEER ", "dev, senior", "junior dev", "a b c", "a b b", "b", "Été", "", None, "senior", "lead dev/data engineer"] * 2 + ["a b c"]
    got = trials.title_rule_dry_run(
        spark.createDataFrame(rules, "rule_id long, field string, words_left array<string>, words_right array<string>"),
        spark.createDataFrame([(t,) for t in titles], "title string"),
    )
    want = {}
    for rule in {1, 2, 3, 7}:
        forms = [(left, right) for r, field, left, right in rules if r == rule]
        count = [0, 0, 0, 0]
        for title, n in Counter(t.lower() for t in titles if t is not None).items():
            text = words(title)
            phrase = any(i + len(words(a)) in places(b, text) for left, right in forms for a in left for i in places(a, text) for b in right)
            grouped = any(any(places(a, text) for a in left) and any(places(b, text) for b in right) for left, right in forms)
            count = [c + d for c, d in zip(count, [phrase, phrase * n, grouped, grouped * n])]
        want[rule] = tuple(count)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rules_equal_sql(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert assert_same(trials.run_title_rule_dry_run(spark, source), trials.TITLE_RULE_DRY_RUN_SQL, source)


def test_templates_equal_their_phrases(spark):
    stem = "{{fr_'}}{{fr_e}}l{{fr_e}}ctrici{{fr_e}}n{{fr_s}}"
    rules = [(1, "title", stem), (2, "title", stem), (3, "title", "chef de {{fr_s}}"), (4, "title", "{{fr_x}}a"), (5, "title", None), (6, "title", "{{fr_s}}"), (7, "company", "a")]
    rules = spark.createDataFrame(rules, "rule_id long, field string, template string")
    titles = ["Senior électricien II", "électriciennes", "l'ÉLECTRICIEN", "Chef de rang", "chef", "s", None, "", "d électriciens", "électricien", "Électricien"]
    got = trials.stem_template_dry_run(rules, spark.createDataFrame([(t,) for t in titles], "title string")).collect()
    phrases = {}
    for row in stem_phrases(rules).collect():
        phrases.setdefault(row.template, set()).add(row.phrase)
    counted = Counter(t.lower() for t in titles if t is not None)
    for rule_id, template, found, shown in got:
        hit = [t for t in counted if any(places(p, words(t)) for p in phrases[template])]
        assert (found, shown) == (len(hit), sum(counted[t] for t in hit)), template
    assert {r.rule_id for r in got} == {1, 2, 3, 6} and got[0].titles
