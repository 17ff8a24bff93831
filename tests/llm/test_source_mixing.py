"""Mixing weights against their definition, and block permutations against the token budget."""

import math

import pytest

from marketlens.llm.source_mixing import Mixture, mix_sources, repeat_documents

SCHEMA = "doc_id long, source string, text string, weight string, copies int"


def corpus(spark):
    # made-up documents of 10 words: 900 of a, 90 of b, 10 without a source
    rows = [(i, "a" if i < 900 else "b" if i < 990 else None, "w " * 10, "x", 0) for i in range(1000)]
    return spark.createDataFrame(rows, SCHEMA)


def used(rows):
    out = {}
    for r in rows:
        out[r.source] = out.get(r.source, 0) + r.copies * r.n_tokens
    return out


def test_repetition_limit_is_met_and_nothing_is_dropped(spark):
    rows = mix_sources(corpus(spark), Mixture(max_epochs=4)).collect()
    tokens = used(rows)
    assert len(rows) == 1000 and min(r.copies for r in rows) == 1 and max(r.copies for r in rows) == 4
    exponent = 1 - math.log(4) / math.log(90)
    assert tokens["a"] == 9000 and tokens[None] == 400
    assert tokens["b"] == pytest.approx(900 * 10 ** (1 - exponent), abs=10)
    weights = {r.source: r.weight for r in rows}
    assert sum(weights.values()) == pytest.approx(1)
    assert weights["b"] / weights["a"] == pytest.approx(0.1**exponent, rel=1e-5)
    assert all(len(r.slots) == r.copies and all(0 <= s < 1 for s in r.slots) for r in rows)


def test_target_entropy_and_budget(spark):
    rows = mix_sources(corpus(spark), Mixture(max_epochs=50, target_entropy=0.9, budget_tokens=5000)).collect()
    weights = {r.source: r.weight for r in rows}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(0.9, abs=1e-4)
    for source, tokens in used(rows).items():
        assert tokens == pytest.approx(5000 * weights[source], abs=60)


def test_repeated_rows_keep_their_columns(spark):
    docs = corpus(spark)
    out = repeat_documents(docs, Mixture(max_epochs=4))
    assert out.columns == docs.columns
    assert out.where("source IS NULL").count() == 40 and out.where("source = 'a'").count() == 900


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", None, "", 0), (1, "a", None, "", 0), (None, "b", "x y", "", 0), (3, None, "", "", 0)], SCHEMA)
    assert [r.copies >= 1 for r in mix_sources(docs).collect()] == [True] * 4
    assert mix_sources(docs.limit(0)).count() == 0 and repeat_documents(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("text IS NULL")).count() == 2
