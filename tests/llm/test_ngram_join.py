"""Groups of similar documents against all pairs."""

import random
import re

import pytest

from marketlens.llm.ngram_join import Similarity, link_documents, run_ngram_join


def expected(texts, how):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = how.words
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} if words else set()
    root = {i: i for i in texts}

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    holders = {}
    for i, s in sets.items():
        for gram in s:
            holders.setdefault(gram, []).append(i)
    seen = set()
    for ids in holders.values():
        for n, i in enumerate(ids):
            for j in ids[:n]:
                if (i, j) not in seen:
                    seen.add((i, j))
                    both = len(sets[i] & sets[j])
                    if 100 * both >= how.percent * (len(sets[i]) + len(sets[j]) - both):
                        a, b = sorted((find(i), find(j)))
                        root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize("how", [Similarity(3, 90), Similarity(5, 80)])
def test_groups_of_near_copies(spark, how):
    draw = random.Random(8)
    word = lambda: f"w{draw.randrange(3000)}"
    base = [[word() for _ in range(size)] for size in (150, 150, 60, 400, 20)]
    texts = [None, "", " \n", "one", "One", "one two", "same same same same same same"]
    for i in range(330):
        words = list(base[0 if i < 200 else i % 5])
        for _ in range(draw.randrange(7)):
            words[draw.randrange(len(words))] = word()
        texts.append(" ".join(words + base[1][:9]))
    texts += texts[:60]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, digest string, n int")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs, how).collect()}
    assert out == expected(dict(enumerate(texts)), how)
    assert link_documents(docs.limit(0), how).count() == 0


def test_all_documents(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = run_ngram_join(spark, odd).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts, Similarity(3, 90))
