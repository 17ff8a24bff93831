"""Licence phrases against a plain scan, notices against a count of contained template words."""

import math
import re
import textwrap

from marketlens.llm.license_scan import CONTAINMENT, PHRASES, TEMPLATES, WINDOW, run_license_scan, license_summary, scan_licenses

ROWS = [
    (1, None), (2, ""), (3, "cc by cc by CC-BY, ccby; cc\nby"), (4, "GENERAL public license all rights reserved"),
    (5, "all rights"), (6, "reserved general"), (7, "Licensed\u00a0under CC BY"), (8, "x " * 40000 + "all rights reserved"),
    (9, "Released under the MIT License.\nReleased under the BSD license"), (10, "under license mit the released"),
    (11, " ".join(w for w in TEMPLATES["bsd"].split() if w != "binary")), (12, "Kelvin \u212a all RIGHTS Reserved."),
]


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(text):
    words = words_of(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    labels = {label for _, label in places}
    notices = set()
    for label, template in TEMPLATES.items():
        wanted = set(words_of(template))
        needed, width = math.ceil(CONTAINMENT * len(wanted) - 1e-9), math.ceil(WINDOW * len(words_of(template)))
        if len(wanted & set(words)) < needed:
            continue
        blocks = [*map(words_of, (text or "").split("\n")), *(words[i : i + width] for i in range(len(words)) if words[i] in wanted)]
        if any(len(wanted & set(block)) >= needed for block in blocks):
            notices.add(label)
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)), ",".join(sorted(labels | notices)))


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == expected(texts[r.doc_id]), r.doc_id
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in ROWS], "doc_id long, text string, matches string, n_words int")
    check(license_summary(scan_licenses(docs)).collect(), dict(ROWS))
    assert scan_licenses(docs.limit(0)).count() == 0
    assert {len(r.matches) for r in scan_licenses(docs, phrases={}, templates={}).collect()} == {0}


def test_wrapped_notices(spark):
    wrapped = [(i, "int x;\n" + textwrap.fill(t, 40, initial_indent=" * ", subsequent_indent=" * ") + "\nint y;") for i, t in enumerate(TEMPLATES.values())]
    docs = spark.createDataFrame(wrapped, "doc_id long, text string")
    rows = scan_licenses(docs).collect()
    for r in rows:
        assert [m.label for m in r.matches if m.kind == "notice"].count(list(TEMPLATES)[r.doc_id]) == 1
    check(license_summary(scan_licenses(docs)).collect(), dict(wrapped))


def test_all_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        check(run_license_scan(spark, folder).collect(), texts)
