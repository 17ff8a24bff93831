"""Line rules against a plain-Python count of every column."""

import re

from marketlens.llm.line_quality import line_quality, run_line_quality

ROWS = [
    (1, None), (2, ""), (3, " \n\t\x0b "), (4, "one two three"), (5, "a b c d e f g h a b c d e f g h i j k l m n."),
    (6, "x " * 5000), (7, "same line here.\nsame line here.\nother\xa0line end.\n\n" * 3),
    (8, "Home | About | Shop | Contact | Help\n" + "A calm sentence about rivers and boats. " * 1 + "Water flows down to the sea every day of the year, and nobody minds it at all."),
    (9, "#tag *bold* $5 %x &amp <b>|</b>"), (10, "é" * 70000 + " ß"),
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup_lines += line in seen
            seen.add(line)
    where = {}
    for i in range(len(words) - 7):
        where.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for at in where.values() if len(at) > 1 for i in at for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(covered), failed


def check(out, texts):
    assert len(out) == len(texts)
    for r in out:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == counted(texts[r.doc_id]), r.doc_id
        assert not (r.kept and r.base_failed)


def test_counts_on_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in ROWS], "doc_id long, text string, n_words string, kept int")
    out = line_quality(docs).collect()
    check(out, dict(ROWS))
    by = {r.doc_id: r for r in out}
    assert by[8].kept and by[8].clean_text.startswith("A calm sentence") and by[8].lost_words == 9
    assert by[1].clean_text == "" and not by[1].kept
    assert line_quality(docs.limit(0)).count() == 0


def test_counts_on_all_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        check(run_line_quality(spark, folder).collect(), texts)


def test_lines_of_many_texts_and_menus_are_removed(spark):
    numbers = "one two three four five six seven eight nine ten eleven twelve".split()
    story = "The {} boats left the harbour at dawn and came back with the evening tide, full of fish and tired sailors from {} towns."
    texts = [f"Read our terms before you go on.\nHome About Contact Help\n{story.format(n, n)}" for n in numbers]
    copied = story.format("many", "many")
    endings = "水は海へ流れる。\nน้ำไหลลงสู่ทะเล\n« Oui »\n" + story.format("few", "few")
    docs = spark.createDataFrame(list(enumerate([*texts, *[copied] * 12, endings])), "doc_id long, text string")
    out = {r.doc_id: r for r in line_quality(docs).collect()}
    for i, n in enumerate(numbers):
        assert (out[i].clean_text, out[i].lost_words, out[i].kept) == (story.format(n, n), 11, True)
    assert all(out[i].clean_text == copied and out[i].kept for i in range(12, 24))
    assert out[24].clean_text == endings
