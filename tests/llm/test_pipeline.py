"""Every stage keeps clean documents, acts on the others, and stands odd tables."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, data_root, folder, scratch):
    folder = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        counts.append(docs.count())
        assert name == "encoding" or docs.columns == columns
    n, fine, known, single, mixed, encoded = counts
    assert 0.85 * n < fine < 0.97 * n and fine - 20 <= known <= fine and 0.6 * known < single < known
    assert single <= mixed <= 2 * single and encoded == mixed


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "The harbour is quiet."), (2, "Der Hafen ist still."), (3, None), (4, " 12 !!")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


# made-up sentences
GERMAN = ["Der Hund läuft über die Straße und bellt.", "Wir gehen heute nicht in die Schule.", "Das Wetter ist schön und warm."]
ENGLISH = ["The dog runs across the street and barks.", "We are not going to school today.", "The weather is nice and warm."]
RUSSIAN = "Сегодня в городе прошёл большой праздник, на который пришли тысячи жителей. "


def known_ids(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}


def test_documents_in_no_named_language_go(spark):
    rows = [(i, f"{(GERMAN + ENGLISH)[i % 6]} {(GERMAN + ENGLISH)[(i + 1) % 3 + i % 6 // 3 * 3]} {i}", "de" if i % 6 < 3 else "en") for i in range(60)]
    both = " ".join(GERMAN * 4 + ENGLISH * 4)
    others = [(100, GERMAN[0], None), (101, both, None), (102, RUSSIAN, None), (103, RUSSIAN * 20, None), (104, RUSSIAN * 20 + ENGLISH[0], None)]
    assert known_ids(spark, rows + others) == {*range(60), 100, 101}


def test_labels_that_tell_no_languages_apart_cost_no_documents(spark):
    texts = [f"{ENGLISH[i % 3]} {ENGLISH[i // 3 % 3]} {'abcdefghij'[i % 10]}" for i in range(60)]
    assert known_ids(spark, [(i, t, "en") for i, t in enumerate(texts)]) == set(range(60))
    assert len(known_ids(spark, [(i, t, ("en-GB", "en-US")[i // 7 % 2]) for i, t in enumerate(texts)])) >= 57
    assert known_ids(spark, [(1, ENGLISH[0], None), (2, " 12 !!", "en")]) == {1}
