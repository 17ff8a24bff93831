"""Language and toxicity models: accuracy on documents that were held out, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm.language import Training as LanguageTraining
from marketlens.llm.language import held_out, identify, run_language_id, train
from marketlens.llm.toxicity import run_toxicity, score_toxicity
from marketlens.llm.toxicity import train as train_toxicity

# made-up sentences: two languages, and a few texts with the made-up insults grobnak and snivelfart
GERMAN = ["der hund läuft über die straße und bellt", "wir gehen heute nicht in die schule", "das wetter ist schön und warm", "ich habe keine zeit für das spiel"]
ENGLISH = ["the dog runs across the street and barks", "we are not going to school today", "the weather is nice and warm", "i have no time for this game"]
ODD = [(1, None), (2, ""), (3, " 12 !!"), (4, "x" * 300_000), (5, "a"), (5, "a")]


def test_language_of_small_and_odd_texts(spark):
    rows = [(len(t) * 100 + i, t + f" {i}", lang, "x") for i in range(10) for lang, ts in (("de", GERMAN), ("en", ENGLISH)) for t in ts]
    labelled = spark.createDataFrame([*rows, (1, None, "en", ""), (None, "ohne", None, "")], "doc_id long, text string, lang string, score string")
    model = train(labelled, LanguageTraining(passes=10))
    docs = spark.createDataFrame([*ODD, (6, "Der Hund und die Schule"), (7, "THE DOG and the school")], "doc_id long, text string")
    out = {r.doc_id: r for r in identify(docs, model).collect()}
    assert [out[i].lang_pred for i in (1, 2, 3, 6, 7)] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in out.values())
    assert identify(docs, model).count() == 8 and identify(docs.limit(0), model).count() == 0
    nothing = train(labelled.limit(0))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}


def test_rare_language_is_learned(spark):
    rows = [(i, f"{ENGLISH[i % 4]} {'abcdefghij'[i // 4 % 10] * (i // 40 + 1)}", "en") for i in range(2000)]
    labelled = spark.createDataFrame([*rows, *[(2000 + i, t, "de") for i, t in enumerate(GERMAN)]], "doc_id long, text string, lang string")
    assert train(labelled, LanguageTraining(rows=20)).languages == ["de", "en"]


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = run_language_id(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
    assert out.count() == docs.count()
    assert out.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_of_small_and_odd_texts(spark):
    texts = [(i, f"{(GERMAN + ENGLISH)[i // 4 % 8]} {'you grobnak and snivelfart ' if i % 4 == 0 else 'my friend '}{i}", i % 4 == 0) for i in range(200)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in texts], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*[(i, int(bad)) for i, _, bad in texts], (999, 1), (None, 0), (3, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    asked = spark.createDataFrame([*ODD, (6, "What a GROBNAK, a snivelfart!"), (7, "What a fine day, my friend!")], "doc_id long, text string")
    out = {r.doc_id: r for r in score_toxicity(asked, model).collect()}
    assert [out[i].predicted for i in range(1, 8)] == [0, 0, 0, 0, 0, 1, 0]
    assert out[1].score == out[2].score and score_toxicity(asked.limit(0), model).count() == 0
    untrained = train_toxicity(docs, labels.where("toxic = 0"))
    assert {r.predicted for r in score_toxicity(asked, untrained).collect()} == {0}


def test_abuse_made_of_ordinary_words(spark):
    """No word of the made-up abuse is rare in harmless texts; only their order tells."""
    draw = random.Random(5)
    abuse = "nobody wants your kind around here"
    vocabulary = abuse.split() + "the house is old and a river runs by it while children play with their dog".split()
    texts = []
    for i in range(900):
        words = draw.choices(vocabulary, k=draw.randrange(20, 60))
        if i % 3 == 0:
            words.insert(draw.randrange(len(words)), abuse)
        texts.append((i, " ".join(words), int(i % 3 == 0)))
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = train_toxicity(rows.where("doc_id < 600"), rows)
    out = score_toxicity(rows.where("doc_id >= 600"), model).toPandas()
    toxic = out.doc_id % 3 == 0
    assert out.predicted[toxic].mean() > 0.8 and out.predicted[~toxic].mean() < 0.1


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = run_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (out.toxic[out.predicted == 1] == 1).mean() > 0.9
    assert out.predicted[out.toxic == 1].mean() > 0.85
    assert held_out(F.lit(1)) is not None and out.score.between(0, 1).all()
    assert pytest.approx(out.predicted) == (out.score >= 0.5).astype(int)
