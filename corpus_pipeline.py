"""Turn raw documents into token ids for training, stage by stage.

Toxic documents go first, then those in no known language; of near copies one
stays; sources are mixed; the result is encoded. ``run`` stores the result of
each stage as Parquet in the session's shared folder before the next begins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, language, ngram_join, source_mixing, toxicity
from marketlens.session import work_dir
from marketlens.sources.tables import scan_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a model of the labelled ones."""
    return toxicity.without_toxic(docs, toxicity.train(docs, scan_table(spark, sf_dir, "labels")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus names, and those without text or letters."""
    return language.in_known_language(docs, language.train(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word sequences, keep the one with the smallest id."""
    return ngram_join.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice; every document stays."""
    return source_mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of the text they decode to."""
    encoded = bpe.encode_documents(docs, bpe.read_vocabulary())
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near_copies", remove_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = scan_table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
