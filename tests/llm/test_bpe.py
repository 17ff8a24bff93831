"""Encoding and decoding against the tokenizers library, on odd texts and on whole tables."""

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from marketlens.llm.bpe import VOCABULARY, WordBpe, encode_documents, read_vocabulary, run_bpe_round_trip

ODD = [
    "", " \t\n", "a", "It's THE end, isn't it? we'll  see!!", "ΣΑΣ ΟΔΟΣ İstanbul ﬁ Å", "x\x1cy\x85z​q　w",
    "<|endoftext|>Hi<|startoftext|> there <|endoftext", "12345 ½ ² 日本語テキスト 👩‍👩‍👧 é", "\x00\x01 null",
    "ab" * 3000 + " " + "!" * 2001, "''s 't's 'LL 'Ll",
]


def expected(texts):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    reference.no_truncation()
    reference.no_padding()
    for text in texts:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        yield ids, reference.decode(ids, skip_special_tokens=False)


def test_odd_texts_match_the_library():
    bpe = WordBpe(read_vocabulary())
    for text, (ids, decoded) in zip(ODD, expected(ODD)):
        got = bpe.encode(text)
        assert list(np.frombuffer(got, "<u4")) == ids, text[:50]
        assert bpe.decode(got) == decoded


def test_empty_table_nulls_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "a", 2), (1, None, "b", 2), (2, "hi", "c", 3)], "doc_id long, text string, ids string, n_tokens int")
    vocabulary = read_vocabulary()
    assert sorted((r.doc_id, r.n_tokens, r.decoded) for r in encode_documents(docs, vocabulary).collect()) == [(1, 0, ""), (1, 0, ""), (2, 1, "hi</w>")]
    assert encode_documents(docs.limit(0), vocabulary).count() == 0


def test_all_documents_match_the_library(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    want = dict(zip(texts, expected(texts.values())))
    rows = run_bpe_round_trip(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids, decoded = want[r.doc_id]
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
