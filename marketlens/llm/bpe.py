"""Byte-pair encoding and decoding with a word-end vocabulary, merged over a segment tree.

The leaves of the tree hold the merge rank of each pair of neighbouring
symbols, every inner node the smaller of its children. The root therefore
names the leftmost pair of lowest rank; a merge changes three leaves at most,
each update costs one walk to the root, and the word is done when the root
holds no rank. A word of n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textbytes import bounded_batches, only, slices
from marketlens.sources.tables import scan_table

VOCABULARY = "word_bpe_49k.json"
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_CHUNKS = re.compile(f"[^{_SPACE}]+")
_NONE = 1 << 62
_PLACE = (1 << 32) - 1
_CACHED_CHUNKS = 250_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file (JSON with vocab, merges and added tokens)."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        vocab: dict[str, int] = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max(*vocab.values(), *self.added.values()) + 1
        self.tokens = [""] * size
        for token, i in (vocab | self.added).items():
            self.tokens[i] = token
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]):
            self.ranks[vocab[a] << 32 | vocab[b]] = rank
            self.merged.append(vocab[a + b])
        symbols = _byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + end] for s in symbols]
        self.split = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.cache: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to the symbols of one word."""
        n = len(symbols)
        if n < 2:
            return symbols
        ranks, merged = self.ranks, self.merged
        size = 1 << (n - 2).bit_length()
        tree = [_NONE] * (2 * size)
        for i in range(n - 1):
            rank = ranks.get(symbols[i] << 32 | symbols[i + 1])
            if rank is not None:
                tree[size + i] = rank << 32 | i
        for node in range(size - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while (top := tree[1]) != _NONE:
            i = top & _PLACE
            gone = after[i]
            symbols[i] = merged[top >> 32]
            symbols[gone] = -1
            after[i] = follows = after[gone]
            before[follows] = i
            changed = [(gone, _NONE)]
            for left, right in ((i, follows), (before[i], i)):
                if left >= 0:
                    rank = ranks.get(symbols[left] << 32 | symbols[right]) if right < n else None
                    changed.append((left, _NONE if rank is None else rank << 32 | left))
            for leaf, value in changed:
                node = size + leaf
                if leaf < size and tree[node] != value:
                    tree[node] = value
                    while node > 1:
                        beside = tree[node ^ 1]
                        node >>= 1
                        value = value if value < beside else beside
                        if tree[node] == value:
                            break
                        tree[node] = value
        return [s for s in symbols if s >= 0]

    def _chunk(self, chunk: str) -> bytes:
        ids = array("I")
        for piece in _PIECES.findall(chunk):
            raw = piece.encode()
            symbols = [self.inner[b] for b in raw]
            symbols[-1] = self.last[raw[-1]]
            ids.extend(self.merge(symbols))
        if len(self.cache) >= _CACHED_CHUNKS:
            self.cache.clear()
        if len(chunk) < 64:
            self.cache[chunk] = ids.tobytes()
        return ids.tobytes()

    def _plain(self, text: str) -> bytes:
        # lower-cased one character at a time: a final sigma is not special
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        known = self.cache.get
        return b"".join([known(c) or self._chunk(c) for c in _CHUNKS.findall(text)])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.split is None or "<|" not in text:
            return self._plain(text)
        parts = self.split.split(text)
        return b"".join(self.added[p].to_bytes(4, "little") if p in self.added else self._plain(p) for p in parts)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, one space between them."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in memoryview(ids).cast("I")])


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> WordBpe:
    return WordBpe(model)


def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``, or the standard one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text; other columns are ignored) and decode it again.

    Returns doc_id, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``, one row per input row. A null text counts as
    empty and has no tokens.
    """
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [bpe.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([bpe.decode(i) for i in ids], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )

    return only(docs, "doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Token counts with SHA-256 digests of the ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both directions."""
    return with_digests(encode_documents(scan_table(spark, sf_dir, "documents"), read_vocabulary()))
