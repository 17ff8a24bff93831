"""Group documents whose sets of word n-grams are similar, by an exact prefix-filtered join.

The n-grams of a document are put in one global order, rare ones first. Two
sets can only reach the similarity if they share an n-gram among the first few
(prefix filter), are about equally large (length filter), have not met too many
strangers before the first shared one (positional filter), and do not differ in
too many places of a parity sketch (suffix filter). Pairs that pass are
verified on the whole texts, once each.

Equal sets are joined first and stand for one document each. In large groups
of near copies, pairs are not listed either: first every document is verified
against one leader, and then only pairs between groups that are still apart
are looked at. The groups are those that all links would give. The links
themselves are not returned, and most of those within a group never verified.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textbytes import ASCII_SPACE, bounded_batches, hash_spans, only, slices, spans, utf8, windows
from marketlens.operators.components import connected_components
from marketlens.session import work_dir
from marketlens.sources.tables import scan_table


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of ``percent`` or more over ``words``-word n-grams."""

    words: int = 5
    percent: int = 80


#: n-grams are counted in so many hashed slots, as a power of two, and handed over in blocks of slots
_ORDER_BITS, _BLOCK = 22, 1 << 15
#: words of the parity sketches: a short one that travels with every entry, and a long one for whole pairs
_SKETCH, _LONG_SKETCH = 16, 64
#: pairs (16 bytes each) that may be sent to every task; more are joined by a shuffle
BROADCAST_PAIRS = 1_000_000


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct hashed n-grams of each text, sorted; a text of fewer words is one n-gram."""
    data, offsets = utf8(texts)
    starts, ends = spans(data, ASCII_SPACE)
    words = hash_spans(data, starts, ends, fold=True)
    bounds = np.searchsorted(starts, offsets)
    grams = windows(words, n)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(grams[a : b - n + 1]) if b - a >= n else windows(words[a:b], b - a) if b > a else grams[:0]


def common_ngrams(docs: DataFrame, how: Similarity) -> np.ndarray:
    """How common n-grams are in the whole corpus: a level on a logarithmic scale per hashed slot.

    Every task counts all slots and hands its counts over in blocks. The blocks
    are added up one by one where they arrive, so no count is dropped, however
    many tasks an n-gram is spread over.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, held = np.zeros(1 << _ORDER_BITS, np.uint32), [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                for grams in ngram_sets(part.column("text"), how.words):
                    waiting.append((grams >> np.uint64(64 - _ORDER_BITS)).astype(np.int64))
                    held += len(grams)
                if held > len(counts):
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
                    waiting, held = [], 0
        if held:
            counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
        blocks = np.minimum(counts, 65_535).astype("<u2").reshape(-1, _BLOCK)
        for i in np.flatnonzero(blocks.any(axis=1)).tolist():
            yield pa.RecordBatch.from_pydict({"block": [i], "counts": [blocks[i].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts, "<u2").astype(np.int64)
        for i, total in sums.items():
            yield pa.RecordBatch.from_pydict({"block": [i], "levels": [np.rint(4 * np.log2(total + 1)).astype(np.uint8).tobytes()]})

    counted = only(docs, "text").mapInArrow(count, "block long, counts binary").repartition("block")
    levels = np.zeros((1 << _ORDER_BITS) // _BLOCK * _BLOCK, np.uint8)
    for row in counted.mapInArrow(add, "block long, levels binary").collect():
        levels[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.levels, np.uint8)
    return levels


def describe_sets(docs: DataFrame, how: Similarity) -> DataFrame:
    """Per row: doc_id, the size and digest of its set, its prefix (rare first) and a parity sketch."""
    levels = common_ngrams(docs, how)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, digests, prefixes, sketches, long_sketches = [], [], [], [], []
                for grams in ngram_sets(part.column("text"), how.words):
                    size = len(grams)
                    order = np.argsort(levels[grams >> np.uint64(64 - _ORDER_BITS)], kind="stable")
                    prefix = size - -(-how.percent * size // 100) + 1 if size else 0
                    odd = np.bincount((grams & np.uint64(64 * _LONG_SKETCH - 1)).astype(np.int64), minlength=64 * _LONG_SKETCH) & 1
                    bits = np.packbits(odd.astype(np.uint8)).view(np.int64)
                    sizes.append(size)
                    digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                    prefixes.append(grams[order[:prefix]].view(np.int64))
                    sketches.append(np.bitwise_xor.reduce(bits.reshape(-1, _SKETCH)))
                    long_sketches.append(bits)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                        pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                        pa.array(long_sketches, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "digest", "prefix", "sketch", "long_sketch"],
                )

    kind = "doc_id long, n_shingles long, digest binary, prefix array<long>, sketch array<long>, long_sketch array<long>"
    return only(docs, "doc_id", "text").mapInArrow(run, kind)


def _may_link(how: Similarity, x: str, y: str, sketch: str, longs: int) -> Column:
    """The length filter, and the suffix filter: every differing sketch bit is a differing n-gram."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    differing = sum((F.bit_count(F.col(f"{x}.{sketch}")[i].bitwiseXOR(F.col(f"{y}.{sketch}")[i])) for i in range(longs)), F.lit(0))
    return (100 * F.least(n, m) >= how.percent * F.greatest(n, m)) & ((100 + how.percent) * differing <= (100 - how.percent) * (n + m))


def verified(pairs: DataFrame, docs: DataFrame, how: Similarity) -> DataFrame:
    """The ``pairs`` (a, b: doc_id) whose whole texts are similar enough."""
    few = pairs.count() <= BROADCAST_PAIRS
    small = F.broadcast if few else lambda df: df
    texts = only(docs, "doc_id", "text")
    left = texts.join(small(pairs), texts["doc_id"] == pairs["a"]).select("a", "b", F.col("text").alias("x"))
    right = texts.join(small(pairs.select("b").distinct()), texts["doc_id"] == F.col("b")).select("b", F.col("text").alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in slices(batch, "x"):
                for part in slices(half, "y"):
                    similar = []
                    for x, y in zip(ngram_sets(part.column("x"), how.words), ngram_sets(part.column("y"), how.words)):
                        both = len(np.intersect1d(x, y, assume_unique=True))
                        similar.append(both > 0 and 100 * both >= how.percent * (len(x) + len(y) - both))
                    yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return left.join(right, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def link_documents(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Groups of documents of ``docs`` (doc_id, text; other columns are ignored) connected by similar sets.

    Words are runs without ASCII white space, with A-Z read as a-z. Returns
    doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id that links
    reach, one row per input row. Null texts and texts without words have empty
    sets and link with nothing. Ids are expected to be unique; repeated rows
    count as copies.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    folder = f"{work_dir(spark)}/ngrams-{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = stored(describe_sets(docs, how), "every")
    sets = stored(
        every.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch"), F.first("long_sketch").alias("long_sketch")),
        "sets",
    )
    entries = sets.select("id", F.posexplode("prefix").alias("place", "gram"))
    leaders = entries.groupBy("gram").agg(F.count("id").alias("uses"), F.min_by("id", "place").alias("leader")).where("uses > 1")
    shared = stored(entries.join(leaders.select("gram", "leader"), "gram"), "shared")

    # one leader for each document: the one met most often
    met = shared.where("id != leader").groupBy("id", "leader").agg(F.count("gram").alias("times"))
    chosen = met.groupBy("id").agg(F.max_by("leader", "times").alias("leader"))

    def likely(pairs: DataFrame) -> DataFrame:
        about = sets.select("id", "n", "long_sketch")
        return (
            pairs.alias("p").join(about.alias("x"), F.col("p.a") == F.col("x.id")).join(about.alias("y"), F.col("p.b") == F.col("y.id"))
            .where(_may_link(how, "x", "y", "long_sketch", _LONG_SKETCH)).select("p.a", "p.b")
        )

    first = likely(chosen.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    links = stored(verified(stored(first, "first"), docs, how), "links")
    groups = connected_components(links)

    # what is left: pairs that share a prefix n-gram but are in different groups
    named = shared.join(groups, "id", "left").select("id", "place", "gram", F.coalesce("component", "id").alias("group"))
    apart = named.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("gram")
    open_entries = stored(named.join(apart, "gram").join(sets.select("id", "n", "sketch"), "id"), "open")
    x, y = open_entries.alias("x"), open_entries.alias("y")
    both = F.col("x.n") + F.col("y.n")
    # all that comes before the first shared n-gram differs; at later ones this may fail, but the first one is enough
    near = (100 + how.percent) * (F.col("x.place") + F.col("y.place")) <= (100 - how.percent) * both
    # the smaller set must share one of its first n - needed + 1, where needed is the overlap with a set of its own size
    place, n = F.when(F.col("x.n") <= F.col("y.n"), F.col("x.place")).otherwise(F.col("y.place")), F.least("x.n", "y.n")
    early = (100 + how.percent) * place <= (100 - how.percent) * n
    second = x.join(
        y,
        (F.col("x.gram") == F.col("y.gram")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.group") != F.col("y.group"))
        & near & early & _may_link(how, "x", "y", "sketch", _SKETCH),
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    more = verified(stored(likely(second), "second"), docs, how)
    links = stored(links.union(more), "all-links")

    component = connected_components(links)
    by_digest = sets.select("digest", "id").join(component, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return every.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(by_digest, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs``, all columns, without those that link to a smaller doc_id."""
    linked = link_documents(docs, how).where("doc_id != component_id").select("doc_id").distinct()
    few = linked.count() <= BROADCAST_PAIRS
    return docs.join(F.broadcast(linked) if few else linked, docs["doc_id"] == linked["doc_id"], "left_anti")


def run_ngram_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return link_documents(scan_table(spark, sf_dir, "documents"), Similarity(words=3, percent=90))
