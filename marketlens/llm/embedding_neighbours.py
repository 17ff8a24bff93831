"""Near-duplicate embeddings by cross-polytope hashing with multiprobe buckets.

A vector is turned by three rounds of random signs and a fast Hadamard
transform; the axis it then lies closest to, with its sign, is one hash. A
table joins several hashes. Each vector also enters the bucket of its second
choice, so that fewer tables are needed. Vectors that share a bucket are
compared exactly.

A bucket may hold any share of all vectors. It is cut into chunks, and each
pair of chunks is a group of its own. Groups are sorted next to each other, so
that one task compares many small ones in a row. A group returns one row per
linked vector, never the pairs: how many of its links are counted there, and
the smallest vector that the group connects it to.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textbytes import mix, only
from marketlens.operators.components import connected_components
from marketlens.session import work_dir
from marketlens.sources.tables import scan_table


@dataclass(frozen=True)
class Hashing:
    """``collision`` is the chance that two vectors at the threshold share one hash; it sets the number of tables.

    ``bucket_rows`` is how many unrelated vectors may share a bucket on average; fewer need more hashes and tables.
    """

    min_cosine: float = 0.9
    recall: float = 0.995
    collision: float = 0.6
    bucket_rows: float = 5
    chunk_rows: int = 1000
    seed: int = 11


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of signs and the fast Hadamard transform; the width is a power of two."""
    width = x.shape[1]
    for s in signs:
        x = x * s
        half = 1
        while half < width:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
            half *= 2
    return x


def buckets_of(x: np.ndarray, tables: int, hashes: int, seed: int) -> np.ndarray:
    """Two buckets per table for each row: first choices, and the cheapest change to a second choice."""
    n, size = x.shape
    width = 1 << max(size - 1, 1).bit_length()
    padded = np.zeros((n, width))
    padded[:, :size] = x
    draw = np.random.default_rng(seed)
    out = np.empty((n, 2 * tables), np.uint64)
    rows = np.arange(n)
    for t in range(tables):
        first, second, loss = np.empty((3, n, hashes))
        for h in range(hashes):
            turned = rotate(padded, draw.choice([-1.0, 1.0], (3, width)))
            size_of = np.abs(turned)
            two = np.argpartition(size_of, width - 2, axis=1)[:, -2:]
            swap = size_of[rows, two[:, 0]] > size_of[rows, two[:, 1]]
            best, next_best = np.where(swap, two[:, 0], two[:, 1]), np.where(swap, two[:, 1], two[:, 0])
            first[:, h] = 2 * best + (turned[rows, best] > 0)
            second[:, h] = 2 * next_best + (turned[rows, next_best] > 0)
            loss[:, h] = size_of[rows, best] - size_of[rows, next_best]
        changed = first.copy()
        at = loss.argmin(axis=1)
        changed[rows, at] = second[rows, at]
        for probe, codes in enumerate((first, changed)):
            key = mix(np.full(n, size * 1000 + t, np.uint64))
            for h in range(hashes):
                key = mix(key + codes[:, h].astype(np.uint64) + np.uint64(1))
            out[:, 2 * t + probe] = key
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows at length one in double precision, scaled first so that no square overflows."""
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def compare(ids: np.ndarray, x: np.ndarray, buckets: np.ndarray, bucket: int, side: np.ndarray, cross: bool, least: float) -> pd.DataFrame | None:
    """Links within a group, counted only in the smallest bucket that both vectors share, and the group's components.

    ``buckets`` holds two per table, and only buckets of the same table can be equal.
    """
    linked = np.triu(x @ x.T >= least, 1)
    if cross:
        linked &= side[:, None] != side[None, :]
    a, b = np.nonzero(linked)
    if not len(a):
        return None
    counted = np.zeros(len(ids), np.int64)
    by_table = buckets.reshape(len(ids), -1, 2)
    for i in range(0, len(a), 50_000):
        one, two = a[i : i + 50_000], b[i : i + 50_000]
        left, right = by_table[one], by_table[two]
        shared = (left == right) | (left == right[:, :, ::-1])
        here = np.where(shared, left, np.iinfo(np.int64).max).min(axis=(1, 2)) == bucket
        counted += np.bincount(one[here], minlength=len(ids)) + np.bincount(two[here], minlength=len(ids))
    label = np.arange(len(ids))
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            break
        label = low
    keep = np.union1d(a, b)
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, label, ids)
    return pd.DataFrame({"vec_id": ids[keep], "n": counted[keep], "low": lowest[label[keep]]})


def whole_groups(parts: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of sorted rows one by one, also those that continue in the next batch."""
    rest = None
    for part in parts:
        part = part if rest is None else pd.concat([rest, part], ignore_index=True)
        values = part[keys].to_numpy()
        edges = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)]
        for start, stop in zip(edges, edges[1:]):
            yield part.iloc[start:stop]
        rest = part.iloc[edges[-1] :]
    if rest is not None and len(rest):
        yield rest


def link_neighbours(vectors: DataFrame, how: Hashing = Hashing()) -> DataFrame:
    """Link vectors of ``vectors`` (vec_id, embedding) whose cosine is ``min_cosine`` or more.

    Returns vec_id, ``n_links``, ``component_id`` (the smallest reachable
    vec_id, itself included) and ``kept`` (whether it is that vector), one row
    per input row. Vectors that are null, empty or zero, or hold a null or
    non-finite number, link with nothing, nor do vectors of unlike length. A
    repeated row counts as one vector; of unlike vectors with the same vec_id
    the smallest counts. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = f"{work_dir(spark)}/vectors-{uuid.uuid4().hex}"
    usable = only(vectors, "vec_id", "embedding").where(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('Infinity')) AND exists(embedding, v -> v != 0)"
    ).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    number = np.float32 if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64
    shape = usable.agg(F.count("vec_id"), F.max(F.size("embedding"))).first()
    cells = 2 * (1 << max((shape[1] or 1) - 1, 1).bit_length())
    hashes = max(1, math.ceil(math.log(max(shape[0] / how.bucket_rows, 2)) / math.log(cells)))
    tables = math.ceil(math.log(1 - how.recall) / math.log(1 - how.collision**hashes))

    def hashed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for _, same in part.groupby(part.embedding.map(len)):
                raw = np.stack(same.embedding.to_list()).astype(number)
                keys = buckets_of(unit(raw), tables, hashes, how.seed).view(np.int64)
                yield pd.DataFrame({"vec_id": same.vec_id.to_numpy(), "vector": [v.tobytes() for v in raw], "buckets": [k.tobytes() for k in keys], "bucket": list(keys)})

    usable.mapInPandas(hashed, "vec_id long, vector binary, buckets binary, bucket array<long>").write.parquet(folder)
    stored = spark.read.parquet(folder)
    entries = stored.select("vec_id", F.explode("bucket").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("vec_id").alias("rows")).where("rows > 1")
    chunks = F.ceil(F.col("rows") / how.chunk_rows).cast("int")
    own = F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int")
    placed = (
        entries.join(shared, "bucket")
        .withColumn("chunks", chunks)
        .withColumn("side", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("vec_id", "bucket", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
    )

    def links(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(parts, group_key):
            x = np.frombuffer(b"".join(group.vector), number).reshape(len(group), -1)
            keys = np.frombuffer(b"".join(group.buckets), np.int64).reshape(len(group), -1)
            bucket, i, j = group[group_key].iloc[0]
            linked = compare(group.vec_id.to_numpy(), unit(x), keys, bucket, group.side.to_numpy(), i != j, how.min_cosine)
            if linked is not None:
                yield linked

    group_key = ["bucket", "i", "j"]
    found_in = f"{folder}-links"
    grouped = placed.join(stored.drop("bucket"), "vec_id").repartition(*group_key).sortWithinPartitions(*group_key)
    found = grouped.mapInPandas(links, "vec_id long, n long, low long")
    found.write.parquet(found_in)
    found = spark.read.parquet(found_in)
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    result = counts.join(groups.withColumnRenamed("id", "vec_id"), "vec_id")
    component = F.coalesce("component", "vec_id")
    return only(vectors, "vec_id").join(result, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def run_embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_neighbours(scan_table(spark, sf_dir, "embeddings"))
