"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import work_dir

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b: long); the component is its smallest reachable id.

    Alternates two star operations: each id hands its larger neighbours, then
    its smaller ones, to the smallest id it knows of. The edges turn into stars
    around the smallest ids within O(log^2 n) rounds, usually a handful, and
    never grow in number. Every round is written to the session's shared
    folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = f"{work_dir(spark)}/components-{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # a is the larger end throughout
    known = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    known = stored(known, "0")
    before = state(known)
    for i in range(1, MAX_ROUNDS + 1):
        if not before[0]:
            break
        both = known.union(known.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        known = stored(small.select("e.a", "e.b").where("a != b").distinct(), str(i))
        after = state(known)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components not settled after {MAX_ROUNDS} rounds")
    roots = known.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return known.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
