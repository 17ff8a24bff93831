"""Mix sources by temperature and realise the weights as block permutations.

A source with token share p gets weight p^a / sum p^a. The exponent a is found
by bisection: 1 keeps the natural shares, smaller values lift small sources.
The most even mixture that respects the repetition limit is taken, or the one
whose entropy meets a target, if that repeats less.

The weights become whole passes over a source plus a part of one more pass.
Each source is dealt into blocks by a hash of the document; every pass takes
the blocks in an order of its own, and the last pass stops when the budget is
spent. Only blocks are ever ordered, never the documents of a source.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import work_dir
from marketlens.sources.tables import scan_table


@dataclass(frozen=True)
class Mixture:
    """``budget_tokens`` defaults to the size at which every document is used once at least."""

    max_epochs: float = 2.0
    target_entropy: float | None = None
    budget_tokens: int | None = None
    blocks_per_source: int = 1024
    seed: int = 17


#: levels of the bisection tree that one pass over the source totals settles
_LEVELS = 4
_PASSES = 6
#: rows of a block plan (about 100 bytes each) that may be sent to every task
BROADCAST_BLOCKS = 200_000


def token_count(text: Column) -> Column:
    """Words between white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _block(mix: Mixture) -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id"), F.lit(mix.seed)), F.lit(mix.blocks_per_source)).cast("int")


def solve_exponent(totals: DataFrame, mix: Mixture) -> float:
    """Bisect the exponent over source totals (source, tokens), 15 midpoints in each pass.

    An exponent is feasible when no source is repeated more than
    ``max_epochs`` times and the entropy is not above the target; both hold at
    1 if they can hold at all, and hold for every exponent above a feasible one.
    """
    whole = totals.agg(F.sum("tokens"), F.max("tokens")).first()
    if not whole[0]:
        return 1.0
    shares = totals.where("tokens > 0").select((F.col("tokens") / F.lit(float(whole[0]))).alias("p"))
    largest = whole[1] / whole[0]
    volume = mix.budget_tokens / whole[0] if mix.budget_tokens else None
    low, step = 0.0, 2.0**-_LEVELS
    for _ in range(_PASSES):
        tried = [low + step * k for k in range(2**_LEVELS)]
        a = F.col("a")
        sums = (
            shares.select("p", F.explode(F.array(*map(F.lit, tried))).alias("a"))
            .groupBy("a")
            .agg(
                F.sum(F.pow("p", a)).alias("z"),
                F.sum(F.pow("p", a) * F.ln("p")).alias("s"),
                F.max(F.pow("p", a - 1)).alias("rarest"),
            )
        )
        most_epochs = F.col("rarest") * (volume / F.col("z") if volume else F.pow(F.lit(largest), 1 - a))
        feasible = most_epochs <= mix.max_epochs
        if mix.target_entropy is not None:
            feasible &= F.ln("z") - a * F.col("s") / F.col("z") <= mix.target_entropy
        best = sums.where(feasible).agg(F.min("a")).first()[0]
        if best == 0.0:
            return best
        low = (tried[-1] + step if best is None else best) - step
        step /= 2**_LEVELS
    return min(low + step * 2**_LEVELS, 1.0)


def mix_sources(docs: DataFrame, mix: Mixture = Mixture()) -> DataFrame:
    """How often and where each document of ``docs`` (doc_id, source, text) enters the mixture.

    Returns doc_id, source, n_tokens, ``weight`` of the source, ``copies`` and
    ``slots``: one place in [0, 1) per copy; reading all copies by slot gives
    the mixed stream. Null sources form one source; documents without words
    are used once; repeated rows are separate documents. Other columns are
    ignored.
    """
    counted = _counted(docs, mix)
    return _with_blocks(counted, _block_plan(counted, mix)).select(
        "doc_id", "source", "n_tokens", "weight", F.size("slots").alias("copies"), "slots"
    )


def _counted(docs: DataFrame, mix: Mixture) -> DataFrame:
    """Token counts and blocks, written once so that whole texts are read once."""
    folder = f"{work_dir(docs.sparkSession)}/mixing-{uuid.uuid4().hex}"
    counted = docs.select(docs["doc_id"], docs["source"], token_count(docs["text"]).alias("n_tokens"))
    counted.withColumn("block", _block(mix)).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _with_blocks(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join rows with the plan of their block; the plan is sent to all tasks if it is counted small."""
    plan = blocks.withColumnsRenamed({"source": "_source", "block": "_block"})
    plan = F.broadcast(plan) if blocks.count() <= BROADCAST_BLOCKS else plan
    return docs.join(plan, docs["source"].eqNullSafe(plan["_source"]) & (docs["block"] == plan["_block"])).drop("_source", "_block")


def _block_plan(counted: DataFrame, mix: Mixture) -> DataFrame:
    """Per source and block, its weight and the slots of its copies."""
    blocks = counted.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens"))
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = solve_exponent(totals, mix)
    whole, largest, z = totals.agg(
        F.sum("tokens"), F.max("tokens"), F.sum(F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent))))
    ).first()
    z = z or 1.0
    budget = float(mix.budget_tokens or (largest or 0) ** (1 - exponent) * z)
    inside = Window.partitionBy("source")
    size = F.sum("tokens").over(inside)
    weight = F.when(size > 0, F.pow(size.cast("double"), F.lit(exponent)) / z).otherwise(0.0)
    # rounding of the weights must not add or drop a copy
    epochs = F.when(size > 0, F.round(weight * budget / size, 9)).otherwise(1.0)
    order = inside.orderBy(F.xxhash64("block", "epoch", F.lit(mix.seed)), "block")
    permuted = (
        blocks.withColumns({"weight": weight, "epochs": epochs, "size": size})
        .withColumn("epoch", F.floor("epochs"))
        .withColumn("spent", F.sum("tokens").over(order) - F.col("tokens"))
    )
    # the last, partial pass takes blocks until its share of the source is spent
    partial = F.col("spent") < (F.col("epochs") - F.col("epoch")) * F.col("size")
    copies = (F.col("epoch") + F.when(partial, 1).otherwise(0)).cast("int")
    place = lambda e: F.pmod(F.xxhash64("block", e, F.lit(mix.seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    slots = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), lambda e: (e + place(e)) / F.ceil("epochs")))
    plan = permuted.select("source", "block", "weight", F.coalesce(slots, F.array().cast("array<double>")).alias("slots"))
    folder = f"{work_dir(counted.sparkSession)}/mixing-plan-{uuid.uuid4().hex}"
    plan.write.parquet(folder)
    return counted.sparkSession.read.parquet(folder)


def repeat_documents(docs: DataFrame, mix: Mixture = Mixture()) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture uses its document."""
    blocks = _block_plan(_counted(docs, mix), mix).select("source", "block", F.size("slots").alias("copies"))
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    placed = _with_blocks(docs.select(row, docs["source"], _block(mix).alias("block")), blocks).where("copies > 0")
    return placed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def run_source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies and places in the mixed stream for every document."""
    return mix_sources(scan_table(spark, sf_dir, "documents"))
