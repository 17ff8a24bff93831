"""Hard negatives for contrastive training, by exact integer products of vectors.

Scores are inner products of whole-number vectors. They are computed tile by
tile, anchors against candidates, with Strassen's recursive multiplication on
64-bit integers, so that they are exact and ties are real ties.

Anchors are taken in blocks of bounded size. For each block all rows are read
twice: once for the anchors' best positives, and once for the best negatives
below each positive's score. A task keeps only the best few entries of each
anchor; those of all tasks are then merged. Nothing grows with the number of
pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.textbytes import only
from marketlens.session import work_dir

_LEAF = 32
#: marks a free place in a list of best entries; no score reaches it
_FREE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class Mining:
    """A negative's score lies between ``low_percent`` and ``high_percent`` of the positive's.

    ``scale`` turns components into whole numbers: floor(scale * component).
    ``anchor_block`` anchors are held by every task at once.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    anchor_block: int = 16_384
    anchor_tile: int = 512
    candidate_tile: int = 4096


def _small_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of small blocks; doubles hold every sum below 2**53 exactly and multiply faster."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit integers with seven products of half-size blocks instead of eight.

    Odd sides are padded with zeros. Results beyond 64 bits wrap around, as in numpy.
    """
    (rows, depth), columns = a.shape, b.shape[1]
    if min(rows, depth, columns) <= _LEAF:
        return _small_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, depth % 2)))
    b = np.pad(b, ((0, depth % 2), (0, columns % 2)))
    top, left, split = a.shape[0] // 2, b.shape[1] // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:top, :split], a[:top, split:], a[top:, :split], a[top:, split:]
    b11, b12, b21, b22 = b[:split, :left], b[:split, left:], b[split:, :left], b[split:, left:]
    both = strassen(a11 + a22, b11 + b22)
    lower = strassen(a21 + a22, b11)
    right = strassen(a11, b12 - b22)
    under = strassen(a22, b21 - b11)
    upper = strassen(a11 + a12, b22)
    out = np.empty((2 * top, 2 * left), np.int64)
    out[:top, :left] = both + under - upper + strassen(a12 - a22, b21 + b22)
    out[:top, left:] = right + upper
    out[top:, :left] = lower + under
    out[top:, left:] = both - lower + right + strassen(a21 - a11, b11 + b12)
    return out[:rows, :columns]


class BestEntries:
    """The ``k`` best (score, id) of each of ``n`` lists: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int):
        self.scores = np.full((n, k), _FREE)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def offer(self, where: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge entries into the lists named by ``where``."""
        last, k = self.scores[where, -1], self.scores.shape[1]
        better = (scores > last) | ((scores == last) & (ids < self.ids[where, -1]))
        where, scores, ids = where[better], scores[better], ids[better]
        lists = np.unique(where)
        where = np.concatenate([where, np.repeat(lists, k)])
        scores = np.concatenate([scores, self.scores[lists].ravel()])
        ids = np.concatenate([ids, self.ids[lists].ravel()])
        order = np.lexsort((ids, -scores, where))
        where, scores, ids = where[order], scores[order], ids[order]
        place = np.arange(len(where)) - np.searchsorted(where, where)
        kept = place < k
        self.scores[where[kept], place[kept]] = scores[kept]
        self.ids[where[kept], place[kept]] = ids[kept]

    def filled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List number, score and id of every entry."""
        where, place = np.nonzero(self.scores != _FREE)
        return where, self.scores[where, place], self.ids[where, place]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; short vectors end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _tiles(batches: Iterator[pa.RecordBatch], width: int, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors. The first tiles are small: they fill the lists, so that later rows seldom enter."""
    size = 64
    for batch in batches:
        at = 0
        while at < len(batch):
            part = batch.slice(at, size)
            at, size = at + size, min(2 * size, rows)
            yield part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["x"], width)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, x): usable rows with whole-number components, one per vec_id."""
    usable = only(vectors, "vec_id", "embedding", "label").where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL "
        "AND forall(embedding, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('Infinity'))"
    )
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    row = F.struct(F.col("label").cast("long").alias("label"), x.alias("x"))
    return usable.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")


def mine_hard_negatives(vectors: DataFrame, anchors: str, how: Mining = Mining()) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) that fulfil the condition ``anchors``.

    An anchor's positives are its best other rows of the same label. Each of
    them has a window of scores, and the best rows of other labels in that
    window are its negatives. Higher scores come first, then smaller vec_ids.

    Returns anchor_id, positive_id, ``rank`` (from 1), negative_id,
    positive_score and negative_score. Rows with a null id, label or vector,
    or with a null or non-finite component, take no part. A shorter vector
    counts as ending in zeros, an empty one scores 0 everywhere. Of several
    rows with one vec_id, the one with the smallest label and vector counts.
    Scores must fit in 57 bits. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = f"{work_dir(spark)}/negatives-{uuid.uuid4().hex}"
    whole_vectors(vectors, how.scale).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    queries = rows.where(anchors)
    blocks = -(-queries.count() // how.anchor_block)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))
    columns = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(f"{folder}/found")
    for number in range(blocks):
        held = queries.where(block == number).toArrow().sort_by([("label", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        if len(held):
            _mine_block(rows, held, width, how).write.mode("append").parquet(f"{folder}/found")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = spark.read.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= how.negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _mine_block(rows: DataFrame, held: pa.Table, width: int, how: Mining) -> DataFrame:
    """Each task's best negatives for one block of anchors, sorted by label."""
    context = rows.sparkSession.sparkContext
    ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
    shared = context.broadcast((ids, labels, _matrix(held["x"].chunk(0), width)))

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, x = shared.value
        best = BestEntries(len(anchor_ids), how.positives)
        for vec_ids, vec_labels, y in _tiles(batches, width, how.candidate_tile):
            for label in np.intersect1d(vec_labels, anchor_labels):
                same = np.flatnonzero(vec_labels == label)
                start, stop = np.searchsorted(anchor_labels, [label, label + 1])
                for i in range(start, stop, how.anchor_tile):
                    j = min(i + how.anchor_tile, stop)
                    scores = strassen(x[i:j], y[same].T)
                    a, b = np.nonzero((scores >= best.scores[i:j, -1:]) & (anchor_ids[i:j, None] != vec_ids[same]))
                    best.offer(a + i, scores[a, b], vec_ids[same[b]])
        where, scores, found = best.filled()
        yield pa.RecordBatch.from_pydict({"anchor_id": anchor_ids[where], "positive_id": found, "positive_score": scores})

    parts = rows.mapInArrow(positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = parts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= how.positives).toArrow()
    at = np.argsort(ids)
    owner = at[np.searchsorted(ids, chosen["anchor_id"].to_numpy(), sorter=at)]
    # one column of windows per place; a missing positive has an empty window
    positive_ids, tops = np.zeros((2, len(ids), how.positives), np.int64)
    lows, highs = np.full((len(ids), how.positives), 0), np.full((len(ids), how.positives), -1)
    place, score = chosen["place"].to_numpy() - 1, chosen["positive_score"].to_numpy()
    positive_ids[owner, place], tops[owner, place] = chosen["positive_id"].to_numpy(), score
    lows[owner, place], highs[owner, place] = -(-how.low_percent * score // 100), how.high_percent * score // 100
    windows = context.broadcast((positive_ids, tops, lows, highs))
    return rows.mapInArrow(_window_search(shared, windows, width, how), "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")


def _window_search(shared, windows, width: int, how: Mining) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, x = shared.value
        positive_ids, tops, lows, highs = windows.value
        best = BestEntries(highs.size, how.negatives)
        for vec_ids, vec_labels, y in _tiles(batches, width, how.candidate_tile):
            for i in range(0, len(x), how.anchor_tile):
                tile = slice(i, i + how.anchor_tile)
                scores = strassen(x[tile], y.T)
                scores[anchor_labels[tile, None] == vec_labels] = _FREE
                for p in range(how.positives):
                    lists = np.arange(i, i + len(scores)) * how.positives + p
                    least = np.maximum(lows[tile, p], best.scores[lists, -1])
                    a, b = np.nonzero((scores >= least[:, None]) & (scores <= highs[tile, p, None]))
                    best.offer(lists[a], scores[a, b], vec_ids[b])
        where, scores, found = best.filled()
        owner, p = where // how.positives, where % how.positives
        yield pa.RecordBatch.from_pydict(
            {"anchor_id": anchor_ids[owner], "positive_id": positive_ids[owner, p], "negative_id": found, "positive_score": tops[owner, p], "negative_score": scores}
        )

    return negatives
