"""Whitened embeddings: coordinates along the leading components, each with variance one.

Sums over the data run on Spark: exact integer sums first, then the products
of centred vectors, added up per task and then per cell. What remains is one
symmetric matrix with a row per dimension. Its leading eigenvalues are found
by slicing the spectrum: the number of positive pivots in the LDL' form of
``covariance - shift`` is the number of eigenvalues above the shift. These
counts isolate each eigenvalue and prove its number; Rayleigh quotient
iteration then makes it and its vector precise.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textbytes import only
from marketlens.session import work_dir
from marketlens.sources.tables import scan_table

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a similar tridiagonal matrix, by Householder reflections."""
    a = matrix.copy()
    n = len(a)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            p = a[k + 1 :, k:].T @ v * (2 / size)
            a[k + 1 :, k:] -= np.outer(v, p)
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ v * (2 / size), v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of the shifted matrix's LDL' form."""
    least = _EPS * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) * _EPS + np.finfo(float).tiny
    above, pivot = 0, 1.0
    for d, e in zip(diagonal, np.concatenate([[0.0], side])):
        pivot = d - shift - e * e / pivot
        pivot = pivot if abs(pivot) > least else -least
        above += pivot > 0
    return above


def refine(matrix: np.ndarray, value: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, kept orthogonal to the vectors ``found``."""
    scale = np.abs(matrix).max() * len(matrix)
    v = start
    for step in range(12):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            w = np.linalg.solve(shifted, v)
        except np.linalg.LinAlgError:
            w = np.linalg.solve(shifted + np.eye(len(matrix)) * scale * _EPS, v)
        for _ in range(2):
            w = w / np.linalg.norm(w)
            w = w - found.T @ (found @ w)
        v = w / np.linalg.norm(w)
        if step:  # the first step only turns the start towards the wanted vector
            value = v @ matrix @ v
        if step and np.linalg.norm(matrix @ v - value * v) < 4 * _EPS * scale:
            break
    return value, v


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit vectors as rows.

    Eigenvalues that rounding can't tell from zero are left out. Equal
    eigenvalues get orthogonal vectors.
    """
    diagonal, side = tridiagonal(matrix)
    reach = np.abs(diagonal) + np.abs(np.concatenate([[0.0], side])) + np.abs(np.concatenate([side, [0.0]]))
    top = reach.max(initial=0.0) * (1 + 8 * _EPS)
    floor = top * len(matrix) * 16 * _EPS
    width = floor / 4
    draw = np.random.default_rng(5)
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(most, count_above(diagonal, side, floor) if top else 0) + 1):
        low, high = floor, top
        more, fewer = count_above(diagonal, side, low), 0
        while True:
            middle = (low + high) / 2
            above = count_above(diagonal, side, middle)
            low, high, more, fewer = (middle, high, above, fewer) if above >= number else (low, middle, more, above)
            alone = more == number and fewer == number - 1
            if high - low > width and not (alone and high - low < 0.01 * high):
                continue
            value, vector = refine(matrix, (low + high) / 2, vectors, draw.normal(size=len(matrix)))
            # the counts place the value between its neighbours; otherwise the slice is cut further
            if low - width <= value <= high + width or high - low <= width:
                break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


class Whitening(NamedTuple):
    """``weights`` turn a centred vector into whitened coordinates; ``identity_error`` is measured on the fitted vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    total: float
    identity_error: float


def whole_vectors(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """(vec_id, x): usable rows with whole-number components floor(scale * c) + offset."""
    finite = "embedding IS NOT NULL AND forall(embedding, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('Infinity'))"
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale) + offset)
    return only(vectors, "vec_id", "embedding").where(finite).select("vec_id", x.alias("x"))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), width)


def _scatter(rows: DataFrame, sums: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Mean products of the centred coordinates of all rows, or of their ``weights`` images.

    Each task adds up one matrix; Spark then adds the tasks' matrices cell by cell.
    """
    width = len(sums)
    side = width if weights is None else len(weights)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for batch in batches:
            centred = (n * _matrix(batch, width) - sums) / n
            centred = centred if weights is None else centred @ weights.T
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"cell": np.arange(side * side), "value": total.ravel()})

    cells = rows.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(side * side)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    out = out.reshape(side, side) / n
    return (out + out.T) / 2


def fit(rows: DataFrame, components: int) -> Whitening | None:
    """Fit on the vectors ``x`` of ``rows``, each distinct one once; None if there are none.

    The driver holds matrices with a row per dimension, never the data.
    """
    spark = rows.sparkSession
    folder = f"{work_dir(spark)}/whitening-{uuid.uuid4().hex}"
    rows.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    places = distinct.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("sum"), F.count("value").alias("n"))
    found = places.orderBy("place").toArrow()
    if not len(found):
        return None
    n, sums = found["n"][0].as_py(), found["sum"].to_numpy()
    covariance = _scatter(distinct, sums, n)
    values, axes = leading_components(covariance, components)
    weights = axes / np.sqrt(values)[:, None]
    error = np.abs(_scatter(distinct, sums, n, weights) - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, values, weights, float(np.trace(covariance)), float(error))


OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 0) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, embedding): a row per vector and component, the largest variance first.

    Components are rounded down to multiples of 1/``scale``; ``offset`` moves
    all of them and changes no coordinate. The fit takes each distinct vector
    once, so copies have no weight. ``deviation`` is the exact sum of squares
    of n * x - (sum of all fitted x), null if it exceeds 63 bits;
    ``explained`` is the component's share of the whole variance.

    Left out are null and empty vectors, those with a null or non-finite
    number, and those of another length than the commonest (the longest, if
    several are). Repeated rows stay. Directions without variance are no
    components, so fewer may be returned, and none if all vectors are equal.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, offset)
    size = F.size("x").alias("size")
    lengths = rows.where(F.size("x") > 0).groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (lengths["size"] if lengths else 0))
    fitted = fit(rows, components) if lengths else None
    if fitted is None or not len(fitted.values):
        return spark.createDataFrame([], OUTPUT)
    n, sums, values, weights, total, error = fitted

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _matrix(batch, len(sums)) - sums
            exact = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62
            deviation = pa.array((apart**2).sum(axis=1), mask=~exact)
            rows, k = np.repeat(np.arange(len(batch)), len(values)), len(batch) * len(values)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(k, n)),
                    deviation.take(pa.array(rows)),
                    pa.array((apart / n @ weights.T).ravel()),
                    pa.array(np.tile(values / total, len(batch))),
                    pa.array(np.full(k, error)),
                ],
                names=[c.split()[0] for c in OUTPUT.split(", ")],
            )

    return rows.mapInArrow(coordinates, OUTPUT)


def run_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen whitened coordinates of every embedding; the offset keeps all stored numbers positive."""
    return whiten(scan_table(spark, sf_dir, "embeddings"), offset=1_000_000)
