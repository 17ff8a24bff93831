"""Identify the language of texts by sparse logistic regression on character n-grams.

Letters are lower-cased, everything else becomes one blank, and n-grams of one
to three characters are hashed into a fixed number of features. A feature's
value is its share of the text times its inverse document frequency, counted
over all labelled texts. The weights are learned with follow-the-regularised-
leader steps under elastic-net penalties, so most of them stay zero; a
temperature fitted on texts kept out of the training calibrates the scores.

The scores of a text over all learned languages add up to one, so a text in none of
them gets a high score too. What tells it apart is its evidence: the weights of
its n-grams, without the bias, add up to little for every language. It is judged
passage by passage, as passages in different languages weaken each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textbytes import bounded_batches, only, slices, utf8
from marketlens.sources.tables import scan_table

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
UNKNOWN = "und"
#: letters of the passages that a text is judged by, at least; shorter texts are one passage
PASSAGE = 200
_ODD = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@dataclass(frozen=True)
class Training:
    """``rows`` bounds the different texts of each language that the weights are fitted on; frequencies use all texts."""

    rows: int = 1000
    passes: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01
    calibration_share: float = 0.2
    #: a passage is in a language from this share of the evidence that the language's texts have in the median
    evidence_share: float = 0.25
    #: but no more than this share of the language's own texts may fall short
    short_share: float = 0.05


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point its lower-case letter, or 0 if it is no letter."""
    out = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        char = chr(c)
        if char.isalpha():
            lower = char.lower()
            out[c] = ord(lower) if len(lower) == 1 else c
    return out


Grams = list[tuple[np.ndarray, np.ndarray]]


def grams(texts: pa.Array) -> tuple[Grams, np.ndarray]:
    """For each n-gram size the features in text order and where each text begins; and the letters per text."""
    data, offsets = utf8(texts)
    n = len(offsets) - 1
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])[offsets]
    letters = _letters()[points]
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(begins))
    n_letters = np.bincount(owner[letters > 0], minlength=n)
    # one blank between runs of letters
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    letters, owner = letters[keep], owner[keep]
    found: Grams = []
    for size in SIZES:
        length = max(len(letters) - size + 1, 0)
        h = np.full(length, size, np.uint32)
        for k in range(size):
            h ^= letters[k : k + length]
            h *= _ODD[k]
            h ^= h >> np.uint32(15)
        inside = owner[:length] == owner[len(owner) - length :]
        found.append(((h % np.uint32(BUCKETS))[inside], np.searchsorted(owner[:length][inside], np.arange(n + 1))))
    return found, n_letters


def of_text(found: Grams, i: int) -> np.ndarray:
    """All features of one text, with repeats."""
    return np.concatenate([features[bounds[i] : bounds[i + 1]] for features, bounds in found])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts; a fixed number of sums leaves each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found, _ = grams(part.column("text"))
                seen = np.zeros(BUCKETS, bool)
                for i in range(len(part)):
                    seen[of_text(found, i)] = True
                    counts[np.flatnonzero(seen)] += 1
                    seen[:] = False
                counts[-1] += len(part)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["feature", "n"])

    bounded_batches(docs.sparkSession)
    sums = only(docs, "text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[sums.feature.to_numpy(np.int64)] = sums.n.to_numpy(np.int64)
    return counts[:-1], int(counts[-1])


class Model:
    """Weights (feature by language), bias, temperature, and the least evidence of a passage in each language."""

    def __init__(self, languages: list[str], idf: np.ndarray, weights: np.ndarray, bias: np.ndarray, temperature: float = 1.0):
        self.languages, self.idf, self.bias, self.temperature = languages, idf, bias, temperature
        self.weights, self.least_evidence = weights, np.zeros(len(languages))
        self.table = np.ascontiguousarray((weights * idf[:, None]).T)

    def logits(self, found: Grams, n: int) -> np.ndarray:
        sums, total = np.zeros((n, len(self.languages))), np.zeros(n)
        for features, bounds in found:
            owners = np.repeat(np.arange(n), np.diff(bounds))
            total += np.diff(bounds)
            for k in range(len(self.languages)):
                sums[:, k] += np.bincount(owners, weights=self.table[k][features], minlength=n)
        return sums / np.maximum(total, 1)[:, None] + self.bias

    def recognises(self, found: Grams, n: int) -> np.ndarray:
        """Whether half of the passages of each text are in learned languages; always true if nothing was learned."""
        if not np.isfinite(self.least_evidence).any():
            return np.ones(n, bool)
        parts = np.maximum(np.diff(found[0][1]) // PASSAGE, 1)
        text = np.repeat(np.arange(n), parts)
        part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        passages = [(features, np.append(b[text] + part * np.diff(b)[text] // parts[text], b[-1])) for features, b in found]
        known = (self.logits(passages, len(text)) - self.bias >= self.least_evidence).any(axis=1)
        return 2 * np.bincount(text, weights=known, minlength=n) >= parts


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], n_labels: int, t: Training) -> tuple[np.ndarray, np.ndarray]:
    """Per-coordinate FTRL-proximal over (features, values, label); returns weights and bias."""
    z, squares = np.zeros((BUCKETS + 1, n_labels)), np.zeros((BUCKETS + 1, n_labels))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - t.l1, 0)
        return -shrunk / ((t.beta + np.sqrt(squares[at])) / t.alpha + t.l2)

    for _ in range(t.passes):
        for features, values, label in rows:
            w = weights(features)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = squares[features] + gradient**2
            z[features] += gradient - (np.sqrt(grown) - np.sqrt(squares[features])) / t.alpha * w
            squares[features] = grown
    learned = weights(slice(None))
    return learned[:-1], learned[-1]


def _least_evidence(rows: list[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray, t: Training) -> np.ndarray:
    """Per language the evidence that tells a passage in it, from the labelled texts (features, values, label) with letters."""
    own: list[list[float]] = [[] for _ in range(weights.shape[1])]
    for features, values, label in rows:
        if len(features) > 1:
            own[label].append(float(values[:-1] @ weights[features[:-1], label]))
    least = [min(np.median(e) * t.evidence_share, np.quantile(e, t.short_share, method="lower")) if e else np.inf for e in own]
    # values are kept in single precision, which must not decide about the text that sets the limit
    return np.array(least) - 1e-5


def sample_per_language(usable: DataFrame, rows: int) -> DataFrame:
    """About 1.5 times ``rows`` different texts of each language, or all if there are fewer: lang, text and draw.

    Texts are drawn by their hash, below a bound set by the number of texts of
    the language, so only counts are gathered before the drawn texts are moved.
    """
    draw = F.xxhash64("text", "lang")
    share = F.least(F.lit(1.0), F.lit(1.5 * rows) / F.col("n"))
    counts = usable.groupBy("lang").agg(F.approx_count_distinct(draw).alias("n"))
    # a double can't hold the largest hash, so the share is compared and not the hash
    drawn = usable.withColumn("draw", draw).join(F.broadcast(counts.select("lang", share.alias("share"))), "lang")
    return drawn.where(F.col("draw") / F.lit(2.0**64) + 0.5 <= F.col("share")).select("lang", "text", "draw").dropDuplicates(["lang", "draw"])


def train(labelled: DataFrame, t: Training = Training()) -> Model:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or language are left out."""
    usable = only(labelled, "doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts, n_texts = document_frequencies(usable)
    idf = np.log((n_texts + 1) / (counts + 1)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, _ = grams(part.column("text"))
                out = []
                for i, lang in enumerate(part.column("lang").to_pylist()):
                    features, n = np.unique(of_text(found, i), return_counts=True)
                    out.append((lang, features.astype("<u4").tobytes(), (n / max(n.sum(), 1)).astype("<f4").tobytes()))
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in zip(*out)), part.column("draw")], names=["lang", "features", "shares", "draw"])

    found = sample_per_language(usable, t.rows).mapInArrow(run, "lang string, features binary, shares binary, draw long").toPandas()
    found = found.sort_values(["lang", "draw"]).groupby("lang").head(t.rows)
    languages = sorted(set(found.lang))
    if not languages:
        return Model([], idf, np.zeros((BUCKETS, 0)), np.zeros(0))
    rows = []
    for lang, features, shares, _ in found.itertuples(index=False):
        at = np.frombuffer(features, "<u4").astype(np.int64)
        values = np.frombuffer(shares, "<f4") * idf[at]
        # the last feature is the bias
        rows.append((np.append(at, BUCKETS), np.append(values, 1.0), languages.index(lang)))
    order = np.random.default_rng(5).permutation(len(rows))
    # the same share of each language is kept out, and none of a language with very few texts
    labels = np.array([label for _, _, label in rows])[order]
    out = np.zeros(len(rows), bool)
    for k in range(len(languages)):
        at = np.flatnonzero(labels == k)
        out[at[: int(len(at) * t.calibration_share)]] = True
    order, kept_out = np.concatenate([order[out], order[~out]]), int(out.sum())
    weights, bias = _ftrl([rows[i] for i in order[kept_out:]], len(languages), t)
    model = Model(languages, idf, weights, bias)
    model.least_evidence = _least_evidence(rows, weights, t)
    if kept_out:
        scored = np.stack([rows[i][1][:-1] @ weights[rows[i][0][:-1]] + bias for i in order[:kept_out]])
        truth = [rows[i][2] for i in order[:kept_out]]
        losses = {
            float(s): -np.log(np.maximum(softmax(scored / s)[np.arange(kept_out), truth], 1e-12)).mean() for s in np.geomspace(0.05, 20, 121)
        }
        model.temperature = min(losses, key=losses.get)
    return model


def _predicted(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Index of the best language and its probability for each text; -1 without a letter, 0 if nothing was learned."""
    found, n_letters = grams(texts)
    best, score = np.where(n_letters > 0, 0, -1), np.zeros(len(texts))
    if model.languages:
        p = softmax(model.logits(found, len(texts)) / model.temperature)
        best = np.where(n_letters > 0, p.argmax(axis=1), best)
        score = np.where(n_letters > 0, p.max(axis=1), score)
    return best, score


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, ``lang_pred`` and ``score``, its calibrated probability,
    one row per input row. Null texts and texts without a letter are ``und``
    with score 0, as are all texts if nothing was learned.
    """
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text"):
                best, score = _predicted(part.column("text"), model)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
                )

    return only(docs, "doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in one or more languages that the model has learned.

    Left out are null texts, texts without a letter, and texts of which more
    than half shows too little evidence for any learned language. A model that
    has learned nothing, or a single language and so no differences, leaves
    out only the first two. Repeated rows are judged alike.
    """
    bounded_batches(docs.sparkSession)

    def recognised(texts: pa.Array) -> np.ndarray:
        found, n_letters = grams(texts)
        return (n_letters > 0) & model.recognises(found, len(texts))

    @F.pandas_udf("boolean")
    def known(text: pd.Series) -> pd.Series:
        batch = pa.record_batch({"text": pa.array(text, pa.string())})
        return pd.Series(np.concatenate([*(recognised(part.column("text")) for part in slices(batch, "text")), np.zeros(0, bool)]))

    return docs.where(known(docs["text"]))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model of those that are not held out."""
    docs = scan_table(spark, sf_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).withColumn("held_out", held_out(F.col("doc_id")))
