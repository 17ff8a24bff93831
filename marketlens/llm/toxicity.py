"""Score texts for toxicity by comparing how well two zstandard dictionaries compress them.

Both dictionaries are trained on labelled texts. They share the commonest words
of ordinary texts; one also holds the stretches, parts of words or several
words long, that toxic texts have significantly more often. A text is cut into
overlapping windows of several words, and each window is compressed with both.
What the toxic dictionary saves in a window is its evidence. How much a saving
of so many bytes counts is calibrated on labelled texts.

The stretches stand at the same distance from a window as blank space does in
the ordinary dictionary, so both compress ordinary words to the same length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.language import held_out
from marketlens.llm.textbytes import bounded_batches, mix, only, slices
from marketlens.sources.tables import scan_table

WINDOW, STEP = 48, 24
#: ends both dictionaries and every window: the compressor neither finds the last bytes of a dictionary nor
#: begins a match in those of its input, and stores an input that it can't shorten at all as it is
_TAIL = b"0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BLANK = 32
_SAVINGS = (1, 2, 3, 4, 6)
_TO_WORDS = np.full(256, _BLANK, np.uint8)
_TO_WORDS[97:123] = _TO_WORDS[65:91] = np.arange(97, 123)
_TO_WORDS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class Training:
    """The labelled texts of each class that the model is fitted on: a random sample of at
    most ``rows_per_class`` rows and ``bytes_per_class`` bytes, without texts of over a
    twentieth of that. Everything else bounds the dictionaries, which hold a few KB."""

    rows_per_class: int = 3000
    bytes_per_class: int = 4_000_000
    stretches: tuple[int, ...] = (5, 7, 9, 12, 20)
    min_texts: int = 6
    min_ratio: float = 3.0
    min_significance: float = 25.0
    toxic_bytes: int = 2000
    ordinary_bytes: int = 12_000
    #: near copies that say the same count this often at most
    copies: int = 3
    #: how much more an ordinary text taken for toxic costs than a missed one
    caution: float = 4.0


@dataclass(frozen=True)
class Model:
    """Dictionary contents and the logistic step from savings to a score."""

    toxic: str
    ordinary: str
    weights: tuple[float, ...]

    def dump(self) -> str:
        return json.dumps(asdict(self))


class Windows:
    """Compresses windows with both dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            5, strategy=zstandard.STRATEGY_GREEDY, min_match=5, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        self.compressors = []
        for content in (ordinary + b" " * len(toxic), ordinary + toxic):
            held = zstandard.ZstdCompressionDict(content + b" " + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings))

    def savings(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes that the toxic dictionary saves in each window, and how many windows each text has."""
        counts = np.array([-(-len(t) // STEP) for t in texts], np.int64)
        data = np.frombuffer(b"".join(t.ljust(n * STEP) for t, n in zip(texts, counts.tolist())) + b" " * WINDOW, np.uint8)
        rows = np.empty((counts.sum(), WINDOW + len(_TAIL)), np.uint8)
        rows[:, :WINDOW] = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[::STEP][: len(rows)]
        rows[np.cumsum(counts)[counts > 0] - 1, STEP:WINDOW] = _BLANK  # the next text begins here
        rows[:, WINDOW:] = np.frombuffer(_TAIL, np.uint8)
        if not len(rows):
            return np.zeros(0, np.int64), counts
        places = np.stack([np.arange(len(rows)) * rows.shape[1], np.full(len(rows), rows.shape[1])], axis=1).astype(np.uint64)
        windows = zstandard.BufferWithSegments(rows.tobytes(), places.tobytes())
        sizes = [c.multi_compress_to_buffer(windows, threads=1) for c in self.compressors]
        plain, toxic = [np.fromiter((len(s[i]) for i in range(len(rows))), np.int64, len(rows)) for s in sizes]
        return plain - toxic, counts

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For each text and each step of savings, how many windows reach it, in number and per thousand."""
        saved, counts = self.savings(texts)
        text, columns = np.repeat(np.arange(len(texts)), counts), [np.ones(len(texts))]
        for least in _SAVINGS:
            hits = np.bincount(text[saved >= least], minlength=len(texts))
            columns += [np.log1p(hits), np.log1p(1000 * hits / np.maximum(counts, 10))]
        return np.stack(columns, axis=1)


def words_only(texts: pa.Array) -> list[bytes]:
    """Lower-cased UTF-8 texts in which every ASCII character but letters is a blank; null is empty."""
    table = _TO_WORDS.tobytes()
    return [b" " + t.translate(table) if t else b"" for t in pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.binary()).to_pylist()]


class _Stretches:
    """Hashed stretches of one length that begin with a word, and in how many texts each stands."""

    def __init__(self, texts: list[bytes], length: int):
        data = np.frombuffer(b"".join(texts) + b" " * length, np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        self.starts = np.flatnonzero((data[:-length] == _BLANK) & (data[1 : len(data) - length + 1] != _BLANK))
        hashed = np.zeros(len(self.starts), np.uint64)
        for k in range(length):
            hashed = mix(hashed + data[self.starts + k] + np.uint64(1))
        self.hashed = hashed
        cuts = np.concatenate([[0], np.searchsorted(self.starts, ends)])
        each = [np.unique(hashed[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.values, self.texts = np.unique(np.concatenate(each), return_counts=True)


def _significance(a: np.ndarray, n: int, b: np.ndarray, m: int) -> np.ndarray:
    """Log-likelihood ratio of a of n texts against b of m."""
    share = (a + b) / (n + m)
    term = lambda seen, expected: np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-300)), 0.0)
    return 2 * (term(a, share * n) + term(b, share * m) + term(n - a, (1 - share) * n) + term(m - b, (1 - share) * m))


def toxic_content(toxic: list[bytes], ordinary: list[bytes], t: Training) -> bytes:
    """The stretches that tell toxic texts from ordinary ones, the commonest last, where references are cheapest.

    Where stretches of several lengths begin with the same word, the most
    telling one counts, and of equally telling ones the longest. A word that
    tells by itself explains the phrases that run into it, so they don't count.
    """
    data, best, lengths = b"".join(toxic), {}, {}
    for length in t.stretches:
        here, there = _Stretches(toxic, length), _Stretches(ordinary, length)
        at = np.minimum(np.searchsorted(there.values, here.values), max(len(there.values) - 1, 0))
        other = np.where(there.values[at] == here.values, there.texts[at], 0) if len(there.values) else np.zeros(len(here.values))
        sure = _significance(here.texts, len(toxic), other, len(ordinary))
        telling = (here.texts >= t.min_texts) & (here.texts / len(toxic) > t.min_ratio * (other + 0.5) / len(ordinary)) & (sure > t.min_significance)
        found = np.searchsorted(here.values, here.hashed)
        for start, value in zip(here.starts[telling[found]].tolist(), sure[found][telling[found]].tolist()):
            if value >= 0.9 * best.get(start, 0.0):
                best[start], lengths[start] = max(value, best.get(start, 0.0)), length
    words = np.sort([start for start, length in lengths.items() if b" " not in data[start + 1 : start + length].rstrip()])
    following = dict(zip(lengths, np.append(words, len(data) + max(t.stretches))[np.searchsorted(words, list(lengths), "right")].tolist()))
    counted = Counter(data[start : start + length] for start, length in lengths.items() if start + length <= following[start])
    return _joined([s for s, n in counted.most_common() if n >= t.min_texts], t.toxic_bytes)


def _joined(parts: list[bytes], size: int) -> bytes:
    fitting = int(np.searchsorted(np.cumsum([len(p) for p in parts]), size, "right"))
    return b"".join(parts[:fitting][::-1])


def without_copies(texts: list[bytes], most: int) -> list[bytes]:
    """At most ``most`` texts of each group that share their smallest hashed run of three words."""
    seen, kept = Counter(), []
    for text in texts:
        words = text.split()
        key = min((zlib.crc32(b" ".join(words[i : i + 3])) for i in range(max(len(words) - 2, 1))), default=0)
        seen[key] += 1
        if seen[key] <= most:
            kept.append(text)
    return kept


def fit(toxic: list[bytes], ordinary: list[bytes], t: Training) -> Model:
    """Fit on prepared texts of both classes; if either is missing, every score is low."""
    toxic, ordinary = without_copies(toxic, t.copies), without_copies(ordinary, t.copies)
    if not toxic or not ordinary:
        return Model("", "", (-5.0, *[0.0] * (2 * len(_SAVINGS))))
    telling = toxic_content(toxic, ordinary, t)
    common = Counter(word for text in ordinary for word in text.split())
    shared = _joined([b" " + w + b" " for w, _ in common.most_common(t.ordinary_bytes // 4) if len(w) < WINDOW], t.ordinary_bytes)
    windows = Windows(telling, shared)
    x = np.vstack([windows.features(toxic), windows.features(ordinary)])
    label = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    # both classes weigh the same, but for the caution; logistic regression by Newton steps with a small ridge
    weight = np.where(label == 1, 1 / len(toxic), t.caution / len(ordinary)) * len(label) / 2
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (weight * (label - p)) - 0.1 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return Model(telling.decode("latin-1"), shared.decode("latin-1"), tuple(w.tolist()))


def train(docs: DataFrame, labels: DataFrame, t: Training = Training()) -> Model:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1); rows lacking either are left out."""
    usable = only(labels, "doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    by_class = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(t.rows_per_class) for k in (0, 1)]
    size = F.octet_length("text")
    found = only(docs, "doc_id", "text").join(F.broadcast(by_class[0].union(by_class[1])), "doc_id").where(size <= t.bytes_per_class // 20)
    upto = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sample = found.withColumn("upto", F.sum(size).over(upto)).where(F.col("upto") <= t.bytes_per_class).select("toxic", "text").toArrow()
    texts = [words_only(sample["text"].combine_chunks().filter(pc.equal(sample["toxic"].combine_chunks(), k))) for k in (1, 0)]
    return fit(*texts, t)


@lru_cache(maxsize=2)
def _loaded(model: str) -> tuple[Windows, np.ndarray]:
    m = json.loads(model)
    return Windows(m["toxic"].encode("latin-1"), m["ordinary"].encode("latin-1")), np.array(m["weights"])


def _scores(texts: pa.Array, dumped: str) -> np.ndarray:
    windows, weights = _loaded(dumped)
    return 1 / (1 + np.exp(-np.clip(windows.features(words_only(texts)) @ weights, -30, 30)))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, ``score`` (0 to 1, higher is more likely toxic) and
    ``predicted`` (1 from a score of 0.5), one row per input row, repeated rows
    included. A null or empty text has no windows and a low score.
    """
    bounded_batches(docs.sparkSession)
    dumped = model.dump()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = _scores(part.column("text"), dumped)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"]
                )

    return only(docs, "doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is not predicted toxic; null and empty texts stay, as do repeated rows."""
    bounded_batches(docs.sparkSession)
    dumped = model.dump()

    @F.pandas_udf("boolean")
    def fine(text: pd.Series) -> pd.Series:
        return pd.Series(_scores(pa.array(text, pa.string()), dumped) < 0.5)

    return docs.where(fine(docs["text"]))


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of labelled documents that are not held out."""
    docs = scan_table(spark, sf_dir, "documents")
    labels = scan_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, train(docs, labels)).withColumn("held_out", held_out(F.col("doc_id")))
