"""Line-first quality rules: clean each text line by line, then judge what is left.

Every line is tested on its own: lines without closing punctuation (menus,
captions, cut sentences), navigation (short pieces between bars or arrows),
symbol litter, shouting, and boilerplate (an exact copy of an earlier line, or
a line that stands in many texts of the corpus). Failing lines are removed. A text that loses too much of itself is rejected as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textbytes import (
    ASCII_SPACE,
    bounded_batches,
    count_between,
    hash_spans,
    mix,
    only,
    slices,
    spans,
    utf8,
    windows,
)
from marketlens.sources.tables import scan_table

_SYMBOLS = b"#*$%&|<>"
_ENDINGS = b".!?:;\"')]"
_WIDE_ENDINGS = [int.from_bytes(c.encode(), "big") for c in "»”’“…›؟۔।。！？：；」』）།။។"]


@dataclass(frozen=True)
class LineRules:
    """Thresholds.

    ``max_lost`` is the share of a text's words that failing lines may hold.
    A line is boilerplate if it stands in more than ``max_text_share`` of all
    texts and in more than ``min_common_texts``, which spares small corpora.
    """

    min_words: int = 20
    max_repeated: float = 0.3
    repeat_window: int = 8
    max_text_share: float = 0.005
    min_common_texts: int = 10
    max_symbol_share: float = 0.2
    max_bars_per_word: float = 0.25
    max_upper_share: float = 0.6
    max_lost: float = 0.5


OUTPUT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_words long, clean_text string"
)


def _repeated_words(words: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """Per text, its words in windows of n words that the text holds twice or more."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found = windows(words, n)
    inner = owner[: len(found)] == owner[n - 1 :] if len(found) else np.zeros(0, bool)
    at = np.flatnonzero(inner)
    with np.errstate(over="ignore"):
        keys = found[at] ^ mix(owner[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(words) + n + 1, np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + n, -1)
    covered = np.flatnonzero(np.cumsum(change)[: len(words)] > 0)
    return count_between(covered, bounds)


def _lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, number of words, text and hash of every line that holds a word; every text ends with a newline."""
    line_starts, line_ends = spans(data, b"\n")
    n_words = np.diff(np.searchsorted(starts, np.concatenate([line_starts, [len(data)]])))
    worded = n_words > 0
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    owner = np.searchsorted(offsets, line_starts, "right") - 1
    return line_starts, line_ends, n_words[worded], owner, hash_spans(data, line_starts, line_ends, fold=False)


def _closed(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether closing punctuation stands before each end. Thai and Lao are written without it, so their letters count too."""
    closing = np.zeros(256, bool)
    closing[list(_ENDINGS)] = True
    third, second, last = (data[np.maximum(ends - k, 0)].astype(np.int64) for k in (3, 2, 1))
    pair = second << 8 | last
    wide = np.isin(pair, _WIDE_ENDINGS) | np.isin(third << 16 | pair, _WIDE_ENDINGS)
    return closing[last] | wide | ((third == 0xE0) & (second >= 0xB8) & (second <= 0xBB))


def common_lines(docs: DataFrame, rules: LineRules = LineRules()) -> np.ndarray:
    """Sorted hashes of the lines that stand in so many different texts of ``docs`` (text) that they are boilerplate.

    Lines are first counted in all texts. Those above the threshold are then
    counted once per distinct text, so that copies of a text don't condemn it.
    """
    bounded_batches(docs.sparkSession)
    texts = only(docs, "text").where("text IS NOT NULL")
    limit = max(rules.max_text_share * texts.count(), rules.min_common_texts)

    def lines_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(part.column("text"))
        *_, owner, keys = _lines(data, offsets, spans(data, ASCII_SPACE)[0])
        return owner, keys.view(np.int64)

    def once_per_text(owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
        order = np.lexsort((owner, keys))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(keys[order]) != 0) | (np.diff(owner[order]) != 0)
        return order[new]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, keys = lines_of(part)
                found, n = np.unique(keys[once_per_text(owner, keys)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["line", "n"])

    def above(counts: DataFrame) -> np.ndarray:
        found = counts.groupBy("line").agg(F.sum("n").alias("n")).where(F.col("n") > limit).select("line").toPandas()
        return np.sort(found.line.to_numpy(np.int64))

    often = above(texts.mapInArrow(count, "line long, n long"))
    if not len(often):
        return often.view(np.uint64)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, keys = lines_of(part)
                at = np.flatnonzero(np.isin(keys, often))
                yield pa.RecordBatch.from_arrays([pa.array(keys[at]), part.column("key").take(pa.array(owner[at]))], names=["line", "key"])

    distinct = texts.withColumn("key", F.xxhash64("text")).mapInArrow(places, "line long, key long").distinct()
    return np.sort(above(distinct.select("line", F.lit(1).alias("n"))).view(np.uint64))


def _judge(ids: pa.Array, texts: pa.Array, rules: LineRules, common: np.ndarray, with_text: bool) -> pa.RecordBatch:
    data, offsets = utf8(texts)
    starts, ends = spans(data, ASCII_SPACE)
    bounds = np.searchsorted(starts, offsets)
    n_words = np.diff(bounds)
    words = hash_spans(data, starts, ends, fold=False)

    space = np.zeros(256, bool)
    space[list(ASCII_SPACE)] = True
    letters = np.concatenate([[0], np.cumsum(~space[data] & ((data & 0xC0) != 0x80), dtype=np.int64)])
    symbol = np.zeros(256, bool)
    symbol[list(_SYMBOLS)] = True
    symbols = np.flatnonzero(symbol[data])

    line_starts, line_ends, line_words, owner, line_hashes = _lines(data, offsets, starts)
    with np.errstate(over="ignore"):
        line_keys = line_hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    first = np.zeros(len(line_keys), bool)
    first[np.unique(line_keys, return_index=True)[1]] = True
    n_lines = len(offsets) - 1
    duplicates = np.bincount(owner[~first], minlength=n_lines)

    # rules on single lines
    last_word = np.searchsorted(starts, line_ends) - 1
    chars = np.maximum(letters[line_ends] - letters[line_starts], 1)

    def held(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(positions, line_ends) - np.searchsorted(positions, line_starts)

    bars = held(np.flatnonzero((data == ord("|")) | (data == ord(">"))))
    upper = held(np.flatnonzero((data >= 65) & (data <= 90)))
    failed = (
        ~first
        | np.isin(line_hashes, common)
        | ~_closed(data, ends[last_word])
        | (held(symbols) > rules.max_symbol_share * chars)
        | (bars > np.maximum(rules.max_bars_per_word * line_words, 1))
        | ((upper > rules.max_upper_share * chars) & (chars > 10))
    )
    lost = np.bincount(owner[failed], weights=line_words[failed], minlength=n_lines).astype(np.int64)

    repeated = _repeated_words(words, bounds, rules.repeat_window)
    base_failed = (n_words < rules.min_words) | (100 * repeated > 100 * rules.max_repeated * n_words)
    kept = ~base_failed & (lost <= rules.max_lost * n_words)
    cleaned: list[str | None] = [None] * n_lines
    if with_text:
        parts: list[list[str]] = [[] for _ in range(n_lines)]
        for k in np.flatnonzero(~failed):
            parts[owner[k]].append(data[line_starts[k] : line_ends[k]].tobytes().decode())
        cleaned = ["\n".join(p) for p in parts]
    columns = [
        ids, n_words, letters[offsets[1:]] - letters[offsets[:-1]], count_between(symbols, offsets),
        duplicates, repeated, base_failed, kept, lost, pa.array(cleaned, pa.string()),
    ]
    names = [part.split()[0] for part in OUTPUT.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def line_quality(docs: DataFrame, rules: LineRules = LineRules(), with_text: bool = True) -> DataFrame:
    """Clean and judge every text of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: the counts, ``base_failed`` (too few words,
    or too many inside repeated word windows), ``kept``, the words in removed
    lines and the cleaned text (null unless ``with_text``). A null or empty
    text has no words and is rejected; repeated rows are judged alike.
    """
    common = common_lines(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _judge(part.column("doc_id"), part.column("text"), rules, common, with_text)

    return only(docs, "doc_id", "text").mapInArrow(run, OUTPUT)


def run_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return line_quality(scan_table(spark, sf_dir, "documents"), with_text=False).drop("clean_text")
