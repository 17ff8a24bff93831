"""Vectorised word splitting and hashing over Arrow string columns.

Texts are handled as one UTF-8 buffer per slice of a batch, so no Python
object is made per word. Slices are bounded in bytes; a single text larger
than the bound forms a slice of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BLOCK = 1 << 17
_LONG_SPAN = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)

ASCII_SPACE = b" \t\n\x0b\x0c\r"
#: everything but 0-9, a-z, A-Z and bytes of characters beyond ASCII
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def bounded_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches sent to Python by bytes, as texts may be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def only(df: DataFrame, *columns: str) -> DataFrame:
    """Exactly these columns, so that further columns of the input never clash."""
    return df.select(*[df[f"`{c}`"] for c in columns])


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch holding at most ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + limit, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by one newline, and where each text begins (plus the end)."""
    text = pc.fill_null(column, "").cast(pa.large_string())
    joined = pc.binary_join_element_wise(text, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    joined = joined.combine_chunks() if isinstance(joined, pa.ChunkedArray) else joined
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs without a separator; the data end with one."""
    word = np.ones(256, np.bool_)
    word[list(separators)] = False
    inside = word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    return edges[0::2], edges[1::2]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    n = _BLOCK + _LONG_SPAN + 2
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    with np.errstate(over="ignore"):
        up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _ODD)]), dtype=np.uint64)
        down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, inverse)]), dtype=np.uint64)
    return up, down


@lru_cache(maxsize=2)
def _codes(fold: bool) -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any of their bits can serve as a key."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; ``fold`` reads A-Z as a-z."""
    out = np.empty(len(starts), np.uint64)
    codes, (up, down) = _codes(fold), _powers()
    i = 0
    with np.errstate(over="ignore"):
        while i < len(starts):
            a = starts[i]
            if ends[i] - a > _LONG_SPAN:
                piece = data[a : ends[i]].tobytes()
                piece = piece.lower() if fold else piece
                out[i] = int.from_bytes(hashlib.blake2b(piece, digest_size=8).digest(), "little")
                i += 1
                continue
            j = max(int(np.searchsorted(starts, a + _BLOCK)), i + 1)
            if ends[j - 1] - starts[j - 1] > _LONG_SPAN:
                j -= 1
            sums = np.zeros(ends[j - 1] - a + 1, np.uint64)
            np.cumsum(codes[data[a : ends[j - 1]]] * up[: len(sums) - 1], out=sums[1:])
            s = starts[i:j] - a
            out[i:j] = (sums[ends[i:j] - a] - sums[s]) * down[s]
            i = j
    return mix(out)


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive words, by the first one's position."""
    out = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(n):
            out = out * _ODD + words[k : k + len(out)]
    return mix(out)


def count_between(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted positions fall into each text."""
    return np.diff(np.searchsorted(positions, offsets))
