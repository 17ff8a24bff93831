"""Judge page addresses by allow and block rules held in Bloom filter cascades.

A cascade answers exactly which keys of a known universe are listed, without a
join. Its first filter holds the listed keys; the second holds the unlisted
keys that the first one lets through, the third the listed keys that the
second one lets through, and so on until nothing passes wrongly. The universe
is every key that the corpus can ask for, so each answer is right.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textbytes import mix, only
from marketlens.session import work_dir
from marketlens.sources.tables import scan_table

ALLOW_RULES = ("org/", "com/fr/")
BLOCK_RULES = ("example.org/es/", "example.org/en/1", "com/de/")
#: words of a host's labels that mark adverts, adult pages, gambling, link farms or other spam by themselves
HOST_MARKS = (
    "adserver", "advertising", "casino", "casinos", "escorts", "gambling", "linkfarm", "porn", "porno", "spam", "viagra", "xxx",
)
#: words with harmless uses as well; two of them in one label mark it
HOST_HINTS = (
    "ad", "ads", "adult", "advert", "adverts", "banner", "banners", "bet", "bets", "betting", "cheap", "click", "escort", "farm", "free",
    "jackpot", "link", "links", "pills", "poker", "popup", "popups", "roulette", "sex", "slots", "track", "tracker", "tracking", "win", "x",
)

#: largest filter that is sent to the tasks; longer lists are looked up by a shuffled join instead
MAX_FILTER_BYTES = 64 << 20


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def marked_hosts(hosts: DataFrame) -> DataFrame:
    """The distinct hosts (key) to block among ``hosts`` (host), each from its first marked label on.

    A label is marked if one of its words, parted by hyphens, is in
    ``HOST_MARKS``, or two are in ``HOST_HINTS``. The last label is the ending
    of a country or kind and never marked. Subdomains are covered by the same key.
    """
    labels = F.split("host", r"\.")
    among = lambda words, known: F.size(F.array_intersect(words, F.array(*map(F.lit, known))))
    marked = lambda words: 2 * among(words, HOST_MARKS) + among(words, HOST_HINTS) >= 2
    first = F.array_position(F.transform(labels, lambda label: marked(F.split(label, "-"))), True)
    found = only(hosts, "host").distinct().select("host", labels.alias("labels"), first.alias("first"))
    key = F.array_join(F.slice("labels", F.col("first").cast("int"), F.size("labels")), ".")
    return found.where((F.col("first") > 0) & (F.col("first") < F.size("labels"))).select(key.alias("key")).distinct()


def lookup_keys(host: Column, path: Column, path_lengths: Iterable[int]) -> Column:
    """Every listed key that could cover an address: each parent host with each path prefix of a listed length."""
    labels = F.split(host, r"\.")
    hosts = F.when(
        host != "",
        F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")),
    ).otherwise(F.array().cast("array<string>"))
    prefixes = F.array([F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths)])
    prefixes = F.filter(prefixes, lambda p: p.isNotNull())
    return F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2")]


class Cascade:
    """The filters of one list: (bits, number of bits, number of hashes) per level."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, int, int]] = []

    @staticmethod
    def places(h1: np.ndarray, h2: np.ndarray, level: int, bits: int, k: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            step = h2.astype(np.uint64) | np.uint64(1)
            start = mix(h1.astype(np.uint64) + np.uint64(level))  # unrelated places on every level
            return (start[:, None] + step[:, None] * np.arange(k, dtype=np.uint64)) % np.uint64(bits)

    def passes(self, h1: np.ndarray, h2: np.ndarray, level: int) -> np.ndarray:
        filled, bits, k = self.levels[level]
        at = self.places(h1, h2, level, bits, k)
        return ((filled[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)

    def contains(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Listed or not, exact for the keys of the universe: the number of filters passed in a row is odd."""
        listed = np.zeros(len(h1), bool)
        left = np.arange(len(h1))
        for level in range(len(self.levels)):
            left = left[self.passes(h1[left], h2[left], level)]
            listed[left] = level % 2 == 0
        return listed


def _filled(keys: DataFrame, level: int, bits: int, k: int) -> np.ndarray:
    """The bits that the keys set, gathered by Spark as one byte per touched place."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            at = Cascade.places(part.h1.to_numpy(), part.h2.to_numpy(), level, bits, k).ravel()
            yield pd.DataFrame({"byte": (at >> np.uint64(3)).astype(np.int64), "bit": np.int32(1) << (at & np.uint64(7)).astype(np.int32)})

    touched = keys.mapInPandas(run, "byte long, bit int").groupBy("byte").agg(F.bit_or("bit").cast("short").alias("bit"))
    found = touched.toPandas()
    out = np.zeros(bits // 8 + 1, np.uint8)
    out[found.byte.to_numpy(np.int64)] = found.bit.to_numpy(np.int64)
    return out


def build_cascade(universe: DataFrame, listed: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Cascade | None:
    """A cascade for the ``listed`` keys within ``universe`` (both h1, h2, distinct).

    None if the first filter would be larger than ``max_bytes``; the caller
    then joins instead. Later filters only shrink.
    """
    cascade = Cascade()
    encode, other = listed.join(universe, ["h1", "h2"], "left_semi"), universe.join(listed, ["h1", "h2"], "left_anti")
    n, others = encode.count(), None
    while n:
        level = len(cascade.levels)
        if level == 0:
            others = max(other.count(), 1)
            rate = min(max(n * math.sqrt(0.5) / others, 2**-20), 0.5)
        else:
            rate = 0.5
        bits = max(64, math.ceil(n * -math.log(rate) / math.log(2) ** 2))
        if bits > 8 * max_bytes:
            return None
        k = max(1, round(-math.log2(rate)))
        cascade.levels.append((_filled(encode, level, bits, k), bits, k))

        @F.pandas_udf("boolean")
        def wrongly(h1: pd.Series, h2: pd.Series) -> pd.Series:
            return pd.Series(cascade.passes(h1.to_numpy(), h2.to_numpy(), level))

        encode, other = other.where(wrongly("h1", "h2")), encode
        n = encode.count()
    return cascade


def judge_urls(
    pages: DataFrame,
    allow: Iterable[str] = ALLOW_RULES,
    block: Iterable[str] = BLOCK_RULES,
    blocked_hosts: DataFrame | None = None,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Judge every address of ``pages`` (page_id, url; other columns are ignored).

    A rule is a host followed by a path prefix; it covers the host, its
    subdomains and every path that starts with the prefix. The longest rule
    decides; without one, addresses on ``blocked_hosts`` (key) and their
    subdomains are blocked and all others allowed. That list is by default made
    from the hosts of ``pages`` by ``marked_hosts``. Returns page_id, host, path, rule and verdict, one row per
    input row; a null address, or one without ``://``, has an empty host and
    path and is allowed.
    """
    spark = pages.sparkSession
    rules = [(rule, verdict) for verdict, given in (("allow", allow), ("block", block)) for rule in set(given)]
    lengths = {len(rule) - rule.index("/") for rule, _ in rules} | {0}
    parsed = only(pages, "page_id", "url").select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    asked = parsed.withColumn("keys", lookup_keys(F.col("host"), F.col("path"), lengths))

    folder = f"{work_dir(spark)}/url-keys-{uuid.uuid4().hex}"
    asked.select(F.explode("keys").alias("key")).select(*_hashed(F.col("key"))).distinct().write.parquet(f"{folder}/asked")
    universe = spark.read.parquet(f"{folder}/asked")
    hosts = marked_hosts(parsed) if blocked_hosts is None else only(blocked_hosts, "key").distinct()
    hosts.write.parquet(f"{folder}/hosts")
    listed = spark.createDataFrame(rules, "key string, list string").union(
        spark.read.parquet(f"{folder}/hosts").select("key", F.lit("host"))
    )
    cascades = {
        name: build_cascade(universe, listed.where(F.col("list") == name).select(*_hashed(F.col("key"))), max_bytes)
        for name in ("allow", "block", "host")
    }
    if any(c is None for c in cascades.values()):
        return _joined(asked, listed)
    return _looked_up(asked, cascades)


def _looked_up(asked: DataFrame, cascades: Mapping[str, Cascade]) -> DataFrame:
    """Ask the cascades for every key of an address; keep the longest rule found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = batch.column("keys"), [batch.column(h).flatten().to_numpy(zero_copy_only=False) for h in ("h1s", "h2s")]
            owner = np.repeat(np.arange(len(keys)), np.asarray(keys.value_lengths().fill_null(0)))
            flat = keys.flatten()
            rules: list[str | None] = [None] * len(keys)
            verdicts = ["allow"] * len(keys)
            for i in owner[cascades["host"].contains(*hashes)]:
                verdicts[i] = "block"
            for verdict in ("allow", "block"):
                for at in np.flatnonzero(cascades[verdict].contains(*hashes)):
                    i, rule = owner[at], flat[int(at)].as_py()
                    if len(rule) > len(rules[i] or ""):
                        rules[i], verdicts[i] = rule, verdict
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), batch.column("path"), pa.array(rules, pa.string()), pa.array(verdicts)],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    hashed = asked.withColumns(
        {"h1s": F.transform("keys", lambda k: F.xxhash64(k)), "h2s": F.transform("keys", lambda k: F.xxhash64(k, F.lit(1)))}
    )
    return hashed.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def _joined(asked: DataFrame, listed: DataFrame) -> DataFrame:
    """The same answer by a shuffled join on distinct addresses, for lists too long to send to every task."""
    places = asked.select("host", "path", "keys").distinct()
    hits = places.select("host", "path", F.explode("keys").alias("key")).join(listed, "key")
    best = hits.groupBy("host", "path").agg(
        F.max(F.when(F.col("list") != "host", F.struct(F.length("key").alias("size"), "key", "list"))).alias("best"),
        F.max(F.col("list") == "host").alias("listed"),
    )
    return asked.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.key").alias("rule"),
        F.coalesce("best.list", F.when(F.col("listed"), "block"), F.lit("allow")).alias("verdict"),
    )


def run_url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    return judge_urls(scan_table(spark, sf_dir, "pages"))
