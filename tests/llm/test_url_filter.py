"""Address rules against a plain loop over the rules, and the cascade against set membership."""

import numpy as np
import pytest

from marketlens.llm.url_filter import ALLOW_RULES, BLOCK_RULES, HOST_HINTS, HOST_MARKS, build_cascade, judge_urls, run_url_filter

URLS = [
    None, "", "no scheme.org/x", "http://", "http://Example.ORG/en/12?x", "https://a.b.example.org/es/", "http://x.com/de", "http://x.com/de/",
    "http://x.com/fr/a://b.org/", "http://m.adult-x.example.net/en/", "http://spam-farm.example.org/q", "http://spam-farm.example.org", "ftp://notexample.org?x/en/1",
    "http://org/en", "http://a..org/\n/x", "http://\u00dcber.ORG/", "http://x.org#/en/1",
    "http://casino-win.example.com/a", "http://m.casino-win.example.net/a", "http://www.ads-track.example.com/en/", "http://adsorb.example.com/a", "http://x.free-bets",
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [
        (len(rule), rule, verdict)
        for verdict, rules in (("allow", ALLOW_RULES), ("block", BLOCK_RULES))
        for rule in rules
        for h, p in [(rule[: rule.index("/")], rule[rule.index("/") :])]
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    words = [set(label.split("-")) for label in host.split(".")[:-1]]
    listed = any(w & set(HOST_MARKS) or len(w & set(HOST_HINTS)) > 1 for w in words)
    _, rule, verdict = max(fits, default=(0, None, "block" if listed else "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_odd_addresses(spark, max_bytes):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(URLS)], "page_id long, url string, keys string, host int")
    rows = judge_urls(pages, max_bytes=max_bytes).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected(URLS[r.page_id])
    assert judge_urls(pages.limit(0)).count() == 0


def test_hosts_are_blocked_under_any_ending(spark):
    hosts = [f"{name}.example.{end}" for name in ("m.casino-win", "ads-track", "www.spam-farm", "adult-x", "harbour") for end in ("com", "net")]
    pages = spark.createDataFrame([(i, f"http://{h}/a") for i, h in enumerate(hosts)], "page_id long, url string")
    assert {r.host for r in judge_urls(pages).collect() if r.verdict == "block"} == set(hosts[:-2])
    given = spark.createDataFrame([("harbour.example.com",)], "key string")
    assert [r.host for r in judge_urls(pages, blocked_hosts=given).collect() if r.verdict == "block"] == ["harbour.example.com"]


def test_harmless_hosts_with_marked_words_are_allowed(spark):
    hosts = ["www.visitandorra.ad", "www.ad.nl", "adult-education.gov.uk", "x.com", "free-tibet.example", "sex-education.school", "ads-track.ad"]
    pages = spark.createDataFrame([(i, f"http://{h}/a") for i, h in enumerate(hosts)], "page_id long, url string")
    assert [r.host for r in judge_urls(pages).collect() if r.verdict == "block"] == ["ads-track.ad"]


def test_all_pages(spark, odd):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()}
    rows = run_url_filter(spark, odd).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected(urls[r.page_id])


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30000).selectExpr("xxhash64(id) AS h1", "xxhash64(id, 1) AS h2")
    listed = spark.range(0, 40000, 7).selectExpr("xxhash64(id) AS h1", "xxhash64(id, 1) AS h2")
    cascade = build_cascade(universe, listed)
    assert len(cascade.levels) > 2
    keys = universe.toPandas()
    wanted = set(map(tuple, listed.toPandas().to_numpy().tolist()))
    assert np.array_equal(cascade.contains(keys.h1.to_numpy(), keys.h2.to_numpy()), [tuple(k) in wanted for k in keys.to_numpy().tolist()])
