"""Main text of invented pages that the model was not trained on, and of all given pages by their article element."""

import html
import re
import time

from marketlens.llm.html_text import extract_text, main_text, run_html_text, trained

PAGE = """<!DOCTYPE html><html><head><title>x</title><style>p{}</style><script>if (a<b) "</p>"</script></head><body>
<header><h1>Site name</h1></header><div class="top-menu"><ul><li><a href=/>Home</a></ul></div>
<div class='cookie-consent notice'><p>This made-up site uses cookies.</p></div>
<article><h1>Bees &amp; wasps</h1><p>Bees   make\n honey,<br>wasps&nbsp;do <b>not</b>.<p>Both can sting.
<ul><li>One<li>Two</ul><form><p>Rate this</p></form></article>
<section class="comments"><div class="comment"><p>I am afraid of wasps, and I always was.</p></div></section>
<aside><p>Buy honey here</p></aside><footer>&copy; Hive</footer></body></html>"""


def test_invented_page_and_odd_pages(spark):
    assert main_text(PAGE, trained()) == "Bees & wasps\nBees make honey, wasps do not.\nBoth can sting.\nOne\nTwo"
    odd = [None, "", "<", "plain", "<article>", "<article><p>&#0; a &lt;b&gt; &bogus; </article", "<div>" * 3000 + "x", "</p></div><article><p>y</article>"]
    pages = spark.createDataFrame([(i, f"u{i}", h, 0) for i, h in enumerate(odd)], "page_id long, url string, html string, text int")
    out = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert len(out) == len(odd) and out[0] == out[1] == out[4] == "" and out[3] == "plain" and out[7] == "y" and "<b>" in out[5]
    assert extract_text(pages.limit(0)).count() == 0


def test_text_directly_in_the_body_or_an_unnamed_div():
    # made-up pages
    long = "The lighthouse stands on a rock far from the shore, and its keeper rows to the village once a week for bread."
    pages = {
        f"<body><h1>Light</h1><p>{long}</p></body>": f"Light\n{long}",
        f"{long}<br>Visitors are welcome.": f"{long} Visitors are welcome.",
        f"<html><body><nav><a href=x>Home</a></nav><h2>Light</h2><p>{long}</p><div class=ad>Buy tea</div><footer>Imprint</footer></body></html>": f"Light\n{long}",
        f"<body><div><a href=x>Home</a></div><div><h1>Light</h1><p>{long}</p></div></body>": f"Light\n{long}",
        "<body><nav><a href=x>Home</a></nav><div class=ad>Buy tea</div><footer>Imprint</footer></body>": "",
    }
    assert {page: main_text(page, trained()) for page in pages} == pages


def test_all_given_pages(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in run_html_text(spark, sf001).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", article.replace("<br>", " "))
        lines = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in blocks]
        assert r.text == "\n".join(line for line in lines if line), r.page_id
        assert r.n_chars == len(r.text)


def test_long_broken_pages_take_time_in_proportion():
    # megabytes of tags without an end, end tags of nothing, open elements and quotes; each took minutes to hours when every tag was searched for anew
    start = time.monotonic()
    for page in ("a <b " * 600_000, "<div>" * 60_000 + "</span2>" * 60_000, "<p '\">" * 300_000, '<b "' * 500_001 + ">", "<!-- x" * 300_000, "<i '>\"" * 200_000):
        main_text(page + "<p>end", trained())
    assert time.monotonic() - start < 60
