"""Extract the main text of web pages with a tree-structured graphical model.

Every element of a page is a variable, content or not. The words of its class,
id and role and the look of its text are evidence. Potentials between parent
and child, which depend on the child's tag, carry it through the tree: a
paragraph is what its parent is, a form in an article is not. One sum-product sweep up
and one down give each element's exact marginal. All potentials are counted
on the labelled pages in ``labelled_pages.html``.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textbytes import bounded_batches, only, slices
from marketlens.sources.tables import scan_table

_MARKUP = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_QUOTE_OR_END = re.compile(r"[>\"']")
_ATTRIBUTES = re.compile(r"""(?:^|[\s"'])(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKENS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
#: elements whose content is no text, up to their end tag
_RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title"}
_RAW_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in _RAW}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: a start tag that ends an open element of its own kind
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)


class Node:
    __slots__ = ("tag", "parent", "attributes", "text_size", "link_size")

    def __init__(self, tag: str, parent: int, attributes: str):
        self.tag, self.parent, self.attributes = tag, parent, attributes
        self.text_size = self.link_size = 0


class Scanner:
    """Finds the markup of a page from left to right, so that even broken pages take time in proportion to their length."""

    def __init__(self, page: str):
        self.page, self.at, self.quotes = page, 0, True

    def _tag_end(self, at: int) -> int:
        """Where the tag's last character stands; an end within quotes is none. Quotes that leave a tag without an end
        are not heeded from there on."""
        start = at
        while self.quotes:
            found = _QUOTE_OR_END.search(self.page, at)
            if found and found[0] == ">":
                return found.start()
            at = self.page.find(found[0], found.end()) + 1 if found else 0
            self.quotes = at > 0
        return self.page.find(">", start)

    def next(self) -> tuple[str, str, str, str] | None:
        """The text before the next markup, then '/' for an end tag, the name and the attributes; no name for other markup."""
        found, start = _MARKUP.search(self.page, self.at), self.at
        while found:
            if found[0] == "<!--":
                end = self.page.find("-->", found.end())
                self.at = end + 3 if end >= 0 else len(self.page)
                return self.page[start : found.start()], "", "", ""
            end = self._tag_end(found.end()) if found[2] else self.page.find(">", found.end())
            if end >= 0:
                self.at = end + 1
                return self.page[start : found.start()], found[1] or "", (found[2] or "").lower(), self.page[found.end() : end]
            # nothing but a comment can follow
            at = self.page.find("<!--", found.end())
            found = _MARKUP.search(self.page, at) if at >= 0 else None
        return None


def parse(page: str) -> tuple[list[Node], list[tuple[int, str | None]]]:
    """The block elements of a page, parents first, and its text pieces in page order (None ends a block)."""
    nodes, pieces, open_nodes, links = [Node("html", -1, ""), Node("body", 0, "")], [], [0, 1], 0
    scanner, open_tags = Scanner(page), Counter()

    def text(raw: str) -> None:
        if raw:
            decoded = html.unescape(raw)
            pieces.append((open_nodes[-1], decoded))
            size = len(decoded.strip())
            nodes[open_nodes[-1]].text_size += size
            nodes[open_nodes[-1]].link_size += size if links else 0

    while found := scanner.next():
        before, closing, tag, attributes = found
        text(before)
        if not tag:
            continue
        if tag in _RAW and not closing:
            end = _RAW_ENDS[tag].search(page, scanner.at)
            scanner.at = end.end() if end else len(page)
        elif tag == "br":
            pieces.append((open_nodes[-1], " "))
        elif tag in _INLINE:
            links = max(links + (-1 if closing else 1), 0) if tag == "a" else links
        else:
            pieces.append((open_nodes[-1], None))
            if closing:
                while open_tags[tag]:
                    ended = nodes[open_nodes.pop()].tag
                    open_tags[ended] -= 1
                    if ended == tag:
                        break
            elif tag == "body":
                nodes[1].attributes = nodes[1].attributes or attributes
            elif tag not in _VOID and tag not in ("html", "body", "head"):
                ended = {"p"} if tag in _ENDS_PARAGRAPH else _SIBLINGS.get(tag, ())
                if len(open_nodes) > 2 and nodes[open_nodes[-1]].tag in ended:
                    open_tags[nodes[open_nodes.pop()].tag] -= 1
                nodes.append(Node(tag, open_nodes[-1], attributes))
                open_nodes.append(len(nodes) - 1)
                open_tags[tag] += 1
    text(page[scanner.at :])
    return nodes, pieces


def attributes_of(node: Node) -> dict[str, str]:
    if "=" not in node.attributes:
        return {}
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTES.finditer(node.attributes)}


def evidence(node: Node) -> list[str]:
    """What an element shows of itself, besides its tag."""
    found = attributes_of(node)
    words = {f"word {w}" for key in ("class", "id", "role") for w in _TOKENS.findall(found.get(key, "").lower())}
    out = sorted(words)
    if node.text_size:
        out.append(f"links {min(3, 4 * node.link_size // node.text_size)}")
        out.append(f"size {min(int(math.log2(node.text_size)) // 2, 4)}")
    return out


#: counts given in advance to a child that is what its parent is, and to one that is not
_SAME, _OTHER = 1.0, 0.1


class TreeModel:
    """Evidence weights per feature and, by tag, potentials between parent and child; all are logarithms."""

    def __init__(self, labelled: list[list[tuple[Node, bool]]]):
        seen = defaultdict(lambda: [0.5, 0.5])
        pairs = defaultdict(lambda: [[_SAME, _OTHER], [_OTHER, _SAME]])
        totals = [1.0, 1.0]
        for page in labelled:
            for node, content in page:
                totals[content] += 1
                for feature in evidence(node):
                    seen[feature][content] += 1
                if node.parent >= 0:
                    pairs[node.tag][page[node.parent][1]][content] += 1
        self.weight = {f: math.log(n[1] / totals[1]) - math.log(n[0] / totals[0]) for f, n in seen.items()}
        self.pairs = {tag: [[math.log(n / sum(row)) for n in row] for row in table] for tag, table in pairs.items()}
        share = _OTHER / (_SAME + _OTHER)
        self.unknown = [[math.log(1 - share), math.log(share)], [math.log(share), math.log(1 - share)]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability of content for each element: messages to the root, then back down."""
        own = [[0.0, sum(self.weight.get(f, 0.0) for f in evidence(node))] for node in nodes]
        own[0][1] = -20.0  # the root is never content; the body may be
        up = [(0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            pair = self.pairs.get(nodes[i].tag, self.unknown)
            message = tuple(_log_sum(p[0] + own[i][0], p[1] + own[i][1]) for p in pair)
            up[i] = message
            parent = own[nodes[i].parent]
            parent[0] += message[0]
            parent[1] += message[1]
        belief = own
        for i in range(1, len(nodes)):
            above, pair = belief[nodes[i].parent], self.pairs.get(nodes[i].tag, self.unknown)
            rest = (above[0] - up[i][0], above[1] - up[i][1])
            belief[i] = [own[i][k] + _log_sum(rest[0] + pair[0][k], rest[1] + pair[1][k]) for k in (0, 1)]
        return [1 / (1 + math.exp(max(min(b[0] - b[1], 500), -500))) for b in belief]


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high)) if low - high > -40 else high


def read_labels(pages: str) -> list[list[tuple[Node, bool]]]:
    """Labelled pages, one per ``<html>``: ``data-main`` says yes or no for an element and all within it."""
    out = []
    for page in re.split(r"(?i)(?=<html)", pages)[1:]:
        nodes, _ = parse(page)
        content: list[bool] = []
        for node in nodes:
            label = attributes_of(node).get("data-main")
            content.append(label == "yes" if label else node.parent >= 0 and content[node.parent])
        out.append(list(zip(nodes, content)))
    return out


@lru_cache(maxsize=1)
def trained() -> TreeModel:
    return TreeModel(read_labels(files(__package__).joinpath("labelled_pages.html").read_text("utf-8")))


def main_text(page: str, model: TreeModel) -> str:
    """The text of the elements that are content, one line per block."""
    nodes, pieces = parse(page)
    marginals = model.marginals(nodes)
    lines, block = [], []
    for node, piece in [*pieces, (0, None)]:
        if piece is None:
            line = _SPACE.sub(" ", "".join(block)).strip()
            if line:
                lines.append(line)
            block = []
        elif marginals[node] >= 0.5:
            block.append(piece)
    return "\n".join(lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages`` (page_id, url, html; other columns are ignored).

    Returns page_id, url, ``text`` and its length ``n_chars``, one row per
    input row. A null or empty page, and one without any content, has an empty
    text. The content may stand directly in the body.
    """
    bounded_batches(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trained()
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(page or "", model) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
                )

    found = only(pages, "page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def run_html_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(scan_table(spark, sf_dir, "pages"))
