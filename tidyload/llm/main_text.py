"""Extract the main text of web pages by a minimum cut between content and boilerplate.

Each block of a page has a cost for either label, from a small linear classifier over its place and
its text. Neighbours in page order, and blocks of one parent, pay for different labels. The labelling
with the least total cost is a minimum cut.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidyload.llm.words import slices

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
_HINT = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_SKIPPED = frozenset("script style noscript template svg math iframe object head title select textarea button canvas audio video".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
ul""".split())
_LINES = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())  # these hold one block of text
_CLOSES_P = _BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "li", "dd", "dt"}
_BOILERPLATE = frozenset("nav footer aside form menu dialog search".split())
#: Parts of class names that mark what is not the article.
_BAD = re.compile(r"""ads?|advert\w*|banner|breadcrumbs?|byline|captcha|comments?|consent|cookies?|copyright|disqus|disclaimer
    |footer|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|related|replies
    |reply|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|widget""", re.I | re.X)
_READERS = frozenset("comment comments disqus replies reply respond".split())
#: Parts that say where or how something is shown, not what it is.
_NEUTRAL = frozenset("""area bar block body bottom box button col column container content global group holder inner item items js left link links
    list main outer page panel primary right row secondary section site slot text title top unit user wrap wrapper""".split())
_GOOD = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.I)


class Block(NamedTuple):
    text: str
    parent: int  # number of the element that holds it and its siblings
    content: bool  # inside article, main or an element named as content
    boilerplate: float  # how surely it is inside an element for menus, notices, comments and the like, up to 1
    heading: bool
    linked: float  # part of the text in links


def _unwanted(hint: str) -> float:
    """How surely the names of an element mark boilerplate: half if a name has another subject, as in ``social-history``."""
    most = 0.0
    for name in hint.lower().split():
        parts = [p for p in re.split(r"[\W_]+", name) if p]
        if any(_BAD.fullmatch(p) for p in parts):
            other = any(not _BAD.fullmatch(p) and p not in _NEUTRAL and not p.isdigit() for p in parts)
            most = max(most, 0.5 if other and _READERS.isdisjoint(parts) else 1.0)
    return most


def blocks(html: str) -> list[Block]:
    """Text blocks in page order. Unclosed and stray tags are handled as browsers do in the usual cases."""
    out: list[Block] = []
    stack: list[tuple[str, int, bool, float, bool]] = [("", 0, False, 0.0, False)]  # name, number, content, boilerplate, skipped
    parts: list[str] = []
    number = at = links = linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, _, content, boilerplate, _ = next((e for e in reversed(stack) if e[0] in _BLOCKS), stack[0])
            parent = next((e for e in reversed(stack) if e[0] in _BLOCKS and e[0] not in _LINES), stack[0])[1]
            heading = any(e[0] in ("h1", "h2", "h3", "h4", "h5", "h6") for e in stack)
            out.append(Block(text, parent, content, boilerplate, heading, min(linked / len(text), 1.0)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][4]:
            parts.append(text)
            linked += len(text) if links else 0

    while True:
        tag = _TOKEN.search(html, at)
        add(html[at:tag.start() if tag else len(html)])
        if not tag:
            flush()
            return out
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            add(" ")
        elif name in _VOID and name not in _BLOCKS:
            continue
        elif tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if name in _BLOCKS:
                flush()
            if depth and (name in _BLOCKS or name in _SKIPPED or not any(e[0] in _BLOCKS for e in stack[depth:])):
                del stack[depth:]
            links -= name == "a" and links > 0
        else:
            if name in _BLOCKS:
                flush()
                if name == "hr":
                    continue
                close = "p" if name in _CLOSES_P else name if name in ("li", "td", "th", "tr", "dt", "dd", "option") else ""
                if close:
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] == close:
                            del stack[i:]
                            break
                        if stack[i][0] in _BLOCKS:
                            break
            links += name == "a"
            _, _, content, boilerplate, skipped = stack[-1]
            hint = " ".join(x.strip("\"'") for x in _HINT.findall(tag[3])) if tag[3].strip() else ""
            unwanted = _unwanted(hint) if hint else 0.0
            if name in ("article", "main") or hint and _GOOD.search(hint) and not unwanted:
                content = True
            if name in _BOILERPLATE or name == "header" and not content:
                boilerplate = 1.0
            elif name not in ("body", "html", "article", "main"):
                boilerplate = max(boilerplate, unwanted)
            number += 1
            hidden = name in _SKIPPED or bool(re.search(r"\shidden(?:[\s=]|$)|display:\s*none", tag[3], re.I))
            if name in _RAW:
                end = re.compile(rf"</{name}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif not tag[3].endswith("/") or name in _BLOCKS:
                stack.append((name, number, content, boilerplate, skipped or hidden))


def costs(page: list[Block]) -> list[float]:
    """How much cheaper each block is as content than as boilerplate."""
    framed = any(b.content and not b.boilerplate for b in page)
    return [(5.0 if b.content else -3.0 if framed else 0.5) - 11.0 * b.boilerplate
            - 2.5 * b.linked * (not b.content or b.boilerplate > 0) + min(len(b.text), 400) / 200 + 0.5 * b.heading for b in page]


def label(page: list[Block], near: float = 0.1, siblings: float = 1.0) -> list[bool]:
    """Which blocks are content: the source's side of a minimum cut.

    A block's cost is an edge from the source or to the sink; blocks next to each other are joined by an
    edge of capacity ``near``, and successive blocks of one parent by one of ``siblings``. So a short line
    goes with the paragraphs around it. Blocks from which a search finds no way to the sink are content for
    good and left out of later searches, which keeps the time for long pages in proportion to their length.
    """
    excess = costs(page)
    edges: list[dict[int, float]] = [{} for _ in page]
    last: dict[int, int] = {}
    for i, block in enumerate(page):
        for j, weight in ((i - 1, near), (last.get(block.parent, -1), siblings)):
            if j >= 0:
                edges[i][j] = edges[i].get(j, 0.0) + weight
                edges[j][i] = edges[j].get(i, 0.0) + weight
        last[block.parent] = i
    content = [False] * len(page)
    for source in [i for i, e in enumerate(excess) if e > 0]:
        while excess[source] > 1e-9 and not content[source]:  # augment along the shortest path to a block that still takes flow
            came, queue, sink = {source: source}, deque([source]), -1
            while queue and sink < 0:
                i = queue.popleft()
                for j, left in edges[i].items():
                    if left > 1e-9 and j not in came and not content[j]:
                        came[j] = i
                        if excess[j] < -1e-9:
                            sink = j
                            break
                        queue.append(j)
            if sink < 0:
                for i in came:
                    content[i] = True
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min(excess[source], -excess[sink], *(edges[b][a] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                edges[b][a] -= flow
                edges[a][b] += flow
            excess[source] -= flow
            excess[sink] += flow
    return content


def main_text(html: str | None) -> str:
    """Content blocks of a page, joined by empty lines; white space inside a block is one space."""
    page = blocks(html or "")
    return "\n\n".join(b.text for b, keep in zip(page, label(page)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page; empty text for a null or empty one.

    Each page is read whole, by itself. Plain text without any tag is content.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
