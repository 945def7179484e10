"""Main text of web pages by the containers that a host's pages agree on.

Every page scores its containers by the running text they hold, and widens the
best one to the whole article around it. These vote, by a path of tags and
classes without numbers, on where their host keeps its articles. Each page is
then read again at its host's winning path; where a page lacks that path, its
own best container counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.storage import stored

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^"'<>]|"[^"]*"|'[^']*')*+)>|<[!?/][^<>]*>|</?[a-zA-Z][^<>]*>""", re.S | re.I)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Ids of headings and paragraphs repeat their words, so only classes tell what these are.
_CLASS_ONLY = re.compile(r"""(?<![\w-])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that hold others; only they form paths, so unclosed paragraphs and inline tags do no harm.
_CONTAINERS = frozenset("html body main article section div header footer nav aside form table tbody tr td ul ol dl figure blockquote fieldset dialog details menu center".split())
#: Elements that end the line before and behind them.
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd th thead tfoot caption figcaption pre hr address legend summary option".split())
_BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog fieldset button label input".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner banners breadcrumb breadcrumbs comment comments commentlist consent cookie cookies discussion disqus "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification pagination pager popup promo promoted promotion recommended "
    "related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar topbar widget widgets".split())
_INSIDE_ARTICLES = frozenset(["article", "main"])
#: Words for the head of a page, and those that make it the head of an article.
_HEADS = frozenset(["header", "masthead", "banner"])
_ARTICLE_NAMES = frozenset("article entry post story".split())
#: What a paragraph, list item or inline element may be; a heading's class may well say header.
_LEAF_NAMES = _BOILERPLATE_NAMES - _HEADS
#: Boilerplate that stands around articles, not in them.
_FRAME_NAMES = _HEADS | frozenset("nav navbar navigation menu sidebar topbar toolbar".split())
#: Words that classes add to those of boilerplate: related-posts is boilerplate, related-work is not.
_FILLERS = frozenset(
    "area articles bar block bottom box btn button buttons container content form global group icons inline inner item items label left line link links list main media module outer panel "
    "post posts right row section site small text thread top widget wrap wrapper".split())
#: Inside an article, sections have ids made from their headings; these few name parts of a page all the same.
_TELLING_IDS = frozenset("breadcrumbs comments commentlist disqus navbar respond sidebar".split())
#: Table parts whose closing tag may be left out, with the open ones that each ends.
_ENDED_BY = {"td": ("td",), "tr": ("td", "tr"), "tbody": ("td", "tr", "tbody")}
#: Elements without a closing tag, those whose classes name parts of a program, and those that end whatever their neighbour left open.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CODE = frozenset("pre code kbd samp".split())
_ITEMS = frozenset("li dt dd tr td th".split())


def _names(attrs: str, labels: re.Pattern = _CLASS) -> list[str]:
    return _words(" ".join(a or b or c for a, b, c in labels.findall(attrs))) if "=" in attrs else []


def _words(names: str) -> list[str]:
    return [n for n in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()) if n]


_ID_ONLY = re.compile(r"""(?<![\w-])id\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _telling(attrs: str) -> set[str]:
    """Boilerplate words of an element inside an article, from names that hold no other words but fillers."""
    found: set[str] = set()
    for pattern, known in ((_CLASS_ONLY, _BOILERPLATE_NAMES), (_ID_ONLY, _TELLING_IDS)):
        for value in pattern.findall(attrs) if "=" in attrs else ():
            for name in "".join(value).split():
                words = set(_words(name))
                if words <= known | _FILLERS:
                    found |= words & known
    return found


class _Part:
    """A container on the way: its generalised path, whether it stands in boilerplate, and how many parts of the page's frame it holds."""

    __slots__ = ("tag", "path", "boilerplate", "in_article", "in_text", "order", "is_frame", "frames")

    def __init__(self, tag: str, attrs: str, parent: _Part | None, order: int):
        names = _names(attrs)
        self.tag, self.order = tag, order
        self.path = f"{parent.path}>{tag}" if parent else tag
        if names:
            self.path += "." + ".".join(sorted(set(names)))
        if len(self.path) > 2000:
            # Only equality counts, so a path through thousands of open elements needs no more than a digest.
            self.path = hashlib.sha1(self.path.encode()).hexdigest()
        self.in_article = tag in _INSIDE_ARTICLES or bool(parent and parent.in_article)
        article_head = self.in_article or not _ARTICLE_NAMES.isdisjoint(names)
        page_header = tag == "header" and not article_head
        self.in_text = article_head or bool(parent and parent.in_text)
        own = _telling(attrs) if parent and parent.in_text else _BOILERPLATE_NAMES.intersection(names)
        telling = set() if tag in ("html", "body", *_INSIDE_ARTICLES) else own - (_HEADS if article_head else set())
        self.boilerplate = bool(parent and parent.boilerplate) or tag in _BOILERPLATE_TAGS or page_header or bool(telling)
        self.is_frame, self.frames = tag == "nav" or page_header or not _FRAME_NAMES.isdisjoint(telling), 0


class _Block(NamedTuple):
    """A line of text with the containers around it, how much of it is link text, and the element that holds it."""

    around: list[_Part]
    line: str
    linked: int
    tag: str


class _Skipped:
    """A boilerplate element inside a container, such as a paragraph or a span, whose text is left out until it ends."""

    __slots__ = ("tag", "block", "depth", "inner")

    def __init__(self, tag: str, block: str, depth: int):
        self.tag, self.block, self.depth, self.inner = tag, block, depth, 0

    @staticmethod
    def starts(tag: str, attrs: str) -> bool:
        if tag in _CONTAINERS or tag in _VOID or attrs.endswith("/"):
            return False
        return tag in _BOILERPLATE_TAGS or bool(attrs) and not _LEAF_NAMES.isdisjoint(_telling(attrs))

    def ends(self, tag: str, close: bool, depth: int) -> bool:
        """Whether this tag ends it, be it that closing tags are left out."""
        if depth != self.depth:
            return False
        if tag in _ITEMS or not close and tag in _BLOCKS and "p" in (self.tag, self.block):
            return True
        if tag == self.tag:
            self.inner += -1 if close else 1
        return self.inner < 0 or close and tag == self.block


def blocks(html: str) -> Iterator[_Block]:
    """Every block of text outside boilerplate."""
    stack: list[_Part] = []
    leaf, code, skipped = "", False, None
    text, at, in_link, linked, order = [], 0, False, 0, 0

    def add(piece: str) -> None:
        nonlocal linked
        if skipped:
            return
        text.append(piece)
        if in_link:
            linked += len(piece)

    def flush() -> _Block | None:
        nonlocal text, linked
        line = " ".join(unescape("".join(text)).split()) if text else ""
        out = _Block(list(stack), line, linked, leaf) if line and not (stack and stack[-1].boilerplate) else None
        text, linked = [], 0
        return out

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if skipped and tag and skipped.ends(tag, bool(m["close"]), len(stack)):
            skipped = None
        if tag == "a":
            in_link = not m["close"]
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCKS:
            if block := flush():
                yield block
            leaf = "" if m["close"] or tag in _CONTAINERS else tag
            if tag in _CONTAINERS:
                if not m["close"]:
                    while stack and stack[-1].tag in _ENDED_BY.get(tag, ()):
                        stack.pop()
                    order += 1
                    part = _Part(tag, m["attrs"], stack[-1] if stack else None, order)
                    if part.is_frame:
                        for p in stack:
                            p.frames += 1
                    stack.append(part)
                elif any(p.tag == tag for p in stack):
                    while stack.pop().tag != tag:
                        pass
                    if skipped and len(stack) < skipped.depth:
                        skipped = None
        if tag in _CODE or tag in _CONTAINERS:
            code = tag in _CODE and not m["close"]
        elif tag and not m["close"] and not skipped and not code and _Skipped.starts(tag, m["attrs"]):
            skipped = _Skipped(tag, "" if tag == leaf else leaf, len(stack))
    add(html[at:])
    if block := flush():
        yield block


def _whole_article(found: list[_Block], core: _Part) -> _Part:
    """The container of the whole article whose text ``core`` holds most of.

    An article or main element around it counts whole. Beyond, a container is
    taken if it adds more running text than links and no part of the page's
    frame, or if it adds the headline that is missing so far.
    """
    chain = next(b.around for b in found if core in b.around)
    at = chain.index(core)
    at = next((i for i, p in enumerate(chain[:at]) if p.tag in _INSIDE_ARTICLES), at)
    beside: list[list[_Block]] = [[] for _ in range(at)]
    headed = False
    for b in found:
        shared = next((i for i, (p, q) in enumerate(zip(b.around, chain)) if p is not q), min(len(b.around), len(chain)))
        if shared > at:
            headed = headed or b.tag == "h1"
        elif shared:
            beside[shared - 1].append(b)
    running, headline = 0, False
    for i in range(at - 1, -1, -1):
        for b in beside[i]:
            # Neighbours at the same path are read with it anyway.
            if len(b.around) <= at or b.around[at].path != chain[at].path:
                running += len(b.line) - 2 * b.linked
                headline = headline or b.tag == "h1" and len(b.line) > 2 * b.linked
        if headline and not headed or running > 0 and chain[i].frames == chain[at].frames:
            at, headed, running, headline = i, headed or headline, 0, False
    return chain[at]


def best_path(found: list[_Block]) -> tuple[str, float]:
    """The path of the article around the container with the best score, and that score.

    A block's running text counts in full for the container around it and by
    shrinking shares for those further out; an article or main element counts double.
    """
    scores: dict[int, float] = {}
    parts: dict[int, _Part] = {}
    for around, line, linked, _ in found:
        worth = max(0, len(line) - 2 * linked)
        for depth, part in enumerate(reversed(around)):
            parts[part.order] = part
            scores[part.order] = scores.get(part.order, 0) + worth * 0.75 ** depth * (2 if part.tag in _INSIDE_ARTICLES else 1)
    if not scores:
        return "", 0.0
    top = max(scores, key=lambda k: (scores[k], -k))
    return _whole_article(found, parts[top]).path, scores[top]


def text_at(found: list[_Block], path: str | None) -> str:
    """The lines of all containers at ``path``, or at the page's own best path where it has none there."""
    lines = [line for around, line, _, _ in found if path and any(p.path == path for p in around)]
    if not lines:
        path, _ = best_path(found)
        lines = [line for around, line, _, _ in found if not around or any(p.path == path for p in around)] if path else [line for _, line, _, _ in found]
    return "\n".join(lines)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        votes = [best_path(list(blocks(h or ""))) for h in b.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array([p for p, _ in votes], pa.string()), pa.array([s for _, s in votes], pa.float64())], names=["host", "path", "score"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, 500):
            part = b.slice(at, 500)
            html, path = part.column("html").to_pylist(), part.column("path").to_pylist()
            texts = pa.array([text_at(list(blocks(h or "")), p) for h, p in zip(html, path)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of every page (``page_id, url, html``), one line per block.

    Adverts, notices, forms and the like are left out, whichever element holds them.
    Character references are decoded and white space inside a block is one
    space. A page without text, or null, gives an empty text; pages without a
    host share one vote. Equal votes go to the path first in order.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    votes = rows.select("host", "html").mapInArrow(_votes, "host string, path string, score double").filter("path <> ''")
    tally = votes.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(F.log1p("score")).alias("weight"))
    winners = stored(tally.groupBy("host").agg(F.min(F.struct(-F.round("weight", 3), "path"))["path"].alias("path")), "host-paths")
    read = rows.join(winners, "host", "left").select("page_id", "url", "html", "path")
    kind = dict(pages.dtypes)
    return read.mapInArrow(_texts, f"page_id {kind['page_id']}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
