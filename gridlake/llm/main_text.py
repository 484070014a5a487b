"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root.  Over a page, each path's
text length and punctuation per block are added up, smoothed with the
neighbouring paths, fused, and held against the page's own threshold.  The
smallest element that holds the chosen paths is the article; what its markup
names as a menu, notice, advert, form or comment is left out.  A class, id or
role only names such a part if the page's main body of text lies elsewhere:
wrappers around an article often mention a sidebar or header, too.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|</?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|</?[a-zA-Z][^>]*>|[^<]+|<", re.S)
# What is left to tell apart once no tag can end any more.
_REST = re.compile(r"<!--.*|[^<]+|<", re.S)
_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，]")

# Elements that stand alone, and those whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
# Elements that begin a new block of text.
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split())
# Elements that are never part of an article's text.
ASIDE = frozenset(
    "aside button datalist dialog fieldset footer form head iframe input label menu nav noscript object script select "
    "style svg template textarea title".split())
# Words in class, id or role that name such parts.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer form header login menu modal nav navbar navigation newsletter notice "
    "notification pagination popup promo promoted promotion related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split())
# Those of them that can name a part with more text than the article itself.
TALK_WORDS = frozenset("comment comments disqus replies reply respond".split())
# Such a part wraps the article if it holds the main heading, or less than this share of the text lies outside.
MIN_OUTSIDE = 0.02
# Opening one of these closes an open one of the same group, up to the element that holds them.
_SIBLINGS = ({"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"}, {"option"})
_HOLDERS = frozenset("ul ol dl table tr tbody thead tfoot select menu".split())
# Elements nested deeper than this are taken for siblings, as browsers do.
MAX_DEPTH = 500
# A path counts as content from this share of the page's best fused score on.
MIN_SHARE = 0.25


class _Path:
    """A tag path; elements with the same path share it."""

    __slots__ = ("below",)

    def __init__(self):
        self.below: dict[str, _Path] = {}

    def to(self, tag: str) -> "_Path":
        if tag not in self.below:
            self.below[tag] = _Path()
        return self.below[tag]


class _Element:
    __slots__ = ("tag", "path", "parent", "aside", "words", "link", "depth", "in_article")

    def __init__(self, tag: str, parent: "_Element | None", aside: bool = False, words: frozenset[str] = frozenset()):
        self.tag, self.parent = tag, parent
        self.path = parent.path.to(tag) if parent else _Path()
        self.aside = aside or bool(parent and parent.aside)
        self.words = words
        self.link = tag == "a" or bool(parent and parent.link)
        self.depth = parent.depth + 1 if parent else 0
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)


def _from_the_root(elements: Iterable[_Element]) -> list[_Element]:
    """These elements and all that hold them, each once and after its parent."""
    found: dict[int, _Element] = {}
    for element in elements:
        while element and id(element) not in found:
            found[id(element)] = element
            element = element.parent
    return sorted(found.values(), key=lambda e: e.depth)


def _is_aside(tag: str, parent: _Element) -> bool:
    return tag in ASIDE or tag == "header" and not parent.in_article


def _aside_words(tag: str, markup: str, parent: _Element) -> frozenset[str]:
    """The words in an element's markup that may name it as no part of the article."""
    if tag in ("html", "body", "article", "main", "header"):
        return frozenset()
    words = {w for hint in _HINT.findall(markup) for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", hint).lower())}
    return frozenset(words & ASIDE_WORDS - ({"header"} if parent.in_article else set()))


def _without_named_asides(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """Blocks outside the elements that are named as asides and don't hold the main body of text.

    Elements of one path and name count together, as an article can be spread over many of them.
    Where some text is marked up as the article, no element apart from it holds the main body.
    """
    for talk in (True, False):
        held: dict[tuple, int] = defaultdict(int)
        titled: set[tuple] = set()
        marked: set[tuple] = set()
        # The named elements around each element, and whether it is in a main heading.
        around: dict[int, tuple[frozenset, bool]] = {id(None): (frozenset(), False)}
        for element in _from_the_root(element for element, _, _ in blocks):
            own, title = around[id(element.parent)]
            if element.words and bool(element.words & TALK_WORDS) == talk:
                own = own | {(element.path, element.words)}
            around[id(element)] = own, title or element.tag == "h1"
        total, has_article = 0, any(element.in_article for element, _, _ in blocks)
        for element, text, linked in blocks:
            own, title = around[id(element)]
            size = len(text) - min(linked, len(text))
            for key in own:
                held[key] += size
            titled |= own if title and talk else set()
            marked |= own if element.in_article or not has_article else set()
            total += size
        most = (1 - MIN_OUTSIDE if talk else 0.5) * total
        fine = {key for key in marked if held[key] > most or key in titled}
        blocks = [b for b in blocks if around[id(b[0])][0] <= fine]
    return blocks


def _blocks(page: str) -> list[tuple[_Element, str, int]]:
    """Blocks of text in page order: their element, text, and characters inside links."""
    root = top = _Element("", None)
    out: list[tuple[_Element, str, int]] = []
    parts: list[str] = []
    owner, linked, blank = top, 0, True

    def flush() -> None:
        nonlocal parts, linked, blank
        text = " ".join("".join(parts).split())
        if text:
            out.append((owner, text, linked))
        parts, linked, blank = [], 0, True

    at, last = 0, page.rfind(">")
    while match := (_TOKEN if at <= last else _REST).match(page, at):
        token, at = match[0], match.end()
        name = _NAME.match(token) if token[0] == "<" else None
        if not name:
            if token[0] == "<" and len(token) > 1:
                continue
            text = html.unescape(token)
            if not parts or blank and text.strip():
                owner = top
            parts.append(text)
            blank = blank and not text.strip()
            linked += len(text) if top.link else 0
            continue
        tag = name[1].lower()
        if tag == "br":
            parts.append(" ")
        elif token[1] == "/":
            found = top
            while found.parent and found.tag != tag:
                found = found.parent
            if tag in BLOCK:
                flush()
            if found.parent and (tag in BLOCK or all(x.tag not in BLOCK for x in _between(top, found))):
                top = found.parent
        elif tag in VOID:
            if tag in BLOCK:
                flush()
        else:
            if tag in BLOCK:
                flush()
                top = _close(top, tag)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif not token.endswith("/>") or tag in BLOCK:
                holder = top if top.depth < MAX_DEPTH else top.parent
                top = _Element(tag, holder, _is_aside(tag, holder), _aside_words(tag, token, holder))
    flush()
    return out


def _between(top: _Element, end: _Element):
    while top is not end:
        yield top
        top = top.parent


def _close(top: _Element, tag: str) -> _Element:
    """The element that a new block belongs to, once those it ends are closed."""
    group = next((g for g in _SIBLINGS if tag in g), {"p"})
    found = top
    while found.parent and found.tag not in group:
        if found.tag in _HOLDERS or found.tag in BLOCK and group == {"p"}:
            return top
        found = found.parent
    return found.parent or top


def extract(page: str | None) -> str:
    """The article's blocks of text, one to a line; empty if there are none."""
    blocks = _without_named_asides([b for b in _blocks(page or "") if not b[0].aside])
    if not blocks:
        return ""
    totals: dict[_Path, list[float]] = defaultdict(lambda: [0, 0, 0])
    order: list[_Path] = []
    for element, text, linked in blocks:
        total = totals[element.path]
        total[0] += len(text) - min(linked, len(text))
        total[1] += len(_PUNCTUATION.findall(text)) * (linked < len(text) / 2)
        total[2] += 1
        if not order or order[-1] != element.path:
            order.append(element.path)
    ratio = {p: (length / n, marks / n) for p, (length, marks, n) in totals.items()}
    fused: dict[_Path, float] = defaultdict(float)
    for k, path in enumerate(order):
        near = [ratio[order[j]] for j in (k - 1, k, k, k + 1) if 0 <= j < len(order)]
        length, marks = (sum(r[i] for r in near) / len(near) for i in (0, 1))
        fused[path] = max(fused[path], (length * (1 + marks)) ** 0.5 * (ratio[path][0] > 0))
    limit = MIN_SHARE * max(fused.values())
    content = [b for b in blocks if fused[b[0].path] >= limit]
    article = _smallest_holder(content or blocks)
    inside = {id(article)}
    for element in _from_the_root(element for element, _, _ in blocks):
        if id(element.parent) in inside:
            inside.add(id(element))
    # Headings and lists made of links belong to an article; on a page where nothing sets it apart, they are menus.
    whole = article.tag not in ("", "html", "body")
    return "\n".join(text for element, text, linked in blocks
                     if id(element) in inside and (whole or fused[element.path] >= limit or linked < len(text) / 2))


def _smallest_holder(blocks: list[tuple[_Element, str, int]]) -> _Element:
    """The deepest element that can hold other blocks and has nearly all of these blocks' text."""
    held: dict[int, int] = defaultdict(int)
    for element, text, _ in blocks:
        held[id(element)] += len(text)
    seen = _from_the_root(element for element, _, _ in blocks)
    for element in reversed(seen):
        held[id(element.parent)] += held[id(element)]
    most = held[id(None)]
    holders = [e for e in seen if held[id(e)] >= 0.6 * most and (
        e.tag in ("", "article", "main", "section", "div", "body", "html", "td", "center"))]
    named = [e for e in holders if e.tag in ("article", "main")]
    return min(named, key=lambda e: e.depth) if named else max(holders, key=lambda e: e.depth)


def main_text(page: Column) -> Column:
    """The main text of an html page; empty if the page is null or has none.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow each other in page order, one to a line.
    """
    def read(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract, pages.to_pylist()), pa.string())

    return F.arrow_udf(read, "string").asNondeterministic()(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return pages.select("page_id", "url", main_text(pages["html"]).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
