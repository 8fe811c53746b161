"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read as blocks of text with the elements around them.  A linear
classifier scores each block from its elements, their class names, the share of
link text and the length: a positive score is the cost of calling the block
boilerplate, a negative one the cost of calling it content.  Edges between
neighbouring blocks, stronger inside the same element, are the cost of a change
of label.  The minimum cut is the cheapest labelling of the whole page, so that
a short line inside an article stays with it and a long one inside a menu goes.

Class names can mislead: a wrapper around the whole page may be named after its
sidebar.  An article inside one such wrapper is therefore judged afresh if the
page has no longer content elsewhere, and the element ``main`` always is.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.batches import in_batches, rows_of

_UNSEEN = "script style noscript template svg math iframe object canvas audio video title textarea select datalist"
# Attributes end before the next tag, so that a "<" that begins none costs no
# search through the rest of the page.
_INSIDE = r"""(?:[^<>"']|"[^"]*"|'[^']*')*"""
# Elements whose content is no text of the page, in one piece up to their end tag.
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(_UNSEEN.split())})\b{_INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*)({_INSIDE})>|<[!?/][^<>]*>", re.I | re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden|itemprop)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_BOILERPLATE_TAGS = frozenset("nav footer aside form button menu dialog fieldset".split())
_BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
_BOILERPLATE_NAMES = frozenset((
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice notices notification alert popup modal overlay paywall "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip "
    "footer masthead topbar sidebar side rail aside widget widgets copyright legal disclaimer "
    "comment comments commentlist reply replies respond discussion disqus responses feedback reviews "
    "share sharing social follow related recommended recommendations trending popular more "
    "newsletter subscribe subscription signup login register search form tags").split())
_CONTENT_NAMES = frozenset("article articlebody post entry story content main body text maincontent".split())
# Names of places that hold articles of their own beside the main text.
_OTHER_TEXTS = frozenset((
    "comment comments commentlist reply replies respond discussion disqus responses feedback reviews "
    "related recommended recommendations trending popular more ad ads advert adverts advertisement advertising sponsor sponsored promo promotion").split())
# Class names about the layout of a page that only mention a part of it, such
# as has-sidebar and content-sidebar-wrap.
_LAYOUT = re.compile(r"(?:has|with|without|no)-.+|(?:.+-)?(?:content|main)-(?:(?:left|right)-)?(?:sidebar|side|rail|aside)-(?:wrap|wrapper|container|layout|grid|row)")


@dataclass
class _Element:
    tag: str
    score: float
    in_article: bool
    hidden: bool
    number: int
    place: int = 0
    """Its place in the stack of open elements."""
    holder: _Element | None = None
    """The nearest element around it that isn't inline."""
    doubt: int = 0
    """Number of the only ancestor, if there is just one, whose name alone speaks
    against the text; 0 for none."""
    rescued: int = 0
    """That ancestor's number, once an article inside is judged afresh."""


@dataclass
class Block:
    """Text of one block with its score and the element that holds it."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    element: _Element | None = None
    text: str = ""
    score: float = 0.0


def _open(tag: str, attributes: str, parent: _Element, number: int) -> _Element:
    """An element with the evidence of its ancestors and its own."""
    score, hidden = parent.score, parent.hidden
    values = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
    named = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", " ".join(values.get(k, "") for k in ("class", "id"))).lower()
    names = {n for whole in named.split() if not _LAYOUT.fullmatch(re.sub(r"[^a-z]+", "-", whole)) for n in re.split(r"[^a-z]+", whole)}
    is_main = tag == "main" or values.get("role") == "main"
    is_article = is_main or tag == "article" or values.get("role") == "article"
    in_article = parent.in_article or is_article
    doubt, rescued = parent.doubt, parent.rescued
    content_name = values.get("itemprop") == "articleBody" or any(len(p := re.split(r"[^a-z]+", n)) > 1 and _CONTENT_NAMES.issuperset(p) for n in named.split())
    if score < 0 and (is_main or doubt and (is_article or content_name)) and not names & _BOILERPLATE_NAMES and tag not in _BOILERPLATE_TAGS:
        score, doubt, rescued = 3, 0, 0 if is_main else doubt
    elif tag in _BOILERPLATE_TAGS or values.get("role") in _BOILERPLATE_ROLES or (tag == "header" and not parent.in_article):
        # A form can span the whole page.
        doubt = number if tag == "form" and score >= 0 else 0
        score = min(score, 0) - 8
    elif names & _BOILERPLATE_NAMES and tag not in ("html", "body", "main") and not (tag == "article" and not parent.in_article):
        doubt = number if score >= 0 and not names & _OTHER_TEXTS else 0
        score = min(score, 0) - 8
    elif score >= 0 and (in_article and not parent.in_article or names & _CONTENT_NAMES or values.get("itemprop") == "articleBody"):
        score = min(score + 3, 5)
    if "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", values.get("style", "")):
        hidden = True
    return _Element(tag, score, in_article, hidden, number, parent.place + 1, parent if parent.tag not in _INLINE else parent.holder, doubt, rescued)


def blocks_of(page: str) -> list[Block]:
    """Visible blocks of text in page order, scored by the classifier."""
    root = _Element("", 0.0, False, False, 0)
    stack, blocks, block, at, number = [root], [], Block(), 0, 0
    opened = Counter({"": 1})

    def end():
        nonlocal block
        if block.parts:
            blocks.append(block)
        block = Block()

    def add(text: str):
        if text and not stack[-1].hidden:
            block.parts.append(text)
            if text.strip():
                block.element = block.element or (stack[-1].holder if stack[-1].tag in _INLINE else stack[-1])
                if stack[-1].score < block.element.score:
                    block.element = stack[-1]
                block.linked += len(text) if opened["a"] else 0

    for match in _TAG.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if match[2]:
            if opened[tag]:
                while stack[-1].tag != tag:
                    opened[stack.pop().tag] -= 1
                opened[stack.pop().tag] -= 1
            if tag not in _INLINE:
                end()
            continue
        if tag == "br":
            add(" ")
            continue
        if tag not in _INLINE:
            end()
            ends = _ENDS_SAME.get(tag, {"p"} if tag in _ENDS_PARAGRAPH else ())
            outer = stack[-1].holder if stack[-1].tag in _INLINE else stack[-1]
            while outer.tag in ("td", "th") and outer.tag not in ends:
                outer = outer.holder
            if outer.tag in ends:
                opened.subtract(e.tag for e in stack[outer.place :])
                del stack[outer.place :]
        if tag not in _EMPTY:
            number += 1
            stack.append(_open(tag, match[4], stack[-1], number))
            opened[tag] += 1
    add(page[at:])
    end()
    found = []
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
        if block.text:
            length = len(block.text)
            prose = 1.0 if length >= 80 else 0.5 if block.text[-1] in ".!?:;\"'”»…" or block.element.tag in ("h1", "h2", "h3") else -0.5
            block.score = block.element.score + prose - 3 * min(1.0, block.linked / length)
            found.append(block)
    prose = Counter()
    for block in found:
        if block.score > 0:
            prose[block.element.rescued] += len(block.text) - block.linked
    longest = max(prose.values(), default=0)
    for block in found:
        if block.element.rescued and prose[block.element.rescued] < longest:
            block.score -= 11
    return found


def least_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of the least cost: True for the side of positive scores.

    Sends flow from each positive node to the nearest negative ones until the
    edges between them are full; what then still has flow left, and all it
    reaches, is the positive side.
    """
    if min(scores, default=0) >= 0 or max(scores) <= 0:
        return [s > 0 for s in scores]
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    left, chosen = list(scores), [False] * len(scores)
    for source, score in enumerate(scores):
        while score > 0 and left[source] > 1e-9 and not chosen[source]:
            came, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 1e-9 and b not in came and not chosen[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            sink = b
                            break
                        queue.append(b)
            if sink is None:
                for a in came:
                    chosen[a] = True
                break
            path, b = [], sink
            while b != source:
                path.append((came[b], b))
                b = came[b]
            flow = min(left[source], -left[sink], *(room[a][b] for a, b in path))
            left[source] -= flow
            left[sink] += flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return chosen


def main_text(page: str | None) -> str:
    """Content blocks of a page, joined by single spaces."""
    blocks = blocks_of(page or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 0.4))
        if (sibling := last.get(block.element.number)) is not None:
            edges.append((sibling, i, 0.6))
        last[block.element.number] = i
    kept = least_cut([b.score for b in blocks], edges)
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, *, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in the column ``name``,
    which replaces one of that name.  NULL and empty pages and pages without
    content give an empty text."""

    @F.pandas_udf("string")
    def extract(pages):
        return pages.map(main_text)

    return pages.withColumn(name, extract(F.coalesce(F.col(html_col), F.lit(""))))
