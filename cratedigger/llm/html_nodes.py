"""Block elements of an HTML page with their texts and the features that tell main text from the rest."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from html import unescape

# Elements that hold no markup: all up to their end tag, or to the end of the page, is theirs and never text of the page.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in ("script", "style", "textarea", "title", "iframe")}
# Elements in which a tag can close itself and nothing is raw. A block element ends them, as a missing end tag would.
FOREIGN = frozenset(("svg", "math"))
FOREIGN_END = re.compile(r"</(?:svg|math)(?=[\s/>])", re.I)
# Inline elements that stand apart from the words around them.
APART = frozenset(("br", "button", "option", "select", "text"))
BLOCKS = frozenset((
    "html", "head", "body", "address", "article", "aside", "blockquote", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li",
    "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"))
EMPTY = frozenset(("hr",))
# Elements whose start ends an open element of the group, unless one of its owners was opened since.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
OWNERS = frozenset(("ul", "ol", "menu", "dl", "table", "tbody", "thead", "tfoot"))
# Words in class, id and role attributes that go with parts around the main text, and with the main text.
AROUND = frozenset((
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "byline", "comment", "comments", "consent",
    "cookie", "cookies", "copyright", "discussion", "disqus", "footer", "form", "gdpr", "header", "legal", "login", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "recommended", "related", "reply", "replies",
    "respond", "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "tags", "toolbar", "topbar", "widget"))
INSIDE = frozenset(("article", "body", "content", "entry", "main", "post", "prose", "story", "text"))
PART_TAGS = ("nav", "header", "footer", "aside", "form", "dialog", "menu")

# A tag ends at the first ">" outside a quoted value. Only a quote right after "=" opens a value, and one without an end is a sign like
# any other. Nothing is read twice: a tag that is still open at the end of the page takes the rest with it.
ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+)*+"""
PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<rest>{ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements below this depth belong to the last one above it, as in browsers.
DEEPEST = 512


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    around: int
    inside: int
    texts: list[tuple[int, str]] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    stops: int = 0
    blocks: int = 0
    children: int = 0
    before: int = 0


def parse(html: str) -> list[Node]:
    """The block elements of the page in order of their starts, each with its own runs of text, white space made single.

    Inline elements only carry text. Missing and surplus end tags are taken as browsers take them, roughly.
    """
    nodes = [Node("html", -1, 0, 0, 0)]
    open_nodes, pieces, linked, in_link, foreign, order, at, seen = [0], [], 0, False, False, 0, 0, 0

    def flush() -> None:
        nonlocal pieces, linked, order, seen
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            node = nodes[open_nodes[-1]]
            node.texts.append((order, text))
            node.chars += len(text)
            node.linked += min(linked, len(text))
            node.stops += sum(map(text.count, ".,;:!?"))
            node.blocks += 1
            order, seen = order + 1, seen + len(text)
        pieces, linked = [], 0

    def text_to(end: int) -> None:
        nonlocal linked
        if end > at:
            pieces.append(html[at:end])
            linked += (end - at) * in_link

    ahead: dict[re.Pattern, re.Match | None] = {}

    def following(pattern: re.Pattern) -> re.Match | None:
        """The next match from here on; the page is searched once for each match."""
        if pattern not in ahead or ahead[pattern] and ahead[pattern].start() < at:
            ahead[pattern] = pattern.search(html, at)
        return ahead[pattern]

    while found := PIECE.search(html, at):
        text_to(found.start())
        at = found.end()
        name = (found["name"] or "").lower()
        if name == "a":
            in_link = not found["close"]
        elif name in APART:
            pieces.append(" ")
        elif name in FOREIGN:
            foreign = not found["close"] and not found["rest"].endswith("/")
        elif name in RAW and not found["close"] and not (foreign and found["rest"].endswith("/")):
            outer = following(FOREIGN_END) if foreign else None
            stop = outer.start() if outer else len(html)
            end = following(RAW[name])
            end = end if end and end.end() <= stop else None
            if end or outer or not foreign:
                at = end.end() if end else stop
        elif name in BLOCKS:
            flush()
            foreign = False
            if found["close"]:
                same = next((i for i in range(len(open_nodes) - 1, 0, -1) if nodes[open_nodes[i]].tag == name), None)
                if same:
                    del open_nodes[same:]
                continue
            closes = SIBLINGS.get(name, ())
            for i in range(len(open_nodes) - 1, 0, -1):
                tag = nodes[open_nodes[i]].tag
                if tag in closes or tag == "p":
                    del open_nodes[i:]
                elif not closes or tag in OWNERS:
                    break
            parent = nodes[open_nodes[-1]]
            tokens = {t.lower() for groups in NAMES.findall(found["rest"]) for value in groups for t in TOKEN.findall(value)}
            parent.children += 1
            nodes.append(Node(name, open_nodes[-1], parent.depth + 1, len(tokens & AROUND), len(tokens & INSIDE), before=seen))
            if name not in EMPTY and len(open_nodes) < DEEPEST:
                open_nodes.append(len(nodes) - 1)
    text_to(len(html))
    flush()
    return nodes


FEATURES = ("depth", "chars", "links", "stops", "block_chars", "share_of_parent", "share_of_page", "place", "siblings", "own_share", "around", "inside",
            "around_above", "inside_above", "part", "part_above", "heading", "paragraph", "item", "article", "nodes_per_char")


def features(nodes: list[Node]) -> list[list[float]]:
    """The FEATURES of each node: sizes and densities of its whole subtree, its place, names on it and above it, and its siblings."""
    size = len(nodes)
    chars, linked, stops, blocks, below = ([getattr(n, k) for n in nodes] for k in ("chars", "linked", "stops", "blocks", "children"))
    for i in range(size - 1, 0, -1):
        up = nodes[i].parent
        for sums in (chars, linked, stops, blocks, below):
            sums[up] += sums[i]
    above = [(0, 0, 0)] * size
    rows = []
    for i, node in enumerate(nodes):
        part = int(node.tag in PART_TAGS)
        up = above[node.parent] if i else (0, 0, 0)
        above[i] = (up[0] + node.around, up[1] + node.inside + (node.tag in ("article", "main")), up[2] + part)
        total = max(chars[i], 1)
        rows.append([
            node.depth, math.log1p(chars[i]), linked[i] / total, stops[i] / total, math.log1p(chars[i] / max(blocks[i], 1)),
            chars[i] / max(chars[node.parent] if i else total, 1), chars[i] / max(chars[0], 1), node.before / max(chars[0], 1),
            nodes[node.parent].children if i else 0, node.chars / total, node.around, node.inside, *up[:2], part, up[2],
            node.tag in ("h1", "h2", "h3", "h4", "h5", "h6"), node.tag in ("p", "blockquote", "pre"), node.tag in ("li", "td", "dd", "dt"),
            node.tag in ("article", "main"), below[i] / total])
    return rows
