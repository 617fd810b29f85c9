"""The main text of web pages by composite text density.

A page becomes a tree of its block elements. Parts that are never the article
(menus, footers, forms, adverts, comments and so on) are cut by their element
or class names. For every node the characters per tag are computed and reduced
where much of the text is in links. The node whose children have the largest
sum of densities is the heart of the article. The article is the element
around it that says so, or else all that surrounds it without being mostly
links, together with other nodes at least as dense as the thinnest node on the
way from there to the body.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from math import e, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .texts import with_text_columns

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                  r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that stand inside a line of text and don't end it.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when another of the kind, or a block after a paragraph, begins.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}
NOT_ARTICLE = frozenset("nav footer aside button menu dialog head".split())
# Words in class names, ids and roles of parts that aren't the article.
PART_NAMES = frozenset("ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs "
                       "consent contentinfo cookie cookies footer form header menu modal nav navbar navigation newsletter "
                       "notice notices popup promo promoted promotion related search share sharing sidebar social sponsor "
                       "sponsored subscribe widget".split())
COMMENT_NAMES = frozenset("comment comments disqus".split())
# Words that make a header the article's own.
ARTICLE_NAMES = frozenset("article entry post story".split())
# What a part called something else must hold to be taken for the article: one of these, or this many paragraphs.
ARTICLE_SIGNS, PARAGRAPHS = frozenset("h1 main article".split()), 3
KEPT, MAYBE_PART, PART = range(3)


class Node:
    __slots__ = ("name", "parent", "children", "parts", "part", "cut", "in_article", "held", "signs", "chars", "link_chars", "tags",
                 "link_tags", "density")

    def __init__(self, name: str, parent: Node | None, part: int):
        self.name, self.parent, self.part, self.cut = name, parent, part, False
        self.in_article = name == "article" or parent is not None and parent.in_article
        self.children, self.parts = [], []  # parts: texts and child nodes in page order
        self.signs = PARAGRAPHS if name in ARTICLE_SIGNS else int(name == "p")
        self.held = self.chars = self.link_chars = self.link_tags = self.density = 0
        self.tags = 1


def _part_kind(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element is a part beside the article, by its own name or by its class names, which may mislead."""
    if name in NOT_ARTICLE or name == "header" and not in_article:
        return PART
    kind = MAYBE_PART if name == "form" else KEPT
    if not attributes or name in ("html", "body", "main", "article"):
        return kind
    for found in _NAMES.findall(attributes):
        for label in "".join(found).lower().split():
            words = set(re.split(r"[^a-z]+", label))
            if label.startswith(("has-", "with-", "no-")) or "header" in words and words & ARTICLE_NAMES:
                continue
            if words & COMMENT_NAMES:
                return PART
            if words & PART_NAMES:
                kind = MAYBE_PART
    return kind


def parse(page: str) -> Node:
    """The page's tree of block elements, with characters and tags counted for each node."""
    root = node = Node("html", None, KEPT)
    at, link, opened = 0, 0, Counter()
    for tag in _TAG.finditer(page):
        _add_text(node, page[at : tag.start()], link)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            node.tags += not tag[2]
            if name == "a":
                link = not tag[2]
                node.link_tags += link
        elif name in EMPTY:
            node.tags += 1
            node.parts.append(" ")
        elif tag[2]:
            if opened[name]:
                while node.name != name:
                    opened[node.name] -= 1
                    node = node.parent
                opened[name] -= 1
                node, link = node.parent, 0
        else:
            while node.name == "p" or name in ENDED_BY_NEXT and node.name in ENDED_BY_NEXT[name]:
                opened[node.name] -= 1
                node = node.parent
            child = Node(name, node, _part_kind(name, tag[4], node.in_article))
            opened[name] += 1
            node.children.append(child)
            node.parts.append(child)
            node, link = child, 0
    _add_text(node, page[at:], link)
    _cut_parts(root)
    return root


def _cut_parts(root: Node) -> None:
    """Mark what isn't the article. Class names don't count for a part that looks like the article and holds most of the text."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
        node.held = node.chars
    for node in reversed(nodes[1:]):
        node.parent.held += node.held
        node.parent.signs += node.signs
    for least in (MAYBE_PART, PART):
        for node in nodes[1:]:
            misled = node.part == MAYBE_PART and node.signs >= PARAGRAPHS and 2 * node.held > root.held
            node.cut = node.parent.cut or node.part >= least and not misled
        if any(node.chars and not node.cut for node in nodes):
            return


def _add_text(node: Node, text: str, link: int) -> None:
    if text:
        node.parts.append(text)
        count = len(text.strip())
        node.chars += count
        node.link_chars += count if link else 0


def _in_order(root: Node) -> list[Node]:
    """All nodes that aren't cut, parents first."""
    found = [root]
    for node in found:
        found.extend(c for c in node.children if not c.cut)
    return found


def _whole_article(heart: Node) -> Node:
    """The element that holds the article around its densest part."""
    around = heart
    while around and around.name not in ("article", "main"):
        around = around.parent
    if around:
        return around
    while heart.parent and heart.parent.name not in ("html", "body") and all(
            2 * n.link_chars <= n.chars for n in heart.parent.children if not n.cut):
        heart = heart.parent
    return heart


def main_text(page: str) -> str:
    """The article's text: blocks in page order, with single spaces; empty if there is none."""
    root = parse(page)
    nodes = _in_order(root)
    for node in reversed(nodes[1:]):
        for count in ("chars", "link_chars", "tags", "link_tags"):
            setattr(node.parent, count, getattr(node.parent, count) + getattr(node, count))
    for node in nodes:
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = log(node.chars / plain * node.link_chars + root.link_chars / root.chars * node.chars + e)
            ratio = node.chars / max(1, node.link_chars) * node.tags / max(1, node.link_tags)
            node.density = node.chars / node.tags * log(max(ratio, 1)) / max(log(base + 1), 0.1)
    best = _whole_article(max(nodes, key=lambda n: sum(c.density for c in n.children if not c.cut)))
    path, above = [], best
    while above:
        path.append(above)
        above = above.parent
    least = min(n.density for n in path)
    on_path = set(map(id, path))
    chosen = {id(best)} | {id(n) for p in path[1:] for n in p.children
                           if not n.cut and id(n) not in on_path and n.density >= max(least, 1)}
    pieces: list[str] = []
    _collect(root, chosen, False, pieces)
    blocks = (" ".join(html.unescape(b).split()) for b in "".join(pieces).split("\0"))
    return " ".join(b for b in blocks if b)


def _collect(root: Node, chosen: set[int], inside: bool, pieces: list[str]) -> None:
    stack: list = [(root, inside)]
    while stack:
        part, inside = stack.pop()
        if isinstance(part, str):
            if inside:
                pieces.append(part.replace("\0", " "))
        elif part is None:
            pieces.append("\0")
        elif not part.cut:
            inside = inside or id(part) in chosen
            stack.append((None, inside))
            stack.extend((x, inside) for x in reversed(part.parts))
            stack.append((None, inside))


def extract_text(pages: DataFrame, html_col: str = "html", carry: list[str] | None = None) -> DataFrame:
    """(doc, text) for each row of ``pages``: the article's text, empty for null or empty pages."""
    return with_text_columns(pages, html_col, "text string", lambda: lambda found: [
        [main_text(x.decode("utf-8", "replace")) if x else "" for x in found]], carry)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    found = extract_text(read_table(spark, sf_dir, "pages"), carry=["page_id", "url"])
    return found.select("doc.page_id", "doc.url", "text", F.length("text").cast("long").alias("n_chars"))
