"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags.  A decision tree, grown on
a small labelled table, tells article text from the rest by each block's word
count and link density, those of its neighbours, and the kind of container
around it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame

from coachlens.llm.shared import map_rows

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s<>/]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^<>"'=]|"[^"<]*"|'[^'<]*'|["'=])*+)>""",
                 re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
#: Elements whose content is never text of the page.
UNREAD = {"script", "style", "template", "textarea", "title", "noscript", "iframe", "svg", "select", "object"}
#: Elements that do not end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Containers, by element or by a word in their class, id or role, that hold no article text.
APART = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
APART_WORDS = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-?bar|menu|nav|"
    r"navbar|navigation|breadcrumbs?|footer|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|"
    r"login|search|share|sharing|social|related|recommended|widget|toolbar|complementary|contentinfo|dialog)(?![a-z0-9])",
    re.I)
#: What a name within an article may hold besides such a word to set its element apart: a share-box, no share-price.
NEUTRAL_WORDS = set("area articles bar block body box btn button buttons card container content form group icons inline "
                    "inner items left links list message module outer panel posts right row section signup site slot "
                    "stories strip top bottom unit wrap wrapper".split())
COMMENT_WORDS = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!with-)(?<!no-)(?:comments?|replies|reply|respond|disqus)(?![a-z0-9]|-open|-closed)", re.I)
#: Reader comments outside an article; within one, a section of its own text.
DISCUSSION = re.compile(r"(?<![a-z0-9])(?<!has-)(?<!with-)(?<!no-)discussion(?![a-z0-9])", re.I)
PLAIN, SET_APART, COMMENTS = range(3)


def sets_apart(named: str, in_article: bool) -> bool:
    """Whether class, id or role names stand for something that is no article text."""
    if not in_article:
        return bool(APART_WORDS.search(named))
    names = (re.split("[-_]+", name.lower()) for name in re.findall(r"[^\s\"']+", named))
    return any(any(map(APART_WORDS.fullmatch, parts))
               and all(part in NEUTRAL_WORDS or part.isdigit() or APART_WORDS.fullmatch(part) for part in parts if part)
               for parts in names)


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    words: int
    link_words: int
    article: bool
    apart: bool

    @property
    def links(self) -> float:
        return self.link_words / self.words if self.words else 0.0


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty blocks in order; unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_elements: list[tuple[str, int, bool]] = []
    kind, article, in_link, at = PLAIN, False, False, 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, text.count(" ") + 1, len(unescape("".join(linked)).split()),
                                article, kind != PLAIN))
        parts.clear()
        linked.clear()

    while tag := TAG.search(page, at):
        parts.append(page[at:tag.start()])
        if in_link:
            linked.append(parts[-1])
        at = tag.end()
        if tag[2] is None:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if name in INLINE:
            if name == "a":
                in_link = not closes
                linked.append(" ")
            elif name == "br":
                parts.append(" ")
            continue
        flush()
        if closes:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == name:
                    _, kind, article = open_elements[depth]
                    del open_elements[depth:]
                    break
        elif name in UNREAD:
            if not tag[3].endswith("/"):  # whatever it holds, it ends at its closing tag
                end = re.compile(rf"</{name}(?![^\s/>])[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name not in VOID and name != "p" and name != "li":
            named = " ".join(NAMES.findall(tag[3])) if name not in ("html", "body") else ""
            # Only an article inside another one can be a comment.
            whole = name == "main" or name == "article" and all(outer != "article" for outer, _, _ in open_elements)
            open_elements.append((name, kind, article))
            if named and not whole and (COMMENT_WORDS.search(named)
                                        or name != "article" and not article and DISCUSSION.search(named)):
                kind = COMMENTS
            elif name in ("article", "main"):
                kind, article = (kind, article) if kind == COMMENTS else (PLAIN, True)
            elif kind == PLAIN and (name in APART or name == "header" and not article
                                    or named and sets_apart(named, article)):
                kind = SET_APART
    parts.append(page[at:])
    flush()
    return blocks


#: Labelled blocks: words, link density, then both for the block before and the
#: block after, whether an article element holds it, whether it is set apart,
#: and whether it is article text.
LABELLED = (
    (9, 0.0, 0, 0.0, 80, 0.0, 1, 0, 1), (80, 0.0, 9, 0.0, 55, 0.0, 1, 0, 1), (1, 0.0, 60, 0.0, 2, 0.0, 1, 0, 1),
    (2, 0.0, 1, 0.0, 90, 0.1, 1, 0, 1), (3, 1.0, 70, 0.0, 40, 0.0, 1, 0, 1), (25, 0.6, 33, 0.0, 0, 0.0, 1, 0, 1),
    (14, 0.0, 4, 1.0, 5, 1.0, 1, 0, 1), (1, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (120, 0.0, 8, 0.0, 6, 0.0, 1, 0, 1),
    (8, 0.0, 1, 1.0, 70, 0.0, 1, 1, 0), (60, 0.0, 50, 0.0, 45, 0.0, 1, 1, 0), (35, 0.1, 90, 0.0, 22, 0.0, 1, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (12, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (70, 0.0, 40, 0.0, 20, 0.0, 0, 1, 0), (9, 0.0, 75, 0.0, 0, 0.0, 0, 1, 0), (28, 0.3, 3, 0.0, 2, 1.0, 0, 1, 0),
    (5, 0.0, 6, 0.0, 4, 0.0, 1, 0, 1), (4, 0.0, 3, 0.0, 6, 0.0, 1, 0, 1), (7, 0.0, 5, 0.0, 0, 0.0, 1, 0, 1),
    (2, 1.0, 3, 1.0, 2, 1.0, 1, 0, 1), (12, 0.9, 9, 0.8, 14, 1.0, 1, 0, 1), (6, 0.2, 2, 1.0, 1, 1.0, 1, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (2, 1.0, 3, 1.0, 40, 0.0, 0, 0, 0), (3, 1.0, 90, 0.0, 2, 1.0, 0, 0, 0),
    (14, 0.8, 2, 1.0, 11, 0.9, 0, 0, 0), (30, 0.7, 12, 0.9, 15, 0.8, 0, 0, 0), (5, 0.0, 2, 1.0, 1, 1.0, 0, 0, 1),
    (4, 0.0, 1, 1.0, 3, 0.0, 0, 0, 1), (6, 0.0, 5, 0.0, 0, 0.0, 0, 0, 1), (3, 0.0, 4, 0.0, 2, 0.0, 0, 0, 1),
    (8, 0.1, 6, 0.5, 3, 1.0, 0, 0, 1), (7, 0.0, 2, 1.0, 65, 0.0, 0, 0, 1), (9, 0.0, 3, 0.0, 120, 0.0, 0, 0, 1),
    (65, 0.0, 7, 0.0, 48, 0.0, 0, 0, 1), (48, 0.1, 65, 0.0, 30, 0.0, 0, 0, 1), (30, 0.0, 48, 0.1, 4, 0.0, 0, 0, 1),
    (22, 0.0, 5, 0.0, 8, 0.0, 0, 0, 1), (150, 0.2, 1, 1.0, 2, 1.0, 0, 0, 1), (6, 0.0, 35, 0.0, 42, 0.0, 0, 0, 1),
    (2, 0.0, 55, 0.0, 0, 0.0, 0, 0, 1), (3, 0.0, 60, 0.0, 4, 0.0, 0, 0, 1), (1, 0.0, 2, 0.0, 3, 0.0, 0, 0, 1),
    (1, 0.0, 60, 0.0, 50, 0.0, 0, 0, 1), (2, 0.0, 70, 0.0, 80, 0.0, 0, 0, 1), (4, 0.0, 45, 0.0, 60, 0.0, 0, 0, 1),
    (40, 0.2, 0, 0.0, 0, 0.0, 0, 0, 1), (18, 0.0, 44, 0.0, 52, 0.0, 0, 0, 1), (26, 0.1, 2, 1.0, 3, 1.0, 0, 0, 1),
)

#: A leaf is its answer; an inner node is (feature, limit, tree up to the limit, tree above it).
Tree = bool | tuple


def grow_tree(rows: tuple[tuple[float, ...], ...] = LABELLED) -> Tree:
    """Split until the labels agree, each time where they get purest (Gini)."""
    labels = [bool(row[-1]) for row in rows]
    if len(set(labels)) == 1:
        return labels[0]

    def impurity(side: list[tuple[float, ...]]) -> float:
        share = sum(row[-1] for row in side) / len(side)
        return len(side) * share * (1 - share)

    choices = []
    for feature in range(len(rows[0]) - 1):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            choices.append((sum(map(impurity, sides)), feature, limit, *sides))
    if not choices:
        return 2 * sum(labels) >= len(labels)
    _, feature, limit, low_rows, high_rows = min(choices, key=lambda c: c[:3])
    return feature, limit, grow_tree(tuple(low_rows)), grow_tree(tuple(high_rows))


def main_text(page: str | None, tree: Tree) -> str:
    """The article's blocks, joined by line ends; empty for a page without any."""
    blocks = text_blocks(page or "")
    nothing = Block("", 0, 0, False, False)
    kept = []
    for before, block, after in zip([nothing, *blocks], blocks, [*blocks[1:], nothing]):
        features = (block.words, block.links, before.words, before.links, after.words, after.links,
                    block.article, block.apart)
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html",
                 keep: Sequence[str] = ()) -> DataFrame:
    """The main text of every page: the id, the ``keep`` columns and ``text``.

    White space within a block becomes one space.  A null or empty page, or
    one without article text, gives an empty text.
    """
    tree = grow_tree()

    def make():
        return lambda page, *kept: (*kept, main_text(page, tree))

    kept = [id_column, *keep]
    return map_rows(pages.select(html_column, *kept), make,
                    "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in kept) + "text string")
