"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides the clear
blocks: running text has enough words and stop words and few linked characters, while
navigation and other page furniture is known by its element, its class names or its
links. Names and forms that enclose the main text itself mark nothing. Inside an article,
a linked block counts as navigation only next to another one. The second pass gives every
undecided, mostly short, block the label of the nearest decided block of the same part of
the page.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 8
MIN_STOP_SHARE = 0.15
MAX_LINK_SHARE = 0.5

# Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a about after all also an and are as at be been but by can for from had has have he her his if in into is it its
more not of on one or other she so than that the their there they this to was we were what when which who will with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui
sa se ses son sont sur un une vous
aber als auch auf aus bei das dass dem den der die ein eine einem einen einer es für hat ich im ist mit nach nicht noch
sich sie sind und von war werden wie wir zu zum zur über
como con del el ella las los más no para pero por si sin su sus uno y
che di gli non per sono della
com dos não os uma
een het niet van voor zijn
""".split())

# Elements that never hold article text.
FURNITURE = frozenset("nav footer aside button dialog menu select".split())
# Words in class, id or role that mark page furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|nav\w*|menu|breadcrumbs?|"
    r"sidebar|side|footer|masthead|header|comments?|disqus|replies|respond|related|recommend\w*|share|sharing|social|newsletter|"
    r"subscribe|login|signup|search|pagination|pager|widget|complementary|contentinfo|navigation)(?=$|[\s_-])", re.I)
# Names that mark the top of a page, but a title inside an article.
TOP_NAMES = re.compile(r"(?:^|(?<=[\s_-]))(?:header|masthead|banner)(?=$|[\s_-])", re.I)
# Marks give way if they hold so many times the running text that is free of marks.
WRAPPER_TIMES = 10
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
ARTICLE = frozenset(["article", "main"])
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = frozenset("p li dt dd option tr td th".split())

# Comments, elements whose content is no page text, tags, other markup, and text. Markup
# that the page breaks off runs to its end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|iframe|object|svg|math|audio|video|canvas)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|([^<]+|<)", re.I | re.S)
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    linked: int
    furniture: bool
    part: int
    marks: frozenset[int] = frozenset()  # enclosing forms and elements with names of furniture


def _settle_marks(blocks: list[Block], articles: dict[int, tuple[bool, frozenset[int]]]) -> set[int]:
    """Make blocks furniture by their marks, except marks that enclose the main text; returns the articles outside furniture."""
    running = [len(b.text) if first_pass(b) else 0 for b in blocks]
    held: dict[int, int] = {}
    for b, size in zip(blocks, running):
        for mark in b.marks if size else ():
            held[mark] = held.get(mark, 0) + size
    void: set[int] = set()

    def free_articles() -> set[int]:
        return {part for part, (furniture, marks) in articles.items() if not furniture and marks <= void}

    for mark in sorted(held, key=lambda m: (-held[m], m)):
        free = sum(size for b, size in zip(blocks, running) if b.marks <= void)
        if held[mark] <= free * (1 if articles and not free_articles() else WRAPPER_TIMES):
            break
        void.add(mark)
    if not free_articles() and not any(size for b, size in zip(blocks, running) if b.marks <= void):
        void |= next((marks for furniture, marks in articles.values() if not furniture), frozenset())
    for b in blocks:
        b.furniture = b.furniture or not b.marks <= void
    return free_articles()


def blocks_of(page: str) -> tuple[list[Block], set[int]]:
    """The text blocks of a page in order, and which parts of it are articles."""
    blocks: list[Block] = []
    articles: dict[int, tuple[bool, frozenset[int]]] = {}
    # Open elements: tag, whether inside furniture, part of the page, whether inside a link, marks.
    stack: list[tuple[str, bool, int, bool, frozenset[int]]] = [("", False, 0, False, frozenset())]
    depth: dict[str, int] = {}
    parts, pieces, linked = 1, [], 0

    def end_block() -> None:
        nonlocal pieces, linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, linked, stack[-1][1], stack[-1][2], stack[-1][4]))
        pieces, linked = [], 0

    def close(tag: str) -> None:
        if depth.get(tag):
            while (top := stack.pop()[0]) != tag:
                depth[top] -= 1
            depth[tag] -= 1

    for m in TOKEN.finditer(page):
        text = m[8]
        if text is not None:
            text = html.unescape(text)
            pieces.append(text)
            if stack[-1][3]:
                linked += len(text.strip())
            continue
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag != "br":
            end_block()
        elif tag == "br":
            pieces.append(" ")
        if m[2] or m[5]:
            close(tag)
        elif tag not in VOID:
            if tag in CLOSES_ITSELF and stack[-1][0] == tag:
                close(tag)
            attributes = m[4] or m[7] or ""
            _, furniture, part, link, marks = stack[-1]
            if tag in ARTICLE:
                part, parts = parts, parts + 1
                articles[part] = furniture, marks
            elif not furniture and tag not in ("html", "body"):
                names = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes)) if attributes else ""
                if part in articles:
                    names = TOP_NAMES.sub("", names)
                furniture = (tag in FURNITURE or tag == "header" and part not in articles
                             or bool(attributes and HIDDEN.search(attributes)))
                if tag == "form" or names and FURNITURE_NAMES.search(names):
                    marks |= {m.start()}
            stack.append((tag, furniture, part, link or tag == "a", marks))
            depth[tag] = depth.get(tag, 0) + 1
    end_block()
    return blocks, _settle_marks(blocks, articles)


def first_pass(block: Block) -> bool | None:
    """True for running text, False for page furniture, None where the block alone can't tell."""
    if block.furniture or block.linked > MAX_LINK_SHARE * len(block.text):
        return False
    words = LETTERS.findall(block.text.lower())
    if len(words) >= MIN_WORDS and sum(map(STOP_WORDS.__contains__, words)) >= MIN_STOP_SHARE * len(words):
        return True
    return None


def extract_main_text(page: str | None) -> str:
    """The article text of an HTML page, blocks joined by one space; empty if there is none.

    A linked block of an article is undecided unless it belongs to a run of them: it may be
    a sentence that refers to a source. Undecided blocks look at the decided ones of their own part of the page (an article, or
    what lies outside of any) and take the label of the nearest, text winning a tie. In an
    article without running text, as in a language whose stop words are unknown, all of them
    are text; so they are in a page that has neither articles nor decided blocks. A NULL page
    has no text.
    """
    blocks, articles = blocks_of(page or "")
    labels = [first_pass(b) for b in blocks]
    links = [not b.furniture and b.part in articles and label is False for b, label in zip(blocks, labels)]
    for i, b in enumerate(blocks):
        beside = (j for j in (i - 1, i + 1) if 0 <= j < len(blocks))
        if links[i] and not any(links[j] and blocks[j].part == b.part for j in beside):
            labels[i] = None
    written = {b.part for b, label in zip(blocks, labels) if label and b.part in articles}
    decided: dict[int, list[int]] = {}
    for i, b in enumerate(blocks):
        if b.part in articles and b.part not in written:
            continue
        if labels[i] is not None and not b.furniture:
            decided.setdefault(b.part, []).append(i)
    kept = []
    for i, b in enumerate(blocks):
        label = labels[i]
        if label is None:
            near = decided.get(b.part, [])
            at = bisect_left(near, i)
            around = [(abs(j - i), not labels[j]) for j in near[max(0, at - 1):at + 1]]
            label = not min(around)[1] if around else b.part in articles or not articles
        if label and (b.part in articles or not articles):
            kept.append(b.text)
    return " ".join(kept)


def main_text(page: Column) -> Column:
    """Column of the main texts of HTML pages; see ``extract_main_text``."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([extract_main_text(p) for p in pages], dtype=object)

    return extract(page)
