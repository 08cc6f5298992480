"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides each block from its
link density, length and share of stop words, and from the element that holds it. The second
pass gives short undecided blocks the label of their nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.words import UNSPACED

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|select|svg|iframe|object)\b"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^'">]++|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that run inside a line; every other element starts and ends blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next of their kind begins.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())

MAIN = frozenset(("article", "main"))
BOILERPLATE = frozenset("nav footer aside form head menu dialog button".split())
#: Whole class names, ids and roles, or their last word, of elements outside the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice "
    "notification popup promo related share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)

STOP_WORDS = frozenset(
    # English
    "a an and are as at be but by for from has have he in is it its not of on or she that the "
    "they this to was we were what which who will with you "
    # German
    "als auf aus bei das dem den der des die durch ein eine einen er es für ich ist mit nicht "
    "sich sie sind und von war werden wie wir zu zum zur "
    # French
    "au aux avec ce ces dans de du elle en est et il ils la le les mais ne nous ou par pas pour "
    "qui que se son sur une un vous "
    # Spanish
    "al como con del el ella ellos era los las lo más no nos para pero por su sus también una "
    "uno y".split()
)

#: Words that follow such a name without changing what the element is, and words before it that
#: only say what the page has.
NAME_ENDINGS = frozenset("area bar block box container inner item items links list section wrap wrapper".split())
ABOUT_PAGE = frozenset("has is no with without".split())

LONG_WORDS, SHORT_WORDS = 25, 8
MAX_LINK_DENSITY = 0.33
MIN_STOP_DENSITY = 0.15
#: The stop words say nothing about a page when blocks with less than this share of its words
#: have enough of them: it is in another language.
MIN_FAMILIAR_SHARE = 0.1


def names_boilerplate(name: str) -> bool:
    """True for names such as ``sidebar``, ``site-nav`` and ``comment-list``, but not for
    ``has-sidebar`` or ``comment-open``."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    while len(words) > 1 and words[-1] in NAME_ENDINGS:
        words.pop()
    return bool(words) and words[-1] in BOILERPLATE_NAMES and words[0] not in ABOUT_PAGE


@dataclass
class Block:
    text: str
    link_chars: int
    boilerplate: bool  # held by an element that never carries the article
    section: int  # the article or main element that holds it, 0: none


def blocks(page: str) -> list[Block]:
    """The page's non-empty blocks in order, with character references decoded."""
    found: list[Block] = []
    held: list[tuple[str, bool, int]] = [("", False, 0)]  # open elements
    count = Counter()  # of open elements, by tag
    parts: list[str] = []
    links = link_depth = sections = 0

    def flush() -> None:
        nonlocal links
        if parts and (text := " ".join("".join(parts).split())):
            found.append(Block(text, links, *held[-1][1:]))
        parts.clear()
        links = 0

    def say(raw: str) -> None:
        nonlocal links
        if raw:
            parts.append(text := unescape(raw) if "&" in raw else raw)
            links += len(text.strip()) if link_depth else 0

    def leave(tag: str) -> None:
        while count[tag]:
            closed = held.pop()[0]
            count[closed] -= 1
            if closed == tag:
                break

    at = 0
    for m in MARKUP.finditer(page):
        say(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            link_depth = 0 if m["end"] else 1
        elif tag and tag not in INLINE:
            flush()
            if m["end"]:
                leave(tag)
                continue
            link_depth = 0
            if tag in VOID:
                continue
            if tag in SELF_ENDING and held[-1][0] == tag:
                count[held.pop()[0]] -= 1
            elif tag == "body":
                leave("head")
            _, bad, section = held[-1]
            if tag in MAIN:  # an article counts wherever it stands, but not within comments
                bad = bad and section > 0
                section = sections = sections + 1
            bad = bad or tag in BOILERPLATE or tag == "header" and not section
            if not bad and tag != "body":
                names = " ".join(a or b or c for a, b, c in NAMED.findall(m["rest"])).lower()
                bad = any(map(names_boilerplate, names.split()))
            held.append((tag, bad, section))
            count[tag] += 1
    say(page[at:])
    flush()
    return found


def measure(block: Block) -> tuple[int, bool]:
    """The number of words, two characters each where a script has no spaces, and whether
    enough of them are stop words."""
    words = block.text.lower().split()
    n = len(words)
    if not block.text.isascii():
        n += len(UNSPACED.findall(block.text)) // 2
    return n, sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= MIN_STOP_DENSITY * n


def first_labels(found: list[Block]) -> list[bool | None]:
    """True: article text; False: boilerplate; None: too short to tell."""
    measured = [
        None if b.boilerplate or not b.section and b.link_chars > MAX_LINK_DENSITY * len(b.text)
        else measure(b)
        for b in found
    ]
    telling = [m for m in measured if m and m[0] >= SHORT_WORDS]
    familiar = sum(n for n, prose in telling if prose)
    foreign = familiar < MIN_FAMILIAR_SHARE * sum(n for n, _ in telling)
    labels: list[bool | None] = []
    for block, m in zip(found, measured, strict=True):
        if m is None:
            labels.append(False)
        elif m[0] < SHORT_WORDS:
            labels.append(None)
        elif m[1] or block.section:
            labels.append(True)
        else:
            labels.append(None if m[0] < LONG_WORDS else foreign)
    return labels


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by an empty line."""
    found = blocks(page or "")
    labels = first_labels(found)
    # A page that marks its article says that prose elsewhere is not part of it.
    if any(label is not False and b.section for b, label in zip(found, labels, strict=True)):
        labels = [label if b.section else False for b, label in zip(found, labels, strict=True)]
    last: dict[int, tuple[int, bool]] = {}
    before, after = [], []
    for order, out in ((range(len(found)), before), (range(len(found) - 1, -1, -1), after)):
        last.clear()
        for i in order:
            out.append(last.get(found[i].section))
            if labels[i] is not None and not found[i].boilerplate:
                last[found[i].section] = (i, labels[i])
    after.reverse()
    kept = []
    for i, (block, label) in enumerate(zip(found, labels, strict=True)):
        if label is None:
            near = [x for x in (before[i], after[i]) if x]
            least = min((abs(i - j) for j, _ in near), default=0)
            label = any(x for j, x in near if abs(i - j) == least) if near else block.section > 0
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def _main_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield pd.Series([main_text(p) for p in batch], dtype=object)


def extract_main_text(df: DataFrame, html: str = "html", result: str = "text") -> DataFrame:
    """Adds the main text of each whole page: its blocks with white space collapsed, joined by
    an empty line. Null, empty and text-free pages give an empty string."""
    return df.withColumn(result, F.pandas_udf(_main_text, "string")(F.col(html)))
