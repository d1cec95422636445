"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags. The first pass decides what it can: blocks in
menus, forms, adverts, comments and the like are boilerplate, as are blocks made of links; long
blocks with the usual share of function words are text. Where a page's long blocks are in none of
the languages whose function words are known, all that are not made of links are text. Blocks too
short to tell stay open. In the second pass each open block takes the label of its nearest decided
neighbour, and a heading that of what follows it, so a one-word paragraph stays with its article.
Where a page marks its article as such, only blocks inside it can be text, and only they are each
other's neighbours. There a single line may well be one link; several in a row are a menu, which says
nothing about the lines beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.text import read

LONG = 70
SHORT = 25
STOP_SHARE = 0.15
LINK_SHARE = 0.5
#: Blocks made of links that make a menu within an article if they follow one another.
MENU_BLOCKS = 3

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have in is it not of on or that the this to was were which with you "
    "als auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von wie zu "
    "au aux avec ce dans de du elle en est et il la le les ne par pas pour qui que sur un une "
    "al como con del el es las lo los más no para se sin su una y".split()
)

#: Elements whose whole content is markup or boilerplate.
LEFT_OUT = frozenset("nav header footer aside form button select menu dialog fieldset svg iframe object canvas audio video head".split())
RAW = "script|style|textarea|title|template|noscript|xmp"
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where the next block or their parent ends, if they are not closed.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())

#: Names in a class, id or role that mark boilerplate. The whole name counts: it may join several
#: such words and words for a place or shape, but "has-sidebar" is no sidebar.
_MARK = (
    r"(?:ads?|advert[^\W_]*|sponsor[^\W_]*|promo[^\W_]*|banner|comments?|disqus|replies|cookies?|consent|notice|notification|alert|popup|modal|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|related|recommended|share|social|newsletter|subscribe|signup|login|widget|pagination|pager|"
    r"complementary|contentinfo|search)\d*"
)
_SHAPE = (
    r"left|right|top|bottom|upper|lower|primary|secondary|sticky|fixed|mobile|desktop|inner|outer|"
    r"bar|box|block|area|section|wrap|wrapper|container|holder|slot|unit|list|items?|links?|buttons?|icons?|form|posts|articles|stories|thread|\d[^\W_]*"
)
MARKS = re.compile(rf"(?:(?:site|global|main|page|post|article|{_SHAPE})[_-]+)*{_MARK}(?:[_-]+(?:{_MARK}|{_SHAPE}))*", re.I)
#: One attribute with its value, so that nothing inside a value is taken for an attribute.
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z!?][^>]*(?:>|\Z)|<!\[CDATA\[|\]\]>""",
    re.I | re.S,
)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """Text between two block-level tags, and where it stands."""

    article: int
    left_out: bool
    heading: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    good: bool | None = None

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _marks(more: str) -> tuple[bool, bool]:
    """Whether a tag's attributes hide the element, and whether they name it as boilerplate."""
    hidden = named = False
    for name, value in _ATTRIBUTE.findall(more):
        name, value = name.lower(), value.strip("\"'")
        hidden |= name == "hidden" or (name == "aria-hidden" and value.lower() == "true")
        named |= name in ("class", "id", "role") and any(MARKS.fullmatch(v) for v in value.split())
    return hidden, named


def blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in page order."""
    # Open elements as (tag, reasons to leave it out, article number), from the outside in. Reason 0
    # is final; the others stand for elements named as boilerplate, void once an article is inside.
    stack: list[tuple[str, tuple[int, ...], int]] = []
    out: list[tuple[Block, tuple[int, ...]]] = []
    void: set[int] = set()
    articles = in_link = last = names = 0
    now, why = Block(0, False), ()

    def cut() -> None:
        nonlocal now, why
        if now.parts:
            out.append((now, why))
        tag, why, article = stack[-1] if stack else ("", (), 0)
        now = Block(article, False, tag in HEADINGS)

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            now.parts.append(text)
            if in_link:
                now.linked += len(text.strip())

    for m in _MARKUP.finditer(html):
        add(html[last : m.start()])
        last = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m["end"]
        if tag == "br":
            now.parts.append(" ")
        if tag in VOID and tag != "hr":
            continue
        block = tag in BLOCKS
        if m["end"]:
            if any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag != "hr":
            if block:
                # A block ends an open paragraph, and a list item or cell the one before it.
                while stack and stack[-1][0] in OPEN_ENDED and (stack[-1][0] == "p" or stack[-1][0] == tag):
                    stack.pop()
            hidden, named = _marks(m["more"]) if m["more"] else (False, False)
            if block or tag in LEFT_OUT or hidden or named:
                _, reasons, article = stack[-1] if stack else ("", (), 0)
                if tag in LEFT_OUT or (hidden and tag not in ("html", "body")):
                    reasons += (0,)
                # Articles within an article are its comments and the like; any other is never
                # left out for a name, nor is what it stands in.
                if tag in ARTICLE and not any(s[0] == "article" for s in stack):
                    void.update(r for r in reasons if r)
                elif named and tag not in ("html", "body"):
                    names += 1
                    reasons += (names,)
                if tag in ARTICLE and not article and void.issuperset(reasons):
                    articles += 1
                    article = articles
                if not m["more"].endswith("/") or block:
                    stack.append((tag, reasons, article))
        if block or (stack[-1][1] if stack else ()) != why:
            cut()
    add(html[last:])
    cut()
    for b, reasons in out:
        b.left_out = not void.issuperset(reasons)
    return [b for b, _ in out if b.text]


def _stop_share(*texts: str) -> float:
    words = [w for text in texts for w in _WORD.findall(text.lower())]
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def _length(text: str) -> int:
    """Length in bytes, as a character of many other scripts says more than a Latin letter."""
    return len(text.encode("utf-8", "replace"))


def _menus(found: list[Block]) -> set[int]:
    """Places of the short blocks that stand in a row of blocks made of links."""
    out, row = set(), []
    for i, b in enumerate([*found, Block(0, True)]):
        if b.linked and not b.heading and len(b.text) < LONG and b.linked > LINK_SHARE * len(b.text):
            row.append(i)
            continue
        out.update(row if len(row) >= MENU_BLOCKS else ())
        row = []
    return out


def classify(found: list[Block]) -> None:
    """Set ``good`` on every block."""
    marked = any(b.article and not b.left_out for b in found)
    menus = _menus(found) if marked else set()
    for i, b in enumerate(found):
        text = b.text
        if b.left_out or (marked and not b.article) or i in menus:
            b.good = False
        elif b.linked > LINK_SHARE * len(text) and not marked:
            b.good = False
        elif len(text) >= LONG:
            b.good = True if len(text) >= 3 * LONG or _stop_share(text) >= STOP_SHARE else None
    # Function words tell text from other blocks only in a language that has them in the list.
    plain = [b for b in found if b.good is not False and _length(b.text) >= LONG]
    if any(b.good is None for b in plain) and _stop_share(*(b.text for b in plain)) < STOP_SHARE:
        for b in plain:
            b.good = True
    # What an element's name or class decides says nothing about the blocks around it.
    seen = [b for i, b in enumerate(found) if not b.left_out and (b.article or not marked) and i not in menus]
    decided = [(i, b.article, b.good) for i, b in enumerate(seen) if b.good is not None]
    at = 0
    for i, b in enumerate(seen):
        while at < len(decided) and decided[at][0] < i:
            at += 1
        if b.good is not None:
            continue
        before, after = decided[max(0, at - 1) : at], decided[at : at + 1]
        near = [d for d in before + after if d[1] == b.article]
        if not near:
            b.good = marked or len(b.text) >= SHORT
        elif b.heading and near[-1][0] > i:
            b.good = near[-1][2]
        else:
            b.good = min(near, key=lambda d: (abs(d[0] - i), not d[2]))[2]


def main_text(html: str | None) -> str:
    """The page's text blocks in order, one per line; empty if there are none."""
    found = blocks(html or "")
    classify(found)
    return "\n".join(b.text for b in found if b.good)


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add each page's main text and its length ``n_chars`` in place of its markup.

    A null or empty page has an empty text. Columns that already have one of the added names are
    replaced; repeated rows are kept.
    """
    kept = [c for c in pages.columns if c != html and c.lower() not in (text.lower(), "n_chars")]
    rows = pages.select(pages[html].cast("string").alias("__html"), *[pages[f"`{c}`"] for c in kept])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:]), f"`{text}` string", "n_chars bigint"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page) for page in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], names=[*kept, text, "n_chars"])

    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract(read(spark, root, "pages").select("page_id", "url", "html"))
