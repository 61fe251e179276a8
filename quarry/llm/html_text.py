"""The main text of web pages, found by scoring the containers of their paragraphs."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import quoted

#: A comment, a tag with its attributes (also with an unclosed quote) or a declaration.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>""", re.S)
#: Elements whose content is not markup; those in RAW_HIDDEN are never text.
RAW_HIDDEN = {"script", "style", "noscript", "template", "iframe", "svg", "math", "object", "head"}
RAW_TEXT = {"script", "style", "title", "textarea", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section
select summary table tbody td tfoot th thead tr ul""".split())
#: Starting one of these ends an open one of the others, within the nearest of the limits.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"})}
#: Elements that never hold article text.
ASIDE = RAW_HIDDEN | set("nav header footer aside form button select input textarea dialog menu search".split())
#: What may stand in a head; anything else ends it.
HEAD_PARTS = {"head", "title", "meta", "link", "base", "script", "style", "noscript", "template"}
#: Names of such parts in a class, id or role. A name counts as a whole: words for its place or shape may follow.
SHAPE = r"""(?:[-_](?:left|right|top|bottom|area|bar|block|box|buttons?|container|content|form|group|inner|items?|links?|list
|outer|panel|posts?|articles?|section|signup|slot|wrap|wrapper|widget|\d+))*"""
COMMENT_NAME = re.compile(rf"(?:[a-z]+[-_])*?(?:comments?|commentlist|disqus|replies|respond){SHAPE}", re.I | re.X)
ASIDE_NAME = re.compile(rf"""(?!(?:has|no|with|without|hide|show|is|not)[-_])(?:[a-z]+[-_])*?(?:ads?|advert\w*|adsense|banner|breadcrumbs?|complementary
|consent|contentinfo|cookies?|disclaimer|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification
|pagination|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget){SHAPE}""", re.I | re.X)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def attributes(text: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(text)} if text else {}


def is_hidden(said: dict[str, str]) -> bool:
    return "hidden" in said or said.get("aria-hidden", "").lower() == "true" or bool(
        re.search(r"display\s*:\s*none", said.get("style", ""), re.I))


@dataclass
class Element:
    """``aside``: never article text, like all inside it. ``named``: not if its name is right."""

    tag: str
    parent: int
    aside: bool
    named: bool = False


@dataclass
class Block:
    """A run of text between block boundaries: its element, its words and the characters inside links."""

    element: int
    text: str
    linked: int


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page and its blocks of text, in page order."""
    elements, blocks = [Element("html", -1, False)], []
    pieces: list[str] = []
    linked, at, here = 0, 0, 0
    link: int | None = None  # the element in which an open link began

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(here, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = html.unescape(text)
        pieces.append(text)
        if link is not None:
            linked += len(text)

    def leave(tags: set[str], limits: set[str]) -> None:
        """End the outermost open element of ``tags`` that lies inside the nearest of ``limits``."""
        nonlocal here, link
        i, found = here, -1
        while i > 0 and elements[i].tag not in limits:
            if elements[i].tag in tags:
                found = i
            i = elements[i].parent
        if found > 0:
            close_block()
            here = elements[found].parent
            if link is not None and link >= found:
                link = None

    while match := TOKEN.search(page, at):
        if match.start() > at:
            add(page[at:match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if match[1] or match[4]:
            if tag == "a":
                link = None
            elif tag in BLOCKS or tag in ASIDE:
                leave({tag}, {"ul", "ol", "table"} if tag in ("li", "p") else set())
            continue
        names = match[3] or match[6] or ""
        if tag not in HEAD_PARTS and elements[here].tag == "head":
            leave({"head"}, set())
        if tag == "a":
            link = here if "href" in attributes(names) else None
        elif tag == "br":
            pieces.append(" ")
        if tag in RAW_TEXT:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in BLOCKS and tag not in ASIDE or tag in VOID and tag != "hr" or tag in ("svg", "math") and names.endswith("/"):
            continue
        leave({"p"}, {"table", "td", "th", "li", "div", "section", "article", "aside", "body"} if tag != "p" else {"table", "td", "th"})
        if tag in ENDS:
            leave(*ENDS[tag])
        close_block()
        if tag == "hr":
            continue
        said = attributes(names)
        called = " ".join(said.get(n, "") for n in ("class", "id", "role")).split()
        whole = tag in ("body", "html", "main")
        comment = not whole and any(map(COMMENT_NAME.fullmatch, called))
        elements.append(Element(tag, here, elements[here].aside or tag in ASIDE or comment or not whole and is_hidden(said),
                                not whole and tag != "article" and any(map(ASIDE_NAME.fullmatch, called))))
        here = len(elements) - 1
    add(page[at:])
    close_block()
    drop_named(elements, blocks)
    return elements, blocks


def drop_named(elements: list[Element], blocks: list[Block]) -> None:
    """Set aside what is named so, but not an element that holds most of the text outside links.

    That is the text in article and main elements where a page has some.
    """
    told = [False] * len(elements)
    for i, e in enumerate(elements):
        told[i] = e.tag in ("article", "main") or i > 0 and told[e.parent]
    text = [b for b in blocks if not elements[b.element].aside]
    own = [0] * len(elements)
    for b in [b for b in text if told[b.element]] or text:
        own[b.element] += len(b.text) - b.linked
    for i in range(len(elements) - 1, 0, -1):
        own[elements[i].parent] += own[i]
    for i, e in enumerate(elements):
        e.aside = e.aside or i > 0 and elements[e.parent].aside or e.named and 2 * own[i] <= own[0]


def main_text(page: str) -> str:
    """The article of ``page``: its blocks of text, joined by blank lines.

    Each block gives points for its length and commas to its containers, half as many for each level up,
    less the share of its text inside links. The container with most points is kept, or the whole article or main
    element around it. What stands beside it is kept too, however short, unless half of its text is inside links:
    its siblings and, without an article or main element, all else around it. Paragraphs and headings beside it
    always stay. Menus, forms, notices and other asides are never kept.
    """
    elements, blocks = parse(page)
    blocks = [b for b in blocks if not elements[b.element].aside]
    if not blocks:
        return ""
    points: dict[int, float] = {}
    for b in blocks:
        i, share = b.element, (1 - b.linked / len(b.text)) * (1 + b.text.count(",") + min(len(b.text) / 100, 3))
        if elements[i].tag in ("p", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "td", "dd", "dt"):
            i = elements[i].parent
        while i >= 0 and share > 1e-3:
            points[i] = points.get(i, 0.0) + share
            i, share = elements[i].parent, share / 2
    best = max(points, key=lambda i: (points[i], -i), default=0)
    i = best
    while i >= 0:
        if elements[i].tag in ("article", "main"):
            best = i
        i = elements[i].parent
    length, linked = [0] * len(elements), [0] * len(elements)
    for b in blocks:
        i = b.element
        while i >= 0:
            length[i] += len(b.text)
            linked[i] += b.linked
            i = elements[i].parent
    path, around, i = {best}, set(), best
    while elements[i].tag not in ("body", "html", "main") and elements[i].parent >= 0:
        i = elements[i].parent
        path.add(i)
        around.add(i)
        if elements[best].tag == "article":
            break
    kept = {best} | {i for i, e in enumerate(elements) if e.parent in around and i not in path and not e.aside and (
        2 * linked[i] < length[i] or e.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6"))}
    inside = [False] * len(elements)
    for i, e in enumerate(elements):
        inside[i] = i in kept or e.parent >= 0 and inside[e.parent]
    return "\n\n".join(b.text for b in blocks if inside[b.element] or b.element in around and 2 * b.linked < len(b.text))


def extract_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with text: the main text of every whole page (see :func:`main_text`), empty if there is none.

    Character references are decoded and white space inside a block becomes one space. A null page is empty, plain
    text is one block, and unclosed or misplaced tags are closed where the next element needs it. Repeated rows are
    read alike. An empty table gives an empty table. A column of ``pages`` named text is replaced.
    """

    @F.pandas_udf("string")
    def read(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in batch.fillna("")], dtype=object)

    kept = [F.col(quoted(c)) for c in pages.columns if c.lower() != "text"]
    return pages.select(*kept, read(F.col(page)).alias("text"))
