"""Main text of web pages by tag-path ratios.

Text length and punctuation are summed over each root-to-leaf tag path of a
page. The ratios (per text node) are smoothed along the page, fused and
compared with a threshold; the paths above it are content. The element that
holds all of their text and the headline is the article, and every block in it
counts but those inside menus, adverts, forms and other furniture.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.arrow import map_batches, per_row

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?>[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)",
    re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|([^\s=/"'>]+)""", re.S)

RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "noembed", "xmp"}
"""Elements whose content is no markup."""

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
"""Elements without content."""

INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn",
          "em", "font", "i", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
"""Elements that stand inside a block of text."""

ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir",
                  "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2",
                  "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre",
                  "section", "table", "ul"}
"""Start tags that end an open paragraph."""

SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
"""Start tags that end an open element of these kinds."""

FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object",
             "canvas", "audio", "video", "map", "head"}
"""Elements that are never part of an article's text."""

ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog",
         "alertdialog", "alert", "menu", "menubar", "toolbar", "note"}
"""ARIA roles of furniture."""

WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner",
         "breadcrumb", "breadcrumbs", "byline", "comment", "comments", "consent", "cookie",
         "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav",
         "navbar", "navigation", "newsletter", "notice", "notification", "outbrain", "overlay",
         "pager", "pagination", "paywall", "popup", "promo", "promoted", "recommended", "related",
         "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
         "sponsored", "subscribe", "subscription", "taboola", "toolbar", "widget"}
"""Words in class names and ids that mark furniture."""

PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟¿¡]")
HEADINGS = re.compile(r"h[1-6]\Z")


@dataclass
class Element:
    tag: str
    parent: Element | None
    path: str
    furniture: bool = False
    doubtful: bool = False
    """Marked as furniture by a name only: taken back if it holds the article."""
    holds: float = 0.0


@dataclass
class Block:
    """A run of text between block boundaries."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @property
    def path(self) -> str:
        """The tag path of the block, also where its text begins inside a link or other inline element."""
        element = self.element
        while element.tag in INLINE:
            element = element.parent
        return element.path


def _marks(tag: str, rest: str) -> tuple[bool, bool]:
    """Whether an element is furniture, and whether only its name says so."""
    if tag in FURNITURE:
        return True, False
    if not rest or rest == "/":
        return tag == "header", False
    found = {(m[1] or m[3]).lower(): (m[2] or "").strip("\"'") for m in ATTRIBUTE.finditer(rest)}
    if ("hidden" in found or found.get("aria-hidden") == "true" or found.get("role", "").lower() in ROLES
            or re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", found.get("style", ""))):
        return True, False
    names = re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{found.get('class', '')} {found.get('id', '')}")
    by_name = not WORDS.isdisjoint(re.split(r"[^a-z]+", names.lower()))
    return tag == "header" or by_name, tag != "header" and by_name


def parse_blocks(page: str) -> list[Block]:
    """Blocks of text in page order, with the elements they stand in."""
    root = here = Element("", None, "")
    blocks, block, at = [], None, 0
    link = 0

    def put(text: str) -> None:
        nonlocal block
        if text:
            if block is None:
                if text.isspace():
                    return
                block = Block(here)
                blocks.append(block)
            block.parts.append(html.unescape(text))
            if link:
                block.linked += len(text.strip())

    end = len(page)
    while at < end:
        found = MARKUP.search(page, at)
        if not found:
            put(page[at:])
            break
        put(page[at:found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag == "br" or tag == "hr":
            put(" ")
        if tag not in INLINE and tag != "br":
            block = None
        if found["close"]:
            node = here
            while node is not root and node.tag != tag:
                if tag in INLINE and node.tag not in INLINE:
                    node = root  # an inline end tag never closes a block
                    break
                node = node.parent
            if node is not root:
                here = node.parent
                link = 0 if tag == "a" or tag not in INLINE else link
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else end
            continue
        if tag in ENDS_PARAGRAPH or tag in SAME_ENDS:
            closes = SAME_ENDS.get(tag, {"p"})
            node = here
            while node is not root and node.tag not in closes and node.tag in (
                    INLINE if tag in ENDS_PARAGRAPH else INLINE | {"p", "div"}):
                node = node.parent
            if node.tag in closes:
                here = node.parent
        if found["rest"].endswith("/") and tag not in ENDS_PARAGRAPH and tag not in INLINE:
            continue
        furniture, doubtful = _marks(tag, found["rest"])
        if tag in ("html", "body", "main", "article") and not doubtful:
            furniture = False
        here = Element(tag, here, f"{here.path}/{tag}", furniture, doubtful)
        link += tag == "a"
    for b in blocks:
        b.text = " ".join("".join(b.parts).split())
    return [b for b in blocks if b.text]


def _chain(element: Element):
    while element:
        yield element
        element = element.parent


def content_paths(blocks: list[Block]) -> set[str]:
    """Tag paths whose fused ratio of text and punctuation is above the threshold."""
    chars, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        path = b.path
        chars[path] += max(0, len(b.text) - 2 * b.linked)
        marks[path] += len(PUNCTUATION.findall(b.text))
        nodes[path] += 1
    ratio = [chars[b.path] / nodes[b.path] * (1 + marks[b.path] / nodes[b.path]) for b in blocks]
    smooth = [(ratio[max(0, i - 1)] + 2 * r + ratio[min(len(ratio) - 1, i + 1)]) / 4
              for i, r in enumerate(ratio)]
    fused = [(r * s) ** 0.5 for r, s in zip(ratio, smooth, strict=True)]
    mean = sum(fused) / len(fused)
    spread = (sum((x - mean) ** 2 for x in fused) / len(fused)) ** 0.5
    level = min(spread or mean, max(fused))
    return {b.path for b, x in zip(blocks, fused, strict=True) if x >= level}


def main_text(page: str | None) -> str:
    """The article's text: white space in a block is one space, blocks are joined by one."""
    if not page:
        return ""
    blocks = parse_blocks(page)
    total = sum(len(b.text) for b in blocks) or 1
    for b in blocks:
        for e in _chain(b.element):
            e.holds += len(b.text) / total
    articles = {id(e): e for b in blocks for e in _chain(b.element) if e.tag in ("article", "main")}
    outer = {id(p) for e in articles.values() for p in _chain(e.parent)}

    def dropped(b: Block) -> bool:
        chain = [*_chain(b.element)]
        for i, e in enumerate(chain):
            if e.furniture:
                if e.doubtful and (id(e) in outer or e.tag in ("html", "body", "main")
                                   or not articles and e.holds > 0.7):
                    continue
                if e.tag == "header" and any(p.tag == "article" for p in chain[i:]) and any(
                        HEADINGS.match(p.tag) for p in chain[:i]):
                    continue  # an article's own headline
                return True
        return False

    kept = [b for b in blocks if not dropped(b)]
    if not kept:
        return ""
    paths = content_paths(kept)
    weight, by_id = defaultdict(int), {}
    for b in kept:
        if b.path in paths:
            for e in _chain(b.element):
                weight[id(e)] += len(b.text)
                by_id[id(e)] = e
    marked = [e for i, e in by_id.items() if e.tag == "article"] or [
        e for e in by_id.values() if e.tag == "main"]
    if marked:
        most = max(weight[id(e)] for e in marked)
        chosen = {id(e) for e in marked if 2 * weight[id(e)] >= most}
        return " ".join(b.text for b in kept if any(id(e) in chosen for e in _chain(b.element)))
    content = [i for i, b in enumerate(kept) if b.path in paths]
    headings = [(e.tag, i) for i, b in enumerate(kept[:content[-1]]) for e in _chain(b.element)
                if HEADINGS.match(e.tag)]
    needed = content + [i for _, i in sorted(headings)[:1]]  # the first heading of the highest level
    chains = [{id(e) for e in _chain(kept[i].element)} for i in needed]
    article = next(e for e in _chain(kept[needed[0]].element) if e.tag not in INLINE
                   and e.tag not in ("p", "li", "td") and all(id(e) in c for c in chains))
    inside = [b for b in kept if any(e is article for e in _chain(b.element))]
    return " ".join(b.text for b in inside if 2 * b.linked < len(b.text) or b.path in paths)


def extract_text(df: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Returns the id, the url, ``text`` and ``n_chars`` (its code points). Null,
    empty and content-free pages have an empty text; text without any markup is
    kept as it is. Repeated rows repeat; other columns are left out.
    """
    types = dict(df.dtypes)
    arrow = {"bigint": pa.int64(), "int": pa.int32()}
    schema = pa.schema([("id", arrow.get(types[id_column], pa.string())), ("url", pa.string()),
                        ("text", pa.string()), ("n_chars", pa.int64())])

    def rows(batch: pa.RecordBatch) -> dict:
        texts = [main_text(p) for p in batch.column(2).to_pylist()]
        return {"id": batch.column(0), "url": batch.column(1), "text": texts,
                "n_chars": [len(t) for t in texts]}

    found = map_batches(
        df.select(id_column, url_column, html_column),
        per_row(rows, schema), f"id {types[id_column]}, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_column, "url": url_column})
