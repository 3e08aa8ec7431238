"""Main text of web pages, by a wrapper learned from the pages of a host.

Every page is parsed into a tree of block elements.  The trees of up to eight
different pages of a host are merged into one, the host's wrapper: simple tree
matching aligns each with the tree so far, and elements without a partner are
added between their neighbours.  Then every page of the host is aligned with
the wrapper, which gives each of its texts a slot.  A text that fills its slot
on at least nine in ten different pages belongs to the host's template; texts
of varying slots are content.  The main text of a page is all its text outside
the template and outside boilerplate elements, whatever containers, lists or
tables hold it.

Boilerplate elements (menus, headers, footers, sidebars, notices, adverts,
forms, scripts, comments) are known by their tag or, for containers, by a word
of their class, id or role.  A container that holds the page's article or main
element is layout, whatever its class says, and so is one whose class only
tells that it has such parts ("with-sidebar").

Defined results: a null page has an empty text; white space inside a block
becomes one space, and blocks are joined by one; copies of a page count once
for the template; a host with fewer than five different pages has none, since
texts that a few pages share may be their content.  An element without a
partner in the wrapper, or past the first ``PAGE_ELEMENTS`` of its page, has its
slot by the labels that lead to it from the nearest aligned element.
"""

from __future__ import annotations

import json
import re
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicart.operators.sizing import broadcast_if_small
from lexicart.session import RunTables

TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.9
# Different pages a wrapper is learned from, and the most elements it keeps.
WRAPPER_PAGES = 8
WRAPPER_ELEMENTS = 256
# Elements of a page that are aligned, outermost first.
PAGE_ELEMENTS = 4096
# More than all pairs are worth without their texts.
TEXT_WORTH = 2 * WRAPPER_ELEMENTS + 1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>|[^<]+|<", re.DOTALL
)
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=\s|=|$)", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
# Elements without an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
# Elements that start a block of text of their own.
_BLOCK = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}
# Elements that never hold the main text.
_BOILERPLATE_TAGS = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "math", "menu", "nav", "noscript",
    "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
# Words of a class, id or role that mark boilerplate.
_BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr",
    "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "promotion", "recommended", "related", "respond", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Blocks of text, which a word of their class never marks as boilerplate.
_TEXT_BLOCKS = {
    "article", "blockquote", "body", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "html", "main",
    "p", "pre", "summary", "td", "th", "tr",
}
# Before a listed word, these say what an element has, not what it is.
_QUALIFIERS = {"has", "no", "with", "without"}
_PAGE_HEADERS = {"header", "page-header", "site-header", "top-header"}
# An open element of the first kind ends where one of the second kind starts.
_ENDED_BY = {
    "p": _BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"},
}


class Node:
    """A block element: its label, child blocks, and the text runs between them."""

    __slots__ = ("tag", "label", "parts", "boilerplate", "by_class", "header")

    def __init__(self, tag: str, marks: str = "", hidden: bool = False) -> None:
        names = marks.lower().split()
        words = [set(_WORDS.findall(name)) for name in names]
        self.tag = tag
        self.label = tag + "".join("." + w for w in sorted(set().union(*words)))
        self.parts: list[Node | str] = []
        self.header = tag == "header" or (tag in _BLOCK and not _PAGE_HEADERS.isdisjoint(names))
        self.by_class = tag in _BLOCK - _TEXT_BLOCKS and any(
            not w.isdisjoint(_BOILERPLATE_WORDS) and w.isdisjoint(_QUALIFIERS) for w in words
        )
        self.boilerplate = hidden or tag in _BOILERPLATE_TAGS or self.by_class


def parse(html: str) -> Node:
    """The tree of block elements of a page; unclosed and stray tags are tolerated."""
    root = Node("page")
    open_nodes: list[tuple[str, Node]] = [("page", root)]  # every open element, with the block its text goes to
    at = 0
    while at < len(html):
        token = _TOKEN.match(html, at)
        at = token.end()
        close, tag, attributes = token.group(1, 2, 3)
        if tag is None:
            text = token.group()
            if not (text[0] == "<" and len(text) > 1):
                parts = open_nodes[-1][1].parts
                if parts and isinstance(parts[-1], str):
                    parts[-1] += text
                else:
                    parts.append(text)
            continue
        tag = tag.lower()
        if close:
            depth = next((i for i in range(len(open_nodes) - 1, 0, -1) if open_nodes[i][0] == tag), 0)
            # An inline end tag does not close the block around it.
            if depth and (tag in _BLOCK or all(t not in _BLOCK for t, _ in open_nodes[depth + 1 :])):
                del open_nodes[depth:]
            continue
        if tag in _BLOCK:
            for i in range(len(open_nodes) - 1, 0, -1):
                name = open_nodes[i][0]
                if tag in _ENDED_BY.get(name, ()):
                    del open_nodes[i:]
                    break
                if name in _BLOCK:
                    break
        parent = open_nodes[-1][1]
        if tag == "br":
            parent.parts.append("\n")
            continue
        if tag == "hr":
            parent.parts.append(Node("hr"))
        if tag in _VOID:
            continue
        marks = " ".join(next(filter(None, m), "") for m in _MARKS.findall(attributes)) if attributes else ""
        node = Node(tag, marks, bool(attributes and _HIDDEN.search(attributes)))
        if tag in _RAW:
            end = re.compile(rf"</{tag}[^>]*>|\Z", re.IGNORECASE).search(html, at)
            at = end.end()
            continue
        if tag == "main" or tag == "article" and _BOILERPLATE_WORDS.isdisjoint(_WORDS.findall(marks.lower())):
            for _, around in open_nodes:
                if around.by_class and around.tag not in _BOILERPLATE_TAGS:
                    around.boilerplate = False
        if tag in _BLOCK or node.boilerplate:
            parent.parts.append(node)
            open_nodes.append((tag, node))
        else:
            open_nodes.append((tag, parent))
    return root


class Element:
    """An element of a page or wrapper as tree matching sees it."""

    __slots__ = ("tag", "label", "texts", "children", "pages", "node")

    def __init__(self, tag: str, label: str, texts: Counter[str], node: Node | None = None) -> None:
        self.tag = tag
        self.label = label
        self.texts = texts  # short names of its own texts, with the number of pages that have them
        self.children: list[Element] = []
        self.pages = 1
        self.node = node


def outline(root: Node, limit: int) -> Element:
    """The first ``limit`` elements of a page, outermost first, without boilerplate."""

    def element(node: Node) -> Element:
        text = " ".join(unescape("".join(p if isinstance(p, str) else " " for p in node.parts)).split())
        return Element(node.tag, node.label, Counter([_mark("", text)] if text else []), node)

    top = element(root)
    todo, left = deque([top]), limit - 1
    while todo and left:
        parent = todo.popleft()
        inner = [p for p in parent.node.parts if not isinstance(p, str) and not p.boilerplate][:left]
        parent.children = [element(node) for node in inner]
        left -= len(inner)
        todo.extend(parent.children)
    return top


def likeness(a: Element, b: Element) -> int:
    """What pairing two elements is worth, their children aside; 0 if they cannot be paired.

    A text in common outweighs the shape of all the rest, so that a constant
    paragraph keeps its slot however many others stand around it.
    """
    if a.tag != b.tag:
        return 0
    return 1 + (a.label == b.label) + TEXT_WORTH * (not a.texts.keys().isdisjoint(b.texts))


def align(a: Element, b: Element) -> list[tuple[Element, Element]]:
    """The pairs of simple tree matching: they keep order and parents, and are worth most in all."""
    known: dict[tuple[int, int], int] = {}

    def worth(a: Element, b: Element) -> int:
        own = likeness(a, b)
        if not own or not a.children or not b.children:
            return own
        key = (id(a), id(b))
        if key not in known:
            known[key] = own + table(a, b)[-1][-1]
        return known[key]

    def table(a: Element, b: Element) -> list[list[int]]:
        """[i][j]: the most that the first i children of ``a`` and j of ``b`` are worth together."""
        rows = [[0] * (len(b.children) + 1)]
        for x in a.children:
            above, row = rows[-1], [0]
            for j, y in enumerate(b.children):
                row.append(max(above[j + 1], row[j], above[j] + worth(x, y)))
            rows.append(row)
        return rows

    pairs, todo = [], [(a, b)]
    while todo:
        a, b = todo.pop()
        pairs.append((a, b))
        if not a.children or not b.children:
            continue
        rows, i, j = table(a, b), len(a.children), len(b.children)
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((a.children[i], b.children[j]))
    return pairs


def _merge(wrapper: Element, page: Element) -> None:
    """Count the page's elements in the wrapper and add those without a partner beside their neighbours."""
    pairs = align(wrapper, page)
    partner = {id(p): w for w, p in pairs}
    for w, p in pairs:
        w.pages += 1
        w.texts += p.texts
        at = 0
        for child in p.children:
            if id(child) in partner:
                at = w.children.index(partner[id(child)], at) + 1
            else:
                w.children.insert(at, child)
                at += 1


def learn_wrapper(pages: list[str]) -> str:
    """The elements and texts that at least two of the pages share, as JSON."""
    trees = [outline(parse(html), WRAPPER_ELEMENTS) for html in pages]
    for tree in trees[1:]:
        _merge(trees[0], tree)
    rows, todo = [], deque([(trees[0], -1)])
    while todo and len(rows) < WRAPPER_ELEMENTS:
        element, parent = todo.popleft()
        todo.extend((child, len(rows)) for child in element.children if child.pages > 1)
        rows.append([parent, element.tag, element.label, sorted(t for t, n in element.texts.items() if n > 1)])
    return json.dumps(rows)


@lru_cache(maxsize=1024)
def _read_wrapper(wrapper: str) -> tuple[Element, dict[int, int]]:
    """The tree of a wrapper, and the number of each of its elements by identity."""
    elements: list[Element] = []
    for parent, tag, label, texts in json.loads(wrapper):
        elements.append(Element(tag, label, Counter(texts)))
        if parent >= 0:
            elements[parent].children.append(elements[-1])
    return elements[0], {id(e): i for i, e in enumerate(elements)}


def slots(root: Node, wrapper: str) -> dict[int, str]:
    """The slot of every element of a page that has a partner in the wrapper, by identity."""
    top, numbers = _read_wrapper(wrapper)
    return {id(p.node): str(numbers[id(w)]) for w, p in align(top, outline(root, PAGE_ELEMENTS))}


def text_runs(root: Node, wrapper: str | None = None) -> Iterator[tuple[str, str]]:
    """(slot, text) of every text run of a page in page order, without boilerplate."""
    aligned = slots(root, wrapper) if wrapper else {}
    todo: list[tuple[Node, int, str, bool]] = [(root, 0, "page", False)]
    while todo:
        node, i, slot, in_main = todo.pop()
        parts, run = node.parts, ""
        while i < len(parts) and isinstance(parts[i], str):
            run += parts[i]
            i += 1
        text = " ".join(unescape(run).split()) if run else ""
        if text:
            yield slot, text
        if i < len(parts):
            todo.append((node, i + 1, slot, in_main))
            child = parts[i]
            if not child.boilerplate and (in_main or not child.header):
                below = aligned.get(id(child)) or f"{slot}/{child.label}"
                todo.append((child, 0, below, in_main or child.tag in ("article", "main")))


def _mark(slot: str, text: str) -> str:
    """A short name for a text in its slot."""
    return blake2b(f"{slot}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def main_text(html: str | None) -> str:
    """The text of a single page without boilerplate."""
    return " ".join(text for _, text in text_runs(parse(html or "")))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) of every host of ``pages`` (host, page, html) with enough different pages."""
    # Spark keeps the first few of each host before it shuffles them, so a large host stays spread.
    first = F.row_number().over(Window.partitionBy("host").orderBy("page"))
    chosen = pages.select("host", "page").distinct().withColumn("n", first).where(F.col("n") <= WRAPPER_PAGES).drop("n")
    samples = pages.join(broadcast_if_small(chosen), ["host", "page"]).groupBy("host", "page").agg(F.any_value("html").alias("html"))
    samples = samples.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("page", "html")))["html"].alias("pages"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [learn_wrapper(pages.as_py()) for pages in batch.column("pages")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(wrappers, pa.string())], ["host", "wrapper"])

    return samples.where(F.size("pages") >= TEMPLATE_PAGES).mapInArrow(learn, "host string, wrapper string")


def _slotted_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each page in page order, and the marks they have in their slots."""
    for batch in batches:
        texts, marks = [], []
        for html, wrapper in zip(batch.column("html"), batch.column("wrapper")):
            runs = list(text_runs(parse(html.as_py()), wrapper.as_py()))
            texts.append([text for _, text in runs])
            marks.append([_mark(*run) for run in runs])
        kept = [batch.column(name) for name in ("page_id", "url", "host", "page")]
        lists = [pa.array(column, pa.list_(pa.string())) for column in (texts, marks)]
        yield pa.RecordBatch.from_arrays(kept + lists, ["page_id", "url", "host", "page", "texts", "marks"])


def host_templates(found: DataFrame) -> DataFrame:
    """(host, template): the marks that nearly all different pages of a host share."""
    # The same html has the same marks, so copies collapse before anything is counted.
    different = found.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    different = different.where(F.col("pages") >= TEMPLATE_PAGES)
    marks = found.select("host", "page", F.explode("marks").alias("mark")).distinct()
    counted = marks.groupBy("host", "mark").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    constant = counted.join(different, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return constant.groupBy("host").agg(F.collect_list("mark").alias("template"))


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html)."""
    tables = RunTables(spark, "html-text")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/]*:?//([^/?#]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    pages = pages.withColumn("page", F.xxhash64("html"))
    wrappers = tables.save(host_wrappers(pages.where("html <> ''")))
    size = 200_000, 64 * 1024 * 1024
    joined = pages.join(broadcast_if_small(wrappers, *size), "host", "left")
    found = tables.save(
        joined.select("page_id", "url", "host", "page", "html", "wrapper").mapInArrow(
            _slotted_texts, "page_id long, url string, host string, page long, texts array<string>, marks array<string>"
        )
    )
    templates = tables.save(host_templates(found.where(F.size("marks") > 0)))
    content = F.filter("texts", lambda text, i: ~F.array_contains("template", F.get("marks", i)))
    content = F.when(F.col("template").isNull(), F.col("texts")).otherwise(content)
    joined = found.join(broadcast_if_small(templates, *size), "host", "left")
    return joined.select("page_id", "url", F.array_join(content, " ").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page of a data folder."""
    texts = extract_pages(spark, spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
