"""Extract the main text of web pages by tree scoring.

A page is read into a tree of elements and blocks of text. Parts that are
never the article go first: menus, headers and footers of the page, sidebars,
notices, adverts, forms, scripts and reader comments, told by their element or
by the words of their class and id. Each paragraph left gives points for its
length and its commas to the element that holds it, half of them to the next
one up, and so on. Points are discounted by the share of text in links. The
best container is kept with those of its siblings that belong to the text; if
it lies in an ``article`` or ``main`` element, all of that is.

Defined results: each input row gives one output row, also when rows or ids
repeat. Null or empty html, and pages without an article, give an empty text.
Open elements, stray end tags and markup that breaks off are read the way
browsers do. Other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roomscope.llm.tables import in_small_batches, read_corpus_table

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))                    # comments
    |<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)              # declarations
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)            # tags; a quoted value may hold >
     (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z]+[a-z]*")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is text up to the end tag, whatever it looks like.
_RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | frozenset("p pre li dt dd td th caption figcaption blockquote summary".split())
_BLOCKS = _PARAGRAPHS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form head header hgroup hr html"
    " legend main menu nav ol option section table tbody tfoot thead tr ul".split()
)
# A new element of the first kind ends an open one of the second kind, unless one of the third kind lies between.
_ENDED_BY = {name: ("p", "button object td th") for name in _BLOCKS - set("html head body td th tr tbody thead tfoot option".split())}
_LISTED = {
    "li": ("li", "ul ol menu"), "dt": ("dd dt", "dl"), "dd": ("dd dt", "dl"), "option": ("option", "select"),
    "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
}

# Elements that are never part of an article, and those that aren't unless they hold it.
_DROPPED = frozenset(
    "head script style title noscript template iframe object svg canvas audio video button select textarea"
    " noembed noframes aside footer dialog menu".split()
)
_DROPPED_AROUND = frozenset("nav header form".split())
# Words in a class, id or role that mark a part of the page beside the article.
_BESIDE = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner"
    " menu nav navbar navigation breadcrumb breadcrumbs toolbar pagination pager sidebar complementary masthead header footer"
    " cookie cookies consent gdpr notice notices notification alert disclaimer copyright popup modal overlay dialog"
    " newsletter subscribe signup login share sharing social related recommended search form contentinfo"
    " comment comments commentlist disqus respond replies".split()
)
# Before such a word they only say what else the page has.
_ABOUT_OTHERS = frozenset("has with no without hide".split())

PARAGRAPH_CHARS, MAX_LENGTH_POINTS = 100, 3
SIBLING_SHARE = 0.2
MAX_LINK_SHARE = 0.3


def _marked(attributes: str) -> tuple[bool, bool]:
    """Whether attributes name a part beside the article, and whether they hide the element."""
    beside = hidden = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            for one in value.split():
                words = [w.lower() for w in _NAME_PARTS.findall(one)]
                beside |= any(w in _BESIDE and before not in _ABOUT_OTHERS for before, w in zip(["", *words], words))
        elif name == "style":
            hidden |= "display:none" in value.replace(" ", "").lower()
        else:
            hidden |= name == "hidden" or (name == "aria-hidden" and value.lower() == "true")
    return beside, hidden


class _Page:
    """The elements of a page, each after its parent, and its text in blocks."""

    def __init__(self, html: str):
        self.names, self.parents, self.marks = ["body"], [0], [(False, False)]
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []  # element, and its text by the innermost element
        self._path, self._open = [0], Counter()
        self._in_block = False
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        while found := _TOKEN.search(html, at):
            self._text(html[at : found.start()])
            at = found.end()
            name = (found["name"] or "").lower()
            if found["end"]:
                self._close({name}, frozenset())
            elif name:
                self._start(name, found["attributes"])
                if name in _RAW:
                    end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html, at)
                    at = end.start() if end else len(html)
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text and self.names[self._path[-1]] not in _RAW:
            if not self._in_block:
                if text.isspace():
                    return
                holder = next(e for e in reversed(self._path) if self.names[e] in _BLOCKS)
                self.blocks.append((holder, []))
                self._in_block = True
            self.blocks[-1][1].append((self._path[-1], text))

    def _start(self, name: str, attributes: str) -> None:
        for ended, within in filter(None, (_ENDED_BY.get(name), _LISTED.get(name))):
            self._close(set(ended.split()), frozenset(within.split()))
        self._in_block &= name not in _BLOCKS
        if name == "br":
            self._text(" ")
        if name in _VOID:
            return
        self.names.append(name)
        self.parents.append(self._path[-1])
        self.marks.append(_marked(attributes) if attributes else (False, False))
        self._path.append(len(self.names) - 1)
        self._open[name] += 1

    def _close(self, names: set[str], within: frozenset[str]) -> None:
        """End the innermost open element of these names and all in it."""
        if not any(self._open[name] for name in names):
            return
        for depth in range(len(self._path) - 1, 0, -1):
            name = self.names[self._path[depth]]
            if name in names:
                for element in self._path[depth:]:
                    self._open[self.names[element]] -= 1
                    self._in_block &= self.names[element] not in _BLOCKS
                del self._path[depth:]
                return
            if name in within:
                return

    def dropped(self) -> list[bool]:
        """For each element, whether it lies in a part that is never the article."""
        holds = [{name} & {"h1", "main", "article"} for name in self.names]
        for element in range(len(self.names) - 1, 0, -1):
            holds[self.parents[element]] |= holds[element]
        within, out = [False], [False]  # whether each element lies in an article, and in a dropped part
        for name, parent, (beside, hidden), held in list(zip(self.names, self.parents, self.marks, holds, strict=True))[1:]:
            title = name == "header" and within[parent]
            drop = hidden or name in _DROPPED
            drop |= name in _DROPPED_AROUND and not title and not held & {"main", "article"}
            drop |= beside and not title and name not in ("html", "body", "main") and not held & {"h1", "main"}
            within.append(within[parent] or name in ("article", "main"))
            out.append(drop or out[parent])
        return out


def main_text(html: str | None) -> str:
    """The article of a page: a line for each of its blocks."""
    page = _Page(html or "")
    dropped, names, parents = page.dropped(), page.names, page.parents
    n = len(names)
    linked = [False] * n
    for element in range(1, n):
        linked[element] = names[element] == "a" or linked[parents[element]]

    blocks: list[tuple[int, str]] = []
    points, chars, link_chars = [0.0] * n, [0] * n, [0] * n
    for element, parts in page.blocks:
        kept = [(e, unescape(text)) for e, text in parts if not dropped[e]]
        text = " ".join("".join(text for _, text in kept).split())
        if not text:
            continue
        blocks.append((element, text))
        in_links = min(len(text), sum(len(t) for e, t in kept if linked[e]))
        chars[element] += len(text)
        link_chars[element] += in_links
        if names[element] not in _HEADINGS:
            holder = parents[element] if names[element] in _PARAGRAPHS else element
            worth = min(len(text) / PARAGRAPH_CHARS, MAX_LENGTH_POINTS) + text.count(",")
            points[holder] += worth * (1 - in_links / len(text))
    if not blocks:
        return ""
    for element in range(n - 1, 0, -1):
        parent = parents[element]
        points[parent] += points[element] / 2
        chars[parent] += chars[element]
        link_chars[parent] += link_chars[element]

    def link_share(element: int) -> float:
        return link_chars[element] / max(chars[element], 1)

    scores = [points[e] * (1 - link_share(e)) for e in range(n)]
    best = max(range(n), key=scores.__getitem__)
    path = [best]
    while path[-1]:
        path.append(parents[path[-1]])
    articles = [e for e in path if names[e] == "article"] or [e for e in path if names[e] == "main"]
    top = articles[-1] if articles else best

    def belongs(sibling: int) -> bool:
        if names[sibling] == "h1":
            return True
        if articles or link_share(sibling) > MAX_LINK_SHARE:
            return False
        return names[sibling] in _PARAGRAPHS or scores[sibling] >= SIBLING_SHARE * scores[best]

    inside = [False] * n
    inside[top] = True
    for element in range(1, n):
        parent = parents[element]
        inside[element] |= inside[parent] or (top > 0 and parent == parents[top] and belongs(element))
    return "\n".join(text for element, text in blocks if inside[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        columns = {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, type=pa.string())}
        return pa.RecordBatch.from_pydict(columns | {"n_chars": pa.array([len(t) for t in texts], type=pa.int64())})

    types = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    schema = f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(in_small_batches(work), schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
