"""The main text of web pages, chosen by the tag paths that carry prose.

The text blocks of a page are grouped by their path of tags from the root. Paths rich in text and
punctuation carry the article; their scores are smoothed along the page, combined, and compared with
a threshold of the page itself. The smallest element around the chosen blocks is the article. Its
blocks are kept in order, short ones and headings included, without those of paths that fall below the
threshold and consist mostly of links. Elements that name themselves as
something else (menus, forms, adverts, comments and so on) take no part, unless they are wrapped around
the article itself, as a form or a 'has-sidebar' layout around the whole page is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: Elements whose content is raw text, never markup.
_RAW = "script|style|textarea|title|noscript|template|iframe|xmp"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
#: Elements that a new block ends if they are still open.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | {"p"}
#: Elements without a closing tag end where one of these begins, as HTML has it.
_CELLS, _PARTS = frozenset(("td", "th")), frozenset(("tbody", "thead", "tfoot"))
_ENDED_BY = {"li": frozenset(("li",)), **dict.fromkeys(("dt", "dd"), frozenset(("dt", "dd"))), **dict.fromkeys(_CELLS, _CELLS),
             "tr": _CELLS | {"tr"}, **dict.fromkeys(_PARTS, _CELLS | _PARTS | {"tr"})}
#: Elements that are nested deeper stand beside each other, as in browsers; so time grows with the page's length.
_DEEPEST = 512
_ARTICLES = frozenset(("article", "main"))
_OTHER_TAGS = frozenset("head header nav footer aside menu button select dialog svg object canvas audio video".split())
#: Words of a class, id or role that mark an element as no part of the article.
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion nav navigation navbar menu "
    "breadcrumb breadcrumbs footer contentinfo sidebar complementary aside widget cookie cookies consent gdpr notice "
    "notices banner popup modal overlay newsletter subscribe subscription comment comments disqus respond replies "
    "share sharing social related recommended login signup search form toolbar pagination pager alert".split())
_HEADERS = frozenset(("header", "masthead", "topbar"))
#: Characters of prose that make a text even without a title or an article element.
_LEAST_PROSE = 140
_PUNCTUATION = re.compile(r"[.,;:!?…。，、]")


class _Element:
    __slots__ = ("tag", "parent", "depth", "path", "skipped", "article", "listed")

    def __init__(self, tag: str, parent: _Element | None, names: set[str], paths: dict[tuple, int]):
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        self.article = parent and parent.article or (self if tag in _ARTICLES else None)
        # paths are numbered: the number of the parent's path and the last step give the next one
        self.path = paths.setdefault((parent.path if parent else -1, tag, *sorted(names)), len(paths))
        self.skipped = bool(parent and parent.skipped) or tag in _OTHER_TAGS and not (tag == "header" and self.article)
        # the nearest element, from this one up, that names itself as something else
        self.listed = self if tag not in ("html", "body", *_ARTICLES) and (
            tag == "form" or not names.isdisjoint(_OTHER_NAMES)
            or not self.article and not names.isdisjoint(_HEADERS)) else parent and parent.listed

    def above(self) -> Iterator[_Element]:
        element: _Element | None = self
        while element:
            yield element
            element = element.parent


def text_blocks(html: str) -> list[tuple[_Element, str, int]]:
    """The blocks of text outside skipped tags: element, text, and characters within links."""
    paths: dict[tuple, int] = {}
    here = _Element("", None, set(), paths)
    blocks: list[tuple[_Element, str, int]] = []
    parts: list[str] = []
    linked = links = at = 0

    def close_block() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            blocks.append((here, text, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not here.skipped:
            parts.append(unescape(text))
            linked += len(text) * (links > 0)

    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in _INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if tag == "a" else links
            if tag == "br":
                parts.append(" ")
        elif tag:
            close_block()
            links = 0
            if token[2]:
                match = next((e for e in here.above() if e.tag == tag), None)
                here = match.parent if match and match.parent else here
            elif tag not in _VOID:
                if here.tag in _PARAGRAPHS:
                    here = here.parent
                while here.tag in _ENDED_BY.get(tag, ()) or here.depth >= _DEEPEST:
                    here = here.parent
                names = {w.lower() for m in _NAMES.finditer(token[4]) for w in _WORD.findall(m[2])}
                here = _Element(tag, here, names, paths)
    add(html[at:])
    close_block()
    return blocks


def without_listed(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside listed elements; those wrapped around the article do not count as listed.

    From the outside in, the listed element with most prose is opened if it holds more than stands free, and also
    the page's title, its main element, or an article longer than what stands free where no other does. A form, or
    an element beside which next to nothing stands, needs none of these. So long comments, notices and teasers
    beside an article stay out.
    """
    if all(e.listed is None for e, _, _ in blocks):
        return blocks
    prose: dict[_Element | None, int] = defaultdict(int)
    articles: dict[_Element, int] = defaultdict(int)
    titled: set[_Element | None] = set()
    held: set[_Element | None] = set()  # where an article stands that is not in a further listed element
    inner: dict[_Element | None, list[_Element]] = defaultdict(list)
    known: dict[_Element, None] = {}
    for element, text, linked in blocks:
        free = max(0, len(text) - linked)
        prose[element.listed] += free
        if element.article:
            articles[element.article] += free
            if element.article.listed is element.listed:
                held.add(element.listed)
            if element.article.tag == "main":
                titled.add(element.article.listed)
        if element.tag == "h1":
            titled.add(element.listed)
        listed = element.listed
        while listed and listed not in known:
            known[listed] = None
            inner[listed.parent.listed].append(listed)
            listed = listed.parent.listed
    longest: dict[_Element | None, int] = defaultdict(int)
    for article, length in articles.items():
        longest[article.listed] = max(longest[article.listed], length)
    standing, order = prose[None], [None]
    for listed in order:
        order.extend(inner[listed])
    own = dict(prose)
    for listed in reversed(order[1:]):  # inner elements first
        outer = listed.parent.listed
        prose[outer] += prose[listed]
        longest[outer] = max(longest[outer], longest[listed])
        if listed in titled:
            titled.add(outer)
    opened: set[_Element | None] = {None}
    around: _Element | None = None
    while inner[around]:
        best = max(inner[around], key=lambda e: prose[e])
        alone = prose[best] > _LEAST_PROSE and (best.tag == "form" or standing < _LEAST_PROSE / 2)
        if prose[best] <= standing or not (best in titled or alone or longest[best] > standing and around not in held):
            break
        opened.add(best)
        standing += own.get(best, 0)
        around = best
    return [b for b in blocks if b[0].listed in opened]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by newlines; empty if there is none."""
    blocks = without_listed(text_blocks(html or ""))
    if any(e.article for e, _, _ in blocks):
        blocks = [b for b in blocks if b[0].article]
    if not blocks:
        return ""
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for element, text, linked in blocks:
        total = sums[element.path]
        total[0] += len(text) - min(linked, len(text))
        total[1] += len(_PUNCTUATION.findall(text)) if linked < len(text) / 2 else 0
        total[2] += 1
        total[3] += len(text)
    ratios = [sums[e.path] for e, _, _ in blocks]
    smooth = [[sum(x[k] / x[2] for x in ratios[max(0, i - 1): i + 2]) / len(ratios[max(0, i - 1): i + 2])
               for k in (0, 1)] for i in range(len(ratios))]
    scores = [(own[0] / own[2] + near[0]) * (1 + own[1] / own[2] + near[1]) for own, near in zip(ratios, smooth)]
    threshold = sum(scores) / len(scores) / 2
    chosen = [e for (e, _, _), score in zip(blocks, scores) if score >= threshold]
    around = list(chosen[0].above())[::-1]
    for element in chosen[1:]:
        other = list(element.above())[::-1]
        around = [a for a, b in zip(around, other) if a is b]
    root = next((e for e in reversed(around) if e.tag not in _PARAGRAPHS and e.tag != "li"), around[0])
    root = next((e for e in root.above() if e.tag in _ARTICLES), root)
    inside = [i for i, (e, _, _) in enumerate(blocks) if any(x is root for x in e.above())]
    first = inside[0]
    while first and blocks[first - 1][0].tag in ("h1", "h2"):  # a title may stand before its text's element
        first -= 1

    def link_list(i: int) -> bool:
        prose, signs, n, length = ratios[i]  # doubled below, as scores add the neighbours' to a path's own
        return blocks[i][0].tag not in _HEADINGS and prose < length / 2 and 2 * prose / n * (1 + 2 * signs / n) < threshold

    return "\n".join(blocks[i][1] for i in [*range(first, inside[0]), *(i for i in inside if not link_list(i))])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts],
                                         names=["page_id", "url", "text"])


def extract_main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text, the article read from the whole html.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by a newline. Pages that are null, empty or without an article give an empty text. Other
    columns are ignored; repeated rows stay.
    """
    pages = pages.select("page_id", "url", "html")
    return pages.mapInArrow(_extract, StructType([*pages.schema.fields[:2], StructField("text", StringType())]))
