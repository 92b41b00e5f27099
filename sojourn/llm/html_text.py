"""Extracting the main text of web pages by tag-path ratios."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sojourn.llm.batches import add_columns, plain_strings
from sojourn.llm.tables import read

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split()
)
# Elements whose content is never part of an article.
ASIDE = frozenset(
    "aside button canvas dialog footer form head iframe label menu nav noscript object script select style svg template textarea title video audio".split()
)
# Words in a class, id or role that mark adverts, navigation, notices and reader comments.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo promoted related respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
    "widget widgets".split()
)
# An open element that a new one of the second kind ends.
ENDS = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements that structure running text.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption".split())
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+(?![a-z])")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？¿¡«»\"'()-]")


@dataclass(eq=False)
class Element:
    """An element of a page, with what it takes over from those around it.

    `named` ones have only a name that marks them as no part of the article,
    `mostly` those in whose name at least half of the words do. `path` numbers
    the tags that lead to it, `block` is its place among the open elements or that of the
    nearest one around it that isn't inline. `holder` is the nearest element
    that doesn't structure text. `length` is that of its text, and
    `own` without the text of such elements in it.
    """

    tag: str
    around: Element | None = None
    aside: bool = False
    named: bool = False
    mostly: bool = False
    path: int = 0
    block: int = -1
    in_text: bool = False
    holder: Element | None = None
    article: Element | None = None
    outermost: Element | None = None
    is_article: bool = False
    holds_article: bool = False
    outside: bool = False
    length: int = 0
    own: int = 0


class PageBlocks(HTMLParser):
    """Collects a page's blocks of text with the element around each, in time that grows with the page's length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.elements: list[Element] = []
        self.open: list[Element] = []
        # Where the open elements of each tag are.
        self.places: dict[str, list[int]] = defaultdict(list)
        # The number of each path by that of the path around it and its last tag.
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[Element, str]] = []
        self.text: list[str] = []

    def innermost(self) -> Element:
        return self.open[-1] if self.open else self.root

    def end_block(self) -> None:
        """Store the text so far with the element that it is in."""
        text = " ".join("".join(self.text).split())
        if text and not self.innermost().aside:
            self.blocks.append((self.innermost(), text))
        self.text = []

    def add(self, element: Element) -> None:
        """Open an element inside the innermost one."""
        around = element.around = self.innermost()
        element.aside |= around.aside
        element.path, element.block, element.in_text, element.holder = around.path, around.block, around.in_text, around.holder
        element.article, element.outermost = around.article, around.outermost
        if element.tag not in INLINE:
            element.path = self.paths.setdefault((around.path, element.tag), len(self.paths) + 1)
            element.block = len(self.open)
            element.in_text = element.tag in TEXT
            element.holder = around.holder if element.in_text else element
        if element.tag in ("article", "main"):
            element.article, element.outermost = element, around.outermost or element
        self.places[element.tag].append(len(self.open))
        self.open.append(element)
        self.elements.append(element)

    def close_from(self, at: int) -> None:
        for e in self.open[at:]:
            self.places[e.tag].pop()
        del self.open[at:]

    def article_blocks(self) -> list[tuple[Element, str]]:
        """The blocks outside elements whose name marks them as no part of the article.

        A name doesn't count for an element that holds an article or main
        element or, on a page without these, most of the text. Within an article a
        name such as "ad-free body" doesn't count for an element that holds most of it.
        """
        for e, text in self.blocks:
            e.length += len(text)
            e.own += len(text)
        for e in reversed(self.elements):
            e.around.length += e.length
            e.around.own += 0 if e.mostly else e.own
            e.around.holds_article |= e.holds_article or e.is_article
        plain = not any(e.article for e, _ in self.blocks)
        for e in self.elements:
            e.outside = e.around.outside
            if e.named and not e.holds_article:
                article = e.around.article
                if plain:
                    e.outside |= 2 * e.length <= self.root.length
                else:
                    e.outside |= e.mostly or article is None or 2 * e.own <= article.own
        return [(e, text) for e, text in self.blocks if not e.outside]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        marked = self.marked(attrs)
        element = Element(tag, aside=self.is_aside(tag, attrs), named=marked > 0, mostly=marked >= 0.5)
        if tag in INLINE and not element.aside and not element.named:
            self.add(element)
            return
        self.end_block()
        if tag in VOID:
            return
        at = self.innermost().block
        if at >= 0 and (name := self.open[at].tag) in ENDS and (ENDS[name] is None or tag in ENDS[name]):
            self.close_from(at)
        element.is_article = tag in ("article", "main") and not element.named
        if tag in ("html", "body", "main", "article"):
            element.named = False
        self.add(element)

    def is_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE or tag == "header" and self.innermost().article is None:
            return True
        given = dict(attrs)
        return "hidden" in given or given.get("aria-hidden") == "true" or bool(re.search(r"display:\s*none", given.get("style") or ""))

    def marked(self, attrs: list[tuple[str, str | None]]) -> float:
        """The share of words in an element's names that mark it as no part of the article."""
        given = dict(attrs)
        names = _NAME.findall(" ".join(given.get(a) or "" for a in ("class", "id", "role")))
        return sum(name.lower() in ASIDE_NAMES for name in names) / max(len(names), 1)

    def handle_endtag(self, tag: str) -> None:
        if places := self.places[tag]:
            at = places[-1]
            if any(e.tag not in INLINE or e.aside or e.named for e in self.open[at:]):
                self.end_block()
            self.close_from(at)

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def content_paths(blocks: list[tuple[Element, str]], outer: dict[int, int], share: float) -> set[int]:
    """The element paths that hold an article; `outer` has the path around each.

    For every path, the length of its text and its punctuation are taken per
    block. Both are smoothed with those of the paths under the same parent, so
    that a heading stays with its paragraphs, and multiplied. Paths that reach
    `share` of the highest product are content.
    """
    totals = defaultdict(lambda: [0, 0, 0])
    for element, text in blocks:
        total = totals[element.path]
        total[0] += len(text)
        total[1] += len(_PUNCTUATION.findall(text))
        total[2] += 1
    longest, densest = defaultdict(float), defaultdict(float)
    for path, (length, marks, n) in totals.items():
        longest[outer[path]] = max(longest[outer[path]], length / n)
        densest[outer[path]] = max(densest[outer[path]], marks / n)
    fused = {
        path: (length / n + longest[outer[path]]) / 2 * (1 + (marks / n + densest[outer[path]]) / 2)
        for path, (length, marks, n) in totals.items()
    }
    highest = max(fused.values(), default=0)
    return {path for path, value in fused.items() if value >= share * highest}


def content_blocks(blocks: list[tuple[Element, str]], outer: dict[int, int], share: float) -> list[str]:
    """The texts on content paths, and what else belongs to the elements that hold them.

    That is all in the same article or main element, and elsewhere the lists,
    tables, quotes and headings directly in the element around a content block.
    """
    paths = content_paths(blocks, outer, share)
    content = [e for e, _ in blocks if e.path in paths]
    whole = {e.outermost for e in content} - {None}
    holders = {e.holder for e in content} - {None}
    return [
        text for e, text in blocks if e.path in paths or e.outermost in whole or e.in_text and e.holder in holders
    ]


def main_text(html: str, share: float = 0.1) -> str:
    """The text of a page's article, its blocks in page order joined by one space."""
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    outer = {0: 0} | {path: around for (around, _), path in parser.paths.items()}
    return " ".join(content_blocks(parser.article_blocks(), outer, share))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace a page's html by its main text and the text's length in characters.

    The new columns are text and n_chars; columns of these names are replaced.
    Whole pages are read. A null or empty page, or one without an article, has
    an empty text.
    """

    def extract(batch: pa.RecordBatch) -> list:
        texts = [main_text(page) for page in plain_strings(batch.column(html)).to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_columns(pages, "text string, n_chars long", extract, html, (html,))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
