"""Main text of web pages, with each site's template removed.

A site's pages share menus, banners and boxes. A page is read once: what says that it is not
the article (a menu, a form, an advertisement, reader comments) goes, and every other element
subtree that could be a box is hashed and listed with the text in it. Spark counts per host on
how many different pages a subtree occurs; one that recurs is template, and its text is deleted
from the lists. The pages' source takes no part in any shuffle.

Names of classes and ids count by their parts, so ``comment-list`` holds comments, while
``has-sidebar`` only says how a page is laid out. An element that holds the article is never
dropped. Within an article, paragraphs and headings stay whatever their ids and however often a
site repeats them, and so does a section that is named after its own heading.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import add_columns
from quarry.llm.html_tree import INLINE, Element, block_pieces, lines, read
from quarry.sources.tables import read_table, spread_for_parsing
from quarry.sources.work import WorkTables

#: A template subtree is on so many different pages of its host, however many pages that has.
MIN_PAGES = 5

_CHROME = frozenset("nav footer aside form button select dialog menu".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th tr dt dd figcaption".split())
_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form".split())
#: Parts of class and id names that mark what is not the article.
_NAMES = frozenset("""banner popup modal sidebar menu nav navbar navigation breadcrumb breadcrumbs footer share sharing social
related promo""".split())
#: Those of adverts, notices and reader comments, which are prose too, so that no other sign gives them away.
_FOREIGN = frozenset("""ad ads advert adverts advertisement advertisements sponsor sponsored comment comments disqus replies
cookie cookies consent gdpr notice newsletter subscribe signup""".split())
#: Parts that make a name say how an element looks or behaves, not what it is.
_MODIFIERS = frozenset("has no with without is js enabled disabled open closed on off".split())
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

#: One page: its text, the possible template subtrees with the subtree around each (-1: none), and the
#: text's pieces with their block and innermost possible subtree. Pages without such subtrees have no pieces.
_PAGE = "text STRING, boxes ARRAY<BIGINT>, around ARRAY<INT>, blocks ARRAY<INT>, owners ARRAY<INT>, pieces ARRAY<STRING>"


def _parts(names: str) -> set[str]:
    """Lower-case parts of the names in a class or id attribute, without names that only modify."""
    found: set[str] = set()
    for name in names.split():
        parts = {part.lower() for part in _PART.findall(name)}
        if parts.isdisjoint(_MODIFIERS):
            found |= parts
    return found


class _Page:
    """What each element of a page holds, gathered from the innermost elements outwards in one pass."""

    def __init__(self, html: str):
        self.elements, self.pieces = read(html)
        n = len(self.elements)
        self.style = [_parts(e.attribute("class")) if e.attributes else set() for e in self.elements]
        self.size, self.linked = [0] * n, [0] * n
        self.headed, self.holds_article, self.holds_foreign = [False] * n, [False] * n, [False] * n
        self.hash = [0] * n
        own: list[list[str]] = [[] for _ in range(n)]
        for index, text in self.pieces:
            self.size[index] += len(text.strip())
            own[index].append(text)
        inner: list[list[int]] = [[] for _ in range(n)]
        for i in range(n - 1, -1, -1):
            element = self.elements[i]
            source = "\0".join([element.tag, element.attributes, *own[i], *map(str, inner[i])])
            self.hash[i] = int.from_bytes(hashlib.blake2b(source.encode("utf-8", "surrogatepass"), digest_size=8).digest(),
                                          "little", signed=True)
            if element.tag == "a":
                self.linked[i] = self.size[i]
            if i:
                above = element.parent
                inner[above].append(self.hash[i])
                self.size[above] += self.size[i]
                self.linked[above] += self.linked[i]
                self.headed[above] |= self.headed[i] or re.fullmatch("h[1-6]", element.tag) is not None
                self.holds_article[above] |= self.holds_article[i] or element.tag in ("article", "main") and not (
                    self.style[i] & _FOREIGN)
                self.holds_foreign[above] |= self.holds_foreign[i] or bool(self.style[i] & _FOREIGN)

    def is_wrapper(self, i: int) -> bool:
        """Whether an element is around the article, or around most of a page that marks none, headings included."""
        if self.holds_article[0] or not self.headed[i] or 2 * self.size[i] <= self.size[0]:
            return self.holds_article[i]
        element = self.elements[i]
        names = self.style[i] | _parts(element.attribute("id"))
        return (element.tag not in _CHROME or element.tag == "form") and names.isdisjoint(_FOREIGN)

    def is_marked(self, i: int, in_article: bool) -> bool:
        """Whether the element says that it is not the article."""
        element, style = self.elements[i], self.style[i]
        if element.tag == "head":
            return True
        if element.tag in ("html", "body", "main") or self.is_wrapper(i):
            return False
        if element.tag == "article":
            return bool(style & _FOREIGN)
        if element.tag in _CHROME or element.tag == "header" and not in_article:
            return True
        if not element.attributes.strip():
            return False
        if element.attribute("role").lower() in _ROLES:
            return True
        name = _parts(element.attribute("id"))
        mostly_links = 2 * self.linked[i] > self.size[i]
        if not in_article:
            return bool((style | name) & (_NAMES | _FOREIGN))
        if element.tag in _PROSE:
            return bool(style & (_NAMES | _FOREIGN)) and (mostly_links or element.tag == "li" and bool(style & _FOREIGN))
        if style & _FOREIGN:
            return True
        return bool((style | name) & (_NAMES | _FOREIGN)) and (mostly_links or self.holds_foreign[i] or not self.headed[i])


def read_page(html: str) -> dict:
    """A page's main text and its possible template subtrees, as the fields of ``_PAGE``."""
    page = _Page(html)
    elements: list[Element] = page.elements
    dropped, article = [False] * len(elements), [False] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        article[i] = article[element.parent] or element.tag in ("article", "main")
        dropped[i] = dropped[element.parent] or page.is_marked(i, article[i])
    if any(a and not d for a, d in zip(article, dropped)):
        dropped = [d or not a for a, d in zip(article, dropped)]
    boxes, around, owner = [], [], [-1] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        owner[i] = owner[element.parent]
        if not (dropped[i] or not page.size[i] or page.is_wrapper(i) or element.tag in INLINE
                or element.tag in ("html", "body", "main", "article") or article[i] and element.tag in _PROSE):
            around.append(owner[i])
            boxes.append(page.hash[i])
            owner[i] = len(boxes) - 1
    found = block_pieces(elements, page.pieces, dropped)
    made = {"text": lines([(block, text) for block, _, text in found]), "boxes": boxes, "around": around}
    found = found if boxes else []
    return made | {"blocks": [block for block, _, _ in found], "owners": [owner[i] for _, i, _ in found],
                   "pieces": [text for _, _, text in found]}


def without_template(page: dict, template: set[int]) -> str:
    """The text of a page as ``read_page`` gives it, without that in ``template`` subtrees."""
    gone: list[bool] = []
    for box, above in zip(page["boxes"], page["around"]):
        gone.append(box in template or above >= 0 and gone[above])
    return lines([(block, text) for block, box, text in zip(page["blocks"], page["owners"], page["pieces"])
                  if box < 0 or not gone[box]])


def main_text(html: str) -> str:
    """The main text of a page by itself."""
    return read_page(html)["text"]


def _read_pages(column: pa.Array) -> dict:
    pages = [read_page(source.as_py() or "") for source in column]
    return {name: [page[name] for page in pages] for name in ("text", "boxes", "around", "blocks", "owners", "pieces")}


def _remove_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, page, template) to (row, text)."""
    for batch in batches:
        texts = [without_template(page, set(template)) if template else page["text"]
                 for page, template in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text`` (one line per block, empty if none) and ``n_chars``.

    A null page is empty, and pages without a readable address form one host. Pages with the same
    main text count once, so a copied page is not its own template. Input columns named like the
    new ones are replaced; ``keep`` names the input columns to return (default: all).
    """
    work = WorkTables(pages.sparkSession, "page-text")
    names = [c for c in (pages.columns if keep is None else keep) if c not in ("text", "n_chars")]
    host = F.lower(F.coalesce(F.regexp_extract(F.col(f"`{url}`"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.xxhash64(host).alias("host"),
                        F.col(f"`{html}`").alias("html"))
    parsed = work.keep(add_columns(spread_for_parsing(rows), "html", _PAGE, _read_pages, ["row", "host"]))
    listed = parsed.filter(F.size("boxes") > 0)
    page = F.xxhash64("host", "text", "boxes")
    found = listed.select("host", page.alias("page"), F.xxhash64("text").alias("text"),
                          F.explode(F.array_distinct("boxes")).alias("box")).distinct()
    often = (found.select("host", "box", "text").distinct().groupBy("host", "box").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") >= MIN_PAGES).select("host", "box"))
    templates = work.keep(found.join(often, ["host", "box"]).groupBy("page").agg(F.collect_set("box").alias("template")))
    schema = parsed.select("row", "text").schema
    cleaned = (listed.withColumn("page", page).join(templates, "page", "left")
               .select("row", F.struct("text", "boxes", "around", "blocks", "owners", "pieces").alias("page"), "template")
               .mapInArrow(_remove_templates, schema))
    plain = parsed.filter(F.size("boxes") == 0).select("row", "text")
    return plain.unionByName(cleaned).select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def page_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
