"""Main text of web pages, by the template that pages of a host share.

1. Every page gives its tokens: elements, named by their path with class and id, and
   texts of blocks. Pages of a host are compared by each token's occurrence vector, the
   number of times it stands on each page. Vectors are kept as one hash, so a host may
   have any number of pages.
2. Tokens of a host with equal vectors form a class. Where a text is in the class of
   its own element, the element always holds that text, which is therefore part of the
   template. Where it isn't, the element is a slot, filled anew on every page.
3. Classes nest by their paths. The elements that stand once on a page and hold nearly
   all of its prose are its main regions.
4. The text of a page is what fills the slots in its innermost main region, without
   menus, adverts, comments and the like, which their elements' names tell.

A host with one page has a template too: its elements, without any text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import broadcast_if_small, checkpointed
from sensorflow.llm.url_trust import url_host

#: Comments, elements without text, tags and declarations. What isn't closed reaches to the end of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|svg|iframe|textarea)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+["']?)(?:>|.*)|<[!?/][^>]*+(?:>|\Z)""", re.I | re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that hold other blocks, those that hold text, and blocks without content.
CONTAINERS = frozenset("html head body main article section div table tbody thead tfoot tr ul ol dl blockquote figure details fieldset center nav header footer aside form menu dialog select button noscript".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre address figcaption caption summary legend option title".split())
EMPTY_BLOCKS = frozenset("hr".split())
#: Elements that end when the next one of their group starts.
SIBLINGS = {tag: group for group in (frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["td", "th"]), frozenset(["tr"]), frozenset(["option"])) for tag in group}
#: Elements around an article, and words in names of such elements.
OUTSIDE_TAGS = frozenset("head nav footer aside form menu dialog select button noscript".split())
OUTSIDE_WORDS = frozenset((
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup modal overlay "
    "sidebar nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer masthead complementary contentinfo search dialog "
    "comment comments disqus respond replies share sharing social related recommended newsletter subscribe subscription signup login widget toolbar copyright").split())
#: A heading's letters count this often as prose, so that a region without its heading is no main region.
HEADING_WEIGHT = 20
#: Share of a page's prose that a main region holds.
MAIN_PERCENT = 80
#: Elements that may be open at once; further ones don't count as elements.
MAX_DEPTH = 500
#: Different pages that must have a text in common before it can be part of a template.
MIN_PAGES = 10


@lru_cache(50_000)
def step_of(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """An element's name in paths, numbers left out, and the words of its class, id and role."""
    names = [next(filter(None, found[1:]), "") for found in NAMED.findall(attributes)]
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(names)).lower())
    return ".".join([tag, *words]), frozenset(words)


def is_outside(tag: str, words: frozenset[str], in_article: bool) -> bool:
    """Whether an element holds no part of an article."""
    if tag in ("html", "body", "main"):
        return False
    if tag == "article":
        return bool(words & {"comment", "comments", "related"})
    return tag in OUTSIDE_TAGS or (tag == "header" or "header" in words) and not in_article or bool(words & OUTSIDE_WORDS)


class Page:
    """The blocks of a page: ``(path, text, prose, outside)``, and its ``elements`` by path."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, str, int, bool]] = []
        self.elements: dict[str, int] = {}
        #: Open elements: tag, path, whether outside the article, whether in an article.
        self.open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
        self.parts: list[str] = []
        self.links, self.link_letters, self.too_deep, at = 0, 0, 0, 0
        for found in MARKUP.finditer(html):
            self._text(html[at : found.start()])
            at = found.end()
            if found[3]:
                self._tag(found[3].lower(), bool(found[2]), found[4])
        self._text(html[at:])
        self._flush()

    def _text(self, text: str) -> None:
        if text:
            self.parts.append(unescape(text))
            if self.links:
                self.link_letters += len(text)

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, path, outside, _ = self.open[-1]
            prose = 0 if outside else max(0, len(text) - self.link_letters) * (HEADING_WEIGHT if tag in ("h1", "h2") else 1)
            self.blocks.append((path, text, prose, outside))
        self.parts, self.link_letters = [], 0

    def _close(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` is further in."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag == "a":
            self.links = 0 if ends else 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in EMPTY_BLOCKS:
            self._flush()
        elif tag in CONTAINERS or tag in TEXT_BLOCKS:
            self._flush()
            if self.too_deep or not ends and len(self.open) > MAX_DEPTH:
                self.too_deep += -1 if ends else 1
                return
            if ends:
                self._close(frozenset([tag]), frozenset())
                return
            if tag == "body":
                self._close(frozenset(["head"]), frozenset())
            self._close(frozenset(["p"]), CONTAINERS)
            if tag in SIBLINGS:
                self._close(SIBLINGS[tag], frozenset(["ul", "ol", "dl", "table", "select"]))
            name, words = step_of(tag, attributes)
            _, above, outside, in_article = self.open[-1]
            path = f"{above}/{name}"
            self.open.append((tag, path, outside or is_outside(tag, words, in_article), in_article or tag in ("article", "main")))
            self.elements[path] = self.elements.get(path, 0) + 1


def text_token(path: str, text: str) -> int:
    """A text in its place, as a number."""
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}".encode()) - 2**63


def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each page: element paths (``text`` 0) and texts, how often they occur, and the prose in them."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = Page(html or "")
            number = xxhash.xxh3_64_intdigest((html or "").encode()) - 2**63
            total = sum(prose for _, _, prose, _ in page.blocks)
            inside = dict.fromkeys(page.elements, 0)
            texts: dict[tuple[str, int], int] = {}
            for path, text, prose, _ in page.blocks:
                token = (path, text_token(path, text))
                texts[token] = texts.get(token, 0) + 1
                while path:
                    inside[path] += prose
                    path = path.rpartition("/")[0]
            rows += [(host, path, 0, number, n, inside[path], total) for path, n in page.elements.items()]
            rows += [(host, path, text, number, n, 0, total) for (path, text), n in texts.items()]
        kinds = [pa.string(), pa.string(), *[pa.int64()] * 5]
        columns = zip(*rows) if rows else [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["host", "path", "text", "page", "n", "prose", "total"])


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host of ``pages`` (``host, html``): ``host, regions, constants``.

    ``regions`` are the paths of its main regions, ``constants`` the texts that belong to the template.
    """
    tokens = pages.select("host", "html").mapInArrow(occurrences, "host string, path string, text long, page long, n long, prose long, total long")
    # Equal pages count once, so that copies of one page don't turn its text into a template.
    counted = (
        tokens.groupBy("host", "path", "text", "page").agg(*(F.first(c).alias(c) for c in ("n", "prose", "total")))
        .groupBy("host", "path", "text").agg(
            F.expr("bit_xor(xxhash64(page, n))").alias("vector"), F.count("*").alias("pages"), F.max("n").alias("most"), F.sum("prose").alias("prose"), F.sum("total").alias("total"))
    )
    region = (F.col("text") == 0) & (F.col("most") == 1) & (F.col("prose") > 0) & (100 * F.col("prose") >= MAIN_PERCENT * F.col("total")) & F.regexp_extract(
        "path", r"/([a-z]+)[^/]*$", 1).isin(*CONTAINERS)
    shared = checkpointed(counted.where(region | (F.col("pages") >= MIN_PAGES)).withColumn("region", region))
    elements = shared.where("text = 0").select("host", "path", "vector")
    constants = shared.where("text != 0").join(elements, ["host", "path", "vector"], "left_semi").groupBy("host").agg(F.collect_list("text").alias("constants"))
    regions = shared.where("region").groupBy("host").agg(F.collect_list("path").alias("regions"))
    return regions.join(constants, "host", "left")


def main_text(html: str | None, regions: list[str], constants: set[int]) -> str:
    """What fills the slots of a page's innermost main region, one line for each block."""
    page = Page(html or "")
    main = max((path for path in regions if path in page.elements), key=lambda path: path.count("/"), default="")
    return "\n".join(text for path, text, _, outside in page.blocks
                     if not outside and f"{path}/".startswith(f"{main}/") and (not constants or text_token(path, text) not in constants))


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page (``page_id, url, html``): ``page_id, url, text, n_chars``.

    Blocks are in the order of the page, one line each; white space in a block is one
    space, and character references are decoded. The text is empty if html is null or has
    no main text. Pages whose url names no host share one template. Repeated rows
    stay, and other columns are ignored.
    """
    located = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), "html")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["html"], batch["regions"].to_pylist(), batch["constants"].to_pylist())
            texts = [main_text(html.as_py(), regions or [], set(constants or [])) for html, regions, constants in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    known = located.join(broadcast_if_small(checkpointed(templates(located)), 20_000), "host", "left")
    return known.withColumn("page_id", F.col("page_id").cast("long")).mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
