"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree of styles: a node stands for a path of tags with
their classes.  A node is important if its content differs between pages, measured as entropy.
At the other nodes, what page after page repeats is the site's and is removed; what only few
pages say there stays.  Elements that their own markup declares to be a menu, an advert, a form and
so on are left out too, unless they turn out to hold the main text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.scratch import Scratch

#: Elements whose content is never main text, wherever they stand.
DROPPED = frozenset(
    "script style noscript template head nav button select input textarea iframe svg canvas object dialog menu".split()
)
#: Elements that frame a page, but that some pages wrap around their main text.
FRAME = frozenset(("header", "footer", "aside", "form"))
#: Words that say what an element is, if they name all of it.
WHAT = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|cookies?|consent|popup|modal|newsletter|subscribe|"
    r"subscriptions?|comments?|replies|disqus|share|sharing|social|related)"
)
#: The same for places in a layout, which may hold anything.
WHERE = r"(?:banner|sidebar|side|footer|header|masthead|notices?|widgets?|contentinfo|complementary|search)"
#: Words that may follow or go before without changing what the element is.
PART = (
    r"(?:area|bar|block|body|box|buttons?|container|form|group|inner|items?|left|links?|list|main|outer|panel|posts?|primary|right|"
    r"secondary|section|signup|site|slot|thread|top|bottom|unit|wrap|wrapper|page|global|\d+)"
)
DECLARED = re.compile(rf"(?:{PART}[_-]*)*(?:(?P<what>{WHAT})|{WHERE})(?:[_-]*(?:{PART}|{WHAT}|{WHERE}))*[_-]*", re.I)
#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind, or the end of what they stand in, begins.
CLOSED_BY = {"p": frozenset(("p",)), "li": frozenset(("li",)), "td": frozenset(("td", "th")), "th": frozenset(("td", "th")),
             "tr": frozenset(("tr",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "option": frozenset(("option",))}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass(eq=False)
class Element:
    """An open element; ``framing`` ones are left out unless they hold most of the page's text or an article's title."""

    tag: str
    style: str
    dropped: bool = False
    framing: bool = False
    titled: bool = False
    size: int = 0


@dataclass(frozen=True)
class Block:
    """A run of text between block elements, and its place in the site's style tree."""

    path: str
    text: str
    within: tuple[Element, ...] = field(repr=False)

    @property
    def articles(self) -> list[Element]:
        return [e for e in self.within if e.tag in ("article", "main")]


def declared(tag: str, names: list[str], in_article: bool) -> tuple[bool, bool]:
    """Whether an element is surely not main text, and whether it looks like a part of the page's frame."""
    if tag in ("html", "body", "article", "main"):
        return tag in DROPPED, False
    found = [m for name in names for word in name.split() if (m := DECLARED.fullmatch(word))]
    return tag in DROPPED or any(m["what"] for m in found), (tag in FRAME and not (tag == "header" and in_article)) or bool(found)


def blocks(page: str) -> list[Block]:
    """The blocks of a page that its own markup doesn't declare to be something else, in order."""
    stack: list[Element] = []
    found: list[Block] = []
    words: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text and not any(e.dropped for e in stack):
            found.append(Block("/".join(e.style for e in stack if e.tag not in INLINE), text, tuple(stack)))
            for element in stack:
                element.size += len(text)
        words.clear()

    at = 0
    for token in TOKEN.finditer(page):
        words.append(page[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            words.append(" ")
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None and (tag not in INLINE or all(e.tag in INLINE for e in stack[depth:])):
                del stack[depth:]
            continue
        if tag in CLOSED_BY:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag in CLOSED_BY[tag]:
                    del stack[i:]
                    break
                if stack[i].tag not in INLINE and stack[i].tag != "p":
                    break
        if tag in VOID or token[4].endswith("/"):
            continue
        named = {k.lower(): a or b or c for k, a, b, c in NAMED.findall(token[4])}
        in_article = any(e.tag in ("article", "main") for e in stack)
        if tag == "h1" and in_article:
            for element in stack:
                element.titled = True
        stack.append(Element(tag, f"{tag}.{named['class']}" if named.get("class") else tag, *declared(tag, list(named.values()), in_article)))
    words.append(page[at:])
    end_block()
    total = sum(len(b.text) for b in found)
    return [b for b in found if not any(e.framing and not e.titled and 2 * e.size <= total for e in b.within)]


def main_blocks(page: str) -> list[Block]:
    """The blocks in article or main elements, if these are one article or most of the text; else all blocks."""
    found = blocks(page)
    inside = [b for b in found if b.articles]
    single = len({id(b.articles[0]) for b in inside}) == 1
    most = 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in found)
    return inside if inside and (single or most) else found


def digest(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def said_at_nodes(found: list[Block]) -> dict[str, int]:
    """A digest of what a page says at each node of its style tree."""
    said: dict[str, list[str]] = {}
    for block in found:
        said.setdefault(block.path, []).append(block.text)
    return {path: digest(path, *texts) for path, texts in said.items()}


def _style_content(pages: DataFrame) -> DataFrame:
    """host, page, path, content: digests of what each page says at each node of its style tree.

    Pages whose main texts differ in numbers only, such as dates and counters, share a digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                found = main_blocks(source)
                page = digest(*(re.sub(r"\d+", "", b.text) for b in found))
                rows += [(host, page, digest(path), content) for path, content in said_at_nodes(found).items()]
            hosts, *numbers = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), *(pa.array(n, pa.int64()) for n in numbers)], ["host", "page", "path", "content"])

    return pages.select("host", "html").mapInArrow(run, "host string, page long, path long, content long")


def repeated_content(said: DataFrame, least_pages: int = 5, least_entropy: float = 0.3, least_share: float = 0.1) -> DataFrame:
    """(host, repeated): digests of what a host repeats at nodes whose content hardly differs between its pages.

    said has host, page, path and content.  Importance is the entropy of a node's content over the
    pages that have it, as a share of the most that so many pages can have.  Copies of a page count
    once.  Nodes on fewer than ``least_pages`` pages tell nothing and count as important.  Content
    is the site's if at least two pages, and ``least_share`` of those with the node, have it.
    """
    counts = said.groupBy("host", "page", "path").agg(F.min("content").alias("content")).groupBy(
        "host", "path", "content").agg(F.count("*").alias("n"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    dull = (
        counts.groupBy("host", "path")
        .agg(total.alias("pages"), (entropy / F.log(total)).alias("importance"))
        .where((F.col("pages") >= least_pages) & (F.col("importance") < least_entropy))
    )
    return (
        counts.join(dull, ["host", "path"])
        .where((F.col("n") >= 2) & (F.col("n") >= least_share * F.col("pages")))
        .groupBy("host")
        .agg(F.collect_list("content").alias("repeated"))
    )


def extract_main_text(pages: DataFrame, salts: int = 32) -> DataFrame:
    """page_id, url and text: the main text of each page, blocks parted by an empty line.

    If a page marks one article, or its articles hold most of the text, only what is inside counts.
    White space within a block becomes one space and character references are decoded.  Null or empty html gives an
    empty text; a null or odd url makes the page part of one nameless host.  Repeated rows stay.
    Pages of a large host are dealt over ``salts`` groups.  Other columns of pages play no part.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    filled = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, repeated in zip(batch.column("html").to_pylist(), batch.column("repeated").to_pylist(), strict=True):
                found = main_blocks(source)
                said = said_at_nodes(found) if repeated else {}
                texts.append("\n\n".join(b.text for b in found if not repeated or said[b.path] not in repeated))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    with Scratch(pages.sparkSession, "styles") as scratch:
        said = scratch.save(_style_content(filled))
        sites = scratch.save(repeated_content(said), keep=True)
    salted = sites.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (
        filled.withColumn("salt", F.pmod(F.xxhash64("page_id", "html"), F.lit(salts)).cast("int"))
        .join(salted, ["host", "salt"], "left")
        .select("page_id", "url", "html", "repeated")
        .mapInArrow(run, f"{kinds}, text string")
    )


def main_text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """What does each web page say, without everything around its article?"""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
