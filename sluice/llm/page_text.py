"""Main text of web pages by deducing the template of their site.

Pages of one host are made from a template. Its elements show in how often they
occur: elements with the same occurrence vector over the host's pages form an
equivalence class, and a class of two or more elements found on most pages
belongs to the template. Classes nest by their place in the page. A block of text
with the occurrence vector of the element around it is text of the template, as it
comes with that element on every page, and is left out. The slots of the template
that hold navigation, adverts, forms and the like are named by their elements; of
the others, the article is in the template's ``article`` or ``main`` elements, or
else in the slot that takes nearly all the text.

Occurrence vectors are never gathered. A checksum over (page, count) stands for
each, so a host of any size is a grouped sum.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read_table, stored

#: Share of a host's pages that an element of the template is on, and of its text that the article's slot takes.
MOST_PAGES, MOST_TEXT = 0.5, 0.9
#: Share of a host's own text from which its ``article`` and ``main`` elements are taken together as the slot, and of a page's text that its template can hold.
HALF = 0.5
#: Stands for all ``article`` and ``main`` elements of a page as one place.
ARTICLES = "articles"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|object)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z!?][^>]*+>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
_IN_ARTICLE = re.compile(r"/(article|main)\b")
#: Elements that are no part of the article, unless they hold it whole.
_ASIDE = set("nav footer aside form button dialog menu audio video canvas".split())
#: Words in an element's class, id or role that mark it as no part of the article, unless it holds it whole.
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted recommended"
    " related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements whose name says what they hold; those that hold text themselves, such as paragraphs and headings, are named by their content.
_CONTAINERS = set("div section span ul ol dl table nav header footer form menu".split())
#: Levels of nesting that tell places apart; text further inside belongs to the last of them.
DEEPEST = 100
#: Elements that end a block of text.
_BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header"
    " hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that give text its place in the page.
_PLACE = set("html body div section article main nav aside header footer form table ul ol dl dialog menu center".split())


def read_page(page: str | None, slot: str | None = None) -> tuple[Counter, list[tuple[str, str]]]:
    """How often each place occurs on a page, and its blocks of text with their places, in order.

    Text of elements that can't belong to an article is left out, unless they hold the
    article: the ``slot``, or an ``article`` or ``main`` element with no less text than
    the articles around them. Character references are decoded and white space inside a
    block becomes one blank.
    """
    places: Counter = Counter()
    blocks: list[tuple[str, list[tuple[int, str]]]] = []
    open_elements: list[tuple[str, str, int]] = []
    # Elements that seem to be no part of the article, by number, with the one around each; 0 is the page.
    around, slotted = [0], set()
    titled: tuple[list[int], list[int]] = ([], [])
    path, aside, buffer, at = "", 0, [], 0
    page = page or ""

    def flush() -> None:
        if buffer:
            blocks.append((path, buffer.copy()))
            buffer.clear()

    # After the last ">" no tag can end, and looking for one from every "<" would take long.
    end = page.rfind(">") + 1
    open_tags: Counter = Counter()
    m = None
    for m in _TOKEN.finditer(page, 0, end):
        if m.start() > at:
            buffer.append((aside, page[at : m.start()]))
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            buffer.append((aside, " "))
        if tag in _BLOCK:
            flush()
        if m[2]:
            while open_tags[tag]:
                name, path, aside = open_elements.pop()
                open_tags[name] -= 1
                if name == tag:
                    break
        elif (tag in _PLACE or "class" in m[4] or "id" in m[4] or "role" in m[4]) and not m[4].endswith("/") and tag not in _VOID:
            named = {a[0].lower(): a[1] or a[2] or a[3] for a in _NAMED.findall(m[4])}
            open_elements.append((tag, path, aside))
            open_tags[tag] += 1
            inside = _IN_ARTICLE.search(path)
            if inside:  # there an id names a section by its title
                named.pop("id", None)
            words = {w.lower() for value in named.values() for w in _WORD.findall(value)} if tag in _CONTAINERS or not inside else set()
            header = tag == "header" and not inside
            marked = tag in _ASIDE or header or tag not in ("html", "body", "main") and not words.isdisjoint(_ASIDE_WORDS)
            if marked:
                around.append(aside)
                aside = len(around) - 1
            if tag in ("article", "main"):
                titled[marked].append(aside)
            if tag in _PLACE and len(open_elements) <= DEEPEST:
                path = f"{path}/{tag}" + "".join("." + w for w in named.get("class", "").split())
                places[path] += 1
                if path == slot:
                    slotted.add(aside)
    if m is None or not _unclosed(m):
        buffer.append((aside, page[at:].split("<!--")[0]))
    flush()
    kept = _kept_elements(blocks, around, slotted, titled)
    texts = ((place, _SPACE.sub(" ", entities.unescape("".join(t for n, t in pieces if n in kept))).strip()) for place, pieces in blocks)
    return places, [(place, text) for place, text in texts if text]


def _unclosed(m: re.Match) -> bool:
    """Whether a comment or script is missing its end, so that it takes the rest of the page."""
    if m[1]:
        return not re.search(rf"</{m[1]}\s*>\Z", m[0], re.I)
    return m[0].startswith("<!--") and not m[0].endswith("-->")


def _kept_elements(blocks: list, around: list[int], slotted: set[int], titled: tuple[list[int], list[int]]) -> set[int]:
    """Numbers of the elements whose text stays: the page, and those that hold its article."""
    if not any(slotted) and not any(titled[0]) and not titled[1]:
        return {0}
    whole, articles = [0] * len(around), [0] * len(around)
    for place, pieces in blocks:
        for n, text in pieces:
            size = len(text.strip())
            whole[n] += size
            articles[n] += size if _IN_ARTICLE.search(place) else 0
    for n in range(len(around) - 1, 0, -1):
        whole[around[n]] += whole[n]

    def with_outer(numbers: Iterable[int]) -> set[int]:
        found = {0}
        for n in numbers:
            while n not in found:
                found.add(n)
                n = around[n]
        return found

    sure, kept = with_outer(slotted), {0}
    # Articles that are marked themselves, as comments often are, count only where no others have text.
    for holding in (with_outer(titled[0]), with_outer(titled[0] + titled[1])):
        kept = {0}
        for n in range(1, len(around)):
            if around[n] in kept and (n in sure or n in holding and whole[n] >= articles[around[n]]):
                kept.add(n)
        if any(articles[n] for n in kept):
            break
    return kept


_VOID = set("area base br col embed hr img input link meta param source track wbr".split())


def _text_mark(place: str, text: str) -> int:
    """A number that names a block of text at its place; never 0, which stands for the place itself."""
    return int.from_bytes(hashlib.blake2b(f"{place}\0{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) or 1


def _occurrences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host, place and block of text, summed over a task's pages: pages, two checksums of the occurrence vector, and characters."""
    held: dict[tuple[str, str, int], list[int]] = {}
    for frame in frames:
        for host, key, page in zip(frame["host"], frame["key"], frame["html"], strict=True):
            places, blocks = read_page(page)
            chars: Counter = Counter()
            tokens = Counter({(place, 0): n for place, n in places.items()})
            for path, text in blocks:
                parts = path.split("/")
                for i in range(1, len(parts) + 1):
                    chars["/".join(parts[:i]), 0] += len(text)
                if _IN_ARTICLE.search(path):
                    chars[ARTICLES, 0] += len(text)
                    tokens[ARTICLES, 0] = 1
                token = path, _text_mark(path, text)
                tokens[token] += 1
                chars[token] += len(text)
            tokens["", 0] = 1
            for token, n in tokens.items():
                mark = f"{key}:{n}".encode()
                row = held.setdefault((host, *token), [0, 0, 0, 0])
                row[0] += 1
                row[1] += zlib.crc32(mark)
                row[2] += zlib.adler32(mark[::-1])
                row[3] += chars[token]
            if len(held) > 200_000:
                yield _rows(held)
                held = {}
    if held:
        yield _rows(held)


def _rows(held: dict[tuple[str, str, int], list[int]]) -> pd.DataFrame:
    return pd.DataFrame([(*k, *v) for k, v in held.items()], columns=["host", "place", "block", "pages", "mark_a", "mark_b", "chars"])


def site_templates(pages: DataFrame) -> DataFrame:
    """The template of each host: ``host``, ``slot`` and ``repeated``.

    ``slot`` is the article's place, null where the text is spread over several. An
    ``article`` or ``main`` element of the template is preferred to what it holds, and
    several of them to what is around them. ``repeated`` holds the marks of the
    template's own blocks of text.
    """
    found = pages.select("host", F.xxhash64("url", "html").alias("key"), "html").mapInPandas(
        _occurrences, "host string, place string, block long, pages long, mark_a long, mark_b long, chars long"
    )
    sums = [F.sum(c).alias(c) for c in ("pages", "mark_a", "mark_b", "chars")]
    tokens = stored(found.groupBy("host", "place", "block").agg(*sums).where("block = 0 or pages > 1"), "page-tokens")
    places, vector = tokens.where("block = 0").drop("block"), ["host", "pages", "mark_a", "mark_b"]
    classes = places.where(F.col("place") != ARTICLES).groupBy(*vector).agg(F.count("*").alias("members"))
    whole = places.where("place = ''").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    often = F.col("pages") >= MOST_PAGES * F.col("all_pages")
    around = places.select("place", *vector)
    texts = tokens.where("block != 0").join(around, ["place", *vector], "left_semi").join(whole, "host").where(often)
    outside = F.when(~F.col("place").rlike(_IN_ARTICLE.pattern), F.col("chars")).otherwise(0)
    texts = stored(texts.groupBy("host").agg(F.collect_list("block").alias("repeated"), F.sum(outside).alias("outside")), "page-repeated")
    articles = F.col("place") == ARTICLES
    own_chars = F.col("all_chars") - F.coalesce("outside", F.lit(0))
    template = (
        places.join(classes, vector, "left")
        .join(whole, "host")
        .join(texts.select("host", "outside"), "host", "left")
        .where(often & (F.col("chars") > 0))
        .where(F.when(articles, F.col("chars") >= HALF * own_chars).otherwise((F.col("members") > 1) & (F.col("chars") >= MOST_TEXT * F.col("all_chars"))))
    )
    depth = F.size(F.split("place", "/"))
    titled = F.col("place").rlike(r"/(article|main)[^/]*$")
    rank = F.when(titled, 2).when(articles, 1).otherwise(0)
    slots = template.groupBy("host").agg(F.max_by("place", F.struct(rank, F.when(titled, -depth).otherwise(depth), "place")).alias("slot"))
    return slots.join(texts.drop("outside"), "host", "full")


def article_text(page: str | None, slot: str | None, repeated: Iterable[int] | None) -> str:
    """The blocks of a page in its template's slot, joined by line breaks, without the template's own text.

    A page that is a copy of others on its host consists of repeated text and keeps it:
    text goes only if it is less than half of the slot's. It also goes only with its
    element, so a heading that recurs on every page stays with the text below it.
    """
    blocks = read_page(page, slot)[1]
    if slot == ARTICLES:
        inside = [b for b in blocks if _IN_ARTICLE.search(b[0])]
    else:
        inside = [b for b in blocks if slot and (b[0] == slot or b[0].startswith(slot + "/"))]
    inside = inside or blocks
    template = set() if repeated is None else set(repeated)
    own = []
    for _, element in groupby(inside, key=lambda b: b[0]):  # what follows each other at one place is one element's
        held = list(element)
        if not all(_text_mark(*b) in template for b in held):
            own += held
    if sum(len(t) for _, t in own) <= HALF * sum(len(t) for _, t in inside):
        own = inside
    return "\n".join(t for _, t in own)


def host_of(url):
    """Lower-case host of a URL; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def with_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the article of each page's ``html``, found by its site's template; its blocks are joined by line breaks.

    Pages without the template's slot give all text outside navigation, adverts and
    the like. Text that the template repeats is left out. A null or empty page gives an empty text. Pages without a host form one
    site. All other columns pass through.
    """

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, slots: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([article_text(*page) for page in zip(htmls, slots, repeated, strict=True)], dtype=object)

    # The pages travel as one column, so none of their own names can clash.
    placed = pages.select(F.struct("*").alias("page"), host_of(F.col("url")).alias("host"))
    sites = site_templates(pages.select("url", "html", host_of(F.col("url")).alias("host")))
    joined = placed.join(stored(sites, "page-slots").withColumnRenamed("host", "site"), F.col("host") == F.col("site"), "left")
    names = [F.col("page")[c].alias(c) for c in pages.columns if c.lower() != column.lower()]
    return joined.select(*names, extract("page.html", "slot", "repeated").alias(column))


def run_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    text = with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
