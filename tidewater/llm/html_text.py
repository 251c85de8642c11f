"""The main text of web pages, without what a site repeats around it.

A site's template is found by counting: every element that can hold others, menus and footers
included, is hashed with all it holds, and Spark counts on how many different pages of its host it
recurs.  Those on many pages are deleted.  What counting can't find, such as adverts that change with
each page or the menu of a host with few pages, is known by the names and classes of its elements.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import compress

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.components import cut_lineage

MARKUP = r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)"""
TAG = re.compile(MARKUP + r"""((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(>|\Z)""", re.S)
#: For the rest of a page behind a tag that never ends: quotes mean nothing there, and a tag ends before the next.
PLAIN_TAG = re.compile(MARKUP + r"([^<>]*+)(>)", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup.
RAW = set("script style textarea title noscript iframe".split())
#: Elements that are never main text; ``header`` and ``footer`` only outside an article.
OUTSIDE = set("head nav aside form button select svg template dialog header footer".split()) | RAW
#: Words in a class, id or role that mark such elements.
MARKS = set("""ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice
    popup modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment
    comments share social related widget""".split())
#: Elements that stand within a line; all others begin and end a block.
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that hold others, and may so be a part of a template.
CONTAINERS = set("aside blockquote center details div dl figure footer form header menu nav ol section table ul".split())
LEVELS = {"article": 2, "main": 1}


def main_text(page: str, recurring: frozenset[int] | set[int] = frozenset()) -> tuple[str, list[int]]:
    """The text of one page without ``recurring`` elements, and the hashes of its container elements.

    If there is an article (or else a ``main`` element) with text in it, only that counts.  The last
    hash is that of the whole page.  The time is linear in the length of the page.
    """
    # Level and text of each piece, and whether it stays.
    pieces: list[tuple[int, str]] = []
    stays = bytearray()
    hashes: list[int] = []
    # First piece and end of each recurring element.
    gone: list[tuple[int, int]] = []
    # Open elements: name, whether outside the text, level, number of pieces before it, and what it holds so far:
    # its texts and the hashes of its elements.
    open_: list[tuple[str, bool, int, int, list[str]]] = [("", False, 0, 0, [])]
    names = Counter()

    def end():
        name, _, _, before, holds = open_.pop()
        names[name] -= 1
        if not holds:
            return
        digest = xxhash.xxh64_intdigest("\0".join([name, *holds]).encode("utf-8", "surrogatepass")) >> 1
        if open_:
            open_[-1][4].append(f"\1{digest:x}")
        if name in CONTAINERS or not open_:
            hashes.append(digest)
            if digest in recurring:
                gone.append((before, len(pieces)))

    def add(text):
        if text:
            _, outside, level, _, holds = open_[-1]
            pieces.append((level, html.unescape(text)))
            stays.append(not outside)
            if not text.isspace():
                holds.append(text)

    at, tag = 0, TAG
    while match := tag.search(page, at):
        closing, name, rest, finish = match[1], (match[2] or "").lower(), match[3], match[4]
        if name and not finish:
            tag = PLAIN_TAG
            continue
        add(page[at:match.start()])
        at = match.end()
        if not name:
            continue
        _, outside, level, _, _ = open_[-1]
        if name not in INLINE:
            pieces.append((level, " "))
            stays.append(not outside)
        if closing:
            while names[name] > 0:
                found = open_[-1][0] == name
                end()
                if found:
                    break
        elif name in RAW:
            finish = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(page, at)
            at = finish.start() if finish else len(page)
        elif name not in VOID:
            if name in OUTSIDE:
                outside |= not (level == 2 and name == "header")
            elif name not in ("html", "body", "article", "main") and rest:
                words = re.split(r"[^a-z0-9]+", " ".join(NAMES.findall(rest)).lower())
                outside |= not MARKS.isdisjoint(words)
            open_.append((name, outside, max(level, LEVELS.get(name, 0)), len(pieces), []))
            names[name] += 1
    add(page[at:])
    while open_:
        end()
    # An element ends after those within it, so from the last to the first each piece is deleted once.
    first = len(pieces)
    for before, after in reversed(gone):
        if before < first:
            stays[before:min(after, first)] = bytes(min(after, first) - before)
            first = before
    pieces = list(compress(pieces, stays))
    level = max((level for level, text in pieces if not text.isspace()), default=0)
    return " ".join("".join(text for own, text in pieces if own >= level).split()), hashes


def site_templates(pages: DataFrame, host: str, html_column: str, least_pages: int = 5, least_share: float = 0.01) -> DataFrame:
    """The elements that recur on at least ``least_pages`` pages and ``least_share`` of the pages of their host.

    Returns ``host`` and ``recurring``, their hashes.  Pages that are alike count once, so that copies of one
    article don't make a template of it.  The share is small because each section of a site may have its own
    menu.  It also bounds the result: a host has at most 1 / ``least_share`` times as many such elements as
    an average page of it has elements.
    """
    def elements(batches):
        for batch in batches:
            found = [main_text(page or "")[1] or [0] for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([page[-1] for page in found], pa.int64()),
                 pa.array([sorted(set(page[:-1])) for page in found], pa.list_(pa.int64()))], ["host", "page", "elements"])

    held = cut_lineage(pages.where(F.col(host).isNotNull()).select(F.col(host).alias("host"), F.col(html_column).alias("html"))
                       .mapInArrow(elements, "host string, page long, elements array<long>").dropDuplicates(["host", "page"]))
    sizes = held.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    return held.select("host", F.explode("elements").alias("element")).groupBy("host", "element").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= least_pages).join(sizes, "host").where(F.col("n") >= least_share * F.col("pages")) \
        .groupBy("host").agg(F.collect_list("element").alias("recurring"))


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", least_pages: int = 5,
                 least_share: float = 0.01, most_broadcast: int = 100_000, salts: int = 64) -> DataFrame:
    """Add ``text``: the main text of each page, its blocks in page order, with single spaces.

    Elements that recur on at least ``least_pages`` pages and ``least_share`` of the pages of their
    host are left out.  A page without a host has no template to compare with.  A null or empty page
    has the text ``""``.  A column ``text`` is replaced; all others pass through, and repeated rows
    stay.  A page is read as a whole, however long.  Up to ``most_broadcast`` hashes of templates are
    broadcast; more are joined by host, the pages of each host dealt over ``salts`` groups.
    """
    pages = pages.drop("text")
    columns = pages.columns
    host, salt, known = (_free_name(columns, name) for name in ("host", "salt", "recurring"))
    keyed = pages.withColumn(host, F.lower(F.try_parse_url(F.col(url_column), F.lit("HOST"))))
    templates = cut_lineage(site_templates(keyed, host, html_column, least_pages, least_share)) \
        .select(F.col("host").alias(host), F.col("recurring").alias(known))
    if (templates.agg(F.sum(F.size(known))).first()[0] or 0) <= most_broadcast:
        joined = keyed.join(F.broadcast(templates), host, "left")
    else:
        joined = keyed.withColumn(salt, F.pmod(F.xxhash64(html_column, url_column), F.lit(salts))).join(
            templates.withColumn(salt, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))), [host, salt], "left")
    schema = T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())])

    def read(batches):
        for batch in batches:
            texts = [main_text(page or "", frozenset(gone or ()))[0] for page, gone in zip(
                batch.column(html_column).to_pylist(), batch.column(known).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in columns] + [pa.array(texts, pa.string())],
                                             [*columns, "text"])

    return joined.select(*columns, known).mapInArrow(read, schema)


def _free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores before it as long as a column has that name."""
    while name.lower() in {column.lower() for column in columns}:
        name = f"_{name}"
    return name
