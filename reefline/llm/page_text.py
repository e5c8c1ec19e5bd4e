"""The main text of web pages, without navigation, adverts and other boilerplate.

A page's markup mostly says what belongs to its article: text inside ``<article>``,
or else ``<main>``, outside of menus, asides, forms, comments and the like.  What a site
repeats from page to page is its boilerplate, too, and is found by an index of repeated
runs.  Spark's shuffle sorts its entries, so a host may have any number of pages.

- Within a marked article, a run is a whole box (``<div>`` or ``<section>``) of any length:
  its tag with its attributes, then its words.  Boxes that a good part of the host's pages
  repeat are notices and adverts, and are dropped.  Passages that articles share stay, as
  do boxes that make up most of an article, which are then copies of it.
- On pages without such marks, the suffixes of their token streams are indexed, cut at
  ``RUN_TOKENS`` tokens.  Blocks covered by runs of several distinct pages are dropped.

Character references are decoded, white space within a block becomes one space, and
blocks are joined by an empty line.  A null or empty page has an empty text.  Repeated
rows are kept each and count as one page of their host; a null url is a host of its
own.  An empty table gives an empty result, and other columns are not read.
"""

from __future__ import annotations

import bisect
import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.session import materialize

#: Length of the repeated runs that count as boilerplate, and how many distinct pages share them.
RUN_TOKENS = 6
RUN_PAGES = 3
#: Part of a host's pages that repeat a box within their articles, if it is the site's own.
BOX_SHARE = 0.25

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose text is no part of the page: up to the end where they aren't closed, or without effect then.
_RAW_TEXT = {"script", "style", "noscript", "template", "iframe", "textarea", "title"}
_WIDGETS = {"svg", "object", "video", "audio", "canvas", "select", "button"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter nobr "
              "output picture progress q ruby rb rp rt s samp small source span strike strong sub sup time tt u var "
              "wbr math mi mn mo ms mtext mrow mfrac msup msub msubsup msqrt mroot mstyle mover munder".split())
_SPACE = {"br", "td", "th", "hr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold an article's own text.
_CHROME = {"nav", "footer", "aside", "form", "head", "dialog", "menu"}
#: Elements that sites put their notices in, also within articles.
_BOXES = {"div", "section"}
#: Words in class names, ids and roles that mark such elements, alone or with words for a container.
_CHROME_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
_CONTAINER_WORDS = set(
    "area articles bar block body bottom box btn button buttons center col column container content entries form global "
    "group header icons inner js left links list main middle outer overlay page panel post posts primary right row "
    "secondary section signup site slot sticky stories top unit wrap wrapper zone".split())


def _is_chrome(name: str, attributes: str, in_article: bool) -> bool:
    if name in _CHROME or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main") or not attributes:
        return False
    for match in _ATTRIBUTE.finditer(attributes):
        for value in (match[2] or match[3] or match[4] or "").split():
            words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower())
            if not _CHROME_WORDS.isdisjoint(words) and _CONTAINER_WORDS.issuperset(set(words) - _CHROME_WORDS):
                return True
    return False


def _box_run(tag: str, texts: list[str]) -> int:
    """A 64-bit hash of a box's tag and words."""
    return int.from_bytes(hashlib.blake2b("\n".join([tag, *texts]).encode("utf-8", "replace"), digest_size=8).digest(),
                          "little", signed=True)


def page_blocks(page: str) -> tuple[list[str], bool, list[tuple[int, int, int]]]:
    """The blocks of a page's main text, whether its markup tells them, and the boxes among them.

    A box has the hash of its run, its first block and the one after its last.
    """
    found: list[tuple[int, str]] = []  # how surely it belongs to the article: 2, 1 or 0
    parts: list[str] = []
    open_: list[tuple[str, bool, int, int, str]] = []  # element, whether left out, how sure, first block, attributes
    boxes: list[tuple[int, int, str]] = []  # first block, the one after the last, tag
    chrome, sure, at = False, 0, 0

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append((sure, text))
            parts.clear()

    def end_elements(depth: int) -> None:
        for name, _, level, first, attributes in open_[depth:]:
            if name in _BOXES and level and first < len(found):
                boxes.append((first, len(found), f"{name} {' '.join(attributes.split())}"))
        del open_[depth:]

    while tag := _TAG.search(page, at):
        if not chrome and tag.start() > at:
            parts.append(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in _RAW_TEXT or name in _WIDGETS:
            if not tag[1] and not tag[3].endswith("/"):
                close = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = close.end() if close else len(page) if name in _RAW_TEXT else at
        elif name in _SPACE:
            parts.append(" ")
        elif name not in _INLINE or (not tag[1] and name not in _VOID and _is_chrome(name, tag[3], sure == 2)):
            end_block()
            if tag[1]:
                depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
                if depth is not None:
                    end_elements(depth)
            elif name == "p" or name in _VOID:  # a paragraph ends by itself
                if name == "p" and _is_chrome(name, tag[3], sure == 2):
                    open_.append((name, True, sure, len(found), ""))
                elif open_ and open_[-1][0] == "p":
                    open_.pop()
            else:
                open_.append((name, chrome or _is_chrome(name, tag[3], sure == 2),
                              max(sure, {"article": 2, "main": 1}.get(name, 0)), len(found), tag[3]))
            chrome, sure = open_[-1][1:3] if open_ else (False, 0)
        elif tag[1] and open_ and open_[-1][0] == name:  # an inline element that was left out
            open_.pop()
            chrome, sure = open_[-1][1:3] if open_ else (False, 0)
    if not chrome:
        parts.append(page[at:])
    end_block()
    end_elements(0)
    best = max((s for s, _ in found), default=2)
    size = [sum(len(text) for s, text in found if s == level) for level in range(3)]
    if best == 2 and size[1] > size[2]:  # an article that the rest of <main> outweighs is a teaser in it
        best = 1
    kept = [i for i, (s, _) in enumerate(found) if s >= best]
    blocks = [found[i][1] for i in kept]
    runs = []
    for first, end, tag in boxes if best else ():
        first, end = bisect.bisect_left(kept, first), bisect.bisect_left(kept, end)
        if first < end:
            runs.append((_box_run(tag, blocks[first:end]), first, end))
    return blocks, best > 0, runs


_PARSED = "page_id long, url string, blocks array<string>, marked boolean, boxes array<struct<run: long, first: int, end: int>>"
_BOX_TYPE = pa.list_(pa.struct([("run", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))


def _parsed(pages: DataFrame, settled: bool) -> DataFrame:
    """The blocks of pages in which no run can be repeated, or of all others."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [page_blocks(page or "") for page in batch.column(2).to_pylist()]
            rows = [i for i, (_, marked, boxes) in enumerate(read) if (marked and not boxes) == settled]
            kept = batch.take(pa.array(rows, pa.int64()))
            boxes = [[dict(zip(("run", "first", "end"), box)) for box in read[i][2]] for i in rows]
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.array([read[i][0] for i in rows], pa.list_(pa.string())),
                 pa.array([read[i][1] for i in rows], pa.bool_()), pa.array(boxes, _BOX_TYPE)],
                ["page_id", "url", "blocks", "marked", "boxes"])

    selected = pages.select(pages["page_id"].cast("long"), pages["url"], pages["html"])
    return selected.mapInArrow(parse, _PARSED)


def _host() -> Column:
    return F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))


def without_repeated_boxes(articles: DataFrame, pages: DataFrame) -> DataFrame:
    """``articles`` (``page_id, url, blocks, boxes``) without the boxes that many of their hosts' ``pages`` repeat."""
    named = articles.withColumn("host", _host()).withColumn("page", F.xxhash64("host", "blocks"))
    runs = named.select("host", "page", F.explode("boxes.run").alias("run")).distinct()
    sizes = pages.select(_host().alias("host"), "url").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("size"))
    common = (runs.groupBy("host", "run").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= RUN_PAGES)
              .join(sizes, "host").filter(F.col("pages") >= BOX_SHARE * F.col("size")))
    repeated = runs.join(common, ["host", "run"]).groupBy("page").agg(F.collect_set("run").alias("runs"))
    dropped = F.filter("boxes", lambda box: F.array_contains("runs", box["run"]))
    others = F.filter("blocks", lambda _, i: ~F.exists("dropped", lambda box: (box["first"] <= i) & (i < box["end"])))
    mostly = 2 * F.length(F.array_join("others", "")) >= F.length(F.array_join("blocks", ""))
    return (named.join(repeated, "page", "left").withColumn("dropped", dropped)
            .withColumn("others", F.when(F.col("runs").isNotNull(), others))
            .select("page_id", "url", F.when(mostly, F.col("others")).otherwise(F.col("blocks")).alias("blocks")))


def without_repeated_runs(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id, url, blocks``) without the blocks that their hosts repeat."""
    named = pages.withColumn("host", _host()).withColumn("page", F.xxhash64("host", "blocks"))
    tokens = F.split(F.array_join("blocks", " "), " ")
    streams = named.dropDuplicates(["page"]).select("host", "page", tokens.alias("tokens"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - RUN_TOKENS + 1, F.lit(1)))
    suffixes = streams.select("host", "page", "tokens", F.explode(starts).alias("start")).select(
        "host", "page", "start", F.array_join(F.slice("tokens", F.col("start"), RUN_TOKENS), " ").alias("suffix"))
    repeated = (suffixes.groupBy("host", "suffix", "page").agg(F.lit(1).alias("one"))
                .groupBy("host", "suffix").agg(F.count("one").alias("pages")).filter(F.col("pages") >= RUN_PAGES))
    runs = suffixes.join(repeated, ["host", "suffix"]).groupBy("page").agg(F.collect_set("start").alias("runs"))
    # Entries shorter than a run, as of menus, count as wholes.
    entries = named.dropDuplicates(["page"]).select("host", "page", F.explode(F.array_distinct("blocks")).alias("entry")).filter(
        F.size(F.split("entry", " ")) < RUN_TOKENS)
    common = entries.groupBy("host", "entry").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= RUN_PAGES)
    short = entries.join(common, ["host", "entry"]).groupBy("page").agg(F.collect_set("entry").alias("entries"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for blocks, starts, entries in zip(*(column.to_pylist() for column in batch.columns[2:])):
                covered = {s + i for s in starts or () for i in range(RUN_TOKENS)}
                unique, at = [], 1
                for block in blocks:
                    n = block.count(" ") + 1
                    if block not in (entries or ()) and not covered.issuperset(range(at, at + n)):
                        unique.append(block)
                    at += n
                kept.append(unique)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(kept, pa.list_(pa.string()))],
                                             ["page_id", "url", "blocks"])

    return named.join(runs, "page", "left").join(short, "page", "left").select(
        "page_id", "url", "blocks", "runs", "entries").mapInArrow(
        keep, "page_id long, url string, blocks array<string>")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    open_ = materialize(_parsed(pages, settled=False))
    blocks = (_parsed(pages, settled=True).select("page_id", "url", "blocks")
              .unionByName(without_repeated_boxes(open_.filter("marked"), pages))
              .unionByName(without_repeated_runs(open_.filter("not marked").select("page_id", "url", "blocks"))))
    text = F.array_join("blocks", "\n\n")
    return blocks.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
