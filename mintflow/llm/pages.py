"""The main text of web pages: what a page marks as its article, and what no other page of its host repeats.

Markup cuts a page into blocks of text.  Blocks outside the article of all pages of a host
are put together as one stream of words.  A suffix array of the stream shows runs of words
that several pages share: menus, footers, notices.  They are removed and unique runs stay,
unless their element is by its name or class no text to read, such as a form.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintflow.llm.tables import stored
from mintflow.llm.words import slices, split_words, window_hashes, word_hashes

#: Shortest run of words that counts as repeated; a power of two.
RUN_WORDS = 8
#: The stream of a larger host is cut into bundles of whole pages; what bundles share is found by hashes of runs.
BUNDLE_BYTES = 4 << 20
GROUP_BYTES = 16 << 20

ARTICLE = {"article", "main"}
#: Elements without text to read.
HIDDEN = set("head script style template noscript nav footer aside form menu button select dialog svg iframe object".split())
#: Elements whose content is no markup.
RAW = {"script", "style", "title", "textarea"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Words that name such elements in a class, an id or a role.
HIDDEN_NAMES = set(
    "ad ads advert advertisement advertising sponsored banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "footer menu nav navbar navigation newsletter notice popup promo related search share sharing sidebar social subscribe".split())
_NOT = {"no", "has", "with", "without"}

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


def _hidden(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds no text to read; a header does so only within an article."""
    if tag in HIDDEN or (tag == "header" and not in_article):
        return True
    for found in _NAMES.findall(attributes) if "=" in attributes else ():
        for name in "".join(found).lower().split():
            parts = re.split("[-_]", name)
            if parts[0] not in _NOT and (parts[0] in HIDDEN_NAMES or parts[-1] in HIDDEN_NAMES):
                return True
    return False


def page_blocks(html: str | None) -> list[tuple[str, bool, bool]]:
    """A page's blocks of text in order: the text, whether it lies in an article, and whether it is hidden.

    One pass over the page, which never goes back: an element, comment or tag that nothing
    closes lasts to the end of the page.
    """
    html = html or ""
    blocks: list[tuple[str, bool, bool]] = []
    text: list[str] = []
    opened: list[tuple[str, bool, bool]] = []  # the open elements: name, article, hidden
    count: dict[str, int] = {}
    articles = hidden = at = 0

    def end_block() -> None:
        words = "".join(text)
        text.clear()
        words = " ".join((unescape(words) if "&" in words else words).split())
        if words:
            blocks.append((words, articles > 0, hidden > 0))

    def close(name: str | None) -> None:
        nonlocal articles, hidden
        while opened:
            tag, article, quiet = opened.pop()
            count[tag] -= 1
            articles, hidden = articles - article, hidden - quiet
            if tag == name:
                break

    while (start := html.find("<", at)) >= 0:
        text.append(html[at:start])
        follows = html[start + 1 : start + 2]
        if follows in ("!", "?"):
            comment = html.startswith("<!--", start)
            end = html.find("-->" if comment else ">", start)
            at = end + (3 if comment else 1) if end >= 0 else len(html)
            continue
        if not (follows.isalpha() and follows.isascii()) and not (follows == "/" and html[start + 2 : start + 3].isalpha()):
            text.append("<")
            at = start + 1
            continue
        found = _TAG.match(html, start)
        if not found:
            at = len(html)
            break
        at, tag = found.end(), found[2].lower()
        if tag == "br":
            text.append(" ")
        if tag in INLINE or tag in VOID - {"hr"}:
            continue
        end_block()
        if found[1]:
            if count.get(tag):
                close(tag)
            continue
        if tag == "hr":
            continue
        if tag == "body":
            close(None)
        if tag in RAW:
            ending = re.compile(f"(?i)</{tag}").search(html, at)
            at = ending.start() if ending else len(html)
        own = (tag, tag in ARTICLE, tag in RAW or (tag != "body" and _hidden(tag, found[3], articles > 0)))
        opened.append(own)
        count[tag] = count.get(tag, 0) + 1
        articles, hidden = articles + own[1], hidden + own[2]
    text.append(html[at:])
    end_block()
    return blocks


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of each pair among all; equal pairs have equal ranks."""
    order = np.lexsort((second, first))
    new = np.zeros(len(order), np.int64)
    new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def repeated_words(words: np.ndarray, piece: np.ndarray, page: np.ndarray, site: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """Which words lie in a run of ``run`` words that several pages of their site have.

    The suffixes of the stream are sorted by prefix doubling as far as ``run`` words, which
    must be a power of two.  ``piece`` numbers the stretches that a run may not leave.
    """
    covered = np.zeros(len(words), bool)
    if len(words) < run:
        return covered
    rank, width = _ranks(site, words), 1
    while width < run:
        following = np.full(len(words), -1)
        inside = piece[width:] == piece[:-width]
        following[:-width][inside] = rank[width:][inside]
        rank, width = _ranks(rank, following), 2 * width
    suffixes = np.argsort(rank, kind="stable")
    groups = np.flatnonzero(np.diff(rank[suffixes], prepend=-1))
    shared = np.minimum.reduceat(page[suffixes], groups) != np.maximum.reduceat(page[suffixes], groups)
    start = np.flatnonzero(shared[rank])
    start = start[start + run <= len(words)]
    return _covered(len(words), start[piece[start + run - 1] == piece[start]], run)


def _covered(n: int, start: np.ndarray, run: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the runs of ``run`` words from ``start``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + run, -1)
    return np.cumsum(change[:-1]) > 0


class _Stream:
    """The text outside the articles of some pages as one stream of words."""

    def __init__(self, rest: pa.ListArray):
        self.of_row = np.repeat(np.arange(len(rest)), np.diff(rest.offsets.to_numpy()))
        self.at, texts, self.hidden = rest.flatten().flatten()
        self.words, self.starts = split_words(texts)
        self.block = np.repeat(np.arange(len(texts)), np.diff(self.starts))
        # a new stretch starts with each page and behind each article
        self.new = (np.diff(self.of_row, prepend=-1) != 0) | (np.diff(self.at.to_numpy(), prepend=-1) != 1)
        self.row_starts = self.starts[rest.offsets.to_numpy() - rest.offsets[0].as_py()]  # the first word of each page


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(site, page, row, start, a, b)``: every run of ``RUN_WORDS`` words by two hashes; ``start`` counts the page's words."""
    for whole in batches:
        for first in range(0, whole.num_rows, 256):
            batch = whole.slice(first, 256)
            stream = _Stream(batch["rest"])
            stretches = np.append(stream.starts[:-1][stream.new], len(stream.words))
            (a, start), (b, _) = (window_hashes(word_hashes(stream.words, which), stretches, RUN_WORDS) for which in (0, 1))
            row = stream.of_row[stream.block[start]]
            yield pa.record_batch({
                **{c: batch[c].take(pa.array(row)) for c in ("site", "page", "row")},
                "start": pa.array(start - stream.row_starts[row], pa.int32()), "a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64)),
            })


def _shared_runs(streams: DataFrame) -> DataFrame:
    """``(row, shared)``: where runs start that several pages of a site have, however many pages it has."""
    runs = streams.select("site", "page", "row", "rest").mapInArrow(_runs, "site long, page long, row long, start int, a long, b long")
    several = runs.groupBy("site", "a", "b").agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first != last")
    return runs.join(several, ["site", "a", "b"], "left_semi").groupBy("row").agg(F.collect_list("start").alias("shared"))


def _unique_text(table: pa.Table) -> pa.Table:
    """``(row, more)``: text outside the article that is neither hidden nor repeated on its host."""
    stream = _Stream(table["rest"].combine_chunks())
    of_row, at, hidden, words, starts, block = stream.of_row, stream.at, stream.hidden, stream.words, stream.starts, stream.block
    page, piece = table["page"].to_numpy()[of_row], np.cumsum(stream.new)
    covered = repeated_words(words.dictionary_encode().indices.to_numpy(), piece[block], page[block], table["site"].to_numpy()[of_row][block])
    shared = table["shared"].combine_chunks()
    known = np.repeat(stream.row_starts[:-1], pc.fill_null(pc.list_value_length(shared), 0).to_numpy()) + shared.flatten().to_numpy()
    covered |= _covered(len(words), known, RUN_WORDS)
    stays = ~covered & ~hidden.to_numpy(zero_copy_only=False)[block]
    more: dict[int, list[tuple[int, str]]] = {}
    for n in np.unique(block[stays]):
        own = words.slice(starts[n], starts[n + 1] - starts[n]).filter(pa.array(stays[starts[n] : starts[n + 1]]))
        more.setdefault(int(of_row[n]), []).append((at[n].as_py(), " ".join(own.to_pylist())))
    return pa.table({
        "row": table["row"].take(pa.array(list(more), pa.int64())),
        "more": pa.array(list(more.values()), pa.list_(pa.struct([("at", pa.int32()), ("text", pa.string())]))),
    })


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)``: one row per row of ``pages`` with its main text, blocks two line feeds apart.

    Text of an ``article`` or ``main`` element stays whole, also where other pages repeat it.
    Text outside goes if its element is hidden, or if it lies in a run of ``RUN_WORDS`` words
    that another page of the host has.  Pages that are equal in all their text count once.
    Character references are decoded and white space within a block becomes one space.

    A null or empty page gives an empty text.  Pages without a URL are taken as one host.
    """
    kind = pages.schema[id_column].dataType.simpleString()
    host = F.lower(F.regexp_extract(url_column, r"^(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(url_column).alias("url"),
        F.coalesce(host, F.lit("")).alias("host"), F.col(html_column).alias("text"),
    )
    block, outside = pa.struct([("at", pa.int32()), ("text", pa.string())]), pa.struct([("at", pa.int32()), ("text", pa.string()), ("hidden", pa.bool_())])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own, rest = [], []
            for html in batch["text"].to_pylist():
                blocks = list(enumerate(page_blocks(html)))
                own.append([(n, text) for n, (text, article, hidden) in blocks if article and not hidden])
                rest.append([(n, text, hidden) for n, (text, article, hidden) in blocks if hidden or not article])
            yield pa.record_batch({
                **{c: batch[c] for c in ("row", "id", "url", "host")},
                "own": pa.array(own, pa.list_(block)), "rest": pa.array(rest, pa.list_(outside)),
            })

    read = stored(rows.mapInArrow(
        parsed, f"row long, id {kind}, url string, host string, own array<struct<at:int,text:string>>, rest array<struct<at:int,text:string,hidden:boolean>>"))
    size = F.aggregate("rest", F.lit(0).cast("long"), lambda n, b: n + F.octet_length(b["text"]))
    streams = read.where(F.size("rest") > 0).select("row", "host", "rest", F.xxhash64("own", "rest").alias("page"), size.alias("size"))
    sizes = streams.groupBy("host").agg(F.sum("size").alias("size"))
    large = stored(sizes.where(F.col("size") > BUNDLE_BYTES).select("host", F.ceil(F.col("size") / BUNDLE_BYTES).alias("bundles")))
    bundle = F.pmod(F.xxhash64("row"), F.coalesce("bundles", F.lit(1)))
    groups = math.ceil((sizes.agg(F.sum("size")).first()[0] or 0) / GROUP_BYTES) or 1
    shared = stored(_shared_runs(streams.join(large, "host", "left_semi").withColumn("site", F.xxhash64("host"))))
    more = stored(
        streams.join(large, "host", "left").join(shared, "row", "left")
        .select("row", "rest", "page", "shared", F.xxhash64("host", bundle).alias("site"))
        .groupBy(F.pmod("site", F.lit(groups)).alias("group")).applyInArrow(_unique_text, "row long, more array<struct<at:int,text:string>>")
    )
    blocks = F.array_sort(F.concat("own", F.coalesce("more", F.array().cast("array<struct<at:int,text:string>>"))))
    text = F.array_join(F.transform(blocks, lambda b: b["text"]), "\n\n")
    return read.join(more, "row", "left").select(F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
