"""How far the sources of each language differ in their words.

Terms are compared by smoothed shares, which depend only on how often a group has a term.
So each group stores one bitset of terms for every count.  AND and popcount of two
groups' bitsets give the number of terms for each pair of counts, and that number times
the divergence of the two shares is the pair's part of the sum.  Terms that one group
lacks, or both, follow from the totals without a look at them.

Bitsets are kept in words of 64 terms.  Terms are numbered by falling frequency, so those
of one word have few different counts in a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintflow.llm.tables import stored
from mintflow.llm.words import slices, split_words

#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000
SLICE_BYTES = 8 << 20
TILE_SOURCES = 64
GROUP_ROWS = 400_000

#: Bytes of terms in lower case: A-Z, a-z and all bytes of characters beyond ASCII; others are blanks.
_TERM_BYTES = np.full(256, ord(" "), np.uint8)
_TERM_BYTES[65:91] = _TERM_BYTES[97:123] = np.arange(97, 123)
_TERM_BYTES[128:] = np.arange(128, 256)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms in order, and the index where each text's terms start (one more entry ends the last)."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = _TERM_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    plain = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(data)])
    return split_words(plain)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, term, count, docs)`` of a few megabytes of texts at a time."""
    for batch in slices(batches, most=SLICE_BYTES):
        terms, starts = split_terms(batch["text"])
        words = terms.dictionary_encode()
        size, code = len(words.dictionary), words.indices.to_numpy().astype(np.int64)
        pairs = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"]).to_pylist()
        groups: dict[tuple[str, str], int] = {}
        group = np.array([groups.setdefault((p["lang"], p["source"]), len(groups)) for p in pairs])
        doc = np.repeat(np.arange(len(group)), np.diff(starts))
        own, inverse, count = np.unique(doc * size + code, return_inverse=True, return_counts=True)
        key, where = np.unique(group[own // max(size, 1)] * size + own % max(size, 1), return_inverse=True)
        names = list(groups)
        of = key // max(size, 1)
        yield pa.record_batch({
            "lang": pa.array([names[g][0] for g in of], pa.string()), "source": pa.array([names[g][1] for g in of], pa.string()),
            "term": words.dictionary.take(pa.array(key % max(size, 1))),
            "count": np.bincount(where, count, len(key)).astype(np.int64), "docs": np.bincount(where, minlength=len(key)),
        })


def share(count: str, total: str, terms: str) -> Column:
    """A count's smoothed share in units of ``1 / UNIT``, exact for any count; null without terms."""
    return F.expr(f"if({terms} > 0, 1 + ({UNIT} * cast({count} + 2 as decimal(25,0))) div ({total} + 2 * {terms}), null)")


def gap(p: str, q: str) -> Column:
    """The divergence of two shares, rounded down."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _joint(table: pa.Table) -> pa.Table:
    """What terms that two sources share add to their sum, beyond what each would add if the other lacked them."""
    lang, (low, high) = table["lang"][0], (table[c][0].as_py() for c in ("low", "high"))
    source = table["source"].combine_chunks().dictionary_encode()
    names, own = source.dictionary, source.indices.to_numpy()
    order = np.lexsort((own, table["word"].to_numpy()))
    own = own[order].astype(np.int64)
    word, bits, p, p0, tile = (table[c].to_numpy()[order] for c in ("word", "bits", "p", "p0", "tile"))
    bits = bits.view(np.uint64)
    total = np.zeros((len(names), len(names)), np.int64)
    edges = np.flatnonzero(np.diff(word, prepend=-1, append=-1))
    for start, stop in zip(edges[:-1], edges[1:]):
        part = slice(start, stop)
        both = np.bitwise_count(bits[part, None] & bits[None, part])
        i, j = np.nonzero(np.triu(both, 1))
        n = both[i, j].astype(np.int64)
        i, j = i + start, j + start
        if low != high:  # pairs within one tile are another task's
            apart = tile[i] != tile[j]
            i, j, n = i[apart], j[apart], n[apart]
        more = _gap(p[i], p[j]) - _gap(p[i], p0[j]) - _gap(p0[i], p[j]) + _gap(p0[i], p0[j])
        np.add.at(total, (own[i], own[j]), n * more)
    a, b = np.nonzero(total)
    value = total[a, b]
    return pa.table({
        "lang": pa.array([lang.as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "more": value,
    })


def source_divergence(
    docs: DataFrame, least_docs: int = 10, top_terms: int = 10,
    text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source of a language differs from the others.

    Part ``pair`` has a row for each other source of the language, with the divergence
    summed over all terms that at least ``least_docs`` documents of the language hold.
    Part ``term`` has the ``top_terms`` terms that the source uses more than its language.
    Values fall with the rank; equal ones are in order of the item.

    A null text, language or source is an empty text.  A source without terms still has
    its pairs; a language without enough documents has pairs of value 0 and no terms.
    """
    rows = docs.select(*(
        F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    counts = rows.mapInArrow(_counted, "lang string, source string, term string, count long, docs long")
    counts = stored(counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))

    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = stored(kept.orderBy("lang", F.desc("total"), "term").select("lang", "term", "total", F.monotonically_increasing_id().alias("id")))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    own = stored(counts.select("lang", "source", "term", "count").join(kept, ["lang", "term"]))
    groups = (
        rows.select("lang", "source").distinct()
        .join(own.groupBy("lang", "source").agg(F.sum("count").alias("group_total"), F.count("*").alias("own_terms")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0)
        .withColumn("p0", share("0", "group_total", "terms"))
    )
    groups = stored(groups)
    known = own.join(groups, ["lang", "source"]).withColumn("p", share("count", "group_total", "terms"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = known.withColumn("q", share("total", "lang_total", "terms")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap("p", "q").alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    levels = stored(
        known.groupBy("lang", F.shiftright("id", 6).alias("word"), "source", "count", "p", "p0").agg(F.bit_or(bit).alias("bits")))
    tiles = math.ceil((groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1) / TILE_SOURCES)
    parts = 1 + levels.count() * tiles // GROUP_ROWS
    tile = F.pmod(F.xxhash64("source"), F.lit(tiles)).cast("int")
    tiled = levels.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).withColumns({
        "low": F.least("tile", "other"), "high": F.greatest("tile", "other"), "part": F.pmod(F.xxhash64("word"), F.lit(parts))})
    joint = tiled.groupBy("lang", "part", "low", "high").applyInArrow(_joint, "lang string, source string, item string, more long")

    others = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"), F.col("own_terms").alias("item_terms"))
    pairs = groups.join(others, "lang").where("source <> item")  # the rows of the result
    sizes = levels.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("bits")).alias("n"))
    one_sided = sizes.join(others, "lang").where("source <> item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("n") * gap("p", "q0")).alias("more"))
    neither = pairs.select("lang", "source", "item", ((F.col("terms") - F.col("own_terms") - F.col("item_terms")) * gap("p0", "q0")).alias("more"))
    mirrored = joint.unionByName(one_sided)
    mirrored = mirrored.unionByName(mirrored.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "more"))
    summed = mirrored.unionByName(neither).groupBy("lang", "source", "item").agg(F.coalesce(F.sum("more"), F.lit(0)).alias("value"))
    compared = summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(order))
    return compared.unionByName(typical)
