"""Dealing documents into shards of near-equal bytes: histogram sort, one exchange of the rows.

Rows are ordered by a 60-bit key: first a hash of the text, then one of the id, so
copies of a text lie side by side.  The exact bytes below candidate boundaries are
counted over all partitions, and only the ranges that still hold a splitter are
cut again, until every splitter meets the tolerance.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintflow.llm.tables import stored

KEY_BITS = 60
ID_BITS = 20
PROBE_BITS = 10
SLICE_ROWS = 10_000


def splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut ``rows(key, size)`` into ``shards`` ranges of near-equal size.

    Each splitter ends within ``tolerance`` of a shard's mean size from its place,
    or at the row nearest to it.  A pass counts at most ``2 ** PROBE_BITS`` ranges
    for each unsettled splitter, whatever the number of rows.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    places = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, int] = {}
    ranges = {0: 0}  # ranges of keys to cut, and the size below each
    for bits in range(PROBE_BITS, KEY_BITS + 1, PROBE_BITS):
        parent = F.shiftright("key", KEY_BITS - bits + PROBE_BITS)
        counts: dict[int, list[tuple[int, int]]] = {}
        inside = rows.where(parent.isin(list(ranges)))
        for own, size in sorted(inside.groupBy(F.shiftright("key", KEY_BITS - bits)).agg(F.sum("size")).collect()):
            counts.setdefault(own >> PROBE_BITS, []).append((own, size))
        starts = sorted(ranges.items(), key=lambda x: x[1])
        open_ranges = {}
        for i, place in places.items():
            if i in found:
                continue
            own, below = next(x for x in reversed(starts) if x[1] <= place)
            parts = counts.get(own, [])
            if not parts:
                found[i] = own << (KEY_BITS - bits + PROBE_BITS)
                continue
            ends = list(accumulate((size for _, size in parts), initial=below))
            n = min(bisect_left(ends, place, 1), len(parts))
            nearer_end = ends[n] - place < place - ends[n - 1]
            off = min(ends[n] - place, place - ends[n - 1])
            if off <= tolerance * total / shards or bits == KEY_BITS:
                found[i] = (parts[n - 1][0] + nearer_end) << (KEY_BITS - bits)
            else:
                open_ranges[parts[n - 1][0]] = ends[n - 1]
        if not open_ranges:
            break
        ranges = open_ranges
    return [found[i] for i in sorted(found)]


def shard_by_bytes(
    docs: DataFrame, shards: int = 24, tolerance: float = 0.002, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes and 8 more), ``shard`` and ``slot``.

    Shards have near-equal sums of ``size``; slots count up from 0 without a gap in
    each.  Copies of a text share a shard unless their group must be cut for balance.

    A null text has no bytes.  Equal rows get slots of their own.  The exchange
    deals each shard in slices of bounded size, so a hot text or a large shard is
    never one task's.
    """
    docs = docs.drop("size", "shard", "slot")
    text = F.coalesce(text_column, F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    by_id = F.shiftrightunsigned(F.xxhash64(id_column, text_column, F.lit("slot")), 64 - ID_BITS)
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS + ID_BITS), ID_BITS).bitwiseOR(by_id)
    rows = stored(docs.select(key.alias("key"), size.alias("size")))
    cuts = splitters(rows, shards, tolerance)
    shard = reduce(add, ((F.col("key") >= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    slices = math.ceil(rows.count() / shards / SLICE_ROWS) or 1
    part = F.col("key").bitwiseAND((1 << ID_BITS) - 1) % slices
    counts = rows.groupBy(shard.alias("shard"), part.alias("part")).count()
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = Window.partitionBy("shard", "part").orderBy("key", F.col("row")[id_column])
    return (
        docs.select(F.struct(*docs.columns).alias("row"), size.alias("size"), key.alias("key"))
        .withColumns({"shard": shard, "part": part})
        .withColumn("place", F.row_number().over(place) - 1)
        .join(stored(offsets), ["shard", "part"])
        .select("row.*", "size", "shard", (F.col("place") + F.col("before")).alias("slot"))
    )
