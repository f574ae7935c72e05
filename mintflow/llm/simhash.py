"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Fingerprints are compared through a table of their Hamming distances to
reference fingerprints.  The 64 bits are cut into ``max_bits + 2`` segments, and
each segment has a family of references that differ in its bits only.  What a
fingerprint's distances to one family differ from its distance to the common
base depends on that segment alone.  A pair at most ``max_bits`` apart leaves two
segments untouched and so shares the differences of two families: they are the
key under which candidates meet.  Of these, pairs whose distances to any
reference differ by more than ``max_bits`` are discarded (triangle inequality)
and the rest is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintflow.llm.components import connected_components, join_roots
from mintflow.llm.tables import stored
from mintflow.llm.words import slices

SEED = 42
REFERENCES_PER_SEGMENT = 12
TILE_ROWS = 4096
GROUP_ROWS = 50_000
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def references(max_bits: int) -> tuple[np.ndarray, list[slice]]:
    """The base (no bit set), then each segment's references; and where each family stands."""
    rng = np.random.default_rng(SEED)
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    out, families = [np.zeros(1, np.uint64)], []
    for low, high in zip(edges[:-1], edges[1:]):
        families.append(slice(1 + len(families) * REFERENCES_PER_SEGMENT, 1 + (len(families) + 1) * REFERENCES_PER_SEGMENT))
        bits = rng.integers(0, 1 << int(high - low), REFERENCES_PER_SEGMENT, np.uint64)
        out.append(bits << np.uint64(low))
    return np.concatenate(out), families


def distance_table(fingerprints: np.ndarray, refs: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ refs[None]).astype(np.int8)


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` apart.

    Each task returns one link for each fingerprint at most, to the least one that
    it is connected with there, so a dense group costs no more than its size.
    """
    refs, families = references(max_bits)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(SEED)
        factors = rng.integers(1, 1 << 62, 2 * REFERENCES_PER_SEGMENT, np.int64) * 2 + 1
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            table = distance_table(own.view(np.uint64), refs).astype(np.int64)
            table -= table[:, :1]
            for n, (x, y) in enumerate(combinations(families, 2)):
                key = (np.hstack([table[:, x], table[:, y]]) * factors).sum(1) * len(families) ** 2 + n
                yield pa.record_batch({"key": key, "fingerprint": own})

    def links(table: pa.Table) -> pa.Table:
        order = np.lexsort([table[c].to_numpy() for c in ("fingerprint", "high", "low", "key")])
        tile = np.stack([table[c].to_numpy()[order] for c in ("key", "low", "high")])
        own = table["fingerprint"].to_numpy()[order]
        bits = own.view(np.uint64)
        distances = distance_table(bits, refs)
        root, at, lag = np.arange(len(own)), np.arange(len(own)), 1
        while len(at := at[at + lag < len(own)]):
            at = at[(tile[:, at] == tile[:, at + lag]).all(0)]
            near = at[(np.abs(distances[at] - distances[at + lag]) <= max_bits).all(1)]
            near = near[np.bitwise_count(bits[near] ^ bits[near + lag]) <= max_bits]
            root = join_roots(root, near, near + lag)
            lag += 1
        linked = np.flatnonzero(root != np.arange(len(own)))
        return pa.table({"a": own[linked], "b": own[root[linked]]})

    rows = stored(fingerprints.select("fingerprint").mapInArrow(keys, "key long, fingerprint long"))
    shared = rows.groupBy("key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE_ROWS).cast("int")
    tiled = (
        rows.join(shared, "key")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "fingerprint")
    )
    groups = 1 + rows.count() // GROUP_ROWS
    return (
        tiled.groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(groups)).alias("group"))
        .applyInArrow(links, "a long, b long")
    )


def simhash_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id)``: one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links between fingerprints
    at most ``max_bits`` apart, the document's own included.

    A-Z are lower-cased; a text of fewer words than ``shingle`` is one shingle, and
    null, empty or blank texts have fingerprint 0 and link like any other.  Null
    ids take part but are nobody's component unless no id in it is known.
    """

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.record_batch({"id": batch["id"], "fingerprint": found.view(np.int64)})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    marked = stored(texts.mapInArrow(marks, f"id {kind}, fingerprint long"))
    classes = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    reached = connected_components(near_fingerprints(classes, max_bits)).toDF("fingerprint", "root")
    rooted = classes.join(reached, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = stored(rooted.join(least, "root").select("fingerprint", "component_id"))
    return marked.join(found, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
