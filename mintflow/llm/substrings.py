"""Removing passages that an earlier document, or an earlier place in the same one, already holds.

Documents are dealt into blocks of bounded size and windows of consecutive
words into shards by their hash.  Two exchanges of compact messages between
blocks and shards decide every window:

1. Each block sends a shard the counters of a count-min sketch that its windows
   touch; the sketch has one wide row, kept sparse.  The shard adds up the
   blocks' sketches and answers which counters exceed one.  A count is never too
   low, so no repeated window is missed.
2. Each block sends 128-bit hashes only of the windows estimated to repeat, once
   each, with the first document that has them.  The shard groups them exactly
   and answers which occur in an earlier document of another block.

A window that half of the corpus shares costs one entry per block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintflow.llm.words import split_words, window_hashes, word_hashes

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 32 << 20
COUNTER_BITS = 28
RANGE_COUNTERS = 1 << 24
LAST = np.iinfo(np.int64).max
MORE = np.uint16(65535)


def _packed(cells: np.ndarray) -> bytes:
    """Ascending numbers as 16-bit gaps; a gap of ``MORE`` goes on in the next one."""
    gaps = np.diff(cells, prepend=np.uint64(0))
    over = (gaps // np.uint64(MORE)).astype(np.int64)
    out = np.full(len(gaps) + int(over.sum()), MORE, np.uint16)
    out[np.arange(len(gaps)) + np.cumsum(over)] = gaps % np.uint64(MORE)
    return out.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint16)
    return np.cumsum(gaps, dtype=np.uint64)[gaps != MORE]


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def _met_twice(sent: list[np.ndarray]) -> list[np.ndarray]:
    """For ascending counter numbers from several blocks, which ones more than one block sent.

    Counters are looked at a range at a time, so memory doesn't grow with their number.
    """
    over = [np.zeros(len(cells), bool) for cells in sent]
    edges = np.arange(0, (1 << COUNTER_BITS) + 1, RANGE_COUNTERS).astype(np.uint64)
    cuts = [np.searchsorted(cells, edges) for cells in sent]
    for n in range(len(edges) - 1):
        blocks = np.zeros(RANGE_COUNTERS, np.uint8)
        own = [(cells[cut[n] : cut[n + 1]] - edges[n]).astype(np.int32) for cells, cut in zip(sent, cuts)]
        for cells in own:
            blocks[cells] = np.minimum(blocks[cells] + 1, 2)
        for cells, cut, flags in zip(own, cuts, over):
            flags[cut[n] : cut[n + 1]] = blocks[cells] > 1
    return over


class _Block:
    """The windows of one block's documents, in the order of their ids."""

    def __init__(self, table: pa.Table, id_column: str, text_column: str, window: int, shard_bits: int):
        ids = pc.fill_null(table[id_column].cast(pa.int64()), LAST).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.table, self.ids = table.take(pa.array(order)).combine_chunks(), ids[order]
        texts = self.table[text_column]
        self.words, self.starts = split_words(texts.chunk(0) if texts.num_chunks else pa.array([], pa.string()))
        self.hashes = word_hashes(self.words)
        self.window = window
        self.main, self.first = window_hashes(self.hashes, self.starts, window)
        self.row = np.searchsorted(self.starts, self.first, side="right") - 1
        self.cells, self.cell, self.count = np.unique(
            self.main >> np.uint64(64 - shard_bits - COUNTER_BITS), return_inverse=True, return_counts=True
        )

    def candidates(self, repeated: np.ndarray) -> None:
        """Sorts the windows whose counter exceeds one by hash; equal ones stay in document order."""
        at = np.flatnonzero((repeated | (self.count > 1))[self.cell])
        other = window_hashes(word_hashes(self.words, 1), self.starts, self.window)[0]
        at = at[np.lexsort((other[at], self.main[at]))]
        self.at, self.a, self.b = at, self.main[at], other[at]
        self.new = np.ones(len(at), bool)
        self.new[1:] = (self.a[1:] != self.a[:-1]) | (self.b[1:] != self.b[:-1])
        self.group = np.cumsum(self.new) - 1


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` added (or replaced).

    A word goes when it lies in a window of ``window`` words whose sequence also
    starts earlier: in a document of smaller id, or earlier in the same document.
    Windows are judged on the input.  ``kept_text`` joins the other words by one
    space.

    A null or empty text has no words and gives an empty ``kept_text``.  A null
    id comes after all others.  Rows that repeat an id are documents of their
    own, none earlier than the other, so both keep what only they share.
    """
    size = docs.agg(F.sum(F.octet_length(text_column).cast("long"))).first()[0] or 0
    blocks = math.ceil(size / block_bytes) or 1
    shard_bits = max(0, math.ceil(math.log2(max(1, size / shard_bytes))))
    counter_bits = np.uint64(COUNTER_BITS)
    added = {"n_words": T.LongType(), "n_removed": T.LongType(), "kept_text": T.StringType()}
    kept_columns = [c for c in docs.columns if c not in added]
    block_column = "_block"
    while block_column in docs.columns:
        block_column += "_"
    dealt = docs.select(
        *kept_columns, F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).cast("int").alias(block_column)
    )

    def make(table: pa.Table) -> _Block:
        return _Block(table, id_column, text_column, window, shard_bits)

    def by_shard(cells: np.ndarray) -> np.ndarray:
        """Where each shard's part of ascending counter numbers starts."""
        edges = np.arange((1 << shard_bits) + 1, dtype=np.uint64) << counter_bits
        return np.searchsorted(cells, edges)

    def sketch(table: pa.Table) -> pa.Table:
        block, part = make(table), []
        cut = by_shard(block.cells)
        for shard in np.flatnonzero(np.diff(cut)):
            own = block.cells[cut[shard] : cut[shard + 1]] - (np.uint64(shard) << counter_bits)
            part.append((int(shard), _packed(own)))
        return pa.table({
            "shard": pa.array([s for s, _ in part], pa.int32()),
            "_block": pa.array([table[block_column][0].as_py()] * len(part), pa.int32()),
            "cells": pa.array([c for _, c in part], pa.binary()),
        })

    def merged(table: pa.Table) -> pa.Table:
        over = _met_twice([_unpacked(x.as_py()) for x in table["cells"]])
        return table.drop_columns(["cells"]).append_column("over", pa.array([_bits(x) for x in over], pa.binary()))

    def answers(block: _Block, replies: pa.Table, column: str) -> np.ndarray:
        """The bits that the shards returned, in the order of the block's counters."""
        cut, out = by_shard(block.cells), np.zeros(len(block.cells), bool)
        for shard, bits in zip(replies["shard"].to_pylist(), replies[column].to_pylist()):
            out[cut[shard] : cut[shard + 1]] = _flags(bits, cut[shard + 1] - cut[shard])
        return out

    def ask(table: pa.Table, replies: pa.Table) -> pa.Table:
        """Hashes of the windows estimated to repeat, and what was estimated, to have it back with the answer."""
        out = {"shard": [], "over": [], "hashes": [], "docs": []}
        if table.num_rows and replies.num_rows:
            block = make(table)
            over = answers(block, replies, "over")
            block.candidates(over)
            new = np.flatnonzero(block.new)
            hashes = np.stack([block.a[new], block.b[new]], 1)
            ids = block.ids[block.row[block.at[new]]]
            cut = by_shard(block.cells)
            own = by_shard(hashes[:, 0] >> np.uint64(64 - shard_bits - COUNTER_BITS))
            for shard in np.flatnonzero(np.diff(cut)):
                part = slice(own[shard], own[shard + 1])
                out["shard"].append(int(shard))
                out["over"].append(_bits(over[cut[shard] : cut[shard + 1]]))
                out["hashes"].append(hashes[part].tobytes())
                out["docs"].append(ids[part].tobytes())
        kinds = {"shard": pa.int32(), "over": pa.binary(), "hashes": pa.binary(), "docs": pa.binary()}
        columns = {k: pa.array(v, kinds[k]) for k, v in out.items()}
        name = table[block_column][0].as_py() if table.num_rows else 0
        return pa.table({"_block": pa.array([name] * len(out["shard"]), pa.int32()), **columns})

    def grouped(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_py(), np.uint64).reshape(-1, 2) for x in table["hashes"]]
        hashes = np.concatenate(sent)
        ids = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["docs"]])
        order = np.lexsort((ids, hashes[:, 1], hashes[:, 0]))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order[1:]] != hashes[order[:-1]]).any(1)
        least = ids[order[np.flatnonzero(new)]][np.cumsum(new) - 1] if len(order) else ids
        later = np.zeros(len(order), bool)
        later[order] = ids[order] > least
        parts = np.split(later, np.cumsum([len(x) for x in sent])[:-1])
        return table.drop_columns(["hashes", "docs"]).append_column(
            "later", pa.array([_bits(x) for x in parts], pa.binary())
        )

    def cleaned(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = make(table)
        block.candidates(answers(block, replies, "over"))
        first = np.flatnonzero(block.new)
        later = np.zeros(len(first), bool)
        own = by_shard(block.a[first] >> np.uint64(64 - shard_bits - COUNTER_BITS))
        for shard, bits in zip(replies["shard"].to_pylist(), replies["later"].to_pylist()):
            later[own[shard] : own[shard + 1]] = _flags(bits, own[shard + 1] - own[shard])
        row = block.row[block.at]
        ids = block.ids[row]
        repeated = later[block.group] | (ids > ids[first][block.group]) if len(row) else np.zeros(0, bool)
        repeated[1:] |= ~block.new[1:] & (row[1:] == row[:-1])
        change = np.zeros(len(block.words) + 1, np.int32)
        start = block.first[block.at[repeated]]
        np.add.at(change, start, 1)
        np.add.at(change, start + window, -1)
        kept = np.cumsum(change[:-1]) == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[block.starts]
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), block.words.filter(pa.array(kept))), " ")
        out = block.table.select(kept_columns)
        for name, values in (
            ("n_words", pa.array(np.diff(block.starts), pa.int64())),
            ("n_removed", pa.array(np.diff(block.starts) - np.diff(ends), pa.int64())),
            ("kept_text", texts),
        ):
            out = out.append_column(name, values)
        return out

    over = (
        dealt.groupBy(block_column)
        .applyInArrow(sketch, "shard int, _block int, cells binary")
        .groupBy("shard")
        .applyInArrow(merged, "shard int, _block int, over binary")
    )
    later = (
        dealt.groupBy(block_column)
        .cogroup(over.groupBy("_block"))
        .applyInArrow(ask, "_block int, shard int, over binary, hashes binary, docs binary")
        .groupBy("shard")
        .applyInArrow(grouped, "_block int, shard int, over binary, later binary")
    )
    schema = T.StructType([docs.schema[c] for c in kept_columns] + [T.StructField(k, v) for k, v in added.items()])
    return dealt.groupBy(block_column).cogroup(later.groupBy("_block")).applyInArrow(cleaned, schema)
