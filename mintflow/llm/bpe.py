"""Byte-level BPE: texts to token ids and back, with the vocabulary of a tokenizer file.

Texts are cut into pieces by the tokenizer's pattern.  A partition encodes each
distinct piece once: an index holds, for each adjacent pair of symbols, all its
positions among the new pieces; the ranks of the pairs that occur are applied in
ascending order, and each merge adds the pairs that it makes to the index.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintflow.llm.words import slices

#: How byte-level tokenizers split text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_PIECES = 250_000
#: Texts encoded at once; the index of their new pieces takes many times their size.
TEXT_BYTES = 2 << 20
PAIR = 1 << 32


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order for
    the characters from 256 on.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def gathered(flat: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts ``which`` of ``flat`` one after the other, and where each ends; part i ends at ``ends[i + 1]``."""
    sizes = ends[which + 1] - ends[which]
    stops = np.cumsum(sizes)
    return flat[np.arange(stops[-1] if len(stops) else 0) + np.repeat(ends[which] - stops + sizes, sizes)], stops


class Vocabulary:
    """Merge rules, token bytes and special tokens of a tokenizer file's text."""

    def __init__(self, tokenizer_json: str):
        data = json.loads(tokenizer_json)
        letters, ids = byte_letters(), data["model"]["vocab"]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.rules = []
        for merge in data["model"]["merges"]:
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.rules.append((ids[a], ids[b], ids[a + b]))
        pairs = np.array([a * PAIR + b for a, b, _ in self.rules])
        self.pairs, self.pair_ranks = np.unique(pairs, return_index=True)
        self.pairs = np.append(self.pairs, np.iinfo(np.int64).max)
        self.first = np.array([ids[letter] for letter in sorted(letters, key=letters.get)])
        tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.byte_ends = np.cumsum([0, *map(len, ordered)])
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def pieces(self, text: str) -> list[str]:
        if self.cut is None or not self.cut.search(text):
            return PIECES.findall(text)
        return [p for part in self.cut.split(text) for p in ([part] if part in self.special else PIECES.findall(part))]

    def encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after the other, and how many each has."""
        data = [b"" if p in self.special else p.encode() for p in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        stops = np.cumsum(sizes + 1)  # an end mark follows each piece
        symbols = np.full(int(stops[-1]) if len(stops) else 0, -1, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[stops - 1] = False
        symbols[inside] = self.first[np.frombuffer(b"".join(data), np.uint8)]
        merged = self._merged(symbols)
        for piece, mark in zip(pieces, stops - 1):
            if piece in self.special:
                merged[mark] = self.special[piece]
        kept = np.flatnonzero(merged >= 0)
        return merged[kept], np.diff(np.searchsorted(kept, stops), prepend=0)

    def _merged(self, symbols: np.ndarray) -> np.ndarray:
        """``symbols`` after all merges; -1 where a piece ends or a symbol joined the one before."""
        n = len(symbols)
        symbols = np.append(symbols, -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(left: np.ndarray, right: np.ndarray) -> None:
            pairs = symbols[left] * PAIR + symbols[right]
            at = np.searchsorted(self.pairs, pairs)
            known = self.pairs[at] == pairs
            if known.any():
                left, rank = left[known], self.pair_ranks[at[known]]
                order = np.argsort(rank, kind="stable")
                left, rank = left[order], rank[order]
                cut = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
                for start, stop in zip(cut, cut[1:]):
                    r = int(rank[start])
                    if r not in index:
                        index[r] = []
                        heappush(active, r)
                    index[r].append(left[start:stop])

        add(np.arange(n), np.arange(1, n + 1))
        while active:
            rank = heappop(active)
            a, b, new = self.rules[rank]
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            next_at = after[at]
            valid = (symbols[at] == a) & (symbols[next_at] == b)
            at, next_at = at[valid], next_at[valid]
            if a == b and len(at) > 1:  # of a run's overlapping pairs, every other one from the left
                taken, free = [], -1
                for i, j in zip(*(x.tolist() for x in (np.unique(at), np.unique(next_at)))):
                    if i >= free:
                        taken.append((i, j))
                        free = j + 1
                at, next_at = np.array(taken).T
            if not len(at):
                continue
            symbols[at], symbols[next_at] = new, -1
            right = after[next_at]
            after[at], before[right] = right, at
            left = before[at]
            add(np.concatenate([left, at]), np.concatenate([at, right]))
        return symbols[:-1]


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes one partition's texts; remembers up to about ``KNOWN_PIECES`` pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbered()
        self.ids, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        old = len(self.known)
        codes = [np.fromiter(map(self.known.__getitem__, self.vocabulary.pieces(t or "")), np.int64) for t in texts]
        ids, sizes = self.vocabulary.encoded(list(self.known)[old:])
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return [gathered(self.ids, self.ends, c)[0] for c in codes]


def _vocabulary_text(df: DataFrame, tokenizer_file: str):
    """The file as the driver reads it, sent once to each executor; its size doesn't depend on the data."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``tokens``, the ids as little-endian unsigned 32-bit integers.

    Special tokens that a text spells out are encoded as such; none is added.  A null
    or empty text has no tokens.
    """
    docs = docs.drop("n_tokens", "tokens")
    file = _vocabulary_text(docs, tokenizer_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(file.value))
        for batch in slices(batches, text_column, TEXT_BYTES):
            ids = encoder.encode(batch[text_column].to_pylist())
            out = {name: batch[name] for name in batch.schema.names}
            out["n_tokens"] = pa.array([len(x) for x in ids], pa.int64())
            out["tokens"] = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    schema = docs.select("*", F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("tokens")).schema
    return docs.mapInArrow(encoded, schema)


def decode_tokens(rows: DataFrame, tokenizer_file: str, tokens_column: str = "tokens") -> DataFrame:
    """``rows`` with ``decoded``: the text of the token ids; bytes that are no UTF-8 become U+FFFD, null stays null."""
    rows = rows.drop("decoded")
    file = _vocabulary_text(rows, tokenizer_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(file.value)
        for batch in slices(batches, tokens_column):
            texts = []
            for tokens in batch[tokens_column].to_pylist():
                ids = np.frombuffer(tokens or b"", "<u4").astype(np.int64)
                data = gathered(vocabulary.bytes, vocabulary.byte_ends, ids)[0]
                texts.append(None if tokens is None else data.tobytes().decode("utf-8", "replace"))
            out = {name: batch[name] for name in batch.schema.names} | {"decoded": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    return rows.mapInArrow(decoded, rows.select("*", F.lit("").alias("decoded")).schema)
