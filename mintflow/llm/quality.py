"""A quality classifier on document statistics.

Random Fourier features of the statistics approximate a Gaussian kernel.  Each
partition sums its normal equations, their total gives the weights of a ridge
regression on the labels, and isotonic regression turns its output into a
probability.  Calibration uses scores of rows that their model did not see.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintflow.llm.tables import stored
from mintflow.llm.words import slices, split_words, word_hashes

FEATURES = 256
FOLDS = 2
RIDGE = 1e-3
BINS = 1000
SEED = 7

#: Character classes: letters by case, digits, bytes of other scripts, blanks, line ends, then marks by use.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", bytes(range(128, 256)),
    b" \t", b"\n\r", b".,;:'-", b"!?", b"|", b"#$%&*@^~=+_", b"<>{}[]()/\\\"`",
)


def _class_table() -> np.ndarray:
    table = np.full(256, len(CLASSES))
    for n, members in enumerate(CLASSES):
        table[list(members)] = n
    return table


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; a null or empty text gives zeros."""
    texts = pc.fill_null(texts, "")
    n, offsets = len(texts), np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    sizes = np.diff(offsets).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    kinds = len(CLASSES) + 1
    chars = np.bincount(np.repeat(np.arange(n) * kinds, sizes) + _class_table()[data], minlength=n * kinds).reshape(n, kinds)

    words, starts = split_words(texts)
    count, lengths, hashes = np.diff(starts), pc.binary_length(words).to_numpy(zero_copy_only=False), word_hashes(words)
    row = np.repeat(np.arange(n), count)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, values, n)

    some = np.maximum(count, 1)
    mean = total(lengths) / some
    order = np.lexsort((hashes, row))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    distinct = np.flatnonzero(new)
    most = np.zeros(n)
    np.maximum.at(most, row[order[distinct]], np.diff(np.append(distinct, len(order))))
    again = np.zeros(len(row), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    return np.column_stack([
        np.sqrt(chars / np.maximum(sizes, 1)[:, None]),
        np.log1p(count), np.log1p(mean), np.sqrt(np.maximum(total(lengths.astype(float) ** 2) / some - mean**2, 0)) / 10,
        np.bincount(row[order[distinct]], minlength=n) / some, most / some, total(again) / some,
    ]).astype(np.float32)


def isotonic(scores: np.ndarray, positive: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing share of positives along ascending ``scores`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for p, w in zip(positive, weight):
        blocks.append([p, w, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    return np.repeat([p / w for p, w, _ in blocks], [int(n) for *_, n in blocks])


class KernelRidge:
    """Random Fourier features of standardized statistics, and the weights fitted on them."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        rng = np.random.default_rng(SEED)
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-6)
        self.directions = rng.normal(size=(len(mean), FEATURES)) / np.sqrt(len(mean))
        self.shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros((FOLDS + 1, FEATURES + 1))
        self.at, self.share = np.array([0.0]), np.array([0.5])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.deviation, -5, 5)
        waves = np.cos(scaled @ self.directions + self.shifts) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights[-1], self.at, self.share)


def _table(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack(batch["statistics"].to_numpy(zero_copy_only=False)).astype(float)


def fit(rows: DataFrame) -> KernelRidge:
    """A model of ``rows(statistics, label, fold)``; without labels it answers 0.5, with one label that one."""
    size = len(CLASSES) + 7
    moments = rows.agg(
        F.count("*"), F.avg("label"),
        F.array(*(F.avg(F.col("statistics")[i]) for i in range(size))),
        F.array(*(F.stddev_pop(F.col("statistics")[i]) for i in range(size))),
    ).first()
    if not moments[0]:
        return KernelRidge(np.zeros(size), np.ones(size))
    model = KernelRidge(np.array(moments[2], float), np.array(moments[3], float))
    if moments[1] in (0, 1):
        model.share = np.array([float(moments[1])])
        return model

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x, y, fold = model.features(_table(batch)), batch["label"].to_numpy(), batch["fold"].to_numpy()
                for k in range(FOLDS):
                    own = x[fold == k]
                    total[k] += own.T @ np.column_stack([own, y[fold == k]])
        yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})

    total = np.frombuffer(
        rows.mapInArrow(sums, "sums binary").rdd.map(lambda r: np.frombuffer(r[0])).treeReduce(np.add), float
    ).reshape(FOLDS, FEATURES + 1, FEATURES + 2)
    for k in range(FOLDS + 1):  # model k leaves fold k out, the last one nothing
        system = total.sum(0) - (total[k] if k < FOLDS else 0)
        penalty = np.eye(FEATURES + 1) * RIDGE * max(system[-1, -2], 1)
        model.weights[k] = np.linalg.solve(system[:, :-1] + penalty, system[:, -1])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = model.weights[batch["fold"].to_numpy()]
                score = np.clip((model.features(_table(batch)) * own).sum(1), -0.5, 1.5)
                yield pa.record_batch({"bin": np.round(score * BINS).astype(np.int64), "label": batch["label"]})

    bins = rows.mapInArrow(unseen, "bin long, label double").groupBy("bin").agg(F.sum("label"), F.count("*"))
    at, positive, count = np.array(sorted(map(tuple, bins.collect())), float).T
    model.at, model.share = at / BINS, isotonic(at, positive, count)
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", kept: Sequence[str] = (),
) -> DataFrame:
    """``(id, quality_score)`` for every row of ``docs``: how likely its label is 1.

    ``labels(id, label)`` are the rows to learn from; null labels are skipped and the
    labels of a repeated id are averaged.  Only the text is an input of the score.
    The columns ``kept`` follow, so that rows needn't be joined to their scores.
    """
    carried = [f"kept{n}" for n in range(len(kept))]

    def schema(rows: DataFrame, name: str, values: T.DataType) -> T.StructType:
        return T.StructType([rows.schema["id"], T.StructField(name, values), *(rows.schema[c] for c in carried)])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = text_statistics(batch["text"])
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            statistics = pa.ListArray.from_arrays(ends, values.ravel())
            yield pa.record_batch({"id": batch["id"], "statistics": statistics} | {c: batch[c] for c in carried})

    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), *(F.col(c).alias(name) for c, name in zip(kept, carried)))
    rows = stored(texts.mapInArrow(measured, schema(texts, "statistics", T.ArrayType(T.FloatType()))))
    known = labels.toDF("id", "label").dropna().groupBy("id").agg(F.avg("label").cast("double").alias("label"))
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("fold")
    model = fit(stored(rows.join(known, "id").select("statistics", "label", fold)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = pa.array(model.probability(_table(batch)))
                yield pa.record_batch({"id": batch["id"], "score": score} | {c: batch[c] for c in carried})

    return rows.mapInArrow(scored, schema(rows, "score", T.DoubleType())).toDF(id_column, "quality_score", *kept)
