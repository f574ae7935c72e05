"""Toxicity by a weighted finite-state grammar over clauses.

Words become classes, and the composed transducers of :mod:`mintflow.llm.grammar` read
these: they find insults and threats and tell whether the clause names a target, negates
them or reports someone else's words.  A text is scored by these matches: labels set the
weight of each insult and of each kind of clause.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintflow.llm.grammar import CLASS_WORDS, CLAUSE_ENDS, GRAMMAR, MATCHES
from mintflow.llm.tables import stored
from mintflow.llm.words import slices

#: Rows that the grammar's weights are learned from, at most, for label 1 and label 0.
LEARN_TOXIC, LEARN_CLEAN = 10_000, 30_000
STEM_SIZES = (4, 5, 6)
LEAST_EVIDENCE = 25.0  # likelihood ratio, as chi-squared
LEAST_LOG_ODDS = 2.0
SEED_WEIGHT = 3.0
KNOWN_WORDS = 1_000_000

TOKENS = re.compile(r"[^\W\d_]+|[.,;:!?\n]")
OTHER = ("o", 0.0)


class Lexicon(dict):
    """The class of each word for the grammar, and its weight if it is an insult."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        super().__init__()
        self.words = {w: (kind, SEED_WEIGHT) for kind, members in CLASS_WORDS.items() for w in members.split(" ")}
        self.words |= {w: ("i", weight) for w, weight in words.items()}
        self.learned, self.stems = words, stems

    def __missing__(self, word: str) -> tuple[str, float]:
        if len(self) > KNOWN_WORDS:
            self.clear()
        found = self.words.get(word)
        if found is None:
            weight = max((self.stems.get(word[:n], 0.0) for n in STEM_SIZES if len(word) >= n), default=0.0)
            found = ("i", weight) if weight else OTHER
        self[word] = found
        return found


def clause_sums(classes: list[tuple[str, float]]) -> np.ndarray:
    """Summed weights of matches by kind: insult or threat, x target, x negated, x reported."""
    sums = np.zeros((2, 2, 2, 2))
    found: list[tuple[tuple[int, int, int], float]] = []
    row = GRAMMAR
    for symbol, weight in [*classes, (".", 0.0)]:
        row, written = row[symbol]
        if written in MATCHES:
            found.append((MATCHES[written], weight))
        elif found and written in CLAUSE_ENDS:
            for (threat, negated, reported), own in found:
                sums[threat, CLAUSE_ENDS[written], negated, reported] += own
            found = []
    return sums.ravel()


def text_features(text: str | None, lexicon: Lexicon) -> np.ndarray:
    """The clause sums, their total for each word, and whether there is an insult at all."""
    classes = list(map(lexicon.__getitem__, TOKENS.findall((text or "").lower())))
    sums = clause_sums(classes)
    if not sums.any():
        return np.zeros(18)
    return np.concatenate([np.log1p(sums), [np.log1p(100 * sums.sum() / len(classes)), float(sums[:8].any())]])


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Insults, as words and as stems with varying ends, from ``rows(text, label)``.

    A term must occur in several contexts, so many copies of one toxic text don't turn its
    other words into insults.  All terms are weighed; those that the labels prove are
    collected, which the bounded number of ``rows`` limits.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs = set()
            for text in batch["text"].to_pylist():
                words = [w for w in TOKENS.findall((text or "").lower()) if len(w) > 2]
                pairs.update(zip(words, ["", *words]))
            yield pa.record_batch({
                "term": pa.array([a for a, _ in pairs], pa.string()), "context": pa.array([b for _, b in pairs], pa.string())
            })

    pairs = rows.where("label = 1").select("text").mapInArrow(contexts, "term string, context string")
    words = stored(pairs.groupBy("term").agg(F.count_distinct("context").alias("contexts")))
    stems = F.explode(F.array(*(F.when(F.length("term") >= n, F.substring("term", 1, n)) for n in STEM_SIZES)))
    stems = words.select(stems.alias("term"), "contexts").dropna().groupBy("term").agg(F.sum("contexts").alias("contexts"), F.count("*").alias("words"))
    common = words.select(F.lit(False).alias("stem"), "term", "contexts").union(
        stems.where("words > 1").select(F.lit(True), "term", "contexts")
    ).where("contexts > 2").select("stem", "term")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            count = Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                own = set(TOKENS.findall((text or "").lower()))
                count.update((False, w, label) for w in own)
                count.update((True, w, label) for w in {w[:n] for w in own for n in STEM_SIZES if len(w) >= n})
            keys = list(count)
            yield pa.record_batch({
                "stem": pa.array([k[0] for k in keys], pa.bool_()), "term": pa.array([k[1] for k in keys], pa.string()),
                "label": pa.array([k[2] for k in keys], pa.int32()), "docs": pa.array(list(count.values()), pa.int64()),
            })

    size = dict(rows.groupBy("label").count().collect())
    toxic, clean = size.get(1, 0), size.get(0, 0)
    share = toxic / max(1, toxic + clean)

    def of(label: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("label") == label, F.col("docs"))), F.lit(0)).cast("double")

    def surprise(docs: str, expected: float) -> Column:
        """A term's documents of one label times the log of how far they exceed their expected number."""
        n = F.col(docs)
        return F.when(n > 0, n * F.log(n / (expected * (F.col("toxic") + F.col("clean"))))).otherwise(0.0)

    docs = rows.mapInArrow(counted, "stem boolean, term string, label int, docs long").groupBy("stem", "term").agg(of(1).alias("toxic"), of(0).alias("clean"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    proven = (
        docs.join(common, ["stem", "term"]).withColumn("weight", weight).where(F.col("weight") >= LEAST_LOG_ODDS)
        .where(2 * (surprise("toxic", share) + surprise("clean", 1 - share)) >= LEAST_EVIDENCE).select("stem", "term", "weight").collect()
    )
    return Lexicon({r.term: r.weight for r in proven if not r.stem}, {r.term: r.weight for r in proven if r.stem})


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(len(weights), 0.1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (labels - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, toxicity_score)`` for every row of ``docs``: how likely its label is 1.

    ``labels(id, label)`` are the rows to learn from.  At most ``LEARN_TOXIC`` of label 1
    and ``LEARN_CLEAN`` of label 0 are used, picked by a hash of the id; null labels are
    skipped and a repeated id counts as toxic if any of its labels is.  Without labels of
    both kinds, insults of a short built-in list decide.  A null or empty text has no match.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = labels.toDF("id", "label").dropna().groupBy("id").agg(F.max("label").cast("int").alias("label"))

    def some(label: int, most: int) -> DataFrame:
        return known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most)

    # at most LEARN_TOXIC + LEARN_CLEAN ids are broadcast, so that texts needn't move
    picked = F.broadcast(stored(some(1, LEARN_TOXIC).union(some(0, LEARN_CLEAN))))
    rows = stored(texts.join(picked, "id").select("text", "label"))
    lexicon = learn_lexicon(rows)
    words, stems = lexicon.learned, lexicon.stems

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(words, stems)
        for batch in slices(batches):
            found = np.array([text_features(t, own) for t in batch["text"].to_pylist()])
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.record_batch({"label": batch["label"], "features": pa.ListArray.from_arrays(ends, found.ravel())})

    table = rows.mapInArrow(measured, "label int, features array<double>").toPandas()
    if table.label.nunique() == 2:
        weights = fit_weights(np.stack(table.features), table.label.to_numpy(float))
    else:
        weights = np.array([1.0] * 16 + [0.0, 0.0, -2.0])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(words, stems)
        for batch in slices(batches):
            found = np.array([text_features(t, own) for t in batch["text"].to_pylist()])
            score = 1 / (1 + np.exp(-np.clip(found @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.record_batch({"id": batch["id"], "score": score})

    return texts.mapInArrow(scored, f"id {kind}, score double").toDF(id_column, "toxicity_score")
