"""Approximate nearest neighbours by inner product over learned partitions.

A bounded sample gives a neighbour graph, which is cut into parts of equal size
with few edges between them.  A small classifier learns where a vector's
neighbours lie.  It gives every row of the table its partition and sends a query
to its several most probable ones, whose rows are then ranked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintflow.llm.tables import stored
from mintflow.llm.vectors import matrix, usable, vector_size

SAMPLE_ROWS = 8192
LEAST_PARTITIONS, MOST_PARTITIONS = 4, 64
PARTITION_ROWS = 3000
GRAPH_DEGREE = 16
RECALL = 0.95
TILE_ROWS = 20_000
STRIP_ROWS = 128
SLACK = 1e-9


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores of each row, in no order."""
    return np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]


def neighbour_graph(sample: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` other rows of largest inner product for each row."""
    out = []
    for start in range(0, len(sample), STRIP_ROWS):
        scores = sample[start : start + STRIP_ROWS] @ sample.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        out.append(best_of(scores, k))
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """A part for each node: halved again and again at the median of the slowest mode, then refined.

    Refinement moves nodes to the part of most neighbours as long as it has room.
    """
    n, rng = len(graph), np.random.default_rng(0)
    a, b = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    part = np.zeros(n, np.int64)
    for _ in range(int(math.log2(parts))):
        inside = part[a] == part[b]
        x, y = np.concatenate([a[inside], b[inside]]), np.concatenate([b[inside], a[inside]])
        degree = np.bincount(x, minlength=n) + 1.0
        count = np.bincount(part)
        mode = rng.normal(size=n)
        for _ in range(60):
            mode -= (np.bincount(part, mode * degree) / np.bincount(part, degree))[part]
            mode = (mode + (np.bincount(x, mode[y], n) + mode) / degree) / 2
            mode /= np.sqrt(np.bincount(part, mode**2) / count)[part] + 1e-12
        order = np.lexsort((mode, part))
        place = np.empty(n, np.int64)
        place[order] = np.arange(n) - np.repeat(np.cumsum(count) - count, count)
        part = 2 * part + (place >= count[part] // 2)
    room = math.ceil(1.05 * n / parts)
    for _ in range(5):
        votes = np.bincount(np.concatenate([a, b]) * parts + part[np.concatenate([b, a])], minlength=n * parts).reshape(n, parts)
        wish = votes.argmax(1)
        gain = votes[np.arange(n), wish] - votes[np.arange(n), part]
        size = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if size[wish[i]] < room:
                size[part[i]] -= 1
                part[i] = wish[i]
                size[wish[i]] += 1
    return part


class Router:
    """A softmax classifier from vectors to partitions.

    An extra component makes rows of any norm comparable: queries have 0 there, rows
    what they lack to the largest norm.
    """

    def __init__(self, sample: np.ndarray, parts: int, k: int):
        self.norm = np.linalg.norm(sample, axis=1).max()
        graph = neighbour_graph(sample, min(max(GRAPH_DEGREE, k), len(sample) - 1))
        part = balanced_parts(graph[:, :GRAPH_DEGREE], parts)
        near = np.zeros((len(sample), parts))
        np.add.at(near, (np.repeat(np.arange(len(sample)), graph.shape[1]), part[graph].ravel()), 1 / graph.shape[1])
        inputs = np.concatenate([self.queries(sample), self.rows(sample)])
        wanted = np.concatenate([near, np.eye(parts)[part]])
        self.weights = np.zeros((inputs.shape[1], parts))
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, 301):  # Adam on the cross-entropy
            slope = inputs.T @ (self.probable(inputs) - wanted) / len(inputs)
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            self.weights -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        homes = self.home(sample)
        ranks = np.argsort(np.argsort(-self.probable(self.queries(sample)), axis=1), axis=1)
        needed = np.sort(np.take_along_axis(ranks, homes[graph], 1).ravel())
        self.probes = int(needed[math.ceil(RECALL * len(needed)) - 1]) + 1

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        own = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.column_stack([own, np.zeros(len(own)), np.ones(len(own))])

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        own = vectors / self.norm
        rest = np.sqrt(np.maximum(1 - (own**2).sum(1), 0))
        return np.column_stack([own, rest, np.ones(len(own))])

    def probable(self, inputs: np.ndarray) -> np.ndarray:
        x = inputs @ self.weights
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return self.probable(self.rows(vectors)).argmax(1)

    def route(self, vectors: np.ndarray) -> np.ndarray:
        return best_of(self.probable(self.queries(vectors)), self.probes)


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest inner product found for each query.

    Ranks start at 1 and ties go to the smaller id.  A query never finds the row of its
    own id.  The router is fitted on at most ``SAMPLE_ROWS`` rows; it visits as many
    partitions as find ``RECALL`` of the sample's neighbours.  Every row is indexed.

    Vectors that are null, zero, of another length than most or with null or non-finite
    components, and rows without an id, take no part.  A table too small to give each of
    ``LEAST_PARTITIONS`` partitions ``k`` rows is one partition, so all its rows are found.
    """
    size = vector_size(vectors, vector_column)

    def clean(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
        return own.where(usable("vector", size) & F.col("id").isNotNull())

    rows, asked = clean(vectors), clean(queries)
    count = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()
    wanted = 2 ** round(math.log2(max(count, 1) / PARTITION_ROWS))
    parts = max(LEAST_PARTITIONS, min(MOST_PARTITIONS, int(wanted))) if count > LEAST_PARTITIONS * k else 1
    router = Router(np.array([r[0] for r in sample], float), parts, k) if parts > 1 else None

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.home(matrix(batch["vector"])) if router else np.zeros(batch.num_rows, np.int64)
                yield pa.record_batch({"part": part, "id": batch["id"], "vector": batch["vector"]})

    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.route(matrix(batch["vector"])) if router else np.zeros((batch.num_rows, 1), np.int64)
                own = batch.take(pa.array(np.repeat(np.arange(len(part)), part.shape[1])))
                yield pa.record_batch({"part": part.ravel(), "id": own["id"], "vector": own["vector"]})

    schema = "part long, id long, vector array<float>"
    index, routed = stored(rows.mapInArrow(homes, schema)), stored(asked.mapInArrow(routes, schema))

    def tiles(df: DataFrame) -> dict[int, int]:
        """How many tiles each partition's rows fill; there are at most ``MOST_PARTITIONS``."""
        return {p: math.ceil(n / TILE_ROWS) for p, n in df.groupBy("part").count().collect()}

    row_tiles, query_tiles = tiles(index), tiles(routed)

    def spread(df: DataFrame, own: str, own_tiles: dict, other: str, other_tiles: dict) -> DataFrame:
        """Each row in a tile of its own side, once for every tile of the other side."""
        both = sorted(own_tiles.keys() & other_tiles.keys())
        if not both:
            return df.where(F.lit(False)).withColumns({own: F.lit(0), other: F.lit(0)})

        def pick(of: dict) -> Column:
            return F.create_map(*(F.lit(x) for p in both for x in (p, of[p])))[F.col("part")]

        return (
            df.where(F.col("part").isin(both))
            .withColumn(own, F.pmod(F.xxhash64("id"), pick(own_tiles)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), pick(other_tiles) - 1)))
        )

    def ranked(asked: pa.Table, rows: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            ids, own, query_ids, query = rows["id"].to_numpy(), matrix(rows["vector"]), asked["id"].to_numpy(), matrix(asked["vector"])
            for start in range(0, len(query), STRIP_ROWS):
                scores = query[start : start + STRIP_ROWS] @ own.T
                scores[query_ids[start : start + STRIP_ROWS, None] == ids[None]] = -np.inf
                last = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                for i, near in enumerate(scores >= last[:, None] - SLACK):
                    at = np.flatnonzero(near & (scores[i] > -np.inf))
                    exact = (own[at] * query[start + i]).sum(1)
                    best = np.argsort(-exact, kind="stable")[:k]
                    out.append((np.full(len(best), query_ids[start + i]), ids[at[best]], exact[best]))
        query_id, vec_id, score = map(np.concatenate, zip(*out))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    keys = ("part", "query_tile", "row_tile")
    found = (
        spread(routed, "query_tile", query_tiles, "row_tile", row_tiles).groupBy(*keys)
        .cogroup(spread(index, "row_tile", row_tiles, "query_tile", query_tiles).groupBy(*keys))
        .applyInArrow(ranked, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
