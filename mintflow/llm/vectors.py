"""Near-duplicate embeddings: an exact metric range join on cosine similarity.

Pivots, drawn from the data, cut unit vectors into cells of the nearest pivot.  By
the triangle inequality a vector within ``radius`` of one in another cell lies near
the border between both pivots; it is copied to each such cell of a smaller number,
so every close pair meets exactly once.  Cells join independently, in tiles of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintflow.llm.components import connected_components, join_roots
from mintflow.llm.tables import stored

CELL_ROWS = 4000
LEAST_PIVOTS, MOST_PIVOTS = 8, 2048
TILE_ROWS = 4000
STRIP_ROWS = 500
#: Entries of a matrix of vectors by pivots, and bytes of copied vectors, that a task holds at a time.
PIVOT_ENTRIES = 1 << 20
COPIED_BYTES = 4 << 20
CLOSE_CALL = 1e-9


def usable(column: str, size: int) -> Column:
    """Whether a vector has ``size`` finite components, not all zero."""
    v = F.col(column)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(v) == size) & fine & F.exists(v, lambda x: x != 0), F.lit(False))


def vector_size(df: DataFrame, column: str) -> int:
    """The number of components that most vectors have."""
    return df.agg(F.mode(F.when(F.size(column) > 0, F.size(column)))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of doubles for each vector."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def repeated(values: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value as often as ``times`` says, and the number of each repeat from 0."""
    return np.repeat(values, times), np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)


def strips(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def near_vectors(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """``(node, links, root)`` from each tile of distinct ``vectors(node, copies, vector)``.

    ``links`` counts the rows linked with the vector in that tile, ``root`` is a node
    that it is connected with there.
    """
    rows = vectors.count()
    if not rows:
        return vectors.select("node", F.col("copies").alias("links"), F.col("node").alias("root"))
    sample = vectors.orderBy(F.xxhash64("node")).limit(max(LEAST_PIVOTS, min(MOST_PIVOTS, rows // CELL_ROWS))).select("vector")
    pivots = unit(np.array([r[0] for r in sample.collect()], float))
    radius = math.sqrt(max(0.0, 2 - 2 * least_cosine)) + CLOSE_CALL
    apart = np.stack([np.linalg.norm(pivots - pivot, axis=1) for pivot in pivots])
    strip = max(1, PIVOT_ENTRIES // len(pivots))

    def cells(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own cell, and which others it must be copied to."""
        square = np.maximum(2 - 2 * unit(own) @ pivots.T, 0)
        home = square.argmin(1)
        nearest = square[np.arange(len(own)), home][:, None]
        reach = (np.sqrt(square) - np.sqrt(nearest) <= 2 * radius) & (square - nearest <= 2 * radius * apart[home] + CLOSE_CALL)
        return home, reach & (np.arange(len(pivots)) < home[:, None])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((2, len(pivots)), np.int64)
        for batch in strips(batches, strip):
            home, copied = cells(matrix(batch["vector"]))
            count += np.stack([np.bincount(home, minlength=len(pivots)), copied.sum(0)])
        cell = np.arange(len(pivots))
        yield pa.record_batch({"cell": cell, "own": count[0], "copied": count[1]})

    sizes = np.zeros((2, len(pivots)), np.int64)
    for cell, *count in vectors.mapInArrow(members, "cell long, own long, copied long").groupBy("cell").sum("own", "copied").collect():
        sizes[:, cell] = count
    parts = np.maximum(1, -(-sizes // TILE_ROWS))

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector once for each tile it takes part in; tile (i, j) holds own part i, and own or copied part j.

        The copies of few vectors at a time are listed, and few copies at a time are sent.
        """
        own, others = parts
        most = max(1, COPIED_BYTES // (8 * pivots.shape[1]))
        for batch in strips(batches, strip):
            home, copied = cells(matrix(batch["vector"]))
            spread = (batch["node"].to_numpy() * 0x9E3779B1 >> 12) % (1 << 20)
            part, every = spread % own[home], np.arange(len(home))
            n, i = repeated(every, own[home])
            side = np.where(i == part[n], 2, i < part[n])
            out = [(n, home[n], np.minimum(part[n], i), np.maximum(part[n], i), side)]
            n, j = repeated(every, np.where(sizes[1, home] > 0, others[home], 0))
            out.append((n, home[n], part[n], own[home[n]] + j, np.zeros_like(n)))
            row, cell = np.nonzero(copied)
            n, i = repeated(np.arange(len(row)), own[cell])
            row, cell = row[n], cell[n]
            out.append((row, cell, i, own[cell] + spread[row] % others[cell], np.ones_like(n)))
            take, cell, i, j, side = (np.concatenate(x) for x in zip(*out))
            for start in range(0, len(take), most):
                now = slice(start, start + most)
                copy = batch.take(pa.array(take[now]))
                yield pa.record_batch({
                    "cell": cell[now], "i": i[now], "j": j[now], "side": side[now],
                    "node": copy["node"], "copies": copy["copies"], "vector": copy["vector"],
                })

    def joined(table: pa.Table) -> pa.Table:
        """Links between side 0 and side 1 of a tile, or among all of side 2."""
        side = table["side"].to_numpy()
        table = table.take(pa.array(np.argsort(side, kind="stable")))
        node, copies, original = table["node"].to_numpy(), table["copies"].to_numpy(), matrix(table["vector"])
        own, n = unit(original), len(node)
        split = int((side == 0).sum()) or n
        right = slice(0, n) if split == n else slice(split, n)
        links, root = np.zeros(n, np.int64), np.arange(n)
        if split == n and (side != 2).any():
            split = 0
        for start in range(0, split, STRIP_ROWS):
            stop = min(start + STRIP_ROWS, split)
            cosine = own[start:stop] @ own[right].T
            near = cosine >= least_cosine
            for a, b in np.argwhere(np.abs(cosine - least_cosine) < CLOSE_CALL):
                x, y = original[start + a], original[right][b]
                near[a, b] = np.dot(x, y) / math.sqrt(np.dot(x, x) * np.dot(y, y)) >= least_cosine
            if right.start == 0:
                near[np.arange(stop - start), np.arange(start, stop)] = False
            links[start:stop] += near @ copies[right]
            if right.start:
                links[right] += copies[start:stop] @ near
            a, b = np.nonzero(near)
            root = join_roots(root, a + start, b + right.start)
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "root": node[root[found]]})

    return (
        vectors.mapInArrow(tiles, "cell long, i long, j long, side long, node long, copies long, vector array<float>")
        .groupBy("cell", "i", "j").applyInArrow(joined, "node long, links long, root long")
    )


def embedding_groups(
    vectors: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``(id, n_links, component_id, kept)``: one row per row of ``vectors``.

    Two rows link when the cosine of their vectors is at least ``least_cosine``.
    ``component_id`` is the smallest id reachable over links; the row that has it is
    kept.  Equal vectors are joined once, with their number of copies.

    A vector that is null, zero, of another length than most or has null or
    non-finite components links with nothing.  A null id takes part but names a
    component only if no id in it is known; such a row is not kept for another.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    fine = usable("vector", vector_size(rows, "vector"))
    classes = stored(
        rows.where(fine).groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    near = stored(near_vectors(classes.select("node", "copies", "vector"), least_cosine))
    links = near.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(near.select(F.col("node").alias("a"), F.col("root").alias("b"))).toDF("node", "root")
    known = (
        classes.join(links, "node", "left").join(component, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    known = stored(known.select("vector", "least", "n_links", "root"))
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(least, "root").select("vector", "n_links", "component_id")
    found = rows.withColumn("vector", F.when(fine, F.col("vector"))).join(known, "vector", "left")
    component_id = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"), F.col("id").eqNullSafe(component_id).alias("kept"),
    )
