"""Approximate nearest neighbours over learned partitions.

On a sample, every vector is joined to its nearest neighbours, and this graph
is cut into parts of equal size with few edges between them. A small
classifier learns in which parts the neighbours of a vector lie. It gives
every row its partition, and sends each query to the most probable ones until
they are likely to hold its neighbours; how likely they must be is set by
measuring recall on the sample. The vectors there are ranked by their exact
distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.vectors import by_length, from_matrix, in_blocks, sample_vectors, to_matrix, usable_vectors
from starloom.session import materialize

# Vectors that the partitions are learned from; all vectors are indexed.
TRAINING_ROWS = 6_000
VECTORS_PER_PART, MOST_PARTS = 2_000, 128
# Share of the true neighbours that the visited partitions must hold on the sample.
RECALL = 0.97
_GRAPH_NEIGHBOURS = 10
_QUERIES_AT_ONCE = 256


def nearest_in_sample(points: np.ndarray, count: int) -> np.ndarray:
    """The `count` nearest other points of every point."""
    lengths, found = (points**2).sum(1), []
    for start in range(0, len(points), 512):
        distance = lengths - 2 * points[start : start + 512] @ points.T
        rows = np.arange(len(distance))
        distance[rows, start + rows] = np.inf
        found.append(np.argpartition(distance, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def cut_evenly(neighbours: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Part of each node of a neighbour graph, all parts about equally large.

    Starts from runs of a breadth-first order. In each round, the nodes with
    most to gain move first to the part that holds most of their neighbours and has room.
    """
    n = len(neighbours)
    links = np.concatenate([np.stack([np.repeat(np.arange(n), neighbours.shape[1]), neighbours.ravel()]), np.stack([neighbours.ravel(), np.repeat(np.arange(n), neighbours.shape[1])])], axis=1)
    order, seen = [], np.zeros(n, bool)
    for root in range(n):
        if not seen[root]:
            seen[root] = True
            order.append(root)
            at = len(order) - 1
            while at < len(order):
                new = [j for j in neighbours[order[at]] if not seen[j]]
                seen[new] = True
                order.extend(new)
                at += 1
    part = np.zeros(n, int)
    part[order] = np.arange(n) * parts // n
    room = int(np.ceil(1.05 * n / parts))
    for _ in range(rounds):
        held = np.zeros((n, parts), int)
        np.add.at(held, (links[0], part[links[1]]), 1)
        wish = held.argmax(1)
        gain = held[np.arange(n), wish] - held[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for node in np.argsort(-gain, kind="stable")[: (gain > 0).sum()]:
            if sizes[wish[node]] < room:
                sizes[part[node]] -= 1
                sizes[wish[node]] += 1
                part[node] = wish[node]
                moved += 1
        if moved < n // 1000:
            break
    return part


@dataclass
class Router:
    """A linear classifier of partitions, and how much probability a query must cover."""

    weights: np.ndarray
    scale: float
    mass: float = 1.0

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        scores = np.column_stack([points / self.scale, np.ones(len(points))]) @ self.weights
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def visits(self, points: np.ndarray, members: np.ndarray | None = None, least: int = 0) -> np.ndarray:
        """Which partitions each query visits: the most probable ones up to the mass, and on until they hold `least` members."""
        chances = self.probabilities(points)
        order = np.argsort(-chances, axis=1, kind="stable")
        ahead = np.cumsum(np.take_along_axis(chances, order, 1), 1) - np.take_along_axis(chances, order, 1)
        visited = ahead < self.mass
        if members is not None:
            visited |= np.cumsum(members[order], 1) - members[order] < least
        chosen = np.zeros(chances.shape, bool)
        np.put_along_axis(chosen, order, visited, 1)
        return chosen


def fit_router(points: np.ndarray, parts: int, steps: int = 300) -> Router:
    """Cut the neighbour graph of a sample, learn where neighbours lie, and set the mass by measured recall."""
    scale = float(np.sqrt((points**2).mean())) or 1.0
    count = min(_GRAPH_NEIGHBOURS, len(points) - 1)
    if parts < 2 or count < 1:
        return Router(np.zeros((points.shape[1] + 1, 1)), scale)
    neighbours = nearest_in_sample(points, count)
    part = cut_evenly(neighbours, parts)
    target = np.zeros((len(points), parts))
    np.add.at(target, (np.arange(len(points))[:, None], part[neighbours]), 1 / count)
    learns = np.arange(len(points)) % 5 > 0
    x, y = np.column_stack([points / scale, np.ones(len(points))])[learns], target[learns]
    router = Router(np.zeros((x.shape[1], parts)), scale)
    speed = np.zeros_like(router.weights)
    for _ in range(steps):
        speed = 0.9 * speed - 0.3 * (x.T @ (router.probabilities(points[learns]) - y) / len(x) + 1e-4 * router.weights)
        router.weights = router.weights + speed
    tested = points[~learns]
    indexed_in = router.probabilities(points).argmax(1)[neighbours[~learns]]
    for mass in np.linspace(0.3, 1.0, 71):
        router.mass = float(mass)
        if np.take_along_axis(router.visits(tested), indexed_in, 1).mean() >= RECALL:
            return router
    router.mass = 2.0  # everything
    return router


def nearest_vectors(embeddings: DataFrame, is_query: Column, count: int = 10, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The `count` nearest other rows of every query by Euclidean distance, in double precision.

    `is_query` is a condition on the column id, which holds the key, an integer. Returns query_id, rank (from 1; ties go
    to the smaller key), the key and score, the distance. Vectors that
    `usable_vectors` leaves out neither ask nor answer, and only those of the query's length answer. A row never answers
    a query of its own key. Other columns are ignored.
    """
    vectors = materialize(usable_vectors(embeddings, key, column).withColumn("id", F.col("id").cast("long")), "vectors")
    found = [_search(own, rows, is_query, count) for own, rows in by_length(vectors)]
    if not found:
        return embeddings.sparkSession.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    return reduce(DataFrame.union, found).withColumnRenamed("id", key)


def _search(vectors: DataFrame, total: int, is_query: Column, count: int) -> DataFrame:
    """`nearest_vectors` among `total` vectors of one length."""
    sample = sample_vectors(vectors.dropDuplicates(["vector"]), total, TRAINING_ROWS)
    parts = max(1, min(MOST_PARTS, total // VECTORS_PER_PART))
    shared = vectors.sparkSession.sparkContext.broadcast(fit_router(sample, parts))
    held = np.zeros(parts, np.int64)  # members of each partition

    def route(every_visit: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    points = to_matrix(batch.column(1), batch.num_rows)
                    if every_visit:
                        row, part = np.nonzero(shared.value.visits(points, held, count + 1))
                    else:
                        row, part = np.arange(len(points)), shared.value.probabilities(points).argmax(1)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), from_matrix(points[row]), pa.array(part, pa.int32())], ["id", "vector", "part"])

        return run

    def rank(members: pa.Table, queries: pa.Table) -> pa.Table:
        """The nearest members of one block for each of its queries."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        n, m = members.num_rows, queries.num_rows
        if n and m:
            points, asked = to_matrix(members["vector"], n), to_matrix(queries["vector"], m)
            ids, query_ids = members["id"].to_numpy(), queries["id"].to_numpy()
            lengths = (points**2).sum(1)
            for start in range(0, m, _QUERIES_AT_ONCE):
                part = asked[start : start + _QUERIES_AT_ONCE]
                own = (part**2).sum(1)
                rough = lengths + own[:, None] - 2 * part @ points.T
                rough[query_ids[start : start + len(part), None] == ids] = np.inf
                # Rounding may shuffle close distances, so everything near the last place is measured exactly.
                limit = np.partition(rough, count - 1, axis=1)[:, count - 1] if n > count else np.full(len(part), np.inf)
                slack = 1e-9 * (own + lengths.max())
                for i, row in enumerate(rough):
                    near = np.flatnonzero((row <= limit[i] + slack[i]) & (row < np.inf))
                    exact = np.sqrt(((points[near] - part[i]) ** 2).sum(1))
                    best = np.lexsort((ids[near], exact))[:count]
                    found.append((np.full(len(best), query_ids[start + i]), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "id", "score"])

    routed = "id long, vector array<double>, part int"
    members = materialize(vectors.mapInArrow(route(False), routed), "partitioned-vectors")
    for part, rows in members.groupBy("part").count().collect():
        held[part] = rows
    queries = materialize(vectors.where(is_query).mapInArrow(route(True), routed), "routed-queries")
    near = in_blocks(members, queries, "part").applyInArrow(rank, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return near.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", F.col("rank").cast("int"), "id", "score")
