"""Groups of near-duplicate embeddings, found with product quantisation.

Vectors are dealt to inverted lists by their nearest coarse centre; what
remains of each is coded by one of 256 patterns in each of several
subspaces. A query goes to every list whose centre is nearly as close as its
nearest one. There, table lookups give the cosine with each coded vector up
to the known error of its code, and only pairs that could reach the
threshold are compared exactly, in double precision.

Equal vectors are compared once and counted as often as they occur. Links
are counted inside the blocks and tied into trees there, so that pairs never
become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import smallest_reachable
from starloom.llm.vectors import by_length, fit_centres, from_matrix, in_blocks, sample_vectors, to_matrix, usable_vectors
from starloom.operators.components import connected_components
from starloom.session import materialize

# Vectors that the quantiser is fitted on; all vectors are indexed.
TRAINING_ROWS = 20_000
VECTORS_PER_LIST, MOST_LISTS = 256, 1024
SUBSPACES, PATTERNS = 8, 256
# A query visits the lists whose centres' cosines are at most this much below its best one. Two vectors x and y of
# cosine 0.9 are 0.447 apart, and one of them finds the other's list unless (x - y) points along the line between
# both centres to more than about three quarters.
PROBE_MARGIN = 0.2
_QUERIES_AT_ONCE, _PAIRS_AT_ONCE = 256, 1 << 15


@dataclass
class Quantiser:
    """Coarse centres and, for each subspace, the patterns of what remains."""

    centres: np.ndarray
    patterns: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = fit_centres(sample, lists)
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        rest = sample - centres[(sample @ centres.T).argmax(1)]
        return cls(centres, [fit_centres(part, PATTERNS, 8) for part in np.array_split(rest, SUBSPACES, axis=1)])

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per vector: its list, the lists it visits (as bits), its code and the length of the code's error."""
        cosines = unit @ self.centres.T
        home = cosines.argmax(1)
        visits = cosines >= cosines.max(1, keepdims=True) - PROBE_MARGIN
        codes, error = [], np.zeros(len(unit))
        for part, patterns in zip(np.array_split(unit - self.centres[home], SUBSPACES, axis=1), self.patterns, strict=True):
            code = ((patterns**2).sum(1) - 2 * part @ patterns.T).argmin(1)
            codes.append(code)
            error += ((part - patterns[code]) ** 2).sum(1)
        return home, np.packbits(visits, axis=1), np.stack(codes, 1).astype(np.uint8), np.sqrt(error)

    def candidates(self, queries: np.ndarray, home: int, codes: np.ndarray, error: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and coded vector of list `home` whose cosine may reach `least`."""
        estimate = np.repeat((queries @ self.centres[home])[:, None], len(codes), axis=1)
        for part, patterns, code in zip(np.array_split(queries, SUBSPACES, axis=1), self.patterns, codes.T, strict=True):
            estimate += (part @ patterns.T)[:, code]
        return np.nonzero(estimate + error >= least - 1e-9)


def _link(classes: DataFrame, total: int, least: float) -> DataFrame:
    """Links among `total` different vectors of one length, as counts and ties: id, n_links, tie."""
    sample = sample_vectors(classes, total, TRAINING_ROWS)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    shared = classes.sparkSession.sparkContext.broadcast(Quantiser.fit(sample, max(1, min(MOST_LISTS, total // VECTORS_PER_LIST))))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch.column(2), batch.num_rows)
            if not len(vectors):
                continue
            scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps squares of extreme components finite
            unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
            home, visits, codes, error = shared.value.encode(unit)
            rows = lambda m: pa.array([r.tobytes() for r in m], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), from_matrix(unit), pa.array(home, pa.int32()), rows(visits), rows(codes), pa.array(error)],
                ["id", "copies", "unit", "home", "visits", "code", "error"],
            )

    indexed = materialize(
        classes.select(F.col("id").cast("long").alias("id"), "copies", "vector").mapInArrow(
            index, "id long, copies long, unit array<double>, home int, visits binary, code binary, error double"
        ),
        "quantised",
    )

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            row, home = np.nonzero(np.unpackbits(bits, axis=1))
            taken = batch.select([0, 1, 2, 3]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(home, pa.int32())], ["id", "copies", "unit", "own", "home"])

    queries = indexed.select("id", "copies", "unit", F.col("home").alias("own"), "visits").mapInArrow(
        visited, "id long, copies long, unit array<double>, own int, home int"
    )

    def link(members: pa.Table, queries: pa.Table) -> pa.Table:
        """Links between the queries and the members of one list, as counts and ties of each vector."""
        n, m = members.num_rows, queries.num_rows
        names = ["id", "n_links", "tie"]
        if not n or not m:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        home = members["home"][0].as_py()
        y, x = to_matrix(members["unit"], n), to_matrix(queries["unit"], m)
        codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(n, -1)
        visits = np.unpackbits(np.frombuffer(b"".join(members["visits"].to_pylist()), np.uint8).reshape(n, -1), axis=1)
        error, own = members["error"].to_numpy(), queries["own"].to_numpy()
        member_ids, query_ids = members["id"].to_numpy(), queries["id"].to_numpy()
        a, b = [], []
        for start in range(0, m, _QUERIES_AT_ONCE):
            i, j = shared.value.candidates(x[start : start + _QUERIES_AT_ONCE], home, codes, error, least)
            i = i + start
            # A pair that meets in two lists, or twice in one, counts once.
            once = np.where(own[i] == home, query_ids[i] < member_ids[j], (own[i] > home) | (visits[j, own[i]] == 0))
            i, j = i[once], j[once]
            for k in range(0, len(i), _PAIRS_AT_ONCE):
                part = slice(k, k + _PAIRS_AT_ONCE)
                close = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= least
                a.append(i[part][close])
                b.append(j[part][close])
        a, b = (np.concatenate([*parts, np.zeros(0, int)]).astype(int) for parts in (a, b))
        ids, place = np.unique(np.concatenate([query_ids, member_ids]), return_inverse=True)
        a_place, b_place = place[:m][a], place[m:][b]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, a_place, members["copies"].to_numpy()[b])
        np.add.at(links, b_place, queries["copies"].to_numpy()[a])
        ties = smallest_reachable(a_place, b_place, ids)
        linked = links > 0
        return pa.table([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ties[linked])], names)

    members = indexed.select("id", "copies", "unit", "home", "visits", "code", "error")
    return materialize(in_blocks(members, queries, "home").applyInArrow(link, "id long, n_links long, tie long"), "vector-links")


def group_similar_vectors(embeddings: DataFrame, least: float = 0.9, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is `least` or more, and group what links connect.

    `key` must be an integer column. Returns one row per row of the input: the key, n_links (other vectors linked
    directly), component_id (the smallest key of the group) and kept, true
    where both keys are equal. Vectors of different lengths are never linked, nor are
    those that `usable_vectors` leaves out. Rows that repeat a vector link with each other, also under one key. Other
    columns are ignored.
    """
    classes = usable_vectors(embeddings, key, column).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes, "different-vectors")
    linked = [_link(own, rows, least) for own, rows in by_length(classes)]
    if not linked:
        return embeddings.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).cast("long").alias("component_id"), F.col(key).isNotNull().alias("kept"))
    linked = reduce(DataFrame.union, linked)
    components = connected_components(linked.select(F.col("id").alias("a"), F.col("tie").alias("b"))).withColumnsRenamed({"node": "id"})
    others = linked.groupBy("id").agg(F.sum("n_links").alias("others"))
    groups = (
        classes.withColumn("id", F.col("id").cast("long")).join(others, "id", "left").join(components, "id", "left")
        .where("copies > 1 or component is not null")
        .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", F.col("id").cast("long"))
    rows = embeddings.select(F.col(key).alias("id"), F.col(column).cast("array<double>").alias("vector"))
    return rows.join(groups, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
